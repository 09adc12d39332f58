"""Queries that track stock changes over time."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.times import DAY, month_start
from tallylake.operators import history, usage
from tallylake.plans.gold import publish_table
from tallylake.queries.inputs import CLOSED_PERIODS, HISTORY_END, Inputs, create_lake


def stock_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a ledger of units consumed and received between consecutive readings."""
    return history.stock_movements(
        history.Series.of(Inputs(spark, data_dir).readings(), ["_region", "_country"])
    )


def position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back each position's versions with their validity intervals (SCD Type 2)."""
    readings = Inputs(spark, data_dir).readings()
    return publish_table(
        create_lake(readings), "position_history", history.position_history(readings)
    )


def month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each position's month-end stock, both as known at the time and as later restated."""
    cutoffs = [month_start(period, 1) for period in CLOSED_PERIODS]
    return history.month_end_stock(Inputs(spark, data_dir).readings(), cutoffs)


def daily_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse's daily closing stock over the historical period."""
    first_day = month_start(CLOSED_PERIODS[0]).date()
    last_day = (HISTORY_END - DAY).date()
    return history.daily_stock_levels(
        Inputs(spark, data_dir).readings(), first_day, last_day
    )


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each position was out of stock."""
    return history.stockout_episodes(Inputs(spark, data_dir).readings())


def reading_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that are outliers for their position, such as data entry errors."""
    return history.reading_outliers(Inputs(spark, data_dir).readings())


def usage_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of coverage from trailing 30-day usage and identify non-moving stock."""
    inputs = Inputs(spark, data_dir)
    return usage.compute_usage_coverage(
        inputs.positions(["quantity"]), inputs.readings(), HISTORY_END
    )


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute inventory turnover per product for the last closed month."""
    return usage.compute_inventory_turnover(
        Inputs(spark, data_dir).readings(), CLOSED_PERIODS[-1]
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each forecast model's error against observed usage for all closed months except the first."""
    inputs = Inputs(spark, data_dir)
    return usage.compute_forecast_accuracy(
        inputs.table("forecast_records"), inputs.readings(), CLOSED_PERIODS[1:]
    )
