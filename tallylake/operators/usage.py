"""Metrics based on observed usage: the sum of quantity decreases between a position's readings."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from tallylake.functions.columns import any_of, total, to_wide_decimal
from tallylake.functions.coverage import DEFAULT_THRESHOLDS, Thresholds
from tallylake.functions.parsing import parse_time
from tallylake.functions.times import (
    DAY,
    elapsed,
    timestamp_literal,
    month_start,
    utc_month,
)
from tallylake.operators.conform import get_latest_versions
from tallylake.operators.health import DAYS_PER_MONTH, with_coverage
from tallylake.operators.history import Series, stock_movements
from tallylake.operators.keyed import skew_safe_join
from tallylake.session import materialize
from tallylake.sources.objects import FORECAST, MARKET_KEY, POSITION_KEY

_DAYS_PER_WEEK = 7


def compute_usage_coverage(
    positions: DataFrame,
    readings: DataFrame,
    as_of: datetime,
    lookback_days: int = DAYS_PER_MONTH,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute coverage from usage over ``lookback_days``. ``is_idle`` flags stock with 2+ readings and no decrease."""
    since = as_of - lookback_days * DAY
    usage = (
        stock_movements(Series.of(readings, since=since, until=as_of))
        .filter(F.col("extracted_at") >= timestamp_literal(since))
        .groupBy(*POSITION_KEY)
        .agg(F.sum("used").alias("used"), F.count("*").alias("entries"))
    )
    positions_with_usage = positions.join(usage, list(POSITION_KEY), "left").fillna(
        0, ["used", "entries"]
    )
    is_idle = F.col("coverage_days").isNull() & (F.col("entries") >= 2)
    return with_coverage(
        positions_with_usage, F.col("used"), F.lit(lookback_days), thresholds
    ).select(
        *POSITION_KEY,
        "quantity",
        "used",
        "coverage_days",
        "stock_status",
        is_idle.alias("is_idle"),
    )


def compute_inventory_turnover(readings: DataFrame, period: str) -> DataFrame:
    """Compute each product's monthly usage divided by its time-weighted average stock.

    Each stock change is weighted by the time remaining in the month, so the weighted sum equals
    the area under the stock curve exactly.
    """
    start = month_start(period)
    end = month_start(period, 1)
    extracted_at = F.col("extracted_at")
    stock_delta = F.greatest("quantity", F.lit(0)) - F.greatest(
        "previous_quantity", F.lit(0)
    )
    remaining_micros = F.unix_micros(timestamp_literal(end)) - F.unix_micros(
        F.greatest(extracted_at, timestamp_literal(start))
    )
    month_micros = (end - start) / timedelta(microseconds=1)
    return (
        stock_movements(Series.of(readings, since=start, until=end))
        .groupBy("tenant_id", "product_sku")
        .agg(
            total(
                F.when(extracted_at >= timestamp_literal(start), F.col("used"))
            ).alias("used"),
            (
                F.sum(to_wide_decimal(stock_delta) * remaining_micros).cast("double")
                / month_micros
            ).alias("avg_stock"),
        )
        .withColumn("turnover", F.try_divide("used", "avg_stock"))
    )


def compute_forecast_accuracy(
    forecast_records: DataFrame, readings: DataFrame, periods: Sequence[str]
) -> DataFrame:
    """Compute forecast error per model version and month, using the latest forecasts issued before the month began."""
    issued_at = parse_time(F.col("_extracted_at"))
    issued_before_period = any_of(
        (F.col("forecast_period") == period)
        & (issued_at < timestamp_literal(month_start(period)))
        for period in periods
    )
    forecasts = (
        get_latest_versions(
            forecast_records.filter(issued_before_period),
            FORECAST,
            columns=["predicted_demand", "model_version"],
        )
        .filter(F.col("predicted_demand") >= 0)
        .withColumnsRenamed({"region": "_region", "country": "_country"})
    )
    series = Series.of(
        readings,
        ["_region", "_country"],
        month_start(min(periods)),
        month_start(max(periods), 1),
    )
    actuals = (
        stock_movements(series)
        .groupBy(*MARKET_KEY, utc_month("extracted_at").alias("forecast_period"))
        .agg(F.sum("used").alias("actual"))
    )
    return (
        forecasts.join(actuals, [*MARKET_KEY, "forecast_period"])
        .groupBy("tenant_id", "forecast_period", "model_version")
        .agg(
            F.count("*").alias("forecasts"),
            F.sum("predicted_demand").alias("total_predicted"),
            F.sum("actual").alias("total_actual"),
            F.sum(F.abs(F.col("predicted_demand") - F.col("actual"))).alias(
                "total_abs_error"
            ),
        )
        .withColumn("relative_error", F.try_divide("total_abs_error", "total_actual"))
    )


def compute_reorder_points(
    positions: DataFrame,
    readings: DataFrame,
    orders: DataFrame,
    as_of: datetime,
    service_factor: float = 1.645,
) -> DataFrame:
    """Compute safety stock and reorder point per product and country from weekly usage and actual lead times.

    Weeks are counted back from ``as_of`` to the first reading; weeks without readings count as zero usage. Lead time
    is averaged over the product's orders for that country, falling back to the tenant-wide mean. ``service_factor``
    is the z-score of the target cycle service level; 1.645 corresponds to 95 percent.
    """
    keys = ["tenant_id", "product_sku", "_country"]
    weeks_back = (
        F.ceil(elapsed("extracted_at", timestamp_literal(as_of), _DAYS_PER_WEEK * DAY))
        .cast("int")
        .alias("weeks_back")
    )
    weekly_usage = (
        stock_movements(Series.of(readings, until=as_of))
        .groupBy(*POSITION_KEY, weeks_back)
        .sum("used")
    )
    positions = materialize(positions.select(*POSITION_KEY, "_country", "quantity"))
    used = to_wide_decimal(F.col("used"))
    usage_stats = (
        weekly_usage.join(positions, list(POSITION_KEY))
        .groupBy(*keys, "weeks_back")
        .agg(total("sum(used)").alias("used"))
        .groupBy(*keys)
        .agg(
            F.max("weeks_back").alias("weeks"),
            F.sum(used).alias("used"),
            F.sum(used * used).alias("squares"),
        )
    )
    on_hand = positions.groupBy(*keys).agg(F.sum("quantity").alias("on_hand"))

    lead_times = orders.withColumns(
        {
            "_country": F.col("country"),
            "days": elapsed("ordered_at", "received_at", DAY),
        }
    )
    lead_times = materialize(lead_times.filter(F.col("days") > 0).select(*keys, "days"))
    product_lead_times, tenant_lead_times = (
        lead_times.groupBy(group_keys).agg(F.avg("days").alias(name))
        for group_keys, name in ((keys, "own"), (keys[:1], "usual"))
    )

    weeks = F.col("weeks")
    lead_weeks = F.col("lead_days") / _DAYS_PER_WEEK
    return (
        skew_safe_join(
            on_hand.join(usage_stats, keys).join(product_lead_times, keys, "left"),
            tenant_lead_times,
            keys[:1],
        )
        .select(
            *keys,
            "on_hand",
            weeks,
            (used.cast("double") / weeks).alias("mean_weekly"),
            (F.sqrt(weeks * F.col("squares") - used * used) / weeks).alias("sd_weekly"),
            F.coalesce("own", "usual").alias("lead_days"),
        )
        .withColumn(
            "safety_stock", service_factor * F.col("sd_weekly") * F.sqrt(lead_weeks)
        )
        .withColumn(
            "reorder_point", F.col("mean_weekly") * lead_weeks + F.col("safety_stock")
        )
        .withColumn("needs_order", F.col("on_hand") < F.col("reorder_point"))
    )
