"""Inventory health: demand, days of coverage and status per position, and their summaries."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.coverage import (
    CRITICAL,
    OUT_OF_STOCK,
    OVERSTOCKED,
    DEFAULT_THRESHOLDS,
    Thresholds,
    coverage_tenths,
    group_status,
    has_status,
    mean_coverage_days,
    stock_status,
)
from tallylake.operators.conform import get_latest_versions
from tallylake.operators.keyed import skew_safe_join
from tallylake.sources.objects import FORECAST, MARKET_KEY, POSITION_KEY

# Fixed month length used for demand planning.
DAYS_PER_MONTH = 30

RISK_STATUSES = (CRITICAL, OUT_OF_STOCK, OVERSTOCKED)


def with_coverage(
    positions: DataFrame, units: Column, days: Column, thresholds: Thresholds
) -> DataFrame:
    """Add ``coverage_days``, ``stock_status`` and ``risk_flag`` for a demand of ``units`` per ``days``."""
    coverage = F.col("coverage_days")
    return positions.withColumn(
        "coverage_days", coverage_tenths(F.col("quantity"), units, days) / 10
    ).withColumns(
        {
            "stock_status": stock_status(F.col("quantity"), coverage, thresholds),
            "risk_flag": F.coalesce(coverage <= thresholds.critical_days, F.lit(False)),
        }
    )


def _stock_on_hand() -> Column:
    return F.greatest("quantity", F.lit(0))


def inventory_health(
    positions: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute inventory health using default demand, which assumes stock on hand is consumed in one month.

    Coverage is therefore 30 days or none. Use :func:`compute_forecast_coverage` for a finer-grained estimate.
    """
    estimated_df = positions.withColumn(
        "daily_demand_estimate", _stock_on_hand() / DAYS_PER_MONTH
    )
    return with_coverage(
        estimated_df, _stock_on_hand(), F.lit(DAYS_PER_MONTH), thresholds
    )


def compute_market_demand(forecast_records: DataFrame, period: str) -> DataFrame:
    """Apply :func:`compute_monthly_demand` to the latest versions in the forecast change log."""
    period_records = forecast_records.filter(F.col("forecast_period") == period)
    return compute_monthly_demand(
        get_latest_versions(period_records, FORECAST, columns=["predicted_demand"]),
        period,
    )


def compute_monthly_demand(forecasts: DataFrame, period: str) -> DataFrame:
    """Return one month's ``predicted_demand`` per market from current forecasts, dropping negative values."""
    valid_df = forecasts.filter(
        (F.col("forecast_period") == period) & (F.col("predicted_demand") >= 0)
    )
    return valid_df.withColumns(
        {"_region": F.col("region"), "_country": F.col("country")}
    ).select(*MARKET_KEY, "predicted_demand")


def compute_forecast_coverage(
    positions: DataFrame, demand: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute inventory health using forecast demand, allocated evenly across each market's positions.

    Positions without a forecast fall back to default demand. ``demand_units`` and ``demand_days``
    are the exact numerator and denominator of ``daily_demand``.
    """
    position_counts = positions.groupBy(*MARKET_KEY).agg(F.count("*").alias("sharing"))
    allocated_df = skew_safe_join(
        positions, demand.join(position_counts, list(MARKET_KEY)), MARKET_KEY
    ).withColumns(
        {
            "demand_source": F.when(
                F.col("predicted_demand").isNull(), "default"
            ).otherwise("forecast"),
            "demand_units": F.coalesce("predicted_demand", _stock_on_hand()).cast(
                "long"
            ),
            "demand_days": F.coalesce("sharing", F.lit(1)) * DAYS_PER_MONTH,
        }
    )
    units = F.col("demand_units")
    days = F.col("demand_days")
    allocated_df = allocated_df.drop("predicted_demand", "sharing").withColumn(
        "daily_demand", units / days
    )
    return with_coverage(allocated_df, units, days, thresholds)


def explode_demand_bases(
    coverage: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Explode :func:`compute_forecast_coverage` rows and compute health per demand ``basis``: default and forecast."""
    demand_by_basis = {
        "default": (_stock_on_hand(), F.lit(DAYS_PER_MONTH)),
        "forecast": (F.col("demand_units"), F.col("demand_days")),
    }
    basis_structs = [
        F.struct(F.lit(basis).alias("basis"), units.alias("units"), days.alias("days"))
        for basis, (units, days) in demand_by_basis.items()
    ]
    exploded_df = coverage.select(
        *POSITION_KEY,
        "_region",
        "_country",
        "quantity",
        F.inline(F.array(*basis_structs))
    )
    return with_coverage(exploded_df, F.col("units"), F.col("days"), thresholds).drop(
        "units", "days"
    )


def _summary_measures() -> list[Column]:
    return [
        F.sum("quantity").alias("total_quantity"),
        F.sum("available_qty").alias("total_available"),
        F.sum("reserved_qty").alias("total_reserved"),
        mean_coverage_days().alias("avg_coverage_days"),
        F.min("coverage_days").alias("min_coverage_days"),
        F.max("coverage_days").alias("max_coverage_days"),
        F.count("*").alias("warehouse_count"),
        F.count_if(has_status(CRITICAL)).alias("critical_warehouses"),
        F.count_if(has_status(OVERSTOCKED)).alias("overstocked_warehouses"),
    ]


def _with_group_status(summary: DataFrame, thresholds: Thresholds) -> DataFrame:
    status = group_status(
        F.col("min_coverage_days"), F.col("avg_coverage_days"), thresholds
    )
    return summary.withColumn("region_stock_status", status)


def regional_summary(
    health: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Aggregate stock, coverage and status per market. ``critical_warehouses`` excludes out-of-stock warehouses."""
    return _with_group_status(
        health.groupBy(*MARKET_KEY).agg(*_summary_measures()), thresholds
    )


def aggregate_by_org_level(
    df: DataFrame, keys: list[str], measures: list[Column]
) -> DataFrame:
    """Aggregate by ``keys`` at each ``org_level`` (country, region and global) in a single shuffle."""
    grouping_sets = [[*keys, "_region", "_country"], [*keys, "_region"], keys]
    all_regions = F.grouping("_region") == 1
    all_countries = F.grouping("_country") == 1
    org_level = (
        F.when(all_regions, "global").when(all_countries, "region").otherwise("country")
    )
    aggregated_df = df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        org_level.alias("org_level"), *measures
    )
    leading_cols = [*keys, "org_level"]
    return aggregated_df.select(
        *leading_cols,
        *(name for name in aggregated_df.columns if name not in leading_cols)
    )


def build_org_rollup(
    health: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the regional summary measures per product at every org level, each directly from position rows."""
    return _with_group_status(
        aggregate_by_org_level(
            health, ["tenant_id", "product_sku"], _summary_measures()
        ),
        thresholds,
    )


@dataclass(frozen=True)
class GoldViews:
    """The three Gold views that serve dashboards and natural-language questions."""

    inventory_health: DataFrame
    regional_summary: DataFrame
    stock_risk: DataFrame

    @classmethod
    def of(
        cls, health: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
    ) -> "GoldViews":
        return cls(
            health,
            regional_summary(health, thresholds),
            health.filter(has_status(*RISK_STATUSES)),
        )
