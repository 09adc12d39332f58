"""Rankings and summary reports on position health."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.coverage import (
    CRITICAL,
    OUT_OF_STOCK,
    OVERSTOCKED,
    has_status,
    mean_coverage_days,
)
from tallylake.operators.health import compute_forecast_coverage
from tallylake.operators.keyed import (
    get_latest_per_key,
    top_n_per_group,
    top_n_with_group_size,
)
from tallylake.operators.landing import READING_ORDER
from tallylake.operators.ordered import row_number, apply_window_functions
from tallylake.operators.positions import (
    LOCATION_AND_QUANTITY_COLUMNS,
    get_current_positions,
)
from tallylake.session import materialize
from tallylake.sources.objects import POSITION_KEY

REPORT_ROWS = 10

_TENANT_KEYS = ("tenant_id",)


def is_critical() -> Column:
    """Return whether a position is critically low or out of stock."""
    return has_status(CRITICAL, OUT_OF_STOCK)


def critical_positions(
    health: DataFrame, per: Sequence[str] = _TENANT_KEYS
) -> DataFrame:
    """Return all critical positions with their ``urgency_rank``, partitioned by the ``per`` columns."""
    critical = health.filter(is_critical()).select(
        *per,
        "product_sku",
        "warehouse_code",
        "_country",
        "quantity",
        "coverage_days",
        "stock_status",
    )
    return apply_window_functions(
        critical,
        per,
        ["coverage_days", "product_sku", "warehouse_code"],
        urgency_rank=row_number(),
    )


def overstock_groups(health: DataFrame, per: Sequence[str] = _TENANT_KEYS) -> DataFrame:
    """Aggregate overstocked positions by product and region."""
    return (
        health.filter(has_status(OVERSTOCKED))
        .groupBy(*per, "product_sku", "_region")
        .agg(
            F.sum("quantity").alias("total_qty"),
            mean_coverage_days().alias("avg_coverage_days"),
            F.count("*").alias("warehouses"),
        )
    )


def _coverage_desc_key(coverage: Column) -> Column:
    """Build an ascending sort key that puts the highest coverage first and nulls last."""
    return F.coalesce(-coverage, F.lit(float("inf")))


def overstock_report(health: DataFrame, per: Sequence[str] = _TENANT_KEYS) -> DataFrame:
    """Return all overstock groups with their ``overstock_rank`` within ``per``, highest average coverage first."""
    order = [_coverage_desc_key(F.col("avg_coverage_days")), "product_sku", "_region"]
    return apply_window_functions(
        overstock_groups(health, per), per, order, overstock_rank=row_number()
    )


def build_risk_report(health: DataFrame, rows: int = REPORT_ROWS) -> DataFrame:
    """Return the top rows of each tenant's ``critical`` and ``overstock`` reports, with each report's total row count."""
    is_overstocked = has_status(OVERSTOCKED)
    # Each critical position forms its own group, so a single aggregation produces both reports.
    report_entries = (
        health.filter(is_critical() | is_overstocked)
        .groupBy(
            "tenant_id",
            F.when(is_overstocked, "overstock").otherwise("critical").alias("report"),
            "product_sku",
            F.when(is_overstocked, F.col("_region"))
            .otherwise(F.col("warehouse_code"))
            .alias("place"),
        )
        .agg(
            F.sum("quantity").alias("quantity"),
            mean_coverage_days().alias("coverage_days"),
        )
    )
    coverage = F.col("coverage_days")
    order = [
        F.when(F.col("report") == "critical", coverage).otherwise(
            _coverage_desc_key(coverage)
        ),
        "product_sku",
        "place",
    ]
    return top_n_with_group_size(
        materialize(report_entries), ["tenant_id", "report"], order, rows, "report_rows"
    ).select(
        "tenant_id",
        "report",
        "row_rank",
        "product_sku",
        "place",
        "quantity",
        "coverage_days",
        "report_rows",
    )


def status_counts(health: DataFrame, per: Sequence[str] = _TENANT_KEYS) -> DataFrame:
    """Count positions by stock status. Statuses with no positions are omitted."""
    return health.groupBy(*per, "stock_status").agg(F.count("*").alias("positions"))


def detect_status_changes(
    positions: DataFrame, new_readings: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return positions that are added or whose forecast-based status changes after applying ``new_readings``.

    Each market's demand is reallocated, so a position's status can change even if it has no new reading.
    """
    before = materialize(
        positions.select(*POSITION_KEY, *LOCATION_AND_QUANTITY_COLUMNS, *READING_ORDER)
    )
    after = get_latest_per_key(
        before.unionByName(
            get_current_positions(new_readings, LOCATION_AND_QUANTITY_COLUMNS)
        ),
        POSITION_KEY,
        READING_ORDER,
    )
    old, new = (
        compute_forecast_coverage(snapshot, demand).select(
            *POSITION_KEY,
            F.col("stock_status").alias(f"{prefix}_status"),
            F.col("quantity").alias(f"{prefix}_quantity"),
        )
        for prefix, snapshot in (("old", before), ("new", materialize(after)))
    )
    return (
        new.join(old, list(POSITION_KEY), "left")
        .filter(~F.col("new_status").eqNullSafe(F.col("old_status")))
        .select(
            *POSITION_KEY, "old_status", "new_status", "old_quantity", "new_quantity"
        )
    )


def lowest_coverage_products(
    health: DataFrame, rows: int = REPORT_ROWS, per: Sequence[str] = _TENANT_KEYS
) -> DataFrame:
    """Return the products with the lowest minimum coverage within ``per``, breaking ties by lowest mean coverage."""
    product_coverage = (
        health.groupBy(*per, "product_sku")
        .agg(
            F.min("coverage_days").alias("min_coverage_days"),
            mean_coverage_days().alias("avg_coverage_days"),
            F.count("*").alias("positions"),
        )
        .filter(F.col("min_coverage_days").isNotNull())
    )
    order = ["min_coverage_days", "avg_coverage_days", "product_sku"]
    return top_n_per_group(product_coverage, per, order, rows, "coverage_rank").select(
        *per,
        "coverage_rank",
        "product_sku",
        "min_coverage_days",
        "avg_coverage_days",
        "positions",
    )


def critical_by_country(
    health: DataFrame, per: Sequence[str] = _TENANT_KEYS
) -> DataFrame:
    """Dense-rank countries within ``per`` by their number of critical positions, highest first."""
    country_counts = health.groupBy(*per, "_country").agg(
        F.count("*").alias("positions"),
        F.count_if(is_critical()).alias("critical_positions"),
    )
    # A plain window is safe here because positions are already aggregated to one row per country.
    window = Window.partitionBy(*per).orderBy(F.desc("critical_positions"))
    return country_counts.withColumn("country_rank", F.dense_rank().over(window))
