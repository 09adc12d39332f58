"""Queries that publish the Gold views, refresh the lake end to end, and serve the views to a dashboard."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.functions.columns import total
from tallylake.operators.keyed import union_all
from tallylake.operators.valuation import (
    PRODUCT_DETAILS,
    WAREHOUSE_DETAILS,
    with_master_data,
)
from tallylake.plans.bronze import read_bronze
from tallylake.plans.gold import (
    FORECAST_PREFIX,
    INVENTORY_HEALTH,
    REGIONAL_SUMMARY,
    STOCK_RISK,
    VIEWS,
    publish_table,
    run_forecast_gold,
    run_gold,
    run_monthly_gold,
)
from tallylake.plans.refresh import RefreshRun, build_layer_counts
from tallylake.plans.serve import (
    DISPLAY_COLUMNS,
    VIEW_SCHEMAS,
    Filters,
    get_dashboard_page,
    read_view_across_tenants,
    read_month,
)
from tallylake.plans.silver import read_snapshots, run_silver, store_snapshots
from tallylake.queries.inputs import (
    CLOSED_PERIODS,
    FIRST_LANDING,
    HISTORY_END,
    LATEST_LANDING,
    PLANNED_PERIOD,
    Inputs,
    create_lake,
)
from tallylake.queries.silver import create_bronze_lake, create_silver_lake
from tallylake.session import run_concurrently
from tallylake.sources.folders import Scope
from tallylake.sources.lake import Lake, TenantLake
from tallylake.sources.objects import FORECAST, INVENTORY, POSITION_KEY
from tallylake.sources.tables import create_empty_df

log = logging.getLogger(__name__)

_COMBINED_VIEW_SCHEMA = (
    "tenant_id string, view_name string, product_sku string, warehouse_code string, _region string, _country string, "
    "quantity bigint, reserved_qty bigint, available_qty bigint, demand_source string, daily_demand double, "
    "coverage_days double, stock_status string, risk_flag boolean, min_coverage_days double, "
    "max_coverage_days double, warehouse_count bigint, critical_warehouses bigint, overstocked_warehouses bigint"
)
# Maps regional summary columns to their position-level equivalents.
_SUMMARY_TO_POSITION_COLUMNS = {
    "total_quantity": "quantity",
    "total_reserved": "reserved_qty",
    "total_available": "available_qty",
    "avg_coverage_days": "coverage_days",
    "region_stock_status": "stock_status",
}


def create_gold_lake(inputs: Inputs, views: Sequence[str] = VIEWS) -> Lake:
    """Create a lake and publish the given Gold views from the Silver inventory."""
    lake = create_silver_lake(inputs)
    run_gold(lake, HISTORY_END, views)
    return lake


def gold_inventory_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job and read back each position's demand, coverage, status and risk flag."""
    return read_view_across_tenants(
        create_gold_lake(Inputs(spark, data_dir)), INVENTORY_HEALTH
    )


def gold_regional_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back stock, coverage and status per region, country and product."""
    return read_view_across_tenants(
        create_gold_lake(Inputs(spark, data_dir), [REGIONAL_SUMMARY]), REGIONAL_SUMMARY
    )


def gold_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back the positions that are out of stock, critical or overstocked."""
    return read_view_across_tenants(
        create_gold_lake(Inputs(spark, data_dir), [STOCK_RISK]), STOCK_RISK
    )


def create_forecast_gold_lake(inputs: Inputs, views: Sequence[str] = VIEWS) -> Lake:
    """Create a lake and publish the given Gold views using next month's demand forecast."""
    lake = create_silver_lake(inputs)
    store_snapshots(lake, HISTORY_END, FORECAST, inputs.forecasts())
    run_forecast_gold(lake, HISTORY_END, PLANNED_PERIOD, views)
    return lake


def gold_forecast_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the three forecast-based views, which surface low stock and overstock, and return their union."""
    lake = create_forecast_gold_lake(Inputs(spark, data_dir))
    empty_df = create_empty_df(spark, _COMBINED_VIEW_SCHEMA)
    view_dfs = (
        read_view_across_tenants(lake, FORECAST_PREFIX + view).withColumn(
            "view_name", F.lit(view)
        )
        for view in VIEWS
    )
    return union_all(
        [
            empty_df,
            *(df.withColumnsRenamed(_SUMMARY_TO_POSITION_COLUMNS) for df in view_dfs),
        ]
    ).select(empty_df.columns)


def gold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill Gold as of the end of each closed month and read back each month's inventory health by date."""
    lake = create_bronze_lake(Inputs(spark, data_dir))
    run_monthly_gold(lake, CLOSED_PERIODS)

    def read_monthly_health(period: str) -> DataFrame:
        scope = Scope(None, None, *period.split("-"))
        health_df = lake.gather(
            lambda tenant: read_month(tenant, INVENTORY_HEALTH, scope),
            VIEW_SCHEMAS[INVENTORY_HEALTH],
        )
        period_columns = [
            F.lit(scope.year).alias("gold_year"),
            F.lit(scope.month).alias("gold_month"),
        ]
        return health_df.select(
            "tenant_id",
            *period_columns,
            F.lower("_region").alias("region"),
            *health_df.columns[1:]
        )

    return union_all(run_concurrently(spark, read_monthly_health, CLOSED_PERIODS))


def dimension_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and read back inventory health enriched with warehouse and product attributes."""
    inputs = Inputs(spark, data_dir)
    enriched_df = with_master_data(
        inputs.health(),
        inputs.warehouses(WAREHOUSE_DETAILS),
        inputs.products(PRODUCT_DETAILS),
    )
    view_df = enriched_df.select(
        *POSITION_KEY,
        "_country",
        "quantity",
        "stock_status",
        *WAREHOUSE_DETAILS,
        *PRODUCT_DETAILS
    )
    return publish_table(create_lake(inputs.readings()), "inventory_enriched", view_df)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a topic-to-Gold refresh on a lake seeded with historical readings and return row counts per layer."""
    inputs = Inputs(spark, data_dir)
    lake = create_bronze_lake(inputs, inputs.senders())
    return build_layer_counts(
        spark, RefreshRun(LATEST_LANDING, inputs.topics(), inputs.registry()).run(lake)
    )


def refresh_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily refreshes, interrupting and resuming the second, and return counts per layer and location."""
    inputs = Inputs(spark, data_dir)
    lake = create_lake(inputs.senders())
    topics = inputs.topics()
    registry = inputs.registry()
    RefreshRun(FIRST_LANDING, replace(topics, sent_before=FIRST_LANDING), registry).run(
        lake
    )

    # Simulate a failure after Bronze completes and Silver is written, but before Silver is marked complete.
    second_run = RefreshRun(LATEST_LANDING, topics, registry)
    lake.each(second_run.bronze(lake))
    run_silver(lake, LATEST_LANDING, registry)
    second_run.run(lake)

    location_schema = "tenant_id string, _region string, _country string"
    one = F.lit(1)
    gold_df = read_view_across_tenants(lake, INVENTORY_HEALTH)
    metrics = {
        "bronze_rows": (lake.gather(read_bronze, location_schema), one),
        "silver_first": (
            read_snapshots(lake, FIRST_LANDING, INVENTORY, location_schema),
            one,
        ),
        "silver_second": (
            read_snapshots(lake, LATEST_LANDING, INVENTORY, location_schema),
            one,
        ),
        "gold_positions": (gold_df, one),
        "gold_quantity": (gold_df, F.col("quantity")),
    }
    group_keys = ["tenant_id", "_region", "_country"]
    metrics_df = union_all(
        df.select(*group_keys, value.alias(name))
        for name, (df, value) in metrics.items()
    )
    return metrics_df.groupBy(*group_keys).agg(
        *(total(name).alias(name) for name in metrics)
    )


def _serve_view(inputs: Inputs, view: str, filters: Filters) -> DataFrame:
    def get_page_records(tenant: TenantLake) -> DataFrame:
        page = get_dashboard_page(tenant, view, filters)
        log.info("Served %d records of %s to %s", page.count, view, tenant.name)
        return page.records

    empty_page_df = create_empty_df(inputs.spark, VIEW_SCHEMAS[view]).select(
        "tenant_id", *DISPLAY_COLUMNS[view]
    )
    return create_gold_lake(inputs, [view]).gather(
        get_page_records, empty_page_df.schema
    )


def serve_health_by_country(
    spark: SparkSession, data_dir: str, country: str = "velmark"
) -> DataFrame:
    """Return the inventory health dashboard page for one country."""
    return _serve_view(Inputs(spark, data_dir), INVENTORY_HEALTH, {"country": country})


def serve_summary_by_region(
    spark: SparkSession, data_dir: str, region: str = "westreach"
) -> DataFrame:
    """Return the regional summary dashboard page for one region."""
    return _serve_view(Inputs(spark, data_dir), REGIONAL_SUMMARY, {"region": region})


def serve_stock_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard page for all at-risk positions."""
    return _serve_view(Inputs(spark, data_dir), STOCK_RISK, {})
