"""Gold layer: the views that serve dashboards and questions. Each run fully overwrites them."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, functions as F

from tallylake.functions.columns import total
from tallylake.functions.coverage import (
    OVERSTOCKED,
    DEFAULT_THRESHOLDS,
    Thresholds,
    has_status,
)
from tallylake.functions.times import timestamp_literal, month_start
from tallylake.operators.health import (
    GoldViews,
    compute_forecast_coverage,
    inventory_health,
    compute_monthly_demand,
)
from tallylake.operators.positions import get_positions_as_of
from tallylake.operators.reports import is_critical, overstock_groups
from tallylake.plans.bronze import read_bronze
from tallylake.plans.run_reports import GoldReport
from tallylake.plans.silver import get_silver_table
from tallylake.session import run_concurrently, materialize
from tallylake.sources.folders import Scope
from tallylake.sources.lake import (
    GOLD,
    Lake,
    Table,
    TenantLake,
    repartition_by_location,
    run_date,
)
from tallylake.sources.objects import FORECAST
from tallylake.sources.tables import create_empty_df

log = logging.getLogger(__name__)

GOLD_JOB = "gold_aggregate"
INVENTORY_HEALTH, REGIONAL_SUMMARY, STOCK_RISK = VIEWS = (
    "inventory_health",
    "regional_summary",
    "stock_risk",
)
# Name prefix for the forecast-demand variant of a view.
FORECAST_PREFIX = "forecast_"

_FORECAST_SCHEMA = "tenant_id string, product_sku string, region string, country string, forecast_period string, predicted_demand int"


def run_gold(
    lake: Lake,
    run_time: datetime,
    views: Sequence[str] = VIEWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, GoldReport]:
    """Publish the Gold views for every tenant."""
    return lake.each(lambda tenant: publish_views(tenant, run_time, views, thresholds))


def publish_views(
    tenant: TenantLake,
    run_time: datetime,
    views: Sequence[str] = VIEWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> GoldReport:
    """Overwrite the views using only the latest Silver snapshot, to avoid double-counting stock."""
    positions = get_silver_table(tenant).read_snapshot(run_date(run_time))
    if positions is None:
        return GoldReport()
    tables = {view: tenant.table(GOLD, view) for view in views}
    return _publish(
        inventory_health(positions, thresholds), tables, run_time, thresholds
    )


def run_forecast_gold(
    lake: Lake,
    run_time: datetime,
    period: str,
    views: Sequence[str] = VIEWS,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, GoldReport]:
    """Publish views based on a month's demand forecast as ``forecast_<view>``, alongside the standard views.

    Uses the latest inventory and forecast snapshots. Stock without a forecast keeps the placeholder demand.
    """

    def publish_tenant(tenant: TenantLake) -> GoldReport:
        positions = get_silver_table(tenant).read_snapshot(run_date(run_time))
        if positions is None:
            return GoldReport()
        forecasts = get_silver_table(tenant, FORECAST).read_snapshot(
            run_date(run_time), _FORECAST_SCHEMA
        )
        demand = compute_monthly_demand(
            (
                create_empty_df(tenant.spark, _FORECAST_SCHEMA)
                if forecasts is None
                else forecasts
            ),
            period,
        )
        tables = {view: tenant.table(GOLD, FORECAST_PREFIX + view) for view in views}
        coverage = repartition_by_location(
            compute_forecast_coverage(positions, demand, thresholds)
        )
        return _publish(coverage, tables, run_time, thresholds)

    return lake.each(publish_tenant)


def run_monthly_gold(
    lake: Lake, periods: Sequence[str], thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> dict[str, dict[str, GoldReport]]:
    """Publish views for closed months (``yyyy-MM``) from the data landed by each month's end.

    Other months are left unchanged. Each tenant's Bronze data is read and shuffled once for all requested months.
    """

    def publish_tenant(tenant: TenantLake) -> dict[str, GoldReport]:
        readings = read_bronze(tenant)
        months = sorted(set(periods))
        if readings is None or not months:
            return {}
        snapshots = get_positions_as_of(
            readings, {period: month_start(period, 1) for period in months}
        )
        snapshots = materialize(
            repartition_by_location(snapshots), filed_by=["closing"]
        )
        tables = {view: tenant.table(GOLD, view).by_month() for view in VIEWS}

        def publish_month(period: str) -> GoldReport:
            health_df = inventory_health(
                snapshots.filter(F.col("closing") == period).drop("closing"), thresholds
            )
            return _publish(
                health_df,
                tables,
                month_start(period, 1),
                thresholds,
                month_start(period).date(),
            )

        # Publish sequentially, since concurrent writes to one table would share its staging directory.
        return {period: publish_month(period) for period in months}

    return lake.each(publish_tenant)


def _publish(
    health_df: DataFrame,
    tables: Mapping[str, Table],
    run_time: datetime,
    thresholds: Thresholds,
    month: date | None = None,
) -> GoldReport:
    """Write the views, computing health once: its write collects the metrics and the other views read it back."""
    metric_exprs = {
        "critical": F.count_if(is_critical()),
        "overstocked": F.count_if(has_status(OVERSTOCKED)),
        "quantity": total("quantity"),
    }
    spark, row_counts = health_df.sparkSession, {}
    if INVENTORY_HEALTH in tables:
        metrics = tables[INVENTORY_HEALTH].replace(health_df, month, **metric_exprs)
        row_counts[INVENTORY_HEALTH] = metrics["rows"]
        scope = Scope(year=month.year, month=month.month) if month else Scope()
        health_df = (
            tables[INVENTORY_HEALTH].read(scope, health_df.schema)
            if metrics["rows"]
            else health_df.limit(0)
        )
    else:
        metrics = dict(zip(metric_exprs, health_df.agg(*metric_exprs.values()).first()))

    gold_views = GoldViews.of(health_df, thresholds)
    lineage = {
        "_gold_processed_at": timestamp_literal(run_time),
        "_gold_job": F.lit(GOLD_JOB),
    }
    df_by_view = {
        REGIONAL_SUMMARY: repartition_by_location(
            gold_views.regional_summary
        ).withColumns(lineage),
        STOCK_RISK: gold_views.stock_risk,
    }
    requested_views = [view for view in df_by_view if view in tables]
    row_counts |= zip(
        requested_views,
        run_concurrently(
            spark,
            lambda view: tables[view].replace(df_by_view[view], month)["rows"],
            requested_views,
        ),
    )
    overstock_group_count = (
        overstock_groups(health_df).count() if metrics["overstocked"] else 0
    )
    report = GoldReport(
        row_counts, metrics["critical"], overstock_group_count, metrics["quantity"]
    )
    log.info(
        "Published %s: %s", ", ".join(table.path for table in tables.values()), report
    )
    return report


def publish_table(lake: Lake, name: str, df: DataFrame) -> DataFrame:
    """Overwrite the named Gold table for each tenant with its rows from ``df``, and return the stored data."""
    lake.distribute(
        df, lambda tenant, tenant_df: tenant.table(GOLD, name).replace(tenant_df)
    )
    return lake.gather(
        lambda tenant: tenant.table(GOLD, name).read(schema=df.schema), df.schema
    )
