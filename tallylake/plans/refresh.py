"""Periodic refresh pipeline from topics to Gold.

Stages exchange data only through persisted tables, and each completed stage checkpoints its report under
``runs/tenants/<tenant>/<run time>/``. Restarting the same run therefore skips the completed stages.
"""

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.times import to_utc
from tallylake.plans.bronze import Landing
from tallylake.plans.gold import (
    INVENTORY_HEALTH,
    REGIONAL_SUMMARY,
    STOCK_RISK,
    publish_views,
)
from tallylake.plans.run_reports import GoldReport, LayerReport, RefreshReport
from tallylake.plans.silver import rebuild_inventory, get_inventory_definition
from tallylake.sources import storage
from tallylake.sources.lake import BRONZE, GOLD, SILVER, Lake, TenantLake
from tallylake.sources.registry import Registry
from tallylake.sources.tables import create_local_df
from tallylake.sources.topics import Topics

log = logging.getLogger(__name__)

Report = TypeVar("Report", LayerReport, GoldReport)


@dataclass(frozen=True)
class RefreshRun:
    """A single refresh run. Failed stages are retried; if retries are exhausted, downstream stages do not run."""

    run_time: datetime
    topics: Topics
    registry: Registry
    retries: int = 1
    retry_pause_seconds: float = 0

    def run(self, lake: Lake) -> dict[str, RefreshReport]:
        """Refresh every tenant. One tenant's failure fails the run, but only after the others are done."""
        run_bronze = self.bronze(lake)
        return lake.each(
            lambda tenant: RefreshReport(
                run_bronze(tenant), self.silver(tenant), self.gold(tenant)
            )
        )

    def bronze(self, lake: Lake) -> Callable[[TenantLake], LayerReport]:
        """Return a function that runs the Bronze stage for a tenant. All tenants share a single read of the topics."""
        landing = Landing(lake.tenants, self.run_time, self.topics)
        return lambda tenant: self._once(
            tenant, BRONZE, LayerReport, lambda: landing.land(tenant)
        )

    def silver(self, tenant: TenantLake) -> LayerReport:
        definition = get_inventory_definition(tenant, self.registry)
        return self._once(
            tenant,
            SILVER,
            LayerReport,
            lambda: rebuild_inventory(tenant, self.run_time, definition),
        )

    def gold(self, tenant: TenantLake) -> GoldReport:
        return self._once(
            tenant, GOLD, GoldReport, lambda: publish_views(tenant, self.run_time)
        )

    def _once(
        self,
        tenant: TenantLake,
        stage: str,
        kind: type[Report],
        job: Callable[[], Report],
    ) -> Report:
        """Run a stage, or return its saved report if it has already completed in this run."""
        report_path = f"{tenant.folder('runs')}/{to_utc(self.run_time):%Y%m%dT%H%M%S}/{stage}.json"
        saved_report = storage.read_json(tenant.spark, report_path)
        if saved_report is not None:
            return kind(**saved_report)
        report = self._with_retries(job, f"The {stage} stage of {tenant.name}")
        storage.write_json(tenant.spark, report_path, asdict(report))
        return report

    def _with_retries(self, job: Callable[[], Report], label: str) -> Report:
        for _ in range(self.retries):
            try:
                return job()
            except Exception:
                log.exception("%s failed and will be tried again", label)
                time.sleep(self.retry_pause_seconds)
        return job()


def build_layer_counts(
    spark: SparkSession, reports: dict[str, RefreshReport]
) -> DataFrame:
    """Convert refresh reports to a DataFrame with one row per tenant."""
    metric_getters: dict[str, Callable[[RefreshReport], int]] = {
        "messages_read": lambda report: report.bronze.rows_read,
        "messages_landed": lambda report: report.bronze.rows_written,
        "bronze_rows": lambda report: report.silver.rows_read,
        "silver_rows": lambda report: report.silver.rows_written,
        "health_rows": lambda report: report.gold.rows_by_view.get(INVENTORY_HEALTH, 0),
        "summary_rows": lambda report: report.gold.rows_by_view.get(
            REGIONAL_SUMMARY, 0
        ),
        "risk_rows": lambda report: report.gold.rows_by_view.get(STOCK_RISK, 0),
        "critical_positions": lambda report: report.gold.critical_positions,
        "overstock_groups": lambda report: report.gold.overstock_groups,
        "total_quantity": lambda report: report.gold.total_quantity,
    }
    rows = [
        {
            "tenant_id": tenant,
            **{name: get_metric(report) for name, get_metric in metric_getters.items()},
        }
        for tenant, report in reports.items()
    ]
    return create_local_df(
        spark,
        rows,
        ", ".join(["tenant_id string", *(f"{name} bigint" for name in metric_getters)]),
    )
