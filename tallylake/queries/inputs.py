"""Input tables, derived DataFrames and reference dates used by the built-in queries."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallylake.functions.payloads import topic_part
from tallylake.functions.times import utc
from tallylake.operators.conform import (
    get_current_purchase_orders,
    get_current_shipments,
    get_latest_versions,
)
from tallylake.operators.health import (
    compute_forecast_coverage,
    inventory_health,
    compute_market_demand,
)
from tallylake.operators.keyed import union_all
from tallylake.operators.landing import is_inventory_topic
from tallylake.operators.positions import (
    LOCATION_AND_QUANTITY_COLUMNS,
    get_current_positions,
)
from tallylake.session import new_scratch_path
from tallylake.sources.lake import Lake, collect_tenant_ids, filter_path_safe_tenants
from tallylake.sources.objects import ERP, FORECAST, PRODUCT, WAREHOUSE
from tallylake.sources.registry import Registry
from tallylake.sources.tables import read_table, table_path
from tallylake.sources.topics import ArchivedTopics

# The months covered by the stock history, followed by the planning month.
CLOSED_PERIODS = ("2026-02", "2026-03", "2026-04", "2026-05")
PLANNED_PERIOD = "2026-06"
# Run times of the final historical load and the two daily runs that ingest later messages.
HISTORY_END = utc(2026, 6, 1)
FIRST_LANDING = utc(2026, 6, 2)
LATEST_LANDING = utc(2026, 6, 3)


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def readings(self) -> DataFrame:
        return self.table("stock_readings")

    def topics(self) -> ArchivedTopics:
        return ArchivedTopics(self.spark, table_path(self.data_dir, "topic_messages"))

    def senders(self, source: str = ERP) -> DataFrame:
        """Return the ``tenant_id`` of each inventory message from the given source system."""
        messages = self.topics().read().filter(is_inventory_topic(source))
        return messages.select(topic_part("topic", "tenant").alias("tenant_id"))

    def registry(self) -> Registry:
        return Registry.load(self.table("object_fields"), self.table("source_mappings"))

    def positions(
        self, columns: Sequence[str] = LOCATION_AND_QUANTITY_COLUMNS
    ) -> DataFrame:
        return get_current_positions(self.readings(), columns)

    def health(
        self, columns: Sequence[str] = LOCATION_AND_QUANTITY_COLUMNS
    ) -> DataFrame:
        return inventory_health(self.positions(columns))

    def demand(self) -> DataFrame:
        return compute_market_demand(self.table("forecast_records"), PLANNED_PERIOD)

    def coverage(
        self, columns: Sequence[str] = LOCATION_AND_QUANTITY_COLUMNS
    ) -> DataFrame:
        return compute_forecast_coverage(self.positions(columns), self.demand())

    def products(self, columns: Sequence[str] | None = None) -> DataFrame:
        return get_latest_versions(
            self.table("product_records"), PRODUCT, columns=columns
        )

    def warehouses(self, columns: Sequence[str] | None = None) -> DataFrame:
        return get_latest_versions(
            self.table("warehouse_records"), WAREHOUSE, columns=columns
        )

    def forecasts(self, columns: Sequence[str] | None = None) -> DataFrame:
        return get_latest_versions(
            self.table("forecast_records"), FORECAST, columns=columns
        )

    def shipments(self) -> DataFrame:
        return get_current_shipments(self.table("shipment_records"))

    def orders(self) -> DataFrame:
        return get_current_purchase_orders(self.table("purchase_order_records"))


def create_lake(*dfs: DataFrame) -> Lake:
    """Create an empty lake for the tenants found in the given DataFrames."""
    return create_lake_for_tenants(
        dfs[0].sparkSession,
        collect_tenant_ids(union_all(df.select("tenant_id") for df in dfs)),
    )


def create_lake_for_tenants(spark: SparkSession, tenants: Sequence[str]) -> Lake:
    return Lake(
        spark, new_scratch_path(spark, "lake"), filter_path_safe_tenants(tenants)
    )
