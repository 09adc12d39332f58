"""Queries that build Silver tables for inventory, other business objects and tenant-defined objects."""

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallylake.functions.payloads import topic_name, topic_part
from tallylake.functions.times import timestamp_literal
from tallylake.operators.keyed import union_all
from tallylake.operators.landing import build_bronze_readings
from tallylake.operators.mapping import map_payloads, unpivot_fields, with_change_type
from tallylake.operators.positions import (
    LOCATION_AND_ALL_QUANTITY_COLUMNS,
    get_positions_with_defaults,
    reconcile_sources,
)
from tallylake.plans import silver
from tallylake.plans.bronze import land_records
from tallylake.plans.compaction import COMPACT_SCHEMA, compact_table, run_compaction
from tallylake.plans.raw import run_raw_landing, topic_folder
from tallylake.queries.inputs import (
    FIRST_LANDING,
    HISTORY_END,
    LATEST_LANDING,
    Inputs,
    create_lake_for_tenants,
    create_lake,
)
from tallylake.session import run_concurrently
from tallylake.sources.lake import Lake, TenantLake, collect_tenant_ids
from tallylake.sources.objects import (
    ERP,
    FORECAST,
    INVENTORY,
    POSITION_KEY,
    PRODUCT,
    PURCHASE_ORDER,
    SHIPMENT,
    WAREHOUSE,
    WMS,
    build_inventory_definition,
)
from tallylake.sources.registry import (
    ObjectDefinition,
    Registry,
    group_tenants_by_definition,
)
from tallylake.sources.tables import create_empty_df

_INVENTORY_FIELDS = (
    "product_sku string, warehouse_code string, quantity int, reserved_qty int, available_qty int, "
    "last_counted timestamp"
)
_SILVER_INVENTORY_SCHEMA = (
    f"tenant_id string, {_INVENTORY_FIELDS}, _source_system string, _tenant_id string, _region string, "
    "_country string, _extracted_at string, _batch_id string, _landed_at timestamp, _job_name string, "
    "_silver_processed_at timestamp, _silver_job string, _object_name string"
)
_MAPPED_MESSAGES_SCHEMA = f"tenant_id string, msg_partition int, msg_offset bigint, {_INVENTORY_FIELDS}, extracted_at timestamp"
_OBJECT_FIELDS_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, field_name string, tenant_id string, object_name string, "
    "text_value string, int_value int, float_value float, time_value timestamp, bool_value boolean"
)
_CHANGES_SCHEMA = (
    "tenant_id string, product_sku string, warehouse_code string, change string, old_quantity int, "
    "new_quantity int, old_reserved_qty int, new_reserved_qty int, old_available_qty int, new_available_qty int"
)
_LINEAGE_COLUMN_ALIASES = {
    "_topic": "topic",
    "_partition": "msg_partition",
    "_offset": "msg_offset",
    "_extracted_time": "extracted_at",
}


def create_silver_lake(inputs: Inputs, *extra_tenant_dfs: DataFrame) -> Lake:
    """Create a lake seeded with the Silver inventory snapshot as of ``HISTORY_END``."""
    lake = create_lake(inputs.readings(), *extra_tenant_dfs)
    silver.store_snapshots(
        lake,
        HISTORY_END,
        INVENTORY,
        silver.build_silver_inventory(inputs.readings(), HISTORY_END),
    )
    return lake


def create_bronze_lake(inputs: Inputs, *extra_tenant_dfs: DataFrame) -> Lake:
    """Create a lake whose Bronze layer is seeded with the historical stock readings."""
    lake = create_lake(inputs.readings(), *extra_tenant_dfs)
    land_records(lake, HISTORY_END, INVENTORY, ERP, inputs.readings())
    return lake


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the Silver inventory from all Bronze data using each tenant's mappings, and read it back."""
    inputs = Inputs(spark, data_dir)
    lake = create_bronze_lake(inputs)
    silver.run_silver(lake, HISTORY_END, inputs.registry())
    return silver.read_snapshots(lake, HISTORY_END, INVENTORY, _SILVER_INVENTORY_SCHEMA)


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back a compacted copy of Bronze, deduplicated by message so Silver scans less data."""
    lake = create_bronze_lake(Inputs(spark, data_dir))
    run_compaction(lake)
    return lake.gather(
        lambda tenant: compact_table(tenant).read(schema=COMPACT_SCHEMA), COMPACT_SCHEMA
    )


def default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver inventory with missing fields filled from each tenant's defaults."""
    inputs = Inputs(spark, data_dir)
    registry = inputs.registry()
    definitions = {
        tenant: build_inventory_definition(registry.definition(tenant, INVENTORY.name))
        for tenant in registry.tenants
    }
    return get_positions_with_defaults(inputs.readings(), definitions)


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new messages into the Silver inventory and return each position with its merge action."""
    inputs = Inputs(spark, data_dir)
    lake = create_silver_lake(inputs, inputs.senders())
    actions = lake.gather(
        lambda tenant: silver.merge_inventory(tenant, LATEST_LANDING, inputs.topics()),
        "tenant_id string, product_sku string, warehouse_code string, action string, previous_quantity int",
    )
    merged_df = silver.read_snapshots(
        lake,
        LATEST_LANDING,
        INVENTORY,
        f"{_SILVER_INVENTORY_SCHEMA}, extracted_at timestamp",
    )
    return merged_df.join(actions, list(POSITION_KEY)).select(
        *POSITION_KEY,
        "action",
        *LOCATION_AND_ALL_QUANTITY_COLUMNS,
        "extracted_at",
        "previous_quantity",
    )


def silver_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions that change when ``reserved_qty`` is required and ``available_qty`` is always derived."""
    lake = create_bronze_lake(Inputs(spark, data_dir))
    strict_definition = INVENTORY.with_field(
        "reserved_qty", required=True
    ).without_mappings_to("available_qty")

    def rebuild_and_diff(tenant: TenantLake) -> DataFrame:
        shared_readings = silver.load_shared_readings(
            tenant, [INVENTORY, strict_definition]
        )
        silver.rebuild_inventory(tenant, HISTORY_END, INVENTORY, shared_readings)
        return silver.reprocess_inventory(
            tenant, HISTORY_END, strict_definition, shared_readings
        )

    return lake.gather(rebuild_and_diff, _CHANGES_SCHEMA)


def mapping_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map WMS stock messages to the Inventory schema using each tenant's mappings and transforms."""
    inputs = Inputs(spark, data_dir)
    registry = inputs.registry()
    topics = inputs.topics()
    definitions = {
        tenant: replace(
            INVENTORY, mappings=registry.definition(tenant, INVENTORY.name).mappings
        )
        for tenant in collect_tenant_ids(inputs.senders(WMS))
    }

    def map_topics(tenant_group: tuple[ObjectDefinition, list[str]]) -> DataFrame:
        definition, tenants = tenant_group
        messages = topics.read(
            [topic_name(tenant, WMS, INVENTORY.name) for tenant in tenants]
        )
        mapped_df = map_payloads(messages, definition, WMS).withColumnsRenamed(
            _LINEAGE_COLUMN_ALIASES
        )
        return mapped_df.withColumn("tenant_id", topic_part("topic", "tenant")).drop(
            "topic"
        )

    mapped_dfs = run_concurrently(
        spark, map_topics, group_tenants_by_definition(definitions)
    )
    return union_all([create_empty_df(spark, _MAPPED_MESSAGES_SCHEMA), *mapped_dfs])


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each position's latest quantity between the ERP and WMS feeds."""
    readings = build_bronze_readings(
        Inputs(spark, data_dir).topics().read(), timestamp_literal(LATEST_LANDING)
    )
    return reconcile_sources(readings, mapping_transform(spark, data_dir))


def conform_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Silver table for each declared object using only registry metadata, and unpivot to one row per field."""
    inputs = Inputs(spark, data_dir)
    registry = inputs.registry()
    tables = silver.run_conform(
        create_lake_for_tenants(spark, registry.tenants),
        LATEST_LANDING,
        inputs.topics(),
        registry,
    )
    return _unpivot_tables(spark, tables, _OBJECT_FIELDS_SCHEMA)


def conform_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all objects from the raw layer on two days and return the second day's fields with their change type.

    On day one, only the ERP is mapped. By day two, all sources are mapped and the first day's messages have expired.
    """
    inputs = Inputs(spark, data_dir)
    topics = inputs.topics()
    mappings = inputs.table("source_mappings")
    lake = create_lake(topics.read().select(topic_folder("tenant").alias("tenant_id")))

    run_raw_landing(lake, FIRST_LANDING, replace(topics, sent_before=FIRST_LANDING))
    erp_registry = Registry.load(
        inputs.table("object_fields"), mappings.filter(F.col("source_system") == ERP)
    )
    first_run_tables = silver.run_conform_from_raw(lake, FIRST_LANDING, erp_registry)
    previous_snapshots = {
        (table.tenant, table.definition.name): table.rows for table in first_run_tables
    }

    def add_change_type(table: silver.ConformedTable) -> silver.ConformedTable:
        previous_snapshot = previous_snapshots.get(
            (table.tenant, table.definition.name), table.rows.limit(0)
        )
        return table._replace(
            rows=with_change_type(table.rows, previous_snapshot, table.definition)
        )

    run_raw_landing(lake, LATEST_LANDING, replace(topics, retained_since=FIRST_LANDING))
    second_run_tables = map(
        add_change_type,
        silver.run_conform_from_raw(lake, LATEST_LANDING, inputs.registry()),
    )
    return _unpivot_tables(
        spark,
        second_run_tables,
        f"{_OBJECT_FIELDS_SCHEMA}, landed_on date, change string",
        "_landed_on",
        "_change",
    )


def _unpivot_tables(
    spark: SparkSession,
    tables: Iterable[silver.ConformedTable],
    schema: str,
    *carried: str,
) -> DataFrame:
    def unpivot_table(table: silver.ConformedTable) -> DataFrame:
        fields = unpivot_fields(table.rows, table.definition, carried).withColumn(
            "tenant_id", F.lit(table.tenant)
        )
        return fields.withColumnsRenamed(
            _LINEAGE_COLUMN_ALIASES | {name: name.lstrip("_") for name in carried}
        )

    return union_all(
        [
            create_empty_df(spark, schema),
            *run_concurrently(spark, unpivot_table, tables),
        ]
    ).drop("extracted_at")


def _write_and_read_snapshots(
    changelog_df: DataFrame,
    definition: ObjectDefinition,
    current_df: DataFrame,
    *extra_columns: str,
) -> DataFrame:
    """Write an object's current rows as per-tenant snapshots and read back its fields plus ``extra_columns``."""
    lake = create_lake(changelog_df)
    silver.store_snapshots(lake, HISTORY_END, definition, current_df)
    projected_df = current_df.select(
        "tenant_id", *definition.field_names, *extra_columns
    )
    return silver.read_snapshots(lake, HISTORY_END, definition, projected_df.schema)


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed product catalog, with one current row per product."""
    inputs = Inputs(spark, data_dir)
    return _write_and_read_snapshots(
        inputs.table("product_records"), PRODUCT, inputs.products(), "record_id"
    )


def silver_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current row for each warehouse, using the object definition's field names."""
    inputs = Inputs(spark, data_dir)
    return _write_and_read_snapshots(
        inputs.table("warehouse_records"), WAREHOUSE, inputs.warehouses(), "record_id"
    )


def silver_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each shipment."""
    inputs = Inputs(spark, data_dir)
    return _write_and_read_snapshots(
        inputs.table("shipment_records"),
        SHIPMENT,
        inputs.shipments(),
        "is_open",
        "record_id",
    )


def silver_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each purchase order, with its order and receipt timestamps."""
    inputs = Inputs(spark, data_dir)
    lifecycle_columns = ("is_open", "ordered_at", "received_at")
    return _write_and_read_snapshots(
        inputs.table("purchase_order_records"),
        PURCHASE_ORDER,
        inputs.orders(),
        *lifecycle_columns,
    )


def silver_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current forecast per product, location and month."""
    inputs = Inputs(spark, data_dir)
    return _write_and_read_snapshots(
        inputs.table("forecast_records"), FORECAST, inputs.forecasts(), "record_id"
    )
