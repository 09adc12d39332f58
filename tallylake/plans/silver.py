"""Silver layer: mapped, typed and validated objects, stored as one snapshot per run date with one row per key."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, functions as F

from tallylake.functions.payloads import topic_name
from tallylake.functions.times import timestamp_literal
from tallylake.operators.conform import get_candidate_versions
from tallylake.operators.keyed import union_all
from tallylake.operators.landing import READING_ORDER, build_bronze_readings
from tallylake.operators.mapping import get_current_objects
from tallylake.operators.positions import (
    QUANTITY_COLUMNS,
    diff_positions,
    get_current_positions,
    merge_positions,
)
from tallylake.plans.bronze import inventory_topic
from tallylake.plans.compaction import read_compacted
from tallylake.plans.raw import read_topic
from tallylake.plans.run_reports import LayerReport, counts
from tallylake.session import run_concurrently, materialize
from tallylake.sources.folders import Scope
from tallylake.sources.lake import (
    SILVER,
    Lake,
    Table,
    TenantLake,
    repartition_by_location,
    run_date,
)
from tallylake.sources.objects import (
    INVENTORY,
    POSITION_KEY,
    build_inventory_definition,
)
from tallylake.sources.registry import ObjectDefinition, Registry
from tallylake.sources.tables import Schema, create_empty_df
from tallylake.sources.topics import Topics

log = logging.getLogger(__name__)

SILVER_JOB = "silver_transform"

# Snapshot state while it is being overwritten with a merge result that has already been staged.
_MERGING = "merging"
_MERGE_AUDIT_COLUMNS = ("action", "previous_quantity")

# approx_top_k is exact up to this many distinct values, so per-country row counts can be collected during the write.
_COUNTRIES_PER_WRITE = 10_000


def get_silver_table(
    tenant: TenantLake, definition: ObjectDefinition = INVENTORY
) -> Table:
    return tenant.table(SILVER, definition.name)


def build_silver_inventory(
    readings: DataFrame, run_time: datetime, definition: ObjectDefinition = INVENTORY
) -> DataFrame:
    """Return the latest valid Bronze reading for each position, with Silver run metadata."""
    return get_current_positions(readings, definition=definition).withColumns(
        {
            "_silver_processed_at": timestamp_literal(run_time),
            "_silver_job": F.lit(SILVER_JOB),
            "_object_name": F.lit(definition.name.lower()),
        }
    )


def run_silver(
    lake: Lake, run_time: datetime, registry: Registry
) -> dict[str, LayerReport]:
    """Rebuild each tenant's Silver inventory using that tenant's mappings."""
    return lake.each(
        lambda tenant: rebuild_inventory(
            tenant, run_time, get_inventory_definition(tenant, registry)
        )
    )


def get_inventory_definition(
    tenant: TenantLake, registry: Registry
) -> ObjectDefinition:
    return build_inventory_definition(registry.definition(tenant.name, INVENTORY.name))


def load_shared_readings(
    tenant: TenantLake, definitions: Sequence[ObjectDefinition]
) -> DataFrame | None:
    """Scan the tenant's Bronze data once and materialize the candidate rows of all definitions for several rebuilds."""
    readings = read_compacted(tenant)
    return (
        None
        if readings is None
        else materialize(get_candidate_versions(readings, definitions, READING_ORDER))
    )


def rebuild_inventory(
    tenant: TenantLake,
    run_time: datetime,
    definition: ObjectDefinition,
    shared: DataFrame | None = None,
) -> LayerReport:
    """Rebuild and overwrite the run date's snapshot from the tenant's full Bronze history or its compacted copy.

    If ``shared`` is given, those rows are read and counted instead. They must come from a
    :func:`load_shared_readings` call that included this definition.
    """
    readings = read_compacted(tenant) if shared is None else shared
    table = get_silver_table(tenant)
    snapshot_date = run_date(run_time)
    observation = Observation()
    if readings is None:
        return LayerReport()
    positions = build_silver_inventory(
        readings.observe(observation, F.count("*").alias("rows")), run_time, definition
    )
    top_countries = F.expr(
        f"approx_top_k(_country, {_COUNTRIES_PER_WRITE}, {_COUNTRIES_PER_WRITE})"
    )
    write_metrics = table.replace(
        repartition_by_location(positions), snapshot_date, countries=top_countries
    )
    country_counts = dict(write_metrics["countries"])
    if (
        sum(country_counts.values()) != write_metrics["rows"]
        or len(country_counts) > _COUNTRIES_PER_WRITE / 2
    ):
        country_counts = dict(counts(table.read(Scope.on(snapshot_date)), "_country"))
    # Spark prunes empty stages from the plan along with their observed metrics, so fall back to count().
    report = LayerReport(
        observation.get["rows"] if write_metrics["rows"] else readings.count(),
        country_counts,
    )
    log.info("Silver of %s: %s", tenant.name, report)
    return report


def reprocess_inventory(
    tenant: TenantLake,
    run_time: datetime,
    definition: ObjectDefinition,
    shared: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the inventory with an updated definition and return the positions that changed."""
    schema = ", ".join(
        [
            *(f"{name} string" for name in POSITION_KEY),
            *(f"{name} int" for name in QUANTITY_COLUMNS),
        ]
    )

    def read_snapshot_or_empty() -> DataFrame:
        snapshot = get_silver_table(tenant).read_snapshot(run_date(run_time), schema)
        return create_empty_df(tenant.spark, schema) if snapshot is None else snapshot

    previous_snapshot = materialize(read_snapshot_or_empty())
    rebuild_inventory(tenant, run_time, definition, shared)
    return diff_positions(previous_snapshot, read_snapshot_or_empty())


def merge_inventory(
    tenant: TenantLake,
    run_time: datetime,
    topics: Topics,
    definition: ObjectDefinition = INVENTORY,
) -> DataFrame:
    """Upsert the inventory topic into the latest snapshot, bypassing Bronze, and write the result for the run date.

    Returns each position's ``action`` and ``previous_quantity``, which remain readable until the next merge.
    The result is fully staged before the snapshot is overwritten, so the next merge can recover an interrupted one.
    """
    table = get_silver_table(tenant)
    snapshot_date = run_date(run_time)
    staging_path = f"{tenant.folder('merges')}/inventory"

    def publish_snapshot(staged_df: DataFrame, target_date: date) -> None:
        table.replace(
            repartition_by_location(staged_df.drop(*_MERGE_AUDIT_COLUMNS)),
            target_date,
            state_meanwhile=_MERGING,
        )

    latest_date, state = table.latest_snapshot(date.max) or (None, None)
    if state == _MERGING:
        publish_snapshot(tenant.spark.read.parquet(staging_path), latest_date)

    readings = build_bronze_readings(
        topics.read([inventory_topic(tenant)]), timestamp_literal(run_time)
    )
    updates_df = build_silver_inventory(readings, run_time, definition)
    existing_df = table.read_snapshot(snapshot_date, updates_df.schema)
    merged_df = merge_positions(
        updates_df.limit(0) if existing_df is None else existing_df, updates_df
    )
    merged_df.write.mode("overwrite").parquet(staging_path)
    staged_df = tenant.spark.read.schema(merged_df.schema).parquet(staging_path)
    publish_snapshot(staged_df, snapshot_date)
    return staged_df.select(*POSITION_KEY, *_MERGE_AUDIT_COLUMNS)


def store_snapshots(
    lake: Lake, run_time: datetime, definition: ObjectDefinition, current_df: DataFrame
) -> None:
    """Split the conformed rows in ``current_df`` by tenant and overwrite each tenant's snapshot of the object."""
    lake.distribute(
        current_df,
        lambda tenant, df: get_silver_table(tenant, definition).replace(
            df, run_date(run_time)
        ),
    )


def read_snapshots(
    lake: Lake, run_time: datetime, definition: ObjectDefinition, schema: Schema
) -> DataFrame:
    """Read and union each tenant's latest snapshot of an object as of the run time."""
    return lake.gather(
        lambda tenant: get_silver_table(tenant, definition).read_snapshot(
            run_date(run_time), schema
        ),
        schema,
    )


class ConformedTable(NamedTuple):
    tenant: str
    definition: ObjectDefinition
    messages: DataFrame
    """The source messages used to build the table."""
    rows: DataFrame
    rows_written: int


def run_conform(
    lake: Lake, run_time: datetime, topics: Topics, registry: Registry
) -> list[ConformedTable]:
    """Build a typed table for each keyed object directly from all of its source topics.

    Tables are named ``<object>_conformed`` to keep them separate from the snapshots built from landed records.
    """

    def read_topic_messages(
        tenant: TenantLake, source: str, object_name: str
    ) -> DataFrame:
        return topics.read([topic_name(tenant.name, source, object_name)])

    return _conform(lake, run_time, registry, read_topic_messages)


def run_conform_from_raw(
    lake: Lake, run_time: datetime, registry: Registry
) -> list[ConformedTable]:
    """Build the :func:`run_conform` tables from the full raw layer, keeping each row's ``_landed_on`` date.

    Includes messages that have expired from their topics, even if their source was mapped after they landed.
    """
    tables = _conform(lake, run_time, registry, read_topic, ["_landed_on"])
    for table, rows_read in zip(
        tables,
        run_concurrently(lake.spark, lambda table: table.messages.count(), tables),
    ):
        log.info(
            "%s of %s: %d rows read, %d written",
            table.definition.name,
            table.tenant,
            rows_read,
            table.rows_written,
        )
    return tables


def _conform(
    lake: Lake,
    run_time: datetime,
    registry: Registry,
    read_messages: Callable[[TenantLake, str, str], DataFrame],
    passthrough_columns: Sequence[str] = (),
) -> list[ConformedTable]:
    def conform_object(job: tuple[str, ObjectDefinition]) -> ConformedTable:
        tenant = lake.tenant(job[0])
        definition = job[1]
        snapshot_date = run_date(run_time)
        messages = {
            source: read_messages(tenant, source, definition.name)
            for source in definition.mappings
        }
        current_df = get_current_objects(messages, definition, passthrough_columns)
        table = tenant.table(SILVER, f"{definition.name}_conformed")
        rows_written = table.replace(
            repartition_by_location(current_df), snapshot_date
        )["rows"]
        snapshot = (
            table.read(Scope.on(snapshot_date), current_df.schema)
            if rows_written
            else create_empty_df(lake.spark, current_df.schema)
        )
        return ConformedTable(
            tenant.name,
            definition,
            union_all(messages.values()),
            snapshot,
            rows_written,
        )

    jobs = [
        (tenant, definition)
        for tenant in lake.tenants
        for definition in registry.objects(tenant)
        if definition.keys and definition.mappings
    ]
    return run_concurrently(lake.spark, conform_object, jobs)
