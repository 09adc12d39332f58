"""Raw layer: store every message from every topic byte for byte, and quarantine invalid messages."""

import logging
from collections import Counter
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.payloads import topic_name, topic_part
from tallylake.operators.keyed import union_all
from tallylake.operators.landing import with_reject_reason
from tallylake.plans.run_reports import RawReport, counts
from tallylake.session import run_concurrently
from tallylake.sources.folders import PATH_TRAVERSAL_PATTERN, leaves_folder
from tallylake.sources.lake import (
    QUARANTINE,
    RAW,
    Lake,
    Table,
    TenantLake,
    materialize_by_tenant,
    read_tenant_partition,
    run_date,
)
from tallylake.sources.tables import create_empty_df
from tallylake.sources.topics import ENVELOPE_SCHEMA, Topics

log = logging.getLogger(__name__)

RAW_SCHEMA = f"{ENVELOPE_SCHEMA}, _reject_reason string, _landed_on date"
REJECTS = "rejects"
# Fallback directory for a missing or path-unsafe topic segment. Tenant segments have no dots, so none can collide.
UNNAMED_FOLDER = "no.name"


def topic_folder(segment: str) -> Column:
    """Return the directory name for the ``tenant``, ``source`` or ``object`` segment of a message's topic."""
    name = topic_part("topic", segment)
    return F.when(~name.rlike(PATH_TRAVERSAL_PATTERN), name).otherwise(UNNAMED_FOLDER)


def run_raw_landing(
    lake: Lake, run_time: datetime, topics: Topics
) -> dict[str, RawReport]:
    """Append each message to its tenant's raw table for the source and object, or to its rejects table if invalid.

    Topics are read and validated once, so the accepted and rejected counts sum to the number of messages read.
    """
    validated_df = with_reject_reason(topics.read()).withColumns(
        {
            "tenant_id": topic_folder("tenant"),
            "source": topic_folder("source"),
            "object": F.lower(topic_folder("object")),
            "_landed_on": F.lit(run_date(run_time)),
        }
    )
    partitioned_messages = materialize_by_tenant(validated_df, "source", "object")
    return lake.each(
        lambda tenant: _land_messages(
            tenant, run_time, read_tenant_partition(partitioned_messages, tenant)
        )
    )


def _land_messages(
    tenant: TenantLake, run_time: datetime, messages: DataFrame
) -> RawReport:
    reason_col = F.col("_reject_reason")
    accepted_counts = {}
    rejected_counts = Counter()
    df_by_table = {}
    for source, object_name, reason, count in counts(
        messages, "source", "object", "_reject_reason"
    ):
        if reason:
            rejected_counts[reason] += count
            df_by_table[tenant.table(QUARANTINE, REJECTS)] = messages.filter(
                reason_col.isNotNull()
            )
        else:
            accepted_counts[f"{source}.{object_name}"] = count
            matches_topic = (F.col("source") == source) & (
                F.col("object") == object_name
            )
            df_by_table[tenant.table(RAW, object_name, source)] = messages.filter(
                matches_topic & reason_col.isNull()
            )

    def append_messages(table: Table) -> None:
        table.append(
            df_by_table[table].drop("tenant_id", "source", "object"), run_date(run_time)
        )

    run_concurrently(tenant.spark, append_messages, df_by_table)
    report = RawReport(accepted_counts, dict(rejected_counts))
    log.info("Raw landing of %s: %s", tenant.name, report)
    return report


def read_all_messages(tenant: TenantLake) -> DataFrame | None:
    """Read all messages landed for the tenant, both accepted and rejected."""
    dfs = [
        df
        for layer in (RAW, QUARANTINE)
        if (df := tenant.scan(layer, schema=RAW_SCHEMA)) is not None
    ]
    return union_all(dfs) if dfs else None


def read_topic(tenant: TenantLake, source: str, object_name: str) -> DataFrame:
    """Read all messages landed from one of the tenant's topics, both accepted and rejected."""
    table_name, source_dir = (
        UNNAMED_FOLDER if leaves_folder(segment) else segment
        for segment in (object_name, source)
    )
    tables = (
        tenant.table(RAW, table_name, source_dir),
        tenant.table(QUARANTINE, REJECTS),
    )
    dfs = (table.read(schema=RAW_SCHEMA) for table in tables)
    messages = union_all(
        [
            create_empty_df(tenant.spark, RAW_SCHEMA),
            *(df for df in dfs if df is not None),
        ]
    )
    return messages.filter(
        F.col("topic") == topic_name(tenant.name, source, object_name)
    )
