"""Streaming ingestion jobs: Bronze landing, deduplication and feed monitoring.

None of them uses a watermark, because sources resend and backfill weeks later and late data must not be dropped.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallylake.functions.parsing import parse_time
from tallylake.functions.times import (
    elapsed,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from tallylake.operators.landing import build_bronze_readings
from tallylake.operators.quality import EXTRACTION_INTERVAL
from tallylake.plans.bronze import bronze_table, inventory_topic, read_bronze
from tallylake.session import portable
from tallylake.sources.folders import date_partition_columns, location_partition_columns
from tallylake.sources.lake import TenantLake
from tallylake.sources.topics import Topics
from tallylake.streaming.stored import (
    AppendTable,
    StreamJob,
    create_checkpointed_writer,
)

_DEDUP_KEY = ["topic", "payload_sha256"]


def landing_stream(tenant: TenantLake, topics: Topics) -> StreamJob:
    """Ingest the tenant's inventory messages into Bronze exactly once, partitioned by location and processing date."""
    table = bronze_table(tenant)
    if not table.is_streamed() and read_bronze(tenant) is not None:
        raise ValueError(
            f"{table.path} was landed in batches, whose files a stream's log would hide"
        )
    partition_columns = location_partition_columns() | date_partition_columns(
        utc_date("_landed_at")
    )
    bronze_df = build_bronze_readings(
        topics.stream([inventory_topic(tenant)]), F.current_timestamp()
    ).withColumns(partition_columns)
    writer = create_checkpointed_writer(
        bronze_df, f"{tenant.folder('streams')}/landing"
    ).partitionBy(*partition_columns)
    return StreamJob(
        writer.format("parquet").option("path", table.path),
        AppendTable(tenant.spark, table.path, bronze_df.schema),
    )


def deduplicate_payloads(messages: DataFrame, folder: str) -> StreamJob:
    """Deduplicate messages by topic and payload. The state store holds payload hashes rather than payloads.

    Each Arrow batch is deduplicated statelessly before the shuffle, so a producer stuck in a retry loop
    cannot overload a single task.
    """
    hashed_df = messages.where(F.col("msg_value").isNotNull()).withColumns(
        {
            "payload_sha256": F.sha2("msg_value", 256),
            "payload_bytes": F.length("msg_value"),
        }
    )
    return StreamJob.appending(
        hashed_df.mapInArrow(
            _deduplicate_within_batches, hashed_df.schema
        ).dropDuplicates(_DEDUP_KEY),
        folder,
    )


@portable
def _deduplicate_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(
            ~batch.select(_DEDUP_KEY).to_pandas().duplicated().to_numpy()
        )


def feed_windows(
    messages: DataFrame, folder: str, length: timedelta = EXTRACTION_INTERVAL
) -> StreamJob:
    """Count inventory messages per tenant, country and extraction-time window. Late messages update their window."""
    keys = ("tenant_id", "_country", "window_start")
    counts = (
        build_bronze_readings(messages, landed_at=F.col("msg_time"))
        .withColumn("extracted_at", parse_time(F.col("_extracted_at")))
        .where(F.col("extracted_at").isNotNull())
        .withColumn(
            "window_start",
            time_bucket_start(time_bucket_index("extracted_at", length), length),
        )
        .groupBy(*keys)
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("labst").isNull()).alias("null_quantity"),
            F.count_if(F.col("labst") <= 0).alias("empty_stock"),
            F.count_if(elapsed("extracted_at", "_landed_at", length) > 1).alias(
                "late_messages"
            ),
        )
    )
    return StreamJob.upserting(counts, keys, folder)
