"""Data quality checks for the source feeds and the layers derived from them."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from tallylake.functions.columns import total
from tallylake.functions.parsing import parse_time
from tallylake.functions.payloads import (
    field_texts,
    json_kind,
    parse_quoted_fields,
    topic_part,
)
from tallylake.functions.times import (
    DAY,
    HOUR,
    elapsed,
    timestamp_literal,
    time_bucket_index,
    time_bucket_start,
    utc_date,
)
from tallylake.operators.keyed import (
    skew_safe_join,
    union_all,
    with_column_evaluated_once,
)
from tallylake.operators.landing import is_inventory_topic
from tallylake.operators.ordered import OrderedGroups, running_max
from tallylake.session import materialize
from tallylake.sources.objects import POSITION_KEY

# Interval between the ERP's stock extraction runs.
EXTRACTION_INTERVAL = 6 * HOUR

# JSON value type -> name of its count column.
_JSON_TYPE_COUNT_COLUMNS = {
    "string": "strings",
    "number": "numbers",
    "boolean": "booleans",
    "nested": "nested",
    "null": "nulls",
}

# Foreign key column -> the master table it references.
_MASTER_TABLE_BY_COLUMN = {
    "product_sku": "product",
    "warehouse_code": "warehouse",
    "origin_warehouse": "warehouse",
    "destination_warehouse": "warehouse",
}


def detect_schema_drift(messages: DataFrame, source_mappings: DataFrame) -> DataFrame:
    """Count the JSON value types per topic and field, and report whether each field is mapped in the registry."""
    # Append a null sentinel field to every object so that the same pass also counts objects per topic.
    sentinel = F.lit(None).cast("struct<key: string, value: string>")
    field_counts = materialize(
        with_column_evaluated_once(
            messages, "fields", parse_quoted_fields(F.col("msg_value"))
        )
        .select("topic", F.inline(F.array_append("fields", sentinel)))
        .withColumn("kind", json_kind(F.col("value")))
        .groupBy("topic", F.substr("key", F.lit(2)).alias("field_name"))
        .agg(
            F.count("*").alias("sent"),
            *(
                F.count_if(F.col("kind") == json_type).alias(name)
                for json_type, name in _JSON_TYPE_COUNT_COLUMNS.items()
            ),
        )
    )
    field_name = F.col("field_name")
    object_counts = field_counts.filter(field_name.isNull()).select(
        "topic", F.col("sent").alias("objects")
    )
    mapped_fields = source_mappings.select(
        F.concat_ws(".", "tenant_id", "source_system", F.lower("object_name")).alias(
            "topic"
        ),
        F.col("source_field").alias("field_name"),
        F.lit(True).alias("is_mapped"),
    ).distinct()
    fields = (
        field_counts.filter(field_name.isNotNull())
        .join(mapped_fields, ["topic", "field_name"], "full")
        .fillna(0)
    )
    state = (
        F.when(F.col("sent") == 0, "absent")
        .when(F.col("is_mapped"), "mapped")
        .when(field_name.startswith("_"), "tag")
        .otherwise("unmapped")
    )
    missing_count = F.col("objects") - F.col("sent")
    return skew_safe_join(fields, object_counts, ["topic"], "inner").select(
        "topic",
        field_name,
        state.alias("state"),
        *_JSON_TYPE_COUNT_COLUMNS.values(),
        missing_count.alias("missing"),
    )


def count_rule_violations(readings: DataFrame) -> DataFrame:
    """Count the Bronze rows that violate each validation rule, per tenant and landing date."""
    quantity = F.col("labst")
    reserved = F.col("einme")
    unreserved = quantity.cast("long") - reserved
    violations = {
        "null_quantity": quantity.isNull(),
        "negative_quantity": quantity < 0,
        "over_reserved": reserved > quantity,
        "available_mismatch": F.col("lbkum")
        != F.when(unreserved < 0, 0).otherwise(unreserved),
        "bad_counted": F.col("dlinl").isNotNull() & parse_time(F.col("dlinl")).isNull(),
        "no_extraction_time": parse_time(F.col("_extracted_at")).isNull(),
    }
    return readings.groupBy("tenant_id", utc_date("_landed_at").alias("landed_on")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )


def reconcile_layers(readings: DataFrame) -> DataFrame:
    """Count the Bronze rows per warehouse that are invalid, replayed, superseded or current in Silver."""
    warehouse_key = ["tenant_id", "lgort"]
    message_counts = readings.groupBy(
        *warehouse_key, "matnr", "_partition", "_offset"
    ).agg(F.count("*").alias("rows"), F.count("labst").alias("valid"))
    position_counts = message_counts.groupBy(*warehouse_key, "matnr").agg(
        F.sum("rows").alias("rows"),
        F.sum("valid").alias("valid"),
        F.count_if(F.col("valid") > 0).alias("messages"),
    )
    current_count = F.count_if(F.col("valid") > 0)
    return position_counts.groupBy(
        "tenant_id", F.col("lgort").alias("warehouse_code")
    ).agg(
        F.sum("rows").alias("bronze_rows"),
        (F.sum("rows") - F.sum("valid")).alias("invalid_rows"),
        (F.sum("valid") - F.sum("messages")).alias("replayed_rows"),
        (F.sum("messages") - current_count).alias("superseded_rows"),
        current_count.alias("silver_rows"),
    )


def compute_landing_backlog(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the last offset landed in Bronze and the pending backlog for each inventory topic partition.

    A previously landed partition with no retained messages has a null ``latest_offset`` and no backlog.
    """
    partition_key = ["tenant_id", "msg_partition"]
    offset = F.col("msg_offset")
    landed_offsets = materialize(
        readings.groupBy("tenant_id", F.col("_partition").alias("msg_partition")).agg(
            F.max("_offset").alias("landed_offset"),
            F.max("_landed_at").alias("last_landed_at"),
        )
    )
    inventory_messages = messages.filter(is_inventory_topic()).withColumn(
        "tenant_id", topic_part("topic", "tenant")
    )
    is_pending = F.coalesce(offset > F.col("landed_offset"), offset.isNotNull())
    return (
        union_all(
            [
                skew_safe_join(inventory_messages, landed_offsets, partition_key),
                landed_offsets,
            ]
        )
        .groupBy(*partition_key, "landed_offset", "last_landed_at")
        .agg(
            F.max(offset).alias("latest_offset"),
            F.count_if(is_pending).alias("waiting_messages"),
            total(F.when(is_pending, F.length("msg_value"))).alias("waiting_bytes"),
            F.min(F.when(is_pending, F.col("msg_time"))).alias("waiting_since"),
        )
    )


def find_orphan_references(
    records_by_object: Mapping[str, DataFrame],
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Find product and warehouse codes that are referenced by current records but missing from master data."""

    def extract_references(object_name: str, df: DataFrame) -> DataFrame:
        foreign_keys = [name for name in _MASTER_TABLE_BY_COLUMN if name in df.columns]
        return df.unpivot("tenant_id", foreign_keys, "field_name", "code").withColumn(
            "object_name", F.lit(object_name)
        )

    master_table_map = F.create_map(
        *(F.lit(text) for pair in _MASTER_TABLE_BY_COLUMN.items() for text in pair)
    )
    references = (
        union_all(
            extract_references(name, df) for name, df in records_by_object.items()
        )
        .groupBy("tenant_id", "object_name", "field_name", "code")
        .agg(F.count("*").alias("record_count"))
        .withColumn("master", master_table_map[F.col("field_name")])
    )
    master_codes = union_all(
        df.select(
            "tenant_id", F.lit(table_name).alias("master"), F.col(key).alias("code")
        )
        for table_name, df, key in (
            ("product", products, "sku"),
            ("warehouse", warehouses, "code"),
        )
    )
    return references.join(
        master_codes, ["tenant_id", "master", "code"], "left_anti"
    ).select(
        "tenant_id",
        "object_name",
        "field_name",
        F.col("code").alias("missing_value"),
        "record_count",
    )


def audit_tenant_isolation(readings: DataFrame, messages: DataFrame) -> DataFrame:
    """Count Bronze rows and topic messages whose payload tenant ID is missing or differs from the owning tenant."""
    columns = ("layer", "tenant_id", "claimed_tenant", "seen_at")
    bronze_records = readings.select(
        F.lit("bronze"), "tenant_id", "_tenant_id", "_landed_at"
    ).toDF(*columns)
    topic_records = (
        with_column_evaluated_once(
            messages, "claim", field_texts(F.col("msg_value"), ["_tenant_id"])
        )
        .filter(F.col("claim").isNotNull())
        .select(F.lit("topic"), topic_part("topic", "tenant"), "claim.*", "msg_time")
        .toDF(*columns)
    )
    return (
        bronze_records.unionByName(topic_records)
        .filter(~F.col("claimed_tenant").eqNullSafe(F.col("tenant_id")))
        .groupBy("layer", "tenant_id", "claimed_tenant")
        .agg(
            F.count("*").alias("record_count"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )


def find_stale_positions(
    positions: DataFrame, as_of: datetime, max_age: timedelta = 30 * DAY
) -> DataFrame:
    """Find positions whose latest reading or last physical count is older than ``max_age`` or has no timestamp."""
    cutoff = timestamp_literal(as_of - max_age)
    recently_reported, recently_counted = (
        F.coalesce(F.col(name) >= cutoff, F.lit(False))
        for name in ("extracted_at", "last_counted")
    )
    reason = F.when(recently_reported, "not_counted").otherwise("not_reported")
    return positions.filter(~(recently_reported & recently_counted)).select(
        *POSITION_KEY,
        "quantity",
        "extracted_at",
        "last_counted",
        reason.alias("reason"),
    )


def summarize_late_arrivals(readings: DataFrame) -> DataFrame:
    """Summarize readings that arrived after a newer reading of the same position, per tenant and landing date."""
    position_key = ["tenant_id", "matnr", "lgort"]
    event_time = F.col("extracted_at")
    parsed_time = parse_time(F.col("_extracted_at"))
    first_arrivals = (
        with_column_evaluated_once(readings, "extracted_at", parsed_time)
        .filter(event_time.isNotNull())
        .groupBy(*position_key, event_time)
        .agg(F.min("_landed_at").alias("_landed_at"))
    )
    # Break ties by event time so that readings landed together are not late relative to each other.
    by_arrival = OrderedGroups.measure(
        readings.withColumn("extracted_at", parsed_time),
        position_key,
        ["_landed_at", event_time],
    )
    lateness_hours = F.nullifzero(elapsed(event_time, "newest_so_far", HOUR))
    return (
        by_arrival.scan(first_arrivals, newest_so_far=running_max(event_time))
        .groupBy("tenant_id", utc_date("_landed_at").alias("landed_on"))
        .agg(
            F.count("*").alias("readings"),
            F.count(lateness_hours).alias("overtaken"),
            F.max(lateness_hours).alias("max_behind_hours"),
        )
    )


def find_feed_gaps(
    readings: DataFrame,
    as_of: datetime,
    min_missed_runs: int = 4,
    interval: timedelta = EXTRACTION_INTERVAL,
) -> DataFrame:
    """Find periods in which a warehouse missed at least ``min_missed_runs`` consecutive extraction runs.

    The window processes one row per warehouse and run, regardless of the number of readings.
    """
    bucket = F.col("slot")
    current_bucket = time_bucket_index(timestamp_literal(as_of), interval)
    reported_runs = (
        with_column_evaluated_once(
            readings,
            "slot",
            time_bucket_index(parse_time(F.col("_extracted_at")), interval),
        )
        .filter(bucket < current_bucket)
        .select("tenant_id", F.col("lgort").alias("warehouse_code"), bucket)
        .distinct()
    )
    next_bucket = F.lead(bucket).over(
        Window.partitionBy("tenant_id", "warehouse_code").orderBy(bucket)
    )
    gap_end_bucket = F.coalesce(next_bucket, current_bucket)
    gaps = reported_runs.select(
        "tenant_id",
        "warehouse_code",
        time_bucket_start(bucket + 1, interval).alias("gap_start"),
        time_bucket_start(gap_end_bucket, interval).alias("gap_end"),
        (gap_end_bucket - bucket - 1).cast("int").alias("missed_runs"),
        next_bucket.isNull().alias("is_ongoing"),
    )
    return gaps.filter(F.col("missed_runs") >= min_missed_runs)
