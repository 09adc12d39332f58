"""Decode messages into Bronze rows and serialize Bronze rows back into messages."""

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tallylake.functions.columns import all_of, all_not_null
from tallylake.functions.parsing import parse_time
from tallylake.functions.payloads import decode_object, is_json_object, topic_part
from tallylake.functions.times import utc_date
from tallylake.operators.keyed import get_latest_per_key, with_column_evaluated_once
from tallylake.sources.folders import LOCATION_PARTITIONS, location_partition_value
from tallylake.sources.objects import ERP

LANDING_JOB = "bronze_landing"

# Sort columns that order a position's readings from oldest to latest.
READING_ORDER = ("extracted_at", "_partition", "_offset", "_landed_at")

# ERP stock record: six source fields followed by producer metadata.
STOCK_RECORD_SCHEMA = StructType(
    [StructField(name, StringType()) for name in ("MATNR", "LGORT")]
    + [StructField(name, IntegerType()) for name in ("LABST", "EINME", "LBKUM")]
    + [
        StructField(name, StringType())
        for name in (
            "DLINL",
            "_source_system",
            "_tenant_id",
            "_region",
            "_country",
            "_extracted_at",
            "_batch_id",
        )
    ]
)
_KEY_FIELDS = ("MATNR", "LGORT")
_LOCATION_FIELDS = ("_region", "_country")


def _inventory_topic(tenant: Column | str, source: str = ERP) -> Column:
    return F.concat(tenant, F.lit(f".{source}.inventory"))


def is_inventory_topic(source: str = ERP) -> Column:
    """Check whether the topic is ``<tenant>.<source>.inventory``. The suffix filter is pushed down to the scan."""
    topic = F.col("topic")
    return topic.endswith(f".{source}.inventory") & (
        topic == _inventory_topic(topic_part(topic, "tenant"), source)
    )


def _has_fields(record: Column, fields: tuple[str, ...]) -> Column:
    return all_of(record[name].isNotNull() for name in fields)


def decode_readings(messages: DataFrame, landed_at: Column) -> DataFrame:
    """Decode each ERP stock message into a Bronze row. ``tenant_id`` comes from the topic, never the payload."""
    record = decode_object(F.col("msg_value"), STOCK_RECORD_SCHEMA)
    return with_column_evaluated_once(
        messages.filter(is_inventory_topic()), "record", record
    ).select(
        topic_part("topic", "tenant").alias("tenant_id"),
        *(
            F.col("record")[name].alias(name.lower())
            for name in STOCK_RECORD_SCHEMA.names
        ),
        landed_at.alias("_landed_at"),
        F.lit(LANDING_JOB).alias("_job_name"),
        F.col("msg_partition").alias("_partition"),
        F.col("msg_offset").alias("_offset"),
    )


def has_required_fields() -> Column:
    """Check that a decoded message has non-null product, warehouse and location fields."""
    return all_not_null(name.lower() for name in _KEY_FIELDS + _LOCATION_FIELDS)


def build_bronze_readings(messages: DataFrame, landed_at: Column) -> DataFrame:
    """Decode messages and keep the rows that are valid for Bronze. Supports streaming DataFrames."""
    return decode_readings(messages, landed_at).filter(has_required_fields())


def deduplicate_messages(readings: DataFrame) -> DataFrame:
    """Keep the most recently landed copy of each message, adding ``first_landed_at`` and a ``copies`` count."""
    audit_cols = ["_landed_at", "_job_name"]
    key_cols = [name for name in readings.columns if name not in audit_cols]
    return get_latest_per_key(
        readings,
        key_cols,
        audit_cols,
        first_landed_at=F.min("_landed_at"),
        copies=F.count("*"),
    )


def with_reject_reason(messages: DataFrame) -> DataFrame:
    """Validate messages from any topic and add ``_reject_reason``, which is null for valid messages."""
    payload = F.col("msg_value")
    record = F.col("record")
    reason = (
        F.when(payload.isNull() | (F.length(payload) == 0), "no_payload")
        .when(
            ~is_inventory_topic(), F.when(~is_json_object(payload), "not_json_object")
        )
        .when(record.isNull(), "not_json_object")
        .when(~_has_fields(record, _KEY_FIELDS), "missing_key")
        .when(~_has_fields(record, _LOCATION_FIELDS), "missing_place")
    )
    decoded_df = with_column_evaluated_once(
        messages,
        "record",
        F.when(is_inventory_topic(), decode_object(payload, STOCK_RECORD_SCHEMA)),
    )
    return decoded_df.withColumn("_reject_reason", reason).drop("record")


def build_current_stock_messages(readings: DataFrame) -> DataFrame:
    """Serialize each position's latest reading with a non-null quantity as a keyed JSON message in ERP format."""
    columns = [name.lower() for name in STOCK_RECORD_SCHEMA.names]
    valid_df = readings.filter(F.col("labst").isNotNull()).withColumn(
        "extracted_at", parse_time(F.col("_extracted_at"))
    )
    latest_df = get_latest_per_key(
        valid_df.select("tenant_id", *columns, *READING_ORDER),
        ("tenant_id", "matnr", "lgort"),
        READING_ORDER,
    )
    record = F.struct(
        *(
            F.col(column).alias(name)
            for column, name in zip(columns, STOCK_RECORD_SCHEMA.names)
        )
    )
    return latest_df.select(
        _inventory_topic("tenant_id").alias("topic"),
        F.concat_ws("-", "matnr", "lgort").alias("msg_key"),
        F.to_json(record, {"ignoreNullFields": "false"}).alias("msg_value"),
    )


def build_partition_manifest(readings: DataFrame) -> DataFrame:
    """List Bronze partitions by tenant, location and landing date, with counts of rows and location case variants.

    ``path`` is the human-readable partition path: unescaped, with empty location segments omitted. A location
    whose name is not valid in storage appears as the hash used for its partition value.
    """
    variant_counts = readings.groupBy(
        "tenant_id", "_region", "_country", utc_date("_landed_at").alias("landed_on")
    ).count()
    partitions = variant_counts.groupBy(
        "tenant_id",
        F.lower("_region").alias("region"),
        F.lower("_country").alias("country"),
        "landed_on",
    ).agg(F.sum("count").alias("row_count"), F.count("*").alias("spellings"))
    path = F.concat_ws(
        "/",
        F.format_string("bronze/tenants/%s/erp/inventory", "tenant_id"),
        *(
            F.when(
                F.col(name) != "",
                F.concat(F.lit(f"{name}="), location_partition_value(name)),
            )
            for name in LOCATION_PARTITIONS
        ),
        F.format_string(
            "year=%04d/month=%02d/day=%02d/",
            F.year("landed_on"),
            F.month("landed_on"),
            F.day("landed_on"),
        ),
    )
    return partitions.select(
        "tenant_id",
        "region",
        "country",
        "landed_on",
        path.alias("path"),
        "row_count",
        "spellings",
    )
