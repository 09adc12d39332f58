"""Tables with explicit schemas: inputs stored as ``<name>.parquet`` in one directory, and small in-memory tables."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallylake.functions.columns import quoted

Schema = StructType | str

_CHANGE_LOG_SCHEMA_TEMPLATE = (
    "record_id bigint, tenant_id string, {}, _extracted_at string"
)

SCHEMAS = {
    "stock_readings": (
        "tenant_id string, matnr string, lgort string, labst int, einme int, lbkum int, dlinl string, "
        "_source_system string, _tenant_id string, _region string, _country string, _extracted_at string, "
        "_batch_id string, _landed_at timestamp, _job_name string, _partition int, _offset bigint"
    ),
    "topic_messages": (
        "topic string, msg_partition int, msg_offset bigint, msg_time timestamp, msg_key binary, msg_value binary"
    ),
    "warehouse_records": _CHANGE_LOG_SCHEMA_TEMPLATE.format(
        "lgort string, lgobe string, land1 string, regio string, lgtyp string, capac double"
    ),
    "product_records": _CHANGE_LOG_SCHEMA_TEMPLATE.format(
        "sku string, product_name string, category string, brand string, model_year string, unit_cost string"
    ),
    "forecast_records": _CHANGE_LOG_SCHEMA_TEMPLATE.format(
        "product_sku string, region string, country string, forecast_period string, predicted_demand int, "
        "confidence double, model_version string"
    ),
    "shipment_records": _CHANGE_LOG_SCHEMA_TEMPLATE.format(
        "shipment_id string, origin_warehouse string, destination_warehouse string, product_sku string, "
        "quantity int, container_id string, eta string, status string"
    ),
    "purchase_order_records": _CHANGE_LOG_SCHEMA_TEMPLATE.format(
        "po_number string, supplier_id string, product_sku string, quantity int, expected_delivery string, "
        "status string, country string"
    ),
    "user_grants": "user_id bigint, tenant_id string, user_role string, org_unit_id string",
    "questions": (
        "question_id bigint, tenant_id string, user_id bigint, asked_scope string, question string, asked_at timestamp"
    ),
    "org_units": (
        "unit_id string, tenant_id string, unit_name string, unit_level string, parent_id string, region string, "
        "country string, warehouse_code string, is_active boolean"
    ),
    "object_fields": (
        "field_id bigint, tenant_id string, object_name string, field_name string, data_type string, "
        "is_required boolean, is_unique_key boolean, default_value string"
    ),
    "source_mappings": (
        "mapping_id bigint, tenant_id string, object_name string, source_system string, source_field string, "
        "target_field string, transform_expr string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def as_struct(schema: Schema) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
        for field in as_struct(schema)
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from in-memory rows via Arrow, so reading it requires no Python worker."""
    struct_type = as_struct(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
