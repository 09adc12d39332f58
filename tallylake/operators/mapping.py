"""Map JSON payloads from any source to a declared object schema, driven entirely by the registry."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import all_not_null, quoted
from tallylake.functions.parsing import cast_to_declared_type, parse_time, spark_type
from tallylake.functions.payloads import field_texts, plain_text_sql, quoted_field_texts
from tallylake.operators.keyed import (
    get_latest_per_key,
    union_all,
    with_column_evaluated_once,
)
from tallylake.operators.transforms import compile_transform
from tallylake.sources.registry import Field, Mapping, ObjectDefinition

# Identify the source message of a mapped row. Sorting by these columns orders rows from oldest to latest.
LINEAGE_COLUMNS = ("_extracted_time", "_topic", "_partition", "_offset")

# Spark type of a field -> the column that holds its value after unpivoting.
VALUE_COLUMNS = {
    "string": "text_value",
    "int": "int_value",
    "float": "float_value",
    "timestamp": "time_value",
    "boolean": "bool_value",
}


def map_payloads(
    messages: DataFrame,
    definition: ObjectDefinition,
    source: str,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Map each JSON object message to a row of typed declared fields, ``LINEAGE_COLUMNS`` and ``extra_cols``.

    Mappings are applied independently and never chain. A field is null if it is unmapped, its source is
    missing, its transform fails, or its value cannot be cast to the declared type. Each payload is parsed once.
    """
    by_target = definition.mappings_by_target(source)
    mappings = [by_target[name] for name in definition.field_names if name in by_target]
    transforms = {
        m: compile_transform(messages.sparkSession, m.transform)
        for m in mappings
        if m.transform
    }
    operands = (
        path[0] for transform in transforms.values() for path in transform.paths
    )
    source_fields = list(
        dict.fromkeys(
            ["_extracted_at", *(mapping.source for mapping in mappings), *operands]
        )
    )
    source_refs = {
        name: f"_texts.`{index}`" for index, name in enumerate(source_fields)
    }
    # Only transforms need to distinguish the string "1" from the number 1.
    decode, unquote = (
        (quoted_field_texts, plain_text_sql) if transforms else (field_texts, str)
    )

    def to_sql(mapping: Mapping | None) -> str:
        if mapping is None:
            return "CAST(NULL AS string)"
        return (
            transforms[mapping].sql(source_refs)
            if mapping.transform
            else unquote(source_refs[mapping.source])
        )

    exprs = [
        unquote(source_refs["_extracted_at"]),
        *(to_sql(by_target.get(name)) for name in definition.field_names),
    ]
    decoded_df = with_column_evaluated_once(
        messages, "_texts", decode(F.col("msg_value"), source_fields)
    ).filter("_texts IS NOT NULL")
    values = F.col("_values")
    columns = definition.columns
    lineage = [
        parse_time(values[0]),
        *map(F.col, ("topic", "msg_partition", "msg_offset")),
    ]
    typed_values = (
        cast_to_declared_type(values[i], field.data_type)
        for i, field in enumerate(definition.fields, 1)
    )
    return with_column_evaluated_once(
        decoded_df, "_values", F.expr(f"array({', '.join(exprs)})")
    ).select(
        *(value.alias(name) for name, value in zip(columns.values(), typed_values)),
        *(value.alias(name) for name, value in zip(LINEAGE_COLUMNS, lineage)),
        *extra_cols,
    )


def get_current_objects(
    messages_by_source: dict[str, DataFrame],
    definition: ObjectDefinition,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the latest valid record per object key across all of one tenant's sources."""
    mapped_df = union_all(
        map_payloads(df, definition, source, extra_cols)
        for source, df in messages_by_source.items()
    )
    columns = definition.columns
    valid_df = mapped_df.filter(
        all_not_null(columns[name] for name in definition.mandatory)
    )
    return get_latest_per_key(
        valid_df, [columns[name] for name in definition.keys], LINEAGE_COLUMNS
    )


def with_change_type(
    objects: DataFrame, previous_snapshot: DataFrame, definition: ObjectDefinition
) -> DataFrame:
    """Add ``_change``, marking each record ``added``, ``unchanged`` or ``replaced`` since the previous snapshot."""
    keys = [definition.columns[name] for name in definition.keys]
    message_id = F.struct(*LINEAGE_COLUMNS[1:])
    previous_df = previous_snapshot.select(
        *map(quoted, keys), message_id.alias("_before")
    )
    change = F.when(F.col("_before").isNull(), "added").when(
        F.col("_before") == message_id, "unchanged"
    )
    return (
        objects.join(previous_df, keys, "left")
        .withColumn("_change", change.otherwise("replaced"))
        .drop("_before")
    )


def unpivot_fields(
    objects: DataFrame, definition: ObjectDefinition, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot a typed table to one row per field, so objects with different schemas can share a table."""

    def to_struct(field: Field) -> Column:
        source_col = quoted(definition.columns[field.name])
        exprs = (
            f"CAST({source_col if dtype == spark_type(field.data_type) else 'NULL'} AS {dtype}) AS {column}"
            for dtype, column in VALUE_COLUMNS.items()
        )
        return F.struct(
            F.lit(field.name).alias("field_name"),
            F.expr(f"struct({', '.join(exprs)})").alias("value"),
        )

    long_df = objects.select(
        *LINEAGE_COLUMNS,
        *extra_cols,
        F.inline(F.array(*map(to_struct, definition.fields))),
    )
    return long_df.select(
        *LINEAGE_COLUMNS,
        *extra_cols,
        F.lit(definition.name).alias("object_name"),
        "field_name",
        "value.*",
    )
