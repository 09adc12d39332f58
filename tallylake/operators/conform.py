"""Conform raw records to an object definition: map fields, cast, validate and deduplicate to the latest version.

Raw records store their tenant in ``tenant_id`` and their extraction time as a string in ``_extracted_at``.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.columns import all_of, all_not_null, any_of, named, quoted
from tallylake.functions.parsing import (
    cast_to_declared_type,
    parse_time,
    spark_type,
    status_matches,
)
from tallylake.operators.keyed import repartition_evenly, key_hash, get_latest_per_key
from tallylake.sources.objects import ERP, PURCHASE_ORDER, SHIPMENT
from tallylake.sources.registry import Field, ObjectDefinition

# Columns that order the versions in an object log; greater values are newer.
VERSION_ORDER = ("extracted_at", "record_id")


def _build_mapping_sql(
    raw_df: DataFrame, definition: ObjectDefinition
) -> dict[str, str]:
    """Build the SQL for each declared field. Mappings apply simultaneously and source names are case-insensitive."""
    source_columns = {name.lower(): quoted(name) for name in raw_df.columns}
    sql_by_target = {
        target: mapping.transform or source_columns.get(mapping.source.lower())
        for target, mapping in definition.mappings_by_target(
            ERP, ignore_case=True
        ).items()
    }
    return {
        name: sql_by_target.get(name) or "CAST(NULL AS string)"
        for name in definition.field_names
    }


def build_field_expressions(
    raw_df: DataFrame, definition: ObjectDefinition
) -> dict[str, Column]:
    """Build an expression for each declared field that maps it from the raw records and casts it."""
    sql_exprs = _build_mapping_sql(raw_df, definition).values()
    return {
        field.name: cast_to_declared_type(F.expr(sql), field.data_type, current_type)
        for field, sql, (_, current_type) in zip(
            definition.fields, sql_exprs, raw_df.selectExpr(*sql_exprs).dtypes
        )
    }


def build_default_expressions(definition: ObjectDefinition) -> dict[str, Column]:
    """Return each field's default cast to its declared type, or null if it is missing or cannot be cast."""
    return {
        field.name: cast_to_declared_type(F.lit(field.default), field.data_type)
        for field in definition.fields
    }


def mapped(raw_df: DataFrame, definition: ObjectDefinition) -> DataFrame:
    """Map raw records to the declared fields without casting, keep the lineage columns and parse ``extracted_at``."""
    lineage_columns = [
        name for name in raw_df.columns if name.startswith("_") or name == "record_id"
    ]
    sql_by_column = {
        name: quoted(name) for name in ("tenant_id", *lineage_columns)
    } | _build_mapping_sql(raw_df, definition)
    output_columns = dict.fromkeys(
        ["tenant_id", *definition.field_names, *lineage_columns]
    )
    mapped_df = raw_df.selectExpr(
        *(f"{sql_by_column[name]} AS {quoted(name)}" for name in output_columns)
    )
    return mapped_df.withColumn("extracted_at", parse_time(F.col("_extracted_at")))


def cast_fields(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Cast the fields to their declared types. Values that cannot be cast become null."""
    dtypes = dict(df.dtypes)
    fields_to_cast = [
        field for field in fields if dtypes[field.name] != spark_type(field.data_type)
    ]
    return df.withColumns(
        {
            field.name: cast_to_declared_type(
                named(field.name), field.data_type, dtypes[field.name]
            )
            for field in fields_to_cast
        }
    )


def get_valid_versions(raw_df: DataFrame, definition: ObjectDefinition) -> DataFrame:
    """Map and cast the records, keeping every version whose key and required fields are all non-null."""
    versions_df = cast_fields(mapped(raw_df, definition), definition.fields)
    return versions_df.filter(all_not_null(["tenant_id", *definition.mandatory]))


def get_latest_versions(
    raw_df: DataFrame,
    definition: ObjectDefinition,
    order: Sequence[str] = VERSION_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the latest valid version per tenant and key, ignoring any newer invalid versions.

    ``columns`` lists the columns to shuffle in addition to the key and order columns; the default is all of them.
    Optional fields do not affect validity, so they are cast only after deduplication.
    """
    keys = ["tenant_id", *definition.keys]
    mandatory_fields = [
        field for field in definition.fields if field.name in definition.mandatory
    ]
    valid_df = cast_fields(mapped(raw_df, definition), mandatory_fields).filter(
        all_not_null(["tenant_id", *definition.mandatory])
    )
    if columns is not None:
        valid_df = valid_df.selectExpr(
            *map(quoted, dict.fromkeys([*keys, *columns, *order]))
        )
    optional_fields = [
        field
        for field in definition.fields
        if field not in mandatory_fields and field.name in valid_df.columns
    ]
    return cast_fields(get_latest_per_key(valid_df, keys, order), optional_fields)


def get_candidate_versions(
    raw_df: DataFrame,
    definitions: Sequence[ObjectDefinition],
    order: Sequence[str] = VERSION_ORDER,
) -> DataFrame:
    """Prune raw records to a subset that gives the same :func:`get_latest_versions` result under each definition.

    Among records with the same keys that are valid under the same definitions, only the latest can be current.
    All ties for latest are kept, because each definition breaks ties using its own fields.
    """
    source_columns = {quoted(name): name for name in raw_df.columns}
    key_exprs = {}
    validity_checks = {}
    for index, definition in enumerate(definitions):
        mapping_sql, field_exprs = _build_mapping_sql(
            raw_df, definition
        ), build_field_expressions(raw_df, definition)
        key_exprs |= {
            source_columns.get(mapping_sql[name], f"_key_{index}_{name}"): F.expr(
                mapping_sql[name]
            )
            for name in definition.keys
        }
        validity_checks[f"_valid_{index}"] = all_of(
            field_exprs[name].isNotNull() for name in definition.mandatory
        )
    valid_df = raw_df.filter(any_of(validity_checks.values()))
    flagged_df = valid_df.withColumns(
        {
            **key_exprs,
            **validity_checks,
            "extracted_at": parse_time(F.col("_extracted_at")),
        }
    )
    partition_keys = ["tenant_id", *key_exprs, *validity_checks]
    rank = F.rank().over(
        Window.partitionBy(
            key_hash(partition_keys), *map(named, partition_keys)
        ).orderBy(*map(F.desc, order))
    )
    return (
        repartition_evenly(flagged_df, partition_keys)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .selectExpr(*source_columns)
    )


def get_current_shipments(
    raw_df: DataFrame, definition: ObjectDefinition = SHIPMENT
) -> DataFrame:
    """Return each shipment's current state with an ``is_open`` flag and ``first_eta``, its first reported ETA."""
    first_eta = F.min(
        F.when(F.col("eta").isNotNull(), F.struct(*VERSION_ORDER, "eta"))
    )["eta"]
    current_df = get_latest_per_key(
        get_valid_versions(raw_df, definition),
        ["tenant_id", *definition.keys],
        VERSION_ORDER,
        first_eta=first_eta,
    )
    return current_df.withColumn(
        "is_open", status_matches("status", "planned", "in_transit")
    )


def get_current_purchase_orders(
    raw_df: DataFrame, definition: ObjectDefinition = PURCHASE_ORDER
) -> DataFrame:
    """Return each order's current state with an ``is_open`` flag and its first-seen and first-received timestamps."""
    current_df = get_latest_per_key(
        get_valid_versions(raw_df, definition),
        ["tenant_id", *definition.keys],
        VERSION_ORDER,
        ordered_at=F.min("extracted_at"),
        received_at=first_receipt_time(),
    )
    return current_df.withColumn(
        "is_open", status_matches("status", "open", "confirmed")
    )


def first_receipt_time() -> Column:
    """Return an aggregate over an order's versions that gives the time it was first reported as received."""
    return F.min(F.when(status_matches("status", "received"), F.col("extracted_at")))
