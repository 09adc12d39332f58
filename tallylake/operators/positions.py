"""Derive positions (the current stock per product and warehouse) from full-state readings."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import all_not_null, named
from tallylake.functions.parsing import parse_time
from tallylake.functions.times import timestamp_literal
from tallylake.operators.conform import (
    get_latest_versions,
    build_default_expressions,
    build_field_expressions,
    get_valid_versions,
)
from tallylake.operators.keyed import (
    key_hash,
    get_latest_per_key,
    with_column_evaluated_once,
)
from tallylake.operators.landing import READING_ORDER
from tallylake.sources.objects import INVENTORY, POSITION_KEY
from tallylake.sources.registry import ObjectDefinition, group_tenants_by_definition

LOCATION_AND_QUANTITY_COLUMNS = ("_region", "_country", "quantity")
QUANTITY_COLUMNS = ("quantity", "reserved_qty", "available_qty")
LOCATION_AND_ALL_QUANTITY_COLUMNS = ("_region", "_country", *QUANTITY_COLUMNS)

# Excludes the landing time so that a replayed message is not newer than the row it already produced.
MESSAGE_ORDER = ("extracted_at", "_partition", "_offset")


def get_current_positions(
    readings: DataFrame,
    columns: Sequence[str] | None = None,
    definition: ObjectDefinition = INVENTORY,
) -> DataFrame:
    """Return the latest valid reading for each position. Also supports streaming DataFrames.

    Pass the required ``columns`` to prune the others from the scan and the shuffle.
    """
    return _with_available_qty(
        get_latest_versions(readings, definition, READING_ORDER, columns)
    )


def get_positions_as_of(
    readings: DataFrame, cutoffs: Mapping[str, datetime]
) -> DataFrame:
    """Build a position snapshot for each named cutoff from the readings that landed before it.

    All snapshots share one shuffle. The ``closing`` column holds the cutoff's name.
    """
    state = F.struct(*READING_ORDER, *LOCATION_AND_ALL_QUANTITY_COLUMNS)
    snapshot_exprs = [
        F.struct(
            F.lit(name).alias("closing"),
            F.max(F.when(F.col("_landed_at") < timestamp_literal(cutoff), state)).alias(
                "state"
            ),
        )
        for name, cutoff in cutoffs.items()
    ]
    by_position = get_valid_versions(readings, INVENTORY).groupBy(
        key_hash(POSITION_KEY), *POSITION_KEY
    )
    snapshots = by_position.agg(F.array(*snapshot_exprs).alias("known")).select(
        *POSITION_KEY, F.inline("known")
    )
    return _with_available_qty(
        snapshots.filter("state IS NOT NULL").select(
            "closing", *POSITION_KEY, "state.*"
        )
    )


def get_positions_with_defaults(
    readings: DataFrame, definitions: dict[str, ObjectDefinition]
) -> DataFrame:
    """Return current positions using each tenant's definition, filling nulls with that tenant's defaults.

    Defaults are applied after conversion and before validation; ``defaults_used`` counts them.
    """
    field_names = INVENTORY.field_names
    tenant_groups = group_tenants_by_definition(definitions)
    tenant_filters = [F.col("tenant_id").isin(tenants) for _, tenants in tenant_groups]
    field_exprs = [
        build_field_expressions(readings, definition) for definition, _ in tenant_groups
    ]
    default_exprs = [
        build_default_expressions(definition) for definition, _ in tenant_groups
    ]
    typed_nulls = build_default_expressions(INVENTORY)

    def resolve_for_tenant(group_exprs: list[dict[str, Column]], name: str) -> Column:
        return F.coalesce(
            *(
                F.when(condition, exprs[name])
                for condition, exprs in zip(tenant_filters, group_exprs)
            ),
            typed_nulls[name],
        )

    converted = with_column_evaluated_once(
        readings,
        "sent",
        F.struct(
            *(resolve_for_tenant(field_exprs, name).alias(name) for name in field_names)
        ),
    )
    filled_columns = {
        name: F.coalesce(f"sent.{name}", resolve_for_tenant(default_exprs, name))
        for name in field_names
    }
    defaults_used = sum(
        (F.col(f"sent.{name}").isNull() & value.isNotNull()).cast("int")
        for name, value in filled_columns.items()
    )
    timestamped = converted.withColumn(
        "extracted_at", parse_time(F.col("_extracted_at"))
    )
    versions = timestamped.withColumns(
        {**filled_columns, "defaults_used": defaults_used}
    ).filter(all_not_null(INVENTORY.mandatory))
    valid_versions = versions.select(
        "tenant_id", *field_names, "defaults_used", *READING_ORDER
    )
    return _with_available_qty(
        get_latest_per_key(valid_versions, POSITION_KEY, READING_ORDER)
    ).drop(*READING_ORDER)


def _with_available_qty(positions: DataFrame) -> DataFrame:
    if "available_qty" not in positions.columns:
        return positions
    return positions.withColumn(
        "available_qty",
        F.coalesce("available_qty", F.try_subtract("quantity", "reserved_qty")),
    )


def _pack_into_struct(
    positions: DataFrame, struct_name: str, columns: Sequence[str]
) -> DataFrame:
    """Pack each position's ``columns`` into one struct, which is null on the unmatched side of an outer join."""
    return positions.select(
        *POSITION_KEY, F.struct(*map(named, columns)).alias(struct_name)
    )


def merge_positions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming positions, replacing an existing row only if the incoming one is strictly newer.

    Adds ``action`` (inserted, updated, stale or untouched) and ``previous_quantity``.
    """
    value_columns = [name for name in existing.columns if name not in POSITION_KEY]
    old, new = F.col("old"), F.col("new")
    is_newer = F.struct(*(new[name] for name in MESSAGE_ORDER)) > F.struct(
        *(old[name] for name in MESSAGE_ORDER)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(is_newer, "updated")
        .otherwise("stale")
    )
    return (
        _pack_into_struct(existing, "old", value_columns)
        .join(
            _pack_into_struct(incoming, "new", value_columns),
            list(POSITION_KEY),
            "full",
        )
        .withColumn("action", action)
        .withColumn(
            "kept",
            F.when(F.col("action").isin("inserted", "updated"), new).otherwise(old),
        )
        .select(
            *POSITION_KEY,
            "kept.*",
            "action",
            old["quantity"].alias("previous_quantity"),
        )
    )


def diff_positions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return positions that were ``removed``, ``added`` or ``changed`` in any quantity, with old and new values."""
    old, new = F.col("old"), F.col("new")
    return (
        _pack_into_struct(before, "old", QUANTITY_COLUMNS)
        .join(
            _pack_into_struct(after, "new", QUANTITY_COLUMNS),
            list(POSITION_KEY),
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *POSITION_KEY,
            F.when(new.isNull(), "removed")
            .when(old.isNull(), "added")
            .otherwise("changed")
            .alias("change"),
            *(
                F.col(side)[name].alias(f"{side}_{name}")
                for name in QUANTITY_COLUMNS
                for side in ("old", "new")
            ),
        )
    )


def reconcile_sources(erp_readings: DataFrame, wms_stock: DataFrame) -> DataFrame:
    """Compare each position's latest quantity between the ERP and the warehouse management system (WMS)."""
    value_columns = ("quantity", "extracted_at")
    wms_order = ("extracted_at", "msg_partition", "msg_offset")
    valid_wms_stock = wms_stock.select(*POSITION_KEY, "quantity", *wms_order).filter(
        all_not_null([*POSITION_KEY, "quantity"])
    )
    erp, wms = F.col("erp"), F.col("wms")
    difference = wms["quantity"].cast("long") - erp["quantity"]
    return (
        _pack_into_struct(
            get_current_positions(erp_readings, ["quantity"]), "erp", value_columns
        )
        .join(
            _pack_into_struct(
                get_latest_per_key(valid_wms_stock, POSITION_KEY, wms_order),
                "wms",
                value_columns,
            ),
            list(POSITION_KEY),
            "full",
        )
        .select(
            *POSITION_KEY,
            erp["quantity"].alias("erp_quantity"),
            erp["extracted_at"].alias("erp_at"),
            wms["quantity"].alias("wms_quantity"),
            wms["extracted_at"].alias("wms_at"),
            difference.alias("difference"),
            F.when(wms.isNull(), "erp_only")
            .when(erp.isNull(), "wms_only")
            .when(difference == 0, "equal")
            .otherwise("different")
            .alias("verdict"),
        )
    )
