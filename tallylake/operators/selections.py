"""Select stock for many requests at once, without joining requests directly to positions.

Each request is exploded into cells: one value or a wildcard per filter dimension (product, category, warehouse, etc.),
plus its limits and sort order. Totals and top positions are computed once per distinct cell and location, however many
requests share the cell. Each request then merges the few cell locations that match its location filters and access scope.
Questions that select the same stock are deduplicated into one request.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import all_of
from tallylake.functions.coverage import OVERSTOCKED, has_status
from tallylake.operators.access import is_in_own_scope
from tallylake.operators.keyed import (
    repartition_evenly,
    skew_safe_join,
    top_n_per_group,
)
from tallylake.session import materialize, materialize_with_metrics

# Request filter list -> the position column it is matched against, case-insensitively.
_FILTER_COLUMNS = {
    "product_skus": "product_sku",
    "product_names": "product_name",
    "categories": "category",
    "brands": "brand",
    "warehouse_codes": "warehouse_code",
}
# Filter columns that select whole product ranges.
_BROAD_COLUMNS = ("category", "brand")
_MEASURES = (
    "positions",
    "total_quantity",
    "risk_positions",
    "overstocked_positions",
    "overstocked_quantity",
)


class StockSelection(NamedTuple):
    requests: DataFrame
    """The input requests with a ``request_id``, shared by requests with identical selection criteria."""
    by_place: DataFrame
    """Partial measures by ``request_id``, ``_region`` and ``_country``, to aggregate with :func:`sum_measures`."""
    leaders: DataFrame
    """Each request's top positions as ``position`` structs, ranked by ``row_rank``."""


def sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def select_stock(
    requests: DataFrame,
    positions: DataFrame,
    predicate: Column,
    order: Sequence[Column],
    leaders: int,
) -> StockSelection:
    """Select stock for requests with a tenant, a scope, filter lists, a ``terms`` struct and a ``wanted`` row limit.

    ``predicate`` and ``order`` are expressions over the position columns and ``terms``. Ties are broken by
    product, then warehouse, ascending. An empty filter list matches everything. Each request gets its top
    ``wanted`` positions, capped at ``leaders``.
    """
    filter_columns = {
        filter_name: column
        for filter_name, column in _FILTER_COLUMNS.items()
        if column in positions.columns
    }
    option_columns = ["scope_level", "scope_value", "regions", "countries", "wanted"]
    request_keys = ["tenant_id", "terms", *filter_columns, *option_columns]
    requests = requests.withColumn(
        "request_id", F.sha2(F.to_json(F.struct(*request_keys)), 256)
    )
    request_cells = (
        requests.select("request_id", *request_keys)
        .distinct()
        .withColumn("cell", F.array().cast("array<string>"))
    )
    for filter_name in filter_columns:
        request_cells = request_cells.withColumn(
            "name", F.explode_outer(F.array_distinct(F.transform(filter_name, F.lower)))
        )
        request_cells = request_cells.withColumn(
            "cell", F.array_append("cell", F.col("name"))
        )
    request_cells = request_cells.withColumn(
        "cell_id", F.unhex(F.md5(F.to_json(F.struct("cell", "terms"))))
    )
    cell_keys = ["cell_id", "tenant_id"]
    request_cells, masks = materialize_with_metrics(
        request_cells.select(
            "request_id", *cell_keys, "cell", "terms", *option_columns
        ),
        F.collect_set(F.transform("cell", F.isnotnull)),
    )

    cells = request_cells.select(*cell_keys, "cell", "terms").distinct()
    matched = _match_requested_cells(
        positions, cells, list(filter_columns.values()), masks
    ).filter(predicate)
    # A scope can only require the exact (case-sensitive) warehouse code when the cell filters on a warehouse.
    warehouse = F.when(F.element_at("cell", -1).isNotNull(), F.col("warehouse_code"))
    sort_keys = {f"sort_key_{index}": key for index, key in enumerate(order)}
    selected = materialize(
        matched.withColumns({"site": warehouse, **sort_keys}).drop("cell", "terms")
    )

    is_overstocked = has_status(OVERSTOCKED)
    group_keys = [*cell_keys, "_region", "_country", "site"]
    measures = [
        F.count("*"),
        F.sum("quantity"),
        F.count_if("risk_flag"),
        F.count_if(is_overstocked),
    ]
    measures.append(F.sum(F.when(is_overstocked, F.col("quantity")).otherwise(0)))
    totals = selected.groupBy(group_keys).agg(
        *(measure.alias(name) for measure, name in zip(measures, _MEASURES))
    )
    order_columns = [*sort_keys, "product_sku", "warehouse_code"]
    position = F.struct(*positions.columns)
    ranked = top_n_per_group(selected, group_keys, order_columns, leaders)
    top_per_location = ranked.select(
        *group_keys,
        "row_rank",
        F.struct(*order_columns).alias("turn"),
        position.alias("position"),
    )

    def join_matching_requests(df: DataFrame) -> DataFrame:
        matches_location = all_of(
            (F.size(filter_name) == 0)
            | F.array_contains(F.transform(filter_name, F.lower), F.lower(column))
            for filter_name, column in (
                ("regions", "_region"),
                ("countries", "_country"),
            )
        )
        # Force a sort-merge join: materialized requests compress so well that Spark would wrongly broadcast them.
        per_request = skew_safe_join(
            request_cells.hint("merge"),
            df.withColumnRenamed("site", "warehouse_code"),
            cell_keys,
            "inner",
        )
        return per_request.filter(matches_location & is_in_own_scope())

    location_totals = materialize(
        join_matching_requests(totals).select(
            "request_id", "_region", "_country", *_MEASURES
        )
    )
    is_within_limit = F.col("row_rank") <= F.col("wanted")
    candidates = (
        join_matching_requests(top_per_location)
        .filter(is_within_limit)
        .select("request_id", "wanted", "turn", "position")
    )
    top_per_request = top_n_per_group(
        repartition_evenly(candidates, ["request_id"]),
        ["request_id"],
        ["turn"],
        leaders,
    )
    return StockSelection(
        requests,
        location_totals,
        top_per_request.filter(is_within_limit).select(
            "request_id", "row_rank", "position"
        ),
    )


def _match_requested_cells(
    positions: DataFrame,
    cells: DataFrame,
    columns: Sequence[str],
    masks: Sequence[Sequence[bool]],
) -> DataFrame:
    """Join each position to every cell it matches. Each mask marks which ``columns`` a cell filters on.

    Cells with no product or warehouse filter are few, but every position matches some. They are materialized
    separately so that Spark knows their size and can broadcast them when they are small, avoiding a shuffle.
    """
    narrow_indices = [
        index for index, column in enumerate(columns) if column not in _BROAD_COLUMNS
    ]
    is_broad = all_of(F.col("cell")[index].isNull() for index in narrow_indices)
    narrow_masks = [
        mask for mask in masks if any(mask[index] for index in narrow_indices)
    ]
    broad_masks = [mask for mask in masks if mask not in narrow_masks]
    broad_matches = _join_cells(
        positions, materialize(cells.filter(is_broad)), columns, broad_masks
    )
    return broad_matches.unionByName(
        _join_cells(positions, cells.filter(~is_broad), columns, narrow_masks)
    )


def _join_cells(
    positions: DataFrame,
    cells: DataFrame,
    columns: Sequence[str],
    masks: Sequence[Sequence[bool]],
) -> DataFrame:
    """Join positions to cells on the hash of each candidate cell, then compare values to rule out hash collisions."""
    cell = F.col("cell")
    values = [F.lower(column) for column in columns]
    # There is at most one mask per subset of the filter columns, so the fan-out per position is bounded.
    candidate_cells = [
        F.array(
            *(
                value if is_filtered else F.lit(None)
                for value, is_filtered in zip(values, mask)
            )
        )
        for mask in masks
    ]
    hashes = F.array_distinct(F.array(*map(F.hash, candidate_cells)).cast("array<int>"))
    exploded = positions.withColumn("cell_hash", F.explode(hashes))
    joined = exploded.join(
        cells.withColumn("cell_hash", F.hash(cell)), ["cell_hash", "tenant_id"]
    ).drop("cell_hash")
    return joined.filter(
        all_of(
            cell[index].isNull() | (cell[index] == value)
            for index, value in enumerate(values)
        )
    )
