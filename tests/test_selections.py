"""Tests for selecting stock positions for a batch of requests."""

import re
from itertools import product

import pytest
from pyspark.sql import functions as F

from tallylake.operators.selections import select_stock, sum_measures
from tallylake.sources.tables import create_local_df
from tests.helpers import settings, collect_tuples

FILTER_COLUMNS = ("product_sku", "category", "warehouse_code")


def create_df_with_ids(spark, value_tuples):
    rows = [
        {"id": row_id, **dict(zip(FILTER_COLUMNS, values))}
        for row_id, values in enumerate(value_tuples)
    ]
    return create_local_df(
        spark,
        rows,
        "id bigint, product_sku string, category string, warehouse_code string",
    )


def select_by_filters(spark, stock_rows, request_filters):
    """Run ``select_stock`` on positions and requests given as ``FILTER_COLUMNS`` tuples; a None filter matches all."""
    positions_df = create_df_with_ids(spark, stock_rows).selectExpr(
        "'acme' AS tenant_id",
        *FILTER_COLUMNS,
        "'north' AS _region",
        "'arden' AS _country",
        "id AS quantity",
        "'HEALTHY' AS stock_status",
        "false AS risk_flag",
    )
    columns_by_filter = dict(
        zip(("product_skus", "categories", "warehouse_codes"), FILTER_COLUMNS)
    )
    requests_df = create_df_with_ids(spark, request_filters).selectExpr(
        "id AS question_id",
        "'acme' AS tenant_id",
        "'global' AS scope_level",
        "'' AS scope_value",
        "named_struct('least', 0) AS terms",
        "1 AS wanted",
        *(
            f"array_compact(array({column})) AS {filter_name}"
            for filter_name, column in columns_by_filter.items()
        ),
        *(
            f"CAST(array() AS array<string>) AS {filter_name}"
            for filter_name in ("regions", "countries")
        ),
    )
    return select_stock(
        requests_df, positions_df, F.lit(True), [F.col("quantity")], leaders=1
    )


def test_deduplicates_requests_and_applies_per_request_top_n(spark):
    positions_df = spark.range(40).selectExpr(
        "'acme' AS tenant_id",
        "'A' AS product_sku",
        "concat('W', id) AS warehouse_code",
        "'north' AS _region",
        "string(id % 4) AS _country",
        "id AS quantity",
        "'HEALTHY' AS stock_status",
        "false AS risk_flag",
    )
    empty_filters = ("product_skus", "warehouse_codes", "regions", "countries")
    requests_df = spark.range(50).selectExpr(
        "id AS question_id",
        "'acme' AS tenant_id",
        "'global' AS scope_level",
        "'' AS scope_value",
        "named_struct('least', 1) AS terms",
        "IF(id = 0, 5, 2) AS wanted",
        *(
            f"CAST(array() AS array<string>) AS {filter_name}"
            for filter_name in empty_filters
        ),
    )
    selection = select_stock(
        requests_df,
        positions_df,
        F.expr("quantity >= terms.least"),
        [F.col("quantity")],
        leaders=5,
    )
    assert selection.leaders.count() == 5 + 2
    assert selection.by_place.count() == 2 * 4
    top_rows = collect_tuples(
        selection.requests.join(selection.leaders, "request_id"),
        "question_id",
        "position.quantity",
    )
    assert top_rows == [
        (question_id, rank)
        for question_id in range(50)
        for rank in range(1, 3 if question_id else 6)
    ]


def test_positions_are_shuffled_only_for_product_or_warehouse_filters(
    spark, written_plans
):
    stock_rows = [(f"P{i}", "tools", "W1") for i in range(3000)]
    request_filters = [
        (None, None, None),
        (None, "tools", None),
        *((sku, None, None) for sku, _, _ in stock_rows),
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        select_by_filters(spark, stock_rows, request_filters)
    (plan,) = [
        plan for plan in written_plans if re.search("LocalTableScan .*quantity", plan)
    ]
    assert re.findall("BroadcastHashJoin|SortMergeJoin", plan) == [
        "BroadcastHashJoin",
        "SortMergeJoin",
    ]
    assert not re.search(r"SortMergeJoin \[[^\]]*cell#", plan)


@pytest.mark.parametrize(
    "asked",
    [[*product([None, "a", "B", ""], repeat=3)], [(None, "a", None)], [("a",) * 3], []],
)
def test_counts_each_row_once_with_null_empty_duplicate_and_shared_values(spark, asked):
    stock_rows = [*product(["a", "A", "b", "", None], repeat=3), ("a", "a", "a")]
    expected = []
    for question_id, filter_values in enumerate(asked):
        filters = {
            i: value.lower()
            for i, value in enumerate(filter_values)
            if value is not None
        }
        matched_ids = [
            n
            for n, row in enumerate(stock_rows)
            if filters == {i: row[i] and row[i].lower() for i in filters}
        ]
        expected.append(
            (question_id, len(matched_ids), sum(matched_ids), min(matched_ids))
        )
    selection = select_by_filters(spark, stock_rows, asked)
    totals_df = selection.by_place.groupBy("request_id").agg(*sum_measures())
    result_df = selection.requests.join(totals_df, "request_id").join(
        selection.leaders, "request_id"
    )
    assert (
        collect_tuples(
            result_df, "question_id", "positions", "total_quantity", "position.quantity"
        )
        == expected
    )
