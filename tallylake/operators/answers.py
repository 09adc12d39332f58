"""Generate natural-language answers that state the stock covered, its metrics, and what could not be answered."""

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.columns import all_of
from tallylake.functions.coverage import (
    CRITICAL,
    HEALTHY,
    LOW,
    OUT_OF_STOCK,
    OVERSTOCKED,
    has_status,
)
from tallylake.operators import phrases
from tallylake.operators.access import ALLOWED
from tallylake.operators.dashboard import TRANSFERS
from tallylake.operators.interpretation import LIMIT_COLUMNS, parse_questions
from tallylake.operators.keyed import skew_safe_join
from tallylake.operators.mentions import (
    EXCLUDED_NAMES,
    match_exact_names,
    build_vocabulary,
)
from tallylake.operators.retrieval import (
    OVERSTOCK,
    REGIONAL,
    matches_section,
    collect_by_rank,
)
from tallylake.operators.selections import StockSelection, select_stock, sum_measures
from tallylake.session import materialize, materialize_with_metrics

NO_DATA_MESSAGE = "No inventory data is available for this tenant, so the question cannot be answered."
NO_MATCH_MESSAGE = "Nothing matched: no such stock is recorded."
NO_HISTORY_MESSAGE = "Gold holds only the current stock, so what happened earlier, and why, is not answered here."

_HISTORY_PATTERN = r"(?i)\b(?:why|again|ago|changed?|since|overnight|yesterday|shrinking|growing|trend|was|were|did)\b"

# Access decision -> denial reason.
_DENIAL_MESSAGES = {
    "no_grant": "you have no valid role in this tenant",
    "bad_scope": "the scope that you asked for does not exist",
    "too_wide": "the scope that you asked for is wider than your role allows",
    "no_place": "your role has no place at the level that you asked for",
}
# Position column -> entity kind.
_ENTITY_KINDS = {
    "product_sku": "product",
    "warehouse_code": "warehouse",
    "_region": "region",
    "_country": "country",
}
_PRODUCT_DETAIL_COLUMNS = ("product_name", "category", "brand")


def answer_questions(
    questions_df: DataFrame,
    health_df: DataFrame,
    products_df: DataFrame,
    default_limit: int = 3,
    max_limit: int = 100,
) -> DataFrame:
    """Build an ``answer`` for each question from the positions matching its parsed query across the whole tenant.

    Totals cover all matching positions. The answer lists the first ``default_limit`` in the query's sort order, or as
    many as the question requests. A request for more than ``max_limit`` is truncated, and the answer says so.
    """
    positions_df = _with_transfer_source(_with_product_details(health_df, products_df))
    vocabulary = build_vocabulary(
        health_df.withColumnsRenamed(_ENTITY_KINDS),
        products_df.withColumnRenamed("sku", "product"),
    )
    statuses = F.col("stock_statuses")
    is_transfer = F.col("report").eqNullSafe(TRANSFERS)
    is_about_overstock = statuses == F.lit([OVERSTOCKED])
    default_order = F.when(is_about_overstock, "coverage_days DESC").otherwise(
        "coverage_days ASC"
    )
    queries_df, max_requested_rows = materialize_with_metrics(
        parse_questions(questions_df, vocabulary)
        .withColumn(
            "stock_statuses",
            F.when(is_transfer, F.lit([OUT_OF_STOCK, CRITICAL, LOW])).otherwise(
                statuses
            ),
        )
        .withColumns(
            {
                "order_by": F.coalesce("order_by", default_order),
                "needs_donor": is_transfer,
            }
        ),
        F.max("row_limit"),
    )
    terms = F.struct(
        statuses,
        *LIMIT_COLUMNS,
        "exclusive_limits",
        EXCLUDED_NAMES,
        "order_by",
        "needs_donor",
    )
    requests_df = queries_df.withColumns(
        {"terms": terms, "scope_level": F.lit("global"), "scope_value": F.lit("")}
    )
    requests_df = requests_df.withColumn(
        "wanted", F.greatest(F.coalesce("row_limit", F.lit(default_limit)), F.lit(1))
    )
    top_n = max(default_limit, min(max_limit, max_requested_rows or 0))
    selection = select_stock(
        requests_df,
        positions_df,
        _matches_filters() & ~_is_excluded(positions_df),
        _build_sort_keys(),
        top_n,
    )

    filter_phrases = [
        *phrases.format_names(),
        phrases.format_alternatives("anything but", F.col(EXCLUDED_NAMES)),
        phrases.format_alternatives(
            "status", F.transform(statuses, phrases.status_in_words)
        ),
        *phrases.format_limits(),
        F.when(is_transfer, "stock to draw on in the same region"),
    ]
    filter_summary = F.nullif(F.concat_ws("; ", *filter_phrases), F.lit(""))
    is_truncated = (F.col("row_limit") > max_limit) & (F.col("positions") > max_limit)
    answer = F.concat_ws(
        "\n",
        F.concat(
            F.lit("No stock is filed under "),
            "unknown_place",
            F.lit(", so this covers all places."),
        ),
        F.coalesce(
            F.concat(F.lit("For "), filter_summary, F.lit(":")),
            F.lit("No filter was recognised. For all stock:"),
        ),
        *_format_results(F.transform("leaders", _format_position_with_source)),
        F.when(is_truncated, f"Only the first {max_limit} are named here."),
        phrases.format_recommendation(is_about_overstock),
        F.when(F.col("question").rlike(_HISTORY_PATTERN), NO_HISTORY_MESSAGE),
    )
    stocked_tenants_df = materialize(
        health_df.select("tenant_id", F.lit(True).alias("has_stock")).distinct()
    )
    return skew_safe_join(
        _with_query_results(queries_df, selection), stocked_tenants_df, ["tenant_id"]
    ).select(
        "question_id",
        "tenant_id",
        F.col("gold_view").alias("data_used"),
        F.when(F.col("has_stock"), answer).otherwise(NO_DATA_MESSAGE).alias("answer"),
    )


def answer_scoped_questions(
    authorized_df: DataFrame,
    coverage_df: DataFrame,
    org_units_df: DataFrame,
    products_df: DataFrame,
    warehouses_df: DataFrame,
) -> DataFrame:
    """Answer each allowed question from the matching stock in its scope, and return a denial message for the rest.

    The lead is the position with the lowest coverage, or the highest if the question is about overstock.
    """
    vocabulary = build_vocabulary(
        org_units_df.select("tenant_id", "region", "country"),
        products_df.select("tenant_id", F.col("sku").alias("product"), "category"),
        warehouses_df.select("tenant_id", F.col("code").alias("warehouse")),
    )
    is_allowed = F.col("decision") == ALLOWED
    is_about_overstock = matches_section(OVERSTOCK)
    order_by = F.when(is_about_overstock, "coverage_days DESC").otherwise(
        "coverage_days ASC"
    )
    group_by = F.when(matches_section(REGIONAL) | (F.size("regions") > 0), "_country")
    matched_df = match_exact_names(authorized_df, vocabulary)
    queries_df = materialize(
        matched_df.withColumns({"order_by": order_by, "group_by": group_by})
    )

    use_scope_warehouse = (F.col("scope_level") == "warehouse") & (
        F.size("warehouse_codes") == 0
    )
    warehouse_codes = F.when(use_scope_warehouse, F.array("scope_value")).otherwise(
        F.col("warehouse_codes")
    )
    requests_df = queries_df.filter(is_allowed).withColumns(
        {
            "terms": F.struct("order_by"),
            "warehouse_codes": warehouse_codes,
            "wanted": F.lit(1),
        }
    )
    positions_df = _with_product_details(
        coverage_df, products_df.select("tenant_id", "sku", "category")
    )
    selection = select_stock(
        requests_df, positions_df, F.lit(True), _build_sort_keys()[:1], leaders=1
    )

    scope_label = F.coalesce(
        F.concat("scope_level", F.lit(" "), "scope_value"),
        F.lit("all of your organisation"),
    )
    filter_summary = F.concat_ws(
        "; ", F.concat(F.lit("Scope: "), scope_label), *phrases.format_names()
    )
    result_lines = _format_results(F.transform("leaders", phrases.position_in_words))
    answer = F.concat_ws(
        "\n",
        F.concat(filter_summary, F.lit(".")),
        *result_lines,
        phrases.format_recommendation(is_about_overstock),
    )
    denial = F.coalesce(
        *(
            F.when(F.col("decision") == name, f"Refused: {reason}.")
            for name, reason in _DENIAL_MESSAGES.items()
        )
    )
    measure_columns = (
        "positions",
        "total_quantity",
        "risk_positions",
        "overstocked_positions",
    )
    return _with_query_results(queries_df, selection).select(
        "question_id",
        "decision",
        *(
            F.when(is_allowed, F.zeroifnull(name)).alias(name)
            for name in measure_columns
        ),
        F.get("leaders.product_sku", 0).alias("lead_sku"),
        F.get("leaders.warehouse_code", 0).alias("lead_warehouse"),
        F.coalesce(denial, answer).alias("answer"),
    )


def _with_product_details(health_df: DataFrame, products_df: DataFrame) -> DataFrame:
    detail_columns = [
        name for name in _PRODUCT_DETAIL_COLUMNS if name in products_df.columns
    ]
    positions_df = health_df.select(
        "tenant_id",
        *_ENTITY_KINDS,
        "quantity",
        "coverage_days",
        "stock_status",
        "risk_flag",
    )
    catalogue_df = products_df.select(
        "tenant_id", F.col("sku").alias("product_sku"), *detail_columns
    )
    return skew_safe_join(positions_df, catalogue_df, ["tenant_id", "product_sku"])


def _with_transfer_source(positions_df: DataFrame) -> DataFrame:
    """Add a ``donor`` to understocked positions: the largest well-stocked position of the same product and region."""
    join_keys = ["tenant_id", "product_sku", "_region"]
    is_well_stocked = has_status(HEALTHY, OVERSTOCKED)
    donor = F.max(F.struct("quantity", "warehouse_code")).alias("donor")
    donors_df = positions_df.filter(is_well_stocked).groupBy(join_keys).agg(donor)
    return skew_safe_join(positions_df, donors_df, join_keys).withColumn(
        "donor", F.when(~is_well_stocked, F.col("donor"))
    )


def _format_position_with_source(position: Column) -> Column:
    donor = position["donor"]
    quantity_text = phrases.format_count(donor["quantity"], "unit")
    source_parts = [
        F.lit(", which "),
        donor["warehouse_code"],
        F.lit(" can restock from its "),
        quantity_text,
    ]
    return F.concat_ws("", phrases.position_in_words(position), F.concat(*source_parts))


def _matches_filters() -> Column:
    terms = F.col("terms")

    def is_within_limit(limit: str) -> Column:
        bound, _, column = limit.partition("_")
        value = F.coalesce(F.col(column).cast("double"), F.lit(float("inf")))
        margin = value - terms[limit] if bound == "min" else terms[limit] - value
        return (
            margin.isNull()
            | (margin > 0)
            | ((margin == 0) & ~F.array_contains(terms["exclusive_limits"], limit))
        )

    statuses = terms["stock_statuses"]
    matches_status = (F.size(statuses) == 0) | F.array_contains(
        statuses, F.col("stock_status")
    )
    return all_of(
        [
            matches_status,
            ~terms["needs_donor"] | F.col("donor").isNotNull(),
            *map(is_within_limit, LIMIT_COLUMNS),
        ]
    )


def _is_excluded(positions_df: DataFrame) -> Column:
    excluded = F.col("terms")[EXCLUDED_NAMES]
    names = F.array_compact(
        F.array(
            *(
                F.lower(name)
                for name in (*_ENTITY_KINDS, *_PRODUCT_DETAIL_COLUMNS)
                if name in positions_df.columns
            )
        )
    )
    return (F.size(excluded) > 0) & F.arrays_overlap(
        F.transform(excluded, F.lower), names
    )


def _build_sort_keys() -> list[Column]:
    """Build ascending sort keys for ``terms.order_by``. Stock without demand is treated as having infinite coverage."""
    order = F.col("terms.order_by")
    quantity = F.col("quantity").cast("double")
    sign = F.when(order.isin("coverage_days DESC", "quantity DESC"), -1).otherwise(1)
    sort_value = F.when(order.startswith("quantity"), quantity).otherwise(
        F.coalesce("coverage_days", F.lit(float("inf")))
    )
    return [sign * sort_value, sign * quantity]


def _with_query_results(queries_df: DataFrame, selection: StockSelection) -> DataFrame:
    """Add each query's totals, top positions (``leaders``) and, if requested, a ``breakdown`` by country or region."""
    group_by = F.col("group_by")
    join_keys = ["request_id", "group_by"]
    groupings_df = (
        selection.requests.filter(group_by.isin("_country", "_region"))
        .select(*join_keys, "order_by")
        .distinct()
    )
    location_totals_df = selection.by_place.join(groupings_df, "request_id")
    location = F.lower(
        F.when(group_by == "_region", F.col("_region")).otherwise(F.col("_country"))
    ).alias("place")
    sort_value = F.when(
        F.col("order_by").isin("coverage_days DESC", "quantity DESC"),
        F.col("total_quantity"),
    )
    line = F.concat_ws(
        ": ",
        F.coalesce(F.nullif("place", F.lit("")), F.lit("no place")),
        phrases.format_totals(),
    )
    breakdowns_df = (
        location_totals_df.groupBy(*join_keys, "order_by", location)
        .agg(*sum_measures())
        .withColumn("row_rank", -sort_value.otherwise(F.col("positions")))
        .groupBy(join_keys)
        .agg(collect_by_rank(line).alias("breakdown"))
    )
    totals_df = selection.by_place.groupBy("request_id").agg(*sum_measures())
    top_positions_df = selection.leaders.groupBy("request_id").agg(
        collect_by_rank(F.col("position")).alias("leaders")
    )
    results_df = skew_safe_join(
        selection.requests.select("question_id", *join_keys), breakdowns_df, join_keys
    )
    results_df = skew_safe_join(
        results_df,
        totals_df.join(top_positions_df, "request_id", "left"),
        ["request_id"],
    )
    return queries_df.join(results_df.drop(*join_keys), "question_id", "left")


def _format_results(position_descriptions: Column) -> list[Column]:
    return [
        F.when(
            F.col("positions") > 0, F.concat(phrases.format_totals(), F.lit("."))
        ).otherwise(NO_MATCH_MESSAGE),
        F.concat(
            F.lit("By place, largest first:\n- "), F.array_join("breakdown", "\n- ")
        ),
        F.concat(
            F.lit("Led by "), F.array_join(position_descriptions, "; "), F.lit(".")
        ),
    ]
