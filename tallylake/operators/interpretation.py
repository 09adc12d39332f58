"""Parse English questions into structured queries against the Gold views."""

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.functions.coverage import (
    CRITICAL,
    HEALTHY,
    LOW,
    OUT_OF_STOCK,
    OVERSTOCKED,
)
from tallylake.operators.dashboard import (
    AT_RISK,
    HEALTH,
    LOWEST_COVERAGE,
    OVERSTOCK,
    TRANSFERS,
    WORST_COUNTRY,
)
from tallylake.operators.health import RISK_STATUSES
from tallylake.operators.keyed import with_column_evaluated_once
from tallylake.operators.mentions import (
    EXCLUDED_NAMES,
    NAME_LIST_COLUMNS,
    match_normalized_names,
    normalize_text,
    build_vocabulary,
)

LIMIT_COLUMNS = (
    "min_coverage_days",
    "max_coverage_days",
    "min_quantity",
    "max_quantity",
)

_STATUSES = [OUT_OF_STOCK, CRITICAL, LOW, HEALTHY, OVERSTOCKED]

# Regex pattern -> the stock statuses it selects.
_STATUS_PATTERNS = {
    "empty|zero|out of stock|stock(?:ed)? out|sold out": [OUT_OF_STOCK],
    "risks?|critical|shortages?|short of|stock-?outs?|stocking out|r[ua]n(?:s|ning)? out": [
        OUT_OF_STOCK,
        CRITICAL,
    ],
    "low on|running low|low stock": [OUT_OF_STOCK, CRITICAL, LOW],
    "healthy": [HEALTHY],
    "overstock(?:ed)?|excess|surplus|too much|too many|holding more|spare": [
        OVERSTOCKED
    ],
}
_NEGATION_PATTERN = (
    r"(?:\b(?:not|no|never|without|except|excluding|neither|nor)|n['’]t) "
    r"(?:(?:a|an|any|at|be|currently|danger|going|in|longer|of|risk|the|to|yet) )*"
)
_NEGATED_STATUS_PATTERN = rf"{_NEGATION_PATTERN}(?:{'|'.join(_STATUS_PATTERNS)})\b"
# The capture group holds the excluded terms, up to the end of the sentence or the next verb or preposition.
_EXCLUSION_PATTERN = (
    r"\b(?:except|excluding|other than|apart from|outside|but not|not(?= (?:at|for|from|in) ))"
    r"(?: (?:at|for|from|in|of|the|those)(?= ))*+( .*?)"
    r"(?:[.?!;:)]| (?:across|are|at|by|do|does|for|has|have|how|in|is|per|that|what|where|which|will|with) |$)"
)

# Query column value -> the regex pattern that selects it. The first match takes precedence.
_GROUP_BY_PATTERNS = {
    "_country": "(?:by|each|per|which) country|countries",
    "_region": "(?:by|each|per|which) region|regions",
    "warehouse_code": "(?:by|each|per|which) warehouses?",
    "product_sku": "(?:by|each|per|which) (?:product|sku)s?",
}
_ORDER_BY_PATTERNS = {
    "coverage_days ASC": r"(?:lowest|least|shortest|worst|fewest) (?:\w+ ){0,2}(?:coverage|cover|days)|out first",
    "coverage_days DESC": r"(?:highest|most|longest|best) (?:\w+ ){0,2}(?:coverage|cover|days)|lasts? (?:the )?longest",
    "positions DESC": r"most (?:\w+ ){0,2}(?:positions|shortages|stock-?outs)|worst country",
    "quantity ASC": "(?:lowest|least|smallest|fewest) (?:stock|quantity|quantities|units|inventory)",
    "quantity DESC": "(?:highest|most|largest|biggest) (?:stock|quantity|quantities|units|inventory|surplus|excess)",
}

# Comparison pattern preceding a number -> the bound it sets, and whether that bound is exclusive.
_COMPARISON_PATTERNS = {
    "(?:no|not) (?:more|longer) than|not (?:over|above)|at most|up to|<=": (
        "max",
        False,
    ),
    "(?:no|not) (?:less|fewer) than|not (?:under|below)|at least|>=": ("min", False),
    "(?:less|fewer|shorter) than|under|below|<": ("max", True),
    "(?:more|longer|greater) than|over|above|beyond|>": ("min", True),
}
_NUMBER_WORDS = "one two three four five six seven eight nine ten eleven twelve".split()
_NUMBER_PATTERN = rf"\d{{1,3}}(?:,\d{{3}})+(?:\.\d+)?|\d*\.\d+|\d+|(?:{'|'.join(_NUMBER_WORDS)}|a|next)(?= )"
_DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 30, "year": 365}
# Capture groups: lookback prefix, comparison, range start, number, unit and suffix.
_AMOUNT_PATTERN = (
    rf"(?<![\w.,-])((?:the last|the past|the previous) )?(?:({'|'.join(_COMPARISON_PATTERNS)}) ?)?"
    rf"(?:(?:between |from )?({_NUMBER_PATTERN})(?: and | to |-))?(-?(?:{_NUMBER_PATTERN}))[ -]?"
    rf"({'|'.join(_DAYS_PER_UNIT)}|unit|piece|item)s?\b(?: (ago|or more|or longer))?"
)


def build_structured_queries(
    questions: DataFrame, org_units: DataFrame, products: DataFrame
) -> DataFrame:
    """Run :func:`parse_questions` with a vocabulary built from the org units and the product catalogue."""
    locations = org_units.withColumnRenamed("warehouse_code", "warehouse")
    catalogue = products.withColumnRenamed("sku", "product")
    return parse_questions(questions, build_vocabulary(locations, catalogue)).drop(
        "question"
    )


def parse_questions(questions: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Parse each question into a target ``gold_view`` with filters, grouping and sort order.

    Array columns act as IN filters; an empty array applies no filter. Stock matching any of the ``excluded_names``
    (e.g. "except lamps") is filtered out. Limits are inclusive unless listed in ``exclusive_limits``.
    ``report`` names the dashboard report that answers the question, if any. A location that is mentioned
    but missing from the tenant's vocabulary is returned in ``unknown_place``.
    """
    input_df = questions.select("question_id", "tenant_id", "question")
    parsed_df = with_parsed_terms(
        match_normalized_names(
            input_df, vocabulary, _extract_exclusions(_question_text())
        )
    )
    has_area = F.size("regions") + F.size("countries") > 0
    is_regional = (has_area | F.col("group_by").isin("_country", "_region")) & (
        F.size("warehouse_codes") == 0
    )
    statuses = F.col("stock_statuses")
    view = (
        F.when(
            F.size(statuses) == 0,
            F.when(is_regional, "regional_summary").otherwise("inventory_health"),
        )
        .when(
            F.forall(statuses, lambda status: status.isin(*RISK_STATUSES)), "stock_risk"
        )
        .otherwise("inventory_health")
    )
    location = F.regexp_extract(
        "question", r"\b(?:in|across) (?:the )?(\p{Lu}\p{Ll}++)(?![\w-])", 1
    )
    is_known = has_area | F.lower(
        F.concat_ws(" ", *NAME_LIST_COLUMNS.values(), EXCLUDED_NAMES)
    ).contains(F.lower(location))
    return parsed_df.select(
        "question_id",
        "tenant_id",
        "question",
        view.alias("gold_view"),
        statuses,
        *NAME_LIST_COLUMNS.values(),
        EXCLUDED_NAMES,
        *LIMIT_COLUMNS,
        "exclusive_limits",
        "row_limit",
        "group_by",
        "order_by",
        "report",
        F.when(~is_known, location).alias("unknown_place"),
    )


def with_parsed_terms(questions: DataFrame) -> DataFrame:
    """Add the query columns that can be parsed from ``question`` alone, without the tenant's vocabulary."""
    text = F.col("_text")
    parsed_df = with_column_evaluated_once(questions, "_text", _question_text())
    parsed_df = with_column_evaluated_once(parsed_df, "_bounds", _parse_bounds(text))
    bounds = {
        name: F.get(F.filter("_bounds", lambda bound: bound["limit"] == name), 0)
        for name in LIMIT_COLUMNS
    }
    parsed_df = parsed_df.withColumns(
        {
            **{name: bound["value"] for name, bound in bounds.items()},
            "exclusive_limits": F.array_compact(
                F.array(*(F.when(b["is_strict"], n) for n, b in bounds.items()))
            ),
            "row_limit": F.regexp_extract(
                text, r"\b(?:top|first|worst) (\d+)\b", 1
            ).try_cast("int"),
            "group_by": _first_matching_value(text, _GROUP_BY_PATTERNS),
            "order_by": _first_matching_value(
                F.regexp_replace(text, r"\bat (?:least|most)\b", ""), _ORDER_BY_PATTERNS
            ),
        }
    )
    parsed_df = with_column_evaluated_once(
        parsed_df, "stock_statuses", _parse_statuses(text)
    )
    return parsed_df.withColumn("report", _detect_report(text)).drop("_text", "_bounds")


def _question_text() -> Column:
    return F.regexp_replace(normalize_text("question"), r"[\s\h]+", " ")


def _extract_exclusions(text: Column) -> Column:
    """Extract the text of exclusion clauses. A negated status such as "not at risk" does not start one."""
    return F.array_join(
        F.regexp_extract_all(
            F.regexp_replace(text, _NEGATED_STATUS_PATTERN, "."),
            F.lit(_EXCLUSION_PATTERN),
            1,
        ),
        " ",
    )


def _matches_phrase(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\b(?:{pattern})\b")


def _first_matching_value(text: Column, patterns: dict[str, str]) -> Column:
    return F.coalesce(
        *(
            F.when(_matches_phrase(text, pattern), value)
            for value, pattern in patterns.items()
        )
    )


def _parse_bounds(text: Column) -> Column:
    """Parse numeric bounds from text into an array of (``limit``, ``value``, ``is_strict``) structs.

    A duration without a comparison is treated as an upper bound on coverage. Lookback periods
    and quantities without a comparison are ignored.
    """

    def parse_amount(amount: Column) -> Column:
        lookback, comparison, start, number, unit, suffix = (
            F.regexp_extract(amount, _AMOUNT_PATTERN, i) for i in range(1, 7)
        )
        days = F.coalesce(
            *(
                F.when(unit == name, num_days)
                for name, num_days in _DAYS_PER_UNIT.items()
            )
        )

        def build_bound(side: str, token: Column, is_strict: bool = False) -> Column:
            word_value = F.greatest(
                F.array_position(F.lit(_NUMBER_WORDS), token), F.lit(1)
            )
            value = F.coalesce(
                F.replace(token, F.lit(",")).try_cast("double"), word_value
            ) * F.coalesce(days, F.lit(1))
            limit = F.when(days.isNull(), f"{side}_quantity").otherwise(
                f"{side}_coverage_days"
            )
            return F.struct(
                limit.alias("limit"),
                F.round(value, 6).alias("value"),
                F.lit(is_strict).alias("is_strict"),
            )

        bounds = F.when((lookback != "") | (suffix == "ago"), F.array())
        bounds = bounds.when(
            start != "", F.array(build_bound("min", start), build_bound("max", number))
        )
        for pattern, (side, is_strict) in _COMPARISON_PATTERNS.items():
            bounds = bounds.when(
                comparison.rlike(f"^(?:{pattern})$"),
                F.array(build_bound(side, number, is_strict)),
            )
        bounds = bounds.when(suffix != "", F.array(build_bound("min", number)))
        return bounds.when(
            days.isNotNull(), F.array(build_bound("max", number))
        ).otherwise(F.array())

    return F.flatten(
        F.transform(F.regexp_extract_all(text, F.lit(_AMOUNT_PATTERN), 0), parse_amount)
    )


def _parse_statuses(text: Column) -> Column:
    """Return the requested statuses minus negated ones, or none if a more precise coverage bound is given."""

    def match_statuses(input_text: Column, prefix: str = "") -> Column:
        status_arrays = (
            F.when(
                input_text.rlike(rf"{prefix}\b(?:{pattern})\b"), F.lit(statuses)
            ).otherwise(F.array())
            for pattern, statuses in _STATUS_PATTERNS.items()
        )
        return F.array_distinct(F.concat(*status_arrays))

    requested = match_statuses(F.regexp_replace(text, _NEGATED_STATUS_PATTERN, ""))
    negated = match_statuses(text, _NEGATION_PATTERN)
    candidates = F.when(
        (F.size(requested) == 0) & (F.size(negated) > 0), F.lit(_STATUSES)
    ).otherwise(requested)
    has_no_coverage_bound = F.coalesce(
        "min_coverage_days", "max_coverage_days"
    ).isNull()
    return F.when(has_no_coverage_bound, F.array_except(candidates, negated)).otherwise(
        F.array()
    )


def _detect_report(text: Column) -> Column:
    statuses = F.col("stock_statuses")
    is_shortage_query = (F.size(statuses) > 0) & ~F.arrays_overlap(
        statuses, F.lit([HEALTHY, OVERSTOCKED])
    )
    return (
        F.when(
            _matches_phrase(
                text,
                "transfers?|rebalanc(?:e|ing)|balance (?:the )?(?:inventory|stock)",
            ),
            TRANSFERS,
        )
        .when(is_shortage_query & (F.col("group_by") == "_country"), WORST_COUNTRY)
        .when(F.col("order_by") == "coverage_days ASC", LOWEST_COVERAGE)
        .when(statuses == F.lit([OVERSTOCKED]), OVERSTOCK)
        .when(is_shortage_query | F.col("max_coverage_days").isNotNull(), AT_RISK)
        .when(_matches_phrase(text, "health|overall status"), HEALTH)
    )
