"""From a table of plain-language questions to the Gold rows, and the context text, that answer them.

A question is routed to sections by keywords. Each tenant's sections are ranked and rendered once and
then joined to its questions, so the work grows with positions plus questions, not with their product.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from tallylake.functions.coverage import OVERSTOCKED, has_status
from tallylake.operators.health import RISK_STATUSES, GoldViews
from tallylake.operators.keyed import (
    skew_safe_join,
    top_n_with_group_size,
    union_all,
    with_column_evaluated_once,
)
from tallylake.session import materialize

# In the order in which a context shows them. The last is for questions that match no other.
STOCK_RISK, OVERSTOCK, REGIONAL, INVENTORY = SECTIONS = (
    "stock_risk",
    "overstocked",
    "regional",
    "inventory",
)

# The keywords that route a question to each section.
SECTION_KEYWORDS = {
    STOCK_RISK: (
        "risk",
        "stock out",
        "stockout",
        "critical",
        "run out",
        "shortage",
        "empty",
        "zero",
        "days",
    ),
    OVERSTOCK: ("overstock", "excess", "too much", "surplus", "holding"),
    REGIONAL: (
        "europe",
        "european",
        "region",
        "country",
        "countries",
        "germany",
        "uk",
        "france",
        "spain",
        "italy",
    ),
}

# The columns that a context shows for positions and for the regional summary.
_POSITION_COLUMNS = (
    "product_sku",
    "warehouse_code",
    "_country",
    "_region",
    "quantity",
    "available_qty",
    "coverage_days",
    "stock_status",
)
_SUMMARY_COLUMNS = (
    "product_sku",
    "_country",
    "_region",
    "total_quantity",
    "avg_coverage_days",
    "min_coverage_days",
    "critical_warehouses",
    "overstocked_warehouses",
)

EVIDENCE_ROWS = 10

Keywords = Mapping[str, Sequence[str]]


def matches_section(section: str, keywords: Keywords = SECTION_KEYWORDS) -> Column:
    """Whether ``question`` contains one of the section's keywords in any case, even inside a word."""
    return F.lower("question").rlike("|".join(map(re.escape, keywords[section])))


def with_sections(
    questions: DataFrame, keywords: Keywords = SECTION_KEYWORDS
) -> DataFrame:
    """Add the ``sections`` that each question asks for, in order."""
    matches = [
        F.when(matches_section(section, keywords), section)
        for section in SECTIONS
        if keywords.get(section)
    ]
    matched = with_column_evaluated_once(
        questions, "sections", F.concat_ws(",", *matches)
    )
    sections = F.when(F.col("sections") == "", INVENTORY).otherwise(F.col("sections"))
    return matched.withColumn("sections", F.split(sections, ","))


def route_questions(
    questions: DataFrame, keywords: Keywords = SECTION_KEYWORDS
) -> DataFrame:
    """One row per question and ``section``, with that section's fixed ``section_order``."""
    routes = with_sections(questions, keywords).select(
        "question_id", "tenant_id", F.explode("sections").alias("section")
    )
    return routes.withColumn(
        "section_order",
        F.array_position(F.lit(list(SECTIONS)), F.col("section")).cast("int"),
    )


def build_fallback_sections(health: DataFrame) -> DataFrame:
    """The full risk and overstock sections; one that would be empty holds all of the tenant's positions."""
    stored = materialize(health)
    belongs = {
        STOCK_RISK: has_status(*RISK_STATUSES),
        OVERSTOCK: has_status(OVERSTOCKED),
    }
    empty = stored.groupBy("tenant_id").agg(
        *((~F.bool_or(test)).alias(f"no_{name}") for name, test in belongs.items())
    )
    sections = [
        F.struct(
            F.lit(name).alias("section"),
            F.col(f"no_{name}").alias("is_fallback"),
            test.alias("belongs"),
        )
        for name, test in belongs.items()
    ]
    # Stored, the one row per tenant is known to be small, and the positions are joined without a shuffle.
    return (
        skew_safe_join(stored, materialize(empty), ["tenant_id"])
        .select(*health.columns, F.inline(F.array(*sections)))
        .filter(F.col("belongs") | F.col("is_fallback"))
        .drop("belongs")
    )


def get_top_section_rows(views: GoldViews, rows: int = EVIDENCE_ROWS) -> DataFrame:
    """The most urgent rows of each tenant's sections, by ``row_rank``, with the section's full ``section_rows``.

    An empty risk or overstock section stands for all positions and is marked ``is_fallback``.
    """
    as_position = {
        "quantity": F.col("total_quantity"),
        "coverage_days": F.col("min_coverage_days"),
        "stock_status": F.col("region_stock_status"),
    }
    contents = {
        STOCK_RISK: views.stock_risk.select("tenant_id", *_POSITION_COLUMNS),
        OVERSTOCK: views.inventory_health.filter(has_status(OVERSTOCKED)).select(
            "tenant_id", *_POSITION_COLUMNS
        ),
        REGIONAL: views.regional_summary.withColumns(as_position).select(
            "tenant_id", *_SUMMARY_COLUMNS, *as_position
        ),
        INVENTORY: views.inventory_health.select("tenant_id", *_POSITION_COLUMNS),
    }
    tagged = union_all(
        content.withColumn("section", F.lit(name)) for name, content in contents.items()
    )
    urgency = [
        "coverage_days",
        "quantity",
        "product_sku",
        "warehouse_code",
        "_region",
        "_country",
    ]
    heads = top_n_with_group_size(
        tagged, ["tenant_id", "section"], urgency, rows, "section_rows"
    )

    own = F.col("own_section")
    empty = F.array_except(
        F.lit([STOCK_RISK, OVERSTOCK]),
        F.collect_set(own).over(Window.partitionBy("tenant_id")),
    )
    return (
        heads.withColumnRenamed("section", "own_section")
        .withColumn(
            "stands_for",
            F.when(own == INVENTORY, F.array_append(empty, own)).otherwise(
                F.array(own)
            ),
        )
        .withColumn("section", F.explode("stands_for"))
        .withColumn("is_fallback", F.col("section") != own)
        .drop("own_section", "stands_for")
    )


def retrieve_question_evidence(
    questions: DataFrame, views: GoldViews, rows: int = EVIDENCE_ROWS
) -> DataFrame:
    """The most urgent rows behind each section of each question, from the question's own tenant."""
    columns = [
        "section",
        "row_rank",
        "tenant_id",
        "is_fallback",
        "section_rows",
        "product_sku",
        "warehouse_code",
        "_region",
        "_country",
        "quantity",
        "coverage_days",
        "stock_status",
    ]
    heads = materialize(get_top_section_rows(views, rows).select(*columns))
    return skew_safe_join(
        route_questions(questions), heads, ["tenant_id", "section"], "inner"
    ).select("question_id", *columns)


def collect_by_rank(value: Column) -> Column:
    """Aggregate over the head of one section: the values as an array, by ``row_rank``."""
    return F.sort_array(F.collect_list(F.struct("row_rank", value.alias("value"))))[
        "value"
    ]


def format_one_decimal(number: Column | str) -> Column:
    """A number as text, rounded half-even to one decimal."""
    return F.bround(number, 1).cast("decimal(30,1)").cast("string")


def _format_row(columns: Sequence[str]) -> Column:
    cells = (
        (
            format_one_decimal(name)
            if name.endswith("coverage_days")
            else F.col(name).cast("string")
        )
        for name in columns
    )
    return F.regexp_replace(F.array_join(F.array(*cells), " | ", "null"), r"\R", " ")


def with_section_values(
    questions: DataFrame, per_section: DataFrame, value: Column
) -> DataFrame:
    """Add each question's ``sections``, and ``by_section``, a map from section to ``value`` for its tenant."""
    by_section = F.map_from_entries(F.collect_list(F.struct("section", value)))
    per_tenant = materialize(
        per_section.groupBy("tenant_id").agg(by_section.alias("by_section"))
    )
    return skew_safe_join(with_sections(questions), per_tenant, ["tenant_id"])


def build_question_context(
    questions: DataFrame, views: GoldViews, rows: int = EVIDENCE_ROWS
) -> DataFrame:
    """For each question, the text that a language model would answer from: a small table per section."""
    regional = F.col("section") == REGIONAL
    line = F.when(regional, _format_row(_SUMMARY_COLUMNS)).otherwise(
        _format_row(_POSITION_COLUMNS)
    )
    header = F.when(regional, " | ".join(_SUMMARY_COLUMNS)).otherwise(
        " | ".join(_POSITION_COLUMNS)
    )
    tables = (
        get_top_section_rows(views, rows)
        .groupBy("tenant_id", "section", "section_rows")
        .agg(collect_by_rank(line).alias("lines"))
    )
    rendered = F.struct(
        F.format_string("## %s (%d records)", "section", "section_rows").alias(
            "heading"
        ),
        F.concat_ws("\n", header, "lines").alias("body"),
        F.size("lines").alias("shown"),
    )

    def part(section: Column) -> Column:
        nothing = F.struct(
            F.concat(F.lit("## "), section).alias("heading"),
            F.lit("No data available.").alias("body"),
            F.lit(0).alias("shown"),
        )
        return F.coalesce(F.try_element_at("by_section", section), nothing)

    texts = F.transform(
        "parts", lambda each: F.concat_ws("\n", each["heading"], each["body"])
    )
    return (
        with_section_values(questions, tables, rendered)
        .withColumn("parts", F.transform("sections", part))
        .select(
            "question_id",
            "tenant_id",
            F.array_join("sections", ",").alias("data_used"),
            F.array_join("parts.heading", "\n").alias("headings"),
            F.aggregate(
                "parts.shown", F.lit(0), lambda so_far, shown: so_far + shown
            ).alias("rows_shown"),
            F.array_join(texts, "\n\n").alias("context"),
        )
    )
