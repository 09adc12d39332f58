"""Compute the six dashboard reports for every tenant and scope as a single table."""

from pyspark.sql import Column, DataFrame, functions as F

from tallylake.operators import reports
from tallylake.operators.keyed import skew_safe_join, union_all
from tallylake.operators.supply import transfer_plan
from tallylake.session import run_concurrently
from tallylake.sources.tables import create_empty_df

AT_RISK = "at_risk"
OVERSTOCK = "overstocked"
LOWEST_COVERAGE = "lowest_coverage"
TRANSFERS = "transfers"
HEALTH = "health"
WORST_COUNTRY = "worst_country"

_SCOPE_KEYS = ("tenant_id", "scope_level", "scope_value")
_ANSWER_SCHEMA = (
    "tenant_id string, scope_level string, scope_value string, question string, subject string, place string, "
    "to_place string, amount bigint, coverage_days double, row_rank bigint"
)
_DISPLAY_COLUMNS = (
    "subject",
    "place",
    "to_place",
    "amount",
    "coverage_days",
    "row_rank",
)

# Report name -> (report function, its source columns in _DISPLAY_COLUMNS order).
_REPORTS = {
    AT_RISK: (
        reports.critical_positions,
        (
            "product_sku",
            "warehouse_code",
            None,
            "quantity",
            "coverage_days",
            "urgency_rank",
        ),
    ),
    OVERSTOCK: (
        reports.overstock_report,
        (
            "product_sku",
            "_region",
            None,
            "total_qty",
            "avg_coverage_days",
            "overstock_rank",
        ),
    ),
    LOWEST_COVERAGE: (
        reports.lowest_coverage_products,
        ("product_sku", None, None, "positions", "min_coverage_days", "coverage_rank"),
    ),
    TRANSFERS: (
        transfer_plan,
        ("product_sku", "from_warehouse", "to_warehouse", "quantity", None, None),
    ),
    HEALTH: (
        reports.status_counts,
        ("stock_status", None, None, "positions", None, None),
    ),
    WORST_COUNTRY: (
        reports.critical_by_country,
        (None, "_country", None, "critical_positions", None, "country_rank"),
    ),
}


def build_dashboard_answers(coverage_df: DataFrame) -> DataFrame:
    """Compute every report for each tenant at the global, region and country scope levels."""

    def build_scope(level: str, value: Column) -> Column:
        return F.struct(F.lit(level).alias("scope_level"), value.alias("scope_value"))

    scopes = [
        build_scope("global", F.lit(None)),
        *(build_scope(level, F.lower(f"_{level}")) for level in ("region", "country")),
    ]
    scoped_df = coverage_df.select("*", F.inline(F.array(*scopes)))

    def build_report(name: str) -> DataFrame:
        report_fn, columns = _REPORTS[name]
        display_columns = (
            F.col(column).alias(alias)
            for column, alias in zip(columns, _DISPLAY_COLUMNS)
            if column
        )
        return report_fn(scoped_df, per=_SCOPE_KEYS).select(
            *_SCOPE_KEYS, F.lit(name).alias("question"), *display_columns
        )

    return union_all(
        [
            create_empty_df(coverage_df.sparkSession, _ANSWER_SCHEMA),
            *run_concurrently(coverage_df.sparkSession, build_report, _REPORTS),
        ]
    )


def lookup_report_answers(requests_df: DataFrame, answers_df: DataFrame) -> DataFrame:
    """Return the report rows matching each request's tenant, scope and ``report``, with its ``question_id``."""

    def with_scope_key(df: DataFrame) -> DataFrame:
        return df.withColumn("scope_key", F.coalesce(F.lower("scope_value"), F.lit("")))

    join_keys = ["tenant_id", "scope_level", "scope_key"]
    questions_df = with_scope_key(requests_df).select(
        "question_id", *join_keys, F.col("report").alias("question")
    )
    return skew_safe_join(
        questions_df, with_scope_key(answers_df), [*join_keys, "question"], "inner"
    ).select("question_id", *answers_df.columns)
