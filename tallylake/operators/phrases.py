"""Text templates for answers. Using templates ensures that every figure comes from the Gold layer."""

from pyspark.sql import Column, functions as F

from tallylake.operators.mentions import NAME_LIST_COLUMNS
from tallylake.operators.retrieval import format_one_decimal

# Limit column -> (inclusive wording, exclusive wording, unit).
_LIMIT_WORDING = {
    "min_coverage_days": ("at least", "more than", "days of coverage"),
    "max_coverage_days": ("at most", "less than", "days of coverage"),
    "min_quantity": ("at least", "more than", "units"),
    "max_quantity": ("at most", "fewer than", "units"),
}


def format_count(count: Column | str, noun: str) -> Column:
    """Format a count with a singular or plural noun, e.g. ``1 unit`` or ``18,500 units``."""
    count = F.col(count) if isinstance(count, str) else count
    return F.concat(
        F.format_number(count, 0), F.when(count == 1, f" {noun}").otherwise(f" {noun}s")
    )


def status_in_words(status: Column) -> Column:
    return F.lower(F.replace(status, F.lit("_"), F.lit(" ")))


def position_in_words(position: Column) -> Column:
    coverage = F.concat(
        format_one_decimal(position["coverage_days"]), F.lit(" days of coverage")
    )
    return F.format_string(
        "%s at %s (%s, %s, %s)",
        position["product_sku"],
        position["warehouse_code"],
        format_count(position["quantity"], "unit"),
        F.coalesce(coverage, F.lit("no demand")),
        status_in_words(position["stock_status"]),
    )


def format_alternatives(label: str, values: Column) -> Column:
    """Format labelled alternatives, e.g. ``country arden or belmar``. Return null for an empty array."""
    return F.when(
        F.size(values) > 0, F.concat(F.lit(f"{label} "), F.array_join(values, " or "))
    )


def format_names() -> list[Column]:
    return [
        format_alternatives(entity_type.replace("_", " "), F.col(column))
        for entity_type, column in NAME_LIST_COLUMNS.items()
    ]


def format_limits() -> list[Column]:
    return [
        F.concat(
            F.when(
                F.array_contains("exclusive_limits", name), f"{exclusive} "
            ).otherwise(f"{inclusive} "),
            F.call_function("format_number", F.col(name), F.lit("#,##0.###")),
            F.lit(f" {unit}"),
        )
        for name, (inclusive, exclusive, unit) in _LIMIT_WORDING.items()
    ]


def format_totals() -> Column:
    return F.format_string(
        "%s with %s; %s critical or empty, %s overstocked (%s)",
        format_count("positions", "position"),
        format_count("total_quantity", "unit"),
        F.format_number("risk_positions", 0),
        F.format_number("overstocked_positions", 0),
        format_count("overstocked_quantity", "unit"),
    )


def format_recommendation(is_about_overstock: Column) -> Column:
    """Return the recommended action for the selected stock. Never suggest reordering for an overstock question."""
    has_surplus = F.col("overstocked_positions") > 0
    has_risk = F.col("risk_positions") > 0
    return (
        F.when(
            has_risk & ~is_about_overstock,
            "Replenish the critical and empty positions first.",
        )
        .when(
            has_surplus,
            "Pause orders for the overstocked positions and move their surplus.",
        )
        .when(is_about_overstock, "There is no surplus to move.")
        .when(F.col("positions") > 0, "None of this stock needs urgent action.")
    )
