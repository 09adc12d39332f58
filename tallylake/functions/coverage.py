"""Days of coverage and the stock statuses derived from them.

Demand is represented as a fraction, ``units`` per ``days``, and coverage as integer tenths of a day.
This keeps rounding exact, so summation order cannot push a value across a threshold.
"""

from dataclasses import dataclass

from pyspark.sql import Column, functions as F

from tallylake.functions.columns import integer_divide, to_wide_decimal

OUT_OF_STOCK = "OUT_OF_STOCK"
CRITICAL = "CRITICAL"
LOW = "LOW"
HEALTHY = "HEALTHY"
OVERSTOCKED = "OVERSTOCKED"


@dataclass(frozen=True)
class Thresholds:
    """Inclusive stock status thresholds, in days of coverage."""

    critical_days: float = 7
    low_days: float = 14
    overstock_days: float = 90


DEFAULT_THRESHOLDS = Thresholds()


def has_status(*statuses: str) -> Column:
    return F.col("stock_status").isin(*statuses)


def coverage_tenths(quantity: Column, units: Column, days: Column) -> Column:
    """Compute coverage in tenths of a day, rounded half-up: 0 if there is no stock, else null if there is no demand."""
    return F.when(quantity <= 0, 0).when(
        units > 0,
        integer_divide(
            to_wide_decimal(quantity) * days * 20 + units, to_wide_decimal(units) * 2
        ),
    )


def mean_coverage_days() -> Column:
    """Average the non-null ``coverage_days``, summing whole tenths to avoid accumulating floating-point error."""
    return F.try_divide(
        F.sum(F.rint(F.col("coverage_days") * 10)), F.count("coverage_days") * 10
    )


def stock_status(
    quantity: Column, coverage_days: Column, thresholds: Thresholds
) -> Column:
    """Classify a single inventory position. Stock with no demand counts as overstocked."""
    return F.when(quantity == 0, OUT_OF_STOCK).otherwise(
        group_status(coverage_days, coverage_days, thresholds)
    )


def group_status(min_days: Column, mean_days: Column, thresholds: Thresholds) -> Column:
    """Classify a group of positions, using minimum coverage for shortages and mean coverage for overstock."""
    return (
        F.when(min_days <= thresholds.critical_days, CRITICAL)
        .when(min_days <= thresholds.low_days, LOW)
        .when(mean_days < thresholds.overstock_days, HEALTHY)
        .otherwise(OVERSTOCKED)
    )
