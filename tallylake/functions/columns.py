"""Helpers for referencing and combining columns."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier. Tenant-defined names may contain dots, spaces or quotes."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_args(names: Iterable[str]) -> str:
    """Format column names as a quoted, comma-separated SQL argument list."""
    return ", ".join(map(quoted, names))


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true when all the named columns are non-null."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating an expensive ``expr`` only once however often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return F.zeroifnull(F.sum(column))


def to_wide_decimal(column: Column) -> Column:
    """Cast an integer column to ``decimal(38,0)`` so that products and sums can exceed 64 bits."""
    return column.cast("decimal(38,0)")


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient, truncated toward zero, as a 64-bit integer."""
    return F.call_function("div", dividend, divisor)
