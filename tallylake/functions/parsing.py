"""Strict parsing of source strings into tenant-declared types.

Spark's built-in casts are too lenient (``2026`` as a timestamp, ``1d`` as a float, ``yes`` as a boolean), so
values are validated against a pattern first. Invalid values become null and never fail the job.
"""

from pyspark.sql import Column, functions as F

# Declared type -> Spark type. Unlisted types default to string.
SPARK_TYPES = {
    "integer": "int",
    "float": "float",
    "timestamp": "timestamp",
    "boolean": "boolean",
}

_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_TIMESTAMP_PATTERN = rf"^ *\d\d\d\d-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?{_TIMEZONE_PATTERN}?)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d+ *\z"
_FLOAT_PATTERN = r"^ *[+-]?\d+(?:\.\d+)?(?:[eE][+-]?\d+)? *\z"


def parse_time(text: Column) -> Column:
    """Parse an ISO date with optional time, fractional seconds and zone offset. The zone defaults to UTC."""
    trimmed = F.trim(text)
    # The optimizer constant-folds the first condition, so UTC sessions skip the cost of appending a zone.
    with_timezone = (
        F.when(F.current_timezone().isin("UTC", "Etc/UTC"), text)
        .when(trimmed.rlike(_TIMEZONE_PATTERN + r"\z"), text)
        .when(trimmed.contains(":"), F.concat(trimmed, F.lit("Z")))
        .otherwise(F.concat(trimmed, F.lit("T00:00:00Z")))
    )
    return F.when(text.rlike(_TIMESTAMP_PATTERN), with_timezone.try_cast("timestamp"))


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer with an optional sign."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_float(text: Column) -> Column:
    """Parse a finite decimal number with an optional fractional part and exponent."""
    number = text.try_cast("float")
    return F.when(text.rlike(_FLOAT_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_boolean(text: Column) -> Column:
    """Parse ``true`` or ``false``, case-insensitively."""
    return F.when(F.lower(text).isin("true", "false"), F.lower(text) == "true")


_PARSERS = {
    "int": parse_integer,
    "float": parse_float,
    "timestamp": parse_time,
    "boolean": parse_boolean,
}


def spark_type(declared_type: str) -> str:
    return SPARK_TYPES.get(declared_type, "string")


def cast_to_declared_type(
    value: Column, declared_type: str, current_type: str = "string"
) -> Column:
    """Convert ``value`` from the Spark type ``current_type`` to the declared type."""
    target_type = spark_type(declared_type)
    if target_type in (current_type, "string") or (current_type, target_type) == (
        "double",
        "float",
    ):
        return value.cast(target_type)
    return _PARSERS[target_type](value.cast("string"))


def status_matches(status: Column | str, *names: str) -> Column:
    """Check whether a free-text status is one of ``names`` after trimming and lowercasing. Never returns null."""
    return F.coalesce(F.lower(F.trim(status)).isin(*names), F.lit(False))
