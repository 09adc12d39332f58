"""Date and time arithmetic in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=UTC)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def month_start(period: str, month_offset: int = 0) -> datetime:
    """Return the start of the month ``period`` (``yyyy-MM``), shifted by ``month_offset`` months."""
    period_start = datetime.strptime(period, "%Y-%m")
    year, month = divmod(
        period_start.year * 12 + period_start.month - 1 + month_offset, 12
    )
    return utc(year, month + 1, 1)


def timestamp_literal(dt: datetime) -> Column:
    return F.lit(to_utc(dt))


def time_bucket_index(timestamp: Column | str, length: timedelta) -> Column:
    """Return the index of the bucket of size ``length`` that contains ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / length.total_seconds())


def time_bucket_start(bucket_index: Column, length: timedelta) -> Column:
    return F.timestamp_seconds(bucket_index * int(length.total_seconds()))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(time_bucket_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``yyyy-MM``."""
    return F.substring(utc_date(timestamp).cast("string"), 1, 7)


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` in the given unit, without rounding."""
    return (F.unix_micros(end) - F.unix_micros(start)) / (
        unit / timedelta(microseconds=1)
    )
