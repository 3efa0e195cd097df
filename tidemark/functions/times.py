"""Arithmetic on ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's default JSON format would truncate timestamps to milliseconds.
JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def to_whole_seconds(column: str) -> Column:
    """Convert a timestamp to whole seconds since 0001-01-01, truncating the fraction."""
    return F.expr(f"CAST({column} - TIMESTAMP_NTZ '0001-01-01 00:00:00' AS BIGINT)")


def seconds_between(start: str, end: str) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``: 0.9 s to 1.1 s counts as one."""
    return to_whole_seconds(end) - to_whole_seconds(start)


def hours_interval(hours: Column | str) -> Column:
    """Build an interval of the given number of hours."""
    return F.make_dt_interval(F.lit(0), hours)


def truncate_to_hour(column: Column | str) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return F.to_date(column).cast("timestamp_ntz") + hours_interval(F.hour(column))
