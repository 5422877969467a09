"""Timestamp arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return timestamp_seconds(
        period_number(timestamp, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, SECONDS_PER_DAY).cast("int"))


def is_on_utc_day(timestamp_col: str, day: date) -> Column:
    """Check whether the timestamp is on a UTC day, using a range to allow predicate pushdown."""
    start = (day - date(1970, 1, 1)).days * SECONDS_PER_DAY
    bounds = [
        timestamp_seconds(lit(seconds)) for seconds in (start, start + SECONDS_PER_DAY)
    ]
    return (col(timestamp_col) >= bounds[0]) & (col(timestamp_col) < bounds[1])


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / 1e6
