"""UTC date and time functions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds, the resolution of Spark timestamps."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds between two timestamps."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds between two timestamps, including the fractional part."""
    return micros_between(start, end) / 1e6


def time_bucket(time: Column | str, bucket_size: timedelta) -> Column:
    """Return the index of the epoch-aligned ``bucket_size`` bucket that contains ``time``."""
    return floor(unix_seconds(time) / bucket_size.total_seconds())


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(time_bucket(time, HOUR) * 3600)


def utc_hour_of_day(time: Column | str) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return pmod(time_bucket(time, HOUR), lit(24))


def utc_day(time: Column | str) -> Column:
    """Return the UTC date."""
    return date_from_unix_date(time_bucket(time, DAY).cast("int"))


def utc_month(time: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_day(time), "month")


def within_year(time: Column, year: int) -> Column:
    """Check whether ``time`` is in a UTC year, using a range for Parquet predicate pushdown."""
    start, end = (lit(datetime(y, 1, 1, tzinfo=UTC)) for y in (year, year + 1))
    return (time >= start) & (time < end)
