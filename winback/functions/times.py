"""Arithmetic on the shop's timezone-naive local timestamps.

Spark's ``date_trunc``, ``unix_timestamp`` and ``datetime`` literals use the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers are independent of the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, trunc

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)


def timestamp_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from ``start`` to ``end``, as a decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def periods_between(start: Column, end: Column, period: timedelta) -> Column:
    """Return the number of complete periods from ``start`` to a later ``end``."""
    return call_function("div", end - start, lit(period))


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing ``timestamp``. Buckets are aligned to midnight."""
    return periods_between(timestamp_lit(datetime.min), timestamp, width)


def date_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return (col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")


def week_start_of(timestamp: Column | str) -> Column:
    """Return the Monday on or before a timestamp or date."""
    return trunc(date_of(timestamp), "week")
