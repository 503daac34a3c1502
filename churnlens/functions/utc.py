"""Calendar units of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
# 1970-01-01 was a Thursday, three days after a Monday.
MONDAY_OFFSET = 3


def _column(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def _midnight(days: Column) -> Column:
    return F.timestamp_micros(days.cast("bigint") * MICROS_PER_DAY)


def days_since_epoch(ts: Column | str) -> Column:
    return F.floor(F.unix_micros(_column(ts)) / MICROS_PER_DAY).cast("int")


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp."""
    return F.date_from_unix_date(days_since_epoch(ts))


def utc_week_start(ts: Column | str, weeks_later: int = 0) -> Column:
    """Monday 00:00 UTC of the timestamp's week, or of a later one."""
    day = days_since_epoch(ts)
    return _midnight(day - F.pmod(day + MONDAY_OFFSET, F.lit(7)) + 7 * weeks_later)


def utc_month_start(ts: Column | str) -> Column:
    """The first of the timestamp's month, 00:00 UTC."""
    return _midnight(F.unix_date(F.trunc(utc_day(ts), "month")))
