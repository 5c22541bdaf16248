"""Exact time arithmetic on timestamp_ntz columns.

Differences are taken in integer microseconds and divided once, so a gap of
exactly 40 s compares equal to 40 and minutes and days are exact fractions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
# Day zero of reader serial times (days since this instant).
SERIAL_ORIGIN = "1899-12-30 00:00:00"
# Serial times from here on lie after the year 9999 and can't be instants.
SERIAL_END = 2_958_466


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(1_000_000.0)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(60_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / F.lit(86_400_000_000.0)


def time_bucket(ts: Column | str, width_s: int) -> Column:
    """Monotone bucket number of a timestamp: equal within a width, never decreasing."""
    return F.floor(micros_between(F.lit(EPOCH).cast("timestamp_ntz"), _col(ts)) / F.lit(float(width_s) * 1_000_000.0))


def serial_to_ts(serial: Column) -> Column:
    """Reader serial time (decimal days since 1899-12-30) to timestamp_ntz, rounded to the millisecond."""
    millis = F.round(serial * F.lit(86_400_000), 0).cast("long")
    return F.timestamp_add("MILLISECOND", millis, F.lit(SERIAL_ORIGIN).cast("timestamp_ntz"))
