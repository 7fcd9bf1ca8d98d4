"""Time arithmetic on microseconds since the epoch.

Nothing here depends on the session time zone: dates and buckets are UTC and
epoch-aligned, and whole elapsed units are truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    d = F.lit(int(divisor))
    return ((value - F.pmod(value, d)) / d).cast("long")


def trunc_div(value: Column, divisor: int) -> Column:
    """Exact integer division truncated toward zero."""
    return F.when(value >= 0, floor_div(value, divisor)).otherwise(-floor_div(-value, divisor))


def micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since 1970-01-01 UTC."""
    step = int(seconds) * MICROS_PER_SECOND
    return F.timestamp_micros(floor_div(F.unix_micros(ts), step) * F.lit(step))


def bucket_of(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    return floor_div(F.unix_micros(ts), int(seconds) * MICROS_PER_SECOND)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_SECOND)


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero."""
    return trunc_div(F.unix_micros(end) - F.unix_micros(start), MICROS_PER_MINUTE)


def shift_minutes(ts: Column, minutes: int) -> Column:
    """``ts`` moved by a whole number of minutes (negative moves back)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(int(minutes) * MICROS_PER_MINUTE))
