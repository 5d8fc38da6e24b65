"""Version-1 (time-based) UUID codec as built-in column expressions.

A version-1 UUID ``tttttttt-mmmm-1hhh-vvvv-nnnnnnnnnnnn`` carries a 60-bit count
of 100 ns intervals since 1582-10-15 00:00:00 UTC: the three hex digits after the
version digit (time_hi), then time_mid, then time_low. Decoding and encoding stay
inside whole-stage codegen: ``substring`` + ``conv`` + exact integer arithmetic,
never a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 8-4-4-4-12 hex digits in either case, version digit 1; the length check keeps
# a trailing newline from satisfying the end anchor.
TIMEUUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"

# 100 ns intervals between 1582-10-15 and 1970-01-01 (the Gregorian reform offset).
GREGORIAN_OFFSET_TICKS = 122192928000000000
TICKS_PER_SECOND = 10_000_000
SECONDS_PER_DAY = 86_400


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(x: Column, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    return ((x - F.pmod(x, F.lit(n))) / F.lit(n)).cast("long")


def is_timeuuid(c: Column | str) -> Column:
    """True for a well-formed version-1 UUID, false otherwise (never null)."""
    c = _c(c)
    return F.coalesce((F.length(c) == 36) & c.rlike(TIMEUUID_PATTERN), F.lit(False))


def timeuuid_ticks(c: Column | str) -> Column:
    """The 60-bit timestamp: 100 ns intervals since 1582-10-15 UTC (no validation)."""
    c = _c(c)
    hex60 = F.concat(F.substring(c, 16, 3), F.substring(c, 10, 4), F.substring(c, 1, 8))
    return F.conv(hex60, 16, 10).cast("long")


def timeuuid_unix_seconds_unchecked(c: Column | str) -> Column:
    """Whole Unix seconds of a value already known to be a version-1 UUID."""
    return floor_div(timeuuid_ticks(c) - F.lit(GREGORIAN_OFFSET_TICKS), TICKS_PER_SECOND)


def timeuuid_unix_seconds(c: Column | str) -> Column:
    """Whole Unix seconds of a version-1 UUID, null when it is not one."""
    return F.when(is_timeuuid(c), timeuuid_unix_seconds_unchecked(c))


def timeuuid_to_timestamp(c: Column | str) -> Column:
    """Event time of a version-1 UUID cut to the whole second, null when malformed."""
    return F.timestamp_seconds(timeuuid_unix_seconds(c))


def date_of_seconds(secs: Column) -> Column:
    """UTC calendar date of Unix seconds, independent of the session zone."""
    return F.date_from_unix_date(floor_div(secs, SECONDS_PER_DAY).cast("int"))


def hour_of_seconds(secs: Column) -> Column:
    """UTC hour of day (0-23) of Unix seconds, independent of the session zone."""
    return (F.pmod(secs, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int")


def timestamp_to_timeuuid(ts: Column | str, node: Column | str) -> Column:
    """Version-1 UUID text for a timestamp, with a long id in the 48-bit node field.

    Distinct node ids keep simultaneous events distinct; decoding gives back the
    timestamp to the microsecond.
    """
    micros = F.unix_micros(_c(ts).cast("timestamp"))
    h = F.lower(F.lpad(F.hex(micros * F.lit(10) + F.lit(GREGORIAN_OFFSET_TICKS)), 15, "0"))
    node_hex = F.lower(F.lpad(F.hex(_c(node)), 12, "0"))
    return F.concat(
        F.substring(h, 8, 8), F.lit("-"), F.substring(h, 4, 4), F.lit("-1"),
        F.substring(h, 1, 3), F.lit("-8000-"), node_hex,
    )


def format_event_time(ts: Column | str) -> Column:
    """Zoneless second-precision text, e.g. ``2026-03-02 07:05:09`` (session zone UTC)."""
    return F.date_format(_c(ts), "yyyy-MM-dd HH:mm:ss")
