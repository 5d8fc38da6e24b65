"""Row-level operators over the tracking event log."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import (
    date_of_seconds,
    hour_of_seconds,
    is_timeuuid,
    timeuuid_unix_seconds_unchecked,
)
from hirepulse.schemas import EVENT_TYPES, IDS, TRACKING_COLUMNS

def _ts(value) -> Column:
    return F.lit(value).cast("timestamp")


def extract_since(df: DataFrame, lo, hi=None) -> DataFrame:
    """Rows whose stored ``ts`` lies in ``(lo, hi]`` (``hi`` optional); null ts never.

    The predicate is on the stored column, so it reaches the Parquet scan and
    prunes row groups of an arrival-ordered table.
    """
    cond = F.col("ts") > _ts(lo)
    if hi is not None:
        cond = cond & (F.col("ts") <= _ts(hi))
    return df.where(cond)


def filter_event_type(df: DataFrame, types: Iterable[str] = ("click",)) -> DataFrame:
    """Rows whose ``custom_track`` equals one of ``types`` exactly (case and spaces count)."""
    return df.where(F.col("custom_track").isin(list(types)))


def is_recognised_type(c: str = "custom_track") -> Column:
    return F.coalesce(F.col(c).isin(list(EVENT_TYPES)), F.lit(False))


def attach_event_time(df: DataFrame) -> DataFrame:
    """Replace stored ``ts`` by the UUID event time and add ``Date`` and ``Hour``.

    Rows whose ``create_time`` is not a version-1 UUID are left out. This is a
    column expression, not a join, so a repeated ``create_time`` still yields
    one row per input row.
    """
    secs = timeuuid_unix_seconds_unchecked("create_time")
    return (
        df.where(is_timeuuid("create_time"))
        .withColumn("_secs", secs)
        .select(
            "create_time",
            F.timestamp_seconds("_secs").alias("ts"),
            "bid", "job_id", "campaign_id", "custom_track", "group_id", "publisher_id",
            date_of_seconds(F.col("_secs")).alias("Date"),
            hour_of_seconds(F.col("_secs")).alias("Hour"),
        )
    )


def counted_events(df: DataFrame, types: Iterable[str] = EVENT_TYPES, keep: Iterable[str] = ()) -> DataFrame:
    """Events the hourly fact counts: version-1 UUID, one of ``types``, ids and bid zero-filled.

    Output columns: the four ids, ``bid``, ``custom_track``, ``event_secs``,
    ``Date`` and ``Hour``, plus any ``keep`` columns. Filtering on type happens
    before any aggregation so unrecognised types never create rows.
    """
    secs = timeuuid_unix_seconds_unchecked("create_time")
    return (
        df.where(F.col("custom_track").isin(list(types)) & is_timeuuid("create_time"))
        .select(
            *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in IDS],
            F.coalesce(F.col("bid"), F.lit(0.0)).alias("bid"),
            "custom_track",
            secs.alias("event_secs"),
            *keep,
        )
        .withColumn("Date", date_of_seconds(F.col("event_secs")))
        .withColumn("Hour", hour_of_seconds(F.col("event_secs")))
    )


def quarantine_reason(df: DataFrame, name: str = "reason") -> DataFrame:
    """Tag each row with the first defect rule it breaks, null for a clean row.

    Rules in order: ``bad_create_time``, ``null_ts``, ``unrecognised_type``,
    ``negative_bid``. Null ids and null bids are not defects.
    """
    reason = (
        F.when(~is_timeuuid("create_time"), F.lit("bad_create_time"))
        .when(F.col("ts").isNull(), F.lit("null_ts"))
        .when(~is_recognised_type(), F.lit("unrecognised_type"))
        .when(F.col("bid") < 0, F.lit("negative_bid"))
    )
    return df.select(*TRACKING_COLUMNS, reason.alias(name))
