"""Scans, filters and time decoding over the raw event log."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import format_event_time as _format
from hirepulse.functions.timeuuid import is_timeuuid, timeuuid_to_timestamp as _decode
from hirepulse.functions.timeuuid import timeuuid_unix_seconds_unchecked
from hirepulse.operators import events as ev
from hirepulse.schemas import DEFAULT_CURSOR
from hirepulse.session import new_folder, use_utc
from hirepulse.sources.eventlog import TARGET_BYTES, EventLog
from hirepulse.sources.staging import append_events, read_event_table
from hirepulse.sources.tables import read_tracking


def scan_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event log with its declared eight columns, every row as stored."""
    return read_tracking(spark, data_dir)


def extract_since(spark: SparkSession, data_dir: str, cursor: str = "2026-03-15 00:00:00") -> DataFrame:
    """Events stored strictly after ``cursor`` (UTC), by the stored ``ts``."""
    use_utc(spark)
    return ev.extract_since(read_tracking(spark, data_dir), cursor)


def filter_event_type(spark: SparkSession, data_dir: str, types: Iterable[str] = ("click",)) -> DataFrame:
    """Events whose type equals one of ``types`` exactly."""
    return ev.filter_event_type(read_tracking(spark, data_dir), types)


def timeuuid_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's ``create_time`` with the event time its UUID carries (null if malformed)."""
    use_utc(spark)
    return read_tracking(spark, data_dir).select(
        "create_time", _decode("create_time").alias("event_time")
    )


def attach_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with ``ts`` replaced by the UUID event time, plus ``Date`` and ``Hour``."""
    use_utc(spark)
    return ev.attach_event_time(read_tracking(spark, data_dir))


def format_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """UUID event time and stored time rendered as ``yyyy-MM-dd HH:mm:ss`` UTC text."""
    use_utc(spark)
    return read_tracking(spark, data_dir).select(
        "create_time",
        _format(_decode("create_time")).alias("event_time_text"),
        _format("ts").alias("stored_ts_text"),
    )


def latest_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the greatest UUID event time, or 2000-01-01 00:00:00 when none exists.

    A global ``max`` (partial per task, one final row), not a sort and collect.
    """
    use_utc(spark)
    tracking = read_tracking(spark, data_dir).where(is_timeuuid("create_time"))
    latest = F.max(timeuuid_unix_seconds_unchecked("create_time"))
    return tracking.agg(
        F.coalesce(F.timestamp_seconds(latest), F.lit(DEFAULT_CURSOR).cast("timestamp")).alias(
            "latest_time"
        )
    )


def sink_tracking_append(spark: SparkSession, data_dir: str, split_at: str = "2026-03-16 00:00:00") -> DataFrame:
    """Append events to an empty append-only table in two batches and read it back.

    Rows stored before ``split_at`` go first, all later or null-``ts`` rows
    second; the second append adds files and never rewrites the first.
    """
    use_utc(spark)
    table_dir = new_folder(spark, "tables/tracking")
    tracking = read_tracking(spark, data_dir)
    before = F.col("ts") < F.lit(split_at).cast("timestamp")
    append_events(tracking.where(before), table_dir)
    append_events(tracking.where(~F.coalesce(before, F.lit(False))), table_dir)
    return read_event_table(spark, table_dir)


def compact_event_log(spark: SparkSession, source_dir: str, log_dir: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Take up the event files that landed in ``source_dir`` and keep them as few files per stored date.

    Later runs take up new files only and rewrite just their dates; readers of the log
    (``read_event_table``) see it as it was before or after. Returns one row for each stored
    date, the null date included: its rows, least and greatest ``ts``, and the number of files that
    held its rows before and after.
    """
    use_utc(spark)
    log = EventLog(spark, log_dir)
    log.take_in(source_dir)
    before = Counter(date for f in log.state.files for date in f.parts)
    log.compact(target_bytes)
    dates = defaultdict(list)
    for f in log.state.files:
        dates[f.parts[0]].append(f)
    times = lambda files, stat: [f.stats[stat] for f in files if f.stats[stat] is not None]
    rows = [
        (d or None, sum(f.rows for f in files), min(times(files, "first_ts"), default=None), max(times(files, "last_ts"), default=None), before[d], len(files))
        for d, files in sorted(dates.items())
    ]
    listed = spark.createDataFrame(rows, "d string, row_count bigint, first bigint, last bigint, files_before bigint, files_after bigint")
    return listed.select(
        F.col("d").cast("date").alias("stored_date"), "row_count", F.timestamp_micros("first").alias("first_ts"), F.timestamp_micros("last").alias("last_ts"), "files_before", "files_after"
    )
