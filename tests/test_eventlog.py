"""Event logs: what a reader opens, appends that are seen whole, and compaction."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from hirepulse.operators.events import extract_since
from hirepulse.plans.events import latest_event_time
from hirepulse.schemas import TRACKING
from hirepulse.sources import manifest
from hirepulse.sources.eventlog import EventLog
from hirepulse.sources.staging import append_events, read_event_table


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture()
def hourly(spark, odd, scratch):
    """The event log as many small files with rows of one stored hour each, in a folder with an odd name."""
    rows = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    folder = f"{scratch}/landed files %41"
    rows.withColumn("hour", F.floor(F.unix_seconds("ts") / 21600)).repartition(8, "hour").write.partitionBy("hour").parquet(folder)
    return rows, folder


def test_only_files_with_new_events_are_opened(spark, hourly, scratch):
    rows, folder = hourly
    log = EventLog(spark, f"{scratch}/log")
    log.follow(folder)
    assert len(log.state.files) > 50 and same(log.read(), rows)
    cursor = "2026-03-29 00:00:00"
    assert same(log.since(cursor), extract_since(rows, cursor))
    assert len(log.since(cursor).inputFiles()) < len(log.state.files) / 5
    new = rows.where("ts is not null").limit(1).withColumn("ts", F.lit("2027-01-01").cast("timestamp"))
    new.coalesce(1).write.mode("append").parquet(f"{folder}/hour=new")
    opened = []
    describe = log.describe
    log.describe = lambda *paths: opened.extend(paths) or describe(*paths)
    log.follow(folder)
    assert len(opened) == 1
    assert len(log.since("2026-12-01 00:00:00").inputFiles()) == 1 and log.since("2026-12-01 00:00:00").count() == 1


def test_latest_times_are_known_without_a_scan(spark, odd, hourly, scratch):
    rows, folder = hourly
    log = EventLog(spark, f"{scratch}/log")
    assert log.greatest("last_ts") is None
    log.follow(folder)
    assert dt.datetime(1970, 1, 1) + dt.timedelta(seconds=log.greatest("last_event")) == latest_event_time(spark, odd).first()[0]
    assert log.greatest("last_ts") == rows.agg(F.unix_micros(F.max("ts"))).first()[0]


def test_an_append_is_seen_whole_or_not_at_all(spark, odd, scratch, monkeypatch):
    rows = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    append_events(rows.limit(10), scratch)

    def stopped(*args):
        raise RuntimeError("stopped before the manifest is written")

    with monkeypatch.context() as patched:
        patched.setattr(type(spark), "createDataFrame", stopped)
        with pytest.raises(RuntimeError):
            append_events(rows, scratch)
    assert read_event_table(spark, scratch).count() == 10
    assert EventLog(spark, scratch).leftovers().count() > 0
    append_events(rows, scratch)
    assert read_event_table(spark, scratch).count() == 10 + rows.count()


def test_compaction_keeps_every_row_and_rewrites_dates_with_new_files_only(spark, hourly, scratch):
    rows, folder = hourly
    log = EventLog(spark, f"{scratch}/log")
    log.take_in(folder)
    log.compact()
    dates = rows.select(F.to_date("ts")).distinct().count()
    assert len(log.state.files) == dates and all(len(f.parts) == 1 for f in log.state.files)
    assert same(log.read(), rows)
    before = log.state
    log.compact()
    EventLog(spark, f"{scratch}/log").compact()
    log.take_in(folder)
    assert log.state == before == EventLog(spark, f"{scratch}/log").state
    late = rows.where("to_date(ts) = '2026-03-10'")
    late.coalesce(1).write.mode("append").parquet(f"{folder}/late")
    log.take_in(folder)
    log.compact()
    assert len({f.path for f in log.state.files} - {f.path for f in before.files}) == 1
    assert same(log.read(), rows.union(late))
    log.add(late.limit(3))
    size = max(f.bytes for f in log.state.files)
    log.compact(size // 3)
    assert len([f for f in log.state.files if f.parts == ["2026-03-10"]]) > 1


def test_compaction_writes_each_file_in_a_task_of_its_own(spark, hourly, scratch):
    log = EventLog(spark, f"{scratch}/log")
    log.take_in(hourly[1])
    log.compact()
    tasks = [re.search(r"part-(\d+)-", f.path)[1] for f in log.state.files if "/log/data/" in f.path]
    assert len(set(tasks)) == len(tasks) > 20


def test_a_manifest_starts_new_generations(spark, scratch, monkeypatch):
    monkeypatch.setattr(manifest, "GENERATION", 2)
    log = EventLog(spark, scratch)
    for n in range(8):
        log.add(notes={f"batch {n}": None})
    assert EventLog(spark, scratch).state == log.state
    assert log.state.generation == 3 and len(log.state.notes) == 8
