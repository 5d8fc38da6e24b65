"""Streaming jobs over a landing folder the test fills file by file."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from hirepulse import streaming
from hirepulse.plans import fact
from hirepulse.schemas import TRACKING
from hirepulse.sources.keyed import KeyedTable, event_date_partition

CUTS = ["2026-03-06", "2026-03-12", "2026-03-18", "2026-03-24"]


def _land(spark, odd, landing, part):
    """Append one arrival-ordered slice of the event log to the landing folder as one file."""
    t = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    bounds = [None] + CUTS + [None]
    if part < len(bounds) - 1:
        lo, hi = bounds[part], bounds[part + 1]
        cond = F.col("ts").isNotNull()
        if lo:
            cond &= F.col("ts") >= F.lit(lo).cast("timestamp")
        if hi:
            cond &= F.col("ts") < F.lit(hi).cast("timestamp")
    else:
        cond = F.col("ts").isNull()
    t.where(cond).coalesce(1).write.mode("append").parquet(landing)


def _measures(df):
    cols = ["job_id", "publisher_id", "campaign_id", "group_id", "Date", "Hour"]
    return {
        tuple(r[c] for c in cols): (round(r.spend_hour, 9), r.clicks, r.bid_set and round(r.bid_set, 9),
                                    r.conversion, r.qualified, r.unqualified, r.sources, r.company_id)
        for r in df.collect()
    }


def test_streaming_fact_survives_restarts_and_a_replayed_batch(spark, odd, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/fact", f"{scratch}/checkpoint"
    company = spark.read.parquet(f"{odd}/company.parquet")
    sink = streaming.fact_sink(spark, table, company)
    failed = []

    def flaky(batch, epoch_id):
        sink(batch, epoch_id)
        if epoch_id == 2 and not failed:
            failed.append(epoch_id)
            raise RuntimeError("simulated failure after the sink wrote, before the commit")

    for part in range(len(CUTS) + 2):
        _land(spark, odd, landing, part)
        stream = streaming.hourly_fact_upserts(streaming.event_stream(spark, landing, max_files_per_trigger=1))
        try:
            streaming.run_to_end(stream, ck, flaky, "update")
        except StreamingQueryException:
            streaming.run_to_end(stream, ck, flaky, "update")
    assert failed == [2]
    got = _measures(streaming.read_fact_table(spark, table))
    want = _measures(fact.hourly_performance(spark, odd))
    assert got == want


@pytest.mark.parametrize("parts", [1, 3])
def test_streaming_dedup_keeps_first_arrival_across_restarts(spark, odd, scratch, parts):
    landing = f"{scratch}/landing"
    for part in range(len(CUTS) + 2):
        _land(spark, odd, landing, part)
    t = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    w = F.min(F.struct(F.col("ts").isNull(), "ts"))
    first_ts = {r.create_time: r.ts for r in t.groupBy("create_time").agg(w.getField("ts").alias("ts")).collect()}
    table, ck = f"{scratch}/dedup", f"{scratch}/ck"
    others = [c for c in TRACKING.fieldNames() if c != "create_time"]
    for _ in range(parts):
        stream = streaming.event_stream(spark, landing, max_files_per_trigger=2).groupBy("create_time").agg(
            *[streaming._first_arrival(c) for c in others]
        )

        seen = KeyedTable(spark, table, TRACKING, ["create_time"], event_date_partition())
        streaming.run_to_end(stream, ck, lambda batch, epoch_id: seen.write_epoch(batch, "stream", epoch_id), "update")
    got = {r.create_time: r.ts for r in seen.read().collect()}
    assert got == first_ts


def test_watermark_finalises_hours_and_drops_late_events(spark, scratch):
    import datetime as dt

    from test_jobs import ev, v1

    landing, out, ck = f"{scratch}/landing", f"{scratch}/hours", f"{scratch}/ck"
    h10 = dt.datetime(2026, 3, 5, 10, 15)
    h16 = dt.datetime(2026, 3, 5, 16, 15)

    def land(rows):
        spark.createDataFrame(rows, TRACKING).coalesce(1).write.mode("append").parquet(landing)

    # first file: two clicks at 10:15 and one at 16:15, which moves the watermark past 11:00
    land([ev(v1(h10, 1), ts=h10), ev(v1(h10, 2), ts=h10), ev(v1(h16, 3), ts=h16)])
    streaming.run_watermarked_fact(spark, landing, out, ck, "2 hours", max_files_per_trigger=1)
    # second file: a click for the already final 10:00 hour arrives six hours late
    land([ev(v1(h10, 4), ts=h16)])
    streaming.run_watermarked_fact(spark, landing, out, ck, "2 hours", max_files_per_trigger=1)
    company = spark.createDataFrame([], "id long")
    rows = streaming.read_watermarked_fact(spark, out, company).collect()
    assert [(r.Hour, r.clicks) for r in rows] == [(10, 2)]


def test_streaming_quarantine_routes_every_row_once(spark, odd):
    bad = streaming.streaming_quarantine(spark, odd)
    src = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    n_bad = bad.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert 0 < n_bad < src.count()
    from hirepulse.operators.events import quarantine_reason

    assert quarantine_reason(src).where(F.col("reason").isNotNull()).count() == n_bad


def test_streams_read_a_log_stored_as_a_folder_of_parts(spark, sf001, scratch):
    for name in ("tracking", "company"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for query in (streaming.streaming_hourly_fact, streaming.streaming_quarantine):
        assert query(spark, scratch).count() == query(spark, sf001).count() > 0


def test_intake_resumes_from_a_callers_folder(spark, odd, scratch):
    rows = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    early = F.coalesce(F.col("ts") < "2026-03-10", F.lit(True))
    for part in (rows.where(early), rows.where(~early)):
        part.write.mode("append").parquet(f"{scratch}/landing")
        counts = streaming.streaming_publisher_window_counts(spark, odd, source_dir=f"{scratch}/landing", root=f"{scratch}/windows")
        bad = streaming.streaming_quarantine(spark, odd, source_dir=f"{scratch}/landing", root=f"{scratch}/quarantine")
    whole = streaming.streaming_publisher_window_counts(spark, odd).drop("spend")
    assert counts.drop("spend").exceptAll(whole).isEmpty() and whole.exceptAll(counts.drop("spend")).isEmpty()
    assert bad.count() == streaming.streaming_quarantine(spark, odd).count()


@pytest.mark.parametrize("dies_in", [None, "events", "counts"])
def test_folder_intake_counts_each_event_once_however_it_arrives(spark, scratch, dies_in):
    import datetime as dt

    from test_jobs import ev, v1

    t0 = dt.datetime(2026, 3, 5, 10, 1)
    later, a, b = t0 + dt.timedelta(hours=30), v1(t0, 1), v1(t0, 2)
    pub = lambda row, publisher, bid: (*row[:2], bid, *row[3:7], publisher)
    landings = [
        [pub(ev(a, ts=later), 5, 0.5), pub(ev(b, ts=t0), 5, 0.25), pub(ev("no time", ts=t0), 5, 1.0)],
        # the first delivery of an event comes last, from another publisher; and a repeat in upper case
        [pub(ev(a, ts=t0), 6, 2.0), pub(ev(b.upper(), ts=later), 7, 3.0), pub(ev("no time", ts=t0), 5, 1.0), pub(ev(v1(t0, 3), ts=t0), 5, -1.0)],
    ]
    for number, rows in enumerate(landings):
        spark.createDataFrame(rows, TRACKING).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        intake = streaming.FolderIntake(spark, f"{scratch}/tables")
        if dies_in and number:
            def die(*args):
                raise RuntimeError("stopped")

            getattr(intake, dies_in).write_epoch = die
            with pytest.raises(StreamingQueryException):
                intake.run(f"{scratch}/landed")
            intake = streaming.FolderIntake(spark, f"{scratch}/tables")
        intake.run(f"{scratch}/landed")
        intake.run(f"{scratch}/landed")
    assert sorted((r.publisher_id, r.events, r.spend) for r in intake.window_counts().collect()) == [(5, 1, 0.25), (6, 1, 2.0)]
    assert sorted((r.create_time, r.publisher_id) for r in intake.events.read().collect()) == [(a, 6), (b, 5)]
    assert sorted(r.reason for r in intake.quarantine().collect()) == ["bad_create_time", "bad_create_time", "negative_bid"]


def test_a_resumed_stream_takes_up_many_small_files_at_once(spark, sf001, scratch, monkeypatch):
    spark.read.parquet(f"{sf001}/tracking.parquet").repartition(8).write.parquet(f"{scratch}/tracking.parquet")
    spark.read.parquet(f"{sf001}/company.parquet").write.parquet(f"{scratch}/company.parquet")
    monkeypatch.setattr(streaming, "new_folder", lambda spark, purpose: f"{scratch}/{purpose}")
    assert _measures(streaming.streaming_restart_resume(spark, scratch)) == _measures(fact.hourly_performance(spark, sf001))
    assert set(streaming.fact_table(spark, f"{scratch}/streams/restart/fact").files.state.notes.values()) == {2}


def test_seen_events_are_kept_in_the_table_and_not_in_memory(spark, scratch):
    import datetime as dt

    from test_jobs import ev, v1

    t0 = dt.datetime(2026, 3, 5, 10, 1)
    later, a, b = t0 + dt.timedelta(days=9), v1(t0, 1), v1(t0, 2)
    for rows in ([ev(a, ts=later), ev(b, ts=t0)], [ev(a, ts=t0), ev(b, ts=later), ev("odd", ts=None)]):
        spark.createDataFrame(rows, TRACKING).coalesce(1).write.mode("append").parquet(f"{scratch}/landed")
        seen = streaming.streaming_dedup_events(spark, scratch, f"{scratch}/landed", f"{scratch}/dedup")
    assert sorted((r.create_time, r.ts) for r in seen.collect()) == sorted([(a, t0), (b, t0), ("odd", None)])
    assert not os.path.exists(f"{scratch}/dedup/checkpoint/state")
