"""Edge cases and laws of the jobs, on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import math
import os
import uuid

import pytest
from pyspark.sql import functions as F

from hirepulse.functions.formatting import plain_decimal_text
from hirepulse.functions.timeuuid import GREGORIAN_OFFSET_TICKS, timestamp_to_timeuuid, timeuuid_to_timestamp
from hirepulse.operators.synth import generate_tracking_events
from hirepulse.plans import catalog, events, fact, incremental, synth
from hirepulse.schemas import DIMENSIONS, FACT_COLUMNS, TRACKING
from hirepulse.sources.manifest import FileTable
from hirepulse.sources.staging import csv_writer, read_event_table
from hirepulse.sources.tables import read_csv_dimension


def v1(ts: dt.datetime, node: int = 1, upper: bool = False) -> str:
    """A version-1 UUID for a UTC datetime, built with the standard uuid module."""
    ticks = int((ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) * 10 + GREGORIAN_OFFSET_TICKS
    u = uuid.UUID(
        fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000, 0x80, 0x00, node)
    )
    return str(u).upper() if upper else str(u)


def write_tables(spark, folder, tracking_rows, company_ids=(), jobs=()):
    """Write tracking, company and job tables (other columns null) into ``folder``."""
    spark.createDataFrame(tracking_rows, TRACKING).write.mode("overwrite").parquet(f"{folder}/tracking.parquet")
    for name, rows in (("company", [dict(id=i) for i in company_ids]), ("job", list(jobs))):
        schema = DIMENSIONS[name]
        data = []
        for r in rows:
            full = dict.fromkeys(schema.fieldNames())
            full.update(r)
            data.append(tuple(full[f] for f in schema.fieldNames()))
        spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


T0 = dt.datetime(2026, 3, 5, 10, 15, 0)


def ev(ct, track="click", bid=1.0, job=1, pub=1, camp=1, group=1, ts=T0):
    return (ct, ts, bid, job, camp, track, group, pub)


def facts(spark, folder, job_company=False):
    job = fact.hourly_performance_by_job_company if job_company else fact.hourly_performance
    return sorted(job(spark, folder).collect(), key=lambda r: tuple(str(x) for x in r))


# --- time UUIDs -------------------------------------------------------------------------


def test_decode_matches_standard_uuid_module(spark):
    times = [dt.datetime(2026, 3, 2, 7, 5, 9, 999_999), dt.datetime(1999, 12, 31, 23, 59, 59), T0]
    rows = [(v1(t, i),) for i, t in enumerate(times)] + [(v1(times[0], 9, upper=True),)]
    got = spark.createDataFrame(rows, "c string").select(timeuuid_to_timestamp("c").alias("t")).collect()
    want = [t.replace(microsecond=0) for t in times] + [times[0].replace(microsecond=0)]
    assert [r.t for r in got] == want


@pytest.mark.parametrize(
    "bad",
    [
        "{" + v1(T0) + "}",
        " " + v1(T0),
        v1(T0)[:-4],
        v1(T0)[:14] + "4" + v1(T0)[15:],
        v1(T0) + "\n",
        "g" + v1(T0)[1:],
        None,
    ],
)
def test_malformed_uuid_decodes_to_null(spark, bad):
    r = spark.createDataFrame([(bad,)], "c string").select(timeuuid_to_timestamp("c").alias("t")).first()
    assert r.t is None


def test_encode_round_trips_through_standard_uuid_module(spark):
    times = [dt.datetime(2026, 3, 2, 7, 5, 9, 123_456), dt.datetime(2024, 1, 1)]
    df = spark.createDataFrame([(t, i + 1000) for i, t in enumerate(times)], "ts timestamp, id long")
    out = df.select(timestamp_to_timeuuid("ts", "id").alias("u"), "ts", "id").collect()
    for r in out:
        u = uuid.UUID(r.u)
        assert u.version == 1 and u.node == r.id
        assert u.time == int((r.ts - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000) * 10 + GREGORIAN_OFFSET_TICKS


# --- hourly fact edge cases ---------------------------------------------------------------


def test_null_and_zero_group_share_a_row(spark, scratch):
    d = write_tables(spark, scratch, [ev(v1(T0, 1), group=None), ev(v1(T0, 2), group=0)])
    (row,) = facts(spark, d)
    assert (row.group_id, row.clicks) == (0, 2)


def test_null_bid_counts_as_zero_in_average(spark, scratch):
    d = write_tables(spark, scratch, [ev(v1(T0, 1), bid=2.0), ev(v1(T0, 2), bid=None)])
    (row,) = facts(spark, d)
    assert (row.spend_hour, row.clicks, row.bid_set) == (2.0, 2, 1.0)


def test_conversion_bid_is_not_spend(spark, scratch):
    d = write_tables(spark, scratch, [ev(v1(T0), track="conversion", bid=5.0)])
    (row,) = facts(spark, d)
    assert (row.conversion, row.clicks, row.spend_hour, row.bid_set, row.qualified) == (1, 0, 0.0, 0.0, 0)


def test_unrecognised_types_create_no_rows(spark, scratch):
    rows = [ev(v1(T0, i), track=t) for i, t in enumerate(["view", "Click", None, "click ", ""])]
    d = write_tables(spark, scratch, rows)
    assert facts(spark, d) == []


def test_event_hour_comes_from_uuid_not_stored_time(spark, scratch):
    event_time = dt.datetime(2026, 3, 5, 10, 59, 59, 999_999)
    d = write_tables(spark, scratch, [ev(v1(event_time), ts=dt.datetime(2026, 3, 5, 11, 0, 0))])
    (row,) = facts(spark, d)
    assert (row.Date, row.Hour) == (dt.date(2026, 3, 5), 10)


def test_repeated_uuid_counts_once_per_row(spark, scratch):
    u = v1(T0)
    d = write_tables(spark, scratch, [ev(u), ev(u)])
    (row,) = facts(spark, d)
    assert row.clicks == 2


def test_malformed_uuid_rows_are_left_out(spark, scratch):
    d = write_tables(spark, scratch, [ev(v1(T0)), ev("{" + v1(T0, 2) + "}"), ev(v1(T0, 3)[:30])])
    (row,) = facts(spark, d)
    assert row.clicks == 1


def test_company_lookup_parity_and_owner(spark, scratch):
    d = write_tables(
        spark, scratch, [ev(v1(T0), job=187), ev(v1(T0, 2), job=5)],
        company_ids=[187, 33], jobs=[dict(id=187, company_id=33, campaign_id=1), dict(id=5, campaign_id=1)],
    )
    parity = {r.job_id: r.company_id for r in facts(spark, d)}
    owner = {r.job_id: r.company_id for r in facts(spark, d, job_company=True)}
    assert parity == {187: 187, 5: None}
    assert owner == {187: 33, 5: None}


def test_empty_table_gives_empty_fact_and_default_latest_time(spark, scratch):
    d = write_tables(spark, scratch, [])
    assert facts(spark, d) == []
    assert events.latest_event_time(spark, d).first().latest_time == dt.datetime(2000, 1, 1)


def test_extract_since_excludes_the_cursor_second(spark, scratch):
    cursor = dt.datetime(2026, 3, 15)
    rows = [ev(v1(T0, 1), ts=cursor), ev(v1(T0, 2), ts=cursor + dt.timedelta(seconds=1)), ev(v1(T0, 3), ts=None)]
    d = write_tables(spark, scratch, rows)
    got = events.extract_since(spark, d, "2026-03-15 00:00:00").collect()
    assert [r.ts for r in got] == [cursor + dt.timedelta(seconds=1)]


def test_csv_keys_written_as_doubles_parse_to_integers(spark, scratch):
    path = os.path.join(scratch, "company.csv")
    with open(path, "w") as f:
        # made-up company rows for the test, one with a quoted comma and doubled quotes
        f.write('id,name,publisher_id\n1430.0,"Acme, ""Labs""",7.0\n12,Plain,\n')
    schema = DIMENSIONS["company"]
    from pyspark.sql import types as T

    small = T.StructType([schema["id"], schema["name"], schema["publisher_id"]])
    rows = read_csv_dimension(spark, path, small).collect()
    assert [(r.id, r.name, r.publisher_id) for r in rows] == [(1430, 'Acme, "Labs"', 7), (12, "Plain", None)]


# --- incremental laws ----------------------------------------------------------------------


def _measures(rows):
    return {
        tuple(r[c] for c in ["job_id", "publisher_id", "campaign_id", "group_id", "Date", "Hour"]): (
            round(r.spend_hour, 9), r.clicks, r.conversion, r.qualified, r.unqualified
        )
        for r in rows
    }


def test_split_batches_roll_up_to_one_batch(spark, sf001, scratch):
    a, b, c = "2000-01-01 00:00:00", "2026-03-12 00:00:00", "2026-03-20 00:00:00"
    first = incremental.incremental_batch(spark, sf001, a, b, staging_dir=f"{scratch}/s1")
    second = incremental.incremental_batch(spark, sf001, b, c, staging_dir=f"{scratch}/s2")
    whole = incremental.incremental_batch(spark, sf001, a, c, staging_dir=f"{scratch}/s3")
    from hirepulse.operators.metrics import rollup_fact
    from hirepulse.schemas import KEY

    rolled = rollup_fact(first.unionByName(second).select(FACT_COLUMNS), KEY)
    assert _measures(rolled.collect()) == _measures(whole.collect())
    assert {r.next_cursor for r in first.select("next_cursor").distinct().collect()} == {dt.datetime(2026, 3, 12)}


def test_rerun_batch_replaces_its_own_staging(spark, sf001, scratch):
    lo, hi = "2000-01-01 00:00:00", "2026-03-10 00:00:00"
    once = incremental.incremental_batch(spark, sf001, lo, hi, staging_dir=scratch).count()
    incremental.incremental_batch(spark, sf001, lo, hi, staging_dir=scratch)
    from hirepulse.sources.staging import read_staged_csv

    assert read_staged_csv(spark, scratch, incremental.STAGED_BATCH).count() == once


def test_backfill_is_idempotent_and_keeps_other_dates(spark, sf001, scratch):
    table = f"{scratch}/fact"
    outside = (
        fact.hourly_performance_by_job_company(spark, sf001).where(F.col("Date") == "2026-03-20")
    )
    outside.write.partitionBy("Date").parquet(table)
    kept = outside.count()
    once = incremental.backfill_date_range(spark, sf001, table_dir=table).collect()
    twice = incremental.backfill_date_range(spark, sf001, table_dir=table).collect()
    assert _measures(once) == _measures(twice) and once
    assert spark.read.parquet(table).where(F.col("Date") == "2026-03-20").count() == kept


def test_merge_fact_upsert_remerge_changes_nothing(spark, odd, scratch):
    first = _measures(incremental.merge_fact_upsert(spark, odd, table_dir=scratch).collect())
    again = _measures(incremental.merge_fact_upsert(spark, odd, table_dir=scratch).collect())
    assert first == again


def test_warehouse_load_parses_back_to_the_staged_fact(spark, odd):
    text = incremental.warehouse_load(spark, odd)
    assert all(t == "string" for _, t in text.dtypes)
    rows = text.collect()
    assert all(r.job_id is None or "." not in r.job_id for r in rows)
    typed = {}
    for r in rows:
        key = (int(r.job_id), int(r.publisher_id), int(r.campaign_id), int(r.group_id), r.Date, int(r.Hour))
        typed[key] = (float(r.spend_hour), int(r.clicks), float(r.bid_set), r.company_id)
    want = {}
    tracking = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet").where(F.col("ts").isNotNull())
    companies = spark.read.parquet(f"{odd}/company.parquet").select(F.col("id").alias("job_id"), F.col("id").alias("company_id"))
    for r in fact.build_hourly_fact(tracking, companies).collect():
        key = (r.job_id, r.publisher_id, r.campaign_id, r.group_id, r.Date.isoformat(), r.Hour)
        want[key] = (r.spend_hour, r.clicks, r.bid_set, None if r.company_id is None else str(r.company_id))
    assert typed == want


def test_warehouse_load_loads_each_batch_once(spark, odd, scratch):
    incremental.create_warehouse(spark, "wh_once_test", f"{scratch}/wh")
    staging = f"{scratch}/staging"
    tracking = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    company = spark.read.parquet(f"{odd}/company.parquet")
    incremental.run_batch(spark, tracking, company, staging, "2000-01-01 00:00:00", "2026-03-10 00:00:00")
    assert incremental.load_staged_batches(spark, staging, "wh_once_test")
    n = spark.table("wh_once_test.result").count()
    assert incremental.load_staged_batches(spark, staging, "wh_once_test") == []
    assert spark.table("wh_once_test.result").count() == n


@pytest.mark.parametrize(
    "value", [0.0, 1.0, -1.0, 0.3 + 0.6, 1e-4, 1.1102230246251565e-16, -2.5e-10, 12345678.9, 1.5e20, 123.456]
)
def test_plain_decimal_text_round_trips(spark, value):
    text = spark.createDataFrame([(value,)], "x double").select(plain_decimal_text(F.col("x")).alias("t")).first().t
    assert "E" not in text and "e" not in text
    assert float(text) == value


# --- catalog ---------------------------------------------------------------------------------


def test_import_seed_tables_replaces_on_rerun(spark, odd):
    first = {r.table_name: r.row_count for r in catalog.import_seed_tables(spark, odd, "seed_test").collect()}
    second = {r.table_name: r.row_count for r in catalog.import_seed_tables(spark, odd, "seed_test").collect()}
    assert first == second
    assert spark.table("seed_test.job").exceptAll(spark.read.parquet(f"{odd}/job.parquet")).count() == 0


# --- synthesis -------------------------------------------------------------------------------


def test_generation_is_independent_of_partitioning(spark, odd):
    job = spark.read.parquet(f"{odd}/job.parquet")
    pubs = spark.read.parquet(f"{odd}/master_publisher.parquet")
    a = generate_tracking_events(spark, job.repartition(1), pubs, 100, 7, "2026-03-31 00:00:00", 300)
    b = generate_tracking_events(spark, job.repartition(8), pubs.repartition(3), 100, 7, "2026-03-31 00:00:00", 300)
    assert a.count() == 100
    assert sorted(a.collect()) == sorted(b.collect())


def test_generated_events_follow_the_mix_and_pools(spark, sf001):
    out = synth.generate_tracking_events(spark, sf001, n=20_000)
    mix = {r.custom_track: r["count"] for r in out.groupBy("custom_track").count().collect()}
    assert abs(mix["click"] / 20_000 - 0.7) < 0.02
    for t in ("conversion", "qualified", "unqualified"):
        assert abs(mix[t] / 20_000 - 0.1) < 0.015
    jobs = spark.read.parquet(f"{sf001}/job.parquet")
    assert out.join(jobs, out.job_id == jobs.id, "left_anti").count() == 0
    assert out.where(F.col("group_id").isNull()).count() == 0
    assert set(r.bid for r in out.select("bid").distinct().collect()) <= {0.0, 1.0}
    decoded = out.select(timeuuid_to_timestamp("create_time").alias("e"), "ts").where(F.col("e") != F.col("ts"))
    assert decoded.count() == 0


def test_sample_keys_are_drawn_with_replacement(spark, sf001):
    keys = synth.sample_dimension_keys(spark, sf001, n=5000)
    assert keys.count() == 5000
    assert keys.select("job_id").distinct().count() < 5000
    assert not math.isnan(keys.agg(F.avg("publisher_id")).first()[0])


def _events_in(table) -> int:
    return sum(int(r.clicks) + int(r.conversion) + int(r.qualified) + int(r.unqualified) for r in table.collect())


def test_scheduled_runs_advance_the_cursor(spark, odd, scratch):
    after_first = _events_in(incremental.scheduled_run(spark, odd, scratch, n_events=50, seed=1))
    after_second = _events_in(incremental.scheduled_run(spark, odd, scratch, n_events=30, seed=2))
    cursors = sorted(r.hi for r in spark.read.parquet(f"{scratch}/cursor").collect())
    assert len(cursors) == 2 and cursors[1] > cursors[0]
    # the second run loads exactly the 30 events stored after the first run's cursor
    assert after_second - after_first == 30
    assert read_event_table(spark, f"{scratch}/tracking_appended").count() == 80


def write_publishers(spark, folder):
    columns = DIMENSIONS["master_publisher"].fieldNames()
    spark.createDataFrame([(1, *[None] * (len(columns) - 1))], DIMENSIONS["master_publisher"]).write.mode("overwrite").parquet(f"{folder}/master_publisher.parquet")


def _copy_tables(spark, source, target, tracking):
    for name in ("job", "master_publisher", "company"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    tracking.write.parquet(f"{target}/tracking.parquet")


def test_scheduled_run_takes_up_events_stored_soon_after_the_last_ones(spark, odd, scratch):
    tracking = spark.read.parquet(f"{odd}/tracking.parquet")
    _copy_tables(spark, odd, f"{scratch}/data", tracking)
    before = _events_in(incremental.scheduled_run(spark, f"{scratch}/data", f"{scratch}/state", n_events=20, seed=1))
    latest = tracking.agg(F.max("ts")).first()[0]
    late = incremental.extract_since(tracking, "2000-01-01 00:00:00").where("custom_track = 'click'")
    late = late.where(incremental.is_timeuuid("create_time")).limit(1).withColumn("ts", F.lit(latest) + F.expr("interval 60 seconds"))
    late.write.mode("append").parquet(f"{scratch}/data/tracking.parquet")
    after = _events_in(incremental.scheduled_run(spark, f"{scratch}/data", f"{scratch}/state", n_events=20, seed=2))
    assert after - before == 21


def test_scheduled_run_takes_each_source_event_once_whenever_it_is_stored(spark, scratch):
    data, state = f"{scratch}/data", f"{scratch}/state"
    at = lambda minutes: T0 + dt.timedelta(minutes=minutes)
    write_tables(spark, data, [ev(v1(at(0)), ts=at(0)), ev(v1(at(9)), ts=at(9)), ev(v1(at(9)), ts=at(9))], jobs=[dict(id=1, campaign_id=1, group_id=1)])
    write_publishers(spark, data)
    run = lambda: _events_in(incremental.scheduled_run(spark, data, state, n_events=0))
    seen = [run()]
    # stored later: one with the time of the latest taken, a third copy of that one, an earlier one, a later one
    for rows in ([ev(v1(at(9), 7), ts=at(9))], [], [ev(v1(at(9)), ts=at(9)), ev(v1(at(5), 3), ts=at(5))], [ev(v1(at(30), 4), ts=at(30))], []):
        spark.createDataFrame(rows, TRACKING).write.mode("append").parquet(f"{data}/tracking.parquet")
        seen.append(run())
    assert seen == [3, 4, 4, 6, 7, 7]


def test_state_folders_with_equal_endings_have_their_own_warehouse(spark, scratch):
    write_tables(spark, f"{scratch}/data", [ev(v1(T0), ts=T0)], jobs=[dict(id=1, campaign_id=1, group_id=1)])
    write_publishers(spark, f"{scratch}/data")
    path = "hiring/runs/scheduled/production"
    first, second = (incremental.scheduled_run(spark, f"{scratch}/data", f"{scratch}/{place}/{path}", n_events=n) for place, n in (("eu", 0), ("us", 5)))
    assert (_events_in(first), _events_in(second)) == (1, 6)


@pytest.mark.parametrize("step", ["stage_events", "load_staged_batches", "_save_run"])
def test_a_scheduled_run_that_died_is_repeated_without_doubling(spark, odd, scratch, monkeypatch, step):
    want = _events_in(incremental.scheduled_run(spark, odd, f"{scratch}/whole", n_events=20, seed=1))
    real = getattr(incremental, step)

    def dies(*args):
        if step != "_save_run" or args[-1].endswith("planned"):
            real(*args)
        if step != "_save_run" or args[-1].endswith("cursor"):
            raise RuntimeError("lost")

    with monkeypatch.context() as m:
        m.setattr(incremental, step, dies)
        with pytest.raises(RuntimeError):
            incremental.scheduled_run(spark, odd, f"{scratch}/died", n_events=20, seed=1)
    assert _events_in(incremental.scheduled_run(spark, odd, f"{scratch}/died", n_events=20, seed=9)) == want


def test_a_load_repeated_without_its_ledger_entry_replaces_its_rows(spark, odd, scratch):
    incremental.create_warehouse(spark, "wh_retry_test", f"{scratch}/wh")
    incremental.run_batch(
        spark, spark.read.parquet(f"{odd}/tracking.parquet"), spark.read.parquet(f"{odd}/company.parquet"),
        f"{scratch}/staging", "2000-01-01 00:00:00", "2026-03-10 00:00:00",
    )
    incremental.load_staged_batches(spark, f"{scratch}/staging", "wh_retry_test")
    once = spark.table("wh_retry_test.result").count()
    spark.sql("TRUNCATE TABLE wh_retry_test.result_loads")
    assert incremental.load_staged_batches(spark, f"{scratch}/staging", "wh_retry_test")
    assert spark.table("wh_retry_test.result").count() == once > 0


def test_backfill_empties_dates_that_no_longer_have_events(spark, sf001, scratch):
    tracking = spark.read.parquet(f"{sf001}/tracking.parquet")
    incremental.backfill_date_range(spark, sf001, table_dir=f"{scratch}/fact")
    event_date = F.to_date(incremental.timeuuid_unix_seconds_unchecked("create_time").cast("timestamp"))
    valid = tracking.where(incremental.is_timeuuid("create_time"))
    _copy_tables(spark, sf001, f"{scratch}/data", valid.where(event_date != "2026-03-11"))
    left = incremental.backfill_date_range(spark, f"{scratch}/data", table_dir=f"{scratch}/fact")
    assert {str(r.Date) for r in left.select("Date").distinct().collect()} == {f"2026-03-{d:02}" for d in (9, 10, 12, 13, 14, 15)}


def test_fused_fact_equals_merged_per_type_aggregates(spark, odd):
    merged = fact.merge_metrics_full_outer(spark, odd).fillna(0)
    fused = fact.hourly_performance_by_job_company(spark, odd)
    cols = ["job_id", "publisher_id", "campaign_id", "group_id", "Date", "Hour"]
    want = {tuple(r[c] for c in cols): (round(r.spend_hour, 9), r.clicks, r.conversion, r.qualified, r.unqualified)
            for r in fused.collect()}
    got = {tuple(r[c] for c in cols): (round(r.spend_hour, 9), r.clicks, r.conversion, r.qualified, r.unqualified)
           for r in merged.collect()}
    assert got == want


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_fact_invariants(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    rows = fact.hourly_performance_by_job_company(spark, d).collect()
    keys = [(r.job_id, r.publisher_id, r.campaign_id, r.group_id, r.Date, r.Hour) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        assert None not in (r.spend_hour, r.clicks, r.bid_set, r.conversion, r.qualified, r.unqualified)
        assert r.spend_hour == pytest.approx(r.clicks * r.bid_set, abs=1e-9)
        assert r.clicks + r.conversion + r.qualified + r.unqualified > 0
    counted = (
        spark.read.parquet(f"{d}/tracking.parquet")
        .where(F.col("custom_track").isin("click", "conversion", "qualified", "unqualified"))
        .where(timeuuid_to_timestamp("create_time").isNotNull())
        .count()
    )
    assert sum(r.clicks + r.conversion + r.qualified + r.unqualified for r in rows) == counted


def test_hourly_performance_reports_malformed_rows(spark, scratch):
    d = write_tables(spark, f"{scratch}/in", [ev(v1(T0)), ev("{" + v1(T0, 2) + "}"), ev(" " + v1(T0, 3))])
    fact.hourly_performance(spark, d, staging_dir=f"{scratch}/staging").collect()
    report = spark.read.parquet(f"{scratch}/staging__report").first()
    assert (report.rows_scanned, report.malformed_create_time) == (3, 2)


def test_import_seed_tables_from_csv_exports(spark, odd, scratch):
    from hirepulse.schemas import DIMENSIONS

    for name in catalog.SEED_TABLES:
        csv_writer(spark.read.parquet(f"{odd}/{name}.parquet").write).csv(f"{scratch}/{name}.csv")
    counts = {r.table_name: r.row_count for r in catalog.import_seed_tables(spark, scratch, "seed_csv", "csv").collect()}
    for name in catalog.SEED_TABLES:
        source = spark.read.parquet(f"{odd}/{name}.parquet").select(DIMENSIONS[name].fieldNames())
        assert counts[name] == source.count()
        assert spark.table(f"seed_csv.{name}").exceptAll(source).count() == 0


def test_merging_batches_in_two_runs_equals_one_run(spark, odd, scratch):
    tracking = spark.read.schema(TRACKING).parquet(f"{odd}/tracking.parquet")
    company = spark.read.parquet(f"{odd}/company.parquet")
    last = incremental.latest_stored_ts(tracking)
    batches = incremental.daily_batches("2000-01-01 00:00:00", "2026-03-03 00:00:00", dt.datetime.fromisoformat(last))
    half = len(batches) // 2
    split_dir, whole_dir = f"{scratch}/split", f"{scratch}/whole"
    merge = lambda folder, some: incremental.merge_batches(tracking, company, incremental.merged_fact(spark, folder), some)
    first = merge(split_dir, batches[:half])
    second = merge(split_dir, batches)
    assert len(first) == half and len(second) == len(batches) - half
    merge(whole_dir, batches)
    split = _measures(incremental.merged_fact(spark, split_dir).read().collect())
    whole = _measures(incremental.merged_fact(spark, whole_dir).read().collect())
    assert split == whole


@pytest.mark.parametrize("step", ["describe", "createDataFrame"])
def test_merge_that_dies_between_writes_is_finished_by_the_next_run(spark, scratch, monkeypatch, step):
    d = write_tables(spark, f"{scratch}/in", [ev(v1(T0), job=5), ev(v1(T0, 2), job=5), ev(v1(T0, 3), job=6)], company_ids=[5])
    tracking, company = spark.read.schema(TRACKING).parquet(f"{d}/tracking.parquet"), spark.read.parquet(f"{d}/company.parquet")

    def run():
        return incremental.merge_batches(tracking, company, incremental.merged_fact(spark, f"{scratch}/fact"), [("2000-01-01 00:00:00", "2100-01-01 00:00:00")])

    def die(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(*((FileTable, step) if step == "describe" else (type(spark), step)), die)
        with pytest.raises(RuntimeError):
            run()
    table = lambda: {r.job_id: r.clicks for r in incremental.merged_fact(spark, f"{scratch}/fact").read().collect()}
    assert table() == {}
    assert len(run()) == 1 and run() == []
    assert table() == {5: 2, 6: 1}


def test_staged_csv_has_header_and_empty_null_company(spark, scratch):
    import glob

    d = write_tables(spark, f"{scratch}/in", [ev(v1(T0), job=5), ev(v1(T0, 2), job=187)], company_ids=[187])
    fact.hourly_performance(spark, d, staging_dir=f"{scratch}/staging").collect()
    lines = []
    for path in glob.glob(f"{scratch}/staging/batch_id=full/*.csv"):
        with open(path) as f:
            lines += f.read().splitlines()
    header = "job_id,publisher_id,campaign_id,group_id,Date,Hour,spend_hour,clicks,bid_set,conversion,qualified,unqualified,sources,company_id"
    body = sorted(line for line in lines if line != header)
    assert header in lines
    assert body == [
        "187,1,1,1,2026-03-05,10,1.0,1,1.0,0,0,0,Cassandra,187",
        "5,1,1,1,2026-03-05,10,1.0,1,1.0,0,0,0,Cassandra,",
    ]


def test_ingest_keys_are_unique_and_lower_case(spark, odd, scratch):
    out = catalog.ingest_tracking(spark, odd, root=scratch)
    n = out.count()
    assert out.select("create_time").distinct().count() == n
    assert out.where(F.col("create_time") != F.lower("create_time")).count() == 0
    quarantined = catalog.quarantine_table(spark, scratch).read().groupBy("reason").count().collect()
    assert {r.reason for r in quarantined} <= {"bad_create_time", "null_ts"}
    assert catalog.ingest_tracking(spark, odd, root=scratch).count() == n
    assert sum(r["count"] for r in quarantined) == catalog.quarantine_table(spark, scratch).read().count()


def test_ingest_takes_every_row_of_new_files(spark, scratch):
    day = dt.timedelta(days=1)
    bad = ev("not a time", ts=T0)
    for rows in ([ev(v1(T0), ts=T0), bad], [ev(v1(T0).upper(), ts=T0 + day, job=9), bad, bad], [ev(v1(T0), ts=T0 - day, job=8)]):
        spark.createDataFrame(rows, TRACKING).coalesce(1).write.mode("append").parquet(f"{scratch}/in/tracking.parquet")
        out = catalog.ingest_tracking(spark, f"{scratch}/in", root=f"{scratch}/tables").collect()
    assert [(r.create_time, r.ts, r.job_id) for r in out] == [(v1(T0).lower(), T0 + day, 9)]
    assert catalog.quarantine_table(spark, f"{scratch}/tables").read().count() == 3


def test_batch_windows_cover_every_stored_row(spark, odd):
    out = incremental.batch_windows(spark, odd).collect()
    stored = spark.read.parquet(f"{odd}/tracking.parquet").where(F.col("ts").isNotNull()).count()
    assert sum(r.rows for r in out) == stored
    for r in out:
        assert r.next_cursor - r.window_start == dt.timedelta(minutes=5)
        assert r.window_start < r.first_ts <= r.last_ts <= r.next_cursor
