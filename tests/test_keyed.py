"""Keyed tables take changes without touching what they hold."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hirepulse.sources.keyed import WRITES, KeyedTable
from pyspark.sql import types as T

ROWS = T.StructType([T.StructField("k", T.LongType()), T.StructField("Date", T.DateType()), T.StructField("v", T.LongType())])
D1, D2, D3 = dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.stat(p).st_mtime_ns
    return out


def _table(spark, folder, merge=None):
    return KeyedTable(spark, folder, ROWS, ["k", "Date"], F.col("Date"), merge)


def _add(rows):
    return rows.groupBy("k", "Date").agg(F.sum("v").alias("v"))


def _held(table):
    return sorted(tuple(r) for r in table.read().select("k", "Date", "v").collect())


def test_a_write_appends_its_rows_and_leaves_all_files(spark, scratch):
    table = _table(spark, scratch)
    table.write(spark.createDataFrame([(1, D1, 10), (2, D2, 20), (3, D3, 30), (None, None, 1)], ROWS))
    before = _files(scratch)
    table.write(spark.createDataFrame([(2, D2, 21), (4, D2, 40), (None, None, 2)], ROWS))
    after = _files(scratch)
    assert {p: after[p] for p in before} == before
    written = [p for p in after if p not in before and "/data/" in p]
    assert spark.read.parquet(*written).count() == 3
    want = [(1, D1, 10), (2, D2, 21), (3, D3, 30), (4, D2, 40)]
    for seen in (table, _table(spark, scratch)):
        rows = [tuple(r) for r in seen.read().collect()]
        assert sorted(r for r in rows if r[0]) == want and [r for r in rows if not r[0]] == [(None, None, 2)]
        assert sorted(r.k for r in seen.read({"2026-03-02"}).collect()) == [2, 4]


def test_a_merge_rule_adds_measures(spark, scratch):
    for v in (10, 5):
        _table(spark, scratch, _add).write(spark.createDataFrame([(1, D1, v), (v, D1, 7)], ROWS))
    assert _held(_table(spark, scratch, _add)) == [(1, D1, 15), (5, D1, 7), (10, D1, 7)]


@pytest.mark.parametrize("merge", [None, _add])
def test_many_writes_leave_few_files_and_the_same_rows(spark, scratch, merge):
    table, want = _table(spark, scratch, merge), {}
    for n in range(WRITES + 3):
        rows = {(n % 4, D1): n, (9, D2 if n else D3): n}
        table.write(spark.createDataFrame([(*k, v) for k, v in rows.items()], ROWS).coalesce(1))
        want = {**want, **(rows if merge is None else {k: want.get(k, 0) + v for k, v in rows.items()})}
    assert _held(table) == _held(_table(spark, scratch, merge)) == sorted((*k, v) for k, v in want.items())
    assert len(table.files.state.files) <= 2 * WRITES
    left = {r.path.split("/data/")[-1] for r in table.files.leftovers().collect()}
    live = {f.path.split("/data/")[-1] for f in table.files.state.files}
    stored = {p.split("/data/")[-1] for p in _files(scratch) if "/data/" in p}
    assert left and left == stored - live


def test_a_replayed_micro_batch_changes_nothing(spark, scratch):
    rows = lambda v: spark.createDataFrame([(1, D1, v)], ROWS)
    table = _table(spark, scratch, _add)
    for epoch in (0, 1, 1):
        table.write_epoch(rows(1), "stream", epoch)
    again = _table(spark, scratch, _add)
    again.write_epoch(rows(1), "stream", 1)
    assert _held(again) == [(1, D1, 2)]
    with pytest.raises(ValueError):
        again.write_epoch(rows(1), "stream", 0)


def test_append_never_rewrites_earlier_files(spark, odd, scratch):
    from hirepulse.sources.staging import append_events, read_event_table

    table = os.path.join(scratch, "events")
    src = spark.read.parquet(f"{odd}/tracking.parquet")
    early = src.where(F.col("ts") < F.lit("2026-03-16").cast("timestamp"))
    late = src.where(~F.coalesce(F.col("ts") < F.lit("2026-03-16").cast("timestamp"), F.lit(False)))
    append_events(early, table)
    before = _files(table)
    append_events(late, table)
    after = _files(table)
    assert {p: after[p] for p in before} == before and len(after) > len(before)
    assert read_event_table(spark, table).count() == src.count()
