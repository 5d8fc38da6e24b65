"""Property tests: the time-UUID codec against Python's uuid module, and plain decimal text."""

import datetime as dt
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hirepulse.functions.timeuuid import (
    GREGORIAN_OFFSET_TICKS,
    is_timeuuid,
    timestamp_to_timeuuid,
    timeuuid_to_timestamp,
)

moments = st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2200, 12, 31))
nodes = st.integers(min_value=0, max_value=(1 << 48) - 1)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(moments, nodes), min_size=1, max_size=200))
def test_encode_then_decode(spark, pairs):
    df = spark.createDataFrame([(t, n) for t, n in pairs], "ts timestamp, node long")
    out = df.select(
        "ts", "node", timestamp_to_timeuuid("ts", "node").alias("u")
    ).select("ts", "node", "u", timeuuid_to_timestamp("u").alias("back"), is_timeuuid("u").alias("ok"))
    for r in out.collect():
        parsed = uuid.UUID(r.u)
        micros = (r.ts - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        assert r.ok and parsed.version == 1 and parsed.node == r.node
        assert parsed.time == micros * 10 + GREGORIAN_OFFSET_TICKS
        assert r.back == r.ts.replace(microsecond=0)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=(1 << 60) - 1), nodes, st.booleans()), min_size=1, max_size=200))
def test_decode_any_version1_uuid(spark, items):
    rows = []
    for ticks, node, upper in items:
        u = uuid.UUID(fields=(ticks & 0xFFFFFFFF, (ticks >> 32) & 0xFFFF, ((ticks >> 48) & 0x0FFF) | 0x1000, 0x80, 0, node))
        rows.append((str(u).upper() if upper else str(u), ticks))
    got = spark.createDataFrame(rows, "c string, ticks long").select(
        "ticks", F.unix_seconds(timeuuid_to_timestamp("c")).alias("secs")
    ).collect()
    for r in got:
        assert r.secs == (r.ticks - GREGORIAN_OFFSET_TICKS) // 10_000_000


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=300))
def test_plain_decimal_text_round_trips_any_double(spark, values):
    from hirepulse.functions.formatting import plain_decimal_text

    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_decimal_text(F.col("x")).alias("t")).collect():
        assert "E" not in r.t and "e" not in r.t
        assert float(r.t) == r.x
