"""Report rules on small hand-built tables."""

import datetime as dt

from test_jobs import T0, ev, v1, write_tables

from hirepulse.plans import campaigns, quality, reports, timeseries
from hirepulse.schemas import DIMENSIONS


def write_publishers(spark, folder, rows):
    schema = DIMENSIONS["master_publisher"]
    data = []
    for r in rows:
        full = dict.fromkeys(schema.fieldNames())
        full.update(r)
        data.append(tuple(full[f] for f in schema.fieldNames()))
    spark.createDataFrame(data, schema).write.mode("overwrite").parquet(f"{folder}/master_publisher.parquet")


def test_bids_on_a_bound_are_in_range(spark, scratch):
    rows = [ev(v1(T0, i), bid=b, pub=1) for i, b in enumerate([0.1, 0.05, 5.1, 5.2, None])]
    write_tables(spark, scratch, rows)
    write_publishers(spark, scratch, [dict(id=1, min_bid=0.1, max_bid=5.1, publisher_name="p")])
    (r,) = quality.bid_out_of_range(spark, scratch).collect()
    assert (r.clicks, r.below, r.above) == (4, 1, 1)


def test_publisher_statuses(spark, scratch):
    rows = [ev(v1(T0, i), pub=p) for i, p in enumerate([1, 2, 3, 4, None])]
    write_tables(spark, scratch, rows)
    write_publishers(spark, scratch, [
        dict(id=1, is_active=1, publisher_status=1),
        dict(id=2, is_active=0, publisher_status=1),
        dict(id=3, is_active=1, publisher_status=0),
    ])
    got = {r.publisher_id: r.status for r in quality.unknown_publisher_traffic(spark, scratch).collect()}
    assert got == {2: "inactive", 3: "not_live", 4: "unknown"}


def test_spike_baseline_counts_quiet_hours_as_zero(spark, scratch):
    first = dt.datetime(2026, 3, 5, 0, 10)
    burst = dt.datetime(2026, 3, 5, 12, 10)
    rows = [ev(v1(first, 1))] + [ev(v1(burst + dt.timedelta(seconds=i), 100 + i)) for i in range(12)]
    write_tables(spark, scratch, rows)
    got = [(r.hour_start, r.clicks, r.baseline) for r in timeseries.job_click_spikes(spark, scratch).collect()]
    assert got == [(dt.datetime(2026, 3, 5, 12), 12, 1 / 24)]


def test_cost_per_click_is_null_without_clicks(spark, scratch):
    write_tables(spark, scratch, [ev(v1(T0), track="conversion", pub=9)])
    write_publishers(spark, scratch, [])
    (r,) = reports.publisher_daily_summary(spark, scratch).collect()
    assert (r.clicks, r.conversion, r.cpc, r.conversion_rate, r.publisher_name) == (0, 1, None, None, None)


def test_a_silence_is_an_outage_only_at_hours_with_usual_events(spark, scratch):
    day = lambda d, hour: dt.datetime(2026, 3, d, hour, 5)
    # publisher 1 sends ten events at noon of each day but the third, publisher 2 keeps the log going
    rows = [ev(v1(day(d, 12), 10 * d + i), pub=1) for d in (1, 2, 4, 5) for i in range(10)] + [ev(v1(day(6, 11), 999), pub=2), ev("bad", pub=1), ev(v1(day(3, 12)), pub=None)]
    write_tables(spark, scratch, rows)
    (r,) = timeseries.publisher_feed_outages(spark, scratch).collect()
    assert (r.publisher_id, r.started_at, r.hours, r.expected_events, r.ongoing) == (1, dt.datetime(2026, 3, 2, 13), 47, 8.0, False)
    assert {(x.hours, x.ongoing) for x in timeseries.publisher_feed_outages(spark, scratch, 0).collect()} == {(23, False), (47, False), (23, True)}


def test_money_goes_to_publishers_that_bring_qualified_applications(spark, scratch):
    clicks = [ev(v1(T0, 100 * p + i), bid=10.0, pub=p) for p in (1, 2, 3) for i in range(10)]
    qualified = [ev(v1(T0, 1000 + i), "qualified", pub=p) for i, p in enumerate([2] * 9 + [3])]
    write_tables(spark, scratch, clicks + qualified + [ev(v1(T0, 5000), bid=-3.0, pub=4)])
    got = {r.publisher_id: (r.week_spend, r.planned_spend) for r in campaigns.publisher_budget_split(spark, scratch).collect()}
    assert got == {1: (100.0, 0.0), 2: (100.0, 200.0), 3: (100.0, 100.0)}
