"""Jobs without expected-result SQL, checked against brute-force Python over the same rows."""

import unicodedata
from collections import defaultdict

import pandas as pd
import pytest

from hirepulse.plans import approx, dimensions, reports
from hirepulse.schemas import DIMENSIONS


def _key(s):
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_company_name_duplicates(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    companies = pd.read_parquet(f"{d}/company.parquet")
    groups = defaultdict(list)
    for r in companies.itertuples():
        groups[_key(r.name)].append((r.created_date, r.id))
    want = {
        k: (len(v), sorted(i for _, i in v), min(v)[1]) for k, v in groups.items() if len(v) >= 2
    }
    got = {
        r.name_key: (r.companies, list(r.company_ids), r.keep_id)
        for r in dimensions.company_name_duplicates(spark, d).collect()
    }
    assert got == want


def test_company_name_duplicates_unicode_forms(spark, scratch):
    # Made-up company names: full-width letters, case, and padding must not split a name.
    import datetime as dt

    names = {1: "Acme  Labs", 2: " ACME LABS", 3: "Ａｃｍｅ Labs", 4: "Other"}
    days = {1: 2, 2: 1, 3: 3, 4: 1}
    schema = DIMENSIONS["company"]
    rows = []
    for i, name in names.items():
        row = dict.fromkeys(schema.fieldNames())
        row.update(id=i, name=name, created_date=dt.datetime(2025, 1, days[i]))
        rows.append(tuple(row[f] for f in schema.fieldNames()))
    spark.createDataFrame(rows, schema=schema).write.parquet(f"{scratch}/company.parquet")
    out = dimensions.company_name_duplicates(spark, scratch).collect()
    assert [(r.name_key, r.companies, list(r.company_ids), r.keep_id) for r in out] == [
        ("acme labs", 3, [1, 2, 3], 2)
    ]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_title_demand_by_country(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    job = pd.read_parquet(f"{d}/job.parquet")
    tr = pd.read_parquet(f"{d}/tracking.parquet", columns=["job_id", "custom_track"])
    app = pd.read_parquet(f"{d}/application.parquet", columns=["job_id"])
    clicks = tr[tr.custom_track == "click"].groupby("job_id").size()
    apps = app.groupby("job_id").size()
    want = defaultdict(lambda: [0, 0, 0])
    for r in job.itertuples():
        k = (_key(r.title), r.country)
        want[k][0] += 1
        want[k][1] += int(clicks.get(r.id, 0))
        want[k][2] += int(apps.get(r.id, 0))
    got = {
        (r.title_key, r.country): [r.jobs, r.clicks, r.applications]
        for r in reports.title_demand_by_country(spark, d).collect()
    }
    assert got == dict(want)


def _valid_events(d):
    tr = pd.read_parquet(f"{d}/tracking.parquet")
    ok = tr.create_time.str.fullmatch(
        r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-1[0-9a-fA-F]{3}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}", na=False
    )
    tr = tr[ok].copy()
    h = tr.create_time.str[15:18] + tr.create_time.str[9:13] + tr.create_time.str[0:8]
    secs = h.map(lambda x: (int(x, 16) - 122192928000000000) // 10_000_000)
    tr["date"] = pd.to_datetime(secs, unit="s").dt.date
    return tr


def _within(est, exact, rel=0.05):
    return est == exact if exact < 10 else abs(est - exact) <= rel * exact


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_distinct_jobs_per_publisher_day(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    tr = _valid_events(d)
    tr = tr[tr.custom_track.isin(["click", "conversion", "qualified", "unqualified"])]
    tr["publisher_id"] = tr.publisher_id.fillna(0).astype("int64")
    exact = tr.groupby(["publisher_id", "date"]).agg(jobs=("job_id", "nunique"), events=("job_id", "size"))
    got = {(r.publisher_id, r.Date): (r.jobs_estimate, r.events)
           for r in approx.approx_distinct_jobs_per_publisher_day(spark, d).collect()}
    assert set(got) == set(exact.index)
    for k, row in exact.iterrows():
        est, events = got[k]
        assert events == row.events
        assert _within(est, row.jobs), (k, est, row.jobs)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_distinct_candidates_per_job(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    app = pd.read_parquet(f"{d}/application.parquet")
    app = app[app.job_id.notna() & ~((app.first_name == "firstName") & (app.last_name == "lastName"))]
    exact = app.groupby("job_id").agg(n=("id", "size"), users=("user_id", "nunique"))
    got = {r.job_id: (r.applications, r.candidates_estimate)
           for r in approx.approx_distinct_candidates_per_job(spark, d).collect()}
    assert set(got) == set(exact.index)
    for k, row in exact.iterrows():
        assert got[k][0] == row.n
        assert _within(got[k][1], row.users)


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_click_bid_quantiles(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    tr = pd.read_parquet(f"{d}/tracking.parquet")
    tr = tr[(tr.custom_track == "click") & tr.bid.notna()]
    tr["publisher_id"] = tr.publisher_id.fillna(0).astype("int64")
    got = {r.publisher_id: r for r in approx.approx_click_bid_quantiles(spark, d).collect()}
    assert set(got) == set(tr.publisher_id.unique())
    for p, bids in tr.groupby("publisher_id").bid:
        s = sorted(bids)
        n = len(s)
        r = got[p]
        assert r.clicks == n
        assert r.median_bid <= r.p95_bid
        tol = max(1, 0.01 * n)
        for value, q in ((r.median_bid, 0.5), (r.p95_bid, 0.95)):
            ranks = [i for i, b in enumerate(s) if b == value]
            assert ranks, value
            assert min(abs(i - q * n) for i in ranks) <= tol + 1


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_approx_heavy_hitter_jobs(spark, request, dataset):
    d = request.getfixturevalue(dataset)
    tr = pd.read_parquet(f"{d}/tracking.parquet", columns=["job_id", "custom_track"])
    counts = tr[(tr.custom_track == "click") & tr.job_id.notna()].groupby("job_id").size()
    n = counts.sum()
    got = {r.job_id: r for r in approx.approx_heavy_hitter_jobs(spark, d).collect()}
    for job, c in counts.items():
        if c >= 0.011 * n:
            assert job in got
        if c < 0.009 * n:
            assert job not in got
    for job, r in got.items():
        assert abs(r.clicks_estimate - counts[job]) <= 0.001 * n
        assert abs(r.share_estimate - r.clicks_estimate / n) < 1e-12


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_publisher_latency_profile(spark, request, dataset):
    from hirepulse.plans import quality

    d = request.getfixturevalue(dataset)
    tr = _valid_events(d)
    tr = tr[tr.ts.notna()].copy()
    h = tr.create_time.str[15:18] + tr.create_time.str[9:13] + tr.create_time.str[0:8]
    secs = h.map(lambda x: (int(x, 16) - 122192928000000000) // 10_000_000)
    ts = tr.ts.dt.tz_convert("UTC") if tr.ts.dt.tz is not None else tr.ts.dt.tz_localize("UTC")
    tr["lag"] = (ts - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(seconds=1) - secs
    tr["publisher_id"] = tr.publisher_id.fillna(0).astype("int64")
    got = {r.publisher_id: r for r in quality.publisher_latency_profile(spark, d).collect()}
    assert set(got) == set(tr.publisher_id.unique())
    for p, lags in tr.groupby("publisher_id").lag:
        s = sorted(lags)
        n = len(s)
        r = got[p]
        assert r.events == n and r.max_lag_seconds == s[-1]
        assert abs(r.late_share - sum(1 for x in s if x > 300) / n) < 1e-12
        for value, q in ((r.median_lag_seconds, 0.5), (r.p95_lag_seconds, 0.95)):
            ranks = [i for i, b in enumerate(s) if b == value]
            assert ranks and min(abs(i - q * n) for i in ranks) <= max(1, 0.01 * n) + 1
