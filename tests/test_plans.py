"""Physical plans: the hourly fact scans events once, shuffles them once and runs no Python."""

import re

from hirepulse.operators.enrich import company_key_projection
from hirepulse.plans.fact import build_hourly_fact
from hirepulse.sources.tables import read_table, read_tracking


def _plan(capsys, df) -> str:
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_hourly_fact_plan(spark, sf001, capsys):
    fact = build_hourly_fact(read_tracking(spark, sf001), company_key_projection(read_table(spark, sf001, "company")))
    plan = _plan(capsys, fact)
    assert len(re.findall(r"Location: InMemoryFileIndex \[[^\]]*tracking\.parquet", plan)) == 1
    key_shuffles = re.findall(r"hashpartitioning\(job_id#\d+L, publisher_id#\d+L, campaign_id#\d+L, group_id#\d+L, Date#\d+, Hour#\d+", plan)
    assert len(key_shuffles) == 1
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert not re.search(r"EvalPython|PythonUDF|ArrowEval", plan)
    scan = plan[plan.index("tracking.parquet"):]
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert "ts:" not in read_schema
    assert "PushedFilters: [In(custom_track" in scan


def test_cursor_filter_reaches_the_scan(spark, sf001, capsys):
    from hirepulse.operators.events import extract_since

    plan = _plan(capsys, extract_since(read_tracking(spark, sf001), "2026-03-01 00:00:00", "2026-03-02 00:00:00"))
    assert re.search(r"PushedFilters: \[IsNotNull\(ts\), GreaterThan\(ts,[^\]]*LessThanOrEqual\(ts,", plan)
