"""Every job with a expected-result ``.sql`` beside it returns exactly the SQL's rows.

Checked on the 0.01 scale tables and on the small table copy with nulls,
repeated rows and repeated keys.
"""

import importlib
from importlib import resources

import pytest
from helpers import assert_same

from hirepulse.sqlfiles import load_sql

PACKAGES = [
    "hirepulse.plans.fact",
    "hirepulse.plans.events",
    "hirepulse.plans.quality",
    "hirepulse.plans.reports",
    "hirepulse.plans.timeseries",
    "hirepulse.plans.dimensions",
    "hirepulse.plans.applicants",
    "hirepulse.plans.incremental",
    "hirepulse.plans.catalog",
    "hirepulse.plans.campaigns",
    "hirepulse.streaming",
]


def _cases():
    for pkg in PACKAGES:
        try:
            files = resources.files(pkg).iterdir()
        except ModuleNotFoundError:
            continue
        for f in sorted(files, key=lambda p: p.name):
            if f.name.endswith(".sql"):
                yield pkg, f.name[: -len(".sql")]


CASES = list(_cases())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("pkg,name", CASES, ids=[n for _, n in CASES])
def test_job_matches_expected_sql(spark, request, dataset, pkg, name):
    data_dir = request.getfixturevalue(dataset)
    job = getattr(importlib.import_module(pkg), name)
    assert_same(job(spark, data_dir), data_dir, load_sql(pkg, name))
