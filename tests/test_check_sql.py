"""Every job that has a DuckDB statement beside it returns the same rows."""

import importlib

import pytest

from compare import assert_same_rows
from plumeline.plans import check_sql

MODULES = [f"plumeline.plans.{m}" for m in
           ("telemetry", "star", "impacts", "staging", "search", "crossfeed", "warehouse")]
MODULES += ["plumeline.streaming.telemetry", "plumeline.streaming.impacts"]


def _job(name):
    for m in MODULES:
        mod = importlib.import_module(m)
        if hasattr(mod, f"run_{name}"):
            return getattr(mod, f"run_{name}")
    raise KeyError(name)


@pytest.mark.parametrize("name", check_sql.names())
def test_job_matches_its_sql(spark, sf001, name):
    assert_same_rows(_job(name)(spark, sf001), check_sql.load(name), sf001)
