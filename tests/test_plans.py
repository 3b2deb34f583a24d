"""Physical plans: pushdown, pruning, partial aggregation and no Python on the row path."""

import inspect

import pytest

from rideflow.plans import reports


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_listing_filters_reach_the_scan(spark, sf01):
    plan = _plan(reports.next_pending_files(spark, sf01))
    assert "StringStartsWith(object_key,pending/)" in plan
    assert "StringEndsWith(object_key,.parquet)" in plan
    assert "ReadSchema: struct<object_key:string>" in plan


def test_bronze_reports_do_not_read_payloads(spark, sf01):
    for job in (reports.event_lateness_daily, reports.bronze_partition_counts):
        plan = _plan(job(spark, sf01))
        assert "raw_payload" not in plan, job.__name__


def test_latest_version_aggregates_before_the_shuffle(spark, sf01):
    plan = _plan(reports.dedup_latest_event(spark, sf01))
    partial = plan.index("partial_max(")
    exchange = plan.index("Exchange hashpartitioning(event_id")
    assert exchange < partial  # printed top-down: the partial aggregate sits below the exchange


READ_ONLY = [f for name, f in inspect.getmembers(reports, inspect.isfunction)
             if f.__module__ == reports.__name__ and not name.startswith("_")]


@pytest.mark.parametrize("job", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_no_python_evaluation(spark, sf01, job):
    plan = _plan(job(spark, sf01))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
