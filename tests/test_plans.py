"""Plan checks: filters reach the scan, no cartesian products, no per-row Python."""

from __future__ import annotations

import re

import pytest

from attainlens.operators import assessments as A
from attainlens.plans import assessment_jobs, clickstream_jobs, snapshot_jobs, training_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_local_day_filter_reaches_parquet(spark, sf001):
    plan = _plan(clickstream_jobs.local_day_events(spark, sf001))
    assert "PushedFilters" in plan and "site" in plan.split("PushedFilters")[1][:400]


def test_stored_day_filter_pushed(spark, sf001):
    plan = _plan(snapshot_jobs.collect_history_lists(spark, sf001))
    assert "EqualTo(date_today,20240428)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(clickstream_jobs.daily_engagement(spark, sf001))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "user_properties" not in scan


def test_no_cartesian_or_python_in_core_jobs(spark, sf001):
    for df in [assessment_jobs.attach_required_level(spark, sf001),
               clickstream_jobs.url_signal_rows(spark, sf001),
               snapshot_jobs.scoring_feature_matrix(spark, sf001),
               clickstream_jobs.late_arrival_profile(spark, sf001)]:
        plan = _plan(df)
        assert "CartesianProduct" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_event_store_day_read_prunes_partitions(spark, sf001, scratch):
    from attainlens.sources.events import read_event_store, write_event_store
    from attainlens.sources.tables import page_events
    store = scratch + "/events"
    write_event_store(page_events(spark, sf001), store)
    df = read_event_store(spark, store, "2024-04-28")
    plan = _plan(df)
    assert "PartitionFilters" in plan and "export_day" in plan.split("PartitionFilters")[1][:200]
    days = {r[0] for r in df.select("export_day").distinct().collect()}
    assert [str(d) for d in days] == ["2024-04-28"]


@pytest.mark.parametrize("distinct", ["per_file", "exact"])
def test_clicks_are_not_moved_by_class(spark, sf001, distinct):
    """Whatever Spark itself takes for small, class windows are sent to the clickstream and never the other way."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(training_jobs.first_half_engagement(spark, sf001, distinct=distinct))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert not re.search(r"hashpartitioning\(class_id#\d+L?, \d+\)", plan)


def test_many_class_windows_give_the_same_counts(spark, sf001, monkeypatch):
    few = training_jobs.first_half_engagement(spark, sf001).collect()
    monkeypatch.setattr(training_jobs, "MOST_WINDOWS_SENT", 0)
    assert few and sorted(few) == sorted(training_jobs.first_half_engagement(spark, sf001).collect())


def test_retraining_reads_the_clickstream_once(spark, sf001, monkeypatch):
    plans, materialize = [], A.materialize
    monkeypatch.setattr(A, "materialize", lambda df: plans.append(_plan(df)) or materialize(df))
    plans.append(_plan(training_jobs.retrain_feature_matrix(spark, sf001)))
    scans = [line for plan in plans for line in plan.splitlines() if "FileScan" in line]
    assert len([line for line in scans if "event_properties" in line]) == 1
