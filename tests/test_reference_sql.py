"""Each job against its reference SQL in DuckDB, over the same sample tables."""

from __future__ import annotations

import pytest

from attainlens.plans import (
    assessment_jobs, assessment_sql, clickstream_jobs, clickstream_sql,
     snapshot_jobs, snapshot_sql,
)
from oracle import assert_same


@pytest.mark.parametrize("name", ["url_signal_rows", "event_flatten", "late_arrival_profile",
                                  "classes_with_live_activities", "collect_history_lists",
                                  "prediction_lookup"])
def test_odd_tables(spark, odd_dir, name):
    """The odd copy (nulls, repeated rows and keys) gives the same answers."""
    jobs = {**{n: (clickstream_jobs, clickstream_sql) for n in ["url_signal_rows", "event_flatten",
                                                               "late_arrival_profile"]},
            "classes_with_live_activities": (assessment_jobs, assessment_sql),
            "collect_history_lists": (snapshot_jobs, snapshot_sql),
            "prediction_lookup": (snapshot_jobs, snapshot_sql)}[name]
    assert_same(getattr(jobs[0], name)(spark, odd_dir), odd_dir, getattr(jobs[1], name.upper()))
