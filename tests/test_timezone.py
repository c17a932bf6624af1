"""Results do not depend on the session time zone."""

from __future__ import annotations

import pytest

from attainlens.plans import assessment_jobs, clickstream_jobs, snapshot_jobs

JOBS = [
    (clickstream_jobs, "local_day_events"),
    (clickstream_jobs, "late_arrival_profile"),
    (assessment_jobs, "assessment_rows"),
    (assessment_jobs, "class_first_half_windows"),
    (snapshot_jobs, "daily_increment_join"),
]


@pytest.mark.parametrize("jobs,name", JOBS, ids=[n for _, n in JOBS])
def test_same_rows_in_another_session_zone(spark, sf001, jobs, name):
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        in_utc = sorted(map(str, getattr(jobs, name)(spark, sf001).collect()))
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        elsewhere = sorted(map(str, getattr(jobs, name)(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert in_utc == elsewhere
