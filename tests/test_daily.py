"""The daily job end to end: score, skip a day, repair, rerun, look up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F


def test_increment_from_event_store_equals_export(spark, sf001, scratch):
    from attainlens.plans import snapshot_jobs
    from attainlens.sources.events import write_event_store
    from attainlens.sources.tables import page_events
    store = scratch + "/events"
    write_event_store(page_events(spark, sf001), store)
    a = sorted(map(str, snapshot_jobs.daily_increment_join(spark, sf001, 20240429).collect()))
    b = sorted(map(str, snapshot_jobs.daily_increment_join(spark, sf001, 20240429, store).collect()))
    assert a == b and a
