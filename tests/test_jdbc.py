"""JDBC reads in parallel id ranges, against an in-memory Derby database that
lives inside the Spark JVM (no server)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from attainlens.sources import jdbc as J
from attainlens.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_range_read_equals_source_and_pushes_filters(spark, sf001):
    url = f"jdbc:derby:memory:t_{uuid.uuid4().hex[:8]};create=true"
    src = read_table(spark, sf001, "activity_submissions")
    J.write_jdbc_table(src, url, "activity_submissions", DERBY)
    back = J.read_jdbc_table(spark, url, "activity_submissions", "id", num_partitions=4, properties=DERBY)
    assert back.rdd.getNumPartitions() == 4
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back.select(*src.columns)).count() == 0
    live = back.where(F.col("deleted_at").isNull())
    plan = live._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNull(deleted_at)" in plan
    kept = J.read_jdbc_table(spark, url, "activity_submissions", "id", 4, DERBY, push_filters=False)
    plan2 = kept.where(F.col("deleted_at").isNull())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [*IsNull(deleted_at)" not in plan2
    assert live.count() == kept.where(F.col("deleted_at").isNull()).count()
