"""Retraining: a history that grows, what later data may change, and evaluation on held-out rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attainlens.operators import features as FT
from attainlens.plans import training_jobs as T
from attainlens.schemas import LABEL, SCALED_FEATURES


def _matrix(spark, class_id, value):
    return spark.createDataFrame([(u, class_id, *[value] * 13, 1 + u % 5) for u in range(10)],
                                 ["user_id", "class_id", *SCALED_FEATURES, LABEL])


def test_distance_between_distributions(spark):
    def side(origin, values):
        return [(origin, v) for v in values]
    rows = side("history", [0.0, 1.0, 1.0, float("nan"), None]) + side("new", [1.0, 2.0, 2.0000000001, 2.0])
    df = spark.createDataFrame(rows, "origin string, a double").withColumn("b", F.when(F.col("origin") == "new", F.col("a")))
    for frame in (df, df.union(df.where("origin = 'new'"))):  # a side repeated as a whole changes nothing
        got = {r.feature: r for r in FT.distribution_distance(frame, ["a", "b"]).collect()}
        assert got["a"].distance == pytest.approx(0.75) and got["a"].history_mean == pytest.approx(2 / 3)
        assert (got["b"].distance, got["b"].history_mean, got["b"].new_mean) == (None, None, 1.75)


def test_distance_with_one_value_per_row_and_many_partitions(spark):
    df = spark.range(3000).select(F.when(F.col("id") % 3 == 0, "new").otherwise("history").alias("origin"),
                                  (F.col("id") / 7 + F.when(F.col("id") % 3 == 0, 100).otherwise(0)).alias("a"))
    values = [(r.origin, r.a) for r in df.collect()]
    new, old = sorted(v for o, v in values if o == "new"), sorted(v for o, v in values if o != "new")
    expected = max(abs(sum(x <= v for x in new) / len(new) - sum(x <= v for x in old) / len(old)) for v in new[::50] + old[::50])
    assert FT.distribution_distance(df, ["a"]).first().distance == pytest.approx(expected, abs=0.02)


def test_later_data_leaves_a_dated_model_alone(spark, sf001, scratch):
    """Submissions and export hours from the model's moment on don't change the rows it learns from."""
    as_of = dt.datetime(2024, 4, 22)
    tables = scratch + "/tables"
    for name in ("semesters", "classes", "course_outcomes", "activities", "criterias", "cri_levels", "act_sub_points"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tables}/{name}.parquet")
    submissions = spark.read.parquet(sf001 + "/activity_submissions.parquet")
    submissions.where(F.col("submitted_at").isNull() | (F.col("submitted_at") < F.lit(as_of).cast("timestamp_ntz"))) \
        .write.parquet(tables + "/activity_submissions.parquet")
    # as_of is 17:00 UTC of the day before
    spark.read.parquet(sf001 + "/page_events.parquet").where("site < '2024-04-21_17'").write.parquet(tables + "/page_events.parquet")
    known = T.retrain_feature_matrix(spark, sf001, as_of, known_only=True).collect()
    assert known and sorted(map(str, known)) == sorted(
        map(str, T.retrain_feature_matrix(spark, tables, as_of).collect()))
