"""Skew-safe numbering against a brute-force window numbering."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from attainlens.operators.numbering import positions_in_order


def _rows(n_hot=3000, n_other=600, seed=7):
    rnd = random.Random(seed)
    rows = [(1, rnd.randint(0, 50), rnd.randint(0, 5)) for _ in range(n_hot)]       # one hot key
    rows += [(rnd.randint(2, 40), rnd.randint(0, 50), rnd.randint(0, 5)) for _ in range(n_other)]
    rows += [(None, 3, 1), (None, 3, 1), (5, None, 2)]                               # null keys and order
    return rows


def test_positions_equal_brute_force(spark):
    df = spark.createDataFrame(_rows(), "k bigint, a bigint, b bigint")
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    got = positions_in_order(df, ["k"], order, "pos", partitions=7)
    brute = df.withColumn("pos", F.row_number().over(
        Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    key = ["k", "a", "b", "pos"]
    assert sorted(got.select(*key).collect(), key=str) == sorted(brute.select(*key).collect(), key=str)


def test_hot_key_spans_several_partitions(spark):
    df = spark.createDataFrame(_rows(), "k bigint, a bigint, b bigint")
    got = positions_in_order(df, ["k"], [F.col("a").asc(), F.col("b").asc()], "pos", partitions=7)
    hot = got.where(F.col("k") == 1)
    assert sorted(r[0] for r in hot.select("pos").collect()) == list(range(1, 3001))


def test_global_numbering(spark):
    df = spark.createDataFrame([(i % 97, i) for i in range(500)], "a bigint, b bigint")
    got = positions_in_order(df, [], [F.col("a").asc(), F.col("b").asc()], "pos", partitions=5)
    ordered = [r["pos"] for r in got.orderBy("a", "b").collect()]
    assert ordered == list(range(1, 501))


@settings(max_examples=6, deadline=None)
@given(st.integers(1, 9), st.integers(0, 2000), st.integers(0, 10**6))
def test_positions_match_window_for_any_skew(spark, partitions, hot_rows, seed):
    rnd = random.Random(seed)
    rows = [(7, rnd.randint(0, 9), rnd.randint(0, 3)) for _ in range(hot_rows)]
    rows += [(rnd.randint(0, 30), rnd.randint(0, 9), rnd.randint(0, 3)) for _ in range(300)]
    df = spark.createDataFrame(rows, "k bigint, a bigint, b bigint")
    order = [F.col("a").asc(), F.col("b").asc()]
    got = positions_in_order(df, ["k"], order, "pos", partitions=partitions)
    brute = df.withColumn("pos", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    assert sorted(got.collect(), key=str) == sorted(brute.select(*got.columns).collect(), key=str)
