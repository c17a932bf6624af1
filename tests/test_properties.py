"""Properties: independence from row order and partitioning, bounded scaling,
and parsers checked on generated values."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from attainlens.functions.ids import canonical_id
from attainlens.functions.times import spent_seconds
from attainlens.operators import clickstream as C
from attainlens.plans import snapshot_jobs, training_jobs
from attainlens.schemas import SCALED_FEATURES
from attainlens.sources.tables import page_events


def test_engagement_ignores_row_order_and_partitioning(spark, sf001):
    pe = page_events(spark, sf001)
    shuffled = pe.repartition(7).orderBy(F.rand(11))
    a = sorted(map(str, C.engagement(C.signal_rows(pe)).collect()))
    b = sorted(map(str, C.engagement(C.signal_rows(shuffled)).collect()))
    assert a == b
    n1 = sorted(map(str, C.view_numbering(C.signal_rows(pe, keep=("client_event_time",)))
                    .select("user_id", "class_id", "event_id", "site", "view_number").collect()))
    n2 = sorted(map(str, C.view_numbering(C.signal_rows(shuffled, keep=("client_event_time",)))
                    .select("user_id", "class_id", "event_id", "site", "view_number").collect()))
    assert n1 == n2


def test_scaled_features_lie_in_unit_interval(spark, sf001):
    for df in [snapshot_jobs.scoring_feature_matrix(spark, sf001),
               training_jobs.retrain_feature_matrix(spark, sf001)]:
        bounds = df.select(*[F.min(c).alias(f"lo_{c}") for c in SCALED_FEATURES],
                           *[F.max(c).alias(f"hi_{c}") for c in SCALED_FEATURES]).first()
        for c in SCALED_FEATURES:
            assert bounds[f"lo_{c}"] >= 0.0 and bounds[f"hi_{c}"] <= 1.0


durations = st.tuples(st.integers(0, 838), st.integers(0, 59), st.integers(0, 59))


@settings(max_examples=5, deadline=None)
@given(st.lists(durations, min_size=1, max_size=40))
def test_spent_seconds_parses_hours_past_a_day(spark, values):
    rows = [(f"{h}:{m:02d}:{s:02d}",) for h, m, s in values]
    df = spark.createDataFrame(rows, "t string")
    got = [(r[0], r[1]) for r in df.select(spent_seconds("t"), spent_seconds("t", False)).collect()]
    want = [((h * 3600 + m * 60 + s) % 86400, h * 3600 + m * 60 + s) for h, m, s in values]
    assert got == want


spellings = st.sampled_from(["{}", "{}.0", " {} ", "+{}", "{}.00"])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**15), spellings), min_size=1, max_size=40))
def test_canonical_id_reads_every_whole_number_spelling(spark, values):
    df = spark.createDataFrame([(fmt.format(v),) for v, fmt in values], "t string")
    assert [r[0] for r in df.select(canonical_id("t")).collect()] == [v for v, _ in values]
