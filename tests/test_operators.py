"""Hand-worked cases for the edge semantics, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from attainlens.functions.ids import canonical_id
from attainlens.functions.times import seconds_early, spent_seconds
from attainlens.operators import assessments as A
from attainlens.operators import clickstream as C
from attainlens.operators import features as FT
from attainlens.schemas import FACT_SCHEMA, PAGE_EVENT_SCHEMA, RAW_FEATURES

TS = dt.datetime


def events(spark, rows):
    """Made-up page loads for the test: (event_id, user_id, session_id, url, site)."""
    full = [(e, u, s, "Page Load", TS(2024, 1, 10, 3, 0), (url,) + (None,) * 9, (None,) * 5, site)
            for e, u, s, url, site in rows]
    return spark.createDataFrame(full, PAGE_EVENT_SCHEMA)


def test_signal_counters_per_url(spark):
    urls = {
        "/class/7": (1, 0, 0, 0, 0, 0),
        "/class/7/activity": (1, 1, 0, 0, 0, 0),
        "/class/7/activity?tab=1": (1, 0, 0, 0, 0, 0),
        "/class/7/activity/31": (1, 0, 0, 1, 0, 1),
        "/class/7/quiz/9": (1, 0, 0, 1, 0, 0),
        "/class/7/learning-activities/5": (1, 0, 1, 0, 0, 0),
        "/class/7/activity/31/submission": (1, 0, 0, 1, 1, 1),
        "/class/7/activity/31/quiz/9/submission": (2, 0, 0, 2, 2, 1),
    }
    for i, (url, expected) in enumerate(urls.items()):
        df = events(spark, [(i, str(100 + i), 5, "https://x.example" + url, "2024-01-10_03.json")])
        got = C.engagement(C.signal_rows(df)).collect()
        assert len(got) == 1, url
        r = got[0]
        assert (r["class_view_count"], r["activity_page_view"], r["material_view"],
                r["act+quiz_view"], r["submit_button_clicked"], r["specific_activity_view"]) == expected, url


def test_no_engagement_for_home_null_url_or_null_user(spark):
    df = events(spark, [(1, "5", 1, "https://x.example/home", "2024-01-10_03.json"),
                        (2, "5", 1, None, "2024-01-10_03.json"),
                        (3, None, 1, "https://x.example/class/7", "2024-01-10_03.json")])
    assert C.engagement(C.signal_rows(df)).count() == 0
    # ...but every load still yields a signal row, nulls kept.
    assert C.signal_rows(df).count() == 3


def test_signal_rows_once_takes_first_matches(spark):
    df = events(spark, [(1, "5", 1, "https://x.example/class/7/activity/31/quiz/9/submission",
                         "2024-01-10_03.json")])
    rows = C.signal_rows(df, "once").collect()
    assert len(rows) == 1
    assert (rows[0]["activity_id"], rows[0]["aq_id"], rows[0]["submit"]) == (31, 31, "submission")


def test_pass_seconds_early_and_spent_time(spark):
    df = spark.createDataFrame(
        [(3, 3, TS(2024, 1, 1, 11), TS(2024, 1, 1, 12), "0:10:05"),
         (2, 3, TS(2024, 1, 1, 12, 30), TS(2024, 1, 1, 12), "1 day, 1:00:00"),
         (5, None, None, TS(2024, 1, 1, 12), None),
         (4, 4, None, None, "25:00:00")],
        "level int, required_level int, submitted_at timestamp_ntz, due_date timestamp_ntz, spent_time string")
    out = (A.with_expectation_met(df)
           .select("expectation_met_count", seconds_early("submitted_at", "due_date").alias("e"),
                   spent_seconds("spent_time").alias("w"), spent_seconds("spent_time", False).alias("t"))
           .collect())
    assert [r["expectation_met_count"] for r in out] == [1, 0, 0, 1]
    assert [r["e"] for r in out] == [3600, -1800, 0, 0]
    assert [r["w"] for r in out] == [605, 3600, 0, 3600]
    assert [r["t"] for r in out] == [605, 90000, 0, 90000]


def test_local_day_bounds(spark):
    df = events(spark, [(i, "5", 1, "https://x.example/class/7", site) for i, site in enumerate(
        ["2024-01-09_16.json", "2024-01-09_17.json", "2024-01-10_16.json", "2024-01-10_17.json"])])
    got = sorted(r["site"] for r in C.local_day_events(df, "2024-01-10").collect())
    assert got == ["2024-01-09_17.json", "2024-01-10_16.json"]


def test_per_file_versus_exact_sessions(spark):
    df = events(spark, [(1, "5", 42, "https://x.example/class/7", "2024-01-10_03.json"),
                        (2, "5", 42, "https://x.example/class/7", "2024-01-10_04.json")])
    sig = C.signal_rows(df)
    assert C.period_engagement(sig, "per_file").collect()[0]["session_id_count"] == 2
    assert C.period_engagement(sig, "exact").collect()[0]["session_id_count"] == 1


def _assessed(spark, rows):
    schema = ("user_id bigint, class_id bigint, activity_id bigint, submission_id bigint, cri_id bigint, "
              "level int, required_level int, due_date timestamp_ntz, submitted_at timestamp_ntz, "
              "spent_time string")
    return A.with_expectation_met(spark.createDataFrame(rows, schema))


def test_first_values_and_training_summary(spark):
    rows = _assessed(spark, [
        (1, 7, 10, 100, 5, 2, 3, TS(2024, 1, 1), TS(2023, 12, 31, 23), None),
        (1, 7, 11, 101, 6, 5, 3, TS(2024, 1, 2), TS(2024, 1, 2), "0:01:00"),
    ])
    first = A.first_assessment_values(rows).collect()[0]
    assert (first["level"], first["spent_time"]) == (2, "0:01:00")
    s = A.training_summary(rows, "first").collect()[0]
    assert (s["activity_count_per_class"], s["total_submission"], s["avglevel"], s["maxlevel"]) == (1, 2, 2.0, 2)
    a = A.training_summary(rows, "all").collect()[0]
    assert (a["activity_count_per_class"], a["total_submission"], a["avglevel"], a["maxlevel"]) == (2, 2, 3.5, 5)


def test_mid_course_positions(spark):
    expected = {1: 1, 2: 1, 3: 2, 4: 2, 5: 2, 6: 3, 7: 4}
    rows = [(n, TS(2024, 1, 1) + dt.timedelta(days=i)) for n in expected for i in range(n)]
    facts = spark.createDataFrame(rows, "class_id bigint, due_date timestamp_ntz")
    got = {r["class_id"]: r["due_date"] for r in A.mid_course_due(facts).collect()}
    assert got == {n: TS(2024, 1, 1) + dt.timedelta(days=p - 1) for n, p in expected.items()}


def test_mid_course_due_nulls_last(spark):
    facts = spark.createDataFrame([(1, None), (1, None), (1, TS(2024, 1, 1))],
                                  "class_id bigint, due_date timestamp_ntz")
    r = A.mid_course_due(facts).collect()[0]
    assert (r["fact_rows"], r["due_date"]) == (3, None)


def test_first_half_window_hours(spark):
    facts = spark.createDataFrame([(1, TS(2024, 1, 1, 9, 30))], "class_id bigint, start_date timestamp_ntz")
    mids = spark.createDataFrame([(1, TS(2024, 1, 10, 23, 59))], "class_id bigint, due_date timestamp_ntz")
    classes = spark.createDataFrame([(1,)], "class_id bigint")
    r = A.class_first_half_windows(facts, classes, mids).select(
        F.date_format("lo", "yyyy-MM-dd HH:mm").alias("lo"),
        F.date_format("hi", "yyyy-MM-dd HH:mm").alias("hi")).collect()[0]
    assert (r["lo"], r["hi"]) == ("2024-01-01 02:00", "2024-01-10 18:00")


def test_attach_required_level_multiplies_and_dedupes(spark):
    fact_cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields)
    facts = spark.createDataFrame([(1, 1, 7, 1, 10, 5, "s", "task", None, 100, None, None, None, 3)], fact_cols)
    levels = spark.createDataFrame([(50, 5, 3, 1, a) for a in (10, 11, 12)],
                                   "cri_levels_id bigint, cri_id bigint, level int, flag int, activity_id bigint")
    assert A.attach_required_level(facts, levels).count() == 3
    assert A.attach_required_level(facts, levels, dedupe=True).count() == 1


def test_global_scaling_maps_constant_to_zero(spark):
    rows = [(i, 7, *([float(v)] + [7.0] * 12)) for i, v in enumerate([2, 4, 6])]
    df = spark.createDataFrame(rows, ["user_id", "class_id"] + RAW_FEATURES)
    out = sorted((r["n_specific_act_view"], r["n_activity_count"]) for r in FT.scale_global(df).collect())
    assert out == [(0.0, 0.0), (0.5, 0.0), (1.0, 0.0)]


def test_canonical_ids(spark):
    df = spark.createDataFrame([("18234",), ("18234.0",), (" 18234 ",), ("+18234",), ("abc",),
                                ("12.5",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(canonical_id("v")).collect()] == [18234] * 4 + [None] * 4


def test_sibling_rule(spark):
    classes = spark.createDataFrame(
        [(1, "MATH1", "obem", 24, None), (2, "math1 ", "obem", 24, None), (3, " MATH1", "obem", 24, None),
         (4, "ART", "obem", 24, None)],
        "id bigint, code string, type string, semester_id bigint, deleted_at timestamp_ntz")
    acts = spark.createDataFrame([(10, 1, None), (11, 2, TS(2024, 1, 1)), (12, 4, TS(2024, 1, 1))],
                                 "id bigint, class_id bigint, deleted_at timestamp_ntz")
    kept = sorted(r["id"] for r in A.classes_with_live_activities(classes, acts).collect())
    assert kept == [1, 2]


def test_union_batches_fills_missing_columns(spark):
    from attainlens.schemas import FLAT_EVENT_COLUMNS
    full = spark.createDataFrame([tuple(f"a{i}" for i in range(21))], FLAT_EVENT_COLUMNS).select(
        *[F.col(c).cast("string").alias(c) for c in FLAT_EVENT_COLUMNS])
    short_cols = [c for c in FLAT_EVENT_COLUMNS if not c.startswith("event_properties_K_OBJ")]
    short = full.select(*reversed(short_cols))
    out = C.union_batches([full, short, short])
    assert out.columns == FLAT_EVENT_COLUMNS
    rows = out.collect()
    assert len(rows) == 3
    assert sum(r["event_properties_K_OBJ"] is None for r in rows) == 2
    assert all(r["site"] == full.first()["site"] for r in rows)


def test_required_levels_for_listed_criteria(spark, sf001):
    from attainlens.sources.tables import CourseTables
    t = CourseTables(spark, sf001)
    facts = A.assessment_facts(t, as_of="2024-04-29 00:00")
    some = sorted(r[0] for r in facts.select("cri_id").distinct().limit(3).collect())
    listed = A.required_levels(t, criteria=some).collect()
    from_facts = A.required_levels(t, facts).where(F.col("cri_id").isin(some)).collect()
    assert sorted(listed) == sorted(from_facts)


def test_local_day_by_device_time(spark):
    rows = [(1, "5", 1, "https://x.example/class/7", "2024-01-12_03.json")]
    df = events(spark, rows).withColumn("client_event_time", F.lit(TS(2024, 1, 9, 18)).cast("timestamp"))
    assert C.local_day_events(df, "2024-01-10", time_column="client_event_time").count() == 1
    assert C.local_day_events(df, "2024-01-10").count() == 0


def test_date_keys_and_student_order(spark):
    from attainlens.functions.times import with_date_key
    df = spark.createDataFrame([(1,)], "x int")
    r = with_date_key(with_date_key(df, "today", "20240301"), "yesterday", "2024-03-01", -1).first()
    assert (r["today"], r["yesterday"]) == (20240301, 20240229)
    rows = _assessed(spark, [(2, 7, 10, 1, 5, 3, 3, None, None, None),
                             (1, 7, 11, 2, 5, 3, 3, TS(2024, 1, 2), None, None),
                             (1, 7, 10, 3, 5, 3, 3, None, None, None)])
    got = [(r["user_id"], r["submission_id"]) for r in A.order_by_student(rows).collect()]
    assert got == [(1, 2), (1, 3), (2, 1)]


def test_feature_array_rejects_null_features(spark):
    import pytest
    from attainlens.schemas import SCALED_FEATURES
    row = [0.5] * 12 + [None]
    df = spark.createDataFrame([(*row, 3)], ", ".join(f"{c} double" for c in SCALED_FEATURES) + ", maxlevel int")
    with pytest.raises(Exception):
        FT.feature_array(df).collect()
    ok = spark.createDataFrame([(*([0.5] * 13), 3)], df.schema)
    assert FT.feature_array(ok).first()["features"] == [0.5] * 13


def test_spent_seconds_from_numeric_column(spark):
    df = spark.createDataFrame([(605.0,), (90000.0,), (None,)], "s double")
    got = [tuple(r) for r in df.select(spent_seconds("s", numeric=True),
                                        spent_seconds("s", False, numeric=True)).collect()]
    assert got == [(605, 605), (3600, 90000), (0, 0)]


def test_study_time_ends_at_long_pauses_and_counts_for_every_class_named(spark):
    base = dt.datetime(2024, 1, 14, 16, 50, tzinfo=dt.timezone.utc)  # a Sunday, ten minutes before local midnight

    def click(minutes, url, user="5", session=1):
        return (user, session, base + dt.timedelta(minutes=minutes), {"CURRENT_URL": url})

    rows = [click(0, "/class/1"), click(0, "/class/1"), click(5, "/class/1/class/2"), click(5, None),  # one moment each
            click(15, "/home"), click(45, "/class/2"),          # the pause of 30 minutes still counts for /home alone
            click(76, "/class/2"), click(80, "/class/2", session=2), click(3, "/class/1", user=None)]
    events = spark.createDataFrame(rows, "user_id string, session_id long, client_event_time timestamp, "
                                         "event_properties struct<CURRENT_URL:string>")
    got = {(r.class_id, str(r.week)): (r.seconds, r.sessions) for r in C.study_time(events).collect()}
    assert got == {(1, "2024-01-08"): (900.0, 1), (2, "2024-01-08"): (600.0, 1), (2, "2024-01-15"): (0.0, 2)}
