"""Hand-worked cases at the edges: time changes, id spellings, URL ends, nulls, models, histories, joined facts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from attainlens.functions.ids import canonical_id
from attainlens.functions.times import instant_to_ntz_utc, ntz_utc_to_instant, seconds_early
from attainlens.functions.urls import is_activity_list
from attainlens.operators import assessments as A
from attainlens.operators import features as FT
from attainlens.schemas import FEATURES, K, LABEL
from attainlens.sources.tables import CourseTables


def test_the_repeated_autumn_hour_counts(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("select timestamp_ntz'2024-11-03 05:30:00' a, timestamp_ntz'2024-11-03 06:30:00' b,"
                     " timestamp_ntz'2024-03-10 02:30:00.25' c")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        back = [instant_to_ntz_utc(ntz_utc_to_instant(c)).cast("string").alias(c) for c in "abc"]
        r = rows.select(seconds_early("a", "b").alias("early"), *back).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(r) == (3600, "2024-11-03 05:30:00", "2024-11-03 06:30:00", "2024-03-10 02:30:00.25")


def test_id_spellings(spark):
    cases = {"12.00000000001": None, "12.000": 12, "1e3": 1000, "1.5e0": None, "+7": 7, " 8 ": 8, "12.": 12, "x": None,
             "": None, "9223372036854775807": 9223372036854775807, "92233720368547758070": None}
    got = spark.createDataFrame([(c,) for c in cases], "t string").select("t", canonical_id("t").alias("i")).collect()
    assert {r.t: r.i for r in got} == cases


def test_activity_list_is_the_very_end_of_the_url(spark):
    urls = [("https://x/class/1/activity", True), ("https://x/class/1/activity\n", False), (None, False)]
    got = spark.createDataFrame([(u,) for u, _ in urls], "u string").select(is_activity_list("u")).collect()
    assert [r[0] for r in got] == [want for _, want in urls]


def test_a_null_feature_is_noticed(spark):
    names = [raw for raw, _ in FEATURES]
    rows = [(1, 1, 3, *[float(i)] * 13) for i in range(2)] + [(2, 1, 3, None, *[1.0] * 12)]
    table = spark.createDataFrame(rows, ", ".join(["user_id long", "class_id long", f"{LABEL} int",
                                                   *[f"`{n}` double" for n in names]]))
    scaled = FT.scale_per_class(table, keep=[*K, LABEL])
    assert scaled.where(F.col(FEATURES[0][1]).isNull()).count() == 1
    with pytest.raises(Exception, match="null feature"):
        FT.feature_array(scaled).collect()


def test_facts_worked_out_by_hand(spark):
    """Class 1 is live; 2 has no live activity but a sibling of the same code; 3 is deleted; 4 stands alone without one."""
    at, gone = dt.datetime(2024, 4, 1), dt.datetime(2024, 1, 1)
    made = {
        "semesters": ("id long, slug string", [(9, "2/2023")]),
        "classes": ("id long, code string, type string, semester_id long, deleted_at timestamp_ntz",
                    [(1, "CS1", "obem", 9, None), (2, "cs1 ", "obem", 9, None), (3, "CS1", "obem", 9, gone),
                     (4, "CS4", "obem", 9, None), (5, "CS1", "regular", 9, None)]),
        "course_outcomes": ("id long, class_id long, course_id long, clo_id long, type string, deleted_at timestamp_ntz",
                            [(10 * c, c, 7, 70 + c, "ulti", None) for c in (1, 2, 3, 4, 5)] + [(11, 1, 7, 79, "sub", None)]),
        "activities": ("id long, class_id long, type string, start_date timestamp_ntz, due_date timestamp_ntz,"
                       " deleted_at timestamp_ntz",
                       [(100, 1, "task", at, at, None), (101, 1, "quiz", at, None, None), (200, 2, "task", at, at, gone),
                        (300, 3, "task", at, at, None), (400, 4, "task", at, at, gone), (102, 1, "task", gone - dt.timedelta(90), at, None)]),
        "criterias": ("id long, clo_id long, deleted_at timestamp_ntz",
                      [(1000, 10, None), (1001, 10, gone), (1002, 11, None), (2000, 20, None), (3000, 30, None), (4000, 40, None)]),
        "cri_levels": ("id long, cri_id long, level int, flag int, deleted_at timestamp_ntz",
                       [(1, 1000, 3, 1, None), (2, 1000, 4, 0, None), (3, 1000, 5, 1, gone), (4, 2000, 2, 1, None)]),
        "activity_submissions": ("id long, user_id long, activity_id long, submitted_at timestamp_ntz, spent_time string,"
                                 " deleted_at timestamp_ntz",
                                 [(1, 50, 100, at, "00:01:00", None), (2, 50, 100, at, None, gone), (3, 50, 101, None, None, None),
                                  (4, 50, 200, at, None, None), (5, 50, 300, at, None, None), (6, 50, 400, at, None, None),
                                  (7, 50, 102, at, None, None), (8, 50, 100, at, None, None)]),
        "act_sub_points": ("user_id long, activity_id long, cri_id long, cri_level_id long",
                           [(50, 100, 1000, 2), (50, 100, 1000, 2), (50, 101, 1000, 1), (50, 100, 1001, 1), (50, 100, 1002, 1),
                            (50, 200, 2000, 4), (50, 300, 3000, 1), (50, 400, 4000, 1), (50, 102, 1000, 1), (51, 100, 1000, 1),
                            (50, 100, 1000, 3)]),
    }
    t = CourseTables.from_frames(spark, {n: spark.createDataFrame(rows, schema) for n, (schema, rows) in made.items()})
    facts = A.assessment_facts(t, as_of="2024-04-29 00:00:00").collect()
    assert sorted((r.class_id, r.activity_id, r.cri_id, r.submission_id, r.level) for r in facts) == [
        (1, 100, 1000, 1, 4), (1, 100, 1000, 8, 4), (1, 101, 1000, 3, 3), (2, 200, 2000, 4, 2)]
    levels = A.required_levels(t, A.assessment_facts(t, as_of="2024-04-29 00:00:00")).collect()
    assert {(r.cri_id, r.level, r.activity_id) for r in levels} == {
        (1000, 3, 100), (1000, 3, 101), (1000, 3, 102), (2000, 2, 200)}
