"""The reports, each on a small case worked by hand; ``test_reference_sql`` compares them with SQL on the sample."""

from __future__ import annotations

import datetime as dt

import pytest

from attainlens.plans import reports as R
from attainlens.sources.tables import CourseTables

NOW = dt.datetime(2024, 4, 1)


@pytest.fixture(scope="module")
def course(spark):
    """One class (7) with two outcomes: criteria 1 and 2 require level 3, criterion 3 requires 5, criterion 4 none."""
    def rows(data, schema):
        return spark.createDataFrame(data, schema)

    levels = [(10 * c + v, c, v, int(v == required), None)
              for c, required in ((1, 3), (2, 3), (3, 5), (4, 0)) for v in range(1, 6)]
    grades = [(1, 50, 1, 12), (1, 51, 1, 14), (1, 50, 2, 23), (1, 50, 3, 35),   # resubmitted criterion 1: met at last
              (2, 50, 1, 11), (2, 50, 1, 11), (2, 50, 2, 25),                     # a repeated row
              (3, 50, 4, 45)]                                                      # no level required
    return CourseTables.from_frames(spark, {
        "semesters": rows([(1, "2/2023")], "id long, slug string"),
        "classes": rows([(7, "A", "obem", 1, None)], "id long, code string, type string, semester_id long, deleted_at timestamp_ntz"),
        "course_outcomes": rows([(70, 7, 5, 900, "ulti", None), (71, 7, 5, 901, "ulti", None)],
                                "id long, class_id long, course_id long, clo_id long, type string, deleted_at timestamp_ntz"),
        "activities": rows([(50, 7, "task", NOW, NOW, None), (51, 7, "task", NOW, NOW, None)],
                           "id long, class_id long, type string, start_date timestamp_ntz, due_date timestamp_ntz, deleted_at timestamp_ntz"),
        "criterias": rows([(1, 70, None), (2, 70, None), (3, 71, None), (4, 71, None)],
                          "id long, clo_id long, deleted_at timestamp_ntz"),
        "cri_levels": rows(levels, "id long, cri_id long, level int, flag int, deleted_at timestamp_ntz"),
        "activity_submissions": rows([(100 + 10 * u + a, u, a, NOW, "00:10:00", None) for u in (1, 2, 3) for a in (50, 51)],
                                     "id long, user_id long, activity_id long, submitted_at timestamp_ntz, spent_time string, deleted_at timestamp_ntz"),
        "act_sub_points": rows(grades, "user_id long, activity_id long, cri_id long, cri_level_id long"),
    })


PREDICTION = ("date_today int, updated_at double, class_id string, user_id string, predicted_label double, "
              "predicted_prob array<double>")


@pytest.fixture()
def predictions(spark, scratch):
    """A tables folder whose predictions are the given (day, stamp, user, label, probabilities) of class 7."""
    def write(rows):
        spark.createDataFrame([(d, float(s), "7", u, float(v), p) for d, s, u, v, p in rows], PREDICTION) \
            .write.mode("overwrite").parquet(scratch + "/level_predictions.parquet")
        return scratch
    return write


def test_outcomes_count_each_student_and_criterion_once(spark, course):
    got = {r.clo_id: tuple(r)[2:] for r in R.outcome_attainment_report(spark, "", course=course).collect()}
    # Outcome 900: students 1 and 2, four pairs, of which 2 missed criterion 1; 901: 3 was graded without a requirement.
    assert got == {900: (2, 4, 3, 1, 0.75), 901: (2, 1, 1, 1, 1.0)}


def test_alerts_name_each_level_missed(spark, course, predictions):
    spread = [0.1, 0.2, 0.3, None, 0.4]
    folder = predictions([(20240428, 1, "1", 1, spread), (20240428, 2, "1.0", 4, spread),   # the later one counts
                          (20240428, 1, "2", 2, spread), (20240428, 1, "3", 5, spread),
                          (20240428, 1, "x", 1, spread), (20240427, 9, "3", 1, spread)])
    got = sorted(tuple(r) for r in R.level_shortfall_alerts(spark, folder, course=course).collect())
    assert [(r[0], r[2], r[4], round(r[5], 9)) for r in got] == [(1, 5, 1, 0.6), (2, 3, 2, 0.3), (2, 5, 1, 0.6)]
    assert R.level_shortfall_alerts(spark, folder, class_id=8, course=course).count() == 0


def test_backtest_keeps_students_without_grades(spark, course, predictions):
    folder = predictions([(20240428, 1, "1", 5, [0.0, 0.0, 0.0, 0.1, 0.9]), (20240428, 1, "2", 5, [0.0, 0.5]),
                          (20240428, 1, "9", 5, [1.0])])
    got = {r.achieved_level: (r.students, r.mean_prob) for r in R.prediction_backtest(spark, folder, course=course).collect()}
    assert got == {5: (2, 0.9), None: (1, None)}


def test_episodes_bridge_days_missing_from_the_store(spark, course, predictions):
    short, fine = (3, []), (5, [])
    days = {20240410: {"1": short, "2": short}, 20240411: {"1": short, "2": fine},
            20240413: {"1": short, "2": short}, 20240414: {"2": short}}  # no run on the 12th; student 1 has none on the 14th
    folder = predictions([(d, 1, u, *p) for d, users in days.items() for u, p in users.items()])
    got = sorted(tuple(r) for r in R.risk_episode_log(spark, folder, course=course).collect())
    assert [(r[0], *r[2:5], r[7]) for r in got] == [(1, 20240410, 20240413, 3, False), (2, 20240410, 20240410, 1, False),
                                                    (2, 20240413, 20240414, 2, True)]


def test_every_lost_grade_is_quarantined_with_its_first_reason(spark, course, scratch):
    def more(name, rows):
        return course[name].union(spark.createDataFrame(rows, course[name].schema))

    gone = dt.datetime(2024, 3, 1)
    broken = CourseTables.from_frames(spark, {
        **{n: course[n] for n in ("semesters", "course_outcomes")},
        "classes": more("classes", [(8, "B", "regular", 1, None), (9, "C", "obem", 1, None)]),
        "activities": more("activities", [(60, 7, "task", None, NOW, None), (61, 8, "task", NOW, NOW, None),
                                          (62, 9, "task", NOW, NOW, gone)]),  # class 9 has no live activity
        "criterias": more("criterias", [(5, 70, gone), (6, 99, None)]),
        "cri_levels": more("cri_levels", [(90, 1, 3, 0, gone)]),
        "activity_submissions": course["activity_submissions"],
        "act_sub_points": more("act_sub_points", [
            (1, 404, 1, 12), (1, 60, 404, 12), (1, 61, 1, 12), (1, 62, 1, 12), (1, 50, 5, 12), (1, 50, 6, 12),
            (4, 50, 1, 12), (1, 50, 1, 90), (1, 50, 1, 90)]),
    })
    got = {(r.class_id, r.reason): (r.grades, r.students)
           for r in R.grade_loss_audit(spark, "", quarantine_dir=scratch, course=broken).collect()}
    assert got == {(None, "activity"): (1, 1), (7, "start"): (1, 1), (8, "class"): (1, 1), (9, "siblings"): (1, 1),
                   (7, "criterion"): (1, 1), (7, "outcome"): (1, 1), (7, "submission"): (1, 1), (7, "level"): (2, 1),
                   (7, "kept"): (8, 3)}
    lost = spark.read.parquet(scratch + "/grade_quarantine/20240429")
    assert lost.count() == 9 and lost.where("reason = 'level'").select("cri_level_id").distinct().first()[0] == 90
