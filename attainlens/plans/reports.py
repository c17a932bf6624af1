"""Reports for teachers and for those who run the jobs, from stored predictions and the course database.

Each takes ``(spark, tables_dir)`` and keyword parameters; ``course`` replaces the tables folder's course tables, for
example by those of the database itself (``CourseTables.from_database``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from attainlens.functions.ids import canonical_id
from attainlens.functions.times import export_day
from attainlens.operators import assessments as A
from attainlens.operators import clickstream as C
from attainlens.operators.clickstream import for_class
from attainlens.operators.snapshots import day_rows, unpack_snapshot
from attainlens.plans.assessment_jobs import DAILY_AS_OF, DEFAULT_SLUG
from attainlens.plans.snapshot_jobs import RUN_DAY, STORED_DAY, previous_day, run_moment
from attainlens.schemas import K, OUTCOME_BASED_CLASS_TYPE, ULTIMATE_OUTCOME_TYPE
from attainlens.session import work_path
from attainlens.sources.tables import CourseTables, page_events, read_table


def latest_predictions(stored: DataFrame) -> DataFrame:
    """One prediction per day and enrolment, the one written last; rows without readable ids are left out."""
    rows = stored.select("date_today", canonical_id("user_id").alias("user_id"), canonical_id("class_id").alias("class_id"),
                         "updated_at", "predicted_label", "predicted_prob")
    last = F.max_by(F.struct("predicted_label", "predicted_prob"), "updated_at").alias("p")
    return (rows.where(F.col("user_id").isNotNull() & F.col("class_id").isNotNull())
            .groupBy("date_today", *K).agg(last).select("date_today", *K, "p.*"))


def class_required_levels(t: CourseTables, facts: DataFrame) -> DataFrame:
    """The levels that each class requires, and by how many criteria: ``class_id``, ``required_level``, ``criteria``."""
    activities = t["activities"].select(F.col("id").alias("activity_id"), "class_id")
    return (A.required_levels(t, facts).join(activities, "activity_id")
            .groupBy("class_id", F.col("level").alias("required_level"))
            .agg(F.count_distinct("cri_id").alias("criteria")))


def level_shortfall_alerts(spark: SparkSession, tables_dir: str, day: int = STORED_DAY, as_of=DAILY_AS_OF,
                           class_id: int | None = None, course: CourseTables | None = None) -> DataFrame:
    """Students predicted to miss a level that their class requires, one row for each level missed.

    ``risk`` is the predicted probability of ending below that level, and ``criteria`` how many of the class's
    criteria require it.  ``class_id`` narrows the report to one class.
    """
    t = course or CourseTables(spark, tables_dir)
    stored = read_table(spark, tables_dir, "level_predictions").where(F.col("date_today") == F.lit(int(day)))
    predicted = latest_predictions(stored)
    required = class_required_levels(t, A.materialize(A.assessment_facts(t, as_of=as_of)))
    if class_id is not None:
        predicted, required = for_class(predicted, class_id), for_class(required, class_id)
    missed = predicted.join(required, "class_id").where(F.col("required_level") > F.col("predicted_label"))
    below = F.slice("predicted_prob", F.lit(1), F.greatest(F.col("required_level") - 1, F.lit(0)))
    risk = F.aggregate(below, F.lit(0.0), lambda total, p: total + F.coalesce(p, F.lit(0.0)))
    return missed.select(*K, "required_level", "predicted_label", "criteria",
                         F.coalesce(risk, F.lit(0.0)).alias("risk"))


def outcome_attainment_report(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                              course: CourseTables | None = None) -> DataFrame:
    """Per class and learning outcome, how many graded students met the required level.

    A student counts once per criterion, and has met it if any of their grades did; criteria without a required level
    count for nobody.  ``full_students`` met all of their criteria.
    """
    t = course or CourseTables(spark, tables_dir)
    facts = A.materialize(A.assessment_facts(t, as_of=as_of))
    rows = A.with_expectation_met(A.attach_required_level(facts, A.required_levels(t, facts)))
    outcome = ["class_id", "clo_id"]
    per_criterion = rows.groupBy(*outcome, "user_id", "cri_id").agg(
        F.max(F.col("required_level").isNotNull().cast("int")).alias("graded"),
        F.max("expectation_met_count").alias("met"))
    per_student = per_criterion.groupBy(*outcome, "user_id").agg(
        F.sum("graded").alias("graded"), F.sum("met").alias("met"))
    full = F.count(F.when((F.col("graded") > 0) & (F.col("met") == F.col("graded")), 1))
    return per_student.groupBy(*outcome).agg(
        F.count("user_id").alias("students"), F.sum("graded").alias("graded"), F.sum("met").alias("met"),
        full.alias("full_students"), F.try_divide(F.sum("met"), F.sum("graded")).alias("attainment"))


def prediction_backtest(spark: SparkSession, tables_dir: str, slug: str = DEFAULT_SLUG,
                        course: CourseTables | None = None) -> DataFrame:
    """Each day's stored predictions against the levels that students reached by the end of the semester.

    Counts students per day, predicted and achieved level (null: not graded), with the mean probability that the
    predictions gave to the level achieved.
    """
    t = course or CourseTables(spark, tables_dir)
    achieved = A.assessment_facts(t, slug=slug).groupBy(*K).agg(F.max("level").cast("int").alias("achieved_level"))
    predicted = latest_predictions(read_table(spark, tables_dir, "level_predictions"))
    given = F.get("predicted_prob", F.col("achieved_level") - 1)
    return (predicted.join(achieved, K, "left").groupBy("date_today", "predicted_label", "achieved_level")
            .agg(F.count("*").alias("students"), F.avg(given).alias("mean_prob")))


def risk_episode_log(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                     course: CourseTables | None = None) -> DataFrame:
    """When each student began to be predicted below the class's highest required level, and when that ended.

    An episode is a longest run of such predictions on successive stored days.  A day missing from the whole store
    doesn't end it; a day without a prediction for the student does.  ``is_open`` marks those that reach the last day.
    """
    t = course or CourseTables(spark, tables_dir)
    stored = read_table(spark, tables_dir, "level_predictions")
    # One row per stored day, so one window can number them all.
    days = (stored.select("date_today").distinct()
            .withColumn("day_no", F.row_number().over(Window.orderBy("date_today")))
            .withColumn("is_last", F.col("date_today") == F.max("date_today").over(Window.partitionBy())))
    required = class_required_levels(t, A.materialize(A.assessment_facts(t, as_of=as_of)))
    targets = required.groupBy("class_id").agg(F.max("required_level").cast("int").alias("target"))
    short = (latest_predictions(stored).join(targets, "class_id").where(F.col("predicted_label") < F.col("target"))
             .join(days, "date_today"))
    # Successive days keep the same distance to their position among the student's days.
    run = F.col("day_no") - F.row_number().over(Window.partitionBy(*K).orderBy("day_no"))
    return (short.withColumn("run", run).groupBy(*K, "run").agg(
        F.min("date_today").alias("first_day"), F.max("date_today").alias("last_day"), F.count("*").alias("days"),
        F.first("target").alias("target"), F.min("predicted_label").alias("lowest_label"),
        F.max("is_last").alias("is_open")).drop("run"))


def student_absence_report(spark: SparkSession, tables_dir: str, day: int = RUN_DAY,
                           course: CourseTables | None = None) -> DataFrame:
    """How long each enrolled student has stayed away from a class before run day D.

    The daily run refreshes only students who came on the day before, so the others' features and predictions grow old
    unnoticed.  ``last_seen`` is the last export day with a page load of the class, ``days_away`` the days from it to
    D-1; both are null for students never seen.  ``last_refresh`` and ``predicted_label`` are what the store held on
    D-1, if anything.
    """
    t = course or CourseTables(spark, tables_dir)
    yesterday = previous_day(day)
    stored_day = int(yesterday.replace("-", ""))
    enrolled = A.assessment_facts(t, as_of=run_moment(day)).select(*K).distinct()
    _, end = C.local_day_bounds(yesterday)
    loads = C.keyed(C.signal_rows(page_events(spark, tables_dir).where(F.col("site") < F.lit(end)), "once"))
    seen = loads.groupBy(*K, "site").agg(F.lit(1)).groupBy(*K).agg(F.max(export_day("site")).alias("last_seen"))
    snapshot = unpack_snapshot(day_rows(read_table(spark, tables_dir, "daily_snapshots"), stored_day))
    refreshed = snapshot.groupBy(*K).agg(F.max("last_updated_dt").alias("last_refresh"))
    predicted = latest_predictions(day_rows(read_table(spark, tables_dir, "level_predictions"), stored_day))
    return (enrolled.join(seen, K, "left").join(refreshed, K, "left").join(predicted.select(*K, "predicted_label"), K, "left")
            .select(*K, "last_seen", F.date_diff(F.lit(yesterday).cast("date"), "last_seen").alias("days_away"),
                    "last_refresh", "predicted_label"))


#: Why a grade never becomes an assessment fact; the first that holds counts.
LOSS_REASONS = ["activity", "start", "class", "siblings", "criterion", "outcome", "submission", "level"]


def grades_with_reasons(t: CourseTables, as_of) -> DataFrame:
    """Every grade, repeats included, with its activity's ``class_id`` and the ``reason`` why it is lost, or ``kept``.

    The reasons follow the conditions of ``assessment_facts``.
    """
    def known(keys: DataFrame, name: str) -> DataFrame:
        return keys.distinct().withColumn(name, F.lit(True))

    activities = t["activities"]
    started = known(A.recent_activities(activities, as_of).select(F.col("id").alias("activity_id")), "has_start")
    semesters = t["semesters"].select(F.col("id").alias("semester_id"))
    classes = (A.live(t["classes"]).where(F.col("type") == OUTCOME_BASED_CLASS_TYPE).join(semesters, "semester_id", "left_semi"))
    siblings = A.keep_siblings(classes, A.active_sibling_keys(t["classes"], activities))
    criteria = A.live(t["criterias"])
    outcomes = (A.live(t["course_outcomes"]).where(F.col("type") == ULTIMATE_OUTCOME_TYPE)
                .select(F.col("id").alias("clo_id"), "class_id"))
    # Small tables first, then the two as large as the grades themselves.
    placed = activities.select(F.col("id").alias("activity_id"), "class_id", F.lit(True).alias("has_activity"))
    places = (placed.join(started, "activity_id", "left")
              .join(known(classes.select(F.col("id").alias("class_id")), "has_class"), "class_id", "left")
              .join(known(siblings.select(F.col("id").alias("class_id")), "has_siblings"), "class_id", "left"))
    served = criteria.select(F.col("id").alias("cri_id"), "clo_id").join(outcomes, "clo_id").select("cri_id", "class_id")
    rows = (t["act_sub_points"].join(places, "activity_id", "left")
            .join(known(criteria.select(F.col("id").alias("cri_id")), "has_criterion"), "cri_id", "left")
            .join(known(served, "has_outcome"), ["cri_id", "class_id"], "left")
            .join(known(A.live(t["activity_submissions"]).select("activity_id", "user_id"), "has_submission"),
                  ["activity_id", "user_id"], "left")
            .join(known(A.live(t["cri_levels"]).select(F.col("id").alias("cri_level_id")), "has_level"), "cri_level_id", "left"))
    reason = F.coalesce(*[F.when(F.col(f"has_{r}").isNull(), r) for r in LOSS_REASONS], F.lit("kept"))
    return rows.select("user_id", "activity_id", "cri_id", "cri_level_id", "class_id", reason.alias("reason"))


def grade_loss_audit(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF, quarantine_dir: str | None = None,
                     course: CourseTables | None = None) -> DataFrame:
    """Per class and reason, how many grades never reach the assessment facts, and of how many students.

    Each lost grade is written with its reason to the quarantine table (``grade_quarantine/<yyyyMMdd>`` below
    ``quarantine_dir``, by default in the work folder), where it can be looked up and put right at its source.
    """
    rows = A.materialize(grades_with_reasons(course or CourseTables(spark, tables_dir), as_of))
    folder = quarantine_dir or work_path(spark, "quarantine", fresh=True)
    day = A.moment_text(as_of)[:10].replace("-", "")
    rows.where("reason != 'kept'").write.mode("overwrite").parquet(f"{folder.rstrip('/')}/grade_quarantine/{day}")
    return rows.groupBy("class_id", "reason").agg(F.count("*").alias("grades"),
                                                  F.count_distinct("user_id").alias("students"))
