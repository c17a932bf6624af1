"""Assessment facts from the course database, and their per-student summaries.

The entry point is ``assessment_facts``: an eight-table inner join that
yields one row per distinct (student, activity, criterion, submission,
level).  Facts have several rows per enrolment K; the summaries below reduce
them with ordinary grouped aggregates (partial aggregation on the map side,
so a very large class or student does not gather in one task).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainlens.functions.times import (
    local_to_utc, ntz_utc_to_instant, seconds_early, spent_seconds,
)
from attainlens.schemas import (
    FACT_COLUMNS, K, LOCAL_TZ, LOOKBACK_MONTHS, OUTCOME_BASED_CLASS_TYPE,
    REQUIRED_LEVEL_COLUMNS, ULTIMATE_OUTCOME_TYPE,
)
from attainlens.sources.tables import CourseTables


def moment_text(as_of: str | datetime) -> str:
    """Normalise a local moment to ``yyyy-MM-dd HH:mm:ss`` text."""
    if isinstance(as_of, datetime):
        return as_of.strftime("%Y-%m-%d %H:%M:%S")
    text = as_of.strip().replace("T", " ")
    if len(text) == 10:
        text += " 00:00:00"
    elif len(text) == 16:
        text += ":00"
    return text


def ntz_literal(as_of: str | datetime) -> Column:
    """A zoneless timestamp literal (constant-folded, so it can be pushed down)."""
    return F.expr(f"TIMESTAMP_NTZ '{moment_text(as_of)}'")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    Jobs that use the facts in several branches (class lists, windows,
    required levels) would otherwise rerun the eight-table join in each.
    """
    from attainlens.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted."""
    return df.where(F.col("deleted_at").isNull())


def course_code_key(code: Column | str = "code") -> Column:
    """Course codes compared ignoring letter case and trailing blanks."""
    c = F.col(code) if isinstance(code, str) else code
    return F.lower(F.rtrim(c))


def recent_activities(activities: DataFrame, as_of: str | datetime,
                      months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Activities starting strictly after ``as_of`` minus ``months`` calendar
    months (same time of day, clamped to the month's last day).  No upper
    bound; deleted activities are kept; a null start is dropped."""
    bound = F.expr(f"TIMESTAMP_NTZ '{moment_text(as_of)}' - INTERVAL {int(months)} MONTHS")
    return activities.where(F.col("start_date") > bound)


def active_sibling_keys(classes: DataFrame, activities: DataFrame) -> DataFrame:
    """(code key, semester, type) of every *active* class: live, with a live activity."""
    live_acts = live(activities).select(F.col("class_id").alias("id"))
    return (live(classes).join(live_acts, "id", "left_semi")
            .select(course_code_key().alias("_code"), "semester_id", "type")
            .distinct())


def keep_siblings(classes: DataFrame, keys: DataFrame) -> DataFrame:
    """Classes sharing code key, semester and type with one of ``keys``."""
    return (classes.withColumn("_code", course_code_key())
            .join(keys, ["_code", "semester_id", "type"], "left_semi").drop("_code"))


def classes_with_live_activities(classes: DataFrame, activities: DataFrame) -> DataFrame:
    """Classes kept by the sibling rule.

    A class is *active* when it is live and has a live activity.  Every class
    (deleted or not) sharing the code (ignoring case and trailing blanks),
    semester and type of an active class is kept; an active class is its own
    sibling.
    """
    return keep_siblings(classes, active_sibling_keys(classes, activities)).select(
        "id", "code", "semester_id", "type")


def assessment_facts(t: CourseTables, as_of: str | datetime | None = None,
                     slug: str | None = None, months: int = LOOKBACK_MONTHS) -> DataFrame:
    """Graded facts of outcome-based classes (one row per distinct fact).

    Exactly one of ``as_of`` (activities started within the lookback) and
    ``slug`` (one named semester) selects the activities.
    """
    if (as_of is None) == (slug is None):
        raise ValueError("give exactly one of as_of and slug")

    classes = t["classes"]
    keys = active_sibling_keys(classes, t["activities"])
    c = (keep_siblings(live(classes).where(F.col("type") == OUTCOME_BASED_CLASS_TYPE), keys)
         .select(F.col("id").alias("class_id"), "semester_id"))
    s = t["semesters"].select(F.col("id").alias("semester_id"), "slug")
    if slug is not None:
        s = s.where(F.col("slug") == F.lit(slug))
    acts = t["activities"]
    if as_of is not None:
        acts = recent_activities(acts, as_of, months)
    a = acts.select(F.col("id").alias("activity_id"), "class_id",
                    "type", "start_date", "due_date")
    # Activities of qualifying classes: small next to grades and submissions.
    class_acts = a.join(c, "class_id").join(s, "semester_id").drop("semester_id")

    co = (live(t["course_outcomes"]).where(F.col("type") == ULTIMATE_OUTCOME_TYPE)
          .select(F.col("id").alias("outcome_id"), "class_id", "course_id", "clo_id"))
    cri = live(t["criterias"]).select(F.col("id").alias("cri_id"),
                                      F.col("clo_id").alias("outcome_id"))
    levels = live(t["cri_levels"]).select(F.col("id").alias("cri_level_id"), "level")
    subs = (live(t["activity_submissions"])
            .select(F.col("id").alias("submission_id"), "user_id", "activity_id",
                    "submitted_at", "spent_time")
            .join(class_acts.select("activity_id"), "activity_id", "left_semi"))
    grades = t["act_sub_points"].select("user_id", "activity_id", "cri_id", "cri_level_id")

    facts = (grades.join(class_acts, "activity_id")
             .join(cri, "cri_id")
             .join(co, ["outcome_id", "class_id"])
             .join(levels, "cri_level_id")
             .join(subs, ["activity_id", "user_id"]))
    return facts.select(*FACT_COLUMNS).distinct()


def required_levels(t: CourseTables, facts: DataFrame | None = None,
                    criteria: DataFrame | list[int] | None = None) -> DataFrame:
    """Flagged (required) levels of a set of criteria, one row per level and
    activity using the criterion (activity deletion not checked).

    The set is the criteria graded in ``facts``, or an explicit ``criteria``
    list or one-column (``cri_id``) DataFrame.
    """
    if criteria is None:
        if facts is None:
            raise ValueError("give facts or criteria")
        criteria = facts.select("cri_id").distinct()
    elif isinstance(criteria, list):
        criteria = t.spark.createDataFrame([(int(c),) for c in criteria], "cri_id bigint")
    flagged = (live(t["cri_levels"]).where(F.col("flag") == 1)
               .join(criteria, "cri_id", "left_semi")
               .select(F.col("id").alias("cri_levels_id"), "cri_id", "level", "flag"))
    # Distinct (criterion, activity) pairs first: grades are large and a
    # popular criterion would otherwise skew the join.
    uses = (t["act_sub_points"].select("cri_id", "activity_id")
            .join(criteria, "cri_id", "left_semi").distinct()
            .join(t["activities"].select(F.col("id").alias("activity_id")),
                  "activity_id", "left_semi"))
    return flagged.join(uses, "cri_id").select(*REQUIRED_LEVEL_COLUMNS).distinct()


def attach_required_level(facts: DataFrame, levels: DataFrame, dedupe: bool = False) -> DataFrame:
    """Left join on ``cri_id`` alone, adding ``required_level``.

    Without ``dedupe`` a fact appears once per required-level row of its
    criterion (one per activity using it); with ``dedupe`` once per distinct
    (criterion, level).
    """
    r = levels.select("cri_id", F.col("level").alias("required_level"))
    if dedupe:
        r = r.distinct()
    return facts.join(r, "cri_id", "left").select(*FACT_COLUMNS, "required_level")


def with_expectation_met(df: DataFrame) -> DataFrame:
    """``pass`` = level at or above the required level; a null side fails."""
    passed = F.coalesce(F.col("level") >= F.col("required_level"), F.lit(False))
    return df.withColumn("pass", passed).withColumn(
        "expectation_met_count", passed.cast("int"))


def assessment_rows(attached: DataFrame, wrap_days: bool = True) -> DataFrame:
    """The working assessment rows: pass flag, seconds early, seconds spent."""
    return (with_expectation_met(attached)
            .withColumn("seconds_early", seconds_early("submitted_at", "due_date"))
            .withColumn("spent_seconds", spent_seconds("spent_time", wrap_days)))


# Assessment order within an enrolment.  Due-date ties are broken by ids so
# that the order (and everything derived from it) is deterministic.
def assessment_order() -> list[Column]:
    return [
        F.col("due_date").asc_nulls_last(), F.col("activity_id").asc_nulls_first(),
        F.col("submitted_at").asc_nulls_first(), F.col("submission_id").asc_nulls_first(),
        F.col("cri_id").asc_nulls_first(), F.col("level").asc_nulls_first(),
        F.col("required_level").asc_nulls_first(),
    ]


def order_by_student(df: DataFrame) -> DataFrame:
    """Assessment rows sorted by student, class and assessment order (export only)."""
    return df.orderBy(F.col("user_id").asc_nulls_last(), F.col("class_id").asc_nulls_last(),
                      *assessment_order())


def assessment_order_key() -> Column:
    """The assessment order as one comparable struct (null fields sort first)."""
    def nulls_first(c: str) -> list[Column]:
        return [F.col(c).isNotNull(), F.col(c)]
    return F.struct(F.col("due_date").isNull(), F.col("due_date"),
                    *nulls_first("activity_id"), *nulls_first("submitted_at"),
                    *nulls_first("submission_id"), *nulls_first("cri_id"),
                    *nulls_first("level"), *nulls_first("required_level"))


FIRST_VALUE_COLUMNS = ["level", "required_level", "expectation_met_count",
                       "submission_id", "submitted_at", "due_date", "spent_time"]


def _first_non_null(col: str, order: Column) -> Column:
    c = F.col(col)
    return F.min_by(c, F.when(c.isNotNull(), order)).alias(col)


def first_assessment_values(rows: DataFrame) -> DataFrame:
    """Per enrolment, the first non-null value of each column in assessment
    order; values may come from different rows."""
    order = assessment_order_key()
    return rows.groupBy(*K).agg(*[_first_non_null(c, order) for c in FIRST_VALUE_COLUMNS])


def training_summary(rows: DataFrame, scope: str = "first", wrap_days: bool = True) -> DataFrame:
    """Six assessment features and the label per enrolment.

    ``scope='first'`` summarises the first assessment only (its level is also
    the label); ``scope='all'`` aggregates every row as scoring does.
    ``rows`` are attached facts with the pass flag (``with_expectation_met``).
    """
    if scope == "first":
        order = assessment_order_key()
        firsts = rows.groupBy(*K).agg(
            *[_first_non_null(c, order) for c in
              ["level", "expectation_met_count", "submitted_at", "due_date", "spent_time"]],
            F.count("submission_id").alias("total_submission"))
        return firsts.select(
            *K,
            F.lit(1).cast("bigint").alias("activity_count_per_class"),
            F.col("level").cast("double").alias("avglevel"),
            spent_seconds("spent_time", wrap_days).cast("double").alias("avgspent_time"),
            seconds_early("submitted_at", "due_date").cast("double").alias("avgseconds_early"),
            F.col("expectation_met_count").cast("bigint").alias("expectation_met_count"),
            F.col("total_submission").cast("bigint").alias("total_submission"),
            F.col("level").cast("int").alias("maxlevel"))
    if scope == "all":
        r = assessment_rows(rows.drop("pass", "expectation_met_count"), wrap_days)
        return r.groupBy(*K).agg(
            F.count(F.lit(1)).alias("activity_count_per_class"),
            F.avg("level").alias("avglevel"),
            F.avg("spent_seconds").alias("avgspent_time"),
            F.avg("seconds_early").alias("avgseconds_early"),
            F.sum("expectation_met_count").cast("bigint").alias("expectation_met_count"),
            F.count("submission_id").alias("total_submission"),
            F.max("level").cast("int").alias("maxlevel"))
    raise ValueError(f"unknown scope {scope!r}")


def multi_activity_classes(facts: DataFrame) -> DataFrame:
    """Classes whose facts cover a distinct activity count other than 1."""
    per_class = (facts.select("class_id", "activity_id").distinct()
                 .groupBy("class_id").agg(F.count("activity_id").alias("activity_count")))
    return per_class.where(F.col("activity_count") != 1)


def mid_course_due(facts: DataFrame) -> DataFrame:
    """Per class, the due date at 1-based position ``max(1, round_half_even(n/2))``
    of its n fact rows sorted by due date, nulls last.

    Rows are first counted per (class, due date), so the ordered scan runs over
    distinct due dates, not over fact rows.
    """
    per_due = facts.groupBy("class_id", "due_date").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("class_id").orderBy(F.col("due_date").asc_nulls_last())
    cum = (per_due
           .withColumn("_upto", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("fact_rows", F.sum("_n").over(Window.partitionBy("class_id")))
           .withColumn("_p", F.greatest(F.lit(1), F.bround(F.col("fact_rows") / 2, 0)).cast("bigint")))
    hit = cum.where((F.col("_upto") >= F.col("_p")) & (F.col("_upto") - F.col("_n") < F.col("_p")))
    return hit.select("class_id", F.col("fact_rows").cast("bigint"), "due_date")


def class_first_half_windows(facts: DataFrame, classes: DataFrame, mids: DataFrame,
                             tz: str = LOCAL_TZ) -> DataFrame:
    """UTC hour windows ``lo <= export hour < hi`` covering each class's first half:
    from its earliest activity start to one hour past its mid-course due date."""
    starts = facts.groupBy("class_id").agg(F.min("start_date").alias("_start"))
    m = mids.where(F.col("due_date").isNotNull()).select("class_id", F.col("due_date").alias("_mid"))
    w = classes.select("class_id").join(m, "class_id").join(starts, "class_id")
    lo = F.date_trunc("hour", local_to_utc(F.col("_start"), tz))
    hi = F.date_trunc("hour", local_to_utc(F.col("_mid") + F.expr("INTERVAL 1 HOUR"), tz)) \
        + F.expr("INTERVAL 1 HOUR")
    return w.select("class_id", ntz_utc_to_instant(lo).alias("lo"), ntz_utc_to_instant(hi).alias("hi"))


def unmatched_required_levels(facts: DataFrame, levels: DataFrame) -> DataFrame:
    """Per class: facts without a required level, and criteria with several
    required-level rows (which multiply facts when attached)."""
    per_cri = levels.groupBy("cri_id").agg(F.count(F.lit(1)).alias("_r"))
    per_class_cri = (facts.groupBy("class_id", "cri_id").agg(F.count(F.lit(1)).alias("_rows"))
                     .join(per_cri, "cri_id", "left"))
    missing = F.col("_r").isNull()
    return per_class_cri.groupBy("class_id").agg(
        F.sum("_rows").cast("bigint").alias("fact_rows"),
        F.sum(F.when(missing, F.col("_rows")).otherwise(0)).cast("bigint").alias("unmatched_rows"),
        F.count(F.when(missing, F.lit(1))).cast("bigint").alias("unmatched_criteria"),
        F.count(F.when(F.col("_r") >= 2, F.lit(1))).cast("bigint").alias("shared_criteria"),
        F.sum(F.col("_rows") * (F.coalesce(F.col("_r"), F.lit(1)) - 1)).cast("bigint").alias("extra_rows"))
