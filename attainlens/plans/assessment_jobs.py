"""Assessment jobs over a folder of course-database tables.

Each job takes ``(spark, tables_dir, ...)`` with keyword parameters and
returns a lazy DataFrame.  The extract jobs also write their dated CSV
extract under the shared work folder, as the daily job hands them on.

Default moments: the daily extract family is run as of 2024-04-29 00:00 and
the retraining family as of 2024-05-31 00:00 (local, zoneless), the dates of
the bundled sample tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.operators import assessments as A
from attainlens.operators.numbering import positions_in_order
from attainlens.session import work_path
from attainlens.sources.extracts import write_extract
from attainlens.sources.tables import CourseTables

DAILY_AS_OF = "2024-04-29 00:00"
RETRAIN_AS_OF = "2024-05-31 00:00"
DEFAULT_SLUG = "2/2023"


def _day_key(as_of: str | datetime) -> str:
    return A.moment_text(as_of)[:10].replace("-", "")


def _facts(spark: SparkSession, tables_dir: str, as_of, reused: bool = False) -> DataFrame:
    facts = A.assessment_facts(CourseTables(spark, tables_dir), as_of=as_of)
    return A.materialize(facts) if reused else facts


def ongoing_facts_extract(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                          extract_dir: str | None = None, write: bool = True) -> DataFrame:
    """Graded facts of ongoing outcome-based classes (activities started within
    the last four months), written as the dated extract ``ongoing_facts_<day>``
    in extract order.  The returned rows are the written ones (checkpointed);
    with ``write=False`` they are returned in extract order instead."""
    order = [F.col("class_id").asc_nulls_first(), F.col("activity_id").asc_nulls_first(),
             F.col("slug").asc_nulls_first(), F.col("submitted_at").asc_nulls_first()]
    facts = _facts(spark, tables_dir, as_of, reused=write)
    if write:
        write_extract(facts, extract_dir or work_path(spark, "extracts"),
                      "ongoing_facts", _day_key(as_of), order)
        return facts
    return facts.orderBy(*order)


def semester_facts_extract(spark: SparkSession, tables_dir: str, slug: str = DEFAULT_SLUG) -> DataFrame:
    """Graded facts of one named semester's outcome-based classes."""
    return A.assessment_facts(CourseTables(spark, tables_dir), slug=slug)


def required_level_extract(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                           extract_dir: str | None = None, write: bool = True) -> DataFrame:
    """Required levels of the criteria graded in the ongoing facts, written as
    the dated extract ``required_level_<day>`` ordered by criterion."""
    t = CourseTables(spark, tables_dir)
    levels = A.required_levels(t, A.assessment_facts(t, as_of=as_of))
    if write:
        levels = A.materialize(levels)
    order = [F.col("cri_id").asc_nulls_first()]
    if write:
        write_extract(levels, extract_dir or work_path(spark, "extracts"),
                      "required_level", _day_key(as_of), order)
        return levels
    return levels.orderBy(*order)


def classes_with_live_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes kept by the sibling rule: an active class (live, with a live
    activity) and every class sharing its code, semester and type."""
    t = CourseTables(spark, tables_dir)
    return A.classes_with_live_activities(t["classes"], t["activities"])


def recent_activities(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    """Activities started within the four-month lookback before ``as_of``, deleted ones included."""
    return A.recent_activities(CourseTables(spark, tables_dir)["activities"], as_of)


def _attached(spark: SparkSession, tables_dir: str, as_of, dedupe: bool = False) -> DataFrame:
    t = CourseTables(spark, tables_dir)
    facts = A.materialize(A.assessment_facts(t, as_of=as_of))
    return A.attach_required_level(facts, A.required_levels(t, facts), dedupe)


def attach_required_level(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                          dedupe: bool = False) -> DataFrame:
    """Ongoing facts with each criterion's required level joined on the
    criterion alone; ``dedupe`` joins distinct (criterion, level) pairs."""
    return _attached(spark, tables_dir, as_of, dedupe)


def assessment_rows(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF,
                    wrap_days: bool = True) -> DataFrame:
    """The working assessment rows: attached facts plus pass flag, seconds early and seconds spent."""
    return A.assessment_rows(_attached(spark, tables_dir, as_of), wrap_days)


def assessment_order(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    """Each enrolment's assessment rows numbered 1..n in assessment order."""
    rows = A.assessment_rows(_attached(spark, tables_dir, as_of))
    cols = ["user_id", "class_id", "activity_id", "submission_id", "cri_id", "level",
            "required_level", "due_date", "submitted_at"]
    return positions_in_order(rows.select(*cols), ["user_id", "class_id"],
                              A.assessment_order(), "position").select(*cols, "position")


def multi_activity_classes(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """Classes chosen for retraining: their facts cover more than one distinct activity."""
    return A.multi_activity_classes(_facts(spark, tables_dir, as_of))


def first_assessment_values(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """Per enrolment, the first non-null value of each assessment column in assessment order."""
    rows = A.with_expectation_met(_attached(spark, tables_dir, as_of))
    return A.first_assessment_values(rows)


def training_summary(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF,
                     scope: str = "first") -> DataFrame:
    """Per enrolment, the assessment features and label used for retraining (``scope`` 'first' or 'all')."""
    rows = A.with_expectation_met(_attached(spark, tables_dir, as_of))
    return A.training_summary(rows, scope)


def unmatched_required_levels(spark: SparkSession, tables_dir: str, as_of=DAILY_AS_OF) -> DataFrame:
    """Per class: facts without a required level, and criteria whose required levels multiply facts."""
    t = CourseTables(spark, tables_dir)
    facts = A.materialize(A.assessment_facts(t, as_of=as_of))
    return A.unmatched_required_levels(facts, A.required_levels(t, facts))


def mid_course_due(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """Per class, the due date halfway through its fact rows: the end of the class's first half."""
    return A.mid_course_due(_facts(spark, tables_dir, as_of))


def class_first_half_windows(spark: SparkSession, tables_dir: str, as_of=RETRAIN_AS_OF) -> DataFrame:
    """Per retraining class, the UTC export-hour window of its first half."""
    facts = _facts(spark, tables_dir, as_of, reused=True)
    return A.class_first_half_windows(facts, A.multi_activity_classes(facts), A.mid_course_due(facts))
