"""Daily-state jobs: the increment, its check, stored snapshots and predictions.

Run day D (``yyyyMMdd``) holds the events of local day D-1 and the
assessments as of D 00:00 local.  Default days are those of the sample
tables: run day 20240429 for the increment, stored day 20240428 otherwise.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.functions.ids import canonical_id
from attainlens.functions.urls import class_ids
from attainlens.operators import assessments as A
from attainlens.operators import clickstream as C
from attainlens.operators import features as FT
from attainlens.operators import snapshots as S
from attainlens.sources.events import read_event_store
from attainlens.sources.items import decode_items, encode_items
from attainlens.sources.tables import CourseTables, page_events, read_table

RUN_DAY = 20240429
STORED_DAY = 20240428


def previous_day(day_key: int, days: int = 1) -> str:
    """The ``yyyy-MM-dd`` date ``days`` before run day ``day_key``."""
    d = datetime.strptime(str(int(day_key)), "%Y%m%d") - timedelta(days=days)
    return d.strftime("%Y-%m-%d")


def run_moment(day_key: int) -> str:
    """Midnight (local) of run day ``day_key``: the moment the day's extract is taken."""
    d = datetime.strptime(str(int(day_key)), "%Y%m%d")
    return d.strftime("%Y-%m-%d 00:00:00")


def day_events(spark: SparkSession, tables_dir: str, day_key: int,
               event_store: str | None = None) -> DataFrame:
    """Export rows of local day D-1 for run day D: from the day-partitioned
    event store when one is given (only that day's directory is read), else
    from the export table by file hour."""
    local_day = previous_day(day_key)
    if event_store is not None:
        return read_event_store(spark, event_store, local_day).drop("export_day")
    return C.local_day_events(page_events(spark, tables_dir), local_day)


def _day_engagement(spark: SparkSession, tables_dir: str, day_key: int,
                    event_store: str | None = None) -> DataFrame:
    rows = day_events(spark, tables_dir, day_key, event_store)
    return C.engagement(C.signal_rows(rows, "product"))


def _day_increment(spark: SparkSession, tables_dir: str, day_key: int,
                   engagement: DataFrame | None = None, event_store: str | None = None,
                   course: CourseTables | None = None) -> DataFrame:
    t = course or CourseTables(spark, tables_dir)
    facts = A.materialize(A.assessment_facts(t, as_of=run_moment(day_key)))
    rows = A.assessment_rows(A.attach_required_level(facts, A.required_levels(t, facts)))
    eng = engagement if engagement is not None else _day_engagement(spark, tables_dir, day_key, event_store)
    return S.daily_increment(rows, eng, day_key)


def daily_increment_join(spark: SparkSession, tables_dir: str, day: int = RUN_DAY,
                         event_store: str | None = None, course: CourseTables | None = None) -> DataFrame:
    """Run day D's increment: assessment rows (as of D) of enrolments with page
    loads on local day D-1, the day's counters on each one's first row.

    ``course`` replaces the tables folder's course tables, for example by those
    of the database itself (``CourseTables.from_database``)."""
    return _day_increment(spark, tables_dir, day, event_store=event_store, course=course)


def increment_consistency_check(spark: SparkSession, tables_dir: str, day: int = RUN_DAY) -> DataFrame:
    """Per class: joined enrolments never exceed engaged ones; non-digit user ids."""
    day_rows = C.local_day_events(page_events(spark, tables_dir), previous_day(day))
    engagement = C.engagement(C.signal_rows(day_rows, "product"))
    increment = _day_increment(spark, tables_dir, day, engagement)
    loads = (C.page_loads(day_rows)
             .select("user_id", F.explode_outer(F.array_distinct(class_ids("event_properties.CURRENT_URL"))).alias("class_id"))
             .select("user_id", F.col("class_id").try_cast("bigint").alias("class_id")))
    return S.increment_check(engagement, increment, loads)


def collect_history_lists(spark: SparkSession, tables_dir: str, day: int = STORED_DAY) -> DataFrame:
    """A stored day's measures as aligned lists per enrolment, in write order."""
    stored = S.day_rows(read_table(spark, tables_dir, "daily_snapshots"), day)
    return S.collect_history_lists(stored)


def scoring_features(spark: SparkSession, tables_dir: str, day: int = STORED_DAY) -> DataFrame:
    """The 13 raw features per enrolment from stored snapshot day D."""
    stored = S.day_rows(read_table(spark, tables_dir, "daily_snapshots"), day)
    return FT.scoring_features(S.unpack_snapshot(stored))


def scoring_feature_matrix(spark: SparkSession, tables_dir: str, day: int = STORED_DAY) -> DataFrame:
    """Stored snapshot day D's features, min-max scaled over the day's batch."""
    return FT.scale_global(scoring_features(spark, tables_dir, day))


def prediction_lookup(spark: SparkSession, tables_dir: str, day: int = STORED_DAY,
                      class_id: int | str | None = None) -> DataFrame:
    """One stored day's predictions, for one class or all of them."""
    p = read_table(spark, tables_dir, "level_predictions").where(F.col("date_today") == F.lit(int(day)))
    cid = canonical_id("class_id")
    if class_id is not None:
        p = p.where(cid == canonical_id(F.lit(str(class_id))))
    return p.select("date_today", cid.alias("class_id"), canonical_id("user_id").alias("user_id"),
                    "predicted_label", "predicted_prob")


def tagged_item_export(spark: SparkSession, tables_dir: str, day: int = STORED_DAY) -> DataFrame:
    """One stored day's predictions as type-tagged JSON items."""
    p = read_table(spark, tables_dir, "level_predictions").where(F.col("date_today") == F.lit(int(day)))
    attrs = ["date_today", "updated_at", "class_id", "user_id", "predicted_label",
             "predicted_prob", "predicted_dt", "interactions"]
    return p.select("date_today", "updated_at", "class_id", "user_id",
                    encode_items(p, attrs).alias("item"))


def tagged_item_import(spark: SparkSession, tables_dir: str, day: int = STORED_DAY) -> DataFrame:
    """One stored day's predictions exported as tagged items and decoded back
    into typed rows, as a bulk import from the key-value layout would."""
    stored = read_table(spark, tables_dir, "level_predictions")
    items = tagged_item_export(spark, tables_dir, day).select("item")
    return decode_items(items, stored.schema)
