"""Clickstream jobs over the page-event export of a tables folder.

Every job takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame.
The default local day, 2024-04-28, is the last full day of the sample export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from attainlens.operators import clickstream as C
from attainlens.schemas import PAGE_EVENT_COLUMNS
from attainlens.session import work_path
from attainlens.sources.events import read_event_store, write_event_store
from attainlens.sources.tables import page_events

DEFAULT_DAY = "2024-04-28"


def url_signal_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page load's URL matches combined as a product, all days."""
    return C.signal_rows(page_events(spark, tables_dir), "product").select(*C.SIGNAL_COLUMNS)


def url_signal_rows_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per page load and class match; other signals at their first match."""
    return C.signal_rows(page_events(spark, tables_dir), "once").select(*C.SIGNAL_COLUMNS)


def local_day_events(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The export rows of one local day, decided by the hourly file they arrived in."""
    return C.local_day_events(page_events(spark, tables_dir), day).select(*PAGE_EVENT_COLUMNS)


def view_numbering(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each enrolment's page-load signal rows numbered from 1 in device-time order."""
    signals = C.signal_rows(page_events(spark, tables_dir), "product", keep=("client_event_time",))
    return C.view_numbering(signals).select("user_id", "class_id", "event_id", "site", "view_number")


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per local export day: rows, page loads, late deliveries, clocks ahead and repeats."""
    return C.late_arrival_profile(page_events(spark, tables_dir))


def event_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export flattened to the 21 columns the jobs use."""
    return C.flatten_events(page_events(spark, tables_dir))


def daily_engagement(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The seven counters per enrolment over one local day's page loads."""
    day_rows = C.local_day_events(page_events(spark, tables_dir), day)
    return C.engagement(C.signal_rows(day_rows, "product"))


def period_engagement_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven counters per enrolment over every export hour, distinct counts exact."""
    return C.engagement(C.signal_rows(page_events(spark, tables_dir), "product"))


def approx_session_counts(spark: SparkSession, tables_dir: str, lg_k: int = 12) -> DataFrame:
    """Estimated distinct sessions and activities per enrolment over the whole export."""
    counts = C.engagement(C.signal_rows(page_events(spark, tables_dir), "product"),
                          distinct="approx", lg_k=lg_k)
    return counts.select("user_id", "class_id", "session_id_count",
                         "specific_activity_view", "class_view_count")


def event_store_by_day(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Land the whole export into a table partitioned by local export day and
    read it back; a later rewrite of one day replaces only that day."""
    store = store_dir or work_path(spark, "event_store", fresh=True)
    write_event_store(page_events(spark, tables_dir), store)
    return read_event_store(spark, store)


def class_study_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each student was active in each class per week, from the times between their events."""
    return C.study_time(page_events(spark, tables_dir))
