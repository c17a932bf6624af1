"""Page-event export: flattening, day selection, URL signals and engagement.

An export row is one delivered event; ``site`` names the hourly file it
arrived in.  Page loads become *signal rows* (one per combination of URL
matches) and signal rows become per-enrolment engagement counters.  All of
it is column expressions and grouped aggregates; no Python runs per row.
"""

from __future__ import annotations

import functools
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attainlens.functions import urls
from attainlens.functions.ids import canonical_id
from attainlens.functions.times import (
    export_day, export_hour, export_hour_instant, instant_to_ntz_utc, local_date_of_utc, ntz_utc_to_instant,
)
from attainlens.operators.numbering import positions_in_order
from attainlens.schemas import (
    COUNTERS, EVENT_PROPERTY_FIELDS, FLAT_EVENT_COLUMNS, K, LOCAL_OFFSET_HOURS, LOCAL_TZ,
    PAGE_LOAD, USER_PROPERTY_FIELDS,
)

SIGNAL_COLUMNS = ["event_id", "site", "user_id", "session_id", "class_id", "activity_id",
                  "aq_id", "material", "submit", "activity_list"]


def _nested_or_null(df: DataFrame, parent: str, field: str) -> Column:
    dtype = df.schema[parent].dataType if parent in df.columns else None
    if isinstance(dtype, T.StructType) and field in dtype.fieldNames():
        return F.col(parent).getField(field).cast("string")
    return F.lit(None).cast("string")


def flatten_events(events: DataFrame) -> DataFrame:
    """The 21 flat columns the jobs use.  A nested field missing from the
    input schema, or a null parent, gives null; text passes through unchanged."""
    top = {c: (F.col(c) if c in events.columns else F.lit(None))
           for c in ["user_id", "client_event_time", "event_id", "session_id", "event_type", "site"]}
    cols = [
        top["user_id"].cast("string").alias("user_id"),
        top["client_event_time"].cast("timestamp").alias("client_event_time"),
        top["event_id"].cast("bigint").alias("event_id"),
        top["session_id"].cast("bigint").alias("session_id"),
        top["event_type"].cast("string").alias("event_type"),
        top["site"].cast("string").alias("site"),
    ]
    cols += [_nested_or_null(events, "event_properties", f).alias(f"event_properties_{f}")
             for f in EVENT_PROPERTY_FIELDS]
    cols += [_nested_or_null(events, "user_properties", f).alias(f"user_properties_{f}")
             for f in USER_PROPERTY_FIELDS]
    out = events.select(*cols)
    assert out.columns == FLAT_EVENT_COLUMNS
    return out


def union_batches(batches: list[DataFrame], columns: list[str] = FLAT_EVENT_COLUMNS) -> DataFrame:
    """Union batches by column name, keeping repeats; a column a batch lacks
    is null there.  The result has ``columns`` in that order."""
    merged = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)
    return merged.select(*[F.col(c) if c in merged.columns else F.lit(None).cast("string").alias(c)
                           for c in columns])


def for_class(df: DataFrame, class_id: int) -> DataFrame:
    """Rows of one class (jobs normally process all classes at once)."""
    return df.where(F.col("class_id") == F.lit(int(class_id)))


def page_loads(events: DataFrame) -> DataFrame:
    """Rows whose event type is exactly ``Page Load`` (case and blanks count)."""
    return events.where(F.col("event_type") == F.lit(PAGE_LOAD))


def day_text(day: str | date | datetime) -> str:
    if isinstance(day, (date, datetime)):
        return day.strftime("%Y-%m-%d")
    d = str(day).strip()
    if len(d) == 8 and d.isdigit():
        return f"{d[:4]}-{d[4:6]}-{d[6:]}"
    return d[:10]


def local_day_bounds(day: str | date, offset_hours: int = LOCAL_OFFSET_HOURS) -> tuple[str, str]:
    """First and one-past-last UTC export hour (``YYYY-MM-DD_HH``) of a local day."""
    d = datetime.strptime(day_text(day), "%Y-%m-%d")
    lo = d - timedelta(hours=offset_hours)
    hi = lo + timedelta(days=1)
    return lo.strftime("%Y-%m-%d_%H"), hi.strftime("%Y-%m-%d_%H")


def local_day_events(events: DataFrame, day: str | date,
                     offset_hours: int = LOCAL_OFFSET_HOURS,
                     time_column: str | None = None) -> DataFrame:
    """Export rows of one local day: export hours from the day before at
    ``24 - offset`` o'clock UTC through the day itself at ``23 - offset``.

    By default the day is decided by the file a row arrived in, not by its
    device time.  File names sort by hour, so the bound is also a plain
    string range on ``site`` that Parquet row-group statistics can prune.
    ``time_column`` names an instant column to decide the day by instead
    (for example ``client_event_time``), over the same UTC bounds.
    """
    lo, hi = local_day_bounds(day, offset_hours)
    if time_column is not None:
        t = F.col(time_column).cast("timestamp")
        lo_i = ntz_utc_to_instant(F.to_timestamp_ntz(F.lit(lo), F.lit("yyyy-MM-dd_HH")))
        hi_i = ntz_utc_to_instant(F.to_timestamp_ntz(F.lit(hi), F.lit("yyyy-MM-dd_HH")))
        return events.where((t >= lo_i) & (t < hi_i))
    hour = export_hour("site")
    lo_ts = F.to_timestamp_ntz(F.lit(lo), F.lit("yyyy-MM-dd_HH"))
    hi_ts = F.to_timestamp_ntz(F.lit(hi), F.lit("yyyy-MM-dd_HH"))
    return events.where((F.col("site") >= F.lit(lo)) & (F.col("site") < F.lit(hi))
                        & (hour >= lo_ts) & (hour < hi_ts))


def with_export_day(events: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return events.withColumn("export_day", export_day("site", tz))


def signal_rows(events: DataFrame, repeats: str = "product",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """Signal rows of page loads.

    ``repeats='product'``: every class, activity, material, activity-or-quiz
    and submission match of the URL, combined as a product (an empty match
    list contributes one null).  ``repeats='once'``: one row per class match,
    the other signals taken at their leftmost match.
    """
    url = F.col("event_properties.CURRENT_URL")
    base = page_loads(events).select(
        "event_id", "site", canonical_id("user_id").alias("user_id"), "session_id",
        *keep, url.alias("_url"))
    with_class = base.withColumn("_class", F.explode_outer(urls.class_ids("_url")))
    if repeats == "product":
        rows = (with_class
                .withColumn("_act", F.explode_outer(urls.activity_ids("_url")))
                .withColumn("material", F.explode_outer(urls.material_matches("_url")))
                .withColumn("_aq", F.explode_outer(urls.activity_or_quiz_ids("_url")))
                .withColumn("submit", F.explode_outer(urls.submit_matches("_url"))))
    elif repeats == "once":
        rows = (with_class
                .withColumn("_act", urls.first_activity_id("_url"))
                .withColumn("material", urls.first_material("_url"))
                .withColumn("_aq", urls.first_activity_or_quiz_id("_url"))
                .withColumn("submit", urls.first_submit("_url")))
    else:
        raise ValueError(f"unknown repeats {repeats!r}")
    return rows.select(
        "event_id", "site", "user_id", "session_id",
        F.col("_class").try_cast("bigint").alias("class_id"),
        F.col("_act").try_cast("bigint").alias("activity_id"),
        F.col("_aq").try_cast("bigint").alias("aq_id"),
        "material", "submit",
        urls.is_activity_list("_url").alias("activity_list"),
        *keep)


def _counter_aggs(distinct: str = "exact", lg_k: int = 12) -> list[Column]:
    counts = [
        F.count(F.when(F.col("activity_list"), F.lit(1))).alias("activity_page_view"),
        F.count("material").alias("material_view"),
        F.count("aq_id").alias("act+quiz_view"),
        F.count("submit").alias("submit_button_clicked"),
        F.count(F.lit(1)).alias("class_view_count"),
    ]
    if distinct == "approx":
        counts += [F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(lg_k))).alias(name) for c, name in (
            ("activity_id", "specific_activity_view"), ("session_id", "session_id_count"))]
    else:
        counts += [F.count_distinct("activity_id").alias("specific_activity_view"),
                   F.count_distinct("session_id").alias("session_id_count")]
    return counts


def keyed(signals: DataFrame) -> DataFrame:
    """Signal rows with a student and a class (pandas-style grouping drops null keys)."""
    return signals.where(F.col("user_id").isNotNull() & F.col("class_id").isNotNull())


def engagement(signals: DataFrame, distinct: str = "exact", lg_k: int = 12, by: tuple[str, ...] = ()) -> DataFrame:
    """Seven counters per enrolment, and per value of the columns ``by``, over all given signal rows.

    ``distinct='approx'`` estimates the two distinct counts with HLL sketches of
    ``2**lg_k`` registers (12: about 1.6% standard error).  A sketch of few
    values stays small, and one of very many is bounded; the other counters
    stay exact.
    """
    return keyed(signals).groupBy(*K, *by).agg(*_counter_aggs(distinct, lg_k))


def period_engagement(signals: DataFrame, distinct: str = "per_file") -> DataFrame:
    """Counters over a period of hourly files.

    ``distinct='per_file'`` computes the counters per file and sums them, so a
    session spanning two files counts twice (the retraining job's historical
    behaviour); ``distinct='exact'`` counts over the whole period.
    """
    if distinct != "per_file":
        return engagement(signals, distinct)
    return sum_files(file_engagement(signals))


def file_engagement(signals: DataFrame) -> DataFrame:
    """The seven counters per enrolment and hourly file."""
    return engagement(signals, by=("site",))


def sum_files(per_file: DataFrame) -> DataFrame:
    """Per-file counters summed per enrolment."""
    return per_file.groupBy(*K).agg(*[F.sum(c).cast("bigint").alias(c) for c in COUNTERS])


def view_numbering(signals: DataFrame) -> DataFrame:
    """Number each enrolment's signal rows from 1 by (device time, event id, file)."""
    rows = keyed(signals)
    order = [F.col("client_event_time").asc_nulls_first(), F.col("event_id").asc_nulls_first(),
             F.col("site").asc_nulls_first()]
    return positions_in_order(rows, K, order, "view_number")


def late_arrival_profile(events: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local export day: rows, page loads, rows arriving over an hour after
    their device time, rows stamped two or more hours after their export hour,
    and repeated deliveries.

    Rows are first reduced per (day, event id, file), so repeats are counted
    without a distinct aggregate over the whole day.
    """
    h = export_hour_instant("site")
    t = F.col("client_event_time")
    per_copy = (events
                .withColumn("export_day", export_day("site", tz))
                .groupBy("export_day", "event_id", "site").agg(
                    F.count(F.lit(1)).alias("_copies"),
                    F.count(F.when(F.col("event_type") == F.lit(PAGE_LOAD), F.lit(1))).alias("_loads"),
                    F.count(F.when(t < h - F.expr("INTERVAL 1 HOUR"), F.lit(1))).alias("_late"),
                    F.count(F.when(t >= h + F.expr("INTERVAL 2 HOURS"), F.lit(1))).alias("_ahead")))
    return (per_copy.where(F.col("export_day").isNotNull()).groupBy("export_day").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.sum("_loads").cast("bigint").alias("page_loads"),
        F.sum("_late").cast("bigint").alias("late_rows"),
        F.sum("_ahead").cast("bigint").alias("ahead_rows"),
        F.sum(F.col("_copies") - 1).cast("bigint").alias("repeated_rows")))


def study_time(events: DataFrame, longest_pause: int = 1800, tz: str = LOCAL_TZ) -> DataFrame:
    """Seconds that each student was active in each class per week (its Monday), and in how many sessions.

    A moment of a session lasts until the session's next one, or no time at all if that is more than
    ``longest_pause`` seconds away.  It counts in full for every class named in a URL of that moment.  Device times
    decide, so events delivered late or twice change nothing.
    """
    rows = events.select(canonical_id("user_id").alias("user_id"), "session_id", F.unix_micros("client_event_time").alias("at"),
                         urls.class_ids("event_properties.CURRENT_URL").alias("classes"))
    moments = (rows.where(F.col("user_id").isNotNull()).groupBy("user_id", "session_id", "at")
               .agg(F.array_distinct(F.flatten(F.collect_set("classes"))).alias("classes")))
    pause = F.lead("at").over(Window.partitionBy("user_id", "session_id").orderBy("at")) - F.col("at")
    day = local_date_of_utc(instant_to_ntz_utc(F.timestamp_micros("at")), tz)
    return (moments.withColumns({"lasted": F.when(pause <= longest_pause * 1_000_000, pause).otherwise(0),
                                 "week": F.date_sub(day, F.weekday(day))})
            .select("user_id", "session_id", "week", "lasted", F.explode("classes").alias("class_id"))
            .select("user_id", F.col("class_id").try_cast("bigint").alias("class_id"), "week", "session_id", "lasted")
            .where(F.col("class_id").isNotNull()).groupBy(*K, "week")
            .agg((F.sum("lasted") / 1_000_000).alias("seconds"), F.count_distinct("session_id").alias("sessions")))
