"""Erasing students who ask for it from every store that names them.

Events, daily snapshots and predictions are kept by day.  Only days that hold
rows of a listed student are rewritten, so a request costs one scan of the id
columns and a copy of these days.  A day's whole folder is replaced, which
leaves no old file behind.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.functions.ids import canonical_id
from attainlens.operators import assessments as A
from attainlens.plans.daily import PREDICTION_SCHEMA, SNAPSHOT_SCHEMA, store_tables
from attainlens.session import work_path
from attainlens.sources import events as E
from attainlens.sources import store as ST

ERASURE_SCHEMA = "store string, day int, rows_kept bigint, rows_erased bigint"


def _erase(rows: DataFrame, day: str, id_columns: list[str], listed: DataFrame,
           replace: Callable[[DataFrame, object], None], at_once: int) -> list[tuple]:
    """Replace the days of ``rows`` that hold listed students; the rows kept and erased of every day."""
    spark, marked, erased = rows.sparkSession, rows, F.lit(False)
    for i, column in enumerate(id_columns):
        marked = marked.join(listed.select(F.col("id").alias(f"_listed{i}")),
                             canonical_id(column) == F.col(f"_listed{i}"), "left")
        erased = erased | F.col(f"_listed{i}").isNotNull()
    # One row for each stored day.
    counts = marked.groupBy(day).agg(F.count_if(~erased).alias("kept"), F.count_if(erased).alias("erased")).collect()
    days = [c[day] for c in counts if c["erased"]]
    if days:
        rewritten = F.coalesce(F.col(day).isin([d for d in days if d is not None]), F.lit(None in days))
        # A day can't be read while it is overwritten, so what stays is set aside first.
        aside = work_path(spark, "erasure", fresh=True)
        marked.where(rewritten & ~erased).select(*rows.columns).write.partitionBy(day).parquet(aside)
        kept = spark.read.schema(rows.schema).parquet(aside).select(*rows.columns)
        try:
            with ThreadPoolExecutor(at_once) as pool:
                list(pool.map(lambda d: replace(kept.where(F.col(day).eqNullSafe(F.lit(d))), d), days))
        except Exception as stopped:
            stopped.add_note(f"The rows to keep of the days being rewritten are in {aside}")
            raise
        path, files = ST.hadoop_path(spark, aside)
        files.delete(path, True)  # else a later request would miss this copy
    return [(c[day], c["kept"], c["erased"]) for c in counts]


def erase_students(spark: SparkSession, students: DataFrame, event_store: str, store_dir: str,
                   at_once: int = 4) -> DataFrame:
    """Erase the students in column ``user_id`` of ``students`` from the event store and the daily store.

    An event is a student's if its own user id or that of its user properties is listed.  Ids are compared as numbers,
    however they are spelled; rows without a readable id stay.  Returns, for each store and day, how many rows were
    kept and erased.  Repeating a request erases nothing more, and event batches that were erased from aren't landed
    again by a stream that retries them.  No other job may write the stores meanwhile.
    """
    listed = A.materialize(students.select(canonical_id("user_id").alias("id")).dropna().distinct())
    snapshots, predictions = store_tables(store_dir)
    report = [("events", d and int(d.strftime("%Y%m%d")), kept, erased) for d, kept, erased in _erase(
        E.read_event_store(spark, event_store), "export_day", ["user_id", "user_properties.USER_ID"], listed,
        lambda rows, d: E.replace_event_day(rows, event_store, d and str(d)), at_once)]
    for name, folder, schema in (("snapshots", snapshots, SNAPSHOT_SCHEMA), ("predictions", predictions, PREDICTION_SCHEMA)):
        report += [(name, *counts) for counts in _erase(
            ST.read_table_days(spark, folder, schema), "date_today", ["user_id"], listed,
            lambda rows, d, folder=folder: ST.replace_day(rows, folder, d), at_once)]
    return spark.createDataFrame(report, ERASURE_SCHEMA)
