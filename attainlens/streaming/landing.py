"""Structured Streaming over hourly export files as they land.

Two continuous jobs read a landing folder of hourly JSON-lines files (plain
or gzip; ``site`` is each file's base name) in arrival order:

* ``start_event_landing`` appends every row, with its local ``export_day``,
  to a Parquet table partitioned by that day;
* ``start_page_signals`` appends the URL signal rows of every page load.

Both keep their progress in a checkpoint folder, and a restarted query resumes
after the last committed batch.  Event batches overwrite their own folders when
tried again and signal rows go through Spark's file sink, so a stop at any
point neither loses nor repeats rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from attainlens.functions.times import export_day
from attainlens.operators.clickstream import SIGNAL_COLUMNS, signal_rows
from attainlens.schemas import LOCAL_TZ, PAGE_EVENT_COLUMNS, PAGE_EVENT_SCHEMA
from attainlens.sources.events import JSON_TIME_FORMAT, file_base_name, read_event_store, without_site, write_delivery

SIGNAL_SCHEMA = ("event_id bigint, site string, user_id bigint, session_id bigint, class_id bigint, "
                 "activity_id bigint, aq_id bigint, material string, submit string, "
                 "activity_list boolean")


def read_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                        time_format: str = JSON_TIME_FORMAT) -> DataFrame:
    """Hourly export files as a stream, oldest first, with ``site`` from the file name."""
    body = without_site(PAGE_EVENT_SCHEMA)
    reader = (spark.readStream.schema(body)
              .option("timestampFormat", time_format)
              .option("timeZone", "UTC")
              .option("latestFirst", False)
              # By default a file a week older than the newest one seen is skipped for good; deliveries may be late.
              .option("maxFileAge", "36500d"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    raw = reader.json(landing_dir)
    return raw.select(*body.fieldNames(), file_base_name("_metadata.file_name").alias("site"))


def _run(writer: DataStreamWriter, available_now: bool, processing_time: str | None) -> DataStreamWriter:
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time) if processing_time else writer


def start_event_landing(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, max_files_per_trigger: int | None = None,
                        processing_time: str | None = None, tz: str = LOCAL_TZ) -> StreamingQuery:
    """Append arriving export rows to the day-partitioned event store.

    Each batch writes its own ``delivery`` folders and overwrites them if it is tried again, so rows land exactly
    once.  The store has the layout of ``sources.events``: any day can be rewritten between runs.
    """
    rows = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    out = rows.select(*PAGE_EVENT_COLUMNS).withColumn("export_day", export_day("site", tz))
    source = hashlib.sha256(checkpoint_dir.rstrip("/").encode()).hexdigest()[:12]

    def write(batch: DataFrame, number: int) -> None:
        write_delivery(batch, table_dir, f"{source}-{number}")

    return _run(out.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir),
                available_now, processing_time).start()


def start_page_signals(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Append the URL signal rows (product of matches) of arriving page loads."""
    rows = read_landing_stream(spark, landing_dir, max_files_per_trigger)
    out = signal_rows(rows, "product").select(*SIGNAL_COLUMNS)
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    return _run(writer, available_now, processing_time).start(sink_dir)


def read_event_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Landed rows of the event store."""
    return read_event_store(spark, table_dir)


def read_signal_table(spark: SparkSession, sink_dir: str) -> DataFrame:
    return spark.read.schema(SIGNAL_SCHEMA).parquet(sink_dir).select(*SIGNAL_COLUMNS)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query to drain its input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

