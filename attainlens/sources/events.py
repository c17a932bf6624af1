"""Readers and writers for the page-event export.

* ``read_events``: a folder of hourly JSON-lines files (plain or gzip), read
  with a declared schema; ``site`` is each file's base name.
* ``read_event_archives``: zip archives of hourly gzip JSON-lines members,
  read member by member on the executors.
* ``write_event_store`` / ``replace_event_day`` / ``read_event_store``: the
  export landed as Parquet partitioned by local export day, so a daily job
  reads only its own day's directory.
* ``land_event_archives``: delivered archives landed in that store, each one
  replacing its own day.
"""

from __future__ import annotations

import gzip
import io
import zipfile
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from attainlens.functions.times import export_day
from attainlens.schemas import LOCAL_TZ, PAGE_EVENT_COLUMNS, PAGE_EVENT_SCHEMA
from attainlens.session import checkpoint_root, is_local_path, local_fs_path
from attainlens.sources.store import NO_DAY, hadoop_path

JSON_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]"
LINES_PER_BATCH = 20_000
#: Packed bytes that one task unpacks at most, unless a single member holds more.
UNPACK_TASK_BYTES = 64 << 20
#: Fewer packed bytes than this aren't worth another task, nor another file in the store.
SMALL_TASK_BYTES = 1 << 20


def without_site(schema: T.StructType) -> T.StructType:
    return T.StructType([f for f in schema.fields if f.name != "site"])


def file_base_name(col: Column | str = "_metadata.file_name") -> Column:
    """A file's base name, percent-decoded, without a trailing ``.gz``."""
    c = F.col(col) if isinstance(col, str) else col
    decoded = F.url_decode(F.replace(c, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, r"\.gz$", "")


def read_events(spark: SparkSession, path: str, schema: T.StructType = PAGE_EVENT_SCHEMA,
                time_format: str = JSON_TIME_FORMAT) -> DataFrame:
    """Read every JSON-lines file under ``path`` with a declared schema.

    Absent fields become null and unknown fields are ignored; gzip files are
    recognised by their ``.gz`` suffix.  ``site`` is the file's base name.
    """
    body = without_site(schema)
    df = (spark.read.schema(body)
          .option("timestampFormat", time_format)
          .option("timeZone", "UTC")
          .option("mode", "PERMISSIVE")
          .option("recursiveFileLookup", True)
          .json(path))
    return df.select(*body.fieldNames(), file_base_name().alias("site"))


_MEMBER_SCHEMA = "archive string, number int, member string, packed_bytes bigint"
_LINE_SCHEMA = "site string, line string"


def _open(path: str) -> BinaryIO:
    """A seekable file, of which only the parts asked for are read."""
    if is_local_path(path):
        return open(local_fs_path(path), "rb")
    from pyarrow.fs import FileSystem
    files, inner = FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return files.open_input_file(inner)


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The directory of each archive; its members are not read."""
    for batch in batches:
        for path in batch["path"]:
            with _open(path) as file, zipfile.ZipFile(file) as archive:
                rows = [(path, i, m.filename, m.compress_size)
                        for i, m in enumerate(archive.infolist()) if not m.is_dir()]
            yield pd.DataFrame(rows, columns=["archive", "number", "member", "packed_bytes"])


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Unpack members as a stream and emit their lines in bounded batches."""
    for batch in batches:
        for path, number, member in zip(batch["archive"], batch["number"], batch["member"]):
            site = member.rsplit("/", 1)[-1].removesuffix(".gz")
            with _open(path) as file, zipfile.ZipFile(file) as archive:
                raw = archive.open(archive.infolist()[number])
                stream = gzip.GzipFile(fileobj=raw) if member.endswith(".gz") else raw
                lines: list[str] = []
                for line in io.TextIOWrapper(stream, encoding="utf-8", newline="\n"):
                    line = line.rstrip("\r\n")
                    if line:
                        lines.append(line)
                    if len(lines) >= LINES_PER_BATCH:
                        yield pd.DataFrame({"site": site, "line": lines})
                        lines = []
                if lines:
                    yield pd.DataFrame({"site": site, "line": lines})


def _archive_files(spark: SparkSession, path: str, glob: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", glob)
            .option("recursiveFileLookup", True).load(path).select("path", "modificationTime"))


def _archive_members(archives: DataFrame) -> DataFrame:
    """One row for each hourly file in the archives named in ``path``; ``start`` counts the packed bytes before it."""
    checkpoint_root(archives.sparkSession)
    # One short row for each hourly file, so one window can lay them out.
    before = Window.orderBy("archive", "number").rowsBetween(Window.unboundedPreceding, -1)
    return (archives.select("path").mapInPandas(_list_members, _MEMBER_SCHEMA)
            .withColumn("start", F.coalesce(F.sum("packed_bytes").over(before), F.lit(0))).checkpoint())


def _spans(members: DataFrame, by: list[Column]) -> list[Row]:
    """Where each run of members begins, and how many packed bytes it has."""
    return members.groupBy(*by).agg(F.min("start").alias("start"), F.sum("packed_bytes").alias("size")).collect()


def _member_events(members: DataFrame, start: int, size: int, schema: T.StructType, time_format: str,
                   spread_lines: bool) -> DataFrame:
    """Typed events of the members; those from one span of packed bytes share a task."""
    partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    task_bytes = min(UNPACK_TASK_BYTES, max(SMALL_TASK_BYTES, -(-size // partitions)))
    if size > task_bytes:
        task = F.floor((F.col("start") - start) / task_bytes).cast("int")
        members = members.repartitionById(-(-size // task_bytes), task)
    else:
        members = members.coalesce(1)  # short rows in a single partition already, so nothing needs to move
    lines = members.mapInPandas(_member_lines, _LINE_SCHEMA)
    if spread_lines:
        lines = lines.repartition(partitions)
    body = without_site(schema)
    parsed = lines.select(
        F.from_json("line", body, {"timestampFormat": time_format, "timeZone": "UTC"}).alias("e"),
        "site")
    return parsed.select(*[F.col("e").getField(n).alias(n) for n in body.fieldNames()], "site")


def read_event_archives(spark: SparkSession, path: str, schema: T.StructType = PAGE_EVENT_SCHEMA,
                        time_format: str = JSON_TIME_FORMAT, glob: str = "*.zip",
                        spread_lines: bool = False) -> DataFrame:
    """Read zip archives of hourly gzip JSON-lines files into typed events.

    First the archives' directories are read, then each task seeks its own
    members and unpacks them as a stream, so an archive may be of any size and
    its members are unpacked side by side.  One gzip member can't be split: if
    single members are very large, ``spread_lines`` shares their lines out
    before they are parsed.  Executors open the archives themselves, through
    local paths or the file systems that pyarrow knows.
    """
    members = _archive_members(_archive_files(spark, path, glob))
    span = _spans(members, [])[0]
    return _member_events(members, span["start"] or 0, span["size"] or 0, schema, time_format, spread_lines)


#: Below each day, rows lie in a folder per delivery; a day written as a whole is one of this name.
REWRITE = "rewrite"
STORE_SCHEMA = T.StructType(PAGE_EVENT_SCHEMA.fields + [T.StructField("export_day", T.DateType())])


def write_event_store(events: DataFrame, store_dir: str, tz: str = LOCAL_TZ,
                      partitions: int | None = None) -> None:
    """Write the export partitioned by local export day (replacing the store).

    Rows are range-partitioned on (day, file, event) first, so each task
    writes a contiguous slice of days, and a busy day or even one very large
    hourly file is spread over several tasks instead of one.
    """
    spark = events.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = events.select(*PAGE_EVENT_COLUMNS).withColumn("export_day", export_day("site", tz))
    (out.repartitionByRange(n, "export_day", "site", "event_id")
     .withColumn("delivery", F.lit(REWRITE))
     .write.mode("overwrite").partitionBy("export_day", "delivery").parquet(store_dir))


#: Names, for each day rewritten, the deliveries that its rewrite stands for; readers pass over this folder.
COVERED = "_covered"


def _names(spark: SparkSession, pattern: str) -> list:
    path, fs = hadoop_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(path) or []]


def _cover_deliveries(spark: SparkSession, store_dir: str, day: str) -> None:
    """Note which deliveries a day holds before it is rewritten."""
    for folder in _names(spark, f"{day_partition_path(store_dir, day)}/delivery=*"):
        delivery = folder.getName().removeprefix("delivery=")
        if delivery != REWRITE:
            mark, fs = hadoop_path(spark, f"{store_dir.rstrip('/')}/{COVERED}/{day}/{delivery}")
            fs.create(mark, True).close()


def write_delivery(rows: DataFrame, store_dir: str, delivery: str) -> None:
    """Add rows that have their ``export_day`` to the store as one named delivery; the same delivery written again
    replaces itself and nothing else.  Days rewritten since they first took in this delivery are left as they are."""
    marks = _names(rows.sparkSession, f"{store_dir.rstrip('/')}/{COVERED}/*/{delivery}")
    if marks:
        day = F.coalesce(F.col("export_day").cast("string"), F.lit(NO_DAY))
        rows = rows.where(~day.isin([m.getParent().getName() for m in marks]))
    (rows.withColumn("delivery", F.lit(delivery)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("export_day", "delivery").parquet(store_dir))


def day_partition_path(store_dir: str, day: str) -> str:
    return f"{store_dir.rstrip('/')}/export_day={day}"


def replace_event_day(events: DataFrame, store_dir: str, day: str | None, tz: str = LOCAL_TZ) -> None:
    """Rewrite one day's partition with ``events`` (rows of other days are refused); None is that of rows without a day.

    The day's directory is overwritten as a whole, so an empty result clears
    the day instead of leaving old files behind.  A stream that landed part of
    the day goes on: new files are added, and a batch that it tries again is
    not, as the rewrite stands for it.
    """
    folder = day or NO_DAY
    _cover_deliveries(events.sparkSession, store_dir, folder)
    rows = (events.select(*PAGE_EVENT_COLUMNS)
            .withColumn("export_day", export_day("site", tz))
            .where(F.col("export_day").eqNullSafe(F.lit(day).cast("date")))
            .drop("export_day").withColumn("delivery", F.lit(REWRITE)))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("delivery").parquet(
        day_partition_path(store_dir, folder))


def read_event_store(spark: SparkSession, store_dir: str, day: str | None = None) -> DataFrame:
    """Read the day-partitioned store; with ``day`` only that partition is scanned."""
    df = spark.read.schema(STORE_SCHEMA).option("basePath", store_dir).parquet(store_dir)
    if day is not None:
        df = df.where(F.col("export_day") == F.lit(day).cast("date"))
    return df.select(*STORE_SCHEMA.fieldNames())


def land_event_archives(spark: SparkSession, path: str, store_dir: str, tz: str = LOCAL_TZ, glob: str = "*.zip",
                        at_once: int = 4) -> list[str]:
    """Land delivered zip archives in the day-partitioned store and return their days.

    An archive holds one local day, the date (``yyyy-MM-dd``) in its name, and replaces all that the store has of
    that day, however it got there; of two archives of one day the later file counts.  Each day is a job of its own,
    ``at_once`` of them at a time.  Landing again mends a day whose landing was cut short.  Raises, before anything
    is written, when an archive's name has no date.
    """
    def day_of(path: str) -> Column:
        return F.regexp_extract(path, r"(\d{4}-\d{2}-\d{2})[^/]*$", 1)

    newest = (_archive_files(spark, path, glob).groupBy(day_of("path"))
              .agg(F.max_by("path", F.struct("modificationTime", "path")).alias("path")))
    members = _archive_members(newest)
    days = _spans(members, [day_of("archive").alias("day")])  # one row for each day delivered
    if any(not d["day"] for d in days):
        raise ValueError(f"an archive in {path} has no date in its name")

    def land(one: Row) -> str:
        events = _member_events(members.where(day_of("archive") == one["day"]), one["start"], one["size"],
                                PAGE_EVENT_SCHEMA, JSON_TIME_FORMAT, False)
        replace_event_day(events, store_dir, one["day"], tz)
        return one["day"]

    with ThreadPoolExecutor(at_once) as pool:
        return sorted(pool.map(land, days))
