"""Parquet tables: the course database, the export and the stored state.

A tables folder holds one ``<name>.parquet`` per table.  Readers return
lazy DataFrames, so filters and column selections made later reach the
Parquet scan (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COURSE_TABLES = [
    "semesters", "classes", "course_outcomes", "activities", "criterias",
    "cri_levels", "activity_submissions", "act_sub_points",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class CourseTables:
    """The eight course-database tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str, frames: dict | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self._frames = dict(frames or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.tables_dir, name)
        return self._frames[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict) -> "CourseTables":
        """Use already-loaded DataFrames (for example read over JDBC)."""
        return cls(spark, "", frames)

    @classmethod
    def from_database(cls, spark: SparkSession, url: str, **options) -> "CourseTables":
        """Read the tables from the course database over JDBC; ``options`` as ``read_course_tables`` takes them."""
        from attainlens.sources.jdbc import read_course_tables
        return cls.from_frames(spark, read_course_tables(spark, url, **options))


def page_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "page_events")
