"""Course-database tables read over JDBC in parallel id ranges.

Each table is split on a numeric column (by default its first column) into
``num_partitions`` ranges between that column's minimum and maximum, which
are fetched first with one aggregate the database computes.
Filters and column selections made later are pushed into the generated
SQL, so the database sends only what the job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.sources.tables import COURSE_TABLES

# The first column of each course table, used to split reads into ranges.
FIRST_COLUMNS = {
    "semesters": "id", "classes": "id", "course_outcomes": "id", "activities": "id",
    "criterias": "id", "cri_levels": "id", "activity_submissions": "id",
    "act_sub_points": "user_id",
}


def _reader(spark: SparkSession, url: str, properties: dict | None):
    r = spark.read.format("jdbc").option("url", url).option("preferTimestampNTZ", True)
    for k, v in (properties or {}).items():
        r = r.option(k, v)
    return r


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    num_partitions: int = 8, properties: dict | None = None,
                    fetch_size: int = 10_000, push_filters: bool = True) -> DataFrame:
    """One table read as ``num_partitions`` parallel range queries.

    ``push_filters=False`` keeps later filters in Spark, for databases that
    cannot compare the column types Spark created (Derby's CLOB text).
    """
    # MIN/MAX are pushed down, so the database computes them and the
    # dialect quotes the column name.
    bounds = (_reader(spark, url, properties).option("dbtable", table)
              .option("pushDownAggregate", True).load()
              .agg(F.min(partition_column).alias("lo"), F.max(partition_column).alias("hi"))
              .collect()[0])
    r = (_reader(spark, url, properties).option("dbtable", table).option("fetchsize", fetch_size)
         .option("pushDownPredicate", push_filters))
    if bounds["lo"] is None:
        return r.load()
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    parts = max(1, min(int(num_partitions), hi - lo + 1))
    return (r.option("partitionColumn", partition_column).option("lowerBound", lo)
            .option("upperBound", hi + 1).option("numPartitions", parts).load())


def read_course_tables(spark: SparkSession, url: str, num_partitions: int = 8,
                       properties: dict | None = None, push_filters: bool = True) -> dict[str, DataFrame]:
    """The eight course-database tables, each split on its first column."""
    return {name: read_jdbc_table(spark, url, name, FIRST_COLUMNS[name], num_partitions, properties,
                                  push_filters=push_filters)
            for name in COURSE_TABLES}


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     mode: str = "overwrite", batch_size: int = 10_000) -> None:
    """Bulk-load a DataFrame into a database table (parallel batched inserts)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode(mode)
    for k, v in (properties or {}).items():
        w = w.option(k, v)
    w.save()
