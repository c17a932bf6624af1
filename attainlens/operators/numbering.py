"""Exact row numbering within groups that stays balanced under skew.

``row_number().over(Window.partitionBy(keys))`` sends every row of a group to
one task, so a group holding a third of the data would run in a single task.
``positions_in_order`` instead range-partitions on (keys, order): a large
group is split across several partitions, each numbered locally, and the
count of the group's rows in earlier partitions is added as an offset.

Only the first and last group of each partition can span a partition
boundary, so the offset table has at most one row per partition and is
broadcast with that bound.  The range-partitioned rows are checkpointed to
the shared checkpoint folder before they are used twice, so a lost executor
cannot make the two uses disagree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainlens.session import checkpoint_root


def positions_in_order(df: DataFrame, keys: list[str], order: list[Column],
                       name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1..n within each ``keys`` group in ``order``.

    Rows equal in keys and order take consecutive positions in any order.
    With ``keys=[]`` the numbering is global.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    sort = [c.asc_nulls_first() for c in key_cols] + order
    group = F.struct(*key_cols) if keys else F.lit(0)

    ranged = (df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .withColumn("_grp", group)
              .checkpoint(eager=True))

    # Position inside the partition's run of the group.
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", "_grp").orderBy("_seq")))

    # First and last group of every partition, and the size of the last run.
    edges = ranged.groupBy("_pid").agg(F.min_by("_grp", "_seq").alias("_first"),
                                       F.max_by("_grp", "_seq").alias("_last"))
    tails = (ranged.join(F.broadcast(edges), "_pid")
             .where(F.col("_grp").eqNullSafe(F.col("_last")))
             .groupBy("_pid", "_last").agg(F.count(F.lit(1)).alias("_tail")))
    # What earlier partitions hold of each partition's first group: a running sum over at most two rows a partition.
    events = tails.select(F.col("_last").alias("_g"), "_pid", "_tail", F.lit(False).alias("_ask")).union(
        edges.select("_first", "_pid", F.lit(0).cast("bigint"), F.lit(True)))
    earlier = Window.partitionBy("_g").orderBy("_pid").rangeBetween(Window.unboundedPreceding, -1)
    offsets = (events.withColumn("_offset", F.coalesce(F.sum("_tail").over(earlier), F.lit(0))).where("_ask")
               .select("_pid", F.col("_g").alias("_first"), "_offset"))

    out = local.join(F.broadcast(offsets), "_pid")
    pos = F.col("_local") + F.when(F.col("_grp").eqNullSafe(F.col("_first")), F.col("_offset")).otherwise(0)
    return out.withColumn(name, pos.cast("bigint")).drop(
        "_pid", "_seq", "_grp", "_local", "_first", "_offset")


def running_totals(df: DataFrame, keys: list[str], order: str, columns: list[str],
                   partitions: int | None = None) -> DataFrame:
    """``df`` with each of ``columns`` summed over its ``keys`` group up to and including the row, in ``order``.

    ``order`` must differ within a group.  As above, a large group is split over several range partitions; what
    earlier ones hold is added from a table of at most one row per group and partition.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *keys, order).withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*keys, "_pid").agg(*[F.sum(c).alias(c) for c in columns])
               .select(*keys, "_pid", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns]))
    upto = Window.partitionBy(*keys, "_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select(*[F.sum(c).over(upto).alias(c) if c in columns else F.col(c) for c in ranged.columns])
    return local.join(offsets, [*keys, "_pid"]).select(
        *[(F.col(c) + F.col(f"_{c}")).alias(c) if c in columns else F.col(c) for c in df.columns])
