"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attainlens.llm.common import materialised, sorted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns ``node`` and ``root``.

    ``edges`` has two columns of one orderable type, in any direction; repeats and loops do no harm.
    Edges are turned towards small nodes again and again until each component is a star: first every
    larger neighbour of a node is linked to the node's smallest neighbour, then every smaller one.  Only
    minima are kept per node, so a node with very many neighbours is never gathered in one place.
    """
    a, b = edges.columns
    now = materialised(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    mark = _mark(now)
    while mark[0]:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = (sorted_join(both, least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (sorted_join(large, least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least).distinct())
        now = materialised(small)
        before, mark = mark, _mark(now)
        if mark == before:
            break
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _mark(edges: DataFrame) -> tuple:
    """Number of edges and a digest of them, to see when they stop changing."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"),
                           F.expr("bit_xor(xxhash64(b, a, 1))")).first())
