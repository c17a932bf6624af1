"""Exact top-k search by inner product with a pivot-distance index.

Adding one coordinate to every stored vector, so that all get the same length,
turns the largest inner product into the smallest distance.  Vectors are keyed
by their nearest pivot and their distance from it, and stored in that order as
blocks.  A query first meets the block it would lie in itself, which gives it a
score to beat.  From there it expands ring by ring around each pivot: by the
triangle inequality no vector in a ring can be closer to the query than the
difference of their distances from the pivot, and rings that can't beat the
score are never visited.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from attainlens.llm.common import materialised

#: Rings around each pivot.
RINGS = 64
#: Slack for rounding in distances, relative to the largest squared length.
SLACK = 1e-9


def grid_vectors(rows: DataFrame, id_col: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``id`` and ``v``: each component x as floor(scale * x).

    Rows are left out if the id or vector is null or a component is null or not finite.  A repeated id
    stands for one vector, the greatest.
    """
    x = F.transform(vector, lambda c: c.cast("double"))
    return (rows.select(F.col(id_col).alias("id"), x.alias("x")).where("id is not null and x is not null").where(
        F.forall("x", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False))))
        .select("id", F.transform("x", lambda c: F.floor(c * scale).cast("long")).alias("v"))
        .groupBy("id").agg(F.max("v").alias("v")))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:  # everything that ties with the k-th stays
        near = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]


class Pivots:
    """Pivot vectors in the space with the added coordinate."""

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = longest  # the largest squared length
        self.points = self._lifted(vectors)
        self.width = 2 * np.sqrt(longest) / RINGS * (1 + 1e-12) or 1.0

    def _lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.maximum(self.longest - (vectors * vectors).sum(1), 0)
        return np.concatenate([vectors, np.sqrt(rest)[:, None]], 1)

    def distances(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Distances of stored vectors, or of queries (whose added coordinate is 0), from every pivot."""
        at = np.pad(vectors, ((0, 0), (0, 1))) if query else self._lifted(vectors)
        square = (at * at).sum(1)[:, None] + (self.points * self.points).sum(1) - 2 * at @ self.points.T
        return np.sqrt(np.maximum(square, 0))

    def reachable(self, queries: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Which rings (query, pivot, ring) may hold a vector that scores at least ``score``."""
        away = self.distances(queries, query=True)[:, :, None]
        inner = np.arange(RINGS) * self.width
        gap = np.maximum(np.maximum(inner - away, away - inner - self.width), 0)
        highest = ((queries * queries).sum(1)[:, None, None] + self.longest - gap * gap) / 2
        return highest + SLACK * self.longest + 1e-3 >= score[:, None, None]


def top_k(vectors: DataFrame, is_query, k: int = 10, pivots: int = 32, block: int = 4096,
          group: int = 256) -> DataFrame:
    """For each row of ``vectors`` (``id``, ``v``: whole numbers) where ``is_query`` holds, its ``k`` best others.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.  Ties go to the smaller id.  Shorter vectors count as
    padded with zeros.  Sums must stay below 2**53, where doubles are exact.  Pivots are a sample of at most
    ``pivots`` vectors; any choice gives the same result.
    """
    spark = vectors.sparkSession
    vectors = materialised(vectors.withColumn("is_query", is_query))
    size, longest = vectors.agg(F.max(F.size("v")), F.max(F.aggregate(
        "v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))).first()
    size, longest = size or 0, longest or 0.0

    def matrix(column) -> np.ndarray:
        out = np.zeros((len(column), size))
        for i, v in enumerate(column):
            out[i, :len(v)] = v
        return out

    sample = [r.v for r in vectors.orderBy(F.xxhash64("id"), "id").limit(pivots).select("v").collect()]
    index = spark.sparkContext.broadcast(Pivots(matrix(sample) if sample else np.zeros((1, size)), longest))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            away = index.value.distances(matrix(rows["v"]))
            pivot = away.argmin(1)
            yield rows.assign(pivot=pivot.astype("int32"), away=away[np.arange(len(rows)), pivot])

    ordered = (vectors.mapInPandas(keyed, "id long, v array<long>, is_query boolean, pivot int, away double")
               .repartitionByRange("pivot", "away", "id").sortWithinPartitions("pivot", "away", "id"))

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Packs neighbours into blocks of one ring, and gives the queries among them a score to beat."""
        for rows in batches:
            ring = np.minimum(rows["away"].to_numpy() // index.value.width, RINGS - 1).astype(int)
            cell = rows["pivot"].to_numpy() * RINGS + ring
            everyone, ids = matrix(rows["v"]), rows["id"].to_numpy()
            for start, end in runs(cell, block):
                part, own = everyone[start:end], ids[start:end]
                yield pd.DataFrame({"cell": [int(cell[start])], "ids": [own.astype("<i8").tobytes()],
                                    "data": [part.astype("<f8").tobytes()], "is_query": [False], "beat": [b""]})
            asking = np.flatnonzero(rows["is_query"].to_numpy())
            for part in np.array_split(asking, -(-len(asking) // group) if len(asking) else 1):
                if len(part):
                    scores = everyone[part] @ everyone.T
                    scores[np.arange(len(part)), part] = -np.inf
                    enough = np.partition(scores, -k, 1)[:, -k] if len(ids) > k else np.full(len(part), -np.inf)
                    yield pd.DataFrame({"cell": [-1], "ids": [ids[part].astype("<i8").tobytes()],
                                        "data": [everyone[part].astype("<f8").tobytes()], "is_query": [True],
                                        "beat": [enough.tobytes()]})

    packed = materialised(ordered.mapInPandas(
        blocks, "cell int, ids binary, data binary, is_query boolean, beat binary"))

    def rings_to_visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for ids, data, beat in zip(rows["ids"], rows["data"], rows["beat"]):
                queries = np.frombuffer(data).reshape(-1, size)
                visits = index.value.reachable(queries, np.frombuffer(beat)).reshape(len(queries), -1)
                for cell in np.flatnonzero(visits.any(0)).tolist():
                    some = visits[:, cell]
                    yield pd.DataFrame({"cell": [cell], "query_ids": [np.frombuffer(ids, "<i8")[some].tobytes()],
                                        "queries": [queries[some].tobytes()],
                                        "beat": [np.frombuffer(beat)[some].tobytes()]})

    visits = packed.where("is_query").select("ids", "data", "beat").mapInPandas(
        rings_to_visit, "cell int, query_ids binary, queries binary, beat binary")
    meetings = packed.where("not is_query").select("cell", "ids", "data").join(visits, "cell")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for ids, data, asking, queries, beat in zip(rows["ids"], rows["data"], rows["query_ids"], rows["queries"],
                                                        rows["beat"]):
                ids, beat = np.frombuffer(ids, "<i8"), np.frombuffer(beat)
                scores = np.frombuffer(queries).reshape(-1, size) @ np.frombuffer(data).reshape(-1, size).T
                found = []
                for i, query in enumerate(np.frombuffer(asking, "<i8").tolist()):
                    fit = np.flatnonzero((scores[i] >= beat[i]) & (ids != query))
                    top = fit[best(scores[i, fit], ids[fit], k)] if len(fit) else fit
                    found.append(pd.DataFrame({"query_id": query, "id": ids[top],
                                               "score": scores[i, top].astype("int64")}))
                yield pd.concat(found)

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (meetings.select("ids", "data", "query_ids", "queries", "beat")
            .mapInPandas(compare, "query_id long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def runs(keys: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Bounds of the stretches of equal keys, cut to at most ``most`` rows."""
    edges = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
    return [(at, min(at + most, b)) for a, b in zip(edges, edges[1:]) for at in range(a, b, most)]
