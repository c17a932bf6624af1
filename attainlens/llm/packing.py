"""Packing documents into sequences of fixed capacity with a configuration linear program.

Only lengths matter for packing, and there are at most ``capacity`` of them, so
the plan is made from their histogram, whatever the number of documents.  A
configuration says how many pieces of each length fill one sequence.  The
linear program asks for the fewest sequences that hold all pieces; it is solved
by multiplicative weights: each length has a price, a knapsack dynamic program
finds the configuration worth most, and the lengths that it serves get cheaper.
Its uses of configurations are rounded to whole sequences; best fit places the
last few pieces.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from attainlens.llm.bpe import loaded
from attainlens.llm.common import materialised

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


def token_pieces(spark, text: Column, tokenizer_file: str, capacity: int, end_id: int) -> Column:
    """Encode each text, add ``end_id``, and cut what is longer than ``capacity``: an array of pieces."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf(PIECES)
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe, cache = loaded(definition.value, "bytes")
        end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for texts in batches:
            rows = []
            for parts in bpe.encode_texts(texts.tolist(), cache, lambda ids: ids.tobytes()):
                data = b"".join(parts) + end
                rows.append([{"piece": i, "start": at // 4, "length": len(data[at:at + width]) // 4,
                              "ids_crc32": zlib.crc32(data[at:at + width])}
                             for i, at in enumerate(range(0, len(data), width))])
            yield pd.Series(rows)

    return cut(text)


def dearest_of_each_stretch(prices: np.ndarray, stretches: int) -> np.ndarray:
    """Cut the lengths into stretches of neighbours and take the highest price of each: candidates long and short."""
    return np.array([int(part[prices[part].argmax()])
                     for part in np.array_split(np.arange(len(prices)), min(stretches, len(prices)))])


def best_configuration(lengths: np.ndarray, counts: np.ndarray, prices: np.ndarray, capacity: int,
                       stretches: int = 48) -> tuple[tuple[int, int], ...]:
    """The pieces of the sequence worth most, as pairs of a length's index and how many pieces it takes.

    ``prices`` are per token.  A knapsack over the capacity, in which no length is taken more often than it occurs;
    copies come in bundles of 1, 2, 4 and so on.
    """
    best, bundles = np.zeros(capacity + 1), []
    for i in dearest_of_each_stretch(prices, stretches)[::-1].tolist():
        left, copies = min(int(counts[i]), capacity // int(lengths[i])), 1
        while left:
            copies = min(copies, left)
            size = copies * int(lengths[i])
            value = best[:-size] + size * prices[i]
            better = value > best[size:] + 1e-9
            best[size:][better] = value[better]
            bundles.append((i, copies, size, better))
            left, copies = left - copies, 2 * copies
    taken, room = {}, capacity
    for i, copies, size, better in reversed(bundles):
        if room >= size and better[room - size]:
            taken[i] = taken.get(i, 0) + copies
            room -= size
    return tuple(taken.items())


def solve(lengths: np.ndarray, counts: np.ndarray, capacity: int, steepness: float = 30.0) -> list[tuple[float, np.ndarray, np.ndarray]]:
    """The linear program's answer: how many sequences use each configuration, its lengths' indices and their copies.

    In each round the configuration worth most serves a step of the scarcest of its lengths, and a length's price falls
    exponentially with the share of it that has been served.  The rounds end when every length is served in full; as
    others are served more than that by then, all uses are scaled down to the tokens there are.  Steps are finer with
    fewer lengths, which each matter more, so that the number of rounds stays about the same.
    """
    step = min(0.5, max(0.02, len(lengths) / 5000))
    share, uses = np.zeros(len(lengths)), {}
    while share.min() < 1:
        taken = best_configuration(lengths, counts, np.exp(-steepness * (share - share.min())), capacity)
        at, copies = np.array(taken).T
        amount = step * (counts[at] / copies).min()
        share[at] += amount * copies / counts[at]
        uses[taken] = uses.get(taken, 0) + amount
    scale = (counts * lengths).sum() / (share * counts * lengths).sum()
    return [(amount * scale, *np.array(taken).T) for taken, amount in uses.items()]


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int,
                   rest: float = 0.02) -> Iterator[tuple[int, np.ndarray]]:
    """Configurations and how many sequences use each, so that every piece is placed exactly once.

    ``lengths`` ascend and are at most ``capacity``; ``counts`` are positive.  The linear program's uses are rounded
    down, then up as far as pieces are left.  It is solved again for the pieces that this leaves, until they hold no
    more than the share ``rest`` of all tokens; best fit places these.  The work depends on the number of lengths, not
    on that of pieces.
    """
    left, few = counts.copy(), rest * (counts * lengths).sum()
    while (left * lengths).sum() > few:
        now = np.flatnonzero(left)
        found = solve(lengths[now], left[now], capacity)
        found.sort(key=lambda f: -int((lengths[now[f[1]]] * f[2]).sum()))  # fullest first
        used = [0] * len(found)
        for rounded in (math.floor, math.ceil):
            for k, (amount, at, copies) in enumerate(found):
                times = min(rounded(amount) - used[k], int((left[now[at]] // copies).min()))
                if times > 0:
                    taken = np.zeros(len(lengths), np.int64)
                    taken[now[at]] = copies
                    left -= times * taken
                    used[k] += times
                    yield times, taken
    yield from best_fit(lengths, left, capacity)


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Iterator[tuple[int, np.ndarray]]:
    """Fill sequences one kind at a time: the longest piece left, then always the longest that still fits.

    As many equal sequences are made at once as the counts allow, so the work depends on the number of lengths.
    """
    left = counts.copy()
    while left.any():
        taken, room = np.zeros(len(lengths), np.int64), capacity
        at = int(np.flatnonzero(left)[-1])
        while at >= 0:
            n = min(int(left[at] - taken[at]), room // int(lengths[at]))
            taken[at] += n
            room -= n * int(lengths[at])
            fitting = np.flatnonzero((left > taken)[:min(at, np.searchsorted(lengths, room, "right"))])
            at = int(fitting[-1]) if len(fitting) else -1
        used = taken > 0
        times = int((left[used] // taken[used]).min())
        yield times, taken
        left -= times * taken


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1) -> DataFrame:
    """Pack whole documents into sequences: one row per piece.

    Columns: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or
    empty text is one piece that holds the end token.  Repeated rows and null ids are packed like any other.
    Other columns of ``docs`` are ignored.  The driver sees the histogram of lengths only.
    """
    spark = docs.sparkSession
    slots = int(spark.conf.get("spark.sql.shuffle.partitions")) * 4
    pieces = materialised(
        docs.select("doc_id", token_pieces(spark, F.col("text"), tokenizer_file, capacity, end_id).alias("p"))
        # each text has a piece; inline() would bring a filter for non-empty arrays that encodes every text twice
        .select("doc_id", F.inline_outer("p"))
        .withColumn("slot", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slots)).cast("int")))
    counts = pieces.groupBy("length", "slot").agg(F.count("*").alias("n"))
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").toPandas()
    lengths, totals = histogram["length"].to_numpy(np.int64), histogram["n"].to_numpy(np.int64)

    runs, sequence, used = [], 0, np.zeros(len(lengths), np.int64)
    for times, taken in configurations(lengths, totals, capacity):
        offset = 0
        for i in np.flatnonzero(taken).tolist():
            each = int(taken[i])
            runs.append((int(lengths[i]), int(used[i]), int(used[i]) + times * each, each, sequence, offset))
            used[i] += times * each
            offset += each * int(lengths[i])
        sequence += times
    # of each length, pieces number low to high - 1 go to consecutive sequences from `first`, `each` to a sequence
    plan = (spark.createDataFrame(runs, "length long, low long, high long, each long, first long, base long")
            .groupBy("length").agg(F.collect_list(F.struct("low", "high", "each", "first", "base")).alias("runs")))

    earlier = Window.partitionBy("length").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "slot", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "slot").orderBy("doc_id", "piece", "ids_crc32")
    numbered = (pieces.withColumn("own", F.row_number().over(inside) - 1).join(before, ["length", "slot"])
                .withColumn("number", F.col("own") + F.col("before")))
    run = F.filter("runs", lambda r: (F.col("number") >= r.low) & (F.col("number") < r.high))[0]
    # one row for each length, so at most `capacity` rows
    return (numbered.join(F.broadcast(plan), "length").withColumn("run", run)
            .withColumn("k", F.col("number") - F.col("run.low"))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("run.first") + F.floor(F.col("k") / F.col("run.each"))).alias("sequence_id"),
                    (F.col("run.base") + F.col("k") % F.col("run.each") * F.col("length")).alias("offset")))
