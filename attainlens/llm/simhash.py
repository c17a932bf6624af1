"""Near-duplicate documents by SimHash, linked with pigeonring filtering.

A fingerprint has 64 bits, cut into a ring of five segments.  If two
fingerprints differ in at most four bits, then some segment starts a chain in
which the first *k* segments differ in at most ``4 k / 5`` bits, for every *k*
from 1 to 5: the first segment is equal, the first two differ in one bit at
most, and so on.  Fingerprints therefore meet on an equal segment followed by
one with at most one flipped bit, the rest of the chain prunes what meets by
chance, and only what is left has all its bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainlens.llm.common import materialised, sorted_join
from attainlens.llm.components import connected_components

#: (lowest bit, width) of the ring's segments.
RING = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint_of(text: str | None, shingle_words: int = 4) -> int:
    """The signed 64-bit SimHash of a text; 0 if it has no word.

    Words are runs of non-white ASCII, A-Z in lower case.  Shingles count as often as they occur; a text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:len(words) - k]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[k - 1:] - 1).tolist())], "<u8")
    bits = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of whole texts as a long."""

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint_of(t, shingle_words) for t in texts], dtype="int64")

    return simhash(text)


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs of different fingerprints at most ``max_bits`` (up to 4) bits apart; may repeat.

    ``prints`` holds each fingerprint once, in a column ``fp``.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the ring of five segments serves distances from 0 to 4 bits")
    part = [F.shiftrightunsigned("fp", low).bitwiseAND((1 << width) - 1) for low, width in RING]
    key = [(F.lit(i).cast("long") * (1 << 26)) + part[i] * (1 << 13) + part[(i + 1) % 5] for i in range(5)]
    flips = [F.lit(0).cast("long"), *(F.lit(1 << b).cast("long") for b in range(13))]
    stored = prints.select("fp", F.explode(F.array(*key)).alias("key"))
    asked = (prints.select(F.col("fp").alias("other"), F.explode(F.array(*key)).alias("key"))
             .select("other", F.explode(F.transform(F.array(*flips), lambda f: F.col("key").bitwiseXOR(f))).alias("key")))
    apart = F.col("fp").bitwiseXOR(F.col("other"))
    differing = [F.bit_count(F.shiftrightunsigned(apart, low).bitwiseAND((1 << width) - 1)) for low, width in RING]
    start = F.shiftright("key", 26)
    chain = F.lit(False)
    for i in range(5):
        fits, total = start == i, F.lit(0)
        for length in range(1, 5):
            total = total + differing[(i + length - 1) % 5]
            fits = fits & (total * 5 <= max_bits * length)
        chain = chain | fits
    return (sorted_join(stored, asked, "key").where("fp < other").where(chain)
            .where(F.bit_count(apart) <= max_bits).select("fp", "other"))


def _rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add ``root``, the smallest fingerprint that each ``fp`` is linked to."""
    roots = connected_components(links(prints.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    return sorted_join(prints, roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``fp`` (a long) and ``component_id``, the smallest id it is linked to.

    Equal fingerprints are linked, and so are those at most ``max_bits`` apart, directly or through others.
    Null and empty texts have fingerprint 0 and are linked like any other.  Rows with a null id take part and
    get their component's smallest id; a component without any id gets null.  Repeated rows stay repeated.
    """
    rows = materialised(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp")))
    rooted = _rooted(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), max_bits)
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    component = sorted_join(rooted, smallest, "root").select("fp", "component_id")
    return sorted_join(rows, component, "fp").select("doc_id", "fp", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each group of linked fingerprints: that with the smallest id.

    Rows are told apart by id and text, so ids may be null or stand on several texts; null ids come last.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", F.coalesce("text", F.lit(""))))
    rows = materialised(keyed.select("doc_id", "_row", fingerprint(F.col("text"), shingle_words).alias("fp")))
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    rooted = _rooted(rows.groupBy("fp").agg(F.min(order).alias("first")), max_bits)
    first = rooted.groupBy("root").agg(F.min("first").alias("first")).select("first._row")
    return sorted_join(keyed, first, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).drop("_row")
