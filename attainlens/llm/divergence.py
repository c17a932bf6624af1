"""Source divergence: which sources of a language use other words than the language as a whole, and than each other.

A term is a run of ASCII letters and other non-ASCII characters, compared in lower case as far as A-Z goes.  All
probabilities are whole billionths and every division rounds down, so results are exact and the same on every run.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from attainlens.llm.common import materialised

#: Lower-cases A-Z and turns every other ASCII character that isn't a letter into a blank.
_TERM_BYTES = bytes(c | 32 if chr(c).isalpha() and c < 128 else c if c >= 128 else 32 for c in range(256))
#: A task hands its counts on when it holds this many, and splits texts of more bytes than this.
COUNTS_AT_ONCE = 500_000
BYTES_AT_ONCE = 1 << 20

_COUNTS = "lang string, source string, term string, n bigint, documents bigint"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in lists of bounded length."""
    start = 0
    while start < len(text):
        end = start + BYTES_AT_ONCE
        piece = text[start:end].translate(_TERM_BYTES)
        if end < len(text):  # the last term may go on in the next piece
            cut = piece.rfind(b" ") + 1
            if not cut:  # one very long term
                rest = text[start:].translate(_TERM_BYTES)
                cut = rest.find(b" ") + 1 or len(rest)
                piece = rest
            piece, end = piece[:cut], start + cut
        yield piece.split()
        start = end


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per group, summed up within the task as far as memory allows; a group also gets a row without a term."""
    uses: dict[tuple, Counter] = {}
    documents: dict[tuple, Counter] = {}

    def hand_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), counts in uses.items():
            terms = list(counts)
            seen = documents[lang, source]
            columns = [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                       pa.array(terms, pa.binary()).cast(pa.string()), pa.array(counts.values(), pa.int64()),
                       pa.array([seen[t] for t in terms], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "n", "documents"])
            yield pa.RecordBatch.from_arrays([pa.array([v], c.type) for v, c in zip((lang, source, None, 0, 0), columns)],
                                             ["lang", "source", "term", "n", "documents"])
        uses.clear()
        documents.clear()

    held = 0
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            counts = uses.setdefault((lang, source), Counter())
            held -= len(counts)
            distinct: set[bytes] = set()
            for terms in _terms(text.as_py()):
                counts.update(terms)
                distinct.update(terms)
            documents.setdefault((lang, source), Counter()).update(distinct)
            held += len(counts)
            if held > COUNTS_AT_ONCE:
                yield from hand_on()
                held = 0
    yield from hand_on()


def kept_terms(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """The groups of ``docs`` (``lang``, ``source``), and the terms in at least ``min_documents`` documents of a language.

    A term's row has ``lang``, ``term``, ``lang_n`` and ``counts``, one (``source``, ``n``) for each source that uses it.
    """
    columns = [F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")]
    counted = docs.select(*columns).mapInArrow(_count_terms, _COUNTS).repartition("lang", "term")
    # All of these are grouped where they are: rows of one language and term already lie together.
    per_source = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    per_term = materialised(
        per_source.groupBy("lang", "term").agg(
            F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"),
            F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
        .where(F.col("term").isNull() | (F.col("documents") >= min_documents)))
    groups = per_term.where("term is null").select("lang", F.explode("counts.source").alias("source"))
    return groups, per_term.where("term is not null").drop("documents")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed probability in billionths."""
    billion = F.lit(10 ** 9).cast("decimal(19,0)")
    return F.call_function("div", billion * (n + 1), total + terms) + 1


def _divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Rank, for each source of a language, the other sources by divergence and the terms it overuses.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part ``pair`` the items are the
    language's other sources, all of them; in part ``term``, up to ``top_terms`` terms more likely in the source than
    in the language.  Ties go by the item's UTF-8 order.

    Null texts, languages and sources count as empty.  A source without terms still has its pairs; a language without
    kept terms has pairs of value 0.  Repeated rows count as documents of their own, other columns are ignored, and an
    empty table gives an empty result.  Pairs of sources are the result, so their number has to be bearable.
    """
    groups, terms = kept_terms(docs, min_documents)
    uses = terms.select("lang", "term", "lang_n", F.explode("counts").alias("c")).select("lang", "term", "lang_n", "c.*")
    totals = groups.join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    vocabulary = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sources = materialised(totals.join(vocabulary, "lang", "left").fillna(0))  # one row for each source of a language

    return (_ranked(_pair_values(sources, terms), "pair")
            .unionByName(_ranked(_term_values(sources, uses, top_terms), "term").where(F.col("rank") <= top_terms)))


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), F.asc("item"))
    return (values.withColumn("rank", F.row_number().over(order))
            .select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank"))


def _pair_values(sources: DataFrame, terms: DataFrame) -> DataFrame:
    """The divergence of each source from each other one, over all terms.

    Terms with equal counts in every source share a cell, so each cell is worked out once and weighted.
    """
    cells = terms.groupBy("lang", "counts").agg(F.count("*").alias("times"))
    members = sources.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "total"))).alias("members"),
                                          F.first("terms").alias("terms"))
    known = F.map_from_entries("counts")
    shares = F.transform("members", lambda m: F.struct(m.source.alias("source"), _share(
        F.coalesce(F.try_element_at(known, m.source), F.lit(0)), m.total, F.col("terms")).alias("p")))
    values = (cells.join(members, "lang").select("lang", "times", shares.alias("shares"))
              .select("lang", "times", "shares", F.explode("shares").alias("a"))
              .select("lang", "times", "a", F.explode("shares").alias("b")).where("a.source != b.source")
              .groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item"))
              .agg(F.sum(_divergence(F.col("a.p"), F.col("b.p")) * F.col("times")).alias("value")))
    pairs = sources.select("lang", "source").join(sources.select("lang", F.col("source").alias("item")), "lang")
    return (pairs.where("source != item").join(values, ["lang", "source", "item"], "left")
            .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))


def _term_values(sources: DataFrame, uses: DataFrame, top_terms: int) -> DataFrame:
    """Terms that a source uses more than its language does, down to the value that holds rank ``top_terms``.

    Terms with equal counts in source and language share a cell.  Cells are ranked by how many terms lie in better
    ones, and only terms of the cells that can still be ranked are looked up.
    """
    cell = ["lang", "source", "n", "lang_n"]
    p = _share(F.col("n"), F.col("total"), F.col("terms"))
    q = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    cells = (uses.groupBy(*cell).agg(F.count("*").alias("times")).join(sources, ["lang", "source"])
             .select(*cell, "times", p.alias("p"), q.alias("q")).where("p > q")
             .withColumn("value", _divergence(F.col("p"), F.col("q"))))
    better = Window.partitionBy("lang", "source").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    values = (cells.groupBy("lang", "source", "value").agg(F.sum("times").alias("times"))
              .withColumn("better", F.coalesce(F.sum("times").over(better), F.lit(0))).where(F.col("better") < top_terms))
    chosen = cells.join(values.select("lang", "source", "value"), ["lang", "source", "value"])
    return uses.join(chosen.select(*cell, "value"), cell).select("lang", "source", F.col("term").alias("item"), "value")
