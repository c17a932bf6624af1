"""Source divergence against a plain computation over all terms, pairs and documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from attainlens.llm import divergence
from .conftest import documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows, min_documents=3, top_terms=200):
    """``rows`` are (text, lang, source)."""
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        text, lang, source = text or "", lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text)]
        groups[lang].add(source)
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
    found = set()
    for lang, sources in groups.items():
        kept = [t for t, n in seen[lang].items() if n >= min_documents]
        whole = Counter()
        for s in sources:
            whole.update({t: counts[lang, s][t] for t in kept})

        def share(uses):
            total = sum(uses[t] for t in kept)
            return {t: 1 + 10 ** 9 * (uses[t] + 1) // (total + len(kept)) for t in kept}

        q = share(whole)
        p = {s: share(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in sources if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                items.sort(key=lambda x: (-x[0], x[1].encode()))
                found |= {(lang, s, part, item, value, i) for i, (value, item) in enumerate(items[:limit], 1)}
    return found


def _check(spark, rows, **limits):
    table = spark.createDataFrame([(i, *r, 0, "x") for i, r in enumerate(rows)],
                                  "doc_id long, text string, lang string, source string, value long, term string")
    result = divergence.source_divergence(table.repartition(3), **limits).collect()
    assert len(result) == len(set(result)) and {tuple(r) for r in result} == brute_force(rows, **limits)
    return result


def test_matches_a_plain_computation(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang", "source").collect()
    assert _check(spark, [tuple(r) for r in docs])


def test_odd_rows_and_ties(spark, monkeypatch):
    monkeypatch.setattr(divergence, "BYTES_AT_ONCE", 16)
    tied = " ".join(f"t{chr(97 + i)}" for i in range(26))
    rows = ([(None, "en", "a"), ("", "en", None), ("12 --", None, None), ("alone", "xx", "a"), ("alone", "xx", "b")]
            + [(tied + " Été ÉTÉ don't", "en", "a")] * 3 + [(tied, "en", "b"), ("x" * 100 + " tail", "en", "b")] * 3
            + [("中文 \U0001f642 ﬁ Z z", "de", s) for s in ("a", "a", "b", "c")])
    result = _check(spark, rows, top_terms=5)
    assert {(r.lang, r.source, r.item, r.value) for r in result if r.lang == "xx"} == {("xx", "a", "b", 0), ("xx", "b", "a", 0)}


def test_counts_handed_on_early_add_up(spark, monkeypatch):
    def small(batches):
        divergence.COUNTS_AT_ONCE = 3
        return count(batches)
    count = divergence._count_terms
    monkeypatch.setattr(divergence, "_count_terms", small)
    _check(spark, [(f"one two w{i % 4} w{i % 3}", "en", "ab"[i % 2]) for i in range(40)])


def test_large_counts_stay_exact(spark):
    big = 10 ** 12
    row = spark.sql(f"select {big}L n, {3 * big}L total, 7L terms").select(
        divergence._share(*[divergence.F.col(c) for c in ("n", "total", "terms")]).alias("p")).first()
    assert row.p == 1 + 10 ** 9 * (big + 1) // (3 * big + 7)


def test_empty_table(spark):
    assert divergence.source_divergence(documents(spark, [])).count() == 0


@pytest.fixture(scope="module")
def sf001():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
