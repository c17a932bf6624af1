"""Near duplicates, components and exact search against brute force."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from attainlens.llm import queries
from attainlens.llm.components import connected_components
from attainlens.llm.exact_search import grid_vectors, top_k
from attainlens.llm.simhash import fingerprint_of, links, near_duplicates, without_near_duplicates

from .conftest import documents


def roots(nodes, pairs):
    """The smallest node that each node reaches, by union-find."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            n = up[n]
        return n

    for a, b in pairs:
        a, b = sorted((top(a), top(b)))
        up[b] = a
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_documents):
    for _, text, _ in odd_documents:
        assert fingerprint_of(text) % 2**64 == plain_fingerprint(text)


def test_links_lose_no_pair(spark):
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(6):
            x = base
            for b in rng.sample(range(64), rng.randint(0, 5)):
                x ^= 1 << b
            prints.add(x - 2**64 if x >= 2**63 else x)
    for bits in (4, 2, 0):
        want = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= bits}
        got = links(spark.createDataFrame([(p,) for p in prints], "fp long"), bits)
        assert {tuple(r) for r in got.collect()} == want


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    pairs = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 300)] + [(7, 7), (5, 4), (5, 4)]
    pairs += [(rng.randint(400, 600), rng.randint(400, 600)) for _ in range(120)]
    pairs = [p if rng.random() < 0.5 else p[::-1] for p in pairs]
    nodes = {n for a, b in pairs if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(pairs, "x long, y long")).collect()
    assert {r.node: r.root for r in got} == roots(nodes, [p for p in pairs if p[0] != p[1]])
    assert len(got) == len(nodes)
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0


def test_near_duplicates_on_odd_rows(spark, odd_documents):
    got = near_duplicates(documents(spark, odd_documents)).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(i) for i, _, _ in odd_documents)
    component = {r.doc_id: r.component_id for r in got}
    assert component[1] == component[2] == component[3] == 1
    assert component[4] == component[5] == component[None] == 4
    assert near_duplicates(documents(spark, [])).count() == 0


def test_near_duplicate_job_against_all_pairs(spark, sf01):
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    prints = {i: plain_fingerprint(t) for i, t in texts.items()}
    ids = sorted(prints)
    pairs = [(a, b) for k, a in enumerate(ids) for b in ids[k + 1:] if (prints[a] ^ prints[b]).bit_count() <= 4]
    want = roots(ids, pairs)
    rows = queries.near_duplicate_documents(spark, sf01).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {
        i: (f"{prints[i]:016x}", want[i]) for i in ids}


def brute_search(vectors, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    out = []
    for q in ids[ids % 100 == 0]:
        scores = matrix @ vectors[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != q][:k]
        out += [(int(q), n + 1, int(ids[i]), int(scores[i])) for n, i in enumerate(order)]
    return out


def test_search_job_against_all_pairs(spark, sf01):
    rows = spark.read.parquet(os.path.join(sf01, "embeddings.parquet")).collect()
    vectors = {r.vec_id: np.floor(1024 * np.array(r.embedding, float)).astype(int) for r in rows}
    got = sorted(tuple(r) for r in queries.nearest_vectors(spark, sf01).collect())
    assert got == brute_search(vectors, 10)


def test_search_with_ties_lengths_and_odd_rows(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1 + i % 5, 4).round(2).tolist()) for i in range(600)]
    rows += [(i, [0.5, 0.25, 0.0, 1.0]) for i in range(600, 1500)]  # one very common vector
    good = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in rows}
    rows += [(None, [1.0] * 4), (2000, None), (2100, [1.0, None, 1.0, 1.0]), (2200, [float("nan")] * 4),
             (2300, [float("inf"), 0.0, 0.0, 0.0]), (3, rows[3][1])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for pivots in (1, 8):
        found = top_k(grid_vectors(table), F.col("id") % 100 == 0, k=10, pivots=pivots, block=64)
        assert sorted(tuple(r) for r in found.collect()) == brute_search(good, 10)
    few = spark.createDataFrame(rows[:3], table.schema)
    assert top_k(grid_vectors(few), F.col("id") == 0).count() == 2
    assert top_k(grid_vectors(table.limit(0)), F.col("id") == 0).count() == 0


def test_near_duplicates_send_no_table_of_the_corpus_to_the_driver(spark):
    docs = documents(spark, [(1, "one two three four five", "a"), (2, "something else", "a"), (3, None, "b")])
    prints = spark.createDataFrame([(0,), (1,), (1 << 40,)], "fp long")
    for table in (links(prints), near_duplicates(docs), without_near_duplicates(docs)):
        plan = table._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
