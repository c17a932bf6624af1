"""Encoding, token counts and packing against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from attainlens.llm import packing, queries
from attainlens.llm.bpe import WordBpe, encoding
from attainlens.llm.common import tokenizer_path
from attainlens.llm.packing import best_fit, configurations, pack
from attainlens.llm.token_counts import CountingTransducer, token_count

from .conftest import documents

WORDS, BYTES = tokenizer_path("word_bpe_49k.json"), tokenizer_path("byte_bpe_50k.json")
#: Pieces of made-up text that meet the split patterns' special cases.
PARTS = [*"abcdeTHErlvsm  '''\n\t.,!?0123<|>\0\x1c\x1f\x85\xa0", "é", "É", "ß", "Σ", "σ",
         "İ", "́", "中", "한", "\U0001f642", "　", "​", "²", "½", "Ⅷ",
         "<|endoftext|>", "<|startoftext|>", "'s", "'ll", "'RE", "'re", "'ra", "  ", "\n\n", "the ", "ing"]


def random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 40))) for _ in range(n)] + ["a" * 3000, "ab" * 700, "", " " * 500]


def test_encoding_equals_the_library():
    known, own = Tokenizer.from_file(WORDS), WordBpe(open(WORDS, encoding="utf-8").read(), cache_words=3000)
    texts = random_texts(4000)
    for text, parts in zip(texts, own.encode_texts(texts, {}, lambda ids: ids.tolist())):
        assert [i for p in parts for i in p] == known.encode(text, add_special_tokens=False).ids, text


def test_counts_equal_the_library_also_when_states_are_dropped():
    known = Tokenizer.from_file(BYTES)
    own = CountingTransducer(open(BYTES, encoding="utf-8").read(), max_states=50)
    texts = random_texts(4000)
    want = [len(known.encode(t, add_special_tokens=False).ids) for t in texts]
    assert own.count(texts).tolist() == want
    assert own.count(texts[:100]).tolist() == want[:100]


def test_columns_on_odd_rows(spark, odd_documents):
    docs = documents(spark, odd_documents)
    words, byte = Tokenizer.from_file(WORDS), Tokenizer.from_file(BYTES)
    rows = docs.select("text", encoding(spark, F.col("text"), WORDS).alias("e"),
                       token_count(spark, F.col("text"), BYTES).alias("n")).collect()
    assert len(rows) == len(odd_documents)
    for r in rows:
        ids = words.encode(r.text or "", add_special_tokens=False).ids
        assert r.e.ids == " ".join(map(str, ids)) and r.e.n_tokens == len(ids)
        assert r.e.decoded == words.decode(ids, skip_special_tokens=False)
        assert r.n == len(byte.encode(r.text or "", add_special_tokens=False).ids)
    assert docs.limit(0).select(token_count(spark, F.col("text"), BYTES)).count() == 0


def test_encoding_job_returns_digests(spark, sf001):
    known = Tokenizer.from_file(WORDS)
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    rows = queries.document_encoding(spark, sf001).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(known.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def check_packing(rows, capacity):
    """Every sequence is filled from 0 without a gap and within capacity; returns how many there are."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def test_packing_places_every_token_once(spark, odd_documents):
    known = Tokenizer.from_file(WORDS)
    rows = pack(documents(spark, odd_documents), WORDS).collect()
    check_packing(rows, 4096)
    want = []
    for i, text, _ in odd_documents:
        ids = np.array([*known.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want += [(str(i), k, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes()))
                 for k, at in enumerate(range(0, len(ids), 4096))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    assert pack(documents(spark, []), WORDS).count() == 0


def test_packing_is_nearly_full(spark, sf01):
    rows = queries.packed_documents(spark, sf01).collect()
    used = check_packing(rows, 4096)
    long = sum(r.length > 2048 for r in rows)
    assert used <= max(long, 1.02 * -(-sum(r.length for r in rows) // 4096)) + 1


@pytest.mark.parametrize("seed", range(4))
def test_configurations_serve_each_length_exactly(seed):
    rng = np.random.default_rng(seed)
    lengths = np.unique(rng.integers(1, 101, 30))
    counts = rng.integers(1, 2000, len(lengths))
    plan = list(configurations(lengths, counts, 100))
    assert (sum(n * taken for n, taken in plan) == counts).all()
    assert all((taken * lengths).sum() <= 100 for _, taken in plan)
    best = max((lengths * counts).sum() / 100, counts[lengths > 50].sum())
    # Best fit is no part of the plan but for its last pieces, and may be slightly better on so few lengths.
    assert sum(n for n, _ in plan) <= min(1.08 * best + 2, 1.001 * sum(n for n, _ in best_fit(lengths, counts, 100))) + 1


def test_the_program_places_nearly_all_tokens(monkeypatch):
    rng = np.random.default_rng(9)
    lengths, counts = np.unique(np.minimum(rng.lognormal(6.5, 1, 3000).astype(int) + 1, 4096), return_counts=True)
    rest = []
    monkeypatch.setattr(packing, "best_fit", lambda sizes, left, room: rest.append((sizes * left).sum()) or best_fit(sizes, left, room))
    plan = list(configurations(lengths, counts, 4096))
    tokens = (lengths * counts).sum()
    assert (sum(n * taken for n, taken in plan) == counts).all() and rest[0] <= 0.02 * tokens
    assert sum(n for n, _ in plan) <= 1.01 * tokens / 4096 + 1
