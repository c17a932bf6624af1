"""The prefix trie against one built from dictionaries."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from attainlens.llm import prefix_trie as P
from attainlens.llm.queries import conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, l0 int"


def rebuilt_conversations(rows):
    own = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            own[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    return {c: own.get(c - c % 100, [])[:h] + turns[h:]
            for c, turns in own.items() for h in [zlib.crc32(str(c).encode()) % 6]}


def brute_force(conversations):
    members = defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals, found = {}, set()
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
        ends = ",".join(str(c) for c in members[node] if len(conversations[c]) == len(node))
        found.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                   len(children[node]), *totals[node], hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _check(spark, tmp, rows):
    spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).write.mode("overwrite").parquet(f"{tmp}/conversations.parquet")
    result = conversation_trie(spark, str(tmp)).collect()
    assert len(result) == len(set(result)) and {tuple(r) for r in result} == brute_force(rebuilt_conversations(rows))


def test_sample_conversations(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/conversations.parquet").select("conv_id", "turn", "role", "text").collect()]
    assert {tuple(r) for r in conversation_trie(spark, folder).collect()} == brute_force(rebuilt_conversations(rows))


def test_odd_conversations(spark, tmp_path, monkeypatch):
    """Made-up chats: nulls, ties, copies, a very long one, and some left without any turn."""
    monkeypatch.setattr(P, "TURNS_TOGETHER", 7)
    monkeypatch.setattr(P, "SHARD_ROWS", 40)
    monkeypatch.setattr(P, "IDS_TOGETHER", 3)
    rows = [(c, t, "user", f"same {t}") for c in range(100, 130) for t in range(3)]          # copies
    rows += [(200, t, None if t % 2 else "bot", f"{t % 5}" * 3) for t in range(60)]          # long
    rows += [(c, 0, "user", "one") for c in range(301, 320)]                                 # no base: many lose their only turn
    rows += [(400, None, None, None), (400, None, "a", "b"), (400, 1, "a", "b"), (400, 1, "a", "b"), (400, 1, "a", ""),
             (None, 1, "a", "b"), (401, 5, "ab", "c"), (402, 5, "a", "bc"), (403, 5, "", "abc")]
    _check(spark, tmp_path, rows)


def test_no_conversations(spark, tmp_path):
    _check(spark, tmp_path, [])


@pytest.mark.parametrize("n", [0, 1, 2, 5000])
def test_slots_are_minimal_and_verified(n):
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 2 ** 63, (n + 100, 2)).astype(np.uint64)
    table = P.SlotTable(keys[:n])
    assert sorted(table.slots(keys[:n])) == list(range(n))
    if n:
        assert (table.slots(keys[n:]) == -1).all()
