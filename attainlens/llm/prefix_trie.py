"""Prefix trie of conversations: which openings conversations share, and how much text sharing them saves.

A node is a distinct sequence of first turns.  It is known by a 128-bit digest: the sum of one hash for each turn,
its place, role and text, so the digests of a conversation's prefixes are running sums.  Totals over subtrees are made
in shards.  Each shard gives its digests slots in flat arrays through a minimal perfect hash, and adds every slot to
its parent's, deepest first; shards share nodes, and their parts of a node are added up at last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainlens.llm.common import materialised
from attainlens.operators.numbering import positions_in_order, running_totals

#: Rows that one shard takes, about, and turns of one conversation that stay together in a shard.
SHARD_ROWS = 200_000
TURNS_TOGETHER = 4096
#: Ids of conversations that are joined into one piece of text before they are hashed.
IDS_TOGETHER = 1000

#: A digest is kept as four numbers of 32 bits while it is summed up, and as two of 64 bits otherwise.
_LIMBS = ["l0", "l1", "l2", "l3"]
_DIGEST = ["d0", "d1"]
_MASK = (1 << 32) - 1


class SlotTable:
    """A minimal perfect hash of distinct 128-bit keys: each key has a slot of its own from 0 to n-1.

    Keys that are alone at their hashed place keep it; the others try again on the next level, with another hash.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.levels: list[tuple[np.ndarray, int]] = []
        left, first = keys, 0
        while len(left):
            places = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(places, minlength=2 * len(left)) == 1
            self.levels.append((np.where(alone, first + np.cumsum(alone) - 1, -1), 2 * len(left)))
            first += int(alone.sum())
            left = left[~alone[places]]
        self.keys = np.empty_like(keys)
        self.keys[self._find(keys)] = keys

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = keys[:, 0] ^ (keys[:, 1] + np.uint64(0x9E3779B97F4A7C15 * (level + 1) & (2 ** 64 - 1)))
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(size)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        for level, (numbers, size) in enumerate(self.levels):
            open_ = np.flatnonzero(slots < 0)
            slots[open_] = numbers[self._places(keys[open_], level, size)]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or -1 for a key that the table doesn't hold: the key stored there must be equal."""
        slots = self._find(keys)
        return np.where((slots >= 0) & (self.keys[slots] == keys).all(axis=1), slots, -1)


def subtree_totals(rows: pd.DataFrame) -> pd.DataFrame:
    """Add the ``leaves`` and ``saved`` of every row to its node and all nodes above it.

    ``rows`` have a node's digest (``d0``, ``d1``), its parent's (``p0``, ``p1``) and its ``depth``; nodes may repeat.
    Nothing is added to the parents of ``top`` nodes: they get it another way, or there are none.
    """
    keys = rows[_DIGEST].to_numpy().view(np.uint64)
    first = ~rows.duplicated(_DIGEST).to_numpy()
    table = SlotTable(keys[first])
    n = int(first.sum())
    slots = table.slots(keys)
    parents, depths = np.empty(n, np.int64), np.empty(n, np.int64)
    parents[slots[first]] = table.slots(np.ascontiguousarray(rows.loc[first, ["p0", "p1"]].to_numpy()).view(np.uint64))
    depths[slots[first]] = rows.loc[first, "depth"]
    parents[slots[rows["top"]]] = -1
    totals = np.zeros((n, 2), np.int64)
    np.add.at(totals, slots, rows[["leaves", "saved"]].to_numpy())
    order = np.argsort(-depths, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
        level = level[parents[level] >= 0]
        np.add.at(totals, parents[level], totals[level])
    nodes = table.keys.view(np.int64)
    return pd.DataFrame({"d0": nodes[:, 0], "d1": nodes[:, 1], "leaves": totals[:, 0], "saved": totals[:, 1]})


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """Number each conversation's turns from 1: ``conv_id``, ``pos``, ``turn_hash`` and ``chars``.

    Turns go by ``turn``, null first, and equal ones by role and text.  Null roles and texts count as empty; rows
    without a ``conv_id`` are left out.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    # The role's length keeps a role's end apart from a text's beginning.
    content = F.concat_ws(":", F.length("role").cast("string"), "role", "text")
    return positions_in_order(turns, ["conv_id"], order, "pos").select(
        "conv_id", "pos", F.unhex(F.sha2(content, 256)).alias("turn_hash"), F.length("text").cast("bigint").alias("chars"))


def with_shared_openings(turns: DataFrame, group: int = 100, most_turns: int = 5) -> DataFrame:
    """Rebuild each conversation from an opening that others have too: ``conv_id``, ``depth``, ``turn_hash``, ``chars``.

    Conversation c begins with the first h turns of the one whose id ends its block of ``group`` ids at the lower end,
    and goes on with its own turns after its first h; h, up to ``most_turns``, depends on c alone.  Each conversation
    also gets a row of depth 0.
    """
    h = F.crc32(F.col("conv_id").cast("string").cast("binary")) % (most_turns + 1)
    base = F.col("conv_id") - F.pmod(F.col("conv_id"), F.lit(group))
    openings = (turns.where((F.col("conv_id") == base) & (F.col("pos") <= most_turns)).groupBy(F.col("conv_id").alias("base"))
                .agg(F.sort_array(F.collect_list(F.struct("pos", "turn_hash", "chars"))).alias("opening")))
    built = materialised(
        turns.groupBy("conv_id").agg(F.max("pos").alias("length")).withColumns({"h": h, "base": base})
        .join(openings, "base", "left")
        .select("conv_id", "h", F.coalesce(F.slice("opening", F.lit(1), F.col("h").cast("int")), F.array()).alias("opening")))
    root = F.struct(F.lit(0).cast("bigint").alias("pos"), F.lit(None).cast("binary").alias("turn_hash"),
                    F.lit(0).cast("bigint").alias("chars"))
    shared = built.select("conv_id", F.explode(F.concat(F.array(root), "opening")).alias("t")).select("conv_id", "t.*")
    own = (turns.join(built.select("conv_id", "h", F.size("opening").alias("kept")), "conv_id").where("pos > h")
           .select("conv_id", (F.col("pos") - F.col("h") + F.col("kept")).alias("pos"), "turn_hash", "chars"))
    return shared.unionByName(own).withColumnRenamed("pos", "depth")


def _packed(limbs: list[Column], names: list[str]) -> list[Column]:
    """Two numbers of 64 bits from four of 32."""
    low = [limb.bitwiseAND(_MASK) for limb in limbs]
    return [F.shiftleft(low[i], 32).bitwiseOR(low[i + 1]).alias(name) for i, name in zip((0, 2), names)]


def prefixes(rebuilt: DataFrame) -> DataFrame:
    """One row for each conversation and prefix: ``conv_id``, ``depth``, ``chars`` of its last turn, its digest, and the
    digest of the prefix one turn shorter (``p0``, ``p1``)."""
    hashes = [F.xxhash64(F.lit(seed), "depth", "turn_hash") for seed in (1, 2)]
    parts = [part for h in hashes for part in (F.shiftrightunsigned(h, 32), h.bitwiseAND(_MASK))]
    own = {f"own_{name}": F.when(F.col("depth") > 0, part).otherwise(0) for name, part in zip(_LIMBS, parts)}
    turns = rebuilt.withColumns(own).drop("turn_hash").withColumns({name: F.col(f"own_{name}") for name in _LIMBS})
    summed = running_totals(turns, ["conv_id"], "depth", _LIMBS)
    return summed.select("conv_id", "depth", "chars", *_packed([F.col(n) for n in _LIMBS], _DIGEST),
                         *_packed([F.col(n) - F.col(f"own_{n}") for n in _LIMBS], ["p0", "p1"]))


def _id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, in order and joined by commas.

    The ids of a node may be very many, so they are joined in pieces and the pieces hashed as a stream.
    """
    piece = F.col("conv_id") - F.pmod(F.col("conv_id"), F.lit(IDS_TOGETHER))
    text = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy(*_DIGEST, piece.alias("piece")).agg(text.alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, state = None, None
        for batch in batches:
            done = []
            for d0, d1, ids in zip(batch["d0"], batch["d1"], batch["ids"]):
                if node == (d0, d1):
                    state.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (d0, d1), hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*_DIGEST, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, state.hexdigest())], columns=[*_DIGEST, "ends_sha256"])

    return (pieces.repartition(*_DIGEST).sortWithinPartitions(*_DIGEST, "piece")
            .mapInPandas(hashed, "d0 bigint, d1 bigint, ends_sha256 string"))


def _shard_rows(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """The rows that shards add up: for each conversation that is a node's smallest member, all of its prefixes.

    Each node's own leaf and saving stand on the row of that conversation.  A conversation's later stretches are
    passed on to its earlier ones through ``TURNS_TOGETHER``-turn sums, as they may lie in other shards.
    """
    owners = nodes.select("conv_id", "depth", F.col("is_leaf").cast("bigint").alias("leaves"), "saved")
    rows = (paths.join(owners.select("conv_id").distinct(), "conv_id", "left_semi").join(owners, ["conv_id", "depth"], "left")
            .fillna(0, ["leaves", "saved"]).withColumn("stretch", F.floor(F.col("depth") / TURNS_TOGETHER)))
    rows = materialised(rows.select("conv_id", "stretch", "depth", (F.col("depth") % TURNS_TOGETHER == 0).alias("top"),
                                    *_DIGEST, "p0", "p1", "leaves", "saved"))
    sums = rows.groupBy("conv_id", "stretch").agg(F.max("depth").alias("depth"), F.sum("leaves").alias("leaves"),
                                                  F.sum("saved").alias("saved"))
    # Only conversations with several stretches have anything to pass on; the last turn of a stretch takes it.
    long = sums.where("stretch > 0").select("conv_id").distinct()
    sums = sums.join(long, "conv_id", "left_semi").withColumn("order", -F.col("stretch"))
    upto = running_totals(sums.select("conv_id", "order", "stretch", "depth", "leaves", "saved",
                                      F.col("leaves").alias("own_leaves"), F.col("saved").alias("own_saved")),
                          ["conv_id"], "order", ["leaves", "saved"])
    later = upto.select("conv_id", "depth", (F.col("leaves") - F.col("own_leaves")).alias("more_leaves"),
                        (F.col("saved") - F.col("own_saved")).alias("more_saved"))
    return (rows.join(later, ["conv_id", "depth"], "left").fillna(0, ["more_leaves", "more_saved"])
            .withColumns({"leaves": F.col("leaves") + F.col("more_leaves"), "saved": F.col("saved") + F.col("more_saved")})
            .drop("more_leaves", "more_saved"))


def prefix_trie(rebuilt: DataFrame) -> DataFrame:
    """The trie of conversations given as ``with_shared_openings`` returns them, one row for each node.

    ``conv_id`` is the smallest member, ``parent_conv_id`` the parent's (null for the root), ``n_convs`` counts
    members, ``n_children`` children and ``n_leaves`` the childless nodes of the subtree, the node included.
    ``saved_tokens`` sums over the subtree what each node's last turn need not be stored again, in characters.
    ``ends_sha256`` is the digest of the ids of the members that end here.  No conversations give no nodes.
    """
    paths = materialised(prefixes(rebuilt))
    parents = ["p0", "p1"]
    members = paths.groupBy(*_DIGEST).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("depth").alias("depth"),
        F.first("chars").alias("chars"), *[F.first(p).alias(p) for p in parents])
    children = (members.where("depth > 0").groupBy(*[F.col(p).alias(d) for p, d in zip(parents, _DIGEST)])
                .agg(F.count("*").alias("n_children")))
    nodes = materialised(members.join(children, _DIGEST, "left").fillna(0, ["n_children"]).withColumns({
        "is_leaf": F.col("n_children") == 0, "saved": (F.col("n_convs") - 1) * F.col("chars")}))

    rows = materialised(_shard_rows(paths, nodes))
    shards = 1 + rows.count() // SHARD_ROWS
    totals = (rows.withColumn("shard", F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(shards)))
              .groupBy("shard").applyInPandas(subtree_totals, "d0 bigint, d1 bigint, leaves bigint, saved bigint")
              .groupBy(*_DIGEST).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*_DIGEST), "depth").alias("end")).select("conv_id", "end.*")
    above = nodes.select(*[F.col(d).alias(p) for p, d in zip(parents, _DIGEST)], F.col("conv_id").alias("parent_conv_id"))
    return (nodes.drop("saved").join(totals, _DIGEST).join(_id_digests(last), _DIGEST, "left").join(above, parents, "left")
            .select("conv_id", F.col("depth").cast("bigint").alias("depth"),
                    F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
                    "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
