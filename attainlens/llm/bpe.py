"""Byte-pair encoding and decoding with a segment tree over adjacent pairs.

A word starts as one symbol per byte.  Each adjacent pair that the vocabulary
can merge has a rank.  A segment tree holds, for every pair, the key
``rank * width + position``; its root is therefore the leftmost pair of lowest
rank, the next one to merge.  A merge changes three leaves (the pair itself,
its left and its right neighbour), each a logarithmic point update, and
encoding ends when no leaf holds a mergeable pair.

Short words are merged many at a time: row *i* of each array is the tree of
word *i*.  Long words are merged one by one with the same tree in plain lists.
"""

from __future__ import annotations

import gc
import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: Unicode white space as the vocabulary's split pattern means it.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Separators that ``str.split`` treats as white space and the pattern does not.
NOT_WHITE = regex.compile("[\x1c-\x1f]")
PIECE = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
#: Words longer than this are merged one by one.
LONG_WORD = 256
#: Texts are taken together until they have this many characters.
CHARACTERS_AT_ONCE = 4_000_000
#: Characters that cached words have on average, at most.
CACHED_WORD_LENGTH = 8
#: Key of a tree leaf whose pair can't be merged.
FREE = np.int32(2**31 - 1)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class WordBpe:
    """A byte-level BPE vocabulary whose words end in a suffix, lower case only."""

    def __init__(self, definition: str, cache_words: int = 400_000):
        """``definition``: the tokenizer's JSON text.  ``cache_words``: encoded words of common length kept in memory,
        or fewer longer ones."""
        spec = json.loads(definition)
        model = spec["model"]
        vocab, self.suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.tokens = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        chars = byte_characters()
        self.first = np.array([vocab[c] for c in chars], np.int64)
        self.last = np.array([vocab[c + self.suffix] for c in chars], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = max(self.tokens) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = np.append(keys[order], 2**62), np.append(order, 0)
        self.merged = np.array([vocab[a + b] for a, b in pairs] + [0], np.int64)
        self.rank_of = {int(k): r for r, k in reversed(list(enumerate(keys)))}
        self.cache_words = cache_words
        if self.suffix and any(a.endswith(self.suffix) for a, _ in pairs):
            raise ValueError("a merge goes on after the end of a word")

    def merge_rows(self, symbols: np.ndarray) -> np.ndarray:
        """Encode the rows of ``symbols`` (padded with -1; the width is a power of two).

        Returns the same shape with merged symbols at their first byte and -1 elsewhere.
        """
        n, width = symbols.shape
        sym = np.full((n, width + 1), -1, np.int32)  # the last column stands for "no neighbour"
        sym[:, :width] = symbols
        after = np.tile(np.arange(1, width + 2, dtype=np.int32), (n, 1))
        after[:, width] = width
        before = np.tile(np.arange(-1, width, dtype=np.int32), (n, 1))
        before[:, 0] = width
        tree = np.full((n, 2 * width), FREE, np.int32)
        tree[:, width:] = self._leaves(sym[:, :-1], sym[:, 1:], np.arange(width), width)
        for low in (width >> k for k in range(1, width.bit_length())):
            np.minimum(tree[:, 2 * low:4 * low:2], tree[:, 2 * low + 1:4 * low:2], out=tree[:, low:2 * low])
        rows = np.flatnonzero(tree[:, 1] < FREE)
        while len(rows):
            rank, left = np.divmod(tree[rows, 1], width)
            right = after[rows, left]
            beyond, ahead = after[rows, right], before[rows, left]
            sym[rows, left], sym[rows, right] = self.merged[rank], -1
            after[rows, left], before[rows, beyond] = beyond, left
            some = ahead < width
            # the merged pair, its right and its left neighbour: three leaves, then their paths to the root
            row = np.concatenate([rows, rows, rows[some]])
            node = np.concatenate([left, right, ahead[some]])
            following = np.concatenate([beyond, np.full(len(rows), width, np.int32), left[some]])
            tree[row, node + width] = self._leaves(sym[row, node], sym[row, following], node, width)
            node += width
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
            rows = rows[tree[rows, 1] < FREE]
        return sym[:, :width]

    def _leaves(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Keys of symbol pairs that start at ``at``; a symbol below 0 is missing."""
        keys = left.astype(np.int64) * self.size + right
        place = np.searchsorted(self.pair_keys, keys)
        found = (self.pair_keys[place] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.pair_ranks[place] * width + at, FREE)

    def merge_long(self, symbols: list[int]) -> list[int]:
        """Encode one word of any length."""
        n, none = len(symbols), 2**62
        width = 1 << max(0, n - 1).bit_length()
        sym, after, before = [*symbols], [*range(1, n + 1)], [*range(-1, n - 1)]
        tree = [none] * (2 * width)

        def key(i: int) -> int:
            j = after[i]
            rank = self.rank_of.get(sym[i] * self.size + sym[j]) if j < n else None
            return none if rank is None else rank * width + i

        def put(i: int, value: int) -> None:
            i += width
            tree[i] = value
            while i > 1:
                i >>= 1
                tree[i] = min(tree[2 * i], tree[2 * i + 1])

        for i in range(n):
            tree[width + i] = key(i)
        for i in range(width - 1, 0, -1):
            tree[i] = min(tree[2 * i], tree[2 * i + 1])
        while width > 1 and tree[1] < none:
            rank, i = divmod(tree[1], width)
            j = after[i]
            sym[i], sym[j], after[i] = int(self.merged[rank]), -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            put(j, none)
            put(i, key(i))
            if before[i] >= 0:
                put(before[i], key(before[i]))
        return [s for s in sym if s >= 0]

    def encode_words(self, words: list[tuple[bytes, list[int]]]) -> list[np.ndarray]:
        """Token ids (unsigned 32-bit) of words, each given as its bytes and the offsets of its pieces' last bytes.

        Pieces next to each other are encoded together: no merge goes on after a word's end.
        """
        out = [np.empty(0, "<u4")] * len(words)
        sizes = np.array([len(w) for w, _ in words], np.int64)
        for i in np.flatnonzero(sizes > LONG_WORD).tolist():
            body, ends = np.frombuffer(words[i][0], np.uint8), words[i][1]
            symbols = self.first[body]
            symbols[ends] = self.last[body[ends]]
            out[i] = np.array(self.merge_long(symbols.tolist()), "<u4")
        low = 0
        for width in (4, 8, 12, 16, 32, 64, 128, 256):
            chosen = np.flatnonzero((sizes > low) & (sizes <= width))
            low, wide = width, 1 << (width - 1).bit_length()
            for part in np.array_split(chosen, len(chosen) * wide // 500_000 + 1):
                own = part.tolist()
                body = np.frombuffer(b"".join([words[i][0].ljust(wide, b"\0") for i in own]), np.uint8).reshape(-1, wide)
                symbols = np.where(np.arange(wide) < sizes[part, None], self.first[body], -1)
                ends = np.array([k * wide + e for k, i in enumerate(own) for e in words[i][1]], np.int64)
                symbols.reshape(-1)[ends] = self.last[body.reshape(-1)[ends]]
                done = self.merge_rows(symbols)
                kept = done >= 0
                flat, stops = done[kept].astype("<u4"), np.cumsum(kept.sum(1)).tolist()
                start = 0
                for i, stop in zip(own, stops):
                    out[i] = flat[start:stop]
                    start = stop
        return out

    def chunks(self, text: str) -> list[str]:
        """Parts of a text that encode independently: special tokens, and what stands between white space."""
        if self.split_special and "<|" in text:
            parts = self.split_special.split(text)
            return [c for k, p in enumerate(parts) for c in ([p] if k % 2 else self._plain(p))]
        return self._plain(text)

    def _plain(self, text: str) -> list[str]:
        return regex.split(f"[{WHITE}]+", text) if NOT_WHITE.search(text) else text.split()

    def learn(self, chunks: set[str], cache: dict, value) -> None:
        """Add ``value(ids)`` of each chunk to ``cache``; all are encoded together."""
        for c in chunks & self.special.keys():
            cache[c] = value(np.array([self.special[c]], "<u4"))
        names = [c for c in chunks if c not in self.special]
        for at in range(0, len(names), 100_000):
            part = names[at:at + 100_000]
            for c, ids in zip(part, self.encode_words([self._pieces(c) for c in part])):
                cache[c] = value(ids)

    @staticmethod
    def _pieces(chunk: str) -> tuple[bytes, list[int]]:
        """The chunk as the split pattern sees it (composed, lower case; a sigma has no final form), and its cuts."""
        if chunk.isascii():
            text = chunk.lower()
        else:
            text = unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3").lower()
        raw = text.encode()
        if text.isalpha():
            return raw, [len(raw) - 1]
        if text[:-1].isalpha() and text[-1] in ",.":
            return raw, [len(raw) - 2, len(raw) - 1]
        ends, at = [], -1
        for piece in PIECE.findall(text):
            at += len(piece.encode())
            ends.append(at)
        return raw, ends

    def encode_texts(self, texts: list[str | None], cache: dict, value) -> Iterator[list]:
        """For each text, the cached values of its chunks in order; a null text is empty.

        Whenever the cached words would outgrow their total length, only those of the texts at hand stay, so memory is
        bounded and frequent words are not encoded again.
        """
        at = 0
        while at < len(texts):
            new, batch, seen = set(), [], 0
            while at < len(texts) and seen < CHARACTERS_AT_ONCE:
                text = texts[at] or ""
                batch.append(self.chunks(text))
                new.update(batch[-1])
                seen += len(text)
                at += 1
            known = new & cache.keys()
            new -= known
            if sum(map(len, cache)) + sum(map(len, new)) > CACHED_WORD_LENGTH * self.cache_words:
                kept = {c: cache[c] for c in known}
                cache.clear()
                cache.update(kept)
            self.learn(new, cache, value)
            get = cache.__getitem__
            for b in batch:
                yield [x for x in map(get, b) if x]


_LOADED: dict[str, tuple[WordBpe, dict]] = {}


def loaded(definition: str, purpose: str, cache_words: int = 400_000) -> tuple[WordBpe, dict]:
    """The vocabulary and a word cache of this Python process, kept from task to task."""
    key = f"{purpose}:{hashlib.sha256(definition.encode()).hexdigest()}"
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordBpe(definition, cache_words), {}
        gc.set_threshold(500_000, 20, 100)  # the cache holds very many objects, and none in cycles
    return _LOADED[key]


def encoding(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Encode and decode whole texts: a struct of ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are decimal token ids joined by one space.  ``decoded`` is the text that the ids stand for;
    this vocabulary has no decoder of its own, so its tokens are joined by spaces.  Null and empty texts
    give no tokens and two empty strings.  Special tokens inside a text are taken as such.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("n_tokens long, ids string, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe, cache = loaded(definition.value, "text", 150_000)  # two strings for each word

        def value(ids):
            return (" ".join(map(str, ids.tolist())), " ".join([bpe.tokens[i] for i in ids.tolist()])) if len(ids) else None

        for texts in batches:
            rows = []
            for parts in bpe.encode_texts(texts.tolist(), cache, value):
                ids = " ".join([p[0] for p in parts])
                rows.append((ids.count(" ") + 1 if ids else 0, ids, " ".join([p[1] for p in parts])))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids", "decoded"])

    return encode(text)
