"""Counting tokens with a tokenizer compiled into finite-state transducers.

Two deterministic transducers stand for a byte-level BPE tokenizer.

*Splitting.*  A transducer of 12 states over character classes emits where each
piece of a text starts.  A stretch of characters is cut into chunks; each
chunk's map from entry state to exit state is found for all chunks at once, a
parallel prefix scan composes the maps, and so every chunk knows the state it
starts in.

*Merging.*  Every prefix of a piece has exactly one encoding, and it ends in a
token *t* that follows the encoding of a shorter prefix whose last token *p*
can stand before *t* (no merge would cross their border).  A state therefore
holds, for each earlier cut that a longer token may still start from, the last
token there, the place in the vocabulary's prefix tree, and how many tokens lie
between.  Each transition is annotated with the change in emitted tokens, so a
piece's count is the sum along its path.  States are compiled when a text first
needs them and kept for the texts that follow.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from attainlens.llm.bpe import WHITE, byte_characters

# Character classes. STMD, RV, E and L are the letters that contractions need: 's 't 'm 'd, 're 've, 'll.
LETTER, STMD, RV, E, L, NUMBER, QUOTE, OTHER, SPACE, WHITE_CHAR, END = range(11)
# States: what the last characters were. ONE_* is a lone white character, RUN_* the last of several.
(START, IN_WORD, IN_NUMBER, IN_OTHER, ONE_SPACE, ONE_WHITE, RUN_SPACE, RUN_WHITE,
 AFTER_QUOTE, QUOTE_RV, QUOTE_L, CONTRACTED) = range(12)
#: Emitted marks: a piece starts at this character, and one starts at the character before.
HERE, BEFORE = 1, 2
CHUNK = 64


def split_rule(state: int, kind: int) -> tuple[int, int]:
    """The next state and the marks to emit when a character of class ``kind`` follows ``state``."""
    letter = kind <= L
    if kind == END:
        return START, HERE
    if kind in (SPACE, WHITE_CHAR):
        if state in (ONE_SPACE, ONE_WHITE, RUN_SPACE, RUN_WHITE):
            return (RUN_SPACE if kind == SPACE else RUN_WHITE), 0
        marks = HERE | (BEFORE if state in (QUOTE_RV, QUOTE_L) else 0)
        return (ONE_SPACE if kind == SPACE else ONE_WHITE), marks
    plain = IN_WORD if letter else IN_NUMBER if kind == NUMBER else IN_OTHER
    if state in (ONE_SPACE, RUN_SPACE):  # the last space joins the piece that follows
        return plain, BEFORE if state == RUN_SPACE else 0
    fresh = AFTER_QUOTE if kind == QUOTE else plain
    if state == AFTER_QUOTE:
        if kind == STMD:
            return CONTRACTED, 0
        if kind in (RV, L):
            return (QUOTE_RV if kind == RV else QUOTE_L), 0
        return (IN_OTHER, 0) if plain == IN_OTHER else (plain, HERE)
    if state in (QUOTE_RV, QUOTE_L):
        if kind == (E if state == QUOTE_RV else L):
            return CONTRACTED, 0
        return (IN_WORD, BEFORE) if letter else (fresh, BEFORE | HERE)
    if state == plain:
        return plain, 0
    return fresh, HERE | (BEFORE if state == RUN_WHITE else 0)


RULES = np.array([[split_rule(s, k) for k in range(11)] for s in range(12)], np.uint8)
NEXT, MARKS = RULES[..., 0].copy(), RULES[..., 1].copy()


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    out = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                      np.uint8, sys.maxunicode + 1)
    white = re.compile(f"[{WHITE}]")
    for c in range(0x3001):
        if white.match(chr(c)):
            out[c] = WHITE_CHAR
    for chars, kind in (("stmd", STMD), ("rv", RV), ("e", E), ("l", L), ("'", QUOTE), (" ", SPACE)):
        for c in chars:
            out[ord(c)] = kind
    return out


def piece_starts(kinds: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each character, given character classes that end in END."""
    n = len(kinds)
    padded = np.full(-(-n // CHUNK) * CHUNK, END, np.uint8)
    padded[:n] = kinds
    steps = np.ascontiguousarray(padded.reshape(-1, CHUNK).T)
    table = NEXT.reshape(-1)
    maps = np.tile(np.arange(12, dtype=np.uint8), (steps.shape[1], 1))  # of each chunk: entry state to exit state
    for column in steps:
        maps = table[maps * np.uint8(11) + column[:, None]]
    shift = 1
    while shift < len(maps):  # after this, maps[i] leads from the start of the text through chunk i
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].copy(), axis=1)
        shift *= 2
    state = np.concatenate([[START], maps[:-1, START]]).astype(np.uint8)
    marks = np.empty_like(steps)
    for i, column in enumerate(steps):
        at = state * np.uint8(11) + column
        marks[i], state = MARKS.reshape(-1)[at], table[at]
    marks = marks.T.reshape(-1)[:n]
    starts = (marks & HERE) > 0
    starts[:-1] |= (marks[1:] & BEFORE) > 0
    return starts


class CountingTransducer:
    """A byte-level BPE vocabulary compiled, as texts need it, into a transducer that counts tokens."""

    def __init__(self, definition: str, max_states: int = 180_000):
        """``definition``: the tokenizer's JSON text.  ``max_states``: compiled anew once it holds more."""
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.parts, self.rank = {}, {}
        for r, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.parts[vocab[a + b]] = vocab[a], vocab[b]
            self.rank[vocab[a], vocab[b]] = r
        self.children: list[dict[int, int]] = [{}]
        self.token_at = [-1]
        for text, token in vocab.items():
            if any(c not in byte_of for c in text):
                continue
            node = 0
            for c in text:
                b = byte_of[c]
                if b not in self.children[node]:
                    self.children[node][b] = len(self.children)
                    self.children.append({})
                    self.token_at.append(-1)
                node = self.children[node][b]
            self.token_at[node] = token
        self.edges: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        self.kinds = character_classes()
        self.max_states = max_states
        self._reset()

    def _reset(self) -> None:
        self.states = {((-1, 0, 0),): 0}
        self.cuts = [((-1, 0, 0),)]
        self.table = np.zeros((self.max_states * 5 // 4, 256), np.int32)  # 0: not compiled; pages in use only count

    def _edge(self, token: int, side: int) -> list[tuple[int, int, int]]:
        """What stands at one end of a token while it is merged: (part, rank it appears at, rank it goes at)."""
        if (token, side) not in self.edges:
            found, part, gone = [], token, 1 << 60
            while part in self.parts:
                born = self.rank[self.parts[part]]
                found.append((part, born, gone))
                part, gone = self.parts[part][side], born
            self.edges[token, side] = [*found, (part, -1, gone)]
        return self.edges[token, side]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart: no merge crosses their border before both are complete."""
        for a, a_born, a_gone in self._edge(left, 1):
            for b, b_born, b_gone in self._edge(right, 0):
                r = self.rank.get((a, b))
                # among equal ranks the leftmost pair merges first
                if r is not None and a_born < r < a_gone and b_born < r <= b_gone:
                    return False
        return True

    def _compile(self, state: int, byte: int) -> None:
        """Add one transition: the next state, and the change in the number of tokens (from -16 to 15)."""
        kept, last = [], None
        for token, node, tokens in self.cuts[state]:
            node = self.children[node].get(byte)
            if node is None:
                continue
            whole = self.token_at[node]
            if whole >= 0 and last is None and (token < 0 or self.may_follow(token, whole)):
                last, change = whole, tokens + 1
            if self.children[node]:
                kept.append((token, node, tokens))
        cuts = (*((t, v, n - change) for t, v, n in kept), (last, 0, 0))
        if cuts not in self.states:
            self.states[cuts] = len(self.cuts)
            self.cuts.append(cuts)
            if len(self.cuts) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros((len(self.table) // 4, 256), np.int32)])
        self.table[state, byte] = self.states[cuts] << 5 | change + 16

    def _piece_counts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of each piece; all pieces take one byte at a time, together."""
        order = np.argsort(-sizes, kind="stable")
        at, left = starts[order], np.bincount(sizes)[::-1].cumsum()[::-1]  # left[i]: pieces of i bytes or more
        state, count = np.zeros(len(at), np.int32), np.zeros(len(at), np.int32)
        for i in range(len(left) - 1):
            n = left[i + 1]
            byte, now = data[at[:n] + i], state[:n]
            step = self.table[now, byte]
            missing = np.flatnonzero(step == 0)
            if len(missing):
                for key in np.unique(now[missing].astype(np.int64) * 256 + byte[missing]).tolist():
                    self._compile(*divmod(key, 256))
                step[missing] = self.table[now[missing], byte[missing]]
            state[:n] = step >> 5
            count[:n] += (step & 31) - 16
        out = np.empty_like(count)
        out[order] = count
        return out

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text; a null text has none."""
        out = np.zeros(len(texts), np.int64)
        first, size, part = 0, 0, []
        for i, text in enumerate(texts):
            part.append(text or "")
            size += len(part[-1])
            if size > 1_000_000 or i == len(texts) - 1:
                out[first:i + 1] = self._count(part)
                first, size, part = i + 1, 0, []
                if len(self.cuts) > self.max_states:
                    self._reset()
        return out

    def _count(self, texts: list[str]) -> np.ndarray:
        extra, streams, owner = np.zeros(len(texts), np.int64), [], []
        for i, text in enumerate(texts):
            segments = [text]
            for s in self.special:
                segments = [x for segment in segments for x in segment.split(s)]
            extra[i] = len(segments) - 1
            streams.extend(segments)
            owner.extend([i] * len(segments))
        joined = "\0".join(streams) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        kinds = self.kinds[points]
        ends = np.cumsum([len(s) + 1 for s in streams]) - 1
        kinds[ends] = END
        first = np.flatnonzero(piece_starts(kinds))
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        offsets = np.concatenate([[0], np.cumsum(widths)])
        sizes = np.diff(np.append(offsets[first], offsets[-1]))
        real = kinds[first] != END
        tokens = self._piece_counts(np.frombuffer(joined.encode(), np.uint8), offsets[first][real], sizes[real])
        text_of = np.array(owner)[np.searchsorted(ends, first[real])]
        return extra + np.bincount(text_of, tokens, len(texts)).astype(np.int64)


_COMPILED: dict[str, CountingTransducer] = {}


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Tokens of each whole text, as a long; null and empty texts have none.

    The transducer compiled so far stays in its Python process for later tasks.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        key = hashlib.sha256(definition.value.encode()).hexdigest()
        if key not in _COMPILED:
            _COMPILED.clear()
            _COMPILED[key] = CountingTransducer(definition.value)
        for texts in batches:
            yield pd.Series(_COMPILED[key].count(texts.tolist()))

    return count(text)
