"""Toxicity classifier: averaged subword embeddings and a linear softmax, in numpy.

A passage is the bag of the character n-grams of its words, hashed to buckets.
Their embeddings are averaged and a softmax over two classes reads the average;
embeddings and softmax are trained together.  A misspelt word that was never
seen still shares most n-grams, and so their vectors, with the word it stands
for.  Passages overlap and cover the whole text, and a document is as toxic as
its most toxic passage, so one insult in a long text is not averaged away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from attainlens.llm.quality_model import in_batches, labelled_sample

#: Lengths of n-grams in bytes; a word's border counts as one.
GRAMS = (3, 4, 5, 6)
#: Bytes of half a passage.
HALF = 32
WHITE = np.isin(np.arange(256), [0, 9, 10, 11, 12, 13, 32])


class SubwordBags:
    """Embeddings of hashed n-grams, and the softmax over (clean, toxic)."""

    def __init__(self, buckets: int = 1 << 17, size: int = 8, seed: int = 5):
        rng = np.random.default_rng(seed)
        self.bits = buckets.bit_length() - 1
        self.embed = rng.uniform(-1 / size, 1 / size, (buckets, size)).astype(np.float32)
        self.softmax = rng.normal(0, 0.5, (size, 2)).astype(np.float32)
        self.bias = np.zeros(2, np.float32)
        #: Whether it has learned from texts of both classes; until then scores mean nothing.
        self.trained = False

    def _grams(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket and validity of the n-grams that start at each byte, and half passages of each text."""
        halves = np.array([-(-(len(t) + 2) // HALF) for t in texts])
        joined = b"".join([(b" " + t.lower()).ljust(n * HALF) for t, n in zip(texts, halves)])
        n = len(joined)
        data = np.frombuffer(joined + b" " * 8, np.uint8)
        white = WHITE[data]
        stops = np.flatnonzero(white)
        ahead = stops[np.searchsorted(stops, np.arange(1, n + 1))] - np.arange(n)  # to the next border
        buckets, valid = np.empty((len(GRAMS), n), np.int32), np.empty((len(GRAMS), n), bool)
        plain = np.where(white, 32, data).astype(np.uint32)
        code = np.zeros(n, np.uint32)
        for i in range(GRAMS[-1]):
            code = code * np.uint32(0x01000193) + plain[i:i + n] + np.uint32(1)
            if i + 1 in GRAMS:
                k = GRAMS.index(i + 1)
                mixed = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
                buckets[k] = mixed >> np.uint32(32 - self.bits)
                valid[k] = ahead >= i  # only the ends may be borders
        return buckets, valid, halves

    def _passages(self, buckets, valid, halves) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Toxic-minus-clean logits of the passages, how many n-grams each has, and each text's first."""
        pull = self.embed @ (self.softmax[:, 1] - self.softmax[:, 0])
        total = np.where(valid, pull[buckets], 0).sum(0).reshape(-1, HALF).sum(1)
        count = valid.sum(0).reshape(-1, HALF).sum(1)
        owner = np.repeat(np.arange(len(halves)), halves)
        joins = np.append(owner[1:] == owner[:-1], False)
        total, count = (x + np.where(joins, np.roll(x, -1), 0) for x in (total, count))
        first = np.concatenate([[0], np.cumsum(halves)[:-1]])
        return total / np.maximum(count, 1) + self.bias[1] - self.bias[0], count, first

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of the toxic class for each text: that of its most toxic passage."""
        out = np.zeros(len(texts))
        for start, batch in in_batches(texts):
            logits, _, first = self._passages(*self._grams(batch))
            out[start:start + len(batch)] = 1 / (1 + np.exp(-np.maximum.reduceat(logits, first).astype(np.float64)))
        return out

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int = 2000, rate: float = 0.3, seed: int = 9,
            share: float | None = None) -> None:
        """Adagrad over shuffled batches of 16 texts, for about ``steps`` batches and 60 rounds at most.

        In the first two rounds random passages carry their document's label; then each document is
        learned from the passage that decides its score.  ``share``: how much of the documents to be scored is
        toxic, if the sample has another share; it moves the bias.
        """
        if not texts:
            return
        self.trained = 0 < labels.mean() < 1
        rng = np.random.default_rng(seed)
        seen = [np.full_like(x, 1e-2) for x in (self.embed, self.softmax, self.bias)]
        known = [self._grams([t]) for t in texts]
        batches = -(-len(texts) // 16)
        for round_ in range(min(60, -(-steps // batches))):
            for batch in np.array_split(rng.permutation(len(texts)), batches):
                buckets, valid = (np.concatenate([known[i][k] for i in batch], 1) for k in (0, 1))
                halves = np.concatenate([known[i][2] for i in batch])
                logits, _, first = self._passages(buckets, valid, halves)
                each = 8 if round_ < 2 else 1
                if each > 1:
                    chosen = np.concatenate([f + rng.integers(0, n, each) for f, n in zip(first, halves)])
                else:
                    chosen = np.array([f + logits[f:f + n].argmax() for f, n in zip(first, halves)])
                of = np.repeat(np.arange(len(batch)), each)
                self._learn(buckets, valid, halves, chosen, of, labels[batch][of], seen, rate)
        if share and 0 < labels.mean() < 1:
            self.bias[1] += np.log(share / (1 - share)) - np.log(labels.mean() / (1 - labels.mean()))

    def _learn(self, buckets, valid, halves, chosen, of, labels, seen, rate) -> None:
        """One softmax step on the chosen passages, through their averages to every n-gram in them."""
        last = np.cumsum(halves)[of] * HALF
        at = chosen[:, None] * HALF + np.arange(2 * HALF)
        inside = at < last[:, None]
        at = np.minimum(at, buckets.shape[1] - 1)
        gram, used = buckets[:, at], valid[:, at] & inside  # (n-gram length, passage, byte)
        count = np.maximum(used.sum((0, 2)), 1).astype(np.float32)
        average = (self.embed[gram] * used[..., None]).sum((0, 2)) / count[:, None]
        logits = average @ self.softmax + self.bias
        logits -= logits.max(1, keepdims=True)
        error = np.exp(logits)
        error /= error.sum(1, keepdims=True)
        error[np.arange(len(labels)), labels.astype(int)] -= 1
        error /= len(labels)
        to_average = (error @ self.softmax.T) / count[:, None]
        rows, place = np.unique(gram[used], return_inverse=True)
        passage = np.broadcast_to(np.arange(len(chosen))[None, :, None], gram.shape)[used]
        grad = np.stack([np.bincount(place, to_average[passage, e], len(rows)) for e in range(self.embed.shape[1])], 1)
        grad *= 40  # n-grams are rare: without this, averages would hardly move
        seen[0][rows] += grad**2
        self.embed[rows] -= rate * grad / np.sqrt(seen[0][rows])
        for i, (weight, grad) in enumerate(((self.softmax, average.T @ error), (self.bias, error.sum(0))), 1):
            seen[i] += grad**2
            weight -= (0.1 * rate * grad / np.sqrt(seen[i])).astype(np.float32)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 1000,
                 miss_cost: float = 3.0) -> SubwordBags:
    """Fit on a bounded sample: at most ``per_class`` labelled documents of each class.

    Scores are adjusted to the share of toxic documents among all labels, where one overlooked toxic
    document weighs as much as ``miss_cost`` clean ones taken for toxic.  Without labelled documents
    the model stays as it began, so scores are near one half.
    """
    texts, y = labelled_sample(docs, labels, "toxic", per_class)
    model = SubwordBags()
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    share = min(max(share or 0, 0.01), 0.99)
    weighed = miss_cost * share / (1 - share)
    model.fit([t.encode() for t in texts], y, share=weighed / (1 + weighed))
    return model


def toxicity_score(spark: SparkSession, model: SubwordBags, text: Column) -> Column:
    """The probability that a whole text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores([(t or "").encode() for t in texts]))

    return score(text)
