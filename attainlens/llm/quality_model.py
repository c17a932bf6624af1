"""Quality classifier: a convolutional network over the bytes of a text, in numpy.

Learned filters slide over the whole text in overlapping windows of bytes.
Their responses are max-pooled within overlapping chunks, a small layer rates
each chunk, and the strongest ratings of the document combine into one
probability.  A filter sees odd byte patterns; a chunk where few filters
respond gives repetition away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes of a window, bytes from one window to the next, and windows of half a chunk.
WINDOW, STEP, HALF = 12, 4, 64
#: Bytes scored at once.
BATCH_BYTES = 400_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """Texts and 0/1 labels of at most ``per_class`` labelled rows of each class, chosen by a hash of the id.

    Ids that are null or have no text give no row.
    """
    known = labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("y")).where("id is not null")
    order = F.xxhash64("id"), "id"
    chosen = known.where("y = 0").orderBy(*order).limit(per_class).union(
        known.where("y = 1").orderBy(*order).limit(per_class))
    rows = (docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
            .join(F.broadcast(chosen), "id").toPandas().sort_values(["id", "text"]))
    return rows["text"].tolist(), rows["y"].to_numpy(np.float32)


def in_batches(texts: list[bytes], limit: int = BATCH_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``limit`` bytes, with the position of their first; a longer text stands alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > limit:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, texts[start:]


class ByteConvNet:
    """Byte embedding, filters, chunk layer and output weights."""

    def __init__(self, seed: int = 7, embedding: int = 6, filters: int = 32, hidden: int = 12):
        rng = np.random.default_rng(seed)
        shapes = {"embed": (256, embedding), "filters": (WINDOW * embedding, filters), "filter_bias": (filters,),
                  "layer": (filters, hidden), "layer_bias": (hidden,), "out": (hidden,), "out_bias": (1,)}
        self.weights = {k: (rng.normal(0, 1 / np.sqrt(s[0] if k != "embed" else 2), s) if "bias" not in k
                            else np.zeros(s)).astype(np.float32) for k, s in shapes.items()}

    def _forward(self, texts: list[bytes]) -> dict:
        w, half_bytes = self.weights, HALF * STEP
        halves = np.array([-(-(len(t) + WINDOW) // half_bytes) for t in texts])
        data = np.frombuffer(b"".join([t.ljust(n * half_bytes, b"\0") for t, n in zip(texts, halves)])
                             + bytes(WINDOW), np.uint8)
        vectors = w["embed"][data]
        width = vectors.shape[1]
        n = int(halves.sum()) * HALF
        windows = np.lib.stride_tricks.as_strided(
            vectors, (n, WINDOW * width), (STEP * width * 4, 4), writeable=False)
        response = np.maximum(windows @ w["filters"] + w["filter_bias"], 0)
        first = np.concatenate([[0], np.cumsum(halves)[:-1]])
        sizes = np.array([len(t) for t in texts])
        beyond = np.arange(n) - np.repeat(first * HALF, halves * HALF) >= np.repeat(-(-sizes // STEP), halves * HALF)
        response[beyond] = 0  # windows that start after the text's end
        response = response.reshape(-1, HALF, response.shape[1])
        half = response.max(1)
        owner = np.repeat(np.arange(len(texts)), halves)
        joins = np.append(owner[1:] == owner[:-1], False)[:, None]
        chunk = np.where(joins, np.maximum(half, np.roll(half, -1, 0)), half)
        rating = np.maximum(chunk @ w["layer"] + w["layer_bias"], 0)
        pooled = np.maximum.reduceat(rating, first)
        return {"data": data, "windows": windows, "response": response, "half": half, "joins": joins, "chunk": chunk,
                "rating": rating, "pooled": pooled, "owner": owner, "logit": pooled @ w["out"] + w["out_bias"][0]}

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text."""
        out = np.zeros(len(texts))
        for start, batch in in_batches(texts):
            out[start:start + len(batch)] = 1 / (1 + np.exp(-self._forward(batch)["logit"].astype(np.float64)))
        return out

    def gradients(self, texts: list[bytes], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss; each maximum passes its gradient to where it was reached."""
        f, w = self._forward(texts), self.weights
        error = (1 / (1 + np.exp(-f["logit"])) - labels) / len(texts)
        grads = {"out": f["pooled"].T @ error, "out_bias": np.array([error.sum()])}
        reached = (f["rating"] == f["pooled"][f["owner"]]) & (f["rating"] > 0)
        shared = np.zeros_like(f["pooled"])
        np.add.at(shared, f["owner"], reached)
        to_pool = error[:, None] * w["out"] / np.maximum(shared, 1)
        to_rating = reached * to_pool[f["owner"]]
        grads["layer"], grads["layer_bias"] = f["chunk"].T @ to_rating, to_rating.sum(0)
        to_chunk = to_rating @ w["layer"].T
        second = f["joins"] & (np.roll(f["half"], -1, 0) > f["half"])
        to_half = np.where(second, 0, to_chunk) + np.roll(np.where(second, to_chunk, 0), 1, 0)
        to_half *= f["half"] > 0
        at = np.flatnonzero(np.abs(to_half).sum(1) > 0)
        grad = to_half[at]
        grads["filter_bias"] = grad.sum(0)
        best = at[:, None] * HALF + f["response"][at].argmax(1)
        grads["filters"] = np.einsum("bf,bfk->kf", grad, f["windows"][best])
        back = (grad[:, :, None] * w["filters"].T).reshape(-1, w["embed"].shape[1])
        byte = f["data"][(best[:, :, None] * STEP + np.arange(WINDOW))].reshape(-1)
        grads["embed"] = np.stack([np.bincount(byte, back[:, e], 256) for e in range(back.shape[1])], 1)
        return grads

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 8, rate: float = 0.01, seed: int = 3) -> None:
        """Adam over shuffled batches of 24 texts, with a rate that falls to a tenth."""
        rng, step = np.random.default_rng(seed), 0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        total = epochs * -(-len(texts) // 24)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for batch in np.array_split(order, max(1, -(-len(texts) // 24))):
                if not len(batch):
                    continue
                step += 1
                grads = self.gradients([texts[i] for i in batch], labels[batch])
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    change = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
                    self.weights[k] -= (rate * (1 - 0.9 * step / total) * change).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 1000) -> ByteConvNet:
    """Fit the network on a bounded sample: at most ``per_class`` labelled documents of each class.

    Without a labelled document the network stays as it began, so scores are near one half.
    """
    texts, y = labelled_sample(docs, labels, "quality", per_class)
    model = ByteConvNet()
    model.fit([t.encode() for t in texts], y)
    return model


def quality_score(spark: SparkSession, model: ByteConvNet, text: Column) -> Column:
    """The probability that a whole text is good; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.scores([(t or "").encode() for t in texts]))

    return score(text)
