"""A text quality classifier: a small convolutional network over bytes.

Learned filters slide over the UTF-8 bytes of the whole text. Their responses are
max-pooled within overlapping chunks, the chunks' mean, smallest and largest
pooled values are combined by one hidden layer, and that gives one probability.
A passage of junk in a good text therefore shows as a chunk with unusual values
wherever it stands. Everything is plain NumPy; texts are scored piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from precoflow.llm.words import texts

FILTERS = 16
WIDTH = 6
HIDDEN = 16
HALF_CHUNK = 128  # a chunk is two halves; the next one starts half a chunk later
PIECE = 128 * HALF_CHUNK
# Training draws at most about this many labelled texts of each class; of a longer one, a piece of this many characters.
TRAINING_TEXTS = 1500
TRAINING_CHARS = 16_000
# Few texts are gone through more often, until the weights have been changed this many times.
LEAST_STEPS = 1200


@dataclass
class ByteNet:
    """The network's weights. ``filters[j, b, f]`` is what byte ``b`` at offset
    ``j`` adds to filter ``f``."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @classmethod
    def fresh(cls, seed: int) -> ByteNet:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return cls(
            draw(WIDTH, 256, FILTERS, scale=0.4), draw(3 * FILTERS, HIDDEN, scale=(3 * FILTERS) ** -0.5),
            np.zeros(HIDDEN, np.float32), draw(HIDDEN, scale=HIDDEN**-0.5), np.zeros(1, np.float32),
        )

    def weights(self) -> list[np.ndarray]:
        return [self.filters, self.hidden, self.hidden_bias, self.out, self.out_bias]

    def responses(self, raw: np.ndarray) -> np.ndarray:
        """Filter responses at every byte of ``raw`` but the last ``WIDTH - 1``, by half chunk."""
        n = len(raw) - WIDTH + 1
        total = self.filters[0].take(raw[:n], axis=0)
        for j in range(1, WIDTH):
            total += self.filters[j].take(raw[j : j + n], axis=0)
        return total.reshape(-1, HALF_CHUNK, FILTERS)

    def probability(self, data: bytes) -> float:
        """The probability that the whole text is good."""
        padded, halves = _padded(data)
        total, low, high, carried, chunks = 0.0, np.inf, -np.inf, None, max(halves - 1, 1)
        for start in range(0, halves * HALF_CHUNK, PIECE):
            pooled = self.responses(padded[start : min(start + PIECE, halves * HALF_CHUNK) + WIDTH - 1]).max(axis=1)
            if carried is not None:
                pooled = np.concatenate([carried, pooled])
            carried = pooled[-1:]
            if len(pooled) > 1:
                pooled = np.maximum(pooled[:-1], pooled[1:])
            elif halves > 1:
                continue
            total = total + pooled.sum(axis=0)
            low, high = np.minimum(low, pooled.min(axis=0)), np.maximum(high, pooled.max(axis=0))
        features = np.concatenate([total / chunks, low, high])
        logit = np.tanh(features @ self.hidden + self.hidden_bias) @ self.out + self.out_bias[0]
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _padded(data: bytes) -> tuple[np.ndarray, int]:
    """The bytes, filled up with zeros to whole half chunks (one at least) plus
    the filters' overhang; and the number of half chunks."""
    halves = max(1, -(-len(data) // HALF_CHUNK))
    raw = np.zeros(halves * HALF_CHUNK + WIDTH - 1, np.uint8)
    raw[: len(data)] = np.frombuffer(data, np.uint8)
    return raw, halves


def _gradients(net: ByteNet, data: bytes, label: float) -> list[np.ndarray]:
    """Gradients of the log loss for one text, by the order of ``weights()``."""
    raw, halves = _padded(data)
    values = net.responses(raw)
    at = values.argmax(axis=1)
    pooled = np.take_along_axis(values, at[:, None], axis=1)[:, 0]
    at = at + np.arange(halves)[:, None] * HALF_CHUNK
    if halves > 1:
        later = pooled[1:] > pooled[:-1]
        at, pooled = np.where(later, at[1:], at[:-1]), np.where(later, pooled[1:], pooled[:-1])
    every = np.arange(FILTERS)
    least, most = pooled.argmin(axis=0), pooled.argmax(axis=0)
    features = np.concatenate([pooled.mean(axis=0), pooled[least, every], pooled[most, every]])
    inner = np.tanh(features @ net.hidden + net.hidden_bias)
    error = 1 / (1 + np.exp(-np.clip(inner @ net.out + net.out_bias[0], -30, 30))) - label
    back = error * net.out * (1 - inner**2)
    from_mean, from_least, from_most = np.split(net.hidden @ back, 3)
    change = np.repeat(from_mean[None] / len(pooled), len(pooled), axis=0)
    change[least, every] += from_least
    change[most, every] += from_most
    filters = np.empty_like(net.filters)
    for j in range(WIDTH):
        cells = raw[at + j].astype(np.int64) * FILTERS + every
        filters[j] = np.bincount(cells.ravel(), change.ravel(), 256 * FILTERS).reshape(256, FILTERS)
    return [filters, np.outer(features, back), back, error * inner, np.array([error])]


def _within(good: bytes, bad: bytes, at: int) -> bytes:
    """``bad`` put into ``good`` at the first space from ``at`` on, or behind it."""
    cut = good.find(b" ", at)
    cut = len(good) if cut < 0 else cut
    return b" ".join([good[:cut], bad, good[cut + 1 :]])


def train(samples: list[tuple[bytes, int]], epochs: int = 10, batch: int = 16, rate: float = 0.01, seed: int = 7) -> ByteNet:
    """A network fitted to ``(text, label)`` pairs with Adam, step sizes falling to zero.

    Every other time, a bad text is shown inside a good one, so that the network learns to
    notice a passage of junk wherever it stands."""
    good = [text for text, label in samples if label == 1]
    net, rng, step = ByteNet.fresh(seed), np.random.default_rng(seed), 0
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights()]
    steps_an_epoch = max(1, -(-len(samples) // batch))
    epochs = max(epochs, -(-LEAST_STEPS // steps_an_epoch))
    steps = epochs * steps_an_epoch
    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for start in range(0, len(order), batch):
            chosen = [samples[i] for i in order[start : start + batch]]
            for i, (text, label) in enumerate(chosen):
                if label == 0 and good and rng.random() < 0.5:
                    around = good[rng.integers(len(good))]
                    chosen[i] = _within(around, text, rng.integers(len(around) + 1)), label
            sums = [sum(parts) / len(chosen) for parts in zip(*(_gradients(net, *s) for s in chosen), strict=True)]
            step += 1
            pace = rate * (1 - (step - 1) / steps)
            for weight, gradient, (mean, square) in zip(net.weights(), sums, moments, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (gradient**2 - square)
                weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def is_held_out(id_col: str = "doc_id", parts: int = 5):
    """Whether a row is kept out of training: a fixed part of all ids."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == 0, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str = "quality", limit: int = TRAINING_TEXTS) -> tuple[list[tuple[bytes, int]], float]:
    """Labelled texts, about ``limit`` of each class at most, drawn by a hash of their
    id among those not held out, of long ones a piece; and the log of how much likelier label 1 is
    among all of them than in the sample."""
    usable = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out()).select("doc_id", F.col(label).cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in usable.groupBy("label").count().collect()}
    every = {k: max(1, -(-n // limit)) for k, n in counts.items()}
    drawn = F.lit(False)
    for k, part in every.items():
        drawn = drawn | ((F.col("label") == k) & (F.pmod(F.xxhash64("doc_id"), F.lit(part)) == 0))
    # A hash of the id says where a long text's piece begins.
    length = F.char_length("text")
    begin = F.pmod(F.xxhash64(F.lit("piece"), "doc_id"), F.greatest(length - TRAINING_CHARS, F.lit(0)) + 1).cast("int") + 1
    pieces = docs.where("text IS NOT NULL").select("doc_id", F.substring("text", begin, F.lit(TRAINING_CHARS)).alias("text"))
    rows = pieces.join(F.broadcast(usable.where(drawn)), "doc_id")
    sample = [(r["text"].encode(), r["label"]) for r in rows.orderBy("doc_id", "text").collect()]
    taken = [sum(1 for _, y in sample if y == k) for k in (0, 1)]
    if not all(taken):
        return sample, 0.0
    return sample, float(np.log(counts[1] / counts[0]) - np.log(taken[1] / taken[0]))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``held_out``, ``score`` (the probability
    of label 1) and ``predicted``, 1 from ``threshold`` on.

    Only the text is read for a score; a null text is scored as an empty one. Where
    the labels outside the held-out part are missing or all alike, every score is
    that one label, or 0.5 without any."""
    sample, shift = training_sample(docs, labels)
    kinds = {y for _, y in sample}
    if len(kinds) < 2:
        known = float(next(iter(kinds))) if kinds else 0.5
        scored = docs.select("doc_id", is_held_out().alias("held_out"), F.lit(known).alias("score"))
    else:
        net = train(sample)
        net.out_bias += np.float32(shift)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = pa.array([net.probability(t) for t in texts(batch.column(2))], pa.float64())
                yield pa.record_batch([batch.column(0), batch.column(1), scores], ["doc_id", "held_out", "score"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
        scored = rows.mapInArrow(run, f"doc_id {kind}, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_poor_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents that the classifier predicts as label 0.
    Rows without an id stay."""
    poor = score_quality(docs, labels, threshold).where("predicted = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(poor, "doc_id", "left_anti").select(*docs.columns)
