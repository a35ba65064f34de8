"""A text quality score from a small convolutional network over bytes.

Learned filters slide over the UTF-8 bytes of the whole text. Their responses
are max-pooled within overlapping chunks, so that a chunk of varied text
excites many filters and a repetitive one few. The pooled responses of all
chunks are averaged, their largest and smallest values taken, and all are
combined into one probability. Filters span four bytes; two bytes at a time are looked
up in a table made from the filters, which gives the same sums as multiplying.

Training runs in plain numpy on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hospark.llm.common import read, slices

FILTERS = 16
SPAN = 4
BYTE_FEATURES = 6
# Chunks of two steps, one step apart.
STEP = 128
# Labelled texts per class used for training at most, and epochs over them.
SAMPLE = 800
EPOCHS = 8
THRESHOLD = 0.3
BLOCK = 1 << 18


@dataclass
class Network:
    """The weights: byte features, filters over them, and the combination of pooled responses."""

    bytes_: np.ndarray    # 257 x BYTE_FEATURES; the last row stands for positions after the end
    filters: np.ndarray   # SPAN x BYTE_FEATURES x FILTERS
    bias: np.ndarray      # FILTERS
    mix: np.ndarray       # 3 x FILTERS: of the mean, largest and smallest response over chunks
    out: np.ndarray       # 2: constant, and for short texts, which excite few filters however good

    @classmethod
    def random(cls, seed: int = 0) -> Network:
        r = np.random.default_rng(seed)
        return cls(r.normal(0, 1, (257, BYTE_FEATURES)), r.normal(0, 0.4, (SPAN, BYTE_FEATURES, FILTERS)),
                   np.zeros(FILTERS), r.normal(0, 0.1, (3, FILTERS)), np.zeros(2))

    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def combine(self, chunks: np.ndarray, size: int) -> tuple[float, np.ndarray, np.ndarray]:
        """The probability for a text's pooled chunks, and what it was combined from."""
        pooled = np.stack((chunks.mean(axis=0), chunks.max(axis=0), chunks.min(axis=0)))
        short = np.array([1.0, np.exp(-size / STEP)])
        total = (pooled * self.mix).sum() + short @ self.out
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30)))), pooled, short


def text_bytes(text: bytes) -> np.ndarray:
    """The bytes of a text, at least one, and padding (256) for the filters that reach over its end."""
    padded = np.full(max(1, len(text)) + SPAN - 1, 256, np.int32)
    padded[:len(text)] = np.frombuffer(text, np.uint8)
    return padded


class Scorer:
    """Scores whole texts with a trained network."""

    def __init__(self, network: Network):
        n = network
        parts = np.einsum("be,sef->sbf", n.bytes_, n.filters)
        self.first = (parts[0][:, None] + parts[1][None]).reshape(-1, FILTERS).astype("f4")
        self.second = (parts[2][:, None] + parts[3][None]).reshape(-1, FILTERS).astype("f4")
        self.network = n

    def pooled(self, padded: np.ndarray) -> np.ndarray:
        """The largest response of each filter in each step; the last step ends with the text."""
        pairs = padded[:-1] * 257 + padded[1:]
        size = len(padded) - SPAN + 1
        even = size - size % STEP
        spans = [(at, min(at + BLOCK, even)) for at in range(0, even, BLOCK)]
        if size % STEP:
            spans.append((max(0, size - STEP), size))
        steps = []
        for at, end in spans:
            response = self.first[pairs[at:end]]
            response += self.second[pairs[at + 2:end + 2]]
            steps.append(response.reshape(-1, min(STEP, end - at), FILTERS).max(axis=1))
        return np.concatenate(steps)

    def score(self, text: bytes) -> float:
        """The probability that a text is good."""
        steps = self.pooled(text_bytes(text))
        chunks = np.maximum(steps[1:], steps[:-1]) if len(steps) > 1 else steps
        return self.network.combine(np.tanh(chunks + self.network.bias), len(text))[0]


def _gradient(n: Network, padded: np.ndarray, label: float, weight: float) -> list[np.ndarray]:
    """The gradient of one text's weighted log loss."""
    size = len(padded) - SPAN + 1
    windows = np.lib.stride_tricks.sliding_window_view(n.bytes_[padded], SPAN, axis=0).transpose(0, 2, 1)
    response = windows.reshape(size, -1) @ n.filters.reshape(-1, FILTERS)
    even = size - size % STEP
    at = response[:even].reshape(-1, STEP, FILTERS).argmax(axis=1) + np.arange(0, even, STEP)[:, None]
    if size % STEP:
        tail = max(0, size - STEP)
        at = np.concatenate((at, response[tail:].argmax(axis=0)[None] + tail))
    top = np.take_along_axis(response, at, axis=0)
    if len(at) > 1:
        later = top[1:] > top[:-1]
        at, top = np.where(later, at[1:], at[:-1]), np.where(later, top[1:], top[:-1])
    chunks = np.tanh(top + n.bias)
    score, pooled, short = n.combine(chunks, size)

    error = weight * (score - label)
    back = np.repeat(error * n.mix[:1] / len(chunks), len(chunks), axis=0)
    each = np.arange(FILTERS)
    back[chunks.argmax(axis=0), each] += error * n.mix[1]
    back[chunks.argmin(axis=0), each] += error * n.mix[2]
    back *= 1 - chunks ** 2
    filters, bytes_ = np.zeros_like(n.filters), np.zeros_like(n.bytes_)
    for f in range(FILTERS):
        filters[:, :, f] = np.tensordot(back[:, f], windows[at[:, f]], axes=(0, 0))
        for s in range(SPAN):
            np.add.at(bytes_, padded[at[:, f] + s], back[:, f, None] * n.filters[s, :, f])
    return [bytes_, filters, back.sum(axis=0), error * pooled, error * short]


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 0) -> Network:
    """Fits a network by Adam on small batches; both classes weigh the same.

    With one class only, the network gives that class to every text.
    """
    n = Network.random(seed)
    labels = np.asarray(labels, float)
    if not len(texts) or labels.min() == labels.max():
        for w in n.weights()[3:]:
            w[:] = 0
        n.out[0] = 3.0 if not len(texts) or labels[0] else -3.0
        return n
    share = labels.mean()
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
    padded = [text_bytes(t) for t in texts]
    order, weights = np.random.default_rng(seed), n.weights()
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    batch = 16
    total = epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        shuffled = order.permutation(len(texts))
        for at in range(0, len(texts), batch):
            rows = shuffled[at:at + batch]
            sums = [sum(g) / len(rows) for g in zip(*(_gradient(n, padded[i], labels[i], weight[i]) for i in rows))]
            step += 1
            rate = 0.02 * (1 - step / (total + 1))
            for w, g, m, v in zip(weights, sums, first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return n


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> pd.DataFrame:
    """Up to about ``per_class`` texts (body, quality) of each class, chosen by a hash of doc_id."""
    known = (labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .withColumn("draw", F.abs(F.xxhash64("doc_id") % 1_000_000) / 1_000_000))
    counts = dict(known.groupBy("quality").count().collect())
    shares = [F.when(F.col("quality") == q, F.lit(min(1.0, per_class / n))) for q, n in counts.items()]
    if not shares:
        return pd.DataFrame({"body": [], "quality": []})
    chosen = known.where(F.col("draw") < F.coalesce(*shares)).select("doc_id", "quality")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return (docs.select("doc_id", body.alias("body")).join(F.broadcast(chosen), "doc_id")  # a row for each sampled text
            .orderBy("doc_id", "body").select("body", "quality").toPandas())


def held_out(doc_id) -> F.Column:
    """True for the fifth of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE) -> Network:
    """A network trained on a bounded sample of the labelled documents outside the held-out fifth."""
    sample = labelled_sample(docs, labels.where(~held_out(F.col("doc_id"))), per_class)
    return train([bytes(b) for b in sample.body], sample.quality.to_numpy())


def quality_scores(docs: DataFrame, network: Network, threshold: float = THRESHOLD) -> DataFrame:
    """The quality of each row of ``docs`` (doc_id, text), from its whole text alone.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from
    ``threshold`` on). Null and empty texts are scored as texts without bytes.
    Rows without a doc_id are scored like others, repeated rows as often as
    they occur, other columns are ignored, and an empty table gives an empty result.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for part in slices(batches):
            scores = [scorer.score(t) for t in part.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    scored = (docs.select(F.col("doc_id").cast("long"), body.alias("body"))
              .mapInArrow(compute, "doc_id long, score double"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, labelled_docs: DataFrame | None = None,
              threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that score below ``threshold``.

    Each row is judged by its own text, whatever its doc_id. The network learns from
    the labelled rows of ``labelled_docs``, by default of ``docs``.
    """
    network = train_on(docs if labelled_docs is None else labelled_docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for part in slices(batches):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            yield part.filter(pa.array([scorer.score(t or b"") >= threshold for t in texts], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole ``documents`` table, learned from ``labels``."""
    docs = read(spark, source_dir, "documents")
    return quality_scores(docs, train_on(docs, read(spark, source_dir, "labels")))
