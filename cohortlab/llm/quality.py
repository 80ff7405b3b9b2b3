"""Quality classifier: random-indexing word vectors and a two-layer network.

Every word owns a sparse random index vector; a word's vector is the sum of
the index vectors of its neighbours over the whole corpus, so words used in
the same surroundings get similar vectors. A document is described by the mean
and spread of its word vectors and the products of neighbouring ones, and a
small network with a calibrated temperature turns that into the probability of
good quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import ship

BUCKETS = 1 << 14
DIMENSIONS = 32
NONZERO = 4
HIDDEN = 32
FEATURES = 3 * DIMENSIONS
#: Words whose vectors are gathered at a time.
PIECE = 1 << 14
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Byte classes: letters and all non-ASCII bytes 1, digits 2, white space 0, other signs 3.
KIND = np.array([0 if c in b" \t\n\r\x0b\x0c" else 2 if 48 <= c < 58
                 else 1 if c >= 128 or chr(c).isalpha() else 3 for c in range(256)], np.uint8)


def word_buckets(text: str | None) -> np.ndarray:
    """Bucket of every word and every run of signs in the text, in order."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    if not len(data):
        return np.zeros(0, np.int64)
    kind = KIND[data]
    starts = np.flatnonzero(np.append(True, kind[1:] != kind[:-1]))
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    mixed = (data.astype(np.uint64) + np.uint64(1)) * (place.astype(np.uint64) * np.uint64(2)
                                                       + np.uint64(1)) * MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    words = np.add.reduceat(mixed * MULTIPLIER, starts)
    return (words[kind[starts] > 0] >> np.uint64(50)).astype(np.int64)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of each bucket's index vector."""
    rng = np.random.default_rng(11)
    places = np.argsort(rng.random((BUCKETS, DIMENSIONS)), axis=1)[:, :NONZERO]
    return places, rng.choice([-1.0, 1.0], (BUCKETS, NONZERO))


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: for every bucket, the summed index vectors of its neighbours."""
    places, signs = index_vectors()
    sums = np.zeros(BUCKETS * DIMENSIONS)
    waiting, size = [], 0

    def add() -> None:
        words = np.concatenate(waiting)
        for here, there in ((words[1:], words[:-1]), (words[:-1], words[1:])):
            pair = (here >= 0) & (there >= 0)
            here, there = here[pair] * DIMENSIONS, there[pair]
            for k in range(NONZERO):
                sums[:] += np.bincount(here + places[there, k], signs[there, k],
                                       BUCKETS * DIMENSIONS)

    for batch in batches:
        for text in batch.column(0):
            waiting += [word_buckets(text.as_py()), np.array([-1])]
            size += len(waiting[-2])
            if size > 1_000_000:
                add()
                waiting, size = [], 0
    if waiting:
        add()
    table = sums.reshape(BUCKETS, DIMENSIONS)
    used = np.flatnonzero(np.abs(table).any(axis=1))
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), *(pa.array(table[used, d]) for d in range(DIMENSIONS))],
        names=["bucket", *(f"d{d}" for d in range(DIMENSIONS))])


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Word vectors from the whole corpus: a fixed table of BUCKETS rows."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    schema = "bucket long, " + ", ".join(f"{n} double" for n in names)
    rows = (docs.select(text).mapInArrow(neighbour_sums, schema)
            .groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names)).toPandas())
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if len(rows):
        found = rows[names].to_numpy()
        found /= np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
        vectors[rows["bucket"].to_numpy()] = found
    return vectors


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors, and the mean product of neighbours.

    The last part tells running text from a word that repeats. A text without
    words has zeros. Long texts are summed piece by piece.
    """
    words = word_buckets(text)
    first, second, pairs = np.zeros((3, DIMENSIONS))
    for low in range(0, len(words), PIECE):
        rows = vectors[words[low:low + PIECE + 1]]
        pairs += np.einsum("ij,ij->j", rows[1:], rows[:-1])
        first += rows[:PIECE].sum(axis=0)
        second += np.einsum("ij,ij->j", rows[:PIECE], rows[:PIECE])
    mean = first / max(1, len(words))
    spread = np.sqrt(np.maximum(second / max(1, len(words)) - mean * mean, 0))
    return np.concatenate([mean, spread, pairs / max(1, len(words) - 1)])


@dataclass
class QualityModel:
    """Word vectors, scaling, the two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        logits = _forward((features - self.centre) / self.scale, self.layers)[1]
        return 1 / (1 + np.exp(-np.clip(logits / self.temperature, -50, 50)))


def _forward(x: np.ndarray, layers: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    w1, b1, w2, b2 = layers
    hidden = np.tanh(x @ w1 + b1)
    return hidden, hidden @ w2 + b2[0]


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 60) -> list[np.ndarray]:
    """Two layers by Adam on the logistic loss, in small batches."""
    rng = np.random.default_rng(5)
    layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
              rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    step = 0
    for _ in range(max(epochs, -(-2000 * 64 // len(x)))):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // 64)):
            hidden, logits = _forward(x[rows], layers)
            off = (1 / (1 + np.exp(-np.clip(logits, -50, 50))) - y[rows]) / len(rows)
            back = np.outer(off, layers[2]) * (1 - hidden * hidden)
            slopes = [x[rows].T @ back + 1e-4 * layers[0], back.sum(0),
                      hidden.T @ off + 1e-4 * layers[2], np.array([off.sum()])]
            step += 1
            for w, g, m, v in zip(layers, slopes, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least logistic loss on rows the network has not seen."""
    choices = np.geomspace(0.25, 8, 61)
    loss = [np.mean(np.logaddexp(0, np.where(y > 0, -logits, logits) / t)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> QualityModel:
    """Learn from labels (doc_id, quality) of at most `sample` documents.

    Word vectors use every document; only the network is fitted on the sample,
    chosen by a hash of the id. With no labels, or labels of one class only,
    the probability is the (smoothed) share of good labels.
    """
    vectors = word_vectors(docs)
    chosen = (labels.where("quality IS NOT NULL").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    shipped = docs.sparkSession.sparkContext.broadcast(vectors)

    @F.pandas_udf("array<double>")
    def features(texts):
        return texts.map(lambda t: pooled(t, shipped.value))

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", features(F.coalesce("text", F.lit(""))).alias("x"))
            .toPandas().sort_values("doc_id"))
    y = (rows["quality"].to_numpy() > 0).astype(float)
    x = np.stack(rows["x"]) if len(rows) else np.zeros((0, FEATURES))
    if len(np.unique(y)) < 2:
        share = (y.sum() + 1) / (len(y) + 2)
        flat = [np.zeros((FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN),
                np.array([np.log(share / (1 - share))])]
        return QualityModel(vectors, np.zeros(FEATURES), np.ones(FEATURES), flat, 1.0)
    centre, scale = x.mean(0), x.std(0) + 1e-6
    x = (x - centre) / scale
    held = np.random.default_rng(3).random(len(x)) < 0.15
    fitted = fit_network(x[~held], y[~held])
    temperature = fit_temperature(_forward(x[held], fitted)[1], y[held]) if held.any() else 1.0
    return QualityModel(vectors, centre, scale, fitted, temperature)


def quality_score(model: QualityModel, docs: DataFrame, text: str = "text") -> Column:
    """Column expression: probability (0 to 1) that a text is good; null counts as empty."""
    shipped = ship(docs.sparkSession, model)

    @F.pandas_udf("double")
    def score(texts):
        m = QualityModel(**shipped.value)
        if not len(texts):
            return texts.astype(float)
        x = np.stack([pooled(t, m.vectors) for t in texts])
        return type(texts)(m.probability(x))

    return score(F.coalesce(F.col(text), F.lit("")))
