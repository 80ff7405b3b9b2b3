"""Language identification: sparse multinomial logistic regression on character n-grams.

Texts become TF-IDF weights of hashed character 1- to 3-grams. The model is
trained with follow-the-regularised-leader, whose elastic-net penalties leave
most weights at exactly zero, and its probabilities are calibrated with one
temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import ship

BUCKETS = 1 << 13
UNKNOWN = "und"


def gram_counts(text: str | None) -> np.ndarray:
    """Occurrences of the text's lower-cased character 1-, 2- and 3-grams by hash bucket."""
    chars = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    grams = np.zeros(len(chars), np.uint32)
    for n in range(1, 4):
        if len(chars) < n:
            break
        grams = grams[:len(chars) - n + 1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
        mixed = grams * np.uint32(0x9E3779B1)
        counts += np.bincount((mixed ^ (mixed >> np.uint32(15))) >> np.uint32(19), minlength=BUCKETS)
    return counts


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def gram_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: in how many texts each n-gram bucket occurs; bucket -1 counts the texts."""
    seen, texts = np.zeros(BUCKETS, np.int64), 0
    for batch in batches:
        for text in batch.column(0):
            seen += gram_counts(text.as_py()) > 0
            texts += 1
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, BUCKETS)), pa.array(np.append(texts, seen))], names=["bucket", "n"])


def weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF with logarithmic term frequency, scaled to length 1."""
    x = np.log1p(counts) * idf[:BUCKETS]
    return x / max(float(np.sqrt(x @ x)), 1e-12)


@dataclass
class LanguageModel:
    """Languages, inverse document frequencies, weights (bucket by language), bias, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def predict(self, text: str | None) -> tuple[str, float]:
        """Most likely language and its probability; `und` and 0 without a letter or a model."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0
        p = softmax((weighted(gram_counts(text), self.idf) @ self.weights + self.bias)
                    / self.temperature)
        return self.languages[int(p.argmax())], float(p.max())


def softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_the_leader(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int,
                      rate: float = 1.0, l1: float = 0.02, l2: float = 0.02, passes: int = 4
                      ) -> np.ndarray:
    """Weights by follow-the-regularised-leader with L1 and L2 penalties.

    rows hold each text's features and their values. Per weight it keeps the
    sum z of shifted gradients and the sum n of squared gradients; the weight
    is the minimiser of the penalised sum, which is 0 while |z| <= l1.
    """
    z = np.zeros((BUCKETS + 1, classes))
    n = np.zeros_like(z)

    def leader(at) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -pull / ((1 + np.sqrt(n[at])) / rate + l2)

    rng = np.random.default_rng(7)
    for _ in range(passes):
        for i in rng.permutation(len(rows)):
            at, x = rows[i]
            w = leader(at)
            off = softmax(x @ w)
            off[y[i]] -= 1
            g = x[:, None] * off
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / rate * w
            n[at] += g * g
    return leader(slice(None))


def fit_language(docs: DataFrame, sample: int = 4000) -> LanguageModel:
    """Learn from the text and non-null lang of docs, at most `sample` of them.

    Document frequencies come from all of docs; the regression is fitted on a
    sample chosen by a hash of the id, bounded per language so that rare
    languages are learned too. Without labelled rows every prediction is `und`.
    """
    seen = (docs.select("text").mapInArrow(gram_documents, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(BUCKETS + 1)
    counts[seen["bucket"].to_numpy() + 1] = seen["n"]
    idf = np.log((1 + counts[0]) / (1 + counts[1:])) + 1
    labelled = docs.where("lang IS NOT NULL").select("doc_id", "lang")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).toPandas()
    if not len(sizes):
        return LanguageModel([], idf, np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    each = max(1, sample // len(sizes))
    share = F.lit(0.0)
    for lang, n in zip(sizes["lang"], sizes["n"], strict=True):
        share = F.when(F.col("lang") == lang, F.lit(min(1.0, each / n))).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003 < share

    @F.pandas_udf("struct<at array<int>, count array<int>>")
    def sparse(texts):
        import pandas as pd

        found = [gram_counts(t) for t in texts]
        at = [np.flatnonzero(c).astype(np.int32) for c in found]
        return pd.DataFrame({"at": at, "count": [c[a].astype(np.int32) for c, a in zip(found, at)]})

    rows = (docs.where("lang IS NOT NULL").where(drawn)
            .select("doc_id", "lang", sparse(F.coalesce("text", F.lit(""))).alias("x"))
            .select("doc_id", "lang", "x.at", "x.count").toPandas()
            .sort_values("doc_id"))
    languages = sorted(rows["lang"].unique())
    y = np.searchsorted(languages, rows["lang"])
    features = []
    for at, count in zip(rows["at"], rows["count"], strict=True):
        at = np.asarray(at, np.int64)  # a plain empty list would count as floats
        x = np.log1p(count) * idf[at]
        x = x / max(float(np.sqrt(x @ x)), 1e-12)
        features.append((np.append(at, BUCKETS), np.append(x, 1.0)))
    held = np.random.default_rng(3).random(len(y)) < 0.15
    table = follow_the_leader([f for f, h in zip(features, held) if not h], y[~held], len(languages))
    logits = np.array([x @ table[at] for (at, x), h in zip(features, held) if h])
    return LanguageModel(languages, idf, table[:BUCKETS], table[BUCKETS],
                         fit_temperature(logits, y[held]) if held.any() else 1.0)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least logistic loss on texts the model has not seen."""
    choices = np.geomspace(0.1, 8, 61)
    loss = [-np.mean(np.log(softmax(logits / t)[np.arange(len(y)), y] + 1e-12)) for t in choices]
    return float(choices[int(np.argmin(loss))])


def language_of(model: LanguageModel, docs: DataFrame, text: str = "text") -> Column:
    """Column expression: struct of lang_pred (string) and score (double, 0 to 1)."""
    shipped = ship(docs.sparkSession, model)

    @F.pandas_udf("struct<lang_pred string, score double>")
    def predicted(texts):
        import pandas as pd

        known = LanguageModel(**shipped.value)
        return pd.DataFrame([known.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predicted(F.coalesce(F.col(text), F.lit("")))
