"""Token counts under a unigram model, shared between pre-tokens through a trie.

A text's tokens are the pieces with the highest summed log-probability. The
distinct pre-tokens of a batch are inserted in a trie; the best score of a
prefix is computed when its node is made, from the nodes above it, so
pre-tokens with a common beginning share that work. The node that ends a
pre-token holds its count.
"""

from __future__ import annotations

import base64
import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.byte_pairs import by_characters
from cohortlab.llm.pretokens import Numbering, pretokens


def read_unigrams(spark: SparkSession, path: str) -> dict[bytes, float]:
    """Log-probabilities of the pieces in a rank file (a Base64 piece and its rank per line).

    Such a file lists pieces from frequent to rare, so probabilities follow
    Zipf's law: in proportion to 1 / (rank + 1).
    """
    if "://" in path:
        lines = [r[0] for r in spark.read.text(path).collect()]
    else:
        with open(path, encoding="ascii") as file:
            lines = file.read().splitlines()
    ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(str.split, filter(None, lines))}
    total = math.log(sum(1 / (r + 1) for r in ranks.values()))
    return {piece: -math.log(r + 1) - total for piece, r in ranks.items()}


def best_counts(words: Iterable[bytes], pieces: dict[bytes, float]) -> list[int]:
    """Number of tokens on each word's best path; of equally good paths, the shortest.

    Bytes that no piece covers count as one token each, at a score below any piece.
    """
    sizes = sorted({len(p) for p in pieces})
    unknown = min(pieces.values(), default=0.0) - 10
    child: dict[int, int] = {}
    score, count, found = [0.0], [0], []
    for word in words:
        path = [0]
        for end, byte in enumerate(word, 1):
            key = path[-1] << 8 | byte
            node = child.get(key)
            if node is None:
                node = child[key] = len(score)
                above = path[-1]
                best, tokens = score[above] + unknown, count[above] + 1
                for size in sizes:
                    if size > end:
                        break
                    value = pieces.get(word[end - size:end])
                    if value is not None:
                        above = path[end - size]
                        value += score[above]
                        if value > best or value == best and count[above] + 1 < tokens:
                            best, tokens = value, count[above] + 1
                score.append(best)
                count.append(tokens)
            path.append(node)
        found.append(count[path[-1]])
    return found


def count_texts(texts: list[str | None], pieces: dict[bytes, float]) -> np.ndarray:
    """Tokens of each text; null and empty texts have none."""
    known = Numbering()
    numbers = [np.fromiter(map(known.__getitem__, pretokens(t or "")), np.int64) for t in texts]
    counts = np.array(best_counts((w.encode("utf-8", "replace") for w in known), pieces), np.int64)
    return np.array([int(counts[n].sum()) if len(n) else 0 for n in numbers], np.int64)


def token_count(spark: SparkSession, pieces: dict[bytes, float], text: str = "text") -> Column:
    """Column expression: number of tokens (long) of a text under the unigram model."""
    shipped = spark.sparkContext.broadcast(pieces)

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([count_texts(run, shipped.value) for run in by_characters(texts)]))

    return count(F.coalesce(F.col(text), F.lit("")))
