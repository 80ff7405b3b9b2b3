"""Prefix trie, chat formatting and centroid clustering against plain computations.

All conversations and vectors are made up for the tests.
"""

import hashlib
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cohortlab.llm import chat_format, frames, jobs, prefix_trie
from cohortlab.llm.centroids import cluster_vectors

TURNS = "conv_id long, turn long, role string, text string, path_a string, depth string, cluster string"


def conversations(spark, rows):
    """rows of (conv_id, turn, role, text); three more columns clash with result names."""
    return spark.createDataFrame([(*r, "own", "own", "own") for r in rows], TURNS)


def random_talks(seed=5):
    """Talks of up to 19 turns over few texts, so that many share beginnings; some are copies."""
    rng = random.Random(seed)
    talks = {c: [(rng.choice(["user", "assistant", None]), rng.choice(["a", "bb", "é", "", None]))
                 for _ in range(rng.choice([1, 2, 3, 4, 5, 8, 9, 19]))] for c in range(60)}
    for c in range(60, 90):
        talks[c] = talks[rng.randrange(3)]
    for c in range(90, 110):
        talks[c] = talks[7][:rng.randrange(1, 6)]
    return talks


def expected_trie(talks):
    members, children, leaves, saved = defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for c, turns in talks.items():
        turns = [(r or "", t or "") for r, t in turns]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns)))
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, inside in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(inside) - 1) * len(node[-1][1]) if node else 0
    return {(min(inside)[0], len(node),
             min(members[node[:-1]])[0] if node else None, len(inside), children[node], leaves[node], saved[node],
             hashlib.sha256(",".join(str(c) for c, n in sorted(inside) if n == len(node)).encode()).hexdigest())
            for node, inside in members.items()}


def test_trie_equals_a_plain_one(spark):
    talks = random_talks()
    rows = [(c, None if i == 0 else i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    ids = spark.createDataFrame([(c,) for c in [*talks, 500, 501]], "conv_id long")
    random.Random(1).shuffle(rows)
    got = jobs.trie_nodes(conversations(spark, [*rows, (None, 0, "user", "lost")]), ids).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == expected_trie(talks | {500: [], 501: []})


def test_trie_of_nothing_is_empty(spark):
    nodes, ends = prefix_trie.prefix_trie(conversations(spark, []))
    assert nodes.count() == ends.count() == 0


def test_totals_before_each_row_cross_stretches(spark):
    rows = spark.range(50).select((F.col("id") % 3).alias("g"), F.col("id").alias("at"), F.col("id").alias("n"))
    got = frames.totals_before(rows, "g", "at", ["n"], F.sum, lambda a, b: a + b, width=4).collect()
    assert sorted(map(tuple, got)) == sorted((i % 3, i, sum(range(i % 3, i, 3))) for i in range(50))


MARKED = ["</s>[INST] ok [/INST]", "<\\s>", "<\\\\\\/s>[[:]", "[ROLE]user[:]", "[SYS", "\\", "<<s>>", "a\nb", "", None]


def test_formatted_conversations_read_back(spark):
    """Texts and roles that hold the template's own marks, escaped ones too."""
    rng = random.Random(2)
    talks = {c: [(rng.choice(["user", "assistant", "system", "tool[:]", "[ROLE]", None]), rng.choice(MARKED))
                 for _ in range(rng.randrange(1, 12))] for c in range(40)}
    talks[99] = [("assistant", "long " * 50_000)]
    rows = [(c, i, r, t) for c, turns in talks.items() for i, (r, t) in enumerate(turns)]
    got = {r["conv_id"]: tuple(r)[1:5] for r in jobs.chat_digests(conversations(spark, rows)).collect()}
    for c, turns in talks.items():
        said = "".join(f"{r or ''}\n{t or ''}\n" for r, t in turns)
        learned = "".join(t or "" for r, t in turns if r == "assistant")
        assert got[c] == (len(turns), hashlib.sha256(said.encode()).hexdigest(),
                          len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert jobs.chat_digests(conversations(spark, [])).count() == 0


def test_no_text_opens_or_closes_a_turn(spark):
    rows = [(0, i, "user", t) for i, t in enumerate(MARKED)]
    segments = chat_format.chat_segments(conversations(spark, rows)).orderBy("position", "part").collect()
    marks = [m for pair in chat_format.INSTRUCTIONS.marks.values() for m in pair] + list(chat_format.INSTRUCTIONS.named)
    assert [s["text"] for s in segments if s["part"] == 0] == ["[INST]"] * len(MARKED)
    assert not [s for s in segments if s["part"] == 1 and any(m in s["text"] for m in marks)]


def test_turn_order_follows_the_template(spark):
    roles = ["system", "user", "assistant", "assistant", "user", None, "user"]
    rows = [(1, i, r, "x") for i, r in enumerate(roles)] + [(2, 0, "assistant", "x"), (3, None, "user", "x")]
    got = (chat_format.chat_segments(conversations(spark, rows)).where("part = 1")
           .orderBy("conv_id", "position").collect())
    assert [s["in_order"] for s in got] == [True, True, True, False, True, False, False, False, True]
    assert [s["loss"] for s in got] == [r == "assistant" for r in roles] + [True, False]


def plain_clusters(vectors, k, rounds, scale, seed):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in vectors.items()}
    middles = [whole[i] for i in sorted(whole, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]]

    def place(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m, strict=True)), n) for n, m in enumerate(middles))
    for _ in range(rounds):
        groups = defaultdict(list)
        for v in whole.values():
            groups[place(v)[1]].append(v)
        middles = [[sum(x) // len(groups[n]) for x in zip(*groups[n], strict=True)] if n in groups else m
                   for n, m in enumerate(middles)]
    return {i: (place(v)[1], place(v)[0]) for i, v in whole.items()}, middles


@pytest.mark.parametrize("k", [3, 8, 60])
def test_clusters_equal_a_plain_computation(spark, k):
    rng = random.Random(k)
    vectors = {i: [rng.choice([-1.5, 0.0, 0.25, 3.0]) for _ in range(4)] for i in range(50)}
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [float("-inf")] * 4),
           (104, [1.0]), (105, [])]
    rows = spark.createDataFrame([(i, v, "own") for i, v in [*vectors.items(), *odd]],
                                 "vec_id long, embedding array<float>, cluster string")
    placed, middles = cluster_vectors(rows, length=4, k=k, rounds=6, scale=64, seed=3)
    want, want_middles = plain_clusters(vectors, k, 6, 64, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in placed.collect()} == want
    assert middles == want_middles


def test_no_vectors_give_no_clusters(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    placed, middles = cluster_vectors(none)
    assert placed.count() == 0 and middles == []
