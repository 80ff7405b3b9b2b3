"""Each corpus operator on small rows, odd ones included, against a plain computation.

All texts, labels and vectors are made up for the tests.
"""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlab.llm import boilerplate, byte_pairs, components, frames, language, mixing, near_vectors, quality
from cohortlab.llm import sharding, simhash, token_counts, top_products

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, component_id string"


def documents(spark, rows):
    """rows of (doc_id, text, lang, source); two more columns clash with result names."""
    return spark.createDataFrame([(i, t, la, s, len(t or ""), "own", "own") for i, t, la, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null and empty texts, white space only, one long text, copies, null language and source."""
    return documents(spark, [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", None, "a"), (4, "word " * 30_000, "en", None),
        (5, "same text here today", "en", "b"), (6, "same text here today", "de", "a"), (7, "!?", "fr", "b"), (8, "é", "fr", "c")])


@pytest.fixture(scope="module")
def none(spark):
    return documents(spark, [])


def test_quality_learns_from_labels_and_scores_every_row(spark, odd, none):
    rng = random.Random(4)
    words = ["the", "river", "runs", "under", "stone", "and", "old", "trees", "stand", "near", "water"]
    good = [" ".join(rng.choices(words, k=40)) for _ in range(150)]
    bad = [" ".join(w + "%%%" for w in rng.choices(words, k=40)) for _ in range(150)]
    docs = documents(spark, [(i, t, "en", "a") for i, t in enumerate(good + bad)])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300) if i % 3], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(model, docs).alias("p")).toPandas()
    unseen = scored[scored.doc_id % 3 == 0]
    assert ((unseen.p >= 0.5) == (unseen.doc_id < 150)).mean() > 0.97
    p = odd.select(quality.quality_score(model, odd).alias("p")).toPandas().p
    assert len(p) == 8 and p.between(0, 1).all()
    flat = quality.fit_quality(none, labels)
    assert none.select(quality.quality_score(flat, none)).count() == 0


@pytest.mark.parametrize("blocks, weights", [
    ({"a": 700, "b": 90, None: 33, "d": 1}, {"a": 5.0, "b": 3.0, None: 1.5, "d": 0.5}),
    (dict.fromkeys("abc", 20_000), dict.fromkeys("abc", 1.0)),
    ({"a": 90_000, "b": 90_000, "c": 12}, {"a": 0.61803, "b": 0.38187, "c": 0.0001}),
    ({i: 40_000 if i == 0 else 4_000 for i in range(20)}, {i: 7.3 if i == 0 else 1 + i / 97 for i in range(20)}),
])
def test_mixing_stays_within_one_block_of_every_target(blocks, weights):
    plan, taken = mixing.mixing_plan(blocks, weights), dict.fromkeys(blocks, 0)
    for phase, first, after in zip(plan, mixing.pieces_of(plan), mixing.pieces_of(plan)[1:], strict=False):
        rows = np.array([r for n in range(after - first) for r in mixing.piece_slots(phase, n)])
        assert rows[:, 0].tolist() == list(range(phase.length))
        total = sum(weights[s] for s in phase.sources)
        for i, source in enumerate(phase.sources):
            mine = rows[:, 1] == i
            assert phase.done[i] == taken[source] and rows[mine, 2].tolist() == list(range(mine.sum()))
            taken[source] += int(mine.sum())
            target = weights[source] / total * np.arange(1, phase.length + 1)
            assert np.abs(np.cumsum(mine) - target).max() < 1
    assert taken == blocks


def test_mixing_places_every_document_once(spark, odd, none):
    docs = documents(spark, [(i, "x", "en", "big" if i % 3 else f"s{i % 7}") for i in range(2000)])
    placed = mixing.mix_sources(docs).toPandas()
    assert sorted(placed.doc_id) == list(range(2000)) and not placed.duplicated(["slot", "place"]).any()
    assert sorted(mixing.mix_sources(odd).toPandas().doc_id) == list(range(1, 9))
    assert mixing.mix_sources(none).count() == 0
    order = [r.doc_id for r in mixing.in_mixed_order(docs).select("doc_id").collect()]
    assert order == placed.sort_values(["slot", "place"]).doc_id.tolist()
    assert mixing.in_mixed_order(odd).columns == odd.columns


def test_mixed_order_keeps_documents_without_an_id(spark):
    docs = documents(spark, [(None if i % 3 else i, f"text {i}", "en", f"s{i % 2}") for i in range(60)])
    assert sorted(r.text for r in mixing.in_mixed_order(docs).collect()) == sorted(f"text {i}" for i in range(60))


def test_best_fit_takes_the_tightest_room():
    rng = random.Random(2)
    sizes = [rng.randint(1, 60) for _ in range(300)]
    rooms, expected = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(room, s) for s, room in enumerate(rooms) if room >= sizes[i]]
        s = min(fits)[1] if fits else len(rooms)
        if not fits:
            rooms.append(100)
        rooms[s] -= sizes[i]
        expected[i] = s
    placed = sharding.best_fit_decreasing(list(Counter(sizes).items()), 100)
    got = Counter()
    for size, shard, n in placed:
        got[size, shard] += n
    assert got == Counter(zip(sizes, expected, strict=True))


def test_small_groups_fill_the_shards_beside_a_large_one():
    for sizes, loads in (([(1000, 1), (1, 700)], [100] * 7 + [1000]), ([(9, 2), (8, 1), (1, 5)], [0, 1, 1, 1, 1, 1, 8, 9, 9]),
                         ([(5, 1)], [0] * 7 + [5]), ([(10, 80)], [100] * 8)):
        full = Counter(dict.fromkeys(range(len(loads)), 0))
        for size, shard, n in sharding.level_shards(sizes, len(loads)):
            full[shard] += size * n
        assert sorted(full.values()) == loads


def test_chains_link_in_few_rounds(spark, monkeypatch):
    ids = np.random.default_rng(8).permutation(4096).tolist()
    rounds = []
    monkeypatch.setattr(components, "stored", lambda df, purpose: rounds.append(purpose) or frames.stored(df, purpose))
    links = spark.createDataFrame(list(zip(ids[:-1], ids[1:], strict=True)), "a long, b long")
    assert {r.root for r in components.components(links).collect()} == {0}
    assert rounds.count("told") < 30


def test_shards_are_level_and_keep_copies_together(spark, odd, none):
    rng = random.Random(3)
    docs = documents(spark, [(i, "x" * rng.choice([5, 40, 300, 301]), "en", "a") for i in range(400)]
                     + [(i, "y" * i, "en", "a") for i in range(400, 900)])
    out = sharding.shard_documents(docs, 4).join(docs.select("doc_id", "text"), "doc_id").toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 400
    assert out.groupby("text").shard.nunique().max() == 1
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in out.groupby("shard"))
    rows = {r.doc_id: r for r in sharding.shard_documents(odd, 8).collect()}
    assert len(rows) == 8 and rows[1].size == 1 and rows[1].text_crc32 is None and rows[5].shard == rows[6].shard
    assert sharding.shard_documents(none).count() == 0


def test_lines_on_many_sites_go_but_one_copy_stays(spark, odd, none):
    rows = [(i, f"own line {i}\nShared by all.\n\nOn few sites {i % 2}", "en", f"s{i}") for i in range(12)]
    rows += [(i, "Often on one site.", "en", "one") for i in range(20, 60)]
    out = {r.doc_id: r for r in boilerplate.drop_shared_lines(documents(spark, rows), min_sites=7).collect()}
    assert out[0].text == rows[0][1] and out[30].text == "Often on one site."
    assert all(out[i].text == f"own line {i}\n\nOn few sites {i % 2}" and out[i].lines_removed == 1 for i in range(1, 12))
    kept = {r.doc_id: r.text for r in boilerplate.drop_shared_lines(odd).collect()}
    assert kept == {r.doc_id: r.text for r in odd.collect()}
    assert boilerplate.drop_shared_lines(none).count() == 0


def test_paragraph_breaks_stay_in_texts_with_windows_line_ends(spark):
    rows = [(i, f"own {i}\r\n\r\nShared\r\n\t\r\nend {i}", "en", f"s{i}") for i in range(12)]
    out = {r.doc_id: r.text for r in boilerplate.drop_shared_lines(documents(spark, rows)).collect()}
    assert out == {i: f"own {i}\r\n\r\n" + "Shared\r\n" * (i == 0) + f"\t\r\nend {i}" for i in range(12)}


@pytest.mark.parametrize("size", [80, 400, 4000])
def test_licence_lines_go_at_every_table_size(spark, size):
    licence = "Released under the MIT License."
    rows = [(i, f"own line {i}" + f"\n{licence}" * (i % 16 == 0), "en", f"s{i // 16 % 20}") for i in range(size)]
    out = {r.doc_id: r.text for r in boilerplate.drop_shared_lines(documents(spark, rows)).collect()}
    assert out == {i: f"own line {i}" + f"\n{licence}" * (i == 0) for i in range(size)}


def test_near_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 16))
    x = np.concatenate([x, x[:20] + rng.normal(size=(20, 16)) * 0.2, x[:3], x[:5] * 7])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    bad = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    df = spark.createDataFrame(rows + [(100 + i, v) for i, v in enumerate(bad)], "vec_id long, embedding array<double>")
    out = {r.vec_id: r for r in near_vectors.near_vectors(df).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    close = (unit @ unit.T >= 0.9) & ~np.eye(len(x), dtype=bool)
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.array([min(label[i], *label[close[i]], label[i]) for i in range(len(x))])
    assert [out[i].n_links for i in range(len(x))] == close.sum(1).tolist()
    assert [out[i].component_id for i in range(len(x))] == label.tolist()
    assert all(out[100 + i].n_links == 0 and out[100 + i].kept for i in range(len(bad)))
    assert near_vectors.near_vectors(df.limit(0)).count() == 0


def test_tiles_of_a_large_bucket_count_each_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 16)
    x = 1 + np.random.default_rng(2).normal(size=(100, 8)) * 0.01
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert {(r.n_links, r.component_id) for r in near_vectors.near_vectors(df).collect()} == {(99, 0)}


def test_languages_are_learned_and_letterless_texts_are_unknown(spark, odd, none):
    rng = random.Random(5)
    words = {"en": ["the", "with", "thing", "other"], "de": ["und", "der", "schön", "nicht"], "fr": ["le", "été", "que", "voilà"]}
    docs = documents(spark, [(i, " ".join(rng.choices(words[la], k=12)), la, "a")
                             for i, la in enumerate(rng.choices(list(words), k=300))])
    model = language.fit_language(docs.where("doc_id < 200"))
    found = docs.where("doc_id >= 200").select("lang", language.language_of(model, docs).alias("p")).collect()
    assert all(r.p.lang_pred == r.lang and 0 <= r.p.score <= 1 for r in found)
    assert (model.weights == 0).mean() > 0.5
    named = {r.doc_id: r.p.lang_pred for r in odd.select("doc_id", language.language_of(model, odd).alias("p")).collect()}
    assert [i for i, la in named.items() if la == "und"] == [1, 2, 3, 7]
    assert language.fit_language(none).predict("text") == ("und", 0.0)


def test_fingerprints_and_groups_match_all_pairs(spark, odd, none):
    rng = random.Random(6)
    base = [[f"w{rng.randint(0, 500)}" for _ in range(150)] for _ in range(12)]
    texts = [" ".join(b[:k] + ["new"] + b[k + 1:]) for b in base for k in (0, 50, 100, 149)] + ["", "A b", "a  B"]
    out = {r.doc_id: r for r in simhash.simhash_groups(documents(
        spark, [(i, t, "en", "a") for i, t in enumerate(texts)])).collect()}

    def plain(text):
        words = text.lower().split()
        parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [plain(t) for t in texts]
    label = list(range(len(texts)))
    for _ in label:
        label = [min(label[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 2) for i in range(len(texts))]
    assert [int(out[i].fingerprint, 16) for i in range(len(texts))] == prints
    assert [out[i].component_id for i in range(len(texts))] == label
    assert {r.doc_id: r.component_id for r in simhash.simhash_groups(odd).collect()}[6] == 5
    assert simhash.simhash_groups(none).count() == 0


def test_top_products_match_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(top_products, "CANDIDATES", 20)
    rng = np.random.default_rng(8)
    x = rng.integers(-3, 4, (90, 5)) / 4
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + [(200, None), (210, [float("nan")] * 5)],
                               "vec_id long, embedding array<double>")
    got = top_products.top_products(df, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    whole = np.floor(x * 256).astype(int)
    expected = []
    for q in range(0, 90, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(90) if i != q)[:5]
        expected += [(q, r, i, -s) for r, (s, i) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected
    assert top_products.top_products(df.limit(0), F.lit(True)).count() == 0


def test_byte_pairs_match_the_tokenizers_library_and_decode_back(spark, odd):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    vocabulary, other = byte_pairs.read_byte_pairs(spark, path), tokenizers.Tokenizer.from_file(path)
    rng = random.Random(9)
    parts = ["'s", "'ll", "'", "a", "aa", " ", "\n", "7", "é", "日", "!!", "the", "<|endoftext|>", " ", "🙂"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(500)]
    ids = byte_pairs.encode_texts([*texts, None], vocabulary)
    assert ids.to_pylist() == [e.ids for e in other.encode_batch(texts, add_special_tokens=False)] + [[]]
    assert byte_pairs.decode_lists(ids, vocabulary.spelled).to_pylist() == [*texts, ""]
    rows = (odd.withColumn("ids", byte_pairs.encoded(spark, vocabulary))
            .withColumn("back", byte_pairs.decoded(spark, vocabulary)).collect())
    assert all(r.back == (r.text or "") for r in rows)


def test_unigram_counts_match_every_segmentation(spark, odd, none):
    pieces = {b"a": -3.0, b"b": -3.5, b"ab": -4.0, b"ba": -4.2, b"aba": -6.0, b"bab": -6.1}
    words = [bytes(w) for n in range(1, 8) for w in itertools.product(b"ab", repeat=n)]

    def plain(word):
        cuts = (c for k in range(len(word)) for c in itertools.combinations(range(1, len(word)), k))
        parts = ([word[a:b] for a, b in zip((0, *c), (*c, len(word)), strict=True)] for c in cuts)
        return min((-round(sum(pieces[p] for p in s), 6), len(s)) for s in parts if all(p in pieces for p in s))[1]

    got = token_counts.best_counts(words, pieces)
    assert sum(g != plain(w) for g, w in zip(got, words, strict=True)) == 0
    counts = {r.doc_id: r.n for r in odd.select("doc_id", token_counts.token_count(spark, pieces).alias("n")).collect()}
    assert counts[1] == counts[2] == 0 and counts[7] == 2
    assert none.select(token_counts.token_count(spark, pieces)).count() == 0
