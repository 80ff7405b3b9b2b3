"""Every stage of the corpus pipeline on small made-up documents with known results."""

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b + c for a in ("ri", "sto", "ma", "le", "ku") for b in ("ver", "ne", "ta", "lo") for c in ("", "n", "s", "ra")]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "abcdef"[i % 6], len(t or "")) for i, t in texts.items()], SCHEMA)


def prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean documents 0 to 149, of which 149 copies 0, and junk from 150 on; two of three have labels."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(i) for i in range(149)} | {149: prose(0)}
    texts |= {i: prose(i).replace(" ", "%%% ") for i in range(150, 300)}
    documents(spark, texts).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([(i, int(i < 150)) for i in texts if i % 3], "doc_id long, quality int").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder, texts


def test_shared_lines_go_and_lengths_follow(spark):
    own = {i: f"{prose(i, 8)}\n" for i in range(6)}
    docs = documents(spark, {i: t + "All rights are reserved by the made-up press" for i, t in own.items()})
    out = {r.doc_id: r for r in corpus_pipeline.drop_boilerplate(spark, docs, "").collect()}
    assert [out[i].text.strip() == own[i].strip() for i in range(6)] == [False] + [True] * 5
    assert all(r.n_chars == len(r.text) for r in out.values())


def test_one_of_each_group_stays(spark):
    docs = documents(spark, {7: prose(1), 3: prose(1), 5: prose(2), 9: prose(1).upper(), 4: None, 6: ""})
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [3, 4, 5]


def test_encoding_agrees_with_the_tokenizers_library(spark):
    texts = {1: prose(3), 2: "", 3: None, 4: "naïve 字 \n\n x"}
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    out = {r.doc_id: r for r in corpus_pipeline.encode(spark, documents(spark, texts), "").collect()}
    for i, text in texts.items():
        ids = plain.encode(text or "", add_special_tokens=False).ids
        assert (out[i].n_tokens, out[i].ids_sha256) == (len(ids), digest(",".join(map(str, ids))))
        assert out[i].decoded_sha256 == digest(text or "")


def test_all_stages_keep_each_clean_text_once(spark, corpus):
    folder, texts = corpus
    out = {r.doc_id: r.decoded_sha256 for r in corpus_pipeline.run(spark, folder).collect()}
    assert set(out) == set(range(149))
    assert all(out[i] == digest(texts[i]) for i in out)
