"""Jobs over a corpus folder: each applies one operator to its whole table.

Functions that take the session and a folder read its Parquet tables; those
that take rows summarise an operator's result in digests, so that large
results can be compared without moving them.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm import (boilerplate, centroids, chat_format, language, mixing, near_vectors, sharding, simhash,
                           top_products)
from cohortlab.llm.byte_pairs import read_byte_pairs, round_trip
from cohortlab.llm.frames import stored
from cohortlab.llm.prefix_trie import prefix_trie
from cohortlab.llm.quality import fit_quality, quality_score
from cohortlab.llm.token_counts import read_unigrams, token_count
from cohortlab.sources.tables import read_table


def _fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality probability and decision of every document; fold 1 of 3 is held out of the labels."""
    docs = read_table(spark, tables, "documents")
    held = _fold(3) == 1
    model = fit_quality(docs, read_table(spark, tables, "labels").where(~held))
    return (docs.select("doc_id", held.alias("held_out"), quality_score(model, docs).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every document in a mix that keeps each source within a block of its target."""
    return mixing.mix_sources(read_table(spark, tables, "documents"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of near-equal bytes, copies of a text always in one shard."""
    return (sharding.shard_documents(read_table(spark, tables, "documents"), 8)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))


def shared_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's text without the lines that at least four sources share."""
    return (boilerplate.drop_shared_lines(read_table(spark, tables, "documents"))
            .select("doc_id", "text", "lines_removed"))


def vector_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Links and component of every vector at a cosine of 0.9 or more."""
    return near_vectors.near_vectors(read_table(spark, tables, "embeddings"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out of the training."""
    docs = read_table(spark, tables, "documents")
    held = _fold(4) == 2
    model = language.fit_language(docs.where(~held))
    return (docs.select("doc_id", held.alias("held_out"), language.language_of(model, docs).alias("_p"))
            .select("doc_id", "held_out", "_p.lang_pred", "_p.score"))


def text_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.simhash_groups(read_table(spark, tables, "documents"))


def nearest_products(spark: SparkSession, tables: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, against all others."""
    return top_products.top_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Per document its token count and digests of its ids and of the decoded text."""
    spark = docs.sparkSession
    both = round_trip(spark, read_byte_pairs(spark, vocabulary_path))
    return docs.select("doc_id", both.alias("_both")).select("doc_id", "_both.*").select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token digests of every document under the byte-level vocabulary in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, tables, "documents"), path)


def unigram_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Number of unigram tokens of every document under the pieces in TOKENIZER_DIR."""
    pieces = read_unigrams(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return read_table(spark, tables, "documents").select("doc_id", token_count(spark, pieces).alias("n_tokens"))


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster of every vector, with the squared distances summed over its cluster and over all."""
    placed, middles = centroids.cluster_vectors(read_table(spark, tables, "embeddings"))
    placed = stored(placed, "clusters")
    # One row per centroid.
    sums = {r["cluster"]: r["d"] for r in placed.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in middles]

    def of_cluster(values: list, kind: str):
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return placed.select(
        "vec_id", "cluster", "distance",
        of_cluster([sums.get(i, 0) for i in range(len(middles))], "bigint").alias("cluster_inertia"),
        F.lit(sum(sums.values())).cast("long").alias("inertia"), of_cluster(digests, "string").alias("centroid_sha256"))


def _member_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(path_a, path_b, ends_sha256) from rows sorted by path and conv_id, in constant memory."""
    names = ["path_a", "path_b", "ends_sha256"]
    node, ids = None, None
    for batch in batches:
        done = []
        for a, b, conv_id in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (a, b) == node:
                ids.update(b",%d" % conv_id)
            else:
                if node:
                    done.append((*node, ids.hexdigest()))
                node, ids = (a, b), hashlib.sha256(b"%d" % conv_id)
        if done:
            yield _batch(done, names)
    if node:
        yield _batch([(*node, ids.hexdigest())], names)


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the prefix trie, each with a digest of the conversations that end there.

    The digest covers their ids, ascending and joined by commas. It has to run
    through all of them in order, so one task reads a node's ids as a stream.
    """
    nodes, ends = prefix_trie(turns, conversations)
    path = ["path_a", "path_b"]
    digests = (ends.select(*path, "conv_id").repartition(*path).sortWithinPartitions(*path, "conv_id")
               .mapInArrow(_member_digests, "path_a long, path_b long, ends_sha256 string"))
    return nodes.join(digests, path, "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def chat_digests(turns: DataFrame, template: chat_format.Template = chat_format.INSTRUCTIONS) -> DataFrame:
    """Per conversation, what can be read back from its formatted text.

    n_turns and turns_sha256 cover every role and text, each with a line break
    after it; loss_chars and loss_sha256 the texts to learn; formatted_chars is
    the formatted length and in_order tells whether every turn follows the
    template's order. Segments stream through, so a long conversation takes no
    more memory than a short one.
    """
    fields = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts, said, learned = None, None, None, None

        def finished() -> tuple:
            turns_, loss, formatted, in_order = counts
            return current[0], turns_, said.hexdigest(), loss, learned.hexdigest(), formatted, in_order

        for batch in batches:
            done = []
            for conv_id, part, text, loss, in_order in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current != (conv_id,):
                    if current:
                        done.append(finished())
                    current, counts = (conv_id,), [0, 0, 0, True]
                    said, learned = hashlib.sha256(), hashlib.sha256()
                counts[2] += len(text)
                if part == 0:
                    counts[0] += 1
                    counts[3] &= in_order
                    said.update(chat_format.role_of(text, template).encode() + b"\n")
                elif part == 1:
                    plain = chat_format.unescaped(text, template)
                    said.update(plain.encode() + b"\n")
                    if loss:
                        counts[1] += len(plain)
                        learned.update(plain.encode())
            if done:
                yield _batch(done, fields)
        if current:
            yield _batch([finished()], fields)

    return chat_format.chat_segments(turns, template).select("conv_id", "part", "text", "loss", "in_order").mapInArrow(
        read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                   "formatted_chars long, in_order boolean")


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = {"conv_id": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array(c, kinds.get(n)) for n, c in zip(names, zip(*rows, strict=True), strict=True)],
                                      names)
