"""From raw documents to a token table, in five stages over one corpus folder.

Each stage takes (spark, docs, tables) and works on every document that the one
before it kept. run() writes each stage's result to the shared work folder, so
a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.boilerplate import drop_shared_lines
from cohortlab.llm.frames import stored
from cohortlab.llm.jobs import token_digests
from cohortlab.llm.mixing import in_mixed_order
from cohortlab.llm.quality import fit_quality, quality_score
from cohortlab.llm.simhash import simhash_groups
from cohortlab.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_score(model, docs) >= 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents, their texts without lines that many sources share."""
    texts = drop_shared_lines(docs)
    return texts.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long"))
                            .otherwise(F.col("n_chars"))).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    repeated = (simhash_groups(docs, words=3, max_bits=2).where("doc_id != component_id")
                .select(F.col("doc_id").alias("_repeated")).hint("merge"))
    return docs.join(repeated, F.col("doc_id") == F.col("_repeated"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The same documents, laid out so that sources follow their target weights."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token count and digests of every document."""
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_boilerplate),
    ("SimHash near-dedup", keep_one_of_each),
    ("source mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.lower().replace(" ", "-"))
    return docs
