"""Remove lines that many sites share, judged by how many distinct sites carry them.

A HyperLogLog sketch per line counts its sites; sketches merge by aggregation.
Lines whose estimate is near the threshold get an exact distinct count, so the
decision is the exact one wherever the sketch could be wrong.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import stored

#: Sketches of 2 ** SKETCH_SIZE registers have a relative standard error of 1.04 / 2 ** (SKETCH_SIZE / 2).
SKETCH_SIZE = 10
MARGIN = 4 * 1.04 / 2 ** (SKETCH_SIZE / 2)


def shared_lines(docs: DataFrame, min_sites: int, site: str = "source") -> DataFrame:
    """Lines on at least min_sites distinct sites: (line, keeper).

    line is the line's MD5 digest and keeper the smallest doc_id that has it.
    Lines of white space only, as between the paragraphs of a text with Windows
    line ends, never count, nor does a null site.
    """
    lines = docs.select(
        "doc_id", F.col(site).alias("_site"), F.explode(F.split("text", "\n")).alias("_line")
    ).where(F.col("_line").rlike(r"(?U)\S")).select("doc_id", "_site", F.md5("_line").alias("line"))
    sketched = (lines.groupBy("line").agg(
        F.hll_sketch_agg("_site", SKETCH_SIZE).alias("_sketch"), F.min("doc_id").alias("keeper"))
        .withColumn("_sites", F.hll_sketch_estimate("_sketch"))
        .where(F.col("_sites") >= min_sites * (1 - MARGIN) - 1).drop("_sketch"))
    sketched = stored(sketched, "spread")
    sure = F.col("_sites") > min_sites * (1 + MARGIN) + 1
    near = sketched.where(~sure)
    exact = (lines.join(near, "line").select("line", "keeper", "_site").distinct()
             .groupBy("line", "keeper").agg(F.count("_site").alias("_sites"))
             .where(F.col("_sites") >= min_sites))
    return sketched.where(sure).select("line", "keeper").union(exact.select("line", "keeper"))


def drop_shared_lines(docs: DataFrame, min_sites: int = 4, site: str = "source") -> DataFrame:
    """All documents with their texts freed of lines shared by min_sites sites.

    The default suits corpora of a few sources as well as of many: a licence or
    footer line counts as shared once unrelated documents of four sites have it.
    A shared line stays in the document with the smallest id that has it, so
    no content is lost altogether; every other occurrence goes. Documents are
    never dropped, and keep their columns and all other lines; a null text
    stays null. A column lines_removed (long) follows, replacing any of that
    name.
    """
    shared = stored(shared_lines(docs, min_sites, site), "shared-lines")
    found = (docs.select(F.col("doc_id").alias("_doc"), F.explode(F.split("text", "\n")).alias("_line"))
             .select("_doc", F.md5("_line").alias("line")).join(shared, "line")
             .where("_doc != keeper").groupBy("_doc").agg(F.collect_set("line").alias("_gone")))
    gone = F.coalesce("_gone", F.array().cast("array<string>"))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(gone, F.md5(line)))
    # The list grows with the corpus, so texts always meet it in a shuffle of the same kind.
    found = stored(found, "lines-found").hint("merge")
    return (docs.drop("lines_removed").join(found, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("lines_removed", F.when(F.col("_gone").isNull(), F.lit(0)).otherwise(
                F.size(lines) - F.size(kept)).cast("long"))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(
                F.array_join(kept, "\n")))
            .drop("_doc", "_gone"))
