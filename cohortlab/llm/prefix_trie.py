"""Trie of the beginnings that conversations share.

A conversation's turns stand in blocks of a few columns. One ROLLUP over those
columns counts every prefix of a block at once; the blocks after the first are
grouped by the node that the turns before them lead to, so all blocks of all
conversations, however long, go through the same aggregate together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.frames import number_within, stored, totals_before

#: Turns in a block.
WIDTH = 4
TURNS = [f"t{i}" for i in range(WIDTH)]


def _xor(columns: list[Column]) -> Column:
    return reduce(Column.bitwiseXOR, columns)


def _steps(lane: int) -> list[Column]:
    """One hash per turn of a block and its place in the conversation; 0 where there is none.

    A node's path is the XOR of its steps, in two lanes of 64 bits.
    """
    return [F.when(F.col(t).isNotNull(), F.xxhash64(F.lit(lane), F.col("block") * WIDTH + i, F.col(t)))
            .otherwise(0) for i, t in enumerate(TURNS)]


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, block, t0, t1, ..., path_a, path_b): the path leads to the turns before the block."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    known = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.struct(F.unhex(F.substring(digest, 1, 32)).alias("id"),
                                    F.length(text).cast("long").alias("chars")).alias("said"))
    placed = number_within(known, "conv_id", ["turn", "said"], "at")
    blocks = placed.groupBy("conv_id", F.floor(F.col("at") / WIDTH).alias("block")).agg(
        *(F.max(F.when(F.col("at") % WIDTH == i, F.col("said"))).alias(t) for i, t in enumerate(TURNS)))
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(
            placed.select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.withColumn("block", F.lit(0).cast("long")), allowMissingColumns=True)
    stepped = stored(blocks.withColumns({"path_a": _xor(_steps(0)), "path_b": _xor(_steps(1))}), "turn-blocks")
    return totals_before(stepped, "conv_id", "block", ["path_a", "path_b"], F.bit_xor, Column.bitwiseXOR)


def per_prefix(blocks: DataFrame, aggregates: str) -> DataFrame:
    """The aggregates over the conversations of every node, with its depth, last turn and path.

    path_a, path_b lead to the node, from_a, from_b to its parent.
    """
    turns = ", ".join(TURNS)
    found = blocks.sparkSession.sql(
        f"SELECT block, path_a AS before_a, path_b AS before_b, {turns}, "
        f"{WIDTH} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{blocks}} GROUP BY block, path_a, path_b, ROLLUP({turns})", blocks=blocks)
    # A short block has NULL turns, whose levels are no nodes; level 0 belongs to the block before.
    filled = sum((F.col(t).isNotNull().cast("int") for t in TURNS), F.lit(0))
    nodes = found.where((F.col("level") == filled) & ((F.col("level") > 0) | (F.col("block") == 0)))
    paths = {}
    for lane, name in enumerate("ab"):
        steps = _steps(lane)
        parent = [F.when(F.col("level") > i + 1, s).otherwise(0) for i, s in enumerate(steps)]
        paths |= {f"path_{name}": _xor([F.col(f"before_{name}"), *steps]),
                  f"from_{name}": _xor([F.col(f"before_{name}"), *parent])}
    return (nodes.withColumns(paths)
            .withColumns({"depth": F.col("block") * WIDTH + F.col("level"),
                          "last": F.coalesce(*(F.col(t) for t in reversed(TURNS)))})
            .drop("block", "before_a", "before_b", "level", *TURNS))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Every distinct beginning of a conversation, and where each conversation ends.

    turns: conv_id, turn, role and text; other columns don't matter. Turns are
    ordered by turn, null first; those with the same number follow in a fixed
    order. A null role or text is empty; rows without a conv_id are left out.
    conversations: more ids (conv_id), for those that may have no turns.

    Returns nodes, one per distinct sequence of first turns, the root (depth 0)
    included, unless there are no conversations at all:
    path_a, path_b  key of the node
    conv_id, depth  smallest conversation that starts this way, and turns so far
    parent_conv_id  the parent's conv_id (root: null)
    n_convs         conversations that start this way
    n_children, n_leaves  children, and childless nodes in the subtree
    saved_chars     characters that need not be processed again when all
                    conversations of the subtree share their beginnings
    and ends: (conv_id, path_a, path_b), the node of each conversation's last turn.
    """
    blocks = stored(turn_blocks(turns, conversations), "trie-blocks")
    counted = stored(per_prefix(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs")
                     .withColumn("own_chars", (F.col("n_convs") - 1) * F.coalesce("last.chars", F.lit(0)))
                     .drop("last"), "trie-nodes")
    path, came = ["path_a", "path_b"], [F.col("from_a").alias("path_a"), F.col("from_b").alias("path_b")]
    children = counted.where("depth > 0").groupBy(*came).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(counted.join(children, path, "left").fillna(0, ["n_children"]), "trie-children")

    # The nodes that a conversation gives its name to are the last ones on its path. So a subtree's sum is
    # that of its conversations' own nodes, less those of its first conversation that lie above it.
    own = nodes.groupBy("conv_id").agg(F.sum("own_chars").alias("chars"),
                                       F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = per_prefix(blocks.join(own, "conv_id"),
                       "min(conv_id) AS conv_id, sum(chars) AS all_chars, sum(leaves) AS n_leaves")
    above = totals_before(nodes.withColumn("above", F.col("own_chars")), "conv_id", "depth", ["above"], F.sum,
                          Column.__add__)
    parents = nodes.select(F.col("path_a").alias("from_a"), F.col("path_b").alias("from_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    out = (above.join(below.select("conv_id", "depth", "all_chars", "n_leaves"), ["conv_id", "depth"])
           .join(parents, ["from_a", "from_b"]))
    ends = blocks.groupBy("conv_id").agg(*(
        F.bit_xor(_xor(_steps(lane))).alias(p) for lane, p in enumerate(path)))
    return out.select(*path, "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id"))
                      .alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                      (F.col("all_chars") - F.col("above")).alias("saved_chars")), ends
