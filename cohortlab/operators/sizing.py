"""Stored intermediates, and the size check that guards every explicit broadcast.

A derived side is broadcast only after its measured bytes prove it small;
otherwise the plan is left to adaptive execution, whose sort-merge joins split
hot keys. Tables read from files need no hint: Spark knows their size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.session import checkpoint_root, new_work_dir


# Largest derived side that is broadcast, in bytes of its values.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def broadcast_if_small(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a stored side only when its values take at most max_bytes."""
    width = F.lit(0)
    for name, kind in df.dtypes:
        width = width + (F.coalesce(F.octet_length(name), F.lit(0)) if kind == "string" else F.lit(16))
    total = df.agg(F.sum(width.cast("long"))).first()[0] or 0
    return F.broadcast(df) if total <= max_bytes else df


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of a bounded intermediate into the shared checkpoint folder.

    Used where a small derived table feeds several consumers or a size check:
    the plan below it runs exactly once, and a lost executor costs a re-read
    of the small table, not a recompute from the scans.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once as Parquet into the shared work folder and read it back.

    For large intermediates with several readers: each reads only the columns
    it needs, and nothing below is computed again.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
