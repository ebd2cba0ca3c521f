"""Exact deduplication that settles very common texts apart from the rest.

Texts are compared by SHA-256 digest.  A Misra-Gries pass (Spark's
``freqItems``) names the digests that may hold more than ``HEAVY_SHARE`` of all
rows; at most ``1 / HEAVY_SHARE`` digests can.  Their true counts and winners
are then counted exactly and broadcast, so copies of a common text are settled
where they are read and never meet in one task.  All other digests take an
ordinary shuffle.  Which digests the first pass names changes only the route,
never the result.

Of equal texts the row with the largest id stays.  A null text counts as empty.
Rows that repeat both id and text share one decision in ``duplicate_groups``;
``drop_copies`` keeps one of them.  A null id loses to any other id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.session import work_root

HEAVY_SHARE = 0.001


def text_digest(text: Column | str) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text; null counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def heavy_winners(keyed: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(text_sha256, keep_id, group_size) of the digests that hold a large share of ``keyed`` rows."""
    named = keyed.stat.freqItems(["text_sha256"], share).select(F.explode(F.col("text_sha256_freqItems")).alias("text_sha256"))
    return (keyed.join(F.broadcast(named), "text_sha256")
            .groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
            .checkpoint())


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     share: float = HEAVY_SHARE) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256."""
    work_root(docs.sparkSession)
    keyed = docs.select(docs[id_col].alias("doc_id"), text_digest(docs[text_col]).alias("text_sha256")).checkpoint()
    winners = heavy_winners(keyed, share)
    common = keyed.join(F.broadcast(winners), "text_sha256")
    rest = keyed.join(F.broadcast(winners.select("text_sha256")), "text_sha256", "left_anti")
    groups = rest.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return (common.unionByName(rest.join(groups, "text_sha256"))
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each text, with all its columns: the largest id's, and of rows that repeat it the first read.

    Each task picks among its own rows before the shuffle, so copies of a common text don't meet in one task.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text_digest(docs[text_col]).alias("text_sha256"),
                       docs[id_col].alias("id"), (-F.monotonically_increasing_id()).alias("place"))
    return rows.groupBy("text_sha256").agg(F.max_by("row", F.struct("id", "place")).alias("row")).select("row.*")
