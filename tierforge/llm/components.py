"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every node in ``links`` (a, b); root is the smallest node that links lead to.

    Each round, every link offers the smaller of its two labels to both ends and
    to their labels, then each label is replaced by its own label, so labels
    travel in jumps.  A round's labels are written to the checkpoint folder;
    every join reads written tables, which lets Spark split a label that many
    nodes share.  The loop ends when a round changes nothing.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")).checkpoint()
    while True:
        ends = (both.join(labels.toDF("a", "root_a"), "a").join(labels.toDF("b", "root_b"), "b")
                .where("root_b < root_a"))
        offers = ends.select(F.explode(F.array("a", "root_a")).alias("node"), F.col("root_b").alias("offer"))
        best = offers.groupBy("node").agg(F.min("offer").alias("offer")).checkpoint()
        if best.isEmpty():
            return labels
        hooked = labels.join(best, "node", "left").select("node", F.least("root", "offer").alias("root")).checkpoint()
        labels = (hooked.join(hooked.toDF("root", "next"), "root", "left")
                  .select("node", F.coalesce("next", "root").alias("root")).checkpoint())
