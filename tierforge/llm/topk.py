"""Exact nearest rows by inner product, in tiles.

Queries and rows are dealt into blocks.  Each pair of blocks is one tile: a
task multiplies the two matrices piece by piece and keeps every query's best
``k`` of that tile.  The lists of many tiles are then merged in a tree, a fixed
number of lists at a time, until one list per query is left.

Scores are exact for whole-number vectors whose products stay below 2**53.
Equal scores rank by the smaller id.  A row never competes for a query with its
own id.  A null vector, or one with a null, NaN or infinite component, takes no
part.  A shorter vector counts as padded with zeros.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in one block of queries and at most in one block of rows: about 32 MB of doubles at 64 dimensions.
BLOCK = 65_536
#: Query rows and candidate rows multiplied at once: 16 MB of scores.
PIECE = (256, 8192)
#: Lists merged at once.
FAN_IN = 64


def usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad)


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors, strict=True):
        row[:len(v)] = v
    return out


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per line the k highest scores with their ids; ids ascend along a line, so ties keep the smaller id."""
    if scores.shape[1] > k:
        cut = np.partition(scores, scores.shape[1] - k, axis=1)[:, [-k]]
        width = int((scores >= cut).sum(axis=1).max())
        at = np.argsort(scores < cut, axis=1, kind="stable")[:, :width]
        scores, ids = np.take_along_axis(scores, at, 1), np.take_along_axis(ids, at, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _tile(k: int):
    def best_of_tile(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or rows.empty:
            return pd.DataFrame({"query_id": [], "lane": [], "id": [], "score": []}).astype("int64")
        width = max(queries["vector"].map(len).max(), rows["vector"].map(len).max())
        rows = rows.sort_values("id")
        right, ids, out = _matrix(rows["vector"], width), rows["id"].to_numpy(), []
        for q in range(0, len(queries), PIECE[0]):
            some = queries.iloc[q:q + PIECE[0]]
            left, own = _matrix(some["vector"], width), some["id"].to_numpy()
            top, top_ids = np.empty((len(some), 0)), np.empty((len(some), 0), dtype=np.int64)
            for r in range(0, len(rows), PIECE[1]):
                those = np.broadcast_to(ids[r:r + PIECE[1]], (len(some), len(ids[r:r + PIECE[1]])))
                scores = np.where(those == own[:, None], -np.inf, left @ right[r:r + PIECE[1]].T)
                top, top_ids = _best(np.hstack([top, scores]), np.hstack([top_ids, those]), k)
            out.append(pd.DataFrame({"query_id": np.repeat(own, top.shape[1]), "lane": rows["lane"].iloc[0],
                                     "id": top_ids.ravel(), "score": top.ravel()}))
        found = pd.concat(out)
        return found[np.isfinite(found["score"])]
    return best_of_tile


def exact_top_k(queries: DataFrame, rows: DataFrame, k: int = 5, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id, score): for each query the ``k`` rows with the highest inner product.

    A query id that repeats is one query, with the vector that sorts first.
    """
    pick = lambda df: df.select(df[id_col].cast("long").alias("id"), df[vector_col].cast("array<double>").alias("vector"))
    queries = pick(queries).where(usable(F.col("vector")) & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector"))
    rows = pick(rows).where(usable(F.col("vector")) & F.col("id").isNotNull())
    lanes = max(queries.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / BLOCK))
    blocks = max(1, math.ceil(queries.count() / BLOCK))
    part = lambda n: F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("long")
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumn("block", part(blocks)).withColumn("lane", every(lanes))
    right = rows.withColumn("lane", part(lanes)).withColumn("block", every(blocks))
    best = (left.groupBy("block", "lane").cogroup(right.groupBy("block", "lane"))
            .applyInPandas(_tile(k), "query_id long, lane long, id long, score double"))
    while True:
        lanes = math.ceil(lanes / FAN_IN)
        best = best.withColumn("lane", F.floor(F.col("lane") / FAN_IN))
        order = Window.partitionBy("query_id", "lane").orderBy(F.desc("score"), "id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if lanes == 1:
            return best.select("query_id", "rank", "id", "score")
