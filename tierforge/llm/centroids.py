"""Centroid clustering of whole-number vectors, with a tournament of bisectors.

The plane halfway between two centroids decides which of them is nearer: its
normal ``2 * (b - a)`` and threshold ``b.b - a.a`` are whole numbers, so the sign
of ``normal.x - threshold`` is exact.  A positive sign eliminates ``a``, any other
eliminates ``b``, so equal distances favour the smaller number.  All pairs'
normals and thresholds are computed once per pass; a vector then takes k - 1
linear tests, and only the winner's distance is computed.

The usable vectors are written once as small whole numbers.  Each pass reads
them, and a task returns one row of sums per cluster, so a cluster that holds most
vectors costs no more than another.  The driver holds the centroids alone.

Used are vectors of exactly ``width`` components, none of them null, NaN or
infinite, and none beyond ``LIMIT`` in size once whole (sums of squares would no
longer fit 64 bits).  Others have no row in the result.  Rows that repeat an id
are clustered one by one, and a null id is an id like any other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.session import run_folder

LIMIT = 1 << 26
#: Vectors compared at once: about 4 MB of normals at 64 components.
PIECE = 8192


def _vectors(column: pa.Array) -> np.ndarray:
    """Rows of equal length as a matrix."""
    return column.flatten().to_numpy().astype(np.int64).reshape(len(column), -1)


@dataclass(frozen=True)
class Bisectors:
    """Centroids with the normal and the threshold between every two of them."""

    centroids: np.ndarray

    def __post_init__(self):
        c = self.centroids
        squares = (c * c).sum(1)
        object.__setattr__(self, "normals", 2 * (c[None] - c[:, None]))
        object.__setattr__(self, "thresholds", squares[None] - squares[:, None])

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest centroid, and the squared distance to it."""
        winner = np.zeros(len(x), np.int64)
        for rival in range(1, len(self.centroids)):
            for i in range(0, len(x), PIECE):
                held = winner[i:i + PIECE]
                side = np.einsum("ij,ij->i", x[i:i + PIECE], self.normals[held, rival]) - self.thresholds[held, rival]
                held[side > 0] = rival
        return winner, ((x - self.centroids[winner]) ** 2).sum(1)


def whole_vectors(rows: DataFrame, vector: Column, id_col: str, width: int, scale: int) -> DataFrame:
    """(id, vector) of the usable rows, each component the floor of ``scale`` times its value."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.equal(pc.list_value_length(batch.column(1)), width))
            x = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            x = np.floor(x * scale)
            good = (np.abs(x) <= LIMIT).all(1)  # false for a null component too, which reads as NaN
            flat = pa.array(x[good].astype(np.int32).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(good.sum() + 1) * width, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good)), lists], ["id", "vector"])

    picked = rows.select(rows[id_col].alias("id"), vector.cast("array<double>").alias("vector"))
    return picked.mapInArrow(convert, f"id {picked.schema[0].dataType.simpleString()}, vector array<int>")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; one without vectors stays."""
    field = Bisectors(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            x = _vectors(batch.column(0))
            winner, _ = field.nearest(x)
            order = np.argsort(winner, kind="stable")
            present, first = np.unique(winner[order], return_index=True)
            if len(present):
                sums[present] += np.add.reduceat(x[order], first, axis=0)
                counts += np.bincount(winner, minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "sums"])

    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    total = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[i]) for i in range(centroids.shape[1])])
    moved = centroids.copy()
    for cluster, n, *sums in total.collect():
        moved[cluster] = np.array(sums) // n
    return moved


def cluster_vectors(rows: DataFrame, k: int, rounds: int, width: int, scale: int = 1, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(id, cluster, distance) of every usable vector, and the centroids.

    The first centroids are the ``k`` vectors whose seeded id has the smallest SHA-256, or all if there are fewer.
    ``rounds`` times, every vector joins its nearest centroid and the centroids move to their vectors' mean.
    """
    spark, path = rows.sparkSession, run_folder(rows.sparkSession, "vectors")
    whole_vectors(rows, rows[vector_col], id_col, width, scale).write.parquet(path)
    vectors = spark.read.parquet(path)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if first else 0):
        centroids = _moved(vectors, centroids)
    field = Bisectors(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            winner, distance = field.nearest(_vectors(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(winner.astype(np.int32)), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    return vectors.mapInArrow(assign, f"id {vectors.schema[0].dataType.simpleString()}, cluster int, distance long"), centroids


def centroid_digests(centroids: np.ndarray) -> list[str]:
    """The SHA-256 of each centroid's components, as decimal numbers joined by commas."""
    return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
