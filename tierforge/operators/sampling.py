"""Seeded, partition-independent sampling: class rank, splits, quotas, folds, weights.

Every draw is a rank within a class by a seeded hash of the row id, so the
same seed gives the same rows on any partitioning (and DuckDB can reproduce
it).  Ranking a whole class in one window would run on one task per class,
so the rank is computed in two levels: rows are placed in 2**b hash buckets
(the bucket is the hash's top bits, so bucket order is hash order), bucket
sizes are counted and turned into offsets on a table of at most K * 2**b
rows, and the window runs within (class, bucket).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60


def seeded_hash(seed: int | str, id_col: str = "id") -> Column:
    """A 60-bit non-negative hash of (seed, id): the first 15 hex digits of md5."""
    text = F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def class_rank(df: DataFrame, label: str | None, seed: int | str, id_col: str = "id",
               bucket_bits: int = 10) -> DataFrame:
    """Add ``_rank`` (1-based) within ``label`` by seeded hash, ties broken by id."""
    cls = F.col(label) if label else F.lit(0)
    h = seeded_hash(seed, id_col)
    b = F.shiftright(F.col("_h"), HASH_BITS - bucket_bits)
    keyed = df.withColumn("_cls", cls).withColumn("_h", h).withColumn("_b", b)
    sizes = keyed.groupBy("_cls", "_b").count()
    ow = Window.partitionBy("_cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_cls", "_b", F.coalesce(F.sum("count").over(ow), F.lit(0)).alias("_off"))
    # At most K * 2**bucket_bits rows: a bounded broadcast.
    joined = keyed.join(F.broadcast(offsets), ["_cls", "_b"])
    w = Window.partitionBy("_cls", "_b").orderBy("_h", id_col)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(w)).drop("_b", "_off", "_h")


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class (a K-row aggregate)."""
    return {int(r[label]): int(r["count"]) for r in df.groupBy(label).count().collect()}


def largest_remainder(total: int, sizes: Mapping[int, int]) -> dict[int, int]:
    """Share ``total`` among classes in proportion to size; leftovers by largest remainder, lower label first."""
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    base = {k: (total * v) // n for k, v in sizes.items()}
    rem = {k: (total * v) % n for k, v in sizes.items()}
    left = total - sum(base.values())
    for k in sorted(sizes, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def split_sizes(n: int, test_fraction: float = 0.2, val_fraction: float = 0.25) -> tuple[int, int, int]:
    test = math.ceil(round(test_fraction * n, 9))
    val = math.ceil(round(val_fraction * (n - test), 9))
    return n - test - val, val, test


def _by_class(cls: Column, values: Mapping[int, int]) -> Column:
    expr = None
    for k, v in sorted(values.items()):
        expr = F.when(cls == k, F.lit(v)) if expr is None else expr.when(cls == k, F.lit(v))
    return expr if expr is not None else F.lit(0)


def stratified_split(df: DataFrame, seed: int = 42, label: str = "label", stratify: bool = True,
                     test_fraction: float = 0.2, val_fraction: float = 0.25,
                     id_col: str = "id") -> DataFrame:
    """Add ``split``; test and validation are each shared among the classes by size, by largest remainder."""
    sizes = class_counts(df, label) if stratify else {0: df.count()}
    n = sum(sizes.values())
    _, val, test = split_sizes(n, test_fraction, val_fraction)
    q_test = largest_remainder(test, sizes)
    q_val = largest_remainder(val, sizes)
    ranked = class_rank(df, label if stratify else None, seed, id_col)
    cls = F.col("_cls")
    t, v = _by_class(cls, q_test), _by_class(cls, q_val)
    split = (F.when(F.col("_rank") <= t, "test").when(F.col("_rank") <= t + v, "val").otherwise("train"))
    return ranked.withColumn("split", split).drop("_rank", "_cls")


def stratified_subsample(df: DataFrame, n: int, seed: int = 42, label: str = "label",
                         id_col: str = "id") -> DataFrame:
    """About n rows, each class keeping round-half-even(n / N * n_class); every row when n >= N."""
    sizes = class_counts(df, label)
    total = sum(sizes.values())
    if n >= total:
        return df
    quota = {k: round(n * v / total) for k, v in sizes.items()}
    ranked = class_rank(df, label, seed, id_col)
    return ranked.where(F.col("_rank") <= _by_class(F.col("_cls"), quota)).drop("_rank", "_cls")


class QuotaTooLarge(ValueError):
    """A class holds fewer rows than its quota."""


def quota_sample(df: DataFrame, quotas: Mapping[int, int], seed: int = 42, label: str = "label",
                 id_col: str = "id") -> DataFrame:
    """Exactly ``quotas[k]`` rows of each class k; fails when a class is too small."""
    sizes = class_counts(df, label)
    short = {k: (sizes.get(k, 0), q) for k, q in quotas.items() if sizes.get(k, 0) < q}
    if short:
        raise QuotaTooLarge(f"classes smaller than their quota (have, want): {short}")
    ranked = class_rank(df.where(F.col(label).isin(list(quotas))), label, seed, id_col)
    return ranked.where(F.col("_rank") <= _by_class(F.col("_cls"), quotas)).drop("_rank", "_cls")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = "label",
                     id_col: str = "id") -> DataFrame:
    """Add ``fold`` 1..k: within each class, consecutive ranks deal round-robin into folds."""
    ranked = class_rank(df, label, seed, id_col)
    return ranked.withColumn("fold", (F.pmod(F.col("_rank") - 1, F.lit(k)) + 1).cast("int")).drop(
        "_rank", "_cls")


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """label, n_class, weight = n / (K * n_class) over the labels present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_class"))
    w = Window.partitionBy()
    return counts.select(F.col(label).cast("int").alias(label), F.col("n_class").cast("bigint"),
                         (F.sum("n_class").over(w) / (F.count(F.lit(1)).over(w) * F.col("n_class")))
                         .alias("weight"))


def with_weights(df: DataFrame, weights: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Attach each row's class weight exactly once (K-row broadcast)."""
    return df.join(F.broadcast(weights.select(label, F.col("weight").alias(weight_col))), label, "left")
