"""Exact quantiles by narrowing intervals equal Spark's own exact percentile."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierforge.operators.quantiles import exact_quantiles


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == pytest.approx(b, rel=1e-12, abs=1e-12)


def test_matches_spark_percentile(spark):
    rng = np.random.default_rng(9)
    n = 30_000
    cont = rng.lognormal(10, 1.5, n)             # many distinct values
    ties = np.round(rng.normal(0, 3, n))         # few distinct values
    heavy = np.where(rng.random(n) < 0.4, 5.0, rng.normal(5, 1e-9, n))  # a hot value, tiny spread
    rows = []
    for k in range(n):
        a = None if k % 97 == 0 else float(cont[k])
        b = float(ties[k])
        c = float("nan") if k % 1000 == 3 else float(heavy[k])
        rows.append((a, b, c, None))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(7)
    probs = [0.0, 0.25, 0.5, 0.75, 1.0, 0.999]
    # Coarse approximations take several passes on this small input.
    got = exact_quantiles(df, ["a", "b", "c", "d"], probs, accuracy=20, few=20)
    want = df.agg(*[F.percentile(c, F.array(*[F.lit(p) for p in probs])).alias(c)
                    for c in ["a", "b", "c", "d"]]).first()
    for c in ["a", "b", "c"]:
        for g, w in zip(got[c], want[c]):
            assert _close(g, w), (c, got[c], want[c])
    assert got["d"] is None and want["d"] is None


def test_single_value_and_two_rows(spark):
    df = spark.createDataFrame([(1.5, 2.0), (1.5, 4.0)], "a double, b double")
    got = exact_quantiles(df, ["a", "b"], [0.5, 0.25], few=1)
    assert got["a"] == [1.5, 1.5]
    assert got["b"] == [3.0, 2.5]


def test_infinite_values(spark):
    values = [float("-inf")] * 3 + [1.0, 2.0, 3.0] + [float("inf")] * 2
    got = exact_quantiles(spark.createDataFrame([(v,) for v in values], "a double"), ["a"], [0.0, 3 / 7, 5 / 7, 1.0], accuracy=20, few=1)
    assert got["a"] == [float("-inf"), 1.0, 3.0, float("inf")]
