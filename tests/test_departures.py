"""Edge cases of layers, splits, requests, curves and boosting that small inputs can show."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierforge.operators import metrics as M
from tierforge.operators import sampling as S
from tierforge.operators.boosting import stopping_point
from tierforge.plans import layers
from tierforge.session import run_folder
from tierforge.sources.layers import Layer, fingerprint


def test_split_shares_follow_the_whole_classes(spark):
    sizes = {0: 37, 1: 11, 2: 25, 3: 6}
    rows = [(f"{c}-{i}", c) for c, n in sizes.items() for i in range(n)]
    got = S.stratified_split(spark.createDataFrame(rows, "id string, label int")).groupBy("split", "label").count().collect()
    _, val, test = S.split_sizes(sum(sizes.values()))
    for name, total in (("val", val), ("test", test)):
        assert {r.label: r["count"] for r in got if r.split == name} == S.largest_remainder(total, sizes)


def test_empty_state_survives_the_silver_layout(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/listings.parquet").withColumn("state", F.when(F.col("state") == "ca", "").otherwise(F.col("state")))
    root = run_folder(spark, "test-layers")
    bronze = layers.build_bronze(spark, raw, root, "test")
    silver = layers.read_silver(spark, layers.build_silver(spark, bronze, root).path)
    assert silver.where("state = ''").count() > 0 and silver.where("state is null").count() == 0
    assert Layer(spark, root, "bronze").manifest()["stats"]["fingerprint"] == fingerprint(spark.read.parquet(bronze.path)).first().fingerprint


def test_ingest_records_facts(spark, sf_small):
    root = run_folder(spark, "test-layers")
    assert layers.ingest_listings(spark, sf_small, root).stats["facts"]


def test_training_stops_when_patience_runs_out():
    losses = [5.0, 4.0, 3.0, 3.5, 3.0, 3.2, 3.1, 1.0]
    assert stopping_point(losses, 3) == (3, 6)
    assert stopping_point(losses, 6) == (8, 8)
    assert stopping_point(losses[:5], 3) == (3, 5)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_precision_recall_curve(spark, seed):
    """Against numpy's interpolation over points in order of falling threshold."""
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 4, 30)
    probs = rng.integers(0, 8, (30, 4)) / 8
    frame = spark.createDataFrame([("m", int(c), [float(x) for x in p]) for c, p in zip(label, probs, strict=True)],
                                  "model string, label int, probs array<double>")
    curves = []
    for c in range(4):
        cuts = sorted(set(probs[:, c]), reverse=True)
        hits = [((probs[:, c] >= t) & (label == c)).sum() for t in cuts]
        recall = [0.0, *[h / (label == c).sum() for h in hits]]
        precision = [1.0, *[h / (probs[:, c] >= t).sum() for h, t in zip(hits, cuts, strict=True)]]
        curves.append(np.interp(np.linspace(0, 1, 50), recall, precision))
    got = [r.precision for r in M.pr_curve(frame, ["model"], 50).orderBy("point").collect()]
    assert np.allclose(got[1:], np.mean(curves, axis=0)[1:])
