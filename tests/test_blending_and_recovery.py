"""Blended models, recovered listings, explained scores and backtests on small built rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_listing_jobs import RAW, listing
from tierforge.operators.blending import best_mixture, blend, common_listings, fit_weights
from tierforge.operators.recovery import recover_listings
from tierforge.plans import evaluation


def test_best_mixture_beats_random_ones():
    rng = np.random.default_rng(1)
    for models in (1, 2, 5, 8):
        errors = rng.normal(size=(models, 40)) + rng.normal(size=40)
        product = errors @ errors.T / 40
        loss = lambda w: np.einsum("...i,ij,...j", w, product, w)
        found = best_mixture(product)
        assert found.min() >= 0 and np.isclose(found.sum(), 1)
        assert loss(found) <= min(loss(rng.dirichlet(np.full(models, 0.5), 20_000)).min(), product.diagonal().min()) + 1e-7
    assert np.allclose(best_mixture(np.ones((3, 3))), 1 / 3)  # equal models


def test_blend(spark):
    sure = lambda k, p=0.7: [p if i == k else (1 - p) / 3 for i in range(4)]
    rows = []
    for i in range(12):
        split, label = ("val", "test")[i % 2], i % 4
        rows += [("r", "good", str(i), split, label, sure(label)), ("r", "bad", str(i), split, label, sure((label + 1) % 4))]
    rows += [("r", "good", "alone", "val", 0, sure(3)),  # one model only
             ("r", "good", "moved", "val", 0, sure(3)), ("r", "bad", "moved", "test", 0, sure(3)),
             ("s", "a", "1", "test", 2, sure(1)), ("s", "b", "1", "test", 2, sure(2, 0.8))]  # no validation listings
    scored = spark.createDataFrame(rows, "run_id string, model string, listing_id string, split string, label int, probs array<double>")
    listings, names = common_listings(scored)
    weights = fit_weights(listings, names)
    found = {r.run_id: dict(zip(r.models, r.weights, strict=True)) for r in weights.collect()}
    assert found["r"]["good"] == pytest.approx(1) and found["s"] == {"a": 0.5, "b": 0.5}
    got = {(r.run_id, r.listing_id): r for r in blend(listings, weights).collect()}
    assert set(got) == {*(("r", str(i)) for i in range(12)), ("s", "1")}
    assert got["s", "1"].probability == pytest.approx([(0.1 + 0.2 / 3) / 2, (0.7 + 0.2 / 3) / 2, 0.45, (0.1 + 0.2 / 3) / 2])
    assert all(r.prediction == r.label for r in got.values())


def test_blend_is_no_worse_than_any_model(spark, sf_mid):
    loss = lambda p: F.aggregate(F.transform(p, lambda x, k: (x - (k == F.col("label")).cast("double")) ** 2), F.lit(0.0), lambda a, x: a + x)
    blended = evaluation.blend_models(spark, sf_mid).where("split = 'val'")
    single = evaluation.scored(spark, sf_mid).join(blended.select("run_id", "listing_id"), ["run_id", "listing_id"], "left_semi")
    least = min(r[1] for r in single.groupBy("model").agg(F.avg(loss("probs"))).collect())
    assert blended.agg(F.avg(loss("probability"))).first()[0] <= least + 1e-6


def test_gaps_are_filled_where_others_agree(spark):
    # Vehicle numbers made up for this test.
    one, two = "1ABCDEFGHIJKLMN23", "2ABCDEFGHIJKLMN23"
    rows = [listing("1", VIN=one, year=None, fuel="gas", region_url="x", state=None), listing("2", VIN=one.lower(), year=2012.0, fuel=" ", region_url="x", state="CA"),
            listing("3", VIN=f" {one}", year=2012.0, fuel=" GAS", region_url="y", state="ny"), listing("4", VIN=one, year=2012.0, fuel=None, region_url="y", state="nj"),
            listing("5", VIN=two, year=None, type="suv", region_url="y", state=None), listing("6", VIN=two, year=None, type="van"), listing("7", VIN=two, type=None, year=None),
            listing("8", VIN="short", year=None, state=None), listing("9", VIN="short", fuel="gas", region_url=None), listing("10", region_url=" ", state=None)]
    got = {r.id: r for r in recover_listings(spark.createDataFrame(rows, RAW)).collect()}
    assert {i: r.filled for i, r in got.items() if r.filled} == {"1": ["state", "year"], "2": ["fuel"], "4": ["fuel"]}
    assert (got["1"].year, got["1"].state, got["2"].fuel, got["2"].state, got["3"].fuel) == (2012.0, "ca", "gas", "CA", " GAS")
    assert {i for i, r in got.items() if r.clean} == {"1", "2", "3", "4", "9"}
