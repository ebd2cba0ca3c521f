"""Real boosted trees and the real linear SVM on a small built table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tierforge.operators import boosting as B
from tierforge.operators import models as MD
from tierforge.operators.models import CalibratedSVMModel, fit_calibrated_svm, load_model
from tierforge.session import run_folder

SETTINGS = B.BoostSettings(max_depth=3, learning_rate=0.3, n_estimators=12, patience=4, first_budget=3, min_child_weight=1)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(600, 3))
    price = 15_000 * np.exp(x[:, 0] + 0.3 * x[:, 1] * x[:, 2])
    label = np.searchsorted([8000, 20000, 40000], price)
    data = [(i, Vectors.dense(v), int(c), float(p), 1.0) for i, (v, c, p) in enumerate(zip(x, label, price, strict=True))]
    path = run_folder(spark, "test")
    spark.createDataFrame(data, ["id", "features", "label", "price", "weight"]).write.parquet(path)
    df = spark.read.parquet(path)
    return df.where("id % 3 > 0"), df.where("id % 3 = 0")


def log_loss(scored) -> float:
    return -np.mean([np.log(max(r.probs[r.label], 1e-15)) for r in scored.collect()])


@pytest.mark.parametrize("kind", ["tiers", "joint", "ordinal"])
def test_boosted_tiers(spark, rows, kind, monkeypatch):
    monkeypatch.setattr(B, "BLOCK", 5)
    fit = B.fit_boosted(*rows, kind, SETTINGS)
    scored = fit.model.transform(rows[1])
    assert scored.where("abs(aggregate(probs, 0D, (a, p) -> a + p) - 1) > 1e-9 or exists(probs, p -> p < 0)").isEmpty()
    assert scored.where("label = prediction").count() > 1.3 * rows[1].groupBy("label").count().agg(F.max("count")).first()[0]
    assert len(fit.curve) == fit.rounds_trained <= 12 and fit.best_round <= fit.rounds_trained
    assert np.isclose(sum(fit.importances), 1) and len(fit.importances) == 3
    if kind != "ordinal":
        assert np.isclose(log_loss(scored), dict(fit.curve)[fit.best_round]) and min(x for _, x in fit.curve) == dict(fit.curve)[fit.best_round]
    path = run_folder(spark, "test")
    fit.model.save(path)
    again = load_model(path)
    assert isinstance(again, PipelineModel)
    assert again.transform(rows[1]).select("id", "probs").exceptAll(scored.select("id", "probs")).isEmpty()


@pytest.mark.parametrize("kind", ["tiers", "joint"])
def test_validation_loss_is_that_of_a_model_with_so_many_rounds(rows, kind):
    curve = dict(B.fit_boosted(*rows, kind, SETTINGS).curve)
    for rounds in (1, 4):
        model = B.fit_boosted(rows[0], None, kind, SETTINGS, round_budget=rounds).model
        assert np.isclose(log_loss(model.transform(rows[1])), curve[rounds])


@pytest.mark.parametrize("log_target", [False, True])
def test_regressed_prices_are_binned(rows, log_target):
    train, val = (df.withColumn("t", F.log1p("price") if log_target else F.col("price")) for df in rows)
    fit = B.fit_boosted(train, val, "regression", SETTINGS, weight=None, target="t", log_target=log_target, edges=[8000, 20000, 40000])
    scored = fit.model.transform(val)
    assert scored.where("size(probs) <> 4 or probs[prediction] <> 1").isEmpty()
    assert scored.where("label = prediction").count() > 0.6 * val.count()
    assert all(x > 0 for _, x in fit.curve)


def test_real_svm_after_an_observation(spark, rows):
    seen = Observation("rows")
    rows[0].observe(seen, F.count("*").alias("n")).write.format("noop").mode("overwrite").save()
    assert seen.get["n"] == rows[0].count()
    model = fit_calibrated_svm(rows[0], max_iter=20)
    assert isinstance(model, CalibratedSVMModel)
    scored = model.transform(rows[1])
    assert scored.where("label = prediction").count() > 0.5 * rows[1].count()


def test_only_ensembles_that_still_improve_are_fitted_again(spark, rows, monkeypatch):
    asked, real = [], B._fit
    monkeypatch.setattr(B, "_fit", lambda *a: asked.append((a[7], list(a[9]))) or real(*a))
    # nobody can tell whether the tier is above 0 here, so more trees soon stop helping; the other questions are easy
    hidden = [df.withColumn("label", F.when(F.col("label") == 0, F.col("id") % 2).otherwise(F.col("label")).cast("int")) for df in rows]
    step = B.fit_boosted(*hidden, "ordinal", B.BoostSettings(max_depth=3, learning_rate=0.3, n_estimators=24, patience=3, first_budget=6, min_child_weight=1))
    monkeypatch.undo()
    at_once = B.fit_boosted(*hidden, "ordinal", B.BoostSettings(max_depth=3, learning_rate=0.3, n_estimators=24, patience=3, first_budget=24, min_child_weight=1))
    assert asked[0] == (6, [0, 1, 2]) and len(asked) > 1 and any(len(questions) < 3 for _, questions in asked)
    assert step.best_round == at_once.best_round and np.allclose([x for _, x in step.curve], [x for _, x in at_once.curve])


def test_fits_read_rows_without_the_plan_behind_them(rows, monkeypatch):
    seen, real = [], B.GBTClassifier.fit
    monkeypatch.setattr(B.GBTClassifier, "fit", lambda self, df: seen.append(df.inputFiles()) or real(self, df))
    B.fit_boosted(rows[0], None, "ordinal", SETTINGS, round_budget=1)
    assert rows[0].inputFiles() and seen == [[]] * 3


def test_a_loss_that_keeps_falling_needs_few_fits(rows, monkeypatch):
    budgets, real = [], B._fit
    monkeypatch.setattr(B, "_fit", lambda *a: budgets.append(a[7]) or real(*a))
    B.fit_boosted(*rows, "joint", B.BoostSettings(max_depth=3, learning_rate=0.05, n_estimators=12, patience=12, first_budget=4, min_child_weight=1))
    assert budgets == [4, 12]


def test_svm_fits_read_rows_without_the_plan_behind_them(rows, monkeypatch):
    seen, real = [], MD.LinearSVC.fit
    monkeypatch.setattr(MD.LinearSVC, "fit", lambda self, df: seen.append(df.inputFiles()) or real(self, df))
    fit_calibrated_svm(rows[0], max_iter=2)
    assert seen == [[]] * 12


def test_losses_of_all_rounds_need_few_steps(rows, monkeypatch):
    fitted = B._fit(rows[0], "tiers", 4, "label", None, "weight", SETTINGS, 40, 1, range(4))
    blocks = list(B._round_losses(rows[1], fitted, "tiers", 4, "label", None))
    assert len(blocks) == 1 and len(blocks[0][0]) == 40
    monkeypatch.setattr(B, "BLOCK", 7)
    again = list(B._round_losses(rows[1], fitted, "tiers", 4, "label", None))
    assert len(again) == 6 and np.allclose(np.concatenate([b[0] for b in again]), blocks[0][0])


def test_a_forest_does_not_walk_its_trees_again_for_every_level(rows):
    forest = MD.fit_model("random_forest", *rows).model.stages[0]
    assert forest.getCacheNodeIds() and forest.getNumTrees == 100
