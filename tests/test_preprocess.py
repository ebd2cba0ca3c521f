"""The fitted preprocessing steps against numpy, and the law that rows outside the fit never change it."""

import math

import numpy as np
import pytest

from tierforge.operators.preprocess import TierPreprocessor, fit_steps, select_top

NAMES = ["tied", "spread", "constant", "missing", "signal", "negative"]


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(11)
    n = 301
    label = rng.integers(0, 4, n)
    x = np.column_stack([rng.integers(0, 5, n), rng.lognormal(3, 2, n), np.full(n, 7.0), np.full(n, np.nan),
                         label + rng.normal(0, 0.3, n), -rng.random(n) * 1e6])
    x[rng.random(n) < 0.2, 1] = np.nan
    return label, x


def frame(spark, label, x):
    rows = [(int(y), *[None if math.isnan(v) else float(v) for v in r]) for y, r in zip(label, x, strict=True)]
    return spark.createDataFrame(rows, "label int, " + ", ".join(f"{c} double" for c in NAMES)).repartition(5)


def test_fitted_steps(spark, table):
    label, x = table
    fit = fit_steps(frame(spark, label, x), NAMES, k=2)
    assert fit.medians["missing"] is None and fit.kept_after_variance == ["tied", "spread", "signal", "negative"]
    f_scores = {}
    for name, column in zip(NAMES, x.T, strict=True):
        if name == "missing":
            continue
        median = np.nanmedian(column)
        full = np.where(np.isnan(column), median, column)
        assert fit.medians[name] == pytest.approx(median) and fit.variances[name] == pytest.approx(full.var())
        groups = [full[label == y] for y in range(4)]
        between = sum(len(g) * (g.mean() - full.mean()) ** 2 for g in groups) / 3
        within = sum(((g - g.mean()) ** 2).sum() for g in groups) / (len(full) - 4)
        if name in fit.kept_after_variance:
            f_scores[name] = between / within
            assert fit.f_scores[name] == pytest.approx(f_scores[name])
        if name in fit.selected:
            low, mid, high = np.percentile(full, [25, 50, 75])
            assert (fit.centers[name], fit.divisors[name]) == (pytest.approx(mid), pytest.approx(high - low))
    assert set(fit.selected) == set(sorted(f_scores, key=f_scores.get)[-2:])


def test_transform_fills_and_scales(spark, table):
    label, x = table
    train = frame(spark, label, x)
    model = TierPreprocessor(inputCols=NAMES, k=4).fit(train)
    names = model.getOrDefault("selectedCols")
    fit = fit_steps(train, NAMES, k=4)
    row = model.transform(frame(spark, [0], np.array([[np.nan, np.nan, 1.0, 5.0, 2.5, np.nan]]))).first()
    want = [((2.5 if c == "signal" else fit.medians[c]) - fit.centers[c]) / fit.divisors[c] for c in names]
    assert row.features.toArray().tolist() == pytest.approx(want)


def test_ties_and_undefined_scores():
    assert select_top({"a": 1.0, "b": 1.0, "c": None, "d": 1.0}, ["a", "b", "c", "d"], 2) == ["b", "d"]
    assert select_top({"a": None, "b": 0.5}, ["a", "b"], 5) == ["a", "b"]


def test_other_splits_do_not_change_the_fit(spark, table):
    from pyspark.sql import functions as F

    from tierforge.operators.sampling import stratified_split
    from tierforge.plans.training import prepare
    label, x = table
    rows = frame(spark, label, x).withColumn("id", F.xxhash64(*NAMES))
    split = stratified_split(rows, 42).select("id", "split")
    spoiled = rows.join(split, "id").select("id", "label", *[
        F.when(F.col("split") == "train", F.col(c)).otherwise(F.lit(1e9)).alias(c) for c in NAMES])
    plain, other = (prepare(d, features=NAMES).pre for d in (rows, spoiled))
    for setting in ("selectedCols", "medians", "centers", "divisors"):
        assert plain.getOrDefault(setting) == other.getOrDefault(setting)
