"""Probabilities of the calibrated linear SVM against the same sums in numpy."""

import json

import numpy as np
from pyspark.ml.linalg import Vectors

from tierforge.operators.models import CalibratedSVMModel


def test_calibrated_probabilities(spark):
    rng = np.random.default_rng(3)
    folds, classes, width = 3, 4, 49
    weights, curves = rng.normal(size=(folds, classes, width + 1)), rng.normal(size=(folds, classes, 2))
    x = rng.normal(size=(20, width))
    model = CalibratedSVMModel(coefficients=json.dumps(weights.tolist()), sigmoids=json.dumps(curves.tolist()))
    rows = model.transform(spark.createDataFrame([(i, Vectors.dense(v)) for i, v in enumerate(x)], ["id", "features"])).orderBy("id").collect()
    margin = np.einsum("nw,fcw->nfc", x, weights[..., :-1]) + weights[..., -1]
    p = 1 / (1 + np.exp(curves[..., 0] * margin + curves[..., 1]))
    want = (p / p.sum(axis=-1, keepdims=True)).mean(axis=1)
    assert np.allclose([r.probs for r in rows], want)
    assert [r.prediction for r in rows] == want.argmax(axis=1).tolist()


def test_scores_of_zero_are_shared_equally(spark):
    model = CalibratedSVMModel(coefficients=json.dumps([[[0.0, 1.0]] * 2]), sigmoids=json.dumps([[[1e6, 0.0]] * 2]))
    row = model.transform(spark.createDataFrame([(Vectors.dense([5.0]),)], ["features"])).first()
    assert row.probs == [0.5, 0.5] and row.prediction == 0
