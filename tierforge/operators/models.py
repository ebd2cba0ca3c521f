"""Classifiers for the ordered price tier, on MLlib.

Every fitted classifier is a ``pyspark.ml`` Model that reads a ``features``
vector and writes ``probs`` (array<double> in tier order) and ``prediction``
(the first most probable tier); all of them save and load.

* Decision tree, random forest and multinomial logistic regression are the
  MLlib estimators with balanced ``weightCol``.
* The linear SVM is K one-vs-rest ``LinearSVC`` fits whose margins are
  turned into probabilities by per-class sigmoids fitted on held-out folds.
* Boosted trees come from ``boosting``.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel, Transformer
from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.columns import first_argmax
from tierforge.operators.boosting import BoostResult, BoostSettings, fit_boosted
from tierforge.session import run_folder

# ---------------------------------------------------------------- settings


BASE_BOOST = BoostSettings()
TUNED_BOOST = BoostSettings(max_depth=8, learning_rate=0.15, n_estimators=3000, subsample=0.8,
                            colsample=0.8, min_child_weight=1.0, patience=50, first_budget=100)

# The registered model names, in reporting order.
MODEL_NAMES = ("decision_tree", "random_forest", "xgboost", "logistic_regression", "svm",
               "xgboost_ordinal", "xgboost_tuned", "xgboost_ordinal_tuned")
TREE_MODELS = ("decision_tree", "random_forest", "xgboost", "xgboost_ordinal", "xgboost_tuned",
               "xgboost_ordinal_tuned")


# ---------------------------------------------------------------- output stage


class ProbabilityToArray(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """MLlib ``probability`` vector to ``probs`` array and first-argmax ``prediction``."""

    def _transform(self, df: DataFrame) -> DataFrame:
        probs = vector_to_array("probability")
        return (df.withColumn("probs", probs).drop("prediction", "rawPrediction", "probability")
                .withColumn("prediction", first_argmax("probs")))


# ---------------------------------------------------------------- calibrated linear SVM


def svm_margin(x: Column, weights: list[float]) -> Column:
    """The margin of a feature array under the weights, the last of which is the intercept."""
    terms = F.zip_with(x, F.lit(weights[:-1]), lambda v, w: v * w)
    return F.aggregate(terms, F.lit(weights[-1]), lambda total, term: total + term)


class CalibratedSVMModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fold-averaged, per-class sigmoid-calibrated one-vs-rest linear SVM margins."""

    coefficients = Param(Params._dummy(), "coefficients", "JSON [fold][class] -> [weights..., intercept]",
                         typeConverter=TypeConverters.toString)
    sigmoids = Param(Params._dummy(), "sigmoids", "JSON [fold][class] -> [a, b]",
                     typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, coefficients="[]", sigmoids="[]"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        folds = list(zip(json.loads(self.getOrDefault("coefficients")), json.loads(self.getOrDefault("sigmoids")), strict=True))
        k = len(folds[0][0])

        def shares(scores: Column) -> Column:
            total = F.aggregate(scores, F.lit(0.0), lambda t, s: t + s)
            return F.transform(scores, lambda s: F.when(total == 0, 1.0 / k).otherwise(s / total))

        scores = F.array(*[F.array(*[1.0 / (1.0 + F.exp(a * svm_margin(F.col("_x"), w) + b)) for w, (a, b) in zip(ws, curves, strict=True)])
                           for ws, curves in folds])
        mean = lambda c: F.aggregate("_shares", F.lit(0.0), lambda t, p: t + p[c]) / len(folds)
        return (df.withColumn("_x", vector_to_array("features")).withColumn("_shares", F.transform(scores, shares))
                .withColumn("probs", F.array(*map(mean, range(k)))).drop("_x", "_shares").withColumn("prediction", first_argmax("probs")))


def _platt(df: DataFrame, margin: str, target: str) -> tuple[float, float]:
    """Platt scaling: p = 1 / (1 + exp(a m + b)) with smoothed targets, via weighted logistic regression."""
    counts = df.agg(F.sum(target).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = float(counts["pos"] or 0), float(counts["n"] or 0)
    hi, lo = (pos + 1) / (pos + 2), 1.0 / (n - pos + 2)
    t = F.when(F.col(target) == 1, hi).otherwise(lo)
    soft = df.select(F.col(margin), t.alias("_t"))
    two = soft.select(F.col(margin), F.explode(F.array(
        F.struct(F.lit(1.0).alias("y"), F.col("_t").alias("w")),
        F.struct(F.lit(0.0).alias("y"), (1 - F.col("_t")).alias("w")))).alias("r"))
    from pyspark.ml.feature import VectorAssembler
    va = VectorAssembler(inputCols=[margin], outputCol="mf").transform(two.select(margin, "r.y", "r.w"))
    lr = LogisticRegression(featuresCol="mf", labelCol="y", weightCol="w", regParam=0.0, maxIter=200,
                            standardization=False).fit(va)
    return -float(lr.coefficients[0]), -float(lr.intercept)


# Linear SVM settings: C, iteration cap, calibration folds, stopping tolerance.
SVM_SETTINGS = {"c": 1.0, "max_iter": 5000, "folds": 3, "tol": 1e-4}


def fit_calibrated_svm(train: DataFrame, k: int = 4, label: str = "label", weight: str | None = "weight",
                       c: float = SVM_SETTINGS["c"], max_iter: int = SVM_SETTINGS["max_iter"],
                       folds: int = SVM_SETTINGS["folds"], seed: int = 42, fold_col: str = "_cal_fold",
                       tol: float = SVM_SETTINGS["tol"]) -> CalibratedSVMModel:
    """One-vs-rest linear SVMs with sigmoid calibration on ``folds`` held-out folds.

    ``tol`` is the usual stopping tolerance of linear SVM solvers (1e-4);
    at MLlib's default of 1e-6 the non-smooth hinge loss rarely converges,
    so every fit would run all ``max_iter`` iterations, each a Spark job.

    The folds are written to the work folder and every fit reads its own rows:
    fits that run at the same time then share no cached plan.  Held-out margins
    are computed from the coefficients: a fitted ``LinearSVCModel`` keeps its
    session, and can't be sent to tasks once that session has used ``observe``.
    """
    from tierforge.operators.sampling import stratified_folds
    spark, path = train.sparkSession, run_folder(train.sparkSession, "folds")
    stratified_folds(train, folds, seed, label).withColumnRenamed("fold", fold_col).write.parquet(path)
    total_w = spark.read.parquet(path).agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).first()[0]
    reg = 1.0 / (c * float(total_w) * (folds - 1) / folds)
    jobs = [(f, j) for f in range(1, folds + 1) for j in range(k)]

    def fit_one(fj):
        f, j = fj
        assigned = spark.read.parquet(path)
        fit_rows = assigned.where(F.col(fold_col) != f)
        held = assigned.where(F.col(fold_col) == f)
        d = fit_rows.select("features", (F.col(label) == j).cast("double").alias("_y"),
                            *([F.col(weight)] if weight else []))
        svc = LinearSVC(labelCol="_y", regParam=reg, maxIter=max_iter, tol=tol, standardization=False)
        if weight:
            svc = svc.setWeightCol(weight)
        m = svc.fit(d.checkpoint())  # or each of many short jobs would send the plan behind the rows along
        w = m.coefficients.toArray().tolist()
        w.append(float(m.intercept))
        scored = held.select(svm_margin(vector_to_array("features"), w).alias("_m"), (F.col(label) == j).cast("double").alias("_t"))
        a, b = _platt(scored, "_m", "_t")
        return f, j, w, [a, b]
    with ThreadPoolExecutor(max_workers=4) as pool:
        res = list(pool.map(fit_one, jobs))
    coefs = [[None] * k for _ in range(folds)]
    sigs = [[None] * k for _ in range(folds)]
    for f, j, w, ab in res:
        coefs[f - 1][j], sigs[f - 1][j] = w, ab
    return CalibratedSVMModel(coefficients=json.dumps(coefs), sigmoids=json.dumps(sigs))


# ---------------------------------------------------------------- dispatcher


@dataclass
class FitResult:
    name: str
    model: Model
    boost: BoostResult | None = None
    importances: list | None = None


def fit_model(name: str, train: DataFrame, val: DataFrame | None, k: int = 4, weighted: bool = True,
              early_stopping: bool = True, seed: int = 42, round_budget: int | None = None,
              label: str = "label") -> FitResult:
    """Fit one registered model on ``features`` / ``label`` (and ``weight`` when weighted)."""
    wc = "weight" if weighted else None
    if name == "decision_tree":
        est = DecisionTreeClassifier(maxDepth=10, minInstancesPerNode=10, seed=seed, labelCol=label)
    elif name == "random_forest":
        # with cached node ids, a pass need not send every row down every tree again; the trees are the same
        est = RandomForestClassifier(numTrees=100, maxDepth=10, minInstancesPerNode=10, cacheNodeIds=True,
                                     featureSubsetStrategy="sqrt", seed=seed, labelCol=label)
    elif name == "logistic_regression":
        total = train.agg(F.sum(wc) if wc else F.count(F.lit(1))).first()[0]
        est = LogisticRegression(family="multinomial", regParam=1.0 / float(total), elasticNetParam=0.0,
                                 maxIter=500, standardization=False, labelCol=label)
    elif name == "svm":
        return FitResult(name, fit_calibrated_svm(train, k, label, wc, seed=seed))
    elif name.startswith("xgboost"):
        settings = TUNED_BOOST if name.endswith("tuned") else BASE_BOOST
        kind = "ordinal" if "ordinal" in name else "joint" if name.endswith("tuned") else "tiers"
        res = fit_boosted(train, val, kind, settings, k, label, wc, early_stopping=early_stopping,
                          seed=seed, round_budget=round_budget)
        return FitResult(name, res.model, res, res.importances)
    else:
        raise KeyError(f"unknown model {name!r}")
    if wc:
        est = est.setWeightCol(wc)
    m = est.fit(train.select("features", label, *([wc] if wc else [])))
    imp = m.featureImportances.toArray().tolist() if hasattr(m, "featureImportances") else None
    if imp is not None and sum(imp) > 0:
        imp = [v / sum(imp) for v in imp]
    return FitResult(name, PipelineModel(stages=[m, ProbabilityToArray()]), None, imp)


def load_model(path: str) -> Model:
    """Load a saved classifier stage or pipeline."""
    for cls in (PipelineModel, CalibratedSVMModel):
        try:
            return cls.load(path)
        except Exception:  # the saved class differs; try the next
            continue
    raise FileNotFoundError(f"no saved model at {path}")
