"""Boosted trees for ordered tiers, fitted and scored by MLlib.

Four kinds of model give tier probabilities:

* ``tiers``: one ensemble per k answers "is the tier k?"; the answers are scaled to
  sum 1.
* ``joint``: a single ensemble answers that for every listing and tier.  The tier is
  one more feature, so a tree serves all tiers at once.  This suits deep trees, which
  have splits to spare, and takes a quarter of the trees per round.
* ``ordinal``: one ensemble per k answers "is the tier above k?"; neighbouring
  answers are subtracted.
* ``regression``: one ensemble estimates the price, raw or log, and tier edges bin it.

Training stops once the validation loss has not improved for ``patience`` rounds,
and the ensemble is cut at its best round.  MLlib trains a number of rounds at
once, so the fit starts with a budget, and only ensembles whose loss was still
falling are fitted again with more rounds (``next_budget``).  Losses are taken block by block: all
trees of a block are applied in one step to margins carried over from the block before.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.stat import Summarizer
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.columns import first_argmax
from tierforge.operators.metrics import ordinal_combine, ordinal_raw
from tierforge.session import run_folder, work_root

#: Rounds whose losses are taken in one pass over the validation rows.
BLOCK = 100
LEAST = 1e-15


@dataclass(frozen=True)
class BoostSettings:
    """Boosting settings, named as in common gradient-boosting libraries."""

    max_depth: int = 4
    learning_rate: float = 0.05
    n_estimators: int = 500
    subsample: float = 0.7
    colsample: float = 0.6
    min_child_weight: float = 7.0
    patience: int = 30
    max_bins: int = 32
    min_info_gain: float = 0.0
    min_weight_fraction: float = 0.0
    first_budget: int = 150

    def params(self, rounds: int, seed: int) -> dict:
        return dict(maxDepth=self.max_depth, stepSize=self.learning_rate, maxIter=rounds, subsamplingRate=self.subsample,
                    featureSubsetStrategy=str(self.colsample), minInstancesPerNode=max(1, round(self.min_child_weight)),
                    maxBins=self.max_bins, minInfoGain=self.min_info_gain, minWeightFractionPerNode=self.min_weight_fraction, seed=seed)


def with_tier(features: str | Column, tier: Column) -> Column:
    """The feature vector with the tier that is asked for as its last component."""
    return array_to_vector(F.concat(vector_to_array(features), F.array(tier.cast("double"))))


def tier_probabilities(margins: Sequence[Column], kind: str, edges: Sequence[float] = (), log_target: bool = False) -> Column:
    """Probabilities in tier order from the ensembles' margins; for a regression, 1 at the estimate's tier."""
    if kind == "regression":
        value = F.expm1(margins[0]) if log_target else margins[0]
        tier = sum(((value > e).cast("int") for e in edges), F.lit(0))
        return F.array(*[(tier == k).cast("double") for k in range(len(edges) + 1)])
    yes = [1 / (1 + F.exp(-2 * m)) for m in margins]
    if kind == "ordinal":
        return ordinal_combine(ordinal_raw(F.array(*yes), len(yes) + 1), len(yes) + 1)
    return F.transform(F.array(*yes), lambda p: p / sum(yes[1:], yes[0]))


class TierQuestions(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """One feature vector per tier, in the columns ``_ask0``, ``_ask1`` ..."""

    numClasses = Param(Params._dummy(), "numClasses", "tiers", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, numClasses=4):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({f"_ask{k}": with_tier("features", F.lit(k)) for k in range(self.getOrDefault("numClasses"))})


class MarginsToTiers(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Margins of the ensembles to ``probs`` and the first most probable tier."""

    kind = Param(Params._dummy(), "kind", "tiers, joint, ordinal or regression", typeConverter=TypeConverters.toString)
    ensembles = Param(Params._dummy(), "ensembles", "number of margins", typeConverter=TypeConverters.toInt)
    edges = Param(Params._dummy(), "edges", "tier edges of a regressed price", typeConverter=TypeConverters.toListFloat)
    logTarget = Param(Params._dummy(), "logTarget", "whether the log price was regressed", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, kind="tiers", ensembles=4, edges=(), logTarget=False):
        super().__init__()
        self._setDefault(edges=[], logTarget=False)
        self._set(**{k: list(v) if k == "edges" else v for k, v in self._input_kwargs.items()})

    def _transform(self, df: DataFrame) -> DataFrame:
        kind, names = self.getOrDefault("kind"), [f"_margin{i}" for i in range(self.getOrDefault("ensembles"))]
        margin = lambda c: F.col(c) if kind == "regression" else vector_to_array(c)[1]
        probs = tier_probabilities([margin(c) for c in names], kind, self.getOrDefault("edges"), self.getOrDefault("logTarget"))
        return (df.withColumn("probs", probs).drop(*names, *[f"_ask{i}" for i in range(len(names))])
                .withColumn("prediction", first_argmax("probs")))


@dataclass
class BoostResult:
    """``curve``: (round, validation loss) of the rounds trained; ``importances`` leave out the tier asked for."""

    model: PipelineModel
    curve: list
    best_round: int
    rounds_trained: int
    stopped: bool
    importances: list


def stopping_point(losses: Sequence[float], patience: int) -> tuple[int, int]:
    """(best round, last round trained), from 1: training ends once the loss has not improved for ``patience`` rounds."""
    best, least = 0, math.inf
    for r, loss in enumerate(losses, 1):
        if loss < least:
            best, least = r, loss
        if r - best == patience:
            return best, r
    return best, len(losses)


def next_budget(rounds: int, cap: int) -> int:
    """Twice as many rounds, or all of them when less than two doublings are left: every fit trains the rounds before it again."""
    return cap if cap < 4 * rounds else 2 * rounds


def first_rounds(model, rounds: int):
    """The fitted ensemble as it was after ``rounds`` rounds."""
    jvm = model._java_obj
    tree_class = JavaWrapper._new_java_array([t._java_obj for t in model.trees[:rounds]], _jvm().org.apache.spark.ml.regression.DecisionTreeRegressionModel)
    weights = JavaWrapper._new_java_array(list(model.treeWeights[:rounds]), _jvm().double)
    return type(model)(JavaWrapper._new_java_obj(jvm.getClass().getName(), model.uid, tree_class, weights))


def _jvm():
    from pyspark import SparkContext
    return SparkContext._active_spark_context._jvm


def _fit(train: DataFrame, kind: str, k: int, label: str, target: str | None, weight: str | None, settings: BoostSettings,
         rounds: int, seed: int, questions: Sequence[int]) -> list:
    """The fitted ensembles, one per question.

    Each reads checkpointed rows: a fit runs thousands of short jobs, and every one of
    them would send the plan behind the rows along.
    """
    weights = [F.col(weight)] if weight else []

    def one(question: int):
        params = settings.params(rounds, seed + question)
        if kind == "regression":
            est, rows = GBTRegressor(labelCol="_y", **params), train.select("features", F.col(target).alias("_y"), *weights)
        else:
            est = GBTClassifier(labelCol="_y", **params)
            if kind != "joint":
                yes = F.col(label) > question if kind == "ordinal" else F.col(label) == question
                rows = train.select("features", yes.cast("double").alias("_y"), *weights)
            else:
                asked = train.select("features", label, *weights, F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_tier"))
                rows = asked.select(with_tier("features", F.col("_tier")).alias("features"), (F.col(label) == F.col("_tier")).cast("double").alias("_y"), *weights)
        return (est.setWeightCol(weight) if weight else est).fit(rows.checkpoint())

    with ThreadPoolExecutor(max_workers=k) as pool:
        return list(pool.map(one, questions))


def saved_nodes(spark: SparkSession, model) -> pd.DataFrame:
    """The nodes of a fitted ensemble, tree by tree, as MLlib saves them; a leaf has no children."""
    path = run_folder(spark, "ensemble")
    model.save(path)
    node = F.col("nodeData")
    return (spark.read.parquet(f"{path}/data")
            .select(F.col("treeID").alias("tree"), node["id"].alias("id"), node["prediction"].alias("value"), node["leftChild"].alias("left"),
                    node["rightChild"].alias("right"), node["split"]["featureIndex"].alias("feature"),
                    F.get(node["split"]["leftCategoriesOrThreshold"], F.lit(0)).alias("threshold"))
            .toPandas().sort_values(["tree", "id"], ignore_index=True))


def running_margins(nodes: pd.DataFrame, weights: Sequence[float], rounds: int):
    """A function of (feature array, margin so far) that gives the margin after each of ``rounds`` more rounds.

    ``nodes`` and ``weights`` are those of the trees of these rounds; rounds without a tree add nothing.
    """
    trees, first = np.unique(nodes["tree"], return_index=True)
    start, here = np.repeat(first, np.diff([*first, len(nodes)])), np.arange(len(nodes))
    leaf = (nodes["left"] < 0).to_numpy()
    below = np.stack([np.where(leaf, here, start + nodes[side]) for side in ("left", "right")], 1)  # a leaf leads to itself
    feature, threshold, value = np.where(leaf, 0, nodes["feature"]), nodes["threshold"].fillna(0.0).to_numpy(), nodes["value"].to_numpy()
    weights = np.array(weights, dtype=float)

    @F.pandas_udf("array<double>")
    def margins(features: pd.Series, so_far: pd.Series) -> pd.Series:
        x, steps = np.stack(features.to_list()), np.zeros((len(features), rounds + 1))
        steps[:, 0] = so_far
        at, row = np.tile(first, (len(x), 1)), np.arange(len(x))[:, None]
        while not leaf[at].all():
            at = below[at, np.where(x[row, feature[at]] <= threshold[at], 0, 1)]
        steps[:, 1:len(trees) + 1] = value[at] * weights
        return pd.Series(list(steps.cumsum(1)))

    return margins


def _round_losses(val: DataFrame, fitted: list, kind: str, k: int, label: str, target: str | None, hold: Sequence[int] | None = None):
    """Yield, block by block, the mean validation loss after each round: of the whole model, then of each ensemble.

    An ensemble no longer changes after its round in ``hold``, or after its last tree.
    """
    asked = kind == "joint"
    rows = val.select(F.monotonically_increasing_id().alias("_row"), F.col(target or label).cast("double").alias("_y"), "features",
                      *[F.lit(0.0).alias(f"_sum{i}") for i in range(len(fitted))])
    if asked:
        rows = rows.withColumn("_tier", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))).withColumn("features", with_tier("features", F.col("_tier")))
    nodes, weights = [saved_nodes(val.sparkSession, m) for m in fitted], [m.treeWeights for m in fitted]
    columns, hold = rows.columns, hold or [len(w) for w in weights]
    total = max(map(len, weights))
    for first in range(0, total, BLOCK):
        block = range(first, min(first + BLOCK, total))
        running = {}
        for i in range(len(fitted)):
            end = max(first, min(block.stop, hold[i]))
            grown = running_margins(nodes[i][nodes[i]["tree"].between(first, end - 1)], weights[i][first:end], len(block))
            running[f"_run{i}"] = grown(vector_to_array("features"), f"_sum{i}")
        rows = rows.select(*columns, *[c.alias(n) for n, c in running.items()]).checkpoint()
        whole = rows
        if asked:
            whole = (rows.groupBy("_row", "_y").agg(F.sort_array(F.collect_list(F.struct("_tier", "_run0"))).alias("_all"))
                     .select("_y", *[F.col("_all")[q]["_run0"].alias(f"_run{q}") for q in range(k)]))
        questions = [c for c in whole.columns if c.startswith("_run")]

        def loss(j: Column) -> Column:
            margins = [F.col(c)[j] for c in questions]
            if kind == "regression":
                return (margins[0] - F.col("_y")) ** 2
            return -F.log(F.greatest(tier_probabilities(margins, kind)[F.col("_y").cast("int")], F.lit(LEAST)))

        def own(i: int):
            side = lambda j: F.when(F.col("_y") > i, -2.0).otherwise(2.0) * F.col(questions[i])[j]
            return lambda j: F.log1p(F.exp(F.least(side(j), F.lit(500.0))))

        losses = [loss, *([own(i) for i in range(len(fitted))] if kind == "ordinal" else [])]
        at = F.sequence(F.lit(1), F.lit(len(block)))
        means = [m.toArray() for m in whole.select(*[Summarizer.mean(array_to_vector(F.transform(at, f))) for f in losses]).first()]
        yield means if kind == "ordinal" else means * (len(fitted) + 1)
        rows = rows.select(*[F.element_at(f"_run{c[4:]}", -1).alias(c) if c.startswith("_sum") else F.col(c) for c in columns])


def _stopped(val: DataFrame, fitted: list, patience: int, *how) -> tuple[list[tuple[int, int]], list[float]]:
    """Each ensemble's (best round, last round), and the whole model's loss after every round."""
    whole, own = [], [[] for _ in fitted]
    for block in _round_losses(val, fitted, *how):
        whole += block[0].tolist()
        for losses, more in zip(own, block[1:], strict=True):
            losses += more.tolist()
        ends = [stopping_point(losses, patience) for losses in own]
        if all(last - best == patience for best, last in ends):
            break
    return ends, whole


def fit_boosted(train: DataFrame, val: DataFrame | None, kind: str = "tiers", settings: BoostSettings = BoostSettings(), k: int = 4,
                label: str = "label", weight: str | None = "weight", target: str | None = None, log_target: bool = False,
                edges: Sequence[float] = (), early_stopping: bool = True, seed: int = 42, round_budget: int | None = None) -> BoostResult:
    """Fit a boosted model; without ``early_stopping`` it keeps all rounds of its budget."""
    work_root(train.sparkSession)  # names the checkpoint folder of a local session
    cap, how = round_budget or settings.n_estimators, (kind, k, label, target)
    questions = range({"tiers": k, "ordinal": k - 1}.get(kind, 1))
    if early_stopping and val is not None:
        budget, fitted, falling = min(cap, settings.first_budget), [None] * len(questions), list(questions)
        while True:
            for q, model in zip(falling, _fit(train, *how, weight, settings, budget, seed, falling), strict=True):
                fitted[q] = model
            ends, curve = _stopped(val, fitted, settings.patience, *how)
            falling = [q for q, (best, last) in enumerate(ends) if last - best < settings.patience]
            if budget == cap or not falling:
                break
            budget = next_budget(budget, cap)
        trained = max(last for _, last in ends)
        if kind == "ordinal":
            curve = [x for block in _round_losses(val, fitted, *how, hold=[last for _, last in ends]) for x in block[0]]
        fitted = [first_rounds(m, best) for m, (best, _) in zip(fitted, ends, strict=True)]
        best, curve = max(b for b, _ in ends), list(enumerate(map(float, curve[:trained]), 1))
    else:
        fitted = _fit(train, *how, weight, settings, cap, seed, questions)
        best, trained, curve = cap, cap, []
    width = len(train.select("features").first().features)
    parts = np.array([np.pad(x, (0, width + 1))[:width] for x in (m.featureImportances.toArray() for m in fitted)])
    parts = parts / np.maximum(parts.sum(1, keepdims=True), LEAST)

    def stage(model, features: str, i: int):
        if kind == "regression":
            return model.copy({model.featuresCol: features, model.predictionCol: f"_margin{i}"})
        return model.copy({model.featuresCol: features, model.rawPredictionCol: f"_margin{i}", model.probabilityCol: "", model.predictionCol: ""})

    if kind == "joint":
        stages = [TierQuestions(numClasses=k), *[stage(fitted[0], f"_ask{i}", i) for i in range(k)]]
    else:
        stages = [stage(m, "features", i) for i, m in enumerate(fitted)]
    combine = MarginsToTiers(kind=kind, ensembles=k if kind == "joint" else len(fitted), edges=[float(e) for e in edges], logTarget=log_target)
    return BoostResult(PipelineModel(stages=[*stages, combine]), curve, best, trained, trained < cap, parts.mean(0).tolist())
