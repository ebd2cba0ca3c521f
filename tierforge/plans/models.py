"""Training jobs: the registered classifiers, the model run, and its reports.

``train_run`` is the workhorse: it splits the clean gold rows, fits the
preprocessing on train only, fits every registered model (independent fits
run concurrently), scores validation and test, picks the winner by
validation macro F1 (then quadratic kappa), and saves the winner as one
``PipelineModel`` (preprocessing + classifier) with its feature order, tier
labels and settings.  A run is stored under the work folder keyed by the
input's identity and the settings, so scoring and reporting jobs reuse it.
Jobs that need only some of the models call ``stored_fits``, which fits those
that the run does not hold yet.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.operators import metrics as M
from tierforge.operators import models as MD
from tierforge.operators import sampling as S
from tierforge.operators.features import FEATURE_NAMES
from tierforge.plans.layers import source_key
from tierforge.plans.training import SEED, Prepared, labelled_gold, prepare
from tierforge.session import work_root
from tierforge.sources import layers as L
from tierforge.sources.tables import table_path
from tierforge.spec import DEFAULT_SPEC

PRED_COLS = ["id", "label", "prediction", "probs"]
SUMMARY = ["accuracy", "macro_f1", "weighted_f1", "quadratic_kappa", "adjacent_accuracy", "tier_mae"]


def _predict(model, df: DataFrame, name: str) -> DataFrame:
    return model.transform(df).select(F.lit(name).alias("model"), "split", *PRED_COLS)


def fit_all(prep: Prepared, out: str, names=MD.MODEL_NAMES, seed: int = SEED, workers: int = 8) -> dict[str, MD.FitResult]:
    """Fit the models, up to ``workers`` at a time, and save each with its predictions as it finishes."""
    def one(name: str) -> tuple[str, MD.FitResult]:
        fit = MD.fit_model(name, prep.train, prep.val, seed=seed)
        fit.model.write().overwrite().save(f"{out}/models/{name}")
        scored = _predict(fit.model, prep.val.unionByName(prep.test), name)
        scored.write.mode("overwrite").parquet(f"{out}/predictions/{name}")
        L.write_text(prep.train.sparkSession, f"{out}/fits/{name}.json", json.dumps(fit_report(name, fit, prep), default=float))
        return name, fit
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return dict(pool.map(one, names))


def fit_report(name: str, fit: MD.FitResult, prep: Prepared) -> dict:
    """What reports tell of one fit: its features, their importances, and how boosting went."""
    boost = fit.boost and {"curve": fit.boost.curve, "best_round": fit.boost.best_round, "rounds_trained": fit.boost.rounds_trained,
                           "stopped": fit.boost.stopped, "cap": (MD.TUNED_BOOST if name.endswith("tuned") else MD.BASE_BOOST).n_estimators}
    return {"features": prep.pre.getOrDefault("selectedCols"), "importances": fit.importances, "boosting": boost}


def stored_fits(spark: SparkSession, folder: str, names: Sequence[str], prep: Prepared | None = None) -> tuple[str, dict[str, dict]]:
    """The run directory and the reports of the named models, after fitting those that it doesn't hold yet."""
    out = run_dir(spark, folder)
    read = lambda name: L.read_text(spark, f"{out}/fits/{name}.json")
    missing = [name for name in names if not read(name)]
    if missing:
        fit_all(prep or prepare(labelled_gold(spark, folder)), out, names=missing)
    return out, {name: json.loads(read(name)) for name in names}


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    """Validation and test predictions of all models of a stored run, and the baseline's."""
    return spark.read.parquet(*[f"{out}/predictions/{name}" for name in (*MD.MODEL_NAMES, "baseline")])


def baseline_predictions(prep: Prepared) -> DataFrame:
    maj = M.majority_label(prep.train.select("label")).first()["majority"]
    return prep.test.select(F.lit("baseline").alias("model"), "split", "id", "label",
                            F.lit(int(maj)).alias("prediction"),
                            F.lit(None).cast("array<double>").alias("probs"))


def ranked_summary(test_preds: DataFrame) -> DataFrame:
    counts = M.confusion_counts(test_preds, ["model"])
    s = M.summarise(counts, ["model"], ["n"] + SUMMARY)
    w = Window.orderBy(F.col("macro_f1").desc_nulls_last(), F.col("quadratic_kappa").desc_nulls_last(),
                       F.col("model"))
    models = s.where(F.col("model") != "baseline").withColumn("rank", F.row_number().over(w).cast("int"))
    base = s.where(F.col("model") == "baseline").withColumn("rank", F.lit(None).cast("int"))
    return models.unionByName(base).select("model", *SUMMARY, F.col("n").alias("n_test"), "rank")


def run_dir(spark: SparkSession, folder: str) -> str:
    key = L.content_key("run", source_key(spark, table_path(folder, "listings")), DEFAULT_SPEC.settings_key(),
                        ",".join(MD.MODEL_NAMES), repr(MD.BASE_BOOST), repr(MD.TUNED_BOOST),
                        repr(sorted(MD.SVM_SETTINGS.items())), str(SEED))
    return f"{work_root(spark)}/runs/{key}"


def train_run(spark: SparkSession, folder: str) -> str:
    """Fit (or reuse) the full model run for a folder; returns the run directory."""
    out = run_dir(spark, folder)
    if L.read_text(spark, f"{out}/_report.json"):
        return out
    labelled = labelled_gold(spark, folder)
    prep = prepare(labelled)
    fits = stored_fits(spark, folder, MD.MODEL_NAMES, prep)[1]
    baseline_predictions(prep).write.mode("overwrite").parquet(f"{out}/predictions/baseline")
    stored = read_predictions(spark, out)
    val_rank = ranked_summary(stored.where(F.col("split") == "val").where(F.col("model") != "baseline"))
    winner = val_rank.where(F.col("rank") == 1).first()["model"]
    pipe = PipelineModel(stages=[prep.pre, MD.load_model(f"{out}/models/{winner}")])
    pipe.write().overwrite().save(f"{out}/winner")
    selected = prep.pre.getOrDefault("selectedCols")
    report = {
        "winner": winner, "selected_on": "val", "features": selected,
        "all_features": FEATURE_NAMES, "tiers": list(DEFAULT_SPEC.tiers), "seed": SEED,
        "settings": {"base": repr(MD.BASE_BOOST), "tuned": repr(MD.TUNED_BOOST)},
        "importances": {n: r["importances"] for n, r in fits.items() if r["importances"] is not None},
        "boosting": {n: r["boosting"] for n, r in fits.items() if r["boosting"]},
        "test": [row.asDict() for row in ranked_summary(stored.where(F.col("split") == "test")).collect()],
    }
    counts = M.confusion_counts(stored.where(F.col("split") == "test"), ["model"])
    counts.write.mode("overwrite").parquet(f"{out}/confusion")
    M.per_class(counts, ["model"]).write.mode("overwrite").parquet(f"{out}/per_class")
    winner_overlap(stored, labelled, winner).write.mode("overwrite").parquet(f"{out}/overlap")
    L.write_text(spark, f"{out}/_report.json", json.dumps(report, default=float))
    return out


def run_report(spark: SparkSession, folder: str) -> tuple[str, dict]:
    out = train_run(spark, folder)
    return out, json.loads(L.read_text(spark, f"{out}/_report.json"))


def train_and_select(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the eight models and the baseline, score them on test, save the winner; one row per model."""
    out, _ = run_report(spark, folder)
    stored = read_predictions(spark, out)
    return ranked_summary(stored.where(F.col("split") == "test"))


def early_stopping(spark: SparkSession, folder: str) -> DataFrame:
    """Validation loss after every round of the boosted models."""
    _, fits = stored_fits(spark, folder, [n for n in MD.MODEL_NAMES if n.startswith("xgboost")])
    rows = []
    for name, b in ((n, r["boosting"]) for n, r in fits.items() if r["boosting"]):
        trained = b["rounds_trained"]
        for r, loss in b["curve"]:
            if r <= trained:
                rows.append((name, int(r), float(loss), int(b["best_round"]), bool(b["stopped"])))
    return spark.createDataFrame(rows, "model string, round int, val_loss double, best_round int, stopped boolean")


def feature_importance(spark: SparkSession, folder: str, top: int = 15) -> DataFrame:
    """Importance and rank of every feature in each model made of trees."""
    _, fits = stored_fits(spark, folder, [n for n in MD.TREE_MODELS if n in MD.MODEL_NAMES])
    rows = []
    for name, fit in fits.items():
        feats, imp = fit["features"], fit["importances"]
        if imp is None:
            continue
        total = sum(imp) or 1.0
        for f, v in zip(feats, imp):
            rows.append((name, f, float(v) / total))
    df = spark.createDataFrame(rows, "model string, feature string, importance double")
    w = Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def winner_overlap(predictions: DataFrame, labelled: DataFrame, winner: str) -> DataFrame:
    """Test rows whose feature vector also occurs in train, and the winner's error rates on them and on the rest."""
    split = S.stratified_split(labelled, SEED)
    vec = F.struct(*[F.coalesce(F.col(c), F.lit(float("nan"))).alias(c) for c in FEATURE_NAMES])
    keyed = split.select("id", "split", vec.alias("vec"))
    train_vecs = keyed.where(F.col("split") == "train").select("vec").distinct().withColumn("dup", F.lit(True))
    preds = predictions.where((F.col("model") == winner) & (F.col("split") == "test")).drop("split")
    t = preds.join(keyed.select("id", "vec"), "id").join(train_vecs, "vec", "left")
    dup = F.coalesce(F.col("dup"), F.lit(False))
    wrong = (F.col("label") != F.col("prediction")).cast("double")
    return t.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(dup).alias("test_dup"),
                 F.avg(F.when(dup, wrong)).alias("error_dup"), F.avg(F.when(~dup, wrong)).alias("error_unique"))


# ---------------------------------------------------------------- single-model jobs


def _single(spark, folder, name, **kw) -> DataFrame:
    prep = prepare(labelled_gold(spark, folder))
    r = MD.fit_model(name, prep.train, prep.val, **kw)
    out = r.model.transform(prep.test).select("id", "label", "prediction", F.col("probs").alias("probability"))
    return _materialise(spark, out, f"single-{name}")


def _materialise(spark, df: DataFrame, kind: str) -> DataFrame:
    from tierforge.session import run_folder
    path = run_folder(spark, kind)
    df.write.parquet(path)
    return spark.read.parquet(path)


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "decision_tree")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "random_forest")


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "logistic_regression")


def linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "svm")


def sigmoid_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "svm")


def boosted_multiclass(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "xgboost")


def ordinal_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return _single(spark, folder, "xgboost_ordinal")


def fit_price_tiers(prep: Prepared, target: str) -> PipelineModel:
    """Boosted regression of the price, ``raw`` or ``log``, binned into tiers."""
    value = F.log1p("price") if target == "log" else F.col("price")
    train, val = (df.withColumn("_target", value) for df in (prep.train, prep.val))
    return MD.fit_boosted(train, val, "regression", MD.BASE_BOOST, weight=None, target="_target", log_target=target == "log",
                          edges=DEFAULT_SPEC.tier_edges).model


def regress_then_bin(spark: SparkSession, folder: str, target: str = "log") -> DataFrame:
    prep = prepare(labelled_gold(spark, folder, keep_price=True), keep=("price",))
    out = fit_price_tiers(prep, target).transform(prep.test).select("id", "label", "prediction", F.col("probs").alias("probability"))
    return _materialise(spark, out, "single-regress")
