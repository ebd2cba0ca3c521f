"""Evaluation jobs over stored model outputs joined to the listings they score.

The true tier of a prediction comes from its listing's price.  Every job
starts from ``scored``: predictions (identical rows once) with ``label``,
class probabilities ``probs`` (ordinal models combined from cumulative
probabilities) and ``prediction``, the first most probable tier.  Rows that carry no probabilities at all
predict nothing, and rows whose listing lacks a usable price have no true
tier; both are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierforge.functions.columns import tier_label
from tierforge.operators import blending as B
from tierforge.operators import metrics as M
from tierforge.operators.features import FEATURE_NAMES, build_features
from tierforge.session import kept
from tierforge.sources.tables import read_listings, read_predictions
from tierforge.spec import DEFAULT_SPEC

KEYS = ["model", "split"]


def scored(spark: SparkSession, folder: str, with_price: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` names columns of the listing to carry along."""
    preds = read_predictions(spark, folder)
    listings = read_listings(spark, folder).select(F.col("id").alias("listing_id"), "price", *keep)
    j = preds.join(listings, "listing_id").withColumn("label", tier_label("price"))
    # A row with neither stored probabilities nor cumulative ones predicts nothing,
    # and one whose listing has no usable price has no true tier.
    out = M.class_probabilities(j, len(DEFAULT_SPEC.tiers)).where(
        F.col("probs").isNotNull() & F.col("label").isNotNull())
    cols = ["run_id", "model", "listing_id", "split", "label", "probs", "prediction"]
    return out.select(*cols, *(["price"] if with_price else []), *keep)


def _counts(spark, folder, split: str | None = None) -> DataFrame:
    s = scored(spark, folder)
    if split is not None:
        s = s.where(F.col("split") == split)
    return M.confusion_counts(s, KEYS)


def ordinal_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    p = read_predictions(spark, folder).where(F.col("cum_probs").isNotNull())
    raw = M.ordinal_raw("cum_probs")
    probs = M.ordinal_combine(raw)
    return p.select("run_id", "model", "listing_id", "split", probs.alias("probabilities"),
                    M.first_argmax(probs).alias("prediction"), M.has_violation(raw).alias("violation"))


def monotonicity_rate(spark: SparkSession, folder: str) -> DataFrame:
    p = read_predictions(spark, folder).where(F.col("cum_probs").isNotNull())
    v = M.has_violation(M.ordinal_raw("cum_probs"))
    return p.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.count_if(v).alias("violations")).select(
        "model", F.col("rows").cast("bigint"), F.col("violations").cast("bigint"),
        (F.col("violations") / F.col("rows")).alias("rate"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return M.confusion_long(_counts(spark, folder), KEYS)


def per_class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.per_class(_counts(spark, folder), KEYS)


def classification_summary(spark: SparkSession, folder: str) -> DataFrame:
    names = ["n", "accuracy", "macro_precision", "macro_recall", "macro_f1", "weighted_precision",
             "weighted_recall", "weighted_f1"]
    s = M.summarise(_counts(spark, folder), KEYS, names)
    train_acc = F.max(F.when(F.col("split") == "train", F.col("accuracy"))).over(Window.partitionBy("model"))
    return s.withColumn("train_gap", train_acc - F.col("accuracy"))


def weighted_kappa(spark: SparkSession, folder: str) -> DataFrame:
    return M.summarise(_counts(spark, folder), KEYS, ["linear_kappa", "quadratic_kappa"])


def ordinal_distance(spark: SparkSession, folder: str) -> DataFrame:
    return M.summarise(_counts(spark, folder), KEYS, ["n", "adjacent_accuracy", "tier_mae"])


def error_profile(spark: SparkSession, folder: str) -> DataFrame:
    return M.error_profile(_counts(spark, folder), KEYS)


def auc_ovr(spark: SparkSession, folder: str) -> DataFrame:
    return M.auc_ovr(scored(spark, folder), KEYS)


def average_precision(spark: SparkSession, folder: str) -> DataFrame:
    return M.average_precision(scored(spark, folder), KEYS)


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.roc_curve(scored(spark, folder), KEYS)


def pr_curve(spark: SparkSession, folder: str) -> DataFrame:
    return M.pr_curve(scored(spark, folder), KEYS)


def bootstrap_ci(spark: SparkSession, folder: str) -> DataFrame:
    return M.bootstrap_ci(_counts(spark, folder, "test").drop("split"), ["model"])


def boundary_analysis(spark: SparkSession, folder: str) -> DataFrame:
    s = scored(spark, folder, with_price=True).where(F.col("split") == "test")
    return M.boundary_analysis(s, ["model"], DEFAULT_SPEC.tier_edges)


LEADER_METRICS = ["accuracy", "macro_f1", "quadratic_kappa", "adjacent_accuracy", "tier_mae"]


def _labelled_splits(spark, folder) -> DataFrame:
    ids = read_predictions(spark, folder).select("listing_id", "split").distinct()
    listings = read_listings(spark, folder).select(F.col("id").alias("listing_id"), "price")
    return (ids.join(listings, "listing_id").withColumn("label", tier_label("price"))
            .where(F.col("label").isNotNull()))


def _baseline_counts(spark, folder) -> tuple[int, DataFrame]:
    rows = _labelled_splits(spark, folder)
    maj = M.majority_label(rows.where(F.col("split") == "train")).first()
    majority = int(maj["majority"]) if maj is not None else 0
    test = rows.where(F.col("split") == "test").withColumn("prediction", F.lit(majority))
    return majority, M.confusion_counts(test, [])


def majority_baseline(spark: SparkSession, folder: str) -> DataFrame:
    majority, counts = _baseline_counts(spark, folder)
    return M.summarise(counts, [], ["n"] + LEADER_METRICS).select(
        F.lit(majority).cast("int").alias("majority"), "*")


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    models = M.summarise(_counts(spark, folder, "test").drop("split"), ["model"], LEADER_METRICS)
    w = Window.orderBy(F.col("macro_f1").desc_nulls_last(), F.col("quadratic_kappa").desc_nulls_last(),
                       F.col("model"))
    ranked = models.withColumn("rank", F.row_number().over(w).cast("int"))
    _, counts = _baseline_counts(spark, folder)
    base = M.summarise(counts, [], LEADER_METRICS).select(
        F.lit("baseline").alias("model"), F.lit(0).alias("rank"), *LEADER_METRICS)
    return base.unionByName(ranked.select("model", "rank", *LEADER_METRICS))


def train_test_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Test rows whose 49-feature vector also occurs in the same model's training rows."""
    s = scored(spark, folder).where(F.col("split").isin("train", "test"))
    listings = read_listings(spark, folder)
    feats = build_features(listings, keep=("id",))
    vec = F.struct(*[F.coalesce(F.col(c), F.lit(float("nan"))).alias(c) for c in FEATURE_NAMES])
    keyed = s.join(feats.select(F.col("id").alias("listing_id"), vec.alias("vec")), "listing_id")
    train = keyed.where(F.col("split") == "train")
    test = keyed.where(F.col("split") == "test")
    train_vecs = train.select("model", "vec").distinct()
    flagged = test.join(train_vecs.withColumn("dup", F.lit(True)), ["model", "vec"], "left")
    wrong = (F.col("label") != F.col("prediction")).cast("double")
    dup = F.coalesce(F.col("dup"), F.lit(False))
    t = flagged.groupBy("model").agg(
        F.count(F.lit(1)).alias("test_rows"), F.count_if(dup).alias("test_dup"),
        F.avg(F.when(dup, wrong)).alias("error_dup"), F.avg(F.when(~dup, wrong)).alias("error_unique"))
    tr = train.groupBy("model").agg(F.count(F.lit(1)).alias("train_rows"))
    td = train_vecs.groupBy("model").agg(F.count(F.lit(1)).alias("train_distinct"))
    return (tr.join(td, "model").join(t, "model", "full")
            .select("model", F.coalesce("train_rows", F.lit(0)).cast("bigint").alias("train_rows"),
                    F.coalesce("train_distinct", F.lit(0)).cast("bigint").alias("train_distinct"),
                    F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
                    F.coalesce("test_dup", F.lit(0)).cast("bigint").alias("test_dup"),
                    F.try_divide(100.0 * F.col("test_dup"), F.col("test_rows")).alias("dup_pct"),
                    "error_dup", "error_unique",
                    (F.col("error_unique") - F.col("error_dup")).alias("error_gap")))


def segment_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's test errors by listing attribute, beside its overall error rate."""
    test = scored(spark, folder, keep=M.SEGMENTS).where(F.col("split") == "test")
    return M.segment_errors(test, ["model"])


def confidence_routing(spark: SparkSession, folder: str) -> DataFrame:
    """How many test predictions each model makes at 15 levels of confidence, and how right they are."""
    return M.confidence_routing(scored(spark, folder).where(F.col("split") == "test"), ["model"])


def blend_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's models and the weights with which their predictions combine best on validation listings."""
    return B.fit_weights(*B.common_listings(scored(spark, folder)))


def blend_models(spark: SparkSession, folder: str) -> DataFrame:
    """The models' predictions combined into one; the work folder keeps each run's weights under ``blend-weights``."""
    rows, names = B.common_listings(scored(spark, folder))
    rows = kept(rows, "blend")
    return B.blend(rows, kept(B.fit_weights(rows, names), "blend-weights"))
