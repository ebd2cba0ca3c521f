"""Model jobs: split, preprocess on train only, fit, score, select and save.

``prepared`` is the shared front of every modelling job: labelled gold rows,
a seeded stratified split, the preprocessing fitted on the training split
only and applied to every split, and balanced weights from the training
labels.  The three splits are written to the work folder, from which every fit
reads its own rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators import sampling as S
from tierforge.operators.features import FEATURE_NAMES
from tierforge.operators.preprocess import TierPreprocessor, TierPreprocessorModel
from tierforge.plans.common import gold
from tierforge.session import run_folder
from tierforge.spec import DEFAULT_SPEC

SEED = 42


@dataclass
class Prepared:
    pre: TierPreprocessorModel
    train: DataFrame
    val: DataFrame
    test: DataFrame
    weights: DataFrame


def prepare(labelled: DataFrame, seed: int = SEED, scale: bool = True, weighted: bool = True,
            features: list[str] | None = None, keep: tuple[str, ...] = (), fit_on_all: bool = False) -> Prepared:
    """Split, fit preprocessing on train, transform every split, attach train-derived weights.

    ``fit_on_all`` lets preprocessing see all splits, to measure what such a leak does.
    """
    feats = features or FEATURE_NAMES
    split = S.stratified_split(labelled, seed)
    split = split.checkpoint() if split.sparkSession.sparkContext.getCheckpointDir() else split.cache()
    train_rows = split.where(F.col("split") == "train")
    pre = TierPreprocessor(inputCols=feats, scale=scale).fit(split if fit_on_all else train_rows)
    weights = S.balanced_weights(train_rows.select("label"))
    out = S.with_weights(pre.transform(split), weights) if weighted else pre.transform(split).withColumn(
        "weight", F.lit(1.0))
    cols = ["id", "label", "split", "features", "weight", *keep]
    path = run_folder(labelled.sparkSession, "prepared")
    out.select(*cols).write.parquet(path)
    t, v, te = (labelled.sparkSession.read.parquet(path).where(F.col("split") == s) for s in ("train", "val", "test"))
    return Prepared(pre, t, v, te, weights)


def labelled_gold(spark: SparkSession, folder: str, keep_price: bool = False) -> DataFrame:
    return gold(spark, folder, DEFAULT_SPEC, keep_price=keep_price)
