"""One prediction from those of several models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tierforge.functions.columns import first_argmax


def best_mixture(errors: np.ndarray, tolerance: float = 1e-8) -> np.ndarray:
    """Weights w of at least 0 with sum 1 for which w'Ew is least, to within ``tolerance``.

    Weight moves from the worst model in use to the best one, as far as that helps.
    The loss is convex, so its slope bounds what is left to gain.
    """
    weights = np.full(len(errors), 1 / len(errors))
    while True:
        slope = errors @ weights
        best, worst = slope.argmin(), np.where(weights > 0, slope, -np.inf).argmax()
        if 2 * (weights @ slope - slope[best]) <= tolerance:
            return weights / weights.sum()
        gain, curve = slope[worst] - slope[best], errors[best, best] + errors[worst, worst] - 2 * errors[best, worst]
        moved = weights[worst] if curve * weights[worst] <= gain else gain / curve
        weights[best] += moved
        weights[worst] -= moved


@F.pandas_udf(ArrayType(DoubleType()))
def mixture_weights(errors: pd.Series) -> pd.Series:
    """``best_mixture`` of matrices stored row after row."""
    return errors.map(lambda e: best_mixture(np.reshape(e, (math.isqrt(len(e)), -1))))


def common_listings(scored: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per run and listing with its models' probabilities in ``found``, each run's model names)."""
    found = F.sort_array(F.collect_list(F.struct("model", "probs")))  # one entry per model
    rows = scored.groupBy("run_id", "listing_id").agg(found.alias("found"), F.min("split").alias("split"), F.max("split").alias("other_split"), F.first("label").alias("label"))
    names = scored.groupBy("run_id").agg(F.sort_array(F.collect_set("model")).alias("models"))
    return rows.where("split = other_split").drop("other_split"), names


def product_of_errors() -> Column:
    """For every pair of models, the sum over tiers of the product of their errors."""
    truth = lambda k: (k == F.col("label")).cast("double")
    errors = F.transform("found", lambda m: F.transform(m["probs"], lambda p, k: p - truth(k)))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return F.flatten(F.transform(errors, lambda a: F.transform(errors, lambda b: dot(a, b))))


def fit_weights(rows: DataFrame, names: DataFrame) -> DataFrame:
    """(run_id, models, weights): the mixture with the least squared error on validation listings; equal without any.

    A mixture's loss depends on the data only through the mean products of the
    models' errors, so one small matrix per run is all that the search needs.
    """
    val = rows.where("split = 'val'").join(names, "run_id").where(F.col("found.model") == F.col("models"))
    means = val.groupBy("run_id").agg(Summarizer.mean(array_to_vector(product_of_errors())).alias("errors"))
    fitted = means.select("run_id", mixture_weights(vector_to_array("errors")).alias("fitted"))
    equal = F.transform("models", lambda _: 1 / F.size("models"))
    return names.join(fitted, "run_id", "left").select("run_id", "models", F.coalesce("fitted", equal).alias("weights"))


def blend(rows: DataFrame, weights: DataFrame, tiers: int = 4) -> DataFrame:
    """The weighted mean of the models' probabilities for every listing that all of a run's models scored."""
    complete = rows.join(weights, "run_id").where(F.col("found.model") == F.col("models"))
    share = lambda k: F.aggregate(F.zip_with("found", "weights", lambda m, w: m["probs"][k] * w), F.lit(0.0), lambda total, x: total + x)
    return (complete.select("run_id", "listing_id", "split", "label", F.array(*map(share, range(tiers))).alias("probability"))
            .withColumn("prediction", first_argmax("probability")))
