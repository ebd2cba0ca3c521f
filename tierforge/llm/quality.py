"""Text quality as a ranking, learned from pairs of a better and a worse text.

The Bradley-Terry model gives every text a strength, and the better text of a
pair wins with a probability that grows with the difference in strength.  Here
strength is linear in the traits of a text, so fitting is logistic regression on
the differences between the traits of both texts.

The fit reads every labelled text and compares each with at least ``RIVALS`` texts
of the other label.  Only traits are shuffled, never texts.  The threshold is the
strength below which as many labelled texts lie as are labelled poor.  Scores run
from 0 to 1, and the threshold has the score ``CUT``.

Whole texts are read in training and scoring.  A null text counts as empty.
Labels that are null are passed over.  If only one label occurs, nothing can be
compared and every text scores the same.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.operators.quantiles import exact_quantiles
from tierforge.operators.sampling import class_rank
from tierforge.session import kept

RIVALS = 8
RIDGE = 1e-3
CUT = 0.3
#: Code points turned into traits at once.
CHUNK = 1 << 20
SPACE = re.compile(r"\s")


def _pieces(text: str) -> Iterator[str]:
    """The text in pieces of about ``CHUNK`` code points that end at white space."""
    start = 0
    while start < len(text):
        space = SPACE.search(text, start + CHUNK)
        end = space.end() if space else len(text)
        yield text[start:end]
        start = end


def _kinds(points: np.ndarray) -> np.ndarray:
    """0 other, 1 white space, 2 lower-case or caseless letter, 3 ASCII capital, 4 digit."""
    kinds = np.where(points >= 170, 2, 0)
    for kind, low, high in ((1, 9, 13), (1, 32, 32), (2, 97, 122), (3, 65, 90), (4, 48, 57)):
        kinds[(points >= low) & (points <= high)] = kind
    return kinds


def traits(text: str | None) -> np.ndarray:
    """What a text looks like: its length, its words and lines, how much they repeat, and its characters by kind."""
    text, kinds, words, doubled, last = text or "", np.zeros(5), Counter(), 0, None
    for piece in _pieces(text):
        kinds += np.bincount(_kinds(np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)), minlength=5)
        found = piece.split()
        words.update(found)
        doubled += sum(map(eq, found, [last, *found]))
        last = found[-1] if found else last
    lines = [line for line in text.split("\n") if line]
    n, n_lines = max(words.total(), 1), max(len(lines), 1)
    return np.array([math.log1p(len(text)), (len(text) - kinds[1]) / n, len(words) / n ** 0.8, max(words.values(), default=0) / n,
                     doubled / n, len(set(lines)) / n_lines, n / n_lines / 100, *(kinds / max(len(text), 1))])


@dataclass(frozen=True)
class QualityModel:
    """``threshold`` is the strength at which a text's score is ``CUT``."""

    weights: np.ndarray
    threshold: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        above = np.clip(rows @ self.weights - self.threshold, -500, 500)
        return 1 / (1 + np.exp(-above) * (1 - CUT) / CUT)


def compared(texts: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``better`` and ``worse`` traits of the pairs: each text of the larger label meets ``RIVALS`` of the smaller, which take turns."""
    ranked = class_rank(texts, "label", 0, "hash").select("label", "traits", (F.col("_rank") - 1).alias("at"))
    larger = max(sizes, key=sizes.get)
    turn = F.explode(F.sequence(F.lit(0), F.lit(RIVALS - 1)))
    many = ranked.where(F.col("label") == larger).select("at", F.col("traits").alias("mine"), turn.alias("turn"))
    many = many.select("mine", ((F.col("at") * (RIVALS + 1) + F.col("turn")) % sizes[1 - larger]).alias("at"))
    pairs = many.join(ranked.where(F.col("label") != larger), "at")
    better, worse = ("mine", "traits") if larger == 1 else ("traits", "mine")
    return pairs.select(F.col(better).alias("better"), F.col(worse).alias("worse"))


def rank_pairs(pairs: DataFrame, spread: np.ndarray) -> np.ndarray:
    """Weights of the traits, each divided by its spread, that make the better text of a pair win."""
    apart = F.zip_with(F.zip_with("better", "worse", lambda b, w: b - w), F.lit(spread.tolist()), lambda d, s: d / s)
    rows = pairs.select(array_to_vector(apart).alias("features"), F.lit(1.0).alias("label"))
    fit = LogisticRegression(family="binomial", fitIntercept=False, standardization=False, regParam=RIDGE, tol=1e-8).fit(rows)
    return fit.coefficients.toArray()


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality") -> QualityModel:
    """Fit on all documents whose id ``labels`` marks as good (1) or poor (0), the same whatever the partitioning.

    A text that occurs repeatedly with one label is compared once; every labelled document counts for the threshold.
    """
    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(traits, na_action=None)

    marked = labels.select(labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")).where("id is not null and label in (0, 1)")
    texts = docs.select(docs[id_col].alias("id"), F.xxhash64(docs[text_col]).alias("hash"), described(docs[text_col]).alias("traits"))
    found = kept(texts.join(marked, "id").select("label", "hash", "traits"), "quality")
    single = kept(found.dropDuplicates(["label", "hash"]), "quality")
    sizes = {r.label: r.n for r in single.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(len(traits(""))), 0.0)
    spread = single.select(Summarizer.std(array_to_vector("traits"))).first()[0].toArray()
    spread[spread == 0] = 1
    weights = rank_pairs(compared(single, sizes), spread) / spread
    terms = F.zip_with("traits", F.lit(weights.tolist()), lambda t, w: t * w)
    strengths = found.select("label", F.aggregate(terms, F.lit(0.0), lambda total, term: total + term).alias("strength"))
    n, poor = strengths.agg(F.count("*"), F.count_if(F.col("label") == 0)).first()
    # halfway between the last strength that counts as poor and the next
    threshold = exact_quantiles(strengths, ["strength"], [(poor - 0.5) / (n - 1)])["strength"][0]
    return QualityModel(weights, float(threshold))


def quality_score(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1, higher for better texts."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([traits(t) for t in texts]).reshape(len(texts), -1)) if len(texts) else [], dtype="float64")
    return scored(text)
