"""Language identification with a string kernel.

Two texts are alike to the degree that the same character n-grams occur in both
(a blended spectrum: presence of all lengths from 1 to ``MAX_N``, divided by the
root of both counts).  A bounded sample of distinct labelled texts, with an equal
share for each language, gives the landmarks (Nyström method): a text is described by its kernel values against them.  Kernel
ridge regression then fits one scorer per language, one against the rest.

Whole texts are read in training and prediction.  N-grams are hashed to
``2 ** BITS`` presence bits.  As the kernel is a product of presence vectors, a
batch is scored by one matrix product with the landmarks' weighted presence.

A null text, or one without a letter, has no language: ``und`` with score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_N = 4
BITS = 14
#: Labelled texts in the fit, and landmarks among them.  Each language has at most an equal share of both, and at
#: least one text.  The driver gathers up to half as many texts again and 20 per language (2 KB each).
SAMPLE = 6000
LANDMARKS = 400
RIDGE = 1e-2
UNKNOWN = "und"
LETTER = r"\p{L}"
#: Texts scored at once: 8 MB of presence values.
BATCH = 128
#: Code points hashed at once.
CHUNK = 1 << 20


def presence(text: str) -> np.ndarray:
    """Which hashed n-grams of the lower-cased text occur, runs of non-letters read as one space."""
    seen = np.zeros(1 << BITS, bool)
    plain = " " + text.lower() + " "
    for i in range(0, len(plain), CHUNK):
        points = np.frombuffer(plain[i:i + CHUNK + MAX_N - 1].encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where((points < 65) | ((points > 90) & (points < 97)) | ((points > 122) & (points < 170)), 32, points)
        points = points[np.r_[True, (points[1:] != 32) | (points[:-1] != 32)]]
        codes = np.zeros(len(points), np.uint32)
        for n in range(1, MAX_N + 1):
            codes = codes[:len(points) - n + 1] * np.uint32(0x01000193) + points[n - 1:] + np.uint32(n)
            if not len(codes):
                break
            seen[(codes * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)] = True
    return seen


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


@dataclass(frozen=True)
class LanguageModel:
    """``weights``: hashed n-grams by languages, the landmarks' presence times their coefficients."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        label = np.full(len(texts), UNKNOWN, object)
        score = np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if t is not None and has_letter(t)] if self.languages else []
        for i in range(0, len(known), BATCH):
            some = known[i:i + BATCH]
            x = np.array([presence(texts.iat[j]) for j in some], np.float32)
            margins = x @ self.weights / np.sqrt(x.sum(1, keepdims=True))
            best = margins.argmax(1)
            label[some] = np.array(self.languages, object)[best]
            score[some] = np.clip(margins[np.arange(len(some)), best], 0, 1)
        return pd.DataFrame({"lang_pred": label, "score": score})


def _rows(packed: list[bytes]) -> np.ndarray:
    x = np.unpackbits(np.frombuffer(b"".join(packed), np.uint8).reshape(len(packed), -1), axis=1).astype(np.float32)
    return x / np.sqrt(x.sum(1, keepdims=True))


def fit_language_model(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE,
                       landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Fit on distinct pairs of text and label, the same whatever the partitioning; rows without either are passed over.

    Each of n languages gives at most ``sample / n`` texts and ``landmarks / n`` landmarks, but at least one.
    """
    drawn = (labelled.select(labelled[text_col].alias("text"), labelled[lang_col].alias("lang"))
             .where("text is not null and lang is not null").withColumn("draw", F.xxhash64("text"))
             .where(F.col("text").rlike(LETTER)))
    sizes = drawn.groupBy("lang").agg(F.approx_count_distinct("draw").alias("size")).collect()
    if not sizes:
        return LanguageModel((), np.zeros((1 << BITS, 0), np.float32))
    each, marks_each = max(sample // len(sizes), 1), max(landmarks // len(sizes), 1)
    # a first cut by hash, so that few whole texts are moved; wide enough for the error of the estimated sizes
    cuts = [(r.lang, int(min(1.0, (1.5 * each + 20) / max(r.size, 1)) * (1 << 40))) for r in sizes]
    cuts = labelled.sparkSession.createDataFrame(cuts, "lang string, cut long")
    drawn = (drawn.join(F.broadcast(cuts), "lang").where(F.pmod("draw", F.lit(1 << 40)) < F.col("cut"))
             .dropDuplicates(["lang", "draw"]))

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: np.packbits(presence(t)).tobytes())

    taken, rows, marks = Counter(), [], []
    for r in sorted(drawn.select("lang", "draw", packed("text").alias("seen")).collect(), key=lambda r: (r.draw, r.lang)):
        if taken[r.lang] < each:
            rows.append(r)
        if taken[r.lang] < marks_each:
            marks.append(r.seen)
        taken[r.lang] += 1
    languages = tuple(sorted(taken))
    marks = _rows(marks)
    among = marks @ marks.T
    values, vectors = np.linalg.eigh(among.astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    gram, target = np.zeros((keep.sum(),) * 2), np.zeros((keep.sum(), len(languages)))
    for i in range(0, len(rows), BATCH):
        some = rows[i:i + BATCH]
        z = (_rows([r.seen for r in some]) @ marks.T) @ to_features
        gram += z.T @ z
        target += z.T @ np.array([[float(r.lang == c) for c in languages] for r in some])
    scorers = np.linalg.solve(gram + ridge * len(rows) / len(gram) * np.eye(len(gram)), target)
    return LanguageModel(languages, (marks.T @ (to_features @ scorers)).astype(np.float32))


def predict_language(text: Column, model: LanguageModel) -> Column:
    """A struct of lang_pred and score."""
    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts)
    return predicted(text)
