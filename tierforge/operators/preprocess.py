"""Leakage-free preprocessing: median fill, variance filter, ANOVA selection, robust scaling.

Each step is fitted by Spark aggregates over the fit rows only (exact
medians and quartiles, population variances, per-class sums), so only the
fitted statistics -- a few numbers per feature -- reach the driver.  The
fitted state lives in ``TierPreprocessorModel``, a ``pyspark.ml`` Model whose
transform is one projection plus a ``VectorAssembler``; it saves and loads
inside a ``PipelineModel``.

Exact medians and quartiles come from ``exact_quantiles``, which narrows a
value bracket per wanted rank with bucketed counts, so no task ever holds a
continuous feature's distinct values; ``approx=True`` swaps in
``percentile_approx`` (one pass, bounded rank error) where exactness is not
needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierforge.operators.quantiles import exact_quantiles


def fit_medians(df: DataFrame, features: Sequence[str], approx: bool = False) -> dict[str, float | None]:
    if approx:
        row = df.agg(*[F.percentile_approx(c, 0.5, 100000).alias(c) for c in features]).first()
        return {c: (None if row[c] is None else float(row[c])) for c in features}
    q = exact_quantiles(df, features, [0.5])
    return {c: (None if q[c] is None else q[c][0]) for c in features}


def filled(df: DataFrame, medians: dict[str, float | None], keep: Sequence[str] = ()) -> DataFrame:
    """Fill nulls with the fitted medians; features that were all-missing are dropped."""
    cols = [F.coalesce(F.col(c), F.lit(m)).alias(c) for c, m in medians.items() if m is not None]
    return df.select(*keep, *cols)


def fit_variances(df: DataFrame, features: Sequence[str]) -> dict[str, float]:
    row = df.agg(*[F.var_pop(c).alias(c) for c in features]).first()
    return {c: float(row[c]) if row[c] is not None else 0.0 for c in features}


def fit_anova(df: DataFrame, features: Sequence[str], label: str = "label") -> dict[str, float | None]:
    """ANOVA F per feature from per-class count, mean and population variance (K rows)."""
    stats = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"),
                                  *[F.avg(c).alias(f"m_{c}") for c in features],
                                  *[F.var_pop(c).alias(f"v_{c}") for c in features]).collect()
    n = sum(r["_n"] for r in stats)
    k = len(stats)
    out = {}
    for c in features:
        mean = sum(r["_n"] * r[f"m_{c}"] for r in stats) / n if n else 0.0
        ssb = sum(r["_n"] * (r[f"m_{c}"] - mean) ** 2 for r in stats)
        ssw = sum(r["_n"] * r[f"v_{c}"] for r in stats)
        if ssw == 0 or k < 2 or n - k <= 0:
            out[c] = None
        else:
            out[c] = (ssb / (k - 1)) / (ssw / (n - k))
    return out


def select_top(scores: dict[str, float | None], order: Sequence[str], k: int) -> list[str]:
    """The k highest scores (null lowest, ties to the later position), in original order."""
    names = [c for c in order if c in scores]
    if len(names) <= k:
        return names
    pos = {c: i for i, c in enumerate(names)}
    ranked = sorted(names, key=lambda c: (scores[c] is not None, scores[c] or 0.0, pos[c]), reverse=True)
    keep = set(ranked[:k])
    return [c for c in names if c in keep]


def fit_quartiles(df: DataFrame, features: Sequence[str], approx: bool = False) -> dict[str, tuple]:
    qs = [0.25, 0.5, 0.75]
    if approx:
        row = df.agg(*[F.percentile_approx(c, qs, 100000).alias(c) for c in features]).first()
        return {c: tuple(float(x) for x in row[c]) for c in features}
    q = exact_quantiles(df, features, qs)
    return {c: tuple(q[c]) for c in features}


@dataclass
class PreprocessFit:
    """Fitted statistics of every step, for reports."""

    medians: dict
    variances: dict
    kept_after_variance: list
    f_scores: dict
    selected: list
    centers: dict
    iqrs: dict
    divisors: dict


def fit_steps(df: DataFrame, features: Sequence[str], label: str = "label",
              variance_threshold: float = 0.01, k: int = 25, scale: bool = True,
              approx: bool = False) -> PreprocessFit:
    medians = fit_medians(df, features, approx)
    kept = [c for c in features if medians[c] is not None]
    fdf = filled(df, {c: medians[c] for c in kept}, keep=(label,)).cache()
    try:
        variances = fit_variances(fdf, kept)
        var_kept = [c for c in kept if variances[c] > variance_threshold]
        f_scores = fit_anova(fdf, var_kept, label) if var_kept else {}
        selected = select_top(f_scores, var_kept, k)
        if scale and selected:
            quart = fit_quartiles(fdf, selected, approx)
        else:
            quart = {c: (0.0, 0.0, 0.0) for c in selected}
    finally:
        fdf.unpersist()
    centers = {c: (quart[c][1] if scale else 0.0) for c in selected}
    iqrs = {c: quart[c][2] - quart[c][0] for c in selected}
    divisors = {c: (iqrs[c] if (scale and iqrs[c] != 0) else 1.0) for c in selected}
    return PreprocessFit(medians, variances, var_kept, f_scores, selected, centers, iqrs, divisors)


class _PreParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "feature columns in original order",
                      typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "assembled feature vector",
                      typeConverter=TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    varianceThreshold = Param(Params._dummy(), "varianceThreshold", "keep variance strictly above",
                              typeConverter=TypeConverters.toFloat)
    k = Param(Params._dummy(), "k", "features kept by ANOVA F", typeConverter=TypeConverters.toInt)
    scale = Param(Params._dummy(), "scale", "robust scaling on or off", typeConverter=TypeConverters.toBoolean)
    approx = Param(Params._dummy(), "approx", "approximate quantiles", typeConverter=TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(outputCol="features", labelCol="label", varianceThreshold=0.01, k=25,
                         scale=True, approx=False)


class TierPreprocessor(Estimator, _PreParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits median fill, variance filter, ANOVA top-k and robust scaling on the fit rows."""

    @keyword_only
    def __init__(self, inputCols=None, outputCol="features", labelCol="label", varianceThreshold=0.01,
                 k=25, scale=True, approx=False):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TierPreprocessorModel":
        fit = fit_steps(df, self.getOrDefault("inputCols"), self.getOrDefault("labelCol"),
                        self.getOrDefault("varianceThreshold"), self.getOrDefault("k"),
                        self.getOrDefault("scale"), self.getOrDefault("approx"))
        sel = fit.selected
        return TierPreprocessorModel(
            selectedCols=sel, medians=[fit.medians[c] for c in sel], centers=[fit.centers[c] for c in sel],
            divisors=[fit.divisors[c] for c in sel], outputCol=self.getOrDefault("outputCol"))


class TierPreprocessorModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fills, scales and assembles the selected features: one projection, no Python per row."""

    selectedCols = Param(Params._dummy(), "selectedCols", "surviving features, in original order",
                         typeConverter=TypeConverters.toListString)
    medians = Param(Params._dummy(), "medians", "fill values", typeConverter=TypeConverters.toListFloat)
    centers = Param(Params._dummy(), "centers", "centres", typeConverter=TypeConverters.toListFloat)
    divisors = Param(Params._dummy(), "divisors", "scales", typeConverter=TypeConverters.toListFloat)
    outputCol = Param(Params._dummy(), "outputCol", "assembled vector", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, selectedCols=None, medians=None, centers=None, divisors=None, outputCol="features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def scaled_columns(self) -> list:
        cols = self.getOrDefault("selectedCols")
        m, c, d = (self.getOrDefault(x) for x in ("medians", "centers", "divisors"))
        return [((F.coalesce(F.col(n), F.lit(m[i])) - F.lit(c[i])) / F.lit(d[i])).alias(f"_s_{n}")
                for i, n in enumerate(cols)]

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getOrDefault("selectedCols")
        staged = df.select("*", *self.scaled_columns())
        out = self.getOrDefault("outputCol")
        va = VectorAssembler(inputCols=[f"_s_{n}" for n in cols], outputCol=out, handleInvalid="keep")
        return va.transform(staged).drop(*[f"_s_{n}" for n in cols])
