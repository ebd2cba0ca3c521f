"""Classification and ordinal metrics over a predictions table.

A predictions table has group keys (``model``, ``split``, ...), ``label``,
``prediction`` and, for probability metrics, ``probs`` (array<double> in
tier order).  Counting metrics are all functions of the K x K confusion
matrix, so each group is first reduced to one array of K*K cell counts with
a single map-side-combined aggregate; every metric is then a fixed-size
Column expression over that array.  Rank metrics (AUC, average precision,
curves) group rows by (class, distinct score) first, then sum along the scores
in blocks, so no task sees all scores of a class.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.functions.columns import clean_category, first_argmax
from tierforge.operators.running import running_sums, with_quantile_blocks

K_DEFAULT = 4


# ---------------------------------------------------------------- ordinal combination


def ordinal_raw(cum: str | Column, k: int = K_DEFAULT) -> Column:
    """Unclipped class probabilities from cumulative P(label > j), j = 0..k-2."""
    c = F.col(cum) if isinstance(cum, str) else cum
    parts = []
    for j in range(k):
        left = F.lit(1.0) if j == 0 else c[j - 1]
        right = F.lit(0.0) if j == k - 1 else c[j]
        parts.append(left - right)
    return F.array(*parts)


def ordinal_combine(raw: str | Column, k: int = K_DEFAULT) -> Column:
    """Clip at 0 and renormalise; uniform when nothing is left."""
    r = F.col(raw) if isinstance(raw, str) else raw
    clipped = F.transform(r, lambda x: F.when(x < 0, F.lit(0.0)).otherwise(x))
    total = F.aggregate(clipped, F.lit(0.0), lambda a, x: a + x)
    return F.when(total == 0, F.array_repeat(F.lit(1.0 / k), k)).otherwise(
        F.transform(clipped, lambda x: x / total))


def has_violation(raw: str | Column) -> Column:
    r = F.col(raw) if isinstance(raw, str) else raw
    return F.exists(r, lambda x: x < 0)


def class_probabilities(df: DataFrame, k: int = K_DEFAULT) -> DataFrame:
    """Add ``probs``: stored probabilities, or the ordinal combination of ``cum_probs``."""
    raw = ordinal_raw("cum_probs", k)
    probs = F.when(F.col("cum_probs").isNotNull(), ordinal_combine(raw, k)).otherwise(
        F.col("probabilities"))
    return df.withColumn("probs", probs).withColumn("prediction", first_argmax("probs"))


# ---------------------------------------------------------------- confusion arrays


def confusion_counts(pred: DataFrame, keys: Sequence[str], k: int = K_DEFAULT,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """keys + ``cm``: K*K cell counts (row-major: true label, then prediction)."""
    cells = [F.count_if((F.col(label) == i) & (F.col(prediction) == j)).alias(f"c{i}_{j}")
             for i in range(k) for j in range(k)]
    agg = pred.groupBy(*keys).agg(*cells)
    return agg.select(*keys, F.array(*[F.col(f"c{i}_{j}").cast("bigint")
                                       for i in range(k) for j in range(k)]).alias("cm"))


def _cell(cm: Column, i: int, j: int, k: int) -> Column:
    return cm[i * k + j].cast("double")


def _sum(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def _safe_div(a: Column, b: Column) -> Column:
    return F.when(b == 0, F.lit(0.0)).otherwise(a / b)


def class_stats(cm: Column, k: int = K_DEFAULT) -> list[dict[str, Column]]:
    """Per class: support, predicted, correct, precision, recall, f1 (0 where 0/0)."""
    out = []
    for c in range(k):
        row = _sum([_cell(cm, c, j, k) for j in range(k)])
        colm = _sum([_cell(cm, i, c, k) for i in range(k)])
        tp = _cell(cm, c, c, k)
        p, r = _safe_div(tp, colm), _safe_div(tp, row)
        out.append({"support": row, "predicted": colm, "correct": tp, "precision": p,
                    "recall": r, "f1": _safe_div(2 * p * r, p + r)})
    return out


def summary_columns(cm: Column, k: int = K_DEFAULT) -> dict[str, Column]:
    """Accuracy, macro / weighted P R F1, kappas and ordinal distances from a cell array."""
    st = class_stats(cm, k)
    n = _sum([s["support"] for s in st])
    present = [F.when((s["support"] + s["predicted"]) > 0, 1.0).otherwise(0.0) for s in st]
    n_present = _sum(present)

    def macro(m):
        return F.when(n_present == 0, None).otherwise(
            _sum([present[c] * st[c][m] for c in range(k)]) / n_present)

    def weighted(m):
        return F.when(n == 0, None).otherwise(_sum([st[c]["support"] * st[c][m] for c in range(k)]) / n)

    def kappa(power):
        obs = _sum([abs(i - j) ** power * _cell(cm, i, j, k) for i in range(k) for j in range(k) if i != j])
        exp = _sum([abs(i - j) ** power * st[i]["support"] * st[j]["predicted"]
                    for i in range(k) for j in range(k) if i != j])
        exp = F.when(n == 0, F.lit(0.0)).otherwise(exp / n)
        return F.when(exp == 0, F.lit(None).cast("double")).otherwise(1.0 - obs / exp)

    correct = _sum([st[c]["correct"] for c in range(k)])
    adjacent = _sum([_cell(cm, i, j, k) for i in range(k) for j in range(k) if abs(i - j) <= 1])
    dist = _sum([abs(i - j) * _cell(cm, i, j, k) for i in range(k) for j in range(k) if i != j])
    nz = F.when(n == 0, None)
    return {
        "n": n.cast("bigint"),
        "accuracy": nz.otherwise(correct / n),
        "macro_precision": macro("precision"), "macro_recall": macro("recall"),
        "macro_f1": macro("f1"),
        "weighted_precision": weighted("precision"), "weighted_recall": weighted("recall"),
        "weighted_f1": weighted("f1"),
        "linear_kappa": kappa(1), "quadratic_kappa": kappa(2),
        "adjacent_accuracy": nz.otherwise(adjacent / n), "tier_mae": nz.otherwise(dist / n),
    }


def summarise(counts: DataFrame, keys: Sequence[str], metrics: Sequence[str] | None = None,
              k: int = K_DEFAULT) -> DataFrame:
    cols = summary_columns(F.col("cm"), k)
    names = list(metrics) if metrics is not None else list(cols)
    return counts.select(*keys, *[cols[m].alias(m) for m in names])


def confusion_long(counts: DataFrame, keys: Sequence[str], k: int = K_DEFAULT) -> DataFrame:
    """Dense K x K cells with row shares (half-even to 4 dp; 0 for an empty row)."""
    st = class_stats(F.col("cm"), k)
    rows = F.array(*[s["support"] for s in st])
    ex = counts.select(*keys, rows.alias("_rows"), F.posexplode("cm").alias("pos", "count"))
    lab = (F.col("pos") / k).cast("int")
    pred = F.pmod(F.col("pos"), F.lit(k)).cast("int")
    rsum = F.col("_rows")[lab]
    return ex.select(*keys, lab.alias("label"), pred.alias("prediction"),
                     F.col("count").cast("bigint"),
                     F.when(rsum == 0, 0.0).otherwise(F.bround(F.col("count") / rsum, 4)).alias("row_share"))


def tier_name_col(label: str, tiers=("Budget", "Mid-Range", "Premium", "Luxury")):
    expr = None
    for i, t in enumerate(tiers):
        expr = F.when(F.col(label) == i, t) if expr is None else expr.when(F.col(label) == i, t)
    return expr


def per_class(counts: DataFrame, keys: Sequence[str], k: int = K_DEFAULT) -> DataFrame:
    st = class_stats(F.col("cm"), k)
    items = F.array(*[F.struct(F.lit(c).alias("label"), st[c]["precision"].alias("precision"),
                               st[c]["recall"].alias("recall"), st[c]["f1"].alias("f1"),
                               st[c]["support"].cast("bigint").alias("support")) for c in range(k)])
    return counts.select(*keys, F.explode(items).alias("x")).select(*keys, "x.*")


def error_profile(counts: DataFrame, keys: Sequence[str], k: int = K_DEFAULT, top: int = 5) -> DataFrame:
    cm = F.col("cm")
    n = _sum([_cell(cm, i, j, k) for i in range(k) for j in range(k)])
    errors = _sum([_cell(cm, i, j, k) for i in range(k) for j in range(k) if i != j])
    cells = F.array(*[F.struct(F.lit(i).alias("label"), F.lit(j).alias("prediction"),
                               cm[i * k + j].cast("bigint").alias("count"))
                      for i in range(k) for j in range(k) if i != j])
    nonzero = F.filter(cells, lambda x: x["count"] > 0)
    ordered = F.array_sort(nonzero, lambda a, b: F.when(a["count"] > b["count"], -1)
                           .when(a["count"] < b["count"], 1)
                           .when(a["label"] < b["label"], -1).when(a["label"] > b["label"], 1)
                           .when(a["prediction"] < b["prediction"], -1)
                           .when(a["prediction"] > b["prediction"], 1).otherwise(0))
    dist = F.array(*[F.struct(F.lit(d).alias("distance"),
                              _sum([_cell(cm, i, j, k) for i in range(k) for j in range(k)
                                    if abs(i - j) == d]).alias("cnt")) for d in range(1, k)])
    base = counts.select(*keys, n.alias("_n"), errors.alias("_e"), F.slice(ordered, 1, top).alias("top"),
                         F.explode(dist).alias("d"))
    return base.select(
        *keys, F.col("d.distance").cast("int").alias("distance"),
        F.col("d.cnt").cast("bigint").alias("count"),
        _safe_div(F.col("d.cnt"), F.col("_e")).alias("share_errors"),
        F.when(F.col("_n") == 0, None).otherwise(F.col("d.cnt") / F.col("_n")).alias("share_all"),
        F.when(F.col("_n") == 0, None).otherwise(F.col("_e") / F.col("_n")).alias("error_rate"),
        F.col("top").cast("array<struct<label:int,prediction:int,count:bigint>>").alias("top_confusions"))


# ---------------------------------------------------------------- rank metrics


def score_counts(pred: DataFrame, keys: Sequence[str], probs: str = "probs",
                 label: str = "label") -> DataFrame:
    """keys, class, score, pos, neg: rows per distinct one-vs-rest score of each class."""
    ex = pred.select(*keys, label, F.posexplode(probs).alias("cls", "score"))
    is_pos = F.col(label) == F.col("cls")
    return ex.groupBy(*keys, "cls", "score").agg(
        F.count_if(is_pos).cast("double").alias("pos"), F.count_if(~is_pos).cast("double").alias("neg"))


def passed_counts(sc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``tp`` and ``fp``: how many positives and negatives score at least this much."""
    falling = sc.withColumn("_down", -F.col("score"))
    blocks = with_quantile_blocks(falling, [*keys, "cls"], F.col("_down"), "_block")
    return running_sums(blocks, [*keys, "cls"], "_down", ["pos", "neg"], "_block").withColumnsRenamed({"run_pos": "tp", "run_neg": "fp"})


def class_totals(passed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``P`` and ``N``, the positives and negatives of each class."""
    return passed.join(passed.groupBy(*keys, "cls").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")), [*keys, "cls"])


def auc_per_class(sc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-vs-rest ROC AUC per class; ties count half; classes lacking a side are skipped."""
    # Of all pairs, a threshold's positives win against the negatives below it: all but the fp that it lets in.
    agg = passed_counts(sc, keys).groupBy(*keys, "cls").agg(
        F.sum("pos").alias("P"), F.sum("neg").alias("N"), F.sum(F.col("pos") * (F.col("fp") - 0.5 * F.col("neg"))).alias("lost"))
    agg = agg.withColumn("U", F.col("P") * F.col("N") - F.col("lost"))
    return (agg.where((F.col("P") > 0) & (F.col("N") > 0))
            .select(*keys, "cls", "P", (F.col("U") / (F.col("P") * F.col("N"))).alias("auc")))


def ap_per_class(sc: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average precision: sum over thresholds, descending, of recall step times precision."""
    agg = passed_counts(sc, keys).groupBy(*keys, "cls").agg(
        F.sum("pos").alias("P"),
        F.sum(F.col("pos") * F.col("tp") / (F.col("tp") + F.col("fp"))).alias("S"))
    return agg.where(F.col("P") > 0).select(*keys, "cls", "P", (F.col("S") / F.col("P")).alias("ap"))


def macro_weighted(per: DataFrame, keys: Sequence[str], value: str, prefix: str) -> DataFrame:
    return per.groupBy(*keys).agg(
        F.avg(value).alias(f"macro_{prefix}"),
        (F.sum(F.col(value) * F.col("P")) / F.sum("P")).alias(f"weighted_{prefix}"))


def auc_ovr(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = pred.select(*keys).distinct()
    res = macro_weighted(auc_per_class(score_counts(pred, keys), keys), keys, "auc", "auc")
    return groups.join(res, list(keys), "left")


def average_precision(pred: DataFrame, keys: Sequence[str]) -> DataFrame:
    groups = pred.select(*keys).distinct()
    res = macro_weighted(ap_per_class(score_counts(pred, keys), keys), keys, "ap", "ap")
    return groups.join(res, list(keys), "left")


def _interpolate_on_grid(points: DataFrame, keys: Sequence[str], x: str, y: str,
                         grid: int, falls: bool = False) -> DataFrame:
    """Linear interpolation of a curve (x ascending) at ``grid`` points in [0, 1].

    Points at the same x collapse to the y at which the curve arrives there and
    the one at which it leaves: the lowest and the highest, or the other way
    round if the curve ``falls`` at equal x.  Each segment
    between consecutive distinct x values emits the grid indices it covers
    (a generator, not a join), so the grid is never paired with every point.
    At an exact x the leaving y is taken.
    """
    g = grid - 1
    per_x = points.groupBy(*keys, "cls", x).agg((F.max if falls else F.min)(y).alias("y_lo"),
                                                   (F.min if falls else F.max)(y).alias("y_hi"))
    # Only the first and the last x between two neighbouring grid points can touch them.
    here = F.struct(x, "y_lo", "y_hi")
    per_x = (per_x.groupBy(*keys, "cls", F.ceil(F.col(x) * g)).agg(F.array_distinct(F.array(F.min(here), F.max(here))).alias("_ends"))
             .select(*keys, "cls", F.explode("_ends").alias("_end")).select(*keys, "cls", "_end.*"))
    w = Window.partitionBy(*keys, "cls").orderBy(x)
    seg = (per_x.withColumn("x1", F.lead(x).over(w)).withColumn("y1", F.lead("y_lo").over(w))
           .withColumn("x1", F.coalesce("x1", F.lit(1.0000001)))
           .withColumn("y1", F.coalesce("y1", F.col("y_hi"))))
    lo = F.greatest(F.ceil(F.col(x) * g) - 1, F.lit(0)).cast("int")
    hi = F.least(F.ceil(F.col("x1") * g) + 1, F.lit(g)).cast("int")
    ex = seg.select(*keys, "cls", x, "y_hi", "x1", "y1", F.explode(F.sequence(lo, hi)).alias("point"))
    gx = F.col("point") / F.lit(float(g))
    inside = (gx >= F.col(x)) & (gx < F.col("x1"))
    val = F.when(gx == F.col(x), F.col("y_hi")).otherwise(
        F.col("y_hi") + (F.col("y1") - F.col("y_hi")) * (gx - F.col(x)) / (F.col("x1") - F.col(x)))
    return ex.where(inside).select(*keys, "cls", "point", gx.alias("grid_x"), val.alias("value"))


def roc_curve(pred: DataFrame, keys: Sequence[str], grid: int = 500) -> DataFrame:
    """Macro ROC: per-class TPR at ``grid`` FPR points, averaged over scored classes, with area."""
    sc = score_counts(pred, keys)
    t = class_totals(passed_counts(sc, keys), keys).where((F.col("P") > 0) & (F.col("N") > 0))
    pts = t.select(*keys, "cls", (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))
    origin = pts.select(*keys, "cls").distinct().select(*keys, "cls", F.lit(0.0).alias("fpr"),
                                                        F.lit(0.0).alias("tpr"))
    curve = _interpolate_on_grid(pts.unionByName(origin), keys, "fpr", "tpr", grid)
    mean = curve.groupBy(*keys, "point", "grid_x").agg(F.avg("value").alias("tpr"))
    wo = Window.partitionBy(*keys).orderBy("point")
    area = (F.col("grid_x") - F.lag("grid_x").over(wo)) * (F.col("tpr") + F.lag("tpr").over(wo)) / 2
    out = mean.withColumn("_a", area)
    return out.select(*keys, F.col("point").cast("int"), F.col("grid_x").alias("fpr"), "tpr",
                      F.sum(F.coalesce("_a", F.lit(0.0))).over(Window.partitionBy(*keys)).alias("area"))


def pr_curve(pred: DataFrame, keys: Sequence[str], grid: int = 500) -> DataFrame:
    """Macro precision-recall curve: per-class precision at ``grid`` recall points, averaged."""
    sc = score_counts(pred, keys)
    t = class_totals(passed_counts(sc, keys), keys).where(F.col("P") > 0)
    pts = t.select(*keys, "cls", (F.col("tp") / F.col("P")).alias("recall"),
                   (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"))
    start = pts.select(*keys, "cls").distinct().select(*keys, "cls", F.lit(0.0).alias("recall"),
                                                       F.lit(1.0).alias("precision"))
    # At equal recall a lower threshold only adds false positives, so precision falls.
    curve = _interpolate_on_grid(pts.unionByName(start), keys, "recall", "precision", grid, falls=True)
    mean = curve.groupBy(*keys, "point", "grid_x").agg(F.avg("value").alias("precision"))
    return mean.select(*keys, F.col("point").cast("int"), F.col("grid_x").alias("recall"), "precision")


# ---------------------------------------------------------------- bootstrap


BOOTSTRAP_METRICS = ("accuracy", "macro_f1", "weighted_f1", "quadratic_kappa",
                     "adjacent_accuracy", "tier_mae")


def bootstrap_ci(counts: DataFrame, keys: Sequence[str], replicates: int = 1000, seed: int = 42,
                 level: float = 0.95, k: int = K_DEFAULT) -> DataFrame:
    """Percentile intervals from resampling the rows with replacement.

    Resampling n rows with replacement gives a confusion matrix distributed as
    Multinomial(n, C / n), so each replicate draws its K*K cells directly:
    exact in distribution, and B x K*K numbers instead of B x n rows.  Draws
    run in Arrow batches across tasks, seeded by (seed, group, replicate).
    """
    import zlib

    import numpy as np

    key_cols = list(keys)
    reps = counts.select(*key_cols, "cm", F.explode(F.sequence(F.lit(1), F.lit(replicates))).alias("b"))
    schema = reps.schema

    def draw(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                cm = np.asarray(row.cm, dtype=np.int64)
                n = int(cm.sum())
                tag = zlib.crc32("|".join(str(getattr(row, c)) for c in key_cols).encode())
                rng = np.random.default_rng([seed, tag, int(row.b)])
                out.append(rng.multinomial(n, cm / n).tolist() if n > 0 else cm.tolist())
            pdf = pdf.copy()
            pdf["cm"] = out
            yield pdf
    drawn = reps.repartition(max(1, min(200, replicates // 50)), *key_cols, "b").mapInPandas(draw, schema)
    cols = summary_columns(F.col("cm"), k)
    # Metrics in a plain projection first (shared subexpressions are computed
    # once there), then stacked into rows.
    per_rep = drawn.select(*key_cols, *[cols[m].alias(m) for m in BOOTSTRAP_METRICS])
    long = per_rep.select(*key_cols, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in BOOTSTRAP_METRICS])).alias("x")
    ).select(*key_cols, "x.*")
    a = (1 - level) / 2
    ci = long.groupBy(*key_cols, "metric").agg(F.percentile("value", F.array(F.lit(a), F.lit(1 - a))).alias("q"))
    point = counts.select(*key_cols, *[cols[m].alias(m) for m in BOOTSTRAP_METRICS]).select(
        *key_cols, F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("point"))
                                       for m in BOOTSTRAP_METRICS])).alias("x")
    ).select(*key_cols, "x.*")
    return point.join(ci, key_cols + ["metric"], "left").select(
        *key_cols, "metric", "point", F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"))


# ---------------------------------------------------------------- baselines and leaderboards


def majority_label(train_labels: DataFrame, label: str = "label") -> DataFrame:
    """One-row frame: the most frequent training label, lowest on ties."""
    w = Window.orderBy(F.col("count").desc(), F.col(label))
    return (train_labels.groupBy(label).count().withColumn("rn", F.row_number().over(w))
            .where(F.col("rn") == 1).select(F.col(label).cast("int").alias("majority")))


def group_medians(df: DataFrame, keys: Sequence[str], values: dict[str, Column]) -> DataFrame:
    """keys + the exact median of each named value expression per group.

    Groups are few (models, splits): each (group, value) becomes its own
    column and ``exact_quantiles`` finds all medians together, so no task
    holds a group's distinct values.
    """
    from tierforge.operators.quantiles import exact_quantiles
    key_cols = list(keys)
    groups = [tuple(r) for r in df.select(*key_cols).distinct().collect()]  # one row per group
    if not groups:
        return df.sparkSession.createDataFrame([], df.select(*key_cols).schema).select(
            *key_cols, *[F.lit(None).cast("double").alias(n) for n in values])
    wide = []
    for gi, g in enumerate(groups):
        match = F.lit(True)
        for k, v in zip(key_cols, g):
            match = match & F.col(k).eqNullSafe(F.lit(v))
        wide += [F.when(match, expr).alias(f"_g{gi}_{vi}") for vi, expr in enumerate(values.values())]
    names = [f"_g{gi}_{vi}" for gi in range(len(groups)) for vi in range(len(values))]
    q = exact_quantiles(df.select(*wide), names, [0.5])
    rows = [(*g, *[None if q[f"_g{gi}_{vi}"] is None else q[f"_g{gi}_{vi}"][0] for vi in range(len(values))])
            for gi, g in enumerate(groups)]
    schema = df.select(*key_cols).schema
    for n in values:
        schema = schema.add(n, "double")
    return df.sparkSession.createDataFrame(rows, schema)


def boundary_analysis(pred: DataFrame, keys: Sequence[str], edges: Sequence[float],
                      bands: Sequence[float] = (0.05, 0.10, 0.20), price: str = "price") -> DataFrame:
    """Error rates inside and outside relative distance bands around the nearest tier edge."""
    near = F.array_min(F.array(*[F.struct(F.abs(F.col(price) - e).alias("dist"), F.lit(e).alias("edge"))
                                 for e in edges]))
    d = pred.withColumn("_n", near).select(
        *keys, (F.col("_n.dist") / F.col("_n.edge")).alias("d"),
        (F.col("label") != F.col("prediction")).alias("wrong"))
    wrong = F.col("wrong")
    medians = group_medians(d, keys, {"median_d_right": F.when(~wrong, F.col("d")),
                                      "median_d_wrong": F.when(wrong, F.col("d"))})
    per_model = d.groupBy(*keys).agg(
        F.try_divide(F.count_if(wrong & (F.col("d") <= 0.10)), F.count_if(wrong)).cast("double")
        .alias("share_errors_within_10")).join(medians, list(keys), "left")
    band_rows = d.select(*keys, "d", "wrong", F.explode(F.array(*[F.lit(b) for b in bands])).alias("band"))
    inside = F.col("d") <= F.col("band")
    per_band = band_rows.groupBy(*keys, "band").agg(
        F.count_if(inside).alias("n_in"), F.count_if(~inside).alias("n_out"),
        F.avg(F.when(inside, wrong.cast("double"))).alias("error_in"),
        F.avg(F.when(~inside, wrong.cast("double"))).alias("error_out"))
    per_band = per_band.where((F.col("n_in") > 0) & (F.col("n_out") > 0))
    return per_band.join(per_model, list(keys), "left").select(
        *keys, F.col("band").cast("double"), "error_in", "error_out", "median_d_right", "median_d_wrong",
        "share_errors_within_10")


# ---------------------------------------------------------------- where and when to trust a model


SEGMENTS = ("manufacturer", "type", "condition", "fuel", "transmission", "title_status", "state")


def segment_errors(pred: DataFrame, keys: Sequence[str], attributes: Sequence[str] = SEGMENTS) -> DataFrame:
    """Errors per value of each attribute, cleaned, with null as a value; all attributes in one pass.

    ``bias`` is the mean of prediction minus label, so above 0 listings are rated too dear.
    """
    value = lambda a: F.nullif(clean_category(a), F.lit(""))
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), value(a).alias("value")) for a in attributes])
    miss = (F.col("prediction") - F.col("label")).alias("miss")
    found = (pred.select(*keys, miss, F.explode(pairs).alias("s")).groupBy(*keys, "s.attribute", "s.value")
             .agg(F.count("*").alias("n"), F.count_if(F.col("miss") != 0).alias("wrong"), F.count_if(F.abs("miss") >= 2).alias("far"), F.sum("miss").alias("sum")))
    # Every attribute divides the same rows, so its segments add up to the model's totals.
    whole = Window.partitionBy(*keys, "attribute")
    return found.select(*keys, "attribute", "value", "n", (F.col("wrong") / F.col("n")).alias("error_rate"), (F.col("far") / F.col("n")).alias("far_rate"),
                        (F.col("sum") / F.col("n")).alias("bias"), (F.sum("wrong").over(whole) / F.sum("n").over(whole)).alias("model_error_rate"))


def confidence_routing(pred: DataFrame, keys: Sequence[str], thresholds: Sequence[int] = range(25, 100, 5), probs: str = "probs") -> DataFrame:
    """Coverage and accuracy of the predictions whose top probability reaches each threshold, in percent.

    Rows are first counted per step between thresholds; each threshold then adds up the few steps above it.
    """
    millionths = F.round(F.round(F.array_max(probs), 6) * 1_000_000).cast("long")
    step = sum(((millionths >= t * 10_000).cast("int") for t in thresholds), F.lit(0))
    steps = (pred.select(*keys, "label", "prediction", millionths.alias("c"), step.alias("step")).groupBy(*keys, "step")
             .agg(F.count("*").alias("n"), F.count_if(F.col("label") == F.col("prediction")).alias("right"),
                  F.count_if(F.abs(F.col("label") - F.col("prediction")) >= 2).alias("far"), F.sum("c").alias("sure")))
    above = lambda c, i: F.coalesce(F.sum(F.when(F.col("step") > i, F.col(c))), F.lit(0)).alias(c)
    rows = steps.groupBy(*keys).agg(F.sum("n").alias("all"), *[
        F.struct(F.lit(t).alias("t"), *[above(c, i) for c in ("n", "right", "far", "sure")]).alias(f"t{t}") for i, t in enumerate(thresholds)])
    rows = rows.select(*keys, "all", F.explode(F.array(*[f"t{t}" for t in thresholds])).alias("r"))
    share = lambda c: F.try_divide(F.col(c), F.col("r.n"))
    return rows.select(*keys, F.col("r.t").alias("threshold_pct"), F.col("all").alias("n"), F.col("r.n").alias("accepted"),
                       (F.col("r.n") / F.col("all")).alias("coverage"), share("r.right").alias("accuracy"), F.col("r.far").alias("far_errors"),
                       (share("r.sure") / 1_000_000).alias("mean_confidence"))
