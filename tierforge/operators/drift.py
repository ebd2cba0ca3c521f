"""How far the values that a model is asked about have moved from those that it learned from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.columns import clean_category
from tierforge.operators.features import build_features
from tierforge.operators.requests import OPTIONAL_STRINGS
from tierforge.spec import DEFAULT_SPEC, ListingSpec

#: Numeric fields are compared by the bands that the model's features use.
BANDS = {"age": "age_category_numeric", "odometer": "mileage_category_numeric"}


def field_values(rows: DataFrame, keep: Sequence[str] = (), spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """(keep, field, value): one row for each row and field, the value as text, null where it is missing."""
    texts = {c: F.nullif(clean_category(c), F.lit("")) for c in OPTIONAL_STRINGS}
    cleaned = rows.select(*keep, F.col("year").cast("double").alias("year"), F.col("odometer").cast("double").alias("odometer"), *OPTIONAL_STRINGS, *[v.alias(f"_{c}") for c, v in texts.items()])
    banded = build_features(cleaned, spec, keep=(*keep, *[f"_{c}" for c in texts]))
    pair = lambda field, value: F.struct(F.lit(field).alias("field"), value.cast("string").alias("value"))
    pairs = F.array(*[pair(c, F.col(f"_{c}")) for c in texts], *[pair(f, F.col(c)) for f, c in BANDS.items()])
    return banded.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.*")


def value_drift(asked: DataFrame, learned: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and field: requests, missing_pct, unseen_pct and the distance between both distributions of values.

    The distance is half the sum of all differences in share.  Values that only ``learned`` has add what is left of its
    shares, so they are never listed per key.  It is null if ``learned`` is empty.
    """
    def shares(df: DataFrame, keys: Sequence[str], n: str) -> DataFrame:
        counts = df.groupBy(*keys, "field", "value").agg(F.count("*").alias(n))
        return counts.join(counts.groupBy(*keys, "field").agg(F.sum(n).alias(f"{n}_all")), [*keys, "field"])

    theirs = shares(learned, [], "m").withColumnsRenamed({"field": "_field", "value": "_value"})
    both = shares(asked, keys, "n").join(theirs, (F.col("field") == F.col("_field")) & F.col("value").eqNullSafe(F.col("_value")), "left")
    total = learned.groupBy("field").agg(F.count("*").alias("rows"))
    p, q = F.col("n") / F.col("n_all"), F.coalesce(F.col("m") / F.col("m_all"), F.lit(0.0))
    pct = lambda condition: 100 * F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)) / F.first("n_all")
    found = both.groupBy(*keys, "field").agg(
        F.first("n_all").alias("requests"), pct(F.col("value").isNull()).alias("missing_pct"),
        pct(F.col("value").isNotNull() & F.col("m").isNull()).alias("unseen_pct"), ((F.sum(F.abs(p - q)) + 1 - F.sum(q)) / 2).alias("d"))
    distance: Column = F.when(F.col("rows") > 0, F.least(F.greatest("d", F.lit(0.0)), F.lit(1.0)))
    return found.join(total, "field", "left").select(*keys, "field", "requests", "missing_pct", "unseen_pct", distance.alias("distance"))
