"""Gaps in listings, filled with what related listings agree on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.columns import clean_category
from tierforge.operators.quality import silver_condition
from tierforge.operators.vehicles import vehicle_number
from tierforge.spec import DEFAULT_SPEC, ListingSpec

#: What listings of the same vehicle share.
OF_VEHICLE = ("year", "manufacturer", "model", "cylinders", "fuel", "transmission", "drive", "size", "type", "paint_color")
#: What listings of the same regional site share.
OF_SITE = ("state",)


def fill_agreed(df: DataFrame, key: Column, columns: Sequence[str], text: Sequence[str]) -> DataFrame:
    """Fill missing ``columns`` where all rows with the same ``key`` that have a value agree on it; add their names to ``filled``.

    Text is compared, and filled in, stripped and in lower case; blank text is missing.
    Each key's values are reduced to one row before they meet the listings.  Rows that
    need nothing or have no key join under their own id, so they don't pile up.
    """
    value = {c: F.nullif(clean_category(c), F.lit("")) if c in text else F.col(c) for c in columns}
    agreed = [F.when(F.min(v) == F.max(v), F.min(v)).alias(f"_{c}") for c, v in value.items()]
    shared = F.concat(F.lit("="), key)  # no own key starts like this
    known = df.withColumn("_key", shared).where("_key is not null").groupBy("_key").agg(*agreed)
    gap = F.lit(False)
    for v in value.values():
        gap = gap | v.isNull()
    asked = df.withColumn("_key", F.coalesce(F.when(gap, shared), F.concat(F.lit("-"), "id")))
    fills = {c: v.isNull() & F.col(f"_{c}").isNotNull() for c, v in value.items()}
    names = F.filter(F.array(*[F.when(f, F.lit(c)) for c, f in fills.items()]), lambda n: n.isNotNull())
    return asked.join(known, "_key", "left").select(
        *[F.when(fills[c], F.col(f"_{c}")).otherwise(F.col(c)).alias(c) if c in fills else F.col(c) for c in df.columns if c != "filled"],
        F.concat("filled", names).alias("filled"))


def recover_listings(raw: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Every listing with its gaps filled from the same vehicle or site, and whether it is now clean."""
    text = [c for c, kind in spec.raw_columns if kind == "string"]
    site = F.when(clean_category("region_url") != "", F.col("region_url"))
    rows = raw.select("id", "price", "odometer", vehicle_number().alias("vehicle"), site.alias("site"), *OF_VEHICLE, *OF_SITE,
                      F.array().cast("array<string>").alias("filled"))
    rows = fill_agreed(fill_agreed(rows, F.col("vehicle"), OF_VEHICLE, text), F.col("site"), OF_SITE, text)
    return rows.select("id", *OF_VEHICLE, *OF_SITE, F.sort_array("filled").alias("filled"), silver_condition(spec).alias("clean"))
