"""Listings that offer the same vehicle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.functions.columns import strip_unicode
from tierforge.operators.quality import price_ok
from tierforge.spec import DEFAULT_SPEC, ListingSpec

POSTED = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}\z"


def posting_instant(posted: Column) -> Column:
    """The moment of a local time with offset, such as 2021-05-04T12:31:18-0500; null for any other text."""
    return F.when(posted.rlike(POSTED), F.try_to_timestamp(posted, F.lit("yyyy-MM-dd'T'HH:mm:ssxx")))


def vehicle_number() -> Column:
    """The vehicle number in upper case; null unless it has 17 letters and digits."""
    vin = F.upper(strip_unicode("VIN"))
    return F.when(vin.rlike(r"^[A-Z0-9]{17}\z"), vin)


def vehicle_key(spec: ListingSpec = DEFAULT_SPEC) -> Column:
    """The cleaned vehicle number; without one, a digest of all that a re-posted listing keeps."""
    content = [c for c in spec.column_names if c not in (*spec.identity_columns, "VIN")]
    # adding 0.0 turns a negative zero into the zero that it equals
    plain = [(F.col(c) + F.lit(0.0)).alias(c) if dict(spec.raw_columns)[c] == "double" else F.col(c) for c in content]
    return F.coalesce(vehicle_number(), F.sha2(F.to_json(F.struct(*plain)), 256))


def unique_vehicles(raw: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per vehicle: its listings, regional sites, and first and last asking price by posting time.

    Every aggregate combines before the shuffle, so a vehicle with very many listings is no burden.
    """
    at = F.struct(posting_instant(F.col("posting_date")).alias("at"), "id")
    dated = F.when(price_ok(spec) & at["at"].isNotNull(), at)
    rows = raw.select(vehicle_key(spec).alias("key"), "id", "region_url", "price", dated.alias("dated"))
    # sites first, so that counting distinct ones needs no list of them
    sites = rows.groupBy("key", "region_url").agg(F.min("id").alias("id"), F.count("*").alias("n"),
                                                  F.min_by("price", "dated").alias("first"), F.min("dated").alias("from"),
                                                  F.max_by("price", "dated").alias("last"), F.max("dated").alias("to"))
    return sites.groupBy("key").agg(F.min("id").alias("vehicle_id"), F.sum("n").alias("listings"), F.count("region_url").alias("regions"),
                                    F.min_by("first", "from").alias("first_price"), F.max_by("last", "to").alias("last_price")).drop("key")
