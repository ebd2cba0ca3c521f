"""Shared steps of the jobs: the silver and gold frames derived from raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators.features import labelled_gold
from tierforge.operators.quality import silver_rows
from tierforge.sources.tables import read_listings
from tierforge.spec import DEFAULT_SPEC, ListingSpec


def silver(spark: SparkSession, folder: str, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    return silver_rows(read_listings(spark, folder, spec), spec)


def gold(spark: SparkSession, folder: str, spec: ListingSpec = DEFAULT_SPEC,
         keep_price: bool = False) -> DataFrame:
    """Labelled gold rows (id, 49 features, label) of the clean listings."""
    return labelled_gold(silver(spark, folder, spec), spec, keep_price=keep_price)
