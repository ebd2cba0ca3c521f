"""Typed readers for the input tables.

Every reader takes the folder that holds the tables and returns a lazy
DataFrame; column pruning and filter pushdown are left to Catalyst, so a job
that needs two columns reads two columns from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.columns import nan_to_null
from tierforge.spec import DEFAULT_SPEC, ListingSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def stream_path(folder: str, name: str) -> str:
    """A pattern that matches only this table, whether it is one file or a folder of files.

    A file stream takes a plain path for a folder and refuses a single file.
    """
    return f"{folder.rstrip('/')}/{{{name}}}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def typed_listings(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Project to the raw layout with declared types; a NaN becomes NULL."""
    cols = []
    for c, t in spec.raw_columns:
        x = F.col(c).cast(t)
        cols.append((nan_to_null(x) if t == "double" else x).alias(c))
    return df.select(*cols)


def read_listings(spark: SparkSession, folder: str, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Raw listings in the declared 26-column layout."""
    return typed_listings(read_table(spark, folder, "listings"), spec)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Stored model outputs; identical repeated rows are kept once."""
    return read_table(spark, folder, "tier_predictions").dropDuplicates(
        ["run_id", "model", "listing_id"])


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_requests")
