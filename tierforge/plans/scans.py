"""Scan jobs: typed CSV reads, pruned Parquet reads and partitioned layer reads.

These are the read paths the layer builds and model jobs stand on, exposed
as jobs so each can be run and inspected (``explain``) on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.features import FEATURE_NAMES
from tierforge.plans.layers import build_all, read_silver
from tierforge.session import run_folder
from tierforge.sources import csv_feed as C
from tierforge.sources.tables import read_table
from tierforge.spec import DEFAULT_SPEC, ListingSpec


def read_csv_typed(spark: SparkSession, path: str, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Headered RFC 4180 CSV files under ``path`` in the raw layout with declared types.

    Every field is read as a string, then NA-like tokens and empty fields
    become null in every column and numeric columns are cast, so one rule
    covers all tokens (the CSV reader alone knows a single null token).
    Quoted fields may span lines, so a file is never split; exports are landed as files of moderate size.
    """
    text = ", ".join(f"`{c}` string" for c in spec.column_names)
    raw = (spark.read.schema(text).option("header", True).option("multiLine", True).option("quote", '"')
           .option("escape", '"').option("mode", "FAILFAST").option("enforceSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return C.typed_fields(raw, spec)


def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the export feed as CSV files of a common column order, then read them back with Spark's CSV reader."""
    lines = read_table(spark, folder, "feed_lines").dropDuplicates(["file_name", "line_no"])
    root = run_folder(spark, "csv_scan")
    C.write_files(C.assemble_records(lines), root)
    return read_csv_typed(spark, root)


def parquet_pruned_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Gold features and target read back with only the modelling columns.

    The projection reaches the Parquet scan (``ReadSchema``), so the layer's
    other columns are never read.
    """
    gold_path = build_all(spark, folder)[2].path
    return spark.read.parquet(gold_path).select("id", *FEATURE_NAMES, "price_tier")


def partitioned_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The silver layer read back from its folders, one per state."""
    s = build_all(spark, folder)[1]
    return read_silver(spark, s.path)
