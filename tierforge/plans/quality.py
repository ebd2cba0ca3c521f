"""Contract, profile and audit jobs over the raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators import quality as Q
from tierforge.operators.features import FEATURE_NAMES
from tierforge.plans.common import gold, silver
from tierforge.sources.tables import read_listings, read_table


def raw_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Closed raw contract over every listing row, on the table as stored."""
    return Q.raw_contract(read_table(spark, folder, "listings"))


def silver_contract(spark: SparkSession, folder: str) -> DataFrame:
    return Q.silver_contract(silver(spark, folder))


def violation_report(spark: SparkSession, folder: str) -> DataFrame:
    return Q.violation_report(read_listings(spark, folder))


def raw_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.raw_profile(read_listings(spark, folder))


def duplicate_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_counts(read_listings(spark, folder))


def fact_contract(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fact_contract(Q.measured_facts(read_listings(spark, folder)),
                           Q.expected_facts(spark, folder))


def post_filter_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.post_filter_profile(read_listings(spark, folder))


def row_loss_scenarios(spark: SparkSession, folder: str) -> DataFrame:
    return Q.row_loss_scenarios(read_listings(spark, folder))


def fact_audit(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fact_audit(read_listings(spark, folder), Q.expected_facts(spark, folder))


def target_leak_screen(spark: SparkSession, folder: str) -> DataFrame:
    return Q.target_leak_screen(gold(spark, folder), FEATURE_NAMES)
