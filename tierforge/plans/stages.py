"""The cleaning stages and feature steps of the layer build, each as its own job.

The layer build runs them fused in one pass; here each one can be run and
checked alone over the raw listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.functions.columns import bucketise as bucket_col
from tierforge.functions.columns import clean_category as clean_col
from tierforge.functions.columns import encode_tier, price_tier
from tierforge.operators import quality as Q
from tierforge.operators.features import _age, build_features, feature_manifest
from tierforge.plans.common import silver
from tierforge.sources.tables import read_listings
from tierforge.spec import DEFAULT_SPEC

CATEGORY_COLUMNS = ("manufacturer", "condition", "fuel", "transmission", "title_status", "type")


def drop_null_required(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that have both a model year and an odometer reading."""
    return read_listings(spark, folder).where(Q.has_year_odometer())


def price_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Listings with both required fields and a price in (0, 200000]."""
    return drop_null_required(spark, folder).where(Q.price_ok())


def quality_gates(spark: SparkSession, folder: str) -> DataFrame:
    """Listings that also pass the year, odometer and state gates: the silver rows."""
    return price_gate(spark, folder).where(Q.ranges_ok())


def drop_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Clean listings whose price falls in a tier (all of them, by the price gate)."""
    return quality_gates(spark, folder).where(price_tier("price").isNotNull())


def lineage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, out and dropped per cleaning stage, counted in one scan of the raw listings."""
    return Q.lineage_funnel(read_listings(spark, folder))


def lineage_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Stages that would fail the build: a large non-whitelisted drop or a count gap (empty when clean)."""
    return Q.lineage_violations(Q.lineage_funnel(read_listings(spark, folder)))


def clean_category(spark: SparkSession, folder: str) -> DataFrame:
    """The six category columns of every listing, lower-cased and stripped."""
    return read_listings(spark, folder).select("id", *[clean_col(c).alias(c) for c in CATEGORY_COLUMNS])


def bucketise(spark: SparkSession, folder: str) -> DataFrame:
    """Odometer and age bands of every clean listing by upper-inclusive edges."""
    spec = DEFAULT_SPEC
    age = _age(spec)
    return silver(spark, folder).select(
        "id", bucket_col("odometer", spec.mileage_edges).alias("odometer_band"),
        bucket_col(age, spec.age_edges).alias("age_band"))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """All 49 features of every clean listing, as doubles in registry order."""
    return build_features(silver(spark, folder), keep=("id",))


def feature_manifest_table(spark: SparkSession, folder: str) -> DataFrame:
    """The feature registry with each feature's non-null count over the clean listings."""
    m = feature_matrix(spark, folder)
    counts = m.agg(*[F.count(F.col(n)).alias(n) for _, n, _ in feature_manifest()])
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).alias("non_null"))
                                for _, n, _ in feature_manifest()]))
    reg = spark.createDataFrame(feature_manifest(), "group string, feature string, position int")
    return reg.join(counts.select(stack.alias("x")).select("x.*"), "feature").orderBy("position")


def encode_target(spark: SparkSession, folder: str) -> DataFrame:
    """Price tier name and its 0-based code for every clean listing."""
    s = silver(spark, folder).select("id", price_tier("price").alias("price_tier"))
    return s.select("id", "price_tier", encode_tier("price_tier").alias("label"))
