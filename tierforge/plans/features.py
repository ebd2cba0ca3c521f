"""Feature-group jobs: one table per group of gold features for the clean listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators.features import group_features
from tierforge.plans.common import silver


def _group(name: str):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return group_features(silver(spark, folder), name)
    job.__name__ = f"features_{name}"
    job.__doc__ = f"The {name.replace('_', ' ')} feature group of every clean listing."
    return job


features_temporal = _group("temporal")
features_odometer = _group("odometer")
features_manufacturer = _group("manufacturer")
features_body_type = _group("body_type")
features_condition = _group("condition")
features_fuel = _group("fuel")
features_transmission = _group("transmission")
features_title = _group("title")
features_interactions = _group("interactions")
