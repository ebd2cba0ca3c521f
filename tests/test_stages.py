"""Cleaning stages, scans and feature steps against DuckDB and against each other."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tierforge.plans import layers as LY
from tierforge.plans import scans as SC
from tierforge.plans import stages as ST


def _count(folder, where):
    p = os.path.join(folder, "listings.parquet")
    return duckdb.connect().execute(f"SELECT count(*) FROM read_parquet('{p}') WHERE {where}").fetchone()[0]


REQUIRED = "year IS NOT NULL AND NOT isnan(year) AND odometer IS NOT NULL AND NOT isnan(odometer)"
PRICE = "price > 0 AND price <= 200000 AND NOT isnan(price)"
GATES = "year BETWEEN 1900 AND 2022 AND odometer BETWEEN 0 AND 500000 AND state IS NOT NULL"


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_stage_counts(spark, request, which):
    folder = request.getfixturevalue(which)
    assert ST.drop_null_required(spark, folder).count() == _count(folder, REQUIRED)
    assert ST.price_gate(spark, folder).count() == _count(folder, f"{REQUIRED} AND {PRICE}")
    n = _count(folder, f"{REQUIRED} AND {PRICE} AND {GATES}")
    assert ST.quality_gates(spark, folder).count() == n
    assert ST.drop_unlabelled(spark, folder).count() == n
    funnel = {r["stage"]: r["rows_out"] for r in ST.lineage_funnel(spark, folder).collect()}
    assert funnel["apply_quality_gates"] == n == funnel["build_gold"]


def test_funnel_equals_layer_build(spark, sf_small):
    built = {r["stage"]: r["rows_out"] for r in LY.build_layers(spark, sf_small).collect()}
    counted = {r["stage"]: r["rows_out"] for r in ST.lineage_funnel(spark, sf_small).collect()}
    assert built == counted
    assert ST.lineage_guard(spark, sf_small).count() == 0


def test_clean_category_and_bands(spark, sf_small):
    c = ST.clean_category(spark, sf_small)
    assert c.where(F.col("manufacturer") != F.lower(F.trim("manufacturer"))).count() == 0
    b = ST.bucketise(spark, sf_small)
    assert b.where(~F.col("odometer_band").between(1, 5) | ~F.col("age_band").between(1, 5)).count() == 0


def test_partitioned_scan_restores_state(spark, sf_small):
    s = SC.partitioned_scan(spark, sf_small)
    assert "state" in s.columns and s.where(F.col("state").isNull()).count() == 0
    assert s.count() == ST.quality_gates(spark, sf_small).count()
