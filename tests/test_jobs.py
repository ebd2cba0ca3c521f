"""Whole jobs over the test tables, checked by their laws and by plain Python."""

from __future__ import annotations

import csv
import io
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from tierforge.plans import layers as LY
from tierforge.plans import requests as RQ
from tierforge.sources import layers as L


def _funnel_sql(folder):
    con = duckdb.connect()
    p = os.path.join(folder, "listings.parquet")
    return con.execute(f"""
        WITH a AS (SELECT * FROM read_parquet('{p}')),
        b AS (SELECT * FROM a WHERE year IS NOT NULL AND odometer IS NOT NULL),
        c AS (SELECT * FROM b WHERE price > 0 AND price <= 200000),
        d AS (SELECT * FROM c WHERE year BETWEEN 1900 AND 2022 AND odometer BETWEEN 0 AND 500000
              AND state IS NOT NULL)
        SELECT (SELECT count(*) FROM a), (SELECT count(*) FROM b), (SELECT count(*) FROM c),
               (SELECT count(*) FROM d)""").fetchone()


def test_build_layers_funnel_and_rerun(spark, sf_small):
    first = {r["stage"]: r for r in LY.build_layers(spark, sf_small).collect()}
    n_all, n_b, n_c, n_d = _funnel_sql(sf_small)
    assert [first[s]["rows_out"] for s in ("ingest_bronze", "drop_null_year_odometer", "drop_invalid_price",
                                           "apply_quality_gates", "build_gold")] == [n_all, n_b, n_c, n_d, n_d]
    for r in first.values():
        assert r["rows_dropped"] == r["rows_in"] - r["rows_out"]
        assert r["whitelisted"] == (r["stage"] == "drop_invalid_price")
    again = {r["stage"]: r for r in LY.build_layers(spark, sf_small).collect()}
    assert again == first
    gold = LY.gold_build(spark, sf_small)
    assert gold.count() == n_d
    assert len(gold.columns) == 51


def test_fingerprint_laws(spark, sf_small):
    df = spark.read.parquet(os.path.join(sf_small, "listings.parquet"))
    base = L.fingerprint(df).first()
    shuffled = L.fingerprint(df.repartition(5).orderBy(F.rand(3))).first()
    assert base == shuffled
    one = df.limit(1)
    assert L.fingerprint(df.unionByName(one)).first()["fingerprint"] != base["fingerprint"]
    swapped = df.withColumn("_r", F.col("region")).withColumn(
        "region", F.when(F.col("id") == one.first()["id"], F.col("state")).otherwise(F.col("region"))).withColumn(
        "state", F.when(F.col("id") == one.first()["id"], F.col("_r")).otherwise(F.col("state"))).drop("_r")
    assert L.fingerprint(swapped).first()["fingerprint"] != base["fingerprint"]


def _python_records(folder):
    con = duckdb.connect()
    p = os.path.join(folder, "feed_lines.parquet")
    rows = con.execute(f"SELECT DISTINCT file_name, line_no, line FROM read_parquet('{p}') "
                       "ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, _, line in rows:
        files.setdefault(name, []).append(line)
    out = {}
    for name, lines in files.items():
        recs = list(csv.reader(io.StringIO("\n".join(lines)), strict=True))
        header, data = recs[0], recs[1:]
        for rec in data:
            d = dict(zip(header, rec))
            out[d["id"]] = d
    return out


def test_validate_requests_one_row_per_request(spark, odd_dir):
    df = RQ.validate_requests(spark, odd_dir)
    raw = spark.read.parquet(os.path.join(odd_dir, "scoring_requests.parquet"))
    assert df.count() == raw.select("request_id").distinct().count()
    bad = df.where(F.col("accepted") != (F.size("errors") == 0)).count()
    assert bad == 0
    assert df.where(~F.col("accepted") & F.col("year").isNotNull()).count() == 0
