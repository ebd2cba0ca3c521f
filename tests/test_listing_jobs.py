"""Merging, triage, drift and request health: laws on the test tables, and small built inputs."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tierforge.operators.drift import value_drift
from tierforge.operators.quality import ContractViolation
from tierforge.operators.vehicles import unique_vehicles
from tierforge.plans import monitoring
from tierforge.session import run_folder
from tierforge.spec import DEFAULT_SPEC
from tierforge.streaming import request_health

RAW = ", ".join(f"`{c}` {t}" for c, t in DEFAULT_SPEC.raw_columns)


def listing(i: str, **values) -> tuple:
    """A clean listing made up for these tests."""
    row = {"id": i, "price": 9000.0, "year": 2010.0, "odometer": 5e4, "state": "ca", "VIN": None, "description": "as new"} | values
    return tuple(row.get(c) for c in DEFAULT_SPEC.column_names)


def test_same_vehicle(spark):
    # Vehicle numbers made up for this test.
    vin = "1ABCDEFGHIJKLMN23"
    rows = [listing("3", VIN=vin, price=5.0, posting_date="2021-05-04T10:00:00-0500", region_url="a"),
            listing("2", VIN=f" {vin.lower()}\t", price=7.0, posting_date="2021-05-04T09:00:00-0700", region_url="b"),
            listing("9", VIN=vin, price=0.0, posting_date="2020-01-01T00:00:00+0000"), listing("8", VIN=vin, price=3.0, posting_date="2021-13-04T09:00:00-0700"),
            listing("5", VIN="short"), listing("4"), listing("6", description="As new"), listing("7", lat=-0.0), listing("1", lat=0.0)]
    got = {tuple(r) for r in unique_vehicles(spark.createDataFrame(rows, RAW)).collect()}
    assert got == {("2", 4, 2, 5.0, 7.0), ("4", 2, 0, None, None), ("6", 1, 0, None, None), ("1", 2, 0, None, None)}


def test_distance_between_distributions(spark):
    asked = [("d", v) for v in ["a", "a", None, "new"]] + [("e", "b")]
    learned = ["a", "b", "b", None]
    left = spark.createDataFrame([(d, "f", v) for d, v in asked], "day string, field string, value string")
    right = spark.createDataFrame([("f", v) for v in learned], "field string, value string")
    got = {r.day: tuple(r)[2:] for r in value_drift(left, right, ["day"]).collect()}
    assert got == {"d": (4, 25.0, 25.0, 0.5), "e": (1, 0.0, 0.0, 0.5)}
    assert {r.distance for r in value_drift(left, right.limit(0), ["day"]).collect()} == {None}


def health(rows: list) -> set:
    """Counts per day and client in plain Python."""
    ids = defaultdict(lambda: [0, False, False])
    for i, client, sent, received, payload in rows:
        entry = ids[(sent or received).date(), client, i]
        entry[0] += 1
        entry[1] |= "year" not in json.loads(payload)
        entry[2] |= sent is not None and received - sent >= timedelta(hours=1)
    total = defaultdict(lambda: [0, 0, 0, 0])
    for (day, client, _), (n, rejected, late) in ids.items():
        for at, more in enumerate((n, 1, rejected, late)):
            total[day, client][at] += more
    return {(*key, *counts) for key, counts in total.items()}


def test_request_health_survives_restarts(spark):
    # Scoring requests made up for this test; some arrive again in a later file.
    start, folder = datetime(2021, 6, 1, 22), run_folder(spark, "test")
    rows = []
    for i in range(60):
        sent = None if i % 7 == 0 else start + timedelta(minutes=5 * i)
        payload = json.dumps({"odometer": 5} | ({} if i % 5 == 0 else {"year": 2010}))
        rows.append((i, f"c{i % 3}", sent, start + timedelta(minutes=5 * i + 17 * (i % 6)), payload))
    parts = [rows[:25], rows[20:45], rows[40:] + rows[:3]]
    schema = "request_id long, client_id string, sent_at timestamp, received_at timestamp, payload string"
    for n, part in enumerate(parts, 1):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        # every start resumes from the checkpoint of the one before
        request_health.start(spark, f"{folder}/in", f"{folder}/out", f"{folder}/checkpoint").awaitTermination()
        got = {tuple(r) for r in request_health.totals(spark, f"{folder}/out").collect()}
        assert got == health([r for p in parts[:n] for r in p])


def test_request_health_of_the_table(spark, sf_mid):
    found = monitoring.request_health_stream(spark, sf_mid)
    assert found.agg(F.sum("deliveries")).first()[0] == spark.read.parquet(f"{sf_mid}/scoring_requests.parquet").count()
    assert found.where("rejected > requests or late > requests or requests > deliveries").isEmpty()


def test_request_health_of_a_table_in_several_files(spark):
    # Scoring requests made up for this test.
    start, folder = datetime(2021, 6, 1, 22), run_folder(spark, "test")
    rows = [(i % 50, f"c{i % 3}", start, start + timedelta(minutes=2 * (i % 50)), json.dumps({"year": 2010, "odometer": 5})) for i in range(80)]
    table = spark.createDataFrame(rows, "request_id long, client_id string, sent_at timestamp, received_at timestamp, payload string")
    table.repartition(20).write.parquet(f"{folder}/scoring_requests.parquet")
    spark.range(3).write.parquet(f"{folder}/listings.parquet")
    assert {tuple(r) for r in monitoring.request_health_stream(spark, folder).collect()} == health(rows)
