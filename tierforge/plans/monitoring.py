"""Jobs that watch the scoring service's requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.drift import field_values, value_drift
from tierforge.operators.requests import distinct_requests, validate_payloads
from tierforge.plans.common import silver
from tierforge.session import run_folder
from tierforge.sources.tables import read_requests, stream_path
from tierforge.streaming import request_health


def request_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's accepted requests against the clean listings behind the model, field by field."""
    requests = distinct_requests(read_requests(spark, folder))
    keyed = requests.select(F.struct(F.col("received_at").cast("date").alias("day"), "request_id").alias("key"), "payload")
    accepted = validate_payloads(keyed, key="key").where("accepted").select("key.day", "*")
    return value_drift(field_values(accepted, ["day"]), field_values(silver(spark, folder)), ["day"])


def request_health_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per client and day of sending, counted as they arrive: repeated, rejected and late ones."""
    work = run_folder(spark, "request-health")
    source = stream_path(folder, "scoring_requests")
    request_health.start(spark, source, f"{work}/changes", f"{work}/checkpoint", "*", files_per_trigger=16).awaitTermination()
    return request_health.totals(spark, f"{work}/changes")
