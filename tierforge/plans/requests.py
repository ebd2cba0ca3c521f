"""Request validation job: accepted and rejected scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierforge.operators.requests import distinct_requests, validate_payloads
from tierforge.session import run_folder
from tierforge.sources.tables import read_requests


def validate_requests(spark: SparkSession, folder: str, reject_path: str | None = None) -> DataFrame:
    """Validate every distinct request; rejected ones are written, with their errors, to a reject table."""
    checked = validate_payloads(distinct_requests(read_requests(spark, folder)))
    path = reject_path or run_folder(spark, "rejects")
    checked.where("NOT accepted").select("request_id", "errors").write.mode("append").parquet(path)
    return checked
