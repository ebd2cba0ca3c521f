"""The scoring service's requests as they arrive, counted per client and day of sending.

The stream keeps one small state row per day, client and request id, for as long
as it runs: a request may be repeated at any time, and none is too late to count.
Ids spread over all partitions, so a client that sends most requests is no burden.
Each micro-batch writes the ids that it changed to a folder of its own.  A batch that
runs again after a failure replaces that folder, and a restart resumes after the last
committed one.  Final counts take each id's latest row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.operators.requests import validate_payloads
from tierforge.sources.layers import path_exists

LATE = "INTERVAL 1 HOUR"
KEY = ["day", "client_id", "request_id"]


def tracked(requests: DataFrame) -> DataFrame:
    """(day, client_id, request_id, late, rejected) of every delivery."""
    late = F.coalesce(F.col("received_at") >= F.col("sent_at") + F.expr(LATE), F.lit(False))
    key = F.struct(F.coalesce("sent_at", "received_at").cast("date").alias("day"), "client_id", "request_id", late.alias("late"))
    return validate_payloads(requests.select(key.alias("key"), "payload"), key="key").select("key.*", (~F.col("accepted")).alias("rejected"))


def start(spark: SparkSession, source: str, output: str, checkpoint: str, glob: str = "*.parquet", files_per_trigger: int = 1):
    """Start counting whatever files the source folder holds; returns the StreamingQuery."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(source).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", glob).option("maxFilesPerTrigger", files_per_trigger).parquet(source)
    counts = tracked(stream).groupBy(*KEY).agg(F.count("*").alias("deliveries"), F.max("rejected").alias("rejected"), F.max("late").alias("late"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{output}/batch={batch}")

    return counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def totals(spark: SparkSession, output: str) -> DataFrame:
    """Deliveries and distinct, rejected and late requests per day and client, from what the stream has written."""
    written = "day date, client_id string, request_id bigint, deliveries bigint, rejected boolean, late boolean"
    changes = spark.read.schema(written).parquet(output) if path_exists(spark, output) else spark.createDataFrame([], written)
    latest = (changes.groupBy(*KEY)
              .agg(F.max("deliveries").alias("deliveries"), F.max("rejected").alias("rejected"), F.max("late").alias("late")))
    return latest.groupBy("day", "client_id").agg(F.sum("deliveries").alias("deliveries"), F.count("*").alias("requests"),
                                                  F.count_if("rejected").alias("rejected"), F.count_if("late").alias("late"))
