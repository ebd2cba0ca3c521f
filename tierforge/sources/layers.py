"""Bronze, silver and gold layers: staged writes, manifests and fingerprints.

A layer lives in ``<root>/<layer>/``.  Each build writes its Parquet data to
a new ``data-<key>`` folder, checks it, and only then writes the layer's
``_manifest`` (a one-line JSON text file) naming that folder.  Readers follow
the manifest, so a failed check publishes nothing and a half-written folder
is never read.  The key hashes the upstream content fingerprint and every
setting, so a rebuild on unchanged input and settings is skipped.

Counts are taken while writing, with ``DataFrame.observe``; no extra pass
over the data is needed for lineage.
"""

from __future__ import annotations

import hashlib
import json
import time
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# ---------------------------------------------------------------- fingerprints


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64-bit hashes of a whole row.

    The row is encoded as JSON with column names, so a null (omitted key)
    differs from an empty string and swapped values change the text.
    """
    text = F.to_json(F.struct(*[F.col(c) for c in df.columns]))
    return F.xxhash64(F.lit("fp-a"), text), F.xxhash64(F.lit("fp-b"), text)


def fingerprint_sums(df: DataFrame) -> list[Column]:
    """Aggregates that make up the fingerprint: ``rows`` and the sums ``a`` and ``b`` of the row hashes."""
    h1, h2 = row_hashes(df)
    return [F.count(F.lit(1)).alias("rows"), F.sum(h1.cast("decimal(38,0)")).alias("a"), F.sum(h2.cast("decimal(38,0)")).alias("b")]


def fingerprint(df: DataFrame) -> DataFrame:
    """One row: ``rows`` and ``fingerprint`` of the multiset of rows.

    Order-, partitioning- and layout-independent: the sums of two 64-bit row
    hashes as exact decimals, so a repeated row or a changed value moves them.
    """
    agg = df.agg(*fingerprint_sums(df))
    return agg.select(F.col("rows").cast("bigint"),
                      F.concat_ws(":", F.col("rows").cast("string"),
                                  F.coalesce(F.col("a").cast("string"), F.lit("0")),
                                  F.coalesce(F.col("b").cast("string"), F.lit("0"))).alias("fingerprint"))


def content_key(*parts: str) -> str:
    return hashlib.sha256("\x1f".join(parts).encode()).hexdigest()[:20]


# ---------------------------------------------------------------- file system


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def path_bytes(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength()) if fs.exists(p) else 0


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same run (never an input path)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a manifest) through the Hadoop file system."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        return bytes(data).decode("utf-8")
    finally:
        stream.close()


# ---------------------------------------------------------------- layers


@dataclass
class LayerResult:
    """What a layer build measured and where the published data lives."""

    layer: str
    path: str
    key: str
    skipped: bool
    stats: dict = field(default_factory=dict)
    lineage: list = field(default_factory=list)


class Layer:
    """One published layer under ``root``: data folders plus a manifest."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root.rstrip("/"), name
        self.dir = f"{self.root}/{name}"

    @property
    def manifest_path(self) -> str:
        return f"{self.dir}/_manifest"

    def manifest(self) -> dict | None:
        text = read_text(self.spark, self.manifest_path)
        return json.loads(text) if text else None

    def is_fresh(self, key: str) -> bool:
        m = self.manifest()
        return bool(m and m.get("key") == key and path_exists(self.spark, m["data"]))

    def data_path(self, key: str) -> str:
        return f"{self.dir}/data-{key}-{int(time.time() * 1000)}"

    def publish(self, key: str, data: str, stats: dict, lineage: list) -> None:
        body = {"layer": self.name, "key": key, "data": data, "stats": stats, "lineage": lineage,
                "published_at": time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime())}
        write_text(self.spark, self.manifest_path, json.dumps(body, sort_keys=True, default=str))

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        m = self.manifest()
        if not m:
            raise FileNotFoundError(f"layer {self.name} has not been published under {self.root}")
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.parquet(m["data"])


def observed_write(df: DataFrame, metrics: list[Column], path: str, partition_by: str | None = None,
                   name: str = "write") -> dict:
    """Write ``df`` as snappy Parquet while computing ``metrics`` in the same pass."""
    obs = Observation(name)
    out = df.observe(obs, *metrics)
    w = out.write.mode("errorifexists").option("compression", "snappy")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return dict(obs.get)
