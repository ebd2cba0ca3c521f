"""Layer jobs: bronze, silver and gold under contracts and row-count lineage.

``build_layers`` runs the three builds in order and returns the lineage
funnel.  Each build is skipped when its manifest already carries the same
key (upstream identity plus every setting); otherwise it writes a new data
folder, checks it, enforces the lineage guard, and publishes the manifest
last.  Counts come from ``observe`` during the writes.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.operators import quality as Q
from tierforge.operators.features import FEATURE_GROUP_NAMES, gold_frame
from tierforge.session import work_root
from tierforge.sources import layers as L
from tierforge.sources.tables import table_path, typed_listings
from tierforge.spec import DEFAULT_SPEC, ListingSpec

LINEAGE_SCHEMA = ("stage string, ord int, rows_in bigint, rows_out bigint, rows_dropped bigint, "
                  "drop_pct double, whitelisted boolean")


def source_key(spark: SparkSession, path: str) -> str:
    """Identity of a source from its file listing (paths, sizes, modification times)."""
    fs, p = L._fs(spark, path)
    it = fs.listFiles(p, True)
    parts = []
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
    return L.content_key(*sorted(parts))


def layer_root(spark: SparkSession, folder: str) -> str:
    """Where the layers built from one input folder live, under the shared work folder."""
    tag = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/layers/{tag}"


def _stage(name: str, ord_: int, rows_in: int, rows_out: int, spec: ListingSpec) -> dict:
    dropped = rows_in - rows_out
    pct = 0.0 if rows_in == 0 else round(100.0 * dropped / rows_in, 4)
    return {"stage": name, "ord": ord_, "rows_in": rows_in, "rows_out": rows_out,
            "rows_dropped": dropped, "drop_pct": pct, "whitelisted": name in spec.whitelisted_stages}


def _guard(stages: list[dict], spec: ListingSpec) -> None:
    prev = None
    for s in stages:
        if s["rows_dropped"] > spec.max_drop_fraction * s["rows_in"] and not s["whitelisted"]:
            raise Q.ContractViolation(
                f"stage {s['stage']} dropped {s['rows_dropped']} of {s['rows_in']} rows")
        if prev is not None and prev["rows_out"] != s["rows_in"]:
            raise Q.ContractViolation(f"stage {s['stage']} input does not match the previous output")
        prev = s


def build_bronze(spark: SparkSession, raw: DataFrame, root: str, upstream: str,
                 spec: ListingSpec = DEFAULT_SPEC, source_bytes: int | None = None,
                 expected: DataFrame | None = None) -> L.LayerResult:
    """Typed copy of every raw row; the raw contract is enforced before publishing."""
    layer = L.Layer(spark, root, "bronze")
    key = L.content_key("bronze", upstream, spec.settings_key())
    if layer.is_fresh(key):
        m = layer.manifest()
        return L.LayerResult("bronze", m["data"], key, True, m["stats"], m["lineage"])
    bad_columns = Q.schema_mismatches(raw.schema, spec)
    if bad_columns:
        raise Q.ContractViolation(f"raw contract failed: {bad_columns} missing, extra or mistyped columns")
    typed = typed_listings(raw, spec)
    rules = Q.raw_rules(spec)
    data = layer.data_path(key)
    stats = L.observed_write(typed, [*L.fingerprint_sums(typed), *[
        F.count_if(F.coalesce(r.fails, F.lit(False))).alias(r.check) for r in rules]], data, name="bronze")
    print_of_rows = ":".join(str(x or 0) for x in (stats["rows"], stats.pop("a"), stats.pop("b")))
    written = spark.read.parquet(data)
    stats["id_unique"] = Q.duplicated_key_rows(written, spec.id_col).first()["failures"]
    failed = {k: v for k, v in stats.items() if k != "rows" and v}
    if failed:
        L.remove_own(spark, data)
        raise Q.ContractViolation(f"raw contract failed: {failed}")
    if expected is not None:
        facts = Q.fact_contract(Q.measured_facts(written, spec), expected).collect()
        stats["facts"] = [r.asDict() for r in facts]
    stats["fingerprint"] = print_of_rows
    stats["bytes_written"] = L.path_bytes(spark, data)
    if source_bytes:
        stats["bytes_read"] = source_bytes
        stats["compression_ratio"] = round(source_bytes / max(stats["bytes_written"], 1), 3)
    lineage = [_stage("ingest_bronze", 1, stats["rows"], stats["rows"], spec)]
    layer.publish(key, data, stats, lineage)
    return L.LayerResult("bronze", data, key, False, stats, lineage)


def silver_schema(spec: ListingSpec = DEFAULT_SPEC) -> T.StructType:
    kinds = {"string": T.StringType(), "double": T.DoubleType()}
    return T.StructType([T.StructField(c, kinds[t], True) for c, t in spec.raw_columns
                         if c not in spec.silver_drop])


#: Partition column of the silver files: the state behind an underscore, as Spark would read an empty name back as null.
STATE_KEY = "state_key"


def read_silver(spark: SparkSession, path: str, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """The silver columns.  The state comes from the partition key, so a filter on it reads only its folders."""
    stored = [f for f in silver_schema(spec) if f.name != spec.partition_col]
    rows = spark.read.schema(T.StructType([*stored, T.StructField(STATE_KEY, T.StringType())])).parquet(path)
    return rows.withColumn(spec.partition_col, F.expr(f"substring({STATE_KEY}, 2)")).select(*spec.silver_columns)


def write_silver(rows: DataFrame, path: str, spec: ListingSpec = DEFAULT_SPEC) -> None:
    """Silver rows partitioned by state; rebalancing lets adaptive execution split a large state and merge small ones."""
    keyed = rows.withColumn(STATE_KEY, F.concat(F.lit("_"), spec.partition_col)).drop(spec.partition_col)
    keyed.hint("rebalance", STATE_KEY).write.mode("errorifexists").option("compression", "snappy").partitionBy(STATE_KEY).parquet(path)


def build_silver(spark: SparkSession, bronze: L.LayerResult, root: str,
                 spec: ListingSpec = DEFAULT_SPEC) -> L.LayerResult:
    """Gate bronze rows, drop free text and identity columns, write partitioned by state."""
    layer = L.Layer(spark, root, "silver")
    key = L.content_key("silver", bronze.key, spec.settings_key())
    if layer.is_fresh(key):
        m = layer.manifest()
        return L.LayerResult("silver", m["data"], key, True, m["stats"], m["lineage"])
    preds = Q.stage_predicates(spec)[1:4]
    src = spark.read.parquet(bronze.path)
    data = layer.data_path(key)
    obs = L.Observation("silver")
    counted = src.observe(obs, F.count(F.lit(1)).alias("s0"),
                          *[F.count_if(p).alias(f"s{i + 1}") for i, (_, p) in enumerate(preds)])
    write_silver(counted.filter(preds[-1][1]).select(*spec.silver_columns), data, spec)
    c = dict(obs.get)
    stages = []
    for i, (name, _) in enumerate(preds):
        stages.append(_stage(name, i + 2, int(c[f"s{i}"]), int(c[f"s{i + 1}"]), spec))
    written = read_silver(spark, data, spec)
    try:
        _guard(stages, spec)
        Q.enforce(Q.silver_contract(written, spec), "silver contract")
    except Q.ContractViolation:
        L.remove_own(spark, data)
        raise
    stats = {"rows": int(c[f"s{len(preds)}"]), "bytes_written": L.path_bytes(spark, data),
             "partitions": written.select(spec.partition_col).distinct().count()}
    layer.publish(key, data, stats, stages)
    return L.LayerResult("silver", data, key, False, stats, stages)


def build_gold(spark: SparkSession, silver: L.LayerResult, root: str,
               spec: ListingSpec = DEFAULT_SPEC) -> L.LayerResult:
    """49 double features, the price tier and the id of every silver row."""
    layer = L.Layer(spark, root, "gold")
    key = L.content_key("gold", silver.key, spec.settings_key())
    if layer.is_fresh(key):
        m = layer.manifest()
        return L.LayerResult("gold", m["data"], key, True, m["stats"], m["lineage"])
    src = read_silver(spark, silver.path, spec)
    g = gold_frame(src, spec)
    data = layer.data_path(key)
    stats = L.observed_write(g, [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col("price_tier") == t).alias(t) for t in spec.tiers], data, name="gold")
    rows_in = int(silver.stats["rows"])
    stage = _stage("build_gold", 5, rows_in, int(stats["rows"]), spec)
    try:
        _guard([stage], spec)
    except Q.ContractViolation:
        L.remove_own(spark, data)
        raise
    stats["class_counts"] = {t: int(stats.pop(t)) for t in spec.tiers}
    stats["feature_groups"] = {g_: len(n) for g_, n in FEATURE_GROUP_NAMES.items()}
    layer.publish(key, data, stats, [stage])
    return L.LayerResult("gold", data, key, False, stats, [stage])


def ingest_listings(spark: SparkSession, folder: str, root: str, spec: ListingSpec = DEFAULT_SPEC) -> L.LayerResult:
    """The bronze layer of a folder's listings, with its facts held against the expected ones if there are any."""
    src_path = table_path(folder, "listings")
    raw = spark.read.parquet(src_path)
    expected_path = table_path(folder, "fact_expectations")
    expected = (spark.read.parquet(expected_path).dropDuplicates(["fact", "scope"])
                if L.path_exists(spark, expected_path) else None)
    return build_bronze(spark, raw, root, source_key(spark, src_path), spec,
                        source_bytes=L.path_bytes(spark, src_path), expected=expected)


def build_all(spark: SparkSession, folder: str, spec: ListingSpec = DEFAULT_SPEC,
              root: str | None = None) -> list[L.LayerResult]:
    root = root or layer_root(spark, folder)
    b = ingest_listings(spark, folder, root, spec)
    s = build_silver(spark, b, root, spec)
    g = build_gold(spark, s, root, spec)
    lineage = b.lineage + s.lineage + g.lineage
    L.write_text(spark, f"{root}/_lineage.json", __import__("json").dumps(lineage))
    return [b, s, g]


def build_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Build (or reuse) the three layers and return the lineage funnel."""
    results = build_all(spark, folder)
    rows = [tuple(s[k] for k in ("stage", "ord", "rows_in", "rows_out", "rows_dropped", "drop_pct",
                                 "whitelisted")) for r in results for s in r.lineage]
    return spark.createDataFrame(rows, LINEAGE_SCHEMA)


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(ingest_listings(spark, folder, layer_root(spark, folder)).path)


def silver_build(spark: SparkSession, folder: str) -> DataFrame:
    s = build_all(spark, folder)[1]
    return read_silver(spark, s.path)


def gold_build(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(build_all(spark, folder)[2].path)


def layer_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return L.fingerprint(spark.read.parquet(table_path(folder, "listings")))
