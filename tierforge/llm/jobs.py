"""Jobs over a folder of tables: each takes (spark, folder) and returns one DataFrame.

The operators return texts, spans and token ids.  Most jobs reduce these to
counts and digests, so that results of different runs and clusters can be
compared without moving the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import (bpe, centroids, exact_dedup, fill_middle, html_text, language, packing, quality, repeats, secret_scan,
                           simhash, topk, url_rules)
from tierforge.session import run_folder
from tierforge.sources.tables import read_table

#: Verdict, host and leading path of the standing URL rules.
URL_RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/"))
NEIGHBOURS = 5
QUERY_STEP = 50
SHINGLE, MAX_BITS = 3, 2
CLUSTERS, CLUSTER_ROUNDS, DIMENSIONS = 40, 5, 64


def _spans(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per kind, the spans, and their digest."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"), run_folder(spark, "secret-ledger"), columns=["doc_id"])
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = _spans(F.col("findings"))
    return found.select("doc_id", *[count(r.kind) for r in secret_scan.RULES], F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five rows with the highest inner product for every fiftieth embedding, components in 256ths."""
    rows = read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    whole = rows.where(topk.usable(F.col("embedding"))).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x * 256).cast("double")))
    best = topk.exact_top_k(whole.where(F.col("vec_id") % QUERY_STEP == 0), whole, NEIGHBOURS)
    return best.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages that occur earlier, with a digest of what stays."""
    cut = repeats.cut_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return url_rules.judge_urls(read_table(spark, folder, "pages"), rules).withColumnRenamed("id", "page_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens lie in training sequences, with a checksum of each piece."""
    return packing.pack_documents(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    encoded = bpe.encode_documents(read_table(spark, folder, "documents"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2(bpe.decode_ids(F.col("ids")), 256).alias("decoded_sha256"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest id in its group of near copies."""
    groups = simhash.near_duplicate_groups(read_table(spark, folder, "documents"), SHINGLE, MAX_BITS)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit_language_model(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = quality.fit_quality_model(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.CUT).cast("int")))


def middle_filling_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    restored = fill_middle.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, components in 256ths, with its distance and the spread of its cluster and of all."""
    found, middles = centroids.cluster_vectors(read_table(spark, folder, "embeddings"), CLUSTERS, CLUSTER_ROUNDS, DIMENSIONS, scale=256)
    path = run_folder(spark, "clusters")
    found.write.parquet(path)
    found = spark.read.parquet(path)
    spread = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(c, spread[c], sum(spread.values()), digest) for c, digest in enumerate(centroids.centroid_digests(middles)) if c in spread]
    per_cluster = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (found.join(F.broadcast(per_cluster), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
