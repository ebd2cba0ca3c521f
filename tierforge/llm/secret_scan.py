"""Secret scanning over every version of every text, with a ledger of finished work.

Texts are addressed by content: a blob is a distinct text, known by its
SHA-256.  The ledger is a Parquet folder with one row per scanned blob and
rule.  A scan reads it, runs only the pairs of blob and rule version that are
not in it, appends them, and joins the findings back to every path that holds
the blob.  Copies are scanned once, and a later scan pays only for new texts
and changed rules.

Matching uses Spark's regular expression functions only.  The gaps between the
matches (``split``) and the matches themselves (``regexp_extract_all``) give
each span's offsets as running sums, in code points and in bytes.

A null text counts as empty and has no findings; repeated rows all get theirs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierforge.llm.exact_dedup import text_digest


@dataclass(frozen=True)
class SecretRule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``min_chars`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_chars=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_chars=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

LEDGER_SCHEMA = "blob string, rule string, spans array<struct<start:bigint,end:bigint,first_byte:bigint,end_byte:bigint>>"


def _pieces(text: Column, rule: SecretRule) -> Column:
    """Per match: length of the text before it, its own length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    part = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else whole
    zipped = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))
    return F.transform(F.filter(zipped, lambda m: m["whole"].isNotNull()), lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("chars"),
        F.octet_length(m["gap"]).alias("gap_bytes"), F.octet_length(m["whole"]).alias("bytes"),
        (F.length(m["part"]) >= rule.min_chars).alias("counts")))


def read_ledger(spark, ledger: str) -> DataFrame:
    """The ledger's rows; none if nothing has been scanned into that folder yet."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.range(0).select(F.from_json(F.lit("{}"), LEDGER_SCHEMA).alias("row")).select("row.*")


def scan_new_blobs(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan the pairs of blob and rule version that the ledger lacks, and append them to it."""
    blobs = (docs.select(text_digest(docs[text_col]).alias("blob"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
             .groupBy("blob").agg(F.first("text").alias("text")))
    done = (read_ledger(docs.sparkSession, ledger).where(F.col("rule").isin([r.key for r in rules]))
            .groupBy("blob").agg(F.collect_set("rule").alias("done")))
    todo = blobs.join(done, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>")))
    work = F.filter(F.array(*[F.when(~F.array_contains("done", r.key), F.struct(
        F.lit(r.key).alias("rule"), _pieces(F.col("text"), r).alias("pieces"))) for r in rules]), lambda w: w.isNotNull())
    pairs = todo.select("blob", F.inline(work))
    pieces = pairs.select("blob", "rule", F.posexplode_outer("pieces").alias("at", "piece")).select("blob", "rule", "at", "piece.*")
    upto = Window.partitionBy("blob", "rule").orderBy("at")
    ends = (pieces.withColumn("end", F.sum(F.col("gap") + F.col("chars")).over(upto))
            .withColumn("end_byte", F.sum(F.col("gap_bytes") + F.col("bytes")).over(upto)))
    span = F.when(F.col("counts"), F.struct((F.col("end") - F.col("chars")).alias("start"), "end",
                                            (F.col("end_byte") - F.col("bytes")).alias("first_byte"), "end_byte"))
    (ends.groupBy("blob", "rule").agg(F.sort_array(F.collect_list(span)).alias("spans"))
     .write.mode("append").parquet(ledger))


def blob_findings(spark, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """(blob, findings) of the blobs with a finding under ``rules``, by start and then in the order of the rules.

    ``covered`` is the byte up to which earlier findings of the blob reach.
    """
    order = {r.key: i for i, r in enumerate(rules)}
    rank = F.create_map(*[F.lit(x) for kv in order.items() for x in kv])
    kind = F.create_map(*[F.lit(x) for r in rules for x in (r.key, r.kind)])
    found = (read_ledger(spark, ledger).where(F.col("rule").isin(list(order)) & (F.size("spans") > 0))
             .select("blob", "rule", F.inline("spans")).distinct().withColumn("rank", rank[F.col("rule")]))
    earlier = Window.partitionBy("blob").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    found = found.withColumn("covered", F.coalesce(F.max("end_byte").over(earlier), F.lit(0)))
    entry = F.struct("start", "rank", "end", kind[F.col("rule")].alias("kind"), "first_byte", "end_byte", "covered")
    return found.groupBy("blob").agg(F.sort_array(F.collect_set(entry)).alias("findings"))


def _rows_with_findings(docs: DataFrame, ledger: str, text_col: str, rules: tuple[SecretRule, ...], columns: list[str]) -> DataFrame:
    """(row, findings): ``columns`` of every row in a struct, so that no name can clash."""
    scan_new_blobs(docs, ledger, text_col, rules)
    found = blob_findings(docs.sparkSession, ledger, rules).checkpoint()
    paths = docs.select(F.struct(*[docs[c] for c in columns]).alias("row"), text_digest(docs[text_col]).alias("blob"))
    empty = F.array().cast(found.schema["findings"].dataType)
    return paths.join(found, "blob", "left").select("row", F.coalesce("findings", empty).alias("findings"))


def find_secrets(docs: DataFrame, ledger: str, text_col: str = "text", columns: list[str] | None = None,
                 rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``columns`` of every row of ``docs`` (all by default) and its ``findings``: start, rank, end, kind and places in bytes.

    A column of ``docs`` named ``findings`` gives way to the new one.
    """
    names = columns or docs.columns
    found = _rows_with_findings(docs, ledger, text_col, rules, names)
    return found.select(*[F.col("row")[c].alias(c) for c in names if c.lower() != "findings"], "findings")


def mask_secrets(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with each secret span replaced by its kind in angle brackets; spans that overlap become one.

    The pieces between the spans are cut by byte and joined once, so time grows with the text, not with its findings.
    """
    found = _rows_with_findings(docs, ledger, text_col, rules, docs.columns)
    data = F.col("row")[text_col].cast("binary")
    part = lambda first, end: F.substring(data, (first + 1).cast("int"), F.greatest(end - first, F.lit(0)).cast("int")).cast("string")
    mask = lambda f: F.when(f["first_byte"] >= f["covered"], F.concat(F.lit("<"), f["kind"], F.lit(">"))).otherwise("")
    pieces = F.transform("findings", lambda f: F.concat(part(f["covered"], f["first_byte"]), mask(f)))
    last = F.array_max(F.transform("findings", lambda f: f["end_byte"]))
    masked = F.concat(F.array_join(pieces, ""), part(last, F.octet_length(data)))
    return found.select(*[F.when(F.size("findings") > 0, masked).otherwise(F.col("row")[c]).alias(c) if c == text_col else F.col("row")[c].alias(c)
                          for c in docs.columns])
