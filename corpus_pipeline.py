"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and all but the
last return rows with the same columns.  ``run`` writes every stage's result as
Parquet under the shared work folder and reads it back, so a lost executor costs
at most the stage that was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierforge.llm import exact_dedup, language, packing, secret_scan, simhash
from tierforge.llm.jobs import MAX_BITS, SHINGLE
from tierforge.session import run_folder
from tierforge.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters; fill in the language where it is missing and some document has one."""
    model = language.fit_language_model(docs)
    found = F.nullif(language.predict_language(F.col("text"), model)["lang_pred"], F.lit(language.UNKNOWN))
    known = docs.where(F.col("text").rlike(language.LETTER))
    return known.select(*[F.coalesce("lang", found).alias("lang") if c == "lang" else F.col(c) for c in docs.columns])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of all with the same text."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs, SHINGLE, MAX_BITS)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts by their kind."""
    masked = secret_scan.mask_secrets(docs, run_folder(spark, "secret-ledger"))
    return masked.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identify_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("secret scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents."""
    docs, work = read_table(spark, folder, "documents"), run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
