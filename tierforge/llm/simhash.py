"""Near-duplicate texts by SimHash fingerprints and a pigeonring filter.

A fingerprint has one bit per position of the shingles' 64-bit hashes, set if
more than half of them set it.  Two texts are linked if their fingerprints
differ in ``max_bits`` bits or fewer, and links chain into groups.

The 64 bits form a ring of ``max_bits + 1`` segments.  If two fingerprints
differ in few enough bits, some segment starts a chain in which the differences
summed over its first, second, third ... segments never exceed the same share
of ``max_bits``.  So the first segment of the chain is equal, and the first two
together differ in at most ``floor(2 * max_bits / segments)`` bits.  The join key
holds both segments: one side gives them as they are, the other also with every
allowed bit changed.  Pairs that meet are held against the budgets of the longer
chains, and then against all 64 bits.

Only distinct fingerprints are joined, so exact copies cost nothing, and a
fingerprint has a bounded number of others this near to it.

A null, empty or blank text has the fingerprint zero and is linked like any
other.  Rows that repeat an id each get a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.llm.components import connected
from tierforge.session import work_root

SEED = 42
#: Shingle hashes counted at once: 4 MB as single bits.
CHUNK = 65_536


def text_fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the ASCII-lower-cased words; words end at ASCII white space."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, width = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - width + 1]
    ends = ends[width - 1:] - 1
    h = xxhash.xxh64_intdigest
    hashes = np.fromiter((h(line[s:e], SEED) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)), "<u8", len(starts))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        ones += np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, bits) with the fingerprint as a signed 64-bit number."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bits = pa.array((text_fingerprint(t.as_py(), shingle) for t in b.column(1)), pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), bits], ["doc_id", "bits"])

    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col])
    return picked.mapInArrow(add, f"doc_id {picked.schema[0].dataType.simpleString()}, bits long")


def _masks(segments: int) -> list[int]:
    """The bits of each segment, as signed 64-bit numbers."""
    edges = [64 * i // segments for i in range(segments + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """(a, b) with a < b: the distinct values of ``prints.bits`` that differ in ``max_bits`` bits or fewer."""
    segments = max_bits + 1
    masks, second = _masks(segments), 2 * max_bits // segments
    if second > 1:
        raise ValueError("bit distances over 2 need a key that allows more than one change")
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    plain, flips = [], []
    for i, mask in enumerate(masks):
        after = masks[(i + 1) % segments] if segments > 1 else 0
        key = F.col("bits").bitwiseAND(F.lit(mask | after))
        plain.append(F.struct(F.lit(i).alias("chain"), key.alias("key")))
        flips.append([0, *(signed(1 << b) for b in range(64) if second and (after >> b) & 1)])
    left = prints.select(F.col("bits").alias("a"), F.inline(F.array(*plain)))
    right = (prints.select(F.col("bits").alias("b"), F.inline(F.array(*plain)))
             .select("b", "chain", F.col("key").alias("own"), F.explode(F.element_at(F.lit(flips), F.col("chain") + 1)).alias("flip"))
             .select("b", "chain", F.col("own").bitwiseXOR(F.col("flip")).alias("key")))
    differ = lambda mask: F.bit_count(F.col("a").bitwiseXOR(F.col("b")).bitwiseAND(F.lit(signed(mask & (1 << 64) - 1))))

    def within(chain: int) -> Column:
        """Every longer chain from this segment stays within its share of the budget."""
        ring = [masks[(chain + n) % segments] for n in range(segments)]
        sums = [reduce(int.__or__, ring[:n]) for n in range(2, segments + 1)]
        return reduce(Column.__and__, [differ(m) <= n * max_bits // segments for n, m in enumerate(sums, 2)], F.lit(True))

    chains = reduce(Column.__or__, [(F.col("chain") == i) & within(i) for i in range(segments)])
    return (left.join(right, ["chain", "key"]).where("a < b").where(chains).where(differ(-1) <= max_bits)
            .select("a", "b").distinct())


def _linked(prints: DataFrame, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(bits, first_id) of the distinct fingerprints, and (bits, root, first_id) of those with links."""
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")).checkpoint()
    return distinct, connected(near_pairs(distinct, max_bits)).toDF("bits", "root").join(distinct, "bits")


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(doc_id, bits, component_id) for every row; component_id is the smallest id that links lead to."""
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct, linked = _linked(prints, max_bits)
    roots = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = (distinct.join(linked.select("bits", "root"), "bits", "left").join(roots, "root", "left")
               .select("bits", F.coalesce("component_id", "first_id").alias("component_id")).checkpoint())
    return prints.join(members, "bits").select("doc_id", "bits", "component_id")


def drop_near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row of each group, with all its columns: the smallest id's, and of rows that repeat it one; null ids come last.

    Each fingerprint first settles on one row, task by task before the shuffle.  Of linked fingerprints one stays.
    Fingerprints are taken twice, which is cheaper than to store the texts beside them.
    """
    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    work_root(docs.sparkSession)
    _, linked = _linked(fingerprints(docs, shingle, id_col, text_col).checkpoint(), max_bits)
    linked = linked.checkpoint()
    stay = linked.groupBy("root").agg(F.min_by("bits", F.struct(F.isnull("first_id"), "first_id", "bits")).alias("bits"))
    lost = linked.join(stay, "bits", "left_anti").select("bits")
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), bits(docs[text_col]).alias("bits"),
                       docs[id_col].alias("id"), F.monotonically_increasing_id().alias("place"))
    best = rows.groupBy("bits").agg(F.min_by("row", F.struct(F.isnull("id"), "id", "place")).alias("row"))
    return best.join(lost, "bits", "left_anti").select("row.*")
