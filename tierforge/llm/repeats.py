"""Removal of long passages that occur earlier in a corpus, to the byte.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts
earlier: in a document with a smaller id, or before in the same one.

Sending every such string through a shuffle would move many times the corpus.
Instead each one is filed under its anchor, the lowest hash of the shorter
strings in it.  Neighbours mostly share their anchor and travel as one run, which ends
where the anchor moves, so that no string occurs twice in it:

1. Runs meet by anchor.  Of equal runs all but the first are repeats, and a run
   alone with its anchor holds none.
2. Where unequal runs share an anchor (at the edges of a common passage), their
   bytes are cut out and filed anew under longer anchors.  The last anchor is the
   whole string, which leaves nothing open.
3. The repeats of each document are cut out of it.

Each task settles what repeats within its own batch before the shuffle, so a
passage that a third of all documents hold reaches another task once per batch.
Strings are compared by two 64-bit hashes.

A null text counts as empty.  Rows that repeat id and text get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierforge.llm.bpe import text_chunks
from tierforge.session import run_folder

LENGTH = 100
#: Bytes in the anchors of each pass.
ANCHORS = (32, 64, 84, LENGTH)
#: Bytes hashed at once.
CHUNK = 3_000_000
ALONE, SHARED, COMPARE, REPEAT = range(4)
A, B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of strings from those of their two parts."""
    x = left * A
    x += right
    x ^= x >> np.uint64(31)
    x *= B
    x ^= x >> np.uint64(29)
    return x


def _widened(hashes: np.ndarray, size: int, to: int) -> np.ndarray:
    """Hashes of strings of ``to`` bytes from those of ``size`` bytes, at least half as many."""
    return hashes if to == size else _join(hashes[:len(hashes) - to + size], hashes[to - size:])


def string_hashes(data: np.ndarray, anchor_size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each string of LENGTH bytes: its hash, its anchor, and whether it begins with that."""
    h, size = _join(data.astype(np.uint64), np.uint64(1)), 1
    while size < 64:
        h, size = _join(h[:-size], h[size:]), 2 * size
        if size <= anchor_size:
            short, short_size = h, size
    whole = _widened(h, size, LENGTH)
    low = first = _widened(short, short_size, anchor_size)
    span, size = LENGTH - anchor_size + 1, 1
    while 2 * size <= span:
        low, size = np.minimum(low[:-size], low[size:]), 2 * size
    anchor = np.minimum(low[:len(low) - span + size], low[span - size:])
    return whole, anchor, anchor == first[:len(anchor)]


def _strings(texts: list[bytes], anchor_size: int) -> tuple[np.ndarray, ...]:
    """Of every string in the texts: the text's number, its start there, and its ``string_hashes``."""
    sizes = np.array([len(t) for t in texts], np.int64)
    data = np.frombuffer(b"".join(texts), np.uint8)
    found: list[tuple[np.ndarray, ...]] = []
    ends = np.cumsum(sizes)
    for at in range(0, max(len(data) - LENGTH + 1, 0), CHUNK):
        whole, *anchor = string_hashes(data[at:at + CHUNK + LENGTH - 1], anchor_size)
        place = np.arange(at, at + len(whole))
        text = np.searchsorted(ends, place, side="right")
        inside = place + LENGTH <= ends[text]
        text = text[inside]
        found.append((text, place[inside] - (ends - sizes)[text], whole[inside], *(a[inside] for a in anchor)))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _repeated(doc: np.ndarray, start: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by keys, document and start in it; there, which rows open a group, and which come after the group's first place."""
    order = np.lexsort((start, doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order, new, (doc[order] != doc[first]) | (start[order] != start[first])


def _merged(text: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs that follow each other without a gap become one."""
    order = np.lexsort((start, text))
    text, start, count = text[order], start[order], count[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (start[1:] != (start + count)[:-1])
    at = np.flatnonzero(new)
    return text[at], start[at], np.add.reduceat(count, at) if len(at) else count


def _batch(ids: pa.Array, bases: np.ndarray, parts: list[tuple]) -> pa.RecordBatch:
    """Rows of (key, part, text, start, count, state); ``ids`` and ``bases`` say which piece a text is."""
    key, part, text, start, count, state = (np.concatenate(x) for x in zip(*parts, strict=True))
    columns = [pa.array(key.view(np.int64)), pa.array(part.view(np.int64)), ids.take(pa.array(text)), pa.array(bases[text]),
               pa.array(start.astype(np.int64)), pa.array(count.astype(np.int64)), pa.array(state.astype(np.int32))]
    return pa.RecordBatch.from_arrays(columns, ["key", "part", "doc_id", "base", "start", "count", "state"])


def _rows(text, start, count, state: int, key=None, part=None) -> tuple:
    if key is None:
        key = _join(text.astype(np.uint64) + start.astype(np.uint64), np.uint64(state))
    return key, np.zeros(len(text), np.uint64) if part is None else part, text, start, count, np.full(len(text), state)


def _in_order(ids: pa.Array, bases: pa.Array) -> np.ndarray:
    """The pieces by document, null first, and by place in it."""
    return pc.sort_indices(pa.table({"id": ids, "base": bases}), [("id", "ascending"), ("base", "ascending")], null_placement="at_start").to_numpy()


def _find_runs(anchor_size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_chunks(batch.column(2), CHUNK):
            ids, bases = (batch.column(c).slice(at, len(texts)) for c in (0, 1))
            order = _in_order(ids, bases)
            ids, bases = ids.take(pa.array(order)), bases.to_numpy()[order]
            text, start, whole, anchor, leaves = _strings([texts[i] or b"" for i in order], anchor_size)
            if not len(text):
                continue
            new = np.ones(len(text), bool)
            new[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1]) | leaves[:-1]
            first = np.flatnonzero(new)
            count = np.diff(np.r_[first, len(text)])
            run = _join(whole[first], whole[first + count - 1]) + count.astype(np.uint64)
            text, start, anchor = text[first], start[first], anchor[first]
            doc = ids.dictionary_encode("encode").indices.to_numpy()  # ascending, as the ids are in order
            order, opens, again = _repeated(doc[text], bases[text] + start, run, anchor)
            gone, kept = order[again], order[opens]
            lead = np.r_[True, anchor[kept][1:] != anchor[kept][:-1]]
            several = np.diff(np.r_[np.flatnonzero(lead), len(kept)]) > 1
            one, more, rest = kept[lead][~several], kept[lead][several], kept[~lead]
            yield _batch(ids, bases, [_rows(*_merged(text[gone], start[gone], count[gone]), REPEAT),
                                      _rows(*_merged(text[rest], start[rest], count[rest]), COMPARE),
                                      *[_rows(text[x], start[x], count[x], state, anchor[x], run[x]) for x, state in ((one, ALONE), (more, SHARED))]])


def _runs_of(found: DataFrame, *keys: str) -> DataFrame:
    """All runs of each document or piece, in order, beside its renamed keys."""
    return (found.groupBy(*[F.col(k).alias(f"run_{k}") for k in keys])
            .agg(F.sort_array(F.collect_set(F.struct("start", "count"))).alias("runs")))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """(doc_id, start, count): runs of strings in ``docs`` (doc_id, text) that also start earlier."""
    spark, work = docs.sparkSession, run_folder(docs.sparkSession, "repeats")
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"key long, part long, doc_id {kind}, base long, start long, count long, state int"
    anchor = Window.partitionBy("key")
    same = Window.partitionBy("key", "part").orderBy("doc_id", F.col("base") + F.col("start"))
    state = F.when(F.col("state") >= COMPARE, F.col("state")).when(F.col("place") > 1, REPEAT).when(F.col("mixed"), COMPARE)
    pieces = docs.select("doc_id", F.lit(0).cast("long").alias("base"), F.col("text").cast("binary").alias("data"))
    repeats = []
    for size in ANCHORS:
        runs = (pieces.mapInArrow(partial(_find_runs, size), schema)
                .withColumn("mixed", (F.min("part").over(anchor) != F.max("part").over(anchor)) | (F.max("state").over(anchor) == SHARED))
                .withColumn("place", F.rank().over(same)))
        runs.select("doc_id", "base", "start", "count", state.alias("state")).where("state is not null").write.parquet(f"{work}/runs-{size}")
        runs = spark.read.parquet(f"{work}/runs-{size}")
        repeats.append(runs.where(F.col("state") == REPEAT).select("doc_id", (F.col("base") + F.col("start")).alias("start"), "count"))
        if size == LENGTH:
            return reduce(DataFrame.union, repeats)
        unsure = _runs_of(runs.where(F.col("state") == COMPARE), "doc_id", "base")
        cut = F.transform("runs", lambda r: F.struct((F.col("base") + r["start"]).alias("base"), F.substring(
            "data", (r["start"] + 1).cast("int"), (r["count"] + LENGTH - 1).cast("int")).alias("data")))
        (pieces.join(unsure, F.col("doc_id").eqNullSafe(F.col("run_doc_id")) & (F.col("base") == F.col("run_base")))
         .select("doc_id", F.explode(cut).alias("piece")).select("doc_id", "piece.*").write.parquet(f"{work}/pieces-{size}"))
        pieces = spark.read.parquet(f"{work}/pieces-{size}")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, texts in text_chunks(batch.column(1), CHUNK):
            spans, kept = [], []
            for t, runs in zip(texts, batch.column(2).slice(at, len(texts)).to_pylist(), strict=True):
                data, own, rest, done = (t or "").encode(), [], [], 0
                for r in runs or ():
                    start, end = r["start"], r["start"] + r["count"] + LENGTH - 1
                    if own and start <= own[-1]["end"]:
                        own[-1]["end"] = max(end, own[-1]["end"])
                    else:
                        own.append({"start": start, "end": end})
                for s in own:
                    rest.append(data[done:s["start"]])
                    done = s["end"]
                spans.append(own)
                kept.append(b"".join([*rest, data[done:]]))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), pa.array(kept, pa.binary()), pa.array(
                spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "removed"])


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, kept, removed) for every row: the UTF-8 bytes that stay, and the byte spans cut out."""
    docs = docs.select(docs[id_col].alias("doc_id"), docs[text_col].alias("text"))
    found = _runs_of(repeated_strings(docs), "doc_id")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.join(found, F.col("doc_id").eqNullSafe(F.col("run_doc_id")), "left").select("doc_id", "text", "runs")
            .mapInArrow(_cut, f"doc_id {kind}, kept binary, removed array<struct<start:bigint,end:bigint>>"))
