"""Packing of tokenized documents into training sequences of balanced cost.

Documents are cut into pieces of at most the sequence length.  The cost of a
piece is linear plus quadratic in its tokens, like the attention it causes.  In
each group of documents the pieces go, most costly first, to the sequence with
the lowest cost that still has room.  A piece that fits nowhere is cut to fill
the sequence with the most room, and its rest is placed again.  A group gets as
few sequences as can hold it, so it wastes less than one sequence.

Groups are formed as a task reads its rows: no shuffle, and a bounded number of
tokens in memory besides one document.  A null text counts as empty and still
gives its end token.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tierforge.llm.bpe import default_file, text_chunks, tokenizer

SEQUENCE = 2048
#: Cost of a piece of n tokens: LINEAR * n + QUADRATIC * n * n.
LINEAR, QUADRATIC = 1.0, 1 / SEQUENCE
#: Tokens that make up a group: 1024 full sequences.
GROUP = 1024 * SEQUENCE


def piece_cost(n: int) -> float:
    return LINEAR * n + QUADRATIC * n * n


def pack(lengths: list[int], capacity: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that hold every token of documents with these lengths."""
    pieces, rests, sequences = [], [], 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequences, 0))
            sequences += 1
        if n % capacity:
            rests.append((-(n % capacity), doc, n - n % capacity))
    bins = -(sum(r[0] for r in rests) // capacity)
    cost, room = np.zeros(bins), np.full(bins, capacity)
    heapq.heapify(rests)
    while rests:
        size, doc, start = heapq.heappop(rests)
        size = -size
        fits = np.where(room >= size, cost, np.inf)
        at = int(fits.argmin())
        if fits[at] == np.inf:
            at = int(room.argmax())
            heapq.heappush(rests, (int(room[at]) - size, doc, start + int(room[at])))
            size = int(room[at])
        pieces.append((doc, start, size, sequences + at, capacity - int(room[at])))
        cost[at] += piece_cost(size)
        room[at] -= size
    return pieces


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = SEQUENCE, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, start, length, tokens, doc_tokens, sequence_id and offset.

    ``tokens`` holds the ids as little-endian unsigned 32-bit numbers.  Every
    document ends with ``end_id``.  ``offset`` is the piece's place in its sequence.
    """
    path = path or default_file()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        names, tokens, size = [], [], 0

        def packed() -> pa.RecordBatch:
            nonlocal first
            doc, start, length, sequence, offset = np.array(pack([len(t) for t in tokens], capacity), np.int64).T
            data = [tokens[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length, strict=True)]
            columns = [pa.concat_arrays(names).take(pa.array(doc)), pa.array(start), pa.array(length), pa.array(data, pa.binary()),
                       pa.array([len(tokens[d]) for d in doc], pa.int64()), pa.array(sequence + first), pa.array(offset)]
            first += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"])

        bpe = tokenizer(path)
        for batch in batches:
            for at, texts in text_chunks(batch.column(1)):
                ids, bounds = bpe.encode(texts)
                for i in range(len(texts)):
                    names.append(batch.column(0).slice(at + i, 1))
                    tokens.append(np.append(ids[bounds[i]:bounds[i + 1]], end_id).astype("<u4"))
                    size += len(tokens[-1])
                    if size >= GROUP:
                        yield packed()
                        names, tokens, size = [], [], 0
        if tokens:
            yield packed()

    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col])
    return picked.mapInArrow(add, f"doc_id {picked.schema[0].dataType.simpleString()}, start long, length long, tokens binary, "
                                  "doc_tokens long, sequence_id long, offset long")
