"""Word-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of all distinct words of a batch lie in one flat array.  Each round
looks up the rank of every new pair by binary search in the sorted pair keys,
finds the lowest rank in each word and merges that pair wherever the word holds
it.  Words without a known pair leave the array.

The tokenizer file is a JSON file of the ``tokenizers`` library with a BPE model
that marks word ends with a suffix, over NFC-normalised, lower-cased text, as in
``word_bpe_49k.json``.  Special tokens written out in a text keep their ids.
A null text counts as empty and has no ids.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE = "word_bpe_49k.json"
SPACE, LETTER, NUMBER, OTHER = range(4)
#: Unicode's White_Space code points.
WHITE = (*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
NO_PAIR = np.iinfo(np.int32).max
#: Characters of text encoded at once.
CHUNK = 4_000_000


def default_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    first = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(0x110000)], np.uint8)
    table[first == ord("L")], table[first == ord("N")] = LETTER, NUMBER
    table[list(WHITE)] = SPACE
    return table


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself, or the next one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _normal(text: str) -> str:
    """NFC, then each character lower-cased by itself (a final sigma is like any other)."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _word_starts(points: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Where words begin: contractions, runs of letters, single digits, runs of other characters."""
    start = np.empty(len(points), bool)
    start[:1] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start |= kind == NUMBER
    start &= kind != SPACE
    at = np.flatnonzero(start & (points == ord("'")))
    at = at[at + 1 < len(points)]
    one, two = points[at + 1], points[np.minimum(at + 2, len(points) - 1)]
    size = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
    for a, b in ("re", "ve", "ll"):
        size[(one == ord(a)) & (two == ord(b)) & (at + 2 < len(points))] = 3
    at, size = at[size > 0], size[size > 0]
    start[at + 1] = False
    after = (at + size)[at + size < len(points)]
    start[after] = kind[after] != SPACE
    return start


class WordBPE:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix") or spec.get("decoder"):
            raise ValueError(f"{path}: only BPE with an end-of-word suffix and no decoder is supported")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*vocab.values(), *self.specials.values()])
        tokens = [""] * size
        for token, i in [*vocab.items(), *self.specials.items()]:
            tokens[i] = token
        self.tokens, self.size = pa.array(tokens), size
        self.inner = np.array([vocab[c] for c in byte_characters()], np.int32)
        self.final = np.array([vocab[c + suffix] for c in byte_characters()], np.int32)
        keys = np.array([vocab[a] * size + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.ranks]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")")

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * np.int64(self.size) + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no word holds a known pair; ``word`` numbers each symbol's word, ascending."""
        rank = np.full(len(symbols), NO_PAIR, np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        rank[inside] = self._rank(symbols[inside], symbols[inside + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(word)]))
            live = best != NO_PAIR
            done.append((symbols[~live], word[~live]))
            symbols, word, rank, best = symbols[live], word[live], rank[live], best[live]
            hit = rank == best
            if (hit[1:] & hit[:-1]).any():  # "aaa": of overlapping pairs every second one, from the left
                place = np.arange(len(hit))
                hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            symbols[hit] = self.merged[rank[hit]]
            keep = np.r_[True, ~hit[:-1]] if len(hit) else hit
            symbols, word, hit = symbols[keep], word[keep], hit[keep]
            rank = rank[keep]
            new = np.flatnonzero(hit | np.r_[hit[1:], False]) if len(hit) else np.flatnonzero(hit)
            rank[new] = NO_PAIR
            new = new[new + 1 < len(word)]
            new = new[word[new] == word[new + 1]]
            rank[new] = self._rank(symbols[new], symbols[new + 1])
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True)) if done else (symbols, word)
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _encode_words(self, words: pa.Array, codec: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct words, flat, and how many each word has."""
        width = 1 if codec == "latin-1" else 4
        offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1] // width
        raw = words.buffers()[2].to_pybytes()[offsets[0] * width:offsets[-1] * width]
        points = np.frombuffer(raw, np.uint8 if width == 1 else np.uint32)
        sizes = np.ones(len(points), np.int64)
        for least in (0x80, 0x800, 0x10000):
            sizes += points >= least
        ends = np.cumsum(np.add.reduceat(sizes, offsets[:-1] - offsets[0]))
        data = np.frombuffer(raw.decode(codec).encode(), np.uint8)
        symbols = self.inner[data]
        symbols[ends - 1] = self.final[data[ends - 1]]
        ids, word = self.merge(symbols, np.repeat(np.arange(len(words), dtype=np.int32), np.diff(np.r_[0, ends])))
        return ids, np.bincount(word, minlength=len(words)).astype(np.int32)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the offsets at which each text's ids begin and end."""
        parts, first, special, after = [], [0], [], []
        for text in texts:
            pieces = self.special.split(text) if text and "<" in text else [text or ""]
            for name in pieces[1::2]:
                special.append(self.specials[name])
            parts += pieces[::2]
            after += range(len(parts) - len(pieces[::2]) + 1, len(parts))
            first.append(len(parts))
        normal = [_normal(p) for p in parts]
        line = "\n".join(normal)
        try:
            codec, points = "latin-1", np.frombuffer(line.encode("latin-1"), np.uint8)
        except UnicodeEncodeError:
            codec, points = "utf-32-le", np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32)
        kind = character_classes()[points]
        starts = np.flatnonzero(_word_starts(points, kind))
        begins = np.cumsum([0, *(len(n) + 1 for n in normal)])
        if len(starts):
            solid = kind != SPACE
            offsets = np.r_[np.cumsum(solid, dtype=np.int32)[starts] - 1, solid.sum()].astype(np.int32) * points.itemsize
            words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(points[solid].tobytes())])
            coded = words.dictionary_encode()
            code = coded.indices.to_numpy()
            own, count = self._encode_words(coded.dictionary, codec)
            each = count[code]
            ends = np.cumsum(each, dtype=np.int32)
            shift = (np.cumsum(count, dtype=np.int32) - count)[code] - (ends - each)
            ids = own[np.repeat(shift, each) + np.arange(ends[-1], dtype=np.int32)]
        else:
            ids, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
        bounds = np.r_[0, ends][np.searchsorted(starts, begins)]
        if special:
            ids = np.insert(ids, bounds[after], special)
            bounds = bounds + np.searchsorted(after, np.arange(len(bounds)), side="left")
        return ids.astype(np.int32, copy=False), bounds[first]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Token texts joined by spaces; an id the vocabulary lacks is left out."""
        flat = ids.flatten()
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        known = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, self.size))
        if len(flat) and not pc.all(pc.fill_null(known, False)).as_py():
            mask = pc.fill_null(known, False).to_numpy(zero_copy_only=False)
            counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[mask], minlength=len(counts))
            flat = flat.filter(pa.array(mask))
        offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, self.tokens.take(flat)), " ")


@lru_cache(maxsize=4)
def tokenizer(path: str) -> WordBPE:
    """The tokenizer of a file, read once in each Python process."""
    return WordBPE(path)


def text_chunks(texts: pa.Array, limit: int = CHUNK) -> Iterator[tuple[int, list[str | None]]]:
    """Runs of texts of about ``limit`` bytes (a longer text comes alone), each with its first position."""
    size = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + limit, side="right")))
        yield at, texts.slice(at, end - at).to_pylist()
        at = end


def encode_documents(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, ids) for every row, the ids as an array of int."""
    path = path or default_file()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            for at, texts in text_chunks(batch.column(1)):
                ids, bounds = bpe.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), lists], ["doc_id", "ids"])

    picked = docs.select(docs[id_col].alias("doc_id"), docs[text_col])
    return picked.mapInArrow(encode, f"doc_id {picked.schema[0].dataType.simpleString()}, ids array<int>")


def decode_ids(ids: Column, path: str | None = None) -> Column:
    """The text that a column of id arrays stands for; null ids give an empty text."""
    path = path or default_file()

    @F.arrow_udf("string")
    def decoded(lists: pa.Array) -> pa.Array:
        return tokenizer(path).decode(lists)
    return decoded(ids)
