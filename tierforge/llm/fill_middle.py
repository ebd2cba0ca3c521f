"""Fill-in-the-middle training texts.

A text is cut into prefix, middle and suffix at two drawn units, and the parts
are put in an order that lets a model learn to write the middle last:

* ``psm``: prefix, suffix, middle
* ``spm``: suffix, prefix, middle
* ``plain``: the text as it is

A text's UTF-8 bytes are divided into fixed blocks.  A Fenwick tree over the
blocks stores how many units and how many code points start in each.  A descent
by binary lifting finds the block of a cut, and only that block is searched for
the exact place.  Tasks return two offsets per text; the parts are put together
by Spark, so no output text passes through Python.

The draws come from a digest of the seed and the row's id: results do not depend
on partitioning, and rows that repeat an id and a text get the same result.  A
null text counts as empty, and a null id as an empty one.  Empty texts, and texts
that hold a marker, stay plain.  Texts of any length are cut whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text in one block.
BLOCK = 4096
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _characters(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _after(ends: np.ndarray) -> np.ndarray:
    """The first byte, and every byte that follows one of ``ends``."""
    return np.concatenate([[True], ends[:-1]])[:len(ends)]


#: What a text can be cut into, as a function that marks the first byte of every unit.  A word includes the white space
#: after it; white space at the start of a text is a unit of its own.
UNITS = {
    "character": _characters,
    "word": lambda data: _after(SPACES[data]) & (~SPACES[data] | (np.arange(len(data)) == 0)),
    "line": lambda data: _after(data == ord("\n")),
}


class BlockCounts:
    """A Fenwick tree over the blocks of one text, with the units and code points that start in each."""

    def __init__(self, text: bytes, unit: str):
        self.data = np.frombuffer(text, np.uint8)
        self.starts = UNITS[unit](self.data)
        edges = np.arange(0, len(text), BLOCK)
        counts = [np.add.reduceat(marks, edges, dtype=np.int64) if len(text) else edges for marks in (self.starts, _characters(self.data))]
        self.units = int(counts[0].sum())
        self.tree = np.vstack([np.zeros((1, 2), np.int64), np.stack(counts, axis=1)])
        for i in range(1, len(self.tree)):
            above = i + (i & -i)
            if above < len(self.tree):
                self.tree[above] += self.tree[i]

    def cut_after(self, units: int) -> tuple[int, int]:
        """The bytes and the code points in the first ``units`` units."""
        block, left, points = 0, units, 0
        for level in reversed(range(len(self.tree).bit_length())):
            further = block + (1 << level)
            if further < len(self.tree) and self.tree[further, 0] <= left:
                block = further
                left -= int(self.tree[further, 0])
                points += int(self.tree[further, 1])
        start = block * BLOCK
        if start >= len(self.data):
            return len(self.data), points
        at = int(np.flatnonzero(self.starts[start:start + BLOCK])[left])
        return start + at, points + int(_characters(self.data[start:start + at]).sum())


@dataclass(frozen=True)
class Markers:
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        marks = (self.prefix, self.suffix, self.middle)
        if len(set(marks)) < 3 or any(a[i:] and b.startswith(a[i:]) for a, b in product(marks, marks) for i in range(1, len(a))) or "" in marks:
            raise ValueError("markers must differ, and none may begin as another one ends")


def fill_in_middle(docs: DataFrame, unit: str = "character", seed: int = 1, moved: int = 90, suffix_first: int = 20,
                   markers: Markers = Markers(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, units, form, output, prefix_chars, middle_chars) for every row.

    ``moved`` percent of the texts are rearranged, ``suffix_first`` percent of these as ``spm``.  The two lengths are
    in code points, and null for plain texts.
    """
    @F.pandas_udf("units long, first long, second long, first_chars long, second_chars long")
    def cuts(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        found = []
        for text, *draws in zip(texts, one, two, strict=True):
            counts = BlockCounts(text, unit)
            (first, first_chars), (second, second_chars) = map(counts.cut_after, sorted(int(d) % (counts.units + 1) for d in draws))
            found.append((counts.units, first, second, first_chars, second_chars))
        return pd.DataFrame(found, columns=["units", "first", "second", "first_chars", "second_chars"], dtype="int64")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs[id_col].cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), text.alias("text"), F.array(*draws).alias("draws"))
    rows = rows.withColumn("cut", cuts(F.col("text").cast("binary"), F.col("draws")[0], F.col("draws")[1]))
    marked = [F.contains("text", F.lit(m)) for m in (markers.prefix, markers.suffix, markers.middle)]
    plain = (F.col("text") == "") | marked[0] | marked[1] | marked[2] | (F.col("draws")[2] % 100 >= moved)
    form = F.when(plain, "plain").when(F.col("draws")[3] % 100 < suffix_first, "spm").otherwise("psm")
    rows = rows.withColumn("form", form)

    data, first, second = F.col("text").cast("binary"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    part = lambda mark, start, end: F.concat(F.lit(mark).cast("binary"), F.substring(data, start + 1, end - start))
    prefix = part(markers.prefix, F.lit(0), first)
    middle = part(markers.middle, first, second)
    suffix = part(markers.suffix, second, F.octet_length("text"))
    output = (F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(data))
    length = lambda chars: F.when(F.col("form") != "plain", chars)
    return rows.select("doc_id", "cut.units", "form", output.cast("string").alias("output"),
                       length(F.col("cut.first_chars")).alias("prefix_chars"),
                       length(F.col("cut.second_chars") - F.col("cut.first_chars")).alias("middle_chars"))


def restore_text(output: Column, form: Column, markers: Markers = Markers()) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    after = lambda mark: F.split_part(output, F.lit(mark), F.lit(2))
    upto = lambda rest, mark: F.split_part(rest, F.lit(mark), F.lit(1))
    prefix, suffix, middle = after(markers.prefix), after(markers.suffix), after(markers.middle)
    return (F.when(form == "psm", F.concat(upto(prefix, markers.suffix), middle, upto(suffix, markers.middle)))
            .when(form == "spm", F.concat(upto(prefix, markers.middle), middle, upto(suffix, markers.prefix))).otherwise(output))
