"""Exact quantiles of many columns without holding a column's values in one task.

Spark's exact ``percentile`` keeps every distinct value of a column in one
aggregation buffer.  That is fine for a flag, not for a continuous feature over
billions of rows.  Here each wanted order statistic has an open interval of values
that must hold it.  A pass takes approximate quantiles of the values inside, close
below and close above the wanted rank, and the next pass counts the rows below, at
and between them.  That either finds the value or leaves a far smaller interval.
Once few rows are inside, the value is read off their sorted list.

Every pass is one aggregate over plain columns, and all columns share it.  The
result equals ``percentile``: position p * (n - 1) over the non-null values, linear
interpolation between the two neighbouring order statistics, NaN ordered above
every number.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Inverse of the error of approximate quantiles; an interval shrinks by about a quarter of it per pass.
ACCURACY = 2000
#: Rows whose values are listed.
FEW = 1000


def _between(values: Sequence[float], n: int, p: float) -> float:
    pos = (n - 1) * p
    lo, hi = math.floor(pos), math.ceil(pos)
    a, b = values[lo], values[hi]
    return a if lo == hi or a == b else (hi - pos) * a + (pos - lo) * b


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float], accuracy: int = ACCURACY,
                    few: int = FEW, interpolate: bool = True) -> dict[str, list[float] | None]:
    """Per column, the exact quantiles at ``probs`` of its non-null values (None when it has none).

    Without ``interpolate``, a quantile between two values is the lower of them.
    """
    if not columns:
        return {}
    value = {c: F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns}

    def measure(wanted: dict) -> dict:
        """The value of every named aggregate, from one pass."""
        return dict(zip(wanted, df.agg(*[c.alias(f"m{i}") for i, c in enumerate(wanted.values())]).first(), strict=True)) if wanted else {}

    counts = measure({(c, what): F.count(x) for c in columns for what, x in (("all", F.col(c)), ("numbers", value[c]))})
    found: dict[str, dict[int, float]] = {c: {} for c in columns}
    inside: dict[tuple[str, int], tuple] = {}  # (column, rank) -> low, high, rows up to low, rows between
    for c in columns:
        n, numbers = counts[c, "all"], counts[c, "numbers"]
        for r in {f((n - 1) * p) for p in probs for f in (math.floor, math.ceil)} if n else ():
            if r >= numbers:
                found[c][r] = math.nan
            else:
                inside[c, r] = (None, None, 0, numbers)

    def held(c: str, low: float | None, high: float | None) -> Column:
        """The column's value where it lies strictly between both; a missing end leaves nothing out."""
        above = F.lit(True) if low is None else value[c] > low
        below = F.lit(True) if high is None else value[c] < high
        return F.when(above & below, value[c])

    while inside:
        wanted = {}
        for (c, r), (low, high, before, rows) in inside.items():
            if rows <= few:
                wanted[c, r] = F.sort_array(F.collect_list(held(c, low, high)))[r - before]
            else:
                near = [min(max((r - before) / rows + step / accuracy, 0.0), 1.0) for step in (-2, 2)]
                wanted[c, r] = F.percentile_approx(held(c, low, high), near, accuracy)
        got, cuts = measure(wanted), {}
        for (c, r), answer in got.items():
            if isinstance(answer, list):
                for x in answer:
                    cuts |= {(c, r, x, "below"): F.count_if(value[c] < x), (c, r, x, "upto"): F.count_if(value[c] <= x)}
            else:
                found[c][r] = answer
                del inside[c, r]
        cuts = measure(cuts)
        for (c, r), (low, high, before, rows) in list(inside.items()):
            until = before + rows
            for x in got[c, r]:
                if cuts[c, r, x, "below"] <= r < cuts[c, r, x, "upto"]:
                    found[c][r] = x
                    inside.pop((c, r), None)
                elif cuts[c, r, x, "upto"] <= r:
                    low, before = x, cuts[c, r, x, "upto"]
                elif high is None or x < high:
                    high, until = x, cuts[c, r, x, "below"]
            if (c, r) in inside:
                inside[c, r] = (low, high, before, until - before)
    at = _between if interpolate else lambda values, n, p: values[math.floor((n - 1) * p)]
    return {c: [at(found[c], counts[c, "all"], p) for p in probs] if counts[c, "all"] else None for c in columns}
