"""Row-local Column expressions shared by the operators.

All builders return ``pyspark.sql.Column`` objects: they are JVM-side,
vectorised by whole-stage codegen, and never call Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierforge.spec import DEFAULT_SPEC, ListingSpec

# Java regex for Unicode white space at either end of a string (tabs included).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN and NULL both mean missing; keep only NULL."""
    x = col(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def strip_unicode(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces)."""
    return F.regexp_replace(col(c), _EDGE_SPACE, "")


def clean_category(c: str | Column) -> Column:
    """Lower-case and strip a category; missing stays missing."""
    return F.lower(strip_unicode(c))


def flag(condition: Column) -> Column:
    """A 0/1 double that is never null: a null condition counts as false."""
    return F.coalesce(condition, F.lit(False)).cast("double")


def member(c: Column, values: Sequence[str]) -> Column:
    return flag(c.isin(list(values)))


def bucketise(c: str | Column, edges: Sequence[float]) -> Column:
    """1 + number of edges strictly below the value (upper-inclusive bins); null stays null."""
    x = col(c)
    total = F.lit(1)
    for e in edges:
        total = total + (x > F.lit(e)).cast("int")
    return F.when(x.isNull(), F.lit(None)).otherwise(total).cast("double")


def tier_label(price: str | Column, spec: ListingSpec = DEFAULT_SPEC) -> Column:
    """Tier index 0..K-1 by upper-inclusive edges; null for a missing or non-positive price."""
    p = col(price)
    expr = F.when(p.isNull() | (p <= F.lit(0.0)), F.lit(None).cast("int"))
    for i, edge in enumerate(spec.tier_edges):
        expr = expr.when(p <= F.lit(edge), F.lit(i))
    return expr.otherwise(F.lit(len(spec.tier_edges))).cast("int")


def pick(index: str | Column, values) -> Column:
    """The value at a 0-based index, null for a null or out-of-range index.

    Written as a CASE rather than ``element_at``, which does not return null
    for a null index on this Spark version.
    """
    i = col(index)
    expr = None
    for k, v in enumerate(values):
        expr = F.when(i == k, F.lit(v)) if expr is None else expr.when(i == k, F.lit(v))
    return expr


def price_tier(price: str | Column, spec: ListingSpec = DEFAULT_SPEC) -> Column:
    """Tier name for a price (see ``tier_label``)."""
    return pick(tier_label(price, spec), spec.tiers)


def encode_tier(tier: str | Column, spec: ListingSpec = DEFAULT_SPEC) -> Column:
    """Tier name to 0..K-1 in tier order; an unknown name raises, a null stays null."""
    t = col(tier)
    pos = F.array_position(F.array(*[F.lit(x) for x in spec.tiers]), t).cast("int")
    return (F.when(t.isNull(), F.lit(None).cast("int"))
            .when(pos == 0, F.raise_error(F.concat(F.lit("unknown tier: "), t)).cast("int"))
            .otherwise(pos - 1))


def tier_name(label: str | Column, spec: ListingSpec = DEFAULT_SPEC) -> Column:
    return pick(label, spec.tiers)


def first_argmax(probs: str | Column) -> Column:
    """0-based index of the first largest element of an array of doubles."""
    p = col(probs)
    return (F.array_position(p, F.array_max(p)) - 1).cast("int")


def round_half_up(c: str | Column, digits: int) -> Column:
    return F.round(col(c), digits)
