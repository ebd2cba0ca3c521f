"""The 49 gold features as a registry of Column expressions.

Each feature group is a function ``spec -> [(name, Column)]`` over the silver
columns.  ``build_features`` applies every group in one ``select``, so the
whole feature table is a single projection inside whole-stage codegen; Catalyst
shares the repeated sub-expressions (age, cleaned strings).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge import spec as S
from tierforge.functions.columns import bucketise, clean_category, flag, member, price_tier, tier_label
from tierforge.spec import DEFAULT_SPEC, ListingSpec

Feature = tuple[str, Column]


def _age(spec: ListingSpec) -> Column:
    a = F.lit(spec.reference_year) - F.col("year")
    return F.when(a < 0, F.lit(0.0)).otherwise(a)


def _mileage_per_year(spec: ListingSpec) -> Column:
    return F.col("odometer") / (_age(spec) + 1)


def _condition_score(spec: ListingSpec) -> Column:
    m = F.create_map(*[x for k, v in S.CONDITION_SCORES for x in (F.lit(k), F.lit(float(v)))])
    c = clean_category("condition")
    return F.when(c.isNull(), F.lit(None).cast("double")).otherwise(F.try_element_at(m, c))


def temporal_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    age, year = _age(spec), F.col("year")
    return [
        ("vehicle_age", age),
        ("age_squared", age * age),
        ("is_new", flag(age <= 3)),
        ("is_old", flag(age >= 15)),
        ("is_vintage", flag(age >= 25)),
        ("age_category_numeric", bucketise(age, spec.age_edges)),
        ("decade", F.floor(year / 10) * 10),
        ("is_2010s", flag(year.between(2010, 2019))),
        ("is_2000s", flag(year.between(2000, 2009))),
    ]


def odometer_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    o, age, mpy = F.col("odometer"), _age(spec), _mileage_per_year(spec)
    return [
        ("log_odometer", F.log1p(o)),
        ("sqrt_odometer", F.sqrt(o)),
        ("mileage_category_numeric", bucketise(o, spec.mileage_edges)),
        ("low_mileage", flag(o <= 50000)),
        ("high_mileage", flag(o >= 100000)),
        ("very_high_mileage", flag(o >= 150000)),
        ("mileage_per_year", mpy),
        ("low_mileage_for_age", flag(mpy < 10000)),
        ("high_mileage_for_age", flag(mpy > 15000)),
        ("mileage_age_interaction", o * age),
    ]


def manufacturer_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    m = clean_category("manufacturer")
    lux, rel = member(m, S.LUXURY_BRANDS), member(m, S.RELIABLE_BRANDS)
    return [
        ("is_luxury", lux),
        ("is_reliable", rel),
        ("is_american", member(m, S.AMERICAN_BRANDS)),
        ("is_european", member(m, S.EUROPEAN_BRANDS)),
        ("is_japanese", member(m, S.JAPANESE_BRANDS)),
        ("brand_tier_numeric", F.when(lux == 1, 3.0).when(rel == 1, 2.0).otherwise(1.0)),
    ]


def body_type_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    t = clean_category("type")
    return [
        ("is_luxury_type", member(t, S.LUXURY_TYPES)),
        ("is_utility_type", member(t, S.UTILITY_TYPES)),
        ("is_economy_type", member(t, S.ECONOMY_TYPES)),
        ("is_sports_type", member(t, S.SPORTS_TYPES)),
    ]


def condition_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    c = clean_category("condition")
    return [
        ("condition_numeric", _condition_score(spec)),
        ("is_excellent_condition", member(c, S.EXCELLENT_CONDITIONS)),
        ("is_poor_condition", member(c, S.POOR_CONDITIONS)),
        ("needs_work", member(c, S.NEEDS_WORK_CONDITIONS)),
    ]


def fuel_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    f = clean_category("fuel")
    return [
        ("is_electric", flag(f == "electric")),
        ("is_hybrid", flag(f == "hybrid")),
        ("is_diesel", flag(f == "diesel")),
        ("is_gas", flag(f == "gas")),
        ("is_alternative_fuel", member(f, S.ALTERNATIVE_FUELS)),
        ("is_premium_fuel", member(f, S.PREMIUM_FUELS)),
    ]


def transmission_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    x = clean_category("transmission")
    manual, auto = flag(x == "manual"), flag(x == "automatic")
    return [
        ("is_manual", manual),
        ("is_automatic", auto),
        ("is_other_transmission", 1.0 - manual - auto),
    ]


def title_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    s = clean_category("title_status")
    return [
        ("has_clean_title", flag(s == "clean")),
        ("has_lien", flag(s == "lien")),
        ("is_salvage", flag(s == "salvage")),
        ("title_issues", member(s, S.TITLE_ISSUES)),
    ]


def interaction_features(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    lux = member(clean_category("manufacturer"), S.LUXURY_BRANDS)
    age = _age(spec)
    return [
        ("luxury_age_interaction", lux * age),
        ("luxury_mileage_interaction", lux * _mileage_per_year(spec)),
        ("condition_age_interaction", _condition_score(spec) * age),
    ]


# Feature groups in output order.
FEATURE_GROUPS: list[tuple[str, Callable[[ListingSpec], list[Feature]]]] = [
    ("temporal", temporal_features),
    ("odometer", odometer_features),
    ("manufacturer", manufacturer_features),
    ("body_type", body_type_features),
    ("condition", condition_features),
    ("fuel", fuel_features),
    ("transmission", transmission_features),
    ("title", title_features),
    ("interactions", interaction_features),
]


def feature_columns(spec: ListingSpec = DEFAULT_SPEC) -> list[Feature]:
    out: list[Feature] = []
    for _, group in FEATURE_GROUPS:
        out.extend(group(spec))
    return out


# The 49 feature names, grouped, in output order (the registry must produce exactly these).
FEATURE_GROUP_NAMES: dict[str, tuple[str, ...]] = {
    "temporal": ("vehicle_age", "age_squared", "is_new", "is_old", "is_vintage",
                 "age_category_numeric", "decade", "is_2010s", "is_2000s"),
    "odometer": ("log_odometer", "sqrt_odometer", "mileage_category_numeric", "low_mileage",
                 "high_mileage", "very_high_mileage", "mileage_per_year", "low_mileage_for_age",
                 "high_mileage_for_age", "mileage_age_interaction"),
    "manufacturer": ("is_luxury", "is_reliable", "is_american", "is_european", "is_japanese",
                     "brand_tier_numeric"),
    "body_type": ("is_luxury_type", "is_utility_type", "is_economy_type", "is_sports_type"),
    "condition": ("condition_numeric", "is_excellent_condition", "is_poor_condition", "needs_work"),
    "fuel": ("is_electric", "is_hybrid", "is_diesel", "is_gas", "is_alternative_fuel",
             "is_premium_fuel"),
    "transmission": ("is_manual", "is_automatic", "is_other_transmission"),
    "title": ("has_clean_title", "has_lien", "is_salvage", "title_issues"),
    "interactions": ("luxury_age_interaction", "luxury_mileage_interaction",
                     "condition_age_interaction"),
}
FEATURE_NAMES: list[str] = [n for names in FEATURE_GROUP_NAMES.values() for n in names]


def group_features(df: DataFrame, group: str, spec: ListingSpec = DEFAULT_SPEC,
                   keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """One feature group as doubles, beside the ``keep`` columns."""
    fn = dict(FEATURE_GROUPS)[group]
    return df.select(*keep, *[c.cast("double").alias(n) for n, c in fn(spec)])


def build_features(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """All 49 features as doubles in registry order, beside the ``keep`` columns."""
    return df.select(*keep, *[c.cast("double").alias(n) for n, c in feature_columns(spec)])


def gold_frame(silver: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Gold rows: 49 features, ``price_tier`` and ``id`` (no price)."""
    feats = [c.cast("double").alias(n) for n, c in feature_columns(spec)]
    return silver.select(*feats, price_tier("price", spec).alias("price_tier"), F.col("id"))


def labelled_gold(silver: DataFrame, spec: ListingSpec = DEFAULT_SPEC,
                  keep_price: bool = False) -> DataFrame:
    """Gold rows with an integer ``label`` (and optionally ``price``) for modelling."""
    extra = [F.col("price")] if keep_price else []
    feats = [c.cast("double").alias(n) for n, c in feature_columns(spec)]
    return silver.select(F.col("id"), *feats, tier_label("price", spec).alias("label"), *extra)


def feature_manifest() -> list[tuple[str, str, int]]:
    """(group, feature, position) for every feature."""
    out, pos = [], 0
    for g, names in FEATURE_GROUP_NAMES.items():
        for n in names:
            pos += 1
            out.append((g, n, pos))
    return out
