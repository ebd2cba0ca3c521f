"""The listing preset: schema, quality gates, price tiers and vocabularies.

Every operator takes its column names and thresholds from a ``ListingSpec``;
the default instance describes the used-vehicle listing data.  The values
that define the data model (column order, tier edges, brand groups) are kept
here, together, so the same operators can run on another preset.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw listing layout, in file order: (column, type).  Five doubles, the rest strings.
RAW_COLUMNS: tuple[tuple[str, str], ...] = (
    ("id", "string"), ("url", "string"), ("region", "string"), ("region_url", "string"),
    ("price", "double"), ("year", "double"), ("manufacturer", "string"), ("model", "string"),
    ("condition", "string"), ("cylinders", "string"), ("fuel", "string"), ("odometer", "double"),
    ("title_status", "string"), ("transmission", "string"), ("VIN", "string"), ("drive", "string"),
    ("size", "string"), ("type", "string"), ("paint_color", "string"), ("image_url", "string"),
    ("description", "string"), ("county", "string"), ("state", "string"), ("lat", "double"),
    ("long", "double"), ("posting_date", "string"),
)

# Columns silver drops: free text and identity columns.
SILVER_DROP = ("county", "description", "url", "image_url", "VIN")

# Columns that identify a posting rather than describe the vehicle (for duplicate checks).
IDENTITY_COLUMNS = ("id", "url", "image_url")

# Tokens a CSV export uses for a missing value (the pandas default NA set).
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Ordered price tiers and their upper-inclusive price edges.
TIERS = ("Budget", "Mid-Range", "Premium", "Luxury")
TIER_EDGES = (8000.0, 20000.0, 40000.0)

# Brand groups (overlapping), body styles, condition scale, fuel and title vocabularies.
LUXURY_BRANDS = ("acura", "audi", "bmw", "cadillac", "infiniti", "jaguar", "lexus", "lincoln",
                 "mercedes-benz", "porsche", "tesla", "volvo")
RELIABLE_BRANDS = ("honda", "hyundai", "kia", "mazda", "nissan", "subaru", "toyota")
AMERICAN_BRANDS = ("buick", "chevrolet", "chrysler", "dodge", "ford", "gmc", "jeep", "pontiac")
EUROPEAN_BRANDS = ("alfa-romeo", "audi", "bmw", "ferrari", "jaguar", "land rover",
                   "mercedes-benz", "mini", "porsche", "volkswagen", "volvo")
JAPANESE_BRANDS = ("acura", "honda", "infiniti", "lexus", "mazda", "nissan", "subaru", "toyota")
LUXURY_TYPES = ("convertible", "coupe", "wagon")
UTILITY_TYPES = ("pickup", "suv", "truck")
ECONOMY_TYPES = ("hatchback", "mini-van", "sedan")
SPORTS_TYPES = ("convertible", "coupe")
CONDITION_SCORES = (("salvage", 0), ("poor", 1), ("fair", 2), ("good", 3),
                    ("excellent", 4), ("like new", 5), ("new", 6))
EXCELLENT_CONDITIONS = ("excellent", "like new", "new")
POOR_CONDITIONS = ("poor", "salvage")
NEEDS_WORK_CONDITIONS = ("fair", "poor", "salvage")
ALTERNATIVE_FUELS = ("electric", "hybrid")
PREMIUM_FUELS = ("diesel", "electric", "hybrid")
TITLE_ISSUES = ("lien", "rebuilt", "salvage")


@dataclass(frozen=True)
class ListingSpec:
    """Schema, gates and feature thresholds for one listing data set."""

    raw_columns: tuple[tuple[str, str], ...] = RAW_COLUMNS
    silver_drop: tuple[str, ...] = SILVER_DROP
    identity_columns: tuple[str, ...] = IDENTITY_COLUMNS
    id_col: str = "id"
    partition_col: str = "state"
    # Quality gates: price in (price_min, price_max]; closed ranges for year and odometer.
    price_min: float = 0.0
    price_min_inclusive: bool = False
    price_max: float = 200000.0
    year_min: float = 1900.0
    year_max: float = 2022.0
    odometer_min: float = 0.0
    odometer_max: float = 500000.0
    # Raw contract ranges (looser than the gates).
    raw_year_max: float = 2023.0
    # Feature settings.
    reference_year: float = 2021.0
    age_edges: tuple[float, ...] = (3.0, 7.0, 15.0, 25.0)
    mileage_edges: tuple[float, ...] = (30000.0, 60000.0, 100000.0, 150000.0)
    tiers: tuple[str, ...] = TIERS
    tier_edges: tuple[float, ...] = TIER_EDGES
    max_drop_fraction: float = 0.25
    whitelisted_stages: tuple[str, ...] = ("drop_invalid_price",)
    na_tokens: tuple[str, ...] = NA_TOKENS
    extra: dict = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.raw_columns]

    @property
    def double_columns(self) -> list[str]:
        return [c for c, t in self.raw_columns if t == "double"]

    @property
    def silver_columns(self) -> list[str]:
        return [c for c in self.column_names if c not in self.silver_drop]

    def raw_schema(self) -> T.StructType:
        kinds = {"string": T.StringType(), "double": T.DoubleType()}
        return T.StructType([T.StructField(c, kinds[t], True) for c, t in self.raw_columns])

    def settings_key(self) -> str:
        """A stable text of every setting, for cache keys of derived layers."""
        return repr(sorted((k, repr(v)) for k, v in self.__dict__.items()))


DEFAULT_SPEC = ListingSpec()
