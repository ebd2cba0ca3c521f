"""Quality gates, lineage, contracts, profiles and fact audits.

Every check is a Spark aggregate over all rows (no sampling): a rule is a
Column that is true on a failing row, and a contract is one ``agg`` of
``count_if`` over its rules plus a grouped count for uniqueness.  The
results are small DataFrames; ``enforce`` turns a failed result into an
exception before anything is published.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tierforge.spec import DEFAULT_SPEC, ListingSpec


class ContractViolation(RuntimeError):
    """Raised when a contract or lineage guard fails; nothing is published."""


# ---------------------------------------------------------------- gates


def has_year_odometer(spec: ListingSpec = DEFAULT_SPEC) -> Column:
    return F.col("year").isNotNull() & F.col("odometer").isNotNull()


def price_ok(spec: ListingSpec = DEFAULT_SPEC) -> Column:
    p = F.col("price")
    low = (p >= spec.price_min) if spec.price_min_inclusive else (p > spec.price_min)
    return F.coalesce(low & (p <= spec.price_max), F.lit(False))


def ranges_ok(spec: ListingSpec = DEFAULT_SPEC) -> Column:
    return F.coalesce(
        F.col("year").between(spec.year_min, spec.year_max)
        & F.col("odometer").between(spec.odometer_min, spec.odometer_max)
        & F.col(spec.partition_col).isNotNull(), F.lit(False))


def silver_condition(spec: ListingSpec = DEFAULT_SPEC) -> Column:
    return has_year_odometer(spec) & price_ok(spec) & ranges_ok(spec)


def silver_rows(raw: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Gate raw listings and drop the free-text and identity columns."""
    return raw.filter(silver_condition(spec)).select(*spec.silver_columns)


# The ordered stages of the layer build and the cumulative predicate each keeps.
def stage_predicates(spec: ListingSpec = DEFAULT_SPEC) -> list[tuple[str, Column]]:
    s1 = has_year_odometer(spec)
    s2 = s1 & price_ok(spec)
    s3 = s2 & ranges_ok(spec)
    return [("ingest_bronze", F.lit(True)), ("drop_null_year_odometer", s1),
            ("drop_invalid_price", s2), ("apply_quality_gates", s3), ("build_gold", s3)]


def lineage_funnel(raw: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows in, out and dropped per ordered stage, counted in one pass over the input."""
    stages = stage_predicates(spec)
    counts = raw.agg(*[F.count_if(p).alias(f"s{i}") for i, (_, p) in enumerate(stages)])
    return funnel_from_counts(counts, [n for n, _ in stages], spec)


def funnel_from_counts(counts: DataFrame, names: list[str], spec: ListingSpec = DEFAULT_SPEC,
                       first_in: Column | None = None) -> DataFrame:
    """Turn a one-row frame of per-stage ``rows_out`` columns s0..sN into funnel rows."""
    rows = []
    for i, name in enumerate(names):
        rin = (first_in if first_in is not None else F.col("s0")) if i == 0 else F.col(f"s{i - 1}")
        rows.append(F.struct(F.lit(name).alias("stage"), F.lit(i + 1).alias("ord"),
                             rin.cast("bigint").alias("rows_in"),
                             F.col(f"s{i}").cast("bigint").alias("rows_out")))
    out = counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    dropped = F.col("rows_in") - F.col("rows_out")
    return out.select(
        "stage", F.col("ord").cast("int").alias("ord"), "rows_in", "rows_out",
        dropped.alias("rows_dropped"),
        F.when(F.col("rows_in") == 0, F.lit(0.0))
         .otherwise(F.bround(100.0 * dropped / F.col("rows_in"), 4)).alias("drop_pct"),
        F.col("stage").isin(list(spec.whitelisted_stages)).alias("whitelisted"))


def lineage_violations(funnel: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Stages that break the guard: too large a drop when not whitelisted, or a count gap."""
    from pyspark.sql import Window
    w = Window.orderBy("ord")
    return (funnel
            .withColumn("prev_out", F.lag("rows_out").over(w))
            .filter(((F.col("rows_dropped") > spec.max_drop_fraction * F.col("rows_in"))
                     & ~F.col("whitelisted"))
                    | (F.col("prev_out").isNotNull() & (F.col("prev_out") != F.col("rows_in"))))
            .drop("prev_out"))


# ---------------------------------------------------------------- contracts


@dataclass(frozen=True)
class Rule:
    check: str
    column: str
    fails: Column  # true on a failing row


def raw_rules(spec: ListingSpec = DEFAULT_SPEC) -> list[Rule]:
    c = F.col
    return [
        Rule("id_not_null", "id", c("id").isNull()),
        Rule("price_min", "price", c("price") < 0),
        Rule("odometer_min", "odometer", c("odometer") < 0),
        Rule("year_range", "year", ~c("year").between(spec.year_min, spec.raw_year_max)),
        Rule("lat_range", "lat", ~c("lat").between(-90, 90)),
        Rule("long_range", "long", ~c("long").between(-180, 180)),
    ]


def silver_rules(spec: ListingSpec = DEFAULT_SPEC) -> list[Rule]:
    c = F.col
    p = c("price")
    low = (p < spec.price_min) if spec.price_min_inclusive else (p <= spec.price_min)
    return [
        Rule("id_not_null", "id", c("id").isNull()),
        Rule("price_not_null", "price", p.isNull()),
        Rule("year_not_null", "year", c("year").isNull()),
        Rule("odometer_not_null", "odometer", c("odometer").isNull()),
        Rule("state_not_null", spec.partition_col, c(spec.partition_col).isNull()),
        Rule("price_range", "price", low | (p > spec.price_max)),
        Rule("year_range", "year", ~c("year").between(spec.year_min, spec.year_max)),
        Rule("odometer_range", "odometer",
             ~c("odometer").between(spec.odometer_min, spec.odometer_max)),
    ]


def _fail(rule: Rule) -> Column:
    # A null comparison means the value is missing: it passes every range check.
    return F.coalesce(rule.fails, F.lit(False))


def duplicated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One-row frame: rows whose key value occurs more than once (null keys excluded)."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0))
                 .cast("bigint").alias("failures")))


def check_rules(df: DataFrame, rules: list[Rule], unique_key: str | None = "id") -> DataFrame:
    """(check, column, failures, passed) for every rule plus key uniqueness."""
    agg = df.agg(*[F.count_if(_fail(r)).alias(f"r{i}") for i, r in enumerate(rules)])
    long = agg.select(F.explode(F.array(*[
        F.struct(F.lit(r.check).alias("check"), F.lit(r.column).alias("column"),
                 F.col(f"r{i}").cast("bigint").alias("failures"))
        for i, r in enumerate(rules)])).alias("r")).select("r.*")
    if unique_key is not None:
        uniq = duplicated_key_rows(df, unique_key).select(
            F.lit(f"{unique_key}_unique").alias("check"), F.lit(unique_key).alias("column"),
            "failures")
        long = long.unionByName(uniq)
    return long.withColumn("passed", F.col("failures") == 0)


def schema_mismatches(schema: T.StructType, spec: ListingSpec = DEFAULT_SPEC) -> int:
    """Missing plus extra plus mistyped columns against the closed raw layout (any order)."""
    want = {c: t for c, t in spec.raw_columns}
    have = {f.name: f.dataType.simpleString() for f in schema.fields}
    missing = len(set(want) - set(have))
    extra = len(set(have) - set(want))
    mistyped = sum(1 for c in set(want) & set(have) if want[c] != have[c])
    return missing + extra + mistyped


def raw_contract(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """The closed raw contract: exact columns and types, unique ids, value ranges."""
    spark = df.sparkSession
    bad_cols = schema_mismatches(df.schema, spec)
    cols = spark.createDataFrame(
        [("columns", None, bad_cols)], "check string, column string, failures bigint")
    present = {f.name for f in df.schema.fields}
    typed = df.select(*[
        (F.col(c).cast("double") if t == "double" else F.col(c)).alias(c) if c in present
        else F.lit(None).cast(t).alias(c) for c, t in spec.raw_columns])
    typed = typed.select(*[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c)
                           if t == "double" else F.col(c) for c, t in spec.raw_columns])
    checks = check_rules(typed, raw_rules(spec), "id")
    return cols.withColumn("passed", F.col("failures") == 0).unionByName(checks)


def silver_contract(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Unique ids, required fields, values inside the gates; extra columns allowed."""
    return check_rules(df, silver_rules(spec), "id")


def enforce(result: DataFrame, what: str) -> None:
    """Raise ``ContractViolation`` when any check of a contract result failed."""
    bad = result.filter(~F.col("passed")).limit(20).collect()
    if bad:
        raise ContractViolation(f"{what} failed: " + "; ".join(
            f"{r['check']}({r['column']})={r['failures']}" for r in bad))


def violation_report(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC,
                     max_examples: int = 10, buckets: int = 64) -> DataFrame:
    """Failures per (column, check) of the silver checks, with the smallest example ids.

    Examples are taken with a bounded two-level top-k: the ten smallest ids per
    (column, check, hash bucket), then per (column, check), so no task ever
    holds all failing ids of a check.
    """
    from pyspark.sql import Window
    rules = silver_rules(spec)
    failing = F.filter(F.array(*[
        F.when(_fail(r), F.struct(F.lit(r.column).alias("column"), F.lit(r.check.split("_", 1)[1]
               if r.check.startswith(r.column + "_") else r.check).alias("check")))
        for r in rules]), lambda x: x.isNotNull())
    per_row = df.select("id", F.explode(failing).alias("f")).select("id", "f.column", "f.check")
    dup_ids = (df.where(F.col("id").isNotNull()).groupBy("id").count()
               .where(F.col("count") > 1)
               .select("id", F.lit("id").alias("column"), F.lit("unique").alias("check"),
                       F.col("count").alias("n")))
    fails = per_row.withColumn("n", F.lit(1).cast("bigint")).unionByName(dup_ids)
    counts = fails.groupBy("column", "check").agg(F.sum("n").cast("bigint").alias("failures"))
    ids = fails.where(F.col("id").isNotNull()).select("column", "check", "id").distinct()
    w1 = Window.partitionBy("column", "check", F.pmod(F.xxhash64("id"), F.lit(buckets))).orderBy("id")
    top = ids.withColumn("rn", F.row_number().over(w1)).where(F.col("rn") <= max_examples)
    ex = top.groupBy("column", "check").agg(
        F.slice(F.array_sort(F.collect_list("id")), 1, max_examples).alias("examples"))
    return (counts.join(ex, ["column", "check"], "left")
            .select("column", "check", "failures",
                    F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))


# ---------------------------------------------------------------- profiles and facts


def _pct(n: Column, d: Column, digits: int | None) -> Column:
    v = F.when(d == 0, F.lit(0.0)).otherwise(100.0 * n / d)
    return F.bround(v, digits) if digits is not None else v


def _long(df: DataFrame, pairs: list[tuple[str, Column]], key: str = "fact",
          value: str = "value") -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias(key), v.cast("double").alias(value)) for k, v in pairs]))
        .alias("r")).select("r.*")


def raw_profile(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows, columns, nulls and null percent per column, late years, largest price."""
    names = spec.column_names
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in names],
                 F.count_if(F.col("year") > 2021).alias("year_gt_2021"),
                 F.max("price").alias("price_max"))
    rows = F.col("rows")
    pairs = [("rows", rows), ("columns", F.lit(len(names)))]
    for c in names:
        pairs += [(f"{c}_null", F.col(f"n_{c}")), (f"{c}_null_pct", _pct(F.col(f"n_{c}"), rows, 2))]
    pairs += [("year_gt_2021", F.col("year_gt_2021")), ("price_max", F.col("price_max"))]
    return _long(agg, pairs)


def duplicate_counts(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Surplus rows equal outside the identity columns, and surplus ids; nothing removed."""
    payload = [c for c in spec.column_names if c not in spec.identity_columns]
    digest = F.sha2(F.to_json(F.struct(*payload)), 256)  # texts stay where they are; only digests are shuffled
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_distinct(digest).alias("d_rows"),
                  F.count_distinct(F.struct("id")).alias("d_ids")).select(
        F.col("rows").cast("bigint").alias("rows"),
        (F.col("rows") - F.col("d_rows")).cast("bigint").alias("surplus_rows"),
        (F.col("rows") - F.col("d_ids")).cast("bigint").alias("surplus_ids"))


POST_DROPNA_NULL_COLUMNS = ("size", "cylinders", "condition", "VIN", "paint_color")


def measured_facts(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC, duplicates: bool = True) -> DataFrame:
    """(fact, scope, observed) for the raw and post-dropna scopes, unrounded percentages.

    Counting ``duplicates`` shuffles a 256-bit hash of every row; without it one scan is enough.
    """
    content = F.sha2(F.to_json(F.struct(*[c for c in spec.column_names if c not in spec.identity_columns])), 256)
    distinct = [F.count_distinct(content).alias("d_rows"), F.count_distinct(F.struct("id")).alias("d_ids")]
    scope = has_year_odometer(spec)
    p, o = F.col("price"), F.col("odometer")
    agg = df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("county").isNull()).alias("county_null"),
        F.count_if(F.col("year").isNull()).alias("year_null"),
        F.count_if(o.isNull()).alias("odometer_null"),
        F.count_if(F.col("year") > 2021).alias("year_gt_2021"),
        F.max(p).alias("price_max"),
        F.count_if(scope).alias("s_rows"),
        *[F.count_if(scope & F.col(c).isNull()).alias(f"s_{c}_null")
          for c in POST_DROPNA_NULL_COLUMNS],
        F.count_if(scope & (p == 0)).alias("s_price_eq_0"),
        F.count_if(scope & (p > 100000)).alias("s_price_gt_100k"),
        F.count_if(scope & (o > 500000)).alias("s_odometer_gt_500k"),
        *(distinct if duplicates else [F.lit(None).cast("long").alias(c) for c in ("d_rows", "d_ids")]))
    both = agg.select("*", (F.col("rows") - F.col("d_rows")).alias("surplus_rows"),
                      (F.col("rows") - F.col("d_ids")).alias("surplus_ids"))
    raw = [("rows", F.col("rows")), ("columns", F.lit(len(spec.column_names))),
           ("county_null_pct", _pct(F.col("county_null"), F.col("rows"), None)),
           ("year_null", F.col("year_null")), ("odometer_null", F.col("odometer_null")),
           ("year_gt_2021", F.col("year_gt_2021")), ("price_max", F.col("price_max")),
           ("duplicates_excluding_identity", F.col("surplus_rows")),
           ("duplicate_ids", F.col("surplus_ids"))]
    srows = F.col("s_rows")
    post = [("rows", srows)] + [
        (f"{c}_null_pct", F.when(srows == 0, None).otherwise(100.0 * F.col(f"s_{c}_null") / srows))
        for c in POST_DROPNA_NULL_COLUMNS] + [
        ("price_eq_0", F.col("s_price_eq_0")), ("price_gt_100k", F.col("s_price_gt_100k")),
        ("odometer_gt_500k", F.col("s_odometer_gt_500k"))]
    items = [F.struct(F.lit(k).alias("fact"), F.lit("raw").alias("scope"),
                      v.cast("double").alias("observed")) for k, v in raw]
    items += [F.struct(F.lit(k).alias("fact"), F.lit("post_dropna").alias("scope"),
                       v.cast("double").alias("observed")) for k, v in post]
    return both.select(F.explode(F.array(*items)).alias("r")).select("r.*")


def fact_contract(measured: DataFrame, expected: DataFrame, pct_tolerance: float = 0.1) -> DataFrame:
    """Compare measured facts with expected ones: ``_pct`` within a tolerance, others exact."""
    j = expected.select("fact", "scope", F.col("expected").cast("double")).join(
        F.broadcast(measured.withColumn("_m", F.lit(True))), ["fact", "scope"], "left")
    obs, exp = F.col("observed"), F.col("expected")
    ok = F.when(F.col("fact").endswith("_pct"), F.abs(obs - exp) <= pct_tolerance).otherwise(obs == exp)
    return j.select("fact", "scope", obs.alias("observed"), exp.alias("expected"),
                    F.coalesce(ok, F.lit(False)).alias("passed"),
                    F.when(F.col("_m").isNull(), F.lit("not measured"))
                     .otherwise(F.lit(None).cast("string")).alias("note"))


def post_filter_profile(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Null rates and extremes re-measured on rows with both year and odometer."""
    m = measured_facts(df, spec, duplicates=False)
    return m.where(F.col("scope") == "post_dropna").select("fact", F.col("observed").alias("value"))


def row_loss_scenarios(df: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Survivors under alternative cleaning rules, all counted in one pass."""
    names = spec.column_names
    no_null = F.lit(True)
    for c in names:
        no_null = no_null & F.col(c).isNotNull()
    no_null_nc = F.lit(True)
    for c in names:
        if c != "county":
            no_null_nc = no_null_nc & F.col(c).isNotNull()
    pf = price_ok(spec)
    agg = df.agg(F.count_if(pf).alias("a"), F.count_if(no_null).alias("b"),
                 F.count_if(no_null_nc).alias("c"), F.count_if(no_null_nc & pf).alias("d"),
                 F.count_if(pf & no_null_nc).alias("e"))
    pairs = [("price_filter", "a"), ("dropna_all", "b"), ("dropna_no_county", "c"),
             ("dropna_no_county_then_price", "d"), ("price_then_dropna_no_county", "e")]
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("scenario"), F.col(v).cast("bigint").alias("survivors"))
        for k, v in pairs])).alias("r")).select("r.*")


# The sixteen load-diagnosis facts, their expectation (fact, scope) and tolerance.
AUDIT_FACTS: tuple[tuple[str, str, str, float], ...] = (
    ("rows", "rows", "raw", 0.0),
    ("columns", "columns", "raw", 0.0),
    ("county_null_pct", "county_null_pct", "raw", 0.1),
    ("size_null_pct", "size_null_pct", "post_dropna", 0.1),
    ("cylinders_null_pct", "cylinders_null_pct", "post_dropna", 0.1),
    ("condition_null_pct", "condition_null_pct", "post_dropna", 0.1),
    ("VIN_null_pct", "VIN_null_pct", "post_dropna", 0.1),
    ("paint_color_null_pct", "paint_color_null_pct", "post_dropna", 0.1),
    ("year_null", "year_null", "raw", 0.0),
    ("odometer_null", "odometer_null", "raw", 0.0),
    ("rows_after_year_odometer_dropna", "rows", "post_dropna", 0.0),
    ("price_eq_0", "price_eq_0", "post_dropna", 0.0),
    ("price_gt_100k", "price_gt_100k", "post_dropna", 0.0),
    ("price_max", "price_max", "raw", 0.0),
    ("year_gt_2021", "year_gt_2021", "raw", 0.0),
    ("odometer_gt_500k", "odometer_gt_500k", "post_dropna", 0.0),
)


def fact_audit(df: DataFrame, expected: DataFrame, spec: ListingSpec = DEFAULT_SPEC) -> DataFrame:
    """Sixteen named facts, each measured in its scope and compared with its own tolerance.

    Percentages are rounded half-even to 2 dp before the comparison, as a
    published brief quotes them.  A fact without an expectation is reported with
    ``passed`` null.
    """
    spark = df.sparkSession
    m = measured_facts(df, spec, duplicates=False)
    names = spark.createDataFrame(
        [(a, f, s, t, i + 1) for i, (a, f, s, t) in enumerate(AUDIT_FACTS)],
        "audit_fact string, fact string, scope string, tolerance double, ord int")
    j = (F.broadcast(names).join(m, ["fact", "scope"], "left")
         .join(expected.select("fact", "scope", F.col("expected").cast("double")),
               ["fact", "scope"], "left"))
    obs = F.when(F.col("fact").endswith("_pct"), F.bround("observed", 2)).otherwise(F.col("observed"))
    return j.select(F.col("audit_fact").alias("fact"), "scope", obs.alias("observed"), "expected",
                    "tolerance", (F.abs(obs - F.col("expected")) <= F.col("tolerance")).alias("passed"),
                    "ord").orderBy("ord").drop("ord")


def target_leak_screen(gold: DataFrame, features: list[str], label: str = "label",
                       threshold: float = 0.95) -> DataFrame:
    """Pearson r of each median-filled feature with the label; flag near-perfect or price names."""
    spark = gold.sparkSession
    from tierforge.operators.quantiles import exact_quantiles
    q = exact_quantiles(gold, features, [0.5])
    meds = {c: (None if q[c] is None else q[c][0]) for c in features}
    filled = gold.select(F.col(label).cast("double").alias("_y"),
                         *[F.coalesce(F.col(c), F.lit(meds[c])).alias(c) if meds[c] is not None
                           else F.col(c) for c in features])
    y = F.col("_y")
    stats = filled.agg(*[F.try_divide(F.covar_pop(c, y), F.stddev_pop(c) * F.stddev_pop(y)).alias(c)
                         for c in features])
    rows = stats.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.lit(i).alias("pos"), F.col(c).alias("r"))
        for i, c in enumerate(features)])).alias("x")).select("x.*")
    r = F.when(F.isnan("r"), None).otherwise(F.col("r"))
    return rows.select("feature", r.alias("r"),
                       (F.coalesce(F.abs(r) > threshold, F.lit(False))
                        | F.lower("feature").contains("price")).alias("flagged"))


def expected_facts(spark: SparkSession, folder: str) -> DataFrame:
    from tierforge.sources.tables import read_table
    return read_table(spark, folder, "fact_expectations").dropDuplicates(["fact", "scope"])
