"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a plain-SQL restatement of one job over views named after
the input tables (``listings``, ``tier_predictions``, ``fact_expectations``).
The test-suite runs both and compares them; the jobs themselves never use
this SQL.
"""

SILVER_CTE = """silver AS (
  SELECT * FROM listings
  WHERE year IS NOT NULL AND odometer IS NOT NULL AND price > 0 AND price <= 200000
    AND year BETWEEN 1900 AND 2022 AND odometer BETWEEN 0 AND 500000 AND state IS NOT NULL)"""

LAYER_ROW_COUNTS_SQL = f"""WITH {SILVER_CTE}
SELECT 'bronze' AS layer, count(*)::BIGINT AS rows FROM listings
UNION ALL SELECT 'silver', count(*)::BIGINT FROM silver"""

PRICE_SUMMARY_SQL = f"""WITH {SILVER_CTE}
SELECT 'bronze' AS layer, count(*)::BIGINT AS n, count(*) FILTER (WHERE price = 0)::BIGINT AS zero_price,
  round(avg(price), 2) AS mean_price, round(median(price), 2) AS median_price, max(price) AS max_price
FROM listings
UNION ALL
SELECT 'silver', count(*), count(*) FILTER (WHERE price = 0), round(avg(price), 2),
  round(median(price), 2), max(price) FROM silver"""

TIER_CASE = """CASE WHEN price IS NULL OR price <= 0 THEN NULL WHEN price <= 8000 THEN 0
  WHEN price <= 20000 THEN 1 WHEN price <= 40000 THEN 2 ELSE 3 END"""

TIER_DISTRIBUTION_SQL = f"""WITH {SILVER_CTE}, t AS (SELECT {TIER_CASE} AS label FROM silver)
SELECT ['Budget','Mid-Range','Premium','Luxury'][label + 1] AS tier, (label + 1)::INT AS ord,
  count(*)::BIGINT AS n, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM t GROUP BY label ORDER BY ord"""

MISSINGNESS_SQL = """WITH c AS (
  SELECT * FROM (VALUES ('county',0),('size',1),('cylinders',2),('condition',3),('VIN',4),
    ('paint_color',5),('drive',6),('type',7),('manufacturer',8),('year',9),('odometer',10)) v(col, pos)),
n AS (SELECT count(*) AS rows,
  count(*) FILTER (WHERE county IS NULL) AS county, count(*) FILTER (WHERE size IS NULL) AS size,
  count(*) FILTER (WHERE cylinders IS NULL) AS cylinders, count(*) FILTER (WHERE condition IS NULL) AS condition,
  count(*) FILTER (WHERE VIN IS NULL) AS VIN, count(*) FILTER (WHERE paint_color IS NULL) AS paint_color,
  count(*) FILTER (WHERE drive IS NULL) AS drive, count(*) FILTER (WHERE type IS NULL) AS type,
  count(*) FILTER (WHERE manufacturer IS NULL) AS manufacturer, count(*) FILTER (WHERE year IS NULL) AS year,
  count(*) FILTER (WHERE odometer IS NULL) AS odometer FROM listings),
l AS (SELECT c.col AS "column", c.pos, round(100.0 * CASE c.col WHEN 'county' THEN county WHEN 'size' THEN size
  WHEN 'cylinders' THEN cylinders WHEN 'condition' THEN condition WHEN 'VIN' THEN VIN
  WHEN 'paint_color' THEN paint_color WHEN 'drive' THEN drive WHEN 'type' THEN type
  WHEN 'manufacturer' THEN manufacturer WHEN 'year' THEN year ELSE odometer END / rows, 2) AS null_pct
  FROM c, n)
SELECT "column", null_pct, row_number() OVER (ORDER BY null_pct DESC, pos)::INT AS rank FROM l"""

PRICE_CORRELATIONS_SQL = f"""WITH {SILVER_CTE}
SELECT 'age' AS variable, round(CASE WHEN stddev_pop(2021 - year) = 0 OR stddev_pop(price) = 0 THEN NULL
  ELSE covar_pop(2021 - year, price) / (stddev_pop(2021 - year) * stddev_pop(price)) END, 4) AS r FROM silver
UNION ALL SELECT 'odometer', round(CASE WHEN stddev_pop(odometer) = 0 OR stddev_pop(price) = 0 THEN NULL
  ELSE covar_pop(odometer, price) / (stddev_pop(odometer) * stddev_pop(price)) END, 4) FROM silver
UNION ALL SELECT 'year', round(CASE WHEN stddev_pop(year) = 0 OR stddev_pop(price) = 0 THEN NULL
  ELSE covar_pop(year, price) / (stddev_pop(year) * stddev_pop(price)) END, 4) FROM silver"""

DEPRECIATION_CURVE_SQL = f"""WITH {SILVER_CTE}
SELECT greatest(2021 - year, 0)::DOUBLE AS age, count(*)::BIGINT AS n, round(median(price), 0) AS median_price
FROM silver WHERE year >= 1990 GROUP BY 1 HAVING count(*) > 200 ORDER BY 1"""

MILEAGE_BANDS_SQL = f"""WITH {SILVER_CTE}
SELECT CASE WHEN odometer <= 30000 THEN '1 <=30k' WHEN odometer <= 60000 THEN '2 30-60k'
  WHEN odometer <= 100000 THEN '3 60-100k' WHEN odometer <= 150000 THEN '4 100-150k' ELSE '5 >150k' END
  AS mileage_band, count(*)::BIGINT AS n, round(median(price), 0) AS median_price
FROM silver GROUP BY 1 ORDER BY 1"""

TOP_BRANDS_SQL = f"""WITH {SILVER_CTE}, b AS (
  SELECT lower(trim(manufacturer)) AS brand, count(*) AS n, median(price) AS m,
    count(*) FILTER (WHERE price > 40000) AS over FROM silver WHERE manufacturer IS NOT NULL
  GROUP BY 1 HAVING count(*) > 2000),
r AS (SELECT *, row_number() OVER (ORDER BY m DESC, brand) AS rank FROM b)
SELECT brand, n::BIGINT AS n, round(m, 0) AS median_price, round(100.0 * over / n, 1) AS pct_over_40k,
  rank::INT AS rank FROM r WHERE rank <= 15"""

TOP_STATES_SQL = f"""WITH {SILVER_CTE}, s AS (
  SELECT state, count(*) AS n, median(price) AS m FROM silver GROUP BY state),
r AS (SELECT *, row_number() OVER (ORDER BY n DESC, state) AS rank FROM s)
SELECT state, n::BIGINT AS n, round(m, 0) AS median_price, rank::INT AS rank FROM r WHERE rank <= 10"""

ATTACH_PRICE_SQL = """SELECT p.listing_id, l.price
FROM (SELECT DISTINCT listing_id FROM tier_predictions) p LEFT JOIN listings l ON l.id = p.listing_id"""

PRICE_TIER_SQL = f"""SELECT id, ['Budget','Mid-Range','Premium','Luxury'][({TIER_CASE}) + 1] AS price_tier,
  ({TIER_CASE})::INT AS label FROM listings"""

_RAW_COLUMNS = ["id", "url", "region", "region_url", "price", "year", "manufacturer", "model",
                "condition", "cylinders", "fuel", "odometer", "title_status", "transmission", "VIN",
                "drive", "size", "type", "paint_color", "image_url", "description", "county", "state",
                "lat", "long", "posting_date"]

RAW_PROFILE_SQL = "WITH a AS (SELECT count(*) AS rows, " + ", ".join(
    f'count(*) FILTER (WHERE "{c}" IS NULL) AS "n_{c}"' for c in _RAW_COLUMNS) + """,
  count(*) FILTER (WHERE year > 2021) AS year_gt_2021, max(price) AS price_max FROM listings)
SELECT 'rows' AS fact, rows::DOUBLE AS value FROM a UNION ALL SELECT 'columns', 26.0 FROM a
""" + "\n".join(
    f"UNION ALL SELECT '{c}_null', \"n_{c}\"::DOUBLE FROM a "
    f"UNION ALL SELECT '{c}_null_pct', CASE WHEN rows = 0 THEN 0.0 ELSE round_even(100.0 * \"n_{c}\" / rows, 2) END FROM a"
    for c in _RAW_COLUMNS) + """
UNION ALL SELECT 'year_gt_2021', year_gt_2021::DOUBLE FROM a UNION ALL SELECT 'price_max', price_max FROM a"""

_PAYLOAD = [c for c in _RAW_COLUMNS if c not in ("id", "url", "image_url")]

DUPLICATE_COUNTS_SQL = f"""SELECT (SELECT count(*) FROM listings)::BIGINT AS rows,
  ((SELECT count(*) FROM listings) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(f'"{c}"' for c in _PAYLOAD)} FROM listings)))::BIGINT AS surplus_rows,
  ((SELECT count(*) FROM listings) - (SELECT count(DISTINCT id) FROM listings))::BIGINT AS surplus_ids"""

ROW_LOSS_SCENARIOS_SQL = ("WITH f AS (SELECT coalesce(price > 0 AND price <= 200000, false) AS pf, "
                          + " AND ".join(f'"{c}" IS NOT NULL' for c in _RAW_COLUMNS) + " AS nn, "
                          + " AND ".join(f'"{c}" IS NOT NULL' for c in _RAW_COLUMNS if c != "county")
                          + """ AS nnc FROM listings)
SELECT 'price_filter' AS scenario, count(*) FILTER (WHERE pf)::BIGINT AS survivors FROM f
UNION ALL SELECT 'dropna_all', count(*) FILTER (WHERE nn) FROM f
UNION ALL SELECT 'dropna_no_county', count(*) FILTER (WHERE nnc) FROM f
UNION ALL SELECT 'dropna_no_county_then_price', count(*) FILTER (WHERE nnc AND pf) FROM f
UNION ALL SELECT 'price_then_dropna_no_county', count(*) FILTER (WHERE pf AND nnc) FROM f""")

_MEASURED_CTE = """m AS (
  SELECT 'rows' AS fact, 'raw' AS scope, count(*)::DOUBLE AS observed FROM listings
  UNION ALL SELECT 'columns', 'raw', 26.0
  UNION ALL SELECT 'county_null_pct', 'raw', 100.0 * count(*) FILTER (WHERE county IS NULL) / count(*) FROM listings
  UNION ALL SELECT 'year_null', 'raw', count(*) FILTER (WHERE year IS NULL) FROM listings
  UNION ALL SELECT 'odometer_null', 'raw', count(*) FILTER (WHERE odometer IS NULL) FROM listings
  UNION ALL SELECT 'year_gt_2021', 'raw', count(*) FILTER (WHERE year > 2021) FROM listings
  UNION ALL SELECT 'price_max', 'raw', max(price) FROM listings
  UNION ALL SELECT 'duplicates_excluding_identity', 'raw', surplus_rows FROM dup
  UNION ALL SELECT 'duplicate_ids', 'raw', surplus_ids FROM dup
  UNION ALL SELECT 'rows', 'post_dropna', count(*) FROM s
  UNION ALL SELECT 'size_null_pct', 'post_dropna', 100.0 * count(*) FILTER (WHERE size IS NULL) / count(*) FROM s
  UNION ALL SELECT 'cylinders_null_pct', 'post_dropna', 100.0 * count(*) FILTER (WHERE cylinders IS NULL) / count(*) FROM s
  UNION ALL SELECT 'condition_null_pct', 'post_dropna', 100.0 * count(*) FILTER (WHERE condition IS NULL) / count(*) FROM s
  UNION ALL SELECT 'VIN_null_pct', 'post_dropna', 100.0 * count(*) FILTER (WHERE VIN IS NULL) / count(*) FROM s
  UNION ALL SELECT 'paint_color_null_pct', 'post_dropna', 100.0 * count(*) FILTER (WHERE paint_color IS NULL) / count(*) FROM s
  UNION ALL SELECT 'price_eq_0', 'post_dropna', count(*) FILTER (WHERE price = 0) FROM s
  UNION ALL SELECT 'price_gt_100k', 'post_dropna', count(*) FILTER (WHERE price > 100000) FROM s
  UNION ALL SELECT 'odometer_gt_500k', 'post_dropna', count(*) FILTER (WHERE odometer > 500000) FROM s)"""

FACT_CONTRACT_SQL = f"""WITH dup AS ({DUPLICATE_COUNTS_SQL}),
s AS (SELECT * FROM listings WHERE year IS NOT NULL AND odometer IS NOT NULL), {_MEASURED_CTE},
e AS (SELECT DISTINCT fact, scope, expected FROM fact_expectations)
SELECT e.fact, e.scope, m.observed, e.expected,
  coalesce(CASE WHEN e.fact LIKE '%\\_pct' ESCAPE '\\' THEN abs(m.observed - e.expected) <= 0.1
    ELSE m.observed = e.expected END, false) AS passed,
  CASE WHEN m.fact IS NULL THEN 'not measured' END AS note
FROM e LEFT JOIN m ON m.fact = e.fact AND m.scope = e.scope"""

POST_FILTER_PROFILE_SQL = f"""WITH dup AS ({DUPLICATE_COUNTS_SQL}),
s AS (SELECT * FROM listings WHERE year IS NOT NULL AND odometer IS NOT NULL), {_MEASURED_CTE}
SELECT fact, observed AS value FROM m WHERE scope = 'post_dropna'"""

SILVER_CONTRACT_SQL = f"""WITH {SILVER_CTE}
SELECT 'id_not_null' AS "check", 'id' AS "column", count(*) FILTER (WHERE id IS NULL)::BIGINT AS failures FROM silver
UNION ALL SELECT 'price_not_null', 'price', count(*) FILTER (WHERE price IS NULL) FROM silver
UNION ALL SELECT 'year_not_null', 'year', count(*) FILTER (WHERE year IS NULL) FROM silver
UNION ALL SELECT 'odometer_not_null', 'odometer', count(*) FILTER (WHERE odometer IS NULL) FROM silver
UNION ALL SELECT 'state_not_null', 'state', count(*) FILTER (WHERE state IS NULL) FROM silver
UNION ALL SELECT 'price_range', 'price', count(*) FILTER (WHERE price <= 0 OR price > 200000) FROM silver
UNION ALL SELECT 'year_range', 'year', count(*) FILTER (WHERE year < 1900 OR year > 2022) FROM silver
UNION ALL SELECT 'odometer_range', 'odometer', count(*) FILTER (WHERE odometer < 0 OR odometer > 500000) FROM silver
UNION ALL SELECT 'id_unique', 'id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT id, count(*) AS n FROM silver WHERE id IS NOT NULL GROUP BY id)"""

RAW_CONTRACT_SQL = """SELECT 'columns' AS "check", NULL AS "column", 0::BIGINT AS failures
UNION ALL SELECT 'id_not_null', 'id', count(*) FILTER (WHERE id IS NULL) FROM listings
UNION ALL SELECT 'price_min', 'price', count(*) FILTER (WHERE price < 0) FROM listings
UNION ALL SELECT 'odometer_min', 'odometer', count(*) FILTER (WHERE odometer < 0) FROM listings
UNION ALL SELECT 'year_range', 'year', count(*) FILTER (WHERE year < 1900 OR year > 2023) FROM listings
UNION ALL SELECT 'lat_range', 'lat', count(*) FILTER (WHERE lat < -90 OR lat > 90) FROM listings
UNION ALL SELECT 'long_range', 'long', count(*) FILTER (WHERE long < -180 OR long > 180) FROM listings
UNION ALL SELECT 'id_unique', 'id', coalesce(sum(n) FILTER (WHERE n > 1), 0)
  FROM (SELECT id, count(*) AS n FROM listings WHERE id IS NOT NULL GROUP BY id)"""

VIOLATION_REPORT_SQL = """WITH f AS (
  SELECT id, 'id' AS "column", 'not_null' AS "check" FROM listings WHERE id IS NULL
  UNION ALL SELECT id, 'price', 'not_null' FROM listings WHERE price IS NULL
  UNION ALL SELECT id, 'year', 'not_null' FROM listings WHERE year IS NULL
  UNION ALL SELECT id, 'odometer', 'not_null' FROM listings WHERE odometer IS NULL
  UNION ALL SELECT id, 'state', 'not_null' FROM listings WHERE state IS NULL
  UNION ALL SELECT id, 'price', 'range' FROM listings WHERE price <= 0 OR price > 200000
  UNION ALL SELECT id, 'year', 'range' FROM listings WHERE year < 1900 OR year > 2022
  UNION ALL SELECT id, 'odometer', 'range' FROM listings WHERE odometer < 0 OR odometer > 500000
  UNION ALL SELECT l.id, 'id', 'unique' FROM listings l
    JOIN (SELECT id FROM listings GROUP BY id HAVING count(*) > 1) d ON l.id = d.id)
SELECT "column", "check", count(*)::BIGINT AS failures,
  list_sort(list(DISTINCT id) FILTER (WHERE id IS NOT NULL))[1:10] AS examples
FROM f GROUP BY 1, 2"""

_FEATURES_CTE = f"""{SILVER_CTE},
c AS (SELECT id, year, odometer, price, greatest(2021 - year, 0) AS age,
  lower(regexp_replace(manufacturer, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS m,
  lower(regexp_replace(type, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS t,
  lower(regexp_replace(condition, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS cond,
  lower(regexp_replace(fuel, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS f,
  lower(regexp_replace(transmission, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS x,
  lower(regexp_replace(title_status, '^[\\s\\pZ\\x{85}]+|[\\s\\pZ\\x{85}]+$', '', 'g')) AS s FROM silver),
g AS (SELECT *, odometer / (age + 1) AS mpy,
  coalesce(m IN ('acura','audi','bmw','cadillac','infiniti','jaguar','lexus','lincoln','mercedes-benz','porsche','tesla','volvo'), false)::INT::DOUBLE AS lux,
  CASE cond WHEN 'salvage' THEN 0 WHEN 'poor' THEN 1 WHEN 'fair' THEN 2 WHEN 'good' THEN 3 WHEN 'excellent' THEN 4
    WHEN 'like new' THEN 5 WHEN 'new' THEN 6 END::DOUBLE AS cn FROM c)"""


def _b(e: str) -> str:
    return f"coalesce({e}, false)::INT::DOUBLE"


FEATURES_TEMPORAL_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, age::DOUBLE AS vehicle_age, (age * age)::DOUBLE AS age_squared, {_b('age <= 3')} AS is_new,
  {_b('age >= 15')} AS is_old, {_b('age >= 25')} AS is_vintage,
  (1 + (age > 3)::INT + (age > 7)::INT + (age > 15)::INT + (age > 25)::INT)::DOUBLE AS age_category_numeric,
  (floor(year / 10) * 10)::DOUBLE AS decade, {_b('year BETWEEN 2010 AND 2019')} AS is_2010s,
  {_b('year BETWEEN 2000 AND 2009')} AS is_2000s FROM g"""

FEATURES_ODOMETER_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, ln(1 + odometer) AS log_odometer, sqrt(odometer) AS sqrt_odometer,
  (1 + (odometer > 30000)::INT + (odometer > 60000)::INT + (odometer > 100000)::INT
     + (odometer > 150000)::INT)::DOUBLE AS mileage_category_numeric,
  {_b('odometer <= 50000')} AS low_mileage, {_b('odometer >= 100000')} AS high_mileage,
  {_b('odometer >= 150000')} AS very_high_mileage, mpy AS mileage_per_year,
  {_b('mpy < 10000')} AS low_mileage_for_age, {_b('mpy > 15000')} AS high_mileage_for_age,
  odometer * age AS mileage_age_interaction FROM g"""

FEATURES_MANUFACTURER_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, lux AS is_luxury,
  {_b("m IN ('honda','hyundai','kia','mazda','nissan','subaru','toyota')")} AS is_reliable,
  {_b("m IN ('buick','chevrolet','chrysler','dodge','ford','gmc','jeep','pontiac')")} AS is_american,
  {_b("m IN ('alfa-romeo','audi','bmw','ferrari','jaguar','land rover','mercedes-benz','mini','porsche','volkswagen','volvo')")} AS is_european,
  {_b("m IN ('acura','honda','infiniti','lexus','mazda','nissan','subaru','toyota')")} AS is_japanese,
  CASE WHEN lux = 1 THEN 3.0 WHEN coalesce(m IN ('honda','hyundai','kia','mazda','nissan','subaru','toyota'), false)
    THEN 2.0 ELSE 1.0 END AS brand_tier_numeric FROM g"""

FEATURES_BODY_TYPE_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, {_b("t IN ('convertible','coupe','wagon')")} AS is_luxury_type,
  {_b("t IN ('pickup','suv','truck')")} AS is_utility_type,
  {_b("t IN ('hatchback','mini-van','sedan')")} AS is_economy_type,
  {_b("t IN ('convertible','coupe')")} AS is_sports_type FROM g"""

FEATURES_CONDITION_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, cn AS condition_numeric, {_b("cond IN ('excellent','like new','new')")} AS is_excellent_condition,
  {_b("cond IN ('poor','salvage')")} AS is_poor_condition,
  {_b("cond IN ('fair','poor','salvage')")} AS needs_work FROM g"""

FEATURES_FUEL_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, {_b("f = 'electric'")} AS is_electric, {_b("f = 'hybrid'")} AS is_hybrid,
  {_b("f = 'diesel'")} AS is_diesel, {_b("f = 'gas'")} AS is_gas,
  {_b("f IN ('electric','hybrid')")} AS is_alternative_fuel,
  {_b("f IN ('diesel','electric','hybrid')")} AS is_premium_fuel FROM g"""

FEATURES_TRANSMISSION_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, {_b("x = 'manual'")} AS is_manual, {_b("x = 'automatic'")} AS is_automatic,
  {_b("NOT coalesce(x IN ('manual','automatic'), false)")} AS is_other_transmission FROM g"""

FEATURES_TITLE_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, {_b("s = 'clean'")} AS has_clean_title, {_b("s = 'lien'")} AS has_lien,
  {_b("s = 'salvage'")} AS is_salvage, {_b("s IN ('lien','rebuilt','salvage')")} AS title_issues FROM g"""

FEATURES_INTERACTIONS_SQL = f"""WITH {_FEATURES_CTE}
SELECT id, lux * age AS luxury_age_interaction, lux * mpy AS luxury_mileage_interaction,
  cn * age AS condition_age_interaction FROM g"""

SCORED_CTE = f"""p AS (SELECT DISTINCT ON (run_id, model, listing_id) * FROM tier_predictions),
j AS (SELECT p.*, l.price, ({TIER_CASE})::INT AS label,
  CASE WHEN cum_probs IS NULL THEN NULL
    ELSE [1 - cum_probs[1], cum_probs[1] - cum_probs[2], cum_probs[2] - cum_probs[3], cum_probs[3]] END AS raw
  FROM p JOIN listings l ON l.id = p.listing_id),
k AS (SELECT *, list_transform(raw, lambda x: greatest(x, 0)) AS clipped FROM j),
sc AS (SELECT *, CASE WHEN cum_probs IS NULL THEN probabilities
    WHEN list_sum(clipped) = 0 THEN [0.25, 0.25, 0.25, 0.25]
    ELSE list_transform(clipped, lambda x: x / list_sum(clipped)) END AS probs FROM k),
scored AS (SELECT *, (list_position(probs, list_max(probs)) - 1)::INT AS prediction FROM sc
  WHERE probs IS NOT NULL AND label IS NOT NULL)"""

CONFUSION_MATRIX_SQL = f"""WITH {SCORED_CTE},
g AS (SELECT DISTINCT model, split FROM scored),
cells AS (SELECT model, split, l.label::INT AS label, q.prediction::INT AS prediction
  FROM g, range(4) l(label), range(4) q(prediction)),
c AS (SELECT model, split, label, prediction, count(*) AS n FROM scored GROUP BY ALL),
r AS (SELECT model, split, label, count(*) AS rows FROM scored GROUP BY ALL)
SELECT cells.model, cells.split, cells.label, cells.prediction, coalesce(c.n, 0)::BIGINT AS count,
  CASE WHEN coalesce(r.rows, 0) = 0 THEN 0.0 ELSE round_even(coalesce(c.n, 0) / r.rows, 4) END AS row_share
FROM cells LEFT JOIN c USING (model, split, label, prediction) LEFT JOIN r USING (model, split, label)"""

_PER_CLASS_CTE = f"""{SCORED_CTE},
g AS (SELECT DISTINCT model, split FROM scored),
cls AS (SELECT model, split, l.label::INT AS label FROM g, range(4) l(label)),
pc AS (SELECT cls.model, cls.split, cls.label,
  (SELECT count(*) FROM scored s WHERE s.model = cls.model AND s.split = cls.split AND s.label = cls.label) AS support,
  (SELECT count(*) FROM scored s WHERE s.model = cls.model AND s.split = cls.split AND s.prediction = cls.label) AS predicted,
  (SELECT count(*) FROM scored s WHERE s.model = cls.model AND s.split = cls.split AND s.label = cls.label
     AND s.prediction = cls.label) AS tp FROM cls),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
  CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall FROM pc),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)"""

PER_CLASS_METRICS_SQL = f"""WITH {_PER_CLASS_CTE}
SELECT model, split, label, precision, recall, f1, support::BIGINT AS support FROM f"""

CLASSIFICATION_SUMMARY_SQL = f"""WITH {_PER_CLASS_CTE},
s AS (SELECT model, split, sum(support)::BIGINT AS n, sum(tp) / sum(support) AS accuracy,
  avg(precision) FILTER (WHERE support + predicted > 0) AS macro_precision,
  avg(recall) FILTER (WHERE support + predicted > 0) AS macro_recall,
  avg(f1) FILTER (WHERE support + predicted > 0) AS macro_f1,
  sum(support * precision) / sum(support) AS weighted_precision,
  sum(support * recall) / sum(support) AS weighted_recall,
  sum(support * f1) / sum(support) AS weighted_f1 FROM f GROUP BY model, split)
SELECT *, max(accuracy) FILTER (WHERE split = 'train') OVER (PARTITION BY model) - accuracy AS train_gap FROM s"""

WEIGHTED_KAPPA_SQL = f"""WITH {SCORED_CTE},
n AS (SELECT model, split, count(*) AS n FROM scored GROUP BY ALL),
r AS (SELECT model, split, label AS i, count(*) AS ri FROM scored GROUP BY ALL),
c AS (SELECT model, split, prediction AS j, count(*) AS cj FROM scored GROUP BY ALL),
e AS (SELECT r.model, r.split, sum(abs(i - j) * ri * cj / n.n) AS el, sum((i - j) * (i - j) * ri * cj / n.n) AS eq
  FROM r JOIN c USING (model, split) JOIN n USING (model, split) GROUP BY ALL),
o AS (SELECT model, split, sum(abs(label - prediction)) AS ol, sum((label - prediction) * (label - prediction)) AS oq
  FROM scored GROUP BY ALL)
SELECT model, split, CASE WHEN el = 0 THEN NULL ELSE 1 - ol / el END AS linear_kappa,
  CASE WHEN eq = 0 THEN NULL ELSE 1 - oq / eq END AS quadratic_kappa FROM e JOIN o USING (model, split)"""

ORDINAL_DISTANCE_SQL = f"""WITH {SCORED_CTE}
SELECT model, split, count(*)::BIGINT AS n, avg((abs(label - prediction) <= 1)::INT) AS adjacent_accuracy,
  avg(abs(label - prediction)) AS tier_mae FROM scored GROUP BY ALL"""

MONOTONICITY_RATE_SQL = """WITH p AS (SELECT DISTINCT ON (run_id, model, listing_id) * FROM tier_predictions
  WHERE cum_probs IS NOT NULL),
v AS (SELECT model, (1 - cum_probs[1] < 0 OR cum_probs[1] - cum_probs[2] < 0 OR cum_probs[2] - cum_probs[3] < 0
  OR cum_probs[3] < 0) AS bad FROM p)
SELECT model, count(*)::BIGINT AS rows, count(*) FILTER (WHERE bad)::BIGINT AS violations,
  count(*) FILTER (WHERE bad) / count(*) AS rate FROM v GROUP BY model"""

ORDINAL_PROBABILITIES_SQL = """WITH p AS (SELECT DISTINCT ON (run_id, model, listing_id) * FROM tier_predictions
  WHERE cum_probs IS NOT NULL),
r AS (SELECT *, [1 - cum_probs[1], cum_probs[1] - cum_probs[2], cum_probs[2] - cum_probs[3], cum_probs[3]] AS raw
  FROM p),
k AS (SELECT *, list_transform(raw, lambda x: greatest(x, 0)) AS clipped FROM r),
c AS (SELECT *, CASE WHEN list_sum(clipped) = 0 THEN [0.25, 0.25, 0.25, 0.25]
  ELSE list_transform(clipped, lambda x: x / list_sum(clipped)) END AS probs FROM k)
SELECT run_id, model, listing_id, split, probs AS probabilities,
  (list_position(probs, list_max(probs)) - 1)::INT AS prediction, list_min(raw) < 0 AS violation FROM c"""

AUC_OVR_SQL = f"""WITH {SCORED_CTE},
e AS (SELECT model, split, label, unnest(range(4)) AS cls, unnest(probs) AS score FROM scored),
pairs AS (SELECT p.model, p.split, p.cls,
  sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0 END) AS u
  FROM e p JOIN e q ON p.model = q.model AND p.split = q.split AND p.cls = q.cls
  WHERE p.label = p.cls AND q.label <> q.cls GROUP BY ALL),
pn AS (SELECT model, split, cls, count(*) FILTER (WHERE label = cls) AS P,
  count(*) FILTER (WHERE label <> cls) AS N FROM e GROUP BY ALL),
a AS (SELECT pn.model, pn.split, pn.cls, P, coalesce(u, 0) / (P * N) AS auc FROM pn
  LEFT JOIN pairs USING (model, split, cls) WHERE P > 0 AND N > 0)
SELECT g.model, g.split, avg(auc) AS macro_auc, sum(auc * P) / sum(P) AS weighted_auc
FROM (SELECT DISTINCT model, split FROM scored) g LEFT JOIN a USING (model, split) GROUP BY ALL"""

AVERAGE_PRECISION_SQL = f"""WITH {SCORED_CTE},
e AS (SELECT model, split, label, unnest(range(4)) AS cls, unnest(probs) AS score FROM scored),
t AS (SELECT model, split, cls, score, count(*) FILTER (WHERE label = cls) AS pos,
  count(*) FILTER (WHERE label <> cls) AS neg FROM e GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER (PARTITION BY model, split, cls) AS P
  FROM t WINDOW w AS (PARTITION BY model, split, cls ORDER BY score DESC ROWS UNBOUNDED PRECEDING)),
a AS (SELECT model, split, cls, max(P) AS P, sum(pos * tp / (tp + fp)) / max(P) AS ap FROM c
  GROUP BY ALL HAVING max(P) > 0)
SELECT g.model, g.split, avg(ap) AS macro_ap, sum(ap * P) / sum(P) AS weighted_ap
FROM (SELECT DISTINCT model, split FROM scored) g LEFT JOIN a USING (model, split) GROUP BY ALL"""

_BASELINE_CTE = f"""ids AS (SELECT DISTINCT listing_id, split FROM tier_predictions),
lab AS (SELECT ids.*, ({TIER_CASE})::INT AS label FROM ids JOIN listings l ON l.id = ids.listing_id),
maj AS (SELECT label AS majority FROM lab WHERE split = 'train' GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
t AS (SELECT label, majority AS prediction FROM lab, maj WHERE split = 'test'),
cnt AS (SELECT count(*) AS n FROM t),
pcl AS (SELECT l.label::INT AS label,
  (SELECT count(*) FROM t WHERE t.label = l.label) AS support,
  (SELECT count(*) FROM t WHERE t.prediction = l.label) AS predicted,
  (SELECT count(*) FROM t WHERE t.label = l.label AND t.prediction = l.label) AS tp FROM range(4) l(label)),
pm AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS pr,
  CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS rc FROM pcl),
pf AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM pm),
eq AS (SELECT sum((r.label - c.label) * (r.label - c.label) * r.support * c.predicted / (SELECT n FROM cnt)) AS e
  FROM pcl r, pcl c),
oq AS (SELECT sum((label - prediction) * (label - prediction)) AS o FROM t),
base AS (SELECT (SELECT majority FROM maj)::INT AS majority, (SELECT n FROM cnt)::BIGINT AS n,
  (SELECT sum(tp) FROM pcl) / (SELECT n FROM cnt) AS accuracy,
  (SELECT avg(f1) FILTER (WHERE support + predicted > 0) FROM pf) AS macro_f1,
  CASE WHEN (SELECT e FROM eq) = 0 THEN NULL ELSE 1 - (SELECT o FROM oq) / (SELECT e FROM eq) END AS quadratic_kappa,
  (SELECT avg((abs(label - prediction) <= 1)::INT) FROM t) AS adjacent_accuracy,
  (SELECT avg(abs(label - prediction)) FROM t) AS tier_mae)"""

MAJORITY_BASELINE_SQL = f"""WITH {_BASELINE_CTE} SELECT * FROM base"""


BOUNDARY_ANALYSIS_SQL = f"""WITH {SCORED_CTE},
t AS (SELECT model, label, prediction, price,
  CASE WHEN abs(price - 8000) <= abs(price - 20000) AND abs(price - 8000) <= abs(price - 40000) THEN 8000
       WHEN abs(price - 20000) <= abs(price - 40000) THEN 20000 ELSE 40000 END AS edge
  FROM scored WHERE split = 'test'),
d AS (SELECT model, abs(price - edge) / edge AS d, label <> prediction AS wrong FROM t),
m AS (SELECT model, median(d) FILTER (WHERE NOT wrong) AS median_d_right,
  median(d) FILTER (WHERE wrong) AS median_d_wrong,
  CASE WHEN count(*) FILTER (WHERE wrong) = 0 THEN NULL
    ELSE (count(*) FILTER (WHERE wrong AND d <= 0.10))::DOUBLE / count(*) FILTER (WHERE wrong) END
    AS share_errors_within_10
  FROM d GROUP BY model),
b AS (SELECT model, band, avg(wrong::DOUBLE) FILTER (WHERE d <= band) AS error_in,
  avg(wrong::DOUBLE) FILTER (WHERE d > band) AS error_out,
  count(*) FILTER (WHERE d <= band) AS n_in, count(*) FILTER (WHERE d > band) AS n_out
  FROM d, (VALUES (0.05), (0.10), (0.20)) v(band) GROUP BY model, band)
SELECT b.model, b.band::DOUBLE AS band, error_in, error_out, median_d_right, median_d_wrong, share_errors_within_10
FROM b JOIN m USING (model) WHERE n_in > 0 AND n_out > 0"""


ERROR_PROFILE_SQL = f"""WITH {SCORED_CTE},
g AS (SELECT model, split, count(*) AS n, count(*) FILTER (WHERE label <> prediction) AS e FROM scored GROUP BY ALL),
c AS (SELECT model, split, label, prediction, count(*) AS cnt FROM scored WHERE label <> prediction GROUP BY ALL),
top AS (SELECT model, split, list(struct_pack(label := label::INT, prediction := prediction::INT, "count" := cnt::BIGINT)
    ORDER BY cnt DESC, label, prediction)[1:5] AS top_confusions FROM c GROUP BY ALL),
dc AS (SELECT model, split, abs(label - prediction)::BIGINT AS distance, count(*) AS cnt FROM scored
  WHERE label <> prediction GROUP BY ALL)
SELECT g.model, g.split, d.distance::INT AS distance, coalesce(dc.cnt, 0)::BIGINT AS count,
  CASE WHEN g.e = 0 THEN 0.0 ELSE coalesce(dc.cnt, 0) / g.e END AS share_errors,
  coalesce(dc.cnt, 0) / g.n AS share_all, g.e / g.n AS error_rate,
  coalesce(top.top_confusions, []) AS top_confusions
FROM g CROSS JOIN range(1, 4) d(distance) LEFT JOIN dc ON dc.model = g.model AND dc.split = g.split
  AND dc.distance = d.distance LEFT JOIN top ON top.model = g.model AND top.split = g.split"""


UNIQUE_VEHICLES_SQL = f"""WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(upper(trim(VIN, E' \\t\\n\\r')), '[A-Z0-9]{{17}}') THEN upper(trim(VIN, E' \\t\\n\\r'))
    ELSE sha256(to_json(({', '.join(c for c in _PAYLOAD if c != 'VIN')}))::VARCHAR) END AS key,
    CASE WHEN price > 0 AND price <= 200000 AND regexp_full_match(posting_date, '\\d{{4}}-\\d\\d-\\d\\dT\\d\\d:\\d\\d:\\d\\d[+-]\\d{{4}}')
      THEN try_strptime(posting_date, '%Y-%m-%dT%H:%M:%S%z') END AS posted
  FROM listings)
SELECT min(id) AS vehicle_id, count(*)::BIGINT AS listings, count(DISTINCT region_url)::BIGINT AS regions,
  arg_min(price, row(posted, id)) FILTER (WHERE posted IS NOT NULL) AS first_price,
  arg_max(price, row(posted, id)) FILTER (WHERE posted IS NOT NULL) AS last_price
FROM v GROUP BY key"""

_SEGMENT = "nullif(regexp_replace(lower({c}), '^\\s+|\\s+$', '', 'g'), '')"

SEGMENT_ERRORS_SQL = (f"WITH {SCORED_CTE}, t AS (SELECT s.model, s.prediction - s.label AS miss, l.* FROM scored s "
                      "JOIN listings l ON l.id = s.listing_id WHERE s.split = 'test'), m AS (SELECT model, avg((miss <> 0)::INT) AS e FROM t GROUP BY ALL), a AS ("
                      + " UNION ALL ".join(f"SELECT model, '{c}' AS attribute, {_SEGMENT.format(c=c)} AS value, miss FROM t"
                                           for c in ("manufacturer", "type", "condition", "fuel", "transmission", "title_status", "state"))
                      + """) SELECT a.model, attribute, value, count(*)::BIGINT AS n, avg((miss <> 0)::INT) AS error_rate,
  avg((abs(miss) >= 2)::INT) AS far_rate, avg(miss) AS bias, any_value(m.e) AS model_error_rate FROM a JOIN m USING (model) GROUP BY ALL""")

CONFIDENCE_ROUTING_SQL = f"""WITH {SCORED_CTE},
t AS (SELECT model, label, prediction, round(list_max(probs), 6) AS c FROM scored WHERE split = 'test')
SELECT model, p::INT AS threshold_pct, count(*)::BIGINT AS n, count(*) FILTER (WHERE c >= p / 100)::BIGINT AS accepted,
  count(*) FILTER (WHERE c >= p / 100) / count(*) AS coverage, avg((label = prediction)::INT) FILTER (WHERE c >= p / 100) AS accuracy,
  count(*) FILTER (WHERE c >= p / 100 AND abs(prediction - label) >= 2)::BIGINT AS far_errors, avg((c * 1000000)::BIGINT) FILTER (WHERE c >= p / 100) / 1000000 AS mean_confidence
FROM t CROSS JOIN range(25, 100, 5) r(p) GROUP BY model, p"""

_OF_VEHICLE = ("year", "manufacturer", "model", "cylinders", "fuel", "transmission", "drive", "size", "type", "paint_color")
_GAPS = sorted((*_OF_VEHICLE, "state"))
_AGREED = "CASE WHEN min(known_{c}) = max(known_{c}) THEN min(known_{c}) END AS agreed_{c}"

RECOVER_LISTINGS_SQL = f"""WITH l AS (SELECT *, upper(trim(VIN, E' \\t\\n\\r')) AS vehicle, nullif(year, 'nan') AS known_year,
  {', '.join(f"{_SEGMENT.format(c=c)} AS known_{c}" for c in _GAPS if c != 'year')} FROM listings),
v AS (SELECT vehicle, {', '.join(_AGREED.format(c=c) for c in _OF_VEHICLE)}
  FROM l WHERE regexp_full_match(vehicle, '[A-Z0-9]{{17}}') GROUP BY vehicle),
s AS (SELECT region_url, {_AGREED.format(c='state')} FROM l WHERE trim(region_url) <> '' GROUP BY region_url),
f AS (SELECT id, price, odometer,
  {', '.join(f"CASE WHEN known_{c} IS NULL THEN coalesce(agreed_{c}, {c}) ELSE {c} END AS {c}" for c in _GAPS)},
  list_filter([{', '.join(f"CASE WHEN known_{c} IS NULL AND agreed_{c} IS NOT NULL THEN '{c}' END" for c in _GAPS)}], lambda x: x IS NOT NULL) AS filled
  FROM l LEFT JOIN v USING (vehicle) LEFT JOIN s USING (region_url))
SELECT id, {', '.join(_GAPS)}, filled,
  coalesce(price > 0 AND price <= 200000 AND year BETWEEN 1900 AND 2022 AND odometer BETWEEN 0 AND 500000 AND state IS NOT NULL, false) AS clean
FROM f"""
