"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can
state.  The raw tables are expected as views under their own names.  Tests
run these statements and compare their rows with the Spark jobs.
"""

# Text helpers shared by the statements below.
_STRIP = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_DECIMAL = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _number(x: str, default: str = "NULL") -> str:
    t = _strip(x)
    return f"COALESCE(CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN TRY_CAST({t} AS DOUBLE) END, {default})"


def _pad(x: str) -> str:
    return f"CASE WHEN length({x}) < 8 THEN lpad({x}, 8, '0') ELSE {x} END"


_UOM_TAIL = _strip("regexp_extract(size, '(?s)[A-Za-z].*', 0)")

STANDARD_OBSERVATIONS_CTE = f"""
std AS (
  SELECT product_id, upc, brand, description, category,
    {_pad('location_id')} AS location_id,
    {_number('regular_price', '0.0')} AS regular_price,
    {_number('promo_price', '0.0')} AS promo_price,
    stock_level, size, sold_by, date_retrieved, ingest_seq,
    CASE WHEN contains(lower(description), 'egg') THEN 'Egg'
         WHEN contains(lower(description), 'bread') THEN 'Bread' ELSE 'Other' END AS product_category,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(size, '[0-9.]+', 0), '') AS DOUBLE), -1.0) AS quantity,
    CASE WHEN size IS NULL OR {_strip('size')} = '' THEN NULL
         WHEN {_UOM_TAIL} = '' THEN 'unit' ELSE {_UOM_TAIL} END AS uom
  FROM price_observations
),
active AS (
  SELECT *,
    CASE WHEN quantity = 0 THEN NULL ELSE regular_price / quantity END AS price_per_unit,
    CASE WHEN quantity = 0 THEN NULL ELSE promo_price / quantity END AS promo_price_per_unit
  FROM std
  WHERE NOT (lower(stock_level) IS NOT DISTINCT FROM 'unknown' AND regular_price = 0 AND promo_price = 0)
),
clean AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, location_id, date_retrieved ORDER BY ingest_seq) AS rn
    FROM active) WHERE rn = 1
)"""

CLEAN_COLUMNS_SQL = (
    "product_id, upc, brand, description, category, location_id, regular_price, promo_price, "
    "stock_level, size, sold_by, date_retrieved, ingest_seq, product_category, quantity, uom, "
    "price_per_unit, promo_price_per_unit"
)

CLEAN_OBSERVATIONS_SQL = f"WITH {STANDARD_OBSERVATIONS_CTE}\nSELECT {CLEAN_COLUMNS_SQL} FROM clean"

PRODUCT_STATS_CTE = """
pstats AS (
  SELECT product_id, location_id, quantity, uom, brand, product_category, description,
    max(date_retrieved) AS most_recent_date,
    COALESCE(arg_max(price_per_unit, ingest_seq), 0.0) AS most_recent_price,
    avg(price_per_unit) AS avg_price,
    COALESCE(avg(CASE WHEN promo_price_per_unit > 0 THEN promo_price_per_unit END), 0.0) AS promo_price_avg,
    COALESCE(stddev_samp(price_per_unit), 0.0) AS price_volatility,
    CAST(count(*) FILTER (WHERE promo_price > 0) AS BIGINT) AS promo_observations,
    CAST(count(date_retrieved) AS BIGINT) AS total_observations,
    round_even(COALESCE(CAST(count(*) FILTER (WHERE promo_price > 0) AS DOUBLE)
      / NULLIF(count(date_retrieved), 0), 0.0) * 100, 0) / 100 AS promo_frequency
  FROM clean
  WHERE product_id IS NOT NULL AND location_id IS NOT NULL AND quantity IS NOT NULL AND uom IS NOT NULL
    AND brand IS NOT NULL AND product_category IS NOT NULL AND description IS NOT NULL
  GROUP BY ALL
)"""

PRODUCT_STATS_SQL = f"WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE}\nSELECT * FROM pstats"

STORE_SUMMARY_CTE = """
ssum AS (
  SELECT location_id, product_category, uom,
    CAST(count(*) AS BIGINT) AS product_count,
    max(total_observations) AS stock_observations,
    avg(avg_price) AS avg_price, min(avg_price) AS min_price, max(avg_price) AS max_price,
    quantile_cont(avg_price, 0.5) AS median_price,
    avg(price_volatility) AS price_volatility, avg(promo_frequency) AS promo_frequency
  FROM pstats GROUP BY ALL
)"""

STORE_SUMMARY_SQL = f"WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},{STORE_SUMMARY_CTE}\nSELECT * FROM ssum"

GEOCODED_STORES_CTE = f"""
dstores AS (
  SELECT location_id,
    min((store_name, store_number, chain_name, division_number, address, city, state, zip_code))
      FILTER (WHERE nulls = min_nulls) AS s
  FROM (
    SELECT *, min(nulls) OVER (PARTITION BY location_id) AS min_nulls FROM (
      SELECT {_pad('location_id')} AS location_id, * EXCLUDE (location_id),
        (store_name IS NULL)::INT + (store_number IS NULL)::INT + (chain_name IS NULL)::INT
        + (division_number IS NULL)::INT + (address IS NULL)::INT + (city IS NULL)::INT
        + (state IS NULL)::INT + (zip_code IS NULL)::INT AS nulls
      FROM stores))
  GROUP BY location_id
),
geo AS (
  SELECT full_address,
    results[1].geometry.location.lat AS latitude,
    results[1].geometry.location.lng AS longitude,
    list_filter(results[1].address_components, lambda c: list_contains(c.types, 'postal_code'))[1].long_name AS zip_code
  FROM geocodes
),
gstores AS (
  SELECT d.location_id, d.s[1] AS store_name, d.s[2] AS store_number, d.s[3] AS chain_name,
    d.s[4] AS division_number, d.s[5] AS address, d.s[6] AS city, d.s[7] AS state,
    g.zip_code,
    concat_ws(', ', COALESCE(d.s[5], 'nan'), COALESCE(d.s[6], 'nan'), COALESCE(d.s[7], 'nan'), 'USA') AS full_address,
    g.latitude, g.longitude
  FROM dstores d
  LEFT JOIN geo g
    ON g.full_address = concat_ws(', ', COALESCE(d.s[5], 'nan'), COALESCE(d.s[6], 'nan'), COALESCE(d.s[7], 'nan'), 'USA')
)"""

GEOCODE_STORES_SQL = f"WITH {GEOCODED_STORES_CTE}\nSELECT * FROM gstores"

ZIP_PRICES_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},{STORE_SUMMARY_CTE},{GEOCODED_STORES_CTE}
SELECT g.zip_code, s.product_category,
  avg(s.avg_price) AS avg_price, min(s.min_price) AS min_price, max(s.max_price) AS max_price,
  avg(s.median_price) AS median_price, avg(s.price_volatility) AS price_volatility,
  avg(s.promo_frequency) AS promo_frequency, avg(s.product_count) AS avg_product_count
FROM ssum s JOIN gstores g ON s.location_id = g.location_id
WHERE g.zip_code IS NOT NULL
GROUP BY ALL"""

_CENSUS = [
    ("b01003_001e", "total_population"), ("b19013_001e", "median_household_income"),
    ("b17001_002e", "poverty_count"), ("b22010_002e", "snap_households"),
    ("b02001_002e", "white_population"), ("b02001_003e", "black_population"),
    ("b02001_004e", "american_indian_population"), ("b02001_005e", "asian_population"),
    ("b02001_006e", "pacific_islander_population"), ("b02001_007e", "other_race_population"),
    ("b02001_008e", "two_or_more_races_population"), ("b15003_017e", "high_school_graduate"),
    ("b15003_022e", "bachelors_degree"), ("b15003_023e", "masters_degree"),
    ("b15003_025e", "doctorate_degree"),
]

CENSUS_COUNTS_CTE = (
    "\ncounts AS (\n  SELECT regexp_extract(name, '([0-9]{5})', 1) AS zip_code,\n    "
    + ",\n    ".join(f"{_number(src)} AS {dst}" for src, dst in _CENSUS)
    + "\n  FROM census_estimates WHERE regexp_matches(name, '[0-9]{5}')\n)"
)

CENSUS_COUNTS_SQL = f"WITH {CENSUS_COUNTS_CTE}\nSELECT * FROM counts"


def _rate(num: str) -> str:
    return f"COALESCE(CASE WHEN total_population <> 0 THEN ({num}) / total_population END, 0.0)"


CENSUS_RATES_CTE = f"""
rates AS (
  SELECT zip_code,
    COALESCE(total_population, 0.0) AS total_population,
    COALESCE(median_household_income, 0.0) AS median_household_income,
    {_rate('poverty_count')} AS poverty_rate,
    {_rate('snap_households')} AS snap_rate,
    {_rate('white_population')} AS white_rate,
    {_rate('black_population')} AS black_rate,
    {_rate('american_indian_population')} AS american_indian_rate,
    {_rate('asian_population')} AS asian_rate,
    {_rate('pacific_islander_population + other_race_population')} AS other_race_rate,
    {_rate('two_or_more_races_population')} AS two_or_more_races_rate,
    {_rate('high_school_graduate')} AS high_school_rate,
    {_rate('bachelors_degree')} AS bachelors_rate,
    {_rate('masters_degree')} AS masters_rate,
    {_rate('doctorate_degree')} AS doctorate_rate
  FROM counts
)"""

PROCESS_CENSUS_SQL = f"WITH {CENSUS_COUNTS_CTE},{CENSUS_RATES_CTE}\nSELECT * FROM rates"

_FIRST_ITEM = "body.data[i].items[1]"

FLATTEN_PRODUCT_PAGES_SQL = f"""
WITH x AS (
  SELECT request_seq, location_id, term, page, date_retrieved, body,
    generate_subscripts(body.data, 1) AS i
  FROM product_pages WHERE status = 200 AND body IS NOT NULL
)
SELECT request_seq, CAST(i - 1 AS INTEGER) AS position, location_id, term, page, date_retrieved,
  COALESCE(body.data[i].productId, 'Unknown') AS product_id,
  COALESCE(body.data[i].upc, 'Unknown') AS upc,
  COALESCE(body.data[i].brand, 'Unknown') AS brand,
  COALESCE(body.data[i].description, 'Unknown') AS description,
  COALESCE(array_to_string(body.data[i].categories, ', '), '') AS category,
  COALESCE({_FIRST_ITEM}.price.regular, 0.0) AS regular_price,
  COALESCE({_FIRST_ITEM}.price.promo, 0.0) AS promo_price,
  COALESCE({_FIRST_ITEM}.inventory.stockLevel, 'Unknown') AS stock_level,
  COALESCE({_FIRST_ITEM}.size, 'Unknown') AS size,
  COALESCE({_FIRST_ITEM}.soldBy, 'Unknown') AS sold_by
FROM x"""

FLATTEN_LOCATION_PAGES_SQL = """
WITH x AS (
  SELECT request_seq, search_zip, body, generate_subscripts(body.data, 1) AS i
  FROM location_pages WHERE status = 200 AND body IS NOT NULL
)
SELECT request_seq, CAST(i - 1 AS INTEGER) AS position, search_zip,
  body.data[i].locationId AS location_id,
  COALESCE(body.data[i].name, 'unknown') AS store_name,
  COALESCE(body.data[i].storeNumber, 'unknown') AS store_number,
  COALESCE(body.data[i].chain, 'unknown') AS chain_name,
  COALESCE(body.data[i].divisionNumber, 'unknown') AS division_number,
  COALESCE(body.data[i].address.addressLine1, 'Unknown') AS address,
  COALESCE(body.data[i].address.city, 'Unknown') AS city,
  COALESCE(body.data[i].address.state, 'Unknown') AS state,
  body.data[i].geolocation.latitude AS latitude,
  body.data[i].geolocation.longitude AS longitude
FROM x"""

FLATTEN_GEOCODES_SQL = f"WITH {GEOCODED_STORES_CTE}\nSELECT full_address, latitude, longitude, zip_code FROM geo"

STORES_NEEDING_GEOCODES_SQL = f"""WITH {GEOCODED_STORES_CTE}
SELECT location_id, full_address FROM gstores
WHERE full_address NOT IN (SELECT full_address FROM geocodes WHERE full_address IS NOT NULL)"""

PAGE_COVERAGE_SQL = """
WITH firsts AS (
  SELECT * FROM (
    SELECT *, COALESCE(len(body.data), 0) AS n,
      row_number() OVER (PARTITION BY location_id, term, date_retrieved, page ORDER BY request_seq) AS rn
    FROM product_pages) WHERE rn = 1
),
agg AS (
  SELECT location_id, term, date_retrieved,
    CAST(count(*) FILTER (WHERE status = 200) AS BIGINT) AS pages_ok,
    CAST(COALESCE(sum(n) FILTER (WHERE status = 200), 0) AS BIGINT) AS products,
    max(body.meta.pagination.total) FILTER (WHERE status = 200) AS reported_total,
    bool_or(status <> 200) AS failed,
    COALESCE(bool_or(status = 200 AND n < 50), false) AS short_page
  FROM firsts GROUP BY ALL
)
SELECT location_id, term, date_retrieved, pages_ok, products, reported_total, failed,
  (NOT failed) AND (COALESCE(products >= reported_total, false) OR short_page) AS complete
FROM agg"""

_LEDGER_AS_OF = "(SELECT max(date_retrieved) + 1 FROM product_pages)"

REFRESHED_LEDGER_CTE = f"""
lrows AS (
  SELECT {_pad('location_id')} AS location_id, last_retrieved_date, successful_calls, needs_data, ingest_seq
  FROM fetch_ledger
),
llast AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY ingest_seq DESC) AS rn FROM lrows)
  WHERE rn = 1
),
refreshed AS (
  SELECT location_id, last_retrieved_date, successful_calls,
    (d IS NULL OR date_diff('day', d, {_LEDGER_AS_OF}) >= 7) AS needs_data, ingest_seq
  FROM (
    SELECT *, CASE WHEN regexp_full_match(last_retrieved_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      THEN CAST(try_strptime(last_retrieved_date, '%Y-%m-%d') AS DATE) END AS d
    FROM llast)
),
seeded AS (
  SELECT * FROM refreshed
  UNION ALL
  SELECT DISTINCT {_pad('location_id')} AS location_id, CAST(NULL AS VARCHAR), CAST(0 AS BIGINT), true, CAST(NULL AS BIGINT)
  FROM stores
  WHERE location_id IS NOT NULL
    AND {_pad('location_id')} NOT IN (SELECT location_id FROM refreshed)
)"""

REFRESH_LEDGER_SQL = f"WITH {REFRESHED_LEDGER_CTE}\nSELECT * FROM refreshed"

SEED_LEDGER_SQL = f"WITH {REFRESHED_LEDGER_CTE}\nSELECT * FROM seeded"

REFRESH_BATCH_SQL = f"""WITH {REFRESHED_LEDGER_CTE}
SELECT location_id, CAST(batch_rank AS INTEGER) AS batch_rank, backlog FROM (
  SELECT location_id,
    row_number() OVER (ORDER BY ingest_seq ASC NULLS LAST, location_id) AS batch_rank,
    CAST(count(*) OVER () AS BIGINT) AS backlog
  FROM seeded WHERE needs_data)
WHERE batch_rank <= 10"""

RECORD_FETCHES_SQL = f"""WITH {REFRESHED_LEDGER_CTE},
fetches AS (
  SELECT location_id, CAST(count(*) AS BIGINT) AS n, max(date_retrieved) AS last
  FROM (SELECT DISTINCT {_pad('location_id')} AS location_id, date_retrieved FROM product_pages WHERE status = 200)
  GROUP BY location_id
)
SELECT r.location_id,
  CASE WHEN f.n > 0 THEN strftime(f.last, '%Y-%m-%d') ELSE r.last_retrieved_date END AS last_retrieved_date,
  CAST(r.successful_calls + COALESCE(f.n, 0) AS BIGINT) AS successful_calls,
  r.needs_data, r.ingest_seq
FROM refreshed r LEFT JOIN fetches f ON r.location_id = f.location_id"""

SEARCH_CANDIDATES_CTE = f"""
zips AS (SELECT zip_code, max(total_population) AS total_population FROM counts GROUP BY zip_code),
positioned AS (SELECT *, row_number() OVER (ORDER BY zip_code) - 1 AS p FROM zips),
searched AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(z, '[0-9]{{1,4}}') THEN lpad(z, 5, '0') ELSE z END AS zip_code
  FROM (SELECT {_strip('line')} AS z FROM searched_zips) WHERE z <> ''
),
candidates AS (
  SELECT zip_code, total_population,
    row_number() OVER (ORDER BY zip_code) AS r,
    CAST(CASE WHEN COALESCE(total_population, 0) > 100000 THEN 15
         WHEN COALESCE(total_population, 0) > 50000 THEN 25
         WHEN COALESCE(total_population, 0) > 20000 THEN 50 ELSE 100 END AS INTEGER) AS radius
  FROM positioned p
  WHERE p.p % 3 = 0 AND NOT EXISTS (SELECT 1 FROM searched s WHERE s.zip_code = p.zip_code)
)"""

PLAN_STORE_SEARCH_SQL = f"""WITH {CENSUS_COUNTS_CTE},{SEARCH_CANDIDATES_CTE}
SELECT zip_code, CAST(r AS INTEGER) AS plan_rank, total_population, radius FROM candidates WHERE r <= 2000"""

DISCOVERY_ROUNDS_SQL = f"""WITH {CENSUS_COUNTS_CTE},{SEARCH_CANDIDATES_CTE}
SELECT zip_code, CAST((r - 1) // 2000 + 1 AS INTEGER) AS round, radius FROM candidates"""

SEARCHED_ZIP_SET_SQL = f"""
SELECT DISTINCT CASE WHEN regexp_full_match(z, '[0-9]{{1,4}}') THEN lpad(z, 5, '0') ELSE z END AS zip_code
FROM (SELECT {_strip('line')} AS z FROM searched_zips) WHERE z <> ''"""

STORE_COVERAGE_GAPS_SQL = f"""WITH {CENSUS_COUNTS_CTE},{CENSUS_RATES_CTE},{GEOCODED_STORES_CTE}
SELECT zip_code, total_population,
  CAST(CASE WHEN total_population > 100000 THEN 15 WHEN total_population > 50000 THEN 25
       WHEN total_population > 20000 THEN 50 ELSE 100 END AS INTEGER) AS radius
FROM rates r
WHERE total_population > 0
  AND NOT EXISTS (SELECT 1 FROM gstores g WHERE g.zip_code = r.zip_code)"""

ID_LENGTH_PROFILE_SQL = """
SELECT CAST(length(COALESCE(location_id, 'nan')) AS INTEGER) AS id_length, CAST(count(*) AS BIGINT) AS row_count
FROM price_observations GROUP BY 1"""

STORE_PRODUCT_PAIRS_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT CAST(count(*) AS BIGINT) AS pair_count FROM (SELECT DISTINCT location_id, product_id FROM active)"""

REPEAT_PROFILE_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE},
pairs AS (SELECT location_id, product_id, CAST(count(*) AS DOUBLE) AS n FROM active GROUP BY ALL)
SELECT CAST(count(n) AS BIGINT) AS pairs, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min,
  quantile_cont(n, 0.25) AS q1, quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3, max(n) AS max
FROM pairs"""

CLEANING_STAGE_COUNTS_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT a.rows_in, b.rows_after_inactive, c.rows_after_dedup,
  b.rows_after_inactive - c.rows_after_dedup AS duplicate_rows
FROM (SELECT CAST(count(*) AS BIGINT) AS rows_in FROM price_observations) a,
     (SELECT CAST(count(*) AS BIGINT) AS rows_after_inactive FROM active) b,
     (SELECT CAST(count(*) AS BIGINT) AS rows_after_dedup FROM clean) c"""

DUPLICATE_FETCH_REPORT_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT * FROM (
  SELECT product_id, location_id, date_retrieved, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(DISTINCT regular_price) AS BIGINT) AS n_prices, min(ingest_seq) AS kept_ingest_seq
  FROM active GROUP BY ALL)
WHERE n_rows > 1"""


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '')"


def _bad(x: str) -> str:
    return f"({x} IS NOT NULL AND {_strip(x)} <> '' AND NOT regexp_full_match({_strip(x)}, {_DECIMAL}))"


VALIDATE_OBSERVATIONS_SQL = f"""
SELECT DISTINCT ingest_seq, location_id, reason FROM (
  SELECT ingest_seq, location_id, 'bad_price' AS reason FROM price_observations
    WHERE {_bad('regular_price')} OR {_bad('promo_price')}
  UNION ALL
  SELECT ingest_seq, location_id, 'missing_price' FROM price_observations WHERE {_blank('regular_price')}
  UNION ALL
  SELECT ingest_seq, location_id, 'missing_date' FROM price_observations WHERE date_retrieved IS NULL
  UNION ALL
  SELECT ingest_seq, location_id, 'no_quantity' FROM price_observations
    WHERE {_blank('size')} OR NOT regexp_matches(size, '[0-9]')
)"""

LATE_OBSERVATION_REPORT_SQL = f"""
WITH rows AS (
  SELECT DISTINCT ingest_seq, {_pad('location_id')} AS location_id, date_retrieved FROM price_observations
),
prior AS (
  SELECT *, max(date_retrieved) OVER (ORDER BY ingest_seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_date
  FROM rows
)
SELECT ingest_seq, location_id, date_retrieved, prior_max_date,
  CAST(date_diff('day', date_retrieved, prior_max_date) AS INTEGER) AS days_late
FROM prior
WHERE date_retrieved IS NOT NULL AND date_diff('day', date_retrieved, prior_max_date) >= 7"""

LEDGER_ANOMALIES_SQL = f"""
WITH l AS (SELECT DISTINCT {_pad('location_id')} AS location_id, last_retrieved_date, ingest_seq FROM fetch_ledger),
latest AS (SELECT location_id, max(ingest_seq) AS m FROM l GROUP BY location_id),
known AS (SELECT DISTINCT {_pad('location_id')} AS location_id FROM stores),
flags AS (
  SELECT l.ingest_seq, l.location_id,
    (last_retrieved_date IS NULL OR trim(last_retrieved_date) = '' OR last_retrieved_date = 'nan') AS missing,
    CASE WHEN regexp_full_match(last_retrieved_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
      THEN CAST(try_strptime(last_retrieved_date, '%Y-%m-%d') AS DATE) END AS d,
    k.location_id IS NULL AS unknown, l.ingest_seq < t.m AS superseded
  FROM l LEFT JOIN latest t ON l.location_id = t.location_id LEFT JOIN known k ON l.location_id = k.location_id
)
SELECT ingest_seq, location_id, 'missing_date' AS issue FROM flags WHERE missing
UNION ALL SELECT ingest_seq, location_id, 'bad_date' FROM flags WHERE NOT missing AND d IS NULL
UNION ALL SELECT ingest_seq, location_id, 'unknown_store' FROM flags WHERE unknown
UNION ALL SELECT ingest_seq, location_id, 'superseded' FROM flags WHERE superseded"""

WEEKLY_CATEGORY_PRICES_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT product_category, CAST(date_trunc('week', date_retrieved) AS DATE) AS week_start,
  CAST(count(*) AS BIGINT) AS observations, avg(price_per_unit) AS avg_unit_price,
  avg(CASE WHEN promo_price > 0 THEN 1.0 ELSE 0.0 END) AS promo_share,
  CAST(count(DISTINCT location_id) AS BIGINT) AS stores
FROM clean WHERE date_retrieved IS NOT NULL GROUP BY ALL"""

PROMO_DEPTH_BY_CATEGORY_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT product_category, CAST(date_trunc('week', date_retrieved) AS DATE) AS week_start,
  CAST(count(*) AS BIGINT) AS promo_rows, avg((regular_price - promo_price) / regular_price) AS avg_discount
FROM clean WHERE date_retrieved IS NOT NULL AND regular_price > 0 AND promo_price > 0 GROUP BY ALL"""

PRICE_CHANGE_EVENTS_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT product_id, location_id, date_retrieved, ingest_seq, previous_price, regular_price,
  regular_price - previous_price AS change
FROM (
  SELECT *, lag(regular_price) OVER (PARTITION BY product_id, location_id ORDER BY date_retrieved, ingest_seq) AS previous_price
  FROM clean WHERE date_retrieved IS NOT NULL)
WHERE previous_price IS NOT NULL AND regular_price <> previous_price"""

STOCK_AVAILABILITY_BY_STORE_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT location_id, product_category, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE upper(trim(stock_level)) = 'LOW') AS BIGINT) AS low_rows,
  CAST(count(*) FILTER (WHERE upper(trim(stock_level)) = 'TEMPORARILY_OUT_OF_STOCK') AS BIGINT) AS out_of_stock_rows,
  count(*) FILTER (WHERE upper(trim(stock_level)) = 'TEMPORARILY_OUT_OF_STOCK') / count(*) AS out_of_stock_share
FROM clean GROUP BY ALL"""

BRAND_SHARE_BY_CATEGORY_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT product_category, brand, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT product_id) AS BIGINT) AS products,
  count(*) / sum(count(*)) OVER (PARTITION BY product_category) AS row_share
FROM clean GROUP BY product_category, brand"""

OBSERVATION_FRESHNESS_BY_STORE_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE}
SELECT location_id, max(date_retrieved) AS last_date,
  CAST(date_diff('day', max(date_retrieved), (SELECT max(date_retrieved) + 1 FROM price_observations)) AS INTEGER) AS days_since,
  CAST(count(*) AS BIGINT) AS observations, CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM clean GROUP BY location_id"""

STORE_PRICE_RANK_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},{STORE_SUMMARY_CTE},{GEOCODED_STORES_CTE}
SELECT g.zip_code, s.product_category, s.uom, s.location_id, s.avg_price,
  CAST(dense_rank() OVER (PARTITION BY g.zip_code, s.product_category, s.uom ORDER BY s.avg_price) AS INTEGER) AS price_rank
FROM ssum s JOIN gstores g ON s.location_id = g.location_id
WHERE g.zip_code IS NOT NULL AND s.avg_price IS NOT NULL"""

CHAIN_PRICE_COMPARISON_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},{STORE_SUMMARY_CTE},{GEOCODED_STORES_CTE}
SELECT COALESCE(g.chain_name, 'unknown') AS chain_name, s.product_category, s.uom,
  CAST(count(DISTINCT s.location_id) AS BIGINT) AS stores, avg(s.avg_price) AS avg_price,
  min(s.min_price) AS min_price, max(s.max_price) AS max_price
FROM ssum s LEFT JOIN gstores g ON s.location_id = g.location_id
GROUP BY ALL"""

STORE_KEYWORDS_CTE = r"""
toks AS (
  SELECT location_id, product_category, regexp_replace(t, '[^a-z]', '', 'g') AS kw
  FROM pstats, unnest(regexp_split_to_array(lower(description), '[\s\p{Z}]+')) AS u(t)
),
kwc AS (
  SELECT location_id, product_category, kw AS keyword, count(*) AS n FROM toks
  WHERE kw <> '' AND kw NOT IN ('egg', 'eggs', 'bread') GROUP BY ALL
),
skw AS (
  SELECT location_id, product_category, keyword, CAST(n AS BIGINT) AS count FROM kwc
  UNION ALL
  SELECT DISTINCT p.location_id, p.product_category, 'other', CAST(1 AS BIGINT) FROM pstats p
  WHERE NOT EXISTS (
    SELECT 1 FROM kwc k WHERE k.location_id = p.location_id AND k.product_category = p.product_category)
)"""

STORE_KEYWORDS_SQL = f"WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},{STORE_KEYWORDS_CTE}\nSELECT * FROM skw"

ZIP_PRICES_CTE = """
zprices AS (
  SELECT g.zip_code, s.product_category,
    avg(s.avg_price) AS avg_price, min(s.min_price) AS min_price, max(s.max_price) AS max_price,
    avg(s.median_price) AS median_price, avg(s.price_volatility) AS price_volatility,
    avg(s.promo_frequency) AS promo_frequency, avg(s.product_count) AS avg_product_count
  FROM ssum s JOIN gstores g ON s.location_id = g.location_id
  WHERE g.zip_code IS NOT NULL
  GROUP BY ALL
)"""


def _zip_maps_cte(weighted: bool) -> str:
    weight = "k.count * u.u" if weighted else "k.count"
    return f"""
units AS (SELECT location_id, product_category, count(*) AS u FROM ssum GROUP BY ALL),
zkw AS (
  SELECT g.zip_code, k.product_category, k.keyword, CAST(sum({weight}) AS BIGINT) AS n
  FROM skw k JOIN units u ON u.location_id = k.location_id AND u.product_category = k.product_category
  JOIN gstores g ON g.location_id = k.location_id
  WHERE g.zip_code IS NOT NULL GROUP BY ALL
),
zmaps AS (
  SELECT zip_code, product_category,
    map_from_entries(list(struct_pack(k := keyword, v := n) ORDER BY keyword)) AS zip_keyword_frequency
  FROM zkw GROUP BY ALL
),
zkf AS (
  SELECT p.zip_code, p.product_category,
    COALESCE(m.zip_keyword_frequency, MAP {{}}::MAP(VARCHAR, BIGINT)) AS zip_keyword_frequency
  FROM zprices p LEFT JOIN zmaps m ON m.zip_code = p.zip_code AND m.product_category = p.product_category
)"""


ZIP_STORES_CTE = """
zchains AS (
  SELECT zip_code, COALESCE(chain_name, 'unknown') AS chain, CAST(count(location_id) AS BIGINT) AS n
  FROM gstores WHERE zip_code IS NOT NULL GROUP BY ALL
),
zstores AS (
  SELECT s.zip_code, s.store_count, c.dist AS store_chain_distribution, s.avg_latitude, s.avg_longitude
  FROM (
    SELECT zip_code, CAST(count(location_id) AS BIGINT) AS store_count,
      avg(latitude) AS avg_latitude, avg(longitude) AS avg_longitude
    FROM gstores WHERE zip_code IS NOT NULL GROUP BY zip_code) s
  JOIN (
    SELECT zip_code, map_from_entries(list(struct_pack(k := chain, v := n) ORDER BY chain)) AS dist
    FROM zchains GROUP BY zip_code) c ON c.zip_code = s.zip_code
),
zprofile AS (
  SELECT z.*, r.* EXCLUDE (zip_code), b.geoid20, b.geometry, b.srid, b.aland20, b.awater20
  FROM zstores z LEFT JOIN rates r ON r.zip_code = z.zip_code
  LEFT JOIN zip_boundaries b ON b.zcta5ce20 = z.zip_code
)"""

_PIPELINE = (
    f"{STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},{STORE_SUMMARY_CTE},{GEOCODED_STORES_CTE},"
    f"{STORE_KEYWORDS_CTE},{ZIP_PRICES_CTE}"
)
_PROFILE = f"{CENSUS_COUNTS_CTE},{CENSUS_RATES_CTE},{ZIP_STORES_CTE}"

ZIP_KEYWORD_FREQUENCY_SQL = f"WITH {_PIPELINE},{_zip_maps_cte(True)}\nSELECT * FROM zkf"
ZIP_KEYWORD_FREQUENCY_UNWEIGHTED_SQL = f"WITH {_PIPELINE},{_zip_maps_cte(False)}\nSELECT * FROM zkf"
ZIP_STORES_SQL = f"WITH {GEOCODED_STORES_CTE},{_PROFILE}\nSELECT * FROM zstores"
ZIP_PROFILE_SQL = f"WITH {GEOCODED_STORES_CTE},{_PROFILE}\nSELECT * FROM zprofile"

FINAL_DATASET_CTE = f"""{_PIPELINE},{_zip_maps_cte(True)},{_PROFILE},
joined AS (
  SELECT p.*, z.* EXCLUDE (zip_code),
    CASE WHEN z.product_category IS NOT NULL
      THEN COALESCE(m.zip_keyword_frequency, MAP {{}}::MAP(VARCHAR, BIGINT)) END AS zip_keyword_frequency
  FROM zprofile p LEFT JOIN zprices z ON z.zip_code = p.zip_code
  LEFT JOIN zmaps m ON m.zip_code = p.zip_code AND m.product_category = z.product_category
),
final AS (SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL)"""

BUILD_FINAL_DATASET_SQL = f"WITH {FINAL_DATASET_CTE}\nSELECT * FROM final"
EXPORT_FINAL_DATASET_SQL = BUILD_FINAL_DATASET_SQL

CATEGORY_VALUES_SQL = f"WITH {FINAL_DATASET_CTE}\nSELECT DISTINCT product_category FROM final"

_LONG_PRICES = """
prices AS (
  SELECT zip_code, product_category, field, CAST(value AS DOUBLE) AS value
  FROM (UNPIVOT (SELECT zip_code, product_category, avg_price, min_price, max_price, median_price FROM final)
        ON avg_price, min_price, max_price, median_price INTO NAME field VALUE value)
  WHERE value IS NOT NULL
),
fences AS (
  SELECT product_category, field,
    quantile_cont(value, 0.25) - 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS lo,
    quantile_cont(value, 0.75) + 1.5 * (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) AS hi
  FROM prices GROUP BY ALL
),
kept AS (
  SELECT p.zip_code, p.product_category, p.field, p.value FROM prices p
  JOIN fences f ON f.product_category = p.product_category AND f.field = p.field
  WHERE p.value BETWEEN f.lo AND f.hi
)"""


def _describe(source: str) -> str:
    return f"""SELECT product_category, field, CAST(count(value) AS BIGINT) AS count, avg(value) AS mean,
  stddev_samp(value) AS std, min(value) AS min, quantile_cont(value, 0.25) AS q1,
  quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM {source} GROUP BY ALL"""


DESCRIBE_PRICES_BY_CATEGORY_SQL = f"WITH {FINAL_DATASET_CTE},{_LONG_PRICES}\n{_describe('prices')}"
ROBUST_DESCRIBE_PRICES_SQL = f"WITH {FINAL_DATASET_CTE},{_LONG_PRICES}\n{_describe('kept')}"
IQR_FILTERED_PRICES_SQL = f"WITH {FINAL_DATASET_CTE},{_LONG_PRICES}\nSELECT * FROM kept"

PRICE_OUTLIERS_SQL = f"""WITH {FINAL_DATASET_CTE},
f AS (
  SELECT product_category,
    quantile_cont(avg_price, 0.25) - 1.5 * (quantile_cont(avg_price, 0.75) - quantile_cont(avg_price, 0.25)) AS lower_fence,
    quantile_cont(avg_price, 0.75) + 1.5 * (quantile_cont(avg_price, 0.75) - quantile_cont(avg_price, 0.25)) AS upper_fence
  FROM final GROUP BY ALL
)
SELECT d.zip_code, d.product_category, d.avg_price, f.lower_fence, f.upper_fence
FROM final d JOIN f ON f.product_category = d.product_category
WHERE d.avg_price < f.lower_fence OR d.avg_price > f.upper_fence"""

KEYWORD_TOTALS_CTE = """
ktotals AS (
  SELECT product_category, keyword, CAST(sum(value) AS BIGINT) AS total FROM (
    SELECT product_category, unnest(map_keys(zip_keyword_frequency)) AS keyword,
      unnest(map_values(zip_keyword_frequency)) AS value FROM final)
  GROUP BY ALL
),
ktop AS (
  SELECT * FROM (
    SELECT product_category,
      CAST(row_number() OVER (PARTITION BY product_category ORDER BY total DESC, keyword) AS INTEGER) AS rank,
      keyword, total FROM ktotals)
  WHERE rank <= 20
)"""

KEYWORD_TOTALS_SQL = f"WITH {FINAL_DATASET_CTE},{KEYWORD_TOTALS_CTE}\nSELECT * FROM ktotals"
TOP_KEYWORDS_SQL = f"WITH {FINAL_DATASET_CTE},{KEYWORD_TOTALS_CTE}\nSELECT * FROM ktop"
KEYWORD_FEATURES_SQL = f"""WITH {FINAL_DATASET_CTE},{KEYWORD_TOTALS_CTE}
SELECT d.zip_code, d.product_category, t.keyword,
  CAST(COALESCE(d.zip_keyword_frequency[t.keyword], 0) AS BIGINT) AS count
FROM final d JOIN ktop t ON t.product_category = d.product_category
WHERE d.product_category IN ('Egg', 'Bread')"""

PRICE_MAP_LAYER_SQL = f"""WITH {FINAL_DATASET_CTE}
SELECT zip_code, geometry, srid, avg_price FROM final WHERE lower(product_category) = 'egg'"""

INCOME_BAND_PRICES_SQL = f"""WITH {FINAL_DATASET_CTE}
SELECT product_category,
  CASE WHEN median_household_income < 40000 THEN 'under_40k'
       WHEN median_household_income < 60000 THEN '40k_60k'
       WHEN median_household_income < 80000 THEN '60k_80k'
       WHEN median_household_income < 100000 THEN '80k_100k' ELSE '100k_plus' END AS income_band,
  CAST(count(*) AS BIGINT) AS zips, avg(avg_price) AS avg_price, avg(promo_frequency) AS avg_promo_frequency
FROM final GROUP BY ALL"""

PROMO_RUNS_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE},
flagged AS (
  SELECT *, promo_price > 0 AS promo,
    COALESCE(lag(promo_price > 0) OVER (PARTITION BY product_id, location_id ORDER BY date_retrieved, ingest_seq), false) AS prev
  FROM clean WHERE date_retrieved IS NOT NULL
),
numbered AS (
  SELECT *, sum(CASE WHEN promo AND NOT prev THEN 1 ELSE 0 END)
    OVER (PARTITION BY product_id, location_id ORDER BY date_retrieved, ingest_seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged
)
SELECT product_id, location_id, CAST(run AS INTEGER) AS run, min(date_retrieved) AS start_date,
  max(date_retrieved) AS end_date, CAST(count(*) AS BIGINT) AS observations, avg(promo_price) AS avg_promo_price,
  avg(CASE WHEN regular_price > 0 THEN (regular_price - promo_price) / regular_price END) AS avg_discount
FROM numbered WHERE promo
GROUP BY product_id, location_id, run"""

_FIRST_SIGHTINGS = """
sightings AS ({flatten}),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY request_seq, position) AS rn
    FROM sightings WHERE location_id IS NOT NULL)
  WHERE rn = 1
)"""

DISCOVER_STORES_SQL = f"""WITH {_FIRST_SIGHTINGS.format(flatten=FLATTEN_LOCATION_PAGES_SQL, key='location_id')}
SELECT location_id, store_name, store_number, chain_name, division_number, address, city, state,
  search_zip AS zip_code
FROM firsts f
WHERE {_pad('f.location_id')} NOT IN (SELECT {_pad('location_id')} FROM stores WHERE location_id IS NOT NULL)"""

STREAM_STORE_DISCOVERY_SQL = f"""WITH {_FIRST_SIGHTINGS.format(flatten=FLATTEN_LOCATION_PAGES_SQL, key=_pad('location_id'))}
SELECT {_pad('location_id')} AS location_id, store_name, store_number, chain_name, division_number, address, city,
  state, search_zip AS zip_code
FROM firsts"""

STREAM_FETCH_LEDGER_SQL = f"""
SELECT location_id, max(date_retrieved) AS last_fetch_date, CAST(count(*) AS BIGINT) AS fetch_count,
  date_diff('day', max(date_retrieved), (SELECT max(date_retrieved) + 1 FROM product_pages)) >= 7 AS needs_data
FROM (SELECT DISTINCT {_pad('location_id')} AS location_id, date_retrieved FROM product_pages WHERE status = 200)
GROUP BY location_id"""

STREAM_PRODUCT_STATS_SQL = PRODUCT_STATS_SQL
MERGE_CLEAN_OBSERVATIONS_SQL = CLEAN_OBSERVATIONS_SQL

_EGG_COLUMNS = (
    "avg_price", "median_household_income", "poverty_rate", "snap_rate", "white_rate", "black_rate",
    "american_indian_rate", "asian_rate", "other_race_rate", "two_or_more_races_rate", "high_school_rate",
    "bachelors_rate", "masters_rate", "doctorate_rate",
)
_EGG_SELECT = ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in _EGG_COLUMNS)
_EGG_NAMES = ", ".join(f"('{c}')" for c in _EGG_COLUMNS)

EGG_PRICE_CORRELATIONS_SQL = f"""WITH {FINAL_DATASET_CTE},
eggs AS (SELECT * FROM final WHERE lower(product_category) = 'egg'),
fence AS (
  SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM (
    SELECT quantile_cont(avg_price, 0.25) AS q1, quantile_cont(avg_price, 0.75) AS q3 FROM eggs WHERE avg_price IS NOT NULL)
),
kept AS (SELECT e.* FROM eggs e, fence f WHERE e.avg_price BETWEEN f.lo AND f.hi),
long AS (
  UNPIVOT (SELECT row_number() OVER () AS rid, {_EGG_SELECT} FROM kept)
  ON {", ".join(_EGG_COLUMNS)} INTO NAME col VALUE v
),
sums AS (
  SELECT a.col AS column_a, b.col AS column_b,
    regr_sxy(b.v, a.v) AS sxy, regr_sxx(b.v, a.v) AS sxx, regr_syy(b.v, a.v) AS syy
  FROM long a JOIN long b ON a.rid = b.rid GROUP BY ALL
),
names AS (SELECT * FROM (VALUES {_EGG_NAMES}) t(c))
SELECT x.c AS column_a, y.c AS column_b,
  CASE WHEN s.sxx > 0 AND s.syy > 0 THEN
    CASE WHEN x.c = y.c THEN 1.0 ELSE s.sxy / sqrt(s.sxx * s.syy) END END AS correlation
FROM names x CROSS JOIN names y
LEFT JOIN sums s ON s.column_a = x.c AND s.column_b = y.c"""


def _edge(i: str) -> str:
    return f"(CASE WHEN {i} >= 30 THEN high ELSE low + ({i}) * w END)"


PRICE_HISTOGRAM_SQL = f"""WITH {FINAL_DATASET_CTE},{_LONG_PRICES},
ranges AS (
  SELECT product_category, field,
    CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS low,
    CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS high
  FROM kept GROUP BY ALL
),
r AS (SELECT *, (high - low) / 30 AS w FROM ranges),
located AS (
  SELECT k.product_category, k.field, k.value, r.low, r.high, r.w,
    CAST(least(greatest(floor((k.value - r.low) * (30.0 / (r.high - r.low))), 0), 29) AS INTEGER) AS g
  FROM kept k JOIN r ON r.product_category = k.product_category AND r.field = k.field
),
fix1 AS (SELECT *, CASE WHEN value < {_edge('g')} THEN g - 1 ELSE g END AS g1 FROM located),
fix2 AS (SELECT *, CASE WHEN value >= {_edge('g1 + 1')} AND g1 <> 29 THEN g1 + 1 ELSE g1 END AS g2 FROM fix1),
bin_counts AS (SELECT product_category, field, g2 + 1 AS bin, CAST(count(*) AS BIGINT) AS n FROM fix2 GROUP BY ALL),
grid AS (SELECT r.*, b.bin FROM r, range(1, 31) b(bin))
SELECT g.product_category, g.field, CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN g.bin - 1 >= 30 THEN g.high ELSE g.low + (g.bin - 1) * g.w END AS bin_low,
  CASE WHEN g.bin >= 30 THEN g.high ELSE g.low + g.bin * g.w END AS bin_high,
  COALESCE(c.n, 0) AS count
FROM grid g LEFT JOIN bin_counts c ON c.product_category = g.product_category AND c.field = g.field AND c.bin = g.bin"""

KEYWORD_PRICE_PREMIUM_SQL = rf"""WITH {STANDARD_OBSERVATIONS_CTE},{PRODUCT_STATS_CTE},
rows AS (
  SELECT product_category, avg_price,
    list_distinct(list_filter(
      list_transform(regexp_split_to_array(lower(description), '[\s\p{{Z}}]+'), lambda t: regexp_replace(t, '[^a-z]', '', 'g')),
      lambda w: w <> '' AND w NOT IN ('egg', 'eggs', 'bread'))) AS words
  FROM pstats WHERE description IS NOT NULL
),
per_keyword AS (
  SELECT product_category, keyword, CAST(count(*) AS BIGINT) AS rows_with, sum(avg_price) AS sum_with,
    count(avg_price) AS n_with
  FROM (SELECT product_category, avg_price, unnest(words) AS keyword FROM rows) GROUP BY ALL
),
top AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY rows_with DESC, keyword) AS rank FROM per_keyword)
  WHERE rank <= 20
),
totals AS (
  SELECT product_category, count(*) AS n_rows, sum(avg_price) AS s, count(avg_price) AS n FROM pstats GROUP BY ALL
)
SELECT t.product_category, CAST(t.rank AS INTEGER) AS rank, t.keyword, t.rows_with,
  CAST(c.n_rows - t.rows_with AS BIGINT) AS rows_without,
  CASE WHEN t.n_with > 0 THEN t.sum_with / t.n_with END AS avg_price_with,
  CASE WHEN c.n - t.n_with > 0 THEN (c.s - COALESCE(t.sum_with, 0)) / (c.n - t.n_with) END AS avg_price_without,
  CASE WHEN t.n_with > 0 THEN t.sum_with / t.n_with END
    - CASE WHEN c.n - t.n_with > 0 THEN (c.s - COALESCE(t.sum_with, 0)) / (c.n - t.n_with) END AS premium
FROM top t JOIN totals c ON c.product_category = t.product_category"""

PRICE_INDEX_BY_ZIP_SQL = f"""WITH {STANDARD_OBSERVATIONS_CTE},{GEOCODED_STORES_CTE},
weekly AS (
  SELECT product_id, location_id, product_category, CAST(date_trunc('week', date_retrieved) AS DATE) AS week_start,
    avg(price_per_unit) AS price
  FROM clean WHERE date_retrieved IS NOT NULL AND price_per_unit > 0 GROUP BY ALL
),
linked AS (
  SELECT *,
    CASE WHEN lag(week_start) OVER w = week_start - 7 THEN ln(price / lag(price) OVER w) END AS log_relative
  FROM weekly
  WINDOW w AS (PARTITION BY product_id, location_id, product_category ORDER BY week_start)
),
per_week AS (
  SELECT g.zip_code, l.product_category, l.week_start, CAST(count(l.log_relative) AS BIGINT) AS matched_pairs,
    avg(l.log_relative) AS link
  FROM linked l JOIN gstores g ON g.location_id = l.location_id WHERE g.zip_code IS NOT NULL GROUP BY ALL
)
SELECT zip_code, product_category, week_start, matched_pairs,
  exp(sum(CASE WHEN rn = 1 THEN 0.0 ELSE COALESCE(link, 0.0) END)
      OVER (PARTITION BY zip_code, product_category ORDER BY week_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS price_index
FROM (SELECT *, row_number() OVER (PARTITION BY zip_code, product_category ORDER BY week_start) AS rn FROM per_week)"""
