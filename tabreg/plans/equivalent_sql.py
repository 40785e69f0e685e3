"""Equivalent SQL (DuckDB dialect) for the batch jobs whose result plain SQL can state.

Each constant computes, over the tables registered as views under their own
names (``sale_records``, ``new_listings``), what the job of the same name in
:mod:`tabreg.plans.jobs` returns.  The tests run both and compare them.
"""

from __future__ import annotations

# Columns of sale_records, in schema order.
SALE_COLUMNS = (
    "Id", "received_at", "MSSubClass", "MSZoning", "LotFrontage", "LotArea", "Street", "Neighborhood",
    "BldgType", "HouseStyle", "OverallQual", "OverallCond", "YearBuilt", "YearRemodAdd", "RoofStyle",
    "MasVnrArea", "TotalBsmtSF", "GrLivArea", "FullBath", "BedroomAbvGr", "GarageType", "GarageArea",
    "CentralAir", "PoolQC", "Fence", "Remarks", "MoSold", "YrSold", "SaleType", "SaleCondition", "SalePrice",
)
# Text columns of sale_records, in schema order.
SALE_TEXT_COLUMNS = (
    "MSZoning", "Street", "Neighborhood", "BldgType", "HouseStyle", "RoofStyle", "GarageType", "PoolQC",
    "Fence", "Remarks", "SaleType", "SaleCondition",
)

# Current sales: distinct rows, latest received version per Id, Ids with tied latest versions left out.
CURRENT = """
WITH distinct_rows AS (SELECT DISTINCT * FROM sale_records),
latest AS (
  SELECT d.* FROM distinct_rows d
  JOIN (SELECT Id, max(received_at) AS r FROM distinct_rows GROUP BY Id) m
    ON d.Id = m.Id AND d.received_at = m.r
),
tied AS (SELECT Id FROM latest GROUP BY Id HAVING count(*) > 1),
current_sales AS (SELECT * FROM latest WHERE Id NOT IN (SELECT Id FROM tied)),
priced AS (SELECT * FROM current_sales WHERE SalePrice IS NOT NULL)
"""

CURRENT_SALES = CURRENT + "SELECT * FROM current_sales"

SALE_CONFLICTS = CURRENT + "SELECT * FROM latest WHERE Id IN (SELECT Id FROM tied)"

REPEATED_ROWS = """
WITH d AS (SELECT DISTINCT * FROM sale_records),
v AS (SELECT Id, count(*) AS n FROM d GROUP BY Id)
SELECT (SELECT count(*) FROM sale_records) AS n_rows,
       (SELECT count(*) FROM d) AS n_distinct_rows,
       (SELECT count(*) FROM sale_records) - (SELECT count(*) FROM d) AS n_repeated_rows,
       (SELECT count(DISTINCT Id) FROM sale_records) AS n_ids,
       (SELECT count(*) FROM v WHERE n >= 2) AS n_multi_version_ids
"""

KEY_CHECK = """
WITH k AS (SELECT Id, count(*) AS n FROM sale_records GROUP BY Id)
SELECT CAST(sum(n) AS BIGINT) AS n_rows,
       CAST(coalesce(sum(n) FILTER (WHERE Id IS NULL), 0) AS BIGINT) AS n_null_keys,
       count(Id) AS n_distinct_keys,
       count(*) FILTER (WHERE Id IS NOT NULL AND n > 1) AS n_repeated_keys,
       coalesce(sum(n) FILTER (WHERE Id IS NULL), 0) = 0 AND count(*) FILTER (WHERE Id IS NOT NULL AND n > 1) = 0 AS passed
FROM k
"""

# Sales sent in several distinct versions, with first and last price (CTEs ending in ``log``).
CORRECTIONS = """
versions AS (SELECT DISTINCT * FROM sale_records),
per_id AS (
  SELECT Id, count(*) AS n_versions, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
         count(DISTINCT coalesce(CAST(SalePrice AS VARCHAR), '<null>')) AS n_prices
  FROM versions GROUP BY Id HAVING count(*) >= 2
),
at_first AS (
  SELECT v.Id, CASE WHEN count(*) = 1 THEN min(v.SalePrice) END AS p
  FROM versions v JOIN per_id g ON v.Id = g.Id AND v.received_at = g.first_received_at GROUP BY v.Id
),
at_last AS (
  SELECT v.Id, CASE WHEN count(*) = 1 THEN min(v.SalePrice) END AS p
  FROM versions v JOIN per_id g ON v.Id = g.Id AND v.received_at = g.last_received_at GROUP BY v.Id
),
log AS (
  SELECT g.Id, g.n_versions, g.first_received_at, g.last_received_at,
         f.p AS first_price, l.p AS last_price, g.n_prices >= 2 AS price_changed
  FROM per_id g JOIN at_first f ON g.Id = f.Id JOIN at_last l ON g.Id = l.Id
)
"""

SALE_CORRECTIONS_LOG = "WITH " + CORRECTIONS + "SELECT * FROM log"

TARGET_QUARANTINE = CURRENT + """
SELECT Id, 'missing_target' AS reason, received_at FROM current_sales WHERE SalePrice IS NULL
"""

VALIDATE_DATASET = """
SELECT 'has_target' AS rule, CAST(1 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'min_rows', count(*), count(*) > 1000 FROM sale_records
UNION ALL SELECT 'min_columns', 31, true
"""

VALIDATE_SALES = CURRENT + """
SELECT 'has_target' AS rule, CAST(1 AS BIGINT) AS observed, true AS passed
UNION ALL SELECT 'min_rows', count(*), count(*) > 1000 FROM current_sales
UNION ALL SELECT 'min_columns', 31, true
UNION ALL SELECT 'key_unique', count(*), count(*) = 0 FROM current_sales
  WHERE Id IS NULL OR Id IN (SELECT Id FROM current_sales GROUP BY Id HAVING count(*) > 1)
UNION ALL SELECT 'target_complete', count(*), count(*) = 0 FROM current_sales WHERE SalePrice IS NULL
"""

PREVIEW = CURRENT + "SELECT * FROM current_sales ORDER BY Id LIMIT 5"

PROJECT_FEATURES = CURRENT + """
SELECT Id, GrLivArea, TotalBsmtSF, Neighborhood, HouseStyle, SalePrice FROM current_sales
"""

PRICE_SUMMARY_BY_NEIGHBORHOOD = CURRENT + """
SELECT Neighborhood, count(*) AS n_sales, count(SalePrice) AS n_priced,
       CAST(min(SalePrice) AS DOUBLE) AS min_price, CAST(max(SalePrice) AS DOUBLE) AS max_price,
       avg(SalePrice) AS mean_price, median(CAST(SalePrice AS DOUBLE)) AS median_price
FROM current_sales GROUP BY Neighborhood
"""

NULL_COUNTS = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_missing FROM sale_records"
    for c in ("GrLivArea", "TotalBsmtSF", "Neighborhood", "HouseStyle")
)

NULL_PROFILE = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(*) AS n_rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null, "
    f"count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_share FROM sale_records"
    for c in SALE_COLUMNS
)

CATEGORY_CARDINALITY = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", count(DISTINCT \"{c}\") AS n_distinct, count(*) FILTER (WHERE \"{c}\" IS NULL) AS n_null FROM sale_records"
    for c in SALE_TEXT_COLUMNS
)

TARGET_SUMMARY = """
SELECT CAST(min(SalePrice) AS DOUBLE) AS min_price, CAST(max(SalePrice) AS DOUBLE) AS max_price,
       avg(SalePrice) AS mean_price, median(CAST(SalePrice AS DOUBLE)) AS median_price,
       stddev_samp(SalePrice) AS std_price
FROM sale_records
"""

DESCRIBE_FEATURES = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS "column", count("{c}") AS count,
       round_even(avg("{c}") * 100, 0) / 100 AS mean, round_even(stddev_samp("{c}") * 100, 0) / 100 AS std,
       round_even(min("{c}") * 100, 0) / 100 AS min,
       round_even(quantile_cont(CAST("{c}" AS DOUBLE), 0.25) * 100, 0) / 100 AS p25,
       round_even(quantile_cont(CAST("{c}" AS DOUBLE), 0.5) * 100, 0) / 100 AS p50,
       round_even(quantile_cont(CAST("{c}" AS DOUBLE), 0.75) * 100, 0) / 100 AS p75,
       round_even(max("{c}") * 100, 0) / 100 AS max
FROM sale_records"""
    for c in ("GrLivArea", "TotalBsmtSF")
)


def _histogram(column: str, value: str, source: str = "sale_records") -> str:
    return f"""
SELECT '{column}' AS "column", CAST(b.bin AS INTEGER) AS bin,
       r.lo + b.bin * r.w AS lo_edge, r.lo + (b.bin + 1) * r.w AS hi_edge,
       count(v.x) AS n
FROM (
  SELECT lo, hi, (hi - lo) / 30 AS w FROM (
    SELECT CASE WHEN count(x) = 0 THEN 0.0 WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
           CASE WHEN count(x) = 0 THEN 1.0 WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
    FROM (SELECT CAST({value} AS DOUBLE) AS x FROM {source})
  )
) r
CROSS JOIN range(0, 30) b(bin)
LEFT JOIN (SELECT CAST({value} AS DOUBLE) AS x FROM {source} WHERE {value} IS NOT NULL) v
  ON (v.x >= r.lo + b.bin * r.w OR b.bin = 0)
 AND (v.x < r.lo + (b.bin + 1) * r.w OR b.bin = 29)
GROUP BY b.bin, r.lo, r.w
"""


HISTOGRAM = "UNION ALL".join(_histogram(c, f'"{c}"') for c in ("GrLivArea", "TotalBsmtSF", "SalePrice"))

LOG_HISTOGRAM = _histogram("SalePrice", 'ln(1 + "SalePrice")')

TOP_VALUES = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS "column", CAST(row_number() OVER (ORDER BY count(*) DESC, "{c}") AS INTEGER) AS rank,
         "{c}" AS value, count(*) AS n
  FROM sale_records WHERE "{c}" IS NOT NULL GROUP BY "{c}"
) WHERE rank <= 5"""
    for c in ("Neighborhood", "HouseStyle")
)

# Fitted preparation over the priced sales: medians, modes, moments of filled values, dictionaries.
FITTED = CURRENT + """,
medians AS (
  SELECT median(CAST(GrLivArea AS DOUBLE)) AS m_liv, median(TotalBsmtSF) AS m_bsmt,
         count(*) FILTER (WHERE GrLivArea IS NULL) AS z_liv, count(*) FILTER (WHERE TotalBsmtSF IS NULL) AS z_bsmt
  FROM priced
),
modes AS (
  SELECT (SELECT Neighborhood FROM priced WHERE Neighborhood IS NOT NULL GROUP BY Neighborhood
          ORDER BY count(*) DESC, Neighborhood LIMIT 1) AS m_nb,
         (SELECT HouseStyle FROM priced WHERE HouseStyle IS NOT NULL GROUP BY HouseStyle
          ORDER BY count(*) DESC, HouseStyle LIMIT 1) AS m_hs
),
filled AS (
  SELECT p.Id, coalesce(CAST(p.GrLivArea AS DOUBLE), m.m_liv) AS GrLivArea,
         coalesce(p.TotalBsmtSF, m.m_bsmt) AS TotalBsmtSF,
         coalesce(p.Neighborhood, o.m_nb, 'Unknown') AS Neighborhood,
         coalesce(p.HouseStyle, o.m_hs, 'Unknown') AS HouseStyle, p.SalePrice
  FROM priced p, medians m, modes o
),
moments AS (
  SELECT avg(GrLivArea) AS mu_liv, stddev_pop(GrLivArea) AS sd_liv, min(GrLivArea) AS lo_liv, max(GrLivArea) AS hi_liv,
         avg(TotalBsmtSF) AS mu_bsmt, stddev_pop(TotalBsmtSF) AS sd_bsmt, min(TotalBsmtSF) AS lo_bsmt, max(TotalBsmtSF) AS hi_bsmt
  FROM filled
),
dictionary AS (
  SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS code,
         count(*) OVER (PARTITION BY "column") AS n_classes
  FROM (SELECT DISTINCT 'Neighborhood' AS "column", Neighborhood AS value FROM filled
        UNION ALL SELECT DISTINCT 'HouseStyle', HouseStyle FROM filled)
),
prepared AS (
  SELECT f.Id,
         CASE WHEN lo_liv = hi_liv THEN 0.0 ELSE (f.GrLivArea - mu_liv) / sd_liv END AS GrLivArea_scaled,
         CASE WHEN lo_bsmt = hi_bsmt THEN 0.0 ELSE (f.TotalBsmtSF - mu_bsmt) / sd_bsmt END AS TotalBsmtSF_scaled,
         dn.code AS Neighborhood_encoded, dh.code AS HouseStyle_encoded, f.SalePrice
  FROM filled f CROSS JOIN moments
  JOIN dictionary dn ON dn."column" = 'Neighborhood' AND dn.value = f.Neighborhood
  JOIN dictionary dh ON dh."column" = 'HouseStyle' AND dh.value = f.HouseStyle
)
"""

IMPUTE_MEDIAN = FITTED + "SELECT Id, GrLivArea, TotalBsmtSF FROM filled"

IMPUTE_MODE = FITTED + "SELECT Id, Neighborhood, HouseStyle FROM filled"

STANDARD_SCALE = FITTED + "SELECT Id, GrLivArea_scaled, TotalBsmtSF_scaled FROM prepared"

CATEGORY_DICTIONARY = FITTED + "SELECT \"column\", value, code, n_classes FROM dictionary"

LABEL_ENCODE = FITTED + "SELECT Id, Neighborhood_encoded, HouseStyle_encoded FROM prepared"

PREPARE_FEATURES = FITTED + "SELECT * FROM prepared"

FILL_VALUES = FITTED + """
SELECT 'GrLivArea' AS "column", m_liv AS fill_number, CAST(NULL AS VARCHAR) AS fill_text, z_liv AS n_filled FROM medians
UNION ALL SELECT 'TotalBsmtSF', m_bsmt, NULL, z_bsmt FROM medians
UNION ALL SELECT 'Neighborhood', NULL, coalesce(m_nb, 'Unknown'), (SELECT count(*) FROM priced WHERE Neighborhood IS NULL) FROM modes
UNION ALL SELECT 'HouseStyle', NULL, coalesce(m_hs, 'Unknown'), (SELECT count(*) FROM priced WHERE HouseStyle IS NULL) FROM modes
"""

SCALING_STATS = FITTED + """
SELECT 'GrLivArea' AS "column", mu_liv AS mean, sd_liv AS std_pop, lo_liv AS min, hi_liv AS max FROM moments
UNION ALL SELECT 'TotalBsmtSF', mu_bsmt, sd_bsmt, lo_bsmt, hi_bsmt FROM moments
"""

# The split: the ceil(0.2 n) smallest (md5('42:' || Id), Id) pairs are the test rows.
SPLIT = CURRENT + """,
ranked AS (
  SELECT Id, row_number() OVER (ORDER BY md5(concat('42:', CAST(Id AS VARCHAR))), Id) AS r,
         count(*) OVER () AS n
  FROM priced
)
"""

TRAIN_TEST_SPLIT = SPLIT + "SELECT Id, r <= ceil(n / 5) AS is_test FROM ranked"

TABLE_SHAPE = CURRENT + """
SELECT 'sale_records' AS table_name, count(*) AS n_rows, 31 AS n_cols FROM sale_records
UNION ALL SELECT 'current_sales', count(*), 31 FROM current_sales
UNION ALL SELECT 'priced_sales', count(*), 31 FROM priced
UNION ALL SELECT 'features', count(*), 4 FROM priced
UNION ALL SELECT 'train', count(*) - CAST(ceil(count(*) / 5) AS BIGINT), 4 FROM priced
UNION ALL SELECT 'test', CAST(ceil(count(*) / 5) AS BIGINT), 4 FROM priced
"""

UNSEEN_CATEGORIES = FITTED + """
SELECT l.listing_id, 'Neighborhood' AS "column", coalesce(l.Neighborhood, o.m_nb, 'Unknown') AS value
FROM new_listings l, modes o
WHERE coalesce(l.Neighborhood, o.m_nb, 'Unknown') NOT IN (SELECT value FROM dictionary WHERE "column" = 'Neighborhood')
UNION ALL
SELECT l.listing_id, 'HouseStyle', coalesce(l.HouseStyle, o.m_hs, 'Unknown')
FROM new_listings l, modes o
WHERE coalesce(l.HouseStyle, o.m_hs, 'Unknown') NOT IN (SELECT value FROM dictionary WHERE "column" = 'HouseStyle')
"""

# New listings prepared with the state fitted on priced sales; unseen categories drop out of the joins.
LISTINGS_PREPARED = """
listings_prepared AS (
  SELECT l.listing_id,
         CASE WHEN lo_liv = hi_liv THEN 0.0 ELSE (coalesce(CAST(l.GrLivArea AS DOUBLE), m_liv) - mu_liv) / sd_liv END AS GrLivArea_scaled,
         CASE WHEN lo_bsmt = hi_bsmt THEN 0.0 ELSE (coalesce(l.TotalBsmtSF, m_bsmt) - mu_bsmt) / sd_bsmt END AS TotalBsmtSF_scaled,
         dn.code AS Neighborhood_encoded, dh.code AS HouseStyle_encoded
  FROM new_listings l CROSS JOIN medians CROSS JOIN modes CROSS JOIN moments
  JOIN dictionary dn ON dn."column" = 'Neighborhood' AND dn.value = coalesce(l.Neighborhood, m_nb, 'Unknown')
  JOIN dictionary dh ON dh."column" = 'HouseStyle' AND dh.value = coalesce(l.HouseStyle, m_hs, 'Unknown')
)
"""

PREPARE_NEW_LISTINGS = FITTED + "," + LISTINGS_PREPARED + "SELECT * FROM listings_prepared"

CLASSIFY_COLUMNS = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name AS "column",
       CASE WHEN column_name = 'Id' THEN 'key'
            WHEN column_name = 'SalePrice' THEN 'target'
            WHEN data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'HUGEINT', 'FLOAT', 'DOUBLE')
              OR data_type LIKE 'DECIMAL%' THEN 'continuous'
            WHEN data_type = 'VARCHAR' THEN 'categorical'
            ELSE 'other' END AS role
FROM information_schema.columns WHERE table_name = 'sale_records'
"""

CATEGORY_VARIANTS = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{c}' AS "column", lower(regexp_replace(trim(nfc_normalize("{c}")), '\\s+', ' ', 'g')) AS normal_form,
         "{c}" AS value, count(*) AS n
  FROM sale_records WHERE "{c}" IS NOT NULL GROUP BY "{c}"
) WHERE normal_form IN (
  SELECT nf FROM (SELECT DISTINCT "{c}" AS v, lower(regexp_replace(trim(nfc_normalize("{c}")), '\\s+', ' ', 'g')) AS nf
                  FROM sale_records WHERE "{c}" IS NOT NULL) GROUP BY nf HAVING count(*) >= 2)"""
    for c in SALE_TEXT_COLUMNS
    if c != "Remarks"
)

# ----- least squares ---------------------------------------------------------------
MATRIX = ("GrLivArea_scaled", "TotalBsmtSF_scaled", "Neighborhood_encoded", "HouseStyle_encoded")


def _least_squares(source: str, name: str = "coef") -> str:
    """CTEs ending in ``<name>(intercept, b0..b3)``: least squares of SalePrice on MATRIX over ``source``.

    Population co-moments of the features and the target, then Gauss-Jordan
    elimination of the 4 x 4 system, one CTE per pivot.
    """
    k = len(MATRIX)
    sel = [f"avg({x}) AS m{i}" for i, x in enumerate(MATRIX)] + ["avg(SalePrice) AS my"]
    sel += [f"covar_pop({MATRIX[i]}, {MATRIX[j]}) AS a{i}_{j}" for i in range(k) for j in range(k)]
    sel += [f"covar_pop({x}, SalePrice) AS c{i}" for i, x in enumerate(MATRIX)]
    ctes = [f"{name}_s0 AS (SELECT {', '.join(sel)} FROM {source})"]
    keep = [f"m{i}" for i in range(k)] + ["my"]
    for p in range(k):
        cols = list(keep)
        for i in range(k):
            for j in range(k):
                if i == p:
                    cols.append(f"a{p}_{j} / a{p}_{p} AS a{i}_{j}")
                else:
                    cols.append(f"a{i}_{j} - a{i}_{p} * (a{p}_{j} / a{p}_{p}) AS a{i}_{j}")
            if i == p:
                cols.append(f"c{p} / a{p}_{p} AS c{i}")
            else:
                cols.append(f"c{i} - a{i}_{p} * (c{p} / a{p}_{p}) AS c{i}")
        ctes.append(f"{name}_s{p + 1} AS (SELECT {', '.join(cols)} FROM {name}_s{p})")
    intercept = "my - (" + " + ".join(f"c{i} * m{i}" for i in range(k)) + ")"
    ctes.append(f"{name} AS (SELECT {intercept} AS intercept, {', '.join(f'c{i} AS b{i}' for i in range(k))} FROM {name}_s{k})")
    return ",\n".join(ctes)


def _prediction(alias: str, coef: str = "coef") -> str:
    return f"{coef}.intercept + " + " + ".join(f"{coef}.b{i} * {alias}.{x}" for i, x in enumerate(MATRIX))


FIT_LINEAR = FITTED + ",\n" + _least_squares("prepared") + """
SELECT 'intercept' AS term, intercept AS coefficient FROM coef
""" + "".join(f"UNION ALL SELECT '{x}', b{i} FROM coef\n" for i, x in enumerate(MATRIX))

LINEAR_PRICE_SLICE = FITTED + """,
ranked AS (
  SELECT Id, row_number() OVER (ORDER BY md5(concat('42:', CAST(Id AS VARCHAR))), Id) AS r, count(*) OVER () AS n
  FROM priced
),
flagged AS (SELECT p.*, r.r <= ceil(r.n / 5) AS is_test FROM prepared p JOIN ranked r ON p.Id = r.Id),
train AS (SELECT * FROM flagged WHERE NOT is_test),
""" + _least_squares("train") + """,
scored AS (
  SELECT t.SalePrice AS y, greatest(""" + _prediction("t") + """, 0) AS p
  FROM flagged t CROSS JOIN coef WHERE t.is_test
)
SELECT 'Linear Regression' AS model, count(*) AS n_test,
       round_even(sqrt(avg(pow(ln(1 + greatest(y, 0)) - ln(1 + p), 2))) * 1000000, 0) / 1000000 AS rmsle
FROM scored
"""

# Listings priced by the least-squares line fitted on all prepared priced sales (CTEs ending in ``listing_prices``).
LISTING_PRICES = FITTED + "," + LISTINGS_PREPARED + ",\n" + _least_squares("prepared") + """,
listing_prices AS (
  SELECT lp.listing_id, greatest(""" + _prediction("lp") + """, 0) AS predicted_price
  FROM listings_prepared lp CROSS JOIN coef
)
"""

LINEAR_PRICE_LISTINGS = LISTING_PRICES + "SELECT listing_id, predicted_price FROM listing_prices"

# ----- monitoring reports ----------------------------------------------------------
ARRIVAL_LAG_PROFILE = """
SELECT lag_months, count(*) AS n_records, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT (year(received_at) * 12 + month(received_at)) - (YrSold * 12 + MoSold) AS lag_months FROM sale_records)
GROUP BY lag_months
"""

PRICE_CHANGE_BY_NEIGHBORHOOD = CURRENT + "," + CORRECTIONS + """
SELECT c.Neighborhood, count(*) AS n_multi_version, count(*) FILTER (WHERE log.price_changed) AS n_price_changed,
       count(*) FILTER (WHERE first_price IS NOT NULL AND last_price IS NOT NULL) AS n_both_priced,
       avg(CAST(last_price - first_price AS DOUBLE)) AS mean_change,
       avg(CASE WHEN first_price > 0 THEN CAST(last_price - first_price AS DOUBLE) / first_price END) AS mean_relative_change
FROM log JOIN current_sales c ON log.Id = c.Id
GROUP BY c.Neighborhood
"""

LISTING_PRICE_GAP = LISTING_PRICES + """
SELECT l.Neighborhood, count(*) AS n_listings, count(l.AskingPrice) AS n_with_asking,
       avg(p.predicted_price - l.AskingPrice) AS mean_gap, avg(abs(p.predicted_price - l.AskingPrice)) AS mean_abs_gap,
       avg(CASE WHEN l.AskingPrice > 0 THEN p.predicted_price / l.AskingPrice END) AS mean_ratio
FROM listing_prices p JOIN new_listings l ON p.listing_id = l.listing_id
GROUP BY l.Neighborhood
"""

# Preparation fitted on the training rows of the split only, applied to every priced sale;
# rows whose filled category is absent from the training dictionary are left out.
PREPARE_FEATURES_TRAIN_FIT = CURRENT + """,
ranked AS (
  SELECT Id, row_number() OVER (ORDER BY md5(concat('42:', CAST(Id AS VARCHAR))), Id) AS r, count(*) OVER () AS n
  FROM priced
),
flagged AS (SELECT p.*, r.r <= ceil(r.n / 5) AS is_test FROM priced p JOIN ranked r ON p.Id = r.Id),
train AS (SELECT * FROM flagged WHERE NOT is_test),
medians AS (SELECT median(CAST(GrLivArea AS DOUBLE)) AS m_liv, median(TotalBsmtSF) AS m_bsmt FROM train),
modes AS (
  SELECT (SELECT Neighborhood FROM train WHERE Neighborhood IS NOT NULL GROUP BY Neighborhood
          ORDER BY count(*) DESC, Neighborhood LIMIT 1) AS m_nb,
         (SELECT HouseStyle FROM train WHERE HouseStyle IS NOT NULL GROUP BY HouseStyle
          ORDER BY count(*) DESC, HouseStyle LIMIT 1) AS m_hs
),
filled AS (
  SELECT f.Id, f.is_test, coalesce(CAST(f.GrLivArea AS DOUBLE), m.m_liv) AS GrLivArea,
         coalesce(f.TotalBsmtSF, m.m_bsmt) AS TotalBsmtSF,
         coalesce(f.Neighborhood, o.m_nb, 'Unknown') AS Neighborhood,
         coalesce(f.HouseStyle, o.m_hs, 'Unknown') AS HouseStyle, f.SalePrice
  FROM flagged f, medians m, modes o
),
moments AS (
  SELECT avg(GrLivArea) AS mu_liv, stddev_pop(GrLivArea) AS sd_liv, min(GrLivArea) AS lo_liv, max(GrLivArea) AS hi_liv,
         avg(TotalBsmtSF) AS mu_bsmt, stddev_pop(TotalBsmtSF) AS sd_bsmt, min(TotalBsmtSF) AS lo_bsmt, max(TotalBsmtSF) AS hi_bsmt
  FROM filled WHERE NOT is_test
),
dictionary AS (
  SELECT "column", value, row_number() OVER (PARTITION BY "column" ORDER BY value) - 1 AS code
  FROM (SELECT DISTINCT 'Neighborhood' AS "column", Neighborhood AS value FROM filled WHERE NOT is_test
        UNION ALL SELECT DISTINCT 'HouseStyle', HouseStyle FROM filled WHERE NOT is_test)
)
SELECT f.Id,
       CASE WHEN lo_liv = hi_liv THEN 0.0 ELSE (f.GrLivArea - mu_liv) / sd_liv END AS GrLivArea_scaled,
       CASE WHEN lo_bsmt = hi_bsmt THEN 0.0 ELSE (f.TotalBsmtSF - mu_bsmt) / sd_bsmt END AS TotalBsmtSF_scaled,
       dn.code AS Neighborhood_encoded, dh.code AS HouseStyle_encoded, f.SalePrice, f.is_test
FROM filled f CROSS JOIN moments
JOIN dictionary dn ON dn."column" = 'Neighborhood' AND dn.value = f.Neighborhood
JOIN dictionary dh ON dh."column" = 'HouseStyle' AND dh.value = f.HouseStyle
"""

# ----- CSV export files (from the feed_lines view: one row per text line) -----------------
# Header of the export files and the declared type of each column.
FEED_COLUMNS = (
    ("Id", "BIGINT"), ("MSSubClass", "BIGINT"), ("LotFrontage", "DOUBLE"), ("LotArea", "BIGINT"),
    ("Neighborhood", "VARCHAR"), ("BldgType", "VARCHAR"), ("HouseStyle", "VARCHAR"), ("RoofStyle", "VARCHAR"),
    ("OverallQual", "BIGINT"), ("YearBuilt", "BIGINT"), ("TotalBsmtSF", "DOUBLE"), ("GrLivArea", "BIGINT"),
    ("GarageArea", "DOUBLE"), ("CentralAir", "BOOLEAN"), ("SaleDate", "VARCHAR"), ("Remarks", "VARCHAR"),
    ("SalePrice", "DOUBLE"),
)
# Field texts read as missing values.
FEED_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A",
    "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)
_NA_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in FEED_NA_TOKENS)
_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?'"
_BOOL = "('True', 'False')"

# Fields split on commas outside double quotes; a quoted field loses its quotes and doubled quotes.
FEED_FIELDS = """
parsed AS (
  SELECT file_name, line_no,
         list_transform(
           regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
           lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                     THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
  FROM feed_lines WHERE line_no > 1 AND line <> ''
),
texts AS (
  SELECT file_name, line_no, len(fields) AS n_fields,
         """ + ",\n         ".join(
    f"CASE WHEN fields[{i + 1}] IN ({_NA_LIST}) THEN NULL ELSE fields[{i + 1}] END AS \"{c}\"" for i, (c, _) in enumerate(FEED_COLUMNS)
) + """
  FROM parsed
)
"""


def _fits_sql(c: str, t: str) -> str:
    if t == "BIGINT":
        return f"(\"{c}\" IS NULL OR (regexp_full_match(\"{c}\", {_INT}) AND TRY_CAST(\"{c}\" AS BIGINT) IS NOT NULL))"
    if t == "DOUBLE":
        return f"(\"{c}\" IS NULL OR regexp_full_match(\"{c}\", {_DEC}))"
    if t == "BOOLEAN":
        return f"(\"{c}\" IS NULL OR \"{c}\" IN {_BOOL})"
    return "true"


def _typed_sql(c: str, t: str) -> str:
    if t == "BOOLEAN":
        return f"CASE WHEN \"{c}\" = 'True' THEN true WHEN \"{c}\" IS NOT NULL THEN false END AS \"{c}\""
    if t == "VARCHAR":
        return f"\"{c}\""
    return f"CAST(\"{c}\" AS {t}) AS \"{c}\""


FEED_TYPED = "WITH " + FEED_FIELDS + """,
typed AS (
  SELECT """ + ", ".join(_typed_sql(c, t) for c, t in FEED_COLUMNS) + """
  FROM texts WHERE n_fields = 17 AND """ + " AND ".join(_fits_sql(c, t) for c, t in FEED_COLUMNS) + """
)
"""

INGEST_SALE_FEED = FEED_TYPED + "SELECT * FROM typed"

FEED_DUPLICATES = FEED_TYPED + """
SELECT Id, count(*) AS n_lines, count(DISTINCT typed) AS n_distinct
FROM typed WHERE Id IS NOT NULL GROUP BY Id HAVING count(*) >= 2
"""


def _scan_type(i: int, c: str) -> str:
    v = f'"{c}"'
    return f"""SELECT {i + 1} AS position, '{c}' AS "column",
       CASE WHEN count({v}) = 0 THEN 'double'
            WHEN count(*) FILTER (WHERE regexp_full_match({v}, {_INT}) AND TRY_CAST({v} AS BIGINT) IS NOT NULL) = count({v})
                 AND count({v}) = count(*) THEN 'bigint'
            WHEN count(*) FILTER (WHERE regexp_full_match({v}, {_DEC})) = count({v}) THEN 'double'
            WHEN count(*) FILTER (WHERE {v} IN {_BOOL}) = count({v}) THEN 'boolean'
            ELSE 'string' END AS spark_type
FROM texts"""


CSV_SCAN = "WITH " + FEED_FIELDS + "\nUNION ALL\n".join(_scan_type(i, c) for i, (c, _) in enumerate(FEED_COLUMNS))


def _name(c: str) -> str:
    """Normal form of a name: NFC, white space trimmed and collapsed, lower case."""
    return f"lower(regexp_replace(trim(nfc_normalize({c})), '\\s+', ' ', 'g'))"


SUSPECT_PRICES = CURRENT + f""",
logs AS (SELECT Id, Neighborhood, SalePrice, {_name("Neighborhood")} AS name, ln(1 + greatest(SalePrice, 0)) AS x FROM priced),
quartiles AS (SELECT name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM logs GROUP BY name),
fenced AS (
  SELECT Id, Neighborhood, SalePrice, x, q1 - 3 * (q3 - q1) AS low_fence, q3 + 3 * (q3 - q1) AS high_fence
  FROM logs JOIN quartiles USING (name)
)
SELECT Id, Neighborhood, SalePrice, CASE WHEN x < low_fence THEN 'low' ELSE 'high' END AS side, low_fence, high_fence
FROM fenced WHERE x < low_fence - 1e-9 OR x > high_fence + 1e-9
"""


def _spelled(c: str) -> str:
    """CTE ``spelled_<c>(name, spelling, known)``: the most frequent value of each name, sales before listings."""
    return f"""spelled_{c} AS (
  SELECT name, first(value ORDER BY sold DESC, CASE WHEN sold = 0 THEN listed ELSE 0 END DESC, value) AS spelling, max(sold) > 0 AS known
  FROM (SELECT value, {_name("value")} AS name, count(*) FILTER (WHERE is_sale) AS sold, count(*) FILTER (WHERE NOT is_sale) AS listed
        FROM (SELECT {c} AS value, true AS is_sale FROM priced UNION ALL SELECT {c}, false FROM new_listings)
        WHERE value IS NOT NULL GROUP BY value)
  GROUP BY name
)"""


HARMONISE_NAMES = CURRENT + f""",
{_spelled("Neighborhood")},
{_spelled("HouseStyle")}
SELECT l.listing_id, n.spelling AS Neighborhood, h.spelling AS HouseStyle, coalesce(n.known, true) AND coalesce(h.known, true) AS known
FROM new_listings l
LEFT JOIN spelled_Neighborhood n ON n.name = {_name("l.Neighborhood")}
LEFT JOIN spelled_HouseStyle h ON h.name = {_name("l.HouseStyle")}
"""

# Every sale of a listing's neighbourhood and style is ranked; the job reaches the same five without comparing them all.
COMPARABLE_SALES = FITTED + f""",
homes AS (
  SELECT f.Id, f.GrLivArea AS liv, f.TotalBsmtSF AS bsmt, {_name("f.Neighborhood")} AS nb, {_name("f.HouseStyle")} AS hs,
         p.YrSold, p.MoSold, p.SalePrice
  FROM filled f JOIN priced p ON f.Id = p.Id
),
asked AS (
  SELECT listing_id, coalesce(GrLivArea, m_liv) AS liv, coalesce(TotalBsmtSF, m_bsmt) AS bsmt,
         {_name("coalesce(Neighborhood, m_nb)")} AS nb, {_name("coalesce(HouseStyle, m_hs)")} AS hs
  FROM new_listings, medians, modes
),
pairs AS (
  SELECT a.listing_id, h.Id, abs(a.liv - h.liv) + abs(a.bsmt - h.bsmt) AS distance, h.SalePrice, h.YrSold, h.MoSold
  FROM asked a JOIN homes h ON a.nb = h.nb AND a.hs = h.hs
)
SELECT listing_id, CAST(rank AS INTEGER) AS rank, Id, distance, SalePrice
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY distance, YrSold DESC, MoSold DESC, Id) AS rank FROM pairs)
WHERE rank <= 5
"""
