"""Reference SQL for the queries of :mod:`tidemark.plans.queries`, in DuckDB's dialect.

Each constant states, as plain SQL over the landed tables (views named
``price_paid_history``, ``price_paid_monthly`` and ``area_document``), what the
query of the same name returns. The test suite runs both and compares them; the
SQL is a specification, not an execution path.

Notes on matching Spark exactly:

* The default price cap is Spark's approximate 0.995 quantile with relative error
  0.01. Spark answers any quantile at or above ``1 - error`` with the maximum, so
  that cap keeps every row, and the SQL silver applies no cap.
* Dates must be written exactly ``yyyy-MM-dd HH:mm``; DuckDB's parser alone also
  accepts one-digit fields, hence the pattern check.
* Rounding goes through text, as Spark rounds the decimal a double prints as.
"""

from __future__ import annotations

FEED = (
    "transaction_id, price, transfer_date, postcode, property_type, old_new, duration, paon, saon,"
    " street, locality, town_city, district, county, ppd_type, record_status"
)

# Round half away from zero to 2 places on the printed decimal value.
ROUND2 = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)"


def _round2(x: str) -> str:
    return ROUND2.format(x=x)


def _pct(new: str, base: str) -> str:
    return (
        f"CASE WHEN {base} = 0 THEN NULL ELSE "
        + _round2(f"(CAST({new} AS DOUBLE) - CAST({base} AS DOUBLE)) / CAST({base} AS DOUBLE) * 100")
        + " END"
    )


VALID_DATE = (
    "(regexp_full_match(transfer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}')"
    " AND try_strptime(transfer_date, '%Y-%m-%d %H:%M') IS NOT NULL)"
)
SALE_DATE = f"CASE WHEN {VALID_DATE} THEN CAST(try_strptime(transfer_date, '%Y-%m-%d %H:%M') AS DATE) END"

SILVER_SELECT = """
  SELECT transaction_id, price, sale_date AS transfer_date,
         trim(upper(postcode), ' ') AS postcode,
         split_part(trim(upper(postcode), ' '), ' ', 1) AS postcode_district,
         property_type, old_new, duration, street, town_city, district, county, ppd_type,
         sale_date BETWEEN DATE '2017-01-01' AND DATE '2020-06-30' AS is_baseline,
         sale_date BETWEEN DATE '2020-07-01' AND DATE '2021-07-19' AS is_lotr_active,
         sale_date BETWEEN DATE '2021-01-31' AND DATE '2022-12-31' AS is_bno_active,
         sale_date >= DATE '2023-01-01' AS is_post_wave,
         CAST(year(sale_date) AS INTEGER) AS year
"""


def _precap(source: str, statuses: str = "'A'") -> str:
    return f"""
  SELECT * FROM (SELECT *, {SALE_DATE} AS sale_date FROM {source}
                 WHERE record_status IN ({statuses}) AND price > 0 AND postcode IS NOT NULL)
  WHERE sale_date >= DATE '2017-01-01'
"""


AREAS_CTE = """
areas AS (SELECT UNNEST(areas, recursive := true) FROM area_document),
lookup AS (
  SELECT pc AS postcode_district,
         CASE WHEN bool_or(tier = 'high') THEN 'high' ELSE 'medium' END AS hk_concentration
  FROM (SELECT hk_concentration AS tier, UNNEST(postcodes) AS pc FROM areas
        WHERE hk_concentration IN ('high', 'medium'))
  WHERE pc IS NOT NULL GROUP BY pc)
"""

PERIOD_CASE = """CASE WHEN is_baseline THEN 'P0_baseline'
            WHEN is_lotr_active AND NOT is_bno_active THEN 'P1_lotr_only'
            WHEN is_lotr_active AND is_bno_active THEN 'P1P2_overlap'
            WHEN NOT is_lotr_active AND is_bno_active THEN 'P2_bno_only'
            WHEN is_post_wave THEN 'P3_post_wave' ELSE 'other' END"""


def _tagged_ctes(silver_cte: str) -> str:
    return f"""WITH silver AS ({silver_cte}),
{AREAS_CTE},
tagged AS (
  SELECT s.*, coalesce(l.hk_concentration, 'none') AS hk_concentration,
         coalesce(l.hk_concentration, 'none') IN ('high', 'medium') AS is_hk_community,
         {PERIOD_CASE} AS period
  FROM silver s LEFT JOIN lookup l ON s.postcode_district = l.postcode_district AND s.postcode_district <> '')
"""


SILVER_SQL = SILVER_SELECT + " FROM (" + _precap("price_paid_history") + ")"

# Merge order of yearly and monthly rows: yearly first by drop_file, monthly by
# drop_month, then the greatest other columns (nulls smallest).
MERGED_RANKED = f"""
merged AS (
  SELECT {FEED}, NULL::VARCHAR AS drop_month, 0 AS src, drop_file AS drop_key FROM price_paid_history
  UNION ALL
  SELECT {FEED}, drop_month, 1 AS src, drop_month AS drop_key FROM price_paid_monthly),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY src DESC, drop_key DESC NULLS LAST,
      price DESC NULLS LAST, transfer_date DESC NULLS LAST, postcode DESC NULLS LAST,
      property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST,
      paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST,
      town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST,
      ppd_type DESC NULLS LAST, record_status DESC NULLS LAST, drop_month DESC NULLS LAST) AS rn
  FROM merged)
"""

CURRENT_SQL = f"""WITH {MERGED_RANKED}
SELECT {FEED}, drop_month FROM ranked
WHERE record_status IN ('A', 'C') AND (transaction_id IS NULL OR rn = 1)
"""

CURRENT_SILVER_SQL = SILVER_SELECT + " FROM (" + _precap("(" + CURRENT_SQL + ")", "'A', 'C'") + ")"

TAGGED = _tagged_ctes(SILVER_SQL)
CURRENT_TAGGED = _tagged_ctes(CURRENT_SILVER_SQL)


def _price_by_postcode_period(ctes: str) -> str:
    return ctes + f"""
SELECT postcode_district, county, period, hk_concentration, is_hk_community,
       median(price) AS median_price, count(transaction_id) AS txn_volume,
       {_round2('avg(price)')} AS avg_price
FROM tagged GROUP BY ALL
"""


def _monthly(ctes: str) -> str:
    return ctes + """
SELECT postcode_district, county, strftime(transfer_date, '%Y-%m') AS year_month, hk_concentration,
       is_hk_community, period, median(price) AS median_price, count(transaction_id) AS txn_count
FROM tagged GROUP BY ALL
"""


def _uplift(ctes: str, base: str = "P0_baseline", target: str = "P2_bno_only", b: str = "baseline", t: str = "bno",
            keys: str = "postcode_district, county, hk_concentration", key_filter: str = "county IS NOT NULL") -> str:
    join_on = " AND ".join(f"x.{k.strip()} = y.{k.strip()}" for k in keys.split(","))
    return ctes + f""",
bx AS (SELECT {keys}, median(price) AS m, count(transaction_id) AS v FROM tagged
       WHERE period = '{base}' AND {key_filter} GROUP BY ALL),
ty AS (SELECT {keys}, median(price) AS m, count(transaction_id) AS v FROM tagged
       WHERE period = '{target}' AND {key_filter} GROUP BY ALL)
SELECT {", ".join("x." + k.strip() for k in keys.split(","))},
       x.m AS {b}_median_price, x.v AS {b}_txn_volume, y.m AS {t}_median_price, y.v AS {t}_txn_volume,
       {_pct('y.m', 'x.m')} AS price_uplift_pct, {_pct('y.v', 'x.v')} AS volume_change_pct
FROM bx x JOIN ty y ON {join_on.replace('x.', 'x.').replace('y.', 'y.')}
"""


def _vs_national(ctes: str) -> str:
    return ctes + f""",
nat AS (SELECT period, median(price) AS national_median_price FROM tagged GROUP BY period),
hk AS (SELECT period, hk_concentration, median(price) AS hk_median_price FROM tagged
       WHERE is_hk_community GROUP BY ALL)
SELECT hk.period, hk_concentration, hk_median_price, national_median_price,
       {_pct('hk_median_price', 'national_median_price')} AS premium_pct
FROM hk JOIN nat USING (period)
"""


PRICE_CAP_QUANTILE = f"SELECT max(price) AS price_cap FROM ({_precap('price_paid_history')})"

BRONZE_TO_SILVER = SILVER_SQL

TRIM_OUTLIERS_BY_COUNTY = f"""WITH s AS ({SILVER_SQL}),
ranked AS (SELECT county, price, row_number() OVER (PARTITION BY county ORDER BY price) AS r,
    count(*) OVER (PARTITION BY county) AS n FROM s),
cap AS (SELECT county, min(price) AS c FROM ranked WHERE r >= (n * 995 + 999) // 1000 GROUP BY county)
SELECT s.* FROM s JOIN cap ON s.county IS NOT DISTINCT FROM cap.county WHERE s.price <= cap.c
"""

TRIM_OUTLIERS_EXACT = f"""WITH s AS ({SILVER_SQL}),
ranked AS (SELECT price, row_number() OVER (ORDER BY price) AS r, count(*) OVER () AS n FROM s),
cap AS (SELECT min(price) AS c FROM ranked WHERE r >= (n * 995 + 999) // 1000)
SELECT s.* FROM s, cap WHERE s.price <= cap.c
"""

DEDUPE_TRANSACTIONS = f"""
SELECT {FEED}, drop_file FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY drop_file DESC NULLS LAST,
      price DESC NULLS LAST, transfer_date DESC NULLS LAST, postcode DESC NULLS LAST,
      property_type DESC NULLS LAST, old_new DESC NULLS LAST, duration DESC NULLS LAST,
      paon DESC NULLS LAST, saon DESC NULLS LAST, street DESC NULLS LAST, locality DESC NULLS LAST,
      town_city DESC NULLS LAST, district DESC NULLS LAST, county DESC NULLS LAST,
      ppd_type DESC NULLS LAST, record_status DESC NULLS LAST) AS rn
  FROM price_paid_history)
WHERE transaction_id IS NULL OR rn = 1
"""

BRONZE_TO_SILVER_DEDUPED = SILVER_SELECT + " FROM (" + _precap("(" + DEDUPE_TRANSACTIONS.replace(
    "FROM price_paid_history)",
    f"FROM price_paid_history WHERE record_status = 'A' AND price > 0 AND postcode IS NOT NULL AND {VALID_DATE}"
    " AND try_strptime(transfer_date, '%Y-%m-%d %H:%M') >= DATE '2017-01-01')",
) + ")") + ")"

REASON_CASE = f"""CASE WHEN record_status IS DISTINCT FROM 'A' THEN 'status'
     WHEN price IS NULL OR price <= 0 THEN 'price'
     WHEN postcode IS NULL THEN 'postcode'
     WHEN NOT {VALID_DATE} OR transfer_date IS NULL THEN 'date'
     WHEN CAST(try_strptime(transfer_date, '%Y-%m-%d %H:%M') AS DATE) < DATE '2017-01-01' THEN 'before_2017'
     END"""

CLEANING_REJECTS_REPORT = f"""
WITH r AS (SELECT coalesce({REASON_CASE}, 'kept') AS reason FROM price_paid_history),
reasons AS (SELECT * FROM (VALUES ('status'), ('price'), ('postcode'), ('date'), ('before_2017'),
                                  ('price_cap'), ('kept')) t(reason))
SELECT reasons.reason, count(r.reason) AS row_count
FROM reasons LEFT JOIN r ON r.reason = reasons.reason GROUP BY reasons.reason
"""

QUARANTINE_REJECTED_ROWS = f"""
SELECT * FROM (SELECT {FEED}, drop_file, {REASON_CASE} AS reason FROM price_paid_history)
WHERE reason IS NOT NULL
"""

TAG_SILVER = TAGGED + "SELECT * FROM tagged"

TIER_LOOKUP = "WITH " + AREAS_CTE + "SELECT * FROM lookup"

PRICE_BY_POSTCODE_PERIOD = _price_by_postcode_period(TAGGED)
PRICE_MONTHLY_TIMESERIES = _monthly(TAGGED)

BASELINE_PERIOD_STATS = TAGGED + """
SELECT postcode_district, county, hk_concentration, median(price) AS baseline_median_price,
       count(transaction_id) AS baseline_txn_volume
FROM tagged WHERE period = 'P0_baseline' GROUP BY ALL
"""

BNO_PERIOD_STATS = TAGGED + """
SELECT postcode_district, county, hk_concentration, median(price) AS bno_median_price,
       count(transaction_id) AS bno_txn_volume
FROM tagged WHERE period = 'P2_bno_only' GROUP BY ALL
"""

UPLIFT_SUMMARY = _uplift(TAGGED)

NATIONAL_MEDIAN_BY_PERIOD = TAGGED + "SELECT period, median(price) AS national_median_price FROM tagged GROUP BY period"

TIER_MEDIAN_BY_PERIOD = TAGGED + """
SELECT period, hk_concentration, median(price) AS hk_median_price FROM tagged WHERE is_hk_community GROUP BY ALL
"""

HK_VS_NATIONAL_COMPARISON = _vs_national(TAGGED)

PERIOD_LABEL_COUNTS = TAGGED + "SELECT period, count(*) AS rows FROM tagged GROUP BY period"

SALES_IN_PERIODS = TAGGED + "SELECT * FROM tagged WHERE period IN ('P0_baseline', 'P2_bno_only')"

COMMUNITY_SALES = TAGGED + "SELECT * FROM tagged WHERE is_hk_community"

ROW_COUNTS = f"""
SELECT (SELECT count(*) FROM ({SILVER_SQL})) AS silver_rows,
       (SELECT sum(len(areas)) FROM area_document) AS area_count,
       (SELECT count(*) FROM ({PRICE_MONTHLY_TIMESERIES})) AS timeseries_rows,
       (SELECT count(*) FROM ({PRICE_MONTHLY_TIMESERIES})) > 0 AS has_data
"""

MONTHLY_NATIONAL_SERIES = TAGGED + """
SELECT strftime(transfer_date, '%Y-%m') AS year_month, median(price) AS median_price,
       count(transaction_id) AS txn_count
FROM tagged GROUP BY 1
"""

MONTHLY_TIER_VS_NATIONAL = TAGGED + f""",
m AS (SELECT *, strftime(transfer_date, '%Y-%m') AS year_month FROM tagged),
nat AS (SELECT year_month, median(price) AS national_median_price FROM m GROUP BY 1),
hk AS (SELECT year_month, hk_concentration, median(price) AS hk_median_price,
              count(transaction_id) AS txn_count
       FROM m WHERE hk_concentration IN ('high', 'medium') GROUP BY ALL)
SELECT hk.year_month, hk_concentration, hk_median_price, national_median_price,
       {_pct('hk_median_price', 'national_median_price')} AS premium_pct, txn_count
FROM hk JOIN nat USING (year_month)
"""

YEARLY_DISTRICT_VOLUMES = f"""
SELECT year, postcode_district, count(transaction_id) AS txn_volume, median(price) AS median_price
FROM ({SILVER_SQL}) GROUP BY ALL
"""

DISTRICT_COUNTY_CONFLICTS = f"""
SELECT postcode_district, list_sort(list_distinct(list(county) FILTER (WHERE county IS NOT NULL))) AS counties,
       count(*) FILTER (WHERE county IS NULL) AS null_county_rows, count(*) AS rows
FROM ({SILVER_SQL}) GROUP BY postcode_district
HAVING count(DISTINCT county) >= 2
"""

DUPLICATE_TRANSACTION_REPORT = f"""
SELECT transaction_id, count(*) AS copies,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM price_paid_history p
                              WHERE p.transaction_id = h.transaction_id)) AS versions,
       bool_or(coalesce(record_status = 'D', false)) AS has_deletion,
       coalesce(list_sort(list_distinct(list(price) FILTER (WHERE price IS NOT NULL))), []) AS prices
FROM price_paid_history h WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

APPLY_MONTHLY_UPDATES = CURRENT_SQL

UPSERT_SILVER_WITH_UPDATES = CURRENT_SILVER_SQL

PRICE_BY_POSTCODE_PERIOD_CURRENT = _price_by_postcode_period(CURRENT_TAGGED)
PRICE_MONTHLY_TIMESERIES_CURRENT = _monthly(CURRENT_TAGGED)
UPLIFT_SUMMARY_CURRENT = _uplift(CURRENT_TAGGED)
HK_VS_NATIONAL_COMPARISON_CURRENT = _vs_national(CURRENT_TAGGED)

DELETED_TRANSACTIONS = f"""WITH {MERGED_RANKED}
SELECT w.transaction_id, w.drop_month,
       EXISTS (SELECT 1 FROM price_paid_history h WHERE h.transaction_id = w.transaction_id) AS in_yearly,
       EXISTS (SELECT 1 FROM ranked e WHERE e.transaction_id = w.transaction_id AND e.rn > 1
               AND e.record_status IN ('A', 'C')) AS was_live
FROM ranked w WHERE w.rn = 1 AND w.transaction_id IS NOT NULL AND w.src = 1 AND w.record_status = 'D'
"""

CHANGED_PRICES = f"""WITH {MERGED_RANKED},
w AS (SELECT * FROM ranked WHERE rn = 1 AND transaction_id IS NOT NULL AND src = 1 AND record_status = 'C')
SELECT w.transaction_id, w.drop_month, w.price AS new_price,
       coalesce((SELECT list_sort(list_distinct(list(e.price))) FROM ranked e
                 WHERE e.transaction_id = w.transaction_id AND e.rn > 1 AND e.price IS NOT NULL
                   AND NOT (e.src = w.src AND e.drop_key IS NOT DISTINCT FROM w.drop_key
                            AND (e.{FEED.replace(', ', ', e.')}, e.drop_month) IS NOT DISTINCT FROM
                                (w.{FEED.replace(', ', ', w.')}, w.drop_month))), []) AS prior_prices
FROM w
"""

MONTHLY_DROP_VALIDATION = f"""
SELECT drop_month, count(*) AS rows,
       count(*) FILTER (WHERE transaction_id IS NULL) AS null_id,
       count(*) FILTER (WHERE transfer_date IS NULL OR NOT {VALID_DATE}) AS bad_date,
       count(*) FILTER (WHERE price IS NULL OR price <= 0) AS bad_price,
       count(*) FILTER (WHERE postcode IS NULL) AS null_postcode,
       count(*) FILTER (WHERE record_status IS NULL OR record_status NOT IN ('A', 'C', 'D')) AS bad_status,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_paid_monthly d
                                         WHERE d.drop_month = m.drop_month)) AS copies
FROM price_paid_monthly m GROUP BY drop_month
"""

REGISTRATION_LAG_PROFILE = f"""
SELECT drop_month, CAST((CAST(substr(drop_month, 1, 4) AS INTEGER) * 12 + CAST(substr(drop_month, 6, 2) AS INTEGER))
       - (year(d) * 12 + month(d)) AS INTEGER) AS lag_months, count(*) AS rows
FROM (SELECT drop_month, {SALE_DATE} AS d FROM price_paid_monthly WHERE record_status = 'A')
WHERE d IS NOT NULL GROUP BY ALL
"""

LATE_ROWS_BY_PERIOD = f"""
SELECT drop_month, record_status,
       CASE WHEN d < DATE '2017-01-01' THEN 'before_2017'
            WHEN d <= DATE '2020-06-30' THEN 'P0_baseline'
            WHEN d < DATE '2021-01-31' THEN 'P1_lotr_only'
            WHEN d <= DATE '2021-07-19' THEN 'P1P2_overlap'
            WHEN d <= DATE '2022-12-31' THEN 'P2_bno_only'
            ELSE 'P3_post_wave' END AS period,
       count(*) AS rows
FROM (SELECT drop_month, record_status, {SALE_DATE} AS d FROM price_paid_monthly
      WHERE record_status IN ('A', 'C', 'D'))
WHERE d IS NOT NULL GROUP BY ALL
"""

READ_YEARLY_DROPS = f"""
SELECT {FEED}, CAST(regexp_extract(drop_file, 'pp-([0-9]{{4}})\\.csv', 1) AS INTEGER) AS drop_year
FROM price_paid_history WHERE drop_file IN ('pp-2019.csv', 'pp-2020.csv', 'pp-2021.csv')
"""

READ_MONTHLY_DROPS = f"SELECT {FEED}, drop_month FROM price_paid_monthly"

READ_AREAS = "SELECT UNNEST(areas, recursive := true) FROM area_document"

UNION_DROPS = f"""
SELECT {FEED}, drop_file, NULL::VARCHAR AS drop_month, NULL::TIMESTAMPTZ AS landed_at FROM price_paid_history
UNION ALL
SELECT {FEED}, NULL::VARCHAR AS drop_file, drop_month, landed_at FROM price_paid_monthly
"""

AREA_COORDINATES = """
SELECT UNNEST(postcodes) AS postcode_district, latitude, longitude, town
FROM (SELECT UNNEST(areas, recursive := true) FROM area_document)
"""

AREA_MARKERS = """
SELECT latitude, longitude, town, hk_concentration,
       CASE WHEN hk_concentration = 'high' THEN '#FF4B4B' ELSE '#FFA500' END AS color,
       array_to_string(postcodes, ', ') AS postcodes_text,
       town || ' (' || array_to_string(postcodes, ', ') || ')' AS tooltip,
       '<b>' || town || '</b><br>Postcode: ' || array_to_string(postcodes, ', ')
         || '<br>Concentration: ' || hk_concentration || '<br>' || notes AS popup
FROM (SELECT UNNEST(areas, recursive := true) FROM area_document)
"""

_SERIES = "(" + PRICE_MONTHLY_TIMESERIES + ")"

DISTINCT_DISTRICTS = f"SELECT DISTINCT postcode_district FROM {_SERIES} WHERE hk_concentration = 'high'"

FIRST_DISTRICTS = f"""
SELECT CAST(row_number() OVER (ORDER BY postcode_district) AS INTEGER) AS rank, postcode_district
FROM ({DISTINCT_DISTRICTS}) ORDER BY postcode_district LIMIT 6
"""

SERIES_FOR_DISTRICTS = f"""
SELECT * FROM {_SERIES} WHERE postcode_district IN (SELECT postcode_district FROM ({FIRST_DISTRICTS}))
"""

SERIES_FOR_TIERS = f"SELECT * FROM {_SERIES} WHERE hk_concentration IN ('high', 'medium')"

PRICE_TIMELINE = f"""
SELECT * FROM ({SERIES_FOR_TIERS}) WHERE postcode_district IN (
  SELECT DISTINCT postcode_district FROM ({SERIES_FOR_TIERS}) WHERE hk_concentration = 'high'
  ORDER BY postcode_district LIMIT 6)
ORDER BY postcode_district, year_month, period
"""

TOP_UPLIFT = f"""
SELECT CAST(row_number() OVER (ORDER BY price_uplift_pct DESC NULLS LAST, postcode_district, county,
                                        hk_concentration) AS INTEGER) AS rank, *
FROM ({UPLIFT_SUMMARY})
ORDER BY rank LIMIT 15
"""

TOP_UPLIFT_VOLUME = f"""
SELECT rank, postcode_district, county, hk_concentration, volume_change_pct FROM ({TOP_UPLIFT}) ORDER BY rank
"""

UPLIFT_WITH_COORDINATES = f"""
SELECT u.*, c.latitude, c.longitude, c.town
FROM ({UPLIFT_SUMMARY}) u JOIN ({AREA_COORDINATES}) c USING (postcode_district)
WHERE u.hk_concentration IN ('high', 'medium')
"""

UPLIFT_BETWEEN_PERIODS = _uplift(TAGGED, "P0_baseline", "P3_post_wave", "base", "target")

UPLIFT_BY_TIER = _uplift(TAGGED, keys="hk_concentration", key_filter="true")

PERIOD_COMPARISON = f"""
SELECT CASE period WHEN 'P0_baseline' THEN 'P0 Baseline (2017-2020)'
                   WHEN 'P1_lotr_only' THEN 'P1 LOTR Only (Jul-Jan 2021)'
                   WHEN 'P1P2_overlap' THEN 'P1+P2 Overlap (Jan-Jul 2021)'
                   WHEN 'P2_bno_only' THEN 'P2 BNO Only (Jul 2021-Dec 2022)'
                   WHEN 'P3_post_wave' THEN 'P3 Post-wave (2023+)' END AS period_label,
       hk_concentration, hk_median_price, national_median_price
FROM ({HK_VS_NATIONAL_COMPARISON}) WHERE period IN ('P0_baseline', 'P2_bno_only')
"""

READ_GOLD_TABLE = UPLIFT_SUMMARY
EXPORT_REPORT_CSV = UPLIFT_SUMMARY

HISTORICAL_BACKFILL = SILVER_SELECT + " FROM (" + _precap(
    "(SELECT * FROM price_paid_history WHERE drop_file IN ('pp-2024.csv', 'pp-2025.csv'))"
) + ")"

SILVER_TO_GOLD = f"""
SELECT 'price_by_postcode_period' AS table_name, (SELECT count(*) FROM ({PRICE_BY_POSTCODE_PERIOD})) AS row_count
UNION ALL SELECT 'price_monthly_timeseries', (SELECT count(*) FROM ({PRICE_MONTHLY_TIMESERIES}))
UNION ALL SELECT 'uplift_summary', (SELECT count(*) FROM ({UPLIFT_SUMMARY}))
UNION ALL SELECT 'hk_vs_national_comparison', (SELECT count(*) FROM ({HK_VS_NATIONAL_COMPARISON}))
"""

MONTHLY_REFRESH = f"""
SELECT 'bronze' AS stage, (SELECT count(*) FROM price_paid_history) AS row_count
UNION ALL SELECT 'silver', (SELECT count(*) FROM ({SILVER_SQL}))
UNION ALL SELECT table_name, row_count FROM ({SILVER_TO_GOLD})
"""

PROPERTY_TYPE_MIX = TAGGED + f"""
SELECT postcode_district, county, period, property_type, count(transaction_id) AS txn_volume,
       {_round2('count(price) * 100.0 / sum(count(price)) OVER (PARTITION BY postcode_district, county, period)')}
         AS share_pct,
       median(price) AS median_price
FROM tagged GROUP BY postcode_district, county, period, property_type
"""

NEW_BUILD_PREMIUM = TAGGED + f""",
g AS (SELECT postcode_district, county, period, old_new, median(price) AS m, count(transaction_id) AS v
      FROM tagged WHERE old_new IN ('Y', 'N') GROUP BY ALL)
SELECT y.postcode_district, y.county, y.period, y.m AS new_median_price, y.v AS new_txn_volume,
       n.m AS established_median_price, n.v AS established_txn_volume, {_pct('y.m', 'n.m')} AS premium_pct
FROM g y JOIN g n ON y.postcode_district = n.postcode_district AND y.county IS NOT DISTINCT FROM n.county
     AND y.period = n.period AND y.old_new = 'Y' AND n.old_new = 'N'
"""

ROLLING_DISTRICT_MEDIAN = TAGGED + """,
m AS (SELECT postcode_district, strftime(transfer_date, '%Y-%m') AS year_month,
             date_trunc('month', transfer_date) AS month_start, price, transaction_id FROM tagged),
months AS (SELECT DISTINCT postcode_district, year_month, month_start FROM m)
SELECT w.postcode_district, w.year_month, median(m.price) AS rolling_median_price,
       count(m.transaction_id) AS rolling_txn_count
FROM months w JOIN m ON m.postcode_district = w.postcode_district
 AND m.month_start > w.month_start - INTERVAL 12 MONTH AND m.month_start <= w.month_start
GROUP BY w.postcode_district, w.year_month
"""

UPLIFT_WITH_VOLUME_FLOOR = f"""
SELECT CAST(row_number() OVER (ORDER BY price_uplift_pct DESC NULLS LAST, postcode_district, county,
                                        hk_concentration) AS INTEGER) AS rank, *
FROM ({UPLIFT_SUMMARY}) WHERE baseline_txn_volume >= 10 AND bno_txn_volume >= 10
ORDER BY rank LIMIT 15
"""

TIER_VOLUME_SHARE = TAGGED + f""",
m AS (SELECT strftime(transfer_date, '%Y-%m') AS year_month, hk_concentration, count(transaction_id) AS txn_count
      FROM tagged GROUP BY ALL),
n AS (SELECT year_month, sum(txn_count) AS national_txn_count FROM m GROUP BY year_month)
SELECT m.year_month, hk_concentration, txn_count, CAST(national_txn_count AS BIGINT) AS national_txn_count,
       CASE WHEN national_txn_count = 0 THEN NULL
            ELSE {_round2('txn_count * 100.0 / national_txn_count')} END AS share_pct
FROM m JOIN n USING (year_month) WHERE hk_concentration IN ('high', 'medium')
"""

PREMIUM_REPORT = f"""SELECT period AS "Period", hk_concentration AS "HK Concentration", hk_median_price AS "HK Median Price",
    national_median_price AS "National Median Price", premium_pct AS "Premium %"
FROM ({HK_VS_NATIONAL_COMPARISON}) WHERE period IN ('P0_baseline', 'P2_bno_only')
"""

COUNTY_PRICE_OUTLIERS = f"""WITH s AS ({SILVER_SQL}),
ranked AS (SELECT county, price, row_number() OVER (PARTITION BY county ORDER BY price) AS r,
    count(*) OVER (PARTITION BY county) AS n FROM s),
cap AS (SELECT county, min(price) AS price_cap FROM ranked WHERE r >= (n * 995 + 999) // 1000 GROUP BY county)
SELECT s.*, price_cap FROM s JOIN cap ON s.county IS NOT DISTINCT FROM cap.county WHERE s.price > price_cap
"""

GOLD_REVISIONS = f"""WITH p AS ({PRICE_BY_POSTCODE_PERIOD}), c AS ({PRICE_BY_POSTCODE_PERIOD_CURRENT}),
b AS (SELECT coalesce(p.postcode_district, c.postcode_district) AS postcode_district, coalesce(p.county, c.county) AS county,
        coalesce(p.period, c.period) AS period, coalesce(p.hk_concentration, c.hk_concentration) AS hk_concentration,
        coalesce(p.is_hk_community, c.is_hk_community) AS is_hk_community,
        CASE WHEN p.period IS NULL THEN 'added' WHEN c.period IS NULL THEN 'removed' ELSE 'changed' END AS revision,
        p.median_price AS published_median_price, c.median_price AS current_median_price,
        {_pct('c.median_price', 'p.median_price')} AS median_change_pct,
        p.txn_volume AS published_txn_volume, c.txn_volume AS current_txn_volume,
        p.avg_price AS published_avg_price, c.avg_price AS current_avg_price
      FROM p FULL JOIN c ON p.postcode_district = c.postcode_district AND p.county IS NOT DISTINCT FROM c.county
        AND p.period = c.period AND p.hk_concentration = c.hk_concentration)
SELECT * FROM b WHERE revision <> 'changed' OR published_median_price <> current_median_price
  OR published_txn_volume <> current_txn_volume OR published_avg_price <> current_avg_price
"""

# Sales with their price relative to the month's national median.
RELATIVE = TAGGED + """,
rel AS (SELECT postcode_district, hk_concentration, period, strftime(transfer_date, '%Y-%m') AS m,
          price / median(price) OVER (PARTITION BY strftime(transfer_date, '%Y-%m')) AS x FROM tagged)"""

# All pairs are formed here; the deviation is that of a sum of mean ranks drawn without replacement.
DISTRICT_POLICY_CORRELATION = RELATIVE + """,
r AS (SELECT postcode_district AS p, hk_concentration AS h, period = 'P2_bno_only' AS late, m, x FROM rel
      WHERE period IN ('P0_baseline', 'P2_bno_only')),
months AS (SELECT late, m, count(*) AS total FROM r GROUP BY ALL),
own AS (SELECT p, late, m, count(*) AS n FROM r GROUP BY ALL),
v AS (SELECT d.p, d.h, 'volume' AS what, months.late, coalesce(own.n, 0) / months.total AS x
      FROM (SELECT DISTINCT p, h FROM r) d CROSS JOIN months
      LEFT JOIN own ON own.p = d.p AND own.late = months.late AND own.m = months.m
      UNION ALL SELECT p, h, 'price', late, x FROM r),
ranks AS (SELECT p, what, late, rank() OVER (PARTITION BY p, what ORDER BY x)
            + (count(*) OVER (PARTITION BY p, what, x) - 1) / 2 AS k FROM v),
s AS (SELECT p, what, count(*) AS n, count(*) FILTER (late) AS b, count(*) FILTER (NOT late) AS a, var_samp(k) AS var
      FROM ranks GROUP BY ALL),
c AS (SELECT e.p, e.h, e.what, avg(sign(l.x - e.x)) AS c FROM v e JOIN v l ON e.p = l.p AND e.what = l.what
      AND l.late AND NOT e.late GROUP BY ALL),
z AS (SELECT c.*, a, b, CASE WHEN var > 0 THEN c * a * b / (2 * sqrt(a * b / n * var)) END AS z FROM c JOIN s USING (p, what))
SELECT y.p AS postcode_district, y.h AS hk_concentration, y.a AS baseline_rows, y.b AS bno_rows,
       y.c AS price_correlation, y.z AS price_z, w.c AS volume_correlation, w.z AS volume_z
FROM z y JOIN z w ON y.p = w.p AND y.what = 'price' AND w.what = 'volume'
"""

DISTRICT_PRICE_BREAKS = RELATIVE + """,
pairs AS (SELECT e.postcode_district AS p, e.m AS e, l.m AS l, sum(sign(l.x - e.x)) AS d, count(*) AS n
          FROM rel e JOIN rel l ON e.postcode_district = l.postcode_district AND e.m < l.m GROUP BY ALL),
splits AS (SELECT k.p, k.l AS m, sum(d) AS d, sum(n) AS n FROM (SELECT DISTINCT p, l FROM pairs) k
           JOIN pairs ON pairs.p = k.p AND pairs.e < k.l AND pairs.l >= k.l GROUP BY ALL),
best AS (SELECT * FROM splits QUALIFY row_number() OVER (PARTITION BY p ORDER BY abs(d) DESC, m) = 1)
SELECT postcode_district, hk_concentration, count(*) AS rows, best.m AS break_month, any_value(d / n) AS shift_correlation,
       (median(x) FILTER (rel.m >= best.m) / median(x) FILTER (rel.m < best.m) - 1) * 100 AS shift_pct
FROM rel JOIN best ON p = postcode_district GROUP BY postcode_district, hk_concentration, best.m
"""
