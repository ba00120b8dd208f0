"""DuckDB reference queries for :mod:`crossfoot.plans.currencies`."""

from crossfoot.plans.shared_sql import (
    DOLLAR_MONTHS_CTE,
    LINES_CTE,
    MONTH,
    RATED_LINES_CTE,
    RATES_CTE,
    STRIPPED_LABEL,
)

_CURRENCY_NAMES_CTE = "names AS (SELECT currency_code, min(currency_name) AS currency_name FROM currency_aliases GROUP BY ALL)"

_SALES_CTE = f"""{RATES_CTE},
sales AS (
    SELECT * EXCLUDE (currency_name), real_amount * usd_rate AS usd
    FROM (SELECT *, {MONTH} AS year_month FROM direct_invoices WHERE sale_type = 2)
    JOIN currency_aliases USING (currency_label) JOIN rates USING (year_month, currency_code)
    WHERE is_core
)"""

USD_SALES_TOTAL = f"""
WITH {_SALES_CTE}
SELECT CAST(coalesce(sum(usd), 0) AS DOUBLE) AS total_usd,
    CAST(coalesce(sum(usd) FILTER (main_date > 14040101), 0) AS DOUBLE) AS after_usd
FROM sales
"""

RATED_EXPORT_SALES = f"""
WITH {_SALES_CTE}, {_CURRENCY_NAMES_CTE}
SELECT line_id, main_date, year_month, currency_label, currency_name, real_amount, usd_rate,
    CAST(usd AS DOUBLE) AS usd_amount
FROM sales JOIN names USING (currency_code)
"""

LARGEST_EXPORT_SALES = (
    f"{RATED_EXPORT_SALES} ORDER BY abs(usd) DESC NULLS LAST, line_id LIMIT 10"
)

DIRECT_USD_PIVOT = f"""
WITH {DOLLAR_MONTHS_CTE}
SELECT company_code, year_month,
    CAST(coalesce(sum(amount) FILTER (invoice_type = 2), 0) AS DOUBLE) AS sales_total,
    CAST(coalesce(-sum(amount) FILTER (invoice_type = 3), 0) AS DOUBLE) AS returns_total,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS net_total
FROM items WHERE feed = 'direct' AND company_code IS NOT NULL GROUP BY ALL
"""

FILE_FEEDS_IN_USD = f"""
WITH {RATED_LINES_CTE}
SELECT feed, line_id, company_code, year_month, currency_code, real_amount, usd_rate,
    CAST(real_amount * usd_rate AS DOUBLE) AS usd_amount, net_amount / 1000000 AS net_millions
FROM rated_lines WHERE feed IN ('ledger', 'manual') AND year_month >= 140400
"""

USD_ROLLUP = f"""
WITH {RATED_LINES_CTE},
kept AS (
    SELECT *, CAST(left(CAST(main_date AS VARCHAR), 4) AS INTEGER) AS sale_year
    FROM rated_lines WHERE usd_rate IS NOT NULL AND real_amount IS NOT NULL
)
SELECT sale_year, year_month, feed, currency_code, CAST(sum(real_amount * usd_rate) AS DOUBLE) AS usd_total,
    count(*) AS line_count, count(DISTINCT company_code) AS company_count
FROM kept GROUP BY ROLLUP (sale_year, year_month), CUBE (feed, currency_code) HAVING count(*) > 0
"""

USD_WITH_CARRIED_RATES = f"""
WITH {RATED_LINES_CTE}
SELECT company_code, l.year_month, CAST(coalesce(sum(real_amount * r.usd_rate), 0) AS DOUBLE) AS usd_total,
    count(*) AS line_count, count(r.usd_rate) - count(l.usd_rate) AS carried_lines,
    count(*) - count(r.usd_rate) AS unrated_lines
FROM rated_lines l
ASOF LEFT JOIN (FROM rates WHERE usd_rate IS NOT NULL) r
    ON l.currency_code = r.currency_code AND l.year_month >= r.year_month
WHERE l.year_month IS NOT NULL GROUP BY ALL
"""

CONSTANT_CURRENCY_GROWTH = f"""
WITH {RATED_LINES_CTE},
other_year AS (
    SELECT * REPLACE (year_month + if(year_month < 140400, 100, -100) AS year_month)
    FROM rates WHERE year_month // 100 IN (1403, 1404)
),
valued AS MATERIALIZED (FROM rated_lines)
SELECT company_code,
    CAST(coalesce(sum(real_amount * l.usd_rate) FILTER (l.year_month < 140400), 0) AS DOUBLE) AS prior_usd,
    CAST(coalesce(sum(real_amount * l.usd_rate) FILTER (l.year_month > 140400), 0) AS DOUBLE) AS current_usd,
    CAST(coalesce(sum(real_amount * o.usd_rate) FILTER (l.year_month > 140400), 0) AS DOUBLE) AS constant_usd
FROM valued l JOIN other_year o USING (year_month, currency_code)
WHERE company_code IS NOT NULL AND l.usd_rate IS NOT NULL AND o.usd_rate IS NOT NULL
    AND (l.year_month BETWEEN 140301 AND 140309 OR l.year_month BETWEEN 140401 AND 140409)
GROUP BY ALL
"""

MISSING_RATE_EXPOSURE = f"""
WITH {RATED_LINES_CTE}
SELECT feed, year_month, currency_code,
    CASE WHEN currency_code IS NULL THEN 'no_code' WHEN usd_rate IS NULL THEN 'no_rate'
        ELSE 'no_amount' END AS reason,
    count(*) AS line_count, count(DISTINCT company_code) AS company_count,
    coalesce(sum(net_amount), 0) AS net_total
FROM rated_lines WHERE real_amount * usd_rate IS NULL GROUP BY ALL
"""

RATE_TABLE = f"""
WITH {_CURRENCY_NAMES_CTE}
SELECT year_month, currency_code, currency_name, arg_max_null(usd_rate, rate_id) AS usd_rate,
    count(*) AS entry_count, count(DISTINCT usd_rate) > 1 AS conflicting
FROM currency_rates JOIN names USING (currency_code) WHERE year_month IS NOT NULL GROUP BY ALL
"""

REPORT_RATE_AUDIT = f"""
WITH {RATES_CTE},
failing AS (
    SELECT DISTINCT line_id, company_code, year_month, real_amount, usd_rate,
        (SELECT max(r.year_month) FROM rates r WHERE r.usd_rate = e.usd_rate AND r.year_month < e.year_month)
            AS rate_month
    FROM export_report e ANTI JOIN rates USING (year_month, usd_rate)
    WHERE year_month > 140300
)
SELECT * EXCLUDE (rate_month),
    CASE WHEN usd_rate IS NULL THEN 'missing' WHEN rate_month IS NULL THEN 'unknown' ELSE 'stale' END AS status,
    rate_month
FROM failing
"""

CURRENCY_LABEL_COVERAGE = f"""
WITH {LINES_CTE}
SELECT feed, r.currency_label, typed.currency_code AS exact_code, clean.currency_code AS stripped_code,
    count(*) AS row_count, count(DISTINCT company_code) AS company_count
FROM (SELECT *, {STRIPPED_LABEL} AS stripped FROM feed_rows) r
LEFT JOIN currency_aliases typed ON typed.currency_label = r.currency_label
LEFT JOIN currency_aliases clean ON clean.currency_label = stripped
GROUP BY ALL
"""
