"""DuckDB reference queries for :mod:`crossfoot.plans.repairs`.

DuckDB cannot read the files on the share, so these queries assume their records are already in the warehouse tables.
"""

from crossfoot.plans.shared_sql import LINES_CTE, RATES_CTE, with_currency_code_sql

REPORT_FROM_TABLES = f"""
WITH {LINES_CTE}, {RATES_CTE},
once AS (SELECT DISTINCT ON (feed, line_id) * FROM lines),
conformed AS (
    SELECT * REPLACE (coalesce(currency_code, if(feed = 'direct', '108', NULL)) AS currency_code) FROM {with_currency_code_sql("once")}
),
valued AS (SELECT *, if(currency_code = '108', net_amount, real_amount) AS amount FROM conformed),
sums AS (
    SELECT company_code, year_month, currency_code, count(*) AS line_count, sum(amount) AS real_amount
    FROM valued
    WHERE company_code IS NOT NULL AND currency_code IS NOT NULL AND amount IS NOT NULL
        AND regexp_full_match(CAST(year_month AS VARCHAR), '[0-9]{{4}}(0[1-9]|1[0-2])')
    GROUP BY ALL
)
SELECT *, CAST(real_amount AS DOUBLE) * CAST(usd_rate AS DOUBLE) AS usd_amount
FROM sums LEFT JOIN rates USING (year_month, currency_code)
"""

JOURNAL_FROM_TABLES = f"""
WITH {LINES_CTE},
sales AS (
    SELECT feed, line_id,
        {{company_code: company_code, main_date: main_date, amount: round(net_amount)::BIGINT}} AS sale
    FROM all_lines WHERE net_amount IS NOT NULL AND year_month >= 140400
),
counts AS (
    SELECT sale, count(DISTINCT (feed, line_id)) FILTER (feed <> 'dashboard') AS wanted,
        count(DISTINCT line_id) FILTER (feed = 'dashboard') AS ids
    FROM sales GROUP BY ALL
),
shown AS (
    SELECT sale, line_id, count(*) AS copies, row_number() OVER (PARTITION BY sale ORDER BY line_id) AS place
    FROM sales WHERE feed = 'dashboard' GROUP BY sale, line_id
),
changes AS (
    SELECT sale, 'delete' AS action, line_id, copies - if(place <= wanted, 1, 0) AS row_count
    FROM shown JOIN counts USING (sale)
    UNION ALL SELECT sale, 'insert', NULL, wanted - ids FROM counts
)
SELECT sale.*, action, line_id, row_count FROM changes WHERE row_count > 0
"""
