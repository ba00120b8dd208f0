"""Common table expressions shared by the jobs' DuckDB reference queries.

The queries expect each table to be registered as a view of the same name, and use the jobs' default parameters.
"""

from crossfoot.operators.monthly import RIAL_LABEL

MONTH = "CAST(left(CAST(main_date AS VARCHAR), 6) AS INTEGER)"
STRIPPED_LABEL = (
    r"regexp_replace(currency_label, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"
)
COMPANY_NAME = "coalesce(nullif(company_name, ''), 'Null')"

IS_VALID_DATE = """coalesce(
    main_date BETWEEN 10000000 AND 99999999
    AND main_date // 100 % 100 BETWEEN 1 AND 12
    AND main_date % 100 BETWEEN 1 AND CASE
        WHEN main_date // 100 % 100 <= 6 THEN 31
        WHEN main_date // 100 % 100 <= 11 OR (25 * (main_date // 10000) + 11) % 33 < 8 THEN 30
        ELSE 29 END,
    FALSE)"""

# Jalali-to-Gregorian date lookup for the years 1300 to 1499, anchored at 14040101 = 2025-03-21.
CALENDAR_CTE = f"""
real_days AS (
    SELECT CAST(main_date AS INTEGER) AS jalali, row_number() OVER (ORDER BY main_date) AS day_no
    FROM range(13000101, 15000101) AS candidates(main_date)
    WHERE {IS_VALID_DATE}
),
calendar AS (
    SELECT jalali, DATE '2025-03-21'
        + CAST(day_no - (SELECT day_no FROM real_days WHERE jalali = 14040101) AS INTEGER) AS gregorian
    FROM real_days
)"""

# ``all_lines`` holds the signed export lines from the feeds and the dashboard; ``lines`` excludes the dashboard.
LINES_CTE = f"""
all_rows AS (
    SELECT *, {MONTH} AS year_month, coalesce(origin = 'JameMali', sale_type = 2) AS is_export
    FROM (
        SELECT 'direct' AS feed, * FROM direct_invoices
        UNION ALL BY NAME SELECT 'affiliate' AS feed, * FROM affiliate_invoices
        UNION ALL BY NAME SELECT 'ledger' AS feed, 2 AS invoice_type, * FROM ledger_entries
        UNION ALL BY NAME SELECT 'manual' AS feed, 2 AS invoice_type, * FROM manual_entries
        UNION ALL BY NAME SELECT 'dashboard' AS feed, * FROM dashboard_facts
    )
),
feed_rows AS (SELECT * FROM all_rows WHERE feed <> 'dashboard'),
all_lines AS (
    SELECT * REPLACE (
        if(invoice_type = 3, -net_amount, net_amount) AS net_amount,
        if(invoice_type = 3, -real_amount, real_amount) AS real_amount)
    FROM all_rows
    WHERE is_export AND invoice_type IN (2, 3)
),
lines AS (SELECT * FROM all_lines WHERE feed <> 'dashboard')"""

RATES_CTE = """
rates AS (
    SELECT year_month, currency_code, usd_rate
    FROM currency_rates
    WHERE year_month IS NOT NULL AND currency_code IS NOT NULL
    QUALIFY rate_id = max(rate_id) OVER (PARTITION BY year_month, currency_code)
)"""


def with_currency_code_sql(relation: str) -> str:
    """Build a subquery that adds ``currency_code`` to a relation by joining the currency aliases."""
    return f"""(
    SELECT * EXCLUDE (alias_label)
    FROM {relation}
    LEFT JOIN (SELECT currency_label AS alias_label, currency_code FROM currency_aliases)
        ON alias_label = if(feed = 'direct', {STRIPPED_LABEL}, currency_label))"""


RATED_LINES_CTE = f"""{LINES_CTE}, {RATES_CTE},
rated_lines AS (SELECT * FROM {with_currency_code_sql("lines")} LEFT JOIN rates USING (year_month, currency_code))"""

DIRECT_PARTS_CTE = f"""
direct_parts AS (
    SELECT company_code, {MONTH} AS year_month, currency_label, invoice_type,
        sum(if(currency_label IS NULL OR contains(currency_label, '{RIAL_LABEL}'), net_amount, real_amount)) AS amount
    FROM direct_invoices
    WHERE sale_type = 2 AND main_date > 14040000
    GROUP BY ALL
)"""

AFFILIATE_PARTS_CTE = f"""
affiliate_parts AS (
    SELECT company_code, main_date, currency_label, {MONTH} AS year_month,
        round(coalesce(sum(CASE invoice_type WHEN 2 THEN real_amount WHEN 3 THEN -real_amount END), 0)) AS amount
    FROM affiliate_invoices
    WHERE {MONTH} >= 140400
    GROUP BY ALL
)"""

# ``items`` holds each feed's native-currency amounts; ``compared`` holds source and target totals before thresholding.
NATIVE_MONTHS_CTE = f"""{DIRECT_PARTS_CTE}, {AFFILIATE_PARTS_CTE},
items AS (
    SELECT 'direct' AS feed, company_code, year_month,
        CAST(sum(trunc(amount) * CASE invoice_type WHEN 2 THEN 1 WHEN 3 THEN -1 END) AS DECIMAL(38, 4)) AS amount
    FROM direct_parts GROUP BY ALL
    UNION ALL SELECT 'affiliate', company_code, year_month, CAST(amount AS DECIMAL(38, 4)) FROM affiliate_parts
    UNION ALL SELECT 'ledger', company_code, {MONTH}, real_amount
    FROM ledger_entries WHERE origin = 'JameMali' AND {MONTH} >= 140400
    UNION ALL SELECT 'manual', company_code, {MONTH}, real_amount
    FROM manual_entries WHERE sale_type = 2 AND {MONTH} >= 140400
),
sources AS (
    SELECT company_code, year_month,
        coalesce(sum(amount) FILTER (feed = 'manual'), 0) AS manual_total,
        coalesce(sum(amount) FILTER (feed = 'ledger'), 0) AS ledger_total,
        coalesce(sum(amount) FILTER (feed = 'direct'), 0) AS direct_total,
        coalesce(sum(amount) FILTER (feed = 'affiliate'), 0) AS affiliate_total,
        coalesce(sum(amount), 0) AS source_total
    FROM items GROUP BY ALL
),
targets AS (
    SELECT company_code, year_month, coalesce(sum(real_amount), 0) AS target_total
    FROM export_report WHERE year_month > 140400 GROUP BY ALL
),
compared AS (
    SELECT *, target_total - source_total AS difference
    FROM sources JOIN targets USING (company_code, year_month)
)"""

DOLLAR_MONTHS_CTE = f"""{LINES_CTE}, {RATES_CTE},
kept AS (
    SELECT * FROM feed_rows
    WHERE feed = 'direct' AND main_date > 14030000 AND real_amount IS NOT NULL
        OR feed IN ('ledger', 'manual') AND is_export AND year_month >= 140300
),
items AS (
    SELECT feed, company_code, year_month, invoice_type,
        CASE invoice_type WHEN 2 THEN real_amount WHEN 3 THEN -real_amount END * usd_rate AS amount
    FROM {with_currency_code_sql("kept")} LEFT JOIN rates USING (year_month, currency_code)
),
sources AS (
    SELECT company_code, year_month,
        coalesce(sum(amount) FILTER (feed = 'manual'), 0) AS manual_total,
        coalesce(sum(amount) FILTER (feed = 'ledger'), 0) AS ledger_total,
        coalesce(sum(amount) FILTER (feed = 'direct'), 0) AS direct_total,
        coalesce(sum(amount), 0) AS source_total
    FROM items GROUP BY ALL
),
targets AS (
    SELECT company_code, year_month, coalesce(sum(real_amount * usd_rate), 0) AS target_total
    FROM export_report WHERE year_month > 140300 GROUP BY ALL
),
compared AS (
    SELECT *, target_total - source_total AS difference
    FROM sources JOIN targets USING (company_code, year_month)
)"""


def net_terms_cte(year: int, file_rounding: str) -> str:
    """Build the ``terms`` CTE: totals by company and feed in whole millions.

    ``file_rounding`` names the DuckDB function that rounds the ledger and manual totals.
    """
    return f"""{LINES_CTE},
sums AS (
    SELECT company_code, feed,
        coalesce(sum(if(feed = 'dashboard', round(net_amount), net_amount)
            * CASE invoice_type WHEN 2 THEN 1 WHEN 3 THEN -1 END), 0) * 0.000001 AS millions
    FROM all_rows WHERE is_export AND year_month >= {year}00 GROUP BY ALL
),
rounded AS (
    SELECT company_code, feed,
        CAST(if(feed IN ('ledger', 'manual'), {file_rounding}(millions, 0), round(millions)) AS BIGINT) AS term
    FROM sums
),
terms AS (
    SELECT company_code,
        max(term) FILTER (feed = 'direct') AS direct_millions,
        max(term) FILTER (feed = 'affiliate') AS affiliate_millions,
        max(term) FILTER (feed = 'ledger') AS ledger_millions,
        max(term) FILTER (feed = 'manual') AS manual_millions,
        max(term) FILTER (feed = 'dashboard') AS dashboard_millions,
        CAST(sum(if(feed = 'dashboard', term, -term)) AS BIGINT) AS difference
    FROM rounded GROUP BY ALL
)"""


def tables_as_of_cte(day: str) -> str:
    """Build CTEs that shadow the monthly check's tables with the rows loaded on or before the SQL date ``day``."""
    tables = (
        "direct_invoices",
        "affiliate_invoices",
        "ledger_entries",
        "manual_entries",
        "export_report",
    )
    return ", ".join(
        f"{table} AS (FROM main.{table} WHERE CAST(loaded_at AS DATE) <= {day})"
        for table in tables
    )


OBSERVATIONS_CTE = """
sightings AS (
    SELECT company_code, year_month, run_date, max(difference) AS difference
    FROM anomaly_history
    WHERE company_code IS NOT NULL AND year_month IS NOT NULL AND run_date IS NOT NULL
    GROUP BY ALL
)"""
