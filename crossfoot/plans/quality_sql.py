"""Equivalent DuckDB queries for the jobs in :mod:`crossfoot.plans.quality`."""

from crossfoot.plans.shared_sql import (
    CALENDAR_CTE,
    IS_VALID_DATE,
    LINES_CTE,
    MONTH,
    STRIPPED_LABEL,
    with_currency_code_sql,
)

VALIDATE_FEEDS = f"""
WITH {LINES_CTE}, {CALENDAR_CTE},
checked AS (
    SELECT DISTINCT feed, line_id, company_code, main_date, concat_ws(',',
        if(net_amount IS NULL, 'amount', NULL),
        if(company_code IN (SELECT company_code FROM companies), NULL, 'company'),
        if({IS_VALID_DATE}, NULL, 'date'),
        if({IS_VALID_DATE} AND main_date > jalali, 'future', NULL),
        if(currency_label IS NULL OR stripped IN (SELECT currency_label FROM currency_aliases), NULL, 'label')
    ) AS reasons
    FROM (SELECT *, {STRIPPED_LABEL} AS stripped FROM feed_rows)
    LEFT JOIN calendar ON gregorian = CAST(loaded_at AS DATE)
)
SELECT * FROM checked WHERE reasons <> ''
"""

SOURCE_KEY_PROFILE = f"""
WITH {LINES_CTE},
kept AS (
    SELECT unnest([feed, 'all']) AS feed, line_id, company_code, feeds
    FROM (
        SELECT *, count(DISTINCT feed) OVER (PARTITION BY company_code) AS feeds
        FROM feed_rows WHERE is_export AND year_month >= 140400
    )
)
SELECT feed, count(line_id) AS row_count, count(line_id) - count(company_code) AS null_company_rows,
    count(DISTINCT company_code) AS company_count,
    count(DISTINCT company_code) FILTER (feeds = 1) AS sole_company_count
FROM unnest(['direct', 'affiliate', 'ledger', 'manual', 'all']) AS names(feed) LEFT JOIN kept USING (feed)
GROUP BY feed
"""

DUPLICATE_LINES = f"""
WITH {LINES_CTE}
SELECT feed, min(line_id) AS first_line_id, company_code, main_date, net_amount, count(*) AS row_count,
    count(DISTINCT line_id) AS id_count, coalesce(sum(net_amount) - net_amount, 0) AS excess_net
FROM lines GROUP BY feed, company_code, main_date, currency_label, net_amount, real_amount HAVING count(*) > 1
"""

LEDGER_MANUAL_OVERLAP = f"""
WITH marked AS (
    SELECT origin, {MONTH} AS year_month, net_amount, EXISTS (
        FROM manual_entries m
        WHERE m.company_code IS NOT DISTINCT FROM l.company_code AND m.main_date IS NOT DISTINCT FROM l.main_date
            AND m.currency_label IS NOT DISTINCT FROM l.currency_label
            AND m.net_amount IS NOT DISTINCT FROM l.net_amount AND m.real_amount IS NOT DISTINCT FROM l.real_amount
    ) AS copied
    FROM ledger_entries l
)
SELECT origin, year_month, count(*) AS row_count, coalesce(sum(net_amount), 0) AS net_total,
    count(*) FILTER (copied) AS copied_rows, coalesce(sum(net_amount) FILTER (copied), 0) AS copied_net
FROM marked GROUP BY ALL
"""

REGISTRY_VIOLATIONS = f"""
WITH {LINES_CTE},
checked AS (
    SELECT feed, r.company_code, if(feed = 'ledger', account_code, application_code) AS used_code, net_amount,
        CASE WHEN c.company_code IS NULL THEN 'unknown_company' WHEN used_code IS NULL THEN 'missing_code'
            WHEN list_contains(if(feed = 'ledger', account_codes, application_codes), used_code) THEN NULL
            ELSE 'unregistered_code' END AS reason
    FROM feed_rows r LEFT JOIN companies c ON c.company_code = r.company_code
    WHERE feed IN ('direct', 'affiliate') OR feed = 'ledger' AND is_export
)
SELECT feed, company_code, used_code, reason, count(*) AS row_count, coalesce(sum(net_amount), 0) AS net_total
FROM checked WHERE reason IS NOT NULL GROUP BY ALL
"""

MISSING_FEED_MONTHS = f"""
WITH {LINES_CTE},
months AS (
    SELECT CAST(month AS INTEGER) AS year_month, row_number() OVER (ORDER BY month) AS month_no
    FROM range(140201, 140410) AS candidates(month) WHERE month % 100 BETWEEN 1 AND 12
),
active AS (
    SELECT DISTINCT feed, company_code, month_no
    FROM feed_rows JOIN months USING (year_month) WHERE company_code IS NOT NULL
),
expected AS (
    SELECT feed, company_code, unnest(range(min(month_no), 34)) AS month_no FROM active GROUP BY feed, company_code
),
silent AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY feed, company_code ORDER BY month_no) AS stretch
    FROM expected ANTI JOIN active USING (feed, company_code, month_no)
)
SELECT feed, company_code, min(year_month) AS first_month, max(year_month) AS last_month,
    CAST(count(*) AS INTEGER) AS month_count, last_month = 140409 AS still_silent
FROM silent JOIN months USING (month_no) GROUP BY feed, company_code, stretch
"""

LATE_ARRIVALS = f"""
WITH {LINES_CTE}, {CALENDAR_CTE},
loads AS (
    SELECT feed, year_month, jalali // 100 AS load_month, count(*) AS line_count,
        coalesce(sum(net_amount), 0) AS net_total
    FROM lines JOIN calendar ON gregorian = CAST(loaded_at AS DATE) WHERE main_date IS NOT NULL GROUP BY ALL
)
SELECT *, sum(net_total) OVER (PARTITION BY feed, year_month ORDER BY load_month) AS known_total,
    load_month > year_month AS is_late
FROM loads
"""

IMPLIED_RATE_OUTLIERS = f"""
WITH {LINES_CTE},
priced AS (
    SELECT DISTINCT feed, line_id, company_code, year_month, currency_code, net_amount / real_amount AS implied_rate
    FROM {with_currency_code_sql("lines")}
    WHERE year_month IS NOT NULL AND currency_code IS NOT NULL AND sign(net_amount) * sign(real_amount) > 0
)
SELECT *, median(implied_rate) OVER (PARTITION BY year_month, currency_code) AS median_rate
FROM priced QUALIFY implied_rate > 2 * median_rate OR implied_rate < median_rate / 2
"""

RETURN_RATE_SPIKES = f"""
WITH {LINES_CTE},
months AS (
    SELECT company_code, year_month, year_month // 100 * 12 + year_month % 100 AS month_no,
        coalesce(sum(net_amount) FILTER (net_amount > 0), 0) AS sales,
        coalesce(-sum(net_amount) FILTER (net_amount < 0), 0) AS returned
    FROM lines WHERE year_month >= 100000 AND year_month % 100 BETWEEN 1 AND 12 GROUP BY ALL
)
SELECT m.company_code, m.year_month, m.sales AS sales_total, m.returned AS returns_total,
    m.returned / m.sales AS return_rate, sum(p.returned) / sum(p.sales) AS prior_rate
FROM months m JOIN months p ON p.company_code = m.company_code AND m.month_no - p.month_no BETWEEN 1 AND 6
GROUP BY m.company_code, m.year_month, m.sales, m.returned
HAVING m.sales > 0 AND sum(p.sales) > 0 AND m.returned * 5 > m.sales
    AND m.returned * sum(p.sales) > 2 * sum(p.returned) * m.sales
"""
