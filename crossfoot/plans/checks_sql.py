"""DuckDB reference queries for :mod:`crossfoot.plans.checks`."""

from crossfoot.plans.shared_sql import (
    COMPANY_NAME,
    DOLLAR_MONTHS_CTE,
    LINES_CTE,
    NATIVE_MONTHS_CTE,
    RATES_CTE,
    net_terms_cte,
)

RECONCILE_NET = f"""
WITH {net_terms_cte(1404, "round_even")}
SELECT {COMPANY_NAME} AS company_name, company_code, difference
FROM terms LEFT JOIN companies USING (company_code)
WHERE difference > 10
"""

ALIGN_COMPANY_TOTALS = f"""
WITH {net_terms_cte(1404, "round_even")}
SELECT company_code, {COMPANY_NAME} AS company_name, terms.* EXCLUDE (company_code)
FROM terms LEFT JOIN companies USING (company_code)
"""

RECONCILE_NATIVE = (
    f"WITH {NATIVE_MONTHS_CTE} SELECT * FROM compared WHERE difference > 100"
)

RECONCILE_TWO_SIDED = f"""
WITH {NATIVE_MONTHS_CTE},
pairs AS (
    SELECT coalesce(s.company_code, t.company_code) AS company_code,
        coalesce(s.year_month, t.year_month) AS year_month,
        coalesce(s.source_total, 0) AS source_total,
        coalesce(t.target_total, 0) AS target_total,
        coalesce(t.target_total, 0) - coalesce(s.source_total, 0) AS difference,
        CASE WHEN s.source_total IS NULL THEN 'report_only' WHEN t.target_total IS NULL THEN 'feeds_only'
            WHEN difference > 100 THEN 'over' WHEN difference < -100 THEN 'under' END AS status
    FROM sources s
    FULL JOIN targets t ON s.company_code IS NOT DISTINCT FROM t.company_code AND s.year_month = t.year_month
)
SELECT * FROM pairs WHERE status IS NOT NULL
"""

RECONCILE_USD = f"""
WITH {DOLLAR_MONTHS_CTE}
SELECT company_code, year_month, CAST(COLUMNS('_total|difference') AS DOUBLE)
FROM compared WHERE compared.difference > 10
"""

# This query performs the actual join on feeds pre-aggregated by month, weighting each row by its item count.
RECONCILE_NATIVE_COMPANY_JOIN = f"""
WITH {NATIVE_MONTHS_CTE},
months AS (
    SELECT feed, company_code, year_month, count(*) AS n, coalesce(sum(amount), 0) AS amount
    FROM items WHERE company_code IS NOT NULL GROUP BY ALL
),
joined AS (
    SELECT company_code, coalesce(d.year_month, l.year_month, m.year_month, a.year_month) AS year_month,
        coalesce(sum(m.amount * coalesce(d.n, 1) * coalesce(l.n, 1) * coalesce(a.n, 1)), 0) AS manual_total,
        coalesce(sum(l.amount * coalesce(d.n, 1) * coalesce(m.n, 1) * coalesce(a.n, 1)), 0) AS ledger_total,
        coalesce(sum(d.amount * coalesce(l.n, 1) * coalesce(m.n, 1) * coalesce(a.n, 1)), 0) AS direct_total,
        coalesce(sum(a.amount * coalesce(d.n, 1) * coalesce(l.n, 1) * coalesce(m.n, 1)), 0) AS affiliate_total
    FROM (FROM months WHERE feed = 'direct') d
    FULL JOIN (FROM months WHERE feed = 'ledger') l USING (company_code)
    FULL JOIN (FROM months WHERE feed = 'manual') m USING (company_code)
    FULL JOIN (FROM months WHERE feed = 'affiliate') a USING (company_code)
    GROUP BY 1, 2
)
SELECT joined.*, manual_total + ledger_total + direct_total + affiliate_total AS source_total, target_total,
    target_total - source_total AS difference, difference > 100 AS flagged
FROM joined JOIN targets USING (company_code, year_month)
"""

RECONCILE_USD_COMPANY_JOIN = f"""
WITH {DOLLAR_MONTHS_CTE},
files AS (
    SELECT company_code,
        greatest(count(*) FILTER (feed = 'ledger'), 1) AS ledger_rows,
        greatest(count(*) FILTER (feed = 'manual'), 1) AS manual_rows,
        coalesce(sum(amount) FILTER (feed = 'ledger'), 0) AS ledger_usd,
        coalesce(sum(amount) FILTER (feed = 'manual'), 0) AS manual_usd
    FROM items GROUP BY ALL
),
direct AS (
    SELECT company_code, year_month, coalesce(sum(amount), 0) AS direct_usd
    FROM items WHERE feed = 'direct' GROUP BY ALL
),
joined AS (
    SELECT company_code, year_month,
        manual_usd * ledger_rows AS manual_total,
        ledger_usd * manual_rows AS ledger_total,
        direct_usd * ledger_rows * manual_rows AS direct_total,
        manual_total + ledger_total + direct_total AS source_total,
        target_total,
        target_total - source_total AS gap
    FROM direct JOIN files USING (company_code) JOIN targets USING (company_code, year_month)
)
SELECT company_code, year_month, CAST(COLUMNS('_total') AS DOUBLE),
    CAST(round(gap, 2) AS DOUBLE) AS difference, gap > 10 AS flagged
FROM joined
"""


def _totals_agree_sql(left: str, right: str) -> str:
    return f"(abs({left} - {right}) <= 10 OR 20 * abs({left} - {right}) <= greatest(abs({left}), abs({right})))"


THREE_WAY_RECONCILIATION = f"""
WITH {LINES_CTE}, {RATES_CTE},
amounts AS (
    SELECT company_code, year_month, net_amount AS feed_rials FROM lines
    UNION ALL BY NAME
    SELECT company_code, year_month, net_amount AS dashboard_rials FROM all_lines WHERE feed = 'dashboard'
    UNION ALL BY NAME
    SELECT company_code, year_month, real_amount * usd_rate AS reported FROM export_report
),
totals AS (
    SELECT company_code, year_month, coalesce(sum(feed_rials), 0) * usd_rate AS feeds,
        coalesce(sum(dashboard_rials), 0) * usd_rate AS dashboard, coalesce(sum(reported), 0) AS report
    FROM amounts LEFT JOIN (FROM rates WHERE currency_code = '108' AND usd_rate > 0) USING (year_month)
    WHERE company_code IS NOT NULL AND year_month > 140400
    GROUP BY company_code, year_month, usd_rate
),
votes AS (
    SELECT *, concat(
        if({_totals_agree_sql("dashboard", "report")}, 'feeds', ''),
        if({_totals_agree_sql("feeds", "report")}, 'dashboard', ''),
        if({_totals_agree_sql("feeds", "dashboard")}, 'report', '')) AS outsiders
    FROM totals
)
SELECT company_code, year_month, CAST(feeds AS DOUBLE) AS feeds_usd, CAST(dashboard AS DOUBLE) AS dashboard_usd,
    CAST(report AS DOUBLE) AS report_usd,
    CASE WHEN feeds IS NULL THEN 'unrated' WHEN outsiders = '' THEN 'all_differ'
        WHEN outsiders IN ('feeds', 'dashboard', 'report') THEN outsiders ELSE 'agreed' END AS verdict
FROM votes
"""
