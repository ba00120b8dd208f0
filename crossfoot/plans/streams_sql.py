"""DuckDB reference queries that compute the final results of :mod:`crossfoot.plans.streams` from the full tables."""

from crossfoot.plans import checks_sql
from crossfoot.plans.shared_sql import (
    LINES_CTE,
    RATED_LINES_CTE,
    OBSERVATIONS_CTE,
    net_terms_cte,
)

STREAM_RECONCILE_NET = f"""
WITH {net_terms_cte(1404, "round_even")}
SELECT company_code, coalesce(dashboard_millions, 0) - difference AS source_millions,
    coalesce(dashboard_millions, 0) AS dashboard_millions, difference, difference > 10 AS flagged
FROM terms
"""

STREAM_RECONCILE_NATIVE = checks_sql.RECONCILE_NATIVE

STREAM_OVERDUE_LINES = """
SELECT DISTINCT line_id, company_code, main_date, invoice_type, net_amount, loaded_at + INTERVAL 48 HOUR AS due_at
FROM direct_invoices i
WHERE sale_type = 2 AND invoice_type IN (2, 3)
    AND company_code IS NOT NULL AND main_date IS NOT NULL AND net_amount IS NOT NULL
    AND due_at < TIMESTAMP '2025-12-22'
    AND NOT EXISTS (
        FROM dashboard_facts d
        WHERE d.sale_type = 2 AND d.company_code = i.company_code AND d.main_date = i.main_date
            AND d.invoice_type = i.invoice_type AND round(d.net_amount) = round(i.net_amount)
            AND d.loaded_at BETWEEN i.loaded_at AND i.loaded_at + INTERVAL 48 HOUR
    )
"""

STREAM_USD_TOTALS = f"""
WITH {RATED_LINES_CTE}
SELECT year_month, currency_code, count(*) AS line_count, coalesce(sum(real_amount), 0) AS real_total,
    CAST(real_total * usd_rate AS DOUBLE) AS usd_total
FROM rated_lines WHERE feed = 'direct' GROUP BY year_month, currency_code, usd_rate
"""

STREAM_DEDUP_INVOICES = "SELECT DISTINCT * FROM direct_invoices"

STREAM_FEED_HEALTH = f"""
WITH {LINES_CTE}
SELECT feed, window_start, count(*) AS row_count,
    count(*) FILTER (company_code IS NULL OR main_date IS NULL OR net_amount IS NULL) AS incomplete_rows,
    coalesce(sum(net_amount), 0) AS net_total
FROM (SELECT *, CAST(loaded_at AS DATE) - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM feed_rows)
GROUP BY ALL
"""

STREAM_LOAD_SESSIONS = """
WITH pauses AS (
    SELECT *, loaded_at > lag(loaded_at) OVER in_order + INTERVAL 30 MINUTE AS after_pause
    FROM direct_invoices WHERE company_code IS NOT NULL
    WINDOW in_order AS (PARTITION BY company_code ORDER BY loaded_at)
),
numbered AS (
    SELECT *, sum(if(after_pause, 1, 0)) OVER (PARTITION BY company_code ORDER BY loaded_at) AS upload
    FROM pauses
)
SELECT company_code, min(loaded_at) AS started_at, max(loaded_at) AS ended_at, count(*) AS row_count,
    count(*) FILTER (sale_type = 2) AS export_rows, min(main_date) AS oldest_date
FROM numbered GROUP BY company_code, upload
"""

STREAM_ANOMALY_NOTICES = f"""
WITH {OBSERVATIONS_CTE},
compared AS (
    SELECT *, lag(difference) OVER (PARTITION BY company_code, year_month ORDER BY run_date) AS previous_difference
    FROM sightings WHERE difference IS NOT NULL
)
SELECT company_code, year_month, run_date, if(previous_difference IS NULL, 'opened', 'changed') AS notice,
    difference, previous_difference
FROM compared WHERE difference IS DISTINCT FROM previous_difference
"""
