"""DuckDB reference queries for the jobs in :mod:`crossfoot.plans.statistics` that have exact results."""

from crossfoot.plans.shared_sql import LINES_CTE, with_currency_code_sql

AUDIT_SAMPLE = f"""
WITH {LINES_CTE},
stretches AS (
    SELECT *, sum(abs(net_amount)) OVER (ORDER BY feed, line_id) * 2000 AS ends_at
    FROM (
        SELECT DISTINCT feed, line_id, company_code, net_amount
        FROM lines WHERE net_amount <> 0 AND year_month >= 140400
    )
),
points AS (SELECT unnest(range(1, 2000, 2)) * sum(abs(net_amount)) AS point FROM stretches)
SELECT feed, line_id, company_code, net_amount, CAST(count(*) AS INTEGER) AS hits
FROM points ASOF JOIN stretches ON point <= ends_at GROUP BY ALL
"""

CLIPPED_DAILY_LIMITS = f"""
WITH RECURSIVE {LINES_CTE},
days AS (
    SELECT company_code, main_date, sum(net_amount) / 1000000 AS millions
    FROM lines WHERE company_code IS NOT NULL AND main_date IS NOT NULL AND net_amount IS NOT NULL GROUP BY ALL
),
passes AS (
    SELECT company_code, count(*) AS day_count, list(millions) AS kept
    FROM days GROUP BY company_code HAVING count(*) >= 12
    UNION ALL
    SELECT company_code, day_count, list_filter(kept, lambda value: abs(value - mean) <= 3 * deviation) AS left_over
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM passes)
    WHERE list_max(kept) - mean > 3 * deviation OR mean - list_min(kept) > 3 * deviation
)
SELECT company_code, day_count, len(kept) AS kept_days, list_avg(kept) AS mean_millions,
    list_stddev_samp(kept) AS deviation_millions, mean_millions + 3 * deviation_millions AS upper_limit
FROM passes QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY len(kept)) = 1
"""

RIAL_RATE_TREND = f"""
WITH {LINES_CTE},
points AS (
    SELECT currency_code, ln(net_amount / real_amount) AS y,
        (year_month // 100 - 1402) * 12 + year_month % 100 - 1 AS x
    FROM {with_currency_code_sql("feed_rows")}
    WHERE feed = 'direct' AND is_export AND net_amount > 0 AND real_amount > 0 AND currency_code <> '108'
        AND year_month BETWEEN 140201 AND 140409 AND year_month % 100 BETWEEN 1 AND 12
)
SELECT currency_code, count(*) AS line_count, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
    exp(intercept + 33 * slope) AS next_rate
FROM points GROUP BY currency_code HAVING count(DISTINCT x) > 1
"""
