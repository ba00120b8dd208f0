"""DuckDB reference queries for :mod:`crossfoot.plans.feeds`."""

from crossfoot.plans.shared_sql import (
    AFFILIATE_PARTS_CTE,
    DIRECT_PARTS_CTE,
    LINES_CTE,
    RATES_CTE,
    STRIPPED_LABEL,
    with_currency_code_sql,
    net_terms_cte,
)

CONFORM_FEEDS = f"""
WITH {LINES_CTE}
SELECT feed, line_id, company_code, main_date, year_month,
    coalesce(currency_code, if(feed = 'direct', '108', NULL)) AS currency_code, net_amount, real_amount
FROM {with_currency_code_sql("lines")}
"""

UPSERT_MONTHLY_TOTALS = f"""
WITH {LINES_CTE}
SELECT feed, company_code, year_month, count(*) AS line_count, coalesce(sum(net_amount), 0) AS net_total,
    coalesce(sum(real_amount), 0) AS real_total, max(loaded_at) AS last_loaded_at
FROM lines GROUP BY ALL
"""

DIRECT_NET_TOTALS = f"""
WITH {net_terms_cte(1404, "round_even")}
SELECT company_code, direct_millions AS net_millions FROM terms WHERE direct_millions IS NOT NULL
"""

DIRECT_CURRENCY_TOTALS = f"""
WITH {DIRECT_PARTS_CTE},
cleaned AS (SELECT *, {STRIPPED_LABEL} AS clean_label FROM direct_parts)
SELECT company_code, year_month, cleaned.currency_label, invoice_type, clean_label,
    coalesce(currency_code, '108') AS currency_code, amount
FROM cleaned LEFT JOIN currency_aliases a ON a.currency_label = clean_label
"""

INVOICE_TYPE_PIVOT = f"""
WITH {DIRECT_PARTS_CTE}
SELECT company_code, year_month,
    CAST(coalesce(sum(trunc(amount)) FILTER (invoice_type = 2), 0) AS BIGINT) AS sales_total,
    CAST(coalesce(sum(trunc(amount)) FILTER (invoice_type = 3), 0) AS BIGINT) AS returns_total,
    sales_total - returns_total AS net_total
FROM direct_parts WHERE company_code IS NOT NULL
GROUP BY company_code, year_month
"""

AFFILIATE_DAILY_NET = f"""
WITH {AFFILIATE_PARTS_CTE}, {RATES_CTE}
SELECT company_code, main_date, currency_label, year_month, currency_code, CAST(amount AS BIGINT) AS net_real,
    CAST(net_real * usd_rate AS DOUBLE) AS net_usd
FROM affiliate_parts
LEFT JOIN currency_aliases USING (currency_label) LEFT JOIN rates USING (year_month, currency_code)
"""
