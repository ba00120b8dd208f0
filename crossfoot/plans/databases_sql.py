"""DuckDB reference queries for :mod:`crossfoot.plans.databases`."""

from crossfoot.plans.shared_sql import MONTH

SCAN_JDBC_TABLE = """
SELECT main_date, real_amount, currency_label, application_code FROM direct_invoices WHERE sale_type = 2
"""

SCAN_JDBC_QUERY = f"""
SELECT company_code,
    coalesce(sum(net_amount) FILTER (invoice_type = 2), 0) AS sales_total,
    coalesce(sum(net_amount) FILTER (invoice_type = 3), 0) AS returns_total,
    CAST(round((sales_total - returns_total) * 0.000001) AS BIGINT) AS net_millions
FROM affiliate_invoices
WHERE sale_type = 2 AND {MONTH} >= 140400
GROUP BY company_code
"""

APPEND_HISTORY_JDBC = "SELECT * FROM anomaly_history"
