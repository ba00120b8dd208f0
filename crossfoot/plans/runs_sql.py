"""DuckDB reference queries for :mod:`crossfoot.plans.runs`."""

from crossfoot.plans.shared_sql import (
    COMPANY_NAME,
    NATIVE_MONTHS_CTE,
    tables_as_of_cte,
    net_terms_cte,
)

_HISTORY_COLUMNS = (
    "company_code, year_month, CAST(COLUMNS('_total|difference') AS DECIMAL(22, 4))"
)

DAILY_RECONCILIATION_RUN = f"""
WITH {NATIVE_MONTHS_CTE},
stored AS (
    SELECT * FROM anomaly_history
    UNION ALL
    SELECT {_HISTORY_COLUMNS}, 14041001 FROM compared
    WHERE compared.difference > 100 AND NOT EXISTS (FROM anomaly_history WHERE run_date = 14041001)
)
SELECT *,
    (SELECT CAST(CAST(max(last_run) AS DATE) - DATE '2025-12-22' AS INTEGER) FROM refresh_log) AS staleness_days
FROM stored
WHERE year_month > 140400
QUALIFY run_date = 14041001 AND max(run_date) OVER () = 14041001
"""

NET_ALERT_RUN = f"""
WITH {net_terms_cte(1403, "trunc")}
SELECT {COMPANY_NAME} AS company_name, company_code, difference
FROM terms LEFT JOIN companies USING (company_code)
WHERE difference > 1000
"""

CURRENT_ANOMALIES = """
SELECT * FROM anomaly_history
WHERE year_month > 140400
QUALIFY run_date = 14040930 AND max(run_date) OVER () = 14040930
"""


def _backfill_run_sql(day_of_month: int) -> str:
    """Build the backfill query for one day of Jalali month 140409, which starts on 2025-11-22."""
    return f"""(
WITH {tables_as_of_cte(f"DATE '2025-11-21' + {day_of_month}")}, {NATIVE_MONTHS_CTE}
SELECT {_HISTORY_COLUMNS}, 140409{day_of_month} AS run_date FROM compared
WHERE compared.difference > 100 AND NOT EXISTS (FROM anomaly_history h WHERE h.run_date = 140409{day_of_month})
)"""


BACKFILL_HISTORY = " UNION ALL ".join(map(_backfill_run_sql, range(21, 31)))
