"""Equivalent DuckDB queries for the jobs in :mod:`crossfoot.plans.gaps`."""

from crossfoot.operators.monthly import RIAL_LABEL
from crossfoot.plans.shared_sql import (
    CALENDAR_CTE,
    COMPANY_NAME,
    DOLLAR_MONTHS_CTE,
    LINES_CTE,
    NATIVE_MONTHS_CTE,
    tables_as_of_cte,
)

_RECENT_LINES_CTE = f"""{LINES_CTE},
recent AS (
    SELECT *, feed = 'dashboard' AS shown, CAST(round(net_amount) AS DECIMAL(38, 0)) AS amount
    FROM all_lines WHERE year_month >= 140400
)"""

LARGEST_GAPS = f"""
WITH {DOLLAR_MONTHS_CTE}
SELECT year_month,
    CAST(row_number() OVER (PARTITION BY year_month ORDER BY c.difference DESC, company_code) AS INTEGER)
        AS gap_rank,
    company_code, {COMPANY_NAME} AS company_name, CAST(c.difference AS DOUBLE) AS difference,
    c.difference / sum(c.difference) OVER (PARTITION BY year_month) AS gap_share
FROM compared c LEFT JOIN companies USING (company_code)
WHERE c.difference > 10
QUALIFY gap_rank <= 10
"""

THRESHOLD_SWEEP = f"""
WITH {NATIVE_MONTHS_CTE}
SELECT CAST(step AS BIGINT) AS threshold,
    (SELECT count(*) FROM compared) AS compared_pairs,
    (SELECT count(*) FROM compared WHERE difference > step) AS over_pairs,
    (SELECT count(DISTINCT company_code) FROM compared WHERE difference > step) AS over_companies,
    coalesce((SELECT sum(difference) FROM compared WHERE difference > step), 0) AS over_total,
    (SELECT count(*) FROM compared WHERE difference < -step) AS under_pairs
FROM unnest([0, 10, 100, 1000, 10000, 100000, 1000000]) AS steps(step)
"""

OFFSETTING_MONTH_GAPS = f"""
WITH {NATIVE_MONTHS_CTE}
SELECT a.company_code, a.year_month, b.year_month AS next_month, a.difference,
    b.difference AS next_difference, a.difference + b.difference AS residual
FROM compared a
JOIN compared b ON a.company_code = b.company_code
    AND b.year_month = a.year_month + if(a.year_month % 100 = 12, 89, 1)
WHERE a.year_month % 100 BETWEEN 1 AND 12
    AND abs(a.difference) > 100 AND abs(b.difference) > 100 AND abs(residual) <= 100
"""

DAILY_GAP_DRILLDOWN = f"""
WITH {_RECENT_LINES_CTE},
days AS (
    SELECT company_code, main_date, coalesce(sum(amount) FILTER (NOT shown), 0) AS source_total,
        coalesce(sum(amount) FILTER (shown), 0) AS dashboard_total, dashboard_total - source_total AS gap
    FROM recent GROUP BY company_code, main_date
)
SELECT *, sum(gap) OVER (PARTITION BY company_code ORDER BY main_date) AS running_gap
FROM days QUALIFY gap <> 0
"""

UNMATCHED_LINES = f"""
WITH {_RECENT_LINES_CTE}
SELECT company_code, main_date, CAST(r.amount AS BIGINT) AS amount, count(*) FILTER (NOT shown) AS source_count,
    count(*) FILTER (shown) AS dashboard_count, sum(if(shown, r.amount, -r.amount)) AS gap
FROM recent r WHERE r.amount IS NOT NULL
GROUP BY company_code, main_date, r.amount HAVING source_count <> dashboard_count
"""


def _matching_pass_sql(pass_index: int, day_offset: int) -> str:
    return f"""
queue_{pass_index} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY company_code, amount, gregorian, shown ORDER BY feed, line_id) AS place
    FROM unpaired_{pass_index}
),
pairs_{pass_index} AS MATERIALIZED (
    SELECT f.feed, f.line_id, f.company_code, d.line_id AS dashboard_line_id, {day_offset} AS day_offset
    FROM (FROM queue_{pass_index} WHERE NOT shown) f
    JOIN (SELECT * REPLACE (gregorian - ({day_offset}) AS gregorian) FROM queue_{pass_index} WHERE shown) d
        USING (company_code, amount, gregorian, place)
),
unpaired_{pass_index + 1} AS MATERIALIZED (
    SELECT * FROM unpaired_{pass_index}
    ANTI JOIN (
        SELECT feed, line_id FROM pairs_{pass_index} UNION ALL SELECT 'dashboard', dashboard_line_id FROM pairs_{pass_index}
    ) USING (feed, line_id)
)"""


MULTI_PASS_MATCHING = f"""
WITH {_RECENT_LINES_CTE}, {CALENDAR_CTE},
unpaired_0 AS MATERIALIZED (
    SELECT DISTINCT feed, line_id, company_code, amount, gregorian, shown
    FROM recent JOIN calendar ON jalali = main_date
    WHERE company_code IS NOT NULL AND amount IS NOT NULL
),
{",".join(_matching_pass_sql(pass_index, day_offset) for pass_index, day_offset in enumerate([0, 1, -1, 2, -2, 3, -3]))}
{" ".join(f"SELECT * FROM pairs_{pass_index} UNION ALL" for pass_index in range(7))}
SELECT feed, line_id, company_code, NULL, NULL FROM unpaired_7 WHERE NOT shown
"""

MISBOOKED_COMPANIES = f"""
WITH {_RECENT_LINES_CTE},
surpluses AS (
    SELECT main_date, amount, company_code, sum(if(shown, 1, -1)) AS surplus
    FROM recent WHERE company_code IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
),
moves AS (
    SELECT amount, max(company_code) FILTER (surplus < 0) AS source_company,
        max(company_code) FILTER (surplus > 0) AS dashboard_company,
        CAST(min(abs(surplus)) FILTER (surplus <> 0) AS BIGINT) AS moved
    FROM surpluses GROUP BY main_date, amount
    HAVING count(*) FILTER (surplus < 0) = 1 AND count(*) FILTER (surplus > 0) = 1
)
SELECT source_company, dashboard_company, CAST(sum(moved) AS BIGINT) AS line_count,
    sum(amount * moved) AS moved_total
FROM moves GROUP BY ALL
"""

GAP_CAUSES = f"""
WITH {_RECENT_LINES_CTE},
gaps AS (
    SELECT company_code, sum(if(shown, net_amount, -net_amount)) AS gap,
        coalesce(-sum(net_amount) FILTER (NOT shown AND net_amount < 0), 0) AS returns_ignored,
        coalesce(sum(net_amount) FILTER (feed = 'direct'), 0) AS direct_doubled,
        coalesce(sum(net_amount) FILTER (feed = 'affiliate'), 0) AS affiliate_doubled,
        coalesce(sum(net_amount) FILTER (feed = 'ledger'), 0) AS ledger_doubled,
        coalesce(sum(net_amount) FILTER (feed = 'manual'), 0) AS manual_doubled,
        -direct_doubled AS direct_missing, -affiliate_doubled AS affiliate_missing,
        -ledger_doubled AS ledger_missing, -manual_doubled AS manual_missing
    FROM recent GROUP BY company_code HAVING abs(gap) > 10000000
)
SELECT company_code, gap,
    if(abs(gap - predicted) > 10000000, 'unexplained', fault) AS cause,
    if(abs(gap - predicted) > 10000000, gap, gap - predicted) AS residual
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (company_code, gap)) INTO NAME fault VALUE predicted)
QUALIFY row_number() OVER (PARTITION BY company_code ORDER BY abs(gap - predicted), fault) = 1
"""

GROUP_GAP_ROLLUP = f"""
WITH RECURSIVE {_RECENT_LINES_CTE},
own AS (
    SELECT company_code, parent_code, coalesce(sum(if(shown, net_amount, -net_amount)), 0) AS gap
    FROM companies LEFT JOIN recent USING (company_code) GROUP BY ALL
),
members AS (
    SELECT company_code AS owner, company_code AS member FROM companies
    UNION
    SELECT owner, company_code FROM members JOIN companies ON parent_code = member
)
SELECT owner AS company_code, sum(gap) FILTER (member = owner) AS own_gap, count(*) AS member_count,
    sum(gap) AS group_gap
FROM members JOIN own ON own.company_code = member GROUP BY owner
"""


def _totals_as_of_sql(as_of: str) -> str:
    return f"""(
WITH {tables_as_of_cte(f"DATE '{as_of}'")}, {NATIVE_MONTHS_CTE}
SELECT *, coalesce(target_total - source_total > 100, FALSE) AS flagged
FROM sources FULL JOIN targets USING (company_code, year_month)
)"""


def _change(prefix: str) -> str:
    return f"coalesce(c.{prefix}_total, 0) - coalesce(o.{prefix}_total, 0)"


GAP_ROLL_FORWARD = f"""
SELECT company_code, year_month,
    CASE WHEN o.flagged AND c.flagged THEN 'carried' WHEN o.flagged THEN 'resolved' ELSE 'opened' END AS status,
    coalesce(o.target_total, 0) - coalesce(o.source_total, 0) AS opening_difference,
    {_change("target")} AS report_change, {_change("direct")} AS direct_change,
    {_change("affiliate")} AS affiliate_change, {_change("ledger")} AS ledger_change,
    {_change("manual")} AS manual_change,
    coalesce(c.target_total, 0) - coalesce(c.source_total, 0) AS closing_difference
FROM {_totals_as_of_sql("2025-11-21")} o FULL JOIN {_totals_as_of_sql("2025-12-21")} c USING (company_code, year_month)
WHERE o.flagged OR c.flagged
"""

ANOMALY_EVIDENCE = f"""
WITH {LINES_CTE}, {NATIVE_MONTHS_CTE},
flagged AS (FROM compared WHERE difference > 100),
kept AS (
    SELECT company_code, year_month, feed AS source, line_id, main_date, currency_label,
        if(feed = 'direct' AND coalesce(contains(currency_label, '{RIAL_LABEL}'), TRUE), net_amount, real_amount)
            * CASE invoice_type WHEN 2 THEN 1 WHEN 3 THEN -1 END AS amount
    FROM feed_rows
    WHERE (is_export OR feed = 'affiliate') AND if(feed = 'direct', main_date > 14040000, year_month >= 140400)
    UNION ALL
    SELECT company_code, year_month, 'report', line_id, NULL, NULL, real_amount FROM export_report
),
listed AS (
    SELECT * EXCLUDE (amount), count(*) AS row_count, coalesce(sum(amount), 0) AS amount
    FROM kept SEMI JOIN flagged USING (company_code, year_month) GROUP BY ALL
),
roundings AS (
    SELECT company_code, year_month, source || '_rounding' AS source, 0 AS row_count,
        any_value(if(source = 'direct', direct_total, affiliate_total)) - sum(amount) AS amount
    FROM listed JOIN flagged USING (company_code, year_month)
    WHERE listed.source IN ('direct', 'affiliate') GROUP BY company_code, year_month, listed.source
)
FROM listed UNION ALL BY NAME FROM roundings WHERE amount <> 0
"""
