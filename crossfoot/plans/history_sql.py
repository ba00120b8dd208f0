"""Equivalent DuckDB queries for the jobs in :mod:`crossfoot.plans.history`."""

from crossfoot.plans.shared_sql import CALENDAR_CTE, OBSERVATIONS_CTE
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA

_FILES_CTE = r"""
files AS (
    SELECT *, TRY_CAST(regexp_extract(file_path, '_([0-9]{8})\.csv$', 1) AS INTEGER) AS run_date,
        if(run_date IS NULL, NULL, dense_rank() OVER (ORDER BY run_date DESC NULLS LAST)) AS recency
    FROM share_files
    WHERE regexp_full_match(file_path, 'snapshots/(.*/)?anomalies_[^/]*\.csv')
)"""

_FIELD_CASTS = ", ".join(
    f"TRY_CAST(fields[list_position(header, '{name}')] AS {data_type}) AS {name}"
    for name, data_type in ANOMALY_HISTORY_SCHEMA.items()
    if name != "run_date"
)

# Snapshot fields are all numeric, so it is safe to split records on every comma.
_RECORDS_CTE = rf"""{_FILES_CTE},
texts AS (
    SELECT run_date, recency, regexp_extract_all(ltrim(decode(file_bytes), chr(65279)), '[^\r\n]+') AS records
    FROM files WHERE run_date IS NOT NULL
),
records AS (
    SELECT recency, run_date, {_FIELD_CASTS}
    FROM (
        SELECT run_date, recency, string_split(records[1], ',') AS header,
            string_split(unnest(records[2:]), ',') AS fields
        FROM texts
    )
)"""

SNAPSHOT_CATALOG = f"""
WITH {_FILES_CTE}
SELECT file_path, run_date, CAST(recency AS INTEGER) AS recency, octet_length(file_bytes) AS size_bytes FROM files
"""

SCAN_LATEST_SNAPSHOTS = f"""
WITH {_RECORDS_CTE}
SELECT if(recency = 1, 'newest', 'previous') AS snapshot, * EXCLUDE (recency) FROM records WHERE recency <= 2
"""

SNAPSHOT_CHANGES = f"""
WITH {_RECORDS_CTE}
SELECT company_code, year_month,
    max(difference) FILTER (recency = 2) AS previous_difference,
    max(difference) FILTER (recency = 1) AS newest_difference,
    CASE WHEN max(recency) = 1 THEN 'new' WHEN min(recency) = 2 THEN 'resolved'
        WHEN previous_difference IS NOT DISTINCT FROM newest_difference THEN 'unchanged'
        ELSE 'changed' END AS status
FROM records WHERE recency <= 2
GROUP BY company_code, year_month
"""

WRITE_SNAPSHOTS = """
SELECT run_date, count(h.run_date) AS row_count, count(DISTINCT company_code) AS company_count,
    coalesce(sum(difference), 0) AS difference_total
FROM (SELECT run_date FROM anomaly_history WHERE run_date IS NOT NULL UNION SELECT 14041001)
LEFT JOIN anomaly_history h USING (run_date)
GROUP BY ALL
"""

APPEND_HISTORY_ONCE = f"""
WITH {_RECORDS_CTE},
offered AS (SELECT run_date, count(*) AS n, sum(difference) AS difference FROM records GROUP BY ALL),
stored AS (SELECT run_date, count(*) AS n, sum(difference) AS difference FROM anomaly_history GROUP BY ALL)
SELECT run_date, if(stored.n IS NULL, 1, 0) AS status, coalesce(offered.n, 0) AS snapshot_rows,
    coalesce(stored.n, offered.n, 0) AS stored_rows,
    coalesce(if(stored.n IS NULL, offered.difference, stored.difference), 0) AS stored_difference
FROM (SELECT DISTINCT run_date FROM texts) LEFT JOIN offered USING (run_date) LEFT JOIN stored USING (run_date)
"""

UPSERT_ANOMALY_CASES = f"""
WITH {OBSERVATIONS_CTE}
SELECT company_code, year_month, min(run_date) AS first_run, max(run_date) AS last_run, count(*) AS run_count,
    arg_max_null(difference, run_date) AS last_difference,
    max(run_date) = (SELECT max(run_date) FROM sightings) AS is_open
FROM sightings GROUP BY company_code, year_month
"""

ANOMALY_EPISODES = f"""
WITH {OBSERVATIONS_CTE},
runs AS (
    SELECT run_date, lag(run_date) OVER in_order AS previous_run, lead(run_date) OVER in_order AS next_run
    FROM (SELECT DISTINCT run_date FROM anomaly_history WHERE run_date IS NOT NULL)
    WINDOW in_order AS (ORDER BY run_date)
),
marked AS (
    SELECT *, coalesce(
        previous_run <> lag(run_date) OVER (PARTITION BY company_code, year_month ORDER BY run_date), TRUE) AS opens
    FROM sightings JOIN runs USING (run_date)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY company_code, year_month ORDER BY run_date) AS episode
    FROM marked
)
SELECT company_code, year_month, CAST(episode AS INTEGER) AS episode_no, min(run_date) AS first_run,
    max(run_date) AS last_run, count(*) AS run_count, max(difference) AS peak_difference,
    arg_max_null(next_run, run_date) AS resolved_run
FROM numbered GROUP BY ALL
"""

ANOMALY_RUN_TREND = f"""
WITH {OBSERVATIONS_CTE},
numbered AS (SELECT *, dense_rank() OVER (ORDER BY run_date) AS run_no FROM sightings),
previous AS (SELECT company_code, year_month, run_no + 1 AS run_no FROM numbered),
resolved AS (
    SELECT run_no, count(*) AS n
    FROM previous ANTI JOIN numbered USING (company_code, year_month, run_no) GROUP BY ALL
)
SELECT run_date, count(*) AS open_count, count(*) - count(previous.run_no) AS new_count,
    coalesce(max(resolved.n), 0) AS resolved_count, coalesce(sum(difference), 0) AS difference_total
FROM numbered LEFT JOIN previous USING (company_code, year_month, run_no) LEFT JOIN resolved USING (run_no)
GROUP BY run_date
"""

HISTORY_INTEGRITY = f"""
WITH checked AS (SELECT *, {" + ".join(ANOMALY_HISTORY_SCHEMA)} IS NOT NULL AS complete FROM anomaly_history)
SELECT run_date, count(*) AS row_count, count(*) - count(DISTINCT (company_code, year_month)) AS repeated_rows,
    count(*) FILTER (NOT complete) AS null_rows,
    count(*) FILTER (complete AND source_total <> manual_total + ledger_total + direct_total + affiliate_total)
        AS bad_source_rows,
    count(*) FILTER (complete AND difference <> target_total - source_total) AS bad_difference_rows,
    count(*) FILTER (complete AND difference <= 100) AS below_threshold_rows
FROM checked GROUP BY run_date
"""

REFRESH_STALENESS = f"""
WITH {CALENDAR_CTE}
SELECT gregorian AS calendar_day, jalali AS run_date, max(last_run) AS last_run,
    CAST(CAST(max(last_run) AS DATE) - gregorian AS INTEGER) AS staleness_days,
    (SELECT count(*) FROM anomaly_history h WHERE h.run_date = jalali) AS anomaly_rows
FROM calendar JOIN refresh_log ON CAST(last_run AS DATE) <= gregorian
WHERE gregorian <= DATE '2025-12-22'
GROUP BY gregorian, jalali
"""
