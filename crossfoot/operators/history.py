"""Track anomalies over time using the stored run history.

A *case* is one company and month. Rows are deduplicated to one observation per case and run before
any window is applied, so a window partition never has more rows than there are runs.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_sub,
    dense_rank,
    explode,
    expr,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from crossfoot.functions.amounts import MONEY_TYPE, add_up, total
from crossfoot.functions.jalali import to_jalali
from crossfoot.operators.monthly import NATIVE_FEEDS, COMPANY_MONTH_KEY
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA, COMPANY_MONTH_SCHEMA

CASES_SCHEMA = {
    **COMPANY_MONTH_SCHEMA,
    "first_run": "int",
    "last_run": "int",
    "run_count": "bigint",
    "last_difference": MONEY_TYPE,
    "is_open": "boolean",
}


def sightings(
    history: DataFrame, amount_columns: tuple[str, ...] = ("difference",)
) -> DataFrame:
    """Deduplicate to one row per case and run, keeping the maximum of each amount column."""
    valid_rows = history.filter(
        "company_code IS NOT NULL AND year_month IS NOT NULL AND run_date IS NOT NULL"
    )
    return valid_rows.groupBy(*COMPANY_MONTH_KEY, "run_date").agg(
        *(F.max(name).alias(name) for name in amount_columns)
    )


def run_dates(rows: DataFrame) -> list[int]:
    """Collect the sorted distinct run dates; there is at most one per calendar day."""
    return rows.agg(sort_array(collect_set("run_date"))).first()[0]


def number_runs(rows: DataFrame, ahead: int = 1) -> DataFrame:
    """Return the distinct run dates with a zero-based ``run_no`` and the number of ``later_runs``.

    ``next_run`` is the date ``ahead`` runs later. There is at most one run per day, so the collected array
    is bounded by the number of calendar days.
    """
    return (
        rows.agg(sort_array(collect_set("run_date")).alias("runs"))
        .selectExpr("runs", "posexplode(runs) AS (run_no, run_date)")
        .selectExpr(
            "run_date",
            "run_no",
            f"get(runs, run_no + {ahead:d}) AS next_run",
            "size(runs) - run_no - 1 AS later_runs",
        )
    )


def _with_adjacent_rows(daily_rows: DataFrame) -> DataFrame:
    """Add the ``previous`` and ``next`` row, ordered by the first column. Expects at most one row per day."""
    return (
        daily_rows.agg(
            sort_array(collect_list(struct(*daily_rows.columns))).alias("days")
        )
        .selectExpr("days", "posexplode(days) AS (place, day)")
        .selectExpr(
            "day.*", "get(days, place - 1) AS previous", "get(days, place + 1) AS next"
        )
    )


def find_episodes(history: DataFrame) -> DataFrame:
    """Find each sequence of consecutive runs in which a case was flagged."""
    case_window = Window.partitionBy(COMPANY_MONTH_KEY)
    # Gaps and islands: the run number minus the row number is constant within an episode.
    island_id = col("run_no") - row_number().over(case_window.orderBy("run_no"))
    return (
        sightings(history)
        .join(number_runs(history), "run_date")
        .withColumn("stretch", island_id)
        .withColumn("episode_no", dense_rank().over(case_window.orderBy("stretch")))
        .groupBy(*COMPANY_MONTH_KEY, "episode_no")
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            count("*").alias("run_count"),
            F.max("difference").alias("peak_difference"),
            max_by("next_run", "run_date").alias("resolved_run"),
        )
    )


def compute_run_trend(history: DataFrame) -> DataFrame:
    """Count each run's open cases, and those that are new or resolved since the previous run."""
    previous_flagged_run = lag("run_date").over(
        Window.partitionBy(COMPANY_MONTH_KEY).orderBy("run_date")
    )
    transitions = (
        sightings(history)
        .withColumn("seen_before", previous_flagged_run)
        .groupBy("run_date", "seen_before")
        .agg(count("*").alias("cases"), F.sum("difference").alias("difference"))
    )
    run_stats = transitions.groupBy("run_date").agg(
        F.sum("cases").alias("open_count"),
        total("difference").alias("difference_total"),
        F.max("seen_before").alias("latest_origin"),
        max_by("cases", "seen_before").alias("from_latest_origin"),
    )
    carried_over_count = expr(
        "if(latest_origin = previous.run_date, from_latest_origin, 0)"
    )
    return _with_adjacent_rows(run_stats).select(
        "run_date",
        "open_count",
        (col("open_count") - carried_over_count).alias("new_count"),
        (zeroifnull("previous.open_count") - carried_over_count).alias(
            "resolved_count"
        ),
        "difference_total",
    )


def check_integrity(history: DataFrame, threshold: float) -> DataFrame:
    """Count rows per run date that are duplicates, have nulls or inconsistent totals, or do not exceed the threshold."""
    is_complete = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in ANOMALY_HISTORY_SCHEMA)
    )
    expected_source_total = add_up(col(f"{feed}_total") for feed in NATIVE_FEEDS)
    violations = {
        "null_rows": ~is_complete,
        "bad_source_rows": is_complete & (col("source_total") != expected_source_total),
        "bad_difference_rows": is_complete
        & expr("difference != target_total - source_total"),
        "below_threshold_rows": is_complete & (col("difference") <= threshold),
    }
    case_counts = history.groupBy("run_date", *COMPANY_MONTH_KEY).agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in violations.items()),
    )
    return case_counts.groupBy("run_date").agg(
        F.sum("row_count").alias("row_count"),
        F.sum(col("row_count") - 1).alias("repeated_rows"),
        *(F.sum(name).alias(name) for name in violations),
    )


def build_case_table(history: DataFrame) -> DataFrame:
    """Build the case table from a set of runs."""
    latest_run = (
        history.dropna(subset=COMPANY_MONTH_KEY).agg(F.max("run_date")).scalar()
    )
    cases = (
        sightings(history)
        .groupBy(COMPANY_MONTH_KEY)
        .agg(
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
            count("*").alias("run_count"),
            max_by("difference", "run_date").alias("last_difference"),
        )
    )
    return cases.withColumn("is_open", col("last_run") == latest_run)


def compute_case_changes(cases: DataFrame, new_run: DataFrame) -> DataFrame:
    """Return the rows to upsert into the case table: those that ``new_run`` inserts, updates or closes."""
    is_flagged = isnotnull("run_date")
    return (
        cases.join(sightings(new_run), COMPANY_MONTH_KEY, "full")
        .filter(is_flagged | col("is_open"))
        .select(
            *COMPANY_MONTH_KEY,
            coalesce("first_run", "run_date").alias("first_run"),
            coalesce("run_date", "last_run").alias("last_run"),
            (zeroifnull("run_count") + is_flagged.cast("int")).alias("run_count"),
            when(is_flagged, col("difference"))
            .otherwise(col("last_difference"))
            .alias("last_difference"),
            is_flagged.alias("is_open"),
        )
    )


def staleness_by_day(
    refresh_log: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest refresh and stored anomaly count for each day from the first refresh to ``as_of``."""
    refreshes = (
        refresh_log.groupBy(col("last_run").cast("date").alias("refreshed_on"))
        .agg(F.max("last_run").alias("last_run"))
        .filter(col("refreshed_on") <= as_of)
    )
    valid_through = coalesce(date_sub("next.refreshed_on", 1), lit(as_of))
    date_spine = (
        _with_adjacent_rows(refreshes)
        .withColumn("calendar_day", explode(sequence("refreshed_on", valid_through)))
        .withColumn("run_date", to_jalali(col("calendar_day")))
    )
    return date_spine.join(
        history.groupBy("run_date").count(), "run_date", "left"
    ).selectExpr(
        "calendar_day",
        "run_date",
        "last_run",
        "datediff(refreshed_on, calendar_day) AS staleness_days",
        "coalesce(count, 0) AS anomaly_rows",
    )


def build_snapshot_catalog(files: DataFrame) -> DataFrame:
    """List snapshot files with their size and ``recency`` rank: 1 for the latest date, 2 for the one before."""
    file_sizes = files.selectExpr(
        "file_path", "run_date", "CAST(length(file_bytes) AS bigint) AS size_bytes"
    )
    return file_sizes.join(number_runs(files), "run_date", "left").selectExpr(
        "file_path", "run_date", "later_runs + 1 AS recency", "size_bytes"
    )


def diff_snapshots(records: DataFrame) -> DataFrame:
    """Compare each case between the records whose ``snapshot`` is ``previous`` and those where it is ``newest``."""
    is_newest = col("snapshot") == "newest"
    difference = col("difference")
    previous_difference = F.max(when(~is_newest, difference))
    newest_difference = F.max(when(is_newest, difference))
    status = (
        when(bool_and(is_newest), "new")
        .when(bool_and(~is_newest), "resolved")
        .when(previous_difference.eqNullSafe(newest_difference), "unchanged")
        .otherwise("changed")
    )
    return records.groupBy(COMPANY_MONTH_KEY).agg(
        previous_difference.alias("previous_difference"),
        newest_difference.alias("newest_difference"),
        status.alias("status"),
    )
