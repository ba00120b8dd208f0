"""Jobs that maintain and analyse the output of previous runs: the dated snapshots and the history table."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from crossfoot.folders import resolve_job_folder
from crossfoot.functions.amounts import total
from crossfoot.functions.jalali import jalali_day
from crossfoot.operators import history
from crossfoot.operators.monthly import COMPANY_MONTH_KEY
from crossfoot.plans.defaults import AS_OF, MONTHLY_THRESHOLD
from crossfoot.sinks.runs import History, SnapshotStore
from crossfoot.sinks.tables import KeyedTable
from crossfoot.sources import share
from crossfoot.sources.tables import Tables


def _aggregate_by_run(
    df: DataFrame, run_dates: list[int], **measures: Column
) -> DataFrame:
    """Aggregate by run date, filling in zeros for any of ``run_dates`` with no rows."""
    runs = df.sparkSession.range(1).select(
        explode(lit(run_dates).cast("array<int>")).alias("run_date")
    )
    grouped = df.filter(col("run_date").isin(run_dates)).groupBy("run_date")
    aggregated = grouped.agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return runs.join(aggregated, "run_date", "left").fillna(0)


def snapshot_catalog(
    spark: SparkSession, data_dir: str, *, share_dir: str | None = None
) -> DataFrame:
    """List the anomaly snapshots on the share, newest first."""
    catalog = history.build_snapshot_catalog(
        share.find_snapshot_files(Tables(spark, data_dir, share_dir).share.files)
    )
    return catalog.orderBy(asc_nulls_last("recency"), "file_path")


def scan_latest_snapshots(
    spark: SparkSession, data_dir: str, *, share_dir: str | None = None
) -> DataFrame:
    """Read the records of the two most recent snapshots on the share."""
    files = Tables(spark, data_dir, share_dir).share.files
    latest_dates = history.run_dates(share.find_snapshot_files(files))[-2:]
    snapshot_label = when(col("run_date").isin(latest_dates[-1:]), "newest").otherwise(
        "previous"
    )
    records = share.read_snapshot_records(files, latest_dates)
    return records.select(
        snapshot_label.alias("snapshot"), "run_date", *records.drop("run_date").columns
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, *, share_dir: str | None = None
) -> DataFrame:
    """Classify anomalies as new, resolved, changed or unchanged since the previous snapshot."""
    return history.diff_snapshots(
        scan_latest_snapshots(spark, data_dir, share_dir=share_dir)
    )


def write_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = AS_OF
) -> DataFrame:
    """Write every stored run and the ``as_of`` run to ``snapshots``, and return a summary of each file."""
    anomaly_history = Tables(spark, data_dir).history
    snapshots = SnapshotStore(resolve_job_folder(spark, output_dir) / "snapshots")
    snapshots.write(
        anomaly_history, [*history.run_dates(anomaly_history), jalali_day(as_of)]
    )
    snapshot_dates = snapshots.run_dates()
    return _aggregate_by_run(
        snapshots.read(snapshot_dates),
        snapshot_dates,
        row_count=count("*"),
        company_count=count_distinct("company_code"),
        difference_total=total("difference"),
    )


def append_history_once(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share_dir: str | None = None
) -> DataFrame:
    """Idempotently backfill ``history`` from the share's snapshots; ``status`` is 1 for each missing run date."""
    tables = Tables(spark, data_dir, share_dir)
    files = tables.share.files
    history_table = History.starting_from(
        tables.history, resolve_job_folder(spark, output_dir) / "history"
    )
    run_dates = history.run_dates(share.find_snapshot_files(files))
    missing_dates = history_table.missing(run_dates)
    history_table.append_once(
        share.read_snapshot_records(files, missing_dates), missing_dates
    )

    # Take the row counts of appended snapshots from the history table to avoid parsing them twice.
    skipped_records = share.read_snapshot_records(
        files, [run_date for run_date in run_dates if run_date not in missing_dates]
    )
    snapshot_counts = _aggregate_by_run(
        skipped_records, run_dates, snapshot_rows=count("*")
    )
    recent_history = history_table.read(min(run_dates, default=None))
    stored_totals = _aggregate_by_run(
        recent_history,
        run_dates,
        stored_rows=count("*"),
        stored_difference=total("difference"),
    )
    is_appended = col("run_date").isin(missing_dates)
    return snapshot_counts.join(stored_totals, "run_date").select(
        "run_date",
        is_appended.cast("int").alias("status"),
        when(is_appended, col("stored_rows"))
        .otherwise(col("snapshot_rows"))
        .alias("snapshot_rows"),
        "stored_rows",
        "stored_difference",
    )


def upsert_anomaly_cases(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    merge_from: int = 14040928
) -> DataFrame:
    """Upsert new runs into ``cases``, which has one row for every company month that was ever flagged.

    The initial load builds the table from the runs before ``merge_from``. Runs after the last
    processed batch are then merged incrementally, in date order.
    """
    anomaly_history = Tables(spark, data_dir).history.dropna(subset=COMPANY_MONTH_KEY)
    cases = KeyedTable(
        resolve_job_folder(spark, output_dir) / "cases",
        history.CASES_SCHEMA,
        COMPANY_MONTH_KEY,
    )
    run_date = col("run_date")
    if cases.last_batch() is None:
        cases.upsert(
            history.build_case_table(anomaly_history.filter(run_date < merge_from)),
            merge_from - 1,
        )
    for batch_date in history.run_dates(
        anomaly_history.filter(run_date > cases.last_batch())
    ):
        cases.upsert(
            history.compute_case_changes(
                cases.read(), anomaly_history.filter(run_date == batch_date)
            ),
            batch_date,
        )
    return cases.read()


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each anomaly into episodes of consecutive runs to show its duration and any recurrence."""
    return history.find_episodes(Tables(spark, data_dir).history)


def anomaly_run_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the open, new and resolved anomalies in each run."""
    return history.compute_run_trend(Tables(spark, data_dir).history)


def history_integrity(
    spark: SparkSession, data_dir: str, *, threshold: int = MONTHLY_THRESHOLD
) -> DataFrame:
    """Count the rows in each stored run that are duplicated, incomplete or have inconsistent totals."""
    return history.check_integrity(Tables(spark, data_dir).history, threshold)


def refresh_staleness(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Return the staleness of the reporting tables and the number of stored anomalies for each day."""
    tables = Tables(spark, data_dir)
    return history.staleness_by_day(tables.refresh_log, tables.history, as_of)
