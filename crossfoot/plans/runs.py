"""Scheduled jobs that run a reconciliation, persist the results and write a message to the outbox.

Every step is idempotent, so an interrupted run can be recovered by rerunning it with the same ``output_dir``.
The message is written last, so a failed run never produces an all-clear. ``to`` and ``cc`` set its
recipients. Setting ``with_files`` or passing a ``share_dir`` adds the share's ledger files and manual
workbooks to their feeds.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crossfoot.folders import resolve_job_folder
from crossfoot.functions.amounts import RoundingMode
from crossfoot.functions.jalali import jalali_day
from crossfoot.operators import alerts, monthly, net
from crossfoot.plans.checks import reconcile_native, reconcile_native_with_files
from crossfoot.plans.defaults import AS_OF, MONTHLY_THRESHOLD, PREVIOUS_YEAR, YEAR
from crossfoot.plans.inputs import union_file_records
from crossfoot.sinks.files import overwrite_csv
from crossfoot.sinks.runs import History, Outbox, SnapshotStore
from crossfoot.sources.feeds import DASHBOARD, FEEDS, REPORT
from crossfoot.sources.jdbc import Database
from crossfoot.sources.tables import Tables


def daily_reconciliation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
    as_of: date = AS_OF,
    with_files: bool = False,
    share_dir: str | None = None,
    url: str | None = None,
    to: Sequence[str] = (),
    cc: Sequence[str] = (),
) -> DataFrame:
    """Run the daily job: reconcile monthly totals, snapshot and persist the anomalies, and build the alert.

    Writes ``snapshots``, ``history``, ``attachments`` and ``outbox``. The alert, its attachment and the returned
    rows are read from the stored history, so they match what was persisted even if a same-day rerun gives
    different results. With a JDBC ``url``, the day's rows are also appended to that database's ``anomaly_history``.
    """
    tables = Tables(spark, data_dir, share_dir)
    output = resolve_job_folder(spark, output_dir)
    input_history = tables.history
    refresh_log = tables.refresh_log
    run_date = jalali_day(as_of)
    options = {"year": year, "threshold": threshold}
    if with_files or share_dir:
        anomalies = reconcile_native_with_files(
            spark, data_dir, output.path, share_dir=share_dir, **options
        )
    else:
        anomalies = reconcile_native(spark, data_dir, **options)

    snapshots = SnapshotStore(output / "snapshots")
    snapshots.write(monthly.to_history_rows(anomalies, run_date), [run_date])
    history = History.starting_from(input_history, output / "history")
    history.append_once(snapshots.read([run_date]), [run_date])
    if url:
        Database(spark, url).append_day_once(
            "anomaly_history", history.read(run_date), run_date
        )

    attachments = output / "attachments"
    name = f"monthly_anomalies_{run_date}.csv"
    stored = overwrite_csv(
        alerts.get_current_run(history.read(run_date), year, as_of), attachments, name
    )
    message = alerts.build_monthly_message(stored, refresh_log, as_of)
    Outbox(output / "outbox").put(message, (attachments / name).path, to, cc)
    return stored.withColumn("staleness_days", lit(message.staleness_days).cast("int"))


def net_alert_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = PREVIOUS_YEAR,
    threshold: int = 1_000,
    as_of: date = AS_OF,
    with_files: bool = False,
    share_dir: str | None = None,
    to: Sequence[str] = (),
    cc: Sequence[str] = (),
) -> DataFrame:
    """Run the coarse net reconciliation over two years and build an alert with Persian headers.

    Ledger and manual totals are truncated to millions. Writes the message to ``net_outbox`` and its CSV
    attachment of flagged companies to ``attachments``.
    """
    tables = Tables(spark, data_dir, share_dir)
    output = resolve_job_folder(spark, output_dir)
    rows = tables.rows(*FEEDS, DASHBOARD)
    if with_files or share_dir:
        rows = union_file_records(rows, tables.share, output.path)
    totals = net.compute_company_totals(rows, year, RoundingMode.TRUNCATE)

    attachments = output / "attachments"
    name = f"net_anomalies_{jalali_day(as_of)}.csv"
    flagged = overwrite_csv(
        net.anomalies(totals, tables.companies, threshold), attachments, name
    )
    Outbox(output / "net_outbox").put(
        alerts.build_net_message(flagged, as_of), (attachments / name).path, to, cc
    )
    return flagged


def net_alert_from_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = PREVIOUS_YEAR,
    threshold: int = 1_000,
    as_of: date = AS_OF,
    share_dir: str | None = None,
    to: Sequence[str] = (),
    cc: Sequence[str] = (),
) -> DataFrame:
    """Run the net alert end to end over the feeds and share files, writing one message for ``to`` and ``cc``.

    Returns the contents of the stored message: one row per flagged company, or a single row for an all-clear.
    """
    output = resolve_job_folder(spark, output_dir)
    options = {
        "year": year,
        "threshold": threshold,
        "as_of": as_of,
        "share_dir": share_dir,
        "to": to,
        "cc": cc,
    }
    flagged = net_alert_run(spark, data_dir, output.path, with_files=True, **options)
    contents = Outbox(output / "net_outbox").contents(
        jalali_day(as_of), dict(flagged.dtypes)
    )
    return contents.select(
        "company_code", "company_name", "difference", "status", "recipient", "copies"
    )


def alert_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    as_of: date = AS_OF,
    days: int = 2,
    to: Sequence[str] = (),
    cc: Sequence[str] = (),
) -> DataFrame:
    """Write an alert or all-clear to ``digest_outbox`` for each of the last ``days`` days, using the stored history."""
    tables = Tables(spark, data_dir)
    history = tables.history
    refresh_log = tables.refresh_log
    dates = [as_of - timedelta(days=offset) for offset in range(days)]
    outbox = Outbox(resolve_job_folder(spark, output_dir) / "digest_outbox")
    for day in dates:
        outbox.put(
            alerts.build_monthly_message(
                alerts.get_current_run(history, year, day), refresh_log, day
            ),
            to=to,
            cc=cc,
        )
    return outbox.read([jalali_day(day) for day in dates])


def current_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    as_of: date = AS_OF - timedelta(days=1),
) -> DataFrame:
    """Return all anomalies for the ``as_of`` alert: the rows of the latest stored run, if it ran on that date."""
    return alerts.get_current_run(Tables(spark, data_dir).history, year, as_of)


def backfill_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
    as_of: date = AS_OF,
    days: int = 10,
    with_files: bool = False,
    share_dir: str | None = None,
) -> DataFrame:
    """Backfill missing runs in the ``days`` days before ``as_of`` using point-in-time data.

    Writes ``snapshots`` and ``history``, and returns the stored rows for the dates missing from the
    ``anomaly_history`` table. A file is included from its last-modified date onward.
    """
    tables = Tables(spark, data_dir, share_dir)
    output = resolve_job_folder(spark, output_dir)
    rows = tables.rows(*FEEDS, REPORT)
    input_history = tables.history
    dates = (as_of - timedelta(days=offset + 1) for offset in range(days))
    jalali_to_date = {jalali_day(day): day for day in dates}

    history = History.starting_from(input_history, output / "history")
    if missing_dates := history.missing(list(jalali_to_date)):
        if with_files or share_dir:
            rows = union_file_records(rows, tables.share, output.path, dated=True)
        snapshots = SnapshotStore(output / "snapshots")
        runs = {run_date: jalali_to_date[run_date] for run_date in missing_dates}
        snapshots.write(
            monthly.find_point_in_time_anomalies(rows, runs, year, threshold),
            missing_dates,
        )
        history.append_once(snapshots.read(missing_dates), missing_dates)

    in_period = col("run_date").isin(list(jalali_to_date))
    existing_dates = input_history.filter(in_period).select("run_date").distinct()
    stored = history.read(min(jalali_to_date, default=None)).filter(in_period)
    return stored.join(existing_dates, "run_date", "left_anti").select(
        *input_history.columns
    )


def backfill_from_share(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
    first: date = AS_OF - timedelta(days=10),
    last: date = AS_OF - timedelta(days=1),
    share_dir: str | None = None,
) -> DataFrame:
    """Backfill missing runs from ``first`` through ``last`` using point-in-time tables and share files."""
    period = {"as_of": last + timedelta(days=1), "days": (last - first).days + 1}
    options = {"year": year, "threshold": threshold, "share_dir": share_dir}
    return backfill_history(
        spark, data_dir, output_dir, with_files=True, **period, **options
    )
