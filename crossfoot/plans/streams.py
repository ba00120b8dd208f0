"""Streaming jobs that run until they have processed all available warehouse data.

Each job streams its tables in roughly ``batches`` micro-batches and returns its output table. Rerunning
with the same ``output_dir`` resumes from where the previous run stopped.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crossfoot.folders import resolve_job_folder
from crossfoot.plans.defaults import AS_OF, MONTHLY_THRESHOLD, NET_THRESHOLD, YEAR
from crossfoot.sources.feeds import DASHBOARD, DIRECT, FEEDS, REPORT
from crossfoot.sources.share import read_ledger_file_stream
from crossfoot.sources.tables import Tables
from crossfoot.streaming.checks import MonthlyCheck, NetCheck, OverdueLines
from crossfoot.streaming.landing import InvoiceLanding, LedgerFileLanding
from crossfoot.streaming.monitors import (
    AnomalyOutbox,
    UsdTotals,
    FeedHealth,
    UploadSessions,
)
from crossfoot.streaming.replay import read_union_stream, replay_runs, read_table_stream

BATCHES = 3


def stream_reconcile_net(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = NET_THRESHOLD,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the net reconciliation, one row per company, as feed and dashboard rows arrive."""
    job = NetCheck(resolve_job_folder(spark, output_dir) / "net_check", year, threshold)
    return job.catch_up(
        read_union_stream(
            Tables(spark, data_dir), (*FEEDS, DASHBOARD), job.folder, batches
        )
    )


def stream_reconcile_native(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
    batches: int = BATCHES,
) -> DataFrame:
    """Update the monthly anomalies as feed and report rows arrive, removing resolved ones."""
    job = MonthlyCheck(
        resolve_job_folder(spark, output_dir) / "monthly_check", year, threshold
    )
    return job.catch_up(
        read_union_stream(
            Tables(spark, data_dir), (*FEEDS, REPORT), job.folder, batches
        )
    )


def stream_overdue_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hours: int = 48,
    as_of: date = AS_OF,
    batches: int = BATCHES,
) -> DataFrame:
    """Find direct export invoices due before ``as_of`` that did not reach the dashboard within ``hours`` hours."""
    job = OverdueLines(
        resolve_job_folder(spark, output_dir) / "overdue_lines", hours, as_of
    )
    return job.catch_up(
        read_union_stream(
            Tables(spark, data_dir), (DIRECT, DASHBOARD), job.folder, batches
        )
    )


def stream_usd_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain running USD totals of direct exports per month and currency."""
    tables = Tables(spark, data_dir)
    job = UsdTotals(
        resolve_job_folder(spark, output_dir) / "dollar_totals",
        tables.aliases,
        tables.rates,
    )
    return job.catch_up(read_union_stream(tables, (DIRECT,), job.folder, batches))


def stream_dedup_invoices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Ingest and deduplicate the direct feed so that every invoice line is stored exactly once."""
    job = InvoiceLanding(resolve_job_folder(spark, output_dir) / "invoice_landing")
    return job.catch_up(
        read_table_stream(
            Tables(spark, data_dir), "direct_invoices", job.folder, batches
        )
    )


def stream_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
    share_dir: str | None = None,
) -> DataFrame:
    """Ingest ledger files as they arrive, skip duplicate files and maintain monthly totals."""
    tables = Tables(spark, data_dir)
    job = LedgerFileLanding(resolve_job_folder(spark, output_dir) / "ledger_landing")
    if share_dir:
        return job.catch_up(read_ledger_file_stream(spark, share_dir))
    return job.catch_up(read_table_stream(tables, "share_files", job.folder, batches))


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    days: int = 7,
    batches: int = BATCHES,
) -> DataFrame:
    """Track each feed's volume and incomplete rows over sliding windows of ``days`` days."""
    job = FeedHealth(resolve_job_folder(spark, output_dir) / "feed_health", days)
    return job.catch_up(
        read_union_stream(Tables(spark, data_dir), FEEDS, job.folder, batches)
    )


def stream_load_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    minutes: int = 30,
    batches: int = BATCHES,
) -> DataFrame:
    """Group incoming invoices into upload sessions per company, so that a faulty upload can be traced."""
    job = UploadSessions(resolve_job_folder(spark, output_dir) / "uploads", minutes)
    return job.catch_up(
        read_table_stream(
            Tables(spark, data_dir), "direct_invoices", job.folder, batches
        )
    )


def stream_anomaly_notices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = BATCHES,
) -> DataFrame:
    """Notify when an anomaly first appears or its amount changes, suppressing daily repeats."""
    job = AnomalyOutbox(resolve_job_folder(spark, output_dir) / "anomaly_notices")
    for stream in replay_runs(Tables(spark, data_dir).history, job.folder, batches):
        job.catch_up(stream)
    return job.result()
