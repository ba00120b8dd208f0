"""Jobs that ingest and audit the files sites deliver to the share, and export CSV for spreadsheet users."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.folders import resolve_job_folder
from crossfoot.operators import deliveries
from crossfoot.plans.inputs import (
    load_ledger_records,
    load_manual_workbooks,
    load_rate_sheets,
)
from crossfoot.sinks.files import overwrite_csv
from crossfoot.sources.share import read_ledger_files
from crossfoot.sources.tables import Tables


def scan_ledger_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    paths: str | None = None,
    share_dir: str | None = None,
) -> DataFrame:
    """Load the ledger text files into ``ledger_records``, quarantining invalid records.

    If ``paths`` is given, read those files instead of the ones on the share.
    """
    tables = Tables(spark, data_dir, share_dir)
    records = (
        read_ledger_files(spark, paths) if paths else tables.share.ledger_records()
    )
    return load_ledger_records(records, output_dir)


def scan_manual_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share_dir: str | None = None,
) -> DataFrame:
    """Load the manual workbooks into ``manual_records``, quarantining invalid rows and unreadable files."""
    return load_manual_workbooks(Tables(spark, data_dir, share_dir).share, output_dir)


def scan_rate_sheets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share_dir: str | None = None,
) -> DataFrame:
    """Load the rate sheets into ``rate_records``, quarantining workbooks with no readable rate sheet."""
    return load_rate_sheets(Tables(spark, data_dir, share_dir).share, output_dir)


def file_delivery_audit(
    spark: SparkSession, data_dir: str, *, share_dir: str | None = None
) -> DataFrame:
    """List each delivered feed file with its loaded and rejected record counts and the file it duplicates, if any."""
    return deliveries.audit(Tables(spark, data_dir, share_dir).share)


def rejected_file_records(
    spark: SparkSession, data_dir: str, *, share_dir: str | None = None
) -> DataFrame:
    """Return each rejected record with its rejection reason and raw text, for the sites to correct."""
    return deliveries.find_rejected_records(Tables(spark, data_dir, share_dir).share)


def scrub_amount_text(
    spark: SparkSession, data_dir: str, *, share_dir: str | None = None
) -> DataFrame:
    """Return the manually entered net amounts in the ledger files alongside their cleaned integer values."""
    return deliveries.get_cleaned_amounts(Tables(spark, data_dir, share_dir).share)


def ledger_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full ledger to ``ledger.csv`` for use in spreadsheets, and read it back."""
    ledger = Tables(spark, data_dir).read("ledger_entries")
    return overwrite_csv(ledger, resolve_job_folder(spark, output_dir), "ledger.csv")
