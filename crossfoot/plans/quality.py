"""Data quality checks to run on the feeds and the company registry before reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crossfoot.folders import resolve_job_folder
from crossfoot.operators import companies, quality
from crossfoot.operators.lines import deduplicate_lines, export_lines, export_rows
from crossfoot.plans.defaults import FIRST_MONTH, LAST_MONTH, YEAR
from crossfoot.sinks.files import write_with_quarantine
from crossfoot.sources.feeds import AFFILIATE, DIRECT, FEEDS, LEDGER, MANUAL
from crossfoot.sources.tables import Tables


def validate_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split all feed rows into the clean and quarantine outputs of ``feed_rows``, and return the invalid lines."""
    tables = Tables(spark, data_dir)
    rows = tables.rows(*FEEDS).drop("reported_rate")
    validated = quality.with_failed_rules(rows, tables.companies, tables.aliases)
    _, quarantine = write_with_quarantine(
        validated,
        col("reasons") == "",
        resolve_job_folder(spark, output_dir),
        "feed_rows",
    )
    return deduplicate_lines(quarantine, "company_code", "main_date", "reasons")


def source_key_profile(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Count export rows and distinct companies per feed and across all feeds."""
    return quality.profile_keys(export_rows(Tables(spark, data_dir).rows(*FEEDS), year))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find export lines duplicated during ingestion or data entry, and the amount by which they inflate totals."""
    return quality.find_duplicate_lines(
        export_lines(Tables(spark, data_dir).rows(*FEEDS))
    )


def ledger_manual_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each ledger origin's overlap with manual entries; only origins with no overlap may be counted."""
    return quality.compute_ledger_overlap(Tables(spark, data_dir).rows(LEDGER, MANUAL))


def registry_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with an unknown company, or an application or account code not registered to the company."""
    tables = Tables(spark, data_dir)
    return companies.find_registry_violations(
        tables.rows(DIRECT, AFFILIATE, LEDGER), tables.companies
    )


def duplicate_company_clusters(
    spark: SparkSession, data_dir: str, *, min_length: int = 5
) -> DataFrame:
    """Find companies registered more than once under near-duplicate names, which splits their totals."""
    return companies.find_duplicate_clusters(
        Tables(spark, data_dir).companies, min_length
    )


def missing_feed_months(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: int = FIRST_MONTH,
    last_month: int = LAST_MONTH
) -> DataFrame:
    """Find ranges of consecutive months in which a feed has no rows for a company it previously reported."""
    return quality.find_missing_months(
        Tables(spark, data_dir).rows(*FEEDS), first_month, last_month
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each sales month's total was restated by lines loaded in later months."""
    return quality.compute_restatements(
        export_lines(Tables(spark, data_dir).rows(*FEEDS))
    )


def implied_rate_outliers(
    spark: SparkSession, data_dir: str, *, factor: float = 2.0
) -> DataFrame:
    """Find lines whose implied exchange rate is far from the median for their month and currency."""
    tables = Tables(spark, data_dir)
    return quality.find_rate_outliers(
        export_lines(tables.rows(*FEEDS)), tables.aliases, factor
    )


def return_rate_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    months: int = 6,
    min_percent: int = 20,
    factor: int = 2
) -> DataFrame:
    """Find company months whose return rate is unusually high compared with the preceding ``months`` months."""
    lines = export_lines(Tables(spark, data_dir).rows(*FEEDS))
    return quality.find_return_spikes(lines, months, min_percent, factor)
