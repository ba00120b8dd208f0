"""Jobs that investigate alerts by ranking reconciliation gaps, locating them and identifying their root causes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from crossfoot.folders import resolve_job_folder
from crossfoot.functions.amounts import MILLION
from crossfoot.operators import (
    companies,
    explanations,
    gaps,
    matching,
    monthly,
    subsets,
)
from crossfoot.operators.lines import export_lines
from crossfoot.plans.defaults import (
    DOLLAR_THRESHOLD,
    MONTH_ENDS,
    MONTHLY_THRESHOLD,
    NET_THRESHOLD,
    PREVIOUS_YEAR,
    YEAR,
)
from crossfoot.sinks.files import overwrite_csv
from crossfoot.sources.feeds import DASHBOARD, FEEDS, REPORT
from crossfoot.sources.tables import Tables


def _read_feed_and_dashboard_lines(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    return export_lines(Tables(spark, data_dir).rows(*FEEDS, DASHBOARD), year)


def largest_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PREVIOUS_YEAR,
    threshold: int = DOLLAR_THRESHOLD,
    top: int = 10,
) -> DataFrame:
    """Return the ``top`` dollar discrepancies per month for triage."""
    tables = Tables(spark, data_dir)
    totals = monthly.dollar_totals(
        tables.rows(*monthly.DOLLAR_FEEDS, REPORT), tables.aliases, tables.rates, year
    )
    return gaps.top_anomalies_per_month(totals, tables.companies, threshold, top)


def threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    thresholds: Sequence[int] = (0, 10, 100, 1_000, 10_000, 100_000, 1_000_000),
) -> DataFrame:
    """Count the alerts the monthly check would raise at each candidate threshold."""
    rows = Tables(spark, data_dir).rows(*FEEDS, REPORT)
    return gaps.sweep_thresholds(monthly.native_totals(rows, year), thresholds)


def offsetting_month_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
) -> DataFrame:
    """Find cut-off errors, where the gaps in two consecutive months offset each other."""
    rows = Tables(spark, data_dir).rows(*FEEDS, REPORT)
    return gaps.find_offsetting_months(monthly.native_totals(rows, year), threshold)


def gap_line_subsets(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
    tolerance: int = 2,
    max_lines: int = 5,
) -> DataFrame:
    """For each flagged company month, find a small subset of its feed lines whose amounts sum to the gap.

    ``tolerance`` allows for rounding in the monthly check.
    """
    rows = Tables(spark, data_dir).rows(*FEEDS, REPORT)
    anomalies = monthly.find_native_anomalies(
        monthly.native_totals(rows, year), threshold
    )
    return subsets.explain_gaps(
        anomalies, monthly.select_native_rows(rows, year), tolerance, max_lines
    )


def daily_gap_drilldown(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return the days on which a company's dashboard and feed totals differ, with the cumulative gap."""
    return gaps.compute_daily_gaps(
        _read_feed_and_dashboard_lines(spark, data_dir, year)
    )


def unmatched_lines(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Compare feed and dashboard line counts by company, day and amount, and return the mismatches."""
    return gaps.find_unmatched_amounts(
        _read_feed_and_dashboard_lines(spark, data_dir, year)
    )


def multi_pass_matching(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, max_days: int = 3
) -> DataFrame:
    """Match feed lines one-to-one to dashboard lines on company and amount, with dates up to ``max_days`` apart."""
    return matching.match_lines(
        _read_feed_and_dashboard_lines(spark, data_dir, year), max_days
    )


def misbooked_companies(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Find sales that the dashboard and the feeds attribute to different companies."""
    return gaps.find_misbooked_companies(
        _read_feed_and_dashboard_lines(spark, data_dir, year)
    )


def gap_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = NET_THRESHOLD,
) -> DataFrame:
    """Classify net gaps over ``threshold`` million by cause: ignored returns, or a double-counted or missing feed."""
    return gaps.classify_gap_causes(
        _read_feed_and_dashboard_lines(spark, data_dir, year), threshold * MILLION
    )


def group_gap_rollup(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Roll net gaps up the ownership hierarchy to show which ones offset each other within a group."""
    lines = _read_feed_and_dashboard_lines(spark, data_dir, year)
    return companies.compute_group_gaps(lines, Tables(spark, data_dir).companies)


def gap_roll_forward(
    spark: SparkSession,
    data_dir: str,
    *,
    opening: date = MONTH_ENDS[0],
    closing: date = MONTH_ENDS[1],
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
) -> DataFrame:
    """Roll anomalies forward from ``opening`` to ``closing``, attributing changes to the report and to each feed."""
    return explanations.roll_forward_anomalies(
        Tables(spark, data_dir).rows(*FEEDS, REPORT), opening, closing, year, threshold
    )


def anomaly_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
) -> DataFrame:
    """Write every feed and report line behind each monthly anomaly to ``anomaly_evidence.csv``, if they add up."""
    evidence = explanations.build_anomaly_evidence(
        Tables(spark, data_dir).rows(*FEEDS, REPORT), year, threshold
    )
    sorted_evidence = evidence.orderBy(*monthly.COMPANY_MONTH_KEY, "source", "line_id")
    overwrite_csv(
        sorted_evidence, resolve_job_folder(spark, output_dir), "anomaly_evidence.csv"
    )
    # CSV does not distinguish an empty label from null, so the result is not read back from the file.
    return evidence
