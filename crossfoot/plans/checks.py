"""Reconciliation jobs that check whether the reporting tables overstate exports relative to the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators import company_join, gaps, monthly, net, three_way
from crossfoot.plans.defaults import (
    DOLLAR_THRESHOLD,
    MONTHLY_THRESHOLD,
    NET_THRESHOLD,
    PREVIOUS_YEAR,
    YEAR,
)
from crossfoot.plans.inputs import build_merged_rate_table, union_file_records
from crossfoot.sources.feeds import DASHBOARD, FEEDS, REPORT
from crossfoot.sources.tables import Tables


def reconcile_net(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = NET_THRESHOLD,
    two_sided: bool = False,
) -> DataFrame:
    """Find companies whose net exports on the dashboard exceed the four feeds by over ``threshold`` million.

    With ``two_sided``, also include companies understated by more than the threshold.
    """
    tables = Tables(spark, data_dir)
    totals = net.compute_company_totals(tables.rows(*FEEDS, DASHBOARD), year)
    return net.anomalies(totals, tables.companies, threshold, two_sided)


def reconcile_net_with_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = NET_THRESHOLD,
    share_dir: str | None = None,
) -> DataFrame:
    """Run the net check with the file share's ledger files and manual workbooks added to their feeds.

    The reporting tables also include these lines. Records that cannot be parsed are quarantined.
    """
    tables = Tables(spark, data_dir, share_dir)
    totals = net.compute_company_totals(
        union_file_records(tables.rows(*FEEDS, DASHBOARD), tables.share, output_dir),
        year,
    )
    return net.anomalies(totals, tables.companies, threshold)


def align_company_totals(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Return each company's net exports in millions, with a column for each feed and for the dashboard."""
    tables = Tables(spark, data_dir)
    totals = net.compute_company_totals(tables.rows(*FEEDS, DASHBOARD), year)
    named_totals = net.with_company_name(totals, tables.companies)
    return named_totals.select(
        "company_code", "company_name", *net.TERM_COLUMNS, "difference"
    )


def reconcile_native(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
) -> DataFrame:
    """Find company months in which the export report exceeds the four feeds, without currency conversion."""
    rows = Tables(spark, data_dir).rows(*FEEDS, REPORT)
    return monthly.find_native_anomalies(monthly.native_totals(rows, year), threshold)


def reconcile_native_with_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
    share_dir: str | None = None,
) -> DataFrame:
    """Run the native-currency monthly check with the file share's ledger files and manual workbooks added to their feeds."""
    tables = Tables(spark, data_dir, share_dir)
    rows = union_file_records(tables.rows(*FEEDS, REPORT), tables.share, output_dir)
    return monthly.find_native_anomalies(monthly.native_totals(rows, year), threshold)


def reconcile_two_sided(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
) -> DataFrame:
    """Run the native-currency monthly check in both directions, including months present on only one side."""
    rows = Tables(spark, data_dir).rows(*FEEDS, REPORT)
    return gaps.two_sided(monthly.native_totals(rows, year), threshold)


def reconcile_usd(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PREVIOUS_YEAR,
    threshold: int = DOLLAR_THRESHOLD,
) -> DataFrame:
    """Find company months in which the export report exceeds the direct, ledger and manual feeds in dollars."""
    tables = Tables(spark, data_dir)
    rows = tables.rows(*monthly.DOLLAR_FEEDS, REPORT)
    return monthly.find_dollar_anomalies(
        monthly.dollar_totals(rows, tables.aliases, tables.rates, year), threshold
    )


def reconcile_usd_with_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    year: int = PREVIOUS_YEAR,
    threshold: int = DOLLAR_THRESHOLD,
    share_dir: str | None = None,
) -> DataFrame:
    """Run the dollar check with the file share's records added to their feeds and its rate sheets overriding the rates."""
    tables = Tables(spark, data_dir, share_dir)
    rows = union_file_records(
        tables.rows(*monthly.DOLLAR_FEEDS, REPORT), tables.share, output_dir
    )
    rates = build_merged_rate_table(tables, output_dir)
    return monthly.find_dollar_anomalies(
        monthly.dollar_totals(rows, tables.aliases, rates, year), threshold
    )


def three_way_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    tolerance: int = DOLLAR_THRESHOLD,
    percent: float = 5.0,
) -> DataFrame:
    """Compare feeds, dashboard and report pairwise in dollars and identify the outlier.

    Two totals agree if they differ by at most ``tolerance`` dollars or ``percent`` of the larger absolute value.
    """
    tables = Tables(spark, data_dir)
    monthly_totals = three_way.totals(
        tables.rows(*FEEDS, DASHBOARD, REPORT), tables.rates, year
    )
    return three_way.classify_agreement(monthly_totals, tolerance, percent)


def reconcile_native_company_join(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = YEAR,
    threshold: int = MONTHLY_THRESHOLD,
) -> DataFrame:
    """Compute native-currency monthly totals with feeds joined on company only, to explain older alerts."""
    return company_join.compute_native_totals(
        Tables(spark, data_dir).rows(*FEEDS, REPORT), year, threshold
    )


def reconcile_usd_company_join(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = PREVIOUS_YEAR,
    threshold: int = DOLLAR_THRESHOLD,
) -> DataFrame:
    """Compute monthly dollar totals with feeds joined on company only, to explain older alerts."""
    tables = Tables(spark, data_dir)
    rows = tables.rows(*monthly.DOLLAR_FEEDS, REPORT)
    return company_join.dollar_totals(
        rows, tables.aliases, tables.rates, year, threshold
    )
