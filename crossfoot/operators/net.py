"""The net check: reconcile each company's dashboard exports with the four feeds, in whole millions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from crossfoot.functions.amounts import RoundingMode, add_up, whole_millions
from crossfoot.functions.text import display_name
from crossfoot.operators.lines import export_rows, signed_amount
from crossfoot.sources.feeds import DASHBOARD, FEEDS, LEDGER, MANUAL, is_feed

TERM_COLUMNS = [f"{table}_millions" for table in (*FEEDS, DASHBOARD)]


def select_contributions(df: DataFrame, year: int) -> DataFrame:
    """Select the signed ``amount`` that each export row from ``year`` onwards contributes to its ``feed`` and company."""
    amount = col("net_amount")
    # The dashboard shows whole rials, so its rows are rounded individually.
    contribution = signed_amount(
        when(is_feed(DASHBOARD), F.round(amount)).otherwise(amount)
    )
    return export_rows(df, year).select(
        "company_code", "feed", coalesce(contribution, lit(0)).alias("amount")
    )


def align_totals_by_company(
    amounts: DataFrame, file_rounding: RoundingMode = RoundingMode.HALF_EVEN
) -> DataFrame:
    """Return one row per company with each table's total in millions (null if it has no rows) and the ``difference``.

    The tables are combined in a single aggregation rather than a chain of outer joins, so this also works on
    streaming DataFrames. ``file_rounding`` applies to the ledger and manual totals.
    """

    def sum_in_millions(table: str) -> Column:
        mode = file_rounding if table in (LEDGER, MANUAL) else RoundingMode.HALF_AWAY
        return whole_millions(F.sum(when(is_feed(table), col("amount"))), mode).alias(
            f"{table}_millions"
        )

    *feed_totals, dashboard_total = (zeroifnull(name) for name in TERM_COLUMNS)
    source_total = add_up(feed_totals)
    return (
        amounts.groupBy("company_code")
        .agg(*map(sum_in_millions, (*FEEDS, DASHBOARD)))
        .withColumns(
            {
                "source_millions": source_total,
                "difference": dashboard_total - source_total,
            }
        )
    )


def compute_company_totals(
    df: DataFrame, year: int, file_rounding: RoundingMode = RoundingMode.HALF_EVEN
) -> DataFrame:
    """Apply :func:`align_totals_by_company` to batch tables.

    Pre-aggregating by feed takes one decimal addition per row instead of five.
    """
    feed_totals = (
        select_contributions(df, year)
        .groupBy("company_code", "feed")
        .agg(F.sum("amount").alias("amount"))
    )
    return align_totals_by_company(feed_totals, file_rounding)


def with_company_name(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_name`` formatted for reports, including for companies missing from ``companies``."""
    joined = df.join(
        companies.select("company_code", "company_name"), "company_code", "left"
    )
    return joined.withColumn("company_name", display_name(col("company_name")))


def exceeds_threshold(threshold: float, two_sided: bool = False) -> Column:
    """Check whether ``difference``, or its absolute value if ``two_sided``, exceeds the threshold."""
    return (F.abs("difference") if two_sided else col("difference")) > threshold


def anomalies(
    totals: DataFrame, companies: DataFrame, threshold: float, two_sided: bool = False
) -> DataFrame:
    """Return the name, code and difference of each company whose difference exceeds the threshold."""
    flagged = totals.filter(exceeds_threshold(threshold, two_sided))
    return with_company_name(flagged, companies).select(
        "company_name", "company_code", "difference"
    )
