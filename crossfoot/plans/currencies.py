"""Jobs that convert exports to dollars and maintain the underlying exchange rates and currency labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.operators import currency, dollars, labels, monthly
from crossfoot.plans.defaults import LAST_MONTH, PREVIOUS_YEAR, YEAR
from crossfoot.plans.inputs import upsert_official_rates
from crossfoot.sources.feeds import DIRECT, FEEDS, LEDGER, MANUAL
from crossfoot.sources.tables import Tables


def usd_sales_total(
    spark: SparkSession, data_dir: str, *, after: int = 14040101
) -> DataFrame:
    """Sum gross direct export sales in dollars, both overall and after the Jalali date ``after``."""
    tables = Tables(spark, data_dir)
    return dollars.sales_total(
        dollars.convert_sales_to_usd(tables.rows(DIRECT), tables.aliases, tables.rates),
        after,
    )


def rated_export_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales included in ``usd_sales_total``, with currency name, exchange rate and dollar amount."""
    tables = Tables(spark, data_dir)
    aliases = tables.aliases
    sales = dollars.convert_sales_to_usd(tables.rows(DIRECT), aliases, tables.rates)
    return sales.join(currency.get_currency_names(aliases), "currency_code").selectExpr(
        "line_id",
        "main_date",
        "year_month",
        "currency_label",
        "currency_name",
        "real_amount",
        "usd_rate",
        "CAST(usd_amount AS double)",
    )


def largest_export_sales(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """Return the ``top`` sales by absolute dollar amount, to help spot mistyped amounts."""
    return (
        rated_export_sales(spark, data_dir)
        .orderBy(F.abs("usd_amount").desc(), "line_id")
        .limit(top)
    )


def direct_usd_pivot(
    spark: SparkSession, data_dir: str, *, year: int = PREVIOUS_YEAR
) -> DataFrame:
    """Pivot the direct feed into dollar sales, returns and net per company month, using the dollar check's rules."""
    tables = Tables(spark, data_dir)
    return monthly.pivot_dollar_totals(
        tables.rows(DIRECT), tables.aliases, tables.rates, year
    )


def file_feeds_in_usd(
    spark: SparkSession, data_dir: str, *, year: int = YEAR
) -> DataFrame:
    """Convert every ledger and manual export line to dollars, keeping lines without a rate."""
    tables = Tables(spark, data_dir)
    return dollars.convert_line_amounts(
        dollars.rated_lines(
            tables.rows(LEDGER, MANUAL), tables.aliases, tables.rates, year
        )
    )


def usd_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up net exports in dollars by year, month, feed and currency, with all subtotals."""
    tables = Tables(spark, data_dir)
    return dollars.rollup_usd_totals(
        dollars.rated_lines(tables.rows(*FEEDS), tables.aliases, tables.rates)
    )


def usd_with_carried_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dollar totals per company month, forward-filling missing rates."""
    tables = Tables(spark, data_dir)
    return dollars.compute_forward_filled_totals(
        tables.rows(*FEEDS), tables.aliases, tables.rates
    )


def constant_currency_growth(
    spark: SparkSession, data_dir: str, *, through_month: int = LAST_MONTH
) -> DataFrame:
    """Compare each company's year-to-date exports with the prior year's, at both actual and prior-year rates."""
    tables = Tables(spark, data_dir)
    return dollars.compute_constant_currency_totals(
        tables.rows(*FEEDS), tables.aliases, tables.rates, through_month
    )


def missing_rate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the sales silently excluded from dollar totals by a missing currency code, rate or amount."""
    tables = Tables(spark, data_dir)
    return dollars.summarize_unconverted_lines(
        dollars.rated_lines(tables.rows(*FEEDS), tables.aliases, tables.rates)
    )


def rate_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one official rate per month and known currency, flagging conflicting entries."""
    tables = Tables(spark, data_dir)
    return currency.build_rate_table(tables.rates, tables.aliases)


def upsert_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    share_dir: str | None = None
) -> DataFrame:
    """Upsert the file share's rate sheets into the official rates, and write the result to ``rates``."""
    return upsert_official_rates(Tables(spark, data_dir, share_dir), output_dir)


def report_rate_audit(
    spark: SparkSession, data_dir: str, *, year: int = PREVIOUS_YEAR
) -> DataFrame:
    """Find report lines with a missing, stale or unknown exchange rate."""
    tables = Tables(spark, data_dir)
    return currency.audit_report_rates(tables.read("export_report"), tables.rates, year)


def currency_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every currency label in use with its code, to identify labels missing from the alias table."""
    tables = Tables(spark, data_dir)
    return labels.compute_label_coverage(tables.rows(*FEEDS), tables.aliases)


def alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a likely currency for each label missing from the alias table."""
    tables = Tables(spark, data_dir)
    return labels.suggest_aliases(tables.rows(*FEEDS), tables.aliases)
