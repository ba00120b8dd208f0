"""Export sales converted to USD."""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
)

from crossfoot.functions import dollars
from crossfoot.functions.amounts import to_millions, integer_divide, total
from crossfoot.functions.bits import bitmap_mask, bitmap_block
from crossfoot.functions.jalali import leading_digits
from crossfoot.operators.currency import (
    get_official_rates,
    to_usd,
    with_forward_filled_rate,
    with_currency_code,
    with_rate,
)
from crossfoot.operators.lines import export_lines, export_rows


def _sum_usd(amount: Column | str) -> Column:
    return total(amount, "double")


def convert_sales_to_usd(
    rows: DataFrame, aliases: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return export rows whose raw label matches a core alias with a rate, adding the exact ``usd_amount``.

    Amounts are gross: returns are not negated.
    """
    sales_with_code = with_currency_code(
        export_rows(rows), aliases.filter("is_core"), col("currency_label")
    )
    return with_rate(sales_with_code, rates, "inner").withColumn("usd_amount", to_usd())


def sales_total(sales: DataFrame, cutoff_date: int) -> DataFrame:
    """Sum the output of :func:`convert_sales_to_usd` into one row: USD overall and after ``cutoff_date``."""
    return sales.agg(
        _sum_usd("usd_amount").alias("total_usd"),
        _sum_usd(when(col("main_date") > cutoff_date, col("usd_amount"))).alias(
            "after_usd"
        ),
    )


def rated_lines(
    rows: DataFrame, aliases: DataFrame, rates: DataFrame, year: int | None = None
) -> DataFrame:
    """Return every export line with nullable ``currency_code`` and ``usd_rate`` columns."""
    return with_rate(with_currency_code(export_lines(rows, year), aliases), rates)


def convert_line_amounts(lines: DataFrame) -> DataFrame:
    """Convert each line from :func:`rated_lines` to USD and to millions of rials."""
    return lines.select(
        "feed",
        "line_id",
        "company_code",
        "year_month",
        "currency_code",
        "real_amount",
        "usd_rate",
        to_usd().cast("double").alias("usd_amount"),
        to_millions(col("net_amount")).alias("net_millions"),
    )


def summarize_unconverted_lines(lines: DataFrame) -> DataFrame:
    """Summarize the :func:`rated_lines` that cannot be converted to USD, by their first missing field."""
    reason = (
        when(isnull("currency_code"), "no_code")
        .when(isnull("usd_rate"), "no_rate")
        .when(isnull("real_amount"), "no_amount")
    )
    return (
        lines.withColumn("reason", reason)
        .filter(isnotnull("reason"))
        .groupBy("feed", "year_month", "currency_code", "reason")
        .agg(
            count("*").alias("line_count"),
            count_distinct("company_code").alias("company_count"),
            total("net_amount").alias("net_total"),
        )
    )


def rollup_usd_totals(lines: DataFrame) -> DataFrame:
    """Sum :func:`rated_lines` in USD by year, month, feed and currency, with all subtotals.

    Lines are pre-aggregated before being expanded into the twelve grouping sets. Distinct counts are not
    additive, so the partial aggregates track their companies in bitmaps of 64 consecutive codes each.
    """
    partial_totals = (
        lines.filter("usd_rate IS NOT NULL AND real_amount IS NOT NULL")
        .groupBy("year_month", "feed", "currency_code", bitmap_block("company_code"))
        .agg(
            F.sum(to_usd()).alias("usd_total"),
            count("*").alias("line_count"),
            bit_or(bitmap_mask("company_code")).alias("companies"),
        )
        .withColumn("sale_year", leading_digits(col("year_month"), 4))
    )
    keys = ["sale_year", "year_month", "feed", "currency_code"]
    key_combinations = product(
        (["sale_year", "year_month"], ["sale_year"], []),
        (["feed"], []),
        (["currency_code"], []),
    )
    grouping_sets = [
        [*period, *feed, *currency, "block"]
        for period, feed, currency in key_combinations
    ]
    block_totals = partial_totals.groupingSets(grouping_sets, *keys, "block").agg(
        F.sum("usd_total").alias("usd_total"),
        F.sum("line_count").alias("line_count"),
        bit_count(bit_or("companies")).alias("company_count"),
    )
    return block_totals.groupBy(keys).agg(
        _sum_usd("usd_total").alias("usd_total"),
        F.sum("line_count").alias("line_count"),
        total("company_count", "bigint").alias("company_count"),
    )


def compute_forward_filled_totals(
    rows: DataFrame, aliases: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute USD totals per company and month, forward-filling missing monthly rates."""
    label_totals = (
        export_lines(rows)
        .filter(isnotnull("main_date"))
        .groupBy("company_code", "year_month", "feed", "currency_label")
        .agg(F.sum("real_amount").alias("real_amount"), count("*").alias("lines"))
    )
    totals_with_rate = with_forward_filled_rate(
        with_currency_code(label_totals, aliases), rates
    )
    return (
        totals_with_rate.withColumn(
            "amount", dollars.convert_to_dollars(col("real_amount"), col("usd_rate"))
        )
        .groupBy("company_code", "year_month")
        .agg(
            dollars.as_double(dollars.total(col("amount"))).alias("usd_total"),
            total("lines", "bigint").alias("line_count"),
            total(
                when(col("rate_month") < col("year_month"), col("lines")), "bigint"
            ).alias("carried_lines"),
            total(when(isnull("usd_rate"), col("lines")), "bigint").alias(
                "unrated_lines"
            ),
        )
    )


def compute_constant_currency_totals(
    rows: DataFrame, aliases: DataFrame, rates: DataFrame, through_month: int
) -> DataFrame:
    """Compute each company's USD totals for the year to ``through_month`` and the same prior-year period.

    ``constant_usd`` converts current-year lines at prior-year rates. A currency's month is included only if it
    has a rate in both years, so that the three totals are like-for-like.
    """
    prior_through_month = through_month - 100

    def is_year_to_date(end_month: int) -> Column:
        return col("year_month").between(end_month // 100 * 100 + 1, end_month)

    month_no = (col("year_month") % 100).alias("month_no")
    rate_pairs = (
        get_official_rates(rates)
        .groupBy("currency_code", month_no)
        .agg(
            F.max(when(is_year_to_date(prior_through_month), col("usd_rate"))).alias(
                "prior_rate"
            ),
            F.max(when(is_year_to_date(through_month), col("usd_rate"))).alias(
                "current_rate"
            ),
        )
        .dropna()
    )
    lines = export_lines(rows, prior_through_month // 100).filter(
        isnotnull("company_code")
        & (is_year_to_date(prior_through_month) | is_year_to_date(through_month))
    )
    is_current_year = integer_divide(col("year_month"), 100) == through_month // 100
    return (
        with_currency_code(lines.select("*", month_no), aliases)
        .join(rate_pairs, ["currency_code", "month_no"])
        .groupBy("company_code")
        .agg(
            _sum_usd(when(~is_current_year, to_usd("prior_rate"))).alias("prior_usd"),
            _sum_usd(when(is_current_year, to_usd("current_rate"))).alias(
                "current_usd"
            ),
            _sum_usd(when(is_current_year, to_usd("prior_rate"))).alias("constant_usd"),
        )
    )
