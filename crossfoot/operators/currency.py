"""Lookups from free-text labels to currency codes, and from codes to monthly dollar exchange rates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    max_by,
    struct,
    when,
)

from crossfoot.functions.text import strip_label
from crossfoot.operators.joins import join_as_of
from crossfoot.sources.feeds import DIRECT, is_feed

RIAL_CODE = "108"
RATE_KEY = ["year_month", "currency_code"]


def with_currency_code(
    df: DataFrame,
    aliases: DataFrame,
    label: Column | None = None,
    output_col: str = "currency_code",
) -> DataFrame:
    """Add the currency code whose alias matches ``label`` exactly, or null if there is no match.

    ``label`` defaults to ``currency_label``, stripped for the direct feed and unchanged for other feeds.
    """
    if label is None:
        label = when(is_feed(DIRECT), strip_label(col("currency_label"))).otherwise(
            col("currency_label")
        )
    codes = aliases.selectExpr(
        "currency_label AS alias_label", f"currency_code AS {output_col}"
    )
    return df.join(codes, label == col("alias_label"), "left").drop("alias_label")


def default_direct_currency_to_rial(df: DataFrame) -> DataFrame:
    """Default null currency codes to rial in the direct feed, whose source systems do not label rial amounts."""
    return df.withColumn(
        "currency_code", coalesce("currency_code", when(is_feed(DIRECT), RIAL_CODE))
    )


def _latest_rate() -> Column:
    return max_by("usd_rate", "rate_id").alias("usd_rate")


def get_official_rates(rates: DataFrame) -> DataFrame:
    """Return the most recently entered rate for each month and currency, even if it is null."""
    return (
        rates.filter("year_month IS NOT NULL AND currency_code IS NOT NULL")
        .groupBy(RATE_KEY)
        .agg(_latest_rate())
    )


def with_rate(df: DataFrame, rates: DataFrame, how: str = "left") -> DataFrame:
    """Join the official ``usd_rate`` on month and currency. ``how="inner"`` drops unmatched rows."""
    return df.join(get_official_rates(rates), RATE_KEY, how)


def with_forward_filled_rate(df: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the currency's latest non-null ``usd_rate`` as of each row's month, along with its ``rate_month``."""
    known_rates = (
        get_official_rates(rates)
        .filter(isnotnull("usd_rate"))
        .withColumnRenamed("year_month", "rate_month")
    )
    return join_as_of(
        df, known_rates, "currency_code", "year_month", since="rate_month"
    )


def to_usd(rate_col: str = "usd_rate") -> Column:
    """Return a line's exact dollar value, or null if the amount or rate is missing."""
    return col("real_amount") * col(rate_col)


def get_currency_names(aliases: DataFrame) -> DataFrame:
    """Return one name per currency code, taking the first in sort order if its aliases conflict."""
    return aliases.groupBy("currency_code").agg(
        F.min("currency_name").alias("currency_name")
    )


def build_rate_table(rates: DataFrame, aliases: DataFrame) -> DataFrame:
    """Build the official rate table for known currencies, with their names and a flag for conflicting entries."""
    has_conflict = F.min("usd_rate") != F.max("usd_rate")
    return (
        rates.filter(isnotnull("year_month"))
        .join(get_currency_names(aliases), "currency_code")
        .groupBy(*RATE_KEY, "currency_name")
        .agg(
            _latest_rate(),
            count("*").alias("entry_count"),
            has_conflict.eqNullSafe(True).alias("conflicting"),
        )
    )


def merge_rates(
    stored_rates: DataFrame, sheet_rows: DataFrame, file_metadata: DataFrame
) -> DataFrame:
    """Upsert positive rates from the rate sheets into ``stored_rates``, using the latest file's last row per key."""
    latest_rates = (
        sheet_rows.filter(
            "year_month IS NOT NULL AND currency_code IS NOT NULL AND usd_rate > 0"
        )
        .join(file_metadata.select("file_path", "modified_at"), "file_path")
        .groupBy(RATE_KEY)
        .agg(
            F.max(struct("modified_at", "file_path", "row_no", "usd_rate")).alias(
                "winner"
            )
        )
    )
    previous_rates = stored_rates.selectExpr(
        *RATE_KEY, "usd_rate AS previous_rate", "TRUE AS was_stored"
    )
    rate = coalesce("winner.usd_rate", "previous_rate")
    action = when(isnull("was_stored"), "inserted").when(
        rate.eqNullSafe(col("previous_rate")), "kept"
    )
    return previous_rates.join(latest_rates, RATE_KEY, "full").select(
        *RATE_KEY,
        rate.alias("usd_rate"),
        "previous_rate",
        action.otherwise("updated").alias("action"),
        "winner.file_path",
    )


def audit_report_rates(report: DataFrame, rates: DataFrame, year: int) -> DataFrame:
    """Return report lines from ``year`` on whose rate matches no official rate for their month."""
    rate_months = (
        get_official_rates(rates)
        .selectExpr("usd_rate", "year_month AS rate_month")
        .distinct()
    )
    lines = report.filter(col("year_month") > year * 100)
    status = (
        when(isnull("usd_rate"), "missing")
        .when(isnull("rate_month"), "unknown")
        .otherwise("stale")
    )
    return (
        join_as_of(lines, rate_months, "usd_rate", "year_month", since="rate_month")
        .filter("rate_month IS DISTINCT FROM year_month")
        .withColumn("status", status)
        .select(
            "line_id",
            "company_code",
            "year_month",
            "real_amount",
            "usd_rate",
            "status",
            "rate_month",
        )
        .distinct()
    )
