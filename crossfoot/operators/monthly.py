"""Monthly checks that reconcile the export report with the feeds, per company and month.

Both checks aggregate in two stages. Rows are first summed into *parts*, partial aggregates at the grain
at which their feed is rounded. This happens before the shuffle, so a skewed company with a third of all
rows costs no more than its parts. The parts of all tables are then aggregated per company and month.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from crossfoot.functions import dollars
from crossfoot.functions.amounts import (
    TOTAL_TYPE,
    RoundingMode,
    add_up,
    round_amount,
    total,
)
from crossfoot.functions.jalali import is_since_year
from crossfoot.functions.text import strip_label
from crossfoot.operators.currency import (
    default_direct_currency_to_rial,
    with_currency_code,
    with_rate,
)
from crossfoot.operators.lines import RETURN, SALE, is_export, signed_amount
from crossfoot.operators.net import exceeds_threshold
from crossfoot.sources.feeds import AFFILIATE, DIRECT, LEDGER, MANUAL, REPORT, is_feed
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA

COMPANY_MONTH_KEY = ["company_code", "year_month"]
PART_KEY = [*COMPANY_MONTH_KEY, "feed", "currency_label", "invoice_type", "main_date"]

# The feeds used by each check, in report display order.
NATIVE_FEEDS = (MANUAL, LEDGER, DIRECT, AFFILIATE)
DOLLAR_FEEDS = (MANUAL, LEDGER, DIRECT)

# "Rial" as spelled in the direct feed's labels, with the Arabic yeh (U+064A) rather than the Persian one.
RIAL_LABEL = "ريال"


def total_columns(feeds: Sequence[str]) -> list[str]:
    """Return the names of the amount columns reported by a check over these feeds."""
    return [
        *(f"{feed}_total" for feed in feeds),
        "source_total",
        "target_total",
        "difference",
    ]


def _in_period(year: int) -> Column:
    return (
        when(is_feed(DIRECT), col("main_date") > year * 10_000)
        .when(is_feed(REPORT), col("year_month") > year * 100)
        .otherwise(is_since_year("main_date", year))
    )


def effective_amount() -> Column:
    """Return a row's amount in its native currency. Direct rial lines often populate only ``net_amount``."""
    is_rial = isnull("currency_label") | col("currency_label").contains(RIAL_LABEL)
    return when(is_feed(DIRECT) & is_rial, col("net_amount")).otherwise(
        col("real_amount")
    )


def select_native_rows(df: DataFrame, year: int) -> DataFrame:
    """Select the rows in scope for the native-currency check and add their unsigned ``amount``.

    Unlike in the net check, affiliate rows are included regardless of sale type.
    """
    is_in_scope = _in_period(year) & (is_feed(AFFILIATE, REPORT) | is_export())
    return df.filter(is_in_scope).withColumn("amount", effective_amount())


def aggregate_native_parts(df: DataFrame, year: int, *extra_keys: str) -> DataFrame:
    """Compute the unrounded ``amount`` and the ``row_count`` of each part. Parts with the same key are additive.

    Within a company and month, direct rows are grouped by currency label and invoice type, and affiliate
    rows are netted by currency label and day. The other tables have one part for the whole month.
    """
    amount = when(is_feed(AFFILIATE), signed_amount(col("amount"))).otherwise(
        col("amount")
    )
    grain = {
        "currency_label": when(is_feed(DIRECT, AFFILIATE), col("currency_label")),
        "invoice_type": when(is_feed(DIRECT), col("invoice_type")),
        "main_date": when(is_feed(AFFILIATE), col("main_date")),
    }
    return (
        select_native_rows(df, year)
        .withColumns(grain | {"amount": amount})
        .groupBy(*PART_KEY, *extra_keys)
        .agg(F.sum("amount").alias("amount"), count("*").alias("row_count"))
    )


def _rounded_part() -> Column:
    amount = coalesce("amount", lit(0))
    return (
        when(
            is_feed(DIRECT),
            round_amount(amount, RoundingMode.TRUNCATE).cast(TOTAL_TYPE),
        )
        .when(is_feed(AFFILIATE), round_amount(amount).cast(TOTAL_TYPE))
        .otherwise(amount.cast(TOTAL_TYPE))
    )


def round_and_sign_parts(parts: DataFrame) -> DataFrame:
    """Apply each feed's rounding rule to its fully aggregated parts and negate the direct feed's returns."""
    amount = col("amount")
    return parts.withColumn("amount", _rounded_part()).withColumn(
        "amount", when(is_feed(DIRECT), signed_amount(amount)).otherwise(amount)
    )


def aggregate_dollar_parts(
    df: DataFrame, aliases: DataFrame, rates: DataFrame, year: int, *extra_keys: str
) -> DataFrame:
    """Compute the signed ``amount``, in exact dollars, and the ``row_count`` of each single-rate part.

    Rows are summed before conversion. Feed rows are grouped by currency label and converted at the month's
    official rate; report rows are grouped by their reported rate and converted at that rate.
    """
    is_in_scope = when(is_feed(DIRECT), isnotnull("real_amount")).otherwise(
        is_feed(REPORT) | is_export()
    )
    in_scope_rows = df.filter(_in_period(year) & is_in_scope)

    def aggregate_parts(condition: Column, key: Column | str) -> DataFrame:
        measures = F.sum(signed_amount(col("real_amount"))).alias("amount"), count(
            "*"
        ).alias("row_count")
        return (
            in_scope_rows.filter(condition)
            .groupBy(*COMPANY_MONTH_KEY, "feed", key, *extra_keys)
            .agg(*measures)
        )

    feed_parts = with_rate(
        with_currency_code(
            aggregate_parts(~is_feed(REPORT), "currency_label"), aliases
        ),
        rates,
    )
    report_parts = aggregate_parts(
        is_feed(REPORT), col("reported_rate").alias("usd_rate")
    )
    parts = report_parts.unionByName(feed_parts.select(report_parts.columns))
    return parts.withColumn(
        "amount", dollars.convert_to_dollars(col("amount"), col("usd_rate"))
    ).drop("usd_rate")


def with_difference(totals: DataFrame) -> DataFrame:
    """Add the feeds' ``source_total`` and the ``difference`` (report minus feeds)."""
    source_total = add_up(col(f"{feed}_total") for feed in NATIVE_FEEDS).cast(
        TOTAL_TYPE
    )
    difference = (col("target_total") - col("source_total")).cast(TOTAL_TYPE)
    return totals.withColumn("source_total", source_total).withColumn(
        "difference", difference
    )


def with_dollar_difference(totals: DataFrame) -> DataFrame:
    """Add the same columns as :func:`with_difference`, for totals in exact dollars."""
    with_source_total = totals.withColumn(
        "source_total",
        dollars.net_balance(col(f"{feed}_total") for feed in DOLLAR_FEEDS),
    )
    return with_source_total.withColumn(
        "difference", dollars.net_balance([col("target_total")], [col("source_total")])
    )


def aggregate_table_totals(
    parts: DataFrame,
    feeds: Sequence[str],
    sum_func: Callable[[Column], Column],
    *measures: Column,
    keys: Sequence[str] = COMPANY_MONTH_KEY,
) -> DataFrame:
    """Sum each table's amounts with ``sum_func``, by default into one row per company and month.

    ``in_feeds`` and ``in_report`` indicate which sides have at least one row.
    """
    column_names = {feed: f"{feed}_total" for feed in feeds} | {REPORT: "target_total"}
    return parts.groupBy(*keys).agg(
        *(
            sum_func(when(is_feed(table), col("amount"))).alias(name)
            for table, name in column_names.items()
        ),
        bool_or(~is_feed(REPORT)).alias("in_feeds"),
        bool_or(is_feed(REPORT)).alias("in_report"),
        *measures,
    )


def compare_table_totals(
    parts: DataFrame, keys: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Apply :func:`aggregate_table_totals` to rounded, signed parts and add the difference. Missing tables count as 0."""
    return with_difference(
        aggregate_table_totals(parts, NATIVE_FEEDS, total, keys=keys)
    )


def native_totals(df: DataFrame, year: int) -> DataFrame:
    """Compare report and feed totals, summing across currencies without conversion."""
    return compare_table_totals(round_and_sign_parts(aggregate_native_parts(df, year)))


def dollar_totals(
    df: DataFrame, aliases: DataFrame, rates: DataFrame, year: int
) -> DataFrame:
    """Compare report and feed totals in exact dollars."""
    return with_dollar_difference(
        aggregate_table_totals(
            aggregate_dollar_parts(df, aliases, rates, year),
            DOLLAR_FEEDS,
            dollars.total,
        )
    )


def exceeds_dollar_threshold(threshold: float) -> Column:
    """Check whether the exact ``difference`` in dollars is greater than the threshold."""
    return dollars.exceeds(col("difference"), threshold)


def is_comparable() -> Column:
    """Check whether a month has a company code and is present in both the feeds and the report."""
    return expr("company_code IS NOT NULL AND in_feeds AND in_report")


def find_native_anomalies(
    totals: DataFrame, threshold: float, keys: Sequence[str] = COMPANY_MONTH_KEY
) -> DataFrame:
    """Return the comparable months from :func:`native_totals` whose difference exceeds the threshold."""
    return totals.filter(is_comparable() & exceeds_threshold(threshold)).select(
        *keys, *total_columns(NATIVE_FEEDS)
    )


def find_dollar_anomalies(totals: DataFrame, threshold: float) -> DataFrame:
    """Return the comparable months from :func:`dollar_totals` whose exact difference exceeds the threshold."""
    amounts = (
        dollars.as_double(col(name)).alias(name) for name in total_columns(DOLLAR_FEEDS)
    )
    return totals.filter(is_comparable() & exceeds_dollar_threshold(threshold)).select(
        *COMPANY_MONTH_KEY, *amounts
    )


def to_history_rows(anomalies: DataFrame, run_date: Column | int) -> DataFrame:
    """Add the run date to the anomalies and cast them to the history schema."""
    with_run_date = anomalies.withColumn("run_date", lit(run_date))
    return with_run_date.selectExpr(
        *(
            f"CAST({name} AS {data_type})"
            for name, data_type in ANOMALY_HISTORY_SCHEMA.items()
        )
    )


def compute_point_in_time_totals(
    df: DataFrame, runs: Mapping[int, date], year: int
) -> DataFrame:
    """Compute :func:`native_totals` as of each ``run_date``, from the rows loaded by the end of that calendar day.

    The tables are scanned once for all runs: each row is aggregated under the first run that includes it,
    and only the aggregates are replicated for later runs.
    """
    run_dates = sorted(runs)
    load_date = col("loaded_at").cast("date")
    first_run = coalesce(
        *(when(load_date <= runs[run_date], run_date) for run_date in run_dates)
    )
    loaded_rows = df.filter(load_date <= runs[run_dates[-1]]).withColumn(
        "first_run", first_run
    )
    parts = (
        aggregate_native_parts(loaded_rows, year, "first_run")
        .repartition(*COMPANY_MONTH_KEY)
        .withColumn("run_date", explode(lit(run_dates)))
        .filter("run_date >= first_run")
        .groupBy("run_date", *PART_KEY)
        .agg(F.sum("amount").alias("amount"))
    )
    return compare_table_totals(
        round_and_sign_parts(parts), [*COMPANY_MONTH_KEY, "run_date"]
    )


def find_point_in_time_anomalies(
    df: DataFrame, runs: Mapping[int, date], year: int, threshold: float
) -> DataFrame:
    """Return the history rows that the given past runs would have written."""
    anomalies = find_native_anomalies(
        compute_point_in_time_totals(df, runs, year),
        threshold,
        [*COMPANY_MONTH_KEY, "run_date"],
    )
    return to_history_rows(anomalies, col("run_date"))


def direct_currency_totals(parts: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the direct feed's parts with their cleaned currency label and currency code."""
    cleaned = parts.withColumn("clean_label", strip_label(col("currency_label")))
    with_codes = default_direct_currency_to_rial(
        with_currency_code(cleaned, aliases, col("clean_label"))
    )
    return with_codes.select(
        *COMPANY_MONTH_KEY,
        "currency_label",
        "invoice_type",
        "clean_label",
        "currency_code",
        col("amount").cast(TOTAL_TYPE),
    )


def pivot_invoice_types(
    amounts: DataFrame, sum_func: Callable[[Column], Column]
) -> DataFrame:
    """Sum ``sales`` and ``returns`` per company and month. The columns are fixed regardless of the invoice types present."""
    sales, returns = (
        sum_func(when(col("invoice_type") == invoice_type, col("amount")))
        for invoice_type in (SALE, RETURN)
    )
    return (
        amounts.filter(isnotnull("company_code"))
        .groupBy(COMPANY_MONTH_KEY)
        .agg(sales.alias("sales"), returns.alias("returns"))
    )


def pivot_native_totals(parts: DataFrame) -> DataFrame:
    """Compute sales, returns and net totals from the direct feed's truncated parts."""
    sales, returns = col("sales"), col("returns")
    columns = {
        "sales_total": sales,
        "returns_total": returns,
        "net_total": sales - returns,
    }
    pivoted = pivot_invoice_types(parts.withColumn("amount", _rounded_part()), total)
    return pivoted.select(
        *COMPANY_MONTH_KEY,
        *(amount.cast("bigint").alias(name) for name, amount in columns.items()),
    )


def pivot_dollar_totals(
    df: DataFrame, aliases: DataFrame, rates: DataFrame, year: int
) -> DataFrame:
    """Compute sales, returns and net totals in dollars. The parts are already signed, so returns are negated again."""
    sales, returns = col("sales"), col("returns")
    columns = {
        "sales_total": sales,
        "returns_total": dollars.net_balance([], [returns]),
        "net_total": dollars.net_balance([sales, returns]),
    }
    pivoted = pivot_invoice_types(
        aggregate_dollar_parts(df, aliases, rates, year, "invoice_type"), dollars.total
    )
    return pivoted.select(
        *COMPANY_MONTH_KEY,
        *(dollars.as_double(amount).alias(name) for name, amount in columns.items()),
    )


def compute_affiliate_daily_totals(
    parts: DataFrame, aliases: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return the affiliate feed's rounded parts in their native currency and in dollars."""
    parts_with_rates = with_rate(with_currency_code(parts, aliases), rates)
    return parts_with_rates.withColumn(
        "net_real", _rounded_part().cast("bigint")
    ).selectExpr(
        "company_code",
        "main_date",
        "currency_label",
        "year_month",
        "currency_code",
        "net_real",
        "CAST(net_real * usd_rate AS double) AS net_usd",
    )
