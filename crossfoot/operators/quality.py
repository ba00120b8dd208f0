"""Data quality checks for feed issues that would otherwise show up as reconciliation gaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    struct,
    when,
)

from crossfoot.folders import materialise
from crossfoot.functions.amounts import (
    TOTAL_TYPE,
    comparable_product,
    safe_divide,
    total,
)
from crossfoot.functions.jalali import (
    is_valid_day,
    is_valid_month,
    month_from_index,
    month_index,
    to_jalali,
)
from crossfoot.functions.text import strip_label
from crossfoot.operators.currency import RATE_KEY, with_currency_code
from crossfoot.operators.lines import deduplicate_lines
from crossfoot.operators.ordered import compute_exact_medians
from crossfoot.sources.feeds import FEEDS, LEDGER, MANUAL, is_feed

# Rows that match on all of these columns are treated as the same sale.
_DUPLICATE_KEY = [
    "company_code",
    "main_date",
    "currency_label",
    "net_amount",
    "real_amount",
]


def with_failed_rules(
    df: DataFrame, companies: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``reasons``: a row's failed rules, comma-separated in alphabetical order, or an empty string."""
    known_companies = companies.selectExpr("company_code", "TRUE AS listed")
    label = col("currency_label")
    day = col("main_date")
    enriched = with_currency_code(
        df.join(known_companies, "company_code", "left"), aliases, strip_label(label)
    )
    is_valid_date = is_valid_day(day)
    failure_conditions = {
        "amount": isnull("net_amount"),
        "company": isnull("listed"),
        "date": ~is_valid_date,
        "future": is_valid_date & (day > to_jalali(col("loaded_at"))),
        "label": label.isNotNull() & isnull("currency_code"),
    }
    reasons = concat_ws(
        ",", *(when(condition, rule) for rule, condition in failure_conditions.items())
    )
    return enriched.select(*df.columns, reasons.alias("reasons"))


def profile_keys(df: DataFrame) -> DataFrame:
    """Count rows and distinct companies for each feed and for ``all``, using one shuffle of per-company counts."""
    company_counts = df.groupBy("company_code").agg(
        *(count_if(is_feed(feed)).alias(feed) for feed in FEEDS),
        count("*").alias("all"),
    )
    company_code = col("company_code")
    in_one_feed = greatest(*FEEDS) == col("all")
    profiles = (
        struct(
            lit(feed).alias("feed"),
            total(feed, "bigint").alias("row_count"),
            total(when(company_code.isNull(), col(feed)), "bigint").alias(
                "null_company_rows"
            ),
            count(when(col(feed) > 0, company_code)).alias("company_count"),
            count(when((col(feed) > 0) & in_one_feed, company_code)).alias(
                "sole_company_count"
            ),
        )
        for feed in (*FEEDS, "all")
    )
    return company_counts.agg(array(*profiles).alias("profiles")).select(
        inline("profiles")
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find groups of duplicate lines within each feed and the excess amount they add to the totals."""
    counts_by_id = lines.groupBy("feed", *_DUPLICATE_KEY, "line_id").count()
    return (
        counts_by_id.groupBy("feed", *_DUPLICATE_KEY)
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.sum("count").alias("row_count"),
            count("*").alias("id_count"),
        )
        .filter("row_count > 1")
        .selectExpr(
            "feed",
            "first_line_id",
            "company_code",
            "main_date",
            "net_amount",
            "row_count",
            "id_count",
            f"CAST(coalesce(net_amount, 0) * (row_count - 1) AS {TOTAL_TYPE}) AS excess_net",
        )
    )


def compute_ledger_overlap(df: DataFrame) -> DataFrame:
    """Measure how much of the ledger duplicates manual entries, per origin and month.

    Identical entries are aggregated before the comparison, so a sale entered a million times on both
    sides still produces one row per origin.
    """
    sale_counts = df.groupBy(*_DUPLICATE_KEY, "year_month", "feed", "origin").count()
    in_manual = bool_or(is_feed(MANUAL)).over(Window.partitionBy(_DUPLICATE_KEY))
    net_total = col("net_amount") * col("count")
    return (
        sale_counts.withColumn("copied", in_manual)
        .filter(is_feed(LEDGER))
        .groupBy("origin", "year_month")
        .agg(
            F.sum("count").alias("row_count"),
            total(net_total).alias("net_total"),
            total(when(col("copied"), col("count")), "bigint").alias("copied_rows"),
            total(when(col("copied"), net_total)).alias("copied_net"),
        )
    )


def find_missing_months(df: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Find ranges of consecutive months with no rows, after a company first appears in a feed."""
    month = col("year_month")
    end_index = month_index(last_month) + 1
    month_window = Window.partitionBy("feed", "company_code").orderBy("delivered")
    active_months = (
        df.filter(
            isnotnull("company_code")
            & month.between(first_month, last_month)
            & is_valid_month(month)
        )
        .select("feed", "company_code", month_index(month).alias("delivered"))
        .distinct()
        .withColumn(
            "resumed", coalesce(lead("delivered").over(month_window), end_index)
        )
    )
    return active_months.filter("resumed > delivered + 1").select(
        "feed",
        "company_code",
        month_from_index(col("delivered") + 1).alias("first_month"),
        month_from_index(col("resumed") - 1).alias("last_month"),
        expr("resumed - delivered - 1").alias("month_count"),
        (col("resumed") == end_index).alias("still_silent"),
    )


def compute_restatements(lines: DataFrame) -> DataFrame:
    """Compute the amount each load month added to each sales month, and the cumulative total as of that load month."""
    load_totals = (
        lines.filter(isnotnull("main_date"))
        .groupBy(
            "feed",
            "year_month",
            (to_jalali(col("loaded_at")) / 100).cast("int").alias("load_month"),
        )
        .agg(count("*").alias("line_count"), total("net_amount").alias("net_total"))
    )
    cumulative_window = Window.partitionBy("feed", "year_month").orderBy("load_month")
    return load_totals.withColumns(
        {
            "known_total": F.sum("net_total").over(cumulative_window),
            "is_late": expr("load_month > year_month"),
        }
    )


def find_rate_outliers(
    lines: DataFrame, aliases: DataFrame, factor: float
) -> DataFrame:
    """Find lines whose implied rate (rials per unit) is over ``factor`` times above or below the exact monthly median."""
    implied_rate = col("implied_rate")
    median_rate = col("median_rate")
    lines_with_rates = (
        with_currency_code(lines, aliases)
        .withColumn("implied_rate", safe_divide(col("net_amount"), col("real_amount")))
        .filter(
            "main_date IS NOT NULL AND currency_code IS NOT NULL AND implied_rate > 0"
        )
    )
    medians = materialise(
        compute_exact_medians(
            deduplicate_lines(lines_with_rates, *RATE_KEY, implied_rate),
            RATE_KEY,
            "implied_rate",
        )
    )
    with_medians = lines_with_rates.join(
        medians.withColumnRenamed("median", "median_rate"), RATE_KEY
    )
    outliers = with_medians.filter(
        (implied_rate > median_rate * factor) | (implied_rate < median_rate / factor)
    )
    return deduplicate_lines(
        outliers, "company_code", *RATE_KEY, implied_rate, median_rate
    )


def find_return_spikes(
    lines: DataFrame, lookback_months: int, min_percent: int, factor: int
) -> DataFrame:
    """Find company months whose return rate exceeds both ``min_percent`` and ``factor`` times the rate over the
    preceding ``lookback_months`` calendar months."""
    amount = col("net_amount")
    month = col("year_month")
    sales = col("sales_total")
    returns = col("returns_total")
    lookback_window = (
        Window.partitionBy("company_code")
        .orderBy(month_index(month))
        .rangeBetween(-lookback_months, -1)
    )
    totals = (
        lines.filter(isnotnull("company_code") & is_valid_month(month))
        .groupBy("company_code", "year_month")
        .agg(
            total(when(amount > 0, amount)).alias("sales_total"),
            total(when(amount < 0, -amount)).alias("returns_total"),
        )
        .withColumns(
            {
                "prior_sales": F.sum(sales).over(lookback_window),
                "prior_returns": F.sum(returns).over(lookback_window),
            }
        )
    )
    prior_sales = col("prior_sales")
    prior_returns = col("prior_returns")
    return (
        totals.filter(
            (sales > 0) & (prior_sales > 0) & (returns * 100 > sales * min_percent)
        )
        .filter(
            comparable_product(returns, prior_sales)
            > comparable_product(prior_returns * factor, sales)
        )
        .select(
            "company_code",
            "year_month",
            sales,
            returns,
            safe_divide(returns, sales).alias("return_rate"),
            safe_divide(prior_returns, prior_sales).alias("prior_rate"),
        )
    )
