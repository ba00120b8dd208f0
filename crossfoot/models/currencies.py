"""Exchange rate trends and currency inference, based on the rial rates implied by invoice amounts."""

import math

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    map_from_entries,
    percentile_approx,
    regr_intercept,
    regr_slope,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.functions.amounts import safe_divide
from crossfoot.functions.jalali import (
    is_valid_month,
    month_index,
    to_jalali,
    year_month,
)
from crossfoot.operators.currency import RIAL_CODE, with_currency_code
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import deduplicate_lines, export_rows

# Assumed standard deviation of a line's log rate around its currency's trend.
_LOG_RATE_SPREAD = 0.04
# Costs are negative log probabilities. An amount may be off by a factor of ten, or simply wrong.
_TENFOLD_ERROR_COST = 5.0
_OUTLIER_COST = 12.0


def get_priced_lines(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return dated export rows with positive amounts, adding ``log_rate`` and, if known, ``currency_code``."""
    valid_df = export_rows(df).filter(
        "main_date IS NOT NULL AND net_amount > 0 AND real_amount > 0"
    )
    log_rate = log(safe_divide(col("net_amount"), col("real_amount")))
    return with_currency_code(valid_df, aliases).withColumn("log_rate", log_rate)


def fit_rate_trends(lines: DataFrame, first_month: int, last_month: int) -> DataFrame:
    """Fit a linear regression of ``log_rate`` on months since ``first_month`` for each foreign currency."""
    month = col("year_month")
    elapsed_months = month_index(month) - month_index(first_month)
    next_month_offset = month_index(last_month) + 1 - month_index(first_month)
    return (
        lines.filter(month.between(first_month, last_month) & is_valid_month(month))
        .filter(col("currency_code") != RIAL_CODE)
        .withColumn("elapsed", elapsed_months)
        .groupBy("currency_code")
        .agg(
            count("*").alias("line_count"),
            regr_intercept("log_rate", "elapsed").alias("intercept"),
            regr_slope("log_rate", "elapsed").alias("slope"),
            (F.min(month) < F.max(month)).alias("spans_months"),
        )
        .filter("spans_months")
        .withColumn(
            "next_rate", exp(col("intercept") + col("slope") * next_month_offset)
        )
        .drop("spans_months")
    )


def _sale_month() -> Column:
    """Return the sale month, falling back to the load month if it is invalid or a year or more ahead."""
    sale_month = col("year_month")
    load_month = year_month(to_jalali(col("loaded_at")))
    return when(
        is_valid_month(sale_month) & (sale_month < load_month + 100), sale_month
    ).otherwise(load_month)


def _fit_robust_trends(train_df: DataFrame) -> list[Row]:
    """Fit a linear trend to the monthly median ``log_rate`` of each currency in the training data."""
    medians = train_df.groupBy("currency_code", "month").agg(
        percentile_approx("log_rate", 0.5, 200).alias("usual")
    )
    trends = medians.groupBy("currency_code").agg(
        coalesce(regr_intercept("usual", "month"), avg("usual")).alias("intercept"),
        zeroifnull(regr_slope("usual", "month")).alias("slope"),
    )
    return sorted(trends.collect())


def _currency_cost(trend: Column) -> Column:
    """Return a candidate currency's cost, given the line's rate and how often its company uses that currency."""
    residual = F.abs(
        col("log_rate") - trend["intercept"] - trend["slope"] * col("month")
    )
    rate_cost = least(
        (residual / _LOG_RATE_SPREAD) ** 2 / 2,
        ((residual - math.log(10)) / _LOG_RATE_SPREAD) ** 2 / 2 + _TENFOLD_ERROR_COST,
        lit(_OUTLIER_COST),
    )
    usage_count = coalesce(try_element_at("habits", trend["currency_code"]), lit(0))
    # Dampen the usage prior so it separates similar rates without overriding a clear rate match.
    return rate_cost - log1p(log1p(usage_count))


def infer_currencies(lines: DataFrame, cutoff_date: int) -> DataFrame:
    """Train on labelled lines before ``cutoff_date`` and predict the currency of all other lines."""
    dated = lines.withColumn("month", _sale_month()).withColumn(
        "month", month_index(col("month"))
    )
    is_training = (isnotnull("currency_code") & (col("main_date") < cutoff_date)).alias(
        "is_training"
    )
    deduped = materialise(
        deduplicate_lines(
            dated, "company_code", "currency_code", "month", "log_rate", is_training
        )
    )
    train_df = deduped.filter("is_training")
    inference_df = deduped.filter("NOT is_training")
    currency_counts = (
        train_df.groupBy("company_code", "currency_code")
        .count()
        .groupBy("company_code")
        .agg(
            map_from_entries(collect_list(struct("currency_code", "count"))).alias(
                "habits"
            )
        )
    )

    predicted = lit(None).cast("string")
    if trends := _fit_robust_trends(train_df):
        model = array(
            *(
                struct(*(lit(trend[name]).alias(name) for name in trend.asDict()))
                for trend in trends
            )
        )
        costs = transform(
            model,
            lambda trend: struct(
                _currency_cost(trend), trend["currency_code"].alias("code")
            ),
        )
        predicted = array_min(costs)["code"]
    return lookup(inference_df, currency_counts, ["company_code"]).select(
        "line_id",
        "company_code",
        col("currency_code").alias("known_code"),
        predicted.alias("predicted_code"),
    )
