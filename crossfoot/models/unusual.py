"""Anomaly scores for export lines, relative to company and currency baselines.

A score sums three components, each a negative log probability up to a constant: the amount given the
company, the currency given the company, and the implied exchange rate given the currency and month.
Missing values contribute nothing to the score because validation reports them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.functions.amounts import safe_divide
from crossfoot.operators.currency import RATE_KEY, with_currency_code
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import deduplicate_lines
from crossfoot.operators.ordered import with_row_number

# Smooth each company's log amount variance with this many pseudo-observations of variance 1, so that
# a few identical amounts do not make the next one look like an outlier.
_PRIOR_LINE_COUNT = 5
# Lower bound on the standard deviation of a currency's log rate within a month.
_MIN_RATE_STDDEV = 0.05
_IQR_PER_STDDEV = 1.349
_STUDENT_T_DOF = 8


def _student_t_loss(z_score: Column) -> Column:
    """Return the Student's t negative log-likelihood of a z-score, up to a constant, or 0 if it is null."""
    return zeroifnull(log1p(z_score**2 / _STUDENT_T_DOF) * (_STUDENT_T_DOF + 1) / 2)


def _build_company_profiles(lines: DataFrame) -> DataFrame:
    """Compute each currency's ``share`` of a company's lines, with the company's log amount ``mean`` and ``spread``."""
    log_amount = col("log_amount")
    sums = lines.groupBy("company_code", "currency_code").agg(
        count("*").alias("lines"),
        count(log_amount).alias("amounts"),
        F.sum(log_amount).alias("sum"),
        F.sum(log_amount * log_amount).alias("squares"),
    )
    num_lines, num_amounts, log_sum, sum_squares = (
        F.sum(name).over(Window.partitionBy("company_code"))
        for name in ("lines", "amounts", "sum", "squares")
    )
    mean = try_divide(log_sum, num_amounts)
    return sums.select(
        "company_code",
        "currency_code",
        (col("lines") / num_lines).alias("share"),
        mean.alias("mean"),
        sqrt(
            (sum_squares - log_sum * mean + _PRIOR_LINE_COUNT)
            / (num_amounts + _PRIOR_LINE_COUNT)
        ).alias("spread"),
    )


def score_lines(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return deduplicated export lines with an anomaly ``score`` and its ``main_reason``: amount, currency or rate."""
    log_amount = log(F.abs("net_amount")).alias("log_amount")
    log_rate = log(F.abs(safe_divide(col("net_amount"), col("real_amount")))).alias(
        "log_rate"
    )
    output_cols = [
        "company_code",
        "main_date",
        "currency_code",
        "net_amount",
        "real_amount",
    ]
    deduped = materialise(
        deduplicate_lines(
            with_currency_code(lines, aliases), *output_cols, "year_month"
        )
    )
    features_df = deduped.select("*", log_amount, log_rate)

    rate_quartiles = materialise(
        features_df.filter(isnotnull("currency_code"))
        .groupBy(RATE_KEY)
        .agg(percentile_approx("log_rate", [0.25, 0.5, 0.75], 1_000).alias("quartiles"))
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    rate_stddev = greatest((q3 - q1) / _IQR_PER_STDDEV, lit(_MIN_RATE_STDDEV))
    score_components = {
        "amount": _student_t_loss((col("log_amount") - col("mean")) / col("spread")),
        "currency": when(isnull("currency_code"), 0.0).otherwise(-log("share")),
        "rate": _student_t_loss((col("log_rate") - median) / rate_stddev),
    }
    enriched_df = lookup(
        features_df,
        _build_company_profiles(features_df),
        ["company_code", "currency_code"],
    )
    reasons = (
        struct(col(name).alias("surprise"), lit(name).alias("name"))
        for name in score_components
    )
    return (
        lookup(enriched_df, rate_quartiles, RATE_KEY)
        .withColumns(score_components)
        .select(
            "feed",
            "line_id",
            *output_cols,
            F.round(expr("amount + currency + rate"), 4).alias("score"),
            greatest(*reasons)["name"].alias("main_reason"),
        )
    )


def build_review_queue(scored: DataFrame, min_score: float) -> DataFrame:
    """Add an ``is_unusual`` flag and a per-company ``review_rank``, where 1 is the highest score."""
    flagged = scored.withColumn("is_unusual", col("score") >= min_score)
    return with_row_number(
        flagged, "company_code", [desc("score"), "feed", "line_id"], "review_rank"
    )
