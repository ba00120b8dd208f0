"""Approximate aggregations using mergeable sketches, and audit sampling.

A sketch has a fixed size regardless of the row count, so these aggregations shuffle one sketch per task
and group instead of the rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    spark_partition_id,
    when,
)

from crossfoot.functions.amounts import MONEY_TYPE, integer_divide, safe_divide
from crossfoot.functions.jalali import leading_digits
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import deduplicate_lines
from crossfoot.operators.ordered import running_total, slice_by_line_id

_FEED_MONTH_KEY = ["feed", "year_month"]
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A quantile's rank error is at most 1/1,000 of the group's rows from the sketch, plus the same again
# from summarizing each salt bucket with a fixed number of quantiles.
_QUANTILE_ACCURACY = 1_000
_QUANTILES_PER_BUCKET = 500
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Below this amount a double preserves all four decimal places.
_DOUBLE_EXACT_LIMIT = 10**11
# This many counters per possible heavy hitter keeps the count error under a tenth of the minimum share.
_COUNTERS_PER_COMPANY = 20
_MERGE_SALT_BUCKETS = 256
# Well above the rounding error of a ratio computed in double precision.
_DOUBLE_EPSILON = 1e-12


def _merge_salt() -> Column:
    """Return a salt for merging a group's sketches in two stages; a large scan yields too many for one task."""
    return (spark_partition_id() % _MERGE_SALT_BUCKETS).alias("lane")


def estimate_active_companies(lines: DataFrame) -> DataFrame:
    """Estimate the monthly and year-to-date distinct company counts for each feed."""
    monthly_sketches = (
        lines.filter("company_code IS NOT NULL AND main_date IS NOT NULL")
        .groupBy(*_FEED_MONTH_KEY, _merge_salt())
        .agg(
            count("*").alias("line_count"),
            hll_sketch_agg("company_code", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy(_FEED_MONTH_KEY)
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )
    ytd_window = Window.partitionBy(
        "feed", leading_digits(col("year_month"), 4)
    ).orderBy("year_month")
    return monthly_sketches.select(
        *_FEED_MONTH_KEY,
        "line_count",
        hll_sketch_estimate("sketch").alias("month_companies"),
        hll_sketch_estimate(hll_union_agg("sketch").over(ytd_window)).alias(
            "year_companies"
        ),
    )


def estimate_amount_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute net amount per feed and month; each is an observed amount.

    Each salt bucket of a group is summarized by evenly spaced quantiles, which are then merged by weight.
    The sketch stores doubles. If a quantile is too large for a double to preserve its decimal places, the
    exact amount is looked up among the few lines of that size.
    """
    amount = F.abs("net_amount")
    valid_lines = lines.filter("main_date IS NOT NULL AND net_amount IS NOT NULL")
    probabilities = expr(
        f"array({', '.join(f'{(i + 0.5) / _QUANTILES_PER_BUCKET}D' for i in range(_QUANTILES_PER_BUCKET))})"
    )
    sketch = percentile_approx(amount.cast("double"), probabilities, _QUANTILE_ACCURACY)
    bucket_sketches = valid_lines.groupBy(*_FEED_MONTH_KEY, _merge_salt()).agg(
        count("*").alias("weight"), sketch.alias("points")
    )
    weighted_points = bucket_sketches.select(
        *_FEED_MONTH_KEY, "weight", explode("points").alias("point")
    )

    group_window = Window.partitionBy(_FEED_MONTH_KEY)
    cumulative_share = F.sum("weight").over(group_window.orderBy("point")) / F.sum(
        "weight"
    ).over(group_window)
    quantiles = array(
        *(
            F.min(when(col("reached") >= probability, col("point")))
            for probability in _QUANTILES.values()
        )
    )
    estimates = (
        weighted_points.withColumn("reached", cumulative_share)
        .groupBy(_FEED_MONTH_KEY)
        .agg(
            integer_divide(F.sum("weight"), _QUANTILES_PER_BUCKET).alias("line_count"),
            quantiles.alias("quantiles"),
        )
        .selectExpr(
            *_FEED_MONTH_KEY, "line_count", "posexplode(quantiles) AS (place, estimate)"
        )
    )
    large_amounts = (
        valid_lines.filter(amount >= _DOUBLE_EXACT_LIMIT)
        .groupBy(*_FEED_MONTH_KEY, amount.cast("double").alias("estimate"))
        .agg(F.min(amount).alias("exact"))
    )
    quantile_value = coalesce("exact", col("estimate").try_cast(MONEY_TYPE))
    return (
        lookup(estimates, large_amounts, [*_FEED_MONTH_KEY, "estimate"])
        .groupBy(*_FEED_MONTH_KEY, "line_count")
        .agg(
            *(
                F.max(when(col("place") == i, quantile_value)).alias(name)
                for i, name in enumerate(_QUANTILES)
            )
        )
    )


def find_heavy_hitters(rows: DataFrame, min_share: float) -> DataFrame:
    """Return every company with at least ``min_share`` of a feed's rows, and none with less than half of that."""
    cutoff_share = 0.75 * min_share
    top_k = int(1 / cutoff_share) + 1
    sketch = expr(
        f"approx_top_k_accumulate(company_code, {_COUNTERS_PER_COMPANY * top_k})"
    )
    top_companies = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch), {top_k})"
    )
    return (
        rows.filter(isnotnull("company_code"))
        .groupBy("feed", _merge_salt())
        .agg(count("*").alias("feed_rows"), sketch.alias("sketch"))
        .groupBy("feed")
        .agg(F.sum("feed_rows").alias("feed_rows"), top_companies.alias("heaviest"))
        .selectExpr(
            "feed", "inline(heaviest) AS (company_code, estimated_rows)", "feed_rows"
        )
        .filter(col("estimated_rows") >= col("feed_rows") * cutoff_share)
    )


def monetary_unit_sample(lines: DataFrame, num_points: int) -> DataFrame:
    """Sample lines at ``num_points`` evenly spaced positions along the cumulative absolute amount."""
    sliced_lines = slice_by_line_id(lines.filter("net_amount != 0"))
    distinct_lines = deduplicate_lines(
        sliced_lines, "company_code", "net_amount", "slice"
    )
    cumulative_amounts = running_total(
        distinct_lines.withColumn("length", F.abs("net_amount")), "length"
    )

    end = col("running_total")
    grand_total = col("grand_total")
    start = end - col("length")

    def estimate_points_up_to(position: Column, epsilon: float) -> Column:
        return floor((safe_divide(position, grand_total) + epsilon) * num_points + 0.5)

    def count_points_up_to(position: Column) -> Column:
        return integer_divide(
            position * (2 * num_points) + grand_total, grand_total * 2
        )

    # Exact division is slow, so first use doubles to rule out lines that clearly fall between two sampling points.
    is_candidate = estimate_points_up_to(end, _DOUBLE_EPSILON) > estimate_points_up_to(
        start, -_DOUBLE_EPSILON
    )
    hits = when(is_candidate, count_points_up_to(end) - count_points_up_to(start)).cast(
        "int"
    )
    return cumulative_amounts.select(
        "feed", "line_id", "company_code", "net_amount", hits.alias("hits")
    ).filter("hits > 0")
