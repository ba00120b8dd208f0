"""Alert limits for daily exports, computed from each company's history after removing outliers."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from crossfoot.functions.amounts import to_millions


def _state_struct(
    inliers: Column, mean: Column, stddev: Column, converged: Column
) -> Column:
    return struct(
        inliers.alias("kept"),
        mean.alias("mean"),
        stddev.alias("deviation"),
        converged.alias("settled"),
    )


def _sigma_clip_once(values: Column, num_stddevs: float) -> Column:
    """Run one sigma-clipping pass over an array. Each sum goes through ``finish`` so it is evaluated only once."""
    count, zero = size(values), lit(0.0)

    def finish_sum(value_sum: Column) -> Column:
        mean = value_sum / count

        def finish_sum_squares(sum_squares: Column) -> Column:
            stddev = sqrt(try_divide(sum_squares, count - 1))
            inliers = F.filter(
                values, lambda x: F.abs(x - mean) <= stddev * num_stddevs
            )
            return _state_struct(inliers, mean, stddev, size(inliers).isin(0, count))

        return aggregate(
            values, zero, lambda acc, x: acc + (x - mean) ** 2, finish_sum_squares
        )

    return aggregate(values, zero, lambda acc, x: acc + x, finish_sum)


def _sigma_clip(values: Column, num_stddevs: float) -> Column:
    """Remove outliers until convergence and return a struct with ``kept``, ``mean`` and ``deviation``."""
    nan = lit(math.nan)
    # Every pass except the last drops at least one value, so the array length bounds the number of passes.
    return aggregate(
        values,
        _state_struct(values, nan, nan, lit(False)),
        lambda state, _: when(state["settled"], state).otherwise(
            _sigma_clip_once(state["kept"], num_stddevs)
        ),
    )


def compute_daily_limits(
    lines: DataFrame, min_days: int, num_stddevs: float
) -> DataFrame:
    """Compute each company's sigma-clipped daily mean, standard deviation and upper limit, in millions.

    Lines are summed per day first, so the number of days bounds the values per company. They fit in
    one array, on which all passes run without another shuffle.
    """
    daily_totals = (
        lines.filter(
            "company_code IS NOT NULL AND main_date IS NOT NULL AND net_amount IS NOT NULL"
        )
        .groupBy("company_code", "main_date")
        .agg(to_millions(F.sum("net_amount")).alias("millions"))
    )
    return (
        daily_totals.groupBy("company_code")
        .agg(
            F.count("*").alias("day_count"),
            sort_array(collect_list("millions")).alias("values"),
        )
        .filter(col("day_count") >= min_days)
        .withColumn("clipped", _sigma_clip(col("values"), num_stddevs))
        .select(
            "company_code",
            "day_count",
            size("clipped.kept").cast("bigint").alias("kept_days"),
            col("clipped.mean").alias("mean_millions"),
            col("clipped.deviation").alias("deviation_millions"),
            (col("clipped.mean") + col("clipped.deviation") * num_stddevs).alias(
                "upper_limit"
            ),
        )
    )
