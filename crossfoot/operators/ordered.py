"""Ranks, running totals and medians for groups that are too large for one task.

A window function or an exact percentile shuffles an entire group to a single task. These helpers limit
each task to roughly an even share of the table, regardless of skew in the keys or values.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from crossfoot.folders import materialise
from crossfoot.operators.joins import lookup
from crossfoot.session import get_parallelism

_SLICES_PER_TASK = 4
_MAX_BANDED_GROUPS = 20_000


def with_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must not produce ties.

    Range partitioning spreads a large group over many partitions, each of which numbers its own rows. The result
    is materialised to fix the partition assignment, then offset by the group's row count in earlier partitions.
    """
    sorted_df = df.repartitionByRange(
        get_parallelism(df.sparkSession), group_col, *order_by
    ).sortWithinPartitions(group_col, *order_by)
    id_columns = {
        "task": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    numbered = materialise(sorted_df.withColumns(id_columns))
    partition_stats = numbered.groupBy(group_col, "task").agg(
        count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.partitionBy(group_col).orderBy("task")) - col(
        "last"
    )
    with_offsets = lookup(
        numbered,
        partition_stats.select(group_col, "task", offset.alias("shift")),
        [group_col, "task"],
    )
    return with_offsets.withColumn(output_col, col(output_col) + col("shift")).drop(
        "task", "shift"
    )


def slice_by_line_id(df: DataFrame) -> DataFrame:
    """Add ``slice``, which buckets the rows into ascending ``line_id`` ranges of roughly equal size.

    The quantile boundaries are computed once, so a recomputed task assigns the same slices. They only
    affect how the work is distributed, never the results.
    """
    num_slices = _SLICES_PER_TASK * get_parallelism(df.sparkSession)
    probabilities = [i / num_slices for i in range(1, num_slices)]
    quantiles = df.approxQuantile("line_id", probabilities, 0.25 / num_slices) or [0.0]
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    sliced = Bucketizer(splits=splits, inputCol="line_id", outputCol="slice").transform(
        df
    )
    # A nullable join key would get a null filter on only one side, preventing shuffle reuse between the sides.
    return sliced.withColumn("slice", coalesce(col("slice").cast("int"), lit(0)))


def running_total(lines: DataFrame, weight_col: str) -> DataFrame:
    """Add the ``running_total`` of ``weight_col``, ordered by feed and line id, and its ``grand_total``.

    The lines must be distinct and come from :func:`slice_by_line_id`. A line's total is the sum of earlier
    feeds, earlier slices of its feed, and its own slice up to and including the line. Only the last term
    requires sorted lines, and the number of slices depends on the parallelism, not on the data.
    """
    slice_key = ["feed", "slice"]
    slice_totals = lines.groupBy(slice_key).agg(F.sum(weight_col).alias("total"))
    feed_totals = slice_totals.groupBy("feed").agg(F.sum("total").alias("total"))
    zero = lit(0).cast(feed_totals.schema["total"].dataType)

    def sum_totals(entries: Column) -> Column:
        return aggregate(entries, zero, lambda acc, entry: acc + entry["total"])

    prior_feeds_total = sum_totals(
        F.filter("feeds", lambda entry: entry["feed"] < col("feed"))
    )
    prior_slices_total = F.sum("total").over(
        Window.partitionBy("feed").orderBy("slice")
    ) - col("total")
    offsets = slice_totals.withColumn(
        "feeds", feed_totals.agg(collect_list(struct("feed", "total"))).scalar()
    ).select(
        *slice_key,
        (prior_feeds_total + prior_slices_total).alias("offset"),
        sum_totals(col("feeds")).alias("grand_total"),
    )
    slice_window = (
        Window.partitionBy(slice_key)
        .orderBy("line_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_totals = lines.withColumn(
        "running_total", F.sum(weight_col).over(slice_window)
    ).join(offsets, slice_key, "left")
    return sum_totals.withColumn(
        "running_total", col("running_total") + col("offset")
    ).drop("offset")


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact ``median`` of finite doubles per group, averaging the middle two for an even count.

    A mergeable sketch first finds a narrow band guaranteed to contain the median. Values outside it are only
    counted, and only the distinct values inside it are sorted. Bands are limited to the largest groups so that
    Spark can broadcast them; any remaining group is a small enough fraction of the rows to sort in full.
    """
    accuracy = max(1_000, 10 * get_parallelism(df.sparkSession))
    margin = 3 / accuracy
    sketch = percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy)
    group_stats = df.groupBy(*keys).agg(sketch.alias("band"), count("*").alias("size"))
    bands = group_stats.orderBy(desc("size"), *keys).limit(_MAX_BANDED_GROUPS)
    value, band = col(value_col), col("band")
    clamped = (
        when(value < band[0], -math.inf)
        .when(value > band[1], math.inf)
        .otherwise(value)
    )
    value_counts = (
        lookup(df, bands, keys).groupBy(*keys, clamped.alias(value_col)).count()
    )

    group_window = Window.partitionBy(*keys)
    cumulative_counts = value_counts.withColumns(
        {
            "up_to": F.sum("count").over(group_window.orderBy(value_col)),
            "size": F.sum("count").over(group_window),
        }
    )
    middle_values = cumulative_counts.filter(
        "2 * up_to >= size AND 2 * (up_to - count) <= size"
    )
    validated_value = when(F.abs(value) < math.inf, value).otherwise(
        raise_error("median outside its band")
    )
    return middle_values.groupBy(*keys).agg(avg(validated_value).alias("median"))
