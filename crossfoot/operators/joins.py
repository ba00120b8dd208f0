"""Joins from fact tables to lookup tables with few rows per key.

No join in this package forces a broadcast. Spark broadcasts a side when its size is below
``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import assert_true, col, count, isnull, lead


def lookup(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup_table`` on null-safe ``join_keys`` and the optional ``where`` condition.

    Also use this when ``lookup_table`` was aggregated by the join keys. A plain join would reuse the
    aggregate's partitioning, and adaptive query execution splits skewed partitions only if both sides come
    directly from a shuffle. Null-safe keys are hashed differently, which forces that shuffle on each side.
    """
    renamed_keys = {key: f"table_{key}" for key in join_keys}
    join_condition = [
        col(key).eqNullSafe(col(lookup_key)) for key, lookup_key in renamed_keys.items()
    ]
    if where is not None:
        join_condition.append(where)
    return facts.join(
        lookup_table.withColumnsRenamed(renamed_keys), join_condition, how
    ).drop(*renamed_keys.values())


def join_as_of(
    facts: DataFrame,
    lookup_table: DataFrame,
    join_key: str,
    time_column: str,
    since: str,
) -> DataFrame:
    """Join each fact to the row for its ``join_key`` with the latest ``since`` at or before its ``time_column``.

    ``lookup_table`` has one row per key and ``since``. Each row is valid until the key's next one, so a fact
    matches at most once and no intermediate result is larger than the facts.
    """
    validity_periods = lookup_table.withColumn(
        "until", lead(since).over(Window.partitionBy(join_key).orderBy(since))
    )
    join_condition = [
        col(join_key) == col("table_key"),
        col(time_column) >= col(since),
        isnull("until") | (col(time_column) < col("until")),
    ]
    return facts.join(
        validity_periods.withColumnRenamed(join_key, "table_key"),
        join_condition,
        "left",
    ).drop("table_key", "until")


def require_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``df`` with a lazy uniqueness check that fails on evaluation if two rows have the same keys."""
    with_key_count = df.withColumn(
        "rows_of_key", count("*").over(Window.partitionBy(*keys))
    )
    uniqueness_check = assert_true(
        col("rows_of_key") == 1, f"rows are not unique by {', '.join(keys)}"
    )
    return with_key_count.filter(uniqueness_check.isNull()).drop("rows_of_key")
