"""DataFrame helpers shared by several operators."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    from_json,
    get,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    to_json,
    when,
    xxhash64,
)

from crossfoot.folders import materialise
from crossfoot.session import spread, get_parallelism

BROADCAST_BYTES = 16 << 20
_LANES_PER_TASK = 8


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns, replacing any with the same names. The struct is evaluated once per row."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: nested[name][field] for field in nested.schema[name].dataType.names}
    ).drop(name)


def stage_documents(
    docs: DataFrame, columns: Sequence[str] = ("*",), **derived: Column
) -> DataFrame:
    """Materialise documents with a unique ``row`` id, ``columns`` as a ``document`` struct, and ``derived`` columns.

    The id distinguishes duplicate rows. Materialising it keeps it stable in all downstream steps, even
    after an executor is lost.
    """
    base_columns = [
        monotonically_increasing_id().alias("row"),
        struct(*columns).alias("document"),
    ]
    return materialise(
        docs.select(
            *base_columns, *(value.alias(name) for name, value in derived.items())
        )
    )


def unpack_document(df: DataFrame, *result_columns: str) -> DataFrame:
    """Select the ``document`` struct's fields followed by ``result_columns``, which replace fields of the same name."""
    field_names = [
        name
        for name in df.schema["document"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(col("document")[name].alias(name) for name in field_names), *result_columns
    )


def broadcast_if_small(df: DataFrame, otherwise: str = "merge") -> DataFrame:
    """Materialise a DataFrame that will be joined to full texts, and add a broadcast hint if it is small.

    Broadcasting avoids shuffling the texts. Above ``BROADCAST_BYTES``, the ``otherwise`` join hint is used instead,
    with the same result.
    """
    materialised = materialise(df)
    size_bytes = (
        materialised.select(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return materialised.hint(
        "broadcast" if size_bytes <= BROADCAST_BYTES else otherwise
    )


def sample_distinct_texts(docs: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` distinct texts, or all if there are fewer, independently of row order and file layout."""
    is_sampled = pmod(xxhash64("text"), lit(max(docs.count(), 1))) < size
    return spread(
        docs.select("text").filter(isnotnull("text") & is_sampled).distinct(), "text"
    )


def lane(spark: SparkSession, hash_col: Column) -> Column:
    """Return the leading bits of a 64-bit hash as an order-preserving bucket id, with a few buckets per task."""
    return shiftright(
        hash_col, 64 - (_LANES_PER_TASK * get_parallelism(spark)).bit_length()
    )


def literal_array(values: Sequence[float] | Sequence[str]) -> Column:
    """Build an array of numbers or strings from a single literal; ``lit`` would create one expression per element."""
    element_type = "string" if isinstance(values[0], str) else "double"
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(value: Column, bounds: Sequence[float] | Sequence[str]) -> Column:
    """Count the ``bounds`` less than ``value`` using binary search. ``bounds`` must be in ascending order."""
    bounds_col = literal_array(bounds)
    steps = lit([1 << bit for bit in reversed(range(len(bounds).bit_length() + 1))])
    return aggregate(
        steps,
        lit(0),
        lambda pos, step: when(
            get(bounds_col, pos + step - 1) < value, pos + step
        ).otherwise(pos),
    )


def with_offset(
    df: DataFrame,
    weight: Column,
    *,
    within: Sequence[str],
    pieces: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add ``offset``, the exclusive running sum of ``weight`` per ``within`` group, ordered by ``pieces``, ``order``.

    ``pieces`` splits each group into buckets, so a task sorts one bucket rather than a whole group. The
    group-level window sees only one total per bucket. The ``within`` and ``pieces`` keys must not be null.
    """
    bucket_keys = [*within, *pieces]
    totals = df.groupBy(*bucket_keys).agg(F.sum(weight).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*within).orderBy(*pieces)
    ) - col("total")
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = df.join(
        totals.select(*bucket_keys, bucket_offset.alias("offset")), bucket_keys
    )
    return joined.withColumn(
        "offset", col("offset") + F.sum(weight).over(bucket_window) - weight
    )
