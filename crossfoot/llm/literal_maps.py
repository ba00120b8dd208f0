"""Large constant maps for lookups inside Spark's higher-order functions, where joins are not possible."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    call_function,
    col,
    collect_list,
    concat,
    get,
    lit,
    map_from_arrays,
    pmod,
    sort_array,
    struct,
    transform,
)

type Lookup = Callable[[Column], Column]


@contextmanager
def literal(value: DataFrame) -> Iterator[Column]:
    """Yield the single value of a DataFrame as a literal, valid for DataFrames defined inside the ``with`` block.

    The value is stored in a session variable, which Spark constant-folds into the plan in binary form. An expression
    with as many entries would take minutes to analyse and bloat every logged query plan.
    """
    spark = value.sparkSession
    name = f"constant_{uuid4().hex}"
    spark.sql(f"DECLARE VARIABLE {name} {value.dtypes[0][1]}")
    try:
        spark.sql(f"SET VARIABLE ({name}) = (SELECT * FROM {{value}})", value=value)
        yield col(name)
    finally:
        spark.sql(f"DROP TEMPORARY VARIABLE {name}")


def collect_dense_array(items: DataFrame, length: int) -> DataFrame:
    """Aggregate into one array of the given length, with each ``item`` at its ``position`` and null elsewhere."""
    dense = (
        items.sparkSession.range(length)
        .toDF("position")
        .join(items, "position", "left")
    )
    return dense.agg(
        sort_array(collect_list(struct("position", "item")))["item"].alias("items")
    )


def _bucket(key: Column, buckets: int) -> Column:
    return pmod(F.hash(key), lit(buckets))


def _build_hash_buckets(
    entries: DataFrame, buckets: int, agg_expr: Column
) -> DataFrame:
    position = _bucket(col("key"), buckets).cast("long").alias("position")
    return collect_dense_array(
        entries.groupBy(position).agg(agg_expr.alias("item")), buckets
    )


@contextmanager
def literal_map(entries: DataFrame, buckets: int) -> Iterator[Lookup]:
    """Yield a lookup from ``key`` to ``value`` (null if missing) over a bounded number of entries with unique keys.

    Spark map lookups are linear scans, so the literal is an array of small maps, bucketed by key hash.
    Short keys come first in each bucket because they are looked up most often.
    """
    bucketed = _build_hash_buckets(
        entries,
        buckets,
        sort_array(collect_list(struct(F.length("key"), "key", "value"))),
    )
    maps = transform(
        "items", lambda bucket: map_from_arrays(bucket["key"], bucket["value"])
    )
    with literal(bucketed.select(maps.alias("maps"))) as table:
        yield lambda key: get(table, _bucket(key, buckets))[key]


@contextmanager
def packed_map(entries: DataFrame, buckets: int) -> Iterator[Lookup]:
    """Yield a lookup like :func:`literal_map` for strings, using well under half the memory.

    A missing key returns the empty string or null. Each bucket is a single string, with keys and values delimited
    by two bytes that never occur in UTF-8.
    """
    key_start, key_end = (
        lit(delimiter).cast("string") for delimiter in (b"\xff", b"\xfe")
    )
    packed = array_join(collect_list(concat(key_start, "key", key_end, "value")), "")

    with literal(_build_hash_buckets(entries, buckets, packed)) as table:

        def lookup(key: Column) -> Column:
            suffix = call_function(
                "substring_index",
                get(table, _bucket(key, buckets)),
                concat(key_start, key, key_end),
                lit(-1),
            )
            return call_function("substring_index", suffix, key_start, lit(1))

        yield lookup
