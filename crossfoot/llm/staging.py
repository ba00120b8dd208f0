"""A bucketed staging table for the corpus, so per-row results can be joined back without shuffling the texts.

Each task assigns ids to its own rows and writes them to one file, and the table is bucketed by that ``task``. Results
that are too large to broadcast are shuffled to the buckets of their rows.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
)

from crossfoot.folders import create_scratch_folder
from crossfoot.llm.frames import literal_array, broadcast_if_small
from crossfoot.session import default_settings, get_parallelism

# ``monotonically_increasing_id`` stores the row position in this many low bits, and the partition id in the high bits.
_POSITION_BITS = 33
_TRIALS_PER_BUCKET = 32
_PARTIAL_KEY_COPARTITION_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false"
}


@lru_cache(maxsize=16)
def _find_bucket_keys(spark: SparkSession, buckets: int) -> list[int]:
    """Find one key that hashes to each bucket. Raw partition ids would collide and skew the buckets."""
    candidates = spark.range(_TRIALS_PER_BUCKET * buckets, numPartitions=1)
    return sorted(
        key
        for _, key in candidates.groupBy(pmod(F.hash("id"), lit(buckets)))
        .min("id")
        .collect()
    )


def _with_bucket_key(df: DataFrame, buckets: int) -> DataFrame:
    """Add the ``task`` bucket key, which maps the partition ids encoded in ``row`` to buckets round-robin."""
    keys = _find_bucket_keys(df.sparkSession, buckets)
    key = literal_array(keys)[shiftright("row", _POSITION_BITS) % len(keys)]
    return df.select("*", key.cast("long").alias("task", metadata={"buckets": buckets}))


def stage_bucketed(
    docs: DataFrame, columns: Sequence[str] = ("*",), **derived: Column
) -> DataFrame:
    """Stage the documents with a unique ``row`` id, ``columns`` as a ``document`` struct, and the ``derived`` columns.

    The id distinguishes duplicate rows and is stable in all later steps, even after executor loss. The table is
    registered in the catalog only long enough to load it; its files are deleted when the application ends.
    """
    spark = docs.sparkSession
    table_name = f"crossfoot_{uuid4().hex}"
    base_columns = [
        monotonically_increasing_id().alias("row"),
        struct(*columns).alias("document"),
    ]
    df = docs.select(
        *base_columns, *(value.alias(column) for column, value in derived.items())
    )
    path = (create_scratch_folder(spark) / table_name).path
    buckets = get_parallelism(spark)
    _with_bucket_key(df, buckets).write.bucketBy(buckets, "task").saveAsTable(
        table_name, "parquet", path=path
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def join_by_row(
    staged_docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join narrow ``results`` by ``row`` to documents from :func:`stage_bucketed`.

    Evaluate the returned DataFrame inside :func:`bucketed_join_scope`.
    """
    keyed_results = _with_bucket_key(
        results, staged_docs.schema["task"].metadata["buckets"]
    )
    return staged_docs.join(
        broadcast_if_small(keyed_results, otherwise="shuffle_hash"),
        ["task", "row"],
        how,
    )


def bucketed_join_scope(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark uses bucketing for :func:`join_by_row`. Outside it, texts are shuffled once."""
    return default_settings(spark, _PARTIAL_KEY_COPARTITION_CONF)
