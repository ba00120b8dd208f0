"""Helpers for building, configuring and inspecting a Spark session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings only tune speed and resource usage; they do not affect results.
_LARGE_DATA_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Cap Arrow batches of file or text content sent to Python at 8 MB instead of 64 MB.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SETTINGS = {
    **_LARGE_DATA_SETTINGS,
    # Decimal arithmetic and writing a file per day or month cost far more per byte than Spark assumes for a task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A single micro-batch or loop iteration can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session tuned for the jobs. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("crossfoot").config(
        map={**_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_existing_session(spark: SparkSession) -> None:
    """Apply the large-data settings to an externally created session, without overriding explicit values.

    The settings are not restored because results are evaluated lazily, after a job returns. All jobs apply the same
    ones when reading their input, so plans do not depend on job order. Operators never change a setting permanently.
    """
    for key, value in _LARGE_DATA_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, falling back to Spark's default parallelism."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS, None)
        or spark.sparkContext.defaultParallelism
    )


def spread(rows: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition rows evenly by a unique key before work that costs far more than the shuffle.

    Spark sizes partitions by input bytes, so it would otherwise run such work on too few tasks.
    """
    return rows.repartition(get_parallelism(rows.sparkSession), *key_columns)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that the user has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
