"""Replay stored tables as streams so that a streaming job can backfill from existing data."""

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from crossfoot.folders import Folder
from crossfoot.operators.history import run_dates
from crossfoot.session import get_parallelism
from crossfoot.sinks.tables import BatchTable
from crossfoot.sources.feeds import TABLE_NAMES, union_feeds
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA, to_ddl
from crossfoot.sources.tables import Tables

# Maximum files per task in a micro-batch, regardless of table size.
_FILES_PER_TASK = 8
# Keep split files small enough that each micro-batch runs several tasks in parallel.
_ROWS_PER_FILE = 150_000


def _split_table_file(
    df: DataFrame,
    source_file: Folder,
    landing: Folder,
    table_name: str,
    num_batches: int,
) -> Folder:
    """Split a single-file table into multiple files on first use and return their directory, ``landing/table_name``."""
    split_dir = landing / table_name
    if not split_dir.exists():
        rows_per_file = min(math.ceil(df.count() / num_batches), _ROWS_PER_FILE)
        with landing.staging() as staging_dir:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(
                staging_dir.path
            )
            landing.publish(staging_dir, table_name)
    elif source_file.modified_at() > split_dir.modified_at():
        raise ValueError(
            f"{source_file.path} changed after it was streamed; a table that grows must be a folder of files"
        )
    return split_dir


def read_table_stream(
    tables: Tables, table_name: str, work_dir: Folder, num_batches: int
) -> DataFrame:
    """Read a table as a file stream in about ``num_batches`` micro-batches, or more if it is very large.

    A directory is streamed in place, and files added later are picked up. A single-file table
    is first split into a multi-file copy under ``work_dir``.
    """
    spark = tables.spark
    df = tables.read(table_name)
    source = tables.location(table_name)
    if source.is_file():
        source = _split_table_file(
            df, source, work_dir / "landing", table_name, num_batches
        )
    num_files = spark.read.format("binaryFile").load(source.path).count()
    files_per_trigger = min(
        max(round(num_files / num_batches), 1), _FILES_PER_TASK * get_parallelism(spark)
    )
    return (
        spark.readStream.schema(df.schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source.path)
    )


def read_union_stream(
    tables: Tables, feeds: tuple[str, ...], work_dir: Folder, num_batches: int
) -> DataFrame:
    """Read each feed's table as a separate stream and return their union."""

    @inheritable_thread_target(tables.spark)
    def read_feed_stream(feed: str) -> DataFrame:
        return read_table_stream(tables, TABLE_NAMES[feed], work_dir, num_batches)

    with ThreadPoolExecutor(len(feeds)) as pool:
        return union_feeds(dict(zip(feeds, pool.map(read_feed_stream, feeds))))


def replay_runs(
    history_df: DataFrame, work_dir: Folder, num_batches: int
) -> Iterator[DataFrame]:
    """Append batches of complete runs to the landing table in date order, yielding the stream after each batch."""
    landing = BatchTable(work_dir / "landing", ANOMALY_HISTORY_SCHEMA)
    existing_batches = landing.batches()
    latest_run_date = (
        landing.read().agg(F.max("run_date")).first()[0] if existing_batches else None
    )
    pending_df = history_df.filter(
        isnotnull("run_date")
        if latest_run_date is None
        else col("run_date") > latest_run_date
    )
    pending_dates = run_dates(pending_df)

    def read_landing_stream() -> DataFrame:
        return history_df.sparkSession.readStream.schema(
            to_ddl(ANOMALY_HISTORY_SCHEMA)
        ).parquet(f"{landing.folder.path}/batch=*")

    if existing_batches:
        yield read_landing_stream()
    date_batches = batched(
        pending_dates, math.ceil(len(pending_dates) / num_batches) or 1
    )
    for batch_id, batch_dates in enumerate(date_batches, start=len(existing_batches)):
        landing.append(
            history_df.filter(col("run_date").between(batch_dates[0], batch_dates[-1])),
            batch_id,
        )
        yield read_landing_stream()
