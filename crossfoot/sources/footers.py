"""Detect Parquet files with missing columns, which Spark would silently read as nulls."""

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import batched
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from crossfoot.folders import Folder
from crossfoot.sources.schemas import Schema

_MAX_READERS = 16
_FILES_PER_BATCH = 1_024


def _find_unverified_files(
    spark: SparkSession, paths: Sequence[str], columns: list[str]
) -> DataFrame:
    """Return the ``file_path`` of each file that lacks a column or whose footer the executors cannot read."""

    def is_unverified(uri: str) -> bool:
        try:
            fs, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
            file_cols = pq.read_schema(path, filesystem=fs).names
        except (OSError, pa.ArrowException):
            return True
        return any(
            name not in file_cols and f"/{name}=" not in path for name in columns
        )

    def filter_unverified(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(map(is_unverified, batch[0].to_pylist()), pa.bool_())
            )

    files_df = (
        spark.read.format("binaryFile").load(list(paths)).select("_metadata.file_path")
    )
    return files_df.mapInArrow(filter_unverified, "file_path string")


def find_missing_columns(
    spark: SparkSession, paths: Sequence[str], schema: Schema
) -> str | None:
    """Return an error message for the first file found with missing columns, or None. Only footers are read.

    Executors check the footers with Arrow. Paths they cannot verify (all of them, on a filesystem that only Spark can
    access) are streamed to the driver, which reads their footers concurrently through Hadoop.
    """

    def check_file(path: str) -> str | None:
        file_cols = Folder(spark, path).parquet_columns()
        missing_cols = [
            name for name in schema if name not in file_cols and f"/{name}=" not in path
        ]
        return (
            f"{', '.join(missing_cols)} is missing in {path}" if missing_cols else None
        )

    unverified_files = (
        _find_unverified_files(spark, paths, list(schema))
        .hint("rebalance")
        .toLocalIterator()
    )
    with ThreadPoolExecutor(_MAX_READERS) as pool:
        path_batches = batched(
            (unquote(row.file_path) for row in unverified_files), _FILES_PER_BATCH
        )
        return next(
            (
                error
                for batch in path_batches
                for error in pool.map(check_file, batch)
                if error
            ),
            None,
        )
