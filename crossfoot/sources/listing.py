"""List a directory tree in parallel on the executors, level by level, to avoid a single-process bottleneck."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, url_decode
from pyspark.sql.pandas.types import from_arrow_schema

from crossfoot.folders import Folder
from crossfoot.session import spread

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": pa.int64()}
)


def input_file_path() -> Column:
    """Return the path of the file being scanned. Spark pushes filters on it down to the listing to skip files."""
    return url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))


def _list_entries(
    folders_df: DataFrame, root_uri: str, file_type: FileType
) -> DataFrame:
    """List the entries of type ``file_type`` in each folder ``path``, which is relative to ``root_uri``."""

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(root_uri)
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            entries = [
                (
                    f"{path}/{entry.base_name}",
                    entry.size,
                    (entry.mtime_ns or 0) // 10**6,
                )
                for entry in fs.get_file_info(FileSelector(root + path))
                if entry.type == file_type
                and not entry.base_name.startswith(("_", "."))
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_ENTRY_SCHEMA))
            )

    return spread(folders_df, "path").mapInArrow(
        list_folders, from_arrow_schema(_ENTRY_SCHEMA)
    )


def list_files(root: Folder, depth: int) -> DataFrame:
    """List files at ``depth`` under ``root`` with their relative ``path``, ``size`` and ``modified_at`` (epoch ms).

    Unlike Spark's listing, this includes empty files; both skip hidden ones. Arrow must support the filesystem.
    """
    # Hadoop and Arrow use different URI schemes for S3.
    uri = root.uri().replace("s3a://", "s3://", 1)
    entries_df = root.spark.range(1, numPartitions=1).select(lit("").alias("path"))
    for file_type in [FileType.Directory] * (depth - 1) + [FileType.File]:
        entries_df = _list_entries(entries_df, uri, file_type)
    return entries_df
