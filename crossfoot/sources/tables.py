"""The warehouse: a folder that holds each table as ``<name>.parquet``, a file or a folder of files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crossfoot.folders import Folder
from crossfoot.session import configure_existing_session
from crossfoot.sources.feeds import TABLE_NAMES, union_feeds
from crossfoot.sources.footers import find_missing_columns
from crossfoot.sources.schemas import (
    TABLE_SCHEMAS,
    SchemaMismatchError,
    check_schema,
    to_ddl,
)
from crossfoot.sources.share import MountedShare, Share


@lru_cache(maxsize=256)
def _read_stored_schema(table: Folder, modified_at: int) -> StructType:
    """Read a table's Parquet schema. Cached per modification time, since reading a footer triggers a Spark job."""
    return table.spark.read.parquet(table.path).schema


@dataclass(frozen=True)
class Tables:
    """Reads the input tables with their declared schemas, and the mounted share at ``share_dir`` if set."""

    spark: SparkSession
    data_dir: str
    share_dir: str | None = None

    def __post_init__(self) -> None:
        configure_existing_session(self.spark)

    def location(self, name: str) -> Folder:
        """Return the storage location of the named table."""
        return Folder(self.spark, str(self.data_dir)) / f"{name}.parquet"

    def files(self, name: str) -> DataFrame:
        """List the ``path``, ``size`` and ``modified_at`` of a table's files without opening them."""
        listing = self.spark.read.format("binaryFile").load(self.location(name).path)
        return listing.selectExpr(
            "path",
            "_metadata.file_size AS size",
            "unix_millis(_metadata.file_modification_time) AS modified_at",
        )

    def read(self, name: str, file_paths: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or the subset of its :meth:`files` given in ``file_paths``.

        Raises an error if the table is missing, any file lacks a column, or a type has changed. Spark would otherwise
        fill a missing column with nulls, and downstream checks would silently pass.
        """
        table = self.location(name)
        expected_schema = TABLE_SCHEMAS[name]
        reader = self.spark.read.schema(to_ddl(expected_schema))
        if file_paths is None or table.is_file():
            paths = [table.path]
            df = reader.parquet(*paths)
            stored_schema = _read_stored_schema(table, table.modified_at())
        else:
            paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in file_paths]
            df = reader.option("basePath", table.path).parquet(*paths)
            stored_schema = (
                self.spark.read.option("basePath", table.path).parquet(paths[0]).schema
            )
        check_schema(name, stored_schema, expected_schema)
        if not table.is_file() and (
            mismatch := find_missing_columns(self.spark, paths, expected_schema)
        ):
            raise SchemaMismatchError(f"{name}: {mismatch}")
        return df

    def rows(self, *feeds: str) -> DataFrame:
        """Return the union of the named feeds and reporting tables."""
        return union_feeds({feed: self.read(TABLE_NAMES[feed]) for feed in feeds})

    @property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @property
    def aliases(self) -> DataFrame:
        return self.read("currency_aliases")

    @property
    def rates(self) -> DataFrame:
        return self.read("currency_rates")

    @property
    def history(self) -> DataFrame:
        return self.read("anomaly_history")

    @property
    def refresh_log(self) -> DataFrame:
        return self.read("refresh_log")

    @cached_property
    def share(self) -> Share:
        """The file share, cached so that all steps of a job see the same files."""
        if self.share_dir:
            return MountedShare(Folder(self.spark, str(self.share_dir)))
        return Share(self.read("share_files"))
