"""Write-audit-publish support for publishing multiple tables atomically.

Each release is a new ``release=<number>`` folder, and the highest number is current. Publishing is a single rename
that leaves earlier releases untouched, so readers see a complete release even if a job fails or is interrupted.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from crossfoot.folders import Folder
from crossfoot.sources.schemas import Schema, to_ddl

_PREFIX = "release="


@dataclass(frozen=True)
class Release:
    """A folder of Parquet tables that are published together."""

    folder: Folder

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table to the release and read it back. Large partitions are split across tasks."""
        rebalanced = rows.hint("rebalance", *partition_by) if partition_by else rows
        rebalanced.write.partitionBy(*partition_by).parquet((self.folder / name).path)
        return self.read(name, dict(rows.dtypes))

    def read(self, name: str, schema: Schema) -> DataFrame:
        return (
            self.folder.spark.read.schema(to_ddl(schema))
            .parquet((self.folder / name).path)
            .select(*schema)
        )


@dataclass(frozen=True)
class ReleaseStore:
    """Manages the numbered releases in a folder. Assumes a single writer at a time."""

    folder: Folder

    def numbers(self) -> list[int]:
        return sorted(
            int(name.removeprefix(_PREFIX))
            for name in self.folder.names()
            if name.startswith(_PREFIX)
        )

    def __getitem__(self, number: int) -> Release:
        return Release(self.folder / f"{_PREFIX}{number}")

    def current(self) -> Release:
        if not (numbers := self.numbers()):
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self[numbers[-1]]

    @contextmanager
    def draft(self) -> Iterator[Release]:
        """Yield a staged release that is hidden from readers, and publish it as current if the block succeeds."""
        with self.folder.staging() as staged:
            yield Release(staged)
            self.folder.publish(
                staged, f"{_PREFIX}{max(self.numbers(), default=0) + 1}"
            )

    def set_aside_before(self, oldest_retained: int) -> None:
        for number in self.numbers():
            if number < oldest_retained:
                self.folder.set_aside(f"{_PREFIX}{number}")

    def retire_old(self) -> None:
        """Retire all releases except the current one and the previous one, which may still have active readers."""
        self.set_aside_before(max(self.numbers(), default=0) - 1)
