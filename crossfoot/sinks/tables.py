"""Parquet tables with incremental, idempotent writes keyed by batch ID.

A table supports one writer at a time. Concurrent reads are safe because stored files are immutable.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    lit,
    pmod,
    row_number,
    shiftright,
    zeroifnull,
)

from crossfoot.folders import Folder
from crossfoot.operators.joins import lookup
from crossfoot.sources.schemas import Schema, to_ddl

_BATCH_PREFIX = "batch="
_PART = "part"
_NUM_RANGE_PARTITIONS = 256

type Pieces = Mapping[int, Sequence[int]]


def range_partition(column: str, bits: int) -> Column:
    """Partition by ranges of ``2 ** bits`` values, wrapping around to bound the partition count for sparse IDs."""
    return pmod(shiftright(column, bits), lit(_NUM_RANGE_PARTITIONS))


@dataclass(frozen=True)
class BatchTable:
    """An append-only table with one ``batch=<id>`` folder per append.

    If ``partition_by`` names an integer column, each batch has one partition folder (a *piece*) per distinct value.
    """

    folder: Folder
    schema: Schema
    partition_by: str | None = None

    def _batch(self, batch_id: int) -> Folder:
        return self.folder / f"{_BATCH_PREFIX}{batch_id}"

    def batches(self) -> list[int]:
        """Return the stored batch IDs in ascending order."""
        names = (name for name in self.folder.names() if name.startswith(_BATCH_PREFIX))
        return sorted(int(name.removeprefix(_BATCH_PREFIX)) for name in names)

    def pieces(self) -> dict[int, list[int]]:
        """Map each non-null partition to the sorted IDs of the batches that contain it, without opening any files."""
        batches_by_part = defaultdict(list)
        for names in self.folder.matches(f"{_BATCH_PREFIX}*/{self.partition_by}=*"):
            batch_id, part = (name.partition("=")[2] for name in names)
            if part.removeprefix("-").isdecimal():
                batches_by_part[int(part)].append(int(batch_id))
        return {part: sorted(batch_ids) for part, batch_ids in batches_by_part.items()}

    def append(
        self, df: DataFrame, batch_id: int, partitions: Collection[int] = ()
    ) -> bool:
        """Write ``df`` as the given batch unless it already exists, and return whether the batch was new.

        ``df`` is evaluated either way: a stream that replays a batch after a restart only commits its state
        when the batch is consumed. A folder is created for each of ``partitions``, even if it has no rows.
        """
        df = df.select(*self.schema)
        batch_name = f"{_BATCH_PREFIX}{batch_id}"
        partition_col = self.partition_by
        writer = (
            df.hint("rebalance", partition_col).write.partitionBy(partition_col)
            if partition_col
            else df.write
        )
        with self.folder.staging() as staging_dir:
            writer.parquet(staging_dir.path)
            for part in partitions:
                (staging_dir / f"{partition_col}={part}").create()
            is_new = not (self.folder / batch_name).exists()
            if is_new:
                self.folder.publish(staging_dir, batch_name)
        return is_new

    def _read(self, paths: Sequence[str]) -> DataFrame:
        spark = self.folder.spark
        schema = {**self.schema, "batch": "bigint"}
        if not paths:
            return spark.createDataFrame([], to_ddl(schema)).limit(0)
        return (
            spark.read.schema(to_ddl(schema))
            .option("basePath", self.folder.path)
            .parquet(*paths)
            .select(*schema)
        )

    def read_pieces(self, pieces: Pieces) -> DataFrame:
        """Read a subset of :meth:`pieces`, including the ``batch`` column, without listing other partition folders."""
        subdirs = (
            (batch_id, f"{self.partition_by}={part}")
            for part, batch_ids in pieces.items()
            for batch_id in batch_ids
        )
        return self._read(
            [(self._batch(batch_id) / name).path for batch_id, name in subdirs]
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        if batch_ids is None and self.folder.exists():
            return self._read([self.folder.path]).drop("batch")
        return self._read(
            [self._batch(batch_id).path for batch_id in batch_ids or []]
        ).drop("batch")

    def set_aside_before(self, min_batch_id: int) -> None:
        """Remove batches older than ``min_batch_id`` from the table."""
        for batch_id in self.batches():
            if batch_id < min_batch_id:
                self.folder.set_aside(f"{_BATCH_PREFIX}{batch_id}")

    def set_aside_pieces(self, min_batch_ids: Mapping[int, int]) -> None:
        """Remove each given partition's pieces older than its minimum batch ID, and any batch left empty."""
        expired_by_batch = defaultdict(dict)
        for part, batch_ids in self.pieces().items():
            for batch_id in batch_ids:
                expired_by_batch[batch_id][part] = batch_id < min_batch_ids.get(
                    part, batch_id
                )
        for batch_id, is_expired in expired_by_batch.items():
            if all(is_expired.values()):
                self.folder.set_aside(f"{_BATCH_PREFIX}{batch_id}")
            else:
                for part in filter(is_expired.get, is_expired):
                    self.folder.set_aside(
                        f"{_BATCH_PREFIX}{batch_id}/{self.partition_by}={part}"
                    )


class KeyedTable:
    """A merge-on-read table with one current row per key, supporting upserts and deletes. Keys are null-safe.

    ``partition`` maps a row to one of a few hundred integers, such as its month, and must never change for a key.
    Each batch stores only its changed rows, and reads merge those changes into the partition's latest full snapshot.
    A partition is compacted into a new snapshot once ``compact_after`` batches have changed it, so a batch reads and
    rewrites only the partitions that it affects.
    """

    def __init__(
        self,
        folder: Folder,
        schema: Schema,
        keys: Sequence[str],
        partition: Column | str | None = None,
        compact_after: int = 16,
    ):
        self._columns = list(schema)
        self._keys = list(keys)
        self._part = (lit(0) if partition is None else zeroifnull(partition)).cast(
            "bigint"
        )
        self._copies = BatchTable(folder / "full", {**schema, _PART: "bigint"}, _PART)
        self._changes = BatchTable(
            folder / "changes", {**schema, "deleted": "boolean", _PART: "bigint"}, _PART
        )
        self._compact_after = compact_after

    def last_batch(self) -> int | None:
        """Return the ID of the last committed batch, or None if there is none."""
        return max(self._copies.batches() + self._changes.batches(), default=None)

    def upsert(
        self, df: DataFrame, batch_id: int, delete: Column | None = None
    ) -> None:
        """Upsert one row per key, deleting the keys whose row matches the ``delete`` condition.

        Batch IDs must increase. A replayed batch is evaluated but leaves the table unchanged.
        """
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        changes_df = df.withColumns({"deleted": is_deleted, _PART: self._part})
        if (last_batch_id := self.last_batch()) is None:
            self._copies.append(changes_df.filter(~col("deleted")), batch_id)
        elif batch_id <= last_batch_id:
            changes_df.write.format("noop").mode("append").save()
        else:
            self._changes.append(changes_df, batch_id)
            self._compact(batch_id)

    def _compact(self, batch_id: int) -> None:
        snapshots, changes = self._current()
        if to_compact := [
            part
            for part, batch_ids in changes.items()
            if len(batch_ids) >= self._compact_after
        ]:
            self._copies.append(
                self.read(to_compact).withColumn(_PART, self._part),
                batch_id,
                to_compact,
            )
            # Retain the previous snapshot and its changes for in-flight readers.
            for table in (self._copies, self._changes):
                table.set_aside_pieces(
                    {
                        part: snapshots[part][0]
                        for part in to_compact
                        if part in snapshots
                    }
                )

    def _current(
        self, partitions: Collection[int] | None = None
    ) -> tuple[Pieces, Pieces]:
        """Return each partition's latest snapshot batch and the change batches written after it."""
        snapshots, changes = (
            {
                part: batch_ids
                for part, batch_ids in table.pieces().items()
                if partitions is None or part in partitions
            }
            for table in (self._copies, self._changes)
        )
        latest = {part: batch_ids[-1] for part, batch_ids in snapshots.items()}
        pending = {
            part: [b for b in batch_ids if b > latest.get(part, -math.inf)]
            for part, batch_ids in changes.items()
        }
        return {part: [batch_id] for part, batch_id in latest.items()}, pending

    def read(
        self,
        partitions: Collection[int] | None = None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of some or all partitions, applying ``row_filter`` to snapshots before any shuffle."""
        snapshots, pending = self._current(partitions)
        snapshot_df = row_filter(
            self._copies.read_pieces(snapshots).select(*self._columns)
        )
        if not any(pending.values()):
            return snapshot_df
        changes_df = latest_df = self._changes.read_pieces(pending)
        if max(map(len, pending.values())) > 1:
            row_num = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc("batch"))
            )
            latest_df = changes_df.withColumn("age", row_num).filter(col("age") == 1)
        unchanged_df = lookup(
            snapshot_df, changes_df.select(*self._keys), self._keys, "left_anti"
        )
        return unchanged_df.unionByName(
            row_filter(latest_df.filter(~col("deleted")).select(*self._columns))
        )

    def read_around(
        self,
        df: DataFrame,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Like :meth:`read`, but limited to the partitions that the rows of ``df`` belong to."""
        return self.read(df.agg(collect_set(self._part)).first()[0], row_filter)

    def read_matching(
        self, df: DataFrame, join_keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the current rows matching ``df`` on the table key, or on ``join_keys`` that determine the partition."""
        join_keys = join_keys or self._keys
        keys_df = df.select(*join_keys).distinct()
        return self.read_around(
            df, lambda stored_df: lookup(stored_df, keys_df, join_keys, "left_semi")
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows that a stored batch inserted or updated."""
        if batch_id in self._changes.batches():
            return (
                self._changes.read([batch_id])
                .filter(~col("deleted"))
                .select(*self._columns)
            )
        return self._copies.read([batch_id]).select(*self._columns)
