"""Incremental ingestion that tracks processed files in a manifest, so that a job's next run reads only new files."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit

from crossfoot.folders import Folder, materialise
from crossfoot.sinks.releases import Release, ReleaseStore
from crossfoot.sources.feeds import TABLE_NAMES, union_feeds
from crossfoot.sources.schemas import to_ddl
from crossfoot.sources.tables import Tables

FILES_PER_DELIVERY = 20_000

_MANIFEST_SCHEMA = {
    "feed": "string",
    "path": "string",
    "size": "bigint",
    "modified_at": "bigint",
}
_FULL_REFRESH = "afresh"


@dataclass(frozen=True)
class IngestionBatch:
    """A job's output for one batch of files. ``afresh`` marks a full refresh, which invalidates all earlier batches."""

    number: int
    release: Release
    afresh: bool


class IncrementalFileLoader:
    """Loads the files of the given feeds in numbered batches, processing each file once.

    A batch's file manifest and processed output are published atomically, before the job consumes them. If a file
    in the manifest is modified or deleted, as when a table is rewritten, all files are reloaded in a full refresh.
    """

    def __init__(self, folder: Folder, tables: Tables, feeds: Sequence[str]):
        self._releases = ReleaseStore(folder)
        self._tables = tables
        self._feeds = feeds

    def _delivery(self, number: int) -> IngestionBatch:
        return IngestionBatch(
            number,
            self._releases[number],
            (self._releases[number].folder / _FULL_REFRESH).exists(),
        )

    def _present(self) -> DataFrame:
        listings = (
            self._tables.files(TABLE_NAMES[feed]).withColumn("feed", lit(feed))
            for feed in self._feeds
        )
        return reduce(DataFrame.unionByName, listings).select(*_MANIFEST_SCHEMA)

    def _listed(self) -> DataFrame:
        paths = [
            (self._releases[number].folder / "files").path
            for number in self._releases.numbers()
        ]
        return (
            self._tables.spark.read.schema(to_ddl(_MANIFEST_SCHEMA))
            .parquet(*paths)
            .select(*_MANIFEST_SCHEMA)
        )

    def deliveries(
        self, process_batch: Callable[[DataFrame, Release], object]
    ) -> Iterator[IngestionBatch]:
        """Replay the last batch, in case the job was interrupted during it, then yield batches for all new files.

        ``process_batch`` receives a new batch's unioned rows and writes the data the job needs to its release.
        """
        source_files = materialise(self._present())
        while True:
            pending, full_refresh = source_files, False
            if numbers := self._releases.numbers():
                if (last_batch := self._delivery(numbers[-1])).afresh:
                    self._releases.set_aside_before(last_batch.number)
                yield last_batch
                manifest = self._listed()
                full_refresh = not manifest.join(
                    source_files, list(_MANIFEST_SCHEMA), "left_anti"
                ).isEmpty()
                pending = (
                    source_files
                    if full_refresh
                    else source_files.join(
                        manifest, list(_MANIFEST_SCHEMA), "left_anti"
                    )
                )
            batch_files = pending.orderBy("modified_at", "path").limit(
                FILES_PER_DELIVERY
            )
            if not (
                paths := dict(
                    batch_files.groupBy("feed").agg(collect_list("path")).collect()
                )
            ):
                return
            with self._releases.draft() as draft:
                process_batch(
                    union_feeds(
                        {
                            feed: self._tables.read(TABLE_NAMES[feed], paths[feed])
                            for feed in paths
                        }
                    ),
                    draft,
                )
                draft.write("files", batch_files)
                if full_refresh:
                    (draft.folder / _FULL_REFRESH).write_text("")
