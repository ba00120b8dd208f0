"""Base class for streaming jobs: starting, stopping and resuming from a checkpoint."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crossfoot.folders import Folder
from crossfoot.session import SHUFFLE_PARTITIONS, default_settings, get_parallelism

# Rows may arrive months late and must still be counted, so no job uses a watermark and state is never evicted.
# RocksDB keeps that state off-heap, and changelog checkpointing uploads only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query that incrementally updates tables. The checkpoint and tables are stored in ``folder``.

    On restart, Spark replays the unfinished batch with the same batch ID, and table writes are idempotent
    per batch ID. A job restarted on the same folder therefore neither loses nor duplicates data.
    """

    output_mode = "update"
    # Whether ``store`` reads its batch more than once, in which case the batch is persisted.
    rereads_batch = False

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def _store_kept(self, batch: DataFrame, batch_id: int) -> None:
        try:
            self.store(batch.persist(), batch_id)
        finally:
            batch.unpersist()

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start the job with a trigger, for example ``processingTime="5 minutes"``."""
        spark = self.folder.spark
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .foreachBatch(self._store_kept if self.rereads_batch else self.store)
            .trigger(**trigger)
        )
        with default_settings(
            spark,
            {**_STATE_STORE_CONFIG, SHUFFLE_PARTITIONS: str(get_parallelism(spark))},
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the :meth:`result`."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()
