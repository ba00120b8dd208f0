"""Outputs of a daily run: the anomaly snapshot, the history rows and the notification message."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crossfoot.folders import Folder
from crossfoot.operators.alerts import TABLE_FOLDER, Message
from crossfoot.sinks.files import csv_writer, overwrite_date_partitions
from crossfoot.sinks.tables import BatchTable
from crossfoot.sources.delimited import read_csv
from crossfoot.sources.schemas import ANOMALY_HISTORY_SCHEMA, Schema

_SNAPSHOT_PREFIX = "anomalies_"
_SNAPSHOT_SUFFIX = ".csv"


class History:
    """Append-only anomaly history, partitioned by run date. Once written, a run date is never overwritten."""

    _SEED = 0

    def __init__(self, folder: Folder):
        self._table = BatchTable(
            folder, ANOMALY_HISTORY_SCHEMA, partition_by="run_date"
        )

    @classmethod
    def starting_from(cls, seed_df: DataFrame, folder: Folder) -> "History":
        """Open the history in ``folder``, seeding it with ``seed_df`` on first use."""
        history = cls(folder)
        if cls._SEED not in history._table.batches():
            history._table.append(seed_df, cls._SEED)
        return history

    def read(self, since: int | None = None) -> DataFrame:
        """Read all rows, or only those with a run date on or after ``since``, pruning the other partitions."""
        if since is None:
            return self._table.read()
        recent = {
            run_date: batch_ids
            for run_date, batch_ids in self._table.pieces().items()
            if run_date >= since
        }
        return self._table.read_pieces(recent).drop("batch")

    def missing(self, run_dates: Sequence[int]) -> list[int]:
        """Return the given run dates that have no rows, even if later dates do. Only folder names are checked."""
        return sorted(set(run_dates) - set(self._table.pieces()))

    def append_once(
        self, anomalies_df: DataFrame, run_dates: Sequence[int]
    ) -> list[int]:
        """Atomically append the rows for run dates that are not yet stored, and return those dates."""
        missing_dates = self.missing(run_dates)
        if missing_dates:
            batch_id = max(self._table.batches(), default=self._SEED) + 1
            if not self._table.append(
                anomalies_df.filter(col("run_date").isin(missing_dates)), batch_id
            ):
                raise RuntimeError(
                    f"another run wrote to {self._table.folder.path} meanwhile; start again"
                )
        return missing_dates


@dataclass(frozen=True)
class SnapshotStore:
    """Human-readable CSV snapshots, stored in one ``anomalies_<run date>.csv`` folder per run."""

    folder: Folder

    @staticmethod
    def _name(run_date: int) -> str:
        return f"{_SNAPSHOT_PREFIX}{run_date}{_SNAPSHOT_SUFFIX}"

    def path(self, run_date: int) -> str:
        return (self.folder / self._name(run_date)).path

    def write(self, anomalies_df: DataFrame, run_dates: Sequence[int]) -> None:
        """Overwrite the snapshots for the given dates. A date without anomalies gets a header-only file."""
        overwrite_date_partitions(
            anomalies_df.select(*ANOMALY_HISTORY_SCHEMA),
            run_dates,
            self.folder,
            self._name,
            csv_writer,
        )

    def run_dates(self) -> list[int]:
        """Return the sorted run dates parsed from the snapshot folder names."""
        names = (
            name for name in self.folder.names() if name.startswith(_SNAPSHOT_PREFIX)
        )
        dates = (
            name.removeprefix(_SNAPSHOT_PREFIX).removesuffix(_SNAPSHOT_SUFFIX)
            for name in names
        )
        return sorted(int(date) for date in dates if date.removeprefix("-").isdecimal())

    def read(self, run_dates: Sequence[int]) -> DataFrame:
        return read_csv(
            self.folder.spark,
            [self.path(run_date) for run_date in run_dates],
            ANOMALY_HISTORY_SCHEMA,
        )


@dataclass(frozen=True)
class Outbox:
    """JSON messages queued for a mailer, stored in one ``message_<run date>.json`` folder per run."""

    folder: Folder

    def put(
        self,
        message: Message,
        attachment: str | None = None,
        to: Sequence[str] = (),
        cc: Sequence[str] = (),
    ) -> None:
        """Atomically publish the message and its table, replacing any message for the same run date."""
        with self.folder.staging() as staging_dir:
            if message.table is not None:
                message.table.write.text((staging_dir / TABLE_FOLDER).path)
            (staging_dir / "part-00000.json").write_text(
                message.as_json(attachment, to, cc) + "\n"
            )
            self.folder.publish(staging_dir, self._name(message.run_date), replace=True)

    @staticmethod
    def _name(run_date: int) -> str:
        return f"message_{run_date}.json"

    def read(self, run_dates: Sequence[int]) -> DataFrame:
        """Read the stored messages for the given run dates."""
        schema = "run_date int, status string, anomaly_count bigint, staleness_days int, payload string"
        return self.folder.spark.read.schema(schema).json(
            [(self.folder / self._name(day)).path for day in run_dates]
        )

    def contents(self, run_date: int, schema: Schema) -> DataFrame:
        """Return a message's attachment rows, or one null row for an all-clear, with its status and recipients."""
        message_df = self.read([run_date])
        status, payload_json = message_df.select("status", "payload").first()
        payload = json.loads(payload_json)
        if status == "alert":
            attachment_df = read_csv(self.folder.spark, payload["attachment"], schema)
        else:
            attachment_df = message_df.select(
                *(lit(None).cast(dtype).alias(name) for name, dtype in schema.items())
            )
        to_col, cc_col = (
            lit(",".join(payload.get(field, []))) for field in ("to", "cc")
        )
        return attachment_df.withColumns(
            {"status": lit(status), "recipient": to_col, "copies": cc_col}
        )
