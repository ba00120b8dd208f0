"""Streaming feed metrics and anomaly notifications."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    sequence,
    when,
)

from crossfoot.folders import Folder
from crossfoot.functions.amounts import MONEY_TYPE, TOTAL_TYPE, total
from crossfoot.functions.clock import (
    SECONDS_PER_HOUR,
    SECONDS_PER_MINUTE,
    seconds_interval,
    time_slot,
)
from crossfoot.operators.currency import RATE_KEY, with_currency_code, with_rate
from crossfoot.operators.history import sightings
from crossfoot.operators.lines import EXPORT, export_lines
from crossfoot.operators.monthly import COMPANY_MONTH_KEY
from crossfoot.sinks.tables import BatchTable, KeyedTable
from crossfoot.sources.schemas import COMPANY_MONTH_SCHEMA
from crossfoot.streaming.job import StreamJob


class UsdTotals(StreamJob):
    """Aggregates export lines from the unioned feeds by month and currency, and converts the totals to USD."""

    _ROW = {
        "year_month": "int",
        "currency_code": "string",
        "line_count": "bigint",
        "real_total": TOTAL_TYPE,
        "usd_total": "double",
    }

    def __init__(self, folder: Folder, aliases: DataFrame, rates: DataFrame):
        super().__init__(folder)
        self._aliases, self._rates = aliases, rates
        self._totals = KeyedTable(folder / "totals", self._ROW, RATE_KEY)

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = with_currency_code(export_lines(stream), self._aliases)
        return lines.groupBy(RATE_KEY).agg(
            count("*").alias("line_count"), total("real_amount").alias("real_total")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        usd_total = col("real_total").cast("double") * col("usd_rate")
        self._totals.upsert(
            with_rate(batch, self._rates).withColumn("usd_total", usd_total), batch_id
        )

    def result(self) -> DataFrame:
        return self._totals.read()


class FeedHealth(StreamJob):
    """Tracks each feed's volume and incomplete rows over windows of ``days`` calendar days, sliding by one day.

    The stream pre-aggregates rows by day. Windows are then summed from the daily aggregates, of which
    there are at most a few thousand, to avoid duplicating every row for each window.
    """

    output_mode = "complete"
    _VERSIONS_KEPT = 16
    _KEY = {"feed": "string", "window_start": "date"}
    _MEASURES = {
        "row_count": "bigint",
        "incomplete_rows": "bigint",
        "net_total": TOTAL_TYPE,
    }

    def __init__(self, folder: Folder, days: int):
        super().__init__(folder)
        self._days = days
        self._versions = BatchTable(folder / "windows", self._KEY | self._MEASURES)

    def transform(self, stream: DataFrame) -> DataFrame:
        is_incomplete = expr(
            "company_code IS NULL OR main_date IS NULL OR net_amount IS NULL"
        )
        return stream.groupBy("feed", col("loaded_at").cast("date").alias("day")).agg(
            count("*").alias("row_count"),
            count_if(is_incomplete).alias("incomplete_rows"),
            F.sum("net_amount").alias("net_total"),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        window_starts = explode(sequence(date_sub("day", self._days - 1), "day"))
        windows = batch.withColumn("window_start", window_starts).groupBy(*self._KEY)
        sums = (
            total(name, data_type).alias(name)
            for name, data_type in self._MEASURES.items()
        )
        self._versions.append(windows.agg(*sums), batch_id)
        self._versions.set_aside_before(batch_id - self._VERSIONS_KEPT)

    def result(self) -> DataFrame:
        return self._versions.read(self._versions.batches()[-1:])


class UploadSessions(StreamJob):
    """Groups each company's invoices into upload sessions separated by gaps longer than ``minutes``.

    Spark's session windows either need a watermark or rewrite every session on each batch, and they sort
    all of a company's rows in one task. Instead, each batch is pre-aggregated into time slots too short to
    contain a session gap. The slots are merged with the stored sessions of the same four-week *period*,
    and only changed sessions are written. A session that crosses a period boundary is stored as two
    partial sessions, which are merged on read.
    """

    output_mode = "append"
    rereads_batch = True
    _PERIOD = 28 * 24 * SECONDS_PER_HOUR
    _MERGES = {
        "ended_at": F.max,
        "row_count": F.sum,
        "export_rows": F.sum,
        "oldest_date": F.min,
    }
    _KEY = ["company_code", "started_at"]
    _SCOPE = ["company_code", "period"]
    _UPLOAD = {
        "company_code": "bigint",
        "started_at": "timestamp_ntz",
        "ended_at": "timestamp_ntz",
        "row_count": "bigint",
        "export_rows": "bigint",
        "oldest_date": "int",
    }

    def __init__(self, folder: Folder, minutes: int):
        super().__init__(folder)
        self._pause = minutes * SECONDS_PER_MINUTE
        self._uploads = KeyedTable(
            folder / "uploads", self._UPLOAD | {"period": "bigint"}, self._KEY, "period"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        rows = stream.filter(isnotnull("company_code")).select(
            "company_code", "loaded_at", "sale_type", "main_date"
        )
        return rows.withColumn("period", time_slot(col("loaded_at"), self._PERIOD))

    def _slots(self, batch: DataFrame) -> DataFrame:
        slots = batch.groupBy(
            *self._SCOPE, time_slot(col("loaded_at"), self._pause)
        ).agg(
            F.min("loaded_at").alias("started_at"),
            F.max("loaded_at").alias("ended_at"),
            count("*").alias("row_count"),
            count_if(col("sale_type") == EXPORT).alias("export_rows"),
            F.min("main_date").alias("oldest_date"),
        )
        return slots.selectExpr(*self._UPLOAD, "period", "TRUE AS is_new")

    def _grouped(self, intervals: DataFrame, partition_keys: list[str]) -> DataFrame:
        """Sessionize intervals per partition, adding a new-session flag ``opens`` and the session's ``upload_start``."""
        ordered_window = Window.partitionBy(partition_keys).orderBy(
            "started_at", "is_new"
        )
        max_previous_end = F.max("ended_at").over(
            ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = coalesce(
            col("started_at") > max_previous_end + seconds_interval(self._pause),
            lit(True),
        )
        return intervals.withColumn("opens", is_session_start).withColumn(
            "upload_start",
            F.max(when(col("opens"), col("started_at"))).over(ordered_window),
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        stored_sessions = self._uploads.read_matching(batch, self._SCOPE).withColumn(
            "is_new", lit(False)
        )
        session_window = Window.partitionBy(*self._SCOPE, "upload_start")
        merged_sessions = self._grouped(
            self._slots(batch).unionByName(stored_sessions), self._SCOPE
        ).withColumns(
            {
                name: agg_func(name).over(session_window)
                for name, agg_func in self._MERGES.items()
            }
            | {"changed": bool_or("is_new").over(session_window)}
        )
        # A session is keyed by its first interval; stored sessions that were merged into it are deleted.
        changes = merged_sessions.filter(
            "changed AND (opens OR NOT is_new AND started_at > upload_start)"
        )
        self._uploads.upsert(changes, batch_id, delete=~col("opens"))

    def result(self) -> DataFrame:
        sessions = self._uploads.read().withColumn("is_new", lit(False))
        gap = seconds_interval(self._pause)
        padded_bounds = col("started_at") - gap, col("ended_at") + gap
        is_within_period = time_slot(padded_bounds[0], self._PERIOD).eqNullSafe(
            time_slot(padded_bounds[1], self._PERIOD)
        )
        merged_sessions = (
            self._grouped(sessions.filter(~is_within_period), ["company_code"])
            .groupBy("company_code", col("upload_start").alias("started_at"))
            .agg(
                *(agg_func(name).alias(name) for name, agg_func in self._MERGES.items())
            )
        )
        return (
            sessions.filter(is_within_period)
            .select(*self._UPLOAD)
            .unionByName(merged_sessions)
        )


class AnomalyOutbox(StreamJob):
    """Appends a notification to an outbox whenever an anomaly first appears or its difference changes.

    The stream must deliver complete runs in date order.
    """

    output_mode = "append"
    rereads_batch = True
    _SIGHTING = COMPANY_MONTH_SCHEMA | {"run_date": "int"}
    _NOTICE = _SIGHTING | {
        "notice": "string",
        "difference": MONEY_TYPE,
        "previous_difference": MONEY_TYPE,
    }

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._outbox = BatchTable(folder / "outbox", self._NOTICE)
        last_notified_schema = self._SIGHTING | {"difference": MONEY_TYPE}
        self._last_notified = KeyedTable(
            folder / "last_notified",
            last_notified_schema,
            COMPANY_MONTH_KEY,
            "year_month",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*self._SIGHTING, "difference").filter(
            isnotnull("difference")
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        observations = sightings(batch).withColumn("is_new", lit(True))
        previous_difference = lag("difference").over(
            Window.partitionBy(COMPANY_MONTH_KEY).orderBy("run_date")
        )
        notifications = (
            observations.unionByName(
                self._last_notified.read_matching(batch), allowMissingColumns=True
            )
            .withColumn("previous_difference", previous_difference)
            .filter("is_new AND difference IS DISTINCT FROM previous_difference")
            .withColumn(
                "notice",
                when(isnull("previous_difference"), "opened").otherwise("changed"),
            )
        )
        # Write the outbox first, so that a replayed batch still sees the previous differences.
        self._outbox.append(notifications, batch_id)
        latest_notifications = (
            self._outbox.read([batch_id])
            .groupBy(COMPANY_MONTH_KEY)
            .agg(
                F.max("run_date").alias("run_date"),
                max_by("difference", "run_date").alias("difference"),
            )
        )
        self._last_notified.upsert(latest_notifications, batch_id)

    def result(self) -> DataFrame:
        return self._outbox.read()
