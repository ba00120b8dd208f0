"""Streaming reconciliation checks. They consume the unioned feeds and reuse the batch operators."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    floor,
    isnotnull,
    lit,
    sequence,
)

from crossfoot.folders import Folder
from crossfoot.functions.amounts import MONEY_TYPE, TOTAL_TYPE
from crossfoot.functions.clock import SECONDS_PER_HOUR, seconds_interval, time_slot
from crossfoot.operators import monthly, net
from crossfoot.operators.gaps import rounded_net_amount
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import RETURN, SALE, export_rows
from crossfoot.sinks.tables import BatchTable, KeyedTable, range_partition
from crossfoot.sources.feeds import DASHBOARD, DIRECT, is_feed
from crossfoot.sources.schemas import COMPANY_MONTH_SCHEMA
from crossfoot.streaming.job import StreamJob


class NetCheck(StreamJob):
    """Maintains one net reconciliation row per company. State holds unrounded sums, so only full totals are rounded."""

    _ROW = {
        "company_code": "bigint",
        "source_millions": "bigint",
        "dashboard_millions": "bigint",
        "difference": "bigint",
        "flagged": "boolean",
    }

    def __init__(self, folder: Folder, year: int, threshold: float):
        super().__init__(folder)
        self._year, self._threshold = year, threshold
        self._companies = KeyedTable(
            folder / "companies",
            self._ROW,
            ["company_code"],
            range_partition("company_code", 16),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        totals = net.align_totals_by_company(
            net.select_contributions(stream, self._year)
        ).fillna({"dashboard_millions": 0})
        return totals.withColumn("flagged", net.exceeds_threshold(self._threshold))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._companies.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._companies.read()


class MonthlyCheck(StreamJob):
    """Maintains the monthly anomalies table, deleting anomalies once they are resolved.

    The stream aggregates unrounded subtotals. After each batch, the affected months are recomputed
    by rounding and comparing all of their subtotals.
    """

    _PART = COMPANY_MONTH_SCHEMA | {
        "feed": "string",
        "currency_label": "string",
        "invoice_type": "int",
        "main_date": "int",
        "amount": TOTAL_TYPE,
    }
    _ANOMALY = COMPANY_MONTH_SCHEMA | dict.fromkeys(
        monthly.total_columns(monthly.NATIVE_FEEDS), TOTAL_TYPE
    )

    def __init__(self, folder: Folder, year: int, threshold: float):
        super().__init__(folder)
        self._year, self._threshold = year, threshold
        self._parts = KeyedTable(
            folder / "parts", self._PART, monthly.PART_KEY, "year_month"
        )
        self._anomalies = KeyedTable(
            folder / "anomalies", self._ANOMALY, monthly.COMPANY_MONTH_KEY, "year_month"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        subtotals = monthly.aggregate_native_parts(
            stream.filter(isnotnull("company_code")), self._year
        )
        return subtotals.withColumn("amount", col("amount").cast(TOTAL_TYPE))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._parts.upsert(batch, batch_id)
        affected_subtotals = self._parts.read_matching(
            self._parts.written_by(batch_id), monthly.COMPANY_MONTH_KEY
        )
        totals = monthly.compare_table_totals(
            monthly.round_and_sign_parts(affected_subtotals)
        )
        self._anomalies.upsert(
            totals.filter(monthly.is_comparable()),
            batch_id,
            delete=~net.exceeds_threshold(self._threshold),
        )

    def result(self) -> DataFrame:
        return self._anomalies.read()


class OverdueLines(StreamJob):
    """Tracks direct export invoices that the dashboard has not confirmed within ``hours`` of being loaded.

    Either side may arrive first, with unbounded delay, which rules out a watermarked join. Pending lines are
    stored in a table and deleted once confirmed. Confirmations are stored too, but only the first and last
    per join key and time slot. A slot is as long as the confirmation timeout, so a line that matches any
    confirmation in the slot also matches one of these two.

    Both sides are joined within *periods* of a few slots, which reduces skew from frequently repeated sales.
    Both tables are partitioned by ``season``, a group of periods, so a batch reads only the partitions it has rows in.
    Once a partition's confirmations span ``compact_after`` batches, the next batch compacts them.
    """

    output_mode = "append"
    rereads_batch = True
    _SLOTS_PER_PERIOD = 8
    _PERIODS_PER_SEASON = 2
    _SALE = {
        "company_code": "bigint",
        "main_date": "int",
        "invoice_type": "int",
        "amount": "bigint",
    }
    _MATCH = _SALE | {"period": "bigint"}
    _CONFIRMATION = _MATCH | {
        "first_at": "timestamp_ntz",
        "last_at": "timestamp_ntz",
        "season": "bigint",
    }
    _LINE = {
        "line_id": "bigint",
        **_MATCH,
        "net_amount": MONEY_TYPE,
        "loaded_at": "timestamp_ntz",
    }

    def __init__(self, folder: Folder, hours: int, as_of: date, compact_after: int = 8):
        super().__init__(folder)
        self._wait = hours * SECONDS_PER_HOUR
        self._as_of = as_of
        self._compact_after = compact_after
        self._season = floor(col("period") / self._PERIODS_PER_SEASON)
        self._confirmations = BatchTable(
            folder / "confirmations", self._CONFIRMATION, "season"
        )
        self._waiting = KeyedTable(
            folder / "waiting", self._LINE, ["line_id"], self._season
        )

    def _period(self, timestamp: Column) -> Column:
        return time_slot(timestamp, self._SLOTS_PER_PERIOD * self._wait)

    def _due_at(self) -> Column:
        return col("loaded_at") + seconds_interval(self._wait)

    def transform(self, stream: DataFrame) -> DataFrame:
        invoices = export_rows(stream).filter(col("invoice_type").isin(SALE, RETURN))
        complete_invoices = invoices.filter(
            "company_code IS NOT NULL AND main_date IS NOT NULL AND net_amount IS NOT NULL"
        )
        period = self._period(col("loaded_at")).alias("period")
        return complete_invoices.select("*", rounded_net_amount(), period).select(
            "feed", *self._LINE
        )

    def _confirmations_in(self, batch: DataFrame) -> DataFrame:
        """Aggregate the batch's dashboard rows by sale and time slot, with one row per period they could match."""
        periods = sequence(
            self._period(col("first_at") - seconds_interval(self._wait)),
            self._period(col("last_at")),
        )
        return (
            batch.filter(is_feed(DASHBOARD))
            .groupBy(*self._SALE, time_slot(col("loaded_at"), self._wait))
            .agg(
                F.min("loaded_at").alias("first_at"),
                F.max("loaded_at").alias("last_at"),
            )
            .withColumn("period", explode(periods))
            .withColumn("season", self._season)
        )

    def _checked(
        self, lines: DataFrame, confirmations: DataFrame, how: str
    ) -> DataFrame:
        time_bounds = col("loaded_at"), self._due_at()
        is_on_time = col("first_at").between(*time_bounds) | col("last_at").between(
            *time_bounds
        )
        return lookup(lines, confirmations, list(self._MATCH), how, where=is_on_time)

    def _store_confirmations(self, confirmations: DataFrame, batch_id: int) -> None:
        """Append confirmations and compact partitions as needed. Interrupted compaction leaves harmless duplicates."""
        prior_batches = {
            season: [stored_id for stored_id in batch_ids if stored_id < batch_id]
            for season, batch_ids in self._confirmations.pieces().items()
        }
        to_compact = {
            season: batch_ids
            for season, batch_ids in prior_batches.items()
            if len(batch_ids) >= self._compact_after
        }
        if to_compact:
            confirmations = (
                confirmations.unionByName(
                    self._confirmations.read_pieces(to_compact),
                    allowMissingColumns=True,
                )
                .groupBy(*self._MATCH, "season", time_slot(col("first_at"), self._wait))
                .agg(
                    F.min("first_at").alias("first_at"),
                    F.max("last_at").alias("last_at"),
                )
            )
        self._confirmations.append(confirmations, batch_id)
        if to_compact:
            self._confirmations.set_aside_pieces(dict.fromkeys(to_compact, batch_id))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._store_confirmations(
            self._confirmations_in(batch).select(*self._CONFIRMATION), batch_id
        )
        batches_by_season = self._confirmations.pieces()

        new_lines = batch.filter(is_feed(DIRECT)).drop("feed")
        seasons = new_lines.agg(collect_set(self._season)).first()[0]
        confirmations = self._confirmations.read_pieces(
            {season: batches_by_season.get(season, []) for season in seasons}
        )
        unconfirmed = self._checked(new_lines, confirmations, "left_anti").distinct()

        pending_lines = self._waiting.read(
            [
                season
                for season, batch_ids in batches_by_season.items()
                if batch_id in batch_ids
            ]
        )
        confirmed = self._checked(
            pending_lines, self._confirmations.read([batch_id]), "left_semi"
        )
        changes = unconfirmed.unionByName(
            confirmed.withColumn("confirmed", lit(True)), allowMissingColumns=True
        )
        self._waiting.upsert(changes, batch_id, delete=col("confirmed"))

    def result(self) -> DataFrame:
        lines = (
            self._waiting.read()
            .withColumn("due_at", self._due_at())
            .drop("amount", "period", "loaded_at")
        )
        return lines.filter(col("due_at") < lit(self._as_of).cast("timestamp_ntz"))
