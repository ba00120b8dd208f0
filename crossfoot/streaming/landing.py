"""Streaming ingestion and deduplication of invoices and ledger files.

Duplicates can arrive arbitrarily late, so deduplication state never expires. Line IDs are dense and mostly increasing,
so they are stored as bitmaps in a table, and each batch reads only the ranges it needs. File digests are randomly
distributed, so they are kept in the state store, where each batch looks up only its own keys.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit, pmod, zeroifnull

from crossfoot.folders import Folder
from crossfoot.functions.bits import bitmap_mask, bitmap_block
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import export_lines
from crossfoot.operators.monthly import COMPANY_MONTH_KEY
from crossfoot.operators.totals import MEASURES, merge_totals, with_line_measures
from crossfoot.sinks.tables import BatchTable, KeyedTable, range_partition
from crossfoot.sources import share
from crossfoot.sources.feeds import LEDGER, union_feeds
from crossfoot.sources.schemas import (
    COMPANY_MONTH_SCHEMA,
    INVOICE_SCHEMA,
    LEDGER_FILE_SCHEMA,
)
from crossfoot.streaming.job import StreamJob


class InvoiceLanding(StreamJob):
    """Appends each invoice line the first time it arrives, tracking previously seen line IDs in bitmaps."""

    output_mode = "append"
    rereads_batch = True

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._invoices = BatchTable(folder / "invoices", INVOICE_SCHEMA)
        self._seen = KeyedTable(
            folder / "seen",
            {"block": "bigint", "ids": "bigint"},
            ["block"],
            range_partition("block", 20),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select(*INVOICE_SCHEMA, bitmap_block("line_id"))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_duplicate = col("ids").bitwiseAND(bitmap_mask("line_id")) != 0
        seen_bitmaps = self._seen.read_around(batch)
        self._invoices.append(
            lookup(
                batch, seen_bitmaps, ["block"], "left_anti", where=is_duplicate
            ).distinct(),
            batch_id,
        )
        new_invoices = self._invoices.read([batch_id])
        new_bitmaps = new_invoices.groupBy(bitmap_block("line_id")).agg(
            bit_or(bitmap_mask("line_id")).alias("new")
        )
        merged_bitmaps = lookup(new_bitmaps, seen_bitmaps, ["block"]).withColumn(
            "ids", col("new").bitwiseOR(zeroifnull("ids"))
        )
        self._seen.upsert(merged_bitmaps, batch_id)

    def result(self) -> DataFrame:
        return self._invoices.read()


class LedgerFileLanding(StreamJob):
    """Ingests a share's ledger files, deduplicated by content, and maintains their monthly export totals."""

    output_mode = "append"
    # Number of salt buckets for two-stage deduplication, which first spreads a file's duplicates across tasks.
    _LANES = 16
    _PLACE = {"file_path": "string", "record_no": "bigint"}

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._records = BatchTable(folder / "records", self._PLACE | LEDGER_FILE_SCHEMA)
        self._quarantine = BatchTable(
            folder / "quarantine",
            self._PLACE | {"problem": "string", "as_typed": "string"},
        )
        self._totals = KeyedTable(
            folder / "totals",
            COMPANY_MONTH_SCHEMA | MEASURES,
            COMPANY_MONTH_KEY,
            "year_month",
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        salt = pmod(F.hash("file_path"), lit(self._LANES)).alias("lane")
        files = stream.filter(share.is_ledger_file()).select(
            "*", share.content_digest(), salt
        )
        return files.dropDuplicates(["digest", "lane"]).dropDuplicates(["digest"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        records = share.Share(batch).ledger_records().persist()
        try:
            self._records.append(share.filter_valid(records), batch_id)
            self._quarantine.append(share.filter_rejected(records), batch_id)
        finally:
            records.unpersist()
        lines = with_line_measures(
            export_lines(union_feeds({LEDGER: self._records.read([batch_id])}))
        ).select(*COMPANY_MONTH_KEY, *MEASURES)
        self._totals.upsert(
            merge_totals(
                self._totals.read_matching(lines).unionByName(lines), COMPANY_MONTH_KEY
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._totals.read()
