"""Input rows and rates for the checks. Loading files also writes their clean and quarantined records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit

from crossfoot.folders import resolve_job_folder, materialise
from crossfoot.operators import currency
from crossfoot.operators.deliveries import find_duplicate_files
from crossfoot.operators.joins import require_unique
from crossfoot.sinks.files import overwrite_table, write_with_quarantine
from crossfoot.sources.feeds import LEDGER, MANUAL, union_feeds
from crossfoot.sources.share import Share, manual_records, rate_records, filter_valid
from crossfoot.sources.tables import Tables


def _load_records(
    records: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    clean_records, _ = write_with_quarantine(
        records,
        isnull("problem"),
        resolve_job_folder(records.sparkSession, output_dir),
        table_name,
    )
    return filter_valid(clean_records)


def load_ledger_records(records: DataFrame, output_dir: str | None) -> DataFrame:
    return _load_records(records, output_dir, "ledger_records")


def load_manual_workbooks(share: Share, output_dir: str | None) -> DataFrame:
    return _load_records(manual_records(share.files), output_dir, "manual_records")


def load_rate_sheets(share: Share, output_dir: str | None) -> DataFrame:
    return _load_records(rate_records(share.files), output_dir, "rate_records")


def union_file_records(
    feed_rows: DataFrame,
    share: Share,
    output_dir: str | None,
    *,
    dated: bool = False,
    once: bool = False
) -> DataFrame:
    """Union the feed rows with the valid records from the share's ledger files and manual workbooks.

    File records have a ``file_path`` and ``record_no`` instead of a line id. With ``dated``, ``loaded_at`` is set to
    the file's modification time. With ``once``, files byte-identical to an earlier file in the same feed are skipped.
    """
    file_records = union_feeds(
        {
            LEDGER: load_ledger_records(share.ledger_records(), output_dir),
            MANUAL: load_manual_workbooks(share, output_dir).withColumnRenamed(
                "row_no", "record_no"
            ),
        }
    )
    if once:
        file_records = file_records.join(
            materialise(find_duplicate_files(share)), "file_path", "left_anti"
        )
    if dated:
        load_times = share.files.selectExpr("file_path", "modified_at AS loaded_at")
        file_records = file_records.drop("loaded_at").join(load_times, "file_path")
    return feed_rows.unionByName(file_records, allowMissingColumns=True)


def upsert_official_rates(tables: Tables, output_dir: str | None) -> DataFrame:
    """Upsert the share's rate sheets into the official rates, write the result to ``rates`` and return it."""
    official_rates = currency.get_official_rates(tables.rates)
    share = tables.share
    merged = currency.merge_rates(
        official_rates, load_rate_sheets(share, output_dir), share.files
    )
    # Fail the write on duplicate rate keys, since they would fan out the join and double-count sales.
    return overwrite_table(
        require_unique(merged, currency.RATE_KEY),
        resolve_job_folder(tables.spark, output_dir),
        "rates",
    )


def build_merged_rate_table(tables: Tables, output_dir: str | None) -> DataFrame:
    """Return the result of :func:`upsert_official_rates` in the rate table's schema."""
    # Merged rates are unique per month and currency, so ``rate_id`` is no longer needed as a tiebreaker.
    return upsert_official_rates(tables, output_dir).withColumn("rate_id", lit(0))
