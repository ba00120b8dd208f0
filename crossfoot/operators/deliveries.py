"""Ingestion audits and duplicate detection for files that sites deliver to the file share."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    isnull,
    min_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.functions.parsing import clean_number
from crossfoot.operators.joins import lookup
from crossfoot.sources import share as files
from crossfoot.sources.share import Share
from crossfoot.sources.xlsx import UNREADABLE


def find_original_files(files_df: DataFrame) -> DataFrame:
    """Return the path of the earliest file for each content ``digest``, as ``original``."""
    earliest_path = min_by("file_path", struct("modified_at", "file_path"))
    return files_df.groupBy("digest").agg(earliest_path.alias("original"))


def find_duplicate_files(share: Share) -> DataFrame:
    """Return the ``file_path`` of each ledger file or manual workbook identical to an earlier file in its feed."""
    dedup_key = struct(files.is_ledger_file().alias("is_ledger"), "digest")
    feed_files = share.deliveries(files.is_ledger_file() | files.is_manual_workbook())
    files_df = materialise(feed_files.withColumn("digest", dedup_key))
    return files_df.select("file_path").join(
        find_original_files(files_df), expr("file_path = original"), "left_anti"
    )


def _read_feed_records(share: Share) -> DataFrame:
    manual_df = files.manual_records(share.files).withColumnRenamed(
        "row_no", "record_no"
    )
    return share.ledger_records().unionByName(manual_df, allowMissingColumns=True)


def audit(share: Share) -> DataFrame:
    """Report each ledger and manual file's status, valid and rejected row counts, and the file it duplicates, if any."""
    path = col("file_path")
    is_in_feed = path.startswith(files.LEDGER_FOLDER) | path.startswith(
        files.MANUAL_FOLDER
    )
    files_df = materialise(share.deliveries(is_in_feed))
    file_stats = (
        _read_feed_records(share)
        .groupBy(path)
        .agg(
            count_if(isnull("problem")).alias("valid_rows"),
            count_if(col("problem") != UNREADABLE).alias("rejected_rows"),
            bool_or(col("problem") == UNREADABLE).alias("unreadable"),
        )
    )
    status = (
        when(~(files.is_ledger_file() | files.is_manual_workbook()), "ignored")
        .when(col("unreadable"), UNREADABLE)
        .when(isnull("valid_rows"), "empty")
        .when(col("rejected_rows") > 0, "partial")
        .otherwise("ok")
    )
    return (
        lookup(files_df, find_original_files(files_df), ["digest"])
        .join(file_stats, "file_path", "left")
        .select(
            path,
            status.alias("status"),
            zeroifnull("valid_rows").alias("valid_rows"),
            zeroifnull("rejected_rows").alias("rejected_rows"),
            when(col("size") > 0, nullif("original", path)).alias("copy_of"),
        )
    )


def find_rejected_records(share: Share) -> DataFrame:
    """Return the ledger records, workbook rows and whole workbooks that cannot be loaded, with the reason."""
    return files.filter_rejected(_read_feed_records(share)).select(
        "file_path", "record_no", "problem", "as_typed"
    )


def get_cleaned_amounts(share: Share) -> DataFrame:
    """Return the raw and cleaned net amount of each complete ledger record, defaulting to 0 if unparseable."""
    records = files.filter_valid(share.ledger_texts(["net_amount"]))
    return records.withColumn("number", clean_number(col("net_amount"))).selectExpr(
        "file_path",
        "record_no",
        "net_amount AS raw_text",
        "coalesce(number, 0) AS amount",
        "number IS NULL AS defaulted",
    )
