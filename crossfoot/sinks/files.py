"""File outputs that are overwritten on rerun. Each is written to a staging folder and then renamed into place."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, when

from crossfoot.folders import Folder
from crossfoot.sources.delimited import BYTE_ORDER_MARK, CSV_DIALECT, read_csv

CLEAN = "clean"
QUARANTINE = "quarantine"


def csv_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV files with a byte-order mark (BOM) and a header.

    Spreadsheet programs need the BOM to display Persian text. Spark has no option for it, so it is
    prepended to the first column name.
    """
    first_column = rows.columns[0]
    with_bom = rows.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column)
    return with_bom.write.format("csv").options(
        **CSV_DIALECT, emptyValue="", lineSep="\n"
    )


def overwrite_csv(rows: DataFrame, folder: Folder, name: str) -> DataFrame:
    """Overwrite ``folder/name`` with ``rows`` as CSV and read the result back."""
    with folder.staging() as staged:
        csv_writer(rows).save(staged.path)
        folder.publish(staged, name, replace=True)
    return read_csv(folder.spark, (folder / name).path, dict(rows.dtypes), lineSep="\n")


def overwrite_table(
    rows: DataFrame, folder: Folder, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite ``folder/name`` with ``rows`` as Parquet and read the result back."""
    with folder.staging() as staged:
        rows.write.partitionBy(*partition_by).parquet(staged.path)
        folder.publish(staged, name, replace=True)
    return (
        folder.spark.read.schema(rows.schema)
        .parquet((folder / name).path)
        .select(*rows.columns)
    )


def write_with_quarantine(
    rows: DataFrame, is_valid: Column, folder: Folder, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows on ``is_valid``, then write and return the clean and quarantine tables.

    They are the ``verdict=clean`` and ``verdict=quarantine`` partitions of ``folder/name``. Both are written
    in one pass and published with one rename, so every row is in exactly one of them.
    """
    classified = rows.withColumn("verdict", when(is_valid, CLEAN).otherwise(QUARANTINE))
    stored = overwrite_table(classified, folder, name, ["verdict"])
    clean, quarantine = (
        stored.filter(col("verdict") == verdict) for verdict in (CLEAN, QUARANTINE)
    )
    return clean.drop("verdict"), quarantine.drop("verdict")


def overwrite_date_partitions(
    rows: DataFrame,
    run_dates: Sequence[int],
    folder: Folder,
    get_partition_name: Callable[[int], str],
    make_writer: Callable[[DataFrame], DataFrameWriter],
) -> None:
    """Overwrite the partition for each run date in a single pass, leaving other dates untouched.

    Dates with no rows are written too, so that an empty rerun replaces the previous output.
    """
    daily_rows = rows.filter(col("run_date").isin(list(run_dates))).withColumn(
        "day", col("run_date")
    )
    with folder.staging() as staged:
        # Rebalance so that each small partition is written as one file and large ones are split across tasks.
        make_writer(daily_rows.hint("rebalance", "day")).partitionBy("day").save(
            staged.path
        )
        for run_date in sorted(set(run_dates)):
            partition = staged / f"day={run_date}"
            if not partition.exists():
                make_writer(rows.limit(0)).save(partition.path)
            folder.publish(partition, get_partition_name(run_date), replace=True)
