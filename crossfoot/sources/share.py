"""Readers for the file share: ledger text files, manual workbooks, rate workbooks and anomaly snapshots.

A *share* is a table or stream with one row per file: ``file_path``, ``modified_at`` and ``file_bytes``.
Readers return every record with a ``problem`` column, which is null for valid records. Jobs use :class:`Share` so
that they behave the same on such a table and on the mounted folder.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    format_string,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    struct,
    substring_index,
    timestamp_millis,
    to_json,
    when,
)

from crossfoot.folders import Folder, materialise
from crossfoot.functions.evaluation import with_pushdown_barrier
from crossfoot.functions.parsing import parse
from crossfoot.operators.joins import lookup
from crossfoot.session import get_parallelism
from crossfoot.sources.delimited import parse_csv_records
from crossfoot.sources.listing import list_files, input_file_path
from crossfoot.sources.ranges import compute_file_digests, read_lines, split_records
from crossfoot.sources.schemas import (
    ANOMALY_HISTORY_SCHEMA,
    LEDGER_FILE_SCHEMA,
    MANUAL_WORKBOOK_SCHEMA,
    RATE_SHEET_SCHEMA,
    Schema,
)
from crossfoot.sources.workbooks import read_sheet_records

LEDGER_FOLDER = "ledger/"
MANUAL_FOLDER = "manual/"
# The sheet of a rate workbook that holds the monthly USD rates.
RATE_SHEET_NAME = "CurrencyParityRate"
MAX_WHOLE_FILE_BYTES = 32 << 20

_SITE_GLOB = "*/*"
_SHARE_PATH_DEPTH = 3
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _share_relative_path(path: Column) -> Column:
    return substring_index(path, "/", -_SHARE_PATH_DEPTH).alias("file_path")


def _file_columns(
    path: Column, modified_at: Column, content: Column, size: Column
) -> list[Column]:
    local_time = modified_at.cast("timestamp_ntz")
    return [
        _share_relative_path(path),
        local_time.alias("modified_at"),
        content.alias("file_bytes"),
        size.alias("size"),
    ]


def _select_share_columns(binary_files: DataFrame) -> DataFrame:
    size = col("_metadata.file_size")
    return binary_files.select(
        _file_columns(input_file_path(), col("modificationTime"), col("content"), size)
    )


def read_share_folder(
    spark: SparkSession, root: str, *, include_empty_files: bool = True
) -> DataFrame:
    """Read a directory laid out as ``<folder>/<site>/<name>`` as a share, including each file's ``size``.

    Spark returns no row for a zero-byte file, so executors list the site folders to find them. Disable
    ``include_empty_files`` on a filesystem that Arrow cannot open.
    """
    files = _select_share_columns(
        spark.read.format("binaryFile").load(f"{root}/{_SITE_GLOB}")
    )
    if not include_empty_files:
        return files
    empty_files = materialise(
        list_files(Folder(spark, root), _SHARE_PATH_DEPTH).filter("size = 0")
    )
    columns = _file_columns(
        col("path"), timestamp_millis("modified_at"), lit(b""), col("size")
    )
    return files.union(empty_files.select(columns))


def read_ledger_file_stream(spark: SparkSession, root: str) -> DataFrame:
    """Stream ledger text files as they land under ``root``, reading each path once and in full.

    Sites must write a file with a different extension and then rename it, or a partially written file may be ingested.
    """
    options = {
        "pathGlobFilter": "*.txt",
        "maxBytesPerTrigger": MAX_WHOLE_FILE_BYTES * get_parallelism(spark),
    }
    # By default Spark skips files modified over a week before the newest one, which is common for copied files.
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(maxFileAge="36500d", **options)
    )
    return _select_share_columns(reader.load(f"{root}/{LEDGER_FOLDER}*"))


def _is_file(folder: str, extension: str) -> Column:
    return col("file_path").startswith(folder) & col("file_path").endswith(extension)


def is_ledger_file() -> Column:
    return _is_file(LEDGER_FOLDER, ".txt")


def is_manual_workbook() -> Column:
    return _is_file(MANUAL_FOLDER, ".xlsx")


def content_digest() -> Column:
    """Return the SHA-256 digest of a file's content, used to detect duplicate files without shuffling their bytes."""
    return sha2("file_bytes", 256).alias("digest")


def _parse_columns(schema: Schema) -> dict[str, Column]:
    return {
        name: parse(col(name), data_type)
        for name, data_type in schema.items()
        if data_type != "string"
    }


def _validate_records(records: DataFrame, schema: Schema) -> DataFrame:
    """Parse string columns to their schema types and report the first column that fails in ``problem``."""
    parsed = _parse_columns(schema)
    value_columns = {f"{name}_value": value for name, value in parsed.items()}
    parse_errors = (
        when(isnotnull(name) & isnull(f"{name}_value"), f"bad_{name}")
        for name in parsed
    )
    raw_json = when(isnotnull("problem"), to_json(struct(*schema)))
    return (
        records.withColumns(value_columns)
        .withColumn(
            "problem", with_pushdown_barrier(coalesce("problem", *parse_errors))
        )
        .withColumns(
            {name: col(f"{name}_value") for name in parsed} | {"as_typed": raw_json}
        )
        .drop(*value_columns)
    )


def filter_valid(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter(isnull("problem")).drop("problem", "as_typed")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the records that failed validation. ``as_typed`` holds their raw fields as JSON for manual correction."""
    return records.filter(isnotnull("problem"))


def read_ledger_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read and validate ledger files outside a share. Files are split across tasks, so they can be any size."""
    return _validate_records(
        split_records(read_lines(spark, paths), list(LEDGER_FILE_SCHEMA)),
        LEDGER_FILE_SCHEMA,
    )


def manual_records(share: DataFrame) -> DataFrame:
    """Read and validate the first sheet of every manual workbook. An unreadable workbook yields one error row."""
    records = read_sheet_records(
        share.filter(is_manual_workbook()), list(MANUAL_WORKBOOK_SCHEMA)
    )
    return _validate_records(records, MANUAL_WORKBOOK_SCHEMA)


def rate_records(share: DataFrame) -> DataFrame:
    """Read every rate sheet. Unparseable cells become null; ``problem`` only reports workbook-level errors."""
    workbooks = share.filter(_is_file("rates/", ".xlsx"))
    return read_sheet_records(
        workbooks, list(RATE_SHEET_SCHEMA), RATE_SHEET_NAME
    ).withColumns(_parse_columns(RATE_SHEET_SCHEMA))


def extract_snapshot_date(path: Column) -> Column:
    """Extract the eight digits of a trailing ``_YYYYMMDD.csv`` as an integer, or null if there is no match."""
    return regexp_extract(path, r"_([0-9]{8})\.csv\z", 1).try_cast("int")


def find_snapshot_files(share: DataFrame) -> DataFrame:
    """Return the anomaly snapshot files, with ``run_date`` parsed from the file name where present."""
    has_snapshot_prefix = substring_index("file_path", "/", -1).startswith("anomalies_")
    files = share.filter(_is_file("snapshots/", ".csv") & has_snapshot_prefix)
    return files.withColumn("run_date", extract_snapshot_date(col("file_path")))


def read_snapshot_records(share: DataFrame, run_dates: list[int]) -> DataFrame:
    """Read the anomaly snapshots for the given dates. ``run_date`` comes from the file name.

    A malformed record raises an error, since it would otherwise be stored permanently in the history as nulls.
    """
    file_schema = {
        name: data_type
        for name, data_type in ANOMALY_HISTORY_SCHEMA.items()
        if name != "run_date"
    }
    date_filter = " OR ".join(
        f"endswith(file_path, '_{run_date:08d}.csv')" for run_date in run_dates
    )
    records = parse_csv_records(
        find_snapshot_files(share).filter(date_filter or "FALSE"), list(file_schema)
    )

    def cast_or_raise(name: str, data_type: str) -> Column:
        value = col(name).try_cast(data_type)
        is_malformed = isnotnull("problem") | (isnotnull(name) & value.isNull())
        error = raise_error(
            format_string("record %d of %s is damaged", "record_no", "file_path")
        )
        return when(is_malformed, error).otherwise(value).alias(name)

    return records.select(
        *map(cast_or_raise, file_schema, file_schema.values()),
        extract_snapshot_date(col("file_path")).alias("run_date"),
    )


class Share:
    """A share backed by a table or a streaming micro-batch with one row per file."""

    def __init__(self, files: DataFrame):
        self.files = files

    def ledger_texts(self, columns: Sequence[str]) -> DataFrame:
        """Read the given ledger file columns as raw strings, numbered by ``record_no`` within each file."""
        return parse_csv_records(self.files.filter(is_ledger_file()), columns)

    def ledger_records(self) -> DataFrame:
        """Return the parsed and validated records of the ledger text files."""
        return _validate_records(
            self.ledger_texts(list(LEDGER_FILE_SCHEMA)), LEDGER_FILE_SCHEMA
        )

    def deliveries(self, path_filter: Column) -> DataFrame:
        """Return the files matching a ``file_path`` predicate, with ``size`` and a ``digest`` for deduplication."""
        size = length("file_bytes").cast("bigint").alias("size")
        return self.files.filter(path_filter).select(
            "file_path", "modified_at", size, content_digest()
        )


class MountedShare(Share):
    """A share read directly from a mounted folder. Files that land after it is opened are left for the next job.

    Ledger files are read in byte ranges, so they can be any size. Files larger than ``whole_file_bytes`` are also
    hashed in ranges, which detects the same duplicates. A folder with no sites, such as a disconnected mount, raises
    an error rather than being treated as an empty share.
    """

    def __init__(self, root: Folder, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES):
        super().__init__(read_share_folder(root.spark, root.path))
        self._root = root
        self._is_large = col("size") > whole_file_bytes

    @cached_property
    def _lines(self) -> DataFrame:
        lines = read_lines(self._root.spark, (self._root / _SITE_GLOB).path)
        return lines.withColumn("file_path", _share_relative_path(col("file_path")))

    def ledger_texts(self, columns: Sequence[str]) -> DataFrame:
        ledger_paths = materialise(
            self.files.filter(is_ledger_file()).select("file_path")
        )
        return lookup(
            split_records(self._lines.filter(is_ledger_file()), columns),
            ledger_paths,
            ["file_path"],
            "left_semi",
        )

    def deliveries(self, path_filter: Column) -> DataFrame:
        is_large = path_filter & self._is_large
        large_files = self.files.filter(is_large).join(
            compute_file_digests(self._lines.filter(is_large)), "file_path"
        )
        # Line-based digests ignore a byte-order mark and a trailing newline, so include the size to capture both.
        large_deliveries = large_files.select(
            "file_path",
            "modified_at",
            "size",
            concat_ws(":", "size", "digest").alias("digest"),
        )
        return (
            super()
            .deliveries(path_filter & ~self._is_large)
            .unionByName(large_deliveries)
        )
