"""CSV readers for files with a fixed schema and for delivered files whose columns are mapped by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    when,
)

from crossfoot.functions.evaluation import with_pushdown_barrier
from crossfoot.session import spread
from crossfoot.sources.schemas import Schema, to_ddl

BYTE_ORDER_MARK = "\ufeff"

# Spreadsheet-compatible CSV: quotes are escaped by doubling, and backslashes and whitespace are preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv(
    spark: SparkSession, paths: str | list[str], schema: Schema, **options: str | bool
) -> DataFrame:
    """Read CSV files, failing unless the header lists the schema's columns in order.

    Files without a string column cannot contain a quoted line break, so Spark may split them across tasks.
    """
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "multiLine": "string" in schema.values(),
    }
    return (
        spark.read.schema(to_ddl(schema))
        .options(**CSV_DIALECT | strict_options | options)
        .csv(paths)
    )


def _split_record(record: Column) -> Column:
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"))


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def with_header_layout(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the header from ``records`` and add its field count (``width``) and each column's index (``places``)."""
    header = transform(_split_record(get("records", 0)), _unquote_field)
    positions = transform(
        lit(list(columns)), lambda name: array_position("header", name).cast("int") - 1
    )
    return files_df.withColumn("header", header).withColumns(
        {"width": size("header"), "places": positions}
    )


def extract_named_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split each ``record`` into the given columns using its file's header layout."""
    return records_df.withColumn(
        "fields", with_pushdown_barrier(_split_record(col("record")))
    ).select(
        "file_path",
        col("record_no").cast("bigint"),
        when(size("fields") != col("width"), "field_count").alias("problem"),
        *(
            _unquote_field(get("fields", get("places", i))).alias(name)
            for i, name in enumerate(columns)
        ),
    )


def parse_csv_records(files_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the UTF-8 CSV files in ``file_bytes`` into records with the given string columns.

    Spark's CSV source maps fields by position and cannot number records, but column order varies between
    delivered files. This parser maps columns by each file's header; missing columns and empty fields
    are null, and empty lines are skipped. The result also has ``file_path``, ``record_no`` (1-based)
    and ``problem``, which is ``field_count`` if a record's field count differs from its header's.

    One task splits each file into records, which are then repartitioned for field parsing so that a large
    file does not cause a straggler. For files too large for one row, see :mod:`crossfoot.sources.ranges`.
    """
    text = regexp_replace(col("file_bytes").cast("string"), rf"\A{BYTE_ORDER_MARK}", "")
    split_df = files_df.select(
        "file_path", regexp_extract_all(text, lit(RECORD_PATTERN), 0).alias("records")
    )
    explode_expr = "posexplode_outer(records) AS (record_no, record)"
    records_df = (
        with_header_layout(split_df, columns)
        .selectExpr("file_path", "width", "places", explode_expr)
        .filter("record_no > 0")
    )
    return extract_named_fields(spread(records_df, "file_path", "record_no"), columns)
