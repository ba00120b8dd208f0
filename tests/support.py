"""Helpers for building small test warehouses and comparing results. All test rows are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from crossfoot.functions.amounts import MONEY_TYPE, RATE_TYPE
from crossfoot.sources.schemas import TABLE_SCHEMAS

LOADED_AT = datetime(2025, 12, 1, 8)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    MONEY_TYPE: pa.decimal128(22, 4),
    RATE_TYPE: pa.decimal128(15, 12),
}
_id_counter = count(1)


def line(**overrides) -> dict:
    """Build an export sale row for any feed or reporting table. Columns outside the table's schema are ignored."""
    defaults = {
        "line_id": next(_id_counter),
        "company_code": 1,
        "main_date": 14040105,
        "year_month": 140401,
        "sale_type": 2,
        "invoice_type": 2,
        "origin": "JameMali",
        "currency_label": "USD",
        "loaded_at": LOADED_AT,
    }
    return defaults | overrides


def anomaly(
    run_date: int | None,
    company_code: int | None = 1,
    difference: object = 500,
    **overrides,
) -> dict:
    """Build an anomaly history row whose default totals are consistent with its difference."""
    amounts = dict.fromkeys(
        (
            "manual_total",
            "ledger_total",
            "direct_total",
            "affiliate_total",
            "source_total",
        ),
        0,
    )
    keys = {"company_code": company_code, "year_month": 140401, "run_date": run_date}
    return (
        keys
        | amounts
        | {"target_total": difference, "difference": difference}
        | overrides
    )


def alias(label: str, code: str, is_core: bool = False) -> dict:
    return {
        "currency_label": label,
        "currency_code": code,
        "currency_name": f"name {code}",
        "is_core": is_core,
    }


def rate(year_month: int | None, code: str | None, usd_rate: object) -> dict:
    return {
        "rate_id": next(_id_counter),
        "year_month": year_month,
        "currency_code": code,
        "usd_rate": usd_rate,
    }


def file(path: str, content: bytes | str, modified_at: datetime = LOADED_AT) -> dict:
    encoded = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "modified_at": modified_at, "file_bytes": encoded}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    def build_column(field: str, data_type: str) -> pa.Array:
        values = [row.get(field) for row in rows]
        if data_type in (MONEY_TYPE, RATE_TYPE):
            values = [
                None if value is None else Decimal(str(value)) for value in values
            ]
        return pa.array(values, _ARROW_TYPES[data_type])

    return pa.table(
        {
            field: build_column(field, data_type)
            for field, data_type in TABLE_SCHEMAS[table_name].items()
        }
    )


def write_warehouse(data_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(TABLE_SCHEMAS)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the warehouse and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(rows: DataFrame | pa.Table | Iterable[Iterable]) -> list[tuple]:
    if isinstance(rows, pa.Table):
        return list(zip(*(column.to_pylist() for column in rows.columns)))
    return [
        tuple(row) for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
    ]


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""

    def mask_floats(row: tuple) -> tuple:
        return tuple(float if isinstance(value, float) else value for value in row)

    def extract_floats(row: tuple) -> list[float]:
        return [value for value in row if isinstance(value, float)]

    def group_floats_by_masked_row(rows: list[tuple]) -> dict[tuple, list[float]]:
        grouped = {}
        for row in sorted(rows, key=extract_floats):
            grouped.setdefault(mask_floats(row), []).extend(extract_floats(row))
        return grouped

    actual = to_tuples(actual)
    expected = to_tuples(expected)
    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected {list(actual_counts - expected_counts)[:5]}, missing {list(expected_counts - actual_counts)[:5]}"
    expected_floats = group_floats_by_masked_row(expected)
    for key, actual_floats in group_floats_by_masked_row(actual).items():
        assert actual_floats == pytest.approx(
            expected_floats[key], rel=1e-9, abs=1e-9
        ), (key, actual_floats, expected_floats[key])


def evaluate_expression(spark, column_fn, values: Iterable, data_type: str) -> list:
    """Apply a column function to the given values and return the results in input order."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(df.value)).collect()]
