"""Edge-case tests: very large amounts, very long names, inconsistent directories and corrupt files."""

from datetime import datetime
from decimal import Decimal, localcontext

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from crossfoot.functions import dollars
from crossfoot.plans import checks, currencies, history, quality
from crossfoot.sources import share
from crossfoot.sources.schemas import TABLE_SCHEMAS, SchemaMismatchError
from crossfoot.sources.tables import Tables
from tests.support import alias, to_arrow_table, assert_rows_equal, file, line, rate

USD_TABLES = {
    "currency_aliases": [alias("USD", "101", is_core=True)],
    "currency_rates": [rate(140401, "101", 1)],
}


def test_usd_arithmetic_is_exact_beyond_38_digits(spark):
    amounts = [
        "0",
        "0.0001",
        "-0.0001",
        "-999999999999999999999.9999",
        "123456789012345678.9012",
    ]
    rates = ["0.000000000001", "999.999999999999", "-1.5"]
    cases = [
        (Decimal(amount), Decimal(usd_rate), n)
        for amount in amounts
        for usd_rate in rates
        for n in (1, 10**13 + 7)
    ]
    cases.append((Decimal("0.3333"), Decimal("0.333333333333"), 10**18 + 1))
    df = spark.createDataFrame(
        cases, "amount decimal(32,4), rate decimal(15,12), n bigint"
    )
    df = df.withColumn("value", dollars.convert_to_dollars(df.amount, df.rate))
    products = df.select(dollars.times(df.value, df.n.cast("decimal(38,0)"))).collect()
    with localcontext(prec=80):
        assert [sum(row[0]) for row in products] == [
            amount * usd_rate * n for amount, usd_rate, n in cases
        ]


def test_usd_check_handles_extreme_report_amount(spark, warehouse):
    report = [line(real_amount=9 * 10**17, usd_rate=12)]
    data_dir = warehouse(
        export_report=report, direct_invoices=[line(real_amount=0)], **USD_TABLES
    )
    assert_rows_equal(
        checks.reconcile_usd(spark, data_dir).select("difference"), [(1.08e19,)]
    )


@pytest.mark.parametrize(("excess", "flagged"), [("10", False), ("10.0001", True)])
def test_company_join_flag_is_exact_for_large_totals(spark, warehouse, excess, flagged):
    data_dir = warehouse(
        direct_invoices=[line(real_amount=10**17)],
        ledger_entries=[line()] * 1_000,
        manual_entries=[line()] * 500,
        export_report=[
            *[line(real_amount=10**17, usd_rate=500)] * 1_000,
            line(real_amount=excess, usd_rate=1),
        ],
        **USD_TABLES,
    )
    result_df = checks.reconcile_usd_company_join(spark, data_dir)
    assert_rows_equal(
        result_df.select("source_total", "difference", "flagged"),
        [(5e22, 10.0, flagged)],
    )


def test_largest_sales_are_ranked_by_absolute_amount(spark, warehouse):
    data_dir = warehouse(
        direct_invoices=[line(real_amount=amount) for amount in (3, -(10**9), 2, None)],
        **USD_TABLES,
    )
    assert [
        row.usd_amount
        for row in currencies.largest_export_sales(spark, data_dir, top=2).collect()
    ] == [-1e9, 3]


def test_long_names_are_compared_without_truncation(spark, warehouse):
    name = "abcdefghij" * 10_000
    names = [name, name[:70_000] + name[70_001:], name[:-2] + "xy"]
    data_dir = warehouse(
        companies=[
            {"company_code": code, "company_name": text}
            for code, text in enumerate(names)
        ]
    )
    assert_rows_equal(
        quality.duplicate_company_clusters(spark, data_dir), [(0, 0, 2), (1, 0, 2)]
    )


@pytest.mark.parametrize("incomplete", range(3))
def test_missing_column_in_any_file_raises_schema_mismatch(spark, tmp_path, incomplete):
    table = to_arrow_table("direct_invoices", [line()])
    table_dir = tmp_path / "a b" / "direct_invoices.parquet"
    table_dir.mkdir(parents=True)
    for part in range(3):
        pq.write_table(table, table_dir / f"{part}.parquet")
    assert Tables(spark, str(table_dir.parent)).read("direct_invoices").count() == 3
    pq.write_table(
        table.drop_columns("net_amount"), table_dir / f"{incomplete}.parquet"
    )
    with pytest.raises(
        SchemaMismatchError, match=rf"net_amount is missing in .*{incomplete}\.parquet"
    ):
        Tables(spark, str(table_dir.parent)).read("direct_invoices")


@pytest.mark.parametrize(
    ("name", "column"), [("share_files", "modified_at"), ("companies", "account_codes")]
)
def test_schema_is_validated_from_parquet_footers_on_spark_only_filesystem(
    spark, tmp_path, name, column
):
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{column[:5]}.link./store", tmp_path.as_uri()
    )
    tables = Tables(spark, f"viewfs://{column[:5]}/store")
    table_dir = tmp_path / f"{name}.parquet"
    table_dir.mkdir()

    def write_footer_only(table, path):
        # The data pages are corrupted on purpose, so that any scan would fail.
        pq.write_table(table, path)
        content = path.read_bytes()
        footer_size = pq.read_metadata(path).serialized_size + 8
        path.write_bytes(
            content[:4] + bytes(len(content) - footer_size - 4) + content[-footer_size:]
        )

    write_footer_only(to_arrow_table(name, [{}]), table_dir / "0.parquet")
    assert tables.read(name).columns == list(TABLE_SCHEMAS[name])
    write_footer_only(
        to_arrow_table(name, [{}]).rename_columns({column: "renamed"}),
        table_dir / "1 a.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match=rf"{column} is missing in viewfs:.*1 a\.parquet"
    ):
        tables.read(name)


def test_read_share_folder_includes_empty_files_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    site_dir = tmp_path / "ledger" / "site one"
    site_dir.mkdir(parents=True)
    contents = {"empty (1).txt": b"", "full.txt": b"x"}
    for name, content in contents.items():
        (site_dir / name).write_bytes(content)
    (site_dir / "_SUCCESS").touch()
    (tmp_path / "manual" / "idle site").mkdir(parents=True)
    with monkeypatch.context() as patch:
        for method_name in ("collect", "inputFiles", "toArrow", "toLocalIterator"):
            patch.setattr(type(spark.range(0)), method_name, None)
        files_df = share.read_share_folder(spark, str(tmp_path))
    rows = files_df.collect()
    assert_rows_equal(
        [row[::2] for row in rows],
        [(f"ledger/site one/{name}", text) for name, text in contents.items()],
    )
    assert all(row.modified_at > datetime(2020, 1, 1) for row in rows)


@pytest.mark.parametrize("record", ["1,five", "1"])
def test_malformed_snapshot_is_not_appended_to_history(
    spark, warehouse, tmp_path, record
):
    # The record is corrupted on purpose.
    snapshot = file(
        "snapshots/site/anomalies_14040901.csv",
        f"company_code,difference\n2,500\n{record}\n",
    )
    with pytest.raises(
        PySparkException,
        match="record 2 of snapshots/site/anomalies_14040901.csv is damaged",
    ):
        history.append_history_once(
            spark, warehouse(share_files=[snapshot]), str(tmp_path)
        )
    assert not list(tmp_path.glob("history/*/run_date=*"))
