"""Tests for the report rebuild and dashboard repair: results, audits and output state after a failure."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from crossfoot.folders import Folder
from crossfoot.operators import repair
from crossfoot.operators.audits import AuditFailure
from crossfoot.plans import repairs, repairs_sql
from crossfoot.sinks.releases import ReleaseStore
from crossfoot.sources.schemas import TABLE_SCHEMAS
from crossfoot.sources.share import RATE_SHEET_NAME
from tests.files import make_sheet_xml, workbook
from tests.support import (
    alias,
    assert_rows_equal,
    file,
    line,
    run_duckdb_query,
    rate,
    stored_rows,
)

USD = [alias("USD", "101")]


def list_releases(folder: Path) -> list[str]:
    return sorted(path.name for path in folder.iterdir() if path.name != "_superseded")


def test_report_matches_reference_sql_on_edge_cases(spark, odd_dir):
    report = repairs.rebuild_export_report(spark, odd_dir).toArrow()
    expected = run_duckdb_query(odd_dir, repairs_sql.REPORT_FROM_TABLES)
    assert (report.column_names, report.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(report, expected)


def test_report_deduplicates_files_and_accounts_for_every_line(
    spark, warehouse, tmp_path
):
    header = "company_code,main_date,origin,currency_label,real_amount\n"
    record = "1,14040105,JameMali,USD,100\n"
    ledger = header + 2 * record + ",14040105,JameMali,Yen,1\n" + "one,field too few\n"
    sheet = workbook(
        {
            RATE_SHEET_NAME: make_sheet_xml(
                [["year_month", "currency_code", "usd_rate"], [140401, 101, 2]]
            )
        }
    )
    data_dir = warehouse(
        direct_invoices=[
            *[line(real_amount="10.5")] * 2,
            line(real_amount="10.5"),
            line(real_amount=1, invoice_type=3),
            line(currency_label=None, net_amount=7, real_amount=1, main_date=14020301),
        ],
        affiliate_invoices=[
            line(real_amount=1, main_date=14041301),
            line(real_amount=None, main_date=None),
        ],
        share_files=[
            file("ledger/a/1.txt", ledger),
            file("ledger/b/2.txt", ledger),
            file("rates/a/1.xlsx", sheet),
        ],
        currency_aliases=USD,
        currency_rates=[rate(140401, "101", 1)],
    )
    report_df = repairs.rebuild_export_report(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        report_df,
        [(1, 140401, "101", 5, 220, 2, 440.0), (1, 140203, "108", 1, 7, None, None)],
    )

    release_dir = f"{tmp_path}/rebuilt_report/release=1"
    assert spark.read.parquet(f"{release_dir}/report/year_month=140203").count() == 1
    assert_rows_equal(
        spark.read.parquet(f"{release_dir}/quarantine").select(
            "reason", "file_path", "record_no"
        ),
        [
            ("no_company,no_currency", "ledger/a/1.txt", 3),
            ("impossible_month", None, None),
            ("no_amount,no_month", None, None),
        ],
    )
    expected_audit = [
        (140401, 6, 5, 1, 0),
        (140203, 1, 1, 0, 0),
        (140413, 1, 0, 1, 0),
        (None, 1, 0, 1, 0),
    ]
    assert_rows_equal(spark.read.parquet(f"{release_dir}/audit"), expected_audit)
    assert (
        spark.read.parquet(f"{tmp_path}/ledger_records/verdict=quarantine").count() == 2
    )


def test_failed_audit_preserves_previous_report(spark, warehouse, tmp_path):
    sale = line(real_amount=5)
    valid_dir = warehouse(direct_invoices=[sale], currency_aliases=USD)
    previous_report_df = repairs.rebuild_export_report(spark, valid_dir, str(tmp_path))

    ambiguous_alias_dir = warehouse(
        direct_invoices=[sale], currency_aliases=[*USD, alias("USD", "102")]
    )
    with pytest.raises(AuditFailure, match="'delivered': 1, 'reported': 2"):
        repairs.rebuild_export_report(spark, ambiguous_alias_dir, str(tmp_path))
    assert list_releases(tmp_path / "rebuilt_report") == ["release=1"]
    assert_rows_equal(previous_report_df.select("real_amount"), [(5,)])


def test_releases_are_published_atomically(spark, tmp_path):
    releases = ReleaseStore(Folder(spark, str(tmp_path)))

    def count_current_rows() -> int:
        return releases.current().read("numbers", {"id": "bigint"}).count()

    with pytest.raises(FileNotFoundError):
        releases.current()
    for row_count in (1, 2, 3):
        with releases.draft() as draft:
            draft.write("numbers", spark.range(row_count))
            assert row_count == 1 or count_current_rows() == row_count - 1
        releases.retire_old()
    with pytest.raises(KeyboardInterrupt), releases.draft() as draft:
        draft.write("numbers", spark.range(9))
        raise KeyboardInterrupt
    assert count_current_rows() == 3 and list_releases(tmp_path) == [
        "release=2",
        "release=3",
    ]


def test_journal_matches_reference_sql_and_repair_is_idempotent(
    spark, odd_dir, warehouse, tmp_path
):
    journal = repairs.repair_dashboard(spark, odd_dir, str(tmp_path)).toArrow()
    expected = run_duckdb_query(odd_dir, repairs_sql.JOURNAL_FROM_TABLES)
    assert (journal.column_names, journal.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_rows_equal(journal, expected)

    tables = {name: stored_rows(odd_dir, name) for name in TABLE_SCHEMAS}
    tables["dashboard_facts"] = stored_rows(
        f"{tmp_path}/repaired_dashboard/release=1", "dashboard_facts"
    )
    assert repairs.repair_dashboard(spark, warehouse(**tables)).isEmpty()


def test_repair_keeps_lowest_ids_and_assigns_unused_ids_to_inserts(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(repair, "_ROWS_PER_LOT", 2)
    max_amount = "9" * 18 + ".9999"
    in_scope_rows = [
        line(line_id=line_id, net_amount=amount)
        for line_id, amount in [(9, 5), (3, "4.5"), (3, "4.5"), (7, 5), (8, 6)]
    ]
    out_of_scope_rows = [
        line(line_id=2**63 - 1, net_amount=1, main_date=14031229),
        *[line(line_id=1, sale_type=1)] * 2,
    ]
    data_dir = warehouse(
        direct_invoices=[
            *[line(net_amount=5)] * 2,
            line(net_amount="5.4"),
            line(net_amount=max_amount),
        ],
        manual_entries=[line(company_code=None, net_amount=-2) for _ in range(3)],
        dashboard_facts=in_scope_rows + out_of_scope_rows,
    )
    journal_df = repairs.repair_dashboard(spark, data_dir, str(tmp_path)).drop(
        "main_date"
    )
    deleted = [(1, 5, "delete", 3, 1), (1, 5, "delete", 9, 1), (1, 6, "delete", 8, 1)]
    assert_rows_equal(
        journal_df,
        [*deleted, (None, -2, "insert", None, 3), (1, 10**18, "insert", None, 1)],
    )

    repaired = pq.read_table(
        tmp_path / "repaired_dashboard/release=1/dashboard_facts.parquet"
    )
    retained = [
        (3, 2, Decimal("4.5")),
        (7, 2, 5),
        (2**63 - 1, 2, 1),
        (1, 2, None),
        (1, 2, None),
    ]
    inserted = [(10, 3, 2), (11, 3, 2), (12, 3, 2), (13, 2, Decimal(max_amount))]
    assert_rows_equal(
        repaired.select(["line_id", "invoice_type", "net_amount"]), retained + inserted
    )
    assert repaired.column_names == list(TABLE_SCHEMAS["dashboard_facts"])
    assert repaired["loaded_at"].to_pylist().count(datetime(2025, 12, 22)) == len(
        inserted
    )


def test_dashboard_failing_audit_is_not_published(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(repair, "apply_journal", lambda dashboard_df, *_: dashboard_df)
    with pytest.raises(AuditFailure, match="'sources': 1, 'dashboard': 0"):
        repairs.repair_dashboard(
            spark, warehouse(direct_invoices=[line(net_amount=5)]), str(tmp_path)
        )
    assert list_releases(tmp_path / "repaired_dashboard") == []
