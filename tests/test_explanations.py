"""Tests for three-way reconciliation, gap roll-forward and anomaly evidence, using hand-computed cases."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from crossfoot.operators import explanations
from crossfoot.operators.audits import AuditFailure
from crossfoot.plans import checks, gaps
from crossfoot.sources.delimited import BYTE_ORDER_MARK
from tests.support import assert_rows_equal, line, rate

BEFORE = datetime(2025, 11, 21, 23, 59)
BETWEEN = datetime(2025, 11, 22)
AFTER = datetime(2025, 12, 22)


def test_three_way_reconciliation_verdicts_and_tolerance_boundaries(spark, warehouse):
    large_amount = 10**17
    cases = [
        (100, 100, 100, "agreed"),
        (100, 108, 116, "agreed"),
        (500, 100, 100, "feeds"),
        (100, 500, 100, "dashboard"),
        (100, 100, None, "report"),
        (None, None, 10, "agreed"),
        (1, 11, 900, "report"),
        (1, "11.0001", 900, "all_differ"),
        (950, 0, 1_000, "dashboard"),
        ("949.9999", 0, 1_000, "all_differ"),
        (-1_000, -950, 1_000, "report"),
        (0, large_amount, large_amount * 19 // 20, "feeds"),
        (0, large_amount, large_amount * 19 // 20 - Decimal("0.0001"), "all_differ"),
    ]

    def make_rows(source_idx: int, column: str, units_per_usd: int) -> list[dict]:
        amounts = {
            i: Decimal(case[source_idx]) * units_per_usd
            for i, case in enumerate(cases)
            if case[source_idx] is not None
        }
        return [
            line(company_code=i, usd_rate=1, **{column: amount})
            for i, amount in amounts.items()
        ]

    data_dir = warehouse(
        ledger_entries=[
            *make_rows(0, "net_amount", 2),
            line(main_date=14040201, net_amount=8),
            line(main_date=14040001),
        ],
        dashboard_facts=[
            *make_rows(1, "net_amount", 2),
            line(company_code=None, net_amount=1),
        ],
        export_report=[
            *make_rows(2, "real_amount", 1),
            line(year_month=140403, real_amount=3, usd_rate=2),
        ],
        currency_rates=[
            rate(140401, "108", 9),
            rate(140401, "108", "0.5"),
            rate(140402, "108", 0),
        ],
    )
    expected = [
        (i, 140401, *(float(amount or 0) for amount in case[:3]), case[3])
        for i, case in enumerate(cases)
    ]
    unrated = [
        (1, 140402, None, None, 0.0, "unrated"),
        (1, 140403, None, None, 6.0, "unrated"),
    ]
    assert_rows_equal(
        checks.three_way_reconciliation(spark, data_dir), expected + unrated
    )


def test_roll_forward_rounds_opening_and_closing_totals_after_summing(spark, warehouse):
    def make_row(company: int, amount: object, loaded_at: datetime) -> dict:
        return line(company_code=company, real_amount=amount, loaded_at=loaded_at)

    data_dir = warehouse(
        direct_invoices=[
            make_row(1, "0.6", BEFORE),
            make_row(1, "0.6", BETWEEN),
            make_row(1, 900, AFTER),
        ],
        affiliate_invoices=[make_row(1, "0.5", BEFORE), make_row(1, "0.5", BETWEEN)],
        ledger_entries=[
            make_row(2, 1, BEFORE),
            make_row(2, 199, BETWEEN),
            make_row(4, 0, BEFORE),
        ],
        manual_entries=[make_row(3, 50, BETWEEN), make_row(5, 1, BETWEEN)],
        export_report=[
            *(make_row(company, 300, BEFORE) for company in (1, 2, 3)),
            *(
                make_row(company, amount, BETWEEN)
                for company, amount in [(1, 20), (4, 100), (5, 400)]
            ),
        ],
    )
    assert_rows_equal(
        gaps.gap_roll_forward(spark, data_dir).drop("year_month"),
        [
            (1, "carried", 299, 20, 1, 0, 0, 0, 318),
            (2, "resolved", 299, 0, 0, 0, 199, 0, 100),
            (3, "opened", 300, 0, 0, 0, 0, 50, 250),
            (5, "opened", 0, 400, 0, 0, 0, 1, 399),
        ],
    )
    with pytest.raises(ValueError, match="after the closing day"):
        gaps.gap_roll_forward(spark, data_dir, opening=date(2026, 1, 1))


def test_roll_forward_balances_every_row_and_scans_each_table_once(
    spark, odd_dir, capsys
):
    result_df = gaps.gap_roll_forward(
        spark, odd_dir, opening=date(2025, 12, 11), closing=date(2025, 12, 13)
    )
    result_df.explain()
    plan = capsys.readouterr().out
    rows = result_df.collect()
    assert (plan.count("FileScan"), plan.count("Exchange")) == (5, 2)
    assert {row.status for row in rows} >= {"opened", "carried"}
    assert all(
        row[3] + row.report_change - sum(row[5:9]) == row.closing_difference
        for row in rows
    )


def test_evidence_includes_all_lines_and_rounding_and_is_overwritten_on_rerun(
    spark, warehouse, tmp_path
):
    data_dir = warehouse(
        direct_invoices=[
            *[line(line_id=1, real_amount="1.3")] * 2,
            line(line_id=2, real_amount=9, invoice_type=4),
        ],
        affiliate_invoices=[
            line(line_id=1, real_amount=3, invoice_type=3, currency_label="")
        ],
        export_report=[
            line(line_id=1, real_amount=500),
            line(line_id=2, real_amount=900, company_code=2),
        ],
    )
    assert_rows_equal(
        gaps.anomaly_evidence(spark, data_dir, str(tmp_path)).drop(
            "company_code", "year_month"
        ),
        [
            ("direct", 1, 14040105, "USD", 2, Decimal("2.6")),
            ("direct", 2, 14040105, "USD", 1, 0),
            ("direct_rounding", None, None, None, 0, Decimal("-0.6")),
            ("affiliate", 1, 14040105, "", 1, -3),
            ("report", 1, None, None, 1, 500),
        ],
    )
    assert spark.read.csv(f"{tmp_path}/anomaly_evidence.csv", header=True).count() == 5

    empty_df = gaps.anomaly_evidence(spark, data_dir, str(tmp_path), threshold=501)
    (part_file,) = (tmp_path / "anomaly_evidence.csv").glob("part-*")
    assert (
        empty_df.isEmpty()
        and part_file.read_text() == f"{BYTE_ORDER_MARK}{','.join(empty_df.columns)}\n"
    )


def test_unreconciled_evidence_fails_audit_and_is_not_written(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        explanations, "lookup", lambda df, *_: df.filter("feed != 'ledger'")
    )
    data_dir = warehouse(
        ledger_entries=[line(real_amount=1)], export_report=[line(real_amount=500)]
    )
    with pytest.raises(AuditFailure, match="the evidence does not add up"):
        gaps.anomaly_evidence(spark, data_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())
