"""Tests for the reconciliation checks, using a dataset small enough to verify by hand."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from crossfoot.plans import checks, currencies, runs
from crossfoot.sources.schemas import TABLE_SCHEMAS, SchemaMismatchError
from tests.files import make_sheet_xml, workbook
from tests.support import (
    alias,
    to_arrow_table,
    assert_rows_equal,
    file,
    line,
    rate,
    stored_rows,
    write_warehouse,
)


def sale(company, day, net, real=None, **overrides):
    return line(
        company_code=company,
        main_date=day,
        net_amount=net,
        real_amount=real,
        **overrides,
    )


def reported(company, month, amount, usd_rate=1):
    return line(
        company_code=company, year_month=month, real_amount=amount, usd_rate=usd_rate
    )


EXAMPLE_TABLES = {
    "direct_invoices": [
        sale(1, 14040105, 100_000_000, "1000.75"),
        sale(1, 14040120, 19_500_000, "200.25", invoice_type=3),
        sale(1, 14040210, 50_000_000, 500, currency_label=" Euro "),
        sale(1, 14040211, 9_000_000, 90, sale_type=1),
        sale(1, 14031230, 7_000_000, 70),
        sale(2, 14040101, 3_000, currency_label=None),
    ],
    "affiliate_invoices": [
        sale(3, 14040103, 20_000_000, "100.5", currency_label="IraqiDinar"),
        sale(3, 14040104, 5_000_000, "100.5", currency_label="IraqiDinar", sale_type=1),
    ],
    "ledger_entries": [
        sale(1, 14040110, 2_500_000, 30),
        sale(1, 14040111, 8_000_000, 80, origin="Other"),
    ],
    "manual_entries": [
        sale(1, 14040112, 1_500_000, 10),
        sale(1, 14040231, 2_000_000, 20),
        sale(1, 14040213, 6_000_000, 60, sale_type=1),
    ],
    "dashboard_facts": [
        sale(1, 14040105, 150_000_000),
        sale(1, 14040120, 2_000_000, invoice_type=3),
        sale(2, 14040101, 10_000_000),
        sale(4, 14040101, 40_000_000),
    ],
    "export_report": [
        reported(1, 140401, 1000),
        reported(1, 140402, 620, "1.1"),
        reported(2, 140401, 2000, "0.00002"),
        reported(3, 140401, 303, "0.00076"),
        reported(4, 140401, 999),
    ],
    "companies": [
        {"company_code": code, "company_name": name}
        for code, name in enumerate(["Alpha", "Beta", "Gamma"], 1)
    ],
    "currency_aliases": [
        alias("USD", "101", is_core=True),
        alias("Euro", "102"),
        alias("IraqiDinar", "107"),
    ],
    "currency_rates": [
        rate(140401, "101", 2),
        rate(140401, "101", 1),
        rate(140402, "101", 1),
        rate(140402, "102", "1.1"),
    ],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory):
    return write_warehouse(tmp_path_factory.mktemp("worked"), **EXAMPLE_TABLES)


def test_invoice_feeds_round_half_up_and_file_feeds_half_even(spark, worked):
    assert_rows_equal(
        checks.align_company_totals(spark, worked),
        [
            (1, "Alpha", 131, None, 2, 4, 148, 11),
            (2, "Beta", 0, None, None, None, 10, 10),
            (3, "Gamma", None, 20, None, None, None, -20),
            (4, "Null", None, None, None, None, 40, 40),
        ],
    )


@pytest.mark.parametrize(
    ("options", "flagged"),
    [
        ({}, [("Alpha", 1, 11), ("Null", 4, 40)]),
        ({"threshold": 11}, [("Null", 4, 40)]),
        ({"year": 1403}, [("Null", 4, 40)]),
        ({"two_sided": True}, [("Alpha", 1, 11), ("Gamma", 3, -20), ("Null", 4, 40)]),
    ],
)
def test_net_threshold_is_strict_and_one_sided_by_default(
    spark, worked, options, flagged
):
    assert_rows_equal(checks.reconcile_net(spark, worked, **options), flagged)


def test_net_alert_truncates_file_feed_amounts(spark, worked):
    assert_rows_equal(
        runs.net_alert_run(spark, worked, year=1404, threshold=10),
        [("Alpha", 1, 12), ("Null", 4, 40)],
    )


def test_file_amounts_are_added_to_feed_before_rounding(spark, warehouse):
    ledger_csv = "origin,main_date,company_code,net_amount\nJameMali,14040101,4,400000\nJameMali,14040101,4,$ 9000000\n"
    manual_sheet = make_sheet_xml(
        [
            ["company_code", "main_date", "sale_type", "net_amount"],
            [4, 14040101, 2, 5_000_000],
        ]
    )
    share_files = [
        file("ledger/a/1.txt", ledger_csv),
        file("ledger/a/2.txt", ledger_csv),
    ]
    share_files.append(file("manual/a/1.xlsx", workbook({"Entries": manual_sheet})))
    flagged_df = checks.reconcile_net_with_files(
        spark, warehouse(**EXAMPLE_TABLES, share_files=share_files)
    )
    assert_rows_equal(flagged_df, [("Alpha", 1, 11), ("Null", 4, 34)])


def test_native_check_truncates_direct_totals_and_rounds_daily_affiliate_totals(
    spark, worked
):
    assert_rows_equal(
        checks.reconcile_native(spark, worked),
        [
            (1, 140401, 10, 30, 800, 0, 840, 1000, 160),
            (3, 140401, 0, 0, 0, 202, 202, 303, 101),
        ],
    )


def test_usd_check_uses_latest_rate_and_all_direct_sale_types(spark, worked):
    assert_rows_equal(
        checks.reconcile_usd(spark, worked, year=1404),
        [
            (1, 140401, 10.0, 30.0, 800.5, 840.5, 1000.0, 159.5),
            (1, 140402, 20.0, 0.0, 640.0, 660.0, 682.0, 22.0),
        ],
    )


def test_usd_threshold_is_exact_to_16_decimal_places(spark, warehouse):
    report = [
        reported(1, 140401, 10),
        reported(2, 140401, 10),
        reported(2, 140401, "0.0001", "0.000000000001"),
    ]
    data_dir = warehouse(
        direct_invoices=[sale(1, 14040101, 0, 0), sale(2, 14040101, 0, 0)],
        export_report=report,
    )
    assert_rows_equal(
        checks.reconcile_usd(spark, data_dir).select("company_code"), [(2,)]
    )
    joined_df = checks.reconcile_usd_company_join(spark, data_dir)
    assert_rows_equal(
        joined_df.select("company_code", "difference", "flagged"),
        [(1, 10.0, False), (2, 10.0, True)],
    )


def test_sales_total_is_gross_and_excludes_boundary_date(spark, worked):
    assert_rows_equal(
        currencies.usd_sales_total(spark, worked, after=14040105),
        [(1000.75 + 200.25, 200.25)],
    )


def test_company_only_join_key_masks_discrepancy(spark, worked):
    assert_rows_equal(
        checks.reconcile_native_company_join(spark, worked),
        [
            (1, 140401, 30, 60, 1600, 0, 1690, 1000, -690, False),
            (1, 140402, 30, 60, 1000, 0, 1090, 620, -470, False),
            (2, 140401, 0, 0, 3000, 0, 3000, 2000, -1000, False),
            (3, 140401, 0, 0, 0, 202, 202, 303, 101, True),
        ],
    )


def test_company_join_matches_brute_force_cartesian_product(spark, warehouse):
    rng = random.Random(5)
    months = [140401, 140402, 140403]
    tables = {
        "direct_invoices": [],
        "ledger_entries": [],
        "manual_entries": [],
        "affiliate_invoices": [],
    }
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for company, feed_mask in enumerate(itertools.product([False, True], repeat=4)):
        feeds = []
        for rows, has_items in zip(tables.values(), feed_mask):
            sample_fn = rng.sample if rows is tables["direct_invoices"] else rng.choices
            items = [
                (month, rng.randrange(-9, 99))
                for month in sample_fn(months, k=rng.randint(1, 3) * has_items)
            ]
            rows += [
                sale(company, month * 100 + day, 0, amount)
                for day, (month, amount) in enumerate(items, 1)
            ]
            feeds.append(items or [(None, 0)])
        for combination in itertools.product(*feeds) if any(feed_mask) else []:
            month = next(month for month, _ in combination if month)
            for i, (_, amount) in enumerate(combination):
                expected[company, month][i] += amount

    report = [reported(company, month, 0) for company in range(16) for month in months]
    joined_df = checks.reconcile_native_company_join(
        spark, warehouse(**tables, export_report=report)
    )
    assert_rows_equal(
        joined_df.select(
            "company_code",
            "year_month",
            "direct_total",
            "ledger_total",
            "manual_total",
            "affiliate_total",
        ),
        [(*key, *totals) for key, totals in expected.items()],
    )


def test_usd_company_join_handles_totals_that_overflow_decimal(spark, warehouse):
    entries = [sale(1, 14040101, 0, 0) for _ in range(400)]
    data_dir = warehouse(
        direct_invoices=[sale(1, 14040101, 0, Decimal(10**17))],
        ledger_entries=entries,
        manual_entries=entries,
        export_report=[reported(1, 140401, 0)],
        currency_aliases=[alias("USD", "101")],
        currency_rates=[rate(140401, "101", 1)],
    )
    assert_rows_equal(
        checks.reconcile_usd_company_join(spark, data_dir).select(
            "difference", "flagged"
        ),
        [(-1.6e22, False)],
    )


@pytest.mark.parametrize(
    "check",
    [checks.align_company_totals, checks.reconcile_two_sided, checks.reconcile_usd],
)
def test_results_are_independent_of_row_order_and_file_layout(
    spark, odd_dir, tmp_path, check
):
    for name in TABLE_SCHEMAS:
        rows = stored_rows(odd_dir, name)
        table_dir = tmp_path / f"{name}.parquet"
        random.Random(name).shuffle(rows)
        table_dir.mkdir()
        for part in range(5):
            pq.write_table(
                to_arrow_table(name, rows[part::5]), table_dir / f"{part}.parquet"
            )
    assert Counter(check(spark, str(tmp_path)).collect()) == Counter(
        check(spark, odd_dir).collect()
    )


def test_extra_report_rows_increase_difference_by_their_amount(spark, warehouse):
    report = [
        *EXAMPLE_TABLES["export_report"],
        reported(1, 140402, "0.0001"),
        reported(3, 140401, 50),
    ]
    flagged_df = checks.reconcile_native(
        spark, warehouse(**EXAMPLE_TABLES | {"export_report": report})
    )
    expected = [(1, 140401, 160), (1, 140402, Decimal("100.0001")), (3, 140401, 151)]
    assert_rows_equal(
        flagged_df.select("company_code", "year_month", "difference"), expected
    )


def test_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="direct_invoices"):
        checks.reconcile_net(spark, str(tmp_path))


def test_missing_column_and_changed_type_raise_schema_mismatch(spark, warehouse):
    data_dir = warehouse()
    invalid_table = to_arrow_table("ledger_entries", []).drop_columns(
        ["origin", "main_date"]
    )
    pq.write_table(
        invalid_table.append_column("main_date", pa.array([], pa.string())),
        f"{data_dir}/ledger_entries.parquet",
    )
    with pytest.raises(
        SchemaMismatchError,
        match="ledger_entries: main_date is string.*origin is missing",
    ):
        checks.reconcile_native(spark, data_dir)
