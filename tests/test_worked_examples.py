"""Test jobs against hand-calculated results for edge cases: ties, nulls, year boundaries and thresholds.

Expected values are independent of the jobs' SQL, so these tests catch bugs shared by a job and its SQL.
"""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from crossfoot.plans import (
    currencies,
    feeds,
    files,
    gaps,
    history,
    quality,
    runs,
    statistics,
)
from tests.support import LOADED_AT, alias, anomaly, assert_rows_equal, file, line, rate

MILLION = 10**6
ALIASES = [alias("USD", "101", is_core=True), alias("Euro", "102")]
# "Rial" spelled with an Arabic yeh and with the visually identical Persian yeh.
RIAL = "ر\N{ARABIC LETTER YEH}ال"
RIAL_LOOKALIKE = "ر\N{ARABIC LETTER FARSI YEH}ال"


@pytest.fixture
def run(spark, warehouse):
    return lambda job, **tables: job(
        spark, warehouse(**{"currency_aliases": ALIASES} | tables)
    )


def lines(columns: str, *rows: tuple) -> list[dict]:
    return [line(**dict(zip(columns.split(), row, strict=True))) for row in rows]


def snapshot(name: str, *records: str) -> dict:
    return file(
        f"snapshots/{name}.csv",
        "\n".join(["\ufeff,company_code,year_month,difference", *records]),
    )


def test_pivot_truncates_per_label_and_type_before_summing(run):
    invoices = lines(
        "company_code currency_label invoice_type real_amount net_amount",
        *[(1, "USD", 2, "0.9", 50)] * 2,
        (1, "USD ", 2, "0.9", 50),
        (1, None, 2, 7, "100.9"),
        (1, RIAL, 3, 7, "20.5"),
        (1, RIAL_LOOKALIKE, 3, "-3.9", 50),
        (2, "USD", 4, 9, 9),
        (None, "USD", 2, 9, 9),
    )
    result = run(
        feeds.invoice_type_pivot,
        direct_invoices=[*invoices, line(main_date=14040000, real_amount=9)],
    )
    assert_rows_equal(result, [(1, 140401, 101, 17, 84), (2, 140401, 0, 0, 0)])


def test_affiliate_daily_net_rounds_half_away_from_zero_after_aggregation(run):
    invoices = lines(
        "main_date currency_label sale_type invoice_type real_amount",
        (14040101, "USD", 1, 2, "3.4"),
        (14040101, "USD", 2, 3, "0.9"),
        (14040102, " USD", 2, 3, "0.5"),
        (14040201, "USD", 2, 4, 7),
        (14031230, "USD", 2, 2, 7),
    )
    rates = [rate(140401, "101", 9), rate(140401, "101", 2)]
    assert_rows_equal(
        run(
            feeds.affiliate_daily_net, affiliate_invoices=invoices, currency_rates=rates
        ),
        [
            (1, 14040101, "USD", 140401, "101", 3, 6.0),
            (1, 14040102, " USD", 140401, None, -1, None),
            (1, 14040201, "USD", 140402, "101", 0, None),
        ],
    )


def test_currency_totals_strip_labels_and_default_to_rial(run):
    invoices = lines(
        "currency_label real_amount",
        *[("\tUSD\u00a0", "1.25")] * 2,
        ("USD\u200c", None),
    )
    result = run(feeds.direct_currency_totals, direct_invoices=invoices)
    expected = [("USD", "101", Decimal("2.5")), ("USD\u200c", "108", None)]
    assert_rows_equal(result.select("clean_label", "currency_code", "amount"), expected)


def test_ledger_export_converts_only_empty_strings_to_null(run):
    entry = line(
        line_id=1, currency_label="", net_amount="0.0001", memo=' "a",\\\r\nb '
    )
    expected = (
        1,
        1,
        14040105,
        "JameMali",
        None,
        Decimal("0.0001"),
        None,
        None,
        ' "a",\\\r\nb ',
        LOADED_AT,
    )
    assert_rows_equal(run(files.ledger_csv_export, ledger_entries=[entry]), [expected])


def test_largest_gaps_break_ties_by_company_and_compute_share_of_flagged_total(run):
    amounts = dict.fromkeys(range(1, 12), 20) | {12: 180, 13: 10}
    result = run(
        gaps.largest_gaps,
        manual_entries=[line(company_code=company) for company in amounts],
        export_report=[
            line(company_code=company, real_amount=gap, usd_rate=1)
            for company, gap in amounts.items()
        ],
        companies=[
            {"company_code": 12, "company_name": "Big"},
            {"company_code": 1, "company_name": ""},
        ],
    )
    tied_rows = [
        (140401, company + 1, company, "Null", 20.0, 0.05) for company in range(1, 10)
    ]
    assert_rows_equal(result, [(140401, 1, 12, "Big", 180.0, 0.45), *tied_rows])


def test_offsetting_gaps_span_year_boundary_and_respect_both_thresholds(run):
    differences = {
        140411: -300,
        140412: 200,
        140501: -101,
        140502: 100,
        140504: 500,
        140505: "-399.9999",
    }
    result = run(
        gaps.offsetting_month_gaps,
        manual_entries=[line(main_date=month * 100 + 1) for month in differences],
        export_report=lines("year_month real_amount", *differences.items()),
    )
    assert_rows_equal(
        result,
        [(1, 140411, 140412, -300, 200, -100), (1, 140412, 140501, 200, -101, 99)],
    )


def test_daily_gaps_and_unmatched_lines_round_each_line_before_comparing(run):
    tables = {
        "manual_entries": lines(
            "main_date net_amount",
            *[(14040101, "2.5")] * 2,
            (14040102, 7),
            (14040199, "-0.5"),
        ),
        "dashboard_facts": lines(
            "main_date net_amount", (14040101, 3), (14040102, "6.5"), (14040103, None)
        ),
    }
    assert_rows_equal(
        run(gaps.daily_gap_drilldown, **tables),
        [(1, 14040101, 6, 3, -3, -3), (1, 14040199, -1, 0, 1, -2)],
    )
    assert_rows_equal(
        run(gaps.unmatched_lines, **tables),
        [(1, 14040101, 3, 2, 1, -3), (1, 14040199, -1, 1, 0, 1)],
    )


def test_misbooked_lines_require_exactly_two_companies(run):
    result = run(
        gaps.misbooked_companies,
        manual_entries=lines(
            "company_code net_amount", *[(1, "4.5")] * 3, (1, 7), (1, 9)
        ),
        dashboard_facts=lines(
            "company_code net_amount", *[(2, 5)] * 2, (2, 7), (3, 7), (2, 9), (None, 9)
        ),
    )
    assert_rows_equal(result, [(1, 2, 3, 19)])


def test_gap_causes_break_ties_alphabetically_and_mark_residuals_over_ten_million_unexplained(
    run,
):
    result = run(
        gaps.gap_causes,
        ledger_entries=lines(
            "company_code net_amount",
            (1, 50 * MILLION),
            (2, 90 * MILLION),
            (2, -20 * MILLION),
            (3, 50 * MILLION),
        ),
        manual_entries=lines(
            "company_code net_amount", (1, 50 * MILLION), (None, 50 * MILLION)
        ),
        dashboard_facts=lines(
            "company_code net_amount",
            (1, 150 * MILLION),
            (2, 90 * MILLION),
            (3, 10 * MILLION),
            (None, 10 * MILLION + 1),
            (4, 10 * MILLION),
        ),
    )
    assert_rows_equal(
        result,
        [
            (1, 50 * MILLION, "ledger_doubled", 0),
            (2, 20 * MILLION, "returns_ignored", 0),
            (3, -40 * MILLION, "ledger_missing", 10 * MILLION),
            (None, 1 - 40 * MILLION, "unexplained", 1 - 40 * MILLION),
        ],
    )


def test_group_gap_rollup_counts_each_company_in_a_cycle_once(run):
    parent_by_company = {1: 2, 2: 1, 3: 2, 4: 99}
    result = run(
        gaps.group_gap_rollup,
        companies=[
            {"company_code": company, "parent_code": parent}
            for company, parent in parent_by_company.items()
        ],
        dashboard_facts=lines("company_code net_amount", (1, 1), (2, 10), (99, 5)),
        manual_entries=[line(company_code=3, net_amount=100)],
    )
    assert_rows_equal(
        result, [(1, 1, 3, -89), (2, 10, 3, -89), (3, -100, 1, -100), (4, 0, 1, 0)]
    )


def test_key_profile_treats_zero_as_valid_and_null_as_missing(run):
    result = run(
        quality.source_key_profile,
        direct_invoices=lines("company_code", (0,), (0,), (1,), (None,)),
        ledger_entries=[
            line(),
            line(company_code=2, origin="Workbook"),
            line(company_code=3, main_date=14031230),
        ],
    )
    empty_feed_rows = [(feed, 0, 0, 0, 0) for feed in ("affiliate", "manual")]
    assert_rows_equal(
        result,
        [
            ("direct", 4, 1, 2, 1),
            ("ledger", 1, 0, 1, 0),
            ("all", 5, 1, 2, 1),
            *empty_feed_rows,
        ],
    )


def test_duplicate_detection_uses_signed_amounts_and_null_safe_equality(run):
    invoices = lines(
        "line_id invoice_type net_amount", (5, 3, 4), (3, 2, -4), (3, 2, -4), (6, 2, 4)
    )
    invoices += [line(line_id=7)] * 2
    assert_rows_equal(
        run(quality.duplicate_lines, direct_invoices=invoices),
        [
            ("direct", 3, 1, 14040105, -4, 3, 2, -8),
            ("direct", 7, 1, 14040105, None, 2, 1, 0),
        ],
    )


def test_overlap_counts_ledger_row_once_when_multiple_manual_entries_match(run):
    result = run(
        quality.ledger_manual_overlap,
        ledger_entries=lines(
            "origin net_amount", ("Workbook", 5), ("Workbook", 6), (None, None)
        ),
        manual_entries=lines(
            "sale_type net_amount", (1, 5), (2, 5), (2, None), (2, "6.0001")
        ),
    )
    assert_rows_equal(
        result, [("Workbook", 140401, 2, 11, 1, 5), (None, 140401, 1, 0, 1, 0)]
    )


def test_registry_violations_report_first_applicable_reason(run):
    result = run(
        quality.registry_violations,
        companies=[
            {"company_code": 1, "application_codes": [7], "account_codes": None}
        ],
        direct_invoices=lines(
            "company_code application_code net_amount",
            (1, 7, 1),
            (1, None, 2),
            (None, None, None),
        ),
        ledger_entries=[line(account_code=7, net_amount=4)] * 2
        + [line(origin="Treasury")],
    )
    assert_rows_equal(
        result,
        [
            ("direct", 1, None, "missing_code", 1, 2),
            ("direct", None, None, "unknown_company", 1, 0),
            ("ledger", 1, 7, "unregistered_code", 2, 8),
        ],
    )


def test_missing_feed_months_span_year_boundary(run):
    entries = lines(
        "main_date sale_type",
        (14031005, 1),
        (14031301, 2),
        (14040301, 2),
        (14040801, 2),
        (14041001, 2),
    )
    assert_rows_equal(
        run(quality.missing_feed_months, manual_entries=entries),
        [
            ("manual", 1, 140311, 140402, 4, False),
            ("manual", 1, 140404, 140407, 4, False),
        ]
        + [("manual", 1, 140409, 140409, 1, True)],
    )


def test_late_arrival_cutoff_is_midnight_of_the_new_year(run):
    rows = (14031230, 5, datetime(2025, 3, 20, 23, 59, 59)), (
        14031230,
        -2,
        datetime(2025, 3, 21),
    )
    assert_rows_equal(
        run(
            quality.late_arrivals,
            manual_entries=lines("main_date net_amount loaded_at", *rows),
        ),
        [
            ("manual", 140312, 140312, 1, 5, 5, False),
            ("manual", 140312, 140401, 1, -2, 3, True),
        ],
    )


def test_rates_at_exactly_half_or_twice_the_median_are_not_outliers(run):
    entries = [
        line(line_id=net, net_amount=net, real_amount=1)
        for net in (49, 50, 90, 110, 200, 201, 201, -7)
    ]
    result = run(quality.implied_rate_outliers, manual_entries=entries)
    assert_rows_equal(
        result,
        [("manual", net, 1, 140401, "101", float(net), 100.0) for net in (49, 201)],
    )


def test_return_rate_spikes_exceed_both_thresholds_with_six_month_lookback(run):
    cases = {
        1: (14030701, 10, 21),
        2: (14030701, 5, 20),
        3: (14030701, 15, 30),
        4: (14030601, 0, 90),
    }
    entries = [
        line(company_code=company, main_date=day, net_amount=amount)
        for company, (prior_date, prior_returns, current_returns) in cases.items()
        for day, amount in [
            (prior_date, 100),
            (prior_date, -prior_returns),
            (14040101, 100),
            (14040101, -current_returns),
        ]
    ]
    assert_rows_equal(
        run(quality.return_rate_spikes, manual_entries=entries),
        [(1, 140401, 100, 21, 0.21, 0.1)],
    )


def test_gross_sales_use_only_core_labels_and_pivot_nets_all_mapped_labels(run):
    invoices = lines(
        "currency_label invoice_type real_amount",
        ("USD", 3, 5),
        (" USD", 2, 7),
        ("Euro", 2, 1),
    )
    tables = {
        "direct_invoices": invoices,
        "currency_rates": [rate(140401, "101", 2), rate(140401, "102", "0.5")],
    }
    sales_df = run(currencies.rated_export_sales, **tables)
    assert_rows_equal(
        sales_df.select("currency_name", "usd_amount"), [("name 101", 10.0)]
    )
    assert_rows_equal(
        run(currencies.direct_usd_pivot, **tables), [(1, 140401, 14.5, 10.0, 4.5)]
    )


def test_file_feeds_use_latest_rate_for_exact_label_match(run):
    entries = lines(
        "line_id currency_label real_amount net_amount",
        (1, "USD", -3, 500_000),
        (2, "USD ", 3, None),
    )
    rates = [rate(140401, "101", 9), rate(140401, "101", 2)]
    assert_rows_equal(
        run(currencies.file_feeds_in_usd, ledger_entries=entries, currency_rates=rates),
        [
            ("ledger", 1, 1, 140401, "101", -3, 2, -6.0, 0.5),
            ("ledger", 2, 1, 140401, None, 3, None, None, None),
        ],
    )


def test_rollup_counts_distinct_companies_in_each_subtotal(run):
    entries = lines(
        "company_code main_date real_amount",
        (1, 14031201, 1),
        (None, 14040101, 10),
        (65, 14040101, 0),
    )
    result = run(
        currencies.usd_rollup,
        manual_entries=entries,
        direct_invoices=[
            line(invoice_type=3, real_amount=100),
            line(company_code=2, real_amount=None),
        ],
        currency_rates=[rate(140312, "101", 1), rate(140401, "101", 2)],
    ).collect()
    assert len(result) == 26
    assert_rows_equal(
        [(row.sale_year, *row[4:]) for row in result if row[1:4] == (None, None, None)],
        [(1403, 1.0, 1, 1), (1404, -180.0, 3, 2), (None, -179.0, 4, 2)],
    )


def test_rates_are_forward_filled_over_gaps_and_nulls_but_not_backfilled(run):
    rates = [
        rate(140312, "101", 2),
        rate(140401, "101", 5),
        rate(140401, "101", None),
        rate(140403, "101", 3),
    ]
    entries = lines(
        "main_date real_amount", (14031101, 1), *[(14040201, 10)] * 2, (14040301, 100)
    )
    assert_rows_equal(
        run(
            currencies.usd_with_carried_rates,
            manual_entries=entries,
            currency_rates=rates,
        ),
        [
            (1, 140311, 0.0, 1, 0, 1),
            (1, 140402, 40.0, 2, 2, 0),
            (1, 140403, 300.0, 1, 0, 0),
        ],
    )


def test_growth_covers_only_months_with_a_rate_in_both_years(run):
    rates = [
        rate(month, "101", usd_rate)
        for month, usd_rate in {
            140309: 2,
            140409: 3,
            140401: 7,
            140310: 7,
            140410: 7,
        }.items()
    ]
    entries = lines(
        "main_date real_amount",
        (14030901, 10),
        (14040930, 100),
        (14040101, 1),
        (14041001, 1),
    )
    result = run(
        currencies.constant_currency_growth,
        manual_entries=entries,
        currency_rates=rates,
    )
    assert_rows_equal(result, [(1, 20.0, 300.0, 200.0)])


def test_unconverted_lines_report_first_missing_field(run):
    entries = [
        *lines("currency_label net_amount", (None, 1), ("Euro", 2), ("USD", None)),
        line(real_amount=1),
    ]
    result = run(
        currencies.missing_rate_exposure,
        manual_entries=entries,
        currency_rates=[rate(140401, "101", 0)],
    )
    reasons = [
        (None, "no_code", 1, 1, 1),
        ("102", "no_rate", 1, 1, 2),
        ("101", "no_amount", 1, 1, 0),
    ]
    assert_rows_equal(result, [("manual", 140401, *reason) for reason in reasons])


def test_rate_table_keeps_latest_rate_even_if_null_and_flags_only_differing_rates_as_conflicts(
    run,
):
    rate_entries = [
        (140401, "101", 1),
        (140401, "101", None),
        (140402, "101", 1),
        (140402, "101", 0),
        (140401, "999", 1),
    ]
    assert_rows_equal(
        run(
            currencies.rate_table,
            currency_rates=[rate(*entry) for entry in rate_entries],
        ),
        [
            (140401, "101", "name 101", None, 2, False),
            (140402, "101", "name 101", 0, 2, True),
        ],
    )


def test_reported_rate_is_stale_only_if_it_matches_an_earlier_official_rate(run):
    rates = [
        rate(140311, "101", 2),
        rate(140312, "102", 2),
        rate(140401, "101", 3),
        rate(140402, "101", 4),
    ]
    report = lines("line_id usd_rate", (1, None), (2, 2), (2, 2), (3, 3), (4, 4))
    result = run(
        currencies.report_rate_audit, export_report=report, currency_rates=rates
    )
    expected = [(1, "missing", None), (2, "stale", 140312), (4, "unknown", None)]
    assert_rows_equal(result.select("line_id", "status", "rate_month"), expected)


def test_label_coverage_distinguishes_null_from_empty_and_whitespace_from_case_mismatches(
    run,
):
    padded_label = "\N{NO-BREAK SPACE}USD"
    entries = lines(
        "currency_label company_code",
        (None, 1),
        ("", None),
        (padded_label, 1),
        (padded_label, 1),
        ("usd", 1),
    )
    labels = [
        (None, None, None, 1, 1),
        ("", None, None, 1, 0),
        (padded_label, None, "101", 2, 1),
        ("usd", None, None, 1, 1),
    ]
    result = run(currencies.currency_label_coverage, manual_entries=entries)
    assert_rows_equal(result, [("manual", *label) for label in labels])


def test_snapshots_are_selected_by_filename_and_compared_by_max_difference(run):
    snapshot_files = [
        snapshot(
            "a/anomalies_14040903", "0,1,140401,200", "1,1,140401,300", "2,,140401,"
        ),
        snapshot("b/anomalies_14040903", "0,3,140401,900", "1,4,140401,500"),
        snapshot(
            "a/anomalies_14040902",
            "0,1,140401,300",
            "1,,140401,",
            "2,2,140401,700",
            "3,4,140401,501",
        ),
        snapshot("a/anomalies_14040901", "0,9,140401,300"),
        snapshot("a/anomalies_114040904"),
    ]
    catalog_df = run(history.snapshot_catalog, share_files=snapshot_files).select(
        "run_date", "recency"
    )
    assert_rows_equal(
        catalog_df,
        [(14040903, 1), (14040903, 1), (14040902, 2), (14040901, 3), (None, None)],
    )
    records_df = run(history.scan_latest_snapshots, share_files=snapshot_files).select(
        "snapshot", "run_date"
    )
    assert_rows_equal(
        records_df, [("newest", 14040903)] * 5 + [("previous", 14040902)] * 4
    )
    assert_rows_equal(
        run(history.snapshot_changes, share_files=snapshot_files).drop("year_month"),
        [
            (1, 300, 300, "unchanged"),
            (None, None, None, "unchanged"),
            (2, 700, None, "resolved"),
        ]
        + [(3, None, 900, "new"), (4, 501, 500, "changed")],
    )


HISTORY = [
    anomaly(14031230, 1, 200),
    anomaly(14031230, 1, 900),
    anomaly(14040105, 1, 300),
    anomaly(14040106, None),
    anomaly(14040107, 1, None),
    anomaly(14040107, 2, 400),
    anomaly(14040930, 2, 400),
]


def test_episodes_span_days_without_runs_and_end_when_a_run_omits_the_company_month(
    run,
):
    assert_rows_equal(
        run(history.anomaly_episodes, anomaly_history=HISTORY),
        [
            (1, 140401, 1, 14031230, 14040105, 2, 900, 14040106),
            (1, 140401, 2, 14040107, 14040107, 1, None, 14040930),
            (2, 140401, 1, 14040107, 14040930, 2, 400, None),
        ],
    )


def test_trend_skips_runs_that_have_only_incomplete_rows(run):
    assert_rows_equal(
        run(history.anomaly_run_trend, anomaly_history=HISTORY),
        [
            (14031230, 1, 1, 0, 900),
            (14040105, 1, 0, 0, 300),
            (14040107, 2, 1, 0, 400),
            (14040930, 1, 0, 1, 400),
        ],
    )


def test_snapshots_are_written_for_every_run_and_for_today(run):
    result = run(history.write_snapshots, anomaly_history=[*HISTORY[:4], anomaly(None)])
    assert_rows_equal(
        result,
        [
            (14031230, 2, 1, 1_100),
            (14040105, 1, 1, 300),
            (14040106, 1, 0, 500),
            (14041001, 0, 0, 0),
        ],
    )


def test_current_anomalies_include_only_the_latest_run(run):
    assert_rows_equal(
        run(runs.current_anomalies, anomaly_history=HISTORY).select(
            "company_code", "difference"
        ),
        [(2, 400)],
    )
    assert run(
        runs.current_anomalies, anomaly_history=[*HISTORY, anomaly(14041001)]
    ).isEmpty()


def test_history_integrity_validates_only_complete_rows_using_exact_comparisons(run):
    rows = [
        anomaly(1, 1, 100),
        anomaly(1, 2, "100.0001"),
        anomaly(1, 3, source_total="0.0001"),
    ]
    rows += [anomaly(1, None, 5)] * 2
    assert_rows_equal(
        run(history.history_integrity, anomaly_history=rows), [(1, 5, 1, 2, 1, 1, 1)]
    )


def test_staleness_counts_calendar_days_since_the_last_refresh(run):
    morning = datetime(2025, 12, 20, 6)
    night = datetime(2025, 12, 20, 23, 59)
    midnight = datetime(2025, 12, 22)
    refresh_log = [
        {"last_run": timestamp} for timestamp in (midnight, night, None, morning)
    ]
    assert_rows_equal(
        run(
            history.refresh_staleness, refresh_log=refresh_log, anomaly_history=HISTORY
        ),
        [
            (date(2025, 12, 20), 14040929, night, 0, 0),
            (date(2025, 12, 21), 14040930, night, -1, 1),
            (date(2025, 12, 22), 14041001, midnight, 0, 0),
        ],
    )


def test_rate_trend_extrapolates_monthly_doubling_to_next_month(run):
    sales = ("USD", 14021201, 8, 1), (" USD", 14030101, 32, 2), ("Euro", 14030101, 5, 1)
    invoices = lines("currency_label main_date net_amount real_amount", *sales)
    expected = ("101", 2, -8 * math.log(2), math.log(2), 2.0**25)
    assert_rows_equal(
        run(statistics.rial_rate_trend, direct_invoices=invoices), [expected]
    )
