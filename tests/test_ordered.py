"""Tests for order-dependent operations on groups that span many tasks."""

import itertools
import random
import statistics
from collections import defaultdict
from decimal import Decimal

from crossfoot.folders import materialise
from crossfoot.operators.ordered import (
    compute_exact_medians,
    running_total,
    slice_by_line_id,
)
from crossfoot.plans import gaps, gaps_sql
from crossfoot.plans.statistics import audit_sample
from tests.support import assert_rows_equal, line, run_duckdb_query


def test_medians_are_exact_for_any_group_size(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.lognormvariate(0, 3) for _ in range(size)]
        for size in (1, 2, 3, 4, 333, 334, 30_000)
    }
    groups[None] = [1.0] * 5_000 + [9.0] * 5_000
    rows = [(key, value) for key, values in groups.items() for value in values]
    rng.shuffle(rows)
    medians_df = compute_exact_medians(
        spark.createDataFrame(rows, "key int, value double"), ["key"], "value"
    )
    assert_rows_equal(
        medians_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


def test_running_total_uses_balanced_slices_for_skewed_ids(spark):
    rng = random.Random(2)
    ids = {*range(2_000), *(rng.randrange(-(2**63), 2**63) for _ in range(2_000))}
    rows = sorted((rng.choice("ab"), line_id, rng.randrange(100)) for line_id in ids)
    sliced_df = slice_by_line_id(
        spark.createDataFrame(rows, "feed string, line_id bigint, weight bigint")
    )
    assert (
        max(row["count"] for row in sliced_df.groupBy("slice").count().collect())
        < len(rows) / 8
    )

    totals = list(itertools.accumulate(weight for _, _, weight in rows))
    assert_rows_equal(
        running_total(sliced_df, "weight").select(
            "line_id", "running_total", "grand_total"
        ),
        [(line_id, total, totals[-1]) for (_, line_id, _), total in zip(rows, totals)],
    )


def test_audit_sample_interval_includes_upper_bound(spark, warehouse):
    entries = [
        line(line_id=i, net_amount=amount) for i, amount in enumerate([1, 1, -5, 1])
    ]
    sample_df = audit_sample(spark, warehouse(ledger_entries=entries), points=4)
    assert_rows_equal(
        sample_df.select("line_id", "net_amount", "hits"), [(0, 1, 1), (2, -5, 3)]
    )


def test_multi_pass_matching_with_single_company_and_amount(spark, warehouse):
    rng = random.Random(3)
    days = [
        14041226,
        14041227,
        14041228,
        14041229,
        14050101,
        14050102,
        14050103,
        14050104,
    ]

    def make_lines(count: int, weights: list[int]) -> list[dict]:
        return [
            line(main_date=day, net_amount=5)
            for day in rng.choices(days, weights, k=count)
        ]

    data_dir = warehouse(
        direct_invoices=make_lines(1_500, [1, 1, 1, 30, 1, 1, 1, 0]),
        ledger_entries=make_lines(700, [0, 1, 1, 9, 1, 0, 0, 0]),
        dashboard_facts=make_lines(2_000, [1] * 8),
    )
    expected = run_duckdb_query(data_dir, gaps_sql.MULTI_PASS_MATCHING)
    assert set(expected["day_offset"].to_pylist()) == {None, *range(-3, 4)}
    assert_rows_equal(gaps.multi_pass_matching(spark, data_dir), expected)


def test_subset_search_closes_all_gaps_solvable_with_one_or_two_lines(spark, warehouse):
    rng = random.Random(9)
    amounts = {
        company: [
            Decimal(rng.randrange(-2_000, 9_000)) / 10
            for _ in range(rng.randint(1, 14))
        ]
        for company in range(200)
    }
    targets = {
        company: Decimal(rng.randrange(1_010, 9_000)) / 10 for company in amounts
    }
    amounts |= {
        -1: [900, 500, 200, 30, 7, 1_000_000],
        -2: [300, 300, 300],
        -3: [300],
        -4: [5_000],
    }
    targets |= {-1: 1_637, -2: 600, -3: 600, -4: 101}
    entries = [
        line(company_code=company, real_amount=amount)
        for company in amounts
        for amount in amounts[company]
    ]
    report = [
        line(company_code=company, real_amount=sum(amounts[company]) + gap)
        for company, gap in targets.items()
    ]

    subsets_by_company = defaultdict(list)
    for row in gaps.gap_line_subsets(
        spark, warehouse(ledger_entries=entries, export_report=report)
    ).collect():
        subsets_by_company[row.company_code].append(row)

    assert subsets_by_company.keys() == targets.keys()
    entries_by_id = {
        entry["line_id"]: (entry["company_code"], entry["real_amount"])
        for entry in entries
    }
    for company, rows in subsets_by_company.items():
        best = rows[0]
        selected = {row.line_id: row.amount for row in rows if row.line_id is not None}
        for row in rows[: len(selected)]:
            assert entries_by_id[row.line_id] == (
                company,
                -row.amount if row.fault == "left_out" else row.amount,
            )
        assert (best.set_size, best.residual) == (
            len(selected),
            targets[company] - sum(selected.values()),
        )
        assert best.closes_gap == (abs(best.residual) <= 2)
        candidate_amounts = amounts[company] + [
            -amount for amount in amounts[company] if amount < 0
        ]
        solution_sizes = [
            size
            for size in (1, 2)
            for subset in itertools.combinations(candidate_amounts, size)
            if abs(sum(subset) - targets[company]) <= 2
        ]
        if solution_sizes:
            assert best.closes_gap and best.set_size == min(solution_sizes)
    outcomes = [
        (
            subsets_by_company[company][0].set_size,
            subsets_by_company[company][0].closes_gap,
        )
        for company in (-1, -2, -3, -4)
    ]
    assert outcomes == [(5, True), (2, True), (1, False), (0, False)]


def test_subset_search_seeds_from_any_line_and_marks_only_infeasible_gaps_impossible(
    spark, warehouse
):
    rng = random.Random(4)
    amounts = {
        company: rng.sample(range(-100, 900, 7), rng.randint(1, 6))
        for company in range(150)
    }
    amounts[-1] = [900, 800, 700, 410, 330, 260]
    entries = [
        line(company_code=company, real_amount=amount)
        for company in amounts
        for amount in amounts[company]
    ]
    report = [
        line(company_code=company, real_amount=sum(amounts[company]) + 1_000)
        for company in amounts
    ]
    rows = gaps.gap_line_subsets(
        spark, warehouse(ledger_entries=entries, export_report=report)
    ).collect()

    assert sorted(row.amount for row in rows if row.company_code == -1) == [
        260,
        330,
        410,
    ]
    assert {row.outcome for row in rows} == {"closed", "impossible", "not_found"}
    for company in {row.company_code for row in rows if row.outcome == "impossible"}:
        subsets = itertools.product(
            *({0, amount, abs(amount)} for amount in amounts[company])
        )
        assert not any(
            abs(sum(subset) - 1_000) <= 2 and sum(map(bool, subset)) <= 5
            for subset in subsets
        )


def test_subset_search_materialises_one_subset_per_line_for_large_gap(
    spark, warehouse, monkeypatch
):
    materialised_dfs = []

    def materialise_spy(df):
        materialised_dfs.append(materialise(df))
        return materialised_dfs[-1]

    monkeypatch.setattr("crossfoot.operators.subsets.materialise", materialise_spy)
    amounts = [10 * 3**power for power in range(8)]
    entries = [line(real_amount=amount) for amount in amounts]
    report = [line(real_amount=10**12)]
    rows = gaps.gap_line_subsets(
        spark, warehouse(ledger_entries=entries, export_report=report)
    ).collect()

    assert sorted(row.amount for row in rows) == amounts[-5:]
    assert sum(df.count() for df in materialised_dfs) <= 1 + 2 * len(amounts)
