"""Tests that evaluate the models on held-out rows and check for data leakage."""

import random
from collections import defaultdict

import numpy as np
import pytest

from crossfoot.models.segments import FEATURES
from crossfoot.plans import statistics
from crossfoot.plans.shared_sql import STRIPPED_LABEL
from tests.support import (
    alias,
    anomaly,
    assert_rows_equal,
    line,
    run_duckdb_query,
    stored_rows,
)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_forecast_covers_every_company_with_history(spark, data_dir):
    actuals_sql = """
        WITH wanted AS (
            SELECT DISTINCT company_code, unnest([140407, 140408, 140409]) AS year_month FROM export_report r
            WHERE company_code IS NOT NULL AND r.year_month BETWEEN 140201 AND 140406
                AND r.year_month % 100 BETWEEN 1 AND 12
        )
        SELECT company_code, year_month, CAST(coalesce(sum(real_amount * usd_rate), 0) AS DOUBLE)
        FROM wanted LEFT JOIN export_report USING (company_code, year_month) GROUP BY ALL
    """
    result = statistics.forecast_monthly_exports(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("forecast_usd"), run_duckdb_query(data_dir, actuals_sql)
    )
    assert np.isfinite(result["forecast_usd"].to_numpy()).all()


def test_forecast_beats_naive_baseline_without_future_leakage(
    spark, medium_dir, warehouse
):
    report = stored_rows(medium_dir, "export_report")
    last_month_usd = defaultdict(float)
    for row in report:
        if row["year_month"] == 140406:
            last_month_usd[row["company_code"]] += float(
                (row["real_amount"] or 0) * (row["usd_rate"] or 0)
            )
    result_df = statistics.forecast_monthly_exports(spark, medium_dir)
    rows = result_df.collect()
    total_abs_error = sum(abs(row.forecast_usd - row.actual_usd) for row in rows)
    assert total_abs_error <= 0.95 * sum(
        abs(last_month_usd[row.company_code] - row.actual_usd) for row in rows
    )

    train_dir = warehouse(
        export_report=[row for row in report if (row["year_month"] or 0) <= 140406]
    )
    assert_rows_equal(
        statistics.forecast_monthly_exports(spark, train_dir).drop("actual_usd"),
        result_df.drop("actual_usd"),
    )


def test_currency_is_predicted_for_every_line_outside_training_set(spark, data_dir):
    training_sql = f"""
        SELECT DISTINCT line_id, company_code, currency_code
        FROM (SELECT * REPLACE ({STRIPPED_LABEL} AS currency_label) FROM direct_invoices)
        LEFT JOIN currency_aliases USING (currency_label)
        WHERE sale_type = 2 AND main_date IS NOT NULL AND net_amount > 0 AND real_amount > 0
            AND (currency_code IS NOT NULL AND main_date < 14040700)
    """
    result = statistics.infer_currency(spark, data_dir).toArrow()
    assert_rows_equal(
        result.drop_columns("predicted_code"),
        run_duckdb_query(data_dir, f"{training_sql} = FALSE"),
    )
    assert set(result["predicted_code"].to_pylist()) <= set(
        run_duckdb_query(data_dir, training_sql)["currency_code"].to_pylist()
    )


def test_currency_inference_is_accurate_without_label_leakage(
    spark, medium_dir, warehouse
):
    result = statistics.infer_currency(spark, medium_dir).toArrow()
    is_correct = [
        row["predicted_code"] == row["known_code"]
        for row in result.to_pylist()
        if row["known_code"]
    ]
    assert len(is_correct) >= 1_000 and np.mean(is_correct) >= 0.9

    masked_invoices = [
        row | {"currency_label": None} if (row["main_date"] or 0) >= 14040700 else row
        for row in stored_rows(medium_dir, "direct_invoices")
    ]
    masked_dir = warehouse(
        direct_invoices=masked_invoices,
        currency_aliases=stored_rows(medium_dir, "currency_aliases"),
    )
    assert_rows_equal(
        statistics.infer_currency(spark, masked_dir).drop("known_code"),
        result.drop_columns("known_code"),
    )


def test_persistence_label_uses_seven_run_horizon(spark, data_dir):
    rows = stored_rows(data_dir, "anomaly_history")
    observations = {
        (row["company_code"], row["year_month"], row["run_date"]) for row in rows
    }
    observations = {
        observation for observation in observations if None not in observation
    }
    runs = sorted({run for _, _, run in observations})
    label_runs = dict(zip(runs, runs[7:]))
    expected = [
        (
            *key,
            run,
            (*key, label_runs[run]) in observations if run in label_runs else None,
        )
        for *key, run in observations
        if run >= 14040901
    ]
    result = statistics.anomaly_persistence(spark, data_dir).toArrow()
    assert_rows_equal(result.drop_columns("score"), expected)
    assert all(0 <= score <= 1 for score in result["score"].to_pylist())


def test_persistent_anomalies_score_higher_without_future_leakage(
    spark, medium_dir, warehouse
):
    result_df = statistics.anomaly_persistence(spark, medium_dir)
    rows = result_df.collect()
    open_scores, resolved_scores = (
        np.array([row.score for row in rows if row.still_open is label])
        for label in (True, False)
    )
    assert (np.sign(open_scores[:, None] - resolved_scores).mean() + 1) / 2 >= 0.65

    as_of_rows = [
        row
        for row in stored_rows(medium_dir, "anomaly_history")
        if (row["run_date"] or 0) <= 14040901
    ]
    as_of_df = statistics.anomaly_persistence(
        spark, warehouse(anomaly_history=as_of_rows)
    )
    assert_rows_equal(
        as_of_df.drop("still_open"),
        result_df.where("run_date = 14040901").drop("still_open"),
    )


def test_persistence_with_single_class_returns_smoothed_base_rate(spark, warehouse):
    data_dir = warehouse(anomaly_history=[anomaly(run) for run in range(1, 6)])
    scored_df = statistics.anomaly_persistence(
        spark, data_dir, scored_from=5, horizon=1
    )
    assert_rows_equal(scored_df, [(1, 140401, 5, None, 0.8)])


def test_segment_features(spark, data_dir):
    features_sql = """
        SELECT company_code, ln(count(*)), count(*) FILTER (invoice_type = 3) / count(*),
            count(*) FILTER (currency_label IS NULL OR net_amount IS NULL OR real_amount IS NULL) / count(*),
            count(DISTINCT currency_label)
        FROM direct_invoices WHERE sale_type = 2 AND company_code IS NOT NULL GROUP BY 1 HAVING count(*) >= 10
    """
    assert_rows_equal(
        statistics.company_segments(spark, data_dir).drop("segment"),
        run_duckdb_query(data_dir, features_sql),
    )


def test_segments_are_compact(spark, medium_dir):
    result = statistics.company_segments(spark, medium_dir).toArrow().to_pandas()
    points = (
        (result[FEATURES] - result[FEATURES].mean()) / result[FEATURES].std()
    ).to_numpy()
    segments = result["segment"].to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert (
        squared_distances[np.arange(len(points)), segments].sum()
        <= 0.6 * (points**2).sum()
    )


def test_handles_fewer_distinct_feature_vectors_than_segments(spark, warehouse):
    invoices = [
        line(company_code=company)
        for company, count in enumerate([10, 10, 30, 90])
        for _ in range(count)
    ]
    result_df = statistics.company_segments(
        spark, warehouse(direct_invoices=invoices)
    ).orderBy("company_code")
    segments = [row.segment for row in result_df.collect()]
    assert segments[0] == segments[1] and len(set(segments)) == 3


def test_daily_limits_exclude_outliers_masked_by_larger_outlier(spark, warehouse):
    amounts_in_millions = [10] * 28 + [100, 100_000]
    entries = [
        line(main_date=14040101 + day, net_amount=amount * 10**6)
        for day, amount in enumerate(amounts_in_millions)
    ]
    limits_df = statistics.clipped_daily_limits(
        spark, warehouse(ledger_entries=entries)
    )
    assert_rows_equal(limits_df, [(1, 30, 28, 10.0, 0.0, 10.0)])


def test_injected_outliers_rank_highest_within_company(spark, warehouse):
    rng = random.Random(10)

    def make_sale(company: int, usd_amount: int, **overrides) -> dict:
        return (
            line(
                company_code=company,
                net_amount=usd_amount * 500_000,
                real_amount=usd_amount,
            )
            | overrides
        )

    inliers = [
        make_sale(company, rng.randint(scale, 2 * scale))
        for company, scale in [(1, 100), (2, 10**6)] * 300
    ]
    outliers = {
        "amount": make_sale(1, 10**6),
        "currency": make_sale(1, 150, currency_label="Euro"),
        "rate": make_sale(1, 150, real_amount=1_500),
    }
    incomplete = [
        make_sale(None, 0),
        make_sale(1, 150, net_amount=None),
        make_sale(1, 150, main_date=None, real_amount=0),
    ]
    data_dir = warehouse(
        direct_invoices=[*inliers, *outliers.values(), outliers["rate"], *incomplete],
        currency_aliases=[alias("USD", "101"), alias("Euro", "102")],
    )
    scored_df = statistics.unusual_line_scores(spark, data_dir)
    assert scored_df.count() == len(inliers) + len(outliers) + len(incomplete)
    flagged_df = scored_df.where("is_unusual").selectExpr(
        "main_reason", "line_id", "review_rank <= 3"
    )
    assert_rows_equal(
        flagged_df, [(reason, row["line_id"], True) for reason, row in outliers.items()]
    )


def test_large_company_has_all_outliers_flagged_and_all_lines_ranked(spark, warehouse):
    companies = [1] * 2_000 + [None, *range(2, 51)] * 20
    inliers = [
        line(company_code=company, net_amount=500, real_amount=1)
        for company in companies
    ]
    outliers = [line(net_amount=500, real_amount=10) for _ in range(100)]
    data_dir = warehouse(
        direct_invoices=inliers + outliers, currency_aliases=[alias("USD", "101")]
    )
    scored_rows = statistics.unusual_line_scores(spark, data_dir).collect()
    assert {row.line_id for row in scored_rows if row.is_unusual} == {
        outlier["line_id"] for outlier in outliers
    }
    for company in (None, 1, 2):
        rows = sorted(
            (row for row in scored_rows if row.company_code == company),
            key=lambda row: (-row.score, row.line_id),
        )
        assert [row.review_rank for row in rows] == list(range(1, len(rows) + 1))


def test_duplicate_lines_do_not_affect_inferred_currency(spark, warehouse):
    usd_line_1, usd_line_2, euro_line, unlabelled_line = (
        line(currency_label=label, net_amount=500, real_amount=1)
        for label in ("USD", "USD", "Euro", None)
    )
    aliases = [alias("USD", "101"), alias("Euro", "102")]
    data_dir = warehouse(
        direct_invoices=[usd_line_1, usd_line_2, *[euro_line] * 3, unlabelled_line],
        currency_aliases=aliases,
    )
    assert_rows_equal(
        statistics.infer_currency(spark, data_dir).select("predicted_code"), [("101",)]
    )
