"""Approximate aggregates, sampling and models for setting thresholds and prioritising reviews."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.models import (
    currencies,
    forecast,
    limits,
    persistence,
    segments,
    unusual,
)
from crossfoot.operators import estimates
from crossfoot.operators.lines import export_lines, export_rows
from crossfoot.plans.defaults import FIRST_MONTH, LAST_MONTH, YEAR
from crossfoot.sources.feeds import DIRECT, FEEDS
from crossfoot.sources.tables import Tables


def approx_active_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of exporting companies per feed, monthly and year to date."""
    return estimates.estimate_active_companies(
        export_lines(Tables(spark, data_dir).rows(*FEEDS))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles per feed and month to help detect unit changes."""
    return estimates.estimate_amount_quantiles(
        export_lines(Tables(spark, data_dir).rows(*FEEDS))
    )


def approx_heavy_companies(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find heavy hitters: companies that account for approximately ``share`` or more of a feed's rows."""
    return estimates.find_heavy_hitters(Tables(spark, data_dir).rows(*FEEDS), share)


def audit_sample(
    spark: SparkSession, data_dir: str, *, year: int = YEAR, points: int = 1_000
) -> DataFrame:
    """Draw a deterministic monetary unit sample for auditors, weighting each line by its amount."""
    return estimates.monetary_unit_sample(
        export_lines(Tables(spark, data_dir).rows(*FEEDS), year), points
    )


def clipped_daily_limits(
    spark: SparkSession, data_dir: str, *, min_days: int = 12, deviations: float = 3.0
) -> DataFrame:
    """Compute each company's daily export alert limit from its history, removing outliers by sigma clipping."""
    return limits.compute_daily_limits(
        export_lines(Tables(spark, data_dir).rows(*FEEDS)), min_days, deviations
    )


def forecast_monthly_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: int = FIRST_MONTH,
    last_month: int = 140406,
    horizon: int = 3,
) -> DataFrame:
    """Forecast each company's USD exports for the months after ``last_month``, alongside the reported actuals."""
    return forecast.forecast(
        Tables(spark, data_dir).read("export_report"), first_month, last_month, horizon
    )


def infer_currency(
    spark: SparkSession, data_dir: str, *, trained_before: int = 14040700
) -> DataFrame:
    """Predict the currency of direct lines from their amounts and company rather than their currency label."""
    tables = Tables(spark, data_dir)
    return currencies.infer_currencies(
        currencies.get_priced_lines(tables.rows(DIRECT), tables.aliases), trained_before
    )


def rial_rate_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: int = FIRST_MONTH,
    last_month: int = LAST_MONTH,
) -> DataFrame:
    """Fit each currency's rial exchange rate trend and predict next month's rate before it is published."""
    tables = Tables(spark, data_dir)
    lines = currencies.get_priced_lines(tables.rows(DIRECT), tables.aliases)
    return currencies.fit_rate_trends(lines, first_month, last_month)


def anomaly_persistence(
    spark: SparkSession, data_dir: str, *, scored_from: int = 14040901, horizon: int = 7
) -> DataFrame:
    """Score the probability that an anomaly is still open ``horizon`` runs later, to prioritise persistent ones."""
    return persistence.score_persistence(
        Tables(spark, data_dir).history, scored_from, horizon
    )


def company_segments(
    spark: SparkSession, data_dir: str, *, min_rows: int = 10, count: int = 5
) -> DataFrame:
    """Cluster companies by size and booking behaviour into ``count`` segments that can share thresholds."""
    features = segments.build_company_features(
        export_rows(Tables(spark, data_dir).rows(DIRECT)), min_rows
    )
    return segments.segment(features, count)


def unusual_line_scores(
    spark: SparkSession, data_dir: str, *, min_score: float = 5.0
) -> DataFrame:
    """Rank every export line for review by how far it deviates from its company's typical lines."""
    tables = Tables(spark, data_dir)
    scored = unusual.score_lines(export_lines(tables.rows(*FEEDS)), tables.aliases)
    return unusual.build_review_queue(scored, min_score)
