"""Exact breakdowns of monthly anomalies, by row arrival date and by contributing line."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, isnotnull, lit, when

from crossfoot.folders import materialise
from crossfoot.functions.amounts import TOTAL_TYPE, total
from crossfoot.operators import monthly
from crossfoot.operators.audits import reconcile_totals, require_reconciled
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import signed_amount
from crossfoot.operators.monthly import NATIVE_FEEDS, COMPANY_MONTH_KEY
from crossfoot.operators.net import exceeds_threshold
from crossfoot.sources.feeds import AFFILIATE, DIRECT, FEEDS, REPORT, is_feed

_OPENING, _CLOSING = 0, 1
# Feeds whose subtotals are truncated or rounded.
_ROUNDED = (DIRECT, AFFILIATE)


def roll_forward_anomalies(
    rows: DataFrame, opening: date, closing: date, year: int, threshold: float
) -> DataFrame:
    """Roll each anomaly's difference forward from the end of the ``opening`` day to the end of the ``closing`` day.

    Each company-month flagged in either snapshot gets its ``status``, both differences and the change in each table's
    total. Totals are rounded within each snapshot, so the opening difference and the changes reconcile exactly to the
    closing difference. The tables are scanned once for both snapshots.
    """
    if opening > closing:
        raise ValueError(
            f"the opening day {opening} is after the closing day {closing}"
        )

    def sum_as_of(snapshot: int, column: str) -> Column:
        return total(when(col("run_date") == snapshot, col(column)))

    def compute_change(column: str) -> Column:
        return (sum_as_of(_CLOSING, column) - sum_as_of(_OPENING, column)).cast(
            TOTAL_TYPE
        )

    is_flagged = monthly.is_comparable() & exceeds_threshold(threshold)
    flagged_at_open, flagged_at_close = (
        bool_or(is_flagged & (col("run_date") == snapshot))
        for snapshot in (_OPENING, _CLOSING)
    )
    snapshots = monthly.compute_point_in_time_totals(
        rows, {_OPENING: opening, _CLOSING: closing}, year
    )
    roll_forward = snapshots.groupBy(COMPANY_MONTH_KEY).agg(
        when(flagged_at_open & flagged_at_close, "carried")
        .when(flagged_at_open, "resolved")
        .when(flagged_at_close, "opened")
        .alias("status"),
        sum_as_of(_OPENING, "difference").alias("opening_difference"),
        compute_change("target_total").alias("report_change"),
        *(compute_change(f"{feed}_total").alias(f"{feed}_change") for feed in FEEDS),
        sum_as_of(_CLOSING, "difference").alias("closing_difference"),
    )
    return roll_forward.filter(isnotnull("status"))


def _anomalies_with_rounding(rows: DataFrame, year: int, threshold: float) -> DataFrame:
    """Return each anomaly's ``difference`` and the rounding adjustment for each rounded feed."""
    amount = col("amount")
    rounding_columns = {feed: f"{feed}_rounding" for feed in _ROUNDED}
    unrounded = when(is_feed(DIRECT), signed_amount(amount)).otherwise(amount)
    subtotals = monthly.round_and_sign_parts(
        monthly.aggregate_native_parts(rows, year).withColumn("unrounded", unrounded)
    )
    adjustments = (
        total(when(is_feed(feed), amount - col("unrounded"))).alias(name)
        for feed, name in rounding_columns.items()
    )
    totals = monthly.with_difference(
        monthly.aggregate_table_totals(subtotals, NATIVE_FEEDS, total, *adjustments)
    )
    return totals.filter(monthly.is_comparable() & exceeds_threshold(threshold)).select(
        *COMPANY_MONTH_KEY, "difference", *rounding_columns.values()
    )


def build_anomaly_evidence(rows: DataFrame, year: int, threshold: float) -> DataFrame:
    """Return every line contributing to an anomaly, with its ``source``, ``row_count`` and signed ``amount``.

    A feed's rounding adjustment is an extra row. Adjustments come from the check's own aggregates and lines from a
    second scan, which independently verifies that the report minus all other rows equals each difference. Raises if
    they do not reconcile.
    """
    anomalies = materialise(_anomalies_with_rounding(rows, year, threshold))
    contributing_rows = lookup(
        monthly.select_native_rows(rows, year),
        anomalies.select(COMPANY_MONTH_KEY),
        COMPANY_MONTH_KEY,
        "left_semi",
    )
    lines = contributing_rows.groupBy(
        *COMPANY_MONTH_KEY,
        col("feed").alias("source"),
        "line_id",
        "main_date",
        "currency_label",
    )
    lines = lines.agg(
        count("*").alias("row_count"),
        total(signed_amount(col("amount"))).alias("amount"),
    )
    adjustments = (
        anomalies.drop("difference")
        .unpivot(COMPANY_MONTH_KEY, None, "source", "amount")
        .filter("amount != 0")
    )
    evidence = materialise(
        lines.unionByName(
            adjustments.withColumn("row_count", lit(0)), allowMissingColumns=True
        )
    )

    contribution = when(col("source") == REPORT, col("amount")).otherwise(
        -col("amount")
    )
    sides = {
        "flagged": anomalies,
        "documented": evidence.withColumn("difference", contribution),
    }
    require_reconciled(
        reconcile_totals(COMPANY_MONTH_KEY, "difference", sides), "the evidence"
    )
    return evidence
