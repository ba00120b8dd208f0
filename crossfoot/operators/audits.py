"""Reconciliation checks that fail a job before it publishes inconsistent totals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from crossfoot.functions.amounts import add_up

_MAX_ERROR_EXAMPLES = 3


class AuditFailure(RuntimeError):
    """Raised when a result does not reconcile with its source data."""


def reconcile_totals(
    keys: Sequence[str], measure: str, sides: Mapping[str, DataFrame]
) -> DataFrame:
    """Sum ``measure`` per key into one column per side; ``unexplained`` is the first side minus the rest.

    Null keys are retained, and a side with no rows totals 0. All sides are unioned and aggregated once.
    """
    tagged_dfs = (
        df.select(*keys, measure, lit(name).alias("side")) for name, df in sides.items()
    )
    sums = (
        zeroifnull(F.sum(when(col("side") == name, col(measure)))).alias(name)
        for name in sides
    )
    control_total, *subtotals = map(col, sides)
    totals_df = reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*sums)
    return totals_df.withColumn("unexplained", control_total - add_up(subtotals))


def require_reconciled(totals_df: DataFrame, subject: str) -> None:
    """Raise :class:`AuditFailure` with sample rows if :func:`reconcile_totals` found any unexplained difference."""
    if mismatches := totals_df.filter("unexplained != 0").take(_MAX_ERROR_EXAMPLES):
        raise AuditFailure(
            f"{subject} does not add up: {'; '.join(str(row.asDict()) for row in mismatches)}"
        )
