"""Three-way reconciliation: compare feeds, dashboard and report pairwise in dollars to identify the outlier."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from crossfoot.functions import dollars
from crossfoot.functions.amounts import add_up, total
from crossfoot.functions.evaluation import with_pushdown_barrier
from crossfoot.operators.currency import RIAL_CODE, with_rate
from crossfoot.operators.lines import export_lines
from crossfoot.operators.monthly import COMPANY_MONTH_KEY
from crossfoot.sources.feeds import DASHBOARD, FEEDS, REPORT, is_feed

SIDES = ("feeds", DASHBOARD, REPORT)


def totals(rows: DataFrame, rates: DataFrame, year: int) -> DataFrame:
    """Compute exact dollar totals of the three ``SIDES`` per company month, with an ``is_rated`` flag.

    Feeds and dashboard are summed in rials and converted once, at the month's official rate if that is positive. The
    report is converted at its own reported rates. A missing side defaults to 0.
    """
    rial_lines = export_lines(rows.filter(~is_feed(REPORT)), year).withColumn(
        "amount", col("net_amount")
    )
    report_lines = rows.filter(is_feed(REPORT)).withColumn("amount", col("real_amount"))
    in_scope = rial_lines.unionByName(report_lines).filter(
        isnotnull("company_code") & (col("year_month") > year * 100)
    )
    subtotals = in_scope.groupBy(*COMPANY_MONTH_KEY, "feed", "reported_rate").agg(
        F.sum("amount").alias("amount")
    )

    amount = col("amount")
    rate = when(col("usd_rate") > 0, col("usd_rate"))
    monthly_totals = subtotals.groupBy(COMPANY_MONTH_KEY).agg(
        total(when(is_feed(*FEEDS), amount)).alias("feeds"),
        total(when(is_feed(DASHBOARD), amount)).alias(DASHBOARD),
        dollars.total(dollars.convert_to_dollars(amount, col("reported_rate"))).alias(
            REPORT
        ),
    )
    usd_columns = (
        dollars.convert_to_dollars(col(side), rate).alias(side)
        for side in ("feeds", DASHBOARD)
    )
    rated = with_rate(monthly_totals.withColumn("currency_code", lit(RIAL_CODE)), rates)
    sides = with_pushdown_barrier(
        struct(*usd_columns, REPORT, rate.isNotNull().alias("is_rated"))
    ).alias("sides")
    return rated.select(*COMPANY_MONTH_KEY, sides).select(*COMPANY_MONTH_KEY, "sides.*")


def _size(value: Column) -> Column:
    return dollars.carried(
        when(dollars.exceeds(value, 0), value).otherwise(
            dollars.net_balance([], [value])
        )
    )


def classify_agreement(
    monthly_totals: DataFrame, tolerance: float, percent: float
) -> DataFrame:
    """Return each month's three :func:`totals` with a ``verdict``.

    Two totals agree if they differ by at most ``tolerance`` dollars or ``percent`` of the larger absolute value, compared
    without rounding. The verdict is ``agreed`` if at least two pairs agree, ``all_differ`` if none does, and otherwise the
    side outside the only agreeing pair. A month without a rial rate is ``unrated``.
    """
    rel_tolerance = Fraction(str(percent)) / 100
    other_sides = {side: [other for other in SIDES if other != side] for side in SIDES}
    signed_values = {f"{side}_size": col(side) for side in SIDES}
    signed_values |= {
        f"gap_without_{side}": dollars.net_balance([col(a)], [col(b)])
        for side, (a, b) in other_sides.items()
    }

    def scale_column(name: str, factor: int) -> Column:
        return dollars.scale_dollars(col(name), factor)

    def other_sides_agree(side: str) -> Column:
        gap_column = f"gap_without_{side}"
        limits = (
            scale_column(f"{other}_size", rel_tolerance.numerator)
            for other in other_sides[side]
        )
        exceeds_left, exceeds_right = (
            dollars.exceeds(
                dollars.net_balance(
                    [scale_column(gap_column, rel_tolerance.denominator)], [limit]
                ),
                0,
            )
            for limit in limits
        )
        return ~(
            dollars.exceeds(col(gap_column), tolerance) & exceeds_left & exceeds_right
        )

    with_abs_values = monthly_totals.select(
        "*",
        inline(
            array(
                struct(
                    *(_size(signed_values[name]).alias(name) for name in signed_values)
                )
            )
        ),
    )
    compared = with_abs_values.withColumns(
        {f"agree_without_{side}": other_sides_agree(side) for side in SIDES}
    )
    agreement_flags = {side: col(f"agree_without_{side}") for side in SIDES}
    outlier = coalesce(
        *(when(flag, side) for side, flag in agreement_flags.items()), lit("all_differ")
    )
    is_agreed = add_up(flag.cast("int") for flag in agreement_flags.values()) >= 2
    verdict = (
        when(~col("is_rated"), "unrated").when(is_agreed, "agreed").otherwise(outlier)
    )
    amounts = (dollars.as_double(col(side)).alias(f"{side}_usd") for side in SIDES)
    return compared.select(*COMPANY_MONTH_KEY, *amounts, verdict.alias("verdict"))
