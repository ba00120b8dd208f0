"""Measure, locate and explain the gaps found by the reconciliation checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from crossfoot.functions import dollars
from crossfoot.functions.amounts import (
    TOTAL_TYPE,
    WHOLE_TOTAL_TYPE,
    add_up,
    safe_divide,
    total,
)
from crossfoot.functions.jalali import is_valid_month, month_index
from crossfoot.operators.monthly import (
    COMPANY_MONTH_KEY,
    exceeds_dollar_threshold,
    is_comparable,
)
from crossfoot.operators.net import exceeds_threshold, with_company_name
from crossfoot.sources.feeds import DASHBOARD, FEEDS, is_feed


def two_sided(totals: DataFrame, threshold: float) -> DataFrame:
    """Return company-months that are missing on one side or differ beyond the threshold in either direction."""
    status = (
        when(~col("in_feeds"), "report_only")
        .when(~col("in_report"), "feeds_only")
        .when(exceeds_threshold(threshold), "over")
        .when(exceeds_threshold(threshold, two_sided=True), "under")
    )
    classified = totals.select(
        *COMPANY_MONTH_KEY,
        "source_total",
        "target_total",
        "difference",
        status.alias("status"),
    )
    return classified.filter(isnotnull("status"))


def top_anomalies_per_month(
    totals: DataFrame, companies: DataFrame, threshold: float, top_n: int
) -> DataFrame:
    """Return each month's ``top_n`` anomalies, with their share of that month's total flagged difference.

    The rank filter lets each task keep only its local ``top_n`` rows per month before the shuffle.
    """
    anomalies = totals.filter(
        is_comparable() & exceeds_dollar_threshold(threshold) & isnotnull("year_month")
    )
    rank_window = Window.partitionBy("year_month").orderBy(
        dollars.carried(col("difference")).desc(), "company_code"
    )
    top_anomalies = anomalies.withColumn(
        "gap_rank", row_number().over(rank_window)
    ).filter(col("gap_rank") <= top_n)
    month_totals = anomalies.groupBy("year_month").agg(
        dollars.total(col("difference")).alias("month_total")
    )
    difference = dollars.as_double(col("difference"))
    return with_company_name(
        top_anomalies.join(month_totals, "year_month"), companies
    ).select(
        "year_month",
        "gap_rank",
        "company_code",
        "company_name",
        difference.alias("difference"),
        safe_divide(difference, dollars.as_double(col("month_total"))).alias(
            "gap_share"
        ),
    )


def sweep_thresholds(totals: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Summarize what the monthly check would flag at each threshold, in one pass over the comparable months."""
    sorted_thresholds = sorted(set(thresholds))
    difference = col("difference")
    company_stats = (
        totals.filter(is_comparable())
        .groupBy("company_code")
        .agg(
            count("*").alias("pairs"),
            *(
                count_if(difference > threshold).alias(f"over_{threshold}")
                for threshold in sorted_thresholds
            ),
            *(
                count_if(difference < -threshold).alias(f"under_{threshold}")
                for threshold in sorted_thresholds
            ),
            *(
                F.sum(when(difference > threshold, difference)).alias(
                    f"total_{threshold}"
                )
                for threshold in sorted_thresholds
            ),
        )
    )
    threshold_stats = (
        struct(
            lit(threshold).cast("bigint").alias("threshold"),
            total("pairs", "bigint").alias("compared_pairs"),
            total(f"over_{threshold}", "bigint").alias("over_pairs"),
            count(f"total_{threshold}").alias("over_companies"),
            total(f"total_{threshold}").alias("over_total"),
            total(f"under_{threshold}", "bigint").alias("under_pairs"),
        )
        for threshold in sorted_thresholds
    )
    return company_stats.agg(array(*threshold_stats).alias("outcomes")).select(
        inline("outcomes")
    )


def find_offsetting_months(totals: DataFrame, threshold: float) -> DataFrame:
    """Find a company's consecutive months whose gaps each exceed the threshold but net to within it."""
    company_window = Window.partitionBy("company_code").orderBy("year_month")
    return (
        totals.filter(is_comparable() & is_valid_month(col("year_month")))
        .select(
            *COMPANY_MONTH_KEY,
            lead("year_month").over(company_window).alias("next_month"),
            "difference",
            lead("difference").over(company_window).alias("next_difference"),
        )
        .withColumn("residual", col("difference") + col("next_difference"))
        .filter(month_index(col("next_month")) == month_index(col("year_month")) + 1)
        .filter(least(F.abs("difference"), F.abs("next_difference")) > threshold)
        .filter(F.abs("residual") <= threshold)
    )


def rounded_net_amount() -> Column:
    """Round a line's net amount to whole rials to match the dashboard's precision."""
    return F.round("net_amount").cast("bigint").alias("amount")


def signed_gap_contribution(value: Column) -> Column:
    """Negate ``value`` on feed rows so that it sums to the dashboard total minus the feed total."""
    return when(is_feed(DASHBOARD), value).otherwise(-value)


def compute_daily_gaps(lines: DataFrame) -> DataFrame:
    """Return the days on which a company's dashboard and feed totals differ, with the cumulative gap."""
    amount = F.round("net_amount")
    daily_totals = lines.groupBy("company_code", "main_date").agg(
        total(when(~is_feed(DASHBOARD), amount), WHOLE_TOTAL_TYPE).alias(
            "source_total"
        ),
        total(when(is_feed(DASHBOARD), amount), WHOLE_TOTAL_TYPE).alias(
            "dashboard_total"
        ),
    )
    return (
        daily_totals.withColumn("gap", col("dashboard_total") - col("source_total"))
        .filter("gap != 0")
        .withColumn(
            "running_gap",
            F.sum("gap").over(Window.partitionBy("company_code").orderBy("main_date")),
        )
    )


def find_unmatched_amounts(lines: DataFrame) -> DataFrame:
    """Find amounts whose line count per company and day differs between the dashboard and the feeds."""
    count_diff = col("dashboard_count") - col("source_count")
    return (
        lines.filter(isnotnull("net_amount"))
        .groupBy("company_code", "main_date", rounded_net_amount())
        .agg(
            count_if(~is_feed(DASHBOARD)).alias("source_count"),
            count_if(is_feed(DASHBOARD)).alias("dashboard_count"),
        )
        .filter(count_diff != 0)
        .withColumn("gap", col("amount").cast(WHOLE_TOTAL_TYPE) * count_diff)
    )


def find_misbooked_companies(lines: DataFrame) -> DataFrame:
    """Find company pairs where the dashboard books one company's lines to the other.

    Only unambiguous matches count: for a given day and amount, exactly one company has too few
    dashboard lines and exactly one other has too many.
    """
    count_diff = col("dashboard_count") - col("source_count")
    misbookings = (
        find_unmatched_amounts(lines.filter(isnotnull("company_code")))
        .groupBy("main_date", "amount")
        .agg(
            count("*").alias("companies"),
            min_by("company_code", count_diff).alias("source_company"),
            max_by("company_code", count_diff).alias("dashboard_company"),
            least(-F.min(count_diff), F.max(count_diff)).alias("moved"),
        )
        .filter("companies = 2 AND moved > 0")
    )
    return misbookings.groupBy("source_company", "dashboard_company").agg(
        F.sum("moved").alias("line_count"),
        F.sum(col("amount").cast(WHOLE_TOTAL_TYPE) * col("moved")).alias("moved_total"),
    )


def classify_gap_causes(lines: DataFrame, tolerance: float) -> DataFrame:
    """Identify the load error that best explains each company's gap, for gaps exceeding ``tolerance`` rials."""
    amount = col("net_amount")
    partial_totals = lines.groupBy(
        "company_code", "feed", (amount < 0).alias("is_return")
    ).agg(F.sum(amount).alias("net_amount"))
    company_totals = partial_totals.groupBy("company_code").agg(
        total(when(col("is_return") & ~is_feed(DASHBOARD), -amount)).alias("returned"),
        *(
            total(when(is_feed(table), amount)).alias(table)
            for table in (*FEEDS, DASHBOARD)
        ),
    )

    expected_gaps = {"returns_ignored": col("returned")}
    for feed in FEEDS:
        expected_gaps |= {f"{feed}_doubled": col(feed), f"{feed}_missing": -col(feed)}
    residuals = {
        cause: col("gap") - expected_gap
        for cause, expected_gap in expected_gaps.items()
    }
    candidates = (
        struct(
            F.abs(residual).alias("miss"),
            lit(cause).alias("cause"),
            residual.alias("residual"),
        )
        for cause, residual in residuals.items()
    )
    is_explained = col("best.miss") <= tolerance
    return (
        company_totals.withColumn("gap", col(DASHBOARD) - add_up(map(col, FEEDS)))
        .filter(F.abs("gap") > tolerance)
        .withColumn("best", least(*candidates))
        .select(
            "company_code",
            "gap",
            when(is_explained, col("best.cause"))
            .otherwise("unexplained")
            .alias("cause"),
            when(is_explained, col("best.residual"))
            .otherwise(col("gap"))
            .cast(TOTAL_TYPE)
            .alias("residual"),
        )
    )
