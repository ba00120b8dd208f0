"""Forecasts of each company's monthly exports in dollars.

A single company's series is too short and noisy to estimate seasonality, so seasonality and growth are
pooled across companies in a market index. A company's forecast is the index times its median ratio to
the index over the last year. The median minimises absolute error and is robust to data entry errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    zip_with,
)

from crossfoot.folders import materialise
from crossfoot.functions.amounts import total
from crossfoot.functions.jalali import is_valid_month, month_from_index, month_index
from crossfoot.operators.currency import to_usd

_MONTHS_PER_YEAR = 12
# Cap a month's contribution to the index at this multiple of the company's monthly average.
_MONTH_CAP = 4.0


def _build_company_series(
    report: DataFrame, first_month: int, last_month: int, horizon: int
) -> DataFrame:
    """Build ``past`` and ``future`` arrays of monthly dollar totals for each company with training data."""
    month = col("year_month")
    first_idx = month_index(first_month)
    last_idx = month_index(last_month)
    companies = (
        report.filter(
            isnotnull("company_code") & (month >= first_month) & is_valid_month(month)
        )
        .groupBy("company_code", month_index(month).alias("month"))
        .agg(total(to_usd(), "double").alias("usd"))
        .filter(col("month") <= last_idx + horizon)
        .groupBy("company_code")
        .agg(
            map_from_entries(collect_list(struct("month", "usd"))).alias("usd"),
            F.min("month").alias("start"),
        )
        .filter(col("start") <= last_idx)
    )
    periods = {
        "past": sequence(first_idx, last_idx),
        "future": sequence(last_idx + 1, last_idx + horizon),
    }
    return companies.select(
        "company_code",
        *(
            transform(
                months, lambda idx: coalesce(try_element_at("usd", idx), lit(0.0))
            ).alias(name)
            for name, months in periods.items()
        ),
    )


def _compute_market_index(series: DataFrame) -> list[float]:
    """Return, for each past month, the mean ratio of a company's exports to its own monthly average."""
    average = expr("aggregate(past, 0D, (sum, usd) -> sum + abs(usd)) / size(past)")
    monthly_df = series.withColumn("average", average).selectExpr(
        "average", "posexplode(past) AS (month, usd)"
    )
    clipped_ratio = least(
        greatest(try_divide("usd", "average"), lit(0.0)), lit(_MONTH_CAP)
    )
    # Smooth with one pseudo-observation of 1 so the index stays positive in months without sales.
    index = monthly_df.groupBy("month").agg(
        ((F.sum(clipped_ratio) + 1) / (F.count("*") + 1)).alias("level")
    )
    # Round for reproducible forecasts: the trailing digits depend on summation order.
    return [float(f"{row.level:.9g}") for row in sorted(index.collect())]


def _extrapolate_index(index: list[float], horizon: int) -> list[float]:
    """Extrapolate the last year of the index using year-over-year growth, or the mean given a year or less of data."""
    if len(index) <= _MONTHS_PER_YEAR:
        return [sum(index) / len(index)] * horizon
    growth = sum(index[_MONTHS_PER_YEAR:]) / sum(index[:-_MONTHS_PER_YEAR])
    return [
        index[step % _MONTHS_PER_YEAR - _MONTHS_PER_YEAR]
        * growth ** (step // _MONTHS_PER_YEAR + 1)
        for step in range(horizon)
    ]


def forecast(
    report: DataFrame, first_month: int, last_month: int, horizon: int
) -> DataFrame:
    """Train on ``first_month`` to ``last_month`` and return forecasts and actuals for the next ``horizon`` months."""
    series = materialise(
        _build_company_series(report, first_month, last_month, horizon)
    )
    index = _compute_market_index(series) or [1.0]
    recent = index[-_MONTHS_PER_YEAR:]
    count = len(recent)
    ratios = sort_array(
        zip_with(
            F.slice("past", -count, count), lit(recent), lambda usd, level: usd / level
        )
    )
    return (
        series.withColumn("ratios", ratios)
        .withColumn(
            "share", (get("ratios", (count - 1) // 2) + get("ratios", count // 2)) / 2
        )
        .selectExpr(
            "company_code", "share", "posexplode(future) AS (ahead, actual_usd)"
        )
        .select(
            "company_code",
            month_from_index(month_index(last_month) + col("ahead") + 1).alias(
                "year_month"
            ),
            "actual_usd",
            (
                col("share") * get(lit(_extrapolate_index(index, horizon)), "ahead")
            ).alias("forecast_usd"),
        )
    )
