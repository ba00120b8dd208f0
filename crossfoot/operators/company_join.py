"""Monthly checks that reproduce the fan-out from using company as the only join key.

Joining on company duplicates each item of one feed for every combination of items from the others,
and assigns it to another feed's month. Explaining alerts raised this way requires reproducing that
calculation. The join's row count would be the product of a company's item counts, so its sums are
derived from those counts without materialising the Cartesian product.
"""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from crossfoot.functions import dollars
from crossfoot.functions.amounts import WHOLE_TOTAL_TYPE, total
from crossfoot.operators import monthly
from crossfoot.operators.monthly import DOLLAR_FEEDS, NATIVE_FEEDS, COMPANY_MONTH_KEY
from crossfoot.operators.net import exceeds_threshold
from crossfoot.sources.feeds import AFFILIATE, DIRECT, LEDGER, MANUAL, is_feed

# A joined row takes its month from the lead feed: the first of these with data for the company.
_MONTH_PRIORITY = (DIRECT, LEDGER, MANUAL, AFFILIATE)


def _item_count(feed: str) -> Column:
    """Count a month's items: one for the direct feed, one per part for the affiliate feed, otherwise one per row."""
    if feed == DIRECT:
        return F.max(when(is_feed(feed), 1))
    return F.sum(when(is_feed(feed), 1 if feed == AFFILIATE else col("row_count")))


def _compute_join_fan_out(
    parts: DataFrame, feeds: Sequence[str], sum_fn: Callable[..., Column]
) -> DataFrame:
    """Compute each feed's total and fan-out factor for every reported month of a company's ``lead`` feed.

    ``<feed>_total`` sums that month's items for the lead feed, and all items for any other feed.
    ``<feed>_repeats`` is the number of times each item occurs: the product of the other feeds' item counts.
    """
    counts = (_item_count(feed).alias(f"{feed}_items") for feed in feeds)
    monthly_totals = monthly.aggregate_table_totals(
        parts.filter(isnotnull("company_code")), feeds, sum_fn, *counts
    )

    window = Window.partitionBy("company_code")
    candidates = (feed for feed in _MONTH_PRIORITY if feed in feeds)
    lead_feed = coalesce(
        *(when(F.sum(f"{feed}_items").over(window) > 0, feed) for feed in candidates)
    )

    def get_contribution(feed: str, measure: str) -> Column:
        name = f"{feed}_{measure}"
        company_total = (
            sum_fn(col(name), over=window)
            if measure == "total"
            else F.sum(name).over(window)
        )
        return when(col("lead") == feed, col(name)).otherwise(company_total)

    def get_fan_out_factor(feed: str) -> Column:
        factors = (
            coalesce(f"{other}_items", lit(1)).cast(WHOLE_TOTAL_TYPE)
            for other in feeds
            if other != feed
        )
        return reduce(operator.mul, factors)

    lead_items = coalesce(
        *(when(col("lead") == feed, col(f"{feed}_items")) for feed in feeds)
    )
    return (
        monthly_totals.withColumn("lead", lead_feed)
        .withColumns(
            {
                f"{feed}_{name}": get_contribution(feed, name)
                for feed in feeds
                for name in ("total", "items")
            }
        )
        .filter(col("in_report") & lead_items.isNotNull())
        .withColumns({f"{feed}_repeats": get_fan_out_factor(feed) for feed in feeds})
    )


def _apply_fan_out(
    df: DataFrame, feeds: Sequence[str], multiply_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    totals = {
        f"{feed}_total": multiply_fn(col(f"{feed}_total"), col(f"{feed}_repeats"))
        for feed in feeds
    }
    return df.withColumns(totals)


def compute_native_totals(df: DataFrame, year: int, threshold: float) -> DataFrame:
    """Run the native currency check with feeds joined on company only."""
    fan_out = _compute_join_fan_out(
        monthly.round_and_sign_parts(monthly.aggregate_native_parts(df, year)),
        NATIVE_FEEDS,
        total,
    )
    return monthly.with_difference(
        _apply_fan_out(fan_out, NATIVE_FEEDS, operator.mul)
    ).select(
        *COMPANY_MONTH_KEY,
        *monthly.total_columns(NATIVE_FEEDS),
        exceeds_threshold(threshold).alias("flagged"),
    )


def dollar_totals(
    df: DataFrame, aliases: DataFrame, rates: DataFrame, year: int, threshold: float
) -> DataFrame:
    """Run the dollar check with feeds joined on company only, restricted to months in the direct feed."""
    fan_out = _compute_join_fan_out(
        monthly.aggregate_dollar_parts(df, aliases, rates, year),
        DOLLAR_FEEDS,
        dollars.total,
    )
    totals = _apply_fan_out(
        fan_out.filter(col("lead") == DIRECT), DOLLAR_FEEDS, dollars.times
    )
    *total_cols, difference_col = monthly.total_columns(DOLLAR_FEEDS)
    return monthly.with_dollar_difference(totals).select(
        *COMPANY_MONTH_KEY,
        *(dollars.as_double(col(name)).alias(name) for name in total_cols),
        dollars.as_double(col(difference_col), places=2).alias(difference_col),
        monthly.exceeds_dollar_threshold(threshold).alias("flagged"),
    )
