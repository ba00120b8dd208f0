"""Conformed export lines and monthly totals that can be aggregated incrementally."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from crossfoot.functions.amounts import TOTAL_TYPE, total
from crossfoot.operators.currency import (
    default_direct_currency_to_rial,
    with_currency_code,
)
from crossfoot.operators.lines import export_lines

MEASURES = {"line_count": "bigint", "net_total": TOTAL_TYPE, "real_total": TOTAL_TYPE}


def conform_lines(rows: DataFrame, aliases: DataFrame) -> DataFrame:
    """Conform the signed export lines of all feeds to a common schema, with month and currency code."""
    return default_direct_currency_to_rial(
        with_currency_code(export_lines(rows), aliases)
    ).select(
        "feed",
        "line_id",
        "company_code",
        "main_date",
        "year_month",
        "currency_code",
        "net_amount",
        "real_amount",
    )


def with_line_measures(lines: DataFrame) -> DataFrame:
    """Add the measure columns so that each line can be merged as a partial aggregate."""
    return lines.selectExpr(
        "*", "1L AS line_count", "net_amount AS net_total", "real_amount AS real_total"
    )


def merge_totals(
    totals: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Sum partial totals by key. The merge is associative, so it can be applied in any number of steps."""
    return totals.groupBy(*keys).agg(
        *(total(name, data_type).alias(name) for name, data_type in MEASURES.items()),
        *extra_aggs
    )
