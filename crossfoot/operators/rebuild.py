"""Rebuild the export report from the feed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    when,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.functions import dollars
from crossfoot.functions.amounts import RATE_TYPE, TOTAL_TYPE
from crossfoot.functions.bits import bitmap_mask, bitmap_block
from crossfoot.functions.jalali import is_valid_month
from crossfoot.operators.currency import (
    RIAL_CODE,
    default_direct_currency_to_rial,
    with_currency_code,
    with_rate,
)
from crossfoot.sources.schemas import COMPANY_MONTH_SCHEMA

REPORT_KEY = COMPANY_MONTH_SCHEMA | {"currency_code": "string"}
REBUILT_REPORT_SCHEMA = REPORT_KEY | {
    "line_count": "bigint",
    "real_amount": TOTAL_TYPE,
    "usd_rate": RATE_TYPE,
    "usd_amount": "double",
}

# Columns needed to trace a rejected line back to its source.
_LINEAGE_COLUMNS = [
    "feed",
    "line_id",
    "file_path",
    "record_no",
    "main_date",
    "currency_label",
]


def _rejection_reasons() -> Column:
    """Return a line's comma-separated rejection reasons, or an empty string if it is valid."""
    failure_conditions = {
        "no_company": isnull("company_code"),
        "no_currency": isnull("currency_code"),
        "no_amount": isnull("amount"),
        "no_month": isnull("year_month"),
        "impossible_month": ~is_valid_month(col("year_month")),
    }
    return concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items())
    )


def build_report_and_quarantine(
    lines: DataFrame, aliases: DataFrame, rates: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the totals of valid lines per company, month and currency, and the rejected lines with their ``reason``.

    Rial lines use ``net_amount`` and all others use ``real_amount``. One aggregation produces both results: valid
    lines are summed before the shuffle, and each rejected line forms its own group.
    """
    amount = when(col("currency_code") == RIAL_CODE, col("net_amount")).otherwise(
        col("real_amount")
    )
    with_amounts = default_direct_currency_to_rial(
        with_currency_code(lines, aliases)
    ).withColumn("amount", amount)
    with_reasons = with_amounts.withColumn("reason", _rejection_reasons())
    is_valid = col("reason") == ""
    lineage_columns = (
        when(~is_valid, col(name)).alias(name) for name in _LINEAGE_COLUMNS
    )
    measures = count("*").alias("line_count"), F.sum("amount").cast(TOTAL_TYPE).alias(
        "real_amount"
    )
    totals = materialise(
        with_reasons.groupBy(*REPORT_KEY, "reason", *lineage_columns).agg(*measures)
    )

    usd_amount = dollars.as_double(
        dollars.convert_to_dollars(col("real_amount"), col("usd_rate"))
    )
    report = with_rate(totals.filter(is_valid), rates).withColumn(
        "usd_amount", usd_amount
    )
    return report.select(*REBUILT_REPORT_SCHEMA), totals.filter(~is_valid)


def compute_control_counts(source_rows: DataFrame) -> DataFrame:
    """Compute partial ``line_count`` values for each ``year_month``, using only line identifiers.

    Table lines are deduplicated by feed and ``line_id`` using bitmaps that merge before the shuffle. No lookup or
    rate table is joined, so these counts expose any join that duplicates or drops lines.
    """
    blocks = source_rows.groupBy("year_month", "feed", bitmap_block("line_id"))
    table_line_count = zeroifnull(bit_count(bit_or(bitmap_mask("line_id"))))
    file_line_count = count_if(isnull("line_id"))
    return blocks.agg((table_line_count + file_line_count).alias("line_count"))
