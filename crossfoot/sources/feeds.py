"""Union the four source feeds and two reporting tables into one DataFrame.

Operators take the unioned rows and express each feed's rule as a condition on the ``feed`` column.
That column is a literal in every branch of the union, so Catalyst constant-folds the conditions and each
table is scanned with only its own filters and columns.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, when

from crossfoot.functions.jalali import year_month
from crossfoot.sources.schemas import TABLE_SCHEMAS

DIRECT, AFFILIATE, LEDGER, MANUAL = FEEDS = ("direct", "affiliate", "ledger", "manual")
DASHBOARD = "dashboard"
REPORT = "report"

TABLE_NAMES = {
    DIRECT: "direct_invoices",
    AFFILIATE: "affiliate_invoices",
    LEDGER: "ledger_entries",
    MANUAL: "manual_entries",
    DASHBOARD: "dashboard_facts",
    REPORT: "export_report",
}

_ALL_COLUMNS = {
    name: dtype
    for table in TABLE_NAMES.values()
    for name, dtype in TABLE_SCHEMAS[table].items()
}


def is_feed(*names: str) -> Column:
    """Return a condition that matches rows from any of the named feeds."""
    return expr(f"feed IN ({', '.join(map(repr, names))})")


def union_feeds(dfs_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames, keyed by feed name.

    The result has the columns of all six tables, null where a table lacks one, plus ``feed``.
    ``year_month`` is set for every row, and the report's ``usd_rate`` is renamed to ``reported_rate``.
    """
    labelled_dfs = (
        df.withColumn("feed", lit(name)) for name, df in dfs_by_feed.items()
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
    existing_cols = set(union_df.columns)
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {name}"
        for name, dtype in _ALL_COLUMNS.items()
        if name not in existing_cols
    ]
    month = when(is_feed(REPORT), col("year_month")).otherwise(
        year_month(col("main_date"))
    )
    return (
        union_df.selectExpr("*", *null_exprs)
        .withColumn("year_month", month)
        .withColumnRenamed("usd_rate", "reported_rate")
    )
