"""Synchronise the dashboard with the feeds line by line, using a journal of deletes and inserts.

The two sides share no id, so lines are matched on the *sale key*: company, day and rounded amount. Most sales match and
only need counting. Line ids are ranked only for sales with excess ids, and that ranking is distributed across tasks.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.functions.amounts import MONEY_TYPE
from crossfoot.operators.gaps import rounded_net_amount
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import EXPORT, RETURN, SALE, export_lines
from crossfoot.operators.ordered import with_row_number
from crossfoot.session import spread
from crossfoot.sources.feeds import DASHBOARD, union_feeds

SALE_KEY = ["company_code", "main_date", "amount"]
JOURNAL = {
    "company_code": "bigint",
    "main_date": "int",
    "amount": "bigint",
    "action": "string",
    "line_id": "bigint",
    "row_count": "bigint",
}
DELETE, INSERT = "delete", "insert"

# The largest storable amount. It rounds up to the only whole amount that overflows the money type.
_MOST_MONEY = f"CAST('{'9' * 18}.9999' AS {MONEY_TYPE})"
_ROWS_PER_LOT = 100_000


def sales(lines: DataFrame) -> DataFrame:
    """Select the sale key, ``line_id`` and a ``row_count`` of 1 for each signed export line with a net amount."""
    valid_lines = lines.filter(isnotnull("net_amount"))
    return valid_lines.select(
        "company_code",
        "main_date",
        rounded_net_amount(),
        "line_id",
        expr("1L AS row_count"),
    )


def select_dashboard_sales(dashboard: DataFrame, year: int) -> DataFrame:
    """Return the :func:`sales` of a dashboard table from ``year`` onwards. A repair modifies only these rows."""
    return sales(export_lines(union_feeds({DASHBOARD: dashboard}), year))


def _find_mismatched_sales(
    feed_sales: DataFrame, dashboard_sales: DataFrame
) -> DataFrame:
    """Find sales whose distinct dashboard id count (``ids``) differs from ``wanted``, or that have a duplicate id."""
    combined = feed_sales.selectExpr(*SALE_KEY, "row_count AS wanted").unionByName(
        dashboard_sales, allowMissingColumns=True
    )
    counts = combined.groupBy(SALE_KEY).agg(
        zeroifnull(F.sum("wanted")).alias("wanted"),
        count("row_count").alias("ids"),
        F.max("row_count").alias("most_copies"),
    )
    return counts.filter("wanted != ids OR most_copies > 1").drop("most_copies")


def journal(feed_sales: DataFrame, dashboard_sales: DataFrame) -> DataFrame:
    """Compute the changes that give each sale the same row count on the dashboard as in the feeds.

    Both inputs come from :func:`sales`; ``feed_sales`` may be pre-aggregated. If a sale occurs ``n`` times in the feeds,
    one row is kept for each of its ``n`` lowest line ids. There is one delete entry per id with excess rows and one
    insert entry per sale with missing rows.
    """
    counts_by_id = dashboard_sales.groupBy(*SALE_KEY, "line_id").agg(
        F.sum("row_count").alias("row_count")
    )
    mismatches = materialise(_find_mismatched_sales(feed_sales, counts_by_id))
    affected_lines = lookup(dashboard_sales, mismatches, SALE_KEY, "inner").groupBy(
        *mismatches.columns, "line_id"
    )
    affected_lines = materialise(affected_lines.agg(F.sum("row_count").alias("copies")))

    needs_ranking = expr("wanted > 0 AND wanted < ids")
    ranked = with_row_number(
        affected_lines.filter(needs_ranking).withColumn("sale", struct(SALE_KEY)),
        "sale",
        ["line_id"],
        "rank",
    )
    delete_candidates = ranked.drop("sale").unionByName(
        affected_lines.filter(~needs_ranking).withColumn("rank", lit(1))
    )
    deletes = delete_candidates.withColumns(
        {"action": lit(DELETE), "row_count": expr("copies - if(rank <= wanted, 1, 0)")}
    )
    inserts = mismatches.withColumns(
        {"action": lit(INSERT), "row_count": expr("wanted - ids")}
    )
    return (
        deletes.unionByName(inserts, allowMissingColumns=True)
        .filter("row_count > 0")
        .select(*JOURNAL)
    )


def _find_id_offset(dashboard: DataFrame, size: int) -> int:
    """Return the maximum line id or, if new ids would overflow, a lower one followed by ``size`` unused ids."""
    id_ranges = (
        dashboard.groupBy(shiftright("line_id", 56))
        .agg(F.min("line_id"), F.max("line_id"))
        .dropna()
        .collect()
    )
    used_ranges = sorted((low, high) for _, low, high in id_ranges) or [(0, 0)]
    return max(
        high
        for (_, high), (low, _) in pairwise(
            [(None, -(2**63)), *used_ranges, (2**63, None)]
        )
        if low - high > size
    )


def _build_missing_rows(
    inserts: DataFrame, dashboard: DataFrame, as_of: date
) -> DataFrame:
    """Build a dashboard row for each missing line. Large inserts are exploded in batches across many tasks."""
    row_count = col("row_count")
    amount = col("amount")
    batches = inserts.withColumn(
        "first", explode(sequence(lit(1), row_count, lit(_ROWS_PER_LOT)))
    )
    copy_numbers = sequence("first", least(col("first") + _ROWS_PER_LOT - 1, row_count))
    lines = spread(batches, *SALE_KEY, "first").select(
        *SALE_KEY, "action", explode(copy_numbers).alias("copy")
    )
    id_offset = _find_id_offset(
        dashboard, inserts.select(F.sum(row_count)).first()[0] or 0
    )
    return with_row_number(lines, "action", [*SALE_KEY, "copy"], "rank").select(
        (col("rank") + id_offset).alias("line_id"),
        "company_code",
        "main_date",
        lit(EXPORT).alias("sale_type"),
        when(amount < 0, RETURN).otherwise(SALE).alias("invoice_type"),
        coalesce(F.abs(amount).try_cast(MONEY_TYPE), expr(_MOST_MONEY)).alias(
            "net_amount"
        ),
        lit(as_of).cast("timestamp_ntz").alias("loaded_at"),
    )


def apply_journal(dashboard: DataFrame, changes: DataFrame, as_of: date) -> DataFrame:
    """Return the full dashboard with the changes applied. New rows get unused line ids and a load date of ``as_of``."""
    deletes = changes.filter(col("action") == DELETE).select("line_id", "row_count")
    unchanged = dashboard.join(deletes, "line_id", "left_anti")
    affected_counts = (
        dashboard.join(deletes, "line_id")
        .groupBy(*dashboard.columns, "row_count")
        .count()
    )
    deduplicated = affected_counts.filter("count > row_count").select(dashboard.columns)
    inserted = _build_missing_rows(
        changes.filter(col("action") == INSERT), dashboard, as_of
    )
    return (
        unchanged.unionByName(deduplicated)
        .unionByName(inserted, allowMissingColumns=True)
        .select(dashboard.columns)
    )
