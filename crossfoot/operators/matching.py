"""One-to-one matching of feed lines to dashboard lines.

Lines with the same company, amount and day form a *match group* and differ only in their order. The
matching passes therefore run on line counts per group. A line's rank in its group then determines the
pass that matches it and its match index (``seat``) in that pass, and a single aggregation pairs the
lines that share an index. No candidate pairs are generated, and row numbering is distributed across
tasks regardless of group size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    element_at,
    expr,
    get,
    isnotnull,
    least,
    lit,
    row_number,
    size,
    when,
)

from crossfoot.functions.jalali import to_epoch_day, is_valid_day
from crossfoot.operators.gaps import rounded_net_amount
from crossfoot.operators.lines import deduplicate_lines
from crossfoot.operators.ordered import slice_by_line_id
from crossfoot.sources.feeds import DASHBOARD, is_feed

_MATCH_KEY = ["company_code", "amount"]
_SLICE_KEY = [*_MATCH_KEY, "day", "feed", "slice"]


def day_offsets(max_days: int) -> list[int]:
    """Return the day offset of each matching pass in order: 0, 1, -1, 2, -2, and so on."""
    return [0, *(sign * days for days in range(1, max_days + 1) for sign in (1, -1))]


def _number_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines, adding each line's ``position`` in its match group slice and that slice's ``size``."""
    dated_lines = lines.filter(is_valid_day(col("main_date"))).withColumn(
        "day", to_epoch_day(col("main_date"))
    )
    valid_lines = dated_lines.select("*", rounded_net_amount()).filter(
        "company_code IS NOT NULL AND amount IS NOT NULL"
    )
    deduplicated = deduplicate_lines(
        slice_by_line_id(valid_lines), *_MATCH_KEY, "day", "slice"
    )
    slice_window = Window.partitionBy(_SLICE_KEY).orderBy("line_id")
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return deduplicated.withColumns(
        {
            "position": row_number().over(slice_window),
            "size": count("*").over(full_window),
        }
    )


def _filter_ambiguous_slices(slices: DataFrame) -> DataFrame:
    """Drop match groups that consist of exactly one slice per side, both of the same size.

    ``ahead`` is the number of lines preceding the slice on its side, and ``side_size`` is that side's line count.
    """
    is_dashboard = is_feed(DASHBOARD)
    group_window = Window.partitionBy(*_MATCH_KEY, "day").orderBy(
        is_dashboard, "feed", "slice"
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_counts = slices.withColumns(
        {
            "before": F.sum("size").over(
                group_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - col("size"),
            "feed_lines": F.sum(when(is_dashboard, 0).otherwise(col("size"))).over(
                full_window
            ),
            "all_lines": F.sum("size").over(full_window),
            "pieces": count("*").over(full_window),
        }
    )
    return slice_counts.filter("pieces != 2 OR all_lines != 2 * feed_lines").select(
        *_SLICE_KEY,
        when(is_dashboard, expr("before - feed_lines"))
        .otherwise(col("before"))
        .alias("ahead"),
        when(is_dashboard, expr("all_lines - feed_lines"))
        .otherwise(col("feed_lines"))
        .alias("side_size"),
    )


def _run_matching_passes(slices: DataFrame, offsets: Sequence[int]) -> DataFrame:
    """Add ``paired``, the cumulative match counts for a slice's side of its group: 0, then one entry per pass.

    Each side is represented by its first slice, so the passes process at most two rows per match key and day.
    """
    is_dashboard = col("on_dashboard")
    side_key = [*_MATCH_KEY, "day", "on_dashboard"]
    slices = slices.withColumn("on_dashboard", is_feed(DASHBOARD))
    day_window = Window.partitionBy(_MATCH_KEY).orderBy("day")
    matched_count = element_at("paired", -1)
    unmatched_count = col("side_size") - matched_count
    feed_unmatched = F.max(when(~is_dashboard, unmatched_count))
    dashboard_unmatched = F.max(when(is_dashboard, unmatched_count))

    pass_results = slices.filter("ahead = 0").selectExpr(
        *side_key, "side_size", "array(0L) AS paired"
    )
    for offset in offsets:
        candidate_count = when(
            is_dashboard, feed_unmatched.over(day_window.rangeBetween(-offset, -offset))
        ).otherwise(dashboard_unmatched.over(day_window.rangeBetween(offset, offset)))
        new_matched_count = matched_count + least(
            unmatched_count, coalesce(candidate_count, lit(0))
        )
        pass_results = pass_results.withColumn(
            "paired", concat("paired", array(new_matched_count))
        )
    return slices.join(pass_results.select(*side_key, "paired"), side_key).select(
        *_SLICE_KEY, "ahead", "paired"
    )


def match_lines(lines: DataFrame, max_days: int) -> DataFrame:
    """Return each feed line with its matching dashboard line, if any, and the ``day_offset`` between them."""
    offsets = day_offsets(max_days)
    numbered = _number_lines(lines)
    pass_results = _run_matching_passes(
        _filter_ambiguous_slices(
            numbered.filter("position = 1").select(*_SLICE_KEY, "size")
        ),
        offsets,
    )

    # All lines of an unambiguous group match in the first pass.
    rank_columns = {
        "rank": expr("coalesce(ahead, 0) + position"),
        "paired": expr("coalesce(paired, array(0L))"),
    }
    match_index = col("rank") - get("paired", "missed")
    is_dashboard = is_feed(DASHBOARD)
    indexed_lines = (
        numbered.join(pass_results, _SLICE_KEY, "left")
        .withColumns(rank_columns)
        .withColumn(
            "missed",
            size(F.filter("paired", lambda matched_count: matched_count < col("rank")))
            - 1,
        )
        .withColumns({"day_offset": get(lit(offsets), "missed"), "seat": match_index})
        .filter(~is_dashboard | isnotnull("day_offset"))
        .withColumn(
            "feed_day", col("day") - when(is_dashboard, col("day_offset")).otherwise(0)
        )
    )
    return (
        indexed_lines.groupBy(*_MATCH_KEY, "feed_day", "day_offset", "seat")
        .agg(
            F.max(when(~is_dashboard, col("feed"))).alias("feed"),
            F.max(when(~is_dashboard, col("line_id"))).alias("line_id"),
            F.max(when(is_dashboard, col("line_id"))).alias("dashboard_line_id"),
        )
        .select("feed", "line_id", "company_code", "dashboard_line_id", "day_offset")
    )
