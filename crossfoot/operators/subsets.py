"""Subset-sum search for small sets of feed lines that explain the gap of a flagged company month.

A line contributes its amount to a gap if the report double-counts it; a return also contributes the negated
amount if the report omits it.

Every line seeds a subset. At each step, the search looks up a single line that would close the gap; failing that,
it adds a large line that still fits and continues. The cost therefore scales with the number of lines, not pairs.
The search is exhaustive for gaps that one or two lines can close. Larger subsets are searched greedily, so a
failure is reported as ``impossible`` only if the amounts prove it, and as ``not_found`` otherwise.

Each subset is built entirely within the row of its seed line. It is materialised once, and its prefixes are
shuffled only if one more line might complete them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_repeat,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from crossfoot.folders import materialise
from crossfoot.functions.amounts import TOTAL_TYPE
from crossfoot.functions.evaluation import let
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import deduplicate_lines, signed_amount
from crossfoot.operators.monthly import COMPANY_MONTH_KEY
from crossfoot.sources.feeds import REPORT, is_feed

_BINS_PER_DOUBLING = 8
_LINES_PER_SLICE = 1_000


def _build_candidates(rows: DataFrame, gaps: DataFrame) -> DataFrame:
    """Return one row per feed ``line`` and possible fault in each flagged month, with that month's ``gap``."""
    feed_lines = (
        rows.filter(~is_feed(REPORT))
        .withColumn("amount", signed_amount(col("amount")))
        .filter("amount != 0")
    )
    faults = (
        "if(amount < 0, array('counted_twice', 'left_out'), array('counted_twice'))"
    )
    return (
        deduplicate_lines(
            lookup(feed_lines, gaps, COMPANY_MONTH_KEY, "inner"),
            *COMPANY_MONTH_KEY,
            "gap",
            "amount",
        )
        .selectExpr("*", f"explode({faults}) AS fault")
        .withColumn("amount", expr("if(fault = 'left_out', -amount, amount)"))
        .select(
            *COMPANY_MONTH_KEY,
            "gap",
            struct("amount", "feed", "line_id", "fault").alias("line"),
        )
    )


def _contains_line(subset: Column, line: Column) -> Column:
    """Check whether the subset already contains the line, regardless of fault type."""
    return exists(
        subset,
        lambda member: (member.feed == line.feed) & (member.line_id == line.line_id),
    )


def _line_bounds() -> Column:
    """Aggregate the minimum and maximum ``line`` of a group into a deduplicated array."""
    return array_distinct(array(F.min("line"), F.max("line"))).alias("ends")


def _log_bin(amount: Column) -> Column:
    return floor(log2(amount) * _BINS_PER_DOUBLING)


def _build_bin_index(lines: DataFrame) -> DataFrame:
    """Compute each month's ``line_count``, ``least`` and ``greatest`` amount, and log-scale bins up to its gap.

    ``rungs`` lists the non-empty bins in ascending order, and ``offers`` holds up to two lines per bin. The number of
    bins is bounded by the precision of the amounts, regardless of how many lines the month has.
    """
    amount = col("line.amount")
    bin_id = when((amount > 0) & (amount <= col("gap")), _log_bin(amount))
    bins = lines.groupBy(*COMPANY_MONTH_KEY, bin_id.alias("rung")).agg(
        _line_bounds(), count("*").alias("line_count")
    )
    sorted_bins = sort_array(
        collect_list(when(isnotnull("rung"), struct("rung", "ends")))
    )
    return bins.groupBy(COMPANY_MONTH_KEY).agg(
        F.sum("line_count").alias("line_count"),
        F.min(array_min("ends.amount")).alias("least"),
        F.max(array_max("ends.amount")).alias("greatest"),
        sorted_bins["rung"].alias("rungs"),
        sorted_bins["ends"].alias("offers"),
    )


def _with_bin_index(lines: DataFrame) -> DataFrame:
    """Join each line to its month's bin index, salting the join key to spread large months across tasks."""
    slice_counts = lines.groupBy(COMPANY_MONTH_KEY).agg(
        ceil(count("*") / _LINES_PER_SLICE).alias("slices")
    )
    salted = lookup(lines, slice_counts, COMPANY_MONTH_KEY).withColumn(
        "slice", pmod(xxhash64("line"), col("slices"))
    )
    salts = sequence(lit(0), ceil(col("line_count") / _LINES_PER_SLICE) - 1)
    return lookup(
        salted,
        _build_bin_index(lines).withColumn("slice", explode(salts)),
        [*COMPANY_MONTH_KEY, "slice"],
    )


def _pick_next_line(subset: Column, residual: Column, lookback: int) -> Column:
    """Pick the largest unused line below ``residual`` from the highest eligible bin and ``lookback`` bins under it."""

    def pick_largest(bin_count: Column) -> Column:
        top_bins = F.slice(
            "offers",
            greatest(bin_count - lookback, lit(1)),
            least(bin_count, lit(lookback + 1)),
        )
        eligible = F.filter(
            flatten(top_bins),
            lambda line: (line.amount < residual) & ~array_contains(subset, line),
        )
        return array_max(eligible)

    max_bin = _log_bin(least(residual, col("gap")))
    return let(
        let(
            max_bin,
            lambda limit: F.size(F.filter("rungs", lambda bin_id: bin_id <= limit)),
        ),
        pick_largest,
    )


def _grow_subsets(lines: DataFrame, tolerance: int, max_lines: int) -> DataFrame:
    """Greedily extend a subset from each line until it closes the gap, reaches ``max_lines``, or no candidate fits."""

    def build_state(subset: Column, residual: Column) -> Column:
        return struct(
            subset.alias("chosen"), residual.cast(TOTAL_TYPE).alias("residual")
        )

    def extend_subset(acc: Column, _: Column) -> Column:
        def add_line(line: Column) -> Column:
            extended = build_state(
                array_append(acc.chosen, line), acc.residual - line.amount
            )
            return when(isnull(line) | _contains_line(acc.chosen, line), acc).otherwise(
                extended
            )

        next_state = let(_pick_next_line(acc.chosen, acc.residual, max_lines), add_line)
        return when(acc.residual > tolerance, next_state).otherwise(acc)

    initial_state = build_state(array("line"), col("gap") - col("line.amount"))
    final_state = aggregate(
        array_repeat(lit(0), max_lines - 1), initial_state, extend_subset
    )
    return _with_bin_index(lines).select(
        *COMPANY_MONTH_KEY, "gap", "least", "greatest", inline(array(final_state))
    )


def _find_completable_subsets(
    subsets: DataFrame, tolerance: int, max_lines: int
) -> DataFrame:
    """Return the subset prefixes that have room for one more line and a residual within the range of line amounts."""
    prefix_sizes = sequence(lit(1), least(F.size("chosen"), lit(max_lines - 1)))

    def build_prefix_state(size: Column) -> Column:
        prefix = F.slice("chosen", 1, size)
        residual = aggregate(
            prefix,
            col("gap").cast(TOTAL_TYPE),
            lambda acc, line: (acc - line.amount).cast(TOTAL_TYPE),
        )
        return struct(prefix.alias("chosen"), residual.alias("residual"))

    prefixes = subsets.select(
        *COMPANY_MONTH_KEY,
        "gap",
        "least",
        "greatest",
        inline(transform(prefix_sizes, build_prefix_state)),
    )
    in_range = col("residual").between(
        col("least") - tolerance, col("greatest") + tolerance
    )
    return prefixes.filter(in_range & (F.abs("residual") > tolerance)).drop(
        "least", "greatest"
    )


def _check_infeasibility(lines: DataFrame, tolerance: int, max_lines: int) -> DataFrame:
    """Set ``is_proven`` for months where a failed search is conclusive: at most two lines fit, or they fall short."""
    amount = col("line.amount")
    negative_totals = lines.groupBy(COMPANY_MONTH_KEY).agg(
        F.sum(least(amount, lit(0))).alias("relief")
    )
    eligible = lookup(lines, negative_totals, COMPANY_MONTH_KEY).filter(
        amount + col("relief") <= col("gap") + tolerance
    )
    positive_amount = greatest(amount, lit(0))
    falls_short = (
        least(F.sum(positive_amount), F.max(positive_amount) * max_lines)
        < col("gap") - tolerance
    )
    return (
        eligible.groupBy(*COMPANY_MONTH_KEY, "gap")
        .agg(((count("*") <= 2) | falls_short).alias("is_proven"))
        .drop("gap")
    )


def _complete_subsets(
    subsets: DataFrame, lines: DataFrame, tolerance: int
) -> DataFrame:
    """Return the subsets that one more line brings within the tolerance, with that line appended.

    Amounts are bucketed into bands as wide as the acceptable range. If that range contains any line of
    a band, it contains the band's minimum or maximum, so only these two are kept.
    """

    def to_band(amount: Column) -> Column:
        return floor(amount.cast("double") / (2 * tolerance))

    # A range also overlaps the band above its lower bound. Replicate the lines, as their rows are narrower than subsets.
    band_bounds = (
        lines.groupBy(*COMPANY_MONTH_KEY, to_band(col("line.amount")).alias("band"))
        .agg(_line_bounds())
        .withColumn("band", explode(array("band", col("band") - 1)))
    )
    probes = subsets.withColumn("band", to_band(col("residual") - tolerance))
    return (
        lookup(probes, band_bounds, [*COMPANY_MONTH_KEY, "band"], "inner")
        .withColumn("line", explode("ends"))
        .filter(~_contains_line(col("chosen"), col("line")))
        .selectExpr(
            *COMPANY_MONTH_KEY,
            "gap",
            "array_append(chosen, line) AS chosen",
            "residual - line.amount AS residual",
        )
        .filter(F.abs("residual") <= tolerance)
    )


def explain_gaps(
    anomalies: DataFrame, rows: DataFrame, tolerance: int, max_lines: int
) -> DataFrame:
    """Return the best subset for each anomaly, one row per line, using the ``amount`` of the reconciled rows.

    The best subset is the smallest one found within ``tolerance``, or else the closest. If no line reduces the gap,
    the anomaly gets one row with null line columns. ``outcome`` is ``closed``, ``impossible`` or ``not_found``.
    """
    if tolerance <= 0 or max_lines < 2:
        raise ValueError("tolerance must be positive and max_lines at least 2")
    gaps = materialise(anomalies.selectExpr(*COMPANY_MONTH_KEY, "difference AS gap"))
    lines = materialise(_build_candidates(rows, gaps))
    greedy_subsets = materialise(_grow_subsets(lines, tolerance, max_lines))

    empty_subset = array().cast(greedy_subsets.schema["chosen"].dataType)
    subsets = (
        gaps.withColumns({"chosen": empty_subset, "residual": col("gap")})
        .unionByName(greedy_subsets.drop("least", "greatest"))
        .unionByName(
            _complete_subsets(
                _find_completable_subsets(greedy_subsets, tolerance, max_lines),
                lines,
                tolerance,
            )
        )
    )

    abs_residual = F.abs("residual")
    sort_key = struct(
        greatest(abs_residual, lit(tolerance)),
        F.size("chosen"),
        abs_residual,
        "chosen",
        "residual",
    )
    best_subsets = subsets.groupBy(*COMPANY_MONTH_KEY, "gap").agg(
        F.min(sort_key).alias("best")
    )
    closes_gap = F.abs("best.residual") <= tolerance
    is_proven = coalesce("is_proven", lit(True)) | lit(max_lines == 2)
    results = best_subsets.join(
        _check_infeasibility(lines, tolerance, max_lines), COMPANY_MONTH_KEY, "left"
    )
    return results.withColumn("line", explode_outer("best.chosen")).select(
        *COMPANY_MONTH_KEY,
        "gap",
        "line.feed",
        "line.line_id",
        "line.fault",
        "line.amount",
        F.size("best.chosen").alias("set_size"),
        "best.residual",
        closes_gap.alias("closes_gap"),
        when(closes_gap, "closed")
        .when(is_proven, "impossible")
        .otherwise("not_found")
        .alias("outcome"),
    )
