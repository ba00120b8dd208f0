"""Company registry checks: ownership, registered systems and duplicate registrations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from crossfoot.functions.amounts import TOTAL_TYPE, total
from crossfoot.functions.text import normalise
from crossfoot.operators.gaps import signed_gap_contribution
from crossfoot.operators.graphs import connected_components, aggregate_subtrees
from crossfoot.operators.joins import lookup
from crossfoot.operators.lines import is_export
from crossfoot.session import spread
from crossfoot.sources.feeds import LEDGER, is_feed


def find_registry_violations(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Find bookings with an unknown company, or a missing or unregistered system or account code."""
    is_ledger = is_feed(LEDGER)
    used_code = when(is_ledger, col("account_code")).otherwise(col("application_code"))
    usage = (
        df.filter(~is_ledger | is_export())
        .groupBy("feed", "company_code", used_code.alias("used_code"))
        .agg(count("*").alias("row_count"), total("net_amount").alias("net_total"))
    )
    registered_codes = when(is_ledger, col("account_codes")).otherwise(
        col("application_codes")
    )
    reason = (
        when(isnull("listed"), "unknown_company")
        .when(isnull("used_code"), "missing_code")
        .when(
            ~array_contains(registered_codes, col("used_code")).eqNullSafe(True),
            "unregistered_code",
        )
    )
    return (
        usage.join(companies.withColumn("listed", lit(True)), "company_code", "left")
        .select(
            "feed",
            "company_code",
            "used_code",
            reason.alias("reason"),
            "row_count",
            "net_total",
        )
        .filter(isnotnull("reason"))
    )


def compute_group_gaps(lines: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute each registered company's own net gap and roll it up the ownership hierarchy."""
    gaps = lines.groupBy("company_code").agg(
        F.sum(signed_gap_contribution(col("net_amount"))).alias("gap")
    )
    registered_parents = companies.selectExpr(
        "company_code AS parent_code", "company_code AS parent"
    )
    nodes = (
        companies.join(registered_parents, "parent_code", "left")
        .join(gaps, "company_code", "left")
        .selectExpr(
            "company_code AS node",
            "parent",
            f"CAST(coalesce(gap, 0) AS {TOTAL_TYPE}) AS value",
        )
    )
    return aggregate_subtrees(nodes).selectExpr(
        "node AS company_code",
        "value AS own_gap",
        "size AS member_count",
        "total AS group_gap",
    )


def _hash_deletion_variants(names: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each single-character deletion of a name; ``position`` 0 is the full name.

    A string's hash is the XOR of its (position, character) hashes. A deletion shifts later characters left
    by one, so cumulative XORs give all variants in time linear in the name's length.
    """
    char_array = array_prepend(split("name", ""), "")
    chars_df = names.select("first_code", posexplode(char_array).alias("position", "c"))
    name_window = Window.partitionBy("first_code").orderBy("position")
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def hash64(seed: int) -> Column:
        char_hash, shifted_hash = (
            expr(f"if(c = '', 0, xxhash64({seed}, position - {shift}, c))")
            for shift in (0, 1)
        )
        prefix = bit_xor(char_hash).over(running_window).bitwiseXOR(char_hash)
        suffix = (
            bit_xor(shifted_hash)
            .over(full_window)
            .bitwiseXOR(bit_xor(shifted_hash).over(running_window))
        )
        return when(
            col("position") == 0, bit_xor(char_hash).over(full_window)
        ).otherwise(prefix.bitwiseXOR(suffix))

    return chars_df.select(
        "first_code", "position", struct(hash64(1), hash64(2)).alias("variant")
    )


def _build_single_edit_edges(names: DataFrame) -> DataFrame:
    """Build edges that connect distinct names if and only if a chain of single edits connects them.

    Each name is expanded to itself and its single-character deletions. Names that match after deleting
    the same position differ by a substitution; a deletion that matches another full name indicates an
    insertion. Each variant links to one representative rather than to every match, and the alphabet
    size bounds the number of matches per variant.
    """
    full_name_match = F.min(when(col("position") == 0, col("first_code"))).over(
        Window.partitionBy("variant")
    )
    position_match = F.min("first_code").over(
        Window.partitionBy("variant").orderBy("position").rangeBetween(0, 0)
    )
    return _hash_deletion_variants(names).select(
        "first_code", coalesce(full_name_match, position_match).alias("company_code")
    )


def find_duplicate_clusters(companies: DataFrame, min_length: int) -> DataFrame:
    """Cluster companies whose normalised names are transitively linked by an edit distance of at most 1."""
    normalised = companies.select(
        "company_code", normalise(col("company_name")).alias("name")
    ).filter(length("name") >= min_length)
    names = normalised.groupBy("name").agg(F.min("company_code").alias("first_code"))
    exact_edges = lookup(normalised, names, ["name"]).drop("name")
    fuzzy_edges = _build_single_edit_edges(spread(names, "first_code"))
    members = connected_components(exact_edges.unionByName(fuzzy_edges))
    cluster_sizes = members.groupBy("component").count()
    return lookup(members, cluster_sizes, ["component"]).selectExpr(
        "node AS company_code", "component AS cluster_code", "count AS cluster_size"
    )
