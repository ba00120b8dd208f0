"""Subtree totals by parallel tree contraction (Miller and Reif, "Parallel Tree Contraction", 1985).

*Rake* removes all leaves, and *compress* removes about a third of the nodes in single-child chains. A removed node's
weights are added to its parent, preserving the invariant that a node's total is its weight plus the totals of its
remaining children. Each round removes a constant fraction of the nodes, regardless of the tree's shape. The rounds are
then undone in reverse: a raked node's total is its final weight, and a compressed node adds its former child's total.

The nodes are checkpointed to the shared folder every few rounds, so executor loss recomputes at most those rounds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from crossfoot.folders import materialise

_ROUNDS_PER_TABLE = 3


def with_children(tree: DataFrame) -> DataFrame:
    """Add the child count as ``children`` and the XOR of the child ids as ``child``, which identifies an only child."""
    child_stats = tree.groupBy(col("parent").alias("node"))
    child_stats = child_stats.agg(
        count("*").alias("children"), bit_xor("node").alias("child")
    )
    return tree.join(child_stats, "node", "left").fillna({"children": 0, "child": 0})


def _make_removal_step(
    chosen: Column, weights: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform that runs one contraction ``step`` and marks the ``chosen`` nodes as removed (``gone``).

    Chosen nodes must have at most one child, and no two may be adjacent. Each emits an update for its parent and its
    child, and a single shuffle merges every node with its updates. Updates are partially aggregated before the
    shuffle, so a parent with many leaves does not cause skew.
    """
    agg_funcs = dict.fromkeys([*weights, "children"], F.sum) | dict.fromkeys(
        ["parent", "child"], bit_xor
    )
    agg_funcs |= dict.fromkeys(["gone", "step"], F.max)
    cols = {name: col(name) for name in ("node", *agg_funcs)}
    node, parent, child, children, is_removed = (
        cols[name] for name in ("node", "parent", "child", "children", "gone")
    )
    should_remove = chosen & ~is_removed
    weight_cols = {name: cols[name] for name in weights}

    def make_row(**fields: Column) -> Column:
        return struct(*(fields.get(name, lit(None)).alias(name) for name in cols))

    updates = array(
        make_row(
            **cols
            | {
                "gone": is_removed | should_remove,
                "step": cols["step"] + (~is_removed).cast("int"),
            }
        ),
        make_row(
            node=when(should_remove, parent),
            children=children - 1,
            child=node.bitwiseXOR(child),
            **weight_cols
        ),
        make_row(
            node=when(should_remove & (children == 1), child),
            parent=node.bitwiseXOR(parent),
        ),
    )
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    return (
        lambda nodes: nodes.select(inline(updates))
        .filter(node.isNotNull())
        .groupBy(node)
        .agg(*agg_exprs)
    )


def _should_compress() -> Column:
    """Return whether a node has a parent and exactly one child, and a lower hash than both in this step."""
    node_hash, parent_hash, child_hash = (
        xxhash64("step", name) for name in ("node", "parent", "child")
    )
    return (
        expr("children = 1 AND parent IS NOT NULL")
        & (node_hash < parent_hash)
        & (node_hash < child_hash)
    )


def _expand(
    totals: DataFrame, compressed: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Undo one compress step by adding the nodes it removed to the ``totals`` of the nodes that remained."""
    joined = totals.join(
        compressed.select("child", struct("node", *weights)).toDF("node", "above"),
        "node",
        "left",
    )
    parent_totals = struct(
        "above.node",
        *((col(name) + col("above")[name]).alias(name) for name in weights)
    )
    return joined.select(inline(array(struct("node", *weights), parent_totals))).filter(
        isnotnull("node")
    )


def subtree_totals(tree: DataFrame, weights: Sequence[str]) -> DataFrame:
    """Return every ``node`` with each integer column in ``weights`` summed over its subtree, including itself.

    ``tree`` must come from :func:`with_children`. Node ids are unique longs, and ``parent`` is a node id, or null for
    a root. Multiple roots are allowed. Raises ``ValueError`` on a cycle.
    """
    nodes = tree.selectExpr(
        "node", *weights, "parent", "children", "child", "FALSE AS gone", "0 AS step"
    )
    checkpoints, is_leaf = [], col("children") == 0
    rake = _make_removal_step(is_leaf, weights)
    compress = _make_removal_step(_should_compress(), weights)
    while True:
        for _ in range(_ROUNDS_PER_TABLE):
            nodes = compress(rake(nodes))
        df, is_removed = materialise(nodes), col("gone")
        compress_steps = sort_array(
            collect_set(when(is_removed & ~is_leaf, col("step"))), asc=False
        )
        steps, n_active, n_leaves = df.select(
            compress_steps, count_if(~is_removed), count_if(~is_removed & is_leaf)
        ).first()
        checkpoints.append((df.filter(is_removed), steps))
        nodes = df.filter(~is_removed)
        if n_active == n_leaves:
            break
        if not n_leaves:
            raise ValueError("the parents form a cycle")

    totals = nodes.select("node", *weights)
    for removed_nodes, steps in reversed(checkpoints):
        totals = totals.union(removed_nodes.filter(is_leaf).select(totals.columns))
        for step in steps:
            totals = _expand(totals, removed_nodes.filter(col("step") == step), weights)
    return totals
