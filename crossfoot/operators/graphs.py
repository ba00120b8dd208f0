"""Iterative graph algorithms that keep one row per node or edge in every iteration.

In both, the number of iterations is logarithmic in the longest path. Each iteration is checkpointed
to the shared directory, so losing an executor recomputes at most part of one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    try_sum,
)

from crossfoot.folders import materialise
from crossfoot.operators.joins import lookup


def _with_min_neighbour(edges: DataFrame, endpoint: str) -> DataFrame:
    """Add ``least``, the minimum of the smaller neighbours of each edge's ``endpoint``, or null if it has none."""
    min_neighbours = edges.groupBy(col("high").alias(endpoint)).agg(
        F.min("low").alias("least")
    )
    return lookup(edges, min_neighbours, [endpoint])


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that is connected to another with the minimum node of its ``component``.

    ``input_edges`` has two node columns. Edges are rewired by alternating large-star and small-star steps
    until only stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014).
    """
    endpoints = input_edges.columns
    edges = input_edges.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges = materialise(edges.filter("high > low").distinct())
    while True:
        large_star = _with_min_neighbour(edges, "low").selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = _with_min_neighbour(large_star, "high").selectExpr(
            "if(low = least, high, low) AS high",
            "least AS low",
            "moved OR low != least AS moved",
        )
        edges = materialise(
            small_star.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            ).distinct()


def _pointer_doubling_step(nodes: DataFrame) -> DataFrame:
    """Run one iteration of pointer doubling.

    On input, ``jump`` is a node's n-th ancestor, ``size`` and ``total`` cover its descendants fewer than
    n hops away, and ``least`` is the minimum of the first n nodes on its ancestor path. On output, the same
    invariant holds for 2n. ``reached`` is true if any node jumped to it. A reached node is ``circling`` if
    one of those was reached in the previous iteration and its ancestor has the same ``least`` (``least_ahead``).
    """
    ancestors = nodes.selectExpr(
        "node AS jump", "jump AS next_jump", "least AS least_ahead"
    )
    nodes_with_ancestor = nodes.drop("least_ahead").join(ancestors, "jump", "left")
    node_state = nodes_with_ancestor.selectExpr(
        "node", "value", "size", "total", "next_jump AS jump", "least", "least_ahead"
    )
    messages_to_ancestors = nodes.filter(isnotnull("jump")).selectExpr(
        "jump AS node", "size", "total", "reached AS giver_reached"
    )
    return (
        node_state.unionByName(messages_to_ancestors, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in ("value", "jump", "least_ahead")),
            # Sums on a cycle accumulate repeatedly and may overflow; they are replaced at the end.
            *(try_sum(name).alias(name) for name in ("size", "total")),
            least(F.max("least"), F.max("least_ahead")).alias("least"),
            F.max("giver_reached").isNotNull().alias("reached"),
            (
                F.max("giver_reached") & F.max("least").eqNullSafe(F.max("least_ahead"))
            ).alias("circling"),
        )
    )


def aggregate_subtrees(nodes: DataFrame) -> DataFrame:
    """Compute the ``size`` and summed ``value`` (``total``) of each ``node``'s subtree, including the node itself.

    ``parent`` is another node in the input or null. Paths may be of any length and may end in a cycle, whose
    nodes all have the same descendants. The transitive closure is never built.
    """
    active_nodes = materialise(
        nodes.selectExpr(
            "node",
            "value",
            "1L AS size",
            "value AS total",
            "parent AS jump",
            "node AS least",
            "TRUE AS reached",
        )
    )
    is_finished = isnull("jump") & ~col("reached")
    results = []
    while True:
        updated_nodes = materialise(_pointer_doubling_step(active_nodes))
        results.append(updated_nodes.filter(is_finished))
        active_nodes = updated_nodes.filter(~is_finished)
        # Converged when all pointers target cycle nodes and each cycle's nodes share the same minimum.
        if updated_nodes.filter("reached AND NOT circling").isEmpty():
            break

    cycle_totals = active_nodes.groupBy("least_ahead").agg(
        count("*").alias("size"), F.sum("value").alias("total")
    )
    results.append(active_nodes.filter("NOT reached"))
    results.append(
        lookup(
            active_nodes.filter("reached").drop("size", "total"),
            cycle_totals,
            ["least_ahead"],
        )
    )
    return reduce(
        DataFrame.unionByName,
        (df.select("node", "value", "size", "total") for df in results),
    )
