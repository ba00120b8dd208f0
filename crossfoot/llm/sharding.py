"""Sharding by balanced label propagation (Ugander and Backstrom, 2013).

Documents are neighbours if they share a group key, such as their text, their host or a hyperlink between them.
Edges are never materialised: each group is summarised by its member count per shard. In every sweep, each linked
document proposes a move to the shard with most of its neighbours. A shard accepts the highest-affinity proposals up
to its quota, an equal share of the total bytes. Rejected and unlinked documents then fill the remaining capacity.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from crossfoot.folders import materialise
from crossfoot.llm.frames import (
    count_below,
    lane,
    stage_documents,
    unpack_document,
    with_offset,
)
from crossfoot.llm.texts import text_digest, text_or_empty
from crossfoot.operators.joins import lookup

# Salt each group into subgroups of about this many members per shard, so no single task sorts a whole large group.
_SUBGROUP_SIZE = 16


def duplicate_text_groups() -> Column:
    """Return the group keys that link documents with identical text."""
    return array(text_digest(text_or_empty()))


def _fill_shards_to_quota(
    unassigned: DataFrame, loads: Sequence[int], quota: float
) -> DataFrame:
    """Fill each shard's remaining capacity with documents, ordered by preferred ``shard`` and ``place``."""
    bucketed = unassigned.withColumn(
        "lane", lane(unassigned.sparkSession, col("place"))
    )
    offsets = with_offset(
        bucketed,
        col("size"),
        within=[],
        pieces=["shard", "lane"],
        order=["place", "draw", "row"],
    )
    boundaries = list(accumulate(quota - load for load in loads))
    shard_index = count_below(col("offset") + col("size") / 2, boundaries)
    return offsets.select("row", least(shard_index, lit(len(loads) - 1)).alias("shard"))


def _count_members_per_shard(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Count each group's members per shard, as the ``present`` column."""
    return materialise(
        members.join(assignments, "row")
        .groupBy("group", "shard")
        .agg(count("*").alias("present"))
    )


def _count_cut_edges(member_counts: DataFrame) -> float:
    """Count the document pairs that share a group but not a shard."""
    n_members = col("present").cast("double")
    group_cuts = member_counts.groupBy("group").agg(
        ((F.sum(n_members) ** 2 - F.sum(n_members**2)) / 2).alias("cut")
    )
    return group_cuts.select(F.sum("cut")).first()[0] or 0.0


def _propose_moves(
    members: DataFrame, assignments: DataFrame, member_counts: DataFrame, sweep: int
) -> DataFrame:
    """Return each linked document's preferred ``shard``, with its affinity (``pull``) and priority (``urgency``).

    A document counts once as its own neighbour, and ties are broken the same way for a whole group, so that two
    linked documents converge on one shard instead of swapping shards.
    """
    is_current_shard = (col("shard") == col("home")).cast("int")
    affinity = F.sum(col("present") - is_current_shard) + F.max(is_current_shard)
    candidates = members.join(
        assignments.withColumnRenamed("shard", "home"), "row"
    ).join(member_counts, "group")
    scores = candidates.groupBy("row", "shard").agg(
        affinity.alias("pull"), F.min("group").alias("group")
    )
    rank = struct("pull", xxhash64("group", "shard", lit(sweep)), "shard", "group")
    best = (
        scores.groupBy("row")
        .agg(F.max(rank).alias("best"))
        .select("row", "best.pull", "best.shard", "best.group")
    )
    return best.withColumn("urgency", -floor(log2("pull")))


def _propagate_labels(
    nodes: DataFrame, proposals: DataFrame, n_shards: int, quota: float
) -> DataFrame:
    """Run one label propagation sweep and return the new ``shard`` of every ``row``."""
    salt = pmod("draw", ceil(col("pull") / _SUBGROUP_SIZE))
    candidates = nodes.join(proposals, "row").withColumn(
        "place", xxhash64("group", salt)
    )
    candidates = materialise(
        candidates.withColumn("lane", lane(nodes.sparkSession, col("place")))
    )
    offsets = with_offset(
        candidates,
        col("size"),
        within=["shard"],
        pieces=["urgency", "lane"],
        order=["place", "draw", "row"],
    )
    moves = materialise(
        offsets.withColumn("admitted", col("offset") + col("size") <= quota)
    )

    accepted = moves.filter("admitted")
    loads = dict(accepted.groupBy("shard").agg(F.sum("size")).collect())
    # Assign rejected documents before unlinked ones, ordered by preferred shard, to keep them co-located.
    unlinked = nodes.join(moves, "row", "left_anti").withColumns(
        {"place": col("draw"), "shard": lit(n_shards)}
    )
    unassigned = (
        moves.filter("NOT admitted").select(unlinked.columns).unionByName(unlinked)
    )
    reassigned = _fill_shards_to_quota(
        unassigned, [loads.get(shard, 0) for shard in range(n_shards)], quota
    )
    return materialise(accepted.select("row", "shard").unionByName(reassigned))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    groups: Column,
    *,
    max_sweeps: int = 8,
    columns: Sequence[str] = ("*",),
) -> DataFrame:
    """Return each document's ``columns`` with its ``size``, its ``shard`` and a consecutive ``slot`` in that shard.

    ``size`` is the text's UTF-8 byte length plus one, so null and empty texts have size 1. No shard deviates from an
    equal share by more than the size of the largest document. ``groups`` is an array of keys per document; null keys
    and null arrays create no edges. A group larger than a shard is split across several. Iteration stops when a sweep
    fails to reduce the edge cut, and the previous assignment is kept. Ties are broken by a hash of id and text.
    """
    text = text_or_empty()
    staged_docs = stage_documents(
        docs,
        columns,
        size=octet_length(text).cast("long") + 1,
        draw=xxhash64("doc_id", text),
        groups=array_distinct(
            transform(array_compact(groups), lambda key: xxhash64(key))
        ),
    )
    nodes = staged_docs.select("row", "size", "draw")
    quota = (nodes.select(F.sum("size")).first()[0] or 0) / n_shards
    exploded = staged_docs.select("row", explode("groups").alias("group"))
    members = materialise(
        lookup(
            exploded,
            exploded.groupBy("group").count().filter("count > 1"),
            ["group"],
            "left_semi",
        )
    )

    unassigned = nodes.withColumns({"place": col("draw"), "shard": lit(n_shards)})
    assignments = materialise(_fill_shards_to_quota(unassigned, [0] * n_shards, quota))
    member_counts = _count_members_per_shard(members, assignments)
    edge_cut = _count_cut_edges(member_counts)
    for sweep in range(max_sweeps):
        if edge_cut == 0:
            break
        updated = _propagate_labels(
            nodes,
            _propose_moves(members, assignments, member_counts, sweep),
            n_shards,
            quota,
        )
        member_counts = _count_members_per_shard(members, updated)
        if (new_edge_cut := _count_cut_edges(member_counts)) >= edge_cut:
            break
        assignments, edge_cut = updated, new_edge_cut

    sharded = staged_docs.join(assignments, "row").withColumn(
        "lane", lane(docs.sparkSession, col("draw"))
    )
    numbered = with_offset(
        sharded, lit(1), within=["shard"], pieces=["lane"], order=["draw", "row"]
    )
    return unpack_document(
        numbered.withColumnRenamed("offset", "slot"), "size", "shard", "slot"
    )
