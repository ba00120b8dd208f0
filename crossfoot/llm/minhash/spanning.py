"""Build spanning edges for groups of any size without enumerating all linked pairs.

Each task compares the members of one small *block* and emits one edge per member. Most groups fit in a single block.
Larger groups are split into blocks that share a few *pivots*. The members connected to the most popular pivot form
the group's *core*. They need no further comparison with each other, so a huge group of near-duplicates takes linear
work. Only the remaining members are compared with the whole group, in tiles of two blocks, which ensures that no link
between two components is missed.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crossfoot.folders import materialise
from crossfoot.operators.joins import lookup
from crossfoot.session import spread, get_parallelism

MEMBERS_PER_BLOCK = 64

_TILE_SIDE = 1_024
_BLOCK_BYTES = 1 << 20
_NUM_PIVOTS = 16
_ANCHOR_SCHEMA = pa.schema(
    {
        "group": pa.int64(),
        "row": pa.int64(),
        "anchor": pa.int64(),
        "payload": pa.binary(),
    }
)


class Relation(Protocol):
    """Determines which members are linked by comparing their payloads."""

    def links(self, payloads: Sequence[bytes]) -> Iterator[np.ndarray]:
        """For each payload after the first, yield a mask of the earlier payloads it is linked to."""

    def shortened(
        self, payloads: Sequence[bytes], pivots: Sequence[bytes]
    ) -> Sequence[bytes]:
        """Strip the content common to the pivots from the payloads, preserving the links between payloads."""


def _find_anchors(
    rows: Sequence[int], payloads: Sequence[bytes], relation: Relation
) -> list[int]:
    """Return each member's anchor: the row ID of the first member of its connected component."""
    labels = np.arange(len(rows))
    for i, is_linked in enumerate(relation.links(payloads), start=1):
        if len(linked_labels := labels[:i][is_linked]):
            labels[i] = linked_labels.min()
            if labels[i] < linked_labels.max():
                labels[np.isin(labels, linked_labels)] = labels[i]
    return [rows[i] for i in labels]


def _unpack_members(members: pa.ListArray) -> Iterator[tuple[list[int], list[bytes]]]:
    rows, payloads = (
        members.flatten().field(name).to_pylist() for name in ("row", "payload")
    )
    ends = np.cumsum(pc.list_value_length(members).fill_null(0)).tolist()
    return (
        (rows[start:end], payloads[start:end]) for start, end in zip([0, *ends], ends)
    )


def _link_within_blocks(batch: pa.RecordBatch, relation: Relation) -> pa.RecordBatch:
    """Find each member's ``anchor`` within its block, which is a pivot if the member is connected to one.

    Only members of multi-block groups retain a ``payload``.
    """
    records = []
    group_info = zip(batch["group"].to_pylist(), batch["blocks"].to_pylist())
    for (group, num_blocks), block, pivots in zip(
        group_info, _unpack_members(batch["members"]), _unpack_members(batch["pivots"])
    ):
        rows, payloads = (
            pivot_values + block_values
            for pivot_values, block_values in zip(pivots, block)
        )
        retained_payloads = [None] * len(rows)
        if num_blocks > 1:
            retained_payloads[len(pivots[1]) :] = relation.shortened(
                block[1], pivots[1]
            )
        members = zip(rows, _find_anchors(rows, payloads, relation), retained_payloads)
        records += [
            (group, row, anchor, payload)
            for row, anchor, payload in members
            if payload or row != anchor
        ]
    return pa.RecordBatch.from_struct_array(
        pa.array(records, pa.struct(_ANCHOR_SCHEMA))
    )


def _sizes(members: DataFrame, *keys: str) -> DataFrame:
    return members.groupBy(*keys).agg(
        count("*").alias("count"), F.sum(length("payload")).alias("bytes")
    )


def _block_count(
    num_members: Column, num_bytes: Column, members_per_block: Column | int
) -> Column:
    return greatest(
        ceil(num_members / members_per_block), ceil(num_bytes / _BLOCK_BYTES)
    )


def _pack_members(members: DataFrame, *keys: Column | str) -> DataFrame:
    sorted_members = sort_array(collect_list(struct("row", "payload")))
    return members.groupBy("group", *keys).agg(sorted_members.alias("members"))


def _link_across_blocks(
    members: DataFrame, relation: Relation, members_per_block: int
) -> DataFrame:
    """Return edges covering all links with at least one endpoint outside the group's core.

    Each block is replicated once per tile it belongs to. To limit replication, the block size grows with the group,
    up to a cap, once there are enough tiles for all tasks.
    """
    component_sizes = _sizes(members, "group", "anchor").groupBy("group")
    core = F.max(struct("count", "anchor", "bytes")).alias("core")
    groups = component_sizes.agg(
        core, F.sum("count").alias("count"), F.sum("bytes").alias("bytes")
    ).where("count > core.count")
    tile_side = ceil(
        col("count") / math.sqrt(2 * get_parallelism(members.sparkSession))
    )
    tile_side = least(greatest(tile_side, lit(members_per_block)), lit(_TILE_SIDE))
    groups = groups.select(
        "group",
        col("core.anchor").alias("core"),
        _block_count(
            expr("count - core.count"), expr("bytes - core.bytes"), tile_side
        ).alias("outer"),
        _block_count(col("core.count"), col("core.bytes"), tile_side).alias("inner"),
    )

    outer = col("outer")
    inner = col("inner")
    block = col("block")
    row_hash = xxhash64("row")
    block_id = when(
        col("anchor") == col("core"), outer + pmod(row_hash, inner)
    ).otherwise(pmod(row_hash, outer))
    blocks = _pack_members(
        lookup(members, groups, ["group"], "inner"),
        outer,
        inner,
        block_id.alias("block"),
    )
    partners = sequence(lit(0), when(block < outer, outer + inner).otherwise(outer) - 1)
    tiles = blocks.withColumn("partner", explode(partners)).select(
        "group", sort_array(array(block, "partner")).alias("tile"), "members"
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        rows, payloads = (
            field.to_pylist() for field in pc.list_flatten(tile["members"]).flatten()
        )
        edges = pa.table(
            {"row": rows, "anchor": _find_anchors(rows, payloads, relation)}
        )
        return edges.filter(pc.not_equal(edges["row"], edges["anchor"]))

    return (
        spread(tiles, "group", "tile")
        .groupBy("group", "tile")
        .applyInArrow(link_tile, "row long, anchor long")
    )


def spanning_edges(
    members: DataFrame, relation: Relation, members_per_block: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return edges from ``row`` to ``anchor`` with the same connected components as the links in each ``group``.

    ``members`` must be a materialised table with ``group``, ``row`` and a non-empty ``payload``.
    """
    num_blocks = _block_count(col("count"), col("bytes"), members_per_block).alias(
        "blocks"
    )
    sized = lookup(
        members, _sizes(members, "group").select("group", num_blocks), ["group"]
    )
    sized = spread(
        sized.withColumn("block", pmod(xxhash64("row"), "blocks")), "group", "block"
    )
    packed = materialise(_pack_members(sized, "blocks", "block"))
    pivots = packed.where("blocks > 1 AND block = 0").select(
        "group", F.slice("members", 1, _NUM_PIVOTS).alias("pivots")
    )
    blocks_with_pivots = lookup(packed.where("blocks > 1"), pivots, ["group"])

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_link_within_blocks(batch, relation) for batch in batches)

    all_blocks = packed.where("blocks = 1").unionByName(
        blocks_with_pivots, allowMissingColumns=True
    )
    anchors = materialise(
        all_blocks.mapInArrow(link_batches, from_arrow_schema(_ANCHOR_SCHEMA))
    )
    edges = anchors.where("row != anchor").select("row", "anchor")
    pending = anchors.where(isnotnull("payload"))
    return (
        edges
        if pending.isEmpty()
        else edges.unionByName(
            _link_across_blocks(pending, relation, members_per_block)
        )
    )
