"""A recursive similarity join in the metric space of Jaccard distance.

Pivots partition a region into Voronoi cells. Each set is a ``home`` member of one cell, and a ``probe`` in every
cell where the triangle inequality cannot rule out a match (Jacox and Samet, "Metric Space Similarity Joins",
2008). Each set is therefore compared with each match exactly once, as a probe in that match's home cell. Spark
splits regions that are too large for one task, and each task continues partitioning locally.

The inequality also guarantees links: all sets within half the join radius of a pivot match each other. Links in
such a *clique* are only counted, so a large group of near-duplicates needs no pairwise comparisons.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    arrow_udf,
    bool_or,
    ceil,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from crossfoot.folders import materialise
from crossfoot.llm.frames import broadcast_if_small
from crossfoot.llm.jaccard.sets import SetIndex, majority_shingles, stored_sets
from crossfoot.operators.joins import lookup
from crossfoot.session import get_parallelism

SHINGLES_PER_TASK = 1_000_000

# A tile costs homes x probes comparisons, so the target set count per side is clamped, even for very small sets.
_LEAST_SIDE, _LONGEST_SIDE = 128, 1_024
_NUM_PIVOTS = 32
_LEAF_SIZE = 4
# Sets farther than this from all pivots go to an outlier cell, instead of lying on every cell boundary.
_PIVOT_SEPARATION = 0.5
# A cell that retains more than this fraction of its parent region is not split again.
_SPLIT_PROGRESS_RATIO = 0.9
_EPSILON = 1e-9
_SET_OVERHEAD = 64
_TILE_COLUMNS = ["region", "tile", "row", "draw", "copies", "shingles", "home", "probe"]


def _select_pivots(candidates: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return one central pivot per cluster of candidates. Nearby pivots would put all sets on a cell boundary."""
    index = SetIndex(candidates)
    is_unassigned = np.ones(len(candidates), bool)
    pivots = []
    while is_unassigned.any():
        seed = candidates[is_unassigned.argmax()]
        cluster = np.flatnonzero(
            is_unassigned & (index.distances(seed) <= _PIVOT_SEPARATION)
        )
        pivots.append(majority_shingles([candidates[i] for i in cluster]))
        is_unassigned[cluster] = False
    return pivots


def pivot_distances(
    sets: Sequence[np.ndarray], pivots: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the set-to-pivot distance matrix, with a constant last column for the outlier cell's virtual pivot."""
    index = SetIndex(pivots)
    return np.array(
        [[*index.distances(shingles), _PIVOT_SEPARATION] for shingles in sets]
    )


def voronoi_cells(
    distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two set-by-cell masks: each set's home cell, and the cells that may hold a match within ``radius``."""
    min_distance = distances.min(axis=1)
    window = (
        distances
        <= np.minimum(min_distance + 2 * radius, _PIVOT_SEPARATION + radius)[:, None]
        + _EPSILON
    )
    window[:, -1] = min_distance + radius + _EPSILON >= _PIVOT_SEPARATION
    return distances.argmin(axis=1)[:, None] == np.arange(distances.shape[1]), window


def _iter_leaf_cells(
    sets: Sequence[np.ndarray], homes: np.ndarray, probes: np.ndarray, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Partition recursively and yield the homes and probes of each leaf cell as indices into ``sets``."""
    if len(homes) <= _LEAF_SIZE or not len(probes):
        yield homes, probes
        return
    members = np.union1d(homes, probes)
    pivots = _select_pivots([sets[i] for i in homes[:_NUM_PIVOTS]])
    in_cell, window = voronoi_cells(
        pivot_distances([sets[i] for i in members], pivots), radius
    )
    for is_home, is_probe in zip(
        in_cell[members.searchsorted(homes)].T, window[members.searchsorted(probes)].T
    ):
        if is_home.mean() <= _SPLIT_PROGRESS_RATIO:
            yield from _iter_leaf_cells(sets, homes[is_home], probes[is_probe], radius)
        else:
            yield homes[is_home], probes[is_probe]


def _symmetric_difference(shingles: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Delta-encode a set against the majority set ``usual``. Applying this to a delta restores the set."""
    return np.setxor1d(shingles, usual, assume_unique=True)


def _join_in_task(members: pa.Table, percent: int) -> pa.Table:
    """Return each member's link count to the homes, weighted by their ``copies``, and its minimum connected row.

    If an entry has a null ``row``, the members are delta-encoded against its shingles.
    """
    majority_sets = stored_sets(members.filter(members["row"].is_null())["shingles"])
    members = members.filter(members["row"].is_valid()).sort_by("draw")
    sets = [
        reduce(_symmetric_difference, majority_sets, stored)
        for stored in stored_sets(members["shingles"])
    ]
    rows, copies, is_home, is_probe = (
        members[name].to_numpy() for name in ("row", "copies", "home", "probe")
    )
    anchors = rows.copy()
    link_counts = np.zeros(len(rows), np.int64)
    for homes, probes in _iter_leaf_cells(
        sets, np.flatnonzero(is_home), np.flatnonzero(is_probe), 1 - percent / 100
    ):
        if not len(homes) or not len(probes):
            continue
        index = SetIndex([sets[i] for i in homes])
        for probe in probes:
            intersection, union = index.overlaps(sets[probe])
            matches = homes[(100 * intersection >= percent * union) & (homes != probe)]
            link_counts[probe] += copies[matches].sum()
            linked_anchors = np.append(anchors[matches], anchors[probe])
            if linked_anchors.min() < linked_anchors.max():
                anchors[np.isin(anchors, linked_anchors)] = linked_anchors.min()
    return pa.table({"row": rows, "anchor": anchors, "links": link_counts})


def _find_large_regions(members: DataFrame, task_shingles: int) -> DataFrame:
    """Find regions that need multiple ``home_blocks`` or ``probe_blocks``, flagging those to split with ``is_cut``.

    Every set is replicated once per block of the other role, so blocks grow once there is a tile for every task.
    """

    def count_blocks(role: str) -> Column:
        num_sets = count_if(role)
        role_load = F.sum(when(col(role), col("load")))
        block_size = num_sets / math.sqrt(get_parallelism(members.sparkSession))
        block_size = least(greatest(block_size, lit(_LEAST_SIDE)), lit(_LONGEST_SIDE))
        return greatest(
            ceil(role_load / task_shingles), ceil(num_sets / block_size)
        ).alias(f"{role}_blocks")

    home_load = F.sum(when(col("home"), col("load")))
    has_shrunk = isnull("parent_load") | (
        home_load <= _SPLIT_PROGRESS_RATIO * col("parent_load")
    )
    should_split = (
        ((home_load > task_shingles) | (count_if("home") > _LONGEST_SIDE))
        & bool_or("probe")
        & has_shrunk
    )
    regions = members.groupBy("region", "parent_load")
    regions = regions.agg(
        home_load.alias("home_load"),
        count_blocks("home"),
        count_blocks("probe"),
        should_split.alias("is_cut"),
    )
    return regions.filter("home_blocks > 1 OR probe_blocks > 1").drop("parent_load")


def _sample_pivot_candidates(members: DataFrame) -> DataFrame:
    """Sample one home set as ``pivot`` per region and hash bucket (``turn``), allowing map-side partial aggregation."""
    bucket = pmod("draw", lit(_NUM_PIVOTS)).alias("turn")
    grouped = members.filter("home").groupBy(
        "region", "home_blocks", "probe_blocks", bucket
    )
    return grouped.agg(min_by("shingles", "draw").alias("pivot"))


def _assign_cells(block: pa.Table, candidates: pa.Table, radius: float) -> pa.Table:
    """Assign the members of one block to their new ``cell``. Each Voronoi cell is split into a core and a shell.

    All of a cell's probes go to the shell. Core homes are emitted twice: in a clique with the core's own probes,
    and in a separate cell for nearby probes outside the core.
    """
    pivots = _select_pivots(stored_sets(candidates.sort_by("turn")["pivot"]))
    distances = pivot_distances(stored_sets(block["shingles"]), pivots)
    in_cell, window = voronoi_cells(distances, radius)
    is_home = in_cell & block["home"].to_numpy()[:, None]
    is_probe = window & block["probe"].to_numpy()[:, None]
    in_core = distances <= radius / 2 - _EPSILON
    near_core = distances <= 1.5 * radius + _EPSILON
    is_home = np.hstack([is_home & in_core, is_home & in_core, is_home & ~in_core])
    is_probe = np.hstack(
        [is_probe & in_core, is_probe & ~in_core & near_core, is_probe]
    )

    member, cell = np.nonzero(is_home | is_probe)
    roles = {
        "home": is_home[member, cell],
        "probe": is_probe[member, cell],
        "is_clique": cell <= len(pivots),
        "cell": cell,
    }
    return pa.table(dict(zip(block.column_names, block.take(member).columns)) | roles)


def _split_regions(members: DataFrame, radius: float) -> DataFrame:
    """Partition large regions into cells. Every block of a region receives the same pivot candidates."""
    num_blocks = col("home_blocks") + col("probe_blocks")
    block_id = explode(sequence(lit(0), num_blocks - 1)).alias("for_block")
    candidates = _sample_pivot_candidates(members).select(
        col("region").alias("of_region"), block_id, "turn", "pivot"
    )
    blocks = members.withColumns(
        {"parent_load": col("home_load"), "cell": pmod("draw", num_blocks)}
    )
    blocks = blocks.drop("home_load", "home_blocks", "probe_blocks", "is_cut")

    def partition_block(block: pa.Table, block_candidates: pa.Table) -> pa.Table:
        return _assign_cells(block, block_candidates, radius) if len(block) else block

    cogrouped = blocks.groupBy("region", "cell").cogroup(
        candidates.groupBy("of_region", "for_block")
    )
    partitioned = cogrouped.applyInArrow(partition_block, blocks.schema.toNullable())
    return partitioned.withColumn("region", concat_ws("/", "region", "cell")).drop(
        "cell"
    )


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    """Compute the result of :func:`_join_in_task` for fully connected regions without comparing sets."""
    home_copies = when(col("home"), col("copies")).otherwise(0)
    totals = cliques.groupBy("region").agg(
        F.min("row").alias("anchor"), F.sum(home_copies).alias("at_home")
    )
    link_count = when(col("probe"), col("at_home") - home_copies).otherwise(0)
    return lookup(cliques, totals, ["region"]).select(
        "row", "anchor", link_count.alias("links")
    )


def _compute_majority_set(drawn: pa.Table) -> pa.Table:
    majority_set = majority_shingles(stored_sets(drawn["pivot"])).tobytes()
    return drawn.select(["region", "home_blocks", "probe_blocks"])[:1].append_column(
        "usual", [[majority_set]]
    )


def _oddities() -> Column:
    @arrow_udf("binary")
    def delta_encode(shingles: pa.Array, usual: pa.Array) -> pa.Array:
        return pa.array(
            [
                delta.tobytes()
                for delta in map(
                    _symmetric_difference, *map(stored_sets, (shingles, usual))
                )
            ],
            pa.binary(),
        )

    return delta_encode("shingles", "usual")


def _build_tiles(members: DataFrame) -> DataFrame:
    """Split large regions into tiles, each pairing a block of homes with a block of probes.

    These sets share most of their shingles, so each tile receives the majority set once and only a delta per set.
    """
    schema = "region string, home_blocks long, probe_blocks long, usual binary"
    majority_sets = materialise(
        _sample_pivot_candidates(members)
        .groupBy("region")
        .applyInArrow(_compute_majority_set, schema)
    )
    members = lookup(
        members, majority_sets.select("region", "usual"), ["region"]
    ).withColumn("shingles", _oddities())
    home_blocks = col("home_blocks")
    probe_blocks = col("probe_blocks")
    home_block_id = pmod("draw", home_blocks)
    probe_block_id = pmod("draw", probe_blocks)

    def get_tile_ids(
        role: str, num_blocks: Column, to_tile_id: Callable[[Column], Column]
    ) -> Column:
        return F.filter(
            transform(sequence(lit(0), num_blocks - 1), to_tile_id), lambda _: col(role)
        )

    home_tiles = get_tile_ids(
        "home", probe_blocks, lambda block_id: block_id * home_blocks + home_block_id
    )
    probe_tiles = get_tile_ids(
        "probe", home_blocks, lambda block_id: probe_block_id * home_blocks + block_id
    )
    tiled = members.withColumn("tile", explode(array_union(home_tiles, probe_tiles)))
    is_home = col("home") & (col("tile") % home_blocks == home_block_id)
    is_probe = col("probe") & (floor(col("tile") / home_blocks) == probe_block_id)
    tile_id = explode(sequence(lit(0), home_blocks * probe_blocks - 1)).alias("tile")
    majority_rows = majority_sets.select(
        "region", tile_id, col("usual").alias("shingles")
    )
    tiled = tiled.withColumns({"home": is_home, "probe": is_probe}).select(
        _TILE_COLUMNS
    )
    return tiled.unionByName(majority_rows, allowMissingColumns=True)


def metric_join(
    sets: DataFrame, percent: int, task_shingles: int = SHINGLES_PER_TASK
) -> DataFrame:
    """Self-join each ``neighbourhood`` on ``shingles`` with a Jaccard similarity of at least ``percent``.

    A ``row`` may appear several times in the result. Its ``links`` sum to the ``copies`` of all its matches, and the
    edges from rows to their ``anchor`` give the same connected components as the links. A task holds at most about a
    thousand homes with ``task_shingles`` shingles, and as many probes. A larger region that pivots cannot split, such
    as a group of near-duplicates whose pairwise similarities are close to the threshold, is joined tile by tile.
    """
    members = sets.select(
        col("neighbourhood").cast("string").alias("region"),
        "row",
        xxhash64("row").alias("draw"),
        "copies",
        (col("n_shingles") + _SET_OVERHEAD).alias("load"),
        lit(True).alias("home"),
        lit(True).alias("probe"),
        lit(False).alias("is_clique"),
        "shingles",
        lit(None).cast("long").alias("parent_load"),
    )
    members = materialise(members)
    tile_dfs = []
    clique_results = []
    while True:
        large_regions = broadcast_if_small(_find_large_regions(members, task_shingles))
        sized_members = members.join(large_regions, "region", "left")
        tile_dfs.append(
            sized_members.filter(isnull("home_blocks"))
            .withColumn("tile", lit(0))
            .select(_TILE_COLUMNS)
        )
        # A large region with only homes or only probes has nothing to join.
        is_tiled = expr("home_blocks > 0 AND probe_blocks > 0 AND NOT is_cut")
        needs_tiling, needs_split = large_regions.select(
            bool_or(is_tiled), bool_or("is_cut")
        ).first()
        if needs_tiling:
            tile_dfs.append(_build_tiles(sized_members.filter(is_tiled)))
        if not needs_split:
            break
        partitioned = materialise(
            _split_regions(sized_members.filter("is_cut"), 1 - percent / 100)
        )
        clique_results.append(_count_clique_links(partitioned.filter("is_clique")))
        members = partitioned.filter("NOT is_clique")

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_in_task(tile, percent)

    # Distribute each region's tiles across tasks round-robin.
    num_tasks = get_parallelism(sets.sparkSession)
    tiles = reduce(DataFrame.unionByName, tile_dfs)
    tiles = tiles.withColumn(
        "task",
        pmod(F.hash("region") + col("tile").cast("long"), lit(num_tasks)).cast("int"),
    )
    tiles = tiles.repartitionById(num_tasks, "task").groupBy("task", "region", "tile")
    return reduce(
        DataFrame.unionByName,
        clique_results,
        tiles.applyInArrow(join_tile, "row long, anchor long, links long"),
    )
