"""Mix sources to target weights with a low-discrepancy schedule, using Spark built-in functions.

Each source's documents are shuffled into a repeating stream of words, which is split into fixed-size blocks.
Slot ``k`` of the mix is assigned to the source whose share of the unit interval contains the point
``k / golden ratio (mod 1)``, and a source's ``r``-th slot takes its ``r``-th block. These points are evenly distributed
from the start, so the mix and any contiguous range of it deviate from the target shares by at most a few blocks.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from crossfoot.folders import materialise
from crossfoot.llm.frames import lane, unpack_document, with_offset
from crossfoot.llm.staging import join_by_row, stage_bucketed
from crossfoot.llm.texts import text_or_empty, word_count
from crossfoot.operators.joins import lookup
from crossfoot.session import get_parallelism

# The inverse of the golden ratio, with enough decimal places for 10^12 slots.
_GOLDEN = "0.618033988749894848204587"
_STRETCHES_PER_TASK = 4
# Minimum number of blocks for the smallest source, unless the schedule would exceed the slot budget below.
_LEAST_BLOCKS = 1_000
_SLOTS_PER_DOCUMENT, _FURTHER_SLOTS = 16, 100_000

type Weights = Callable[[Column, Column], Column]


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weights:
    """Assign weights by source name. A None key matches the null source."""
    return lambda source, _: coalesce(
        *(when(source.eqNullSafe(name), weight) for name, weight in weights.items()),
        lit(default),
    )


def cyclic_weights(*weights: float) -> Weights:
    """Assign weights round-robin to the sources in code point order, with the null source last."""
    return lambda _, source_index: array(*map(lit, weights))[
        source_index % len(weights)
    ]


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``pieces`` defines the mix, ordered by ``slot`` and then ``position``. Each piece takes ``words`` words, starting
    at ``first_word``, from the document with that ``row`` in ``documents``, in the given ``epoch`` of its source.
    Each slot holds ``block_words`` words.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame
    block_words: int

    def usage(self) -> DataFrame:
        """Return every document with ``size``, ``source_size``, ``target``, words ``taken`` and ``first_slot``."""
        usage_by_row = self.pieces.groupBy("row").agg(
            F.sum("words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = lookup(
            self.documents.join(usage_by_row, "row", "left"), self.sources, ["source"]
        )
        return unpack_document(
            joined.fillna({"taken": 0}),
            "size",
            "source_size",
            "target",
            "taken",
            "first_slot",
        )

    def whole_documents(self) -> DataFrame:
        """Return each document once per ``epoch`` in which at least half of it is sampled.

        ``slot`` and ``position`` give the document's start in the mix. Sorting by them interleaves the sources.
        """
        start = F.min(struct("slot", "position")).alias("start")
        epoch_usage = self.pieces.groupBy("row", "epoch").agg(
            F.sum("words").alias("taken"), start
        )
        selected = join_by_row(
            self.documents, epoch_usage.select("row", "epoch", "taken", "start.*")
        ).filter("2 * taken >= size")
        return unpack_document(selected, "slot", "position", "epoch")


def _compute_source_targets(
    documents: DataFrame, weights: Weights, share: float, max_epochs: float
) -> DataFrame:
    """Return one row per source with ``number``, ``source_size``, ``target``, and integer ``quota`` and ``ceiling``.

    Uses water-filling: each source gets ``level`` words per unit of weight, capped at its ceiling. A candidate level
    is computed for each source, assuming that only the sources before it are saturated. No candidate exceeds the true
    level, and the candidate of the first unsaturated source equals it.
    """
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = sizes.withColumn(
        "number", row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    )
    raw_weight = weights(col("source"), col("number")).cast("double")
    weighted = numbered.withColumn("weight", greatest(raw_weight, lit(0.0)))

    weight = col("weight")
    ceiling = col("source_size") * float(max_epochs)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        try_divide(ceiling, weight).asc_nulls_last(), "number"
    )
    saturated_words = F.sum(ceiling).over(saturation_window) - ceiling
    remaining_weight = (
        F.sum(weight).over(global_window)
        - F.sum(weight).over(saturation_window)
        + weight
    )
    remaining_words = share * F.sum("source_size").over(global_window) - saturated_words
    levels = weighted.withColumn(
        "level", when(weight > 0, remaining_words / remaining_weight)
    )

    target = least(
        ceiling, weight * coalesce(F.max("level").over(global_window), lit(0.0))
    )
    targets = levels.select("source", "number", "source_size", target.alias("target"))
    return targets.withColumns(
        {"quota": F.round("target").cast("long"), "ceiling": floor(ceiling)}
    )


def _build_schedule(sources: DataFrame, num_slots: int) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and that source's next ``block``."""
    spark = sources.sparkSession
    active_sources = sources.filter("quota > 0")
    total_words, num_sources = active_sources.select(
        zeroifnull(F.sum("quota")), count("*")
    ).first()

    # Binning into as many cells as sources turns the range lookup on cumulative weights into an equi-join.
    def to_cell(point: Column) -> Column:
        return floor(point / max(total_words / max(num_sources, 1), 1))

    high = F.sum("quota").over(Window.orderBy("number"))
    intervals = active_sources.select(
        "number", (high - col("quota")).alias("low"), high.alias("high")
    )
    cells = intervals.withColumn(
        "cell", explode(sequence(to_cell(col("low")), to_cell(col("high") - 1)))
    )
    fraction = expr(f"CAST(slot AS DECIMAL(13)) * {_GOLDEN}BD % 1").cast("double")
    points = (
        spark.range(num_slots)
        .toDF("slot")
        .withColumn("point", floor(fraction * total_words))
    )
    assigned = (
        points.withColumn("cell", to_cell(col("point")))
        .join(cells, "cell")
        .filter("low <= point AND point < high")
    )

    chunk_size = math.ceil(
        (num_slots + 1) / (_STRETCHES_PER_TASK * get_parallelism(spark))
    )
    assigned = assigned.select(
        "number", "slot", floor(col("slot") / chunk_size).alias("stretch")
    )
    ranked = with_offset(
        assigned, lit(1), within=["number"], pieces=["stretch"], order=["slot"]
    )
    return ranked.select("number", col("offset").alias("block"), "slot")


def _blocks(documents: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Split documents at the ``block`` boundaries of their source's stream, up to the source's ``reach`` in words."""
    keys = {"stream": struct("source"), "lane": lane(sources.sparkSession, col("draw"))}
    non_empty = (
        documents.filter("size > 0")
        .withColumns(keys)
        .select("row", "source", "size", "draw", *keys)
    )
    offsets = with_offset(
        non_empty,
        col("size"),
        within=["stream"],
        pieces=["lane"],
        order=["draw", "row"],
    )
    sampled = lookup(offsets, sources, ["source"]).filter("offset < reach")
    starts = posexplode(sequence("offset", col("reach") - 1, "source_size")).alias(
        "epoch", "start"
    )
    epoch_spans = sampled.select("*", starts).withColumn(
        "end", least(col("start") + col("size"), "reach")
    )

    block_ids = sequence(
        expr(f"start DIV {block_words}"), expr(f"(end - 1) DIV {block_words}")
    )
    block_start = col("block") * block_words
    piece_start = greatest("start", block_start)
    piece_end = least("end", block_start + block_words)
    return epoch_spans.withColumn("block", explode(block_ids)).select(
        "source",
        "number",
        "block",
        (piece_start - block_start).alias("position"),
        "row",
        "epoch",
        (piece_start - col("start")).alias("first_word"),
        (piece_end - piece_start).alias("words"),
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    seed: int = 0,
    columns: Sequence[str] = ("*",),
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, weighted by ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. A source
    supplies one block per assigned slot, and slots beyond its last epoch stay empty. Blocks have at most
    ``block_words`` words, and fewer if the smallest source would otherwise deviate too far from its target.

    Null is treated as a regular source, null or negative weights count as 0, and texts without words are never
    sampled. Long texts span multiple blocks. The shuffle depends only on ``seed``, ``doc_id`` and the text, so reruns
    are deterministic. Only ``columns`` are carried into the result.
    """
    text = text_or_empty()
    shuffle_key = xxhash64(lit(seed), "doc_id", text)
    documents = stage_bucketed(
        docs, columns, source=col("source"), size=word_count(text), draw=shuffle_key
    )
    sources = materialise(
        _compute_source_targets(documents, weights, share, max_epochs)
    )

    total_words, min_quota = (
        sources.filter("quota > 0")
        .select(F.sum("quota"), F.min("quota"))
        .fillna(0)
        .first()
    )
    min_block_words = (
        total_words // (_SLOTS_PER_DOCUMENT * documents.count() + _FURTHER_SLOTS) + 1
    )
    block_words = min(block_words, max(min_quota // _LEAST_BLOCKS, min_block_words))
    schedule = materialise(_build_schedule(sources, round(total_words / block_words)))

    scheduled_sources = sources.join(schedule.groupBy("number").count(), "number")
    scheduled_sources = scheduled_sources.withColumn(
        "reach", least(col("count") * block_words, "ceiling")
    )
    pieces = (
        _blocks(documents, scheduled_sources, block_words)
        .join(schedule, ["number", "block"])
        .drop("number", "block")
    )
    return MixPlan(documents, sources, pieces, block_words)
