"""Two-pass cross-tokenizer alignment that never shuffles the text.

Byte offsets where both tokenizers end a token split a text into *groups*, and the last token on each side of a group
forms a *link*. The first pass counts the links for each pair of token ids: the distinct pairs are indexed with a
minimal perfect hash, so each task's counts form a dense vector, and the vectors are summed by tree aggregation. The
second pass aligns the texts again and looks up the counts of their links.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    spark_partition_id,
    split,
    struct,
    substring_index,
    transform,
)

from crossfoot.folders import materialise
from crossfoot.llm.alignment.aligner import (
    ID_BITS,
    Aligner,
    BatchWindow,
    concat_by_offsets,
)
from crossfoot.llm.alignment.perfect_hash import PerfectHash
from crossfoot.llm.batches import list_sums
from crossfoot.llm.frames import with_struct_fields
from crossfoot.llm.texts import text_or_empty

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")

_FAN_IN = 16
_PIECES_AT_ONCE = 50_000


@dataclass(frozen=True)
class LinkCounts:
    """Corpus-wide link counts for each pair of token ids, indexed by the perfect hash ``pairs``."""

    pairs: PerfectHash
    counts: np.ndarray

    @cached_property
    def is_best(self) -> np.ndarray:
        """Boolean mask of the pairs with the highest count for their B id, including ties."""
        b_ids = self.pairs.keys % (1 << ID_BITS)
        max_counts = np.zeros(b_ids.max(initial=0) + 1, np.int64)
        np.maximum.at(max_counts, b_ids, self.counts)
        return self.counts == max_counts[b_ids]

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """Return the ``is_best`` flag (0 or 1) and count of each pair. Both are 0 for an unseen pair."""
        indices = self.pairs.places(pairs)
        result = np.zeros((len(pairs), 2), np.int64)
        valid_indices = indices[indices >= 0]
        result[indices >= 0] = np.column_stack(
            [self.is_best[valid_indices], self.counts[valid_indices]]
        )
        return result

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``a_id``, ``b_id``, ``count`` and ``is_best`` per pair. The best pairs map B's vocabulary to A's."""
        a_ids, b_ids = np.divmod(self.pairs.keys, 1 << ID_BITS)
        columns = {
            "a_id": a_ids,
            "b_id": b_ids,
            "count": self.counts,
            "is_best": self.is_best,
        }
        return spark.createDataFrame(pa.table(columns))


def _slice_window(window: BatchWindow) -> list[slice]:
    """Split a window's pieces into slices small enough to unpack. Always returns at least one slice."""
    return [
        slice(start, start + _PIECES_AT_ONCE)
        for start in range(0, max(len(window.pieces), 1), _PIECES_AT_ONCE)
    ]


def _sum_pair_counts(pair_counts: pa.Table) -> pa.Table:
    sums = pair_counts.group_by("pair", use_threads=False).aggregate([("count", "sum")])
    return sums.rename_columns({"count_sum": "count"})


def _count_window_links(window: BatchWindow) -> pa.Table:
    """Return the ``count`` of each linked ``pair`` in a window."""
    occurrences = window.occurrences()
    partial_counts = []
    for chunk in _slice_window(window):
        pairs = window.pieces["pairs"][chunk]
        counts = np.repeat(occurrences[chunk], pc.list_value_length(pairs).to_numpy())
        partial_counts.append(
            _sum_pair_counts(pa.table({"pair": pairs.flatten(), "count": counts}))
        )
    return _sum_pair_counts(pa.concat_tables(partial_counts))


def _tree_sum(vectors: DataFrame, num_vectors: int, length: int) -> np.ndarray:
    """Sum about ``num_vectors`` serialised vectors by tree aggregation, a few per task at each level."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            np.frombuffer(packed.as_buffer(), np.int64)
            for batch in batches
            for packed in batch["vector"]
        )
        yield pa.record_batch(
            {"vector": [sum(terms, np.zeros(length, np.int64)).tobytes()]}
        )

    while True:
        num_vectors = math.ceil(num_vectors / _FAN_IN)
        vectors = vectors.repartition(num_vectors).mapInArrow(
            sum_partition, "vector binary"
        )
        if num_vectors == 1:
            return np.frombuffer(vectors.first().vector, np.int64)


def count_links(docs: DataFrame, aligner: Aligner) -> LinkCounts:
    """Count the links across all texts, including duplicates. The result size is bounded by the vocabularies."""
    spark = docs.sparkSession
    aligner_bc = spark.sparkContext.broadcast(aligner)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for window_counts in map(
            _count_window_links,
            aligner_bc.value.windows(batch["text"] for batch in batches),
        ):
            yield from window_counts.to_batches()

    counts = materialise(
        docs.select(text_or_empty().alias("text")).mapInArrow(
            count_pairs, "pair long, count long"
        )
    )
    distinct_pairs = (
        counts.select("pair")
        .distinct()
        .limit(aligner.most_pairs + 1)
        .toArrow()["pair"]
        .to_numpy()
    )
    if len(distinct_pairs) > aligner.most_pairs:
        raise ValueError(
            "more pairs are linked than the vocabularies allow; many of their ids have equal bytes"
        )
    pairs = PerfectHash(distinct_pairs)
    if not len(pairs):
        return LinkCounts(pairs, np.zeros(0, np.int64))
    pairs_bc = spark.sparkContext.broadcast(pairs)

    def densify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(pairs_bc.value), np.int64)
        for batch in batches:
            np.add.at(
                vector,
                pairs_bc.value.places(batch["pair"].to_numpy()),
                batch["count"].to_numpy(),
            )
        yield pa.record_batch({"vector": [vector.tobytes()]})

    num_partitions = (
        counts.select(spark_partition_id().alias("task")).agg(F.max("task")).first()[0]
        + 1
    )
    return LinkCounts(
        pairs,
        _tree_sum(
            counts.mapInArrow(densify, "vector binary"), num_partitions, len(pairs)
        ),
    )


def _align_documents(
    window: BatchWindow, counts: LinkCounts
) -> Iterator[pa.StructArray]:
    pieces = window.pieces
    chunks = (pieces["pairs"][chunk] for chunk in _slice_window(window))
    link_stats = np.concatenate(
        [
            list_sums(counts.look_up(pairs.flatten().to_numpy()), pairs)
            for pairs in chunks
        ]
    )
    n_groups = pc.list_value_length(pieces["pairs"])
    piece_stats = np.column_stack(
        [
            pieces["is_lossy"],
            pieces["n_a"],
            pieces["n_b"],
            n_groups,
            n_groups,
            link_stats,
        ]
    )
    for rows, offsets in window.batches:
        n_lossy, *measures = list_sums(
            piece_stats[rows], pa.ListArray.from_arrays(offsets, rows)
        ).T
        fields = [values * (n_lossy == 0) for values in measures]
        fields.append(
            pc.if_else(
                n_lossy == 0,
                concat_by_offsets(pieces["groups"].take(rows), offsets, ";"),
                "",
            )
        )
        yield pa.StructArray.from_arrays(fields, [*MEASURES, "groups"])


def align(docs: DataFrame, aligner: Aligner, counts: LinkCounts) -> DataFrame:
    """Add each text's ``groups``, serialised as ``a1,a2|b1;a3|b2,b3``, and the ``MEASURES`` columns.

    The measures are the numbers of A tokens, B tokens, groups and links, the number of links whose pair has the
    highest count for its B id (including ties), and the sum of the link counts. ``counts`` may come from another
    corpus.

    Tokenizer A encodes the text with a prefix space, and special tokens are treated as plain text. A text that is
    null or empty, or that fails to round-trip byte for byte through either tokenizer, gets no groups and all-zero
    measures. Long texts are never truncated.
    """
    state_bc = docs.sparkSession.sparkContext.broadcast((aligner, counts))

    @arrow_udf(", ".join([*(f"{name} long" for name in MEASURES), "groups string"]))
    def align_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_aligner, local_counts = state_bc.value
        for window in local_aligner.windows(batches):
            yield from _align_documents(window, local_counts)

    return with_struct_fields(docs, align_batches(text_or_empty()))


def parse_groups(groups: Column) -> Column:
    """Parse serialised ``groups`` into an array of structs whose token ids ``a`` and ``b`` span the same bytes."""

    def parse_ids(group: Column, side: int) -> Column:
        return split(substring_index(group, "|", side), ",").cast("array<int>")

    parts = array_remove(split(groups, ";"), "")
    return transform(
        parts,
        lambda group: struct(
            parse_ids(group, 1).alias("a"), parse_ids(group, -1).alias("b")
        ),
    )
