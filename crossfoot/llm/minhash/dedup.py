"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and full sets confirm them.

Sketches are small, so they are replicated to each of a document's LSH buckets. Candidates that pass the sketch
filter form clusters, and only cluster members have their shingles shuffled, once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, collect_list, count, explode

from crossfoot.folders import materialise
from crossfoot.llm.batches import rebatch_by_bytes
from crossfoot.llm.frames import unpack_document
from crossfoot.llm.jaccard.sets import SetIndex, majority_shingles, shingle_sets
from crossfoot.llm.minhash import sketches
from crossfoot.llm.minhash.spanning import MEMBERS_PER_BLOCK, spanning_edges
from crossfoot.llm.staging import join_by_row, stage_bucketed, bucketed_join_scope
from crossfoot.llm.texts import text_or_empty
from crossfoot.operators.graphs import connected_components
from crossfoot.operators.joins import lookup


@dataclass(frozen=True)
class SketchSimilarity:
    """Links odd sketches whose estimated similarity reaches ``similarity``, allowing for estimation error."""

    similarity: float

    def links(self, payloads: Sequence[bytes]) -> Iterator[np.ndarray]:
        bitmaps = np.frombuffer(b"".join(payloads), np.uint64).reshape(
            len(payloads), -1
        )
        min_estimate = sketches.min_similarity_estimate(self.similarity)
        return (
            sketches.estimated_similarity(bitmaps[i], bitmaps[:i]) >= min_estimate
            for i in range(1, len(bitmaps))
        )

    def shortened(
        self, payloads: Sequence[bytes], pivots: Sequence[bytes]
    ) -> Sequence[bytes]:
        return payloads


@dataclass(frozen=True)
class JaccardSimilarity:
    """Links sets with a Jaccard similarity of at least ``percent``.

    A payload is a set's size followed by its shingles. Payloads may be delta-encoded against any common reference
    set, since similarity depends only on set sizes and symmetric differences.
    """

    percent: int

    @staticmethod
    def payload(size: int, shingles: np.ndarray) -> bytes:
        return np.int64(size).tobytes() + shingles.tobytes()

    @staticmethod
    def _read(payloads: Sequence[bytes]) -> tuple[np.ndarray, list[np.ndarray]]:
        arrays = [np.frombuffer(payload, np.uint64) for payload in payloads]
        return np.array([array[0] for array in arrays], np.int64), [
            array[1:] for array in arrays
        ]

    def links(self, payloads: Sequence[bytes]) -> Iterator[np.ndarray]:
        sizes, sets = self._read(payloads)
        index = SetIndex(sets)
        for i in range(1, len(sets)):
            intersection, union = index.overlaps(sets[i])
            diff_sizes = (union - intersection)[:i]
            size_sums = sizes[:i] + sizes[i]
            yield 100 * (size_sums - diff_sizes) >= self.percent * (
                size_sums + diff_sizes
            )

    def shortened(
        self, payloads: Sequence[bytes], pivots: Sequence[bytes]
    ) -> Sequence[bytes]:
        if not pivots:
            return payloads
        majority_set = majority_shingles(self._read(pivots)[1])
        return [
            self.payload(size, np.setxor1d(shingles, majority_set, True))
            for size, shingles in zip(*self._read(payloads))
        ]


def signature(text: Column, width: int, similarity: float) -> Column:
    """Compute the ``digest``, size (``n_shingles``), LSH ``bands`` and odd ``sketch`` of the text's shingle set."""
    band_width = sketches.band_width(similarity)

    def compute_batch_signatures(texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, width))
        signatures = sketches.compute_signatures(sets)
        fields = {
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                pa.binary(),
            ),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "bands": pa.array(
                list(sketches.band_keys(signatures, band_width)), pa.list_(pa.int64())
            ),
            "sketch": pa.array(
                [sketch.tobytes() for sketch in sketches.odd_sketches(signatures)],
                pa.binary(),
            ),
        }
        return pa.record_batch(fields).to_struct_array()

    @arrow_udf("digest binary, n_shingles long, bands array<long>, sketch binary")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(compute_batch_signatures, rebatch_by_bytes(batches))

    return signature_udf(text)


def _full_shingle_set(text: Column, width: int) -> Column:
    @arrow_udf("binary")
    def encode_shingle_sets(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                JaccardSimilarity.payload(len(shingles), shingles)
                for shingles in shingle_sets(texts, width)
            ],
            pa.binary(),
        )

    return encode_shingle_sets(text)


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return each set's sketch once for every LSH bucket that it shares with another set."""
    entries = sets.select("row", explode("bands").alias("group"))
    shared_buckets = (
        entries.groupBy("group").count().filter("count > 1").select("group")
    )
    row_buckets = (
        lookup(entries, shared_buckets, ["group"], "left_semi")
        .groupBy("row")
        .agg(collect_list("group").alias("own"))
    )
    return row_buckets.join(sets, "row").select(
        explode("own").alias("group"), "row", col("sketch").alias("payload")
    )


def deduplicate(
    docs: DataFrame,
    width: int = 5,
    percent: int = 85,
    block_members: int = MEMBERS_PER_BLOCK,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Adds ``n_shingles``, ``component_id`` (the minimum ``doc_id`` in the connected component) and ``kept`` (whether
    that is the document's own id). Every link is confirmed on the full sets. The false negative rate is about one in
    a million at the threshold, and far lower above it. Bucket sizes are not capped, and identical sets count as one.

    Null texts and texts without words are never linked, and long texts are not truncated. Rows with the same
    ``doc_id`` in one component get the same ``kept`` value. Null ids sort last: ``component_id`` is null, and such a
    row is kept, only if its component has no non-null id.
    """
    if not 50 <= percent <= 100 or width < 1:
        raise ValueError(
            "odd sketches serve a percent from 50 to 100, and width must be at least 1"
        )
    spark = docs.sparkSession
    doc_id = col("document.doc_id")
    documents = stage_bucketed(
        docs, signature=signature(text_or_empty(), width, percent / 100)
    ).select("*", "signature.*")
    sets = documents.filter("n_shingles > 0").groupBy("digest", "bands", "sketch")
    sets = materialise(
        sets.agg(
            F.min("row").alias("row"),
            F.min(doc_id).alias("least"),
            count("*").alias("copies"),
        )
    )

    sketch_edges = spanning_edges(
        materialise(_find_candidates(sets)),
        SketchSimilarity(percent / 100),
        block_members,
    )
    clustered = join_by_row(
        documents, connected_components(sketch_edges).toDF("row", "group")
    )
    members = clustered.select(
        "group", "row", _full_shingle_set(col("document.text"), width).alias("payload")
    )
    with bucketed_join_scope(spark):
        members = materialise(members)
    components = connected_components(
        spanning_edges(members, JaccardSimilarity(percent), block_members)
    )

    linked = sets.join(components.withColumnRenamed("node", "row"), "row", "left")
    linked = linked.filter("copies > 1 OR component IS NOT NULL")
    linked = materialise(
        linked.selectExpr("digest", "least", "coalesce(component, row) AS component")
    )
    labelled = lookup(
        linked,
        linked.groupBy("component").agg(F.min("least").alias("component_id")),
        ["component"],
    )
    component_ids = lookup(
        documents.select("row", "digest"), labelled, ["digest"], "inner"
    ).select("row", "component_id")
    result = join_by_row(documents, component_ids, "left").withColumn(
        "component_id", coalesce("component_id", doc_id)
    )
    result = result.withColumn("kept", doc_id.eqNullSafe(col("component_id")))
    return unpack_document(result, "n_shingles", "component_id", "kept")
