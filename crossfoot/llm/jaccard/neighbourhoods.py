"""Partition the corpus into neighbourhoods so that linked documents always share a neighbourhood.

Unrelated texts are all at Jaccard distance 1 from each other and from any pivot, so pivots cannot separate
them. Prefix filtering can (Chaudhuri, Ganti and Kaushik, 2006): with shingles ordered from rare to common,
two linked sets must share a shingle in their prefixes. A neighbourhood is a connected component of sets with
overlapping prefixes. Only each shingle's document frequency is computed; candidate pairs are never generated.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode_outer

from crossfoot.folders import materialise
from crossfoot.llm.batches import slice_by_bytes
from crossfoot.llm.frames import sample_distinct_texts
from crossfoot.llm.jaccard.sets import search_sorted, runs, shingle_sets
from crossfoot.operators.graphs import connected_components
from crossfoot.operators.joins import lookup
from crossfoot.session import get_parallelism

_SAMPLE_SIZE = 2_000
_HOT_DOC_FREQUENCY = 5
_MAX_HOT_SHINGLES = 200_000
_POSTING_BATCH_BYTES = 12 << 20
_POSTINGS_PER_BUCKET = 2_000_000
_BUCKETS_PER_TASK = 4


def broadcast_hot_shingles(docs: DataFrame, width: int) -> Broadcast:
    """Broadcast a bounded, sorted array of the shingles with a high document frequency in a sample.

    Hot shingles come last in the prefix order, so their frequencies need not be counted and no task gets a hot
    key. The choice of hot shingles does not affect the resulting links.
    """

    @arrow_udf("array<long>")
    def extract_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view(np.int64) for hashes in shingle_sets(texts, width)],
            pa.list_(pa.int64()),
        )

    sample = sample_distinct_texts(docs, _SAMPLE_SIZE).select(
        extract_shingles("text").alias("shingles")
    )
    exploded = sample.select(explode_outer("shingles").alias("shingle"))
    counts = exploded.groupBy("shingle").agg(count("shingle").alias("n"))
    hot = (
        counts.filter(col("n") >= _HOT_DOC_FREQUENCY)
        .orderBy(desc("n"), "shingle")
        .limit(_MAX_HOT_SHINGLES)
        .toArrow()
    )
    return docs.sparkSession.sparkContext.broadcast(
        np.sort(hot["shingle"].to_numpy().view(np.uint64))
    )


def _drop_hot_shingles(shingles: np.ndarray, hot_shingles: np.ndarray) -> np.ndarray:
    return shingles[~search_sorted(hot_shingles, shingles)[1]]


def _build_postings(
    texts: DataFrame, hot_bc: Broadcast, width: int, num_buckets: int
) -> DataFrame:
    """Build (shingle, ``row``) postings for all non-hot shingles, packed by bucket at under five bytes each.

    Shingle hashes are truncated to 32 bits within a bucket. A collision only overestimates a shingle's frequency.
    """

    def encode_postings(rows: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.concatenate(sets)
        bucket = ((shingles >> 32) % num_buckets).astype(
            np.min_scalar_type(num_buckets)
        )
        order = np.argsort(bucket, kind="stable")
        keys = shingles.astype(np.uint32)[order]
        row_ids = np.repeat(rows, [len(hashes) for hashes in sets])[order]
        starts, lengths = runs(bucket[order])
        chunks = [
            slice(start, start + length) for start, length in zip(starts, lengths)
        ]
        deltas = [
            zstandard.compress(np.diff(row_ids[chunk], prepend=0).tobytes(), 1)
            for chunk in chunks
        ]
        return pa.record_batch(
            {
                "bucket": pa.array(bucket[order[starts]], pa.int64()),
                "keys": pa.array(
                    [keys[chunk].tobytes() for chunk in chunks], pa.binary()
                ),
                "steps": pa.array(deltas, pa.binary()),
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _POSTING_BATCH_BYTES):
                sets = [
                    _drop_hot_shingles(hashes, hot_bc.value)
                    for hashes in shingle_sets(batch["text"][chunk], width)
                ]
                yield encode_postings(batch["row"][chunk].to_numpy(), sets)

    return texts.mapInArrow(encode_partition, "bucket long, keys binary, steps binary")


def _find_shared_postings(bucket: pa.Table) -> pa.Table:
    """Return the postings of shared shingles with their document frequency (``holders``) and min row (``leader``)."""
    keys = np.frombuffer(b"".join(bucket["keys"].to_pylist()), np.uint32)
    deltas = map(zstandard.decompress, bucket["steps"].to_pylist())
    order = np.argsort(keys)
    row_ids = np.concatenate(
        [np.frombuffer(buffer, np.int64).cumsum() for buffer in deltas]
    )[order]
    starts, doc_freqs = runs(keys[order])
    is_shared = doc_freqs > 1
    min_row_ids = np.minimum.reduceat(row_ids, starts)[is_shared]
    return pa.table(
        {
            "row": row_ids[np.repeat(is_shared, doc_freqs)],
            "holders": np.repeat(doc_freqs[is_shared], doc_freqs[is_shared]),
            "leader": np.repeat(min_row_ids, doc_freqs[is_shared]),
        }
    )


def assign_neighbourhoods(
    sets: DataFrame, texts: DataFrame, hot_bc: Broadcast, width: int, percent: int
) -> DataFrame:
    """Assign a ``neighbourhood`` to each ``row`` that may be linked to another.

    ``sets`` provides each row's ``n_shingles`` and ``n_hot``, and ``texts`` provides its ``text``. Shingles are
    ordered by document frequency (``holders``), then by minimum row id (``leader``). A shingle is in a set's prefix
    if it and all subsequent shingles make up at least ``percent`` of the set.
    """
    total = sets.select(F.sum("n_shingles")).first()[0] or 0
    num_buckets = max(
        _BUCKETS_PER_TASK * get_parallelism(sets.sparkSession),
        math.ceil(total / _POSTINGS_PER_BUCKET),
    )
    postings = _build_postings(texts, hot_bc, width, num_buckets).groupBy("bucket")
    postings = postings.applyInArrow(
        _find_shared_postings, "row long, holders long, leader long"
    )

    group_keys = ["holders", "leader"]
    suffix_size = F.sum("count").over(
        Window.partitionBy("row").orderBy(*map(desc, group_keys))
    )
    groups = (
        postings.groupBy("row", *group_keys)
        .count()
        .withColumn("later", suffix_size)
        .join(sets, "row")
    )
    threshold = percent * col("n_shingles")
    rare_prefixes = groups.filter(
        100 * (col("later") + col("n_hot")) >= threshold
    ).select("row", *group_keys)
    hot_prefixes = sets.filter(100 * col("n_hot") >= threshold).select("row")
    prefixes = materialise(
        rare_prefixes.unionByName(hot_prefixes, allowMissingColumns=True)
    )

    hubs = prefixes.groupBy(group_keys).agg(F.min("row").alias("hub"))
    return connected_components(
        lookup(prefixes, hubs, group_keys).select("row", "hub")
    ).toDF("row", "neighbourhood")
