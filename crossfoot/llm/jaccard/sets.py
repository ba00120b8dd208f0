"""Shingle sets as sorted arrays of 64-bit hashes, and an index for computing their overlaps within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.append(starts[1:], len(sorted_values))[: len(starts)] - starts


def search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's insertion index in a sorted array, and whether it is present."""
    indices = np.searchsorted(sorted_values, queries)
    return indices, (
        sorted_values.take(indices, mode="clip") == queries
        if len(sorted_values)
        else np.zeros(len(queries), bool)
    )


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words gives one shingle, and a text without words gives none.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    num_shingles = max(len(word_hashes) - width + 1, 1)
    hashes = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        hashes = (hashes ^ (hashes >> 29)) * _HASH_MULTIPLIER + word_hashes[
            offset : offset + num_shingles
        ]
    hashes = np.sort(hashes)
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    return (shingle_set(text.as_buffer().to_pybytes(), width) for text in texts)


def stored_sets(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(packed, np.uint64) for packed in column.to_pylist()]


def majority_shingles(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the shingles that occur in more than half of the sets."""
    all_shingles = np.sort(np.concatenate(sets))
    starts, counts = runs(all_shingles)
    return all_shingles[starts[2 * counts > len(sets)]]


class SetIndex:
    """An inverted index for computing the overlap of a probe set with each indexed set.

    Sets are delta-encoded as their symmetric difference from the majority set. This preserves pairwise
    symmetric differences and makes near-duplicates very cheap to compare.
    """

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._usual = majority_shingles(sets)
        deltas = [self._oddities(shingles) for shingles in sets]
        self._oddity_counts = np.array([len(delta) for delta in deltas])
        postings = np.concatenate(deltas)
        order = np.argsort(postings)
        self._owners = np.repeat(
            np.arange(len(sets), dtype=np.int32), self._oddity_counts
        )[order]
        self._starts, self._lengths = runs(postings[order])
        self._keys = postings[order[self._starts]]

    def _oddities(self, shingles: np.ndarray) -> np.ndarray:
        return np.setxor1d(shingles, self._usual, assume_unique=True)

    def overlaps(self, probe: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sizes of the probe's intersection and union with each indexed set."""
        delta = self._oddities(probe)
        indices, is_found = search_sorted(self._keys, delta)
        starts = self._starts[indices[is_found]]
        lengths = self._lengths[indices[is_found]]
        postings = np.repeat(
            starts - np.cumsum(lengths) + lengths, lengths
        ) + np.arange(lengths.sum())
        delta_overlaps = np.bincount(self._owners[postings], minlength=len(self._sizes))
        diff_sizes = self._oddity_counts + len(delta) - 2 * delta_overlaps
        intersection = (self._sizes + len(probe) - diff_sizes) // 2
        return intersection, intersection + diff_sizes

    def distances(self, probe: np.ndarray) -> np.ndarray:
        intersection, union = self.overlaps(probe)
        return 1 - intersection / union
