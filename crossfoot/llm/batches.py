"""Helpers for processing Arrow batches of text within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, target_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return consecutive slices of about ``target_bytes`` each. Texts are never split, so a slice may be larger."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_bytes, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    ]


def rebatch_by_bytes(
    batches: Iterable[pa.Array], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Split each batch into chunks of about ``target_bytes`` to bound a task's working memory."""
    for texts in batches:
        for chunk in slice_by_bytes(texts, target_bytes):
            yield texts[chunk]


def list_sums(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Sum ``values`` per list, where ``values`` has one row for each element of the flattened ``lists``."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    sums = np.zeros((len(lists), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, (np.cumsum(lengths) - lengths)[lengths > 0]
    )
    return sums


def iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield ``(index, text)`` for texts containing an RE2 match. Only those are converted to Python strings."""
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield index, texts[index].as_py()
