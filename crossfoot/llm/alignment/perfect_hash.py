"""A minimal perfect hash that maps ``n`` distinct keys to the indices 0 to ``n - 1``.

Each level is a bitmap. A key that hashes to a bit without colliding sets that bit, and colliding keys move on to the
next level. A key's index is the rank of its bit, i.e. the number of set bits before it (Limasset et al., "Fast and
Scalable Minimal Perfect Hashing for Massive Key Sets", 2017).
"""

import numpy as np

from crossfoot.llm.hashing import hash64

_BITS_PER_KEY = 2


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (hash64(keys, level) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Minimal perfect hash with verified lookups.

    ``keys`` stores each key at its index. Lookups are checked against it because an unknown key can also hash to a
    valid index.
    """

    def __init__(self, keys: np.ndarray):
        self._sizes, levels = [], [np.zeros(0, bool)]
        pending = distinct_keys = np.unique(keys)
        while len(pending):
            size = 64 * (_BITS_PER_KEY * len(pending) // 64 + 1)
            positions = _bit_positions(pending, len(self._sizes), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            self._sizes.append(size)
            pending = pending[~levels[-1][positions]]

        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._set_before = np.cumsum(popcounts) - popcounts
        self.keys = np.empty_like(distinct_keys)
        self.keys[self._unverified(distinct_keys)] = distinct_keys

    def __len__(self) -> int:
        return len(self.keys)

    def _unverified(self, keys: np.ndarray) -> np.ndarray:
        indices = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self._sizes):
            word, bit = np.divmod(
                level_offset + _bit_positions(keys[pending], level, size), 64
            )
            mask = np.uint64(1) << bit.astype(np.uint64)
            is_set = (self._words[word] & mask) != 0
            ranks = self._set_before[word] + np.bitwise_count(
                self._words[word] & (mask - 1)
            )
            indices[pending[is_set]] = ranks[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return indices

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 for an unknown key."""
        indices = self._unverified(keys)
        candidates = np.flatnonzero(indices >= 0)
        indices[candidates[self.keys[indices[candidates]] != keys[candidates]]] = -1
        return indices
