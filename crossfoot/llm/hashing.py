"""Vectorised hashing of integer arrays within a task."""

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Return a uniformly distributed 64-bit hash of each integer. Each seed gives a different bijection."""
    state = values.astype(np.uint64) + np.uint64((seed + 1) * _GAMMA % 2**64)
    state = (state ^ (state >> 30)) * np.uint64(_FIRST)
    state = (state ^ (state >> 27)) * np.uint64(_SECOND)
    return state ^ (state >> 31)
