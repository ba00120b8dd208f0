"""MinHash signatures of shingle sets, and the LSH band keys and odd sketches derived from them.

In an odd sketch, each signature value flips one bit of a bitmap. Values shared by two sets cancel in the XOR of their
sketches, leaving all bits for the few values where similar sets differ (Mitzenmacher, Pagh and Pham, "Efficient
Estimation for High Similarities using Odd Sketches", 2014). A sketch takes an eighth of the space of the MinHash values.
"""

import math
from collections.abc import Sequence

import numpy as np

from crossfoot.llm.hashing import hash64

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1_024
# Maximum probability that two sets exactly at the threshold share no band. It falls steeply above the threshold.
MAX_FALSE_NEGATIVE_RATE = 1e-6

_MAX_STD_DEVIATIONS = 6
_SHINGLE_BATCH_SIZE = 512
_PERMUTATIONS = hash64(np.arange(NUM_PERMUTATIONS), seed=1).astype(np.uint32) | 1


def minhash(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each of ``NUM_PERMUTATIONS`` permutations of the odd 32-bit integers."""
    hashes = hash64(shingles).astype(np.uint32) | 1
    min_hashes = np.full(NUM_PERMUTATIONS, 2**32 - 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        permuted = hashes[start : start + _SHINGLE_BATCH_SIZE, None] * _PERMUTATIONS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return min_hashes


def compute_signatures(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one signature row per set, hashing each MinHash value together with its permutation index."""
    min_hashes = np.array([minhash(shingles) for shingles in sets], np.uint64).reshape(
        -1, NUM_PERMUTATIONS
    )
    return hash64(
        min_hashes * NUM_PERMUTATIONS + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    )


def band_width(similarity: float) -> int:
    """Return the largest band width that satisfies ``MAX_FALSE_NEGATIVE_RATE``. Wider bands reduce false positives."""
    widths = range(1, NUM_PERMUTATIONS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - similarity**width) ** (NUM_PERMUTATIONS // width)
            <= MAX_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def band_keys(signatures: np.ndarray, width: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Two signatures share a key if they agree on a whole band."""
    num_bands = NUM_PERMUTATIONS // width
    return (
        signatures[:, : num_bands * width]
        .reshape(-1, num_bands, width)
        .sum(axis=2)
        .view(np.int64)
    )


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Return the parity bitmap of each signature, packed into 64-bit words."""
    sketches = np.zeros((len(signatures), SKETCH_BITS // 64), np.uint64)
    word, bit = np.divmod(signatures % SKETCH_BITS, 64)
    np.bitwise_xor.at(
        sketches, (np.arange(len(signatures))[:, None], word), np.uint64(1) << bit
    )
    return sketches


def estimated_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from the population count of two sketches' XOR. Leading axes broadcast."""
    hamming_distance = np.bitwise_count(left ^ right).sum(axis=-1)
    diff_size = (
        -SKETCH_BITS
        / 2
        * np.log(np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS))
    )
    return np.maximum(1 - diff_size / (2 * NUM_PERMUTATIONS), 0)


def min_similarity_estimate(similarity: float) -> float:
    """Return the estimate cutoff for sets of this similarity, with about the same false negative rate as banding."""
    return similarity - _MAX_STD_DEVIATIONS * math.sqrt(
        similarity * (1 - similarity) / NUM_PERMUTATIONS
    )
