"""Compact SimHash sketches that prune most dissimilar pairs before the full vectors are shuffled.

Each bit records which side of a random hyperplane a vector lies on. A hyperplane separates two vectors with
probability equal to their angle over pi (Charikar, 2002), so the Hamming distance is binomially distributed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from postsignal.llm.tasks import runs_to_binary, binary_to_runs

SIGN_BITS = 256
# Maximum false negative rate: the fraction of similar pairs that may be pruned by mistake.
MISS_RATE = 1e-7


def compute_sign_sketches(vectors: np.ndarray, seed: int) -> pa.Array:
    """Return the bit-packed signs of each row's random projections."""
    hyperplanes = np.random.default_rng([seed, SIGN_BITS]).normal(
        size=(vectors.shape[1], SIGN_BITS)
    )
    return runs_to_binary(
        np.packbits(vectors @ hyperplanes > 0),
        np.arange(len(vectors) + 1) * (SIGN_BITS // 8),
    )


def sketches_to_words(sketches: pa.Array) -> np.ndarray:
    """Convert sketches to a matrix of 64-bit words with one column per sketch."""
    return np.ascontiguousarray(
        binary_to_runs(sketches, np.uint64)[0].reshape(-1, SIGN_BITS // 64).T
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the columns of ``left`` and ``right``."""
    return np.bitwise_count(left[:, :, None] ^ right[:, None, :]).sum(
        axis=0, dtype=np.uint16
    )


def max_hamming_distance(min_cosine: float) -> int:
    """Return the distance that pairs with cosine >= ``min_cosine`` exceed with probability at most ``MISS_RATE``."""
    p_flip = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(SIGN_BITS, n) * p_flip**n * (1 - p_flip) ** (SIGN_BITS - n)
        for n in range(SIGN_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - MISS_RATE))
