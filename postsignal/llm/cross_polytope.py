"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each vector is rotated pseudo-randomly and hashed to the nearest signed axis. Vectors separated by a small angle
usually hash to the same axis or to one of the next nearest, which multiprobe hashing also checks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from postsignal.llm.words import mix64

TRANSFORMS_PER_ROTATION = 3
# Pad shorter vectors: sign flips and Hadamard transforms produce too few distinct rotations in low dimensions.
MIN_WIDTH = 16


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in ``O(d log d)``. ``d`` must be a power of two."""
    width, n_vectors = columns.shape
    columns = np.ascontiguousarray(columns / np.sqrt(width))
    for level in range(width.bit_length() - 1):
        halves = columns.reshape(width >> (level + 1), 2, n_vectors << level)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return columns


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Multiprobe LSH with ``n_tables`` hash tables, keyed by one vertex from each of ``n_polytopes`` rotations.

    Each vector is assigned to the ``n_probes`` nearest buckets per table. With the defaults, over 99% of pairs of
    64-dimensional vectors with cosine similarity 0.93 share a bucket, versus about one in 1,000 unrelated pairs. Use
    ``recall`` to tune the parameters for other data; each extra polytope divides bucket size by twice the dimension.
    """

    n_tables: int = 3
    n_polytopes: int = 2
    n_probes: int = 4
    seed: int = 0

    def rotate(self, vectors: np.ndarray, table: int, polytope: int) -> np.ndarray:
        width = max(1 << (vectors.shape[1] - 1).bit_length(), MIN_WIDTH)
        columns = np.pad(vectors.T, ((0, width - vectors.shape[1]), (0, 0)))
        rng = np.random.default_rng([self.seed, table, polytope])
        for signs in rng.choice([-1.0, 1.0], (TRANSFORMS_PER_ROTATION, width, 1)):
            columns = hadamard_transform(columns * signs)
        return columns.T

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the distinct bucket ids for each row, in ascending order."""
        return np.sort(
            np.hstack(
                [self._probe(vectors, table) for table in range(self.n_tables)]
            ).view(np.int64)
        )

    def _probe(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Hash the lowest-cost vertex combinations, where a vertex's cost is its squared gap to the nearest vertex."""
        n_vectors = len(vectors)
        codes, costs = mix64(
            np.full((n_vectors, 1), table + (vectors.shape[1] << 32))
        ), np.zeros((n_vectors, 1))
        for polytope in range(self.n_polytopes):
            rotated = self.rotate(vectors, table, polytope)
            axes = np.argsort(-np.abs(rotated), axis=1, kind="stable")[
                :, : self.n_probes
            ]
            nearest = np.take_along_axis(rotated, axes, axis=1)
            vertices = (2 * axes + (nearest < 0)).astype(np.uint64)
            gaps = np.abs(nearest[:, :1]) - np.abs(nearest)
            codes = mix64(codes[:, :, None] + vertices[:, None, :]).reshape(
                n_vectors, -1
            )
            costs = (costs[:, :, None] + np.square(gaps)[:, None, :]).reshape(
                n_vectors, -1
            )
            best_probes = np.argsort(costs, axis=1, kind="stable")[:, : self.n_probes]
            codes, costs = (
                np.take_along_axis(values, best_probes, axis=1)
                for values in (codes, costs)
            )
        return codes

    def recall(self, dimension: int, cosine: float, n_pairs: int = 5000) -> float:
        """Estimate recall as the fraction of random pairs with exactly this cosine similarity that share a bucket."""
        planes, _ = np.linalg.qr(
            np.random.default_rng(0).normal(size=(n_pairs, dimension, 2))
        )
        left = self.buckets(planes[:, :, 0])
        right = self.buckets(planes @ [cosine, np.sqrt(1 - cosine**2)])
        return float((left[:, :, None] == right[:, None, :]).any(axis=(1, 2)).mean())
