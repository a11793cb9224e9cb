"""Inverted file index with product-quantised residuals (IVF-PQ) for unit vectors.

See Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor Search", 2011.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_K_MEANS_ITERATIONS = 8

# Number of distances computed per block.
_MAX_DISTANCES_IN_MEMORY = 2**20

# Added to every distance bound so that rounding errors cannot exclude a true neighbour.
DISTANCE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Quantizer:
    """Coarse `centroids`, one per inverted list, and `codebooks` of shape (subspaces, codewords, width)."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int) -> Quantizer:
        """Train the quantizer with k-means. `sample` must be non-empty and in random order."""
        subspaces = min(subspaces, sample.shape[1])
        sample = _pad_or_truncate(
            sample, subspaces * math.ceil(sample.shape[1] / subspaces)
        )
        centroids = np.unique(_fit_k_means(sample, lists), axis=0)
        residuals = sample - centroids[_nearest_centroids(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [
                    _fit_k_means(sub, _CODEBOOK_SIZE)
                    for sub in np.hsplit(residuals, subspaces)
                ]
            ),
        )

    def project(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Pad or truncate vectors to the index dimension. This never increases pairwise distances."""
        return _pad_or_truncate(unit_vectors, self.centroids.shape[1])

    def encode(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each point's inverted list id, residual PQ codes and Euclidean reconstruction error."""
        list_ids = _nearest_centroids(points, self.centroids)
        subvectors = np.hsplit(points - self.centroids[list_ids], len(self.codebooks))
        codes = [
            _nearest_centroids(sub, codebook)
            for sub, codebook in zip(subvectors, self.codebooks)
        ]
        errors = np.hstack(
            [
                sub - codebook[code]
                for sub, codebook, code in zip(subvectors, self.codebooks, codes)
            ]
        )
        return (
            list_ids,
            np.column_stack(codes).astype(np.uint8),
            np.linalg.norm(errors, axis=1),
        )

    def probes(
        self, points: np.ndarray, list_ids: np.ndarray, reach: float
    ) -> np.ndarray:
        """Return a (points, lists) mask of the inverted lists to probe.

        A list is probed if the hyperplane bisecting its centroid and the point's assigned centroid
        lies within `reach` of the point.
        """
        distances = _squared_distances(points, self.centroids)
        excess = distances - np.take_along_axis(distances, list_ids[:, None], axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        return excess <= 2 * centroid_distances * reach + DISTANCE_TOLERANCE

    def table_distances(
        self, points: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Return asymmetric squared distances from a list's encoded vectors (rows) to exact points (columns)."""
        subvectors = np.hsplit(
            (points - self.centroids[list_id]).astype(np.float32), len(self.codebooks)
        )
        distances = np.zeros((len(codes), len(points)), np.float32)
        for sub, codebook, code in zip(
            subvectors, self.codebooks.astype(np.float32), codes.T
        ):
            unique_codes, inverse = np.unique(code, return_inverse=True)
            distances += _squared_distances(codebook[unique_codes], sub)[inverse]
        return distances


def _pad_or_truncate(vectors: np.ndarray, dimension: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dimension], ((0, 0), (0, max(0, dimension - vectors.shape[1])))
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.sum(left**2, axis=1)[:, None] + np.sum(right**2, axis=1) - 2 * left @ right.T
    ).clip(min=0)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.sum(centroids**2, axis=1) / 2
    blocks = np.array_split(
        points, 1 + len(points) * len(centroids) // _MAX_DISTANCES_IN_MEMORY
    )
    return np.concatenate(
        [(block @ centroids.T - half_squared_norms).argmax(axis=1) for block in blocks]
    )


def _fit_k_means(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T]
        )
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids
