"""An inverted-file index with product-quantised residuals (IVF-PQ) for unit vectors.

The structure follows Jégou, Douze and Schmid, "Product Quantization for Nearest Neighbor
Search" (2011), used here to find all neighbours within a fixed angle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.arrays import RaggedArray

SUBSPACE_DIMENSIONS = 8

_CODEBOOK_SIZE = 256
_CODEBOOK_SAMPLE_SIZE = 16_384
_SAMPLE_PER_LIST = 16
_KMEANS_STEPS = 8
_DENSE_CLUSTER_SAMPLE_SIZE = 2048
_MIN_DENSE_CLUSTER_SIZE = 8
_BATCH_ROWS = 2048
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PqIndex:
    """An IVF-PQ index: coarse centroids, dense clusters and one codebook per residual subspace.

    ``spots`` holds the centroids of dense clusters of near-duplicates. Vectors within half the
    threshold ``angle`` of one get a dedicated inverted list, numbered after the coarse lists.
    They are all neighbours of each other, so members never probe their own dense list.
    """

    centroids: np.ndarray
    spots: np.ndarray
    codebooks: np.ndarray
    angle: float
    reach: float

    @classmethod
    def fit(
        cls, sample: RaggedArray, num_vectors: int, threshold: float, num_stddevs: float
    ) -> PqIndex:
        """Fit an index for ``num_vectors`` vectors on a randomly ordered ``sample`` of them.

        A query will probe every list whose boundary is within ``num_stddevs`` standard deviations
        of a neighbour's offset, as estimated from the sample's effective dimension.
        """
        median_length = int(np.median(sample.lengths))
        vectors = normalize_vectors(
            sample, -(-median_length // SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS
        )
        angle = math.acos(threshold)
        dense_centroids = _find_dense_clusters(
            vectors[:_DENSE_CLUSTER_SAMPLE_SIZE], threshold
        )
        is_unclustered = (vectors @ dense_centroids.T < math.cos(angle / 2)).all(axis=1)
        train_vectors = np.vstack([vectors[is_unclustered], dense_centroids]).astype(
            np.float32
        )

        centroids = _fit_kmeans(
            train_vectors,
            max(
                min(math.isqrt(num_vectors), len(train_vectors) // _SAMPLE_PER_LIST), 1
            ),
        )
        codebook_sample = train_vectors[:_CODEBOOK_SAMPLE_SIZE]
        residuals = (
            codebook_sample
            - centroids[_find_nearest_centroids(codebook_sample, centroids)]
        )
        codebooks = np.stack(
            [
                _fit_kmeans(subspace, _CODEBOOK_SIZE)
                for subspace in _split_subspaces(residuals)
            ]
        )
        radius_fraction = min(
            num_stddevs / math.sqrt(_effective_dimension(codebook_sample)), 1
        )
        return cls(
            centroids,
            dense_centroids,
            codebooks,
            angle,
            cosine_to_euclidean(threshold) * radius_fraction,
        )

    @property
    def width(self) -> int:
        """The number of indexed dimensions."""
        return self.centroids.shape[1]

    def route(self, vectors: np.ndarray) -> tuple[np.ndarray, RaggedArray]:
        """Return each unit vector's assigned inverted list and the lists it must probe."""
        distances = _squared_distances(vectors.astype(np.float32), self.centroids)
        list_ids = distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            _squared_distances(self.centroids[list_ids], self.centroids)
        )
        near_boundary = (
            distances - distances.min(axis=1)[:, None]
            <= 2 * self.reach * centroid_distances
        )

        angles = np.arccos(np.clip(vectors @ self.spots.T, -1, 1))
        near_dense_cluster = angles <= 1.5 * self.angle + _ANGLE_TOLERANCE
        members, cluster_ids = np.nonzero(angles < self.angle / 2 - _ANGLE_TOLERANCE)
        members, first_indices = np.unique(members, return_index=True)
        list_ids[members] = len(self.centroids) + cluster_ids[first_indices]
        near_dense_cluster[members, cluster_ids[first_indices]] = False
        probe_mask = np.hstack([near_boundary, near_dense_cluster])
        return list_ids, RaggedArray.from_lengths(
            np.nonzero(probe_mask)[1], probe_mask.sum(axis=1)
        )

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's PQ code (one byte per subspace) and its reconstruction error."""
        subspaces = _split_subspaces(self._residuals(vectors, list_ids))
        codebooks = self.codebooks
        codes = np.stack(
            [
                _find_nearest_centroids(subspace, codebook)
                for subspace, codebook in zip(subspaces, codebooks, strict=True)
            ]
        )
        errors = subspaces - np.take_along_axis(codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt((errors**2).sum(axis=(0, 2)))

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact ``queries`` to the ``codes`` of one list.

        Uses one table lookup per subspace.
        """
        squared = np.zeros((len(codes), len(queries)), np.float32)
        subspaces = _split_subspaces(self._residuals(queries, np.array([list_id])))
        for subspace, codebook, subspace_codes in zip(
            subspaces, self.codebooks, codes.T, strict=True
        ):
            squared += _squared_distances(codebook, subspace)[subspace_codes]
        return np.sqrt(squared.T)

    def _residuals(self, vectors: np.ndarray, list_ids: np.ndarray) -> np.ndarray:
        centroids = self.centroids.take(list_ids, axis=0, mode="clip")
        cluster_ids = list_ids - len(self.centroids)
        centroids[cluster_ids >= 0] = self.spots[cluster_ids[cluster_ids >= 0]]
        return vectors.astype(np.float32) - centroids


def cosine_to_euclidean(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(2 - 2 * cosine)


def normalize_vectors(vectors: RaggedArray, width: int) -> np.ndarray:
    """L2-normalise non-zero vectors, then zero-pad or truncate them to ``width``.

    Truncation can only reduce the distance between two vectors, so it causes no false negatives.
    """
    row_indices = vectors.owners
    values = vectors.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), vectors.bounds[:-1])[row_indices]
    values /= np.sqrt(vectors.holding(values**2).sums())[row_indices]
    if (vectors.lengths == width).all():
        return values.reshape(-1, width)
    col_indices = np.arange(len(values)) - vectors.bounds[row_indices]
    in_bounds = col_indices < width
    normalized = np.zeros((len(vectors), width))
    normalized[row_indices[in_bounds], col_indices[in_bounds]] = values[in_bounds]
    return normalized


def _find_dense_clusters(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Return the unit centroid of each dense cluster of similar vectors, largest first."""
    adjacency = vectors @ vectors.T >= threshold
    centroids = np.empty((0, vectors.shape[1]))
    while (neighbour_counts := adjacency.sum(axis=1)).max() >= _MIN_DENSE_CLUSTER_SIZE:
        members = np.flatnonzero(adjacency[neighbour_counts.argmax()])
        vector_sum = vectors[members].sum(axis=0)
        centroids = np.vstack([centroids, vector_sum / np.linalg.norm(vector_sum)])
        adjacency[members] = adjacency[:, members] = False
    return centroids


def _effective_dimension(points: np.ndarray) -> float:
    """Estimate the effective dimension as the participation ratio of the covariance matrix."""
    centred = (points - points.mean(axis=0)).astype(np.float64)
    scatter = centred.T @ centred
    return max(np.trace(scatter) ** 2 / max((scatter**2).sum(), 1e-300), 1)


def _fit_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = points[:num_clusters].copy()
    for _ in range(_KMEANS_STEPS):
        assignments = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(assignments, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(assignments, coords, len(centroids)) for coords in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(points, -(-len(points) // _BATCH_ROWS))
    return np.concatenate(
        [(batch @ centroids.T - half_squared_norms).argmax(axis=1) for batch in batches]
    )


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared = -2 * points @ others.T
    squared += (points**2).sum(axis=1)[:, None]
    squared += (others**2).sum(axis=1)
    return np.maximum(squared, 0, out=squared)


def _split_subspaces(points: np.ndarray) -> np.ndarray:
    subvectors = points.reshape(len(points), -1, SUBSPACE_DIMENSIONS)
    return np.ascontiguousarray(subvectors.transpose(1, 0, 2))
