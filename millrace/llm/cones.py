"""Bounding cones that give an upper bound on a query's inner product with a cluster of vectors."""

from typing import NamedTuple

import numpy as np

from millrace.llm.collision_index import TOLERANCE, l2_norms, normalize_vectors

_KMEANS_ITERATIONS = 5


class Cones(NamedTuple):
    """Bounding cones, each with a unit ``axis``, maximum ``angle`` and maximum norm ``longest``."""

    axis: np.ndarray
    angle: np.ndarray
    longest: np.ndarray

    @classmethod
    def around(cls, vectors: np.ndarray, max_cones: int) -> "Cones":
        """Fit at most ``max_cones`` cones that together cover all the vectors."""
        axes = fit_axes(vectors, max_cones)
        cosines = normalize_vectors(vectors) @ axes.T
        nearest = cosines.argmax(axis=1)
        angles = _cosines_to_angles(cosines.max(axis=1))
        max_angles = np.zeros(len(axes))
        max_norms = np.zeros(len(axes))
        np.maximum.at(max_angles, nearest, angles)
        np.maximum.at(max_norms, nearest, l2_norms(vectors))
        return cls(*(values[max_norms > 0] for values in (axes, max_angles, max_norms)))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the inner product for each query and cone."""
        gaps = np.maximum(
            _cosines_to_angles(normalize_vectors(queries) @ self.axis.T) - self.angle, 0
        )
        return (
            (np.maximum(np.cos(gaps), 0) + TOLERANCE)
            * self.longest
            * l2_norms(queries)[:, None]
        )


def fit_axes(vectors: np.ndarray, max_axes: int) -> np.ndarray:
    """Fit unit-norm centroids using spherical k-means with farthest-first initialization."""
    unit_vectors = normalize_vectors(vectors)
    seeds = [0]
    max_cosines = unit_vectors @ unit_vectors[0]
    while len(seeds) < max_axes and max_cosines.min() < 1 - TOLERANCE:
        seeds.append(max_cosines.argmin())
        max_cosines = np.maximum(max_cosines, unit_vectors @ unit_vectors[seeds[-1]])
    axes = unit_vectors[seeds]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(axes)
        np.add.at(sums, (unit_vectors @ axes.T).argmax(axis=1), unit_vectors)
        axes = normalize_vectors(np.where(sums.any(axis=1, keepdims=True), sums, axes))
    return axes


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
