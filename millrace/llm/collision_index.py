"""Collision-counting LSH index for maximum inner product search (QALSH; Huang et al., 2015).

Vectors are sorted along many random projections. Each projection has a window centered on the
query, and a vector collides with the query when it falls inside that window. Near neighbours
collide in most projections, so vectors that reach a collision threshold are scored exactly. Windows
widen in place ("virtual rehashing"), counting only the new entries, until the top results lie
within the current search radius.

An extra coordinate gives the vectors equal norms, which reduces maximum inner product search to
nearest neighbour search. This loses resolution for vectors with norms far below the maximum, so
vectors are partitioned by norm into separately indexed tiers (Huang et al., 2018).
"""

import io
import math
from dataclasses import dataclass, fields
from functools import cached_property, reduce
from itertools import accumulate
from operator import ixor

import numpy as np

from millrace.llm.bit_sets import count_memberships, prefix_unions
from millrace.llm.words import concat_ranges

# Entries per page of a sorted projection. Windows are aligned to page boundaries.
_PAGE_SIZE = 32
# Minimum ratio of a vector's norm to the largest norm in its tier.
_TIER_RATIO = 0.8
# Bit set memory is quadratic in the tier size: 256 KB per projection at this limit.
_MAX_TIER_SIZE = 8192
# Up to this fraction of a tier's pages, scanning entries is faster than summing bit sets.
_FEW_PAGES = 1 / 32
# Number of vectors sampled from a tier as probe queries to choose the initial radius.
_PROBES = 32
_MIN_RADIUS = 1e-6
# Relative tolerance on score bounds, so that rounding errors never drop a tie.
TOLERANCE = 1e-6

# Start page (inclusive) and end page (exclusive) for each projection.
IndexRanges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters: projection count, window half-width in radii and minimum radius growth.

    A vector within the search radius misses the collision threshold with probability at most
    ``miss_rate``.
    """

    projections: int = 192
    half_width: float = 1.6
    growth: float = 1.1
    miss_rate: float = 0.04
    seed: int = 0

    @cached_property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        n = self.projections
        p = math.erf(self.half_width / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(n + 1)
        )
        return next(count for count, prob in enumerate(cdf) if prob > self.miss_rate)

    def directions(self, dimensions: int) -> np.ndarray:
        """Return one random direction per projection, including the extra coordinate."""
        return np.random.default_rng(self.seed).standard_normal(
            (self.projections, dimensions + 1)
        )


@dataclass(frozen=True)
class Tier:
    """Sorted projections of ``size`` vectors, starting at offset ``first`` in the index.

    ``pages`` concatenates the pages of all projections, padding the last page of each with the
    sentinel ``size``. ``fences`` has one row per projection with the first value of each page.
    """

    first: int
    size: int
    longest: float
    first_radius: float
    pages: np.ndarray
    fences: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, first: int, directions: np.ndarray) -> "Tier":
        """Build a tier from vectors with similar norms."""
        size = len(vectors)
        max_norm = l2_norms(vectors).max()
        scaled = vectors / max_norm
        extra_coordinate = np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))
        projected = directions @ np.column_stack([scaled, extra_coordinate]).T
        order = np.argsort(projected, axis=1)
        fences = np.take_along_axis(projected, order[:, ::_PAGE_SIZE], axis=1).astype(
            np.float32
        )
        pages = np.pad(order, [(0, 0), (0, -size % _PAGE_SIZE)], constant_values=size)
        scores = np.sort(
            normalize_vectors(scaled[:: math.ceil(size / _PROBES)]) @ scaled.T, axis=1
        )
        radius = _cosine_to_distance(np.median(scores[:, max(size - 2, 0)]))
        pages = pages.reshape(-1, _PAGE_SIZE).astype(np.min_scalar_type(size))
        return cls(first, size, max_norm, max(radius, _MIN_RADIUS), pages, fences)

    def cursors(self, centers: np.ndarray, half_width: float) -> IndexRanges:
        """Return each projection's page range covering ``half_width`` either side of its center."""
        projections = np.arange(len(centers))
        delta = np.float32(half_width)
        offsets = projections * (self.fences.shape[1] - 1)
        low = self._inner_fences.searchsorted(
            _to_composite_keys(projections, centers - delta)
        )
        high = self._inner_fences.searchsorted(
            _to_composite_keys(projections, centers + delta), "right"
        )
        return low - offsets, high - offsets + 1

    def collisions(self, *page_ranges: IndexRanges) -> np.ndarray:
        """Count each vector's occurrences in ``page_ranges``, which must not overlap."""
        lows, highs = np.swapaxes(page_ranges, 0, 1)
        projections = np.arange(len(self.fences))
        sizes = (highs - lows).ravel()
        if sizes.sum() > _FEW_PAGES * len(self.pages):
            bit_sets = reduce(
                ixor, (self._before[pages, projections] for pages in (*lows, *highs))
            )
            return count_memberships(bit_sets)[: self.size]
        starts = (projections * self.fences.shape[1] + lows).ravel()
        entries = self.pages.take(concat_ranges(starts, sizes), axis=0)
        return np.bincount(entries.ravel(), minlength=self.size + 1)[:-1]

    @cached_property
    def _inner_fences(self) -> np.ndarray:
        return _to_composite_keys(
            np.arange(len(self.fences))[:, None], self.fences[:, 1:]
        ).ravel()

    @cached_property
    def _before(self) -> np.ndarray:
        """Bit sets of the vectors on all preceding pages, indexed by page and projection."""
        return prefix_unions(
            self.pages.reshape(*self.fences.shape, _PAGE_SIZE), self.size
        )


class QueryWindows:
    """A query's window bounds in each projection of a tier, and the collision ``counts``."""

    def __init__(self, tier: Tier, centers: np.ndarray, half_width: float):
        self._tier = tier
        self._centers = centers.astype(np.float32)
        self._low, self._high = tier.cursors(self._centers, half_width)
        self.counts = tier.collisions((self._low, self._high))

    def widen(self, half_width: float) -> None:
        """Widen the windows and count collisions for the newly covered entries."""
        low, high = self._tier.cursors(self._centers, half_width)
        self.counts += self._tier.collisions((low, self._low), (self._high, high))
        self._low, self._high = low, high


class CollisionIndex:
    """QALSH index over finite, nonzero vectors with unique ids."""

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        config: LSHConfig,
        tiers: list | None = None,
    ):
        norms = l2_norms(vectors)
        order = np.lexsort((ids, -norms))
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._hashing = config
        self._lengths = norms[order]
        self._directions = config.directions(vectors.shape[1])
        self._units = (self._vectors / self._lengths[:, None]).astype(np.float32)
        self._tiers = tiers or list(self._sort_tiers(self._lengths))

    def to_bytes(self) -> bytes:
        """Serialize the ids, vectors and tiers."""
        buffer = io.BytesIO()
        tier_values = (
            getattr(tier, field.name) for tier in self._tiers for field in fields(Tier)
        )
        np.savez(buffer, self._ids, self._vectors, *tier_values)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes, config: LSHConfig) -> "CollisionIndex":
        """Deserialize an index built with ``config``, without recomputing the projections."""
        ids, vectors, *tier_values = (
            array[()] for array in np.load(io.BytesIO(content)).values()
        )
        n_fields = len(fields(Tier))
        tiers = [
            Tier(*tier_values[i : i + n_fields])
            for i in range(0, len(tier_values), n_fields)
        ]
        return cls(ids, vectors, config, tiers)

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | None = None,
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the ids and exact scores of each query's approximate top ``k`` matches.

        A query's own id is excluded. ``floors`` sets an optional minimum score for each query.
        """
        floors = np.full(len(queries), -np.inf) if floors is None else floors
        query_args = zip(query_ids, queries.astype(float), l2_norms(queries), floors)
        return [self._search(*args, k) for args in query_args]

    def _search(
        self, query_id: int, query: np.ndarray, length: float, floor: float, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        centers = self._directions[:, :-1] @ (query / length)
        half_width = self._hashing.half_width
        ids, scores = np.empty(0, np.int64), np.empty(0)
        for tier in self._tiers:
            if floor / length / tier.longest > 1 + TOLERANCE:
                break
            radius = min(
                tier.first_radius, _cosine_to_distance(floor / length / tier.longest)
            )
            windows = QueryWindows(tier, centers, half_width * radius)
            unverified = self._ids[tier.first : tier.first + tier.size] != query_id
            while True:
                candidates = np.flatnonzero(
                    (windows.counts >= self._hashing.threshold) & unverified
                )
                unverified[candidates] = False
                ids, scores = self._verify(
                    query, tier.first + candidates, ids, scores, floor, k
                )
                floor = scores[-1] if len(scores) == k else floor
                max_radius = _cosine_to_distance(floor / length / tier.longest)
                if max_radius <= radius or not unverified.any():
                    break
                radius = min(max_radius, radius * self._growth(windows.counts, k))
                windows.widen(half_width * radius)
        return ids, scores

    def _verify(
        self,
        query: np.ndarray,
        candidates: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        floor: float,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        candidates = self._contenders(query, candidates, floor, k)
        # Unlike a matrix product, this scores identical vectors equally regardless of row position.
        exact_scores = (self._vectors[candidates] * query).sum(axis=1)
        scores = np.concatenate([scores, exact_scores[exact_scores >= floor]])
        ids = np.concatenate([ids, self._ids[candidates[exact_scores >= floor]]])
        top_k = np.lexsort((ids, -scores))[:k]
        return ids[top_k], scores[top_k]

    def _contenders(
        self, query: np.ndarray, candidates: np.ndarray, floor: float, k: int
    ) -> np.ndarray:
        """Prune candidates using float32 scores, allowing for their rounding error."""
        if len(candidates) <= k:
            return candidates
        query_norm = math.hypot(*query)
        error = (len(query) + 2) * float(np.finfo(np.float32).eps)
        cosines = self._units.take(candidates, axis=0) @ (query / query_norm).astype(
            np.float32
        )
        scales = self._lengths[candidates] * query_norm
        floor = max(floor, np.partition((cosines - error) * scales, -k)[-k])
        return (
            candidates[~((cosines + error) * scales < floor)]
            if np.isfinite(floor)
            else candidates
        )

    def _growth(self, counts: np.ndarray, k: int) -> float:
        """Return the growth factor for the search radius.

        Collision counts grow no faster than the radius, so radii that are too small are skipped.
        """
        pivot = max(len(counts) - k - 1, 0)
        pivot_count = max(int(np.partition(counts, pivot)[pivot]), 1)
        return max(self._hashing.growth, self._hashing.threshold / pivot_count)

    def _sort_tiers(self, norms: np.ndarray):
        start = 0
        while start < len(norms):
            end = np.searchsorted(-norms, -_TIER_RATIO * norms[start], "right")
            end = min(end, start + _MAX_TIER_SIZE)
            yield Tier.of(self._vectors[start:end], start, self._directions)
            start = end


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first so that squaring does not overflow or underflow."""
    max_abs = np.abs(vectors).max(axis=1).astype(float)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit L2 norm."""
    return vectors / l2_norms(vectors)[:, None]


def _to_composite_keys(projections: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Encode (projection, value) sort keys as complex numbers to search all projections at once."""
    return (projections + 1j * values).astype(np.complex64)


def _cosine_to_distance(cosine: float) -> float:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return math.sqrt(max(2 - 2 * cosine, 0))
