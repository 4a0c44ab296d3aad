"""Word shingle sets and their b-bit MinHash signatures (Li and König, 2010).

Under a random permutation, two sets have the same minimum with probability equal to their Jaccard
similarity. Only the lowest bits of each minimum are stored. These can also collide by chance, so
the estimator corrects for that bias.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.words import (
    WordBatch,
    combine,
    sizes_to_offsets,
    concat_ranges,
    mix64,
    split_words,
)

# Small enough for a batch of hashes to stay in the CPU cache across all permutations.
_HASH_BATCH_SIZE = 1 << 15


def hashed_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, deterministic across tasks.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle, or none
    if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    return _build_shingle_sets(words, words.hashes(), width, combine)


def numbered_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Like :func:`hashed_shingles`, but with collision-free ids comparable only within ``texts``."""
    words = split_words(pc.ascii_lower(texts))

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right)
        return pairs.dictionary_encode().indices.to_numpy()

    return _build_shingle_sets(words, words.codes + 1, width, encode_pairs)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters: number of permutations, low bits stored per minimum and rows per LSH band.

    ``miss_rate`` bounds the estimator's false negative rate for a pair at the similarity threshold.
    With the defaults, the probability that a pair shares no band is 3e-6 at similarity 0.8 and 2e-9
    at 0.85.
    """

    permutations: int = 256
    bits: int = 2
    band_rows: int = 6
    miss_rate: float = 1e-7
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8, 16) or self.permutations * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4, 8 or 16, and a signature whole 64-bit words"
            )
        if not 1 <= self.band_rows <= self.permutations:
            raise ValueError(
                "band_rows must be between 1 and the number of permutations"
            )

    def minima(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one row per set of shingle hashes, with its minimum under each 32-bit permutation."""
        hashes = np.concatenate(shingle_sets).astype(np.uint32)
        set_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        multipliers = combine(
            np.arange(self.permutations, dtype=np.uint64) + 1, self.seed
        )
        multipliers = multipliers.astype(np.uint32) | 1
        minima = np.full(
            (self.permutations, len(shingle_sets)), np.iinfo(np.uint32).max, np.uint32
        )
        for offset in range(0, len(hashes), _HASH_BATCH_SIZE):
            state = hashes[offset : offset + _HASH_BATCH_SIZE]
            batch_set_ids, starts = np.unique(
                set_ids[offset : offset + _HASH_BATCH_SIZE], return_index=True
            )
            batch_minima = np.empty((self.permutations, len(batch_set_ids)), np.uint32)
            for multiplier, row in zip(multipliers, batch_minima):
                state *= multiplier
                state ^= state >> 15
                np.minimum.reduceat(state, starts, out=row)
            minima[:, batch_set_ids] = np.minimum(
                minima[:, batch_set_ids], batch_minima
            )
        return minima.T

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of minima into a signature of 64-bit words."""
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        low_bits = (minima & (1 << self.bits) - 1).reshape(len(minima), -1, len(shifts))
        return np.bitwise_or.reduce(low_bits << shifts, axis=2)

    def bands(self, minima: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band for each row of minima."""
        n_bands = self.permutations // self.band_rows
        keys = mix64(np.arange(n_bands, dtype=np.uint64))
        for row in range(self.band_rows):
            keys = combine(keys, minima[:, row * n_bands : (row + 1) * n_bands])
        return keys

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate row-wise Jaccard similarity from signatures, correcting for chance collisions."""
        mismatches = left ^ right
        for step in range(self.bits.bit_length() - 1):
            mismatches |= mismatches >> (1 << step)
        mismatches &= np.uint64(sum(1 << shift for shift in range(0, 64, self.bits)))
        return self._corrected(
            self.permutations - np.bitwise_count(mismatches).sum(axis=1)
        )

    def lowest_estimate(self, similarity: float) -> float:
        """Return a lower bound on the estimate at this similarity, with confidence ``1 - miss_rate``."""
        n = self.permutations
        p = similarity + (1 - similarity) / 2**self.bits
        binomial_cdf = accumulate(
            math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(n + 1)
        )
        return self._corrected(
            next(i for i, tail in enumerate(binomial_cdf) if tail > self.miss_rate)
        )

    def _corrected(self, n_matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 2.0**-self.bits
        return (n_matches / self.permutations - collision_prob) / (1 - collision_prob)


def _build_shingle_sets(
    words: WordBatch,
    word_ids: np.ndarray,
    width: int,
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> list[np.ndarray]:
    """Build each text's shingle set by reducing word ids with ``combine_fn``, zero-padding short texts."""
    lengths = np.diff(words.offsets)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    shingles = word_ids[starts]
    for shift in range(1, width):
        positions = starts + shift
        shingles = combine_fn(
            shingles, word_ids.take(positions, mode="clip") * (positions < ends)
        )
    return [
        _deduplicate_sorted(text_shingles)
        for text_shingles in np.split(shingles, sizes_to_offsets(counts)[1:-1])
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
