"""Bitsets of small integers, stored as rows of 64-bit words, with bit-parallel counting.

In a bitset of ``n`` bytes, bit ``b`` of byte ``j`` represents the integer ``b * n + j``.
"""

import math

import numpy as np

# Each step doubles the counter width, going from 1 bit to 8. A step is (input width, mask selecting
# alternate counters, number of rows the widened counters can sum without overflow).
_POPCOUNT_STEPS = (
    (1, 0x5555555555555555, 3),
    (2, 0x3333333333333333, 4),
    (4, 0x0F0F0F0F0F0F0F0F, 16),
)
_SETS_PER_BATCH = math.prod(n_rows for *_, n_rows in _POPCOUNT_STEPS)


def prefix_unions(groups: np.ndarray, limit: int) -> np.ndarray:
    """Build bitsets where entry ``[p, i]`` holds the values below ``limit`` in ``groups[i, :p]``.

    Values must be unique within ``groups[i]``, except ``limit``, which is padding and is ignored.
    """
    n_lists, n_groups, _ = groups.shape
    n_bytes = 8 * math.ceil(limit / 64)
    bit_index, byte_index = np.divmod(np.arange(limit + 1), n_bytes)
    masks = np.append(1 << bit_index[:-1], 0).astype(np.uint8)
    unions = np.zeros((n_groups + 1, n_lists * n_bytes), np.uint8)
    offsets = np.arange(n_lists)[:, None] * n_bytes
    for index, values in enumerate(groups.swapaxes(0, 1)):
        unions[index + 1] = unions[index]
        np.add.at(
            unions[index + 1],
            (offsets + byte_index[values]).ravel(),
            masks[values].ravel(),
        )
    return unions.view(np.uint64).reshape(n_groups + 1, n_lists, -1)


def count_memberships(bitsets: np.ndarray) -> np.ndarray:
    """Count how many bitsets contain each representable integer (a positional popcount)."""
    n_padding = -len(bitsets) % _SETS_PER_BATCH
    n_words = bitsets.shape[1]
    counters = (np.pad(bitsets, [(0, n_padding), (0, 0)]) if n_padding else bitsets)[
        None
    ]
    for width, mask, n_rows in _POPCOUNT_STEPS:
        stacked = counters.reshape(len(counters), n_rows, -1)
        even = (stacked & np.uint64(mask)).sum(axis=1)
        odd = stacked >> np.uint64(width)
        odd &= np.uint64(mask)
        counters = np.concatenate([even, odd.sum(axis=1)])
    return (
        counters.view(np.uint8)
        .reshape(8, -1, 8 * n_words)
        .sum(axis=1, dtype=np.int32)
        .ravel()
    )
