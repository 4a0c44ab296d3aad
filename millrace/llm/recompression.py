"""Recompression (Jeż, 2015): identical word sequences parse into identical interior symbols.

Each round replaces every run of a repeated symbol with a new symbol (block compression). It then
partitions symbols into "left" and "right" by hashing their ids, and merges every left-right pair
(pair compression). A new symbol's id is a hash of the ids it replaces, so ids are consistent across
tasks without shuffling a dictionary.

Whether a symbol is created depends only on nearby words, its context. A symbol is interior to a
window if its context lies inside that window, so it is created wherever the window's words occur.
Each window is anchored on its longest interior symbol, so identical windows have identical anchors.
"""

from typing import NamedTuple

import numpy as np

from millrace.llm.words import combine, mix64

# Sentinel for windows with no interior symbol, such as those inside a long run.
NO_ANCHOR = 0

_WINDOWS_AT_ONCE = 1 << 19


class Symbols(NamedTuple):
    """Parallel arrays of symbol ids (``name``), lengths in words and context ranges ``[low, high)``."""

    name: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Symbols":
        """Filter the symbols by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Symbols(*(field[indices] for field in self))


class AnchorRanges(NamedTuple):
    """Anchor occurrences, each spanning ``count`` windows starting at window ``first``."""

    anchor: np.ndarray
    first: np.ndarray
    count: np.ndarray


def anchor_windows(
    words: np.ndarray, text_indices: np.ndarray, window: int, n_rounds: int
) -> AnchorRanges:
    """Return anchor ranges covering every window, given each word's hash and text index.

    Duplicate windows fall in ranges with the same anchor, which may be ``NO_ANCHOR``. An anchor
    depends only on its window, so very long texts are processed in overlapping chunks.
    """
    chunk_ranges = []
    for start in range(0, max(len(words), 1), _WINDOWS_AT_ONCE):
        chunk = slice(start, start + _WINDOWS_AT_ONCE + window - 1)
        ranges = _anchor_chunk(words[chunk], text_indices[chunk], window, n_rounds)
        chunk_ranges.append(ranges._replace(first=ranges.first + start))
    return AnchorRanges(*map(np.concatenate, zip(*chunk_ranges)))


def _anchor_chunk(
    words: np.ndarray, text_indices: np.ndarray, window: int, n_rounds: int
) -> AnchorRanges:
    n_starts = max(len(words) - window + 1, 0)
    starts = np.flatnonzero(text_indices[:n_starts] == text_indices[window - 1 :])
    if not len(starts):
        return AnchorRanges(starts, starts, starts)
    symbols = _interior_symbols(words, window, n_rounds)
    longest = _longest_per_window(symbols, len(words), window)[starts]
    anchored = starts[longest >= 0]
    unanchored = starts[longest < 0]
    first = np.full(len(symbols.name), len(words))
    last = np.full(len(symbols.name), -1)
    np.minimum.at(first, longest[longest >= 0], anchored)
    np.maximum.at(last, longest[longest >= 0], anchored)
    is_anchor = last >= 0
    selected = symbols.where(is_anchor)
    # Short symbols match by chance in a large corpus; hashing in the context makes that rare.
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words)])
    anchors = combine(
        selected.name, prefix_sums[selected.high] - prefix_sums[selected.low]
    ).view(np.int64)
    run_starts = np.flatnonzero(
        np.diff(unanchored + text_indices[unanchored], prepend=-2) != 1
    )
    return AnchorRanges(
        np.concatenate([anchors, np.full(len(run_starts), NO_ANCHOR)]),
        np.concatenate([first[is_anchor], unanchored[run_starts]]),
        np.concatenate(
            [
                last[is_anchor] - first[is_anchor] + 1,
                np.diff(run_starts, append=len(unanchored)),
            ]
        ),
    )


def _interior_symbols(words: np.ndarray, window: int, n_rounds: int) -> Symbols:
    """Return the symbols from all rounds whose context fits in a window, in creation order."""
    positions = np.arange(len(words), dtype=np.int32)
    symbols = Symbols(words, np.ones_like(positions), positions, positions + 1)
    interior = []
    # Words beyond either end are unknown, so a context that reaches them must not fit any window.
    sentinel_bounds = -window, len(words) + window
    for round_index in range(n_rounds):
        for compress in (_replace_runs, _replace_pairs):
            symbols, is_new = compress(symbols, round_index, *sentinel_bounds)
            interior.append(
                symbols.where(is_new & (symbols.high - symbols.low <= window))
            )
    return Symbols(*map(np.concatenate, zip(*interior)))


def _replace_runs(
    old: Symbols, number: int, before: int, after: int
) -> tuple[Symbols, np.ndarray]:
    """Compress runs of a repeated symbol. A run's context includes the two neighbours that delimit it."""
    starts = np.flatnonzero(np.append(True, old.name[1:] != old.name[:-1]))
    run_lengths = np.diff(starts, append=len(old.name))
    symbol_ids = old.name[starts]
    is_new = run_lengths > 1
    symbol_ids[is_new] = combine(
        symbol_ids[is_new] + number, run_lengths[is_new].astype(np.uint64)
    )
    low = np.append(before, old.low)[starts]
    high = np.append(old.high, after)[starts + run_lengths]
    return Symbols(symbol_ids, old.length[starts] * run_lengths, low, high), is_new


def _replace_pairs(
    old: Symbols, number: int, before: int, after: int
) -> tuple[Symbols, np.ndarray]:
    """Merge left-right pairs. A left symbol depends on its successor, a right one on its predecessor."""
    is_left = mix64(old.name + number).view(np.int64) < 0
    is_pair_start = is_left & np.append(~is_left[1:], False)
    starts = np.flatnonzero(np.append(True, ~is_pair_start[:-1]))
    symbol_ids = old.name[starts]
    lengths = old.length[starts]
    is_new = is_pair_start[starts]
    right_indices = starts[is_new] + 1
    symbol_ids[is_new] = combine(symbol_ids[is_new], old.name[right_indices])
    lengths[is_new] += old.length[right_indices]
    context_indices = starts + is_left[starts]
    low = np.append(before, old.low)[context_indices]
    high = np.append(old.high, after)[context_indices]
    return Symbols(symbol_ids, lengths, low, high), is_new


def _longest_per_window(symbols: Symbols, n_words: int, window: int) -> np.ndarray:
    """Return the index of the longest interior symbol for each window start, or -1 if there is none.

    Ties are broken by symbol id, then by creation order, so identical windows pick the same symbol.
    """
    indices = np.arange(len(symbols.name))
    id_bits = (symbols.name >> 48).astype(np.int64)
    priority = (
        np.minimum(symbols.length, 0x7FFF).astype(np.int64) << 48
        | id_bits << 32
        | indices
    )
    # Reverse sparse table: cover the windows a symbol is interior to with two power-of-two spans,
    # then push each span's maximum priority down to both of its halves.
    starts = np.maximum(symbols.high - window, 0)
    ends = symbols.low + 1
    levels = np.frexp(ends - starts)[1] - 1
    max_priority = np.full(n_words, -1)
    for level in reversed(range(window.bit_length())):
        span = 1 << level
        level_indices = np.flatnonzero(levels == level)
        max_priority[span:] = np.maximum(max_priority[span:], max_priority[:-span])
        np.maximum.at(max_priority, starts[level_indices], priority[level_indices])
        np.maximum.at(max_priority, ends[level_indices] - span, priority[level_indices])
    return np.where(max_priority < 0, -1, max_priority & 0xFFFFFFFF)
