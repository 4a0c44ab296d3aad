"""Vectorized word tokenization and hashing. Words are delimited by space and U+0009 to U+000D."""

from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch; text ``i`` is ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash for each word, deterministic across tasks."""
        vocab_hashes = map(
            xxh64_intdigest,
            self.vocabulary.to_numpy(zero_copy_only=False),
            repeat(seed),
        )
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(texts: pa.Array) -> WordBatch:
    """Tokenize non-null texts and dictionary-encode the words as UTF-8 bytes."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_word).dictionary_encode()
    return WordBatch(
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every input bit affects every output bit."""
    # Shifts and multipliers are from the SplitMix64 finalizer.
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two 64-bit values into an order-sensitive 64-bit hash."""
    return mix64(mix64(first) + second)
