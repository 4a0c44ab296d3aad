"""Bloom filters that drop most out-of-scope rows at scan time, before a write or shuffle."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.aggregates import summarize
from millrace.operators.columns import project

# Number of bits set per key, all within a single 64-bit word.
_BITS_PER_KEY = 4
# Fill ratio thresholds: the maximum after shrinking, and the point where a filter is saturated.
_SPARSE, _FULL = 0.25, 0.8


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter on ``keys``, with no false negatives and a false positive rate of about 1%.

    Follow it with an exact join wherever false positives matter. The key columns must have the
    same types as in the scope.
    """

    keys: Sequence[str]
    words: DataFrame | None
    n_words: int

    @classmethod
    def of(
        cls, scope: DataFrame, keys: Sequence[str], max_words: int = 1 << 21
    ) -> "KeyFilter":
        """Build the filter in one pass, using at most ``max_words`` 64-bit words.

        The filter is populated at full size, then repeatedly halved to fit its keys. If the scope
        saturates it, the result is a no-op filter that accepts all rows and sends no data to tasks.
        """
        if max_words.bit_count() != 1:
            raise ValueError("max_words must be a power of two")
        key_masks = project(
            scope, word=_word_index_expr(keys, max_words), bits=_bit_mask_expr(keys)
        )
        word_masks = summarize(key_masks, ["word"], bits="bit_or(bits)").toArrow()
        words = np.zeros(max_words, np.int64)
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        if _compute_fill_ratio(words) > _FULL:
            return cls(keys, None, 0)
        while (
            len(words) > 1
            and _compute_fill_ratio(folded := np.bitwise_or(*np.split(words, 2)))
            <= _SPARSE
        ):
            words = folded
        words_table = pa.table(
            {"words": pa.ListArray.from_arrays([0, len(words)], words)}
        )
        return cls(keys, scope.sparkSession.createDataFrame(words_table), len(words))

    @property
    def passes(self) -> Column:
        """A predicate that is true if the row's key might be in the scope."""
        if self.words is None:
            return F.lit(True)
        word = self.words.scalar()[F.expr(_word_index_expr(self.keys, self.n_words))]
        return F.expr(_bit_mask_expr(self.keys)).bitwiseAND(F.bitwise_not(word)) == 0


def _word_index_expr(keys: Sequence[str], n_words: int) -> str:
    return f"int(shiftright({_hash_expr(keys)}, {6 * _BITS_PER_KEY}) & {n_words - 1})"


def _bit_mask_expr(keys: Sequence[str]) -> str:
    bit_positions = (
        f"int(shiftright({_hash_expr(keys)}, {6 * bit}) & 63)"
        for bit in range(_BITS_PER_KEY)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)


def _hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _compute_fill_ratio(words: np.ndarray) -> float:
    return np.count_nonzero(np.unpackbits(words[words != 0].view(np.uint8))) / (
        64 * len(words)
    )
