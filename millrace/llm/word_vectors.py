"""Word vectors learned by random indexing, and document features pooled from them.

Each word has a sparse random index vector derived from its hash. Its word vector is the sum of its
context words' index vectors across the corpus, so words in similar contexts get similar vectors.
Words are hashed into a fixed number of rows, which bounds the table size for any vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import Columns, map_batches, slice_batches, text_or_empty
from millrace.llm.words import WordBatch, combine, split_words

# Features beyond mean and standard deviation: log word count, distinct word and bigram ratios.
_COUNT_FEATURES = 3


@dataclass(frozen=True)
class RandomIndexingConfig:
    """Table shape, number of +1/-1 entries per index vector, and context window radius."""

    rows: int = 1 << 15
    dimensions: int = 64
    nonzeros: int = 4
    reach: int = 2


def learn_word_vectors(
    docs: DataFrame, config: RandomIndexingConfig = RandomIndexingConfig()
) -> np.ndarray:
    """Learn a word vector table from ``docs``. Rows have unit norm, or are zero if unused.

    Each task pre-aggregates its own texts. The sums are integers, so the result does not depend on
    partitioning.
    """
    dimension_cols = [f"d{index}" for index in range(config.dimensions)]

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = np.zeros((config.rows, config.dimensions), np.int64)
        counts = np.zeros(config.rows, np.int64)
        for batch in slice_batches(batches):
            _accumulate_context_vectors(
                split_words(batch["text"]), config, sums, counts
            )
        used_rows = np.flatnonzero(counts)
        yield [used_rows, counts[used_rows], *sums[used_rows].T]

    schema = ", ".join(f"{name} long" for name in ["row", "n", *dimension_cols])
    partial_sums = map_batches(
        docs.select(text_or_empty().alias("text")), aggregate_partition, schema
    )
    totals = partial_sums.groupBy("row").sum("n", *dimension_cols).toArrow()
    rows, counts, *columns = (column.to_numpy() for column in totals.columns)
    sums = np.column_stack(columns)
    # Frequent words co-occur with everything, so subtract the sums expected by chance.
    residuals = sums - np.outer(counts, sums.sum(axis=0) / max(counts.sum(), 1))
    vectors = np.zeros((config.rows, config.dimensions), np.float32)
    vectors[rows] = residuals / np.maximum(
        np.linalg.norm(residuals, axis=1, keepdims=True), 1e-9
    )
    return vectors


def pooled_feature_count(vectors: np.ndarray) -> int:
    """Return the number of features that :func:`pool_word_vectors` produces per text."""
    return 2 * vectors.shape[1] + _COUNT_FEATURES


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each text's word vectors into a feature vector, or zeros if it has no words.

    The features are the vectors' mean and standard deviation, the log word count, and the distinct
    word and bigram ratios.
    """
    words = split_words(texts)
    hashes = words.hashes()
    rows = hashes % len(vectors)
    bigrams = combine(hashes[:-1], hashes[1:])
    pooled = np.zeros((len(texts), pooled_feature_count(vectors)), np.float32)
    for index, (start, end) in enumerate(pairwise(words.offsets)):
        if n_words := end - start:
            used_rows, counts = np.unique(rows[start:end], return_counts=True)
            word_vectors = vectors[used_rows]
            weights = (counts / n_words).astype(np.float32)
            mean = weights @ word_vectors
            std = np.sqrt(
                np.maximum(weights @ np.square(word_vectors) - np.square(mean), 0)
            )
            n_repeated_bigrams = np.count_nonzero(
                np.diff(np.sort(bigrams[start : end - 1])) == 0
            )
            count_features = [
                np.log1p(n_words),
                len(used_rows) / n_words,
                1 - n_repeated_bigrams / n_words,
            ]
            pooled[index] = np.concatenate([mean, std, count_features])
    return pooled


def _accumulate_context_vectors(
    words: WordBatch, config: RandomIndexingConfig, sums: np.ndarray, counts: np.ndarray
) -> None:
    hashes = words.hashes()
    word_to_doc = words.owners()
    rows = (hashes % config.rows).astype(np.int64)
    entry_hashes = [combine(hashes, entry) for entry in range(config.nonzeros)]
    positions = [
        ((entry_hash >> 1) % config.dimensions).astype(np.int64)
        for entry_hash in entry_hashes
    ]
    signs = [(entry_hash & 1).astype(np.int64) * 2 - 1 for entry_hash in entry_hashes]
    flat_sums = sums.reshape(-1)
    row_starts = rows * config.dimensions
    for distance in range(1, config.reach + 1):
        left = slice(None, -distance)
        right = slice(distance, None)
        same_doc = (word_to_doc[left] == word_to_doc[right]).astype(np.int64)
        for target, context in [(left, right), (right, left)]:
            np.add.at(counts, rows[target], same_doc)
            for position, sign in zip(positions, signs):
                np.add.at(
                    flat_sums,
                    row_starts[target] + position[context],
                    sign[context] * same_doc,
                )
