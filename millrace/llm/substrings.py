"""Exact substring deduplication: remove every passage that occurs more than once in a corpus.

Recompression anchors each window of words on a high-level symbol, roughly one per dozen words. Only
these anchors are shuffled for the whole corpus. A window whose anchor occurs once is unique. The
rest are duplicate candidates, each verified using a 128-bit fingerprint of all its words.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.expressions import quoted
from millrace.llm.batches import (
    Columns,
    add_batch_columns,
    build_struct_list_array,
    map_texts,
)
from millrace.llm.identity import document_key, temp_column_name
from millrace.llm.recompression import NO_ANCHOR, anchor_windows
from millrace.llm.words import combine, sizes_to_offsets, concat_ranges, split_words
from millrace.operators.aggregates import per_key, summarize
from millrace.operators.columns import project
from millrace.workspace import store

_KEY_EXPR = "struct(id, variant)"
_IS_SPACE = np.array([bytes([code]).isspace() for code in range(256)])


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 35, rounds: int = 3
) -> DataFrame:
    """Remove every sequence of ``window`` words that repeats within or across documents.

    Duplicates are detected on the original input, and all occurrences are removed. Adds or replaces
    ``n_words``, ``n_removed``, ``removed`` (zero-based, end-exclusive word ranges) and
    ``kept_text`` (the remaining text with its original whitespace).

    Null texts have no words, long texts are not truncated, repeated rows count as duplicates of
    each other, and empty input returns no rows. Increasing ``rounds`` produces more anchors, each
    less frequent; this affects performance but not the result.
    """
    if window < 1 or rounds < 1:
        raise ValueError("window and rounds must be at least 1")
    key_col, candidates_col, unique_col = (
        temp_column_name(docs, name) for name in ("_key", "_suspects", "_cleared")
    )
    keyed = docs.withColumn(key_col, document_key())
    candidate_ranges = _find_candidate_ranges(
        project(keyed, "text", key=key_col), window, rounds
    )
    with_candidates = keyed.join(
        candidate_ranges.toDF(key_col, candidates_col), key_col, "left"
    )
    # Verification and removal can only reuse the text shuffle if both read the same columns.
    all_column_refs = F.array(*(F.isnull(quoted(name)) for name in docs.columns))
    to_verify = project(
        with_candidates,
        "text",
        key=key_col,
        suspects=candidates_col,
        unused=all_column_refs,
    )
    unique_windows = _find_unique_windows(to_verify, window)
    verified = with_candidates.join(
        unique_windows.toDF(key_col, unique_col), key_col, "left"
    )
    schema = (
        "n_words long, n_removed long, removed array<struct<start: long, end: long>>,"
        " kept_text string"
    )
    deduplicated = add_batch_columns(
        verified,
        lambda batch: _remove_duplicate_windows(batch, window),
        schema,
        suspects=candidates_col,
        cleared=unique_col,
    )
    return deduplicated.drop(key_col, candidates_col, unique_col)


def _find_candidate_ranges(docs: DataFrame, window: int, rounds: int) -> DataFrame:
    """Return, per ``key``, the ranges of windows whose anchor is repeated or missing."""

    def compute_anchors(batch: pa.RecordBatch) -> Columns:
        words = split_words(batch["text"])
        word_to_doc = words.owners()
        anchored = anchor_windows(words.hashes(), word_to_doc, window, rounds)
        order = np.argsort(anchored.first)
        anchors, starts, counts = (field[order] for field in anchored)
        doc_indices = word_to_doc[starts]
        return (
            batch["key"].take(doc_indices),
            anchors,
            starts - words.offsets[doc_indices],
            counts,
        )

    schema = "key struct<id: long, variant: long>, anchor long, first int, count int"
    anchor_ranges = store(map_texts(docs, compute_anchors, schema, "key"), "anchors")
    candidate_anchors = per_key(anchor_ranges, ["anchor"], n="count(*)").where(
        f"n > 1 OR anchor = {NO_ANCHOR}"
    )
    candidates = anchor_ranges.join(candidate_anchors, "anchor", "left_semi")
    candidates = summarize(
        candidates, ["key"], suspects="collect_set(struct(first, count))"
    )
    return store(candidates, "suspects")


def _find_unique_windows(docs: DataFrame, window: int) -> DataFrame:
    """Return, per ``key``, the start positions of candidate windows that occur only once.

    Finding unique windows instead of duplicates takes one aggregation and no join. It also handles
    skew: even for a passage in a third of the documents, each task emits only one row per window.
    """

    def fingerprint_windows(batch: pa.RecordBatch) -> Columns:
        batch = batch.filter(batch["suspects"].is_valid())
        words = split_words(batch["text"])
        is_start = _candidate_start_mask(batch["suspects"], words.offsets)
        covered_indices = np.flatnonzero(_window_coverage_mask(is_start, window))
        starts = np.flatnonzero(is_start)
        hash_halves = [
            _window_hashes(words.hashes(seed)[covered_indices], window)[
                np.flatnonzero(is_start[covered_indices])
            ]
            for seed in (1, 2)
        ]
        doc_indices = words.owners()[starts]
        key_fields = batch["key"].take(doc_indices).flatten()
        return (
            *(half.view(np.int64) for half in hash_halves),
            *key_fields,
            starts - words.offsets[doc_indices],
        )

    schema = "high long, low long, id long, variant long, start int"
    windows = map_texts(docs, fingerprint_windows, schema, *docs.drop("text").columns)
    location_aggs = {name: f"min({name})" for name in ("id", "variant", "start")}
    unique_windows = summarize(
        windows, ["high", "low"], n="count(*)", **location_aggs
    ).where("n = 1")
    return summarize(
        project(unique_windows, "start", key=_KEY_EXPR),
        ["key"],
        cleared="collect_list(start)",
    )


def _window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash every sliding window by prefix doubling, combining pairs of shorter spans."""
    span_length = 1
    while span_length < window:
        step = min(span_length, window - span_length)
        hashes = combine(hashes[:-step], hashes[step:])
        span_length = span_length + step
    return hashes


def _candidate_start_mask(candidates: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words in a batch that start a candidate window."""
    starts, counts = (field.to_numpy() for field in candidates.flatten().flatten())
    is_start = np.zeros(offsets[-1], bool)
    is_start[
        concat_ranges(
            offsets[candidates.value_parent_indices().to_numpy()] + starts, counts
        )
    ] = True
    return is_start


def _window_coverage_mask(is_start: np.ndarray, window: int) -> np.ndarray:
    """Return a mask of the words covered by at least one window."""
    cumulative_starts = np.cumsum(is_start)
    return (
        cumulative_starts
        > np.concatenate([np.zeros(window, int), cumulative_starts])[
            : len(cumulative_starts)
        ]
    )


def _remove_duplicate_windows(batch: pa.RecordBatch, window: int) -> Columns:
    contents = batch["text"].cast(pa.large_binary()).to_pylist()
    word_starts = [_word_starts(content) for content in contents]
    offsets = sizes_to_offsets([len(starts) for starts in word_starts])
    is_start = _candidate_start_mask(batch["suspects"], offsets)
    unique_starts = batch["cleared"]
    is_start[
        offsets[unique_starts.value_parent_indices().to_numpy()]
        + unique_starts.flatten()
    ] = False
    removal_masks = np.split(_window_coverage_mask(is_start, window), offsets[1:-1])
    removal_bounds = [
        np.flatnonzero(np.diff(mask, prepend=False, append=False))
        for mask in removal_masks
    ]
    kept_texts = []
    for content, starts, bounds in zip(contents, word_starts, removal_bounds):
        byte_bounds = [0, *np.append(starts, len(content))[bounds], len(content)]
        kept_texts.append(
            b"".join(
                content[start:end]
                for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
            )
        )
    flat_bounds = np.concatenate(removal_bounds)
    span_counts = [len(bounds) // 2 for bounds in removal_bounds]
    spans = build_struct_list_array(
        sizes_to_offsets(span_counts), start=flat_bounds[::2], end=flat_bounds[1::2]
    )
    return (
        np.diff(offsets),
        [np.count_nonzero(mask) for mask in removal_masks],
        spans,
        kept_texts,
    )


def _word_starts(content: bytes) -> np.ndarray:
    is_space = _IS_SPACE[np.frombuffer(b" " + content, np.uint8)]
    return np.flatnonzero(is_space[:-1] & ~is_space[1:])
