"""Per-section token counts based on tokenizing the whole document.

Tokens merge across section boundaries, so encoding sections separately would count tokens that a
model never sees. Instead, each document is encoded once and its token spans are joined to its
sections. Both are sorted and in the same row, so the interval join is a binary search and needs no
shuffle.
"""

from enum import Enum
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.expressions import quoted
from millrace.llm.batches import (
    Columns,
    add_batch_columns,
    build_struct_list_array,
    map_texts,
)
from millrace.llm.tokenizing import Spans, Vocabulary
from millrace.llm.words import sizes_to_offsets, concat_ranges
from millrace.operators.columns import project

SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
PARAGRAPH_END = r"\n+"
SENTENCE_END = r"[.!?]\s+|\n+"

_COUNTS_SCHEMA = (
    "doc_id long, section int, name string, start long, end long,"
    " n_tokens long, n_crossing long, doc_tokens long"
)


class BoundaryPolicy(Enum):
    """Policy for assigning a token that overlaps multiple sections."""

    FIRST = "the first that it touches"
    LAST = "the last that it touches"
    LARGEST_OVERLAP = "the one with most of its characters, and of those the first"


def split_sections(
    docs: DataFrame, end_pattern: str = PARAGRAPH_END, name: str = "body"
) -> DataFrame:
    """Add a ``sections`` column covering each text, split after every match of ``end_pattern``.

    The first section is named ``lead`` and the rest use ``name``. Null or empty texts have no
    sections.
    """
    pattern = regex.compile(end_pattern)

    def split_batch(batch: pa.RecordBatch) -> Columns:
        return [_find_sections(batch["text"].to_pylist(), pattern, name)]

    return add_batch_columns(docs, split_batch, f"sections {SECTIONS_TYPE}")


def concat_fields(
    docs: DataFrame, fields: list[str], separator: str = "\n\n"
) -> DataFrame:
    """Concatenate ``fields`` into ``text`` and record their spans in ``sections``.

    Nulls are treated as empty strings.
    """
    values = [F.coalesce(F.col(quoted(name)), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        sections.append(F.struct(F.lit(name), start, start + F.length(value)))
        start = start + F.length(value) + len(separator)
    new_columns = {
        "text": F.concat_ws(separator, *values),
        "sections": F.array(sections).cast(SECTIONS_TYPE),
    }
    return docs.withColumns(new_columns)


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Count the tokens of ``text`` by section, returning one row per entry in ``sections``.

    Output columns are ``doc_id``, ``section`` (zero-based, ordered by start), ``name``, ``start``,
    ``end``, ``n_tokens``, ``n_crossing`` (the subset that also overlaps another section) and
    ``doc_tokens``. Bounds are end-exclusive code point offsets. Where sections overlap, the shared
    characters belong to the one that starts first. Sections with a null bound are ignored.

    Tokens outside all sections are counted in a row with a null section, so a document's counts
    always sum to ``doc_tokens``. A document without sections produces only that row. Null texts
    have no tokens, long texts are not truncated, duplicate rows are counted separately, extra
    columns are ignored, and empty input returns no rows.
    """
    valid_expr = "filter(coalesce(sections, array()), s -> s.start IS NOT NULL AND s.end IS NOT NULL)"
    sorted_expr = (
        f"array_sort(transform({valid_expr}, s -> struct(s.start, s.end, s.name)))"
    )
    sections_expr = (
        f"CAST({sorted_expr} AS array<struct<start: long, end: long, name: string>>)"
    )

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        return _count_batch_tokens(
            batch["doc_id"], texts, batch["sections"], vocabulary, policy
        )

    with_sections = project(docs, "doc_id", "text", sections=sections_expr)
    return map_texts(with_sections, count_batch, _COUNTS_SCHEMA, "doc_id", "sections")


def split_and_count(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_pattern: str = PARAGRAPH_END,
    name: str = "body",
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
) -> DataFrame:
    """Combine :func:`split_sections` and :func:`count_tokens`, sending each text to Python once."""
    pattern = regex.compile(end_pattern)

    def count_batch(batch: pa.RecordBatch) -> Columns:
        texts = batch["text"].to_pylist()
        sections = _find_sections(texts, pattern, name)
        return _count_batch_tokens(batch["doc_id"], texts, sections, vocabulary, policy)

    return map_texts(docs, count_batch, _COUNTS_SCHEMA, "doc_id")


def count_section_tokens(
    tokens: Spans, sections: Spans, policy: BoundaryPolicy
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-section counts of assigned tokens and of those that also overlap another section.

    Each array has an extra final entry for tokens outside all sections.
    """
    (token_starts, token_ends), (starts, ends) = tokens, sections
    starts = np.maximum(starts, np.maximum.accumulate(np.append(0, ends))[:-1])
    nonempty = np.flatnonzero(starts < ends)
    starts, ends, unassigned_index = starts[nonempty], ends[nonempty], len(ends)
    token_ends = np.maximum(token_ends, token_starts + 1)
    first_section = np.searchsorted(ends, token_starts, "right")
    n_overlaps = np.searchsorted(starts, token_ends) - first_section
    assigned = np.where(n_overlaps > 0, first_section, len(nonempty))
    crossing = np.flatnonzero(n_overlaps > 1)
    if policy is BoundaryPolicy.LAST:
        assigned[crossing] += n_overlaps[crossing] - 1
    elif policy is BoundaryPolicy.LARGEST_OVERLAP and len(crossing):
        token = np.repeat(crossing, n_overlaps[crossing])
        section = concat_ranges(first_section[crossing], n_overlaps[crossing])
        overlap = np.minimum(token_ends[token], ends[section])
        overlap -= np.maximum(token_starts[token], starts[section])
        assigned[crossing] = section[
            np.lexsort((-overlap, token))[sizes_to_offsets(n_overlaps[crossing])[:-1]]
        ]
    token_to_section = np.append(nonempty, unassigned_index)[assigned]
    return np.bincount(token_to_section, None, unassigned_index + 1), np.bincount(
        token_to_section[crossing], None, unassigned_index + 1
    )


def _find_sections(
    texts: list[str], end_pattern: regex.Pattern, name: str
) -> pa.ListArray:
    doc_bounds = [
        np.unique(
            [0, *(match.end() for match in end_pattern.finditer(text)), len(text)]
        )
        for text in texts
    ]
    starts = np.concatenate([bounds[:-1] for bounds in doc_bounds])
    ends = np.concatenate([bounds[1:] for bounds in doc_bounds])
    names = pa.array(["lead", name]).take(np.minimum(starts, 1))
    offsets = sizes_to_offsets([len(bounds) - 1 for bounds in doc_bounds])
    return build_struct_list_array(offsets, name=names, start=starts, end=ends)


def _count_batch_tokens(
    doc_ids: pa.Array,
    texts: list[str],
    section_lists: pa.ListArray,
    vocabulary: Vocabulary,
    policy: BoundaryPolicy,
) -> Columns:
    """Compute the :func:`count_tokens` output for a batch of texts and their sections."""
    get_token_spans = vocabulary.locator()
    sections = section_lists.flatten()
    starts, ends = (sections.field(bound).to_numpy() for bound in ("start", "end"))
    sizes = section_lists.value_lengths().to_numpy()
    offsets = sizes_to_offsets(sizes)
    counts = [
        count_section_tokens(
            get_token_spans(text), (starts[first:end], ends[first:end]), policy
        )
        for text, (first, end) in zip(texts, pairwise(offsets))
    ]
    n_tokens, n_crossing = map(np.concatenate, zip(*counts))
    doc_indices = np.repeat(np.arange(len(texts)), sizes + 1)
    section_indices = concat_ranges(np.zeros_like(sizes), sizes + 1)
    is_unassigned = section_indices == sizes[doc_indices]
    output_rows = np.flatnonzero(
        ~is_unassigned | (n_tokens > 0) | (section_indices == 0)
    )
    doc_totals = np.array([token_counts.sum() for token_counts, _ in counts])
    doc_indices = doc_indices[output_rows]
    section_indices = section_indices[output_rows]
    is_unassigned = is_unassigned[output_rows]
    output_sections = sections.take(
        pa.array(offsets[doc_indices] + section_indices, mask=is_unassigned)
    )
    key_columns = doc_ids.take(doc_indices), pa.array(
        section_indices, mask=is_unassigned
    )
    section_columns = map(output_sections.field, ("name", "start", "end"))
    return (
        *key_columns,
        *section_columns,
        n_tokens[output_rows],
        n_crossing[output_rows],
        doc_totals[doc_indices],
    )
