"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks following the binary representation of its token count. Each
chunk is one sequence, and sequences of equal length form a bucket from which batches are drawn.
There is no padding or truncation, and no sequence crosses a document boundary.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import Columns, add_batch_columns, build_struct_list_array
from millrace.llm.identity import temp_column_name
from millrace.llm.tokenizing import ID_TYPE, Vocabulary
from millrace.llm.words import sizes_to_offsets
from millrace.operators.columns import derive, project
from millrace.operators.ranking import add_row_number
from millrace.workspace import store

_PIECE_FIELDS = {"start": "long", "length": "long", "ids": "binary"}


def binary_lengths(n_tokens: int, max_length: int) -> list[int]:
    """Split ``n_tokens`` into the fewest powers of two up to ``max_length``, largest first."""
    n_full, remainder = divmod(n_tokens, max_length)
    powers = (1 << bit for bit in reversed(range(remainder.bit_length())))
    return [max_length] * n_full + [power for power in powers if remainder & power]


def decompose_documents(
    docs: DataFrame, vocabulary: Vocabulary, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and return one row per power-of-two chunk.

    Drops ``text`` and adds or replaces ``doc_tokens``, ``start`` (the chunk's token offset),
    ``length`` and ``ids`` (little-endian uint32). A null or empty text yields only ``end_id``, and
    long texts are never truncated. Duplicate rows are split independently, and empty input returns
    no rows. Does not trigger a shuffle.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    end_token = np.array([end_id], ID_TYPE)

    def split_into_chunks(batch: pa.RecordBatch) -> Columns:
        encoded = vocabulary.encode(batch["text"])
        token_counts = [len(ids) + 1 for ids in encoded]
        lengths = [binary_lengths(n_tokens, max_length) for n_tokens in token_counts]
        chunk_counts = list(map(len, lengths))
        lengths = np.concatenate(lengths)
        offsets = sizes_to_offsets(lengths)
        flat_ids = np.concatenate(
            [part for ids in encoded for part in (ids, end_token)]
        )
        buffers = [
            None,
            pa.py_buffer(offsets * ID_TYPE.itemsize),
            pa.py_buffer(flat_ids),
        ]
        ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
        starts = offsets[:-1] - np.repeat(
            sizes_to_offsets(token_counts)[:-1], chunk_counts
        )
        return token_counts, build_struct_list_array(
            sizes_to_offsets(chunk_counts), start=starts, length=lengths, ids=ids
        )

    chunk_col = temp_column_name(docs, "_piece")
    fields = ", ".join(f"{name}: {dtype}" for name, dtype in _PIECE_FIELDS.items())
    chunks = add_batch_columns(
        docs, split_into_chunks, f"doc_tokens long, {chunk_col} array<struct<{fields}>>"
    )
    chunks = chunks.drop("text").withColumn(chunk_col, F.explode_outer(chunk_col))
    return derive(
        chunks, **{name: f"{chunk_col}.{name}" for name in _PIECE_FIELDS}
    ).drop(chunk_col)


def assign_length_buckets(
    chunks: DataFrame,
    order_by: Sequence[str] = ("doc_id",),
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Assign each chunk a length bucket, sequence id and batch, adding or replacing four columns.

    ``bucket`` is log2 of the length. ``sequence_id`` is 0-based and ordered by bucket, shortest
    first, then by ``order_by`` and ``start``; ties get consecutive ids. ``batch`` numbers the
    batches of ``batch_tokens`` within a bucket, so each training step sees the same number of
    tokens regardless of length. ``offset``, the chunk's position in its sequence, is always 0.

    Only the sort keys are ranked, using range partitioning to avoid sending a whole bucket to a
    single task.
    """
    row_id_col = temp_column_name(chunks, "_row")
    position_col = temp_column_name(chunks, "_place")
    chunks = store(
        chunks.withColumn(row_id_col, F.monotonically_increasing_id()), "pieces"
    )
    sort_keys = project(
        chunks, "length", order=F.struct(*order_by), start="start", row=row_id_col
    )
    bucket_sizes = sorted(sort_keys.groupBy("length").count().collect())
    bucket_offset_terms = [
        f"IF(length > {length}, {n}L, 0)" for length, n in bucket_sizes
    ]
    ranked = add_row_number(sort_keys, ["length"], ["order", "start", "row"])
    positioned = chunks.join(
        project(ranked, **{row_id_col: "row", position_col: "sort_no - 1"}), row_id_col
    )
    return derive(
        positioned,
        bucket="bit_count(length - 1)",
        sequence_id=" + ".join([position_col, *bucket_offset_terms]),
        batch=f"{position_col} DIV greatest({batch_tokens} DIV length, 1)",
        offset="0L",
    ).drop(row_id_col, position_col)
