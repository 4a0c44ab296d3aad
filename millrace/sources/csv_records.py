"""Read CSV files of any size in parallel, including files with multiline values.

A task that starts mid-file cannot tell whether it is inside a quoted value, so each split is first
scanned for both starting states. A prefix scan over the splits then resolves the actual state and
the offset of each split's first record. The byte ranges between those offsets are read as complete
records. File content is never shuffled or persisted.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.columns import derive, project
from millrace.sources import filesystem, folders
from millrace.workspace import materialize_with_metrics, parallelism

SPLIT_BYTES = 32 << 20

_QUOTE, _COMMA, _LINE_FEED = b'",\n'
_LINE_END = re.compile(rb"[^\r\n]\r?\n")
_LOOKAHEAD_BYTES = 1 << 16
_SPLIT_SCHEMA = "file string, bytes bigint, start bigint"
_SCANNED_SPLIT_SCHEMA = (
    f"{_SPLIT_SCHEMA}, if_outside boolean, if_inside boolean, resumes bigint"
)


def read_records(
    spark: SparkSession,
    path: str,
    encoding: str = "utf-8",
    split_bytes: int = SPLIT_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Return all records in a file or folder, and separately those of the first file's first split.

    Each row has the source ``file``, the ``record`` without its line terminator, and a ``first``
    flag marking the file's first record. Empty lines are skipped. As in Spark's built-in sources,
    folder entries starting with a dot or underscore are ignored. ``split_bytes`` does not affect
    the full set of records.
    """
    uri = folders.prepare_executor_uri(spark, path)
    start_expr = f"explode(sequence(0, bytes - 1, {split_bytes}))"
    splits = derive(_files(spark, path).where("bytes > 0"), start=start_expr)
    scanned_splits = _scan_splits(
        splits.repartition(parallelism(spark)), uri, split_bytes
    )
    spans, metrics = materialize_with_metrics(
        _compute_record_spans(scanned_splits), file="min(file)"
    )
    first_span = spans.where((F.col("file") == metrics["file"]) & (F.col("start") == 0))
    return (
        _read(spans.repartition(parallelism(spark)), uri, encoding),
        _read(first_span.coalesce(1), uri, encoding),
    )


def is_inside_quotes(
    content: bytes, offsets: np.ndarray, starts_inside: bool
) -> np.ndarray:
    """Return a boolean mask of the offsets that fall inside a quoted value.

    ``content`` must begin at the start of a line, and no offset may point at a quote. Doubled
    quotes leave the state unchanged, so only odd-length runs of quotes matter. At the start of a
    field, such a run toggles the state. Anywhere else it is a closing quote or literal text, and
    either way resets the state to unquoted.
    """
    data = np.frombuffer(content, np.uint8)
    quote_offsets = np.flatnonzero(data == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_runs = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    toggles = (odd_runs == 0) | np.isin(data[odd_runs - 1], [_COMMA, _LINE_FEED])
    toggle_counts = np.cumsum(np.append(starts_inside, toggles))
    in_quotes = (
        toggle_counts
        - np.maximum.accumulate(np.append(0, np.where(toggles, 0, toggle_counts[1:])))
    ) % 2 == 1
    return in_quotes[np.searchsorted(odd_runs, offsets)]


def find_record_ends(content: bytes, starts_inside: bool = False) -> np.ndarray:
    """Return the offset just past each unquoted line feed."""
    line_feeds = np.flatnonzero(np.frombuffer(content, np.uint8) == _LINE_FEED)
    return line_feeds[~is_inside_quotes(content, line_feeds, starts_inside)] + 1


def _files(spark: SparkSession, path: str) -> DataFrame:
    """List each ``file`` as a suffix to append to ``path``, along with its size in ``bytes``."""
    if (size := filesystem.get_file_size(spark, path)) is not None:
        return project(spark.range(1), file="''", bytes=f"{size}L")
    files = project(
        folders.list_tree(spark, path).files, file="'/' || stored", bytes="bytes"
    )
    return files.where("NOT contains(file, '/_')")


def _scan_splits(splits: DataFrame, uri: str, split_bytes: int) -> DataFrame:
    """Align each split to line boundaries and find its final quote state for both starting states.

    ``resumes`` is the offset of the first record boundary if the split starts inside quotes, or
    null if there is no such boundary.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for split in (split for batch in batches for split in batch.to_pylist()):
            with fs.open_input_file(root + split["file"]) as file:
                limit = min(split["start"] + split_bytes, split["bytes"])
                start = _find_line_start(file, split["start"], limit)
                if start == limit:
                    continue
                content = file.read_at(
                    _find_line_start(file, limit, split["bytes"]) - start, start
                )
            end_states = [
                is_inside_quotes(content, [len(content)], starts_inside)
                for starts_inside in (False, True)
            ]
            resume_offset = pa.array(
                [*start + find_record_ends(content, True)[:1], None][:1], pa.int64()
            )
            columns = [
                [split["file"]],
                [split["bytes"]],
                [start],
                *end_states,
                resume_offset,
            ]
            yield pa.record_batch(
                columns, names=[*split, "if_outside", "if_inside", "resumes"]
            )

    return splits.mapInArrow(scan_partition, _SCANNED_SPLIT_SCHEMA)


def _compute_record_spans(scanned_splits: DataFrame) -> DataFrame:
    """Compute record-aligned byte ranges, from ``start`` to ``end``, that cover each file.

    A split either toggles its incoming quote state, preserves it, or resets it to a fixed value.
    The state is therefore the parity of the toggles since the last reset.
    """
    window = "OVER (PARTITION BY file ORDER BY start)"
    with_flips = derive(scanned_splits, flips=f"count_if(if_outside) {window}")
    flips_before_reset = (
        f"max(IF(if_outside = if_inside, flips - int(if_outside), 0)) {window}"
    )
    with_state = derive(
        with_flips, ends_inside=f"(flips - {flips_before_reset}) % 2 = 1"
    )
    with_starts = derive(
        with_state, begins=f"IF(lag(ends_inside) {window}, resumes, start)"
    )
    spans = derive(
        with_starts.where("begins IS NOT NULL"),
        end=f"coalesce(lead(begins) {window}, bytes)",
    )
    return project(spans, "file", "end", start="begins")


def _read(spans: DataFrame, uri: str, encoding: str) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for span in (span for batch in batches for span in batch.to_pylist()):
            with fs.open_input_file(root + span["file"]) as file:
                content = file.read_at(span["end"] - span["start"], span["start"])
            text = content.decode(encoding, "replace")
            content = (
                text if span["start"] else text.removeprefix("\N{BYTE ORDER MARK}")
            ).encode()
            ends = find_record_ends(content).tolist()
            lines = (
                content[start:end]
                for start, end in zip([0, *ends], [*ends, len(content)])
            )
            records = [record for line in lines if (record := line.rstrip())]
            yield pa.record_batch(
                {
                    "file": pa.repeat(root + span["file"], len(records)),
                    "record": pa.array(records, pa.string()),
                    "first": np.arange(len(records)) + span["start"] == 0,
                }
            )

    return spans.mapInArrow(read_partition, "file string, record string, first boolean")


def _find_line_start(file: pa.NativeFile, offset: int, limit: int) -> int:
    """Find the first line start at or after ``offset`` that follows a non-empty line, or ``limit``."""
    if offset == 0:
        return 0
    for pos in range(max(offset - 3, 0), limit, _LOOKAHEAD_BYTES):
        ends = (
            pos + match.end()
            for match in _LINE_END.finditer(file.read_at(_LOOKAHEAD_BYTES + 2, pos))
        )
        if start := next((end for end in ends if end >= offset), None):
            return min(start, limit)
    return limit
