"""Read many workbooks, CSV files or JSON documents into DataFrames in parallel.

Files are distributed across partitions and decoded on the executors. An unreadable file produces
a single row with the error in ``problem`` and does not affect other files.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import partial
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.text import WHITESPACE_CHARS
from millrace.operators.columns import schema_of
from millrace.shipping import ship_package
from millrace.sources import decoders
from millrace.sources.inbox import repartition_files, filter_by_extension

WORKBOOK_EXTENSIONS = ("xlsx", "xlsm", "xlsb", "xls")

_BATCH_ROWS = 20_000


class FileLayout(NamedTuple):
    """A table's file extensions, decoder, and number of rows to skip before the header."""

    extensions: Collection[str]
    decode: Callable[[bytes], decoders.Grid]
    skip_rows: int = 0


class DuplicateHeader(NamedTuple):
    """A reference to a column with a duplicated header. ``use`` is its 1-based occurrence."""

    header: str
    use: int


def sheet_layout(sheet: str, skip_rows: int = 0) -> FileLayout:
    """Return the layout for a named worksheet with ``skip_rows`` banner rows above its header."""
    decode = partial(decoders.read_sheet, blanks=WHITESPACE_CHARS, sheet=sheet)
    return FileLayout(WORKBOOK_EXTENSIONS, decode, skip_rows)


def csv_layout(encoding: str = "utf-8") -> FileLayout:
    """Return the layout for CSV files. Unlike in Spark's CSV source, headers may differ by file."""
    return FileLayout(
        ("csv",),
        partial(decoders.read_delimited, blanks=WHITESPACE_CHARS, encoding=encoding),
    )


def read_cells(files: DataFrame, layout: FileLayout) -> DataFrame:
    """Return one row per non-blank cell below the header, with its deduplicated column name."""
    decode = layout.decode
    header_row = layout.skip_rows + 1

    def parse_cells(content: bytes) -> Iterator[tuple]:
        grid = decode(content)
        num_columns = max((max(row, default=0) for row in grid.values()), default=0)
        names = decoders.column_names(grid.get(header_row, {}), num_columns)
        for row_no, row in grid.items():
            if row_no > header_row:
                yield from (
                    (row_no, col_no, names[col_no], text)
                    for col_no, text in row.items()
                )

    schema = "row_no int, col_no int, column_name string, value string"
    return decode_files(
        filter_by_extension(files, layout.extensions), parse_cells, schema
    )


def read_rows(
    files: DataFrame,
    layout: FileLayout,
    columns: Mapping[str, str | DuplicateHeader | int],
    required: Collection[str] = (),
) -> DataFrame:
    """Return each row below the header with its ``row_no`` and the given ``columns`` as strings.

    Columns are resolved by header name, in any order, or by position. A missing column is read as
    an empty string unless it is ``required``, in which case the file is reported as unreadable.
    """
    decode = layout.decode
    header_row = layout.skip_rows + 1
    headers = list(columns.values())
    required_headers = [columns[name] for name in required]

    def parse_rows(content: bytes) -> Iterator[tuple]:
        grid = decode(content)
        positions, occurrences = {}, Counter()
        for col_no, name in sorted(grid.get(header_row, {}).items()):
            occurrences[name] += 1
            positions.setdefault(name, col_no)
            positions[DuplicateHeader(name, occurrences[name])] = col_no
        if missing := [str(name) for name in required_headers if name not in positions]:
            raise decoders.UnreadableFileError(f"no column named {', '.join(missing)}")
        selected_positions = [
            name if isinstance(name, int) else positions.get(name) for name in headers
        ]
        for row_no, row in grid.items():
            if row_no > header_row:
                yield (row_no, *(row.get(col_no, "") for col_no in selected_positions))

    schema = ", ".join(["row_no int", *(f"{name} string" for name in columns)])
    return decode_files(
        filter_by_extension(files, layout.extensions), parse_rows, schema
    )


def decode_files(
    files: DataFrame, decode: Callable[[bytes], Iterable[tuple]], row_schema: str
) -> DataFrame:
    """Apply ``decode`` to each file, prefixing its rows with ``path`` and ``problem`` columns."""
    ship_package(files.sparkSession)
    schema = schema_of(f"path string, problem string, {row_schema}")
    arrow_schema = to_arrow_schema(schema)
    null_values = (None,) * (len(schema) - 2)

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                try:
                    if not content.is_valid:
                        raise decoders.UnreadableFileError("could not be opened")
                    yield from [(path, None, *row) for row in decode(content.as_py())]
                except decoders.UnreadableFileError as error:
                    yield (path, str(error), *null_values)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = iter_rows(batches)
        while chunk := list(islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return repartition_files(files.select("path", "content")).mapInArrow(
        decode_partition, schema
    )


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the ``path`` and ``problem`` of each file that failed to decode."""
    return decoded.where("problem IS NOT NULL").select("path", "problem")


def get_readable_rows(decoded: DataFrame) -> DataFrame:
    """Return the rows from successfully decoded files."""
    return decoded.where("problem IS NULL").drop("problem")
