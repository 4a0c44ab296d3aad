"""Read and write CSV with headers that round-trips and works in other planners and spreadsheets."""

import codecs
import csv
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from millrace.operators.columns import (
    conform_to_schema,
    empty_table,
    require_columns,
    schema_of,
)
from millrace.sources import filesystem
from millrace.sources.csv_records import SPLIT_BYTES, read_records

# RFC 4180 quoting. An explicit line separator preserves carriage returns inside values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Options for parsing a single record. A stray quote that closes no value is treated as literal text.
_CORRUPT_RECORD_COLUMN = "_corrupt_record"
_RECORD_PARSE_OPTIONS = {
    "escape": '"',
    "ignoreTrailingWhiteSpace": True,
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_NON_ASCII_BYTES = bytes(range(128, 256))

# Keeps each file within the spreadsheet row limit.
_ROWS_PER_FILE = 1_000_000


def write_csv(
    df: DataFrame, folder: str, name: str, rows_per_file: int = _ROWS_PER_FILE
) -> None:
    """Write ``df`` to ``folder/name`` as UTF-8 CSV, overwriting any previous export.

    Files are capped at ``rows_per_file`` rows, so even one task's output can be read in parallel.
    """
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file)
    writer.options(**_CSV_OPTIONS, quoteAll=True).csv(f"{folder}/{name}")


def write_sheets(blocks: DataFrame, folder: str, name: str) -> None:
    """Write one CSV file per ``block`` number, overwriting any previous export.

    Each row's ``cells`` is an array of strings, and rows are sorted by ``place``.
    """
    line = F.array_join(F.transform("cells", _quote_csv_field), ",", "")
    lines = (
        blocks.repartition("block")
        .sortWithinPartitions("block", "place")
        .select("block", line)
    )
    writer = lines.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("block").text(f"{folder}/{name}")


def read_sheet(spark: SparkSession, path: str, block: int) -> DataFrame:
    """Read one block written by :func:`write_sheets` as strings, using its first row as the header."""
    return spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        f"{path}/block={block}"
    )


def read_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by :func:`write_csv` from a DataFrame with exactly this schema.

    Null and empty strings are both read as empty. Malformed rows or a header mismatch fail the read.
    """
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.schema(schema).csv(path).fillna("")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    optional: Collection[str] = (),
    missing_ok: bool = False,
    encoding: str = "utf-8",
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the columns in ``schema`` by name from CSV files that share the same header.

    Types are never inferred. A missing column raises an error unless it is ``optional``. A missing
    path also raises, unless ``missing_ok`` is set, which returns an empty DataFrame with this schema.
    LF and CRLF line endings may be mixed. Empty lines are skipped, and malformed records fail the
    read. Trailing whitespace is preserved only in quoted values. ``encoding`` must be UTF-8 or a
    single-byte code page such as ``cp1252``, whose undefined bytes are replaced with U+FFFD.

    Files must be uncompressed and are read in parallel, in splits of about ``piece_bytes``. Folder
    entries starting with a dot or underscore are ignored.
    """
    if not filesystem.exists(spark, path):
        if missing_ok:
            return empty_table(spark, schema)
        raise FileNotFoundError(f"there is no export at {path}")
    _require_ascii_compatible(encoding)
    records, first_split = read_records(spark, path, encoding, piece_bytes)
    header = next(
        csv.reader(row.record for row in first_split.where("first").collect()), []
    )
    target_schema = schema_of(schema)
    require_columns(
        header, (name for name in target_schema.names if name not in optional), path
    )
    types = [
        target_schema[name].dataType if name in target_schema.names else StringType()
        for name in header
    ]
    string_values = _values([StringType()] * len(header))
    typed_values = _values(types)
    is_header = string_values.eqNullSafe(
        F.struct(*map(F.lit, header), F.lit(None).cast("string"))
    )
    is_data_row = (
        F.when(
            F.col("first"),
            F.when(is_header, False).otherwise(_raise_file_error("another header")),
        )
        .when(F.col("values")[_CORRUPT_RECORD_COLUMN].isNull(), True)
        .otherwise(_raise_file_error("malformed CSV record"))
    )
    # Wrapping the parse in explode() stops Spark from parsing each record again for the filter.
    parsed = records.select(
        "file", "first", "record", F.explode(F.array(typed_values)).alias("values")
    )
    data_rows = (
        parsed.where(is_data_row).select("values.*").drop(_CORRUPT_RECORD_COLUMN)
    )
    return conform_to_schema(data_rows.toDF(*header), schema, optional).fillna("")


def _values(types: list[DataType]) -> Column:
    fields = [
        StructField(f"value{index}", data_type) for index, data_type in enumerate(types)
    ]
    schema = StructType([*fields, StructField(_CORRUPT_RECORD_COLUMN, StringType())])
    return F.from_csv("record", schema.toDDL(), _RECORD_PARSE_OPTIONS)


def _raise_file_error(message: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{message} in "), "file"))


def _require_ascii_compatible(encoding: str) -> None:
    """Require UTF-8 or a single-byte ASCII superset, since records are split before decoding."""
    if codecs.lookup(encoding).name == "utf-8":
        return
    chars = [bytes([byte]).decode(encoding, errors="replace") for byte in range(256)]
    if "".join(chars) != bytes(range(128)).decode() + _NON_ASCII_BYTES.decode(
        encoding, "replace"
    ):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an ASCII code page of single bytes"
        )


def _quote_csv_field(text: Column) -> Column:
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)
