"""Apply Arrow and NumPy functions to a DataFrame's text in batches of a few megabytes."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.functions.expressions import Expression, alias_expressions
from millrace.operators.columns import schema_of
from millrace.shipping import ship_package

# Columnar result: one list or array per output column.
Columns = Sequence[Sequence | np.ndarray | pa.Array]

# Target bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2 << 20


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def add_batch_columns(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    **inputs: Expression,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF, replacing any with the same name.

    ``compute`` receives slices of ``text`` and ``inputs`` and must return one row per input row.
    No other columns are serialized to Python.
    """
    ship_package(docs.sparkSession)
    arrow_schema = to_arrow_schema(schema_of(schema))

    @F.arrow_udf(schema_of(schema))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(map(pa.RecordBatch.from_struct_array, batches)):
            yield _to_record_batch(compute(batch), arrow_schema).to_struct_array()

    # Prevent filters on the new columns from being pushed down, which would re-evaluate the UDF.
    udf = compute_columns.asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    docs = docs.withColumn(
        temp_col, udf(F.struct(*alias_expressions({"text": text_or_empty(), **inputs})))
    )
    return docs.withColumns(
        {name: F.col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's iterator of Arrow batches."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(schema_of(schema))
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in compute(batches)
        ),
        schema,
    )


def map_texts(
    docs: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *inputs: str,
) -> DataFrame:
    """Apply ``compute`` to slices of ``text`` and ``inputs``; it may return any number of rows."""
    texts = docs.select(text_or_empty().alias("text"), *inputs)
    return map_batches(
        texts, lambda batches: map(compute, slice_batches(batches)), schema
    )


def map_groups(
    df: DataFrame, key: str, compute: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``compute`` to batches of complete groups, sorted by the integer column ``key``.

    Small groups are batched into a single call. The caller must ensure that no group is large.
    """
    grouped = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        grouped,
        lambda batches: map(compute, _align_batches_to_groups(batches, key)),
        schema,
    )


def create_small_dataframe(
    spark: SparkSession, columns: Columns, schema: str
) -> DataFrame:
    """Build a DataFrame from local data via Arrow; Python rows would start a second worker pool."""
    batch = _to_record_batch(columns, to_arrow_schema(schema_of(schema)))
    return spark.createDataFrame(pa.Table.from_batches([batch]), schema_of(schema))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so memory use is independent of the session's batch size."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def build_struct_list_array(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build a list-of-structs array whose row ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    entries = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)


def _align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys, offset = batch[key].to_numpy(), 0
        previous_key = buffered[-1][key][-1].as_py() if buffered else keys[0]
        group_starts = np.flatnonzero(keys != np.append(previous_key, keys[:-1]))
        rows_per_slice = max(SLICE_BYTES * len(batch) // batch.nbytes, 1)
        for start in group_starts[
            np.diff(group_starts // rows_per_slice, prepend=-1) > 0
        ].tolist():
            yield pa.concat_batches([*buffered, batch.slice(offset, start - offset)])
            buffered, offset = [], start
        buffered.append(batch.slice(offset))
    if buffered:
        yield pa.concat_batches(buffered)


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
