"""A merge-on-read table for streaming upserts."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.aggregates import summarize, totals
from millrace.operators.columns import (
    conform_to_schema,
    derive,
    empty_table,
    union_by_name,
)
from millrace.operators.ranking import first_per_key
from millrace.sources import filesystem
from millrace.workspace import materialize

# Reduces rows from multiple batches, identified by ``batch``, to the current rows for each key.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


def replace_row(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge by keeping the row from the latest batch for each key."""
    return first_per_key(rows, keys, [F.desc("batch")])


def add_to_row(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge by summing the value columns across batches for each key."""
    return summarize(rows, keys, **totals(*rows.drop("batch", *keys).columns))


class LiveTable:
    """A keyed Parquet table that applies one upsert per batch, exactly once.

    A batch updates keys throughout the table, so overwriting partitions would rewrite nearly all of
    it every time. Instead, each batch writes only its changes, which are merged on read. Every
    ``compact_every`` batches a full snapshot is written, after which older batches are no longer
    read and may be expired. A batch is visible only once its commit marker exists, and the marker
    also makes replays after a restart idempotent. Columns prefixed with an underscore are internal
    to the merge and hidden from readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        merge: MergeFunction = replace_row,
        compact_every: int = 32,
    ):
        self._spark = spark
        self._folder = folder
        self._columns = schema
        self._keys = list(keys)
        self._merge = merge
        self._compact_every = compact_every

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Return the current rows, optionally filtered by ``predicate``.

        The filter runs before the merge, so it must only use columns that never change for a key.
        """
        stored_df = (
            self._stored() if predicate is None else self._stored().where(predicate)
        )
        merged_df = conform_to_schema(self._merge(stored_df, self._keys), self._columns)
        return merged_df.drop(
            *(name for name in merged_df.columns if name.startswith("_"))
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return any(int(name.partition("-")[0]) == batch_id for name in self._batches())

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply a batch: merge rows with matching keys and insert the rest."""
        if self.has_batch(batch_id):
            return
        df = self._of_batch(changes_df, batch_id)
        batch_type = "changes"
        if len(self._current_batches()) >= self._compact_every:
            snapshot_df = self._merge(
                union_by_name(materialize(df), self._stored()), self._keys
            )
            df = self._of_batch(snapshot_df, batch_id)
            batch_type = "whole"
        name = f"{batch_id:012d}-{batch_type}"
        df.write.mode("overwrite").parquet(f"{self._folder}/batches/{name}")
        filesystem.write_text(self._spark, f"{self._folder}/applied/{name}")

    def _of_batch(self, rows: DataFrame, batch_id: int) -> DataFrame:
        return derive(conform_to_schema(rows, self._columns), batch=f"{batch_id}L")

    def _batches(self) -> list[str]:
        return filesystem.list_names(self._spark, f"{self._folder}/applied")

    def _current_batches(self) -> list[str]:
        """Return the names of the latest full snapshot and all subsequent batches."""
        names = self._batches()
        latest_snapshot = max(
            (name for name in names if name.endswith("whole")), default=""
        )
        return [name for name in names if name >= latest_snapshot]

    def _stored(self) -> DataFrame:
        schema = f"{self._columns}, batch bigint"
        paths = [f"{self._folder}/batches/{name}" for name in self._current_batches()]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)
