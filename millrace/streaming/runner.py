"""Helpers for reading sources as streams and starting streaming queries."""

import math
import threading
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.sources import filesystem, folders, inbox
from millrace.sources.schemas import SCHEMAS
from millrace.sources.tables import Tables, clean_table
from millrace.sources.versions import VersionedTable
from millrace.workspace import materialize_with_metrics, parallelism

# Minimum number of batches in a replay, and maximum rows per task in each batch.
REPLAY_BATCHES, REPLAY_TASK_ROWS = 3, 2_000_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_QUERY_START_LOCK = threading.Lock()


def stream_table(
    spark: SparkSession, name: str, landing: str, batch_files: int
) -> DataFrame:
    """Stream a source table's cleaned rows from a Parquet file or landing directory."""
    return clean_table(_stream_files(spark, landing, SCHEMAS[name], batch_files), name)


def replay_table(tables: Tables, name: str, landing: str) -> DataFrame:
    """Replay a stored table in batches of bounded size, regardless of its file layout.

    The table is first rewritten to ``landing`` so that each batch has one file per task.
    """
    raw_df = tables.raw(name)
    num_tasks = parallelism(tables.spark)
    rows_per_file = min(
        math.ceil(raw_df.count() / (REPLAY_BATCHES * num_tasks)), REPLAY_TASK_ROWS
    )
    raw_df.write.option("maxRecordsPerFile", rows_per_file).parquet(landing)
    return stream_table(tables.spark, name, landing, batch_files=num_tasks)


class InboxStreamSource:
    """Streams each file in an inbox subdirectory once, regardless of its name or size.

    :meth:`announce` appends new files to a persisted listing, which the stream reads. Directory
    state is also persisted, so each poll lists only the directories that have changed.
    """

    def __init__(self, spark: SparkSession, root: str, subfolder: str, folder: str):
        self._spark = spark
        self._inbox = (root, subfolder)
        self._list = f"{folder}/arrivals"
        self._folders = VersionedTable(
            spark, f"{folder}/folders", folders.FOLDER_SCHEMA, ["stored"]
        )
        filesystem.make_folder(spark, self._list)

    def announce(self, batch_files: int, min_batches: int = 1) -> None:
        """Poll for new files and queue them for the stream in batches of about ``batch_files``."""
        base = self._folders.latest()
        known_folders_df = self._folders.read(base.files)
        tree = folders.list_tree(self._spark, "/".join(self._inbox), known_folders_df)
        known_df = self._spark.read.schema(inbox.LISTING_SCHEMA).parquet(self._list)
        new_df = inbox.to_listing(tree.files, *self._inbox).join(
            known_df, "path", "left_anti"
        )
        new_df, metrics = materialize_with_metrics(new_df, files="count(*)")
        if metrics["files"]:
            num_batches = max(math.ceil(metrics["files"] / batch_files), min_batches)
            partitioned_df = new_df.repartitionByRange(num_batches, "modified", "path")
            partitioned_df.write.mode("append").parquet(self._list)
        # Commit directory state last, so a failure before this point only slows the next poll.
        if not tree.folders.subtract(known_folders_df).isEmpty():
            self._folders.replace(base, tree.folders)

    def stream(self) -> DataFrame:
        """Return a stream of the queued files and their contents."""
        listing_df = _stream_files(
            self._spark, self._list, inbox.LISTING_SCHEMA, batch_files=1
        )
        return inbox.read_file_contents(listing_df, *self._inbox)


def replay_inbox(
    tables: Tables, subfolder: str, folder: str, batch_files: int = 10_000
) -> DataFrame:
    """Restore an inbox subdirectory's archived files and replay them in multiple batches."""
    root = tables.with_inbox_files(subfolder).inbox_root
    source = InboxStreamSource(tables.spark, root, subfolder, folder)
    source.announce(batch_files, REPLAY_BATCHES)
    return source.stream()


def start(
    stream: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    **trigger: Any,
) -> StreamingQuery:
    """Start a streaming query that calls ``on_batch`` for each micro-batch.

    Without a ``trigger``, such as ``processingTime="1 minute"``, the query processes all available
    data and stops.
    """
    spark = stream.sparkSession
    writer = stream.writeStream.trigger(**(trigger or {"availableNow": True}))
    writer = writer.foreachBatch(on_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    with _QUERY_START_LOCK:
        if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
            return writer.start()
        # The query copies the session config on start, so the override can be unset afterwards.
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, parallelism(spark))
        try:
            return writer.start()
        finally:
            spark.conf.unset(_SHUFFLE_PARTITIONS_KEY)


def _stream_files(
    spark: SparkSession, path: str, schema: str, batch_files: int
) -> DataFrame:
    # Spark can only stream a single file through a glob pattern, which also works for directories.
    parent, _, name = filesystem.qualify_path(spark, path).rpartition("/")
    reader = spark.readStream.schema(schema).option("basePath", f"{parent}/")
    # By default, the file source ignores files over a week older than the newest one it has seen.
    reader = reader.options(maxFilesPerTrigger=batch_files, maxFileAge="36500d")
    return reader.parquet(f"{parent}/{{{name}}}")
