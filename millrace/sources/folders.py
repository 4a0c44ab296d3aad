"""List large folder trees breadth-first on the executors.

A folder's modification time changes whenever an entry is added or removed. Given the folders from
a previous listing, an incremental listing therefore only scans those that have changed.

On a mounted file system, calling stat on an entry costs far more than reading its name. For a large
folder, one task streams the names and the stat calls are distributed across all tasks.
"""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from millrace.operators.aggregates import summarize
from millrace.operators.columns import (
    conform_to_schema,
    project,
    schema_of,
    union_by_name,
)
from millrace.shipping import ship_package
from millrace.sources import filesystem
from millrace.workspace import materialize_with_metrics, parallelism

# A folder is ``settled`` once two consecutive listings see the same mtime (``stamp``). This ensures
# that entries added within the same clock tick as the last change are not missed.
FOLDER_SCHEMA = "stored string, stamp bigint, settled boolean"

_ENTRY_SCHEMA = f"kind string, {FOLDER_SCHEMA}, touched timestamp, bytes bigint"
_ENTRY_BATCH_SIZE = 10_000
_PENDING_COUNT_EXPRS = {
    kind: f"count_if(kind = '{kind}')" for kind in ("inner", "name")
}
_KIND_BY_FILE_TYPE = {
    FileType.Directory: "inner",
    FileType.File: "file",
    FileType.Unknown: "name",
}


class Listing(NamedTuple):
    """The visible ``files`` found and all visible ``folders`` in the tree (:data:`FOLDER_SCHEMA`).

    Each file has a relative path (``stored``), modification time (``touched``) and size (``bytes``).
    """

    files: DataFrame
    folders: DataFrame


def prepare_executor_uri(spark: SparkSession, path: str) -> str:
    """Ship the library to the executors and return ``path`` as an Arrow-compatible URI."""
    ship_package(spark)
    return quote(
        filesystem.qualify_path(spark, path).replace("s3a://", "s3://", 1), safe=":/@"
    )


def list_tree(
    spark: SparkSession, root: str, known_folders: DataFrame | None = None
) -> Listing:
    """Recursively list files under ``root``, skipping those directly in unchanged ``known_folders``.

    Names starting with a dot are ignored, and a missing folder is treated as empty. Object stores
    have no folder modification times, so their folders are always listed.
    """
    uri = prepare_executor_uri(spark, root)
    levels = []
    pending = conform_to_schema(
        project(spark.range(1), stored="''"), FOLDER_SCHEMA, ["stamp", "settled"]
    )
    if known_folders is not None:
        agg_exprs = {name: f"max({name})" for name in ("stamp", "settled")}
        pending = summarize(
            union_by_name(known_folders, pending), ["stored"], **agg_exprs
        )
    while True:
        entries = _list_folder_entries(
            pending.repartition(parallelism(spark), "stored"), uri
        )
        entries, pending_counts = materialize_with_metrics(
            entries, **_PENDING_COUNT_EXPRS
        )
        if pending_counts["name"]:
            paths_to_stat = entries.where("kind = 'name'").repartition(
                parallelism(spark), "stored"
            )
            entries = union_by_name(
                entries.where("kind <> 'name'"), _stat_paths(paths_to_stat, uri)
            )
            entries, pending_counts = materialize_with_metrics(
                entries, **_PENDING_COUNT_EXPRS
            )
        levels.append(entries)
        if not pending_counts["inner"]:
            break
        pending = conform_to_schema(entries.where("kind = 'inner'"), FOLDER_SCHEMA)
        pending = (
            pending
            if known_folders is None
            else pending.join(known_folders, "stored", "left_anti")
        )
    entries = union_by_name(*levels)
    files = entries.where("kind = 'file'").select("stored", "touched", "bytes")
    return Listing(
        files, conform_to_schema(entries.where("kind = 'folder'"), FOLDER_SCHEMA)
    )


def _list_folder_entries(folders: DataFrame, uri: str) -> DataFrame:
    """Return a row per existing ``folder``, plus its children unless it is unchanged and settled.

    A child's kind is ``file``, ``inner`` (a subfolder) or ``name`` (still needs a stat call).
    """

    def list_batch(fs: FileSystem, root: str, batch: pa.RecordBatch) -> Iterator[tuple]:
        for folder in batch.to_pylist():
            info = fs.get_file_info(f"{root}/{folder['stored']}".rstrip("/"))
            if info.type != FileType.Directory:
                continue
            is_unchanged = (
                info.mtime_ns is not None and info.mtime_ns == folder["stamp"]
            )
            yield "folder", folder["stored"], info.mtime_ns, is_unchanged, None, None
            if not (is_unchanged and folder["settled"]):
                yield from _iter_visible_entries(
                    _iter_folder_entries(fs, info.path), root
                )

    return _map_entries(folders, uri, list_batch)


def _stat_paths(paths: DataFrame, uri: str) -> DataFrame:
    """Stat each path and return a row for every ``file`` or subfolder (``inner``)."""

    def stat_batch(fs: FileSystem, root: str, batch: pa.RecordBatch) -> Iterator[tuple]:
        infos = fs.get_file_info(
            [f"{root}/{path}" for path in batch["stored"].to_pylist()]
        )
        return _iter_visible_entries(
            (entry for entry in infos if entry.type != FileType.Unknown), root
        )

    return _map_entries(paths, uri, stat_batch)


def _map_entries(
    df: DataFrame, uri: str, process_batch: Callable[..., Iterator[tuple]]
) -> DataFrame:
    """Call ``process_batch(fs, root, batch)`` on each Arrow batch and return the resulting entries."""
    schema = to_arrow_schema(schema_of(_ENTRY_SCHEMA))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        rows = (row for batch in batches for row in process_batch(fs, root, batch))
        while chunk := list(islice(rows, _ENTRY_BATCH_SIZE)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(process_partition, _ENTRY_SCHEMA)


def _iter_visible_entries(entries: Iterable[FileInfo], root: str) -> Iterator[tuple]:
    for entry in entries:
        if (
            kind := _KIND_BY_FILE_TYPE.get(entry.type)
        ) and not entry.base_name.startswith("."):
            yield kind, entry.path[len(root) + 1 :], None, None, entry.mtime, entry.size


def _iter_folder_entries(fs: FileSystem, folder: str) -> Iterator[FileInfo]:
    """Yield a folder's direct children. Mounted folders are streamed; others are listed at once.

    For a mounted folder, metadata is fetched only for the first batch of entries. The rest are
    yielded as ``FileType.Unknown``.
    """
    if not isinstance(fs, LocalFileSystem):
        yield from fs.get_file_info(FileSelector(folder, allow_not_found=True))
        return
    with os.scandir(folder) as entries:
        yield from fs.get_file_info(
            [entry.path for entry in islice(entries, _ENTRY_BATCH_SIZE)]
        )
        yield from (FileInfo(entry.path, FileType.Unknown) for entry in entries)
