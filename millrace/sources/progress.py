"""Checkpoint the processed files of a growing table so that runs can read it incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.columns import project, union_by_name
from millrace.sources.tables import Tables
from millrace.sources.versions import VersionedTable
from millrace.workspace import materialize

_FILE_KEYS = ["file", "bytes", "touched"]
_FILE_FIELDS = "file string, bytes bigint, touched timestamp"


class FileProgress:
    """Tracks which files of the source table ``name`` a run still needs to process.

    The checkpoint holds a summary, with ``summary_schema``, of each file processed by earlier runs.
    A summary is valid while the file's size and modification time and the run's ``basis`` are
    unchanged, unless it matches ``needs_reprocessing``. :attr:`unread` is a copy of ``tables`` with
    that table restricted to files without a valid summary, and with an added ``file`` column.
    """

    def __init__(
        self,
        tables: Tables,
        name: str,
        folder: str,
        summary_schema: str,
        needs_reprocessing: Column | None = None,
        basis: str = "",
    ):
        self._record = VersionedTable(
            tables.spark, folder, f"{_FILE_FIELDS}, {summary_schema}", ["file"]
        )
        self._base = self._record.latest()
        self._basis = basis
        is_checkpoint_valid = self._base.notes.get("basis") == basis
        processed_files = self._record.read(
            self._base.files if is_checkpoint_valid else []
        )
        if needs_reprocessing is not None:
            processed_files = processed_files.where(
                ~F.coalesce(needs_reprocessing, F.lit(False))
            )
        current_files = materialize(_list_files(tables, name))
        self._consumed = processed_files.join(current_files, _FILE_KEYS, "left_semi")
        self._unread = current_files.join(processed_files, _FILE_KEYS, "left_anti")
        self.files = [row.file for row in self._unread.select("file").collect()]
        self.unread = tables.only_files(name, self.files)

    def record(self, summaries: DataFrame) -> DataFrame:
        """Mark the unread files as processed and return the summaries of all files.

        ``summaries`` must have at most one row per ``file``. A run with an as-of cutoff may have
        read only part of each file, so it does not update the checkpoint.
        """
        all_summaries = union_by_name(
            self._consumed, self._unread.join(summaries, "file", "left")
        )
        all_summaries = materialize(all_summaries)
        if self.files and not self.unread.cutoff:
            self._record.replace(self._base, all_summaries, basis=self._basis)
        return all_summaries


def _list_files(tables: Tables, name: str) -> DataFrame:
    return project(
        tables.spark.read.format("binaryFile").load(tables.path(name)),
        file="_metadata.file_path",
        bytes="length",
        touched="modificationTime",
    )
