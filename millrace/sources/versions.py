"""Versioned Parquet tables with atomic commits and time travel.

Data files are immutable. Each version has a manifest that lists the table's files, with min/max
statistics for one column. Writes use optimistic concurrency: a writer starts from a base version
and commits the next version number with a single rename. Readers never see a partial change, and if
two writers start from the same version, the second commit fails.

Conflict detection requires a file system with atomic directory renames, such as HDFS or POSIX.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import count, groupby
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.aggregates import summarize
from millrace.operators.columns import conform_to_schema, empty_table, project
from millrace.sources import filesystem

_VERSIONS_FOLDER = "_versions"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. This commit had no effect, and the write can be retried."""


class DataFile(NamedTuple):
    """A data file in a sorted ``run``, with its row count and min/max ``ranged_by`` values."""

    run: str
    name: str
    rows: int
    low: int
    high: int


@dataclass(frozen=True)
class Version:
    """A table snapshot and its commit metadata (``notes``). Version 0 is the empty table."""

    number: int = 0
    files: Sequence[DataFile] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    def touching(self, values: Collection[int]) -> list[DataFile]:
        """Return the files whose min/max range contains any of ``values``."""
        values = sorted(values)
        return [
            file
            for file in self.files
            if bisect_left(values, file.low) < bisect_left(values, file.high + 1)
        ]

    def between(self, low: int, high: int) -> list[DataFile]:
        """Return the files whose min/max range overlaps ``low`` to ``high``, inclusive."""
        return [file for file in self.files if file.low <= high and low <= file.high]

    def without(self, other: "Version") -> list[DataFile]:
        """Return the files in this version that are not in ``other``."""
        other_files = set(other.files)
        return [file for file in self.files if file not in other_files]

    def fragments(self, rows: int) -> list[list[DataFile]]:
        """Return groups of two or more files, adjacent by range, each with under ``rows`` rows."""
        sorted_files = sorted(self.files, key=lambda file: (file.low, file.high))
        groups = groupby(sorted_files, lambda file: file.rows < rows)
        small_file_groups = (list(files) for is_small, files in groups if is_small)
        return [files for files in small_file_groups if len(files) > 1]


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table with the schema ``columns``, stored in a dedicated ``folder``.

    Rows are sorted by ``order``. ``ranged_by`` is an integer SQL expression used for file
    statistics, and must be non-decreasing in that sort order.
    """

    spark: SparkSession
    folder: str
    columns: str
    order: Sequence[str]
    ranged_by: str = "0"
    rows_per_file: int = 4_000_000

    def latest(self) -> Version:
        """Return the latest version, using exponential search over the gapless version numbers."""

        def is_missing(number: int) -> bool:
            return not filesystem.exists(self.spark, self._record(number, "notes"))

        bound = next(2**power for power in count() if is_missing(2**power))
        return self.version(
            bisect_left(range(bound), True, bound // 2 + 1, key=is_missing) - 1
        )

    def version(self, number: int) -> Version:
        """Load a version by number. Raises ``FileNotFoundError`` if it does not exist."""
        if number == 0:
            return Version()
        files = [DataFile(*entry) for entry in self._read_record(number, "files")]
        return Version(number, files, self.notes(number))

    def notes(self, number: int) -> dict[str, Any]:
        """Read a version's commit metadata without loading its manifest."""
        return self._read_record(number, "notes")

    def versions(self) -> Iterator[Version]:
        """Iterate over all committed versions, oldest first."""
        return map(self.version, range(1, self.latest().number + 1))

    def read(self, files: Iterable[DataFile]) -> DataFrame:
        """Read the given data files into a DataFrame."""
        paths = list(map(self._path, files))
        if not paths:
            return empty_table(self.spark, self.columns)
        return self.spark.read.schema(self.columns).parquet(*paths)

    def write(self, rows: DataFrame) -> list[DataFile]:
        """Write ``rows`` as a new sorted run, which is invisible to readers until committed.

        ``rows`` is evaluated twice, because range partitioning samples its input.
        """
        return self._write_run(
            conform_to_schema(rows, self.columns).orderBy(*self.order)
        )

    def merge(self, files: Sequence[DataFile]) -> list[DataFile]:
        """Compact ``files`` into as few as possible. Like :meth:`write`, this does not commit."""
        num_partitions = math.ceil(
            sum(file.rows for file in files) / self.rows_per_file
        )
        partitioned_df = self.read(files).repartitionByRange(
            num_partitions, *self.order
        )
        return self._write_run(partitioned_df.sortWithinPartitions(*self.order))

    def superseded(self, keep_from: int) -> list[str]:
        """Return the paths of data files referenced only by versions before ``keep_from``.

        A removed file is never re-added, so this is safe during concurrent writes.
        """
        retained = self.version(keep_from)
        older = map(self.version, range(1, keep_from))
        return sorted(
            {
                self._path(file)
                for version in older
                for file in version.without(retained)
            }
        )

    def commit(
        self,
        base: Version,
        added: Sequence[DataFile],
        removed: Iterable[DataFile],
        **notes: Any,
    ) -> Version:
        """Commit the version after ``base``. Raises :class:`ConcurrentWriteError` on conflict."""
        self._take_folder()
        removed_files = set(removed)
        attempt_id = uuid.uuid4().hex
        number = base.number + 1
        files = [*(file for file in base.files if file not in removed_files), *added]
        staging_path = f"{self.folder}/drafts/{attempt_id}"
        for name, content in {
            "attempt": attempt_id,
            "files": files,
            "notes": notes,
        }.items():
            filesystem.write_text(
                self.spark, f"{staging_path}/{name}.json", json.dumps(content)
            )
        # Renaming onto a non-empty directory nests the source inside it, so the first commit wins.
        filesystem.rename(
            self.spark, staging_path, f"{self.folder}/{_VERSIONS_FOLDER}/{number}"
        )
        if self._read_record(number, "attempt") != attempt_id:
            raise ConcurrentWriteError(
                f"{self.folder} has changed since version {base.number}"
            )
        return Version(number, files, notes)

    def replace(self, base: Version, rows: DataFrame, **notes: Any) -> Version:
        """Overwrite the table with ``rows``, committing the version after ``base``."""
        return self.commit(base, self.write(rows), base.files, **notes)

    def _write_run(self, sorted_df: DataFrame) -> list[DataFile]:
        self._take_folder()
        run_id = uuid.uuid4().hex
        path = f"{self.folder}/runs/{run_id}"
        sorted_df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(path)
        run_df = self.spark.read.schema(self.columns).parquet(path)
        run_df = project(run_df, name="_metadata.file_name", value=self.ranged_by)
        stats_df = summarize(
            run_df, ["name"], rows="count(*)", low="min(value)", high="max(value)"
        )
        return [DataFile(run_id, *row) for row in sorted(stats_df.collect())]

    def _path(self, file: DataFile) -> str:
        return f"{self.folder}/runs/{file.run}/{file.name}"

    def _take_folder(self) -> None:
        filesystem.require_managed_folder(self.spark, self.folder, _VERSIONS_FOLDER)
        filesystem.make_folder(self.spark, f"{self.folder}/{_VERSIONS_FOLDER}")

    def _record(self, number: int, name: str) -> str:
        return f"{self.folder}/{_VERSIONS_FOLDER}/{number}/{name}.json"

    def _read_record(self, number: int, name: str) -> Any:
        text = filesystem.read_text(self.spark, self._record(number, name))
        if text is None:
            raise FileNotFoundError(f"{self.folder} has no version {number}")
        return json.loads(text)
