"""Versioned history tables on plain Parquet, updated incrementally by each run."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.aggregates import summarize
from millrace.operators.columns import conform_to_schema, derive, project, schema_of
from millrace.sources import filesystem
from millrace.sources.versions import ConcurrentWriteError, Version, VersionedTable
from millrace.workspace import materialize_with_metrics, parallelism

# The versions in which a row was inserted, last changed, and last included in a load.
_METADATA_COLUMNS = ["_added", "_changed", "_loaded"]
_EPOCH = date(1970, 1, 1)


class UpsertCounts(NamedTuple):
    """The number of keys inserted and updated by a load."""

    inserted: int
    updated: int


class LoadResult(NamedTuple):
    """The version committed by a load and its row counts by change type."""

    version: int
    new: int
    changed: int
    unchanged: int
    removed: int

    @property
    def counts(self) -> UpsertCounts:
        """Insert and update counts. Every matched key counts as updated, even if unchanged."""
        return UpsertCounts(self.new, self.changed + self.unchanged)


class HistoryTable:
    """A keyed table whose first key is a date. Each load commits a version that stays readable.

    A load rewrites only the files that overlap its dates. See :mod:`millrace.sources.versions` for
    the isolation guarantees for concurrent readers and writers.

    ``columns`` may be extended between loads; existing rows are null in the new columns. A writer
    that uses different keys, omits a stored column or changes its type is rejected, because it
    would lose data in the files it rewrites.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: str,
        keys: Sequence[str],
        rows_per_file: int = VersionedTable.rows_per_file,
    ):
        self._columns, self._keys = columns, list(keys)
        self._values = [name for name in schema_of(columns).names if name not in keys]
        types = {
            field.name: field.dataType.simpleString() for field in schema_of(columns)
        }
        self._layout = {"keys": self._keys, "types": types}
        storage_schema = ", ".join(
            [columns, *(f"{name} int" for name in _METADATA_COLUMNS)]
        )
        day_expr = f"unix_date({keys[0]})"
        self._table = VersionedTable(
            spark, folder, storage_schema, keys, day_expr, rows_per_file
        )

    def version(self) -> int:
        """Return the latest version number, or 0 before the first load."""
        return self._table.latest().number

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, defaulting to the latest."""
        return self._table.read(self._version(version).files).drop(*_METADATA_COLUMNS)

    def read_days(
        self, start_date: date, end_date: date, version: int | None = None
    ) -> DataFrame:
        """Read an inclusive date range from a version, skipping files outside the range."""
        files = self._version(version).between(
            (start_date - _EPOCH).days, (end_date - _EPOCH).days
        )
        in_range = F.col(self._keys[0]).between(start_date, end_date)
        return self._table.read(files).where(in_range).drop(*_METADATA_COLUMNS)

    def differences(self, since: int, version: int | None = None) -> DataFrame:
        """Return the net changes from version ``since`` to ``version`` (default: the latest).

        Each row holds a key, its ``change`` (new, changed or removed), and its values as ``before``
        and ``after`` structs, which are null where the key is absent. A change that was later
        reverted produces no row. Files shared by both versions are not read.
        """
        old = self._version(since)
        new = self._version(version)
        values = F.struct(*self._values)
        before = project(self._table.read(old.without(new)), *self._keys, before=values)
        after = project(self._table.read(new.without(old)), *self._keys, after=values)
        diff_df = before.join(after, self._keys, "full").where("NOT before <=> after")
        change = F.when(F.isnull("before"), "new").when(F.isnull("after"), "removed")
        change = change.otherwise("changed").alias("change")
        return diff_df.select(*self._keys, change, "before", "after")

    def changes(self, version: int | None = None) -> DataFrame:
        """Read a version with the ``action`` its load took per row: inserted, updated or kept."""
        snapshot = self._version(version)
        action = F.when(F.col("_loaded") != snapshot.number, "kept")
        action = action.when(F.col("_added") == snapshot.number, "inserted").otherwise(
            "updated"
        )
        return (
            self._table.read(snapshot.files)
            .withColumn("action", action)
            .drop(*_METADATA_COLUMNS)
        )

    def loads(self) -> list[LoadResult]:
        """Return the result of every load, oldest first."""
        return [
            LoadResult(**self._table.notes(index + 1)["load"])
            for index in range(self.version())
        ]

    def stretches(self) -> DataFrame:
        """Return the SCD Type 2 history: one row per key and version range with constant values.

        ``from_version`` and ``to_version`` are inclusive, and every range after a key's first is
        marked ``restated``. Each file is read once, even if several versions share it.
        """
        last_versions = {
            file: v.number for v in self._table.versions() for file in v.files
        }
        df = derive(self._table.read(last_versions), from_version="_changed")
        if last_versions:
            files = {
                "_file": [f.name for f in last_versions],
                "_seen": list(last_versions.values()),
            }
            files = df.sparkSession.createDataFrame(pa.table(files))
            df = derive(df, _file="_metadata.file_name").join(files, "_file")
        else:
            df = derive(df, _seen="0")
        range_keys = [*self._keys, "from_version"]
        df = summarize(df, [*range_keys, *self._values], to_version="max(_seen)::int")
        first_version = F.min("from_version").over(Window.partitionBy(self._keys))
        df = derive(df, restated=F.col("from_version") > first_version)
        return df.select(*range_keys, "to_version", "restated", *self._values)

    def upsert(
        self,
        updates: DataFrame,
        label: str = "",
        load_id: str | None = None,
        replace_dates: bool = False,
        begun_on: int | None = None,
        retries: int = 0,
    ) -> LoadResult:
        """Upsert ``updates`` by key and commit the result as the next version.

        Duplicate or null keys raise an error. With ``replace_dates``, stored rows missing from
        ``updates`` are deleted for every date it contains. Values are compared exactly.

        Loads are idempotent: a replay changes nothing and returns the original result. A load is a
        replay if its ``load_id`` matches any earlier load or, without an ID, if its ``label`` and
        rows exactly match those of the immediately preceding load.

        The load fails without changing the table if another load commits after the base version
        ``begun_on``, which defaults to the latest version at call time. With ``retries``, it is
        retried against the newer version up to that many times, unless a row on one of its dates
        has changed. Loads for different dates can therefore run concurrently without lost updates.
        """
        base = self._to_build_on(begun_on)
        if existing_result := self.find_load(load_id):
            return existing_result
        updates, days = self._checked(updates)
        in_load_dates = F.expr(self._table.ranged_by).isin(days)
        is_cleared = in_load_dates & F.lit(replace_dates)
        while True:
            try:
                return self._load(base, updates, days, is_cleared, label, load_id)
            except ConcurrentWriteError:
                stale_version, base = base.number, self._to_build_on()
                if existing_result := self.find_load(load_id):
                    return existing_result
                concurrent_changes = self.differences(stale_version, base.number)
                if retries < 1 or not concurrent_changes.where(in_load_dates).isEmpty():
                    raise
                retries -= 1

    def restore(self, version: int) -> LoadResult:
        """Roll back to ``version`` by committing its rows as the next version.

        Only files replaced by later loads are rewritten, and only rows that differ are counted.
        Rolled-back versions stay readable and their load IDs remain recorded, so a corrected load
        needs a new ID.
        """
        base = self._to_build_on()
        target = self._table.version(version)
        affected_files = base.without(target)
        next_version = base.number + 1
        stored_df = self._table.read(affected_files)
        target_df = self._table.read(target.without(base))
        merged_df = self._merge(
            stored_df, target_df, next_version, is_cleared=F.lit(True)
        )
        merged_df, metrics = materialize_with_metrics(
            derive(
                merged_df, _loaded="IF(_fate = 'unchanged', _loaded_before, _loaded)"
            ),
            **{
                change: f"count_if(_fate = '{change}')"
                for change in ("new", "changed", "removed")
            },
        )
        result = LoadResult(next_version, unchanged=0, **metrics)
        added_files = self._table.write(merged_df.where("_fate <> 'removed'"))
        self._table.commit(base, added_files, affected_files, **self._notes(result))
        return result

    def compact(self) -> int:
        """Compact adjacent small files left by daily loads and return the latest version number.

        If any are merged, this commits a new version with the same rows, recorded as an empty load.
        Files that are at least half full are not rewritten. Fails if a load commits concurrently.
        """
        base = self._to_build_on()
        file_groups = base.fragments(self._table.rows_per_file // 2)
        if not file_groups:
            return base.number
        added_files = list(chain.from_iterable(map(self._table.merge, file_groups)))
        metadata = self._notes(LoadResult(base.number + 1, 0, 0, 0, 0))
        return self._table.commit(
            base, added_files, chain(*file_groups), **metadata
        ).number

    def superseded(self, min_version: int) -> list[str]:
        """List the files that can be expired if versions before ``min_version`` are no longer read.

        Expiring them breaks :meth:`stretches`, which reads all versions. Nothing is deleted here.
        """
        return self._table.superseded(min_version)

    def find_load(self, load_id: str | None) -> LoadResult | None:
        """Return the result of the load with ``load_id``, or None if there is no such load."""
        for version in () if load_id is None else range(self.version(), 0, -1):
            if (metadata := self._table.notes(version))["id"] == load_id:
                return LoadResult(**metadata["load"])
        return None

    def _version(self, version: int | None) -> Version:
        return self._table.latest() if version is None else self._table.version(version)

    def _to_build_on(self, version: int | None = None) -> Version:
        """Return the base version for a write after checking key and schema compatibility."""
        base = self._version(version)
        if (keys := base.notes.get("keys", self._keys)) != self._keys:
            raise ValueError(f"{self._table.folder} is keyed by {', '.join(keys)}")
        if (
            incompatible := base.notes.get("types", {}).items()
            - self._layout["types"].items()
        ):
            columns = ", ".join(map(" ".join, sorted(incompatible)))
            raise ValueError(
                f"{self._table.folder} has columns that would be lost: {columns}"
            )
        return base

    def _notes(
        self, result: LoadResult, label: str | None = None, load_id: str | None = None
    ) -> dict:
        return {"id": load_id, "label": label, "load": result._asdict(), **self._layout}

    def _checked(self, updates: DataFrame) -> tuple[DataFrame, list[int]]:
        """Return the materialized updates and their epoch days. Raise on null or duplicate keys."""
        keys = ", ".join(self._keys)
        values = {name: F.first(name) for name in self._values}
        updates, metrics = materialize_with_metrics(
            summarize(
                conform_to_schema(updates, self._columns),
                self._keys,
                **values,
                _rows="count(*)",
            ),
            days=f"collect_set({self._table.ranged_by})",
            keyless=f"count(*) - count({keys})",
            repeated="count_if(_rows > 1)",
        )
        if metrics["keyless"]:
            raise ValueError(f"{metrics['keyless']} keys have a null in {keys}")
        if metrics["repeated"]:
            raise ValueError(
                f"{metrics['repeated']} keys of {keys} come more than once"
            )
        return updates.drop("_rows"), metrics["days"]

    def _load(
        self,
        base: Version,
        updates: DataFrame,
        days: Sequence[int],
        is_cleared: Column,
        label: str,
        load_id: str | None,
    ) -> LoadResult:
        """Make a single attempt to merge ``updates`` into ``base`` and commit the next version."""
        affected_files = base.touching(days)
        next_version = base.number + 1
        merged_df, metrics = materialize_with_metrics(
            self._merge(
                self._table.read(affected_files), updates, next_version, is_cleared
            ),
            **{
                change: f"count_if(_fate = '{change}')"
                for change in LoadResult._fields[1:]
            },
            reloaded=f"count_if(_fate = 'unchanged' AND _loaded_before = {base.number})",
        )
        reloaded_count = metrics.pop("reloaded")
        result = LoadResult(next_version, **metrics)
        if (
            load_id is None
            and base.number
            and base.notes["label"] == label
            and not result.removed
        ):
            previous_result = LoadResult(**base.notes["load"])
            if reloaded_count == sum(result.counts) == sum(previous_result.counts):
                return previous_result
        added_files = self._table.write(merged_df.where("_fate <> 'removed'"))
        self._table.commit(
            base, added_files, affected_files, **self._notes(result, label, load_id)
        )
        return result

    def _merge(
        self, stored_df: DataFrame, updates: DataFrame, version: int, is_cleared: Column
    ) -> DataFrame:
        """Full outer join stored rows and updates, with each key's change type in ``_fate``."""
        values = F.struct(*self._values)
        joined_df = stored_df.join(
            project(updates, *self._keys, _new=values), self._keys, "full"
        )
        change = (
            F.when(F.isnull("_new"), F.when(is_cleared, "removed").otherwise("kept"))
            .when(F.isnull("_added"), "new")
            .when(F.col("_new").eqNullSafe(values), "unchanged")
            .otherwise("changed")
        )
        return project(
            derive(joined_df, _fate=change),
            *self._keys,
            "_fate",
            **{name: f"IF(_new IS NULL, {name}, _new.{name})" for name in self._values},
            _loaded_before="_loaded",
            _added=f"coalesce(_added, {version})",
            _changed=f"IF(_fate IN ('new', 'changed'), {version}, _changed)",
            _loaded=f"IF(_new IS NULL, _loaded, {version})",
        )


def overwrite_date_range(
    df: DataFrame,
    folder: str,
    name: str,
    date_col: str,
    start_date: date | None,
    end_date: date | None,
) -> None:
    """Overwrite an inclusive date range of a date-partitioned table with ``df``.

    A bound of None is open-ended. Other partitions are left untouched. Existing partitions in the
    range that have no rows in ``df`` are emptied. Rerunning the range repairs an interrupted write.
    """
    spark = df.sparkSession
    table_path = f"{folder}/{name}"
    existing_dates = {
        partition_date
        for partition_date in _parse_partition_dates(
            filesystem.list_names(spark, table_path), date_col
        )
        if (start_date or date.min) <= partition_date <= (end_date or date.max)
    }
    # Range partitioning keeps each date in few files; the hash splits a skewed date across tasks.
    partitioned_df = df.repartitionByRange(
        parallelism(spark), date_col, F.xxhash64(*df.columns)
    )
    _overwrite_partitions(partitioned_df, table_path, date_col)
    if existing_dates:
        empty_df = df.drop(date_col).limit(0)
        for stale in existing_dates - {
            row[date_col] for row in df.select(date_col).distinct().collect()
        }:
            empty_df.write.mode("overwrite").parquet(f"{table_path}/{date_col}={stale}")


def _parse_partition_dates(names: Iterable[str], date_col: str) -> list[date]:
    prefix = f"{date_col}="
    return [
        date.fromisoformat(n.removeprefix(prefix))
        for n in names
        if n.startswith(prefix)
    ]


def _overwrite_partitions(df: DataFrame, table_path: str, partition_col: str) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(table_path)
