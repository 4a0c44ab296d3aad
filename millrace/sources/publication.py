"""Publish a job's outputs together, so that a failed run is never mistaken for a successful one.

Each output is a named folder. The ``_run.json`` manifest next to them records whether the last run
completed, its outputs and its parameters. The manifest is reset before any output is written, and
readers reject a folder whose last run did not complete.
"""

import json
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.operators.columns import conform_to_schema, empty_table
from millrace.sources import exports, filesystem
from millrace.sources.history import overwrite_date_range

MANIFEST = "_run.json"

# Outputs are independent Spark jobs; running several at once keeps the executors busy.
CONCURRENT_WRITES = 6

log = logging.getLogger(__name__)


class NotPublishedError(FileNotFoundError):
    """An output is missing, or the run that should have written it did not finish."""


class Publication:
    """The outputs of one run. Writes are submitted immediately and run in the background."""

    def __init__(self, spark: SparkSession, folder: str, pool: ThreadPoolExecutor):
        self.outputs: dict[str, dict] = {}
        self.notes: dict[str, Any] = {}
        self._spark = spark
        self._folder = folder
        self._pool = pool
        self._writes: list[Future] = []

    def table(self, name: str, df: DataFrame) -> None:
        """Write an output as Parquet for downstream jobs."""
        self._save(name, df, "parquet")

    def json(self, name: str, df: DataFrame) -> None:
        """Write an output as JSON Lines."""
        self._save(name, df, "json", ignoreNullFields=False)

    def csv(self, name: str, df: DataFrame) -> None:
        """Write an output as CSV with a header row, for end users."""
        self._start(name, df, "csv", lambda: exports.write_csv(df, self._folder, name))

    def sheets(self, name: str, blocks: DataFrame) -> None:
        """Write a table of any width as numbered CSV sheets; see :func:`read_published_sheet`."""
        write = partial(exports.write_sheets, blocks, self._folder, name)
        self._start(name, blocks, "sheets", write)

    def days(
        self,
        name: str,
        df: DataFrame,
        date_col: str,
        start_date: date | None,
        end_date: date | None,
    ) -> None:
        """Overwrite a date range of a date-partitioned Parquet output, preserving other dates."""
        self._start(
            name,
            df,
            "parquet",
            lambda: overwrite_date_range(
                df, self._folder, name, date_col, start_date, end_date
            ),
        )

    def note(self, **metrics: Any) -> None:
        """Log run metrics and record them in the manifest."""
        log.info("%s: %s", self._folder, metrics)
        self.notes.update(metrics)

    def meanwhile(self, task: Callable[[], None]) -> None:
        """Run ``task`` in a background thread. It may publish outputs of its own."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self._spark)(task))
        )

    def wait(self) -> None:
        """Wait for all writes, re-raising the first failure in submission order."""
        for future in self._writes:
            future.result()

    def _save(self, name: str, df: DataFrame, file_format: str, **options: Any) -> None:
        writer = df.write.format(file_format).options(**options).mode("overwrite")
        self._start(
            name, df, file_format, lambda: writer.save(f"{self._folder}/{name}")
        )

    def _start(
        self, name: str, df: DataFrame, file_format: str, write: Callable[[], None]
    ) -> None:
        self.outputs[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        self.meanwhile(write)


@contextmanager
def publishing(
    spark: SparkSession, folder: str, parameters: Any = None
) -> Iterator[Publication]:
    """Publish a run to ``folder``, recording the ``parameters`` dataclass in the manifest."""
    filesystem.require_managed_folder(spark, folder, MANIFEST)
    manifest = {
        "complete": False,
        "parameters": asdict(parameters) if parameters else {},
    }
    _write_manifest(spark, folder, manifest)
    pool = ThreadPoolExecutor(CONCURRENT_WRITES)
    try:
        publication = Publication(spark, folder, pool)
        yield publication
        publication.wait()
    finally:
        pool.shutdown(cancel_futures=True)
    run_result = {
        "complete": True,
        "notes": publication.notes,
        "outputs": publication.outputs,
    }
    _write_manifest(spark, folder, manifest | run_result)


def read_manifest(spark: SparkSession, folder: str) -> dict:
    """Read the manifest of the last run in ``folder``. Raise unless that run completed."""
    try:
        manifest = json.loads(
            filesystem.read_text(spark, f"{folder}/{MANIFEST}") or "{}"
        )
    except json.JSONDecodeError:
        manifest = {}
    if not manifest.get("complete"):
        raise NotPublishedError(f"{folder} holds no finished run")
    return manifest


def read_published(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    missing_ok: bool = False,
) -> DataFrame:
    """Read an output of the last run, validated against and projected to ``schema`` if given.

    With ``missing_ok`` and a schema, return an empty DataFrame if the run did not write the output.
    """
    output = read_manifest(spark, folder)["outputs"].get(name)
    if output is None:
        if missing_ok and schema:
            return empty_table(spark, schema)
        raise NotPublishedError(f"the last run in {folder} did not write {name}")
    if output["format"] == "sheets":
        raise ValueError(f"{name} is in blocks of columns; use read_published_sheet")
    path = f"{folder}/{name}"
    stored_schema = StructType.fromJson(output["schema"])
    if output["format"] == "csv":
        df = exports.read_export(spark, path, stored_schema)
    else:
        df = (
            spark.read.format(output["format"])
            .schema(stored_schema)
            .load(path)
            .select(stored_schema.names)
        )
    return conform_to_schema(df, schema, source=path) if schema else df


def read_published_sheet(
    spark: SparkSession, folder: str, name: str, block: int = 1
) -> DataFrame:
    """Read one block of columns from an output that the last run wrote as sheets."""
    if name not in read_manifest(spark, folder)["outputs"]:
        raise NotPublishedError(f"the last run in {folder} did not write {name}")
    return exports.read_sheet(spark, f"{folder}/{name}", block)


def _write_manifest(spark: SparkSession, folder: str, manifest: dict) -> None:
    filesystem.write_text(
        spark, f"{folder}/{MANIFEST}", json.dumps(manifest, default=str)
    )
