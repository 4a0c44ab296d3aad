"""Intermediate results, kept in the cluster's shared folder so that they outlive executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, wraps
from typing import Any, ClassVar
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession

from millrace.functions.expressions import Expression, alias_expressions


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="millrace-")
    folder = folder.rstrip("/")
    checkpoint_dir = sc.getCheckpointDir()
    if checkpoint_dir is None or urlparse(folder).path not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def parallelism(spark: SparkSession) -> int:
    """Return the task count for work whose cost Spark would underestimate from its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return cores if is_local(spark) else max(cores, shuffle_partitions)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A path in the shared folder that no other run uses."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``. Use this for results that are reused or must not change."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **metrics: Expression
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, *alias_expressions(metrics)))
    return materialized_df, observation.get


def store(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Like :func:`materialize`, but write to Parquet for compression and column pruning."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_bucketed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`store`, but bucket by ``keys`` so joins and aggregations on them avoid a shuffle.

    Spark cannot split a bucket, so use this only for tables with few rows per key. Bucketing
    requires a named table, so one is registered in the catalog just long enough to load it.
    """
    spark = df.sparkSession
    name = f"millrace_{uuid.uuid4().hex}"
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = parallelism(spark) if is_local(spark) else shuffle_partitions
    writer = df.repartition(*keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(name, "parquet", path=new_run_folder(spark, "buckets"))
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def store_with_metrics(
    df: DataFrame, **metrics: Expression
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize_with_metrics`, but write to Parquet, for iterative algorithms.

    A checkpoint inherits its plan's size estimate, and a self-join squares that estimate on every
    iteration until just computing it takes minutes. A Parquet table reports its actual size.
    """
    observation = Observation()
    stored_df = store(df.observe(observation, *alias_expressions(metrics)), "pass")
    return stored_df, observation.get


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Any], Any],
    items: Sequence,
    at_once: int | None = None,
) -> list:
    """Apply ``work``, which may run Spark jobs, to each item using a thread pool.

    ``at_once`` limits the concurrency and defaults to the number of items.
    """
    with ThreadPoolExecutor(at_once or max(len(items), 1)) as pool:
        return list(pool.map(inheritable_thread_target(spark)(work), items))


class Stages:
    """A pipeline run whose steps are decorated with :func:`stage`. Stage access is thread-safe."""

    # Bucketing keys by stage name, for stages persisted as bucketed tables.
    BUCKETS: ClassVar[Mapping[str, Sequence[str]]] = {}

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._built: dict[str, Any] = {}
        self._is_stored: dict[str, bool] = {}
        self._locks: dict[str, threading.Lock] = {}

    def will_reuse(self, *stages: str) -> None:
        """Mark stages to be persisted on their next access."""
        for name in stages:
            self._is_stored.setdefault(name, False)

    def is_reused(self, name: str) -> bool:
        """Return whether a stage is persisted or marked for persistence."""
        return name in self._is_stored

    def keep(self, *stages: str) -> None:
        """Eagerly persist stages in parallel, each as soon as its dependencies are persisted."""
        self.will_reuse(*stages)
        map_concurrently(self._spark, partial(getattr, self), stages)

    def _stage(self, name: str, build: Callable[["Stages"], Any]) -> Any:
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._built:
                self._built[name] = build(self)
            if not self._is_stored.get(name, True):
                df = self._built[name]
                keys = self.BUCKETS.get(name)
                self._built[name] = store_bucketed(df, keys) if keys else store(df)
                self._is_stored[name] = True
            return self._built[name]


def stage(build: Callable[[Any], Any]) -> property:
    """Turn a :class:`Stages` method into a lazily evaluated, cached property."""
    return property(
        wraps(build)(lambda pipeline: pipeline._stage(build.__name__, build))
    )
