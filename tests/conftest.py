"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from millrace.session import build_session
from millrace.sources.tables import Tables
from tests.builders import write_tables
from tests.odd_mill import write_edge_case_mill


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.maxMetadataStringLength": "1000",
        "spark.ui.showConsoleProgress": "false",
        # Use a time zone with daylight saving time to expose time zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the provided sample tables (scale factor 0.01)."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    """Return a directory of randomly generated tables with many edge-case rows."""
    return write_edge_case_mill(tmp_path_factory.mktemp("odd"), seed=3)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory of empty source tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def mill(spark, tmp_path_factory) -> Callable[..., Tables]:
    """Return a factory that builds source tables from rows keyed by table name."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("mill"), **rows)
    )


@pytest.fixture
def out(tmp_path) -> str:
    """Return a temporary path for job output."""
    return str(tmp_path / "out")


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that sets Spark config values for the duration of one test."""
    overridden_keys: list[str] = []

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written or checkpointed."""
    captured_plans: list[str] = []
    checkpoint = DataFrame.checkpoint
    write = DataFrame.write.fget

    def capture_plan(df: DataFrame) -> DataFrame:
        captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    monkeypatch.setattr(
        DataFrame, "checkpoint", lambda df: checkpoint(capture_plan(df))
    )
    monkeypatch.setattr(
        DataFrame, "write", property(lambda df: write(capture_plan(df)))
    )
    return captured_plans


@pytest.fixture
def many_partitions(settings) -> None:
    """Disable AQE partition coalescing so that small inputs span multiple tasks."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
