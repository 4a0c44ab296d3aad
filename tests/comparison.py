"""Helpers for comparing a Spark result with its reference SQL query, row by row."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import NamedTuple

import duckdb

from millrace.definitions import build_definition_sql


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each source table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


class QueryResult(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_reference_query(name: str, data_dir: str | Path) -> QueryResult:
    """Run the named SQL definition against the tables in `data_dir`."""
    cursor = connect(data_dir).execute(build_definition_sql(name))
    return QueryResult([column[0] for column in cursor.description], cursor.fetchall())


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order: doubles within a 1e-9 tolerance, other values exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so floating-point error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    n_columns = len(rows[0]) if rows else 0
    is_float_column = [
        any(isinstance(row[index], float) for row in rows) for index in range(n_columns)
    ]
    column_order = sorted(range(n_columns), key=is_float_column.__getitem__)

    def sort_key(value: object) -> tuple:
        return value is not None, (
            float(f"{value:.9g}") if isinstance(value, float) else value
        )

    return sorted(
        rows, key=lambda row: [sort_key(row[index]) for index in column_order]
    )
