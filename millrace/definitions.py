"""Reference DuckDB SQL for each query, used by the tests to verify the Spark jobs.

Each definition is a ``sql/<name>.sql`` file next to the code it describes. It can reference by
name the source tables and any definitions declared as dependencies in its ``-- uses:`` lines.
"""

from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists. Estimates and trained models cannot have one."""
    return name in _files()


def build_definition_sql(name: str) -> str:
    """Build a standalone query for a definition, with its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = _uses(current)
            pending.extend(dependencies[current])
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{_read_definition(cte_name)}\n)"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def _read_definition(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8").strip()


def _uses(name: str) -> list[str]:
    lines = (
        line
        for line in _read_definition(name).splitlines()
        if line.startswith(_DEPENDENCY_PREFIX)
    )
    return [
        dep.strip()
        for line in lines
        for dep in line.removeprefix(_DEPENDENCY_PREFIX).split(",")
    ]
