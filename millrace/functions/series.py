"""Weekly time series stored as arrays, with one element per week of the planning horizon."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.model import HORIZON_WEEKS


def horizon_weeks() -> Column:
    """Return an array of the week numbers from 1 to ``HORIZON_WEEKS``."""
    return F.expr(f"sequence(1, {HORIZON_WEEKS})")


def week_column_names(prefix: str = "w", weeks: int = HORIZON_WEEKS) -> list[str]:
    """Return a sheet's week column names: w01, w02 and so on."""
    return [f"{prefix}{week:02d}" for week in range(1, weeks + 1)]


def week_columns(series: str, prefix: str = "w") -> dict[str, str]:
    """Map each week column name to the SQL expression for that element of the series."""
    return {
        name: f"{series}[{index}]"
        for index, name in enumerate(week_column_names(prefix))
    }


def week_schema_fields(
    data_type: str, prefix: str = "w", weeks: int = HORIZON_WEEKS
) -> str:
    """Return the DDL schema fragment for the week columns."""
    return ", ".join(f"{name} {data_type}" for name in week_column_names(prefix, weeks))


def scan_left(
    series: Expression, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold a series and return all states: ``initial`` at index 0, the state after week n at n."""
    return F.aggregate(
        as_column(series),
        F.array(initial),
        lambda states, value: F.concat(
            states, F.array(step(F.element_at(states, -1), value))
        ),
    )
