"""Helpers for expressions, which throughout the library are Columns or Spark SQL strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = Column | str


def as_column(expression: Expression) -> Column:
    """Convert an expression to a Column."""
    return F.expr(expression) if isinstance(expression, str) else expression


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def alias_expressions(expressions: Mapping[str, Expression]) -> list[Column]:
    """Return each expression as a Column aliased to its key."""
    return [
        (
            F.expr(f"{value} AS {quoted(name)}")
            if isinstance(value, str)
            else value.alias(name)
        )
        for name, value in expressions.items()
    ]
