"""Column selection, derivation, validation and casting."""

from collections.abc import Collection, Iterable
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from millrace.functions.expressions import (
    Expression,
    as_column,
    alias_expressions,
    quoted,
)
from millrace.functions.text import clean_text_sql


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


@cache
def schema_of(ddl: str) -> StructType:
    """Parse a schema written like ``"style string, qty decimal(19,4)"``."""
    return StructType.fromDDL(ddl)


def project(df: DataFrame, /, *columns: str, **computed: Expression) -> DataFrame:
    """Select the named columns and the computed ones, dropping all others."""
    return df.select(
        *(F.expr(quoted(name)) for name in columns), *alias_expressions(computed)
    )


def derive(df: DataFrame, /, **computed: Expression) -> DataFrame:
    """Add or replace columns. Later expressions may reference newly added columns."""
    return df.withColumns({name: as_column(value) for name, value in computed.items()})


def require_columns(
    available: Collection[str], required: Iterable[str], source: str
) -> None:
    """Raise :class:`MissingColumnsError` if columns are missing, naming them and the source."""
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


def conform_to_schema(
    df: DataFrame,
    schema: str,
    optional: Collection[str] = (),
    source: str = "the table",
) -> DataFrame:
    """Select, reorder and cast the columns of ``df`` to match ``schema`` exactly.

    A missing column raises an error unless it is ``optional``, in which case it is null-filled.
    """
    fields = schema_of(schema)
    available = set(df.columns)
    require_columns(
        available, (name for name in fields.names if name not in optional), source
    )
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name) if field.name in available else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in fields
        )
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer prunes from joins."""
    return conform_to_schema(
        spark.range(0).select(), schema, schema_of(schema).names
    ).where("false")


def clean_columns(df: DataFrame, keep_null: Collection[str] = ()) -> DataFrame:
    """Trim string columns and fill nulls with 0 in numeric columns not listed in ``keep_null``."""
    return df.selectExpr(
        *(_clean_field_sql(field, "", keep_null) for field in df.schema)
    )


def explode_entries(
    df: DataFrame, array_col: str, keep_null: Collection[str] = ()
) -> DataFrame:
    """Explode an array of structs into one row per non-null element.

    The array column is replaced by a 1-based ``position`` and an ``entry`` struct, whose fields
    are cleaned as in :func:`clean_columns`.
    """
    fields = df.schema[array_col].dataType.elementType
    cleaned_fields = ", ".join(
        _clean_field_sql(field, "entry.", keep_null) for field in fields
    )
    exploded = df.selectExpr(
        "*", f"posexplode({quoted(array_col)}) AS (position, entry)"
    )
    non_null = exploded.where("entry IS NOT NULL").drop(array_col)
    return derive(non_null, position="position + 1", entry=f"struct({cleaned_fields})")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def row_total(columns: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, treating nulls as 0."""
    return F.expr(" + ".join(f"coalesce({quoted(name)}, 0)" for name in columns))


def _clean_field_sql(
    field: StructField, prefix: str, keep_null: Collection[str]
) -> str:
    expr = prefix + quoted(field.name)
    if isinstance(field.dataType, StringType):
        expr = clean_text_sql(expr)
    elif isinstance(field.dataType, NumericType) and field.name not in keep_null:
        expr = f"coalesce({expr}, 0)"
    return f"{expr} AS {quoted(field.name)}"
