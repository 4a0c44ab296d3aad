"""Pivoting and unpivoting between long tables and wide report layouts."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.functions.series import horizon_weeks, week_column_names
from millrace.model import HORIZON_WEEKS
from millrace.operators.aggregates import summarize, total
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import add_row_number
from millrace.workspace import materialize


def build_date_spine(
    spark: SparkSession, first: date, last: date, step_days: int = 1
) -> DataFrame:
    """Build a ``day`` column from ``first`` through ``last``; empty if ``last < first``."""
    day_offsets = spark.range(0, (last - first).days + 1, step_days, numPartitions=1)
    return project(day_offsets, day=F.date_add(F.lit(first), F.col("id").cast("int")))


def explode_weeks(df: DataFrame) -> DataFrame:
    """Repeat every row for each ``week`` of the planning horizon."""
    return df.withColumn("week", F.explode(horizon_weeks()))


def running_balance(
    keys: Sequence[str], opening: Expression, change: Expression
) -> Column:
    """Return each week's closing balance. Expects one row per key and ``week``."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return as_column(opening) + F.sum(as_column(change)).over(window)


def pivot_weeks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    prefix: str = "w",
    weeks: int = HORIZON_WEEKS,
) -> DataFrame:
    """Pivot sums by ``week`` into w01, w02, ...; empty weeks are 0, out-of-range weeks ignored."""
    week_columns = enumerate(week_column_names(prefix, weeks), 1)
    return summarize(
        df,
        keys,
        **{name: total(value, f"week = {week}") for week, name in week_columns},
    )


def unpivot_weeks(df: DataFrame, array_col: str, output_col: str) -> DataFrame:
    """Explode a weekly array into one row per ``week``, with the element as ``output_col``."""
    exploded = df.selectExpr(
        "*", f"posexplode({array_col}) AS (week, {output_col})"
    ).drop(array_col)
    return exploded.withColumn("week", F.expr("week + 1"))


def pivot_categories(
    df: DataFrame,
    keys: Sequence[str],
    category: str,
    value: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Pivot sums into ``columns``, a mapping of column name to category; empty cells are null."""
    category, value = F.col(category), F.col(value)
    sums = {
        name: F.sum(F.when(category == label, value)) for name, label in columns.items()
    }
    return summarize(df, keys, **sums)


def pivot_open_categories(
    df: DataFrame,
    key: str,
    category: str,
    value: str,
    first: Sequence[str] = (),
    columns_per_block: int = 1000,
) -> DataFrame:
    """Pivot sums over any number of categories: those in ``first``, then the rest sorted by name.

    Columns are split into numbered blocks narrow enough for a spreadsheet. Each ``block`` has a
    header row and one row per key with a value in that block. ``cells`` is an array of strings,
    with nulls for missing values, and ``place`` is the row's key, or null for the header. Category
    names are never collected into Python.
    """
    cells = summarize(
        project(df, place=key, name=category, x=value), ["place", "name"], x="sum(x)"
    )
    priority = F.array_position(
        F.lit(list(reversed(first))).cast("array<string>"), F.col("name")
    )
    numbered = add_row_number(
        cells.select("name").distinct(), [], [priority.desc(), "name"]
    )
    columns = materialize(
        derive(numbered, block=f"(sort_no - 1) DIV {columns_per_block} + 1")
    )
    names_expr = "sort_array(collect_list(struct(sort_no, name))).name"
    headers = summarize(columns, ["block"], names=names_expr)
    value_map_expr = "map_from_entries(collect_list(struct(name, string(x))))"
    rows = summarize(
        cells.join(columns, "name"), ["block", "place"], filled=value_map_expr
    )
    cells_expr = (
        "array(string(place)) || transform(names, name -> try_element_at(filled, name))"
    )
    return union_by_name(
        project(rows.join(headers, "block"), "block", "place", cells=cells_expr),
        project(headers, "block", cells=F.array_prepend("names", key)),
    )


def pivot_slots(df: DataFrame, map_col: str, num_slots: int) -> DataFrame:
    """Flatten a map of slot number to struct into interleaved columns a_1, b_1, a_2, b_2, ..."""
    fields = df.schema[map_col].dataType.valueType.names
    slot_columns = {
        f"{field}_{slot}": f"try_element_at({map_col}, {slot}).{field}"
        for slot in range(1, num_slots + 1)
        for field in fields
    }
    return project(
        df, *(name for name in df.columns if name != map_col), **slot_columns
    )


def unpivot_slots(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str], slot_col: str
) -> DataFrame:
    """Reverse :func:`pivot_slots` into one row per input row and slot, including empty slots."""
    num_slots = (len(df.columns) - len(keys)) // len(fields)
    slot_structs = (
        f"struct({slot} AS {slot_col}, {', '.join(f'{f}_{slot} AS {f}' for f in fields)})"
        for slot in range(1, num_slots + 1)
    )
    return df.selectExpr(*keys, f"inline(array({', '.join(slot_structs)}))")
