"""Grouped aggregations, subtotals, and group aggregates joined back to their rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column, alias_expressions
from millrace.functions.numbers import safe_divide


def summarize(
    df: DataFrame, keys: Sequence[str], /, **measures: Expression
) -> DataFrame:
    """Group by ``keys`` and compute the named measures."""
    return df.groupBy(*keys).agg(*alias_expressions(measures))


def total(value: str, where: str | None = None) -> str:
    """Build a SQL sum with an optional filter that defaults to 0 instead of null."""
    return f"coalesce(sum({f'IF({where}, {value}, NULL)' if where else value}), 0)"


def totals(*columns: str) -> dict[str, str]:
    """Map each column name to its :func:`total` expression."""
    return {name: total(name) for name in columns}


def distinct_count(*columns: str) -> Column:
    """Count distinct values, including null."""
    return F.count_distinct(F.struct(*columns))


def first_non_null(value: str, order: str) -> Column:
    """Return the first non-null value when sorted by ``order``."""
    return F.min_by(value, F.when(F.col(value).isNotNull(), F.col(order)))


def mean_date(date_col: Expression) -> Column:
    """Return the mean of the non-null dates, rounded down to a whole day."""
    return F.date_from_unix_date(
        F.floor(F.avg(F.unix_date(as_column(date_col)))).cast("int")
    )


def per_key(df: DataFrame, keys: Sequence[str], /, **measures: Expression) -> DataFrame:
    """Aggregate like :func:`summarize`, for a downstream join on potentially skewed keys.

    Adaptive query execution (AQE) splits a skewed partition only if both sides of the join have
    their own shuffle. The join would reuse a plain aggregate's partitioning, forcing a hot key
    into one task. Grouping by a struct of the keys prevents that reuse, at the cost of one extra
    shuffle of the small side. Returns the distinct keys if no measures are given.
    """
    key_struct = F.struct(*keys).alias("_key")
    grouped = (
        df.groupBy(key_struct).agg(*alias_expressions(measures))
        if measures
        else df.select(key_struct).distinct()
    )
    return grouped.select("_key.*", *measures)


def add_group_aggregates(
    df: DataFrame, keys: Sequence[str], /, **measures: Expression
) -> DataFrame:
    """Add group-level aggregates to every row. The keys must not be null.

    Uses an aggregate and a join because a window would need an entire group in one task. ``df``
    is read twice, so materialize it first if it is expensive to compute.
    """
    return df.join(per_key(df, keys, **measures), list(keys))


def allocate_pro_rata(
    df: DataFrame, weight: str, amount: DataFrame, output_col: str
) -> DataFrame:
    """Allocate the scalar ``amount`` across rows by weight; null if the weights sum to 0."""
    share = safe_divide(weight, df.select(F.sum(weight)).scalar())
    return df.withColumn(output_col, share * amount.scalar())


def subtotals(
    df: DataFrame, levels: Mapping[str | int, Sequence[str]], /, **measures: Expression
) -> DataFrame:
    """Aggregate to several levels of a hierarchy in one pass using grouping sets.

    ``levels`` maps each value of the ``level`` column to its grouping keys. Keys that are rolled
    up at a level are null in that level's rows.
    """
    keys = max(levels.values(), key=len)
    labels = []
    for label, level_keys in levels.items():
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in level_keys
        )
        labels.append(F.when(F.grouping_id() == grouping_id, label))
    grouped = df.groupingSets(
        [list(level_keys) for level_keys in levels.values()], *keys
    )
    return grouped.agg(F.coalesce(*labels).alias("level"), *alias_expressions(measures))
