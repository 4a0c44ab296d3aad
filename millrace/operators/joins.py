"""Semi, wildcard, fallback and range joins, all executed as equi-joins.

None of these force a broadcast: Spark broadcasts a side that it has measured to be small, and
otherwise shuffles both sides and splits skewed partitions.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, as_column
from millrace.functions.numbers import Number, decimal_literal
from millrace.operators.aggregates import per_key

# Row limit for broadcasting a narrow table: about 10 MB as a hash table.
MAX_BROADCAST_ROWS = 100_000


class Band(NamedTuple):
    """A labeled range with inclusive bounds; unbounded above if ``high`` is None."""

    label: str | int
    low: Number
    high: Number | None = None


def get_band_label(value: Expression, bands: Sequence[Band]) -> Column:
    """Return the label of the first band containing the value, or null. Requires no join."""
    value = as_column(value)
    labels = []
    for band in bands:
        in_range = value >= decimal_literal(band.low)
        if band.high is not None:
            in_range &= value <= decimal_literal(band.high)
        labels.append(F.when(in_range, band.label))
    return F.coalesce(*labels, F.lit(None))


def hint_merge_join_if_large(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint if ``df`` has too many rows to broadcast.

    Spark estimates a narrow projection of a wide table as a fraction of the compressed file size,
    which can be 100 times smaller than its in-memory size. This triggers a count, so ``df``
    should be a plain scan or already materialized.
    """
    return df.hint("merge") if df.count() > MAX_BROADCAST_ROWS else df


def semi_join(df: DataFrame, scope: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``scope``, which may contain duplicate keys."""
    return df.join(per_key(scope, keys), list(keys), "left_semi")


def flag_matches(
    df: DataFrame, scope: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``scope``."""
    flagged_keys = per_key(scope, keys).withColumn(flag_col, F.lit(True))
    return df.join(flagged_keys, list(keys), "left").fillna({flag_col: False})


def wildcard_semi_join(
    df: DataFrame, scope: DataFrame, keys: Sequence[str], wildcard_col: str
) -> DataFrame:
    """Semi-join on ``keys`` and ``wildcard_col``; a blank wildcard in ``scope`` matches any value.

    Two lookups avoid an OR join condition, which would compare every pair of rows within a key.
    """
    flagged = flag_matches(df, scope, [*keys, wildcard_col], "_exact")
    flagged = flag_matches(
        flagged, scope.where(F.col(wildcard_col) == ""), keys, "_any"
    )
    return flagged.where("_exact OR _any").drop("_exact", "_any")


def fallback_join(
    df: DataFrame, mapping: DataFrame, keys: Sequence[str], wildcard_col: str
) -> DataFrame:
    """Join on ``keys`` and ``wildcard_col``, falling back to mapping rows with a blank wildcard."""
    flagged = flag_matches(df, mapping, [*keys, wildcard_col], "_exact")
    with_join_key = flagged.withColumn(
        "_via", F.when(F.col("_exact"), F.col(wildcard_col)).otherwise("")
    )
    joined = with_join_key.join(
        mapping.withColumnRenamed(wildcard_col, "_via"), [*keys, "_via"]
    )
    return joined.drop("_exact", "_via")


def override_key_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], key: str, override: str
) -> DataFrame:
    """Join on ``keys``, using ``override`` in place of ``key`` when the override is not blank.

    The result retains the row's original ``key`` value.
    """
    effective_key = F.when(F.col(override) == "", F.col(key)).otherwise(F.col(override))
    join_keys = ["_via" if name == key else name for name in keys]
    return (
        df.withColumn("_via", effective_key)
        .join(other.withColumnRenamed(key, "_via"), join_keys)
        .drop("_via")
    )


def interval_join(
    df: DataFrame,
    intervals: DataFrame,
    key: str,
    point: Expression,
    start: str,
    end: str,
) -> DataFrame:
    """Left join ``intervals`` on ``key`` and ``start <= point < end``.

    Each key must have only a few intervals, and they must not overlap.
    """
    in_range = (F.col("_point") >= F.col(start)) & (F.col("_point") < F.col(end))
    joined = df.withColumn("_point", as_column(point)).join(
        intervals.withColumnRenamed(key, "_key"),
        (F.col(key) == F.col("_key")) & in_range,
        "left",
    )
    return joined.drop("_point", "_key", start, end)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe key equality."""
    key_struct = F.struct(*keys)
    keyed_right = right.withColumn("_key", key_struct).drop(*keys)
    return (
        left.withColumn("_key", key_struct).join(keyed_right, "_key", how).drop("_key")
    )


def split_full_join(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[DataFrame, ...]:
    """Return a full outer join as three DataFrames: matched, left-only and right-only rows.

    Blank keys never match. Spark can split skewed partitions in each of these joins, but not in
    a full outer join.
    """
    keyed_left, keyed_right = (side.where(F.col(key) != "") for side in (left, right))
    return (
        keyed_left.join(keyed_right, key),
        left.join(per_key(keyed_right, [key]), key, "left_anti"),
        right.join(per_key(keyed_left, [key]), key, "left_anti"),
    )
