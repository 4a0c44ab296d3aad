"""Deduplication, ranking and running totals that scale to groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression
from millrace.operators.aggregates import add_group_aggregates, summarize
from millrace.operators.columns import derive, project
from millrace.operators.joins import join_null_safe
from millrace.workspace import materialize, store

SortOrder = Sequence[Column | str]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, splittable: bool = True
) -> DataFrame:
    """Return the first row for each key. ``order`` must break all ties between distinct rows.

    Spark keeps only each task's top row per key before the shuffle, so skew is not a problem.
    With ``splittable``, a leading hash key lets the sort compare integers and lets Spark split
    skewed partitions in a downstream join on the keys; see
    :func:`~millrace.operators.aggregates.per_key`. Otherwise, such a join reuses
    this shuffle.
    """
    window = Window.partitionBy(
        [F.xxhash64(*keys), *keys] if splittable else keys
    ).orderBy(*order)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .where("_rank = 1")
        .drop("_rank")
    )


def join_first_match(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Left join the first matching row of ``lookup``, as sorted by ``order``."""
    return df.join(first_per_key(lookup, keys, [order]).drop(order), list(keys), "left")


def filter_max_per_key(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the rows with the maximum value for each key, including ties."""
    with_max = add_group_aggregates(df, keys, _highest=F.max(value))
    return with_max.where(F.col(value) == F.col("_highest")).drop("_highest")


def top_k(df: DataFrame, measure: str, tiebreakers: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows by measure, with their ``rank``. Each task emits at most ``k``."""
    order = [(-F.col(measure)).alias("descending"), *tiebreakers]
    top_rows = df.orderBy(F.desc(measure), *tiebreakers).limit(k)
    collected = top_rows.agg(
        F.sort_array(F.collect_list(F.struct(*order, F.struct("*").alias("row"))))
    )
    ranked = collected.toDF("podium").selectExpr("posexplode(podium) AS (index, place)")
    return ranked.selectExpr("index + 1 AS rank", "place.row.*")


def assign_range_buckets(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    num_buckets: int | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Range-partition by ``order`` into evenly sized buckets, adding the ID as ``output_col``.

    Boundaries are sampled, so the result is materialized to keep them stable across task retries
    and repeated reads. If ``num_buckets`` is omitted, Spark chooses it. Buckets larger than
    ``max_rows`` are split further; IDs are then increasing but not consecutive.
    """
    partitioned = (
        df.repartitionByRange(num_buckets, *order)
        if num_buckets
        else df.repartitionByRange(*order)
    )
    if max_rows is None:
        return materialize(partitioned.withColumn(output_col, F.spark_partition_id()))
    # IDs are consecutive within a partition, with gaps between partitions.
    bucket_id = F.expr(f"monotonically_increasing_id() DIV {max_rows}")
    return materialize(
        partitioned.sortWithinPartitions(*order).withColumn(output_col, bucket_id)
    )


def add_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value: Expression,
    output_col: str,
) -> DataFrame:
    """Add a running sum of ``value`` as ``output_col`` and the group sum as ``<output_col>_total``.

    A plain window would sort each group in one task. Instead, rows are range-partitioned into
    evenly sized buckets that are summed independently. An offset table with one row per group and
    bucket supplies the sum of the preceding buckets. ``order`` must not have ties spanning a large
    fraction of the rows.
    """
    rows = derive(df, _group=F.struct(*keys) if keys else F.lit(0), _value=value)
    bucketed = assign_range_buckets(rows, [*keys, *order], "_range")
    offsets = project(
        summarize(bucketed, ["_group", "_range"], _sum="sum(_value)"),
        "_group",
        "_range",
        _before="sum(_sum) OVER (PARTITION BY _group ORDER BY _range) - _sum",
        **{f"{output_col}_total": "sum(_sum) OVER (PARTITION BY _group)"},
    )
    window = Window.partitionBy("_group", "_range").orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = bucketed.join(offsets, ["_group", "_range"]).withColumn(
        output_col, F.col("_before") + F.sum("_value").over(window)
    )
    return summed.drop("_group", "_range", "_value", "_before")


def add_row_number(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Add a 1-based row number as ``sort_no``, per group or globally if ``keys`` is empty."""
    sorted_df = derive(df, _group=F.struct(*keys) if keys else F.lit(0)).orderBy(
        *keys, *order
    )
    # IDs are consecutive within a sorted partition, which avoids a second sort.
    sorted_df = derive(
        sorted_df, _range="spark_partition_id()", _id="monotonically_increasing_id()"
    )
    sorted_df = store(sorted_df)
    partition_stats = summarize(
        sorted_df, ["_group", "_range"], _count="count(*)", _last="max(_id)"
    )
    offset = "sum(_count) OVER (PARTITION BY _group ORDER BY _range) - _last"
    numbered = sorted_df.join(
        project(partition_stats, "_group", "_range", _shift=offset),
        ["_group", "_range"],
    )
    return derive(numbered, sort_no="_id + _shift").drop(
        "_group", "_range", "_id", "_shift"
    )


def add_dense_rank(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Like :func:`add_row_number`, but tied rows share a dense rank. ``df`` is read twice."""
    rank_keys = [*keys, *order]
    return join_null_safe(
        df, add_row_number(df.select(rank_keys).distinct(), keys, order), rank_keys
    )


def compute_exact_median(
    df: DataFrame, keys: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, omitting all-null groups.

    Spark's built-in median holds a group's values in one task's memory. This instead computes
    cumulative value counts and averages the one or two middle values.
    """
    value_counts = summarize(
        df.where(F.col(value).isNotNull()), [*keys, value], _count="count(*)"
    )
    cumulative_counts = add_running_sum(value_counts, keys, [value], "_count", "_seen")
    middle_values = cumulative_counts.where(
        "2 * _seen >= _seen_total AND 2 * (_seen - _count) <= _seen_total"
    )
    return summarize(middle_values, keys, **{output_col: F.avg(value)})
