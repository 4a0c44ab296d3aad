"""Test shared operators against brute-force references, using data skewed toward one key."""

import csv
import random
import statistics
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from millrace import workspace
from millrace.operators import aggregates, columns, graph, joins, ranking, reshape
from millrace.sources import exports
from tests.comparison import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_skewed_events(count=600):
    """Return (key, second, event_id, value) rows with one hot key, sorted by key and time."""
    rng = random.Random(7)
    rows = [
        (
            rng.choice("aaaabc"),
            rng.randrange(200),
            event_id,
            rng.choice([1, 1, 1, 1, 2, 3]),
        )
        for event_id in range(count)
    ]
    return sorted(rows)


def make_shuffled_df(spark, rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return spark.createDataFrame(
        shuffled, "key string, second long, event_id long, value int"
    )


@pytest.fixture(params=[1, 8, 150])
def slices(request, spark):
    """Set the number of shuffle partitions that timelines are split into."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", request.param)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def group_by_key(rows):
    return [list(group) for _, group in groupby(rows, key=lambda row: row[0])]


def test_rows_are_numbered_within_each_group(spark):
    rows = make_skewed_events()
    numbered_df = ranking.add_row_number(
        make_shuffled_df(spark, rows), ["key"], ["second", "event_id"]
    )
    expected = [
        (*row, n) for group in group_by_key(rows) for n, row in enumerate(group, 1)
    ]
    assert_same_rows(numbered_df.collect(), expected)


def test_global_row_number_avoids_single_partition(spark):
    numbered_df = ranking.add_row_number(spark.range(5000), [], [F.desc("id")])
    assert numbered_df.where("sort_no <> 5000 - id").isEmpty()
    partition_sizes = (
        numbered_df.groupBy(F.spark_partition_id()).agg(F.count("sort_no")).collect()
    )
    assert max(size for _, size in partition_sizes) < 2500


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = ranking.add_row_number(spark.range(5000), [], [F.xxhash64("id")])
    before = numbered_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df.collect(), before)


def test_tied_rows_share_dense_rank(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", 5), ("b", 9)], "key string, x int"
    )
    ranked_rows = ranking.add_dense_rank(df, ["key"], ["x"]).collect()
    assert_same_rows(
        ranked_rows, [("a", None, 1), ("a", None, 1), ("a", 5, 2), ("b", 9, 1)]
    )


def test_median_is_exact(spark):
    rows = make_skewed_events() + [
        ("even", 1, 0, 0),
        ("even", 4, 0, 0),
        ("one", 7, 0, 0),
    ]
    medians_df = ranking.compute_exact_median(
        make_shuffled_df(spark, rows + [("none", None, 0, 0)]), ["key"], "second", "m"
    )
    expected = [
        (g[0][0], float(statistics.median(row[1] for row in g)))
        for g in group_by_key(rows)
    ]
    assert_same_rows(medians_df.collect(), expected)


def test_top_k_breaks_ties_by_name(spark):
    df = spark.createDataFrame(
        [("c", 5), ("a", 1), ("b", 5), ("d", 9)], "name string, x int"
    )
    assert ranking.top_k(df, "x", ["name"], 2).collect() == [(1, "d", 9), (2, "b", 5)]


def test_trace_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 131)]
    cycle = [(200, 201), (201, 202), (202, 200), (203, 200)]
    edges_df = spark.createDataFrame(chain + cycle, "node int, parent int")
    actual = graph.trace_roots(edges_df).select("node", "root", "depth").collect()
    assert_same_rows(
        actual, [(n, 0, n) for n, _ in chain] + [(n, None, None) for n, _ in cycle]
    )


PATH_COLUMNS = ["source", "target", "weight", "paths", "min_depth", "max_depth"]


@pytest.mark.parametrize("seed", [1, 2])
def test_path_sums_match_simple_path_enumeration(spark, seed):
    rng = random.Random(seed)
    weights = {(rng.randrange(9), rng.randrange(12)): rng.random() for _ in range(30)}
    sources = {source for source, _ in weights}
    paths_by_endpoints = defaultdict(list)

    def enumerate_paths(path, weight):
        if path[-1] not in sources:
            paths_by_endpoints[path[0], path[-1]].append((weight, len(path) - 1))
        for (source, target), edge_weight in weights.items():
            if source == path[-1] and target not in path:
                enumerate_paths([*path, target], weight * edge_weight)

    for start in sources:
        enumerate_paths([start], 1.0)
    expected = []
    for endpoints, paths in paths_by_endpoints.items():
        path_weights, depths = zip(*paths)
        expected.append(
            (*endpoints, sum(path_weights), len(paths), min(depths), max(depths))
        )
    rows = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges_df = spark.createDataFrame(rows, "source int, target int, weight double")
    assert_same_rows(
        graph.sum_paths_to_leaves(edges_df).select(PATH_COLUMNS).collect(), expected
    )


def test_materialized_rows_scale_linearly_with_chain_length(
    spark, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    row_counts, original_store = [], workspace.store

    def store_and_count(df, purpose):
        stored_df = original_store(df, purpose)
        row_counts.append(stored_df.count())
        return stored_df

    monkeypatch.setattr(workspace, "store", store_and_count)
    monkeypatch.setattr(graph, "store", store_and_count)
    chain_df = spark.range(1500).selectExpr(
        "id AS source", "id + 1 AS target", "1D AS weight"
    )
    rows = (
        graph.sum_paths_to_leaves(chain_df)
        .select("source", "target", "max_depth")
        .collect()
    )
    assert_same_rows(rows, [(node, 1500, 1500 - node) for node in range(1500)])
    assert max(row_counts) <= 1500 and sum(row_counts) < 25 * 1500


def test_label_cycles_excludes_path_connecting_cycles(spark):
    edges = [
        (1, 2),
        (2, 3),
        (3, 1),
        (3, 4),
        (4, 5),
        (5, 6),
        (6, 7),
        (7, 6),
        (7, 8),
        (9, 9),
    ]
    labels_df = graph.label_cycles(
        spark.createDataFrame(edges, "source int, target int")
    )
    cycles = (
        labels_df.groupBy("loop").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in cycles) == [[1, 2, 3], [6, 7]]


def test_exponentially_many_paths_are_summed_without_enumeration(spark):
    layered_edges = [
        (node, node // 2 * 2 + offset, 0.5) for node in range(80) for offset in (2, 3)
    ]
    edges_df = spark.createDataFrame(
        layered_edges, "source int, target int, weight double"
    )
    root_rows = (
        graph.sum_paths_to_leaves(edges_df)
        .where("source = 0")
        .select(PATH_COLUMNS)
        .collect()
    )
    assert_same_rows(root_rows, [(0, leaf, 0.5, 2**39, 40, 40) for leaf in (80, 81)])


@pytest.mark.parametrize(
    "lookup",
    [
        lambda df: aggregates.per_key(df, ["key"], size="count(*)"),
        lambda df: ranking.first_per_key(df, ["key"], ["id"]).selectExpr(
            "key", "id AS size"
        ),
    ],
    ids=["per_key", "first_per_key"],
)
def test_lookup_join_splits_skewed_partition(spark, settings, capsys, lookup):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 60000, numPartitions=8).selectExpr(
        "IF(id % 10 > 0, -1, id) AS key", "id"
    )
    joined_df = df.join(lookup(df), "key")
    assert len(joined_df.collect()) == 60000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_wildcard_and_fallback_joins(spark):
    df = spark.createDataFrame(
        [("A", "1"), ("A", "2"), ("B", "1"), ("B", "2")], "k string, c string"
    )
    lookup = [("A", "", "any"), ("A", "1", "own"), ("B", "1", "own")]
    lookup = spark.createDataFrame(lookup, "k string, c string, via string")
    matched_df = joins.wildcard_semi_join(df, lookup, ["k"], "c").select("k", "c")
    assert_same_rows(matched_df.collect(), [("A", "1"), ("A", "2"), ("B", "1")])
    joined_df = joins.fallback_join(df, lookup, ["k"], "c").select("k", "c", "via")
    assert_same_rows(
        joined_df.collect(), [("A", "1", "own"), ("A", "2", "any"), ("B", "1", "own")]
    )


def test_band_label_uses_first_match_and_is_null_in_gaps(spark):
    bands = [
        joins.Band("low", 0, 10),
        joins.Band("mid", 10, 19),
        joins.Band("high", 20),
    ]
    df = spark.createDataFrame([(-1.0,), (10.0,), (19.5,), (1e9,)], "x double")
    labels = [row[0] for row in df.select(joins.get_band_label("x", bands)).collect()]
    assert labels == [None, "low", None, "high"]


def test_dynamic_pivot_categories_are_case_sensitive(spark):
    cells = [(1, "b.x", 2), (1, "B.X", 3), (2, "z", 4), (2, "z", 1)]
    cells = spark.createDataFrame(cells, "week int, item string, value int")
    pivoted_df = reshape.pivot_open_categories(
        cells, "week", "item", "value", first=["z"]
    )
    assert [row.cells for row in pivoted_df.orderBy("place").collect()] == [
        ["week", "z", "B.X", "b.x"],
        ["1", None, "3", "2"],
        ["2", "5", None, None],
    ]


def test_pivot_exceeding_sheet_column_limit_is_written_in_blocks(spark, tmp_path):
    item_expr = """format_string('"%05d",\n', id) AS item"""
    df = spark.range(17_000).selectExpr("id % 2 AS week", item_expr, "id AS value")
    pivoted_df = reshape.pivot_open_categories(df, *df.columns)
    exports.write_sheets(pivoted_df, str(tmp_path), "wide")
    actual = []
    for block in range(1, 18):
        (part_path,) = tmp_path.glob(f"wide/block={block}/part-*")
        with part_path.open(newline="") as csv_file:
            for row in csv.DictReader(csv_file):
                week = row.pop("week")
                actual += [(week, name, value) for name, value in row.items() if value]
    assert_same_rows(
        actual, [(str(n % 2), f'"{n:05d}",\n', str(n)) for n in range(17_000)]
    )


def test_conform_to_schema_adds_optional_and_reports_missing_required_columns(spark):
    conformed_df = columns.conform_to_schema(
        spark.range(1), "note string, id string", optional=["note"]
    )
    assert conformed_df.collect() == [(None, "0")]
    with pytest.raises(
        columns.MissingColumnsError, match="the list lacks required columns: a, b"
    ):
        columns.conform_to_schema(
            spark.range(1), "id int, a int, b int", source="the list"
        )
