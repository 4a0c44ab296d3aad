import numpy as np
import pytest

from millrace.llm import collision_index
from millrace.llm.collision_index import CollisionIndex, LSHConfig, Tier, QueryWindows
from millrace.llm.cones import Cones
from millrace.llm.neighbours import (
    ShardingConfig,
    VectorIndex,
    build_index,
    nearest_neighbours,
)

SCHEMA = "vec_id long, embedding array<double>"
DISTRIBUTIONS = ["even", "clusters", "uneven lengths", "mostly copies", "one long"]


def generate_points(distribution: str, n_points: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(n_points, 32))
    if distribution == "clusters":
        return rng.normal(size=(30, 32))[rng.integers(30, size=n_points)] + 0.1 * points
    if distribution == "uneven lengths":
        return points * rng.lognormal(0, 1, (n_points, 1))
    if distribution == "mostly copies":
        points[: 2 * n_points // 3] = points[0]
    if distribution == "one long":
        points[7] *= 100
    return points


def brute_force_top_k(points: np.ndarray, query_id: int, k: int) -> list[int]:
    ranked_ids = np.argsort(-(points * points[query_id]).sum(axis=1), kind="stable")
    return ranked_ids[ranked_ids != query_id][:k].tolist()


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_recall_against_brute_force(shape):
    points = generate_points(shape)
    query_ids = np.arange(0, len(points), 30)
    index = CollisionIndex(np.arange(len(points)), points, LSHConfig())
    results = index.search(query_ids, points[query_ids], 20)
    hits = [
        len(set(ids) & set(brute_force_top_k(points, q, 20)))
        for q, (ids, _) in zip(query_ids, results)
    ]
    assert sum(hits) >= 0.95 * 20 * len(query_ids)


@pytest.mark.parametrize("shape", DISTRIBUTIONS)
def test_scores_do_not_exceed_cone_upper_bound(shape):
    points = generate_points(shape, 500)
    queries = np.vstack([generate_points("even", 100), generate_points(shape, 500)])
    bounds = Cones.around(points, 8).bounds(queries)
    assert (bounds.max(axis=1) >= (queries @ points.T).max(axis=1)).all()


def test_widening_scans_each_entry_once_and_matches_new_window_counts(monkeypatch):
    points = generate_points("clusters", 1024)
    directions = LSHConfig().directions(32)
    tier = Tier.of(points, 0, directions)
    centers = directions[:, :-1] @ points[0] / np.linalg.norm(points[0])
    expected = {
        half_width: QueryWindows(tier, centers, half_width).counts
        for half_width in (0.2, 0.7, 2.5)
    }
    scan_counts, collisions = [], Tier.collisions
    monkeypatch.setattr(
        Tier,
        "collisions",
        lambda *args: scan_counts.append(collisions(*args)) or +scan_counts[-1],
    )
    windows = QueryWindows(tier, centers, 0.01)
    for half_width, counts in expected.items():
        windows.widen(half_width)
        assert (windows.counts == counts).all() and np.sum(scan_counts) == counts.sum()


@pytest.mark.parametrize("projections", [5, 192, 300])
@pytest.mark.parametrize("size", [1, 63, 64, 255, 256, 1000])
def test_bitset_and_page_collision_counts_match_brute_force(
    size, projections, monkeypatch
):
    tier = Tier.of(
        generate_points("even", size), 0, LSHConfig(projections).directions(32)
    )
    n_pages = tier.fences.shape[1]
    pages_by_projection = np.split(tier.pages, projections)
    random_ranges = np.sort(
        np.random.default_rng(2).integers(n_pages + 1, size=(2, projections)), axis=0
    )
    for low, high in (random_ranges, np.repeat([[0], [n_pages]], projections, axis=1)):
        pages_in_range = (
            pages[start:end]
            for pages, start, end in zip(pages_by_projection, low, high)
        )
        expected = sum(np.isin(np.arange(size), entries) for entries in pages_in_range)
        for page_threshold in (-1, 1):
            monkeypatch.setattr(collision_index, "_FEW_PAGES", page_threshold)
            assert tier.collisions((low, high)).tolist() == expected.tolist()


@pytest.mark.parametrize("scale", [1e-100, 1, 1e100])
def test_ranks_scores_in_double_precision(scale):
    points = scale * (
        generate_points("even", 1)[0] + 1e-9 * generate_points("even", 500)
    )
    ((ids, _),) = CollisionIndex(np.arange(500), points, LSHConfig()).search(
        [0], points[:1], 20
    )
    assert ids.tolist() == brute_force_top_k(points, 0, 20)


@pytest.mark.parametrize("outlier", [1, 10])
def test_verifies_few_candidates_on_clustered_data(outlier):
    candidate_counts = []

    class CountingIndex(CollisionIndex):
        def _verify(self, query, candidates, *args):
            candidate_counts.append(len(candidates))
            return super()._verify(query, candidates, *args)

    points = generate_points("clusters")
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    points[-1] *= outlier
    CountingIndex(np.arange(len(points)), points, LSHConfig()).search(
        np.arange(50), points[:50], 20
    )
    assert sum(candidate_counts) < 0.05 * 50 * len(points)


def test_shard_and_block_results_merge_with_correct_ranks_and_scores(spark):
    points = generate_points("even", 600)
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    queries = vectors.where("vec_id % 20 = 0")
    rows = sorted(
        nearest_neighbours(
            vectors, queries, 10, sharding=ShardingConfig(200, 16)
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (q, r) for q in range(0, 600, 20) for r in range(1, 11)
    ]
    dot_products = [points[row.query_id] @ points[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(dot_products)
    assert (
        np.mean(
            [row.vec_id in brute_force_top_k(points, row.query_id, 10) for row in rows]
        )
        >= 0.95
    )


def test_routes_queries_to_few_shards_on_clustered_data(spark, monkeypatch):
    points = generate_points("clusters")
    routed_queries = []
    route = VectorIndex.route
    monkeypatch.setattr(
        VectorIndex,
        "route",
        lambda *args: routed_queries.append(route(*args)) or routed_queries[-1],
    )
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    index = build_index(
        vectors, sharding=ShardingConfig(shard_size=200, sample_size=1000)
    )
    rows = index.search(vectors.where("vec_id % 20 = 0"), 10).collect()
    assert index.shards.count() >= 15 and routed_queries[0].count() < 2 * 150
    assert len(rows) == 1500
    assert (
        np.mean(
            [row.vec_id in brute_force_top_k(points, row.query_id, 10) for row in rows]
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    invalid_rows = [
        *enumerate(invalid_embeddings, 10),
        (None, [9.0, 9.0]),
        (20, [1.0, 1.0, 1.0]),
    ]
    vectors = spark.createDataFrame(valid_rows + invalid_rows, SCHEMA).selectExpr(
        "*", "1 AS shard", "2 AS score"
    )
    actual = nearest_neighbours(
        vectors, vectors.where("vec_id = 0 OR vec_id >= 10"), 20
    )
    assert sorted(map(tuple, actual.collect())) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(empty_df, empty_df, 5).collect() == []
