import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.whitening import (
    BlockConfig,
    fit_whitening,
    identity_error,
    index_vectors,
    whiten,
)
from tests.comparison import connect

SCHEMA = "vec_id long, embedding array<double>"


def reference_whitening(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the whitened points and explained variance ratios, using SVD instead of a covariance matrix."""
    left_vectors, singular_values, _ = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return (
        left_vectors[:, :k] * len(points) ** 0.5,
        (singular_values**2 / np.sum(singular_values**2))[:k],
    )


def assert_equal_up_to_signs(actual: np.ndarray, expected: np.ndarray) -> None:
    signs = np.sign((actual * expected).sum(axis=0))
    np.testing.assert_allclose(actual, expected * signs, atol=1e-6)


def collect_whitened_matrix(vectors) -> np.ndarray:
    return np.array([row.whitened for row in vectors.rows.orderBy("vec_id").collect()])


def test_blockwise_whitening_matches_reference_with_large_mean(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(403, 6)) @ rng.normal(size=(6, 6)) + 1e8
    points[:150] = points[0]
    df = spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    vectors = index_vectors(
        df, blocking=BlockConfig(60, file_blocks=4, panel_blocks=25)
    )
    assert sorted(row[0] for row in vectors.rows.select(vectors.index).collect()) == [
        *range(403)
    ]
    model = fit_whitening(vectors, 4)
    whitened, (expected, variance_ratios) = whiten(vectors, model), reference_whitening(
        points, 4
    )
    assert_equal_up_to_signs(collect_whitened_matrix(whitened), expected)
    assert model.explained == pytest.approx(variance_ratios)
    assert identity_error(whitened) < 1e-9


def test_drops_invalid_vectors_and_preserves_extra_columns(spark):
    valid_rows = [(1, [0.0, 5.0]), (1, [0.0, 5.0]), (2, [2.0, 5.0]), (None, [2.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = spark.createDataFrame([*valid_rows, *enumerate(invalid_vectors, 10)], SCHEMA)
    conflicting_columns = ["_index", "_part", "index", "vector", "n", "whitened"]
    vectors = index_vectors(
        df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine")))
    )
    model = fit_whitening(vectors, 2)
    whitened = whiten(vectors, model)
    assert model.explained == [1.0]
    assert collect_whitened_matrix(whitened).tolist() == [[1.0], [-1.0], [-1.0], [1.0]]
    assert whitened.rows.select(conflicting_columns[:-1]).distinct().collect() == [
        ("mine",) * 5
    ]


def test_dimension_inference_breaks_ties_with_longer_length(spark):
    rows = [[1.0], [2.0], [1.0, 2.0], [3.0, 5.0], [1.0, 2.0, 3.0], [None, 1.0]]
    vectors = index_vectors(spark.createDataFrame(list(enumerate(rows)), SCHEMA))
    assert (vectors.n, vectors.dimensions, vectors.sums) == (2, 2, [4.0, 7.0])


def test_identity_error_detects_unwhitened_vectors(spark):
    points = np.random.default_rng(1).normal(size=(90, 3)) * [1, 2, 3] + 1e7
    vectors = index_vectors(
        spark.createDataFrame(list(enumerate(points.tolist())), SCHEMA)
    )
    expected = np.abs(np.cov(points.T, bias=True) - np.eye(3)).max()
    assert identity_error(vectors) == pytest.approx(expected)


@pytest.mark.parametrize("count", [0, 1, 7])
def test_zero_variance_returns_no_components(spark, tmp_path, count):
    df = spark.createDataFrame([(n, [0.1, 0.7]) for n in range(count)], SCHEMA)
    vectors = index_vectors(df)
    whitened = whiten(vectors, fit_whitening(vectors, 2))
    assert [row.whitened for row in whitened.rows.collect()] == [[]] * count
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []


def test_whitened_embeddings_query_matches_reference(spark, sample_dir):
    cursor = connect(sample_dir).execute(
        "SELECT embedding FROM embeddings ORDER BY vec_id"
    )
    quantized = (
        np.floor(64 * np.array([row[0] for row in cursor.fetchall()])).astype(int)
        + 10**6
    )
    n, (expected, variance_ratios) = len(quantized), reference_whitening(quantized, 32)
    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    columns = {
        name: actual[name].to_numpy().reshape(n, 32) for name in actual.column_names
    }
    assert_equal_up_to_signs(columns["whitened"], expected)
    assert (columns["component"] == np.arange(1, 33)).all() and (
        columns["n"] == n
    ).all()
    assert (
        columns["deviation"].T
        == np.square(n * quantized - quantized.sum(axis=0)).sum(axis=1)
    ).all()
    assert (
        np.allclose(columns["explained"], variance_ratios)
        and columns["identity_error"].max() < 1e-9
    )
