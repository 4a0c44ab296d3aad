"""PCA whitening of embeddings using MLlib block matrices.

The centred vectors form the rows of a tall block matrix X. The scatter matrix X^T X has one row per
dimension and is eigendecomposed on the driver. Multiplying X by the whitening matrix then gives
vectors whose components are uncorrelated and have unit variance.
"""

from collections.abc import Iterator
from copy import copy
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.expressions import Expression, quoted
from millrace.llm import block_matrices
from millrace.llm.batches import Columns, map_batches
from millrace.llm.block_matrices import BlockConfig
from millrace.llm.identity import temp_column_name
from millrace.operators.aggregates import summarize
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import add_running_sum
from millrace.workspace import store, store_with_metrics

# Number of ids that ``monotonically_increasing_id`` reserves for each partition.
_IDS_PER_PARTITION = 1 << 33


@dataclass
class IndexedVectors:
    """``n`` stored ``rows`` with contiguous, zero-based ids in the column named by ``index``.

    ``vectors`` is a narrow DataFrame containing only each row's ``index`` and ``vector``.
    """

    rows: DataFrame
    index: str
    vectors: DataFrame
    n: int
    dimensions: int
    blocking: BlockConfig

    @cached_property
    def sums(self) -> list[int | float]:
        """The per-dimension sums, which are exact for integer vectors."""
        entries = self.vectors.selectExpr("posexplode(vector) AS (dimension, entry)")
        totals = summarize(entries, ["dimension"], total="sum(entry)")
        return [total for _, total in sorted(totals.collect())]

    @property
    def mean(self) -> list[float]:
        """The mean vector."""
        return [total / self.n for total in self.sums]

    def covariance(self) -> np.ndarray:
        """Compute the population covariance, centring first to avoid catastrophic cancellation."""
        scatter_matrices = (
            block_matrices.compute_gram_matrix(panel)
            for panel in self._centred.values()
        )
        return sum(
            scatter_matrices, np.zeros((self.dimensions, self.dimensions))
        ) / max(self.n, 1)

    def with_columns(self, **columns: Expression) -> "IndexedVectors":
        """Return a copy with columns added to ``rows``.

        Columns derived from the vectors can then be shuffled instead of the vectors themselves.
        """
        extended = copy(self)
        extended.rows = derive(self.rows, **columns)
        return extended

    def around(self, centre: list[float]) -> dict[int, BlockMatrix]:
        """Return the vectors minus ``centre`` as block matrices, keyed by first row index."""
        return self._centred if centre == self.mean else self._panels(centre)

    @cached_property
    def _centred(self) -> dict[int, BlockMatrix]:
        return self._panels(self.mean) if self.dimensions else {}

    def _panels(self, centre: list[float]) -> dict[int, BlockMatrix]:
        return block_matrices.build_centred_panels(
            self.vectors, self.n, centre, self.blocking
        )


class WhiteningModel(NamedTuple):
    """A fitted PCA whitening transform.

    The columns of ``components`` are unit eigenvectors in descending eigenvalue order.
    ``total_variance`` is the trace of the covariance matrix.
    """

    mean: list[float]
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float

    @property
    def matrix(self) -> np.ndarray:
        """The whitening matrix applied to centred rows."""
        return self.components / np.sqrt(self.eigenvalues)

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [value / self.total_variance for value in self.eigenvalues.tolist()]


def index_vectors(
    df: DataFrame, column: str = "embedding", blocking: BlockConfig = BlockConfig()
) -> IndexedVectors:
    """Index and store the rows that have a valid vector, preserving all columns.

    A row is dropped if its vector is null or empty, has a null or non-finite entry, or is not of
    the most common length (ties go to the longer). Duplicate rows are kept, other columns may be
    null or have any name, and empty input yields zero rows and zero dimensions.
    """
    vector_col = quoted(column)
    index_col = temp_column_name(df, "_index")
    length_expr = f"size({vector_col})"

    def store_with_ids(rows: DataFrame) -> tuple[DataFrame, dict]:
        rows = rows.withColumn(index_col, F.monotonically_increasing_id())
        return store_with_metrics(
            rows, n="count(*)", least=f"min({length_expr})", most=f"max({length_expr})"
        )

    # Use a single predicate (null for empty vectors), as Spark recomputes a derived vector for each.
    is_finite_expr = "ok IS NOT FALSE AND (abs(double(x)) < double('Infinity')) IS TRUE"
    stored, metrics = store_with_ids(
        df.where(f"aggregate({vector_col}, boolean(NULL), (ok, x) -> {is_finite_expr})")
    )
    if metrics["least"] != metrics["most"]:
        modal_length = stored.select(
            -F.mode(-F.expr(length_expr), deterministic=True)
        ).first()[0]
        stored, metrics = store_with_ids(
            stored.where(f"{length_expr} = {modal_length}")
        )
    rows = _make_ids_contiguous(stored, index_col)
    vectors = project(rows, index=index_col, vector=vector_col)
    return IndexedVectors(
        rows, index_col, vectors, metrics["n"], metrics["most"] or 0, blocking
    )


def fit_whitening(vectors: IndexedVectors, n_components: int) -> WhiteningModel:
    """Fit a whitening model on all vectors, keeping the top principal components.

    Each component's sign is chosen so that its largest-magnitude entry is positive. Zero-variance
    directions cannot be scaled to unit variance and are dropped, so the model may have fewer than
    ``n_components``, and has none if the input is empty or all rows are identical. The choice of
    eigenvectors for tied eigenvalues is arbitrary.
    """
    if n_components < 1:
        raise ValueError("n_components must be at least 1")
    covariance = vectors.covariance()
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    epsilon = np.finfo(float).eps
    mean = np.array(vectors.mean)
    tolerance = (
        vectors.dimensions
        * epsilon
        * (eigenvalues.max(initial=0) + epsilon * (mean @ mean))
    )
    top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:n_components]
    signs = [np.sign(max(eigenvectors[:, i], key=abs)) for i in top_indices]
    trace = float(np.trace(covariance))
    return WhiteningModel(
        vectors.mean,
        eigenvectors[:, top_indices] * signs,
        eigenvalues[top_indices],
        trace,
    )


def whiten(
    vectors: IndexedVectors, model: WhiteningModel, output_col: str = "whitened"
) -> IndexedVectors:
    """Add or replace ``output_col`` with whitened vectors, empty if the model has no components."""
    spark, (input_dim, output_dim) = vectors.rows.sparkSession, model.components.shape
    if vectors.n and vectors.dimensions != input_dim:
        raise ValueError(
            f"the model is for {input_dim} dimensions, not for {vectors.dimensions}"
        )
    if vectors.n and output_dim:
        matrix = block_matrices.to_single_block_matrix(spark, model.matrix)
        products = [
            block_matrices.store_product(panel, matrix, row_offset)
            for row_offset, panel in vectors.around(model.mean).items()
        ]
    else:
        products = [project(vectors.vectors, "index", vector="array()::array<double>")]
        output_dim = 0
    whitened = union_by_name(*products)
    rows = vectors.rows.drop(output_col).join(
        whitened.toDF(vectors.index, output_col), vectors.index
    )
    return replace(vectors, rows=rows, vectors=whitened, dimensions=output_dim)


def identity_error(whitened: IndexedVectors) -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix.

    Returns 0 if there are no dimensions. Each task computes the scatter matrix of its own rows, so
    no vectors are shuffled and the check is independent of the block products it validates.
    """
    dimensions = whitened.dimensions
    if not dimensions:
        return 0.0
    mean = np.array(whitened.mean)

    def compute_partial_scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        scatter = np.zeros((dimensions, dimensions))
        for batch in batches:
            centred = (
                batch["vector"].flatten().to_numpy().reshape(-1, dimensions) - mean
            )
            scatter += centred.T @ centred
        yield np.arange(scatter.size), scatter.ravel()

    partial_sums = map_batches(
        whitened.vectors.select("vector"),
        compute_partial_scatter,
        "entry int, part double",
    )
    entries = sorted(summarize(partial_sums, ["entry"], total="sum(part)").collect())
    covariance = (
        np.reshape([total for _, total in entries], (dimensions, dimensions))
        / whitened.n
    )
    return float(np.abs(covariance - np.eye(dimensions)).max())


def _make_ids_contiguous(df: DataFrame, index_col: str) -> DataFrame:
    """Shift each partition's ids to start where the previous partition's ids end."""
    partition_col = temp_column_name(df, "_part")
    shift_col = temp_column_name(df, "_shift")
    df = df.withColumn(partition_col, F.expr(f"{index_col} DIV {_IDS_PER_PARTITION}"))
    partition_ends = add_running_sum(
        summarize(df, [partition_col], n="count(*)"), [], [partition_col], "n", "end"
    )
    shifts = store(
        project(
            partition_ends,
            partition_col,
            **{shift_col: f"{partition_col} * {_IDS_PER_PARTITION} - (end - n)"},
        )
    )
    return (
        df.join(shifts, partition_col)
        .withColumn(index_col, F.col(index_col) - F.col(shift_col))
        .drop(partition_col, shift_col)
    )
