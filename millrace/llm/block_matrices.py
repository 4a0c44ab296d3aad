"""Convert between DataFrames of indexed vectors and tall MLlib block matrices one block wide.

MLlib's built-in conversions box every value, and also pickle it in Python. To avoid that cost,
blocks are passed to and from MLlib as DataFrames with a ``MatrixUDT`` column.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.llm.batches import Columns, map_groups
from millrace.operators.columns import derive, project
from millrace.workspace import new_run_folder, store

_BLOCK_SCHEMA = StructType().add("block", "long").add("matrix", MatrixUDT())

# MLlib's struct representation of a dense matrix with ``entries`` in row-major order.
_DENSE_MATRIX_SQL = """struct(
    1Y AS type, int(size(entries) / width) AS numRows, width AS numCols,
    NULL::array<int> AS colPtrs, NULL::array<int> AS rowIndices, entries AS values,
    true AS isTransposed)"""


@dataclass(frozen=True)
class BlockConfig:
    """Matrix partition sizes: entries per block, blocks per file and blocks per panel.

    MLlib plans a multiplication from a list of all blocks, so taller matrices are multiplied one
    panel at a time. These sizes affect results only through floating-point rounding.
    """

    block_entries: int = 1 << 18
    file_blocks: int = 8
    panel_blocks: int = 1 << 16


def build_centred_panels(
    vectors: DataFrame, n_vectors: int, centre: list[float], config: BlockConfig
) -> dict[int, BlockMatrix]:
    """Build the matrix whose row ``index`` is ``vector - centre``, as panels keyed by start row."""
    width = len(centre)
    height = max(config.block_entries // width, 1)
    blocks = _store_blocks(vectors, np.array(centre), height, config.file_blocks)
    panels = {}
    for start_row in range(0, n_vectors, height * config.panel_blocks):
        n_rows = min(height * config.panel_blocks, n_vectors - start_row)
        panel_df = blocks.where(
            F.col("block").between(
                start_row // height, (start_row + n_rows - 1) // height
            )
        )
        indexed_df = project(
            panel_df,
            place=f"struct(block - {start_row // height}, 0L)",
            matrix="matrix",
        )
        panels[start_row] = _to_block_matrix(indexed_df, height, width, n_rows)
    return panels


def to_single_block_matrix(spark: SparkSession, values: np.ndarray) -> BlockMatrix:
    """Convert a small NumPy matrix to a single-block BlockMatrix."""
    height, width = values.shape
    block = (0, 0), DenseMatrix(height, width, values.ravel(order="F"))
    return BlockMatrix(
        spark.sparkContext.parallelize([block], 1), height, width, height, width
    )


def compute_gram_matrix(matrix: BlockMatrix) -> np.ndarray:
    """Compute the Gram matrix ``A.T @ A`` of a tall matrix.

    The product is a single block, so a plain ``multiply`` would shuffle all input to one task.
    MLlib can split the inner dimension across tasks, but only its JVM API exposes that argument.
    """
    left = matrix.transpose()._java_matrix_wrapper
    right = matrix._java_matrix_wrapper._java_model
    java_product = left.call("multiply", right, right.blocks().getNumPartitions())
    product = BlockMatrix(java_product, matrix.colsPerBlock, matrix.colsPerBlock)
    entries = product.toLocalMatrix().toArray()
    _cleanup_shuffles(product)
    return entries


def store_product(
    tall_matrix: BlockMatrix, small_matrix: BlockMatrix, start_row: int
) -> DataFrame:
    """Materialize a matrix product as ``vector`` rows, with ``index`` starting at ``start_row``."""
    product = tall_matrix.multiply(small_matrix)
    product_df = store(_blocks_to_rows(product, start_row), "product")
    _cleanup_shuffles(product)
    return product_df


def _cleanup_shuffles(product: BlockMatrix) -> None:
    """Delete the operands' shuffle files, which would otherwise remain until garbage collection."""
    product._java_matrix_wrapper._java_model.blocks().cleanShuffleDependencies(False)


def _blocks_to_rows(product: BlockMatrix, start_row: int) -> DataFrame:
    blocks = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
    blocks = project(blocks, block="_1._1", matrix=F.unwrap_udt("_2")).select(
        "block", "matrix.*"
    )
    # Product blocks are stored in column-major order.
    row_sql = "transform(sequence(0, numCols - 1), j -> values[j * numRows + i])"
    all_rows_sql = f"transform(sequence(0, numRows - 1), i -> {row_sql})"
    rows = blocks.selectExpr("block", f"posexplode({all_rows_sql})")
    return project(
        rows, index=f"{start_row} + block * {product.rowsPerBlock}L + pos", vector="col"
    )


def _store_blocks(
    vectors: DataFrame, centre: np.ndarray, height: int, blocks_per_file: int
) -> DataFrame:
    def assemble_blocks(batch: pa.RecordBatch) -> Columns:
        entries = batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
        centred = entries[np.argsort(batch["index"].to_numpy())] - centre
        block_ids, starts = np.unique(batch["block"].to_numpy(), return_index=True)
        offsets = pa.array(np.append(starts, len(batch)) * len(centre), pa.int32())
        return block_ids, pa.ListArray.from_arrays(offsets, centred.ravel())

    with_block_ids = derive(vectors, block=f"index DIV {height}")
    blocks = map_groups(
        with_block_ids, "block", assemble_blocks, "block long, entries array<double>"
    )
    dense_df = project(
        derive(blocks, width=f"{len(centre)}"), "block", matrix=_DENSE_MATRIX_SQL
    )
    path = new_run_folder(vectors.sparkSession, "blocks")
    dense_df.write.option("maxRecordsPerFile", blocks_per_file).parquet(path)
    return vectors.sparkSession.read.schema(_BLOCK_SCHEMA).parquet(path)


def _to_block_matrix(
    blocks: DataFrame, height: int, width: int, n_rows: int
) -> BlockMatrix:
    matrix = callMLlibFunc("createBlockMatrix", blocks, height, width, n_rows, width)
    return BlockMatrix(matrix, height, width)
