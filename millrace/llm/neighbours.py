"""Approximate nearest neighbour search by inner product over a sharded collision-counting index.

Vectors are clustered by direction into regions, and each region is sharded by descending norm. A
query first searches the first shard of its own region to establish a score threshold. It then
probes only the shards whose bounding cones could contain a score at or above that threshold. If
the vectors have no cluster structure, every shard is still probed.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.collision_index import CollisionIndex, LSHConfig, normalize_vectors
from millrace.llm.cones import Cones, fit_axes
from millrace.operators.aggregates import per_key
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.ranking import first_per_key, add_running_sum
from millrace.shipping import ship_package
from millrace.workspace import materialize, materialize_with_metrics, parallelism, store

_REGION_KEYS = ["dimensions", "region"]
_SHARD_KEYS = [*_REGION_KEYS, "part"]
_SHARD_FIELDS = "dimensions int, region int, part long"
_CONES_FIELD = (
    "cones array<struct<axis: array<double>, angle: double, longest: double>>"
)
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_VECTORS_PER_CONE, _SHARDS_PER_PAGE = 64, 256


@dataclass(frozen=True)
class ShardingConfig:
    """Sharding settings: up to ``shard_size`` vectors and about ``block_size`` queries per task.

    The axes of at most ``max_regions`` regions are fitted on ``sample_size`` hash-sampled vectors.
    They only affect shard assignment: every vector is indexed.
    """

    shard_size: int = 8192
    block_size: int = 2048
    max_regions: int = 1024
    sample_size: int = 16_384


@dataclass(frozen=True)
class VectorIndex:
    """Materialized ``shards``, a ``directory`` of their cones, and region axes per dimension."""

    shards: DataFrame
    directory: DataFrame
    axes: dict[int, np.ndarray]
    hashing: LSHConfig
    sharding: ShardingConfig

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """See :func:`nearest_neighbours`."""
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = materialize(
            _assign_regions(_filter_valid_vectors(queries), self.axes)
        )
        initial_hits = store(
            self._visit(derive(queries, part="0L", floor="double('-inf')"), k)
        )
        thresholds = per_key(
            initial_hits, ["query_id"], floor=f"IF(count(*) = {k}, min(score), NULL)"
        )
        with_thresholds = queries.join(
            thresholds.withColumnRenamed("query_id", "vec_id"), "vec_id", "left"
        )
        probes = self.route(
            derive(with_thresholds, floor="coalesce(floor, double('-inf'))")
        )
        candidates = union_by_name(initial_hits, self._visit(probes, k))
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        rank = F.row_number().over(rank_window).alias("rank")
        return candidates.select("query_id", rank, "vec_id", "score").where(
            f"rank <= {k}"
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Pair each query with the shards whose score upper bound is at least its ``floor``.

        The first shard of the query's own region is excluded.
        """

        def select_shards(page: pa.Table, query_block: pa.Table) -> pa.Table:
            query_matrix = _to_embedding_matrix(query_block)
            thresholds = query_block["floor"].to_numpy()
            probes = []
            for shard in page.to_batches(1):
                cones = shard["cones"].flatten()
                axes = cones.field("axis").flatten().to_numpy().reshape(len(cones), -1)
                cones = Cones(
                    axes, *(cones.field(name).to_numpy() for name in Cones._fields[1:])
                )
                mask = cones.bounds(query_matrix).max(axis=1) >= thresholds
                shard_cols = {
                    name: pa.repeat(shard[name][0], mask.sum()) for name in _SHARD_KEYS
                }
                query_cols = {
                    name: query_block[name].filter(mask) for name in ("vec_id", "home")
                }
                probes.append(pa.table(shard_cols | query_cols))
            return pa.concat_tables(probes)

        queries = materialize(queries.withColumnRenamed("region", "home"))
        query_pages = queries.join(
            per_key(self.directory, ["dimensions", "page"]), "dimensions"
        )
        schema = f"{_SHARD_FIELDS}, vec_id long, home int"
        routes = self._in_blocks(
            self.directory, query_pages, ["dimensions", "page"], select_shards, schema
        )
        routes = store(
            routes.where("region <> home OR part > 0").drop("home"), "visits"
        )
        return routes.join(queries.select("vec_id", "embedding", "floor"), "vec_id")

    def _visit(self, probes: DataFrame, k: int) -> DataFrame:
        lsh_config = self.hashing

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard):
                return _RESULT_SCHEMA.empty_table()
            index = CollisionIndex.from_bytes(shard["content"][0].as_py(), lsh_config)
            query_ids = query_block["vec_id"].to_numpy()
            thresholds = query_block["floor"].to_numpy()
            ids, scores = zip(
                *index.search(
                    query_ids, _to_embedding_matrix(query_block), k, thresholds
                )
            )
            hit_query_ids = np.repeat(query_ids, [len(hits) for hits in ids])
            return pa.table(
                [hit_query_ids, np.concatenate(ids), np.concatenate(scores)],
                schema=_RESULT_SCHEMA,
            )

        schema = "query_id long, vec_id long, score double"
        return self._in_blocks(self.shards, probes, _SHARD_KEYS, search_shard, schema)

    def _in_blocks(
        self,
        index_rows: DataFrame,
        queries: DataFrame,
        keys: list[str],
        cogroup_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each key's index rows with each block of its queries and apply ``cogroup_fn``."""
        block_counts = per_key(
            queries, keys, blocks=f"ceil(count(*) / {self.sharding.block_size})"
        )
        salted_queries = derive(
            queries.join(block_counts, keys), block="pmod(xxhash64(vec_id), blocks)"
        )
        blocks, metrics = materialize_with_metrics(
            per_key(salted_queries, [*keys, "block"]), n="count(*)"
        )
        # Spark would size partitions by bytes, which is a poor estimate of search cost.
        n_partitions = max(
            min(2 * metrics["n"], 64 * parallelism(queries.sparkSession)), 1
        )
        left, right = (
            side.toDF(*side.columns)
            .repartition(n_partitions, *blocks.columns)
            .groupBy(*blocks.columns)
            for side in (index_rows.join(blocks, keys), salted_queries)
        )
        return left.cogroup(right).applyInArrow(cogroup_fn, schema)


def build_index(
    vectors: DataFrame,
    lsh_config: LSHConfig = LSHConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> VectorIndex:
    """Build a reusable index over all valid vectors."""

    def build_shard(rows: pa.Table) -> pa.Table:
        matrix = _to_embedding_matrix(rows)
        index_bytes = CollisionIndex(
            rows["vec_id"].to_numpy(), matrix, lsh_config
        ).to_bytes()
        cones = Cones.around(matrix, math.ceil(len(rows) / _VECTORS_PER_CONE))
        cone_records = [dict(zip(Cones._fields, cone)) for cone in zip(*cones)]
        shard_cols = {name: rows[name][:1] for name in _SHARD_KEYS}
        return pa.table(
            {
                **shard_cols,
                "content": [index_bytes],
                "cones": pa.array([cone_records], cone_list_type),
            }
        )

    cone_fields = {
        "axis": pa.list_(pa.float64()),
        "angle": pa.float64(),
        "longest": pa.float64(),
    }
    cone_list_type = pa.list_(pa.struct(cone_fields))
    ship_package(vectors.sparkSession)
    vectors, metrics = materialize_with_metrics(
        _filter_valid_vectors(vectors), n="count(*)"
    )
    n_shards = max(math.ceil(metrics["n"] / sharding.shard_size), 1)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(sharding.sample_size).toArrow()
    axes = {
        dimensions: fit_axes(
            _to_embedding_matrix(rows), min(n_shards, sharding.max_regions)
        )
        for dimensions, rows in _group_by_dimensions(sample)
    }
    sharded_vectors = _shard_regions(
        materialize(_assign_regions(vectors, axes)), sharding.shard_size
    )
    schema = f"{_SHARD_FIELDS}, content binary, {_CONES_FIELD}"
    grouped = sharded_vectors.repartition(2 * n_shards, *_SHARD_KEYS).groupBy(
        *_SHARD_KEYS
    )
    shards = materialize(grouped.applyInArrow(build_shard, schema))
    page_expr = (
        f"pmod(xxhash64(region, part), {math.ceil(n_shards / _SHARDS_PER_PAGE)})"
    )
    directory = store(
        project(shards, *_SHARD_KEYS, "cones", page=page_expr), "directory"
    )
    # Avoid a broadcast: a checkpoint has no size statistics of its own, and even a few shard rows
    # take up many megabytes.
    return VectorIndex(
        shards.drop("cones").hint("merge"), directory, axes, lsh_config, sharding
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    lsh_config: LSHConfig = LSHConfig(),
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. The score is the exact inner product
    in double precision, and ties go to the smaller id. A query never matches its own id or a vector
    of a different dimension. If there are at most ``k`` other vectors, all are returned.

    A row is dropped if its id or vector is null, or the vector is zero or has a null or non-finite
    component. Rows are deduplicated by id, keeping the vector that sorts first. If either input is
    empty, so is the result.
    """
    return build_index(vectors, lsh_config, sharding).search(queries, k)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = project(
        vectors, "embedding", vec_id="bigint(vec_id)", dimensions="size(embedding)"
    )
    valid = typed.where("""vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('Infinity'))""")
    return first_per_key(valid, ["vec_id"], ["embedding"])


def _assign_regions(vectors: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Add the index of the nearest axis as ``region``, or 0 if the dimension has no fitted axes."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions, rows in _group_by_dimensions(batch):
                region_axes = axes.get(dimensions, np.ones((1, dimensions)))
                nearest = (
                    normalize_vectors(_to_embedding_matrix(rows)) @ region_axes.T
                ).argmax(axis=1)
                yield rows.append_column("region", pa.array(nearest, pa.int32()))

    return vectors.mapInArrow(
        assign_batches, derive(vectors, region="dimensions").schema
    )


def _shard_regions(vectors: DataFrame, shard_size: int) -> DataFrame:
    """Split each region into balanced shards, even if it contains many duplicate vectors."""
    order = [
        F.desc(F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)),
        "vec_id",
    ]
    ranked = add_running_sum(vectors, _REGION_KEYS, order, "1L", "n")
    sharded = derive(ranked, part=f"(n - 1) * ceil(n_total / {shard_size}) DIV n_total")
    return sharded.select(*_SHARD_KEYS, "vec_id", "embedding")


def _group_by_dimensions(rows: pa.Table | pa.RecordBatch):
    for dimensions in rows["dimensions"].unique().to_pylist():
        yield dimensions, rows.filter(pc.equal(rows["dimensions"], dimensions))


def _to_embedding_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
