"""Find connected components of matching bucket members without materializing candidate pairs.

Pairs are compared in cells of bounded weight. Each cell skips pairs known to be connected and
emits fewer edges than it has members. Most buckets fit in one cell. An oversized bucket is first
split into cells that share a hub node, which connects a cluster of similar members in linear time.
Only members still outside its largest component are then compared with all others, block by block.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from millrace.llm.batches import Columns, map_groups
from millrace.llm.components import connected_components
from millrace.operators.aggregates import per_key, summarize
from millrace.operators.columns import derive, project, union_by_name
from millrace.workspace import store_with_metrics

# Takes a batch of node features and returns a function mapping row index pairs to a match mask.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]


def find_bucket_components(
    members: DataFrame, features: DataFrame, predicate: PairPredicate, cell_weight: int
) -> DataFrame:
    """Find connected components over pairs that share a bucket and satisfy ``predicate``.

    ``members`` has integer ``bucket``, ``node`` and ``weight`` columns. ``features`` has one row
    per ``node`` with the predicate's inputs. Returns ``node`` and ``root``, omitting nodes that are
    their own root. ``cell_weight`` does not affect the result.
    """
    n_cells_sql = f"least(ceil(sum(weight) / {cell_weight}), count(*))"
    bucket_stats = per_key(
        members, ["bucket"], size="count(*)", parts=n_cells_sql, hub="min(node)"
    )
    members, metrics = store_with_metrics(
        members.join(bucket_stats.where("size > 1"), "bucket"),
        heavy="count_if(parts > 1)",
    )
    roots = connected_components(
        _find_matching_edges(_assign_hub_cells(members), features, predicate)
    )
    if not metrics["heavy"]:
        return roots
    oversized_df = members.where("parts > 1").join(roots, "node", "left")
    oversized_df = project(
        oversized_df, "bucket", "node", "weight", root="coalesce(root, node)"
    )
    cells, metrics = store_with_metrics(
        _assign_block_pair_cells(oversized_df, cell_weight), rows="count(*)"
    )
    if not metrics["rows"]:
        return roots
    return connected_components(
        union_by_name(
            roots.toDF("a", "b"), _find_matching_edges(cells, features, predicate)
        )
    )


def _assign_hub_cells(members: DataFrame) -> DataFrame:
    """Hash each member to one cell of its bucket and replicate the bucket's hub to all of them."""
    block_sql = "array(pmod(xxhash64(bucket, node), parts))"
    assigned_df = derive(
        members, block=f"explode(IF(node = hub, sequence(0, parts - 1), {block_sql}))"
    )
    cell_sql = "xxhash64(bucket, block)"
    return project(
        assigned_df, "node", "block", cell=cell_sql, root="node", whole="true"
    )


def _assign_block_pair_cells(members: DataFrame, cell_weight: int) -> DataFrame:
    """Assign cells covering a bucket's pairs, except those within its largest component (``core``).

    Non-core members are hashed to the first blocks, and core members to the remaining ones.
    """
    components = summarize(members, ["bucket", "root"], weight="sum(weight)")
    unresolved_buckets = per_key(
        components,
        ["bucket"],
        core="max(struct(weight, root)).root",
        core_blocks=f"ceil(max(weight) / {cell_weight})",
        other_blocks=f"ceil((sum(weight) - max(weight)) / {cell_weight})",
    ).where("other_blocks > 0")
    assigned_df = derive(
        members.join(unresolved_buckets, "bucket"),
        draw="xxhash64(node)",
        block="IF(root = core, other_blocks + pmod(draw, core_blocks), pmod(draw, other_blocks))",
        partners="other_blocks + IF(root = core, 0, core_blocks)",
    )
    return project(
        derive(assigned_df, partner="explode(sequence(0, partners - 1))"),
        "node",
        "block",
        "root",
        cell="xxhash64(bucket, least(block, partner), greatest(block, partner))",
        whole="block = partner",
    )


def _find_matching_edges(
    cells: DataFrame, features: DataFrame, predicate: PairPredicate
) -> DataFrame:
    """Find edges by comparing all pairs in ``whole`` cells and only cross-block pairs elsewhere."""

    def find_edges(batch: pa.RecordBatch) -> Columns:
        cell_ids = batch["cell"].to_numpy()
        block_ids = batch["block"].to_numpy()
        compare_all = batch["whole"].to_numpy(zero_copy_only=False)
        is_match = predicate(batch)
        roots, root_indices = np.unique(batch["root"].to_numpy(), return_inverse=True)
        labels = np.arange(len(roots))
        cell_ends = np.searchsorted(cell_ids, cell_ids, "right")
        left = np.arange(len(batch))
        # Compare nearby rows first: if members are similar, distant pairs can then be skipped.
        for distance in count(1):
            left = left[left + distance < cell_ends[left]]
            if not len(left):
                is_merged = labels != np.arange(len(roots))
                return roots[is_merged], roots[labels[is_merged]]
            right = left + distance
            disconnected = labels[root_indices[left]] != labels[root_indices[right]]
            candidates = left[
                disconnected
                & (compare_all[left] | (block_ids[left] != block_ids[right]))
            ]
            matches = candidates[is_match(candidates, candidates + distance)]
            labels = _merge_component_labels(
                labels, root_indices[matches], root_indices[matches + distance]
            )

    return map_groups(
        cells.join(features, "node"), "cell", find_edges, "a long, b long"
    )


def _merge_component_labels(
    labels: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge each index pair's components (union-find), labelling each by its smallest index."""
    while not np.array_equal(a := labels[left], b := labels[right]):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels
