"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a join, so the edges of a high-degree node are never collected in a
single task, and the edge count never grows. Each iteration is materialized.
"""

from pyspark.sql import DataFrame

from millrace.operators.aggregates import per_key
from millrace.operators.columns import project
from millrace.workspace import store_with_metrics


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    ``pairs`` holds undirected edges between ``a`` and ``b``. Root nodes have no output row.
    """
    edges = project(pairs.where("a <> b"), node="greatest(a, b)", root="least(a, b)")
    previous_metrics = None
    while True:
        edges, metrics = store_with_metrics(
            edges.distinct(), size="count(*)", checksum="bit_xor(xxhash64(node, root))"
        )
        if metrics == previous_metrics or not metrics["size"]:
            return edges
        edges = _small_star(_large_star(edges))
        previous_metrics = metrics


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = per_key(edges, ["node"], lowest="min(root)").withColumnRenamed(
        "node", "root"
    )
    return project(
        edges.join(min_roots, "root", "left"), "node", root="coalesce(lowest, root)"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(per_key(edges, ["node"], lowest="min(root)"), "node")
    return project(joined, node="IF(root = lowest, node, root)", root="lowest")
