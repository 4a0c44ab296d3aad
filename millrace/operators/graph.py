"""Traversal of directed graphs of any depth that may contain cycles.

Each iteration doubles the distance covered or eliminates a fraction of the nodes, so the number
of iterations is logarithmic in the length of a chain. Each iteration is checkpointed, which keeps
query plans short and limits recomputation after executor loss.
"""

from pyspark.sql import DataFrame

from millrace.operators.aggregates import per_key, summarize
from millrace.operators.columns import derive, project, union_by_name
from millrace.operators.joins import flag_matches, semi_join
from millrace.workspace import materialize, store, store_with_metrics

EDGE_KEYS = ["source", "target"]

# How measures combine when merging parallel paths and when concatenating consecutive paths.
_PATH_MERGE_AGGREGATES = {
    "weight": "sum(weight)",
    "paths": "sum(paths)",
    "min_depth": "min(min_depth)",
    "max_depth": "max(max_depth)",
}
_PATH_CONCAT_EXPRESSIONS = {
    "weight": "weight * next.weight",
    "paths": "paths * next.paths",
    "min_depth": "min_depth + next.min_depth",
    "max_depth": "max_depth + next.max_depth",
}


def trace_roots(links: DataFrame) -> DataFrame:
    """Add each node's ``root`` and ``depth`` using pointer jumping.

    ``links`` has one row per ``node``, with its ``parent``. Both added columns are null for a
    node that is in a cycle or leads into one.
    """
    links = materialize(links)
    nodes = project(links, ancestor="node", climbing="true")
    state = derive(links, ancestor="parent", depth="1L").join(nodes, "ancestor", "left")
    state = materialize(state.fillna({"climbing": False}))
    root_children = state.where("NOT climbing")
    unresolved = state.where("climbing")
    # Most nodes are direct children of a root; only those with children are looked up again.
    non_leaf_root_children = materialize(
        semi_join(root_children, project(unresolved, node="parent"), ["node"])
    )
    resolved: list[DataFrame] = []
    while True:
        known_nodes = union_by_name(non_leaf_root_children, unresolved, *resolved)
        ancestors = project(
            known_nodes, next="struct(ancestor, depth, climbing)", ancestor="node"
        )
        jump_exprs = {"ancestor": "next.ancestor", "depth": "depth + next.depth"}
        state, counts = store_with_metrics(
            derive(
                unresolved.join(ancestors, "ancestor"),
                **jump_exprs,
                climbing="next.climbing",
            ).drop("next"),
            climbing="count_if(climbing)",
            arrived="count_if(NOT climbing)",
        )
        resolved.append(state.where("NOT climbing"))
        unresolved = state.where("climbing")
        # Any remaining chain to a root would have resolved at least one node in this iteration.
        if not counts["climbing"] or not counts["arrived"]:
            break
    rooted = project(
        union_by_name(root_children, *resolved),
        "node",
        "parent",
        "depth",
        root="ancestor",
    )
    return union_by_name(rooted, unresolved.select("node", "parent"))


def sum_paths_to_leaves(edges: DataFrame) -> DataFrame:
    """Aggregate all simple paths (no repeated nodes) from each node to its reachable leaves.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``; a leaf is a node that
    is never a source. The result has one row per source and leaf (``target``), with the sum of
    the path weights (each the product of its edge weights), the number of ``paths``,
    ``min_depth`` and ``max_depth``.

    Paths are enumerated only within cycles, where visited nodes must be tracked. Elsewhere they
    are aggregated as they converge, regardless of how many there are.
    """
    edges = materialize(edges)
    non_leaf_nodes = project(edges, target="source", onward="true").distinct()
    edges = (
        edges.where("source <> target")
        .join(non_leaf_nodes, "target", "left")
        .fillna({"onward": False})
    )
    edges = materialize(derive(edges, paths="1L", min_depth="1", max_depth="1"))
    paths = _collapse_cycles(edges)
    while True:
        paths, counts = store_with_metrics(paths, onward="count_if(onward)")
        if not counts["onward"]:
            return paths.drop("onward")
        extended_paths = _extend_paths(paths.where("onward"), paths)
        paths = _merge(union_by_name(paths.where("NOT onward"), extended_paths))


def label_cycles(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a cycle with its strongly connected component, as ``loop``.

    Each iteration trims nodes with no incoming or no outgoing edges. It then contracts a set of
    non-adjacent nodes, preferring those that need the fewest shortcut edges. The iterations are
    then replayed in reverse: a contracted node belongs to a component if it has edges both from
    and to that component. The transitive closure is never computed.
    """
    labels = project(edges, node="source", loop="source").limit(0)
    contractions: list[tuple[DataFrame, DataFrame]] = []
    while True:
        edges = edges.select(EDGE_KEYS).where("source <> target").distinct()
        trimmed, counts = store_with_metrics(
            _trim_edges(edges, seed=len(contractions)), edges="count(*)"
        )
        if not counts["edges"]:
            break
        flagged = trimmed
        for endpoint in EDGE_KEYS:
            retained_nodes = trimmed.select("costlier").toDF(endpoint)
            flagged = flag_matches(
                flagged, retained_nodes, [endpoint], f"{endpoint}_stays"
            )
        flagged = store(flagged, "pass")
        in_edges = project(
            flagged.where("NOT target_stays"), node="target", neighbor="source"
        )
        out_edges = project(
            flagged.where("NOT source_stays"), node="source", neighbor="target"
        )
        shortcuts = in_edges.toDF("node", "source").join(
            out_edges.toDF("node", "target"), "node"
        )
        edges = union_by_name(flagged.where("source_stays AND target_stays"), shortcuts)
        contractions.append((in_edges, out_edges))
    for contraction in reversed(contractions):
        neighbor_labels = labels.toDF("neighbor", "loop")
        in_labels, out_labels = (
            project(
                incident_edges.join(neighbor_labels, "neighbor", "left"),
                "node",
                loop="coalesce(loop, neighbor)",
            )
            for incident_edges in contraction
        )
        members = in_labels.join(out_labels, ["node", "loop"], "left_semi")
        members = project(members, node="explode(array(node, loop))", loop="loop")
        labels = store(union_by_name(labels, members).distinct(), "pass")
    return labels


def _trim_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Keep edges whose endpoints both have nonzero in-degree and out-degree.

    ``costlier`` is the endpoint that is more expensive to contract.
    """
    endpoints = edges.selectExpr("posexplode(array(source, target)) AS (enters, node)")
    nodes = per_key(
        endpoints, ["node"], bypasses="sum(enters) * sum(1 - enters)"
    ).where("bypasses > 0")
    costs = project(
        nodes, "node", cost=f"struct(bypasses, xxhash64(node, {seed}), node)"
    )
    for endpoint in EDGE_KEYS:
        edges = edges.join(costs.toDF(endpoint, f"{endpoint}_cost"), endpoint)
    return project(
        edges, *EDGE_KEYS, costlier="IF(source_cost > target_cost, source, target)"
    )


def _extend_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend each aggregated path by every outgoing edge of its target, retained as ``next``."""
    joined = paths.join(project(edges, next="struct(*)", target="source"), "target")
    return derive(
        joined, target="next.target", onward="next.onward", **_PATH_CONCAT_EXPRESSIONS
    )


def _merge(paths: DataFrame, *extra_keys: str) -> DataFrame:
    return summarize(
        paths, [*EDGE_KEYS, "onward", *extra_keys], **_PATH_MERGE_AGGREGATES
    )


def _collapse_cycles(edges: DataFrame) -> DataFrame:
    """Replace the edges within each cycle with direct edges to the targets of its exit edges."""
    cycle_labels = label_cycles(edges.where("onward"))
    for endpoint in EDGE_KEYS:
        edges = edges.join(
            cycle_labels.toDF(endpoint, f"{endpoint}_loop"), endpoint, "left"
        )
    edges = derive(edges, looping="coalesce(source_loop = target_loop, false)")
    edges, counts = store_with_metrics(
        edges.drop("source_loop", "target_loop"), looping="count_if(looping)"
    )
    acyclic_edges = [edges.where("NOT looping")]
    frontier = derive(edges.where("looping"), visited="array(source, target)")
    while counts["looping"]:
        extended_paths = _extend_paths(frontier, edges).where(
            "NOT array_contains(visited, target)"
        )
        extended_paths = derive(
            extended_paths,
            looping="next.looping",
            visited="IF(next.looping, sort_array(concat(visited, array(target))), NULL)",
        )
        extended_paths, counts = store_with_metrics(
            _merge(extended_paths, "looping", "visited"), looping="count_if(looping)"
        )
        acyclic_edges.append(extended_paths.where("NOT looping"))
        frontier = extended_paths.where("looping")
    return _merge(union_by_name(*acyclic_edges))
