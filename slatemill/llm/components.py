"""Connected components of an edge list by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from slatemill.operators.joins import lookup_join
from slatemill.sources.scratch import materialize

# Contracting towards the minimum ID collapses stars and cliques immediately, but shortens a path by only one edge.
# After this many steps the node order is randomized, which shrinks any graph by a constant fraction per step.
_ORDERED_STEPS = 3


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-isolated ``id`` in the two-column edge list to ``component``, the minimum ID reachable from it.

    Each step merges every node into the lowest-ordered of itself and its neighbours, using an aggregation and two
    skew-aware joins. Steps are materialized to shared storage, so executor loss recomputes only part of one step.
    """
    edges_df = _deduplicate_edges(pairs_df.toDF("a", "b"))
    step_labels = []
    for step in count():
        min_endpoint_sql = f"IF({_node_sort_key('a', step)} < {_node_sort_key('b', step)}, a, b) AS first"
        endpoints_df = edges_df.selectExpr(
            "explode(array(a, b)) AS id", min_endpoint_sql
        )
        step_labels.append(
            materialize(
                endpoints_df.groupBy("id").agg(
                    expr(f"min_by(first, {_node_sort_key('first', step)}) AS component")
                )
            )
        )
        edges_df = _deduplicate_edges(
            relabel_by_component(
                relabel_by_component(edges_df, "a", step_labels[-1]),
                "b",
                step_labels[-1],
            )
        )
        if edges_df.isEmpty():
            break

    labels_df = step_labels[-1]
    for previous_labels_df in reversed(step_labels[:-1]):
        labels_df = materialize(
            relabel_by_component(previous_labels_df, "component", labels_df)
        )
    if len(step_labels) <= _ORDERED_STEPS:
        return labels_df
    min_ids_df = materialize(
        labels_df.groupBy("component").min("id").toDF("id", "component")
    )
    return materialize(relabel_by_component(labels_df, "component", min_ids_df))


def relabel_by_component(
    df: DataFrame, column: str, components_df: DataFrame
) -> DataFrame:
    """Replace the IDs in ``column`` with their component labels, leaving unmatched IDs unchanged."""
    joined_df = lookup_join(
        df,
        components_df.selectExpr(f"id AS {column}", "component AS _label"),
        [column],
        "left",
    )
    return joined_df.withColumn(column, expr(f"coalesce(_label, {column})")).select(
        df.columns
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's minimum reachable node, so a task can emit one edge per node instead of all pairs."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        unmerged_mask = roots[src] != roots[dst]
        src = roots[src[unmerged_mask]]
        dst = roots[dst[unmerged_mask]]
    return roots


def _node_sort_key(node: str, step: int) -> str:
    return node if step < _ORDERED_STEPS else f"xxhash64({step}, {node})"


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
