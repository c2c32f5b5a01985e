"""Connected components, computed locally on a task's edges with NumPy and globally with joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from millrace.frames import project, aggregate_by
from millrace.llm.storage import MaterializedTable


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to at most one per node, pointing to the smallest node in its component."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root[root], root):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    has_parent = root != np.arange(len(nodes))
    return nodes[has_parent], nodes[root[has_parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (node, smaller), map each non-root `node` to its `root`, the smallest node in its component.

    In each iteration, a node picks its smallest neighbour as its parent, moves its other edges to that parent, and
    jumps to its grandparent. The edge count never grows, paths halve, and no step collects a node's adjacency list.
    """
    current = MaterializedTable(edges.select("node", "smaller").distinct())
    while True:
        parents = MaterializedTable(
            aggregate_by(current.rows, ["node"], parent="min(smaller)")
        )
        neighbour_parents = project(parents.rows, smaller="node", above="parent")
        joined = current.rows.join(parents.rows, "node").join(
            neighbour_parents, "smaller", "left"
        )
        rewired = project(
            joined,
            one="if(smaller = parent, node, parent)",
            other="coalesce(above, smaller)",
            moved="smaller <> parent OR above IS NOT NULL",
        )
        oriented = project(
            rewired.where("one <> other"),
            "moved",
            node="greatest(one, other)",
            smaller="least(one, other)",
        )
        updated = MaterializedTable(
            aggregate_by(oriented, ["node", "smaller"], moved="any(moved)"),
            moved="any(moved)",
        )
        current.release()
        parents.release()
        current = updated
        if not current.measured["moved"]:
            return project(current.rows, "node", root="smaller")
