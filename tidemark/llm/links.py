"""Reduce a task's edges to a spanning forest, to avoid emitting all pairs of a duplicate group."""

import numpy as np


def spanning_edges(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Replace the edges with one edge from each node to its connected component's minimum node.

    Node ids must be below ``num_nodes``. The result preserves connectivity and has fewer edges than
    there are nodes.
    """
    nodes = np.arange(num_nodes)
    parent = nodes.copy()
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        src, dst = parent[src], parent[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    is_non_root = parent != nodes
    return nodes[is_non_root], parent[is_non_root]
