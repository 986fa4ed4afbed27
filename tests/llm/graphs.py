"""Naive reference implementation of connected components."""

from collections.abc import Iterable


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node id in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while active_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in active_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
