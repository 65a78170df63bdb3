"""Connected components of the subgraph local to a single task."""

from __future__ import annotations

import numpy as np


def lowest_linked(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node ID in its connected component.

    Node IDs range from 0 to ``num_nodes - 1``, and undirected edge ``i`` connects ``src[i]`` and ``dst[i]``.
    """
    parent = np.arange(num_nodes)
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        is_unmerged = parent[src] != parent[dst]
        src = parent[src[is_unmerged]]
        dst = parent[dst[is_unmerged]]
    return parent
