"""A Burkhard-Keller tree (BK-tree) of 64-bit fingerprints under Hamming distance, stored in two flat arrays."""

from typing import NamedTuple

import numpy as np

_NUM_DISTANCES = 65


class BkTree(NamedTuple):
    fingerprints: np.ndarray
    """Node fingerprints in breadth-first order; the root is node 0."""
    edges: np.ndarray
    """Sorted edge keys, encoded as ``parent * 65 + distance to the parent``. Edge ``e`` leads to node ``e + 1``."""

    def within(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and node indices of all pairs within Hamming distance ``radius``.

        By the triangle inequality, a subtree can contain a match only if its edge distance is within ``radius`` of
        the query's distance to the parent. Traversal is vectorized across all queries, one level per iteration.
        """
        edge_offsets = np.searchsorted(
            self.edges, np.arange(len(self.fingerprints) * _NUM_DISTANCES + 1)
        )
        query_ids = np.arange(len(queries))
        nodes = np.zeros(len(queries), int)
        matches = []
        while True:
            distances = _hamming_distance(queries[query_ids], self.fingerprints[nodes])
            matches.append((query_ids[distances <= radius], nodes[distances <= radius]))
            starts = edge_offsets[
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            ]
            counts = (
                edge_offsets[
                    nodes * _NUM_DISTANCES
                    + np.minimum(distances + radius + 1, _NUM_DISTANCES)
                ]
                - starts
            )
            if not counts.any():
                return tuple(map(np.concatenate, zip(*matches)))
            query_ids = np.repeat(query_ids, counts)
            nodes = np.repeat(starts + counts - np.cumsum(counts), counts) + np.arange(
                1, len(query_ids) + 1
            )


def build_bk_tree(fingerprints: np.ndarray) -> BkTree:
    """Build a BK-tree from one or more distinct fingerprints, equivalent to inserting them in order."""
    nodes, edges = fingerprints[:1], np.zeros(0, int)
    pending = fingerprints[1:]
    parents = np.zeros(len(fingerprints) - 1, int)
    while len(pending):
        edge_keys = parents * _NUM_DISTANCES + _hamming_distance(
            pending, nodes[parents]
        )
        new_edges, first_indices, inverse_indices = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        parents = np.delete(len(nodes) + inverse_indices, first_indices)
        nodes = np.append(nodes, pending[first_indices])
        edges = np.append(edges, new_edges)
        pending = np.delete(pending, first_indices)
    return BkTree(nodes, edges)


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(int)
