"""A balanced in-memory kd-tree. Node ``n`` has children ``2n`` and ``2n + 1``; the root is 1."""

from collections.abc import Iterator

import numpy as np


def _squared_gaps(low: np.ndarray, high: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the squared distances from points to bounding boxes."""
    axis_distances = np.maximum(np.maximum(low - points, points - high), 0)
    return np.einsum("ij,ij->i", axis_distances, axis_distances)


class KdCells:
    """A partition of space into cells, indexed from 0, by ``depth`` levels of median splits on the highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.count = depth, 1 << depth
        self._axes, self._cuts = np.zeros(self.count, int), np.zeros(self.count)
        self.low = np.full((2 * self.count, points.shape[1]), -np.inf)
        self.high = -self.low
        indices_by_node = {1: np.arange(len(points))}
        for node in range(1, self.count):
            indices = indices_by_node.pop(node)
            axis = points[indices].var(axis=0).argmax()
            mid = len(indices) // 2
            indices = indices[np.argsort(points[indices, axis], kind="stable")]
            indices_by_node[2 * node], indices_by_node[2 * node + 1] = (
                indices[:mid],
                indices[mid:],
            )
            self._axes[node], self._cuts[node] = axis, points[indices[mid], axis]
            self.low[2 * node : 2 * node + 2], self.high[2 * node : 2 * node + 2] = (
                self.low[node],
                self.high[node],
            )
            self.high[2 * node, axis] = self.low[2 * node + 1, axis] = self._cuts[node]
        self.members = list(indices_by_node.values())

    def home(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the cell containing each point."""
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = 2 * nodes + (
                points[np.arange(len(points)), self._axes[nodes]] >= self._cuts[nodes]
            )
        return nodes - self.count

    def within(
        self, points: np.ndarray, squared_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point and cell indices for every cell that overlaps a point's search radius, ordered by point."""
        indices = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            indices = np.repeat(indices, 2)
            nodes = (2 * nodes[:, None] + [0, 1]).ravel()
            in_radius = (
                _squared_gaps(self.low[nodes], self.high[nodes], points[indices])
                <= squared_radii[indices]
            )
            indices = indices[in_radius]
            nodes = nodes[in_radius]
        return indices, nodes - self.count


class KdTree:
    """A kd-tree with at least ``leaf_size`` points per leaf, for incremental nearest-neighbour search."""

    def __init__(self, points: np.ndarray, leaf_size: int = 64):
        self._cells = KdCells(points, max(1, len(points) // leaf_size).bit_length() - 1)
        # Leaf sizes differ by at most one; pad the smaller leaves with a sentinel point at infinity.
        self._members = np.full(
            (self._cells.count, max(map(len, self._cells.members))), len(points)
        )
        for row, members in zip(self._members, self._cells.members):
            row[: len(members)] = members
        self._leaves = np.vstack([points, np.full(points.shape[1], np.inf)])[
            self._members
        ]

    def nearest_first(
        self, point: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and squared distances of all points in batches, by ascending distance from ``point``.

        Uses best-first search (Hjaltason and Samet, 1999), doubling the number of nodes expanded at each step.
        A point is yielded once no unexpanded node can contain a closer one.
        """
        cells, nodes_per_step = self._cells, 2
        frontier = np.ones(1, int)
        lower_bounds = np.zeros(1)
        indices, distances = np.zeros(0, int), np.zeros(0)
        while len(frontier):
            nearest = np.argsort(lower_bounds)
            expanded = frontier[nearest[:nodes_per_step]]
            frontier = frontier[nearest[nodes_per_step:]]
            lower_bounds = lower_bounds[nearest[nodes_per_step:]]
            children = (2 * expanded[expanded < cells.count, None] + [0, 1]).ravel()
            frontier = np.concatenate([frontier, children])
            lower_bounds = np.concatenate(
                [
                    lower_bounds,
                    _squared_gaps(cells.low[children], cells.high[children], point),
                ]
            )
            leaves = expanded[expanded >= cells.count] - cells.count
            offsets = (self._leaves[leaves] - point).reshape(-1, len(point))
            indices = np.concatenate([indices, self._members[leaves].ravel()])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", offsets, offsets)]
            )
            can_yield = distances < lower_bounds.min(initial=np.inf)
            if can_yield.any():
                order = np.argsort(distances[can_yield])
                yield indices[can_yield][order], distances[can_yield][order]
                indices = indices[~can_yield]
                distances = distances[~can_yield]
            nodes_per_step *= 2
