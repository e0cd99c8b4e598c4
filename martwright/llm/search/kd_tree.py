"""A balanced kd-tree over low-dimensional points, with distances to leaf bounding boxes."""

from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """An array-backed kd-tree with nodes numbered from 1.

    Node `n` routes a point to child `2n + 1` if its coordinate on `axes[n]` exceeds `cuts[n]`.
    """

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_leaves: int) -> Self:
        """Fit a tree with at least `n_leaves` leaves by median splits on the max-variance axis."""
        size = 1 << max(0, n_leaves - 1).bit_length()
        axes = np.zeros(size, np.intp)
        cuts = np.zeros(size)
        points_by_node = {1: points}
        for node in range(1, size):
            node_points = points_by_node.pop(node)
            if len(node_points):
                axes[node] = node_points.var(axis=0).argmax()
                cuts[node] = np.median(node_points[:, axes[node]])
            is_right = node_points[:, axes[node]] > cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return cls(axes, cuts)

    @property
    def n_leaves(self) -> int:
        return len(self.axes)

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.ones(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.n_leaves.bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - self.n_leaves

    def boxes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper corners of each leaf's bounding box."""
        lows = np.full((2 * self.n_leaves, dimensions), -np.inf)
        highs = -lows
        for node in range(1, self.n_leaves):
            children = slice(2 * node, 2 * node + 2)
            lows[children], highs[children] = lows[node], highs[node]
            highs[2 * node, self.axes[node]] = lows[2 * node + 1, self.axes[node]] = (
                self.cuts[node]
            )
        return lows[self.n_leaves :], highs[self.n_leaves :]


def box_distances(point: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Return the squared distance from `point` to each box, a lower bound for points inside it."""
    return squared_lengths(point - np.clip(point, lows, highs))


def squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
