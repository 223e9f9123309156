"""A balanced kd-tree for incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_FIRST_BATCH = 128
_LARGEST_BATCH = 2048
_GROWTH = 4


class KdTree:
    """A kd-tree that splits each node at the median of its widest axis.

    Splitting stops after ``depth`` levels or once a leaf has a single point. The leaves' bounding
    boxes cover the entire space, so unseen points also map to a leaf.
    """

    def __init__(self, points: np.ndarray, depth: int) -> None:
        self._points = points
        self._squares = np.einsum("ij,ij->i", points, points)
        self._leaves = [np.arange(len(points))]
        self.boxes = LeafBounds(points.shape[1])
        for _ in range(min(depth, len(points).bit_length() - 1)):
            children, axes, split_values = [], [], []
            for indices in self._leaves:
                axes.append(np.ptp(points[indices], axis=0).argmax())
                indices = indices[np.argsort(points[indices, axes[-1]], kind="stable")]
                children += np.split(indices, [len(indices) // 2])
                split_values.append(points[children[-1][0], axes[-1]])
            self._leaves = children
            self.boxes.halve(np.array(axes), np.array(split_values))

    def nearest_first(
        self, query: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all point indices and squared distances in batches, nearest batch first.

        Leaves are visited nearest first, in groups of increasing size. A point is yielded once no
        unvisited leaf can contain a closer one, so stopping early skips the remaining leaves.
        """
        lower_bounds = self.boxes.distances(query[None])[0]
        order = np.argsort(lower_bounds)
        lower_bounds = np.append(lower_bounds[order], np.inf)
        candidates = np.zeros(0, int)
        distances = np.zeros(0)
        n_visited = 0
        batch_size = _FIRST_BATCH
        while n_visited < len(order):
            leaves = order[n_visited : _GROWTH * (n_visited + 1)]
            n_visited += len(leaves)
            indices = np.concatenate([self._leaves[leaf] for leaf in leaves])
            dot_products = self._points.take(indices, axis=0) @ query
            candidates = np.concatenate([candidates, indices])
            new_distances = self._squares[indices] - 2 * dot_products + query @ query
            distances = np.concatenate([distances, new_distances])

            is_ready = distances <= lower_bounds[n_visited]
            ready = is_ready.nonzero()[0]
            deferred = (~is_ready).nonzero()[0]
            while len(ready):
                if len(ready) > batch_size:
                    ready = ready[distances[ready].argpartition(batch_size)]
                yield candidates[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = min(_GROWTH * batch_size, _LARGEST_BATCH)
            candidates = candidates[deferred]
            distances = distances[deferred]


class LeafBounds:
    """The bounding boxes of a kd-tree's leaves, stored without the points."""

    def __init__(self, dimensions: int) -> None:
        self._low = np.full((1, dimensions), -np.inf)
        self._high = np.full((1, dimensions), np.inf)
        self._levels: list[tuple[np.ndarray, np.ndarray]] = []

    def __len__(self) -> int:
        return len(self._low)

    def halve(self, axes: np.ndarray, split_values: np.ndarray) -> None:
        """Split each box ``i`` into ``2i`` below its split value and ``2i + 1`` above it."""
        left_children = 2 * np.arange(len(self))
        self._low, self._high = np.repeat(self._low, 2, axis=0), np.repeat(
            self._high, 2, axis=0
        )
        self._high[left_children, axes] = self._low[left_children + 1, axes] = (
            split_values
        )
        self._levels.append((axes, split_values))

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the box that contains each point."""
        box_ids = np.zeros(len(points), int)
        rows = np.arange(len(points))
        for axes, split_values in self._levels:
            box_ids = 2 * box_ids + (
                points[rows, axes[box_ids]] >= split_values[box_ids]
            )
        return box_ids

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each box."""
        axis_distances = np.maximum(
            np.maximum(self._low - points[:, None], points[:, None] - self._high), 0
        )
        return np.einsum("ijk,ijk->ij", axis_distances, axis_distances)
