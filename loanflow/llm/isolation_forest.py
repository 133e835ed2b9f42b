"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): outliers take few random splits to isolate."""

import math
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class _Tree(NamedTuple):
    """An array-backed complete binary tree, where node ``i`` has children ``2i`` and ``2i + 1``.

    ``low`` and ``high`` bound the node's points in its split feature. ``steps`` is 1 at a split,
    the expected remaining depth at a leaf, and 0 below a leaf.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    steps: np.ndarray


@dataclass(frozen=True)
class IsolationForest:
    trees: list[_Tree]
    points_per_tree: int

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        num_trees: int = 100,
        sample_size: int = 256,
        seed: int = 0,
    ) -> Self:
        """Fit each tree on up to ``sample_size`` points. Fewer than two give an empty forest."""
        rng, sample_size = np.random.default_rng(seed), min(sample_size, len(points))
        if sample_size < 2:
            return cls([], sample_size)
        samples = (
            rng.choice(points, sample_size, replace=False) for _ in range(num_trees)
        )
        return cls([_build_tree(sample, rng) for sample in samples], sample_size)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: near 1 for short paths, about 0.5 or less for inliers."""
        if not self.trees:
            return np.full(len(points), 0.5)
        mean_length = sum(_path_lengths(tree, points) for tree in self.trees) / len(
            self.trees
        )
        return 2 ** (-mean_length / _expected_depth(self.points_per_tree))


def _expected_depth(num_points: int) -> float:
    return 2 * sum(1 / rank for rank in range(2, num_points + 1))


def _build_tree(points: np.ndarray, rng: np.random.Generator) -> _Tree:
    num_leaves = 1 << math.ceil(math.log2(len(points)))
    tree = _Tree(
        *(np.full(2 * num_leaves, value) for value in (0, np.inf, -np.inf, np.inf, 0.0))
    )
    stack = [(1, points)]
    while stack:
        node, node_points = stack.pop()
        if node >= num_leaves or len(node_points) < 2:
            tree.steps[node] = _expected_depth(len(node_points))
            continue
        tree.feature[node] = rng.integers(points.shape[1])
        values = node_points[:, tree.feature[node]]
        tree.low[node], tree.high[node], tree.steps[node] = (
            values.min(),
            values.max(),
            1,
        )
        tree.split[node] = rng.uniform(values.min(), values.max())
        right_mask = values > tree.split[node]
        stack += [
            (2 * node, node_points[~right_mask]),
            (2 * node + 1, node_points[right_mask]),
        ]
    return tree


def _path_lengths(tree: _Tree, points: np.ndarray) -> np.ndarray:
    """Return each point's expected path length, had it been in the training sample.

    A point outside a node's range would have widened it, and a split in the added interval would
    have isolated the point. Without this correction, a distant outlier would score the same as
    the sample's most extreme point.
    """
    rows = np.arange(len(points))
    node = np.ones(len(points), np.int64)
    lengths = np.zeros(len(points))
    survival_prob = np.ones(len(points))
    for _ in range(len(tree.steps).bit_length() - 1):
        values = points[rows, tree.feature[node]]
        low = tree.low[node]
        high = tree.high[node]
        lengths += survival_prob * tree.steps[node]
        distance = np.maximum(low - values, values - high)
        out_of_range = np.flatnonzero(distance > 0)
        width = high[out_of_range] - low[out_of_range]
        survival_prob[out_of_range] *= width / (width + distance[out_of_range])
        node = 2 * node + (values > tree.split[node])
    return lengths
