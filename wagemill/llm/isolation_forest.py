"""Isolation forest (Liu, Ting and Zhou, 2008): detects outliers as rows that few random splits can isolate."""

import math

import numpy as np


def average_path_length(n_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``n_rows`` inliers."""
    return 2 * sum(1 / k for k in range(2, n_rows + 1))


class IsolationForest:
    """A forest of array-backed complete binary trees, where node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, sample: np.ndarray, n_trees: int, rows_per_tree: int, seed: int):
        rng = np.random.default_rng(seed)
        n_rows = min(rows_per_tree, len(sample))
        self._usual_depth = average_path_length(n_rows)
        self._height = math.ceil(math.log2(max(n_rows, 2)))
        n_nodes = 2 ** (self._height + 1) - 1
        self._feature = np.zeros((n_trees, n_nodes), np.int16)
        # Unsplit nodes keep an infinite threshold, routing every row left to the leaf that stores the path length.
        self._threshold = np.full((n_trees, n_nodes), np.inf)
        self._path_length = np.zeros((n_trees, n_nodes), np.float32)
        for tree in range(n_trees):
            self._grow(
                tree, 0, 0, sample[rng.choice(len(sample), n_rows, replace=False)], rng
            )

    def _grow(
        self,
        tree: int,
        node: int,
        depth: int,
        rows: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self._height or not len(splittable_features):
            leftmost_leaf = (node + 1) * 2 ** (self._height - depth) - 1
            self._path_length[tree, leftmost_leaf] = depth + average_path_length(
                len(rows)
            )
            return
        feature = rng.choice(splittable_features)
        values = rows[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self._feature[tree, node], self._threshold[tree, node] = feature, threshold
        self._grow(tree, 2 * node + 1, depth + 1, rows[values <= threshold], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[values > threshold], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores in [0, 1]: about 0.5 or less for inliers, and always 0.5 if fit on under two rows."""
        if not self._usual_depth:
            return np.full(len(rows), 0.5)
        row_indices = np.arange(len(rows))
        total_path_length = np.zeros(len(rows))
        for feature, threshold, path_length in zip(
            self._feature, self._threshold, self._path_length
        ):
            node = np.zeros(len(rows), np.intp)
            for _ in range(self._height):
                node = (
                    2 * node + 1 + (rows[row_indices, feature[node]] > threshold[node])
                )
            total_path_length += path_length[node]
        return 2 ** (-total_path_length / len(self._feature) / self._usual_depth)
