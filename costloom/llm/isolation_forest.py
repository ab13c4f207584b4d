"""Isolation forest (Liu, Ting and Zhou, ICDM 2008): anomalies take fewer random splits to isolate."""

from math import ceil, log2

import numpy as np


def expected_depth(num_rows: int) -> float:
    """Return the expected number of random splits needed to isolate one of `num_rows` rows."""
    return 2 * sum(1 / count for count in range(2, num_rows + 1))


class IsolationForest:
    """An ensemble of `num_trees` trees, each fitted on `tree_rows` rows of `sample`.

    Trees are complete and stored in binary heap layout. Branches that end early are padded with splits
    at infinity, so every row takes the same number of steps.
    """

    def __init__(self, sample: np.ndarray, num_trees: int, tree_rows: int, seed: int):
        rng = np.random.default_rng(seed)
        self.tree_rows = min(tree_rows, len(sample))
        self.depth = ceil(log2(max(self.tree_rows, 2)))
        self.features = np.zeros((num_trees, 1 << self.depth), np.int64)
        self.splits = np.full((num_trees, 1 << self.depth), np.inf)
        self.path_lengths = np.zeros((num_trees, 2 << self.depth))
        for tree in range(num_trees):
            self._grow(
                tree,
                1,
                sample[rng.choice(len(sample), self.tree_rows, replace=False)],
                rng,
            )

    def _grow(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self.depth or not len(splittable_features):
            self.path_lengths[tree, node << self.depth - depth] = (
                depth + expected_depth(len(rows))
            )
            return
        feature = self.features[tree, node] = rng.choice(splittable_features)
        values = rows[:, feature]
        split = self.splits[tree, node] = rng.uniform(values.min(), values.max())
        self._grow(tree, 2 * node, rows[values <= split], rng)
        self._grow(tree, 2 * node + 1, rows[values > split], rng)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1, where shorter paths score higher.

        A score of 0.5 is neutral, and is returned for every row if the trees were fitted on fewer than two rows.
        """
        if self.tree_rows < 2:
            return np.full(len(rows), 0.5)
        total_length = np.zeros(len(rows))
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for features, splits, path_lengths in zip(
            self.features, self.splits, self.path_lengths, strict=True
        ):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (
                    rows.take(row_offsets + features.take(node)) > splits.take(node)
                )
            total_length += path_lengths.take(node)
        return 2 ** (-total_length / len(self.splits) / expected_depth(self.tree_rows))
