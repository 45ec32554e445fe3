"""Boosted trees stored as NumPy arrays, for processing a bounded batch of rows within a task.

This module is pickled by value, so it must not import the rest of the package.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Trees(NamedTuple):
    """An ensemble of complete binary trees, one per array row.

    Node ``i`` routes a row to ``2i + 2`` if its value for ``feature[i]`` exceeds ``threshold[i]``,
    and otherwise to ``2i + 1``. A branch that ends early has an infinite threshold. ``value`` is
    what the tree would add to the prediction if the node were a leaf.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def unsplit(cls, n_trees: int, depth: int) -> "Trees":
        split_shape = (n_trees, 2**depth - 1)
        values = np.zeros((n_trees, 2 ** (depth + 1) - 1))
        return cls(
            np.zeros(split_shape, np.int32), np.full(split_shape, np.inf), values
        )

    @property
    def depth(self) -> int:
        return self.feature.shape[1].bit_length()

    def descend(self, tree: int, inputs: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Route each row from its current node to the matching child."""
        feature_values = inputs[np.arange(len(inputs)), self.feature[tree][node]]
        return 2 * node + 1 + (feature_values > self.threshold[tree][node])

    def leaves(self, tree: int, inputs: np.ndarray) -> np.ndarray:
        node = np.zeros(len(inputs), np.intp)
        for _ in range(self.depth):
            node = self.descend(tree, inputs, node)
        return node

    def leaves_by_tree(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one tree at a time.

        Several times faster than ``leaves`` on thousands of rows: each feature is ranked against
        its thresholds once, and all nodes of a level are evaluated together.
        """
        ranks = np.zeros(inputs.shape[::-1], np.min_scalar_type(self.threshold.size))
        splits = np.zeros(self.threshold.shape, ranks.dtype)
        for feature_idx, column in enumerate(inputs.T):
            mask = self.feature == feature_idx
            thresholds, splits[mask] = np.unique(
                self.threshold[mask], return_inverse=True
            )
            ranks[feature_idx] = np.where(
                np.isnan(column), 0, np.searchsorted(thresholds, column)
            )
        for feature, split in zip(self.feature, splits, strict=True):
            goes_right = ranks[feature] > split[:, None]
            leaves = np.arange(
                len(split), 2 * len(split) + 1, dtype=np.min_scalar_type(2 * len(split))
            )
            leaves = np.broadcast_to(leaves[:, None], (len(leaves), len(inputs)))
            for level in reversed(range(self.depth)):
                left, right = leaves[::2], leaves[1::2]
                delta = 1 if level == self.depth - 1 else right - left
                leaves = (
                    left
                    + goes_right[2**level - 1 : 2 * 2**level - 1].view(np.uint8) * delta
                )
            yield leaves[0]

    def steps_by_tree(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Return an iterator over each tree's leaf values for a batch of rows."""
        if np.isnan(inputs).any():
            raise ValueError("The inputs of a model must not be null or NaN")
        return map(np.take, self.value, self.leaves_by_tree(inputs))

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        return sum(
            value[self.leaves(tree, inputs)] for tree, value in enumerate(self.value)
        )

    def contributions(self, inputs: np.ndarray) -> np.ndarray:
        """Attribute each change in node value along a row's decision paths to the split feature."""
        path_sums = np.zeros((*self.value.shape, inputs.shape[1]))
        trees = np.arange(len(self.value))
        for node in range(1, self.value.shape[1]):
            parent = (node - 1) // 2
            delta = self.value[:, node] - self.value[:, parent]
            path_sums[:, node] = path_sums[:, parent]
            path_sums[trees, node, self.feature[:, parent]] += delta
        total = np.zeros(inputs.shape)
        for node_contributions, leaves in zip(
            path_sums, self.leaves_by_tree(inputs), strict=True
        ):
            total += node_contributions.take(leaves, axis=0)
        return total


def input_matrix(batch, names) -> np.ndarray:
    """Convert the named columns of an Arrow table or record batch to a float64 matrix."""
    return np.column_stack(
        [np.asarray(batch[name], dtype=np.float64) for name in names]
    )


def matrix_of_arrays(arrays) -> np.ndarray:
    """Convert an Arrow column of equal-length double arrays to a matrix. Nulls become NaN."""
    values = arrays.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(arrays), len(values) // max(len(arrays), 1))
