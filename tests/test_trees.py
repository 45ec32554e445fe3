"""Tests for the per-city booster's trees, with an exhaustive-search reference implementation."""

from datetime import date

import numpy as np
import pytest

from tallycast.columns import CHILDREN
from tallycast.models.trees import Trees
from tallycast.series import SHELTER_SERIES

NUMERIC_COLUMNS = (CHILDREN, *SHELTER_SERIES.inputs)


def fit_exhaustive_tree(
    features: np.ndarray, residual: np.ndarray, depth: int
) -> np.ndarray:
    """Fit a tree by trying every threshold of every feature and return its fitted values."""
    fitted = np.full(len(residual), residual.mean())
    splits = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column)[:-1]
    ]
    if depth and splits:
        left_mask = min(
            splits, key=lambda s: sum(residual[x].var() * x.sum() for x in (s, ~s))
        )
        for mask in (left_mask, ~left_mask):
            fitted[mask] = fit_exhaustive_tree(
                features[mask], residual[mask], depth - 1
            )
    return fitted


@pytest.fixture(scope="module")
def sample() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [rng.normal(size=80), rng.integers(0, 4, 80), np.ones(80)]
    )
    return features, 10 * features[:, 0] + features[:, 1] ** 2 + rng.normal(size=80)


@pytest.mark.parametrize("depth", [0, 1, 5, 8])
def test_rank_encoded_features_reach_same_leaves_as_raw_features(depth):
    rng = np.random.default_rng(depth)
    trees = Trees.unsplit(12, depth)
    trees.feature[:] = rng.integers(0, 3, trees.feature.shape)
    trees.threshold[:] = rng.choice([*range(-5, 6), np.inf], trees.threshold.shape)
    features = rng.choice([*np.arange(-6, 6.5, 0.5), np.inf, -np.inf, np.nan], (500, 4))
    expected = [trees.leaves(tree_index, features) for tree_index in range(12)]
    np.testing.assert_array_equal(list(trees.leaves_by_tree(features)), expected)
