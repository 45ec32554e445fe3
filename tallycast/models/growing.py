"""Level-wise training of gradient-boosted trees from histograms aggregated over all rows.

Uses the same algorithm as MLlib's ``GBTRegressor`` and produces an MLlib model. Rows are cached as
columns of bin indices instead of one object each. Each pass aggregates only the smaller child of a
split; its sibling is derived by histogram subtraction from the parent. Likewise, the root
histograms are derived exactly from the previous tree's, once the rows in its smaller leaves are
known. The pass over those rows also speculatively aggregates the smaller child of the root split
predicted from the previous tree. A correct prediction saves one pass.
"""

import json
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager, nullcontext
from functools import lru_cache, partial, reduce
from math import ceil, frexp
from operator import add, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, pmod

from tallycast.functions.labels import quoted
from tallycast.models.histograms import (
    PACKED_ROWS,
    BinnedTree,
    Binning,
    Selection,
    compact,
    pack_selections,
    run_pass,
    subtract,
)
from tallycast.models.trees import Trees, input_matrix
from tallycast.runtime import checkpoint_folder, small_frame

# Tasks read one block at a time, so the upper bound only limits the size of a cached partition.
_MIN_ROWS_PER_TASK = 200_000
_MAX_ROWS_PER_TASK = 4_000_000
_MAX_HISTOGRAMS_TO_COLLECT = 64

_TREES_PER_CACHE = 5
_CACHES_PER_CHECKPOINT = 10

# Trees after the first are fitted to the gradient of the squared error: twice the residual.
_GRADIENT = 2

_NODES = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, "
    "numCategories: int>>"
)


class Node(NamedTuple):
    """A node's row count and mean residual, plus its split and variance reduction, if any."""

    count: int
    mean: float
    gain: float | None = None
    feature: int | None = None
    threshold: float | None = None


# The root is node 1, and node ``i`` has the children ``2i`` and ``2i + 1``.
Tree = dict[int, Node]


def as_double_array(names: Iterable[str]) -> Column:
    """Pack columns into a double array, which Spark writes to Arrow faster than many columns."""
    return array(*(col(quoted(name)).cast("double") for name in names))


def fit_binning(sample: pa.Table, n_rows: int, max_bins: int, unit: float) -> Binning:
    """Fit approximate quantile bins to ``sample``, drawn from ``n_rows`` rows by ``bin_sample``."""
    columns = input_matrix(sample, sample.column_names).T
    return Binning(
        [_bin_thresholds(values, min(max_bins, n_rows)) for values in columns], unit
    )


def bin_sample(random_value: Column, n_rows: int, max_bins: int) -> Column:
    """Return a predicate that samples as many rows as MLlib uses to compute bin thresholds.

    The trees are still trained on all rows.
    """
    return pmod(random_value, lit(n_rows)) < max(max_bins**2, 10_000)


def residual_unit(max_label: float, n_rows: int) -> float:
    """Return the smallest power-of-two unit that keeps per-block and total residual sums exact."""
    return 2.0 ** (frexp(max_label)[1] - min(35, 61 - n_rows.bit_length()))


def _bin_thresholds(column: np.ndarray, n_bins: int) -> np.ndarray:
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= n_bins:
        return midpoints
    cumulative_counts = counts.cumsum().tolist()
    selected = []
    target = stride = len(column) / n_bins
    for i in range(len(midpoints)):
        if abs(cumulative_counts[i] - target) < abs(cumulative_counts[i + 1] - target):
            selected.append(i)
            target += stride
    return midpoints[selected]


def _choose_num_partitions(n_rows: int, cores: int) -> int:
    """Choose a partition count that minimizes full task waves, as each runs hundreds of times."""
    waves = ceil(n_rows / (cores * _MAX_ROWS_PER_TASK))
    return min(waves * cores, ceil(n_rows / _MIN_ROWS_PER_TASK))


class _PickledByValue:
    """Wrapper that unpickles as the given function, even on executors without this package."""

    def __init__(self, function: Callable):
        self._pickled = cloudpickle.dumps(function)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


@lru_cache(maxsize=1)
def _broadcast_task_functions(context: SparkContext) -> Broadcast:
    """Broadcast the task code once; pickling it for each of hundreds of passes delays all tasks."""
    return context.broadcast(_PickledByValue(run_pass))


class _ResidualCache:
    """Cached training blocks, plus the fitted trees not yet subtracted from their residuals."""

    def __init__(self, blocks: RDD, binning: Binning):
        self._blocks = blocks
        self._pending = []
        self._caches = 0
        self._shape = len(binning.thresholds), binning.width
        self._n_tasks = blocks.getNumPartitions()
        self._guess = BinnedTree([])
        self._guessed_nodes = [0]
        self._of_guess = None
        self._surplus, self._with_surplus = None, None

    def subtract(
        self, tree: BinnedTree, histograms: np.ndarray, leaf_counts: np.ndarray
    ) -> None:
        """Queue ``tree`` for subtraction from the residuals.

        ``histograms`` belong to the tree's leaves or their parents. All residuals in each such node
        are reduced by the step of its largest leaf. The next pass aggregates the remaining
        correction (``_surplus``) for rows in the other leaf.
        """
        self._pending.append(tree)
        counts, sums = histograms
        steps, sizes = (
            per_leaf.reshape(sums.shape[1], -1)
            for per_leaf in (tree.steps, leaf_counts)
        )
        majority_steps = np.take_along_axis(
            steps, sizes.argmax(axis=1, keepdims=True), axis=1
        )
        adjusted = np.stack([counts, sums - counts * majority_steps.astype(np.int64)])
        self._with_surplus = adjusted.sum(axis=2, keepdims=True)
        self._surplus = BinnedTree(
            tree.levels, np.where(sizes > 0, steps - majority_steps, 0).ravel()
        )

    def expect(self, root_estimate: np.ndarray) -> None:
        """Predict the next root split from estimated histograms. This only affects performance."""
        splits = list(_best_splits(root_estimate))
        self._guess = BinnedTree([[split[:3]] for split in splits])
        self._guessed_nodes = [
            int(child_totals[0].argmin()) for *_, child_totals in splits
        ]

    def of_root(self) -> np.ndarray:
        """Compute the root histograms, which cover all rows."""
        needs_refresh = not self._caches or len(self._pending) >= _TREES_PER_CACHE
        with self._caching_anew() if needs_refresh else nullcontext():
            histograms = self._sum(self._guess, self._guessed_nodes, self._surplus)
        if self._surplus is None:
            return histograms
        self._of_guess = histograms[:, :, :-1]
        counts, sums = self._with_surplus
        return np.stack([counts, sums - histograms[1, :, -1:]])

    def of_nodes(self, tree: BinnedTree, nodes: list[int]) -> np.ndarray:
        is_precomputed = (tree.levels, nodes) == (
            self._guess.levels,
            self._guessed_nodes,
        )
        return self._of_guess if is_precomputed else self._sum(tree, nodes)

    def _sum(
        self, tree: BinnedTree, nodes: list[int], correction: BinnedTree | None = None
    ) -> np.ndarray:
        task_fn = _broadcast_task_functions(self._blocks.context)
        shape = self._shape
        trees = [t and tuple(t) for t in (*self._pending, tree, correction)]
        partials = self._blocks.mapPartitions(
            lambda blocks: task_fn.value(trees, nodes, shape, blocks)
        )
        if self._n_tasks <= _MAX_HISTOGRAMS_TO_COLLECT:
            return reduce(add, partials.collect())
        return partials.treeReduce(add)

    def release(self) -> None:
        self._blocks.unpersist()

    @contextmanager
    def _caching_anew(self) -> Iterator[None]:
        """Subtract the pending trees into a new cache, which the enclosed pass materializes."""
        previous_blocks = self._blocks
        self._blocks = previous_blocks.map(partial(subtract, tuple(self._pending)))
        self._blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if self._caches % _CACHES_PER_CHECKPOINT == 0:
            self._blocks.checkpoint()
        self._pending, self._caches = [], self._caches + 1
        try:
            yield
        finally:
            previous_blocks.unpersist()


def binned_blocks(
    train_df: DataFrame, n_rows: int, selections: list[Selection]
) -> list[RDD]:
    """Build one RDD of binned blocks per selection, sharing a single shuffle.

    ``n_rows`` is the row count of the largest selection.
    """
    spark = train_df.sparkSession
    checkpoint_folder(spark)
    n_partitions = _choose_num_partitions(n_rows, spark.sparkContext.defaultParallelism)
    arrays_df = train_df.select(as_double_array(train_df.columns).alias("numbers"))
    schema = ", ".join(
        f"part_{n} struct<{PACKED_ROWS}>" for n in range(len(selections))
    )
    pack_batches = partial(pack_selections, selections, train_df.columns)
    packed_rdd = (
        arrays_df.mapInArrow(pack_batches, schema).repartition(n_partitions).rdd
    )
    return [
        packed_rdd.map(itemgetter(i))
        .mapPartitions(selection.binning.blocks)
        .map(compact)
        for i, selection in enumerate(selections)
    ]


def grow_trees(
    blocks: RDD, binning: Binning, rates: list[float], depth: int
) -> list[Tree]:
    """Fit one tree per learning rate on an RDD returned by ``binned_blocks``."""
    residuals = _ResidualCache(blocks, binning)
    try:
        return [_grow_tree(residuals, binning, rate, depth) for rate in rates]
    finally:
        residuals.release()


def _grow_tree(
    residuals: _ResidualCache, binning: Binning, rate: float, depth: int
) -> Tree:
    histograms, levels = residuals.of_root(), []
    totals = histograms[:, 0].sum(axis=-1)
    tree = {1: Node(int(totals[0, 0]), _mean_residuals(totals)[0] * binning.unit)}
    for level in range(depth):
        if levels:
            histograms = _child_histograms(
                residuals, BinnedTree(levels), histograms, totals[0]
            )
        splits = []
        next_totals = np.zeros((2, 2 ** (level + 1)), np.int64)
        next_totals[:, ::2] = totals
        for node, feature, split_bin, gain, child_totals in _best_splits(histograms):
            splits.append((node, feature, split_bin))
            next_totals[:, 2 * node : 2 * node + 2] = child_totals
            node_id = 2**level + node
            threshold = binning.thresholds[feature][split_bin]
            tree[node_id] = Node(
                *tree[node_id][:2], gain * binning.unit**2, feature, threshold
            )
            for side, mean in enumerate(_mean_residuals(child_totals)):
                tree[2 * node_id + side] = Node(
                    int(child_totals[0, side]), mean * binning.unit
                )
        if not splits:
            break
        levels, totals = [*levels, splits], next_totals
    fitted_tree = BinnedTree(levels, np.rint(rate * _mean_residuals(totals)))
    residuals.subtract(fitted_tree, histograms, totals[0])
    residuals.expect(_expected_root(histograms, fitted_tree, rate))
    return tree


def _expected_root(histograms: np.ndarray, tree: BinnedTree, rate: float) -> np.ndarray:
    """Estimate the root histograms after subtracting ``tree``, given its deepest ``histograms``.

    Ignores the effect of each last-level split on the histograms of other features.
    """
    counts, sums = histograms
    steps = np.zeros(counts.shape) + rate * _mean_residuals(
        histograms[:, 0].sum(axis=-1, keepdims=True)
    )
    if len(tree.steps) > counts.shape[1]:
        for node, feature, split_bin in tree.levels[-1]:
            steps[feature, node] = tree.steps[
                2 * node + (np.arange(counts.shape[2]) > split_bin)
            ]
    return np.stack([counts, sums - counts * steps]).sum(axis=2, keepdims=True)


def _mean_residuals(totals: np.ndarray) -> np.ndarray:
    return totals[1] / np.maximum(totals[0], 1)


def _best_splits(histograms: np.ndarray) -> Iterator[tuple]:
    """Yield the best split of each node, skipping nodes with no positive gain.

    Each item is ``(node, feature, split_bin, gain, child_totals)``. Bins up to and including
    ``split_bin`` go to the left child.
    """
    for node in np.flatnonzero(histograms[0, 0].any(axis=-1)).tolist():
        left = histograms[:, :, node].cumsum(axis=-1)
        right, count = left[:, :, -1:] - left, left[0, 0, -1]
        gains = (_mean_residuals(left) - _mean_residuals(right)) ** 2 * (
            (left[0] / count) * (right[0] / count)
        )
        feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
        if gains[feature, split_bin] > 0:
            child_totals = np.column_stack(
                [side[:, feature, split_bin] for side in (left, right)]
            )
            yield node, feature, split_bin, gains[feature, split_bin], child_totals


def _child_histograms(
    residuals: _ResidualCache,
    tree: BinnedTree,
    parent_histograms: np.ndarray,
    counts: np.ndarray,
) -> np.ndarray:
    parents = np.array([node for node, *_ in tree.levels[-1]])
    smaller = 2 * parents + (counts[2 * parents + 1] < counts[2 * parents])
    histograms = np.zeros_like(parent_histograms).repeat(2, axis=2)
    # Rows of unsplit nodes go to the left child; the next tree's histograms still need them.
    histograms[:, :, ::2] = parent_histograms
    histograms[:, :, smaller] = residuals.of_nodes(tree, smaller.tolist())
    histograms[:, :, smaller ^ 1] = (
        parent_histograms[:, :, parents] - histograms[:, :, smaller]
    )
    return histograms


def as_mllib_model(
    spark: SparkSession,
    trees: list[Tree],
    rates: list[float],
    n_inputs: int,
    params: dict,
) -> GBTRegressionModel:
    """Convert the trees to an MLlib model by writing and loading its persistence format.

    MLlib has no other way to accept tree nodes from Python.
    """

    def build_metadata(class_name: str, **extra_fields) -> str:
        fields = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": class_name,
            "paramMap": params | {"impurity": "variance"},
            "defaultParamMap": {},
        }
        return json.dumps(fields | extra_fields)

    tree_metadata = build_metadata("DecisionTreeRegressionModel")
    weights = [
        (i, tree_metadata, rate / _gradient_scale(i)) for i, rate in enumerate(rates)
    ]
    model_metadata = build_metadata(
        "GBTRegressionModel", numFeatures=n_inputs, numTrees=len(trees)
    )
    datasets = {
        "metadata": ([(model_metadata,)], "value string", "text"),
        "treesMetadata": (
            weights,
            "treeID int, metadata string, weights double",
            "parquet",
        ),
        "data": (saved_nodes(trees), _NODES, "parquet"),
    }
    with checkpoint_folder(spark).transient_child() as tmp_dir:
        for name, (rows, schema, fmt) in datasets.items():
            small_frame(spark, rows, schema).coalesce(1).write.save(
                tmp_dir.child(name).path, fmt
            )
        return GBTRegressionModel.load(tmp_dir.path)


def as_arrays(
    node_rows: Iterable[Sequence], weights: Sequence[float], depth: int
) -> Trees:
    """Build an array-backed ensemble from rows in the ``saved_nodes`` format."""
    nodes = {(tree_id, node[0]): node for tree_id, node in node_rows}
    trees = Trees.unsplit(len(weights), depth)
    for tree_id, weight in enumerate(weights):
        slots = [nodes[tree_id, 0]]
        for slot in range(trees.feature.shape[1]):
            *_, left, right, (feature, thresholds, _) = node = slots[slot]
            if left < 0:
                slots += [node, node]
                continue
            slots += [nodes[tree_id, left], nodes[tree_id, right]]
            trees.feature[tree_id, slot], trees.threshold[tree_id, slot] = (
                feature,
                thresholds[0],
            )
        trees.value[tree_id] = [weight * prediction for _, prediction, *_ in slots]
    return trees


def saved_nodes(trees: list[Tree]) -> list[tuple]:
    """Serialize the trees as ``(treeID, nodeData)`` rows in MLlib's persistence format."""
    return [
        (n, node)
        for n, tree in enumerate(trees)
        for node in _saved_nodes(tree, _gradient_scale(n))
    ]


def _gradient_scale(tree_id: int) -> int:
    return _GRADIENT if tree_id else 1


def _saved_nodes(tree: Tree, scale: float) -> Iterator[tuple]:
    """Yield one tree's nodes in MLlib's ``nodeData`` format.

    Sums of squares are not tracked, so impurities are NaN. Neither scores nor importances use them.
    """
    mllib_ids = {node_id: mllib_id for mllib_id, node_id in enumerate(sorted(tree))}
    nan = float("nan")
    for node_id, mllib_id in mllib_ids.items():
        count, mean, gain, feature, threshold = tree[node_id]
        split = -1.0, -1, -1, (-1, [], -1)
        if gain is not None:
            children = mllib_ids[2 * node_id], mllib_ids[2 * node_id + 1]
            split = gain * scale**2, *children, (feature, [threshold], -1)
        yield mllib_id, mean * scale, nan, [
            count,
            count * mean * scale,
            nan,
        ], count, *split
