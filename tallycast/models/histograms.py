"""Executor-side histogram aggregation for gradient boosting: residuals by node, feature and bin.

A block is a bounded set of rows stored as a pair: a matrix of bin indices, with one array row per
feature, and the residuals. Residuals are fixed-point values (integer multiples of a small unit),
so sums do not depend on partitioning or row order.

Every pass sends all cached blocks to Python, so they are cached in a compact form. Features with
few distinct bin combinations, such as date fields, are dictionary-encoded into a bundle that
shares one code per row and one aggregation. A pass usually needs only a few rows of each block,
so it buffers rows from several blocks before aggregating.

This module is pickled by value, so it must not import anything from the package except ``trees``.
"""

import gc
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from tallycast.models.trees import input_matrix, matrix_of_arrays

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Block = tuple[np.ndarray, np.ndarray]

# (feature indices, code-to-bin lookup table, row codes). With one feature, the code is the bin.
Bundle = tuple[list[int], np.ndarray, np.ndarray]
# The low 32 bits of each residual, and the high bits in the smallest dtype that fits.
Halves = tuple[np.ndarray, np.ndarray]
CompactBlock = tuple[list[Bundle], Halves]

PACKED_ROWS = "bins binary, residuals binary"

_ROWS_PER_BLOCK = 100_000
_ROWS_PER_SUM = 50_000
_CODES_PER_BUNDLE = 2048
# Below this fraction of a block's rows, a node is faster to split by row indices than by a mask.
_SPARSE_SHARE = 1 / 16
_SPARSE_WORD_SHARE = 1 / 8
_WORKING_BYTES = 16 << 20
# A pass allocates far fewer objects than this; importing its libraries allocates far more.
_LIBRARY_OBJECTS = 10_000


class Binning(NamedTuple):
    """Bin thresholds for each feature and the fixed-point unit of the residuals."""

    thresholds: list[np.ndarray]
    unit: float

    @property
    def width(self) -> int:
        return max(map(len, self.thresholds)) + 1

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.width - 1)

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Encode each batch (feature columns, then the label) as one ``PACKED_ROWS`` row."""
        _keep_working_memory()
        for batch in batches:
            *features, labels = columns = input_matrix(batch, batch.schema.names).T
            if not np.isfinite(columns).all():
                raise ValueError(
                    "The inputs and labels of a fit must be finite numbers"
                )
            bins = np.array(
                list(map(np.searchsorted, self.thresholds, features)), self.bin_type
            )
            residuals = np.rint(labels / self.unit)
            yield pa.record_batch(
                {"bins": [bins.tobytes()], "residuals": [residuals.tobytes()]}
            )

    def pack_arrays(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Like ``pack``, but for a single array column, which Spark serializes to Arrow faster."""
        return self.pack(_to_record_batch(batch[0]) for batch in batches if len(batch))

    def blocks(self, packed: Iterator[Sequence[bytes]]) -> Iterator[Block]:
        """Decode ``PACKED_ROWS`` rows and combine them into blocks."""
        _keep_working_memory()
        buffer = []
        for bins, residuals in packed:
            if not residuals:
                continue
            bin_matrix = np.frombuffer(bins, self.bin_type).reshape(
                len(self.thresholds), -1
            )
            buffer.append((bin_matrix, np.frombuffer(residuals)))
            if sum(len(part) for _, part in buffer) >= _ROWS_PER_BLOCK:
                yield _sort_by_label(buffer)
                buffer = []
        if buffer:
            yield _sort_by_label(buffer)


class Selection(NamedTuple):
    """A fit's binning, columns (features, then label) and optional flag column (1 in its rows)."""

    binning: Binning
    columns: list[str]
    flag: str | None = None


def pack_selections(
    selections: list[Selection], names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch of ``names`` arrays as one row: a ``PACKED_ROWS`` struct per selection."""
    for batch in filter(len, batches):
        columns, parts = None, {}
        for i, (binning, selected_names, flag) in enumerate(selections):
            if selected_names == names:
                packed = binning.pack_arrays([batch])
            else:
                columns = columns or _to_record_batch(batch[0]).rename_columns(names)
                data = columns.select(selected_names)
                packed = binning.pack(
                    [data.filter(np.asarray(columns[flag]) == 1) if flag else data]
                )
            parts[f"part_{i}"] = next(packed).to_struct_array()
        yield pa.record_batch(parts)


def _to_record_batch(arrays: pa.ListArray) -> pa.RecordBatch:
    columns = matrix_of_arrays(arrays).T
    return pa.record_batch({str(i): column.copy() for i, column in enumerate(columns)})


def _sort_by_label(parts: list[Block]) -> Block:
    """Concatenate the parts into one block sorted by label.

    Rows with similar labels tend to share nodes, and adjacent rows are faster to gather.
    """
    bins, residuals = map(np.hstack, zip(*parts, strict=True))
    order = residuals.argsort()
    return bins.take(order, axis=1), residuals[order]


def compact(block: Block) -> CompactBlock:
    """Compress a block by bundling its features and packing its residuals.

    Each feature joins the bundle where it adds the fewest codes, or starts one if none has room.
    """
    bins, residuals = block
    bundles = []
    for feature, column in enumerate(bins):
        n_bins, candidates = int(column.max()) + 1, []
        for bundle_idx, (_, lookup, codes) in enumerate(bundles):
            if max(lookup.shape[1], n_bins) > _CODES_PER_BUNDLE:
                continue
            pairs = codes.astype(np.intp) * n_bins + column
            seen = np.zeros(lookup.shape[1] * n_bins, bool)
            seen[pairs] = True
            if (n_codes := np.count_nonzero(seen)) <= _CODES_PER_BUNDLE:
                candidates.append((n_codes - lookup.shape[1], bundle_idx, pairs, seen))
        if not candidates:
            bundles.append(
                ([feature], np.arange(n_bins).astype(bins.dtype)[None], column)
            )
            continue
        _, bundle_idx, pairs, seen = min(candidates)
        features, lookup, _ = bundles[bundle_idx]
        old_codes, feature_bins = np.divmod(np.flatnonzero(seen), n_bins)
        codes = np.zeros(len(seen), np.min_scalar_type(len(feature_bins) - 1))
        codes[seen] = np.arange(len(feature_bins))
        lookup = np.vstack([lookup[:, old_codes], feature_bins.astype(bins.dtype)])
        bundles[bundle_idx] = (
            [*features, feature],
            np.ascontiguousarray(lookup),
            codes.take(pairs),
        )
    return bundles, _pack_residuals(residuals)


def _pack_residuals(residuals: np.ndarray) -> Halves:
    integers = residuals.astype(np.int64)
    high = integers >> 32
    return integers.astype(np.uint32), high.astype(
        np.min_scalar_type(-1 - np.abs(high).max())
    )


def _keep_working_memory() -> None:
    """Allocate and free a large array so that the C allocator retains freed memory.

    The allocator retains only up to twice the largest allocation it has freed. Without a large
    one, every block would request its arrays from the OS again, page by page.
    """
    np.empty(_WORKING_BYTES, np.uint8)


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return ``values[places]`` for in-range indices, twice as fast as a bounds-checked lookup."""
    return values.take(places, mode="wrap")


class _LazyBinColumns(dict):
    """Bin indices by feature, decoded from the feature's bundle on first access."""

    def __init__(self, bundles: list[Bundle]):
        self.bundles = bundles
        self.n_rows = len(bundles[0][-1])
        self._bundle_of = {
            feature: bundle for bundle in bundles for feature in bundle[0]
        }

    def __missing__(self, feature: int) -> np.ndarray:
        features, lookup, codes = self._bundle_of[feature]
        self[feature] = (
            _take_unchecked(lookup[features.index(feature)], codes)
            if len(features) > 1
            else codes
        )
        return self[feature]

    def divide(
        self, rows: np.ndarray, feature: int, split_bin: int
    ) -> tuple[np.ndarray, ...]:
        """Split ``rows`` into left and right sets. Each set is a boolean mask or row indices."""
        if rows.dtype == bool and np.count_nonzero(rows) > _SPARSE_SHARE * self.n_rows:
            right = self[feature] > split_bin
            right &= rows
            return rows ^ right, right
        features, lookup, codes = self._bundle_of[feature]
        rows = _mask_to_indices(rows)
        goes_right = (
            _take_unchecked(
                lookup[features.index(feature)], _take_unchecked(codes, rows)
            )
            > split_bin
        )
        return rows.compress(~goes_right), rows.compress(goes_right)


def _mask_to_indices(rows: np.ndarray) -> np.ndarray:
    """Convert a boolean mask to row indices. Sparse masks are scanned eight rows at a time."""
    if rows.dtype != bool:
        return rows
    bitmap = np.packbits(rows)
    if np.count_nonzero(bitmap) > _SPARSE_WORD_SHARE * len(bitmap):
        return rows.nonzero()[0]
    (byte_indices,) = (bitmap != 0).nonzero()
    (bit_indices,) = (
        np.unpackbits(_take_unchecked(bitmap, byte_indices)).view(bool).nonzero()
    )
    return _take_unchecked(byte_indices << 3, bit_indices >> 3) | (bit_indices & 7)


class BinnedTree(NamedTuple):
    """A decision tree over bin indices, with nodes numbered from 0 within each level.

    Attributes:
        levels: The splits of each level, as (node, feature, highest bin that goes left).
            Rows of a node without a split go left.
        steps: The value each leaf subtracts from its rows' residuals, in fixed-point units.
    """

    levels: list[list[tuple[int, int, int]]]
    steps: np.ndarray | None = None

    def nodes_of(self, bins: _LazyBinColumns) -> np.ndarray:
        """Return the leaf index of each row.

        Evaluated bottom-up, so last-level splits, half of the total, need only a comparison.
        """
        dtype = np.min_scalar_type(2 ** len(self.levels) - 1)
        zeros, children = np.zeros(bins.n_rows, dtype), {}
        for height, splits in enumerate(reversed(self.levels)):
            parents = {
                node // 2: offsets
                for node, offsets in children.items()
                if node % 2 == 0
            }
            for node, feature, split_bin in splits:
                offsets = (
                    (bins[feature] > split_bin).view(np.uint8).astype(dtype, copy=False)
                )
                if height:
                    left = children.get(2 * node, zeros)
                    delta = children.pop(2 * node + 1, zeros) - left
                    delta += 2**height
                    offsets *= delta
                    offsets += left
                parents[node] = offsets
            children = parents
        return children.get(0, zeros)

    def rows_of(self, wanted: Sequence[int], bins: _LazyBinColumns) -> list[np.ndarray]:
        """Return the row indices of each ``wanted`` leaf, evaluating only its ancestor splits."""
        node_rows = {0: np.ones(bins.n_rows, bool)}
        for level, splits in enumerate(self.levels, start=1):
            children = {2 * node: rows for node, rows in node_rows.items()}
            for node, *split in splits:
                if node in node_rows:
                    children[2 * node], children[2 * node + 1] = bins.divide(
                        node_rows[node], *split
                    )
            ancestors = {node >> (len(self.levels) - level) for node in wanted}
            node_rows = {
                node: rows for node, rows in children.items() if node in ancestors
            }
        return [_mask_to_indices(node_rows.get(node, np.arange(0))) for node in wanted]


def subtract(trees: Sequence[BinnedTree], block: CompactBlock) -> CompactBlock:
    """Return the block with the trees' predictions subtracted from its residuals."""
    bundles, halves = block
    return bundles, _pack_residuals(
        _compute_residuals(trees, _LazyBinColumns(bundles), halves)
    )


def _compute_residuals(
    trees: Sequence[BinnedTree], bins: _LazyBinColumns, halves: Halves
) -> np.ndarray:
    low, high = halves
    residuals = high * 2.0**32
    residuals += low
    for tree in trees:
        residuals -= _take_unchecked(tree.steps, tree.nodes_of(bins))
    return residuals


def run_pass(
    trees: list[tuple | None],
    wanted: list[int],
    shape: tuple[int, int],
    blocks: Iterator[CompactBlock],
) -> Iterator[np.ndarray]:
    """Run ``sum_by_bin`` with the pending, current and surplus trees given as plain tuples."""
    _freeze_gc()
    *pending_trees, tree, surplus_tree = (
        fields and BinnedTree(*fields) for fields in trees
    )
    return sum_by_bin(pending_trees, tree, wanted, shape, blocks, surplus_tree)


def _freeze_gc() -> None:
    """Freeze live objects so garbage collection does not rescan imports after every task."""
    if len(gc.get_objects()) > _LIBRARY_OBJECTS:
        gc.collect()
        gc.freeze()


def sum_by_bin(
    pending_trees: Sequence[BinnedTree],
    tree: BinnedTree,
    wanted: list[int],
    shape: tuple[int, int],
    blocks: Iterator[CompactBlock],
    surplus_tree: BinnedTree | None = None,
) -> Iterator[np.ndarray]:
    """Aggregate row counts and residual sums by feature, ``wanted`` leaf of ``tree``, and bin.

    ``pending_trees`` are finished trees not yet subtracted from the blocks' residuals, and
    ``shape`` is (n_features, n_bins). If ``surplus_tree`` is given, one extra histogram is
    appended. It counts the rows with a nonzero leaf value in that tree and sums those values.
    """

    def get_residuals(
        bundles: list[Bundle], halves: Halves, places: np.ndarray
    ) -> tuple:
        return places, _compute_residuals(
            pending_trees, _LazyBinColumns(bundles), halves
        )

    def get_leaf_values(
        bundles: list[Bundle], halves: Halves, places: np.ndarray
    ) -> tuple:
        return np.zeros_like(places), _take_unchecked(
            surplus_tree.steps[surplus_tree.steps != 0], places
        )

    n_features, n_bins = shape
    accumulators = [
        _HistogramAccumulator(
            tree, wanted, (n_features, len(wanted), n_bins), get_residuals
        )
    ]
    if surplus_tree is not None:
        leaves = np.flatnonzero(surplus_tree.steps).tolist()
        accumulators.append(
            _HistogramAccumulator(
                surplus_tree, leaves, (n_features, 1, n_bins), get_leaf_values
            )
        )
    _keep_working_memory()
    for bundles, halves in blocks:
        bins = _LazyBinColumns(bundles)
        for acc in accumulators:
            acc.add(bins, halves)
    yield np.concatenate([acc.finish() for acc in accumulators], axis=2)


class _HistogramAccumulator:
    """Accumulates histograms by feature, slot and bin for the rows in a tree's ``wanted`` leaves.

    ``weight_fn`` takes a batch's bundles, packed residuals and indices into ``wanted``. It returns
    each row's histogram slot and the value to sum.
    """

    def __init__(
        self, tree: BinnedTree, wanted: list[int], shape: tuple, weight_fn: Callable
    ):
        self._tree = tree
        self._wanted = wanted
        self._weigh = weight_fn
        self._totals = np.zeros((*shape, 2), np.int64)
        self._waiting = []
        self._n_waiting = 0
        self._layout = None

    def add(self, bins: _LazyBinColumns, halves: Halves) -> None:
        node_rows = self._tree.rows_of(self._wanted, bins)
        sizes = list(map(len, node_rows))
        if not any(sizes):
            return
        rows = np.concatenate(node_rows)
        layout = [features for features, *_ in bins.bundles]
        if layout != self._layout or self._n_waiting + len(rows) > _ROWS_PER_SUM:
            self._add_waiting()
        bundles = [
            (features, lookup, _take_unchecked(codes, rows))
            for features, lookup, codes in bins.bundles
        ]
        positions = np.arange(len(sizes)).repeat(sizes)
        self._waiting.append(
            (bundles, *(_take_unchecked(half, rows) for half in halves), positions)
        )
        self._n_waiting, self._layout = self._n_waiting + len(rows), layout

    def finish(self) -> np.ndarray:
        self._add_waiting()
        return np.moveaxis(self._totals, -1, 0)

    def _add_waiting(self) -> None:
        if not self._waiting:
            return
        bundles_by_block, *columns = zip(*self._waiting, strict=True)
        bundles = list(map(_concat_bundles, zip(*bundles_by_block, strict=True)))
        low, high, positions = map(np.concatenate, columns)
        # Pack each row's count and value into a complex number so one addition updates both.
        weights = np.ones(len(positions), complex)
        slots, weights.imag = self._weigh(bundles, (low, high), positions)
        sums = np.zeros(self._totals.shape[:-1], complex)
        _add_rows(sums, bundles, slots, weights)
        self._totals += sums.view(float).reshape(self._totals.shape).astype(np.int64)
        self._waiting, self._n_waiting = [], 0


def _concat_bundles(parts: Sequence[Bundle]) -> Bundle:
    """Concatenate bundles of the same features, offsetting codes into the merged lookup table."""
    (features, *_), lookups, codes = zip(*parts, strict=True)
    if len(features) == 1:
        return features, max(lookups, key=np.size), np.concatenate(codes)
    offsets = np.cumsum([0, *(lookup.shape[1] for lookup in lookups[:-1])])
    return (
        features,
        np.hstack(lookups),
        np.concatenate(list(map(np.add, codes, offsets))),
    )


def _add_rows(
    sums: np.ndarray, bundles: list[Bundle], slots: np.ndarray, weights: np.ndarray
) -> None:
    """Add weights to ``sums`` by feature, slot and bin, pre-aggregating by code when cheaper."""
    _, n_slots, n_bins = sums.shape
    slot_offsets = slots * n_bins
    for features, lookup, codes in bundles:
        if len(features) == 1:
            np.add.at(sums[features[0]].ravel(), slot_offsets + codes, weights)
            continue
        offsets = slot_offsets
        values = weights
        n_codes = lookup.shape[1]
        if 2 * n_slots * n_codes < len(weights):
            code_sums = np.zeros(n_slots * n_codes, complex)
            np.add.at(code_sums, slots * n_codes + codes, weights)
            nonzero = np.flatnonzero(code_sums.real > 0)
            offsets = nonzero // n_codes * n_bins
            codes = nonzero % n_codes
            values = code_sums[nonzero]
        for feature, bins in zip(
            features, lookup.take(codes, axis=1, mode="wrap"), strict=True
        ):
            np.add.at(sums[feature].ravel(), offsets + bins, values)
