"""Tests for the global gradient-boosted tree model, using MLlib as the reference."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import col, expr, lit, when

from tallycast.columns import CHILDREN, CENSUS_DATE, SHELTER_ID
from tallycast.models import growing, histograms
from tallycast.models.boosting import BoostingSettings, ModelVariant, fit, fit_variants
from tallycast.models.histograms import BinnedTree, Binning, compact, sum_by_bin
from tallycast.runtime import small_frame
from tallycast.series import LAG_1, SHELTER_SERIES
from tallycast.sources.catalog import columns_ddl

INPUTS = SHELTER_SERIES.inputs
SETTINGS = BoostingSettings(n_trees=7, max_depth=3, max_bins=16)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(5)
    inputs = rng.normal(size=(3_000, len(INPUTS)))
    inputs[:, 1], inputs[:, 2] = rng.integers(0, 4, len(inputs)), 1
    labels = 9 * inputs[:, 0] + inputs[:, 1] ** 2 + 4 * inputs[:, 5] * inputs[:, 6]
    samples = np.column_stack([labels, inputs]).tolist()
    schema = f"{SHELTER_ID} bigint, {CENSUS_DATE} date, {columns_ddl((CHILDREN, *INPUTS), 'double')}"
    return small_frame(
        spark, [(n, date(2025, 1, 1), *r) for n, r in enumerate(samples)], schema
    )


@pytest.fixture(scope="module")
def model(rows):
    return fit(rows, settings=SETTINGS)


def collect_scores(df) -> list[float]:
    return [
        row.score
        for row in df.select(SHELTER_ID, "score").orderBy(SHELTER_ID).collect()
    ]


def test_scores_and_feature_importances_match_mllib(rows, model):
    vectors = VectorAssembler(inputCols=list(INPUTS), outputCol="features").transform(
        rows
    )
    regressor = GBTRegressor(maxIter=7, maxDepth=3, maxBins=16, stepSize=0.05)
    mllib_model = regressor.setLabelCol(CHILDREN).setPredictionCol("score").fit(vectors)
    np.testing.assert_allclose(
        collect_scores(model.score(rows)),
        collect_scores(mllib_model.transform(vectors)),
        atol=1e-6,
    )
    expected_importances = dict(
        zip(INPUTS, mllib_model.featureImportances.toArray(), strict=True)
    )
    assert dict(model.importances()) == pytest.approx(expected_importances)


def test_fit_is_independent_of_partitioning(rows, model):
    with patch.multiple(growing, _MIN_ROWS_PER_TASK=300, _MAX_HISTOGRAMS_TO_COLLECT=1):
        distributed_model = fit(rows.repartition(7), settings=SETTINGS)
    assert collect_scores(distributed_model.score(rows)) == collect_scores(
        model.score(rows)
    )


def test_cached_row_uses_one_byte_per_feature_plus_residual():
    binning = Binning([np.arange(255) + 0.5] * 2, unit=0.5)
    batch = pa.record_batch(
        {"a": [0, 255, 7], "b": [900.0, -1.0, 0.5], "label": [1.0, 2.0, -3.5]}
    )
    (packed,) = (
        list(part.to_pylist()[0].values()) for part in binning.pack(iter([batch]))
    )
    assert sum(map(len, packed)) == 3 * (2 + 8)
    ((bins, residuals),) = binning.blocks(iter([packed]))
    assert sorted(zip(*bins, residuals, strict=True)) == [
        (0, 255, 2),
        (7, 0, -7),
        (255, 0, 4),
    ]


def test_fit_raises_on_null_feature(rows):
    null_lag_df = rows.withColumn(LAG_1, when(col(SHELTER_ID) > 0, col(LAG_1)))
    with pytest.raises(Exception, match="must be finite"):
        fit(null_lag_df, settings=SETTINGS)


@pytest.fixture(scope="module")
def block():
    """Return bins and residuals for four city-level, two calendar and two independent features."""
    rng = np.random.default_rng(3)
    city_bins = rng.integers(0, 256, (4, 400))[:, rng.integers(0, 400, 20_000)]
    other_bins = [rng.integers(0, n_bins, 20_000) for n_bins in (12, 7, 256, 256)]
    residuals = rng.integers(-(2**36), 2**36, 20_000).astype(float)
    return np.vstack([city_bins, *other_bins]).astype(np.uint8), residuals


def test_compact_bundles_correlated_features(block):
    bundles, residual_parts = compact(block)
    assert [feature_indices for feature_indices, *_ in bundles] == [
        [0, 1, 2, 3],
        [4, 5],
        [6],
        [7],
    ]
    assert sum(codes.itemsize for *_, codes in bundles) == 5
    assert sum(part.itemsize for part in residual_parts) == 5


@pytest.mark.parametrize("wanted", [[0, 1, 2, 3], [1, 2], [0], [3]])
def test_compacted_block_produces_exact_histograms(block, wanted):
    bins, residuals = block
    tree = BinnedTree([[(0, 6, 2)], [(0, 1, 99)]])
    previous_tree = BinnedTree([[(0, 4, 5)]], np.array([-7.0, 2.0**33]))
    nodes = np.where(bins[6] > 2, 2, bins[1] > 99)
    updated_residuals = (residuals - np.where(bins[4] > 5, 2**33, -7)).astype(np.int64)
    expected = np.zeros((2, 8, 4, 256), np.int64)
    for column, counts, sums in zip(bins, *expected, strict=True):
        np.add.at(counts, (nodes, column), 1)
        np.add.at(sums, (nodes, column), updated_residuals)
    (actual,) = sum_by_bin(
        [previous_tree], tree, wanted, (8, 256), iter([compact(block)])
    )
    np.testing.assert_array_equal(actual, expected[:, :, wanted])


def test_speculative_root_split_reduces_passes_without_changing_scores(rows):
    def fit_and_count_passes() -> tuple[int, list[float]]:
        real_sum = growing._ResidualCache._sum
        with patch.object(
            growing._ResidualCache, "_sum", autospec=True, side_effect=real_sum
        ) as sum_spy:
            scores = collect_scores(fit(rows, settings=SETTINGS).score(rows))
        return sum_spy.call_count, scores

    n_passes, scores = fit_and_count_passes()
    with patch.object(growing, "_expected_root", return_value=np.zeros((2, 1, 1, 1))):
        assert fit_and_count_passes() == (SETTINGS.n_trees * SETTINGS.max_depth, scores)
    assert n_passes < SETTINGS.n_trees * SETTINGS.max_depth


def test_only_first_training_pass_aggregates_all_rows(rows):
    real_sum = growing._ResidualCache._sum
    max_node_sizes = []

    def record_max_node_size(*args) -> np.ndarray:
        node_histograms = real_sum(*args)
        max_node_sizes.append(node_histograms[0, 0].sum(axis=-1).max())
        return node_histograms

    with patch.object(growing._ResidualCache, "_sum", record_max_node_size):
        n_rows = fit(rows, settings=SETTINGS).train_rows
    assert max_node_sizes[0] == n_rows
    assert max(max_node_sizes[1:]) <= n_rows / 2


@pytest.mark.parametrize(
    "label",
    [
        CHILDREN,
        f"if({INPUTS[1]} > 1, 1000, 0)",
        f"if({INPUTS[1]} > 1, 1000, {CHILDREN})",
    ],
    ids=["full", "all_branches_end_early", "one_branch_ends_early"],
)
def test_derived_root_histograms_match_full_aggregation(rows, label):
    real_of_root = growing._ResidualCache.of_root
    matches = []

    def compare_root_histograms(cache: growing._ResidualCache) -> np.ndarray:
        derived = real_of_root(cache)
        matches.append(np.array_equal(derived, cache._sum(BinnedTree([]), [0])))
        return derived

    with patch.object(growing._ResidualCache, "of_root", compare_root_histograms):
        fit(rows.withColumn(CHILDREN, expr(label)), settings=SETTINGS)
    assert matches == [True] * SETTINGS.n_trees


def test_small_selections_are_batched_across_blocks_with_exact_sums(block):
    bins, residuals = block
    # The second block has different codes and narrower residuals; the third has different bundles.
    blocks = list(
        map(compact, [block, (bins // 2, residuals % 9), (bins[::-1], residuals)])
    )
    tree = BinnedTree([[(0, 6, 9)], [(0, 1, 99), (1, 7, 250)]])
    surplus_tree = BinnedTree(tree.levels, np.array([0.0, -3.0, 0.0, 5.0]))

    def compute_histograms(*input_blocks: tuple) -> np.ndarray:
        return next(
            sum_by_bin(
                [surplus_tree], tree, [0, 3], (8, 256), iter(input_blocks), surplus_tree
            )
        )

    with patch.object(
        histograms, "_add_rows", side_effect=histograms._add_rows
    ) as add_rows_spy:
        batched = compute_histograms(*blocks)
    assert (
        add_rows_spy.call_count == 4
    ), "the nodes and the surplus, once for each kind of bundles"
    np.testing.assert_array_equal(batched, sum(map(compute_histograms, blocks)))


def test_pack_arrays_matches_columnar_packing():
    binning = Binning([np.arange(255) + 0.5] * 2, unit=0.5)
    column_batch = pa.record_batch(
        {"a": [255, 7], "b": [-1.0, 0.5], "label": [2.0, -3.5]}
    )
    array_batch = pa.record_batch(
        {"numbers": [[0, 900.0, 1.0], [255, -1.0, 2.0], [7, 0.5, -3.5]]}
    )
    packed = binning.pack_arrays(iter([array_batch[:0], array_batch[1:]]))
    assert list(packed) == list(binning.pack(iter([column_batch])))


def test_vectorized_scoring_matches_mllib(rows, model, capsys):
    scored_df = model.score(rows)
    scored_df.explain()
    assert "ArrowEvalPython" in capsys.readouterr().out
    assembler = VectorAssembler(
        inputCols=list(INPUTS), outputCol=model.estimator.getFeaturesCol()
    )
    mllib_df = model.estimator.transform(assembler.transform(rows))
    expected = collect_scores(
        mllib_df.withColumnRenamed(model.estimator.getPredictionCol(), "score")
    )
    np.testing.assert_allclose(collect_scores(scored_df), expected, rtol=0, atol=1e-12)
    assert collect_scores(replace(model, trees=None).score(rows)) == collect_scores(
        scored_df
    )


@pytest.mark.parametrize("gap", [None, float("nan")])
def test_scoring_raises_on_null_or_nan_feature(rows, model, gap):
    with pytest.raises(Exception, match="must not be null or NaN"):
        model.score(rows.withColumn(LAG_1, lit(gap).cast("double"))).collect()


def test_training_passes_do_not_serialize_aggregation_code(rows):
    real_dumps = CloudPickleSerializer.dumps
    payloads = []

    def record_payload(*args) -> bytes:
        payloads.append(real_dumps(*args))
        return payloads[-1]

    with patch.object(CloudPickleSerializer, "dumps", record_payload):
        fit(rows, settings=SETTINGS)
    assert len(payloads) > SETTINGS.n_trees
    assert not any(b"_add_rows" in payload for payload in payloads)


def test_fit_variants_matches_individual_fits(rows):
    settings = replace(SETTINGS, n_trees=2)
    shelter_id = col(SHELTER_ID)
    null_lag_df = rows.withColumn(LAG_1, when(shelter_id > 0, col(LAG_1)))
    variants = [
        ModelVariant(settings=settings, where=shelter_id.between(1, 200)),
        ModelVariant(settings=settings, where=shelter_id < 0),
        ModelVariant(
            settings=replace(settings, max_bins=8), base=LAG_1, where=col(LAG_1) > 0
        ),
        ModelVariant(replace(SHELTER_SERIES, lags=()), replace(settings, max_depth=2)),
    ]
    for variant, actual in zip(
        variants, fit_variants(null_lag_df, variants), strict=True
    ):
        expected = fit(null_lag_df.filter(variant.is_example), *variant[:3])
        assert replace(actual, estimator=None) == replace(expected, estimator=None)
        np.testing.assert_equal(actual.trees, expected.trees)


def test_staged_squared_and_absolute_errors_match_mllib(rows, model):
    assembler = VectorAssembler(
        inputCols=list(INPUTS), outputCol=model.estimator.getFeaturesCol()
    )
    errors = model.staged_errors(rows)
    for loss in ("squared", "absolute"):
        expected = model.estimator.evaluateEachIteration(
            assembler.transform(rows), loss
        )
        np.testing.assert_allclose(errors[loss], expected, rtol=1e-12)
    assert (
        np.isnan(model.staged_losses(rows.limit(0), "squared")).sum()
        == SETTINGS.n_trees
    )


@pytest.mark.parametrize("n_marked", [0, 1, 40, 9_000])
def test_mask_to_indices_matches_flatnonzero_and_bit_packs_sparse_masks(n_marked):
    mask = np.zeros(10_003, bool)
    mask[
        -1 - np.random.default_rng(1).integers(0, len(mask), n_marked) * (n_marked > 1)
    ] = True
    with patch.object(np, "unpackbits", side_effect=np.unpackbits) as unpackbits_spy:
        np.testing.assert_array_equal(
            histograms._mask_to_indices(mask), np.flatnonzero(mask)
        )
    assert unpackbits_spy.called == (n_marked < 9_000)


@pytest.mark.parametrize("depth", [0, 3, 8, 9])
def test_bottom_up_leaf_assignment_matches_top_down_traversal(block, depth):
    bins, _ = block
    rng, levels, expected = (
        np.random.default_rng(depth),
        [],
        np.zeros(bins.shape[1], int),
    )
    for level in range(depth):
        nodes = [node for node in range(2**level) if node % 3 != 1]
        levels.append(
            [(node, int(rng.integers(8)), int(rng.integers(255))) for node in nodes]
        )
        expected = 2 * expected + sum(
            (expected == n) & (bins[f] > threshold) for n, f, threshold in levels[-1]
        )
    columns = histograms._LazyBinColumns(compact(block)[0])
    np.testing.assert_array_equal(BinnedTree(levels).nodes_of(columns), expected)
