"""Distributed training and scoring of gradient-boosted regression trees."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, lit, struct, when, xxhash64

from tallycast.columns import SCORE
from tallycast.errors import SchemaError
from tallycast.functions.metrics import error_metrics
from tallycast.models import growing
from tallycast.models.histograms import Binning, Selection
from tallycast.models.trees import Trees, matrix_of_arrays
from tallycast.operators.schema import select_by_name, require_columns
from tallycast.operators.versions import STANDARD_VERSION, FeatureVersion
from tallycast.runtime import run_concurrently, scratch_path
from tallycast.series import SHELTER_SERIES, SeriesSpec
from tallycast.sources.files import Folder

_FEATURES_COL = "_inputs"
_LABEL_COL = "_label"
_LOSSES = ("squared", "absolute")
_METADATA_FILE = "model.json"
_ESTIMATOR_DIR = "estimator"


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 150
    max_depth: int = 5
    learning_rate: float = 0.1
    max_bins: int = 256
    seed: int = 42


DEFAULT_SETTINGS = BoostingSettings()


class ModelVariant(NamedTuple):
    """Arguments for one ``fit`` call, with an optional ``where`` filter on the training rows."""

    spec: SeriesSpec = SHELTER_SERIES
    settings: BoostingSettings = DEFAULT_SETTINGS
    base: str | None = None
    where: Column | None = None

    @property
    def is_example(self) -> Column:
        return lit(True) if self.where is None else self.where

    @property
    def label(self) -> Column:
        return _label(self.spec.target, self.base).cast("double")


@dataclass(frozen=True)
class BoostedModel:
    """A fitted tree ensemble and its ordered input columns.

    Fitting on an empty DataFrame gives a model with no estimator, whose ``score`` returns no rows.
    Jobs on an empty table therefore produce empty results with the expected schema.

    Attributes:
        features: The feature version used for training, which is also required for scoring.
        base: An input column subtracted from the target for training and added back to scores.
        split: The holdout strategy used by the training job.
        trees: The estimator's nodes as arrays, if cached during fitting or loading.
    """

    estimator: GBTRegressionModel | None
    inputs: tuple[str, ...]
    target: str
    train_rows: int
    features: FeatureVersion = STANDARD_VERSION
    base: str | None = None
    split: str | None = None
    trees: Trees | None = field(default=None, compare=False, repr=False)

    @property
    def is_fitted(self) -> bool:
        return self.estimator is not None

    def require_features(self, version: FeatureVersion | None) -> None:
        """Raise ``SchemaError`` if the model was fitted on a different feature version."""
        if version not in (None, self.features):
            raise SchemaError(
                f"A model fitted on {self.features} cannot score rows of {version}"
            )

    def score(self, df: DataFrame, output_col: str = SCORE) -> DataFrame:
        """Append a column of unrounded predictions.

        Raises ``SchemaError`` if an input column is missing or the feature version does not match.
        """
        self.require_features(FeatureVersion.of(df))
        require_columns(df, self.inputs, "The model's input")
        if not self.is_fitted:
            return df.withColumn(output_col, lit(None).cast("double")).limit(0)
        trees = self.to_trees(df.sparkSession)

        @arrow_udf("double")
        def boosted_score(inputs: pa.Array) -> pa.Array:
            return pa.array(sum(trees.steps_by_tree(matrix_of_arrays(inputs))))

        raw_score = boosted_score(growing.as_double_array(self.inputs))
        score = col(self.base) + raw_score if self.base else raw_score
        return df.select("*", score.alias(output_col))

    def evaluate(self, df: DataFrame) -> Row:
        """Return the model's ``n``, ``mse``, ``rmse`` and ``mae`` on labelled rows."""
        error = col(SCORE) - col(self.target)
        return (
            self.score(df).agg(*error_metrics(error, "n", "mse", "rmse", "mae")).first()
        )

    def staged_losses(self, df: DataFrame, loss: str) -> list[float]:
        """Compute the mean ``squared`` or ``absolute`` error after each tree in a single pass."""
        return self.staged_errors(df)[loss]

    def staged_errors(self, df: DataFrame) -> dict[str, list[float]]:
        """Compute both ``staged_losses`` metrics in a single pass. They are NaN for empty input."""
        require_columns(df, self.inputs, "The model's input")
        trees = self.to_trees(df.sparkSession)

        def sum_errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(trees.value), 3))
            for batch in filter(len, batches):
                matrix = matrix_of_arrays(batch[0])
                errors = matrix[:, -1].copy()
                for tree_idx, contributions in enumerate(
                    trees.steps_by_tree(matrix[:, :-1])
                ):
                    errors -= contributions
                    sums[tree_idx] += (
                        len(errors),
                        np.square(errors).sum(),
                        np.abs(errors).sum(),
                    )
            columns = [np.arange(len(sums)), *sums.T]
            yield pa.record_batch(columns, names=["tree", "n", *_LOSSES])

        labelled = df.withColumn(_LABEL_COL, _label(self.target, self.base))
        means = (
            labelled.select(
                growing.as_double_array([*self.inputs, _LABEL_COL]).alias("numbers")
            )
            .mapInArrow(
                sum_errors, "tree bigint, n double, squared double, absolute double"
            )
            .filter("n > 0")
            .groupBy("tree")
            .agg(*((F.sum(loss) / F.sum("n")).alias(loss) for loss in _LOSSES))
            .collect()
        )
        nan_losses = [float("nan")] * len(trees.value)
        return {
            loss: [row[loss] for row in sorted(means)] or nan_losses for loss in _LOSSES
        }

    def importances(self) -> list[tuple[str, float]]:
        """Return feature importances (fraction of squared-error reduction) in descending order."""
        scores = [0.0] * len(self.inputs)
        if self.is_fitted:
            scores = self.estimator.featureImportances.toArray().tolist()
        return sorted(
            zip(self.inputs, scores, strict=True), key=lambda pair: (-pair[1], pair[0])
        )

    def save(self, folder: Folder) -> None:
        if self.is_fitted:
            self.estimator.save(folder.child(_ESTIMATOR_DIR).path)
        metadata = asdict(replace(self, estimator=None))
        del metadata["trees"]
        folder.write_json(_METADATA_FILE, metadata)

    @classmethod
    def load(cls, folder: Folder) -> "BoostedModel":
        metadata = folder.read_json(_METADATA_FILE)
        path = folder.child(_ESTIMATOR_DIR).path
        estimator = GBTRegressionModel.load(path) if metadata["train_rows"] else None
        inputs = tuple(metadata["inputs"])
        features = FeatureVersion(**metadata["features"])
        trees = (
            _read_trees(folder.spark, path, estimator)
            if metadata["train_rows"]
            else None
        )
        overrides = {
            "estimator": estimator,
            "inputs": inputs,
            "features": features,
            "trees": trees,
        }
        return cls(**metadata | overrides)

    def to_trees(self, spark: SparkSession) -> Trees:
        """Return the trees as arrays. MLlib only exposes nodes to Python through a saved model."""
        if not self.is_fitted:
            return Trees.unsplit(n_trees=0, depth=0)
        if self.trees is not None:
            return self.trees
        path = scratch_path(spark)
        self.estimator.save(path)
        return _read_trees(spark, path, self.estimator)


def _read_trees(spark: SparkSession, path: str, estimator: GBTRegressionModel) -> Trees:
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect()
    return growing.as_arrays(nodes, estimator.treeWeights, estimator.getMaxDepth())


def _label(target: str, base: str | None) -> Column:
    return col(target) - col(base) if base else col(target)


def fit(
    df: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    base: str | None = None,
) -> BoostedModel:
    """Fit one model on all of ``df``, which is scanned three times and should be materialized.

    Trees cannot extrapolate to unseen levels. With a ``base`` column, such as the last count, they
    only have to learn the difference from it. The model is independent of partitioning and row order.
    """
    return fit_variants(df, [ModelVariant(spec, settings, base)])[0]


def fit_variants(df: DataFrame, variants: Sequence[ModelVariant]) -> list[BoostedModel]:
    """Fit all variants in three shared scans, giving the same models as separate ``fit`` calls.

    Each variant has its own bins, so rows excluded by its ``where`` filter cannot leak into its
    model. Training is a long sequence of short jobs, so the variants are trained concurrently.
    """
    if not variants:
        return []
    spark = df.sparkSession
    features = FeatureVersion.of(df) or STANDARD_VERSION
    summaries = df.agg(*(_count_and_max_label(variant) for variant in variants)).first()
    nonempty = [i for i, summary in enumerate(summaries) if summary.n_rows]
    binned = (
        _bin_examples(
            df, [variants[i] for i in nonempty], [summaries[i] for i in nonempty]
        )
        if nonempty
        else []
    )
    binned_by_idx = dict(zip(nonempty, binned, strict=True))

    def fit_variant(idx: int) -> BoostedModel:
        spec, settings, base, _ = variants[idx]
        model = BoostedModel(
            None, spec.inputs, spec.target, summaries[idx].n_rows, features, base
        )
        return (
            _fit_trees(spark, model, settings, *binned_by_idx[idx])
            if idx in nonempty
            else model
        )

    if len(variants) == 1:
        return [fit_variant(0)]
    return run_concurrently(
        spark, *(partial(fit_variant, i) for i in range(len(variants)))
    )


def _count_and_max_label(variant: ModelVariant) -> Column:
    max_abs_label = F.max(when(variant.is_example, F.abs(variant.label)))
    return struct(
        count_if(variant.is_example).alias("n_rows"), max_abs_label.alias("largest")
    )


def _bin_examples(
    df: DataFrame, variants: list[ModelVariant], summaries: list[Row]
) -> list[tuple[RDD, Binning]]:
    """Return each variant's training examples as blocks of bin indices, along with its binning."""
    inputs = list(
        dict.fromkeys(name for variant in variants for name in variant.spec.inputs)
    )
    require_columns(df, inputs, "The model's input")
    sample_flags = {}
    variant_cols = {}
    selections = []
    for i, (variant, summary) in enumerate(zip(variants, summaries, strict=True)):
        row_hash = xxhash64(
            lit("bins"), lit(variant.settings.seed), *variant.spec.row_key
        )
        is_sampled = growing.bin_sample(
            row_hash, summary.n_rows, variant.settings.max_bins
        )
        sample_flags[f"_drawn_{i}"] = variant.is_example & is_sampled
    sampled_df = df.filter(reduce(or_, sample_flags.values())).withColumns(sample_flags)
    samples = select_by_name(sampled_df, [*inputs, *sample_flags]).toArrow()
    for i, (variant, (n_rows, max_abs_label)) in enumerate(
        zip(variants, summaries, strict=True)
    ):
        sample = samples.filter(samples[f"_drawn_{i}"]).select(variant.spec.inputs)
        unit = growing.residual_unit(max_abs_label or 0.0, n_rows)
        binning = growing.fit_binning(sample, n_rows, variant.settings.max_bins, unit)
        label_col, flag_col = f"_label_{i}", None
        variant_cols[label_col] = when(variant.is_example, variant.label)
        if variant.where is not None:
            flag_col = f"_is_example_{i}"
            variant_cols[flag_col] = variant.where
        selections.append(
            Selection(binning, [*variant.spec.inputs, label_col], flag_col)
        )
    train_df = df.filter(reduce(or_, (variant.is_example for variant in variants)))
    examples = select_by_name(
        train_df.withColumns(variant_cols), [*inputs, *variant_cols]
    )
    blocks = growing.binned_blocks(
        examples, max(summary.n_rows for summary in summaries), selections
    )
    return [
        (rdd, selection.binning)
        for rdd, selection in zip(blocks, selections, strict=True)
    ]


def _fit_trees(
    spark: SparkSession,
    model: BoostedModel,
    settings: BoostingSettings,
    blocks: RDD,
    binning: Binning,
) -> BoostedModel:
    # The first tree acts as the initial prediction, so no shrinkage is applied to it.
    rates = [1.0] + [settings.learning_rate] * (settings.n_trees - 1)
    trees = growing.grow_trees(blocks, binning, rates, settings.max_depth)
    params = {
        "featuresCol": _FEATURES_COL,
        "labelCol": model.target,
        "predictionCol": "_prediction",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
    }
    estimator = growing.as_mllib_model(spark, trees, rates, len(model.inputs), params)
    nodes = growing.saved_nodes(trees)
    arrays = growing.as_arrays(nodes, estimator.treeWeights, settings.max_depth)
    return replace(model, estimator=estimator, trees=arrays)
