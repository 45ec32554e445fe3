"""Trains models on the feature table, and saves, registers and promotes them."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from tallycast.columns import CENSUS_DATE, SHELTER_ID
from tallycast.models.boosting import (
    DEFAULT_SETTINGS,
    BoostedModel,
    BoostingSettings,
    ModelVariant,
    fit,
    fit_variants,
)
from tallycast.models.explain import TOP_INPUTS
from tallycast.models.registry import ModelRegistry, input_example
from tallycast.operators.splits import SPLIT, SPLIT_KINDS, TRAIN, is_test, is_train
from tallycast.operators.versions import FeatureVersion
from tallycast.runtime import materialize, small_frame
from tallycast.series import SHELTER_SERIES, SeriesSpec

log = logging.getLogger(__name__)

_MODEL_COMPARISON_SCHEMA = (
    "model_version int, trained_before date, train_rows bigint, test_rows bigint, "
    "rmse double, mae double, live boolean"
)


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its dataset including the ``split`` column, and its hold-out metrics."""

    model: BoostedModel
    rows: DataFrame
    errors: Row


def _save_and_register(
    registry: ModelRegistry,
    version: int,
    model: BoostedModel,
    train_df: DataFrame,
    metrics: Row,
) -> None:
    """Saves the model before registering it, so no registry entry points to a missing model."""
    registry.save(model, version)
    description = (
        f"Boosted trees that predict {model.target} from {len(model.inputs)} inputs of "
        f"{model.features}, fitted on {model.train_rows} shelter days."
    )
    if model.base:
        description += f" They learn the change from {model.base}."
    if model.split:
        description += f" Kind of split: {model.split}."
    example = input_example(train_df, model.inputs, order=(CENSUS_DATE, SHELTER_ID))
    registry.register(version, description, metrics.rmse, metrics.mae, example)


def training_rows(
    features: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    split: str = "latest",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Selects the key, label and input columns and holds out 20% using a ``SPLIT_KINDS`` strategy.

    ``keep`` lists additional columns to retain for downstream use.
    """
    return materialize(
        SPLIT_KINDS[split](features.select(*spec.model_columns, *keep), spec)
    )


def register_model(
    model: BoostedModel, dataset: DataFrame, registry: ModelRegistry, version: int = 1
) -> TrainingResult:
    """Evaluates a model on the hold-out set of its ``training_rows``, then saves and registers it.

    The registry is unchanged if the model had no training data.
    """
    metrics = model.evaluate(dataset.filter(is_test()))
    log.info("Trained on %d rows and tested on %d", model.train_rows, metrics.n)
    if model.is_fitted:
        log.info(
            "Hold-out MSE %.2f, RMSE %.2f, MAE %.2f",
            metrics.mse,
            metrics.rmse,
            metrics.mae,
        )
        for name, importance in model.importances()[:TOP_INPUTS]:
            log.info("Importance of %s: %.4f", name, importance)
        _save_and_register(
            registry, version, model, dataset.filter(is_train()), metrics
        )
    return TrainingResult(model, dataset, metrics)


def train_model(
    features: DataFrame,
    registry: ModelRegistry,
    version: int = 1,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    split: str = "latest",
    base: str | None = None,
) -> TrainingResult:
    """Runs the training job: fits one model for all shelters and registers it.

    Args:
        split: The hold-out strategy: each shelter's ``latest`` 20%, the last 20% of the ``pooled``
            table by date, or a ``random`` 20%.
        base: A baseline input column. If set, the model learns the target's difference from it.
    """
    dataset = training_rows(features, registry.store.series(), split)
    return train_on_rows(dataset, registry, version, settings, split, base)


def train_on_rows(
    dataset: DataFrame,
    registry: ModelRegistry,
    version: int = 1,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    split: str = "latest",
    base: str | None = None,
) -> TrainingResult:
    """Like ``train_model``, but takes ``training_rows`` precomputed with the given ``split``."""
    spec = registry.store.series()
    model = replace(fit(dataset.filter(is_train()), spec, settings, base), split=split)
    return register_model(model, dataset, registry, version)


def train_on_splits(
    features: DataFrame,
    registry: ModelRegistry,
    splits: dict[int, str],
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> list[TrainingResult]:
    """Trains and registers each version with its split strategy, materializing the data once."""
    spec = registry.store.series()
    split_columns = {version: f"_split_{version}" for version in splits}
    dataset = features.select(*spec.model_columns)
    for version, strategy in splits.items():
        dataset = SPLIT_KINDS[strategy](dataset, spec).withColumnRenamed(
            SPLIT, split_columns[version]
        )
    dataset = materialize(dataset.select(*spec.model_columns, *split_columns.values()))
    variants = [
        ModelVariant(spec, settings, where=col(column) == TRAIN)
        for column in split_columns.values()
    ]

    def register_version(version: int, model: BoostedModel) -> TrainingResult:
        version_dataset = dataset.select(
            *spec.model_columns, col(split_columns[version]).alias(SPLIT)
        )
        return register_model(
            replace(model, split=splits[version]), version_dataset, registry, version
        )

    return list(map(register_version, splits, fit_variants(dataset, variants)))


def retrain_and_promote(
    features: DataFrame,
    registry: ModelRegistry,
    cutoff_dates: dict[int, date],
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fits each version on the data before its cutoff date and promotes the best model.

    All are evaluated on data from the latest cutoff onward. A live version that is not retrained
    is evaluated as saved. RMSE ties go to the older version, and unpromoted models stay loadable.
    Returns one row per candidate, or no rows if the test set or any training set is empty.
    """
    spark = features.sparkSession
    spec = registry.store.series()
    dataset = materialize(features.select(*spec.model_columns))
    test_df = dataset.filter(col(CENSUS_DATE) >= max(cutoff_dates.values()))
    train_dfs = {
        version: dataset.filter(col(CENSUS_DATE) < cutoff)
        for version, cutoff in cutoff_dates.items()
    }
    if any(df.isEmpty() for df in (test_df, *train_dfs.values())):
        return small_frame(spark, [], _MODEL_COMPARISON_SCHEMA)

    models, live_version = {}, registry.live_version()
    if live_version not in train_dfs and registry.has(live_version):
        models[live_version] = registry.load(live_version)
        models[live_version].require_features(FeatureVersion.of(dataset))
    variants = [
        ModelVariant(spec, settings, where=col(CENSUS_DATE) < cutoff)
        for cutoff in cutoff_dates.values()
    ]
    models |= dict(zip(train_dfs, fit_variants(dataset, variants), strict=True))
    metrics = {
        version: model.evaluate(test_df) for version, model in sorted(models.items())
    }
    for version, train_df in train_dfs.items():
        _save_and_register(
            registry, version, models[version], train_df, metrics[version]
        )
    best_version = min(metrics, key=lambda version: (metrics[version].rmse, version))
    registry.promote(best_version)
    comparison_rows = [
        (
            v,
            cutoff_dates.get(v),
            models[v].train_rows,
            m.n,
            m.rmse,
            m.mae,
            v == best_version,
        )
        for v, m in metrics.items()
    ]
    return small_frame(spark, comparison_rows, _MODEL_COMPARISON_SCHEMA)
