"""Model selection experiments: learning curves, tuning, ablation and walk-forward validation.

Training a boosted model runs many short sequential jobs, so each experiment fits its models
concurrently.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce
from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, lit

from tallycast.models.boosting import (
    DEFAULT_SETTINGS,
    BoostedModel,
    BoostingSettings,
    ModelVariant,
    fit_variants,
)
from tallycast.operators.splits import SPLIT, is_test, is_train, split_latest
from tallycast.runtime import materialize, small_frame
from tallycast.series import SHELTER_SERIES, SeriesSpec


def _train_test_split(
    features: DataFrame, spec: SeriesSpec
) -> tuple[DataFrame, DataFrame]:
    return _separate_splits(
        materialize(split_latest(features.select(*spec.model_columns), spec))
    )


def _separate_splits(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(is_train()), df.filter(is_test())


def learning_curve(
    features: DataFrame, model: BoostedModel, spec: SeriesSpec = SHELTER_SERIES
) -> DataFrame:
    """Return the train and test RMSE after each boosting iteration.

    If ``features`` has a ``split`` column, it is used as is and should already be materialized.
    Otherwise the latest rows are held out as the test set.
    """
    points = []
    if model.is_fitted:
        splits = (
            _separate_splits(features)
            if SPLIT in features.columns
            else _train_test_split(features, spec)
        )
        row_counts = [split_df.count() for split_df in splits]
        curves = [
            map(sqrt, model.staged_losses(split_df, "squared")) for split_df in splits
        ]
        points = [
            (n, *row_counts, *rmse)
            for n, rmse in enumerate(zip(*curves, strict=True), start=1)
        ]
    schema = "n_trees int, train_rows bigint, test_rows bigint, train_rmse double, test_rmse double"
    return small_frame(features.sparkSession, points, schema)


def tune(
    features: DataFrame,
    depths: Sequence[int] = (3, 5, 7),
    tree_counts: Sequence[int] = (50, 100, 150),
    spec: SeriesSpec = SHELTER_SERIES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Grid search over depth and tree count, flagging the lowest validation RMSE as ``chosen``.

    The latest training days form the validation set; the test set is never used. A smaller
    ensemble is a prefix of a larger one, so one fit per depth covers all tree counts.
    """
    spark = features.sparkSession
    train_df, validation_df = _train_test_split(
        split_latest(features, spec).filter(is_train()), spec
    )
    row_counts = (train_df.count(), validation_df.count())
    base_settings = replace(settings, n_trees=max(tree_counts))
    variants = [
        ModelVariant(spec, replace(base_settings, max_depth=depth)) for depth in depths
    ]

    def evaluate_candidates(depth: int, model: BoostedModel) -> list[tuple]:
        if not model.is_fitted:
            return []
        errors = model.staged_errors(validation_df)
        mse, mae = errors["squared"], errors["absolute"]
        return [(sqrt(mse[n - 1]), depth, n, mae[n - 1]) for n in tree_counts]

    by_depth = map(evaluate_candidates, depths, fit_variants(train_df, variants))
    ranked = sorted(candidate for candidates in by_depth for candidate in candidates)
    rows = [
        (depth, n_trees, *row_counts, rmse, mae, rank == 0)
        for rank, (rmse, depth, n_trees, mae) in enumerate(ranked)
    ]
    schema = (
        "max_depth int, n_trees int, fit_rows bigint, validation_rows bigint, "
        "rmse double, mae double, chosen boolean"
    )
    return small_frame(spark, rows, schema)


def ablate(
    features: DataFrame,
    spec: SeriesSpec = SHELTER_SERIES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare test errors with all features, without the indicators and without the lags."""
    spark = features.sparkSession
    train_df, test_df = _train_test_split(features, spec)
    variants = {
        "all": spec,
        "no_indicators": replace(spec, indicators=()),
        "no_lags": replace(spec, lags=()),
    }
    models = fit_variants(
        train_df, [ModelVariant(variant, settings) for variant in variants.values()]
    )

    def evaluate_variant(name: str, model: BoostedModel) -> tuple | None:
        if not model.is_fitted:
            return None
        errors = model.evaluate(test_df)
        return (
            name,
            len(model.inputs),
            model.train_rows,
            errors.n,
            errors.rmse,
            errors.mae,
        )

    results = map(evaluate_variant, variants, models)
    schema = "variant string, n_inputs int, train_rows bigint, test_rows bigint, rmse double, mae double"
    return small_frame(spark, filter(None, results), schema)


def walk_forward_validate(
    features: DataFrame,
    fold_starts: Sequence[date],
    spec: SeriesSpec = SHELTER_SERIES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Backtest monthly retraining: score each fold's month with a model fit on all earlier days."""
    df = materialize(features.select(*spec.model_columns))
    day = col(spec.day)
    variants = [
        ModelVariant(spec, settings, where=day < start) for start in fold_starts
    ]

    def score_fold(start: date, model: BoostedModel) -> DataFrame:
        month_df = df.filter((day >= start) & (day < add_months(lit(start), 1)))
        return model.score(month_df, "predicted").select(
            *spec.row_key,
            lit(start).alias("fold_start"),
            lit(model.train_rows).cast("bigint").alias("train_rows"),
            col(spec.target).alias("actual"),
            "predicted",
        )

    return reduce(
        DataFrame.unionByName, map(score_fold, fold_starts, fit_variants(df, variants))
    )
