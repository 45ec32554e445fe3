"""Recursive multi-step forecasting and backtesting."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    desc,
    explode,
    get,
    lit,
    max_by,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tallycast.columns import JOIN_QUARTER, SCORE
from tallycast.errors import SchemaError
from tallycast.functions.metrics import error_metrics
from tallycast.models.boosting import BoostedModel
from tallycast.models.trees import Trees, matrix_of_arrays
from tallycast.operators.features import (
    all_not_null_or_nan,
    all_not_null,
    build_inputs_where,
)
from tallycast.operators.schema import require_columns
from tallycast.operators.versions import STANDARD_VERSION, FeatureVersion
from tallycast.runtime import materialize
from tallycast.series import SHELTER_SERIES, SeriesSpec

STEP = "step"


def future_inputs(
    observations: DataFrame,
    indicators: DataFrame,
    horizon: int,
    spec: SeriesSpec = SHELTER_SERIES,
    version: FeatureVersion = STANDARD_VERSION,
) -> DataFrame:
    """Build features for steps 1 to ``horizon``, the days after each series' last observation.

    The last observation is forward-filled, so lags that refer to future days take its value.
    Each series is truncated before its first step with a missing feature.
    """
    if (JOIN_QUARTER in indicators.columns) != version.quarterly:
        raise SchemaError(f"These are not the indicators of {version}")
    recency_window = Window.partitionBy(*spec.keys).orderBy(desc(spec.day))
    recency_rank = col("_age")
    recent_df = observations.withColumn(
        "_age", row_number().over(recency_window)
    ).filter(recency_rank <= max(spec.depth, 1))
    steps = sequence(lit(0), when(recency_rank == 1, horizon).otherwise(0))
    extended_df = recent_df.withColumn(STEP, explode(steps)).withColumn(
        spec.day, date_add(spec.day, col(STEP))
    )
    return (
        build_inputs_where(col(STEP) > 0, extended_df, indicators, spec, version)
        .withColumn(
            "_unbroken",
            F.min(all_not_null_or_nan(spec.inputs)).over(spec.in_day_order()),
        )
        .filter("_unbroken")
        .select(*spec.keys, STEP, spec.day, *spec.inputs)
    )


def forecast(
    observations: DataFrame,
    indicators: DataFrame,
    model: BoostedModel,
    horizon: int,
    spec: SeriesSpec = SHELTER_SERIES,
) -> DataFrame:
    """Forecast the next ``horizon`` days of each series, using earlier predictions as target lags.

    Each series' steps are collected into one row, so recursive scoring takes one UDF call per batch
    regardless of the horizon. Returns one row per step, including the features used. ``indicators``
    must be yearly or quarterly to match the model's feature version.
    """
    future_df = future_inputs(observations, indicators, horizon, spec, model.features)
    if horizon == 1 or not model.is_fitted:
        return model.score(future_df)
    require_columns(future_df, model.inputs, "The model's input")
    step_columns = (STEP, spec.day, *spec.inputs)
    series_df = future_df.groupBy(*spec.keys).agg(
        sort_array(collect_list(struct(*step_columns))).alias("_steps")
    )
    feature_arrays = transform(
        "_steps",
        lambda step: array(*(step[name].cast("double") for name in spec.inputs)),
    )
    lags = {lag.name: lag.steps for lag in spec.lags if lag.source == spec.target}
    score_udf = _recursive_scorer(
        model, model.to_trees(future_df.sparkSession), spec.inputs, lags
    )
    steps_df = (
        series_df.filter(size("_steps") > 0)
        .withColumn("_scores", score_udf(feature_arrays))
        .select(*spec.keys, "_scores", posexplode("_steps").alias("_place", "_step"))
        .select("*", "_step.*")
    )
    step_idx = col("_place")
    updated_lags = {
        name: coalesce(get("_scores", step_idx - n), name) for name, n in lags.items()
    }
    score = get("_scores", step_idx).alias(SCORE)
    return steps_df.withColumns(updated_lags).select(*spec.keys, *step_columns, score)


def _recursive_scorer(
    model: BoostedModel,
    trees: Trees,
    feature_names: Sequence[str],
    lags: dict[str, int],
) -> Callable[[Column], Column]:
    """Build a UDF that scores each series' steps in order, filling ``lags`` from earlier scores.

    Each step is an array of values ordered as in ``feature_names``.
    """
    input_indices = [feature_names.index(name) for name in model.inputs]
    base_idx = feature_names.index(model.base) if model.base else None

    @arrow_udf("array<double>")
    def score_recursively(series: pa.Array) -> pa.Array:
        lengths = series.value_lengths().to_numpy()
        offsets = np.concatenate([[0], lengths.cumsum()])
        inputs = matrix_of_arrays(series.flatten()).copy()
        scores = np.zeros(offsets[-1])
        for step_idx in range(lengths.max(initial=0)):
            rows = offsets[:-1][lengths > step_idx] + step_idx
            for name, lag_steps in lags.items():
                if lag_steps <= step_idx:
                    inputs[rows, feature_names.index(name)] = scores[rows - lag_steps]
            scores[rows] = sum(trees.steps_by_tree(inputs[np.ix_(rows, input_indices)]))
            if base_idx is not None:
                scores[rows] += inputs[rows, base_idx]
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(scores))

    return score_recursively


def _in_last_days(days: int, spec: SeriesSpec) -> Column:
    return (
        datediff(F.max(spec.day).over(Window.partitionBy(*spec.keys)), spec.day) < days
    )


def drop_last_days(
    observations: DataFrame, days: int, spec: SeriesSpec = SHELTER_SERIES
) -> DataFrame:
    """Drop the last ``days`` days of each series, which ``errors_by_step`` holds out.

    To avoid leakage, the model being backtested must be trained only on the remaining rows.
    """
    flagged_df = observations.withColumn("_hidden", _in_last_days(days, spec))
    return flagged_df.filter(~col("_hidden")).drop("_hidden")


def errors_by_step(
    observations: DataFrame,
    indicators: DataFrame,
    model: BoostedModel,
    horizon: int,
    spec: SeriesSpec = SHELTER_SERIES,
) -> DataFrame:
    """Hold out and forecast the last ``horizon`` days of each series, returning errors per step.

    Test set metrics use observed lags, so they do not show how errors accumulate in a recursive
    forecast. ``naive_mae`` is the MAE of repeating the last count before the holdout period.
    """
    recency_window = Window.partitionBy(*spec.keys).orderBy(desc(spec.day))
    ranked_df = observations.withColumns(
        {
            "_age": row_number().over(recency_window),
            "_hidden": _in_last_days(horizon, spec),
        }
    )
    recent_df = materialize(
        ranked_df.filter(col("_age") <= horizon + max(spec.depth, 1)).drop("_age")
    )
    history_df = recent_df.filter(~col("_hidden"))
    naive_df = history_df.groupBy(*spec.keys).agg(
        max_by(spec.target, spec.day).alias("naive")
    )
    actual = col(spec.target)
    return (
        forecast(history_df, indicators, model, horizon, spec)
        .join(recent_df.select(*spec.row_key, spec.target), list(spec.row_key))
        .join(naive_df, list(spec.keys))
        .filter(all_not_null((spec.target, "naive")))
        .groupBy(STEP)
        .agg(
            *error_metrics(col(SCORE) - actual, "n", "bias", "mae", "rmse"),
            avg(F.abs(col("naive") - actual)).alias("naive_mae"),
        )
    )
