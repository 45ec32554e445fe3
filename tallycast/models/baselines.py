"""Simple baseline predictors for benchmarking fitted models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallycast.columns import CHILDREN, SHELTER_ID
from tallycast.functions.metrics import error_metrics
from tallycast.operators.splits import SPLIT, is_test, is_train, split_latest
from tallycast.runtime import materialize
from tallycast.series import LAG_1, LAG_7, SHELTER_SERIES, SeriesSpec


def evaluate_naive_baselines(features: DataFrame) -> DataFrame:
    """Compute holdout error metrics for the lagged-count and training-mean baselines."""
    df = materialize(
        split_latest(features).select(SHELTER_ID, SPLIT, CHILDREN, LAG_1, LAG_7)
    )
    train_mean = avg(when(is_train(), col(CHILDREN)))
    predictors = {
        "lag_1": col(LAG_1),
        "lag_7": col(LAG_7),
        "train_mean": df.agg(train_mean).scalar(),
        "shelter_mean": train_mean.over(Window.partitionBy(SHELTER_ID)),
    }

    def summarize(name: str) -> Column:
        metrics = error_metrics(col(name) - col(CHILDREN), "n", "mse", "rmse", "mae")
        return struct(lit(name).alias("predictor"), *metrics)

    predicted = df.withColumns(predictors).filter(is_test())
    return predicted.agg(array(*map(summarize, predictors)).alias("all")).select(
        inline("all")
    )


def fit_ridge_per_shelter(features: DataFrame, penalty: float = 1.0) -> DataFrame:
    """Regress each shelter's count on its two lags and evaluate the fit on its latest days.

    With two weights, ridge regression has a closed form in five centred moments. The fit therefore
    needs only aggregations, and the penalty keeps it solvable for a constant series.
    """
    window = Window.partitionBy(SHELTER_ID)
    lag_1, lag_7, label = (
        when(is_train(), col(name)) for name in (LAG_1, LAG_7, CHILDREN)
    )

    def comoment(left: Column, right: Column) -> Column:
        return covar_pop(left, right).over(window) * count(label).over(window)

    moments = {
        "s11": comoment(lag_1, lag_1) + penalty,
        "s77": comoment(lag_7, lag_7) + penalty,
        "s17": comoment(lag_1, lag_7),
        "s1y": comoment(lag_1, label),
        "s7y": comoment(lag_7, label),
        "mean_1": avg(lag_1).over(window),
        "mean_7": avg(lag_7).over(window),
        "mean_y": avg(label).over(window),
    }
    s11, s77, s17, s1y, s7y, mean_1, mean_7, mean_y = map(col, moments)
    determinant = s11 * s77 - s17 * s17
    weights = {
        "lag_1_weight": try_divide(s77 * s1y - s17 * s7y, determinant),
        "lag_7_weight": try_divide(s11 * s7y - s17 * s1y, determinant),
    }
    weight_1, weight_7 = map(col, weights)
    predicted = col("intercept") + weight_1 * col(LAG_1) + weight_7 * col(LAG_7)
    return (
        split_latest(features)
        .withColumns(moments)
        .withColumns(weights)
        .withColumn("intercept", mean_y - weight_1 * mean_1 - weight_7 * mean_7)
        .groupBy(SHELTER_ID)
        .agg(
            count_if(is_train()).alias("train_rows"),
            count_if(is_test()).alias("test_rows"),
            *(any_value(name).alias(name) for name in ("intercept", *weights)),
            *error_metrics(when(is_test(), predicted - col(CHILDREN)), "mae", "rmse"),
        )
        .withColumnsRenamed({"mae": "test_mae", "rmse": "test_rmse"})
        .filter(col("train_rows") > 0)
    )


def exponential_smoothing(
    observations: DataFrame,
    weight_percents: Sequence[int] = (20, 50, 80),
    spec: SeriesSpec = SHELTER_SERIES,
) -> DataFrame:
    """Compute the smoothed level and one-step-ahead errors for each series and smoothing weight.

    The recurrence is a fold over the series' collected values, which number at most one per day.
    """
    dated_values = sort_array(collect_list(struct(spec.day, spec.target)))
    series = (
        observations.filter(isnotnull(spec.target))
        .groupBy(*spec.keys)
        .agg(dated_values[spec.target].alias("values"), count("*").alias("n"))
        .filter(col("n") > 0)
        .withColumn("weight_percent", explode(lit(list(weight_percents))))
    )

    def make_state(level: Column, abs_error: Column, sq_error: Column) -> Column:
        return struct(
            level.alias("level"), abs_error.alias("absolute"), sq_error.alias("squared")
        )

    def update_state(acc: Column, value: Column) -> Column:
        error = value - acc["level"]
        level = acc["level"] + col("weight_percent") / 100 * error
        return make_state(
            level, acc["absolute"] + F.abs(error), acc["squared"] + error * error
        )

    # Start from the first value, so the first step adds no error and leaves the level unchanged.
    initial_state = make_state(get("values", 0).cast("double"), lit(0.0), lit(0.0))
    n_errors = col("n") - 1
    return series.withColumn(
        "end", aggregate("values", initial_state, update_state)
    ).select(
        *spec.keys,
        "weight_percent",
        "n",
        col("end.level").alias("next_forecast"),
        try_divide("end.absolute", n_errors).alias("mae"),
        sqrt(try_divide("end.squared", n_errors)).alias("rmse"),
    )
