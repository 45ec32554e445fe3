"""Accuracy metrics for stored predictions. Error is the predicted count minus the actual count.

``predictions`` has one row per shelter and day; ``run_predictions`` has one per run, shelter
and day.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_if,
    date_add,
    elt,
    grouping_id,
    isnotnull,
    lit,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    zeroifnull,
)

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    CENSUS_DATE,
    PREDICTED,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions.metrics import error_metrics
from tallycast.operators.lookup import salted_left_join
from tallycast.series import SHELTER_SERIES

ERROR = "error"

# The quantile sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1_000


def with_errors(predictions: DataFrame) -> DataFrame:
    """Add the error column, dropping rows with a null predicted or actual count."""
    return predictions.withColumn(ERROR, col(PREDICTED) - col(CHILDREN)).dropna(
        subset=[ERROR]
    )


def _city_errors(predictions: DataFrame) -> DataFrame:
    return with_errors(predictions).filter(isnotnull(CITY_ID))


def errors_by_shelter(predictions: DataFrame) -> DataFrame:
    metrics = error_metrics(col(ERROR), "n", "mse", "rmse", "mae")
    return with_errors(predictions).groupBy(SHELTER_ID).agg(*metrics)


def errors_by_city_and_month(predictions: DataFrame) -> DataFrame:
    """Aggregate errors by city and month, with totals. Null-city rows count only toward totals."""
    grouping_level = elt(
        grouping_id() + 1, *map(lit, ("city_month", "city", "month", "all"))
    )
    metric_names = ("n", "bias", "mae", "rmse")
    return (
        with_errors(predictions)
        .withColumn("month_start", trunc(CENSUS_DATE, "month"))
        .cube(CITY_ID, "month_start")
        .agg(grouping_level.alias("level"), *error_metrics(col(ERROR), *metric_names))
        .filter(isnotnull(CITY_ID) | col("level").isin("month", "all"))
        .select("level", CITY_ID, "month_start", *metric_names)
    )


def trailing_errors(predictions: DataFrame, window_days: int = 28) -> DataFrame:
    """Compute rolling errors per shelter over a calendar-day window ending on each row's date."""
    trailing_window = SHELTER_SERIES.days_between(1 - window_days, 0)
    metrics = error_metrics(
        col(ERROR), "n", "bias", "mae", "rmse", over=trailing_window
    )
    return with_errors(predictions).select(*SHELTER_DATE_KEY, ERROR, *metrics)


def error_quantiles_by_city(predictions: DataFrame) -> DataFrame:
    """Estimate each city's p50, p90 and p99 absolute error using mergeable sketches."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    sketch = percentile_approx(F.abs(ERROR), list(quantiles.values()), _SKETCH_ACCURACY)
    return (
        _city_errors(predictions)
        .groupBy(CITY_ID)
        .agg(
            count("*").alias("n"),
            *(sketch[index].alias(name) for index, name in enumerate(quantiles)),
            F.max(F.abs(ERROR)).alias("max_error"),
        )
    )


def top_errors_by_city(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each city's largest absolute errors. Spark applies the limit per task pre-shuffle."""
    rank_window = Window.partitionBy(CITY_ID).orderBy(
        F.abs(ERROR).desc(), CENSUS_DATE, SHELTER_ID
    )
    ranked = _city_errors(predictions).select(
        CITY_ID,
        row_number().over(rank_window).alias("rank"),
        *SHELTER_DATE_KEY,
        col(PREDICTED).alias("predicted"),
        col(CHILDREN).alias("actual"),
        ERROR,
    )
    return ranked.filter(col("rank") <= top_n)


def skill_by_city(predictions: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare each city's predictions with a naive baseline: the previous day's observed count."""
    baseline = observations.filter(isnotnull(CHILDREN)).select(
        SHELTER_ID,
        date_add(CENSUS_DATE, 1).alias(CENSUS_DATE),
        col(CHILDREN).alias("naive"),
    )
    model_abs_error = F.abs(ERROR)
    naive_abs_error = F.abs(col("naive") - col(CHILDREN))
    return (
        _city_errors(predictions)
        .join(baseline, list(SHELTER_DATE_KEY))
        .groupBy(CITY_ID)
        .agg(
            count("*").alias("n"),
            avg(model_abs_error).alias("model_mae"),
            avg(naive_abs_error).alias("naive_mae"),
            try_divide(avg(model_abs_error), avg(naive_abs_error)).alias("mae_ratio"),
            count_if(model_abs_error < naive_abs_error).alias("wins"),
        )
    )


def intervals(
    predictions: DataFrame, coverage: Fraction = Fraction(9, 10)
) -> DataFrame:
    """Build prediction intervals from each city's absolute errors in the previous month.

    The half-width is the exact ``coverage`` quantile. It is computed from a histogram of integer
    errors, so a large city sorts only its distinct error values rather than all its predictions.
    """
    group_keys = [CITY_ID, "month_start"]
    month = trunc(CENSUS_DATE, "month")
    city_month_window = Window.partitionBy(*group_keys)
    meets_coverage = (
        col("up_to") * coverage.denominator >= col("n_past") * coverage.numerator
    )
    half_widths = (
        _city_errors(predictions)
        .groupBy(
            CITY_ID,
            add_months(month, 1).alias("month_start"),
            F.abs(ERROR).alias("miss"),
        )
        .count()
        .withColumn("up_to", F.sum("count").over(city_month_window.orderBy("miss")))
        .withColumn("n_past", F.sum("count").over(city_month_window))
        .filter(meets_coverage)
        .groupBy(*group_keys, "n_past")
        .agg(F.min("miss").alias("half_width"))
    )
    valid_predictions = predictions.filter(isnotnull(PREDICTED)).withColumn(
        "month_start", month
    )
    lower = col(PREDICTED) - col("half_width")
    upper = col(PREDICTED) + col("half_width")
    return salted_left_join(
        valid_predictions, half_widths, group_keys, SHELTER_DATE_KEY
    ).select(
        *SHELTER_DATE_KEY,
        col(PREDICTED).alias("predicted"),
        zeroifnull("n_past").alias("n_past"),
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        col(CHILDREN).between(lower, upper).alias("covered"),
    )


def errors_by_run(run_predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the registered and live error metrics for every registered run."""
    live_metrics = (
        with_errors(run_predictions)
        .groupBy("run_id")
        .agg(
            *error_metrics(col(ERROR), "n", "rmse", "mae"),
            F.min(CENSUS_DATE).alias("first_day"),
            F.max(CENSUS_DATE).alias("last_day"),
        )
        .withColumnsRenamed({"rmse": "live_rmse", "mae": "live_mae"})
    )
    registered_metrics = runs.select(
        "run_id",
        "model_name",
        "model_version",
        col("rmse").alias("registered_rmse"),
        col("mae").alias("registered_mae"),
    )
    return registered_metrics.join(live_metrics, "run_id", "left").withColumn(
        "n", zeroifnull("n")
    )


def compare_runs_pairwise(run_predictions: DataFrame) -> DataFrame:
    """Compare each pair of runs on the shelter days that both predicted.

    Reruns and copies are already deduplicated to one row per run, so the rows per self-join key
    are bounded by the number of models in use on that shelter day.
    """
    abs_errors = with_errors(run_predictions).select(
        *SHELTER_DATE_KEY, "run_id", F.abs(ERROR).alias("miss")
    )
    old_runs = abs_errors.toDF(*SHELTER_DATE_KEY, "old_run_id", "old_miss")
    new_runs = abs_errors.toDF(*SHELTER_DATE_KEY, "new_run_id", "new_miss")
    old_abs_error = col("old_miss")
    new_abs_error = col("new_miss")
    return (
        old_runs.join(new_runs, list(SHELTER_DATE_KEY))
        .filter(col("old_run_id") < col("new_run_id"))
        .groupBy("old_run_id", "new_run_id")
        .agg(
            count("*").alias("n"),
            avg(old_abs_error).alias("old_mae"),
            avg(new_abs_error).alias("new_mae"),
            count_if(old_abs_error < new_abs_error).alias("old_wins"),
            count_if(new_abs_error < old_abs_error).alias("new_wins"),
            count_if(new_abs_error == old_abs_error).alias("ties"),
        )
    )
