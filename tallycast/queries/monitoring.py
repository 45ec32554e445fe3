"""Queries for the dashboard tables and accuracy reports on logged predictions."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallycast.plans.backfill import store_predictions
from tallycast.queries.dataset import RUN_DATE, Dataset
from tallycast.reports import accuracy, dashboard
from tallycast.reports.serving_skew import serving_skew
from tallycast.sources.catalog import PREDICTIONS
from tallycast.sources.logs import latest_predictions_by_run
from tallycast.sources.store import Store

REFRESH_TIME = datetime.combine(RUN_DATE, time(hour=22))


def prediction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shelter's stored predicted and actual counts, numbered in date order."""
    store = Store.temporary(spark)
    store_predictions(store, Dataset(spark, data_dir).prediction_log())
    return dashboard.history(store.table(PREDICTIONS.name, PREDICTIONS.version).read())


def latest_prediction(
    spark: SparkSession, data_dir: str, refreshed_at: datetime = REFRESH_TIME
) -> DataFrame:
    """Return each shelter's latest predicted date and count, or a placeholder if it has none."""
    data = Dataset(spark, data_dir)
    return dashboard.headlines(data.predictions(), data.shelters(), refreshed_at)


def comparison_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted vs. actual chart data in long format."""
    return dashboard.comparison_series(Dataset(spark, data_dir).predictions())


def city_comparison_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate predicted and actual counts per city by day, week and month."""
    return dashboard.city_trend(Dataset(spark, data_dir).predictions())


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE, RMSE and MAE of each shelter's predictions."""
    return accuracy.errors_by_shelter(Dataset(spark, data_dir).predictions())


def accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prediction errors by city and month, with subtotals for each and a grand total."""
    return accuracy.errors_by_city_and_month(Dataset(spark, data_dir).predictions())


def rolling_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shelter's errors over the trailing four weeks to detect model degradation."""
    return accuracy.trailing_errors(Dataset(spark, data_dir).predictions())


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of the absolute error per city."""
    return accuracy.error_quantiles_by_city(Dataset(spark, data_dir).predictions())


def worst_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five predictions with the largest errors in each city."""
    return accuracy.top_errors_by_city(Dataset(spark, data_dir).predictions())


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90% prediction intervals and flag whether each contains the actual count."""
    return accuracy.intervals(Dataset(spark, data_dir).predictions())


def forecast_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's predictions with a naive baseline of the previous day's count."""
    data = Dataset(spark, data_dir)
    return accuracy.skill_by_city(data.predictions(), data.observations())


def accuracy_by_model_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each registered model's production errors with those recorded at registration."""
    data = Dataset(spark, data_dir)
    return accuracy.errors_by_run(
        latest_predictions_by_run(data.prediction_log()), data.model_runs()
    )


def compare_model_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model runs pairwise on the shelter days that both predicted."""
    return accuracy.compare_runs_pairwise(
        latest_predictions_by_run(Dataset(spark, data_dir).prediction_log())
    )


def training_serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each prediction's serving-time and current lags, with the reason for any skew."""
    data = Dataset(spark, data_dir)
    return serving_skew(data.prediction_log(), data.reports())
