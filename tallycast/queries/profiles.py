"""Profiles of the time series and model inputs, and baselines independent of the boosted model."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.columns import SHELTER_DATE_KEY
from tallycast.models import baselines
from tallycast.operators.features import with_inputs
from tallycast.queries.dataset import Dataset
from tallycast.reports import profiles, seasonality


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five observations for each shelter."""
    return profiles.first_days(
        Dataset(spark, data_dir).observations(deal_by=SHELTER_DATE_KEY)
    )


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature column's type and non-null count before incomplete rows are dropped."""
    data = Dataset(spark, data_dir)
    return profiles.column_profile(with_inputs(data.observations(), data.indicators()))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles for each model input."""
    return profiles.input_quantiles(Dataset(spark, data_dir).features())


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model input's correlation with the child count and with its daily change."""
    return profiles.input_correlations(Dataset(spark, data_dir).features())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each model input between the training and test sets."""
    return profiles.input_drift(Dataset(spark, data_dir).features())


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's child counts by month and weekday, relative to typical shelter levels."""
    return seasonality.seasonal_profile(Dataset(spark, data_dir).observations())


def calendar_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate month and weekday factors for the child count, controlling for shelter size."""
    return seasonality.calendar_effects(Dataset(spark, data_dir).observations())


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout errors for the naive lag and mean baselines."""
    return baselines.evaluate_naive_baselines(Dataset(spark, data_dir).features())


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the two lags for each shelter and report its holdout errors."""
    return baselines.fit_ridge_per_shelter(Dataset(spark, data_dir).features())


def smoothing_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exponential smoothing forecasts for all shelters, including those without features."""
    return baselines.exponential_smoothing(Dataset(spark, data_dir).observations())
