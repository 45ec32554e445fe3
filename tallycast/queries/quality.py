"""Data quality and coverage reports."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.queries.dataset import Dataset
from tallycast.reports import census_quality, coverage, forecast_quality
from tallycast.sources.feed import deduplicated_records, parse_answers


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each shelter's series and count the missing days the feed can fill."""
    data = Dataset(spark, data_dir)
    return census_quality.find_gaps(
        data.reports(), deduplicated_records(parse_answers(data.answers()))
    )


def census_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and time span of revisions for shelter days reported more than once."""
    return census_quality.summarize_revisions(Dataset(spark, data_dir).reports())


def census_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find child counts that are outliers within the surrounding two-week window."""
    return census_quality.find_outliers(Dataset(spark, data_dir).observations())


def reconcile_export_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report matches and mismatches between the census export and stored history per shelter."""
    data = Dataset(spark, data_dir)
    return census_quality.reconcile(data.exported_days(), data.observations())


def feed_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed, empty and successful feed requests per requested date."""
    return census_quality.fetch_outcomes(
        parse_answers(Dataset(spark, data_dir).answers())
    )


def sanitize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each indicator label to its sanitized column name and flag name collisions."""
    data = Dataset(spark, data_dir)
    return forecast_quality.label_names(data.forecasts(), data.quarterly_forecasts())


def indicator_forecast_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each mean forecast's underlying range and the change from first to latest release."""
    return forecast_quality.forecast_spread(Dataset(spark, data_dir).forecasts())


def feature_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped between reports and features, by shelter and reason."""
    data = Dataset(spark, data_dir)
    return coverage.dropped_rows_by_reason(data.reports(), data.indicators())


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities and years excluded from the features because an indicator is missing."""
    data = Dataset(spark, data_dir)
    return coverage.missing_indicators(data.observations(), data.indicators())


def prediction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed days with late or missing predictions, per shelter and month."""
    data = Dataset(spark, data_dir)
    return coverage.predicted_days(data.reports(), data.prediction_log())


def approx_reporting_shelters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily counts of shelters and cities active in the trailing four weeks."""
    return coverage.active_series(Dataset(spark, data_dir).reports())
