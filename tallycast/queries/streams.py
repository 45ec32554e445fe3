"""Queries that run the streaming jobs by replaying full archived tables in micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tallycast.columns import CHILDREN, PREDICTED, SCORE, SHELTER_DATE_KEY
from tallycast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from tallycast.plans.training import training_rows
from tallycast.queries.dataset import Dataset
from tallycast.runtime import run_concurrently
from tallycast.series import LAG_1, LAG_7
from tallycast.sources.catalog import BATCH, FEATURES, PREDICTIONS
from tallycast.sources.landing import land_deliveries, land_in_arrival_order
from tallycast.sources.store import Store
from tallycast.streaming import feed, forecasts, matching, predictions, reports
from tallycast.streaming.runner import read_files

DELIVERIES = 3


def _replay(rows: DataFrame) -> DataFrame:
    path, files_per_batch = land_deliveries(rows, "parquet", DELIVERIES)
    return read_files(rows.sparkSession, path, rows.schema.toDDL(), files_per_batch)


def _replay_in_order(rows: DataFrame, arrival_column: str) -> DataFrame:
    """Replay rows as a stream in arrival order.

    For jobs that look up each batch's dates: this keeps the date range narrow, as in live traffic.
    """
    path, files_per_batch = land_in_arrival_order(rows, arrival_column, DELIVERIES)
    return read_files(rows.sparkSession, path, rows.schema.toDDL(), files_per_batch)


def _replay_answers(data: Dataset) -> DataFrame:
    path, files_per_batch = land_deliveries(data.answers(), "json", DELIVERIES)
    return feed.stream_answers(data.spark, path, files_per_batch)


def stream_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feed responses, including late and corrected ones, into the feature table."""
    data = Dataset(spark, data_dir)
    store, responses = run_concurrently(
        spark, data.store_with_history, lambda: _replay_answers(data)
    )
    feed.follow_feed(store, responses).awaitTermination()
    return store.table(FEATURES.name).read()


def stream_daily_predictions(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score the streamed observations, updating predictions whenever their inputs are corrected."""
    data = Dataset(spark, data_dir)
    store, responses = run_concurrently(
        spark, data.store_with_history, lambda: _replay_answers(data)
    )
    model = data.saved_model(
        settings, lambda: training_rows(store.table(FEATURES.name).read())
    )
    feed.follow_feed(store, responses, model).awaitTermination()
    lags = store.table(FEATURES.name).read().select(*SHELTER_DATE_KEY, LAG_1, LAG_7)
    scored_df = (
        store.table(PREDICTIONS.name).read().join(lags, list(SHELTER_DATE_KEY), "left")
    )
    return scored_df.select(*SHELTER_DATE_KEY, PREDICTED, CHILDREN, LAG_1, LAG_7, SCORE)


def stream_census_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the report stream and return the current report for each shelter and day."""
    store = Store.temporary(spark)
    stream = _replay(Dataset(spark, data_dir).reports())
    reports.follow_current_reports(store, stream).awaitTermination()
    return store.table(reports.CURRENT_REPORTS.name).read()


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each shelter's reports, starting a new session after a gap of over 48 hours."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    stream = _replay_in_order(data.reports(), "received_at")
    reports.follow_spells(store, stream).awaitTermination()
    return store.table(reports.REPORTING_SESSIONS.name).read().drop(BATCH)


def stream_indicator_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly indicator means incrementally from a stream of all published forecasts."""
    store = Store.temporary(spark)
    stream = _replay(Dataset(spark, data_dir).forecasts())
    forecasts.follow_forecasts(store, stream).awaitTermination()
    return store.indicator_means()


def stream_latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return each shelter's latest prediction for the dashboard."""
    store = Store.temporary(spark)
    stream = _replay(Dataset(spark, data_dir).prediction_log())
    predictions.follow_headlines(store, stream).awaitTermination()
    return store.table(predictions.HEADLINES.name).read()


def stream_accuracy_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's errors over a one-week sliding window of logged predictions."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    stream = _replay_in_order(data.prediction_log(), "written_at")
    predictions.follow_weekly_errors(store, stream).awaitTermination()
    weekly_errors = store.table(predictions.WEEKLY_ERRORS.name).read()
    return weekly_errors.select(
        *predictions.WEEKLY_ERRORS.key, *predictions.WINDOW_METRICS
    )


def stream_match_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each prediction to the reports for its date that arrived within a week of it."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    streams = run_concurrently(
        spark,
        lambda: _replay_in_order(data.prediction_log(), "written_at"),
        lambda: _replay_in_order(data.reports(), "received_at"),
    )
    matching.follow_matches(store, *streams).awaitTermination()
    return store.table(matching.MATCHES.name).read()
