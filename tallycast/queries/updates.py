"""Incremental loads and corrections, each applied to a store preloaded with archived history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tallycast.columns import (
    CHILDREN,
    PREDICTED,
    PREDICTION_LINEAGE_COLUMNS,
    PUBLISHED_ON,
    SHELTER_DATE_KEY,
)
from tallycast.operators.changes import CHANGE, DELETED, INSERTED, UPDATED
from tallycast.plans import corrections, daily
from tallycast.plans.backfill import import_history, store_predictions
from tallycast.plans.rollback import withdraw_run
from tallycast.queries.dataset import RUN_DATE, Dataset
from tallycast.runtime import materialize, run_concurrently
from tallycast.sources.store import Store

RELEASE_DATE = date(2025, 10, 1)


def _with_action(changes: DataFrame) -> DataFrame:
    actions = {INSERTED: "insert", UPDATED: "update", DELETED: "delete"}
    return changes.replace(actions, subset=[CHANGE]).withColumnRenamed(CHANGE, "action")


def _history_and_feed_days(data: Dataset) -> list:
    return run_concurrently(
        data.spark, data.store_with_history, lambda: materialize(data.feed_days())
    )


def freshness_guard(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report how stale each shelter's data is and whether the daily run loads or skips it."""
    data = Dataset(spark, data_dir)
    return daily.freshness(data.reports(), data.shelters(), run_date)


def daily_update(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily update and return the feature rows written for the day before ``run_date``."""
    return daily.run_daily_update(
        Dataset(spark, data_dir).store_with_answers(), run_date
    )


def catch_up_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the days since each shelter's last observation and return the new feature rows."""
    return daily.catch_up(*_history_and_feed_days(Dataset(spark, data_dir)))


def recompute_corrected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply feed corrections and return the feature table's inserts, updates and deletes."""
    store, feed_records = _history_and_feed_days(Dataset(spark, data_dir))
    return _with_action(corrections.apply_corrections(store, feed_records))


def refresh_indicator_features(
    spark: SparkSession, data_dir: str, released_on: date = RELEASE_DATE
) -> DataFrame:
    """Apply a forecast release and return the rewritten feature rows with their new indicators."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    prior_forecasts = data.forecasts().filter(
        isnull(PUBLISHED_ON) | (col(PUBLISHED_ON) < released_on)
    )
    import_history(store, data.observations(), prior_forecasts)
    return _with_action(
        corrections.refresh_indicators(store, data.forecasts(), released_on)
    )


def restate_prediction_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update actual counts from late and corrected reports and return the prediction table."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    table = store_predictions(store, data.prediction_log())
    restated = corrections.restate_actuals(store, data.observations()).select(
        *SHELTER_DATE_KEY, "logged_actual", lit(True).alias("restated")
    )
    logged_actual = when(col("restated"), col("logged_actual")).otherwise(col(CHILDREN))
    return (
        table.read()
        .join(restated, list(SHELTER_DATE_KEY), "left")
        .select(
            *SHELTER_DATE_KEY,
            PREDICTED,
            CHILDREN,
            logged_actual.alias("logged_actual"),
            "restated"
        )
        .fillna({"restated": False})
    )


def rollback_model_run(
    spark: SparkSession, data_dir: str, run_id: int | None = None
) -> DataFrame:
    """Roll back a run (the latest by default) and report the action for each stored prediction."""
    prediction_log = Dataset(spark, data_dir).prediction_log()
    store = Store.temporary(spark)
    table = store_predictions(store, prediction_log)
    if run_id is None:
        run_id = prediction_log.agg(F.max("run_id")).first()[0]
    before = table.read().select(
        *SHELTER_DATE_KEY, (col("run_id") == lit(run_id)).alias("held")
    )
    if run_id is not None:
        withdraw_run(store, prediction_log, run_id)
    action = when(isnull("prediction_id"), "deleted").when(col("held"), "restored")
    output_cols = (
        action.otherwise("kept").alias("action"),
        *PREDICTION_LINEAGE_COLUMNS,
        PREDICTED,
        CHILDREN,
    )
    return before.join(table.read(), list(SHELTER_DATE_KEY), "left").select(
        *SHELTER_DATE_KEY, *output_cols
    )
