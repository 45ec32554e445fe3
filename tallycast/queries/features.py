"""Queries for the feature table, its variants and its train/test splits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallycast.columns import CHILDREN, CITY_ID, PUBLISHED_ON, SHELTER_DATE_KEY
from tallycast.functions.dates import timestamp_ntz_literal
from tallycast.operators import features, indicators, splits
from tallycast.operators.splits import SPLIT
from tallycast.operators.versions import (
    CALENDAR_VERSION,
    QUARTERLY_VERSION,
    STANDARD_VERSION,
)
from tallycast.plans.backfill import store_features, store_quarterly_indicators
from tallycast.queries.dataset import Dataset
from tallycast.reports.coverage import version_differences
from tallycast.runtime import materialize, run_concurrently
from tallycast.series import CITY_SERIES, SHELTER_SERIES
from tallycast.sources.catalog import FEATURES
from tallycast.sources.forecasts import usable_forecasts
from tallycast.sources.logs import current_observations, drop_null_shelters
from tallycast.sources.store import Store

AUDIT_MOMENT = datetime(2025, 7, 1)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete shelter day with its yearly indicators, calendar fields and lags."""
    return Dataset(spark, data_dir).features()


def features_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = AUDIT_MOMENT
) -> DataFrame:
    """Build a point-in-time feature table using only data available before ``moment``."""
    data = Dataset(spark, data_dir)
    reports = data.reports().filter(col("received_at") < timestamp_ntz_literal(moment))
    forecasts = usable_forecasts(
        data.forecasts().filter(col(PUBLISHED_ON) < moment.date())
    )
    yearly_indicators = indicators.yearly_means(forecasts)
    return features.build_features(current_observations(reports), yearly_indicators)


def city_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build city-level features from shelter counts summed into one series per city."""
    data = Dataset(spark, data_dir)
    totals = features.city_totals(data.observations())
    return features.build_features(totals, data.indicators(), CITY_SERIES)


def lag_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its counts lagged by one and seven calendar days."""
    lags = features.calendar_lags(SHELTER_SERIES)
    lagged_df = Dataset(spark, data_dir).observations().withColumns(lags)
    return lagged_df.select(*SHELTER_DATE_KEY, CHILDREN, *lags)


def join_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the mean forecasts for its city and quarter."""
    data = Dataset(spark, data_dir)
    observations = data.observations().select(*SHELTER_DATE_KEY, CITY_ID, CHILDREN)
    return indicators.join_quarterly(observations, data.quarterly_forecasts())


def point_in_time_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each observation to the means of the forecasts published before its date."""
    data = Dataset(spark, data_dir)
    observations = data.observations().select(*SHELTER_DATE_KEY, CITY_ID)
    return indicators.join_forecasts_as_of(
        observations, usable_forecasts(data.forecasts())
    )


def rebuild_feature_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build feature table versions 1 and 2 (calendar-day lags) and return their differences."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    shared_args = (
        store,
        drop_null_shelters(materialize(data.observations())),
        data.indicators(),
    )
    run_concurrently(
        spark,
        lambda: store_features(*shared_args, STANDARD_VERSION),
        lambda: store_features(*shared_args, CALENDAR_VERSION),
    )
    return version_differences(
        *(store.table(FEATURES.name, version).read() for version in (1, 2))
    )


def build_quarterly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write feature table version 3, which uses quarterly indicators, and read it back."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    store_quarterly_indicators(store, data.quarterly_forecasts())
    quarterly_indicators = store.indicators(QUARTERLY_VERSION)
    store_features(store, data.observations(), quarterly_indicators, QUARTERLY_VERSION)
    return store.table(FEATURES.name, QUARTERLY_VERSION.number).read()


def _with_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("label", col(CHILDREN).cast("double"))


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and inputs of each feature row, holding out the latest 20% per shelter."""
    split_df = splits.split_latest(Dataset(spark, data_dir).features())
    return _with_label(split_df).select(
        *SHELTER_DATE_KEY, SPLIT, "label", *SHELTER_SERIES.inputs
    )


def split_ordered_pooled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the feature rows chronologically across all shelters and hold out the last 20%."""
    split_df = splits.split_pooled(
        Dataset(spark, data_dir).features().select(*SHELTER_DATE_KEY, CHILDREN)
    )
    return _with_label(split_df).select(*SHELTER_DATE_KEY, "position", SPLIT, "label")


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out about 20% of the feature rows using a reproducible random split."""
    split_df = splits.split_random(Dataset(spark, data_dir).features())
    return _with_label(split_df).select(*SHELTER_DATE_KEY, SPLIT, "label")
