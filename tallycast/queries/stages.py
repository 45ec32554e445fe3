"""Individual pipeline stages, each run over a full table.

Use these to inspect intermediate results when debugging a value in an output table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, desc, isnotnull, lit

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COUNT_COLUMNS,
    COVARIATES,
    CENSUS_DATE,
    FEED_POSITION_COLUMNS,
    FORECAST_LABEL,
    FORECAST_VALUE,
    FORECAST_YEAR,
    JOIN_YEAR,
    OBSERVATION_COLUMNS,
    PREDICTED,
    PREDICTION_LINEAGE_COLUMNS,
    REQUESTED_LABELS,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.functions import dates, numbers
from tallycast.models.baselines import exponential_smoothing
from tallycast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from tallycast.models.explain import tree_summaries
from tallycast.operators import features
from tallycast.operators.indicators import drop_empty_columns, yearly_means
from tallycast.operators.latest import latest_per_key
from tallycast.operators.ordering import with_position
from tallycast.operators.schema import drop_columns_strict
from tallycast.plans import backfill, daily, scoring
from tallycast.queries.dataset import RUN_DATE, Dataset
from tallycast.reports import accuracy, dashboard
from tallycast.series import SHELTER_SERIES
from tallycast.sources.catalog import FEATURES
from tallycast.sources.csv_files import read_csv
from tallycast.sources.export import EXPORT_COLUMNS, LINE
from tallycast.sources.feed import deduplicated_records, parse_answers
from tallycast.sources.forecasts import requested_forecasts, usable_forecasts
from tallycast.sources.landing import land_forecasts
from tallycast.sources.store import Store

# Census export


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census download's cells as the CSV reader hands them on."""
    return Dataset(spark, data_dir).landed_export()


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archived census download, narrowed to the columns that the jobs use."""
    return Dataset(spark, data_dir).export().select(*EXPORT_COLUMNS)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each export row."""
    raw_df = Dataset(spark, data_dir).export()
    return raw_df.select(
        LINE,
        col(CENSUS_DATE).alias("raw_date"),
        dates.parse_day(CENSUS_DATE).alias(CENSUS_DATE),
    )


def cast_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's counts as integers, returning null for blank or malformed values."""
    counts = (numbers.parse_count(column).alias(column) for column in COUNT_COLUMNS)
    return Dataset(spark, data_dir).export().select(LINE, *counts)


def cast_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's counts as doubles, preserving the fractions that are truncated on load."""
    counts = (numbers.parse_decimal(column).alias(column) for column in COUNT_COLUMNS)
    return Dataset(spark, data_dir).export().select(LINE, *counts)


def backfill_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the census export by key into a new observations table and read it back."""
    observations = Dataset(spark, data_dir).exported_days()
    table = backfill.load_observations(Store.temporary(spark), observations)
    return table.read().select(*OBSERVATION_COLUMNS)


# Economic forecasts


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts from CSV, normalizing the uppercase headers to column names."""
    raw_df = Dataset(spark, data_dir).forecast_download()
    return read_csv(spark, land_forecasts(raw_df), dict(raw_df.dtypes))


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw forecasts to the requested labels."""
    return requested_forecasts(Dataset(spark, data_dir).forecasts())


def clean_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each forecast value into a numeric ``amount``, or null if it cannot be parsed."""
    forecasts = Dataset(spark, data_dir).forecasts()
    return forecasts.withColumn("amount", numbers.parse_decimal(FORECAST_VALUE))


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean forecast per city, year and label, in long format."""
    forecasts = usable_forecasts(Dataset(spark, data_dir).forecasts())
    groups = forecasts.groupBy(CITY_ID, FORECAST_YEAR, FORECAST_LABEL)
    return groups.agg(avg(FORECAST_VALUE).alias("mean_value"))


def pivot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean forecasts to one column per requested label, dropping empty columns."""
    forecasts = usable_forecasts(Dataset(spark, data_dir).forecasts())
    wide_df = yearly_means(forecasts, REQUESTED_LABELS).drop("n_forecasts")
    return drop_empty_columns(wide_df, keep=(CITY_ID, JOIN_YEAR))


def csv_cache_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model's indicators to the CSV cache and read them back."""
    return backfill.cache_indicators(
        Store.temporary(spark), Dataset(spark, data_dir).forecasts()
    )


# Daily incremental load


def run_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily run bounds for each date on which the feed was fetched."""
    responses = Dataset(spark, data_dir).answers()
    run_dates = responses.select(
        col("fetched_at").cast("date").alias("run_date")
    ).distinct()
    return run_dates.withColumns(daily.bound_columns(col("run_date")))


def to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed record's timestamp and UTC date (null if invalid) and requested date."""
    parsed_df = parse_answers(Dataset(spark, data_dir).answers()).filter(
        isnotnull("record_no")
    )
    return parsed_df.select(
        *FEED_POSITION_COLUMNS, "requested_date", "census_time", CENSUS_DATE
    ).distinct()


def filter_day(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return all feed records for the daily run's target date, including superseded ones."""
    records = deduplicated_records(parse_answers(Dataset(spark, data_dir).answers()))
    return records.filter(col(CENSUS_DATE) == daily.RunBounds(run_date).target_day)


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and feed observations before merging; only feed rows have fetch metadata."""
    data = Dataset(spark, data_dir)
    return data.observations().unionByName(data.feed_days(), allowMissingColumns=True)


def lag_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags for feed rows newer than the stored history, keeping incomplete rows."""
    data = Dataset(spark, data_dir)
    table = backfill.store_observations(Store.temporary(spark), data.observations())
    history, new_observations = daily.missed_days(table, data.feed_days())
    inputs = features.build_incremental_inputs(
        history, new_observations, data.indicators()
    )
    return inputs.select(*SHELTER_DATE_KEY, *SHELTER_SERIES.lag_names)


# Feature table


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each shelter's observations in date order."""
    return with_position(Dataset(spark, data_dir).observations())


def latest_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest observation for each shelter."""
    return latest_per_key(
        Dataset(spark, data_dir).observations(), [SHELTER_ID], [CENSUS_DATE]
    )


def unpivot_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the observations to one row per count, for charting all five series."""
    observations = Dataset(spark, data_dir).observations()
    return observations.unpivot(
        list(SHELTER_DATE_KEY), list(COUNT_COLUMNS), "count_name", "head_count"
    )


def join_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the observations to the indicators on city and year."""
    data = Dataset(spark, data_dir)
    return features.join_indicators(
        data.observations(), data.indicators(), SHELTER_SERIES
    )


def _select_calendar_fields(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    observations = Dataset(spark, data_dir).observations()
    return observations.withColumns(dates.calendar_fields(CENSUS_DATE)).select(
        *SHELTER_DATE_KEY, *fields
    )


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year and month of each observation."""
    return _select_calendar_fields(spark, data_dir, "year", "month")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekday of each observation, from 0 (Monday) to 6 (Sunday)."""
    return _select_calendar_fields(spark, data_dir, "day_of_week")


def is_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each observation with 1 for Saturday or Sunday and 0 otherwise."""
    return _select_calendar_fields(spark, data_dir, "is_weekend")


def _select_lags(spark: SparkSession, data_dir: str, *counts: str) -> DataFrame:
    lag_names = [lag.name for lag in SHELTER_SERIES.lags if lag.source in counts]
    lagged_df = (
        Dataset(spark, data_dir)
        .observations()
        .withColumns(features.row_lags(SHELTER_SERIES))
    )
    return lagged_df.select(*SHELTER_DATE_KEY, *counts, *lag_names)


def lag_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each child count with its one-row and seven-row lags."""
    return _select_lags(spark, data_dir, CHILDREN)


def lag_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four covariate counts with their one-row lags."""
    return _select_lags(spark, data_dir, *COVARIATES)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep observations that qualify as feature rows: no missing city, count, indicator or lag."""
    data = Dataset(spark, data_dir)
    inputs = features.with_inputs(data.observations(), data.indicators())
    return inputs.filter(features.is_complete()).select(*OBSERVATION_COLUMNS)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full feature table from the store by name and version, as training does."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    backfill.store_features(store, data.observations(), data.indicators())
    return store.table(FEATURES.name, FEATURES.version).read()


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at the report, observation and feature stages."""
    data = Dataset(spark, data_dir)
    report_counts, observation_counts, feature_counts = (
        stage().agg(lit(stage.__name__).alias("stage"), count("*").alias("n_rows"))
        for stage in (data.reports, data.observations, data.features)
    )
    return report_counts.union(observation_counts).union(feature_counts)


# Model training and predictions


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop same-day counts from the feature rows, since they are unknown at prediction time."""
    return drop_columns_strict(Dataset(spark, data_dir).features(), COUNT_COLUMNS)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each feature row's label and inputs, in the order the model expects."""
    label = col(CHILDREN).cast("double").alias("label")
    return (
        Dataset(spark, data_dir)
        .features()
        .select(*SHELTER_DATE_KEY, label, *SHELTER_SERIES.inputs)
    )


def train_gbt(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize the root split and possible contribution of each tree in the saved model."""
    return tree_summaries(spark, Dataset(spark, data_dir).saved_model(settings))


def predict_batch(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score all feature rows with the saved model without storing the predictions."""
    data = Dataset(spark, data_dir)
    return scoring.predict(*data.features_and_model(settings)).drop(
        *PREDICTION_LINEAGE_COLUMNS
    )


def round_half_even(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smoothed forecasts with the rounded counts that would be published."""
    forecasts = exponential_smoothing(Dataset(spark, data_dir).observations())
    predicted = numbers.round_to_count("next_forecast").alias(PREDICTED)
    return forecasts.select(SHELTER_ID, "weight_percent", "next_forecast", predicted)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current predictions with the dashboard's column names."""
    return dashboard.with_display_names(Dataset(spark, data_dir).predictions())


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the date and write timestamp of each logged prediction for the dashboard."""
    census_date = dates.format_date(col(CENSUS_DATE)).alias("date")
    last_updated = dates.format_timestamp(col("written_at")).alias("last_updated")
    return (
        Dataset(spark, data_dir)
        .prediction_log()
        .select("prediction_id", census_date, last_updated)
    )


def top_k(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` shelters with the highest prediction RMSE."""
    errors = accuracy.errors_by_shelter(Dataset(spark, data_dir).predictions())
    return errors.orderBy(desc("rmse"), SHELTER_ID).limit(k)
