"""Queries that read, validate and store the raw inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, year

from tallycast.columns import (
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    JOIN_YEAR,
    OBSERVATION_COLUMNS,
    SHELTER_DATE_KEY,
)
from tallycast.operators.changes import CHANGE, INSERTED, UNCHANGED, batch_changes
from tallycast.plans import backfill
from tallycast.plans.daily import FEED_SOURCE, RunBounds
from tallycast.queries.dataset import RUN_DATE, Dataset
from tallycast.reports.forecast_quality import value_statuses
from tallycast.runtime import materialize, run_concurrently
from tallycast.sources import feed
from tallycast.sources.catalog import FEATURES, OBSERVATIONS
from tallycast.sources.export import invalid_cells, parse_lines
from tallycast.sources.landing import land_export, land_forecasts
from tallycast.sources.store import Store

_LOOKBACK_START = RunBounds(RUN_DATE).history_from


def prepare_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The census download, read from CSV, as one typed row per shelter and day with a year key."""
    raw_df = Dataset(spark, data_dir).landed_export()
    observations = backfill.prepare_observations(Store.temporary(spark), raw_df)
    return observations.withColumn(JOIN_YEAR, year(CENSUS_DATE))


def prepare_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the forecasts from CSV and return the cached indicator means per city and year."""
    raw_df = Dataset(spark, data_dir).landed_forecasts()
    return backfill.prepare_indicators(Store.temporary(spark), raw_df)


def scan_json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid census records from the landed JSON responses, typed and in UTC."""
    parsed_df = materialize(
        feed.parse_answers(Dataset(spark, data_dir).landed_answers())
    )
    Store.temporary(spark).quarantine(FEED_SOURCE, feed.rejected_records(parsed_df))
    return feed.deduplicated_records(parsed_df)


def validate_census_export(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Every cell of the census download that gets its line rejected, with the reason."""
    store = Store.temporary(spark)
    backfill.check_export(store, parse_lines(Dataset(spark, data_dir).export()), strict)
    return invalid_cells(store.quarantined(backfill.EXPORT_SOURCE))


def validate_forecast_values(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Count the valid, empty, malformed and missing-key values of each requested indicator."""
    forecasts = Dataset(spark, data_dir).forecasts()
    backfill.check_forecasts(Store.temporary(spark), forecasts, strict=strict)
    return value_statuses(forecasts)


def _land_downloads(data: Dataset) -> list[str]:
    return run_concurrently(
        data.spark,
        lambda: land_export(data.export()),
        lambda: land_forecasts(data.forecasts()),
    )


def backfill_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store from the census and forecast CSVs and return the feature table."""
    store = Store.temporary(spark)
    backfill.run_backfill(store, *_land_downloads(Dataset(spark, data_dir)))
    return store.table(FEATURES.name, FEATURES.version).read()


def backfill_into_existing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an existing feature table and flag each row as kept, added or replaced."""
    data = Dataset(spark, data_dir)
    store = Store.temporary(spark)
    existing_df, landing_paths = run_concurrently(
        spark,
        lambda: backfill.store_features(
            store, data.observations(), data.indicators()
        ).read(),
        lambda: _land_downloads(data),
    )
    backfill_df = backfill.run_backfill(store, *landing_paths)
    changes = materialize(
        batch_changes(
            existing_df, backfill_df, SHELTER_DATE_KEY, compared=SHELTER_DATE_KEY
        )
    )
    origin = when(isnull(CHANGE), "kept").when(col(CHANGE) == INSERTED, "added")
    table = store.table(FEATURES.name, FEATURES.version)
    flagged_df = table.read_with(changes)
    return flagged_df.select(
        *table.schema.names, origin.otherwise("replaced").alias("origin")
    )


def scan_table_since(
    spark: SparkSession, data_dir: str, since: date = _LOOKBACK_START
) -> DataFrame:
    """Read the stored observations on or after ``since``, using partition pruning."""
    store = Store.temporary(spark)
    backfill.store_observations(store, Dataset(spark, data_dir).observations())
    table = store.table(OBSERVATIONS.name, OBSERVATIONS.version)
    return table.read(since).select(*OBSERVATION_COLUMNS)


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert feed rows into the observations table and return each row with its change type."""
    data = Dataset(spark, data_dir)
    table, updates = run_concurrently(
        spark,
        lambda: backfill.store_observations(
            Store.temporary(spark), data.observations()
        ),
        lambda: materialize(data.feed_days()),
    )
    changes = materialize(
        batch_changes(
            table.read(), updates, SHELTER_DATE_KEY, (CITY_ID, *COUNT_COLUMNS)
        )
    )
    table.upsert(updates)
    merged_df = table.read().select(*OBSERVATION_COLUMNS)
    return merged_df.join(changes, list(SHELTER_DATE_KEY), "left").fillna(
        {CHANGE: UNCHANGED}
    )
