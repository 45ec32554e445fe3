"""Incrementally loads daily records from landed API responses into the stored tables.

Feature rows are written first and observations last. The stored observations determine what is
pending, so a run that fails between the two writes is retried by the next one.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lit,
    when,
)

from tallycast.columns import (
    CENSUS_DATE,
    FEED_POSITION_COLUMNS,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.operators.features import build_incremental_inputs, is_complete
from tallycast.operators.latest import latest_per_key
from tallycast.runtime import materialize, run_concurrently
from tallycast.series import SHELTER_SERIES
from tallycast.sources.catalog import FEATURES, FEED_RECORDS, OBSERVATIONS
from tallycast.sources.feed import (
    feed_days,
    rejected_records,
    valid_records,
    parse_answers,
)
from tallycast.sources.keyed_table import KeyedTable
from tallycast.sources.store import Store
from tallycast.streaming.runner import start

FEED_SOURCE = "census_feed"

# Counts are published the day after they are taken.
_PUBLICATION_DELAY = timedelta(days=1)
# A shelter is up to date if its latest day starts at most this long before the target day.
_FRESHNESS_SLACK = timedelta(hours=12)
# Lookback window for lag features: one week plus a one-day buffer.
_LOOKBACK = timedelta(days=8)


@dataclass(frozen=True)
class RunBounds:
    """Date bounds of a daily run. The run date is passed in, never read from the system clock."""

    run_date: date

    @property
    def target_day(self) -> date:
        return self.run_date - _PUBLICATION_DELAY

    @property
    def history_from(self) -> date:
        return self.target_day - _LOOKBACK


def bound_columns(run_date: Column) -> dict[str, Column]:
    """Returns a run's target day, freshness cutoff and lookback start as columns keyed by name."""
    target_day = date_sub(run_date, _PUBLICATION_DELAY.days)
    return {
        "target_day": target_day,
        "cutoff": target_day.cast("timestamp_ntz") - lit(_FRESHNESS_SLACK),
        "history_from": date_sub(target_day, _LOOKBACK.days),
    }


def freshness(stored_days: DataFrame, shelters: DataFrame, run_date: date) -> DataFrame:
    """Reports whether the run would load or skip each known shelter, and how far behind it is."""
    bounds = bound_columns(lit(run_date))
    days = stored_days.select(*SHELTER_DATE_KEY).unionByName(
        shelters.select(SHELTER_ID), allowMissingColumns=True
    )
    recent_day = when(col(CENSUS_DATE) >= bounds["history_from"], col(CENSUS_DATE))
    is_up_to_date = col("last_day").cast("timestamp_ntz") >= bounds["cutoff"]
    return (
        days.filter(isnotnull(SHELTER_ID))
        .groupBy(SHELTER_ID)
        .agg(
            F.max(CENSUS_DATE).alias("last_day"),
            count_distinct(recent_day).alias("history_days"),
        )
        .select(
            SHELTER_ID,
            *(bound.alias(name) for name, bound in bounds.items()),
            "last_day",
            when(is_up_to_date, "skip").otherwise("load").alias("action"),
            datediff(bounds["target_day"], "last_day").alias("days_behind"),
            "history_days",
        )
    )


def ingest_answers(store: Store, responses: DataFrame) -> DataFrame:
    """Parses responses once, quarantines invalid records and returns each day's latest record."""
    parsed = materialize(parse_answers(responses))
    daily_records, _ = run_concurrently(
        store.spark,
        lambda: materialize(feed_days(parsed)),
        lambda: store.quarantine(FEED_SOURCE, rejected_records(parsed)),
    )
    return daily_records


def receive_answers(store: Store, responses: DataFrame) -> None:
    """Ingests new responses from a stream, appending valid records and quarantining invalid ones.

    Each file is parsed only once. A run can then read a day's records without scanning any others,
    regardless of when they were fetched or which day was requested.
    """
    records = store.ensure_table(FEED_RECORDS)

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        parsed = materialize(parse_answers(batch))
        run_concurrently(
            store.spark,
            lambda: records.append(valid_records(parsed)),
            lambda: store.quarantine(FEED_SOURCE, rejected_records(parsed)),
        )

    start(store, FEED_RECORDS.name, responses, process_batch).awaitTermination()


def _append_days(store: Store, history: DataFrame, new_days: DataFrame) -> DataFrame:
    """Upserts daily records newer than their shelter's history and returns their feature rows."""
    features = store.table(FEATURES.name)
    spec = store.series()
    new_days = materialize(new_days)
    if new_days.isEmpty():
        return features.read().limit(0)
    new_features = build_incremental_inputs(
        history, new_days, store.indicators(), spec
    ).filter(is_complete(spec))
    upserted = features.upsert(new_features.drop(*FEED_POSITION_COLUMNS))
    store.table(OBSERVATIONS.name).upsert(new_days)
    return upserted


def run_daily_update(store: Store, run_date: date) -> DataFrame:
    """Loads the previous day from the ingested feed records for every shelter that is missing it.

    Returns that day's feed-sourced feature rows, read back from the store. A rerun returns the
    same rows, so scoring can always resume from here.
    """
    bounds = RunBounds(run_date)
    observations = store.table(OBSERVATIONS.name)
    history = observations.read(since=bounds.history_from)
    up_to_date = history.filter(col(CENSUS_DATE) >= bounds.target_day)
    feed_records = store.ensure_table(FEED_RECORDS).read(bounds.target_day, run_date)
    latest_records = latest_per_key(
        feed_records, SHELTER_DATE_KEY, FEED_POSITION_COLUMNS
    )
    _append_days(
        store, history, latest_records.join(up_to_date, SHELTER_ID, "left_anti")
    )

    feed_observations = observations.read(bounds.target_day, run_date).filter(
        isnotnull("fetch_id")
    )
    features = store.table(FEATURES.name).read(bounds.target_day, run_date)
    return features.join(feed_observations, list(SHELTER_DATE_KEY), "left_semi")


def missed_days(
    observations: KeyedTable, days: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Returns the history needed for lags and the ``days`` after each shelter's last stored day."""
    max_dates = days.groupBy(SHELTER_ID).agg(F.max(CENSUS_DATE).alias(CENSUS_DATE))
    history = observations.read_around(max_dates, SHELTER_SERIES.depth)
    last_stored = history.groupBy(SHELTER_ID).agg(
        F.max(CENSUS_DATE).alias("last_stored")
    )
    is_new = isnull("last_stored") | (col(CENSUS_DATE) > col("last_stored"))
    return history, days.join(last_stored, SHELTER_ID, "left").filter(is_new).drop(
        "last_stored"
    )


def catch_up(store: Store, days: DataFrame) -> DataFrame:
    """Loads the feed records after each shelter's last stored day; returns their feature rows."""
    return _append_days(store, *missed_days(store.table(OBSERVATIONS.name), days))
