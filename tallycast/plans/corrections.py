"""Applies late-arriving data, corrected counts and new forecast releases to stored tables."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    FEED_POSITION_COLUMNS,
    JOIN_YEAR,
    PUBLISHED_ON,
    SHELTER_DATE_KEY,
)
from tallycast.operators.changes import (
    CHANGE,
    DELETED,
    INSERTED,
    UNCHANGED,
    UPDATED,
    WAS_STORED,
    affected_rows,
    diff_by_key,
)
from tallycast.operators.features import build_features, is_complete
from tallycast.operators.indicators import yearly_means
from tallycast.plans.backfill import cache_indicators
from tallycast.runtime import materialize
from tallycast.sources.catalog import FEATURES, OBSERVATIONS, PREDICTIONS
from tallycast.sources.forecasts import usable_forecasts
from tallycast.sources.logs import drop_null_shelters
from tallycast.sources.store import Store


class Revision:
    """The rows affected by a batch of daily feed records, computed before any write.

    Write all derived tables first and call ``store_observations`` last. A rerun before that call
    computes the same revision, and a rerun after it computes an empty one.
    """

    def __init__(self, store: Store, days: DataFrame):
        spec = store.series()
        self._observations = store.table(OBSERVATIONS.name)
        self.is_complete = is_complete(spec)
        history = self._observations.read_around(days, spec.depth)
        self.rows = materialize(
            affected_rows(
                history, days, store.indicators(), spec, FEED_POSITION_COLUMNS
            )
        )

    def features(self) -> DataFrame:
        """Returns the affected rows that are complete, with the feature table's columns."""
        return self.rows.filter(self.is_complete).drop(
            *FEED_POSITION_COLUMNS, WAS_STORED
        )

    def incomplete(self) -> DataFrame:
        """Returns the incomplete affected rows, which must be excluded from the feature table."""
        return self.rows.filter(~self.is_complete)

    def store_observations(self) -> None:
        incoming = self.rows.filter(~col(WAS_STORED))
        self._observations.upsert(incoming.select(*self._observations.schema.names))


def apply_corrections(store: Store, days: DataFrame) -> DataFrame:
    """Upserts daily feed records and rewrites only the feature rows that change as a result.

    Returns the changed rows with their new values and the change type in ``change``.
    """
    features = store.table(FEATURES.name)
    revision = Revision(store, days)
    existing = features.read_keys_of(revision.rows)
    compare_columns = (CITY_ID, *COUNT_COLUMNS, *store.series().lag_names)
    changes = diff_by_key(
        existing, revision.features(), SHELTER_DATE_KEY, compare_columns
    )
    changes = materialize(changes.filter(col(CHANGE) != UNCHANGED))
    if not revision.rows.isEmpty():
        is_deleted = col(CHANGE) == DELETED
        features.upsert(
            changes.filter(~is_deleted).drop(CHANGE), deleted=changes.filter(is_deleted)
        )
        revision.store_observations()
    return changes


def refresh_indicators(
    store: Store, forecasts: DataFrame, released_on: date
) -> DataFrame:
    """Rebuilds the cache from all ``forecasts`` and recomputes the affected feature rows.

    A city and year is affected if it has a usable forecast published on or after ``released_on``.
    Returns the rewritten rows' indicators, with ``change`` marking each as inserted or updated.
    """
    join_keys = [CITY_ID, JOIN_YEAR]
    spec = store.series()
    features = store.table(FEATURES.name)
    observations = store.table(OBSERVATIONS.name)
    new_forecasts = usable_forecasts(forecasts.filter(col(PUBLISHED_ON) >= released_on))
    affected_city_years = yearly_means(new_forecasts, store.indicator_choice().used)
    refreshed = cache_indicators(store, forecasts)
    indicators = materialize(
        refreshed.join(affected_city_years, join_keys, "left_semi")
    )
    years = [year for (year,) in indicators.select(JOIN_YEAR).distinct().collect()]
    days = observations.read_years(years).withColumn(JOIN_YEAR, F.year(CENSUS_DATE))
    affected_days = days.join(indicators, join_keys, "left_semi")
    history = observations.read_around(affected_days, spec.depth).drop(
        *FEED_POSITION_COLUMNS
    )
    existing_keys = features.read_years(years).select(
        *SHELTER_DATE_KEY, lit(UPDATED).alias(CHANGE)
    )
    # Rows from unaffected years only supply lag values; they match no indicators and are dropped.
    upserted = features.upsert(
        build_features(drop_null_shelters(history), indicators, spec)
    )
    return (
        upserted.select(*SHELTER_DATE_KEY, CITY_ID, *spec.indicators)
        .join(existing_keys, list(SHELTER_DATE_KEY), "left")
        .fillna({CHANGE: INSERTED})
    )


def restate_actuals(store: Store, observations: DataFrame) -> DataFrame:
    """Updates the actual counts of stored predictions where a non-null observed count differs.

    Returns the changed predictions, with their previous count in ``logged_actual``.
    """
    predictions = store.table(PREDICTIONS.name)
    actuals = observations.select(*SHELTER_DATE_KEY, CHILDREN).dropna(subset=[CHILDREN])
    restated = materialize(
        predictions.read()
        .withColumnRenamed(CHILDREN, "logged_actual")
        .join(actuals, list(SHELTER_DATE_KEY))
        .filter(~col(CHILDREN).eqNullSafe(col("logged_actual")))
    )
    if not restated.isEmpty():
        predictions.upsert(restated.drop("logged_actual"))
    return restated
