"""Scores feature rows with a saved model and keeps the results in the prediction table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, lit

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    PREDICTED,
    PREDICTION_LINEAGE_COLUMNS,
    SCORE,
    SHELTER_DATE_KEY,
)
from tallycast.functions.numbers import round_to_count
from tallycast.models.boosting import BoostedModel
from tallycast.operators.features import build_incremental_inputs, is_complete
from tallycast.operators.versions import STANDARD_VERSION
from tallycast.plans.daily import RunBounds, missed_days, run_daily_update
from tallycast.runtime import materialize
from tallycast.sources.catalog import OBSERVATIONS, PREDICTIONS
from tallycast.sources.store import Store


def predict(features: DataFrame, model: BoostedModel) -> DataFrame:
    """Scores every row from its own inputs, in the columns of the prediction table."""
    predicted = round_to_count(SCORE).alias(PREDICTED)
    unlogged = (
        lit(None).cast("bigint").alias(name) for name in PREDICTION_LINEAGE_COLUMNS
    )
    return model.score(features).select(
        *SHELTER_DATE_KEY, CITY_ID, predicted, CHILDREN, SCORE, *unlogged
    )


def _predict_pending(
    store: Store, features: DataFrame, done: DataFrame, model: BoostedModel
) -> None:
    pending = materialize(
        predict(features.join(done, list(SHELTER_DATE_KEY), "left_anti"), model)
    )
    if not pending.isEmpty():
        store.ensure_table(PREDICTIONS).upsert(pending)


def predict_missing(store: Store, features: DataFrame, model: BoostedModel) -> None:
    """Adds a prediction for every feature row that has none."""
    _predict_pending(store, features, store.ensure_table(PREDICTIONS).read(), model)


def run_daily_job(store: Store, run_date: date, model: BoostedModel) -> DataFrame:
    """Stores yesterday's features and then their predictions, which it returns as read back.

    What to score is decided from the stored tables and not from what this run added, so a run that
    stopped after the features is completed by the next. Imported predictions are replaced.
    """
    model.require_features(STANDARD_VERSION)
    day = RunBounds(run_date).target_day
    features = materialize(run_daily_update(store, run_date))
    predictions = store.ensure_table(PREDICTIONS)
    scored = predictions.read(day, run_date).filter(isnotnull(SCORE))
    _predict_pending(store, features, scored, model)
    return predictions.read(day, run_date).join(
        features, list(SHELTER_DATE_KEY), "left_semi"
    )


def find_missed_days(store: Store, days: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The store's ``missed_days``, computed now, for several calls of ``score_new_days``."""
    history, new_days = missed_days(store.table(OBSERVATIONS.name), days)
    return materialize(history), materialize(new_days)


def score_new_days(
    store: Store,
    days: DataFrame,
    model: BoostedModel,
    missed: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Scores the ``days`` after each shelter's last stored one, without storing those days.

    The model alone decides which lags and indicators it gets. Its predictions go to the version of
    the prediction table that has its feature version's number. Returns the scored feature rows.
    ``missed`` is what ``find_missed_days`` gives for these days, if the caller has it.
    """
    spec, version = store.series(), model.features
    history, new_days = missed or missed_days(store.table(OBSERVATIONS.name), days)
    inputs = build_incremental_inputs(
        history, new_days, store.indicators(version), spec, version
    )
    features = materialize(inputs.filter(is_complete(spec)))
    table = store.ensure_table(replace(PREDICTIONS, version=version.number))
    stored = table.load(predict(features, model)).select(
        *SHELTER_DATE_KEY, SCORE, PREDICTED
    )
    return features.join(stored, list(SHELTER_DATE_KEY))
