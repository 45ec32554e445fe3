"""Tests for batch job failure recovery, idempotency and invalid input handling."""

from datetime import date

import pytest
from pyspark.sql.functions import col, isnotnull, isnull

from tallycast.columns import (
    CHILDREN,
    CENSUS_DATE,
    PREDICTED,
    PUBLISHED_ON,
    SCORE,
    SHELTER_DATE_KEY,
)
from tallycast.errors import DataQualityError, NotFoundError
from tallycast.plans import backfill, corrections, daily, scoring
from tallycast.plans.rollback import withdraw_run
from tallycast.queries.dataset import RUN_DATE
from tallycast.queries.updates import RELEASE_DATE
from tallycast.runtime import materialize
from tallycast.sources.landing import land_export, land_forecasts
from tallycast.sources.logs import latest_predictions
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_records,
    rows_of,
)
from tests.helpers import FAST_BOOSTING_SETTINGS, stopped_while_writing, count_commits


def expected_rows(data, *names: str) -> list[tuple]:
    return [
        tuple(row.values())
        for name in names
        for row in expected_records(data.data_dir, name)
    ]


def test_strict_backfill_quarantines_and_fails_before_writing_tables(data, store):
    files = land_export(data.export()), land_forecasts(data.forecasts())
    with pytest.raises(DataQualityError, match="census download"):
        backfill.run_backfill(store, *files, strict=True)
    invalid_ids = {
        row["line_id"]
        for row in expected_records(data.data_dir, "validate_census_export")
    }
    assert {
        row.line_id for row in store.quarantined(backfill.EXPORT_SOURCE).collect()
    } == invalid_ids
    for name in ("features", "observations", "indicator_cache"):
        with pytest.raises(NotFoundError):
            store.table(name)


def test_strict_mode_fails_on_invalid_values_only_for_requested_labels(data, store):
    backfill.check_forecasts(
        store, data.forecasts(), ["Metro Personal Income"], strict=True
    )
    with pytest.raises(DataQualityError, match="junk"):
        backfill.check_forecasts(store, data.forecasts(), strict=True)
    statuses = {
        row.status for row in store.quarantined(backfill.FORECAST_SOURCE).collect()
    }
    assert statuses == {"junk", "no_key"}


def test_interrupted_backfill_completes_on_rerun(data, store):
    files = land_export(data.export()), land_forecasts(data.forecasts())
    with stopped_while_writing("observations"):
        backfill.run_backfill(store, *files)
    backfill.run_backfill(store, *files)
    assert_matches_sql(
        store.table("features").read(), data.data_dir, "backfill_feature_table"
    )


def test_daily_job_recovers_from_each_interrupted_write_and_is_idempotent(data):
    store = data.store_with_answers()
    model = data.saved_model(FAST_BOOSTING_SETTINGS)
    backfill.store_predictions(store, data.prediction_log())
    tables = ("features", "observations", "predictions")
    for table in tables:
        with stopped_while_writing(table):
            scoring.run_daily_job(store, RUN_DATE, model)
    predictions_df = scoring.run_daily_job(store, RUN_DATE, model)

    features = store.table("features").read()
    assert_same_rows(
        rows_of(features), expected_rows(data, "build_features", "daily_update")
    )
    new_keys = [row[:2] for row in expected_rows(data, "daily_update")]
    expected = [
        row for row in rows_of(scoring.predict(features, model)) if row[:2] in new_keys
    ]
    assert len(expected) > 1
    assert_same_rows(rows_of(predictions_df), expected)

    commit_counts = count_commits(store, *tables)
    assert_same_rows(rows_of(scoring.run_daily_job(store, RUN_DATE, model)), expected)
    assert count_commits(store, *tables) == commit_counts


def test_incremental_catch_up_matches_single_run(data):
    store = data.store_with_history()
    feed_df = materialize(data.feed_days())
    daily.catch_up(store, feed_df.filter(col(CENSUS_DATE) < date(2025, 12, 30)))
    daily.catch_up(store, feed_df)
    expected = expected_rows(data, "build_features", "catch_up_missed_days")
    assert_same_rows(rows_of(store.table("features").read()), expected)
    commit_counts = count_commits(store, "features", "observations")
    assert daily.catch_up(store, feed_df).isEmpty()
    assert count_commits(store, "features", "observations") == commit_counts


def test_applying_corrections_matches_full_rebuild(data):
    actions = {row[-1] for row in expected_rows(data, "recompute_corrected_features")}
    assert actions == {"insert", "update", "delete"}
    store = data.store_with_history()
    feed_df = materialize(data.feed_days())
    with stopped_while_writing("observations"):
        corrections.apply_corrections(store, feed_df)
    corrections.apply_corrections(store, feed_df)
    commit_counts = count_commits(store, "features", "observations")
    assert corrections.apply_corrections(store, feed_df).isEmpty()
    assert count_commits(store, "features", "observations") == commit_counts
    assert_matches_sql(
        store.table("features").read(), data.data_dir, "stream_daily_update"
    )


def test_refreshing_indicators_matches_full_rebuild(data, store):
    prior_forecasts = data.forecasts().filter(
        isnull(PUBLISHED_ON) | (col(PUBLISHED_ON) < RELEASE_DATE)
    )
    backfill.import_history(store, data.observations(), prior_forecasts)
    changes_df = corrections.refresh_indicators(store, data.forecasts(), RELEASE_DATE)
    assert {row.change for row in changes_df.collect()} == {"inserted", "updated"}
    assert_matches_sql(store.table("features").read(), data.data_dir, "build_features")
    assert_matches_sql(store.indicators(), data.data_dir, "prepare_indicators")


def test_restate_actuals_is_idempotent(data, store):
    backfill.store_predictions(store, data.prediction_log())
    assert not corrections.restate_actuals(store, data.observations()).isEmpty()
    assert corrections.restate_actuals(store, data.observations()).isEmpty()
    assert count_commits(store, "predictions") == [2]


def test_rollback_recovers_from_interruption_and_never_restores_withdrawn_run(
    data, store
):
    log = data.prediction_log()
    table = backfill.store_predictions(store, log)
    with stopped_while_writing("predictions"):
        withdraw_run(store, log, 9)
    for run_id in (9, 9, 2):
        withdraw_run(store, log, run_id)
    assert count_commits(store, "predictions") == [3]
    expected = latest_predictions(log.filter("run_id IS NULL OR run_id = 1"))
    assert_same_rows(rows_of(table.read().drop(SCORE)), rows_of(expected))


def test_only_rows_without_a_prediction_are_scored(data, store):
    model = data.saved_model(FAST_BOOSTING_SETTINGS)
    features = materialize(data.features())
    table = backfill.store_predictions(store, data.prediction_log())
    existing_rows = rows_of(table.read())
    for _ in range(2):
        scoring.predict_missing(store, features, model)
    assert count_commits(store, "predictions") == [2]
    assert_same_rows(rows_of(table.read().filter(isnull(SCORE))), existing_rows)
    inserted_df = table.read().filter(isnotnull(SCORE))
    existing_keys = {row[:2] for row in existing_rows}
    labelled = rows_of(features.select(*SHELTER_DATE_KEY, CHILDREN))
    unscored = [row for row in labelled if row[:2] not in existing_keys]
    assert_same_rows(rows_of(inserted_df.select(*SHELTER_DATE_KEY, CHILDREN)), unscored)
    assert all(row[PREDICTED] == round(row[SCORE]) for row in inserted_df.collect())
