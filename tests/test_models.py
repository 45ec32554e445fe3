"""Training, scoring and forecasting tests: exact checks on fixed rows, invariants on scores."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import groupby
from json import loads
from operator import itemgetter
from statistics import fmean

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COVARIATES,
    CENSUS_DATE,
    INDICATORS,
    JOIN_QUARTER,
    JOIN_YEAR,
    SHELTER_ID,
    SHELTER_DATE_KEY,
)
from tallycast.errors import SchemaError
from tallycast.models.boosting import fit
from tallycast.models.explain import explain_scores
from tallycast.models.forecast import forecast
from tallycast.models.registry import ModelRegistry
from tallycast.operators.features import build_features
from tallycast.operators.indicators import quarterly_means
from tallycast.operators.splits import is_test, is_train, split_latest
from tallycast.operators.versions import (
    CALENDAR_VERSION,
    QUARTERLY_VERSION,
    FeatureVersion,
)
from tallycast.plans import training
from tallycast.plans.backfill import store_features
from tallycast.plans.scoring import run_daily_job
from tallycast.queries.catalog import QUERIES
from tallycast.queries.dataset import RUN_DATE
from tallycast.runtime import materialize, small_frame
from tallycast.series import LAG_1, LAG_7, SHELTER_SERIES
from tallycast.sources.catalog import OBSERVATION_DDL
from tallycast.streaming.feed import follow_feed
from tests.compare import assert_same_rows, expected_records, rows_of
from tests.helpers import FAST_BOOSTING_SETTINGS

INPUTS = SHELTER_SERIES.inputs
get_shelter_day_key = itemgetter(*SHELTER_DATE_KEY)


@pytest.fixture(scope="module")
def run(data):
    return lambda name: QUERIES[name](
        data.spark, data.data_dir, settings=FAST_BOOSTING_SETTINGS
    )


@pytest.fixture(scope="module")
def model(data):
    return data.saved_model(FAST_BOOSTING_SETTINGS)


@pytest.fixture(scope="module")
def features(data):
    return materialize(data.features())


@pytest.fixture(scope="module")
def matrix(data) -> dict[str, list[dict]]:
    rows = expected_records(data.data_dir, "split_ordered")
    return {
        split: [row for row in rows if row["split"] == split]
        for split in ("train", "test")
    }


def score_row(model, row: dict) -> float:
    return model.estimator.predict(Vectors.dense([row[name] for name in INPUTS]))


@pytest.fixture(scope="module")
def scores(model, matrix) -> dict[tuple, float]:
    """Return expected scores, computed row by row from the reference SQL features."""
    return {
        get_shelter_day_key(row): score_row(model, row)
        for rows in matrix.values()
        for row in rows
    }


def expected_rmse_and_mae(rows: list[dict], scores: dict) -> tuple:
    errors = [scores[get_shelter_day_key(row)] - row["label"] for row in rows]
    rmse = fmean(e * e for e in errors) ** 0.5
    mae = fmean(map(abs, errors))
    return pytest.approx(rmse), pytest.approx(mae)


def test_holdout_labels_do_not_leak_into_training(store, features, scores):
    corrupted_label = when(is_test(), 9999).otherwise(col(CHILDREN))
    corrupted_df = (
        split_latest(features).withColumn(CHILDREN, corrupted_label).repartition(5)
    )
    retrained_model = training.train_model(
        corrupted_df, ModelRegistry(store), settings=FAST_BOOSTING_SETTINGS
    ).model
    rescored = retrained_model.score(features).collect()
    assert {get_shelter_day_key(row): row.score for row in rescored} == pytest.approx(
        scores
    )


def test_loaded_differenced_model_predicts_counts_and_retains_split_strategy(
    store, features
):
    registry = ModelRegistry(store)
    run = training.train_model(
        features, registry, 1, FAST_BOOSTING_SETTINGS, "random", base=LAG_1
    )
    differenced_df = run.rows.filter(is_train()).withColumn(
        CHILDREN, col(CHILDREN) - col(LAG_1)
    )
    reference_model = fit(differenced_df, settings=FAST_BOOSTING_SETTINGS)
    loaded_model = registry.load()
    expected = {
        get_shelter_day_key(row): row[LAG_1] + row.score
        for row in reference_model.score(features).collect()
    }
    for scored_df in (
        loaded_model.score(features),
        explain_scores(features, loaded_model),
    ):
        assert {
            get_shelter_day_key(row): row.score for row in scored_df.collect()
        } == pytest.approx(expected)
    assert (
        loaded_model.split == "random"
        and "random" in registry.runs().first().model_description
    )


def test_feature_version_mismatch_raises_schema_error(data, store, features, model):
    table = store_features(
        store, data.observations(), data.indicators(), CALENDAR_VERSION
    )
    table.upsert(table.read().limit(1))
    training.train_model(
        table.read(),
        ModelRegistry(store),
        settings=FAST_BOOSTING_SETTINGS,
        split="pooled",
    )
    calendar_model = ModelRegistry(store).load()
    assert calendar_model.features == CALENDAR_VERSION
    quarterly_indicators = quarterly_means(data.quarterly_forecasts())
    for mismatched_call in (
        lambda: calendar_model.score(features),
        lambda: model.score(table.read()),
        lambda: run_daily_job(store, RUN_DATE, calendar_model),
        lambda: follow_feed(store, data.answers(), calendar_model),
        lambda: forecast(data.observations(), quarterly_indicators, calendar_model, 2),
        lambda: store_features(
            store, data.observations(), data.indicators(), FeatureVersion(2)
        ),
    ):
        with pytest.raises(SchemaError, match="version 2 .calendar lags"):
            mismatched_call()


@pytest.mark.parametrize(
    ("version", "expected"),
    [
        (CALENDAR_VERSION, [(date(2025, 3, 31), 24, 9), (date(2025, 4, 1), 25, 9)]),
        (
            QUARTERLY_VERSION,
            [
                (date(2025, 3, 31), 23, 1),
                (date(2025, 4, 1), 24, 2),
                (date(2025, 4, 2), 25, 2),
            ],
        ),
    ],
)
def test_forecast_uses_model_feature_version(spark, model, version, expected):
    rows = [(1, date(2025, 3, day), 1, *[day] * 5) for day in range(1, 31) if day != 26]
    periods_df = small_frame(
        spark,
        (
            [(1, 2025, 1, 1.0), (1, 2025, 2, 2.0)]
            if version.quarterly
            else [(1, 2025, None, 9.0)]
        ),
        f"{CITY_ID} long, {JOIN_YEAR} int, {JOIN_QUARTER} int, value double",
    ).withColumns(dict.fromkeys(INDICATORS, col("value")))
    indicators = periods_df if version.quarterly else periods_df.drop(JOIN_QUARTER)
    observations = small_frame(spark, rows, OBSERVATION_DDL)
    versioned_model = replace(model, features=version)
    steps = sorted(forecast(observations, indicators, versioned_model, 3).collect())
    assert [
        (row[CENSUS_DATE], row[LAG_7], row[INDICATORS[0]]) for row in steps
    ] == expected
    assert [row[LAG_1] for row in steps] == [30, *(row.score for row in steps[:-1])]


def test_scoring_ignores_column_order_and_requires_all_features(
    model, features, scores
):
    reordered_df = model.score(features.select(*reversed(features.columns)))
    assert {
        get_shelter_day_key(row): row.score for row in reordered_df.collect()
    } == pytest.approx(scores)
    with pytest.raises(SchemaError, match="is_weekend"):
        model.score(features.drop("is_weekend"))


def test_tree_summaries_match_fitted_split_counts(run, model):
    split_counts = [(tree.numNodes - 1) // 2 for tree in model.estimator.trees]
    assert [row.n_splits for row in sorted(run("train_gbt").collect())] == split_counts


def reference_forecast(model, history: list[dict], indicators: dict) -> list[tuple]:
    latest = history[-1]
    children = [row[CHILDREN] for row in history]
    steps = []
    for step in range(1, 8 if len(history) >= 7 else 0):
        day: date = latest[CENSUS_DATE] + timedelta(days=step)
        calendar = [day.year, day.month, day.weekday(), day.weekday() >= 5]
        lags = [children[-1], children[-7], *(latest[name] for name in COVARIATES)]
        inputs = [
            *indicators.get((latest[CITY_ID], day.year), [None]),
            *calendar,
            *lags,
        ]
        if None in inputs:
            break
        children.append(score_row(model, dict(zip(INPUTS, inputs, strict=True))))
        steps.append(
            (
                latest[SHELTER_ID],
                step,
                day,
                float(lags[0]),
                float(lags[1]),
                children[-1],
            )
        )
    return steps


@pytest.fixture(scope="module")
def indicators(data) -> dict[tuple, list]:
    return {
        (row[CITY_ID], row["join_year"]): [row[name] for name in INDICATORS]
        for row in expected_records(data.data_dir, "prepare_indicators")
    }


@pytest.fixture(scope="module")
def histories(data) -> list[list[dict]]:
    observations = sorted(
        expected_records(data.data_dir, "observations"), key=get_shelter_day_key
    )
    return [list(rows) for _, rows in groupby(observations, itemgetter(SHELTER_ID))]


@pytest.mark.parametrize(
    ("name", "rows_sql", "keys_sql"),
    [
        ("predict_batch", "build_features", "build_features"),
        ("stream_daily_predictions", "stream_daily_update", "feed_days"),
    ],
)
def test_predictions_match_row_by_row_scoring(
    run, data, model, name, rows_sql, keys_sql
):
    keys = set(map(get_shelter_day_key, expected_records(data.data_dir, keys_sql)))
    rows = [
        row
        for row in expected_records(data.data_dir, rows_sql)
        if get_shelter_day_key(row) in keys
    ]
    scored = [(row, score_row(model, row)) for row in rows]
    expected = [
        (*get_shelter_day_key(row), round(score), row[CHILDREN], score)
        for row, score in scored
    ]
    assert_same_rows(
        rows_of(run(name).drop(CITY_ID, *SHELTER_SERIES.lag_names)), expected
    )
