"""End-to-end CLI tests, from an empty store to the dashboard."""

from pathlib import Path

import pytest

from tallycast.cli import main
from tallycast.columns import SHELTER_DATE_KEY
from tallycast.sources.landing import land_answers, land_export, land_forecasts
from tests.compare import assert_matches_sql, assert_same_rows, rows_of


@pytest.fixture
def command(spark, store):
    return lambda name, *args: main(
        [name, "--store", store.root.path, *map(str, args)], spark
    )


def test_backfill_train_update_and_report(spark, data, store, command, tmp_path):
    census_csv = land_export(data.export())
    forecast_csv = land_forecasts(data.forecasts())
    responses_path = land_answers(data.answers())
    quarterly_path = f"{data.data_dir}/quarterly_forecasts.parquet"
    log_path = f"{data.data_dir}/prediction_log.parquet"
    for step in [
        ("import-archive", "--data-dir", data.data_dir),
        ("backfill", "--census-csv", census_csv, "--forecast-csv", forecast_csv),
        ("train", "--trees", 2),
        ("retrain", "--new-version", 2, "--trained-before", "2025-12-01", "--trees", 2),
        ("promote", "--version", 1),
        ("daily", "--answers", responses_path, "--run-date", "2025-12-28"),
        ("catch-up", "--answers", responses_path),
        ("correct", "--answers", responses_path),
        (
            "refresh-indicators",
            "--forecast-csv",
            forecast_csv,
            "--released-on",
            "2025-10-01",
        ),
        ("compact", "features"),
        ("rebuild-features", "--feature-version", 2, "--calendar-lags"),
        ("rebuild-features", "--feature-version", 3, "--quarterly", quarterly_path),
        ("train", "--version", 3, "--feature-version", 3, "--change", "--trees", 2),
        ("score-new-days", "--answers", responses_path, "--version", 3),
        ("withdraw-run", "--prediction-log", log_path, "--run-id", 9),
        ("predict",),
        ("restate",),
        ("forecast", "--days", 9, "--output", tmp_path / "forecast"),
        ("dashboard", "--output", tmp_path / "dashboard"),
    ]:
        assert command(*step) == 0, step
    features, predictions = (
        store.table(name).read() for name in ("features", "predictions")
    )
    assert features.join(predictions, list(SHELTER_DATE_KEY), "left_anti").isEmpty()
    assert 0 < store.table("features", 2).read().count() < features.count()
    chart_df = spark.read.parquet(str(tmp_path / "dashboard" / "comparison_series"))
    assert chart_df.count() == 2 * predictions.count() > 0
    steps_df = spark.read.parquet(str(tmp_path / "forecast")).select("step").distinct()
    assert_same_rows(rows_of(steps_df), list(zip(range(1, 10))))


def test_monitoring_streams_write_to_same_store(data, store, command, tmp_path):
    reports_path = str(tmp_path / "reports")
    log_path = str(tmp_path / "log")
    data.reports().write.parquet(reports_path)
    data.prediction_log().write.parquet(log_path)
    assert (
        command(
            "stream-monitors", "--reports", reports_path, "--prediction-log", log_path
        )
        == 0
    )
    assert_matches_sql(
        store.table("headlines").read(), data.data_dir, "stream_latest_prediction"
    )
    assert_matches_sql(
        store.table("matched_actuals").read(), data.data_dir, "stream_match_actuals"
    )


def test_query_command_writes_result_to_parquet(spark, awkward_dir, tmp_path):
    output = str(tmp_path / "gaps")
    assert (
        main(
            ["query", "series_gaps", "--data-dir", awkward_dir, "--output", output],
            spark,
        )
        == 0
    )
    assert_matches_sql(spark.read.parquet(output), awkward_dir, "series_gaps")


def test_expected_error_logs_message_and_returns_nonzero_exit_code(
    store, command, caplog
):
    assert command("train") == 1
    assert "There is no table" in caplog.text
    assert command("rebuild-features", "--calendar-lags") == 1
    assert "choose another" in caplog.text
    assert not Path(store.root.path).exists()
