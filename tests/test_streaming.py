"""Tests for streaming queries with out-of-order input, mid-batch failures and restarts."""

from datetime import date, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallycast.columns import MODEL_LABELS, SHELTER_DATE_KEY
from tallycast.operators.indicators import yearly_means
from tallycast.plans.corrections import apply_corrections
from tallycast.plans.daily import FEED_SOURCE
from tallycast.plans.scoring import predict
from tallycast.runtime import materialize, run_concurrently, small_frame
from tallycast.sources.catalog import BATCH
from tallycast.sources.feed import ANSWER_SCHEMA, rejected_records, parse_answers
from tallycast.sources.forecasts import FORECAST_SCHEMA, usable_forecasts
from tallycast.sources.logs import PREDICTION_LOG_SCHEMA, REPORT_SCHEMA, has_shelter_day
from tallycast.streaming import feed, forecasts, matching, predictions, reports
from tallycast.streaming.runner import await_all, read_files, start
from tests import awkward
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    expected_records,
    rows_of,
)
from tests.helpers import (
    FAST_BOOSTING_SETTINGS,
    stopped_after_the_batch,
    stopped_while_writing,
)

_SCHEMAS = {
    "census_feed": ANSWER_SCHEMA,
    "census_reports": REPORT_SCHEMA,
    "economic_forecasts": FORECAST_SCHEMA,
    "prediction_log": PREDICTION_LOG_SCHEMA,
}


class FileStreamSource:
    """A landing directory for one table's test rows, and the stream that reads it."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self.table = table
        self.folder = parent_dir / table
        self.folder.mkdir()
        self.stream = read_files(spark, self.folder, _SCHEMAS[table])

    def land(self, rows: list[tuple]) -> None:
        index = len(list(self.folder.iterdir()))
        pq.write_table(
            awkward.to_arrow_table(self.table, rows), self.folder / f"{index}.parquet"
        )

    def land_half(self, offset: int) -> None:
        """Write every other row in ID order, starting at `offset`.

        This splits duplicates across batches and makes half of the corrections arrive first.
        """
        rows = sorted(
            awkward.generate_tables()[self.table], key=lambda row: row[0] or 0
        )
        self.land(rows[offset::2])


@pytest.fixture
def source(spark, tmp_path):
    return lambda table: FileStreamSource(spark, tmp_path, table)


def run_with_injected_failures(
    store,
    start_stream,
    sources: list[FileStreamSource],
    failing_tables: list[str],
    **options,
) -> None:
    """Run one micro-batch normally, then a second with injected failures.

    The second batch fails while writing each of `failing_tables`, fails once more after its
    writes succeed, and is then replayed.
    """

    def run_stream() -> None:
        await_all(
            start_stream(store, *(source.stream for source in sources), **options)
        )

    for source in sources:
        source.land_half(0)
    run_stream()
    for source in sources:
        source.land_half(1)
    for failure in (
        *map(stopped_while_writing, failing_tables),
        stopped_after_the_batch(),
    ):
        with failure:
            run_stream()
    run_stream()


def test_feed_stream_updates_features_and_predictions(data, source):
    store = data.store_with_history()
    model = data.saved_model(FAST_BOOSTING_SETTINGS)
    run_with_injected_failures(
        store, feed.follow_feed, [source("census_feed")], ["predictions"], model=model
    )
    features = store.table("features").read()
    assert_matches_sql(features, data.data_dir, "stream_daily_update")
    feed_features = features.join(data.feed_days(), list(SHELTER_DATE_KEY), "left_semi")
    assert_same_rows(
        rows_of(store.table("predictions").read()),
        rows_of(predict(feed_features, model)),
    )
    rejected_df = rejected_records(parse_answers(data.answers())).distinct()
    assert_same_rows(rows_of(store.quarantined(FEED_SOURCE)), rows_of(rejected_df))


def test_current_reports_recover_from_failures(data, store, source):
    name = reports.CURRENT_REPORTS.name
    run_with_injected_failures(
        store, reports.follow_current_reports, [source("census_reports")], [name]
    )
    assert_matches_sql(store.table(name).read(), data.data_dir, "stream_census_upsert")
    missing_key_df = data.reports().filter(~has_shelter_day()).distinct()
    assert_same_rows(
        rows_of(store.quarantined(reports.REPORT_SOURCE)), rows_of(missing_key_df)
    )


def test_reporting_sessions_recover_from_failures(data, store, source):
    name = reports.REPORTING_SESSIONS.name
    run_with_injected_failures(
        store, reports.follow_spells, [source("census_reports")], [name]
    )
    sessions = store.table(name).read().drop(BATCH)
    assert_matches_sql(sessions, data.data_dir, "stream_reporting_spells")


def test_late_report_exactly_48_hours_from_two_sessions_merges_them(store, source):
    report_source = source("census_reports")
    start_time = datetime(2025, 3, 8, 12)

    def ingest_and_get_session_sizes(*offsets_seconds: int) -> list[tuple]:
        times = {n: start_time + timedelta(seconds=n) for n in offsets_seconds}
        report_source.land(
            [(n, 1, 1, date(2025, 3, 1), *[0] * 5, time) for n, time in times.items()]
        )
        await_all(reports.follow_spells(store, report_source.stream))
        sessions = (
            store.table(reports.REPORTING_SESSIONS.name)
            .read()
            .orderBy("first_received")
        )
        return [row.n_reports for row in sessions.collect()]

    two_days = 48 * 3600
    assert ingest_and_get_session_sizes(0, 2 * two_days, 3 * two_days + 1) == [1, 1, 1]
    assert ingest_and_get_session_sizes(two_days) == [3, 1]


def test_indicator_means_recover_from_failures(data, store, source):
    failing_tables = ["indicator_cache"]
    run_with_injected_failures(
        store,
        forecasts.follow_forecasts,
        [source("economic_forecasts")],
        failing_tables,
    )
    assert_matches_sql(store.indicator_means(), data.data_dir, "stream_indicator_means")
    assert_matches_sql(store.indicators(), data.data_dir, "prepare_indicators")


def test_single_streamed_forecast_updates_one_row_of_existing_cache(
    spark, data, source
):
    store = data.store_with_history()
    forecast_source = source("economic_forecasts")
    forecast = (2, 2025, MODEL_LABELS[0], "123", None)
    forecast_source.land([forecast])
    await_all(forecasts.follow_forecasts(store, forecast_source.stream))

    all_forecasts = data.forecasts().union(
        small_frame(spark, [forecast], FORECAST_SCHEMA)
    )
    expected = yearly_means(usable_forecasts(all_forecasts))
    assert_same_rows(rows_of(store.indicator_means()), rows_of(expected))
    assert (
        spark.read.parquet(
            store.indicator_cache().folder.live_writes()[-1].path
        ).count()
        == 1
    )
    apply_corrections(store, materialize(data.feed_days()))
    expected_rows = expected_records(data.data_dir, "stream_daily_update")
    keys = rows_of(store.table("features").read().select(*SHELTER_DATE_KEY))
    assert_same_rows(
        keys, [tuple(row[name] for name in SHELTER_DATE_KEY) for row in expected_rows]
    )


def test_latest_predictions_recover_from_failures(data, store, source):
    name = predictions.HEADLINES.name
    run_with_injected_failures(
        store, predictions.follow_headlines, [source("prediction_log")], [name]
    )
    assert_matches_sql(
        store.table(name).read(), data.data_dir, "stream_latest_prediction"
    )


def test_weekly_errors_recover_from_failures(data, store, source):
    spec = predictions.WEEKLY_ERRORS
    run_with_injected_failures(
        store, predictions.follow_weekly_errors, [source("prediction_log")], [spec.name]
    )
    weekly_errors = (
        store.table(spec.name).read().select(*spec.key, *predictions.WINDOW_METRICS)
    )
    assert_matches_sql(weekly_errors, data.data_dir, "stream_accuracy_windows")


def test_matched_actuals_recover_from_failures(data, store, source):
    sources = [source("prediction_log"), source("census_reports")]
    run_with_injected_failures(
        store, matching.follow_matches, sources, ["matched_reports_ledger"]
    )
    matches = store.table(matching.MATCHES.name).read()
    assert_matches_sql(matches, data.data_dir, "stream_match_actuals")


def test_micro_batch_deletes_only_its_own_temp_files(spark, store, source):
    forecast_source = source("economic_forecasts")
    existing_df = materialize(spark.range(3))
    temp_files = []
    forecast_source.land_half(0)

    def write_batch(batch_df, _batch_id: int) -> None:
        temp_files.extend(
            *run_concurrently(spark, lambda: materialize(batch_df).inputFiles())
        )

    await_all(start(store, "scratch", forecast_source.stream, write_batch))
    assert temp_files and not any(
        Path(urlparse(file).path).exists() for file in temp_files
    )
    assert existing_df.count() == 3
