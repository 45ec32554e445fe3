"""Test that incremental jobs access only the data their batch needs, using synthetic responses."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallycast.columns import COUNT_COLUMNS, CENSUS_DATE, MODEL_LABELS
from tallycast.operators.features import build_features
from tallycast.plans import backfill, corrections, daily
from tallycast.runtime import small_frame
from tallycast.sources.catalog import OBSERVATION_DDL, OBSERVATIONS
from tallycast.sources.forecasts import FORECAST_SCHEMA
from tallycast.streaming.feed import stream_answers
from tests.compare import assert_same_rows, rows_of
from tests.helpers import count_commits

FORECASTS = [
    (1, year, label, "1", None) for year in (2024, 2025) for label in MODEL_LABELS
]


def make_observation(shelter_id: int, day: date, children: int = 0) -> tuple:
    return shelter_id, day, 1, 1, 2, 3, 4, children or day.toordinal() % 97


# Shelter 1 reports daily from September 2024 to 2025-06-20. Shelter 2 stops reporting in October.
HISTORY = [
    make_observation(1, date(2024, 9, 1) + timedelta(days=n)) for n in range(293)
]
HISTORY += [make_observation(2, date(2024, 10, day)) for day in range(1, 10)]


@pytest.fixture
def loaded(spark, store):
    forecasts_df = small_frame(spark, FORECASTS, FORECAST_SCHEMA)
    backfill.import_history(
        store, small_frame(spark, HISTORY, OBSERVATION_DDL), forecasts_df
    )
    return store


def corrupt_partitions(store, table_name: str, *months: str) -> None:
    for month in months:
        (file,) = Path(store.table(table_name).folder.path).glob(
            f"*/_month={month}-01/*.parquet"
        )
        file.write_text("made unreadable for the test")


def test_new_shelter_and_late_correction_read_only_required_partitions(spark, loaded):
    corrupt_partitions(
        loaded,
        "observations",
        "2024-09",
        "2024-11",
        "2024-12",
        "2025-04",
        "2025-05",
        "2025-06",
    )
    today = date(2025, 6, 21)
    updates = [
        make_observation(1, date(2025, 2, 26), 555),
        make_observation(2, today),
        make_observation(3, today),
    ]
    updates_df = small_frame(
        spark, [(*row, 1, 1) for row in updates], OBSERVATIONS.columns
    )
    assert corrections.apply_corrections(loaded, updates_df).count() == 4

    merged = {row[:2]: row for row in (*HISTORY, *updates)}.values()
    expected_df = build_features(
        small_frame(spark, merged, OBSERVATION_DDL), loaded.indicators()
    )
    assert_same_rows(rows_of(loaded.table("features").read()), rows_of(expected_df))


def test_indicator_refresh_reads_only_affected_years_and_lag_lookback(spark, loaded):
    corrupt_partitions(loaded, "observations", "2024-09", "2024-10", "2024-11")
    corrupt_partitions(loaded, "features", "2024-09", "2024-10", "2024-11", "2024-12")
    release = (1, 2025, MODEL_LABELS[0], "3", date(2025, 6, 1))
    forecasts_df = small_frame(spark, [*FORECASTS, release], FORECAST_SCHEMA)
    refreshed_df = corrections.refresh_indicators(
        loaded, forecasts_df, date(2025, 6, 1)
    )
    expected = [
        (*row[:3], 2.0, 1.0, 1.0, 1.0, "updated")
        for row in HISTORY
        if row[1].year == 2025
    ]
    assert_same_rows(rows_of(refreshed_df), expected)


def test_landed_file_is_parsed_once_and_records_are_applied_by_census_date(
    spark, loaded, tmp_path
):
    def ingest_response(fetch_id: int, requested_date: date, *days: object) -> None:
        records = [
            {CENSUS_DATE: f"{day}T00:00:00", **dict.fromkeys(COUNT_COLUMNS, 5)}
            for day in days
        ]
        envelope = {
            "fetch_id": fetch_id,
            "shelter_id": 1,
            "city_id": 1,
            "http_status": 200,
        }
        response = envelope | {
            "requested_date": str(requested_date),
            "payload": json.dumps(records),
        }
        (landing_dir / f"{fetch_id}.json").write_text(json.dumps(response))
        daily.receive_answers(loaded, stream_answers(spark, landing_dir))

    landing_dir, (day_1, day_2, day_3) = tmp_path / "answers", (
        date(2025, 6, n) for n in (21, 22, 23)
    )
    landing_dir.mkdir()
    ingest_response(1, day_1, day_1, day_2, "never")
    assert [
        row[CENSUS_DATE] for row in daily.run_daily_update(loaded, day_2).collect()
    ] == [day_1]

    (landing_dir / "1.json").write_text("made unreadable for the test")
    ingest_response(2, day_3, day_3)
    assert [
        row[CENSUS_DATE] for row in daily.run_daily_update(loaded, day_3).collect()
    ] == [day_2]
    quarantine = loaded.table(f"quarantine_{daily.FEED_SOURCE}")
    written_paths = (write.path for write in quarantine.folder.finished_writes())
    assert spark.read.schema(quarantine.schema).parquet(*written_paths).count() == 1

    commits_before = count_commits(loaded, "feed_records")
    daily.receive_answers(loaded, stream_answers(spark, landing_dir))
    assert count_commits(loaded, "feed_records") == commits_before
