"""Tests for individual pipeline stages on hand-written rows. The invalid records are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.columns import CENSUS_DATE, MODEL_LABELS
from tallycast.queries import stages
from tests import awkward
from tests.compare import assert_same_rows, rows_of

NOON = datetime(2026, 1, 9, 12)


def test_to_utc_keeps_records_with_null_or_unparseable_timestamps(spark, tmp_path):
    requested_date = date(2025, 12, 9)
    payload = json.dumps(
        [
            {CENSUS_DATE: "2025-12-09T22:00:00-05:00"},
            {CENSUS_DATE: None},
            {CENSUS_DATE: "soon"},
        ]
    )
    responses = [
        (1, 1, 1, requested_date, NOON, 200, payload),
        (2, 1, 1, requested_date, NOON, 200, "[]"),
    ]
    result = stages.to_utc(
        spark, awkward.write_tables(tmp_path, {"census_feed": responses})
    )
    parsed_row = (1, 1, requested_date, datetime(2025, 12, 10, 3), date(2025, 12, 10))
    assert_same_rows(
        rows_of(result),
        [parsed_row, *((1, n, requested_date, None, None) for n in (2, 3))],
    )


def test_warm_up_days_null_counts_and_years_without_indicators_are_dropped(
    spark, tmp_path
):
    days = [date(2025, 12, 20) + timedelta(days=n) for n in range(14)]
    reports = [
        (n, 1, 1, day, *[None if n == 8 else 1] * 5, NOON) for n, day in enumerate(days)
    ]
    forecasts = [(1, 2025, label, "1", None) for label in MODEL_LABELS]
    tables = {"census_reports": reports, "economic_forecasts": forecasts}
    complete_rows = stages.drop_incomplete(
        spark, awkward.write_tables(tmp_path, tables)
    ).collect()
    assert sorted(row[CENSUS_DATE] for row in complete_rows) == [
        days[7],
        days[10],
        days[11],
    ]


def test_normalizing_headers_keeps_every_column(spark, tmp_path):
    source_data = {
        "city_id": [1],
        "reference_year": [2025],
        "forecaster": ["Budget Office"],
    }
    pq.write_table(pa.table(source_data), tmp_path / "economic_forecasts.parquet")
    assert (
        stages.normalize_headers(spark, str(tmp_path)).toArrow().to_pydict()
        == source_data
    )
