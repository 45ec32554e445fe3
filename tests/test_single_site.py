"""Tests for a single series whose downloads use custom indicator labels and have no ID columns.

The files and API responses are synthetic.
"""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from tallycast.cli import main
from tallycast.columns import COUNT_COLUMNS, CENSUS_DATE
from tallycast.errors import DataQualityError, SchemaError
from tallycast.models.registry import ModelRegistry
from tallycast.plans.backfill import EXPORT_SOURCE, FORECAST_SOURCE, run_backfill
from tallycast.series import IndicatorChoice
from tallycast.sources.catalog import FEATURES
from tallycast.sources.export import Site
from tests.compare import assert_same_rows, rows_of
from tests.helpers import count_commits

SITE = Site(shelter_id=7, city_id=3)
LABELS = ("Town Rent (Mean)", "Fuel Price", "Never Published")
FIRST_DAY = date(2025, 3, 1)
DOWNLOADED_DAYS = 20


def date_at_offset(offset: int) -> date:
    return FIRST_DAY + timedelta(days=offset)


def make_feature_row(offset: int) -> tuple:
    day = date_at_offset(offset)
    children = 1000 + offset
    calendar = (day.year, day.month, day.weekday(), int(day.weekday() >= 5))
    lags = map(float, (children - 1, children - 7, 1, 2, 3, 4))
    return (7, day, 3, 1, 2, 3, 4, children, 1.5, 1100.0, *calendar, *lags)


@pytest.fixture
def downloads(tmp_path) -> tuple[str, str]:
    header = ",".join(
        name.replace("_", " ").title() for name in (CENSUS_DATE, *COUNT_COLUMNS)
    )
    superseded = f"{date_at_offset(10)},1,2,3,4,5"
    lines = [
        f'{date_at_offset(n):%m/%d/%Y},1,2,3,4,"{1000 + n:,}"'
        for n in range(DOWNLOADED_DAYS)
    ]
    (tmp_path / "census.csv").write_text(
        "\n".join([header, superseded, *reversed(lines)])
    )
    (tmp_path / "forecasts.csv").write_text(
        "REFERENCE YEAR,ECONOMIC INDICATOR,FORECAST VALUE\n"
        '2025,Town Rent (Mean),"1,000"\n'
        "2025,Town Rent (Mean),1200\n"
        "2025,Fuel Price,1.5\n"
        "2025,Not Requested,9\n"
    )
    return str(tmp_path / "census.csv"), str(tmp_path / "forecasts.csv")


@pytest.fixture
def answers(tmp_path) -> str:
    folder = tmp_path / "answers"
    folder.mkdir()
    for offset in (DOWNLOADED_DAYS, DOWNLOADED_DAYS + 1):
        counts = dict(zip(COUNT_COLUMNS, (1, 2, 3, 4, 1000 + offset), strict=True))
        payload = json.dumps(
            [{CENSUS_DATE: f"{date_at_offset(offset)}T00:00:00.000", **counts}]
        )
        response = {
            "fetch_id": offset,
            **SITE._asdict(),
            "http_status": 200,
            "payload": payload,
        }
        (folder / f"{offset}.json").write_text(json.dumps(response))
    return str(folder)


def test_all_jobs_use_indicators_selected_by_backfill(spark, store, downloads, answers):
    file_args = ("--census-csv", downloads[0], "--forecast-csv", downloads[1])
    for command, *args in [
        (
            "backfill",
            *file_args,
            "--site",
            *SITE,
            *(f"--indicator={label}" for label in LABELS),
        ),
        ("train", "--trees", 2),
        (
            "daily",
            "--answers",
            answers,
            "--run-date",
            date_at_offset(DOWNLOADED_DAYS + 1),
        ),
        ("stream-feed", "--answers", answers),
        ("forecast", "--days", 2),
    ]:
        assert (
            main([command, "--store", store.root.path, *map(str, args)], spark) == 0
        ), command
    expected = [make_feature_row(offset) for offset in range(7, DOWNLOADED_DAYS + 2)]
    assert_same_rows(rows_of(store.table("features").read()), expected)
    assert ModelRegistry(store).load().inputs[:3] == (
        "fuel_price",
        "town_rent_(mean)",
        "year",
    )
    assert store.table("predictions").read().count() == 2


def test_raw_response_payloads_update_series(spark, store, downloads, tmp_path):
    def run_command(command: str, *args: object) -> None:
        options = (
            "--store",
            store.root.path,
            "--answers",
            folder,
            "--site",
            *SITE,
            *args,
        )
        assert main([command, *map(str, options)], spark) == 0

    def write_payload(offset: int) -> None:
        counts = dict(
            zip(COUNT_COLUMNS, map(str, (1, 2, 3, 4, 1000 + offset)), strict=True)
        )
        records = [{CENSUS_DATE: f"{date_at_offset(offset)}T00:00:00.000", **counts}]
        (folder / f"{offset}.json").write_text(json.dumps(records, indent=2))

    run_backfill(store, *downloads, labels=LABELS, site=SITE)
    folder = tmp_path / "bare"
    folder.mkdir()
    for index, unusable_payload in enumerate(
        ["", "[]", "<html>", '[{"date_of_census":']
    ):
        (folder / f"useless-{index}.json").write_text(unusable_payload)
    write_payload(DOWNLOADED_DAYS)
    run_command(
        "daily", "--run-date", date_at_offset(DOWNLOADED_DAYS + 1), "--features-only"
    )
    write_payload(DOWNLOADED_DAYS + 1)
    write_payload(DOWNLOADED_DAYS + 2)
    run_command("catch-up")
    expected = [make_feature_row(offset) for offset in range(7, DOWNLOADED_DAYS + 3)]
    assert_same_rows(rows_of(store.table("features").read()), expected)
    commit_counts = count_commits(store, "features", "observations")
    run_command("catch-up")
    run_command("stream-feed", "--features-only")
    assert count_commits(store, "features", "observations") == commit_counts


@pytest.mark.parametrize(
    ("file", "source", "lines"),
    [
        (0, EXPORT_SOURCE, ["3/9/2025,1,204,2,3,4,50", "3/10/2025,1,2"]),
        (1, FORECAST_SOURCE, ["2025,Fuel Price,1,500", "2025,Fuel Price"]),
    ],
)
def test_ragged_lines_are_quarantined_and_fail_in_strict_mode(
    store, downloads, file, source, lines
):
    csv_path = Path(downloads[file])
    csv_path.write_text("\n".join([csv_path.read_text().strip(), *lines]))
    run_backfill(store, *downloads, labels=LABELS, site=SITE)
    expected = [make_feature_row(offset) for offset in range(7, DOWNLOADED_DAYS)]
    assert_same_rows(rows_of(store.table("features").read()), expected)
    assert {row.ragged_line for row in store.quarantined(source).collect()} == set(
        lines
    )

    with pytest.raises(DataQualityError, match="ragged_line"):
        run_backfill(store, *downloads, strict=True, site=SITE)
    assert count_commits(store, "indicator_cache", "features", "observations") == [
        1,
        1,
        1,
    ]
    assert len(store.root.child("indicator_cache").finished_writes()) == 1


def test_forecast_release_refreshes_selected_indicators(
    spark, store, downloads, tmp_path
):
    run_backfill(store, *downloads, labels=LABELS, site=SITE)
    release_path = tmp_path / "release.csv"
    release_path.write_text(
        "REFERENCE YEAR,ECONOMIC INDICATOR,FORECAST VALUE,PUBLISHED ON\n"
        "2025,Town Rent (Mean),900,\n"
        "2025,Fuel Price,2,2025-04-01\n"
    )
    options = (
        "--forecast-csv",
        release_path,
        "--released-on",
        "2025-04-01",
        "--site",
        *SITE,
    )
    assert (
        main(
            ["refresh-indicators", "--store", store.root.path, *map(str, options)],
            spark,
        )
        == 0
    )
    indicators = store.table("features").read().select(*store.series().indicators)
    assert rows_of(indicators) == [(2.0, 900.0)] * (DOWNLOADED_DAYS - 7)


def test_id_columns_are_required_unless_site_is_specified(store, downloads):
    with pytest.raises(SchemaError, match="shelter_id"):
        run_backfill(store, *downloads, labels=LABELS)


def test_backfill_fails_when_no_label_has_values(store, downloads):
    with pytest.raises(DataQualityError, match="Never Published"):
        run_backfill(store, *downloads, labels=LABELS[-1:], site=SITE)


def test_indicators_cannot_change_once_feature_table_exists(store):
    store.ensure_table(FEATURES)
    store.choose_indicators(IndicatorChoice())
    with pytest.raises(SchemaError, match="Fuel Price"):
        store.choose_indicators(IndicatorChoice(LABELS, LABELS))
