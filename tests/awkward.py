"""Generators for a small test dataset with many edge cases.

All data is synthetic, including the invalid values and corrupted payloads.
"""

import json
import random
from datetime import date, datetime, time, timedelta
from itertools import count, product, zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    COUNT_COLUMNS,
    CENSUS_DATE,
    MODEL_LABELS,
    PREDICTED,
    SHELTER_ID,
)

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_REAL = pa.float64()
_DATE, _TIME = pa.date32(), pa.timestamp("us")
_LOCATION_FIELDS = {SHELTER_ID: _LONG, CITY_ID: _LONG}

SCHEMAS = {
    "census_reports": {
        "report_id": _LONG,
        **_LOCATION_FIELDS,
        CENSUS_DATE: _DATE,
        **dict.fromkeys(COUNT_COLUMNS, _LONG),
        "received_at": _TIME,
    },
    "census_export": {
        "line_id": _LONG,
        **_LOCATION_FIELDS,
        **dict.fromkeys((CENSUS_DATE, *COUNT_COLUMNS, "remark"), _TEXT),
    },
    "census_feed": {
        "fetch_id": _LONG,
        **_LOCATION_FIELDS,
        "requested_date": _DATE,
        "fetched_at": _TIME,
        "http_status": _INT,
        "payload": _TEXT,
    },
    "economic_forecasts": {
        CITY_ID: _LONG,
        "reference_year": _INT,
        "economic_indicator": _TEXT,
        "forecast_value": _TEXT,
        "published_on": _DATE,
        "forecaster": _TEXT,
    },
    "quarterly_forecasts": {
        CITY_ID: _LONG,
        "reference_year": _INT,
        "reference_quarter": _INT,
        "economic_indicator": _TEXT,
        "forecast_value": _REAL,
    },
    "prediction_log": {
        "prediction_id": _LONG,
        **_LOCATION_FIELDS,
        CENSUS_DATE: _DATE,
        PREDICTED: _LONG,
        CHILDREN: _LONG,
        "run_id": _LONG,
        "written_at": _TIME,
    },
    "shelters": {**_LOCATION_FIELDS, "opened_on": _DATE, "closed_on": _DATE},
    "model_runs": {
        "run_id": _LONG,
        "model_name": _TEXT,
        "model_version": _INT,
        "model_description": _TEXT,
        "rmse": _REAL,
        "mae": _REAL,
        "input_example": _TEXT,
    },
}

# Shelter id -> (city id, start date, end date, days between reports).
_SERIES = {
    1: (1, date(2024, 12, 10), date(2025, 12, 26), 1),
    2: (1, date(2025, 11, 1), date(2025, 12, 28), 1),
    3: (2, date(2025, 2, 20), date(2025, 3, 25), 1),
    4: (2, date(2024, 2, 29), date(2025, 12, 20), 30),
    5: (3, date(2025, 11, 15), date(2025, 12, 26), 1),
    6: (4, date(2025, 12, 1), date(2025, 12, 26), 1),
    7: (1, date(2025, 12, 19), date(2025, 12, 26), 1),
    8: (2, date(2025, 12, 26), date(2025, 12, 26), 1),
    2**60 + 1: (2**60 + 3, date(2025, 11, 10), date(2025, 12, 26), 1),
}
_CONSTANT_SHELTER, _FLAWLESS_SHELTER = 5, 7

_NUMERIC_EDGE_CASES = [
    "1,204",
    '"1,204"',
    " 12 ",
    "12.7",
    "-0.5",
    "007",
    "",
    " ",
    '" "',
    None,
]
_INVALID_NUMBERS = [
    "n/a",
    "1d",
    "1e3",
    "NaN",
    "１２",
    "12\n",
    "\t12",
    "+5",
    ".5",
    "5.",
    "1 2",
    "1" * 16,
]
_INVALID_DATES = [
    None,
    "",
    " ",
    "2/30/2025",
    "7/4/25",
    "2025-3-7",
    "2025-03-07T01:00:00.000",
    "soon",
]
_UNUSABLE_JSON_ARRAYS = ["[]", "[{}]", "[null]", "[1]", "[{},[]]"]
_INVALID_PAYLOADS = [None, "", *_UNUSABLE_JSON_ARRAYS, "{}", "[{}] x", "<p>", '[{"a":']


def _maybe_replace(rng: random.Random, value, replacements=(None,), probability=0.02):
    return rng.choice(replacements) if rng.random() < probability else value


def _date_range(start: date, end: date, step: int = 1) -> list[date]:
    return [start + timedelta(days=n) for n in range(0, (end - start).days + 1, step)]


def _generate_counts(rng: random.Random, shelter: int, day: date) -> list[int]:
    if shelter == _CONSTANT_SHELTER:
        return [40, 20, 10, 5, 0]
    baseline = 100 * (shelter % 4 + 1) + 10 * (day.weekday() >= 5)
    return [baseline // divisor + rng.randrange(6) for divisor in (2, 5, 7, 3, 1)]


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[len(rows) // 2]] * 40
    rng.shuffle(rows)
    return rows


def _generate_reports(rng: random.Random) -> list[tuple]:
    rows, ids = [], count(1)
    for shelter, (city, *schedule) in _SERIES.items():
        for day in _date_range(*schedule):
            # 02:30 does not exist in some time zones on the day daylight saving time starts.
            received_at = datetime.combine(day + timedelta(days=1), time(2, 30))
            counts = _generate_counts(rng, shelter, day)
            if shelter == _FLAWLESS_SHELTER:
                rows.append((next(ids), shelter, city, day, *counts, received_at))
                continue
            for revision in range(_maybe_replace(rng, 1, (0, 2, 2, 3, 9), 0.2)):
                reported_counts = [
                    _maybe_replace(rng, n, (None, -1, n * 10)) for n in counts
                ]
                keys = [_maybe_replace(rng, value) for value in (shelter, city, day)]
                rows.append(
                    (
                        next(ids),
                        *keys,
                        *reported_counts,
                        received_at + timedelta(hours=84 * revision),
                    )
                )
    rows.append((next(ids), 9, 1, None, *[1] * 5, datetime(2025, 12, 1)))
    return _add_duplicates(rng, rows)


def _generate_export(rng: random.Random) -> list[tuple]:
    rows, ids = [], count(1)
    formats = ["%m/%d/%Y", " %Y-%m-%d ", "%Y-%m-%dT00:00:00.000"]
    for shelter, day in product(
        (1, 5, 20), _date_range(date(2025, 10, 28), date(2025, 12, 8))
    ):
        for _ in range(_maybe_replace(rng, 1, (0, 2), 0.2)):
            date_strings = [
                f"{day.month}/{day.day}/{day.year}",
                *map(day.strftime, formats),
            ]
            cells = [
                _maybe_replace(rng, str(n), _NUMERIC_EDGE_CASES)
                for n in _generate_counts(rng, shelter, day)
            ]
            remark = rng.choice(
                [None, 'a "quote", a comma\nand a line', "back\\", "床\r\n"]
            )
            location = _maybe_replace(rng, shelter), _maybe_replace(rng, 1)
            rows.append(
                (next(ids), *location, rng.choice(date_strings), *cells, remark)
            )
    for day, cell in zip(
        _date_range(date(2025, 1, 1), date(2025, 3, 1)),
        _NUMERIC_EDGE_CASES + _INVALID_NUMBERS,
    ):
        rows.append(
            (next(ids), 21, 1, day.isoformat(), "1", cell, "1", "1", cell, None)
        )
    return rows + [(next(ids), 21, 1, text, *"11111", None) for text in _INVALID_DATES]


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows, ids = [], count(1)
    recent_dates = _date_range(date(2025, 12, 24), date(2026, 1, 4))
    old_dates = [
        date(2024, 12, 1),
        date(2025, 3, 1),
        date(2025, 3, 4),
        date(2025, 11, 30),
    ]
    edge_case_times = [
        "00:00:00Z",
        "22:00:00-05:00",
        "01:00:00.250+02:00",
        "24:00:00",
        "00:00",
    ]
    for shelter, day in product([*_SERIES, 30], recent_dates + old_dates):
        city = _SERIES.get(shelter, [1])[0]
        for _ in range(_maybe_replace(rng, 1, (2, 3), 0.2)):
            records = [
                {
                    CENSUS_DATE: f"{day}T{_maybe_replace(rng, '00:00:00.000', edge_case_times, 0.1)}",
                    "note": '":1,',
                }
                | {
                    name: _maybe_replace(
                        rng,
                        rng.choice([n, str(n)]),
                        [*_NUMERIC_EDGE_CASES, *_INVALID_NUMBERS, True, 7.5],
                    )
                    for name, n in zip(
                        COUNT_COLUMNS, _generate_counts(rng, shelter, day)
                    )
                }
                for _ in range(_maybe_replace(rng, 1, (2,), 0.1))
            ]
            status = _maybe_replace(rng, 200, (None, 503), 0.04)
            fetched_at = datetime.combine(day + timedelta(days=1), time(22))
            location = shelter, _maybe_replace(rng, city)
            rows.append(
                (next(ids), *location, day, fetched_at, status, json.dumps(records))
            )
    date_only_payload = json.dumps([{CENSUS_DATE: "2025-06-10T00:00:00"}])
    for payload in [*_INVALID_PAYLOADS, date_only_payload]:
        rows.append(
            (next(ids), 1, 1, date(2025, 6, 10), datetime(2026, 1, 9), 200, payload)
        )
    return _add_duplicates(rng, rows)


def _generate_forecasts(rng: random.Random) -> list[tuple]:
    rows = []
    for city, year, label in product(
        (1, 2, 3, 2**60 + 3), (2024, 2025, 2026), MODEL_LABELS
    ):
        release_dates = [
            None,
            date(year - 1, 12, 31),
            date(year, 3, 5),
            date(year, 12, 31),
        ]
        if city == 3 and label == MODEL_LABELS[0]:
            release_dates = [date(2025, 10, 1)] if year == 2025 else []
        elif city == 2:
            release_dates = release_dates[:3]
        for published_on in release_dates:
            rows.append(
                (city, year, label, f'"{rng.uniform(-50, 5000):,.2f}"', published_on)
            )
    wage_label = MODEL_LABELS[2]
    extra_label = "Natl. Non-Farm Employment"
    rows += [
        (1, 2025, wage_label, text, date(2025, 6, 1))
        for text in _NUMERIC_EDGE_CASES + _INVALID_NUMBERS
    ]
    rows += [
        (None, 2025, wage_label, "1", None),
        (1, None, wage_label, "x", None),
        (1, 2025, None, "1", None),
    ]
    rows += [
        (4, 2025, label, "1", None)
        for label in (extra_label, wage_label.upper(), f"{wage_label} ", "A\xa0b-")
    ]
    return _add_duplicates(rng, rows)


def _generate_quarterly_forecasts(rng: random.Random) -> list[tuple]:
    invalid_values = (None, float("nan"), float("inf"), float("-inf"))
    keys = product(
        (1, 2, None), (2025, None), (0, 1, 4, 4), (*MODEL_LABELS, "metro wage rate")
    )
    return _add_duplicates(
        rng,
        [
            (*key, _maybe_replace(rng, rng.random(), invalid_values, 0.3))
            for key in keys
        ],
    )


def _generate_predictions(rng: random.Random) -> list[tuple]:
    rows, ids = [], count(1)
    days = _date_range(date(2025, 3, 5), date(2025, 3, 8)) + _date_range(
        date(2025, 10, 20), date(2025, 12, 27)
    )
    for shelter, day in product((1, 2, 3, 5, 40), days):
        if shelter == 3 and day.month > 3:
            continue
        for rerun in range(
            _maybe_replace(rng, 1, (0, 2, 3), 0.3) if day < days[-1] else 1
        ):
            counts = [
                _maybe_replace(rng, _generate_counts(rng, shelter, day)[-1])
                for _ in range(2)
            ]
            written_at = datetime.combine(
                day + timedelta(days=1 + 7 * rerun), time(2, 30)
            )
            written_at += timedelta(microseconds=rng.choice([0, 0, 999_999]))
            city = _maybe_replace(rng, _SERIES.get(shelter, [1])[0])
            run_id = rng.choice([1, 2, 9, None])
            rows.append((next(ids), shelter, city, day, *counts, run_id, written_at))
    return _add_duplicates(rng, rows)


def _generate_shelters() -> list[tuple]:
    yesterday, today, tomorrow = _date_range(date(2025, 12, 27), date(2025, 12, 29))
    active_shelters = [
        (7, 1, None, None),
        (2, 1, today, today),
        (3, 2, yesterday, tomorrow),
        (50, 9, None, None),
    ]
    return [
        *active_shelters,
        (5, 3, tomorrow, None),
        (6, 4, None, yesterday),
        (1, None, None, None),
    ]


def generate_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        "census_reports": _generate_reports(rng),
        "census_export": _generate_export(rng),
        "census_feed": _generate_feed(rng),
        "economic_forecasts": _generate_forecasts(rng),
        "quarterly_forecasts": _generate_quarterly_forecasts(rng),
        "prediction_log": _generate_predictions(rng),
        "shelters": _generate_shelters(),
        "model_runs": [
            (1, "trial", 1, "first", 9.0, 5.0, "{}"),
            (2, "trial", 1, None, None, None, None),
            (3, "Trial ", 1, "never used", 8.0, 4.0, "{}"),
            (4, "children_boosted_trees", 1, "to be replaced", 1.0, 1.0, "{}"),
        ],
    }


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    """Convert rows to an Arrow table with the named schema, padding short rows with nulls."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip_longest(schema.names, row)) for row in rows], schema
    )


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
