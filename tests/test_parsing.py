"""Tests for parsing numbers, dates, labels, CSV and JSON. All malformed input is synthetic."""

import json
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallycast.columns import CHILDREN, CENSUS_DATE
from tallycast.errors import SchemaError, SourceError
from tallycast.functions import dates, labels, numbers
from tallycast.runtime import small_frame
from tallycast.sources import feed
from tallycast.sources.csv_files import read_csv, write_csv
from tests.compare import assert_same_rows, rows_of


def assert_maps(spark, transform, cases: dict, data_type: str = "string") -> None:
    input_df = small_frame(spark, zip(cases), f"value {data_type}")
    assert dict(rows_of(input_df.select("value", transform(col("value"))))) == cases


def test_parse_count_strips_formatting_and_truncates_decimals(spark):
    cases = {
        '"1,204"': 1204,
        " 12.7 ": 12,
        "-0.5": 0,
        "9" * 15 + ".999": 10**15 - 1,
        "": None,
    }
    assert_maps(spark, numbers.parse_count, cases)


def test_numeric_parsing_is_stricter_than_cast(spark):
    invalid = dict.fromkeys(
        ["1d", "1e3", "NaN", "Infinity", "+1", "1\n", "１２", "1" * 16], True
    )
    assert_maps(
        spark,
        numbers.is_junk,
        invalid | dict.fromkeys([None, "", '" ,"', "-3.5"], False),
    )
    assert_maps(
        spark, numbers.parse_decimal, dict.fromkeys(invalid) | {'"1,234.5"': 1234.5}
    )


def test_ties_round_to_even(spark):
    cases = {2.5: 2, 3.5: 4, -2.5: -2, 100.4: 100, 200.6: 201}
    assert_maps(spark, numbers.round_to_count, cases, "double")


def test_parse_day_accepts_only_valid_dates_in_supported_formats(spark):
    valid = ["3/7/2025", "03/07/2025", " 2025-03-07 ", "2025-03-07T00:00:00.000"]
    invalid = [
        "2/29/2025",
        "13/1/2025",
        "3/7/25",
        "2025-3-7",
        "2025",
        "1/1/0000",
        "2025-03-07\n",
    ]
    cases = dict.fromkeys(valid, date(2025, 3, 7)) | dict.fromkeys(invalid)
    assert_maps(spark, dates.parse_day, cases)


def test_timestamps_are_converted_to_utc(spark):
    cases = {
        "2025-12-09T22:00:00-05:00": datetime(2025, 12, 10, 3),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "1969-12-31T23:59:59.500Z": datetime(1969, 12, 31, 23, 59, 59, 500_000),
        "2025-12-09T23:59:60": None,
        "2025-12-09 22:00:00": None,
    }
    assert_maps(spark, dates.parse_instant, cases)
    date_cases = {
        text: timestamp and timestamp.date() for text, timestamp in cases.items()
    }
    assert_maps(
        spark, lambda text: dates.to_utc_date(dates.parse_instant(text)), date_cases
    )


def test_label_sanitization_matches_in_spark_and_python(spark):
    cases = {
        "U.S. Non-Farm  Jobs.": "u_s_non_farm_jobs_",
        "Ä\xa0_-B": "ä\xa0_b",
        "ΟΔΟΣ İ": "οδος_i̇",
    }
    assert_maps(spark, labels.sanitize_label, cases)
    assert labels.column_names(cases) == cases
    assert labels.normalize_header("A  B-c") == "a__b-c"


@given(st.text())
def test_label_sanitization_is_idempotent(label):
    name = labels.column_names([label])[label]
    assert labels.column_names([name]) == {name: name}


def test_colliding_labels_raise_schema_error():
    with pytest.raises(SchemaError, match="collide"):
        labels.column_names(["a b", "a-b"])


def test_csv_round_trip_preserves_values_and_resolves_columns_by_header(
    spark, tmp_path
):
    cells = [
        '"1,234.5"',
        " padded ",
        "two\nlines",
        "back\\",
        '\\"',
        "床",
        "#hash",
        '7"\0',
        None,
    ]
    rows = [(cell, "x", n) for n, cell in enumerate(cells)]
    input_df = small_frame(spark, rows, "a string, b string, c int")
    write_csv(input_df.toDF("Some Text", "Ignored", "LINE ID"), str(tmp_path / "csv"))
    actual_df = read_csv(
        spark, tmp_path / "csv", {"line_id": "int", "some_text": "string"}
    )
    assert_same_rows(rows_of(actual_df), list(enumerate(cells)))


def test_unreadable_csv_and_missing_columns_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(SourceError, match="nowhere"):
        read_csv(spark, tmp_path / "nowhere", {"a": "int"})
    (tmp_path / "damaged.csv.gz").write_text("this is not compressed")
    with pytest.raises(SourceError, match="damaged"):
        read_csv(spark, tmp_path / "damaged.csv.gz", {"a": "int"})
    (tmp_path / "narrow.csv").write_text("A\n1\n")
    with pytest.raises(SchemaError, match="date_of_census"):
        read_csv(spark, tmp_path / "narrow.csv", {"a": "int", CENSUS_DATE: "string"})


def _make_json_record(*child_counts: str) -> str:
    count_fields = "".join(f', "{CHILDREN}": {count}' for count in child_counts)
    return f'{{"{CENSUS_DATE}": "2025-12-27T00:00:00.000"{count_fields}}}'


def test_payloads_are_parsed_as_strict_json(spark):
    malformed = [(None, feed.MALFORMED, None)]
    rejected = [(1, feed.REJECTED, None)]
    unterminated_string = '"18\n'
    cases = {
        f"[{_make_json_record('12345678.5')}]": [(1, feed.LOADED, 12345678)],
        f"[{_make_json_record('1e3')}]": rejected,
        f"[{_make_json_record('true')}]": rejected,
        f"[{_make_json_record('[1]')}]": rejected,
        f"[{_make_json_record('true', '2')}]": [(1, feed.LOADED, 2)],
        f"[{_make_json_record('2', 'null')}]": [(1, feed.LOADED, None)],
        f"[{_make_json_record('2').replace(CHILDREN, CHILDREN.upper())}]": [
            (1, feed.LOADED, None)
        ],
        f" [{{}},\n{_make_json_record('3')}] ": [*rejected, (2, feed.LOADED, 3)],
        "[ ]": [(None, feed.NO_RECORDS, None)],
        _make_json_record("1"): malformed,
        f"[{_make_json_record('NaN')}]": malformed,
        f"[{_make_json_record('01')}]": malformed,
        f"[{_make_json_record('1')},]": malformed,
        f"[{_make_json_record('1')}]]": malformed,
        f"[{_make_json_record('1')}],[]": malformed,
        f"[{_make_json_record('1')}],null]": malformed,
        f"[{_make_json_record(unterminated_string, '2')}]": malformed,
        f"[{_make_json_record('1')}],[{_make_json_record('1')}]]": malformed,
        f"[{_make_json_record('1')}, null]": malformed,
        f"[{_make_json_record('1')}]".replace('"', "'"): malformed,
    }
    responses = [(n, 1, 1, None, None, 200, payload) for n, payload in enumerate(cases)]
    parsed_df = feed.parse_answers(small_frame(spark, responses, feed.ANSWER_SCHEMA))
    expected = [
        (n, *record) for n, records in enumerate(cases.values()) for record in records
    ]
    assert_same_rows(
        rows_of(parsed_df.select("fetch_id", "record_no", "outcome", CHILDREN)),
        expected,
    )


def test_corrupt_json_line_is_rejected_without_affecting_valid_lines(spark, tmp_path):
    response = {
        "fetch_id": 1,
        "shelter_id": 1,
        "http_status": 200,
        "payload": f"[{_make_json_record('5')}]",
    }
    line = json.dumps(response)
    (tmp_path / "answers.json").write_text(f"{line[:-9]}\n{line}\n")
    parsed_df = feed.parse_answers(feed.read_answers(spark, tmp_path))
    assert [row[CHILDREN] for row in feed.feed_days(parsed_df).collect()] == [5]
    assert [row.raw for row in feed.rejected_records(parsed_df).collect()] == [
        line[:-9]
    ]
