"""Test queries with no SQL equivalent against brute-force Python reference implementations."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tallycast.columns import (
    CHILDREN,
    CITY_ID,
    CENSUS_DATE,
    REQUESTED_LABELS,
    SHELTER_ID,
)
from tallycast.functions.labels import column_names
from tallycast.operators.splits import split_random
from tallycast.queries.catalog import QUERIES
from tests.compare import assert_same_rows, expected_records, rows_of, run_sql


@pytest.fixture(params=["small_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_quantile(
    estimate, values: list, probability: float, rank_error: float
) -> None:
    assert any(math.isclose(estimate, x) for x in values)
    tolerance = 1e-9 * abs(estimate)
    assert (
        sum(x < estimate - tolerance for x in values)
        <= (probability + rank_error) * len(values) + 1
    )
    assert (
        sum(x <= estimate + tolerance for x in values)
        >= (probability - rank_error) * len(values) - 1
    )


def test_calendar_effects_match_row_by_row_backfitting(spark, data_dir):
    observations = [
        row
        for row in expected_records(data_dir, "observations")
        if (row[CHILDREN] or 0) > 0
    ]
    residuals = [math.log(row[CHILDREN]) for row in observations]
    levels = {
        "shelter": [row[SHELTER_ID] for row in observations],
        "month": [row[CENSUS_DATE].month for row in observations],
        "day_of_week": [row[CENSUS_DATE].weekday() for row in observations],
    }
    effects = Counter()
    for factor in list(levels) * 10:
        deltas = {
            level: fmean(rs)
            for level, rs in group_by_key(zip(levels[factor], residuals)).items()
        }
        residuals = [r - deltas[level] for level, r in zip(levels[factor], residuals)]
        effects.update({(factor, level): delta for level, delta in deltas.items()})
    expected = [
        (factor, level, levels[factor].count(level), math.exp(effect))
        for (factor, level), effect in effects.items()
        if factor != "shelter"
    ]
    assert_same_rows(rows_of(QUERIES["calendar_effects"](spark, data_dir)), expected)


def test_feature_quantiles_are_within_rank_error(spark, data_dir):
    records = expected_records(data_dir, "input_values")
    values = group_by_key((row["feature"], row["amount"]) for row in records)
    actual = QUERIES["approx_feature_quantiles"](spark, data_dir).collect()
    assert (
        len({(row.feature, row.percentile) for row in actual})
        == len(actual)
        == 7 * len(values)
    )
    for row in actual:
        assert row.n == len(values[row.feature])
        assert_quantile(row.value, values[row.feature], row.percentile / 100, 0.001)


def test_error_quantiles_are_within_rank_error(spark, data_dir):
    abs_errors = group_by_key(
        (row[CITY_ID], abs(row["error"]))
        for row in expected_records(data_dir, "current_predictions")
        if None not in (row[CITY_ID], row["error"])
    )
    actual = QUERIES["approx_error_quantiles"](spark, data_dir).collect()
    assert sorted(row[CITY_ID] for row in actual) == sorted(abs_errors)
    for row in actual:
        assert (row.n, row.max_error) == (
            len(abs_errors[row[CITY_ID]]),
            max(abs_errors[row[CITY_ID]]),
        )
        for percentile in (50, 90, 99):
            assert_quantile(
                row[f"p{percentile}"], abs_errors[row[CITY_ID]], percentile / 100, 0.005
            )


def test_active_series_counts_are_exact_below_sketch_size(spark, data_dir):
    _, rows = run_sql(
        data_dir, f"SELECT {CENSUS_DATE}, {SHELTER_ID}, {CITY_ID} FROM census_reports"
    )
    ids_by_day = group_by_key(
        (day, ids) for day, *ids in rows if None not in (day, ids[0])
    )
    expected = []
    for day, reports in ids_by_day.items():
        window = [
            ids
            for other in ids_by_day
            if 0 <= (day - other).days < 28
            for ids in ids_by_day[other]
        ]
        n_shelters, n_cities = (len(set(ids) - {None}) for ids in zip(*window))
        expected.append((day, len(reports), n_shelters, n_cities))
    assert_same_rows(
        rows_of(QUERIES["approx_reporting_shelters"](spark, data_dir)), expected
    )


def test_pivot_has_one_column_per_requested_label_with_values(spark, data_dir):
    names = column_names(REQUESTED_LABELS)
    means = [tuple(row.values()) for row in expected_records(data_dir, "group_mean")]
    expected = [
        (city, year, names[label], v)
        for city, year, label, v in means
        if label in names
    ]
    wide_df = QUERIES["pivot_wide"](spark, data_dir)
    assert wide_df.columns[2:] == sorted({name for _, _, name, _ in expected})
    cells = [
        (*row[:2], name, row[name])
        for row in wide_df.collect()
        for name in wide_df.columns[2:]
    ]
    assert_same_rows([cell for cell in cells if cell[-1] is not None], expected)


def test_random_split_holds_out_about_20_percent_per_year_and_weekday(spark, data_dir):
    rows = QUERIES["split_random"](spark, data_dir).collect()
    assert len(rows) == len(expected_records(data_dir, "build_features"))
    strata = group_by_key(
        (stratum, row.split == "test")
        for row in rows
        for stratum in ("all", row[CENSUS_DATE].year, row[CENSUS_DATE].weekday())
    )
    for test_flags in strata.values():
        assert abs(fmean(test_flags) - 0.2) <= 2 / math.sqrt(len(test_flags))


def test_random_split_is_stable_under_filtering_and_repartitioning(data):
    df = data.observations()
    full_split = set(rows_of(split_random(df)))
    assert (
        set(rows_of(split_random(df.filter(col(SHELTER_ID) > 1).repartition(3))))
        < full_split
    )
    assert set(rows_of(split_random(df, seed=1))) != full_split
