"""Tests for time series operators on small hand-written tables, including custom column names."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import accumulate

import pytest

from tallycast.operators.features import build_features
from tallycast.operators.latest import latest_per_key
from tallycast.operators.ordering import running_totals
from tallycast.operators.splits import is_test, split_latest
from tallycast.operators.versions import CALENDAR_VERSION
from tallycast.runtime import small_frame
from tallycast.series import SHELTER_SERIES, Lag, SeriesSpec
from tests.compare import assert_same_rows, rows_of

SALES = SeriesSpec(
    keys=(),
    day="sold_on",
    target="units",
    lags=(Lag("units_1", "units", 1), Lag("units_7", "units", 7)),
    indicators=("price",),
)
FIRST_DAY = date(2018, 12, 25)


def create_sales_df(spark, offsets):
    rows = [(FIRST_DAY + timedelta(days=offset), 100 + offset) for offset in offsets]
    return small_frame(spark, rows, "sold_on date, units bigint")


@pytest.fixture
def prices(spark):
    return small_frame(spark, [(2019, 2.5)], "join_year int, price double")


def test_lags_include_values_from_dropped_rows(spark, prices):
    features = build_features(create_sales_df(spark, range(12)), prices, SALES)
    rows = sorted(rows_of(features))
    assert features.columns == ["sold_on", "units", *SALES.inputs]
    assert len(rows) == 5
    assert rows[0] == (date(2019, 1, 1), 107, 2.5, 2019, 1, 1, 0, 106.0, 100.0)
    assert rows[-1] == (date(2019, 1, 5), 111, 2.5, 2019, 1, 5, 1, 110.0, 104.0)


def test_row_lags_skip_date_gaps_and_calendar_lags_require_exact_dates(spark, prices):
    sales_df = create_sales_df(spark, [0, 1, 2, 3, 4, 5, 6, 9, 10])
    row_lags_df = build_features(sales_df, prices, SALES).select(
        "units", *SALES.lag_names
    )
    calendar_lags_df = build_features(sales_df, prices, SALES, CALENDAR_VERSION).select(
        "units", *SALES.lag_names
    )
    assert_same_rows(rows_of(row_lags_df), [(109, 106.0, 100.0), (110, 109.0, 101.0)])
    assert_same_rows(rows_of(calendar_lags_df), [(110, 109.0, 103.0)])


def test_model_inputs_exclude_same_day_counts_and_keys():
    assert len(SHELTER_SERIES.inputs) == 14
    assert not {*SHELTER_SERIES.inputs} & {
        *SHELTER_SERIES.measures,
        *SHELTER_SERIES.row_key,
    }


def test_split_latest_holds_out_last_20_percent_rounded_up(spark):
    test_sizes = {1: 1, 5: 1, 6: 2, 10: 2, 11: 3, 15: 3, 35: 7}
    rows = [
        (size, FIRST_DAY + timedelta(days=n))
        for size in test_sizes
        for n in range(size)
    ]
    df = small_frame(spark, rows, "size int, sold_on date")
    test_df = (
        split_latest(df, replace(SALES, keys=("size",))).filter(is_test()).drop("split")
    )
    expected = [
        (size, day)
        for size, day in rows
        if (day - FIRST_DAY).days >= size - test_sizes[size]
    ]
    assert_same_rows(rows_of(test_df), expected)


@pytest.mark.parametrize("order", [["id"], ["id", "odd.name"]])
def test_latest_per_key_preserves_nulls(spark, order):
    rows = [
        (1, 1, 10, "old"),
        (1, 2, None, None),
        (1, 2, None, None),
        (None, 3, 30, "no key"),
    ]
    versions_df = small_frame(
        spark, rows, "key int, id int, `odd.name` int, text string"
    )
    assert_same_rows(rows_of(latest_per_key(versions_df, ["key"], order)), rows[2:])


@pytest.mark.usefixtures("cluster_sized_plans")
def test_running_totals_accumulate_across_blocks(spark):
    amounts = [n % 7 for n in range(200)]
    rows = [(group, n, amount) for group in "ab" for n, amount in enumerate(amounts)]
    df = small_frame(spark, rows, "name string, n int, amount bigint")
    cumulative_sums = list(accumulate(amounts))
    expected = [(*row, cumulative_sums[row[1]], sum(amounts)) for row in rows]
    assert_same_rows(rows_of(running_totals(df, ["name"], ["n"], ["amount"])), expected)


def test_nan_is_treated_as_missing_in_labels_lags_and_indicators(spark, prices):
    units = [float("nan") if offset == 8 else 1.0 for offset in range(17)]
    rows = [
        (FIRST_DAY + timedelta(days=offset), sold) for offset, sold in enumerate(units)
    ]
    sales_df = small_frame(spark, rows, "sold_on date, units double")
    valid_offsets = [
        (row.sold_on - FIRST_DAY).days
        for row in build_features(sales_df, prices, SALES).collect()
    ]
    assert sorted(valid_offsets) == [7, 10, 11, 12, 13, 14, 16]
    assert build_features(
        sales_df, prices.replace(2.5, float("nan"), "price"), SALES
    ).isEmpty()
