"""Tests for keyed tables, the quarantine and the indicator cache."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from tallycast.columns import INDICATORS, MODEL_LABELS
from tallycast.errors import NotFoundError, SchemaError
from tallycast.plans.backfill import cache_indicators
from tallycast.runtime import small_frame
from tallycast.sources.files import Folder
from tallycast.sources.forecasts import FORECAST_SCHEMA
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.store import Store
from tests.compare import assert_same_rows, rows_of
from tests.helpers import stopped_while_writing

SPEC = TableSpec(
    "counts", "Test counts.", "id bigint, day date, n bigint", ("id", "day"), "day"
)
JANUARY, FEBRUARY, MARCH = DAYS = date(2025, 1, 31), date(2025, 2, 14), date(2025, 3, 1)


@pytest.fixture
def batch(spark):
    return lambda *rows: small_frame(spark, rows, SPEC.columns)


_KEYS = st.tuples(st.integers(1, 2), st.sampled_from(DAYS))
_BATCHES = st.tuples(
    st.dictionaries(_KEYS, st.none() | st.integers(0, 9)), st.sets(_KEYS)
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(batches=st.lists(_BATCHES, min_size=3, max_size=5))
def test_upserts_and_deletes_match_dict_semantics(spark, batches):
    table, expected = (
        Store.temporary(spark).ensure_table(replace(SPEC, compact_after=3)),
        {},
    )
    for upserts, deletes in batches:
        upserts_df = small_frame(
            spark, [(*key, n) for key, n in upserts.items()], SPEC.columns
        )
        table.upsert(
            upserts_df, deleted=small_frame(spark, deletes, "id bigint, day date")
        )
        expected = {
            key: n for key, n in expected.items() if key not in deletes
        } | upserts
    assert_same_rows(rows_of(table.read()), [(*key, n) for key, n in expected.items()])


def test_upsert_deduplicates_keys_within_batch(store, batch):
    table = store.ensure_table(SPEC)
    table.upsert(batch((1, JANUARY, 5), (1, JANUARY, 5)))
    table.upsert(batch((2, JANUARY, 6), (2, JANUARY, 6)))
    assert_same_rows(rows_of(table.read()), [(1, JANUARY, 5), (2, JANUARY, 6)])


def test_interrupted_write_is_invisible_and_can_be_retried(store, batch):
    table = store.ensure_table(SPEC)
    table.upsert(batch((1, JANUARY, 1), (2, MARCH, 2)))
    snapshot = table.read()
    updates = batch((2, MARCH, None), (3, MARCH, 3))
    with stopped_while_writing(SPEC.name):
        table.upsert(updates)
    assert_same_rows(rows_of(table.read()), [(1, JANUARY, 1), (2, MARCH, 2)])
    table.upsert(updates)
    assert_same_rows(
        rows_of(table.read()), [(1, JANUARY, 1), (2, MARCH, None), (3, MARCH, 3)]
    )
    assert snapshot.count() == 2


def test_upsert_keeps_highest_sequence_regardless_of_write_order(store, batch):
    table = store.ensure_table(replace(SPEC, sequence="n"))
    for first, second in [(5, 1), (3, 7), (4, 2)]:
        table.upsert(batch((1, JANUARY, first), (2, JANUARY, second)))
    assert_same_rows(rows_of(table.read()), [(1, JANUARY, 5), (2, JANUARY, 7)])


def test_compaction_preserves_rows_and_superseded_files(store, batch):
    table = store.ensure_table(SPEC)
    table.upsert(batch((1, JANUARY, 1)))
    table.upsert(batch((1, JANUARY, 2)))
    table.compact()
    assert rows_of(table.read()) == [(1, JANUARY, 2)]
    assert [Path(path).is_dir() for path in table.superseded_paths()] == [True, True]


def test_small_batches_are_merged_without_rewriting_a_large_base(spark, store, batch):
    table = store.ensure_table(replace(SPEC, compact_after=2))
    noise = xxhash64("id").alias("n")
    table.replace(spark.range(50_000).select("id", lit(JANUARY).alias("day"), noise))
    (base,) = table.folder.finished_writes()
    table.upsert(
        batch((1, JANUARY, 1), (2, JANUARY, 2)), deleted=batch((0, JANUARY, None))
    )
    table.upsert(
        batch((1, JANUARY, None)), deleted=batch((2, JANUARY, None), (3, JANUARY, None))
    )
    table.upsert(batch((3, JANUARY, 3)))
    assert (
        len(table.superseded_paths()) == 4 and base.path not in table.superseded_paths()
    )
    assert_same_rows(
        rows_of(table.read().filter("id < 4")), [(1, JANUARY, None), (3, JANUARY, 3)]
    )
    assert table.read().count() == 50_000 - 2


def test_live_writes_does_not_scan_superseded_commits(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    for _ in range(100):
        with folder.new_write("base") as last_write:
            pass
    with (
        patch.object(Folder, "glob", side_effect=AssertionError),
        patch.object(
            Folder, "has", autospec=True, side_effect=Folder.has
        ) as existence_checks,
    ):
        assert [write.path for write in Folder(spark, tmp_path).live_writes()] == [
            last_write.path
        ]
    assert existence_checks.call_count < 25


def test_date_filters_prune_month_partitions(store, batch):
    table = store.ensure_table(SPEC)
    table.replace(batch(*((1, day, 1) for day in DAYS)))
    (january_file,) = Path(table.folder.path).glob("*/_month=2025-01-01/*.parquet")
    january_file.write_text("made unreadable for the test")
    assert rows_of(table.read(since=FEBRUARY, before=MARCH)) == [(1, FEBRUARY, 1)]
    assert rows_of(table.read_days_of(batch((9, MARCH, 9)))) == [(1, MARCH, 1)]
    assert rows_of(table.read_days_of(batch())) == []


def test_key_filtered_read_reflects_updates_and_deletes(store, batch):
    table = store.ensure_table(SPEC)
    table.replace(batch(*((series, day, 1) for series in (1, 2) for day in DAYS)))
    table.upsert(batch((1, MARCH, 2), (2, MARCH, 2)), deleted=batch((1, JANUARY, None)))
    lookup_keys = batch((1, JANUARY, None))
    first_series = table.read(among=lookup_keys.select("id"))
    assert_same_rows(rows_of(first_series), [(1, FEBRUARY, 1), (1, MARCH, 2)])
    assert rows_of(table.read(before=MARCH, among=lookup_keys.select("day"))) == [
        (2, JANUARY, 1)
    ]


def test_upsert_resolves_columns_by_name_and_widens_types(spark, store):
    table = store.ensure_table(SPEC)
    table.upsert(small_frame(spark, [(7, JANUARY, 1)], "n int, day date, id int"))
    assert rows_of(table.read()) == [(1, JANUARY, 7)]


@pytest.mark.parametrize(
    "columns",
    [
        "id bigint, day date",
        f"{SPEC.columns}, extra int",
        "id bigint, day date, n double",
    ],
)
def test_upsert_rejects_incompatible_schema(spark, store, columns):
    store.ensure_table(SPEC)
    reopened = Store(spark, store.root.path).ensure_table(
        replace(SPEC, columns=columns)
    )
    assert reopened.spec == SPEC
    with pytest.raises(SchemaError):
        reopened.upsert(small_frame(spark, [], columns))


def test_unknown_names_and_versions_raise_not_found(store):
    store.ensure_table(SPEC)
    lookups = (
        lambda: store.table("other"),
        lambda: store.table("counts", 2),
        store.indicators,
    )
    for lookup in lookups:
        with pytest.raises(NotFoundError):
            lookup()


def test_quarantine_is_idempotent(store, batch):
    invalid_rows = [(None, JANUARY, 1), (None, None, 1)]
    for _ in range(2):
        store.quarantine("counts", batch(*invalid_rows))
    assert_same_rows(rows_of(store.quarantined("counts")), invalid_rows)


def test_indicator_cache_is_overwritten_and_omits_labels_without_values(spark, store):
    for city, label in enumerate(MODEL_LABELS[:2]):
        forecast = (city, 2025, label, "0.1", None)
        cache_indicators(store, small_frame(spark, [forecast], FORECAST_SCHEMA))
    assert store.read_indicator_cache().columns == [
        "city_id",
        "join_year",
        INDICATORS[1],
    ]
    assert rows_of(store.indicators()) == [(1, 2025, None, 0.1, None, None)]
