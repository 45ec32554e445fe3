"""Tests that Bloom filtering limits shuffling when a large table and its batches merge on read."""

from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tallycast.operators.screening import split_by_bloom_filter
from tallycast.runtime import small_frame
from tallycast.sources import keyed_table
from tallycast.sources.keyed_table import TableSpec
from tallycast.sources.landing import land_deliveries
from tests.compare import assert_same_rows, rows_of

COLUMNS = "id bigint, day date, n bigint COMMENT 'A count.'"
MARCH = date(2025, 3, 1)


def create_table_with_changes(spark, store, sequence=None):
    spec = TableSpec("counts", "Test counts.", COLUMNS, ("id", "day"), "day", sequence)
    table = store.ensure_table(spec)
    table.replace(small_frame(spark, [(n, MARCH, 5) for n in range(5_000)], COLUMNS))
    changes = small_frame(
        spark, [(1, MARCH, 9), (2, MARCH, 1), (-1, MARCH, 9)], COLUMNS
    )
    table.upsert(
        changes.coalesce(1), deleted=small_frame(spark, [(3, MARCH, 9)], COLUMNS)
    )
    return table


def test_bloom_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    keys = df.filter("value % 100 = 0").select("key")
    splits = split_by_bloom_filter(df, keys.union(keys))
    candidates, excluded = ([row.value for row in split.collect()] for split in splits)
    assert sorted(candidates + excluded) == list(range(20_000))
    assert set(range(0, 20_000, 100)) <= set(candidates) and len(candidates) < 210


@pytest.mark.parametrize("sequence", [None, "n"])
@pytest.mark.usefixtures("cluster_sized_plans")
def test_unchanged_rows_of_large_base_are_not_shuffled(spark, store, capsys, sequence):
    table = create_table_with_changes(spark, store, sequence)
    with patch.object(keyed_table, "_SCREENED_BYTES", 0):
        result = table.read()
    result.explain()
    unchanged_plan = capsys.readouterr().out.rpartition("\n   +- ")[2]
    assert (
        "BroadcastHashJoin" in unchanged_plan
        and "hashpartitioning(id" not in unchanged_plan
    )
    assert result.schema == table.read().schema
    assert_same_rows(rows_of(result), rows_of(table.read()))


def test_landed_text_files_are_compressed(spark):
    df = spark.range(0, 3_000, 1, 1).selectExpr("id", "'the same remark' AS remark")
    path, files_per_batch = land_deliveries(df, "json", 3)
    files = list(Path(path.removeprefix("file:")).glob("*/part-*"))
    assert (
        len(files) == 3 * files_per_batch
        and sum(f.stat().st_size for f in files) < 20_000
    )
    assert_same_rows(rows_of(spark.read.json(path).select(*df.columns)), rows_of(df))


@pytest.mark.usefixtures("cluster_sized_plans")
def test_key_lookup_uses_bloom_filter(spark, store, capsys):
    table = create_table_with_changes(spark, store)
    keys = small_frame(
        spark, [(n, MARCH) for n in (1, 3, 4, 4, -7, None)], "id int, day date"
    )
    with patch.object(keyed_table, "_SCREENED_BYTES", 0):
        result = table.read_keys_of(keys)
    result.explain()
    assert "bit_or" in capsys.readouterr().out
    assert_same_rows(rows_of(result), [(1, MARCH, 9), (4, MARCH, 5)])
