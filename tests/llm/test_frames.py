"""Tests for word hashing, salted joins, staging and connected components."""

import random
import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tallycast.llm.components import connected_components
from tallycast.llm.frames import salted_join, stage, stage_result
from tallycast.llm.words import Words, rolling_hashes
from tallycast.runtime import small_frame


@given(st.lists(st.text("ab \n\0é\xa0", max_size=40), max_size=6), st.integers(1, 7))
def test_ngram_hashes_match_iff_ngrams_are_equal(texts, ngram_size):
    words = Words.between_spaces(pa.array(["sliced off", *texts], pa.string())[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    all_words = [word for text_words in expected for word in text_words]
    ngrams = [
        tuple(all_words[start : start + ngram_size])
        for start in range(len(all_words) - ngram_size + 1)
    ]
    hashes = rolling_hashes(words.hashes(), ngram_size).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


@pytest.mark.usefixtures("cluster_sized_plans")
def test_salted_join_distributes_skewed_key_without_dropping_rows(spark):
    skewed_df = stage(
        spark.range(9_000).selectExpr("id", "nullif(greatest(id - 8000, 0), 5) AS key")
    )
    lookup_df = spark.range(900).selectExpr("id AS key", "2 * id AS value")
    joined_df = salted_join(skewed_df, lookup_df, "key", "id", "left")
    actual = joined_df.select(
        "id", "key", "value", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.id for row in actual) == list(range(9_000))
    assert all(
        r.value == (None if r.key is None or r.key >= 900 else 2 * r.key)
        for r in actual
    )
    partition_ids = [row.task for row in actual]
    assert max(map(partition_ids.count, set(partition_ids))) < 9_000 / 3


def test_stage_result_deletes_intermediate_files(spark):
    intermediate_files = []

    def build_result():
        staged_df = stage(spark.range(5))
        intermediate_files.extend(staged_df.inputFiles())
        return staged_df.filter("id > 1")

    assert stage_result(spark, build_result).count() == 3
    assert intermediate_files and not any(
        Path(urlparse(file).path).exists() for file in intermediate_files
    )


def test_finds_connected_components_of_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(100, 140), 40)
    components = [list(range(20)), shuffled_nodes, [500, 501, 502, 500]]
    edges = [
        edge for nodes in components for edge in zip(nodes, nodes[1:], strict=False)
    ]
    edges += [(999, leaf) for leaf in range(600, 900)] + [(7, 7), (1000, 1000), (1, 0)]
    components.append([999, *range(600, 900)])
    actual = connected_components(small_frame(spark, edges, "a long, b long")).collect()
    expected = {
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    }
    assert sorted(actual) == sorted(expected)
