"""Tests for substring deduplication against brute-force n-gram counting."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallycast.llm import queries, repeats
from tallycast.llm.repeats import remove_duplicate_spans, deduplicate_substrings
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm import corpus


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_repeats(rows: list[tuple], window: int) -> list[tuple]:
    def extract_ngrams(words: list[str]) -> list[tuple]:
        return [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]

    counts = Counter(
        ngram for _, text in rows for ngram in extract_ngrams(split_words(text))
    )
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(extract_ngrams(words))
            if counts[ngram] > 1
        ]
        removed = {pos for start in starts for pos in range(start, start + window)}
        remaining_words = [word for pos, word in enumerate(words) if pos not in removed]
        results.append(
            (doc_id, len(words), len(removed), remaining_words, sorted(removed))
        )
    return results


def assert_matches_reference(
    result_rows: list, input_rows: list[tuple], window: int
) -> None:
    actual = []
    for row in result_rows:
        bounds = [bound for span in row.removed_spans for bound in span]
        assert bounds == sorted(set(bounds)), "spans must be maximal and in order"
        removed = [pos for span in row.removed_spans for pos in range(*span)]
        actual.append(
            (row.doc_id, row.n_words, row.n_removed, split_words(row.text), removed)
        )
    assert_same_rows(actual, reference_repeats(input_rows, window))


def test_removes_duplicate_spans_at_every_alignment_and_handles_edge_cases(spark):
    texts = [
        corpus.prose(80, seed=1),
        corpus.prose(120_000, seed=2),
        "echo " * 36,
        "hum " * 35,
    ]
    texts.append("\n".join(texts[1].split()[-50:]))
    for offset in range(19):
        for length in (34, 35):
            passage = corpus.prose(length, seed=100 * length + offset)
            for marker, prefix_length in (("left", offset), ("right", 7)):
                texts.append(
                    f"{corpus.prose(prefix_length, len(texts))} {marker} {passage} {marker}"
                )
    rows = corpus.with_edge_case_rows(texts)
    documents = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows, 7), "n_words"
    )
    actual = remove_duplicate_spans(documents, shard_bytes=80_000).collect()
    assert_matches_reference(actual, rows, 35)
    corpus.assert_extra_columns_preserved(actual)
    assert {(row.doc_id, row.text) for row in actual if not row.n_removed} <= set(rows)


@pytest.mark.parametrize("window", [1, 6, 9])
def test_removes_overlapping_duplicate_spans(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(40)))) for n in range(60)]
    actual = remove_duplicate_spans(
        corpus.create_documents_df(spark, rows, 8), window
    ).collect()
    assert_matches_reference(actual, rows, window)


def test_duplicate_rows_across_partitions_each_produce_one_output_row(spark):
    shared = corpus.prose(200, seed=5)
    excerpts = [
        (n, " ".join(["as", *shared.split()[n : n + 40], "said"])) for n in range(2, 22)
    ]
    rows = [*[(1, shared)] * 30, *excerpts, (30, corpus.prose(90, seed=6))]
    assert_matches_reference(
        remove_duplicate_spans(corpus.create_documents_df(spark, rows, 8)).collect(),
        rows,
        35,
    )


def test_shuffle_size_is_nearly_independent_of_shard_count():
    batch = pa.record_batch({"text": [corpus.prose(300, seed) for seed in range(1000)]})
    keys = np.arange(2 * len(batch), dtype=np.int64).view("V16")
    probes = repeats._build_probe_entries(batch, 18)
    few_shards_bytes, many_shards_bytes = (
        sum(
            block.nbytes
            for block in repeats._partition_entries(0, keys, probes, 18, num_shards)
        )
        for num_shards in (8, 2000)
    )
    assert many_shards_bytes < 1.1 * few_shards_bytes


def test_deduplication_preserves_whitespace_and_drops_emptied_rows(spark):
    rows = [(1, "Title\n\na b c\nEnd  here"), (2, "a b c"), (3, None), (4, "x\ty")]
    result_df = deduplicate_substrings(
        corpus.create_documents_df(spark, rows), window=3
    )
    assert_same_rows(
        rows_of(result_df), [(1, "Title\n\nEnd  here"), (3, None), (4, "x\ty")]
    )


def test_repeated_passages_query_matches_reference_sql(spark, small_dir):
    columns, expected = run_sql(small_dir, queries.REPEATED_PASSAGES_SQL)
    result_df = queries.repeated_passages(spark, small_dir)
    assert result_df.columns == columns
    assert_same_rows(rows_of(result_df), expected)
