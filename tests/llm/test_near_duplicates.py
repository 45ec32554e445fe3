"""Tests for ProbMinHash and near-duplicate clustering against exact probability Jaccard."""

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycast.llm import queries
from tallycast.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tallycast.llm.shingles import (
    SimilarityConfig,
    probability_jaccard,
    minhash_signatures,
    weighted_shingles,
)
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.llm import corpus


def shingles_of(text: str | None) -> Counter:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pairs = Counter((x[shingle], y[shingle]) for shingle in x.keys() | y.keys())
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in weight_pairs.items())
        for (a, b), count in weight_pairs.items()
        if a and b
    )


def reference_duplicate_classes(rows: list[tuple]) -> list[tuple]:
    shingles, clusters = [shingles_of(text) for _, text in rows], [
        {n} for n in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        if b not in clusters[a] and shingles[a].keys() & shingles[b].keys():
            if reference_probability_jaccard(shingles[a], shingles[b]) >= 0.8 - 1e-9:
                merged = clusters[a] | clusters[b]
                clusters = [
                    merged if n in merged else cluster
                    for n, cluster in enumerate(clusters)
                ]
    return [
        (
            doc_id,
            min({rows[n][0] for n in members} - {None}, default=None),
            len(members),
        )
        for (doc_id, _), members in zip(rows, clusters, strict=True)
    ]


def replace_random_words(words: list[str], num_edits: int, rng: random.Random) -> str:
    positions = set(rng.sample(range(len(words)), num_edits))
    return " ".join(
        f"x{rng.random()}" if n in positions else word for n, word in enumerate(words)
    )


@given(
    st.lists(
        st.lists(st.sampled_from("ab"), max_size=30).map(" ".join),
        min_size=2,
        max_size=2,
    )
)
def test_probability_jaccard_matches_reference(texts):
    shingles = weighted_shingles(pa.array(texts), 5)
    actual = probability_jaccard(shingles.of_texts(0, 1), shingles.of_texts(1, 2))
    assert actual == pytest.approx(
        reference_probability_jaccard(*map(shingles_of, texts))
    )


def test_minhash_collision_rate_approximates_probability_jaccard():
    base = corpus.prose(3_000, 1)
    repeated = " la la la la la" * 300
    texts = [
        base,
        base + repeated,
        repeated,
        base[:9_000],
        "a b c d e f",
        "a b c d e g",
    ]
    signatures = minhash_signatures(weighted_shingles(pa.array(texts), 5), 4_000)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_probability_jaccard(
            shingles_of(texts[a]), shingles_of(texts[b])
        )
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )
    unbatched = minhash_signatures(weighted_shingles(pa.array(texts[3:4]), 5), 4_000)
    assert np.array_equal(unbatched[0], signatures[3])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return variants on both sides of the threshold, a transitive chain and a shared passage."""
    rng = random.Random(3)
    original = corpus.generate_words(150, 1)
    long_text = corpus.prose(60_000, 2)
    variants = [
        replace_random_words(original, rng.randint(1, 5), rng) for _ in range(120)
    ]
    chain = [
        " ".join(corpus.generate_words(400, 4)[n : n + 100]) for n in range(0, 250, 10)
    ]
    overlapping = [
        f"{corpus.prose(70, 5)} {corpus.prose(20, 10 + n)}" for n in range(30)
    ]
    at_threshold = ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g j"]
    texts = [
        *variants,
        *chain,
        *overlapping,
        *at_threshold,
        long_text,
        f"{long_text} end",
        *[chain[0]] * 250,
    ]
    rng.shuffle(texts)
    return corpus.with_edge_case_rows(texts)


def test_clusters_match_all_pairs_reference(spark, rows):
    result_df = cluster_near_duplicates(
        corpus.create_documents_df(spark, rows), SimilarityConfig(tile_bytes=20_000)
    )
    assert_same_rows(rows_of(result_df), reference_duplicate_classes(rows))


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    documents = corpus.with_conflicting_columns(
        corpus.create_documents_df(spark, rows), "keeper", "node"
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    actual = deduplicated_df.collect()
    assignments = zip(rows, reference_duplicate_classes(rows), strict=True)
    expected = {
        row for row, (doc_id, cluster_id, _) in assignments if doc_id == cluster_id
    }
    assert_same_rows([row[:2] for row in actual], list(expected))
    corpus.assert_extra_columns_preserved(actual)


def test_near_duplicates_query_matches_all_pairs_reference(spark, small_dir):
    _, documents = run_sql(small_dir, "SELECT doc_id, text FROM documents")
    result_df = queries.near_duplicates(spark, small_dir)
    assert_same_rows(rows_of(result_df), reference_duplicate_classes(documents))
