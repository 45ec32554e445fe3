"""Tests for similarity digests, using a naive reference implementation and edited texts."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallycast.llm import digests
from tallycast.llm.digests import WINDOW_BYTES, digest, digest_similarity
from tallycast.llm.words import range_hashes
from tallycast.runtime import small_frame
from tests.llm import corpus


def sliding_byte_windows(text: str | None) -> list[np.ndarray]:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return [
        data[start : start + WINDOW_BYTES]
        for start in range(len(data) - WINDOW_BYTES + 1)
    ]


def reference_digest(text: str | None, class_counts: list[int]) -> bytes:
    windows = sliding_byte_windows(text)
    classes = [digests.entropy_classes(window)[0] for window in windows]
    ranks = [(c <= 100, class_counts[c], c, offset) for offset, c in enumerate(classes)]
    ends = range(1, len(ranks) + WINDOW_BYTES) if ranks else []
    votes = Counter(min(ranks[max(end - WINDOW_BYTES, 0) : end])[-1] for end in ends)
    selected_windows = [
        bytes(windows[offset]) for offset, n in votes.items() if n >= digests.MIN_VOTES
    ]
    features = list(dict.fromkeys(selected_windows)) or [(text or "").encode()]
    bloom_filters = [0] * math.ceil(len(features) / digests.FEATURES_PER_FILTER)
    for index, feature in enumerate(features):
        bounds = np.array([0]), np.array([len(feature)])
        feature_hash = int(range_hashes(np.frombuffer(feature, np.uint8), *bounds)[0])
        for part in range(digests.BITS_PER_FEATURE):
            bloom_filters[index // digests.FEATURES_PER_FILTER] |= (
                1 << 2047 - (feature_hash >> 11 * part) % 2048
            )
    return b"".join(bits.to_bytes(256) for bits in bloom_filters)


@given(st.binary(min_size=WINDOW_BYTES, max_size=90))
def test_sliding_entropy_matches_per_window_entropy(data):
    classes = digests.entropy_classes(np.frombuffer(data, np.uint8))
    for start in range(len(data) - WINDOW_BYTES + 1):
        probabilities = [
            n / WINDOW_BYTES
            for n in Counter(data[start : start + WINDOW_BYTES]).values()
        ]
        entropy = -sum(p * math.log(p, WINDOW_BYTES) for p in probabilities)
        assert classes[start] == pytest.approx(
            digests.MAX_ENTROPY_CLASS * entropy, abs=1.01
        )


def test_digests_match_reference_implementation(spark):
    rows = corpus.with_edge_case_rows(
        [corpus.prose(900, 1), "-" * 200, "x" * 31, corpus.prose(9, 2)]
    )
    documents_df = corpus.create_documents_df(spark, rows, 2)
    class_counts = digests.entropy_class_counts(documents_df)
    assert sum(class_counts) == sum(len(sliding_byte_windows(text)) for _, text in rows)
    actual = documents_df.select("text", digest("text", class_counts)).collect()
    assert (
        len(actual) == len(rows)
        and max(len(digest_bytes) for _, digest_bytes in actual) > 256
    )
    for text, digest_bytes in actual:
        assert digest_bytes == reference_digest(text, class_counts)


def test_similarity_approximates_text_overlap(spark):
    pairs = []
    for size in (200, 2_000, 150_000):
        words = corpus.generate_words(size, 1)
        other_words = corpus.generate_words(size, 2, "ei su ra pon t")
        for overlap in (0, 0.25, 0.5, 0.9, 1):
            n_shared = int(overlap * size)
            pairs.append(
                (
                    size,
                    overlap,
                    " ".join(words),
                    " ".join(words[:n_shared] + other_words[n_shared:]),
                )
            )
    pairs_df = small_frame(spark, pairs, "size int, share double, a string, b string")
    scores = digest_similarity(digest("a"), digest("b")), digest_similarity(
        digest("b"), digest("a")
    )
    for overlap, forward, backward in pairs_df.select("share", *scores).collect():
        assert (
            forward == backward == pytest.approx(overlap, abs=0.1 if overlap < 1 else 0)
        )


def test_similarity_handles_shifted_text_and_edge_cases(spark):
    text = corpus.prose(300, 1)
    pairs = [
        (0, text, f"A new opening. {text}"),
        (1, None, ""),
        (2, "", text),
        (3, "ab", "ac"),
    ]
    pairs_df = small_frame(spark, pairs, "n int, a string, b string")
    scores_df = pairs_df.select(
        digest_similarity(digest("a"), digest("b")),
        digest_similarity(digest("a"), lit(None).cast("binary")),
    )
    scores, null_digest_scores = zip(*scores_df.collect(), strict=True)
    assert scores == pytest.approx((1, 1, 0, 0), abs=0.05) and set(
        null_digest_scores
    ) == {None}
    assert scores_df.limit(0).collect() == []
