"""Test minimum bin slack against brute force, and packed sequences against source documents."""

import math
import struct
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from zlib import crc32

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallycast.llm import packing, queries
from tallycast.runtime import small_frame
from tests.compare import assert_same_rows
from tests.llm import corpus


def reference_pieces(
    doc_id: int | None, token_ids: list[int], capacity: int
) -> list[tuple]:
    token_ids = [*token_ids, 2]
    ends = sorted(range(len(token_ids), 0, -capacity))
    chunks = [
        (max(end - capacity, 0), token_ids[max(end - capacity, 0) : end])
        for end in ends
    ]
    return [
        (
            doc_id,
            index,
            start,
            len(chunk),
            crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            chunk,
        )
        for index, (start, chunk) in enumerate(chunks)
    ]


def validate_packed_sequences(pieces: list, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence in sequences.values():
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= capacity
    return sequences


@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 60))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = {
        sum(subset)
        for k in range(len(lengths) + 1)
        for subset in combinations(lengths, k)
    }
    assert Counter(selected) <= Counter(lengths)
    assert sum(selected) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_bin_plan_assigns_all_pieces_with_bounded_pattern_count(histogram):
    plan = list(packing.plan_bins(histogram, 40))
    assigned = Counter()
    for pattern, num_bins in plan:
        assert num_bins > 0 and sum(pattern.elements()) <= 40
        assigned.update({length: count * num_bins for length, count in pattern.items()})
    assert assigned == histogram and len(plan) < 3 * 40


def test_bin_plan_uses_fewer_bins_than_first_fit_decreasing():
    plan = packing.plan_bins(Counter([5, 4, 3, 3, 3, 2]), 10)
    assert [(sorted(p.elements()), num_bins) for p, num_bins in plan] == [
        ([2, 3, 5], 1),
        ([3, 3, 4], 1),
    ]


@pytest.mark.usefixtures("cluster_sized_plans")
def test_packing_preserves_tokens_for_edge_cases_and_skewed_lengths(
    spark, vocabulary, ids_of
):
    texts = [corpus.prose(20_000, 1), " a" * 63, " a" * 64, *["the same length"] * 500]
    rows = corpus.with_edge_case_rows(texts)
    pieces_df = packing.tokenize_and_chunk(
        corpus.create_documents_df(spark, rows), vocabulary, capacity=64
    )
    packed_df = packing.pack(
        corpus.with_conflicting_columns(pieces_df, "offset", "first"), capacity=64
    )
    actual = packed_df.collect()
    expected = [
        piece for n, text in rows for piece in reference_pieces(n, ids_of(text), 64)
    ]
    assert_same_rows([row[:6] for row in actual], expected)
    corpus.assert_extra_columns_preserved(actual)
    sequences = validate_packed_sequences(actual, 64)
    assembled = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert assembled == {
        n: [i for p in pieces for i in p.ids] for n, pieces in sequences.items()
    }


@pytest.mark.parametrize("length", [None, 0, 1025])
def test_pack_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack(
            small_frame(spark, [(1, 0, length)], "doc_id long, piece int, length long")
        )


def test_packed_pieces_query_has_near_optimal_sequence_count(
    spark, corpus_dir, table_of, ids_of
):
    actual = queries.packed_pieces(spark, corpus_dir).collect()
    expected = [
        piece[:5]
        for row in table_of("documents")
        for piece in reference_pieces(row["doc_id"], ids_of(row["text"]), 1024)
    ]
    assert_same_rows([row[:5] for row in actual], expected)
    lower_bound = math.ceil(sum(row.length for row in actual) / 1024)
    assert len(validate_packed_sequences(actual, 1024)) <= 1.01 * lower_bound
