"""Similarity digests built from a text's statistically improbable features.

Based on Roussev, "Data fingerprinting with similarity digests". Every byte window is ranked by the
rarity of its entropy. A window that is the rarest in enough of its neighbourhoods is selected as a
feature, so the same passage yields the same features regardless of its position. Features are
inserted into a chain of Bloom filters, and two chains are compared by their bit overlap, adjusted
for chance.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallycast.llm import arrays
from tallycast.llm.frames import TEXT, make_text_udf, sanitize_text
from tallycast.llm.words import mix64, range_hashes

WINDOW_BYTES = 32
MIN_VOTES = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Entropy is quantized from 0 (a single repeated byte) to this class (all bytes distinct).
MAX_ENTROPY_CLASS = 1000
_PROSE_ENTROPY_CLASS = 750
_LOW_ENTROPY_CLASS = 100

_FIXED_POINT_BITS = 10
_FILTER_BYTES = FILTER_BITS // 8
_RANDOM_OVERLAP_STDDEVS = 3
_CACHE_BYTES = 1 << 17
_FILTER_PAIR_BATCH_SIZE = 1 << 14


class _BloomFilterChains(NamedTuple):
    """Digests as a ragged array of Bloom filters (rows of uint64 words) and their popcounts."""

    filters: np.ndarray
    bits: np.ndarray
    offsets: np.ndarray


def digest(
    text: Column | str = TEXT, class_counts: Sequence[int] | None = None
) -> Column:
    """Compute the similarity digest of each full text, using 256 bytes per roughly 4 KB of input.

    A text shorter than one window, including an empty text, is hashed as a single feature. Null is
    treated as empty. By default, entropy classes further from that of prose rank as rarer, so a
    digest depends only on its text. For other content, pass the result of ``entropy_class_counts``;
    digests are only comparable if they were built with the same counts.
    """
    kernel = partial(_compute_digests, ranks=_rank_entropy_classes(class_counts))
    return make_text_udf(kernel, "binary", _CACHE_BYTES)(text)


def digest_similarity(left_digest: Column | str, right_digest: Column | str) -> Column:
    """Return the fraction of matching set bits in two digests, a symmetric score from 0 to 1.

    Each filter is matched to the filter in the other chain with the highest overlap, adjusted for
    chance. Identical digests score 1, and the result is null if either digest is null.
    """

    @arrow_udf("double")
    def compare_digests(left: pa.Array, right: pa.Array) -> pa.Array:
        null_mask = ~(np.asarray(left.is_valid()) & np.asarray(right.is_valid()))
        chains = _parse_filter_chains(left), _parse_filter_chains(right)
        matched_bits, total_bits = _count_matched_bits(*chains) + _count_matched_bits(
            *chains[::-1]
        )
        return pa.array(matched_bits / np.maximum(total_bits, 1), mask=null_mask)

    return compare_digests(left_digest, right_digest)


def entropy_class_counts(documents: DataFrame) -> list[int]:
    """Count the byte windows in each entropy class across all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(MAX_ENTROPY_CLASS + 1, np.int64)
        for batch in batches:
            for chunk in arrays.text_chunk_slices(batch[TEXT], _CACHE_BYTES):
                data, offsets = arrays.flatten_bytes(batch[TEXT][chunk])
                classes = entropy_classes(data)[_window_start_mask(offsets)]
                totals += np.bincount(classes, minlength=len(totals))
        yield pa.record_batch({"entropy": np.arange(len(totals)), "windows": totals})

    texts = documents.select(sanitize_text().alias(TEXT))
    partition_counts = texts.mapInArrow(count_partition, "entropy long, windows long")
    counts = dict(partition_counts.groupBy("entropy").sum("windows").collect())
    return [counts.get(entropy, 0) for entropy in range(MAX_ENTROPY_CLASS + 1)]


def entropy_classes(data: np.ndarray) -> np.ndarray:
    """Incrementally compute the entropy class of the sliding window starting at each byte.

    The running sums use integer arithmetic, so a window's class does not depend on earlier bytes.
    """
    padded = np.concatenate([data, np.zeros(WINDOW_BYTES, np.uint8)])
    matches_ahead, matches_behind = np.zeros((2, len(padded)), np.uint8)
    for lag in range(1, WINDOW_BYTES):
        matches = (padded[lag:] == padded[:-lag]).view(np.uint8)
        matches_ahead[:-lag] += matches
        matches_behind[lag:] += matches
    counts = np.arange(WINDOW_BYTES + 1)
    redundancy = counts * np.log2(np.maximum(counts, 1))
    redundancy = np.rint(
        redundancy / redundancy[-1] * (MAX_ENTROPY_CLASS << _FIXED_POINT_BITS)
    )
    increments = np.diff(redundancy).astype(np.int32)
    deltas = increments.take(matches_behind)
    deltas[WINDOW_BYTES:] -= increments.take(matches_ahead[:-WINDOW_BYTES])
    totals = np.cumsum(deltas, dtype=np.int32)[WINDOW_BYTES - 1 : -1]
    return MAX_ENTROPY_CLASS - (totals >> _FIXED_POINT_BITS)


def _rank_entropy_classes(class_counts: Sequence[int] | None) -> np.ndarray:
    """Return the rank of each entropy class, rarest first.

    Low-entropy classes (padding, horizontal rules) are uninformative and rank last.
    """
    classes = np.arange(MAX_ENTROPY_CLASS + 1)
    frequency = (
        -abs(classes - _PROSE_ENTROPY_CLASS) if class_counts is None else class_counts
    )
    return np.argsort(np.lexsort((frequency, classes <= _LOW_ENTROPY_CLASS)))


def _window_start_mask(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the byte positions that start a full window within a single text."""
    text_idx, tail_idx = arrays.ragged_index(
        np.minimum(np.diff(offsets), WINDOW_BYTES - 1)
    )
    mask = np.ones(offsets[-1], bool)
    mask[offsets[text_idx + 1] - 1 - tail_idx] = False
    return mask


def _select_feature_windows(
    data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return start offsets of windows that are the rarest in at least ``MIN_VOTES`` neighbourhoods.

    A neighbourhood spans ``WINDOW_BYTES`` positions, so it never contains windows from two texts.
    """
    is_window = _window_start_mask(offsets)
    window_ranks = np.where(is_window, ranks.take(entropy_classes(data)), len(ranks))
    rolling_min = np.concatenate(
        [
            np.full(WINDOW_BYTES - 1, np.iinfo(np.int64).max),
            window_ranks << 32 | np.arange(len(data)),
        ]
    )
    for level in range(WINDOW_BYTES.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << level)], rolling_min[1 << level :]
        )
    run_offsets = arrays.run_offsets(rolling_min)
    candidates = (
        rolling_min[run_offsets[:-1][np.diff(run_offsets) >= MIN_VOTES]] & 0xFFFFFFFF
    )
    return candidates[is_window[candidates]]


def _compute_digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    windows = _select_feature_windows(data, offsets, ranks)
    short_text_idx = np.flatnonzero(np.diff(offsets) < WINDOW_BYTES)
    text_idx = np.concatenate(
        [np.searchsorted(offsets, windows, side="right") - 1, short_text_idx]
    )
    order = np.argsort(text_idx, kind="stable")
    text_idx = text_idx[order]
    starts = np.concatenate([windows, offsets[short_text_idx]])[order]
    features = range_hashes(
        data, starts, np.minimum(starts + WINDOW_BYTES, offsets[text_idx + 1])
    )
    _, unique_idx = arrays.distinct(features + mix64(text_idx.astype(np.uint64)))
    features = features[unique_idx]

    feature_counts = np.bincount(text_idx[unique_idx], minlength=len(texts))
    text_idx, feature_idx = arrays.ragged_index(feature_counts)
    filter_offsets = arrays.sizes_to_offsets(-(-feature_counts // FEATURES_PER_FILTER))
    filter_idx = filter_offsets[text_idx] + feature_idx // FEATURES_PER_FILTER
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        features, bit_idx = np.divmod(features, FILTER_BITS)
        bits[filter_idx, bit_idx] = True
    return arrays.binary_array(np.packbits(bits), filter_offsets * _FILTER_BYTES)


def _parse_filter_chains(digests: pa.Array) -> _BloomFilterChains:
    data, offsets = arrays.flatten_bytes(digests.fill_null(bytes(_FILTER_BYTES)))
    filters = data.view(np.uint64).reshape(-1, _FILTER_BYTES // 8)
    bit_counts = np.bitwise_count(filters).sum(axis=1, dtype=float)
    return _BloomFilterChains(filters, bit_counts, offsets // _FILTER_BYTES)


def _count_matched_bits(
    left: _BloomFilterChains, right: _BloomFilterChains
) -> np.ndarray:
    """Return each ``left`` digest's bits matched by its ``right`` pair, and its total set bits."""
    digest_idx, _ = arrays.ragged_index(np.diff(left.offsets))
    pair_counts = np.diff(right.offsets)[digest_idx]
    best = np.zeros(len(left.filters))
    for chunk in arrays.chunk_slices(pair_counts, _FILTER_PAIR_BATCH_SIZE):
        left_idx, right_idx = arrays.ragged_index(pair_counts[chunk])
        left_idx += chunk.start
        right_idx += right.offsets[digest_idx[left_idx]]
        overlap = np.bitwise_count(
            left.filters[left_idx] & right.filters[right_idx]
        ).sum(axis=1)
        matched = _adjust_for_chance(
            overlap, left.bits[left_idx], right.bits[right_idx]
        )
        best[chunk] = np.maximum.reduceat(
            matched, arrays.sizes_to_offsets(pair_counts[chunk])[:-1]
        )
    return np.add.reduceat([best, left.bits], left.offsets[:-1], axis=1)


def _adjust_for_chance(
    overlap: np.ndarray, bits: np.ndarray, other_bits: np.ndarray
) -> np.ndarray:
    """Rescale the overlap so that chance-level overlap maps to 0 and full overlap is unchanged."""
    expected = bits * other_bits / FILTER_BITS
    variance = expected * (1 - bits / FILTER_BITS) * (1 - other_bits / FILTER_BITS)
    max_overlap = np.minimum(bits, other_bits)
    cutoff = np.minimum(
        expected + _RANDOM_OVERLAP_STDDEVS * np.sqrt(variance), max_overlap - 0.5
    )
    return max_overlap * np.clip((overlap - cutoff) / (max_overlap - cutoff), 0, 1)
