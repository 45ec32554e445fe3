"""Weighted word shingles, their ProbMinHash signatures and exact probability Jaccard similarity.

Based on Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability)
Jaccard similarity". A shingle's weight is the number of times that it occurs in the text.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallycast.llm import arrays
from tallycast.llm.words import GOLDEN_GAMMA, Words, mix64, rolling_hashes

SIGNATURE_DTYPE = np.dtype("<u2")

_ARRIVAL_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, LSH candidate generation settings and verification tile size.

    With these defaults, a pair exactly at the threshold shares no band about once in 190,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_slots: int = 6
    tile_bytes: int = 1 << 20

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots


class Shingles(NamedTuple):
    """The distinct shingles of each text in a batch, as a ragged array. Every text has at least one."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def of_texts(self, start: int, end: int) -> "Shingles":
        shingle_slice = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - shingle_slice.start
        return Shingles(
            self.hashes[shingle_slice], self.weights[shingle_slice], offsets
        )

    def shares(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each shingle's text index and its fraction of that text's total weight."""
        text_idx, _ = arrays.ragged_index(np.diff(self.offsets))
        return text_idx, self.weights / np.bincount(text_idx, self.weights)[text_idx]


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Count shingles of ``width`` whitespace-separated words. Shorter or empty texts yield one."""
    words = Words.between_spaces(texts)
    text_idx, positions = arrays.ragged_index(words.counts)
    padded_counts = np.maximum(words.counts, width)
    padded_offsets = arrays.sizes_to_offsets(padded_counts)
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[padded_offsets[text_idx] + positions] = words.hashes()

    text_idx, positions = arrays.ragged_index(padded_counts - width + 1)
    hashes = rolling_hashes(padded_hashes, width)[padded_offsets[text_idx] + positions]
    codes, first_idx = arrays.distinct(
        hashes + text_idx.astype(np.uint64) * GOLDEN_GAMMA
    )
    offsets = np.searchsorted(text_idx[first_idx], np.arange(len(texts) + 1))
    return Shingles(hashes[first_idx], np.bincount(codes).astype(float), offsets)


def minhash_signatures(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Return one signature per text. Per-slot collision probability equals probability Jaccard."""
    estimated_arrivals = np.diff(shingles.offsets) + 2 * num_slots
    slices = arrays.chunk_slices(estimated_arrivals, _ARRIVAL_BATCH_SIZE)
    return np.concatenate(
        [_prob_minhash(shingles.of_texts(s.start, s.stop), num_slots) for s in slices]
    )


def _prob_minhash(shingles: Shingles, num_slots: int) -> np.ndarray:
    """Assign each signature slot to the shingle with the earliest arrival time.

    A shingle's arrivals follow a Poisson process with its weight as the rate and its hash as the
    seed, and each goes to a random slot. Sampling stops once its elapsed time passes the largest
    slot minimum of its text, since it can no longer update any slot. Most shingles of a long text
    need only one draw.
    """
    seeds, weights, offsets = shingles
    text_idx, _ = arrays.ragged_index(np.diff(offsets))
    min_times = np.full((len(offsets) - 1) * num_slots, np.inf)
    signatures = np.zeros(len(min_times), SIGNATURE_DTYPE)
    elapsed, num_draws = np.zeros(len(seeds)), 0
    while len(seeds):
        draw_numbers = np.arange(
            num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
        )
        num_draws += len(draw_numbers)
        random_bits = mix64(draw_numbers[:, None] * GOLDEN_GAMMA + seeds)
        interarrival_times = (
            -np.log(((random_bits >> 32).view(np.int64) + 0.5) / 2**32) / weights
        )
        arrival_times = elapsed + np.cumsum(interarrival_times, axis=0)
        slot_idx = text_idx * num_slots + (
            ((random_bits & 0xFFFFFFFF) * num_slots) >> 32
        ).view(np.int64)
        np.minimum.at(min_times, slot_idx.ravel(), arrival_times.ravel())
        draw_idx, shingle_idx = np.nonzero(arrival_times == min_times[slot_idx])
        signatures[slot_idx[draw_idx, shingle_idx]] = seeds[shingle_idx].astype(
            SIGNATURE_DTYPE
        )
        active_idx = np.flatnonzero(
            arrival_times[-1] < min_times.reshape(-1, num_slots).max(axis=1)[text_idx]
        )
        seeds, weights, text_idx, elapsed = (
            a[active_idx] for a in (seeds, weights, text_idx, arrival_times[-1])
        )
    return signatures.reshape(-1, num_slots)


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum of ``1 / sum(max(x / x[i], y / y[i]))`` over all shared shingles ``i``.

    If no shingle repeats, this equals the ordinary Jaccard similarity.
    """
    _, left_idx, right_idx = np.intersect1d(
        left.hashes, right.hashes, True, return_indices=True
    )
    x = left.weights[left_idx]
    y = right.weights[right_idx]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    # Sorted by x / y, the max is the y term up to each shingle and the x term after it.
    x_part = left.weights.sum() - np.cumsum(x)
    y_part = right.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_part / x + y_part / y)))
