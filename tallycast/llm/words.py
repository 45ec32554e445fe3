"""Word tokenization of text batches into byte ranges, and 64-bit hashing of words and n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallycast.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    ragged_index,
    find_true_runs,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def pack_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int
) -> np.ndarray:
    """Pack each range of up to eight bytes into a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[starts] & _LOW_BYTE_MASKS[sizes]


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte ranges of any size."""
    sizes = ends - starts
    hashes = mix64(pack_bytes(data, starts, np.minimum(sizes, 8)) + GOLDEN_GAMMA)
    long_idx = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_idx] - 1) // 8
    range_idx, chunk_idx = ragged_index(n_extra_chunks)
    chunk_starts = starts[long_idx][range_idx] + 8 * (chunk_idx + 1)
    chunks = pack_bytes(
        data, chunk_starts, np.minimum(ends[long_idx][range_idx] - chunk_starts, 8)
    )
    chunks = mix64(chunks + (chunk_idx + 2).astype(np.uint64) * GOLDEN_GAMMA)
    hashes[long_idx] += np.add.reduceat(chunks, sizes_to_offsets(n_extra_chunks)[:-1])
    return mix64(hashes + sizes.astype(np.uint64))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, in about log2(width) steps."""
    span = 1
    while span < width:
        step = min(span, width - span)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        span += step
    return hashes


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``offsets`` delimits the words of each text."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, without normalization."""
        data, text_offsets = flatten_bytes(texts)
        return cls._where(
            data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def of_letters(cls, texts: pa.Array) -> "Words":
        """Tokenize texts into lowercase runs of Unicode letters."""
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        is_letter = (data >= ord("a")) & (data <= ord("z"))
        non_ascii_idx = np.flatnonzero(data >= 0x80)
        char_offsets = np.append(
            np.flatnonzero(data[non_ascii_idx] >= 0xC0), len(non_ascii_idx)
        )
        characters = binary_array(data[non_ascii_idx], char_offsets).cast(pa.string())
        char_is_letter = pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)
        is_letter[non_ascii_idx] = np.repeat(char_is_letter, np.diff(char_offsets))
        return cls._where(data, text_offsets, is_letter)

    @classmethod
    def _where(
        cls, data: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
    ) -> "Words":
        starts, ends = find_true_runs(in_word, text_offsets)
        return cls(
            data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return range_hashes(self.data, self.starts, self.ends)

    def take(self, indices: np.ndarray) -> "Words":
        """Copy the words at ``indices`` into a new single-text batch."""
        sizes = self.ends[indices] - self.starts[indices]
        word_idx, byte_idx = ragged_index(sizes)
        data = self.data[self.starts[indices][word_idx] + byte_idx]
        bounds = sizes_to_offsets(sizes)
        return Words(
            data, bounds[[0, -1]], bounds[:-1], bounds[1:], np.array([0, len(indices)])
        )

    def code_points(self, text_idx: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the given texts."""
        bounds = np.stack([self.text_offsets[text_idx], byte_offsets])
        bounds -= np.searchsorted(np.flatnonzero((self.data & 0xC0) == 0x80), bounds)
        return bounds[1] - bounds[0]
