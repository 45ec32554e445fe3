"""Removes duplicate text spans from a corpus, using fixed-size blocks as anchors.

A window of ``w`` words always contains one of its document's non-overlapping blocks of
``(w + 1) // 2`` words, so only those blocks are indexed, and every n-gram of that length probes
the index. Each hit is then extended in both directions: the windows that contain it are matched
against those around the other hits, and matching windows are merged into maximal spans. Matching
by hash instead of pairwise keeps the work linear, however many documents share a passage.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, size, when
from xxhash import xxh3_128_digest

from tallycast.llm import arrays, frames
from tallycast.llm.frames import TEXT, row_key, stage, sanitize_text
from tallycast.llm.words import Words, mix64, rolling_hashes

WINDOW_WORDS = 35
SHARD_BYTES = 16 << 20

_KEY_DTYPE = np.dtype("V16")
_BYTES_PER_WORD = 8

# A message from one chunk of texts to one shard. ``places`` holds chunk-level word positions: probe
# entries if ``hashes`` is set, text start offsets if ``keys`` is set, and hits if neither is. Row
# keys are therefore sent only once, regardless of the number of shards.
_SHARD_MESSAGE_SCHEMA = (
    "shard int, chunk binary, places binary, hashes binary, keys binary"
)
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<start:long,end:long>>"


class _NgramEntries(NamedTuple):
    """A chunk's word n-grams in text order. ``routes`` selects the shard; ``hashes`` is sent to it."""

    texts: np.ndarray
    positions: np.ndarray
    routes: np.ndarray
    hashes: np.ndarray


def remove_duplicate_spans(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalization, using 64-bit hashes
    within a shard. Each shard holds the n-grams of about ``shard_bytes`` of text. All occurrences
    are removed, including those within one document and in fully duplicated rows. Whitespace after
    a removed span is removed too. Null texts and texts without duplicates are returned unchanged.

    Every row is returned, regardless of ``doc_id``, with ``n_words``, ``n_removed`` and
    ``removed_spans`` (half-open ranges of word positions) replacing any columns of those names.
    """
    stat_columns = {
        name: col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    return frames.unwrap_rows(
        _remove_spans_from_rows(documents, window, shard_bytes), **stat_columns
    )


def deduplicate_substrings(
    documents: DataFrame, window: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Like ``remove_duplicate_spans``, but add no columns and drop rows that lose all their words."""
    fully_removed = (col("cut.n_removed") > 0) & (
        col("cut.n_removed") == col("cut.n_words")
    )
    return frames.unwrap_rows(
        _remove_spans_from_rows(documents, window, shard_bytes).where(~fully_removed)
    )


def _remove_spans_from_rows(
    documents: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each ``row`` with duplicate spans removed, and its removal statistics in ``cut``."""
    if window < 1:
        raise ValueError("A window has at least one word")
    texts = documents.select(row_key().alias("key"), sanitize_text().alias(TEXT))
    window_starts = frames.stage_result(
        documents.sparkSession,
        lambda: _find_duplicate_windows(texts, window, shard_bytes),
    )

    @frames.evaluated_once
    @arrow_udf(_REMOVAL_SCHEMA)
    def remove_windows(text: pa.Array, positions: pa.Array) -> pa.Array:
        slices = arrays.text_chunk_slices(text)
        return pa.concat_arrays(
            [_remove_spans(text[rows], positions[rows], window) for rows in slices]
        )

    original_text = col("row")[TEXT]
    deduplicated_text = when(col("cut.n_removed") > 0, col("cut.text")).otherwise(
        original_text
    )
    return (
        documents.select(frames.row_struct(), row_key().alias("key"))
        .join(window_starts, "key", "left")
        .select(
            "row",
            remove_windows(sanitize_text(original_text), "positions").alias("cut"),
        )
        .withColumn("row", col("row").withField(TEXT, deduplicated_text))
    )


def _find_duplicate_windows(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return ``key`` and the start ``positions`` of duplicate windows, for texts that have any."""
    spark = texts.sparkSession
    block = (window + 1) // 2
    text_bytes = texts.agg(F.sum(octet_length(TEXT))).first()[0] or 0
    num_shards = frames.estimate_num_partitions(spark, text_bytes, shard_bytes)
    hits = stage(
        _find_matches(
            texts,
            partial(_build_probe_entries, block=block),
            block,
            np.uint32,
            num_shards,
        )
    )

    # Size the shards for the worst case, in which no two hits share a window.
    hit_count = hits.agg(F.sum(size("positions"))).first()[0] or 0
    extended_bytes = min(hit_count * (window - block + 1) * _BYTES_PER_WORD, text_bytes)
    num_shards = frames.estimate_num_partitions(spark, extended_bytes, shard_bytes)
    extend_hits = partial(_windows_around_hits, block=block, window=window)
    return _find_matches(texts.join(hits, "key"), extend_hits, 1, np.uint64, num_shards)


def _build_probe_entries(chunk: pa.RecordBatch, block: int) -> _NgramEntries:
    """Return all n-grams of ``block`` words. 32-bit hashes suffice, since extension verifies hits."""
    words = Words.between_spaces(chunk[TEXT])
    text_idx, positions = arrays.ragged_index(np.maximum(words.counts - block + 1, 0))
    hashes = rolling_hashes(words.hashes(), block)[words.offsets[text_idx] + positions]
    return _NgramEntries(text_idx, positions, hashes, hashes.astype(np.uint32))


def _windows_around_hits(
    chunk: pa.RecordBatch, block: int, window: int
) -> _NgramEntries:
    """Return every window that contains a hit."""
    words = Words.between_spaces(chunk[TEXT])
    hits = _to_word_indices(words, chunk["positions"])
    near_hit = arrays.ranges_to_mask(
        np.maximum(hits - (window - block), 0), hits + 1, len(words.starts)
    )
    text_idx, positions = arrays.ragged_index(words.counts)
    starts = np.flatnonzero(near_hit & (positions + window <= words.counts[text_idx]))
    word_hashes = words.hashes()
    routing_hashes = rolling_hashes(word_hashes, window)[starts]
    hashes = rolling_hashes(mix64(word_hashes), window)[starts]
    return _NgramEntries(text_idx[starts], positions[starts], routing_hashes, hashes)


def _to_word_indices(words: Words, positions: pa.Array) -> np.ndarray:
    """Convert per-text word positions to indices into the chunk's words."""
    flat_positions, offsets = arrays.flat_values(positions)
    return flat_positions + np.repeat(words.offsets[:-1], np.diff(offsets))


def _find_matches(
    texts: DataFrame,
    build_entries: Callable[[pa.RecordBatch], _NgramEntries],
    stride: int,
    hash_dtype: type,
    num_shards: int,
) -> DataFrame:
    """Index the entries at every ``stride``-th position, probe with all entries, and return the hits.

    Sorting ensures that a retried task builds the same chunks. A fully duplicated row matches at
    all its indexed entries in every chunk, so it is safe to keep any one of its position lists.
    """

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in arrays.text_chunk_slices(batch[TEXT])
        )
        for chunk_number, chunk in enumerate(
            chunks, TaskContext.get().partitionId() << 32
        ):
            keys, _ = _unpack(chunk["key"], _KEY_DTYPE)
            yield from _partition_entries(
                chunk_number, keys, build_entries(chunk), stride, num_shards
            )

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_batches = []
        for batch in batches:
            yield batch.filter(batch["hashes"].is_null())
            probe_batches.append(batch.filter(batch["hashes"].is_valid()))
        if probe_batches:
            messages = pa.concat_batches(probe_batches)
            probe_batches.clear()
            yield _probe_shard(messages, stride, hash_dtype, num_shards)

    return (
        texts.sortWithinPartitions("key")
        .mapInArrow(emit_messages, _SHARD_MESSAGE_SCHEMA)
        .repartitionById(num_shards, "shard")
        .mapInArrow(probe_partition, _SHARD_MESSAGE_SCHEMA)
        .repartitionById(num_shards, "shard")
        .mapInArrow(_hits_by_text, "key binary, positions array<int>")
        .dropDuplicates(["key"])
    )


def _partition_entries(
    chunk_number: int,
    keys: np.ndarray,
    entries: _NgramEntries,
    stride: int,
    num_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Partition a chunk's entries by shard, sending each distinct n-gram once.

    An n-gram that repeats within the chunk is already a hit. Only one occurrence, an indexed one if
    possible, is sent for matching against other chunks, so frequent passages do not skew a shard.
    Each text starts at a multiple of ``stride``, so position alone tells whether an entry is indexed.
    """
    chunk_id = np.frombuffer(xxh3_128_digest(keys.tobytes(), chunk_number), _KEY_DTYPE)
    owner_shard = _shard_for_chunks(chunk_id, num_shards)
    entry_offsets = arrays.run_offsets(entries.texts)
    last_idx = entry_offsets[1:] - 1
    text_starts = arrays.sizes_to_offsets(
        (entries.positions[last_idx] // stride + 1) * stride
    )[:-1]
    yield _pack_messages(
        owner_shard,
        chunk_id,
        text_starts,
        np.array([0, len(last_idx)]),
        keys=keys[entries.texts[last_idx]],
    )

    positions = np.repeat(text_starts, np.diff(entry_offsets)) + entries.positions
    codes, send_idx = arrays.distinct(entries.routes)
    local_hits = positions[np.bincount(codes)[codes] > 1]
    yield _pack_messages(
        owner_shard, chunk_id, local_hits, np.array([0, len(local_hits)])
    )

    anchor_idx = np.flatnonzero(positions % stride == 0)
    send_idx[codes[anchor_idx]] = anchor_idx
    shard_ids = ((entries.routes[send_idx] >> 32) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    send_idx = send_idx[order]
    shard_offsets = arrays.run_offsets(shard_ids[order])
    targets = shard_ids[order[shard_offsets[:-1]]]
    yield _pack_messages(
        targets,
        chunk_id.repeat(len(targets)),
        positions[send_idx],
        shard_offsets,
        entries.hashes[send_idx],
    )


def _shard_for_chunks(chunk_ids: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each chunk's owner shard, where its hits are joined to its row keys."""
    return chunk_ids.view(np.uint64)[::2] % num_shards


def _pack_messages(
    shard_ids: np.ndarray,
    chunk_ids: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
    hashes: np.ndarray | None = None,
    keys: np.ndarray | None = None,
) -> pa.RecordBatch:
    def pack_column(values: np.ndarray | None) -> pa.Array:
        if values is None:
            return pa.nulls(len(shard_ids), pa.binary())
        return arrays.binary_array(values, offsets)

    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "chunk": _key_array(chunk_ids),
            "places": pack_column(positions.astype(np.int32)),
            "hashes": pack_column(hashes),
            "keys": pack_column(keys),
        }
    )


def _key_array(keys: np.ndarray) -> pa.Array:
    return arrays.binary_array(keys, np.arange(len(keys) + 1))


def _unpack(column: pa.Array, dtype: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into the values and offsets of a ragged array."""
    data, offsets = arrays.flatten_bytes(column)
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _probe_shard(
    messages: pa.RecordBatch, stride: int, hash_dtype: type, num_shards: int
) -> pa.RecordBatch:
    """Find entries that share an indexed hash with another, and route them to their owner shards."""
    hashes, offsets = _unpack(messages["hashes"], hash_dtype)
    positions, _ = _unpack(messages["places"], np.int32)
    slots = pd.Index(hashes[positions % stride == 0]).unique().get_indexer(hashes)
    matched_idx = np.flatnonzero(slots >= 0)
    hits = matched_idx[np.bincount(slots[matched_idx])[slots[matched_idx]] > 1]
    message_idx = np.searchsorted(offsets, hits, side="right") - 1
    hit_offsets = arrays.run_offsets(message_idx)
    chunk_ids = _unpack(messages["chunk"], _KEY_DTYPE)[0][message_idx[hit_offsets[:-1]]]
    return _pack_messages(
        _shard_for_chunks(chunk_ids, num_shards),
        chunk_ids,
        positions[hits],
        hit_offsets,
    )


def _hits_by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map chunk-level hit positions back to row keys and per-text word positions."""
    if not (messages := list(batches)):
        return
    messages = pa.concat_batches(messages)
    chunk_idx = (
        messages["chunk"].dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    chunk_positions, offsets = _unpack(messages["places"], np.int32)
    chunk_positions = np.repeat(chunk_idx << 32, np.diff(offsets)) | chunk_positions
    is_text_start = np.repeat(np.asarray(messages["keys"].is_valid()), np.diff(offsets))
    order = np.argsort(chunk_positions[is_text_start])
    text_starts = chunk_positions[is_text_start][order]
    keys = _unpack(messages["keys"].drop_null(), _KEY_DTYPE)[0][order]

    hits = np.sort(chunk_positions[~is_text_start])
    hits = hits[arrays.run_offsets(hits)[:-1]]
    hit_offsets = np.append(np.searchsorted(hits, text_starts), len(hits))
    positions = (hits - np.repeat(text_starts, np.diff(hit_offsets))).astype(np.int32)
    columns = {
        "key": _key_array(keys),
        "positions": arrays.list_array(positions, hit_offsets),
    }
    yield pa.record_batch(columns).filter(np.diff(hit_offsets) > 0)


def _remove_spans(texts: pa.Array, window_starts: pa.Array, window: int) -> pa.Array:
    """Merge each text's duplicate windows into maximal spans and remove them."""
    words = Words.between_spaces(texts)
    starts = _to_word_indices(words, window_starts)
    is_removed = arrays.ranges_to_mask(starts, starts + window, len(words.starts))
    span_starts, span_ends = arrays.find_true_runs(is_removed, words.offsets)
    span_offsets = np.searchsorted(span_starts, words.offsets)
    text_idx, _ = arrays.ragged_index(np.diff(span_offsets))

    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_starts = words.starts[span_starts]
    byte_ends = np.minimum(next_word_starts, words.text_offsets[text_idx + 1])
    output_bytes = words.data[
        ~arrays.ranges_to_mask(byte_starts, byte_ends, len(words.data))
    ]
    output_offsets = (
        words.text_offsets
        - arrays.sizes_to_offsets(byte_ends - byte_starts)[span_offsets]
    )
    spans = arrays.struct_array(
        start=span_starts - words.offsets[text_idx],
        end=span_ends - words.offsets[text_idx],
    )
    return arrays.struct_array(
        text=arrays.binary_array(output_bytes, output_offsets).cast(pa.string()),
        n_words=words.counts,
        n_removed=np.diff(
            arrays.sizes_to_offsets(span_ends - span_starts)[span_offsets]
        ),
        removed_spans=arrays.list_array(spans, span_offsets),
    )
