"""Byte-pair encoding using a lookup table of distinct words, and join-based decoding.

Spark splits the texts into words, encodes each distinct word once, and joins the token ids back to
the word positions. Word frequencies are heavily skewed, so the join has two parts: a bounded
number of frequent words are broadcast, and only occurrences of the remaining words are shuffled.
"""

import ctypes
import hashlib
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    length,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from tallycast.llm import arrays, frames
from tallycast.llm.frames import DOC_ID, TEXT, row_key, stage, sanitize_text
from tallycast.llm.vocabulary import Vocabulary
from tallycast.llm.words import range_hashes

MAX_BROADCAST_WORDS = 1_000_000

_MAX_BROADCAST_WORD_BYTES = 32
_IDS_PER_BLOCK = 1 << 20
_SPLIT_BYTES = arrays.CHUNK_BYTES // 2
_COUNT_BYTES = 4 * arrays.CHUNK_BYTES
_BLOCK_SCHEMA = "block binary, slot long, id long"

_ArrowMapFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


class _FrequentWords(NamedTuple):
    """The broadcast part of the word table, sorted by word hash."""

    hashes: pa.Array
    words: pa.Array
    ids: pa.Array

    def rows_of(self, words: pa.DictionaryArray) -> np.ndarray:
        """Return each word's row index in this table, or -1 if not found."""
        indices = np.searchsorted(
            self.hashes.to_numpy(), _hash_words(words.dictionary)
        ).astype(np.int32)
        candidates = self.words.take(pa.array(indices, mask=indices == len(self.words)))
        found = pc.equal(candidates, words.dictionary).fill_null(False)
        return np.where(found, indices, -1)[words.indices.to_numpy()]


def build_word_table(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``word`` in the corpus as bytes, with its ``count`` and token ``ids``."""
    get_vocabulary = vocabulary.broadcast(docs.sparkSession)
    splitter = vocabulary.splitter()

    def iter_partial_counts(texts: pa.Array) -> Iterator[pa.RecordBatch]:
        for row_slice in arrays.text_chunk_slices(texts, _SPLIT_BYTES):
            words, _ = splitter.split(texts[row_slice])
            counts = np.bincount(words.indices.to_numpy())
            yield pa.record_batch({"word": words.dictionary, "count": counts})

    @_with_memory_release
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.text_chunk_slices(batch[TEXT], _COUNT_BYTES):
                partial_counts = pa.concat_batches(
                    list(iter_partial_counts(batch[TEXT][row_slice]))
                )
                words = partial_counts["word"].dictionary_encode()
                counts = np.bincount(
                    words.indices.to_numpy(), partial_counts["count"].to_numpy()
                )
                yield pa.record_batch(
                    {"word": words.dictionary, "count": counts.astype(np.int64)}
                )

    # A scalar UDF would start a second set of Python workers, which would stay in memory.
    @_with_memory_release
    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "ids", get_vocabulary().encode_words(batch["word"])
            )

    return (
        docs.select(sanitize_text().alias(TEXT))
        .mapInArrow(count_words, "word binary, count long")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(encode_words, "word binary, count long, ids array<int>")
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Tokenize each row's full ``text``, returning ``doc_id``, token ``ids`` and ``n_tokens``.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers. Special tokens are not added,
    but are recognized if they appear in the text. Null and empty texts produce no ids. All rows are
    returned, including those with a null or duplicate ``doc_id``; other columns are ignored.
    ``max_broadcast_words`` affects only the query plan, not the result.
    """
    prepared_df, assemble = _prepare_encoding(docs, vocabulary, max_broadcast_words)
    token_fields = StructType.fromDDL(
        "ids array<int>, n_tokens long, ids_sha256 string"
    )
    return prepared_df.mapInArrow(
        assemble, StructType([prepared_df.schema[DOC_ID], *token_fields])
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ``ids`` column, and any existing ``text`` column, with the decoded ``text``.

    The distinct ids in each block of rows are broadcast-joined to the vocabulary to avoid a
    shuffle. Null and unknown ids are skipped, null lists are treated as empty, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """
    passthrough = struct("*").withField(TEXT, lit(True)).dropFields("ids")
    wrapped_df = encoded_df.select(passthrough.alias("row"), "ids")
    blocks_df = wrapped_df.mapInArrow(_deduplicate_block_ids, _BLOCK_SCHEMA)
    return _decode_blocks(blocks_df, wrapped_df.schema["row"].dataType, vocabulary)


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Fuse ``encode`` and ``decode``, using one fewer Python worker per task than chaining them."""
    prepared_df, assemble = _prepare_encoding(docs, vocabulary, MAX_BROADCAST_WORDS)

    def encode_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deduplicate_block_ids(
            pa.record_batch(
                {
                    "row": batch.drop_columns("ids").to_struct_array(),
                    "ids": batch["ids"],
                }
            )
            for batch in assemble(batches)
        )

    row_schema = (
        StructType([prepared_df.schema[DOC_ID]])
        .add("n_tokens", "long")
        .add("ids_sha256", "string")
    )
    return _decode_blocks(
        prepared_df.mapInArrow(encode_to_blocks, _BLOCK_SCHEMA), row_schema, vocabulary
    )


def _prepare_encoding(
    docs: DataFrame, vocabulary: Vocabulary, limit: int
) -> tuple[DataFrame, Callable]:
    """Encode each text as indices into the frequent-word table, joined with its rare words' ids.

    Return that DataFrame and the function that assembles its batches into the output of ``encode``.
    """
    spark, splitter = docs.sparkSession, vocabulary.splitter()
    texts_df = docs.select(DOC_ID, row_key().alias("key"), sanitize_text().alias(TEXT))
    get_frequent_words = None

    def split_and_look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in arrays.text_chunk_slices(batch[TEXT], _SPLIT_BYTES):
                words, offsets = splitter.split(batch[TEXT][row_slice])
                yield batch[row_slice], words, get_frequent_words().rows_of(
                    words
                ), offsets

    @_with_memory_release
    def extract_rare_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, words, indices, offsets in split_and_look_up(batches):
            rare_indices = np.flatnonzero(indices < 0)
            doc_indices = np.searchsorted(offsets, rare_indices, side="right") - 1
            locations = {
                "key": chunk["key"].take(doc_indices),
                "position": rare_indices - offsets[doc_indices],
            }
            yield pa.record_batch(
                locations | {"word": words.take(rare_indices).dictionary_decode()}
            )

    def join_rare_words() -> DataFrame:
        nonlocal get_frequent_words
        words_df = stage(build_word_table(docs, vocabulary))
        get_frequent_words = _broadcast_frequent_words(words_df, limit)
        rare_words_df = texts_df.mapInArrow(
            extract_rare_words, "key binary, position long, word binary"
        )
        joined_df = stage(
            rare_words_df.join(words_df, "word").select("key", "position", "ids")
        )
        sorted_by_position = sort_array(collect_set(struct("position", "ids")))
        return joined_df.groupBy("key").agg(sorted_by_position["ids"].alias("rare_ids"))

    @_with_memory_release
    def compress_word_indices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        for chunk, _, indices, offsets in split_and_look_up(batches):
            compressed = [
                codec.compress(part, asbytes=True)
                for part in np.split(indices, offsets[1:-1])
            ]
            sizes = np.diff(offsets) * indices.itemsize
            yield pa.record_batch(
                [chunk[DOC_ID], chunk["key"], compressed, sizes], names=schema.names
            )

    @_with_memory_release
    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd")
        frequent_ids = get_frequent_words().ids
        for batch in batches:
            for row_slice in arrays.chunk_slices(
                batch["size"].to_numpy(), arrays.CHUNK_BYTES // 2
            ):
                chunk = batch[row_slice]
                sizes = batch["size"][row_slice].to_numpy()
                decompressed = map(codec.decompress, chunk["draft"].to_pylist(), sizes)
                indices = np.frombuffer(b"".join(decompressed), np.int32)
                rare_ids = chunk["rare_ids"].flatten().cast(frequent_ids.type)
                id_lists = pa.concat_arrays(
                    [rare_ids, frequent_ids.take(indices[indices >= 0])]
                )
                order = np.where(
                    indices < 0,
                    np.cumsum(indices < 0),
                    len(rare_ids) + np.cumsum(indices >= 0),
                )
                ids, word_offsets = arrays.flat_values(id_lists.take(order - 1))
                doc_offsets = word_offsets[
                    arrays.sizes_to_offsets(sizes // indices.itemsize)
                ]
                yield _build_encoded_batch(chunk[DOC_ID], ids, doc_offsets)

    with frames.limit_arrow_batch_bytes(spark, _COUNT_BYTES):
        rare_ids_df = frames.stage_result(spark, join_rare_words)
    schema = (
        StructType(texts_df.schema.fields[:2])
        .add("draft", "binary")
        .add("size", "long")
    )
    return (
        texts_df.mapInArrow(compress_word_indices, schema).join(
            rare_ids_df, "key", "left"
        ),
        assemble,
    )


def _with_memory_release(task: _ArrowMapFunc) -> _ArrowMapFunc:
    """Wrap a task to release unused memory to the OS before each batch and on completion.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """

    def release_before_each(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _release_memory()
            yield batch

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(release_before_each(batches))
        _release_memory()

    return wrapper


def _release_memory() -> None:
    """Trim Arrow's memory pool and the C heap, which retains what NumPy and the tokenizer free."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))


def _hash_words(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(words)
    return range_hashes(data, offsets[:-1], offsets[1:]).astype(np.uint32)


def _broadcast_frequent_words(
    table: DataFrame, limit: int
) -> Callable[[], _FrequentWords]:
    """Broadcast short words above the lowest count threshold that keeps at most ``limit`` words."""
    short_words_df = table.filter(length("word") <= _MAX_BROADCAST_WORD_BYTES)
    histogram_df = (
        short_words_df.groupBy(col("count").alias("level"))
        .count()
        .orderBy(desc("level"))
    )
    total_words = 0
    for frequency, words in histogram_df.limit(limit + 1).collect():
        total_words += words
        if total_words > limit:
            short_words_df = short_words_df.filter(col("count") > frequency)
            break
    words, ids = (
        column.combine_chunks()
        for column in short_words_df.select("word", "ids").toArrow()
    )
    hash_chunks = (
        _hash_words(words[row_slice]) for row_slice in arrays.text_chunk_slices(words)
    )
    hashes = np.concatenate([np.zeros(0, np.uint32), *hash_chunks])
    sink = pa.BufferOutputStream()
    lookup_table = pa.table([hashes, words, ids], names=_FrequentWords._fields).sort_by(
        "hashes"
    )
    pq.write_table(lookup_table, sink, compression="zstd")
    broadcast = table.sparkSession.sparkContext.broadcast({"packed": sink.getvalue()})

    def get_frequent_words() -> _FrequentWords:
        """Deserialize the table once per worker, since broadcast values persist across tasks."""
        if "packed" in broadcast.value:
            arrow_table = pq.ParquetFile(broadcast.value.pop("packed")).read(
                use_threads=False
            )
            broadcast.value["columns"] = [
                column.combine_chunks() for column in arrow_table
            ]
        return _FrequentWords(*broadcast.value["columns"])

    return get_frequent_words


def _build_encoded_batch(
    doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray
) -> pa.RecordBatch:
    little_endian_ids = ids.astype("<i4", copy=False)
    hashes = [
        hashlib.sha256(little_endian_ids[start:end]).hexdigest()
        for start, end in pairwise(offsets)
    ]
    id_lists = arrays.list_array(ids, offsets)
    sizes = np.diff(offsets)
    return pa.record_batch(
        {DOC_ID: doc_ids, "ids": id_lists, "n_tokens": sizes, "ids_sha256": hashes}
    )


def _decode_blocks(
    blocks_df: DataFrame, row: StructType, vocabulary: Vocabulary
) -> DataFrame:
    vocab_table = pa.table(
        {"id": np.arange(len(vocabulary.pieces)), "piece": vocabulary.pieces}
    )
    joined_df = blocks_df.join(
        F.broadcast(blocks_df.sparkSession.createDataFrame(vocab_table)), "id", "left"
    )
    schema = StructType().add("row", row).add(TEXT, "string")
    decoded_df = joined_df.mapInArrow(_with_memory_release(_decode_batches), schema)
    return frames.unwrap_rows(decoded_df, text=col(TEXT))


def _deduplicate_block_ids(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct id in each block, then a row with the dictionary-encoded block."""
    for batch in batches:
        for row_slice in arrays.chunk_slices(
            np.diff(arrays.flatten_values(batch["ids"])), _IDS_PER_BLOCK
        ):
            id_lists = batch["ids"][row_slice]
            ids = id_lists.flatten().fill_null(-1).dictionary_encode()
            slots = arrays.list_array(ids.indices, arrays.flatten_values(id_lists))
            block = pa.record_batch({"row": batch["row"][row_slice], "slots": slots})
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, block.schema) as writer:
                writer.write(block)
            yield pa.record_batch(
                {
                    "block": [None] * len(ids.dictionary)
                    + [sink.getvalue().to_pybytes()],
                    "slot": np.arange(len(ids.dictionary) + 1),
                    "id": np.append(ids.dictionary.to_numpy(), np.int64(-1)),
                }
            )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode blocks to text, verifying that the broadcast join preserved stream-side row order."""
    pieces = []
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("slot", "piece", "block"))
        for slot, piece, serialized_block in zip(*columns, strict=True):
            if slot != len(pieces):
                raise RuntimeError("A broadcast join changed the order of its rows")
            pieces.append(piece or b"")
            if serialized_block:
                block = pa.ipc.open_stream(serialized_block).read_next_batch()
                slots, offsets = arrays.flat_values(block["slots"])
                data, piece_offsets = arrays.flatten_bytes(pa.array(pieces).take(slots))
                raw_texts = arrays.binary_array(
                    data, piece_offsets[offsets]
                ).to_pylist()
                texts = [text.decode(errors="replace") for text in raw_texts]
                yield pa.record_batch({"row": block["row"], TEXT: texts})
                pieces = []
