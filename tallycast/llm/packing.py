"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Based on Gupta and Ho, with Fleszar and Hindi's rule of seeding each bin with the longest remaining
chunk. Chunks of equal length are interchangeable, so one plan is computed for the whole corpus from
the length histogram, whose size depends only on the capacity. Spark then ranks the chunks within
each length and joins them to their planned placements.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallycast.llm import arrays
from tallycast.llm.frames import (
    DOC_ID,
    TEXT,
    stage,
    sanitize_text,
    unwrap_rows,
    row_struct,
)
from tallycast.llm.vocabulary import Vocabulary
from tallycast.operators.ordering import running_totals
from tallycast.runtime import small_frame

MAX_SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2

_CHUNK_SCHEMA = "piece int, start long, length long, ids_crc32 long, ids array<int>"

# Placement of the chunks of one length with index in [``first``, ``end``): consecutive sequences
# from ``first_sequence`` hold ``each`` chunks per sequence, starting at ``first_offset``.
_PLACEMENT_SCHEMA = "length long, first long, end long, each long, first_sequence long, first_offset long"


def tokenize_and_chunk(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_token_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split into chunks of up to ``capacity``.

    Only a document's first chunk can be partial. Returns ``doc_id``, ``piece`` (zero-based chunk
    index), ``start`` (token offset in the document), ``length``, ``ids``, and ``ids_crc32`` over
    the ids as little-endian 32-bit integers. A null or empty text yields one chunk containing only
    ``eos_token_id``. Rows with null or duplicate ids are included; other columns are ignored.
    """
    get_vocabulary = vocabulary.broadcast(documents.sparkSession)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in arrays.text_chunk_slices(batch[TEXT], 4 * arrays.CHUNK_BYTES):
                ids, offsets = get_vocabulary().encode_texts(batch[TEXT][rows])
                ids = np.insert(ids, offsets[1:], eos_token_id).astype(
                    "<i4", copy=False
                )
                yield _build_chunk_batch(
                    batch[DOC_ID][rows], ids, np.diff(offsets) + 1, capacity
                )

    texts = documents.select(DOC_ID, sanitize_text().alias(TEXT))
    return texts.mapInArrow(
        tokenize_batches,
        StructType([texts.schema[0], *StructType.fromDDL(_CHUNK_SCHEMA)]),
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_index, chunk_index = arrays.ragged_index(-(-doc_lengths // capacity))
    ends = (doc_lengths[doc_index] - 1) % capacity + 1 + chunk_index * capacity
    lengths = np.minimum(ends, capacity)
    offsets = arrays.sizes_to_offsets(lengths)
    return pa.record_batch(
        {
            DOC_ID: doc_ids.take(doc_index),
            "piece": chunk_index.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids_crc32": pa.array(
                map(zlib.crc32, np.split(ids, offsets[1:-1])), pa.int64()
            ),
            "ids": arrays.list_array(ids, offsets),
        }
    )


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Bin-pack rows with ``doc_id``, ``piece`` and ``length``, aiming for the fewest sequences.

    Preserves all rows and columns, and adds or replaces ``sequence_id`` (consecutive from 0) and
    ``offset`` (contiguous from 0 in each sequence). Chunks of equal length are assigned in
    ``doc_id``, ``piece`` order. Raises ``ValueError`` if a length is null, below 1 or above
    ``capacity``.
    """
    rows = stage(
        chunks.select(row_struct(), monotonically_increasing_id().alias("key"))
    )
    chunk_lengths = rows.select(
        "key", f"row.{DOC_ID}", "row.piece", "row.length", lit(1).alias("pieces")
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(chunk_lengths.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    placements = small_frame(
        chunks.sparkSession,
        _iter_placements(plan_bins(histogram, capacity)),
        _PLACEMENT_SCHEMA,
    )

    chunk_index = col("pieces_so_far") - 1
    relative_index = chunk_index - col("first")
    per_sequence = col("each")
    assignments = (
        running_totals(chunk_lengths, ["length"], [DOC_ID, "piece", "key"], ["pieces"])
        .join(broadcast(placements), "length")
        .filter((relative_index >= 0) & (chunk_index < col("end")))
        .select(
            "key",
            (
                col("first_sequence")
                + call_function("div", relative_index, per_sequence)
            ).alias("sequence_id"),
            (col("first_offset") + relative_index % per_sequence * col("length")).alias(
                "offset"
            ),
        )
    )
    packed = rows.join(assignments, "key")
    return unwrap_rows(packed, sequence_id=col("sequence_id"), offset=col("offset"))


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the concatenated ``ids``, chunk ``doc_ids`` and ``offsets`` per ``sequence_id``."""
    chunks = sort_array(collect_list(struct("offset", DOC_ID, "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(chunks["ids"]).alias("ids"),
        chunks[DOC_ID].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each minimum-slack pattern of chunk lengths and the number of bins that use it.

    A pattern is repeated until too few chunks of one of its lengths remain. That leaves fewer
    chunks of that length than fit in one bin, and at most half as many the next time, so there are
    fewer than ``3 * capacity`` patterns regardless of corpus size.
    """
    remaining = Counter(dict(sorted(histogram.items(), reverse=True)))
    while remaining := +remaining:
        longest = next(iter(remaining))
        remaining[longest] -= 1
        pattern = Counter([longest, *solve_subset_sum(remaining, capacity - longest)])
        remaining[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        remaining.subtract(
            {length: count * num_bins for length, count in pattern.items()}
        )
        yield pattern, num_bins


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> list[int]:
    """Return the lengths with the largest sum up to ``max_sum``, preferring earlier entries.

    Bit ``s`` of the ``reachable`` bitset is set if a subset of the chunks seen so far sums to ``s``.
    """
    reachable = 1
    mask = (2 << max_sum) - 1
    history = []
    for length, count in length_counts.items():
        for _ in range(min(count, max_sum // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & mask
        if reachable >> max_sum:
            break
    selected, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected.append(length)
            total -= length
    return selected[::-1]


def _iter_placements(plan: Iterator[tuple[Counter, int]]) -> Iterator[tuple]:
    assigned, sequence_id = Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, count in pattern.items():
            yield length, assigned[length], assigned[
                length
            ] + count * num_bins, count, sequence_id, offset
            assigned[length] += count * num_bins
            offset += count * length
        sequence_id += num_bins
