"""Exact verification of near-duplicate candidates, without materializing the candidate pairs."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tallycast.llm import arrays
from tallycast.llm.frames import TEXT, salted_join, stage
from tallycast.llm.shingles import (
    Shingles,
    SimilarityConfig,
    probability_jaccard,
    weighted_shingles,
)

# Each text counts as at least this many bytes of a tile, which bounds the tile's matrix sizes.
_MIN_TEXT_BYTES = 1024
_SHINGLE_BATCH_SIZE = 512
_BOUND_TOLERANCE = 1e-3
_ROUNDING_TOLERANCE = 1e-9


def verify_candidate_pairs(
    candidates: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return edges connecting each query node to all similar reference nodes in its group.

    ``candidates`` has ``group``, ``node``, the text ``size``, the connected component's ``root``,
    and ``resident``, which is true for reference nodes and false for query nodes. ``node_texts``
    has each node's text. Each group is split into tiles that pair one block of queries with one
    block of references, and a tile emits fewer edges than it has texts.
    """

    def count_blocks(side: Column) -> Column:
        size = F.sum(when(side, greatest("size", lit(_MIN_TEXT_BYTES))).otherwise(0))
        return ceil(size / config.tile_bytes)

    is_ref = col("resident")
    grids = candidates.groupBy("group").agg(
        count_blocks(~is_ref).alias("rows"),
        count_blocks(is_ref).alias("columns"),
        count("*"),
    )
    non_unit_grids = stage(
        grids.toDF("group", "rows", "columns", "count").filter("rows * columns != 1")
    )
    joined = salted_join(
        candidates, non_unit_grids, "group", "node", "left", sizes=non_unit_grids
    )

    block = pmod(xxhash64("node"), when(is_ref, col("columns")).otherwise(col("rows")))
    other_blocks = sequence(
        lit(0), when(is_ref, col("rows")).otherwise(col("columns")) - 1
    )
    tile = when(is_ref, array("other", block)).otherwise(array(block, "other"))
    tiles = (
        joined.fillna({"rows": 1, "columns": 1})
        .filter("rows * columns > 0")
        .join(node_texts, "node")
        .withColumn("other", explode(other_blocks))
        .select("group", tile.alias("tile"), "root", "resident", TEXT)
        .repartition("group", "tile")
        .groupBy("group", "tile")
        .agg(collect_list(struct("root", "resident", TEXT)).alias("entries"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for tile in batch["entries"]
                for edge in _verify_tile(tile.values, config)
            ]
            src, dst = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"one": src, "other": dst})

    return tiles.select("entries").mapInArrow(verify, "one long, other long")


def find_isolated_nodes(node_texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes with too much weight in unique shingles to match any other input node.

    This prunes, in linear time, texts that share a bucket only because of a widely quoted passage.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.text_chunk_slices(batch[TEXT]):
                shingles = weighted_shingles(batch[TEXT][chunk], config.shingle_words)
                text_idx, weights = shingles.shares()
                codes, first_idx = arrays.distinct(shingles.hashes)
                yield pa.record_batch(
                    {
                        "shingle": shingles.hashes[first_idx].view(np.int64),
                        "node": batch["node"][chunk].take(text_idx[first_idx]),
                        "share": weights[first_idx] * (np.bincount(codes) == 1),
                    }
                )

    return (
        node_texts.mapInArrow(extract_shingles, "shingle long, node long, share double")
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("share").alias("own"),
        )
        .filter(col("texts") == 1)
        .groupBy("node")
        .agg(F.sum("own").alias("own"))
        .filter(1 - col("own") < config.threshold - _BOUND_TOLERANCE)
        .select("node")
    )


def _verify_tile(
    entries: pa.StructArray, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Verify the pairs that pass the upper-bound filter, skipping those already connected."""
    shingles = weighted_shingles(entries.field(TEXT), config.shingle_words)
    is_ref = entries.field("resident").to_numpy(zero_copy_only=False)
    ref_idx = np.flatnonzero(is_ref)
    roots = entries.field("root").to_numpy().copy()
    is_candidate = (
        _similarity_upper_bounds(shingles, is_ref)
        >= config.threshold - _BOUND_TOLERANCE
    )
    for query_idx, mask in zip(np.flatnonzero(~is_ref), is_candidate, strict=True):
        candidates = ref_idx[mask]
        while len(candidates := candidates[roots[candidates] != roots[query_idx]]):
            pair = (shingles.of_texts(i, i + 1) for i in (query_idx, candidates[0]))
            if probability_jaccard(*pair) >= config.threshold - _ROUNDING_TOLERANCE:
                low, high = sorted(roots[[query_idx, candidates[0]]])
                roots[roots == high] = low
                yield low, high
            candidates = candidates[1:]


def _similarity_upper_bounds(shingles: Shingles, is_ref: np.ndarray) -> np.ndarray:
    """Return a similarity upper bound per query-reference pair, exact if no shingle repeats.

    If the shared shingles make up fractions ``x`` and ``y`` of the two texts' weights, the bound is
    ``1 / (1/x + 1/y - 1)``. Shingles of similar frequency are batched for matrix multiplication,
    using only the texts that contain them.
    """
    text_idx, weights = shingles.shares()
    codes, first_idx = arrays.distinct(shingles.hashes)
    sides = ~is_ref, is_ref
    n_pairs = np.prod(
        [
            np.bincount(codes[side[text_idx]], minlength=len(first_idx))
            for side in sides
        ],
        0,
    )
    shared = np.flatnonzero(n_pairs[codes])
    shared = shared[np.lexsort((codes[shared], n_pairs[codes[shared]]))]
    shingle_offsets = arrays.run_offsets(codes[shared])
    col_idx = arrays.ragged_index(np.diff(shingle_offsets))[0] % _SHINGLE_BATCH_SIZE
    idx_in_side = np.where(is_ref, np.cumsum(is_ref), np.cumsum(~is_ref)) - 1

    def to_dense(batch: slice, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mask = side[text_idx[shared[batch]]]
        indices, rows = np.unique(
            idx_in_side[text_idx[shared[batch][mask]]], return_inverse=True
        )
        matrix = np.zeros((len(indices), _SHINGLE_BATCH_SIZE), np.float32)
        matrix[rows, col_idx[batch][mask]] = weights[shared[batch][mask]]
        return indices, matrix

    x, y = np.zeros((2, *(side.sum() for side in sides)))
    for bounds in pairwise([*shingle_offsets[:-1:_SHINGLE_BATCH_SIZE], len(shared)]):
        (rows, queries), (columns, references) = (
            to_dense(slice(*bounds), side) for side in sides
        )
        x[rows[:, None], columns] += queries @ np.sign(references).T
        y[rows[:, None], columns] += np.sign(queries) @ references.T
    return x * y / np.maximum(x + y - x * y, _ROUNDING_TOLERANCE)
