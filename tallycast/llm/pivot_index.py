"""Exact top-k maximum inner product search over a pivot-distance index.

Based on Jagadish et al., "iDistance". Vectors are keyed by their nearest pivot and their distance
to it, sorted, and stored in segments, each covering a distance range around a pivot. By the
triangle inequality, a vector is no closer to a query than the difference between their distances to
the pivot, so segments beyond a query's current k-th neighbour are pruned without scoring.

Inner product is not a distance metric, so each vector is augmented with one component that lifts it
onto a common sphere, where a larger inner product with a query means a shorter distance. Distances
are used only for pruning; scores are computed exactly on the integer vectors.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    count,
    desc,
    floor,
    forall,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from tallycast.llm import arrays
from tallycast.llm.frames import salted_join, stage, estimate_num_partitions

QUERIES_PER_BLOCK = 1024

_RING_ROWS = 256
_ROWS_PER_TASK = 1 << 17
_KMEANS_ITERATIONS = 8
_TOLERANCE = 1e-6
_LOWEST = np.iinfo(np.int64).min
_HIGHEST = np.iinfo(np.int64).max

_SEGMENT_SCHEMA = (
    "pivot int, low double, high double, ids array<long>, vectors array<long>, "
    "distances array<double>"
)
_QUERY_BLOCK_SCHEMA = (
    "ids array<long>, vectors array<long>, floors array<long>, "
    "reach array<struct<near:double,far:double>>"
)


@dataclass(frozen=True)
class IndexGeometry:
    """The geometry of an index: its maximum vector norm, and its pivots in the augmented space."""

    radius: float
    pivots: np.ndarray

    @property
    def dimensions(self) -> int:
        return self.pivots.shape[1] - 1

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        extra_component = np.sqrt(
            np.maximum(self.radius**2 - _squared_norms(vectors), 0)
        )
        return np.column_stack([vectors, extra_component])

    def aim(self, queries: np.ndarray) -> np.ndarray:
        """Scale queries to the sphere's radius and append a zero component.

        Rankings are preserved, and zero vectors remain zero.
        """
        return np.column_stack(
            [queries * self._stretch(queries)[:, None], np.zeros(len(queries))]
        )

    def reach(self, queries: np.ndarray, score_bounds: np.ndarray) -> np.ndarray:
        """Return each projected query's search radius, beyond which scores are below its bound."""
        scale = self._stretch(queries)
        squared_radii = self.radius**2 * (1 + (scale > 0)) - 2 * scale * score_bounds
        search_radii = np.sqrt(np.maximum(squared_radii, 0)) + _TOLERANCE * self.radius
        return np.where(score_bounds == _LOWEST, np.inf, search_radii)

    def _stretch(self, queries: np.ndarray) -> np.ndarray:
        norms = np.sqrt(_squared_norms(queries))
        return np.divide(self.radius, norms, out=np.zeros_like(norms), where=norms > 0)


@dataclass(frozen=True)
class PivotIndex:
    sphere: IndexGeometry
    segments: DataFrame

    @property
    def directory(self) -> DataFrame:
        """Metadata for each ``segment``: its ``pivot`` and distance range, ``low`` to ``high``."""
        return self.segments.select("segment", "pivot", "low", "high")


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null for a null or non-finite vector."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def build_index(
    vectors: DataFrame,
    pivots: int = 64,
    sample_size: int = 10_000,
    segment_rows: int = 4096,
) -> PivotIndex:
    """Build a pivot index from rows of ``vec_id`` and integer ``vector``.

    Pivots are k-means centroids of at most ``sample_size`` vectors; they affect speed, never
    results. Rows with a null id, vector or component are dropped. Ids are deduplicated, keeping
    the minimum vector. Shorter vectors are zero-padded; other columns are ignored.
    """
    valid_df = stage(_clean_vectors(vectors))
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    num_rows, dimensions, radius = valid_df.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    sphere = IndexGeometry(radius or 0.0, np.zeros((1, (dimensions or 1) + 1)))
    if num_rows:
        sample_table = (
            valid_df.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
        )
        sample = sphere.lift(
            _to_matrix(sample_table["vector"].combine_chunks(), sphere.dimensions)
        )
        sphere = IndexGeometry(sphere.radius, _fit_kmeans(sample, pivots))
    segments = _pack_segments(valid_df, num_rows, sphere, sphere.lift, segment_rows)
    return PivotIndex(sphere, _stage_with_ids(segments, "segment"))


def search(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same schema and cleaning as the indexed rows. The vector with the query's
    own id is excluded, and all others are returned if there are fewer than ``k``. Ties go to the
    smaller ``vec_id``. Scores are clamped to the int64 range.
    """
    blocks, probes = plan_search(index, queries, k)
    query_blocks = blocks.select(
        "block", F.struct("ids", "vectors", "floors").alias("queries")
    )
    matches = _join_segments(
        salted_join(probes, query_blocks, "block", "segment"), probes, index
    ).mapInArrow(
        partial(_search_batches, index.sphere, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def plan_search(
    index: PivotIndex, queries: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return the query blocks and the (``block``, ``segment``) pairs that cannot be pruned."""
    if k < 1:
        raise ValueError("k must be at least 1")
    bounded_queries = stage(
        _initial_score_bounds(index, stage(_clean_vectors(queries)), k)
    )
    blocks = _stage_with_ids(_blocks(index.sphere, bounded_queries), "block")
    search_ranges = blocks.select("block", posexplode("reach").alias("pivot", "reach"))
    overlap = (col("low") <= col("reach.far")) & (col("high") >= col("reach.near"))
    probes = search_ranges.join(index.directory, "pivot").filter(overlap)
    return blocks, stage(probes.select("block", "segment"))


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.filter(
            col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("vector").cast("array<long>").alias("vector"))
    )


def _stage_with_ids(df: DataFrame, id_col: str) -> DataFrame:
    return stage(df.withColumn(id_col, monotonically_increasing_id()))


def _pack_segments(
    df: DataFrame,
    num_rows: int,
    sphere: IndexGeometry,
    project: Callable,
    max_rows: int,
) -> DataFrame:
    """Sort rows by nearest pivot and distance, and pack them into segments of up to ``max_rows``.

    The sort key includes the id, so a skewed pivot or a frequent vector is spread across tasks.
    """

    @arrow_udf("pivot int, distance double")
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(
            project(_to_matrix(vectors, sphere.dimensions)), sphere.pivots
        )
        nearest = distances.argmin(axis=1).astype(np.int32)
        return arrays.struct_array(pivot=nearest, distance=distances.min(axis=1))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pivot = batch["pivot"].to_numpy()
            distance = batch["distance"].to_numpy()
            _, index_in_pivot = arrays.ragged_index(np.diff(arrays.run_offsets(pivot)))
            offsets = arrays.run_offsets(pivot, index_in_pivot // max_rows)
            vectors = _to_matrix(batch["vector"], sphere.dimensions).ravel()
            yield pa.record_batch(
                {
                    "pivot": pivot[offsets[:-1]],
                    "low": distance[offsets[:-1]],
                    "high": distance[offsets[1:] - 1],
                    "ids": arrays.list_array(batch["vec_id"], offsets),
                    "vectors": arrays.list_array(vectors, offsets * sphere.dimensions),
                    "distances": arrays.list_array(distance, offsets),
                }
            )

    sort_cols = ("pivot", "distance", "vec_id")
    return (
        df.select("vec_id", "vector", find_nearest_pivot("vector").alias("key"))
        .select("vec_id", "vector", "key.*")
        .repartitionByRange(
            estimate_num_partitions(df.sparkSession, num_rows, _ROWS_PER_TASK),
            *sort_cols,
        )
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(pack_batches, _SEGMENT_SCHEMA)
    )


def _join_segments(
    query_blocks: DataFrame, probes: DataFrame, index: PivotIndex
) -> DataFrame:
    segment_struct = F.struct("pivot", "ids", "vectors", "distances").alias("annulus")
    segments = index.segments.select("segment", segment_struct)
    probe_counts = probes.groupBy("segment").count()
    joined = salted_join(
        query_blocks, segments, "segment", "block", "left", probe_counts
    )
    return joined.select("queries", "annulus")


def _initial_score_bounds(index: PivotIndex, queries: DataFrame, k: int) -> DataFrame:
    """Add a score lower bound, ``floor``: each query's k-th best score in a nearby segment."""
    sphere = index.sphere
    query_segments = _pack_segments(
        queries, queries.count(), sphere, sphere.aim, QUERIES_PER_BLOCK
    )
    query_segments = _stage_with_ids(query_segments, "block")
    midpoints = query_segments.select(
        "block", "pivot", ((col("low") + col("high")) / 2).alias("middle")
    )
    gap = greatest(col("low") - col("middle"), col("middle") - col("high"))
    probes = (
        midpoints.join(index.directory, "pivot", "left")
        .groupBy("block")
        .agg(min_by("segment", F.struct(gap, "segment")).alias("segment"))
    )
    default_bounds = array_repeat(lit(_LOWEST), size("ids")).alias("floors")
    query_blocks = query_segments.select(
        "block", F.struct("ids", "vectors", default_bounds).alias("queries")
    )

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, segment in _iter_block_segment_pairs(batches):
            bounds = (
                _search_segment(sphere, k, block, segment)[1]
                if segment
                else block["floors"]
            )
            offsets = np.arange(len(bounds) + 1) * sphere.dimensions
            vectors = arrays.list_array(block["vectors"].ravel(), offsets)
            yield pa.record_batch(
                {"vec_id": block["ids"], "vector": vectors, "floor": bounds}
            )

    return _join_segments(probes.join(query_blocks, "block"), probes, index).mapInArrow(
        compute_bounds, "vec_id long, vector array<long>, floor long"
    )


def _blocks(sphere: IndexGeometry, queries: DataFrame) -> DataFrame:
    """Pack queries into blocks, each with the distance range to search around every pivot."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.append(np.arange(0, len(batch), QUERIES_PER_BLOCK), len(batch))
            vectors = _to_matrix(batch["vector"], sphere.dimensions)
            distances = _pairwise_distances(sphere.aim(vectors), sphere.pivots)
            search_radii = sphere.reach(vectors, batch["floor"].to_numpy())[:, None]
            ranges = arrays.struct_array(
                near=np.minimum.reduceat(
                    distances - search_radii, offsets[:-1]
                ).ravel(),
                far=np.maximum.reduceat(distances + search_radii, offsets[:-1]).ravel(),
            )
            yield pa.record_batch(
                {
                    "ids": arrays.list_array(batch["vec_id"], offsets),
                    "vectors": arrays.list_array(
                        vectors.ravel(), offsets * sphere.dimensions
                    ),
                    "floors": arrays.list_array(batch["floor"], offsets),
                    "reach": arrays.list_array(
                        ranges, np.arange(len(offsets)) * len(sphere.pivots)
                    ),
                }
            )

    return queries.coalesce(queries.count() // QUERIES_PER_BLOCK + 1).mapInArrow(
        pack_batches, _QUERY_BLOCK_SCHEMA
    )


def _search_batches(
    sphere: IndexGeometry, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block, segment in _iter_block_segment_pairs(batches):
        (query_index, vec_id, score), _ = _search_segment(sphere, k, block, segment)
        yield pa.record_batch(
            {"query_id": block["ids"][query_index], "vec_id": vec_id, "score": score}
        )


def _iter_block_segment_pairs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, dict | None]]:
    def unpack(struct: pa.StructScalar) -> dict | None:
        if not struct.is_valid:
            return None
        fields = {
            name: value.as_py() if name == "pivot" else value.values.to_numpy()
            for name, value in struct.items()
        }
        return fields | {"vectors": fields["vectors"].reshape(len(fields["ids"]), -1)}

    for batch in batches:
        yield from zip(
            map(unpack, batch["queries"]), map(unpack, batch["annulus"]), strict=True
        )


def _search_segment(
    sphere: IndexGeometry, k: int, block: dict, segment: dict
) -> tuple[np.ndarray, np.ndarray]:
    """Search a segment in distance rings, nearest first, pruning as each search radius shrinks.

    Returns an array whose rows hold the query index, vector id and score of each query's top ``k``
    matches that meet its score lower bound, along with the tightened bounds.
    """
    queries = block["vectors"]
    score_bounds = block["floors"].copy()
    offsets = np.append(
        np.arange(0, len(segment["ids"]), _RING_ROWS), len(segment["ids"])
    )
    rings = [slice(*ring) for ring in pairwise(offsets)]
    inner_radii = segment["distances"][offsets[:-1]]
    outer_radii = segment["distances"][offsets[1:] - 1]
    pivot_distances = _pairwise_distances(
        sphere.aim(queries), sphere.pivots[[segment["pivot"]]]
    )
    min_distances = np.maximum(
        inner_radii - pivot_distances, pivot_distances - outer_radii
    )
    top_k = np.zeros((3, 0), np.int64)
    for ring in np.argsort(min_distances.mean(axis=0)):
        active = np.flatnonzero(
            min_distances[:, ring] <= sphere.reach(queries, score_bounds)
        )
        ids = segment["ids"][rings[ring]]
        scores = _inner_products(queries[active], segment["vectors"][rings[ring]])
        is_candidate = (scores >= score_bounds[active, None]) & (
            block["ids"][active, None] != ids
        )
        row, column = np.nonzero(is_candidate)
        top_k = np.hstack([top_k, [active[row], ids[column], scores[row, column]]])
        top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
        _, rank = arrays.ragged_index(np.diff(arrays.run_offsets(top_k[0])))
        score_bounds[top_k[0, rank == k - 1]] = top_k[2, rank == k - 1]
        top_k = top_k[:, rank < k]
    return top_k, score_bounds


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``dimensions``.

    Truncation is safe because the extra components would only be multiplied by zero padding.
    """
    values, offsets = arrays.flat_values(vectors)
    row, column = arrays.ragged_index(np.minimum(np.diff(offsets), dimensions))
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[row, column] = values[offsets[row] + column]
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors, dtype=float)


def _pairwise_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squared_distances = (
        _squared_norms(points)[:, None] + _squared_norms(pivots) - 2 * points @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if every partial sum fits, else Python ints."""
    if (
        _squared_norms(queries).max(initial=0) * _squared_norms(vectors).max(initial=0)
        < 2.0**104
    ):
        return (queries.astype(float) @ vectors.T.astype(float)).astype(np.int64)
    products = queries.astype(object) @ vectors.T.astype(object)
    return np.clip(products, _LOWEST, _HIGHEST).astype(np.int64)


def _fit_kmeans(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = sample[:num_clusters]
    for _ in range(_KMEANS_ITERATIONS):
        nearest = _pairwise_distances(sample, centroids).argmin(axis=1)
        centroids = np.stack(
            [sample[nearest == c].mean(axis=0) for c in np.unique(nearest)]
        )
    return centroids
