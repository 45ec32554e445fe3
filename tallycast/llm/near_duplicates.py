"""Near-duplicate clustering: ProbMinHash, LSH banding, exact verification, connected components.

Exact duplicates collapse into one node. Nodes whose signatures match in a band share a bucket, but
a bucket's pairs are never enumerated. Members are first verified against the bucket's centre, which
resolves even a huge cluster of near-duplicates in linear time. Only members that end up in another
cluster, and are not provably isolated, are then compared with the rest of the bucket. This gives
the same clusters as verifying every pair in every bucket.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from tallycast.llm import arrays, frames
from tallycast.llm.components import connected_components
from tallycast.llm.frames import DOC_ID, TEXT, salted_join, stage, sanitize_text
from tallycast.llm.shingles import (
    SIGNATURE_DTYPE,
    SimilarityConfig,
    minhash_signatures,
    weighted_shingles,
)
from tallycast.llm.verification import find_isolated_nodes, verify_candidate_pairs

DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def cluster_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` for each row.

    Two texts share an edge if the probability Jaccard similarity of their weighted shingles meets
    the threshold, and clusters are the connected components. Texts shorter than a shingle match
    only if their words are equal, so null, empty and blank texts form one cluster. Duplicate rows
    are all counted. Null ids are preserved; ``class_id`` is null only if all the cluster's ids are.
    """
    clusters = _build_clusters(documents, config)
    hashed_docs = documents.select(DOC_ID, _content_hash().alias("content"))
    key_counts = clusters.select("content", col("copies").alias("count"))
    return salted_join(
        hashed_docs, clusters, "content", DOC_ID, sizes=key_counts
    ).select(DOC_ID, col("keeper")[DOC_ID].alias("class_id"), "class_size")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep only the row with the minimum id in each ``cluster_near_duplicates`` cluster.

    Rows are returned unchanged. Ties between rows with the same id and text are broken arbitrarily.
    """
    clusters = _build_clusters(documents, config)
    canonical_keys = clusters.filter(col("content") == col("keeper.content")).select(
        "keeper"
    )
    rows = documents.select(
        frames.row_struct(), _row_sort_key(DOC_ID, _content_hash()).alias("keeper")
    )
    return frames.unwrap_rows(
        rows.join(canonical_keys, "keeper", "semi").dropDuplicates(["keeper"])
    )


def _content_hash() -> Column:
    return frames.hash128(TEXT)


def _row_sort_key(id_col: str, content_hash: Column) -> Column:
    """Build a struct key that identifies a row and sorts by id, nulls last."""
    doc_id = col(id_col)
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias(DOC_ID),
        content_hash.alias("content"),
    )


def _build_clusters(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``content``, ``copies``, ``keeper`` and ``class_size`` for each distinct text.

    ``keeper`` is the key of the cluster's canonical row.
    """

    def build() -> DataFrame:
        texts = documents.select(DOC_ID, _content_hash().alias("content"), TEXT)
        nodes = stage(_build_nodes(texts, config))
        rooted_nodes = _with_root(
            nodes.drop("signature"), _find_component_roots(nodes, texts, config)
        )
        row_key = _row_sort_key("least_id", col("content"))
        clusters = rooted_nodes.groupBy("root").agg(
            F.min(row_key), F.sum("copies"), count("*")
        )
        clusters = stage(
            clusters.toDF("root", "keeper", "rows", "count").filter("count > 1")
        )
        return salted_join(
            rooted_nodes, clusters, "root", "node", "left", sizes=clusters
        ).select(
            "content",
            "copies",
            coalesce("keeper", row_key).alias("keeper"),
            coalesce("rows", "copies").alias("class_size"),
        )

    return frames.stage_result(documents.sparkSession, build)


def _build_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_signatures(chunk: pa.Array) -> pa.Array:
        signatures = minhash_signatures(
            weighted_shingles(chunk, config.shingle_words), config.slots
        )
        return arrays.binary_array(
            signatures.ravel(), np.arange(len(signatures) + 1) * config.slots
        )

    return (
        texts.withColumn(
            "signature", frames.make_text_udf(compute_signatures, "binary")(TEXT)
        )
        .groupBy("content")
        .agg(
            F.min(DOC_ID).alias("least_id"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compute connected components over all verified edges."""
    candidates = stage(_find_candidates(nodes, texts, config))
    node_texts = candidates.select("node", TEXT)
    node_centres = stage(_with_bucket_centres(candidates))
    centre_comparisons = node_centres.select(
        explode("centres").alias("group"), "node", "size", col("node").alias("root")
    ).withColumn("resident", col("group") == col("node"))
    roots = connected_components(
        verify_candidate_pairs(centre_comparisons, node_texts, config)
    )

    residual_comparisons = _build_residual_comparisons(
        _with_root(node_centres, roots), node_texts, config
    )
    edges = stage(verify_candidate_pairs(residual_comparisons, node_texts, config))
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the nodes that share an LSH bucket with another node, along with their texts.

    ``buckets`` lists a node's shared buckets, and ``company`` is the sum of their sizes.
    """
    band_bytes = config.band_slots * SIGNATURE_DTYPE.itemsize
    band = explode(sequence(lit(0), lit(config.bands - 1))).alias("band")
    bucket = xxhash64(
        "band", substring("signature", col("band") * band_bytes + 1, band_bytes)
    )
    node_buckets = nodes.select("node", "signature", band).select(
        "node", bucket.alias("bucket")
    )
    bucket_sizes = stage(
        node_buckets.groupBy("bucket").count().filter(col("count") > 1)
    )
    source_keys = nodes.select(
        "node", _row_sort_key("least_id", col("content")).alias("source")
    )
    source_texts = texts.select(
        _row_sort_key(DOC_ID, col("content")).alias("source"), TEXT
    )
    return (
        salted_join(node_buckets, bucket_sizes, "bucket", "node", sizes=bucket_sizes)
        .groupBy("node")
        .agg(F.sum("count").alias("company"), collect_list("bucket").alias("buckets"))
        .join(source_keys, "node")
        .join(source_texts, "source")
        .dropDuplicates(["source"])
        .select("node", "company", "buckets", sanitize_text().alias(TEXT))
        .withColumn("size", octet_length(TEXT))
    )


def _with_bucket_centres(candidates: DataFrame) -> DataFrame:
    """Add the ``centres`` of each node's buckets, and its primary centre as ``home``.

    A bucket's centre is its member with the highest ``company``. A node's primary centre is the
    highest of its centres by the same measure.
    """
    members = candidates.select(
        "node", "size", "company", explode("buckets").alias("bucket")
    )
    centre = F.max(struct("company", "node")).alias("centre")
    centres = stage(members.groupBy("bucket").agg(centre, count("*").alias("count")))
    return (
        salted_join(members, centres, "bucket", "node", sizes=centres)
        .groupBy("node", "size")
        .agg(
            collect_list(when(col("count") > 2, col("bucket"))).alias("large_buckets"),
            collect_set("centre.node").alias("centres"),
            F.max("centre")["node"].alias("home"),
        )
    )


def _build_residual_comparisons(
    nodes: DataFrame, node_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build groups that compare members outside a bucket's largest cluster with all its others.

    Each unmatched member is replicated to the ``home`` groups of the other members, so two texts
    that share many buckets are compared only once.
    """
    node_cols = ("node", "size", "root")
    members = nodes.select(*node_cols, "home", explode("large_buckets").alias("bucket"))
    mixed_buckets = stage(
        members.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(max_by("root", "count"), F.sum("count"), count("*"))
        .toDF("bucket", "largest", "count", "classes")
        .filter(col("classes") > 1)
    )
    members = stage(
        salted_join(members, mixed_buckets, "bucket", "node", sizes=mixed_buckets)
    )
    isolated_nodes = find_isolated_nodes(
        node_texts.join(members, "node", "semi"), config
    )
    members = stage(members.join(isolated_nodes, "node", "anti"))

    unmatched = members.filter(col("root") != col("largest")).select(
        "bucket", *node_cols
    )
    bucket_groups = members.select("bucket", "home").distinct()
    probes = salted_join(
        unmatched, bucket_groups, "bucket", "node", sizes=mixed_buckets
    )
    probe_rows, member_rows = (
        df.select(
            col("home").alias("group"), *node_cols, lit(is_member).alias("resident")
        )
        for df, is_member in ((probes, False), (members, True))
    )
    return stage(probe_rows.union(member_rows).distinct())
