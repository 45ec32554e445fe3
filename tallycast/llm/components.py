"""Distributed connected components on Spark DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tallycast.llm.frames import salted_join, stage


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``raw_edges`` has two integer columns; direction, duplicates and self-loops are ignored. Each
    iteration takes a node's smallest neighbour as its parent, points the node at its grandparent,
    and rewires all other edges to the parents of their endpoints (Liu and Tarjan, "Simple
    concurrent labeling algorithms for connected components"). Path lengths halve with every
    iteration and the edge count never grows.
    """
    edges = stage(_canonicalize_edges(raw_edges, *raw_edges.columns))
    while not (unconverged_nodes := stage(_find_unconverged_nodes(edges))).isEmpty():
        edges = stage(_rewire_edges(edges, unconverged_nodes))
    return stage(edges.toDF("node", "root").distinct())


def _canonicalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither a root nor a leaf of a single star, with their parents."""
    endpoints = edges.selectExpr("stack(2, high, low, low, NULL) AS (node, lesser)")
    nodes = endpoints.groupBy("node").agg(
        F.min("lesser").alias("parent"),
        count("*").alias("count"),
        ((count("lesser") < count("*")) | (F.min("lesser") < F.max("lesser"))).alias(
            "inner"
        ),
    )
    return nodes.filter(col("parent").isNotNull() & col("inner")).drop("inner")


def _rewire_edges(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    for join_key, salt_col in (("high", "low"), ("low", "high")):
        parents = unconverged_nodes.toDF(join_key, f"above_{join_key}", "count")
        edges = salted_join(
            edges, parents.drop("count"), join_key, salt_col, "left", sizes=parents
        )
    is_non_parent_edge = col("above_high") != col("low")
    rewired_edges = edges.select(
        when(is_non_parent_edge, col("above_high")).otherwise(col("high")).alias("one"),
        coalesce("above_low", "low").alias("other"),
    )
    return _canonicalize_edges(rewired_edges, "one", "other")
