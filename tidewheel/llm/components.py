"""Join-based connected components, with each iteration materialized to shared storage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewheel.llm.lookups import look_up
from tidewheel.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root: the smallest reachable node.

    ``edges`` has two integer columns. Each iteration makes a node's smallest neighbour its parent. The parent edge is
    redirected to the grandparent (pointer jumping), and every other edge to its endpoints' parents, until only stars
    remain. The edge count never grows, path lengths halve each iteration, and adjacency lists are never collected.
    """
    src, dst = map(F.col, edges.columns)
    edges = _materialize_edges(edges, src, dst, moved=F.lit(True))
    while not edges.where("moved").isEmpty():
        parents = edges.groupBy("node").agg(
            F.min("smaller").alias("parent"), F.count("*").alias("n_links")
        )
        parents = materialize(parents, "parents")
        edges_with_parents = look_up(
            edges,
            parents.selectExpr("node AS smaller", "parent AS above"),
            "smaller",
            "node",
            "left",
        )
        edges_with_parents = look_up(
            edges_with_parents, parents, "node", "smaller", size_col="n_links"
        )
        is_parent_edge = F.col("smaller") == F.col("parent")
        src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
        edges = _materialize_edges(
            edges_with_parents,
            src,
            F.coalesce("above", "smaller"),
            ~is_parent_edge | F.isnotnull("above"),
        )
    return edges.select("node", F.col("smaller").alias("component"))


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("smaller")
    return materialize(
        df.where(src != dst).groupBy(*endpoints).agg(F.bool_or(moved).alias("moved")),
        "links",
    )
