"""Distributed connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Adjacency lists are never collected:
minima are partially aggregated before each shuffle, and the joins can split a high-degree node across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gridflow.operators.joins import join_aggregate
from gridflow.sources.scratch import Store


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Return each non-isolated ``node`` and its ``component``, identified by the component's smallest node.

    ``edges`` has columns ``left`` and ``right`` of any orderable type. Self-loops and edges with a null endpoint are
    ignored.
    """
    valid_edges = edges.where(col("left") != col("right"))
    parent_edges = store(
        valid_edges.select(
            greatest("left", "right").alias("node"),
            least("left", "right").alias("parent"),
        ).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = store(_small_star(_large_star(parent_edges)))
    roots = (
        parent_edges.select("parent")
        .distinct()
        .select(col("parent").alias("node"), "parent")
    )
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("links")
    )
    return degrees.where("has_parent = 1 AND links > 1").count() == 0


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    with_grandparent = join_aggregate(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return with_grandparent.select("node", coalesce("lowest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    with_min_parent = join_aggregate(edges, _min_parents(edges), ["node"])
    return with_min_parent.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()
