"""Connected components of a graph whose edges connect nearby nodes."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from gridflow.execution import checkpoint_to_scratch, register_module_by_value
from gridflow.operators.joins import join_aggregate

register_module_by_value(__name__)


def connected_components(edges: DataFrame, region_masks: Sequence[int]) -> DataFrame:
    """Label each ``node`` in the edge list (``a``, ``b``) with ``root``, the minimum node id in its component.

    Each bitmask maps a node id to a region, and the masks are ordered from finest to coarsest.
    Components are computed per region, and only cross-region edges are passed to the next level,
    so a chain of any length takes at most one step per mask. The last mask must be 0.
    """
    mask, *coarser_masks = region_masks
    regions = edges.select(col("a").bitwiseAND(mask).alias("region"), "a", "b").groupBy(
        "region"
    )
    local_roots = checkpoint_to_scratch(
        regions.applyInArrow(_label_region, "node long, root long")
    )
    if not coarser_masks:
        return local_roots

    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("a"))
    cross_edges = join_aggregate(local_roots, min_roots, ["node"]).where(
        col("root") != col("a")
    )
    cross_edges = checkpoint_to_scratch(
        cross_edges.select("a", col("root").alias("b")).distinct()
    )
    if cross_edges.isEmpty():
        return min_roots.withColumnRenamed("a", "root")
    merged = connected_components(cross_edges, coarser_masks).withColumnRenamed(
        "node", "a"
    )
    return join_aggregate(min_roots, merged, ["a"], "left").select(
        "node", coalesce("root", "a").alias("root")
    )


def _label_region(edges: pa.Table) -> pa.Table:
    parent: dict[int, int] = {}

    def find_root(node: int) -> int:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return pa.table(
        {"node": list(parent), "root": [find_root(node) for node in parent]}
    )
