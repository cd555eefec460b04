"""Exact verification of set similarity candidates, using Jaccard similarity on full shingle sets.

Candidates arrive in *groups*, with no edges between groups. Each group is split into *blocks* of bounded size. A task
compares one pair of blocks (a *tile*) and emits a spanning forest of their edges. Most groups fit in a single block.

A larger group is first compared against just one of its blocks, which takes linear work and merges most of a
near-duplicate cluster into one component. Sets outside that component are then compared against all others, after
pruning those that provably cannot reach the similarity threshold.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridflow.llm.arrays import Ragged, run_start_mask, label_components
from gridflow.llm.components import connected_components
from gridflow.llm.corpus import of_texts
from gridflow.llm.words import shingle_sets
from gridflow.sources.scratch import Store

# Fixed per-text overhead for sizing blocks. It bounds the number of short texts, and therefore pairs, in a task.
_BYTES_PER_TEXT = 4096
_TEXT_BYTES_PER_CHUNK = 1 << 20
_SHINGLES_PER_CHUNK = 1024
_ROWS_PER_CHUNK = 64


def find_verified_components(
    members: DataFrame, width: int, threshold: Fraction, block_bytes: int, store: Store
) -> DataFrame:
    """Return the connected components of the verified similarity graph, as ``node`` and ``component``.

    ``members`` must have the columns ``group``, ``id``, ``n_shingles`` and ``text``.
    """
    find_edges = partial(_find_edges, width=width, threshold=threshold)
    block_fraction = least(
        (octet_length("text") + _BYTES_PER_TEXT) / block_bytes, lit(1)
    )
    members = store(members.withColumn("share", block_fraction))
    groups = store(
        members.groupBy("group").agg(
            _count_blocks().alias("blocks"), F.min("n_shingles").alias("smallest")
        )
    )
    blocked = members.join(groups, "group").withColumns(
        {"block": _assign_block(col("blocks")), "probes": lit(1)}
    )
    components = connected_components(find_edges(blocked), store)
    if groups.where(col("blocks") > 1).isEmpty():
        return components

    remaining = blocked.where(col("block") > 0).drop("block", "blocks", "probes")
    remaining = store(_flag_unresolved(remaining, components, width, threshold))
    if remaining.where("open").isEmpty():
        return components
    n_probes = _count_blocks(col("open"))
    n_others = _count_blocks(~col("open"))
    groups = store(
        remaining.groupBy("group").agg(
            n_probes.alias("probes"), (n_probes + n_others).alias("blocks")
        )
    )
    non_probe_block = col("probes") + _assign_block(col("blocks") - col("probes"))
    block = when(col("open"), _assign_block(col("probes"))).otherwise(non_probe_block)
    edges = find_edges(
        remaining.join(groups.where(col("probes") > 0), "group").withColumn(
            "block", block
        )
    )
    return connected_components(edges.union(components), store)


def _count_blocks(condition: Column | None = None) -> Column:
    """Count the blocks needed for a group's members, optionally only those matching ``condition``."""
    block_fraction = (
        col("share")
        if condition is None
        else when(condition, col("share")).otherwise(0)
    )
    return ceil(F.sum(block_fraction))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("id"), n_blocks)


def _flag_unresolved(
    members: DataFrame, components: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Keep members that could reach the threshold, flagging those outside their group's largest component as ``open``.

    Shingles unique to one member count toward all of its unions and none of its intersections, which gives an upper
    bound on its similarity.
    """
    labelled = members.select("group", "id").join(
        components.withColumnRenamed("node", "id"), "id"
    )
    sizes = labelled.groupBy("group", "component").count()
    largest = sizes.groupBy("group").agg(
        F.max(struct("count", "component"))["component"].alias("component")
    )
    core_ids = labelled.join(largest, "component", "left_semi").select(
        "id", lit(True).alias("in_core")
    )

    shingles = of_texts(partial(_shingle_lists, width), "array<long>")
    exploded = members.select("group", "id", explode(shingles).alias("shingle"))
    doc_frequencies = exploded.groupBy("group", "shingle").agg(
        count("*").alias("holders"), F.min("id").alias("id")
    )
    unique_counts = (
        doc_frequencies.where(col("holders") == 1)
        .groupBy("id")
        .agg(count("*").alias("private"))
    )

    max_intersection = col("n_shingles") - zeroifnull("private")
    min_union = greatest("smallest", max_intersection) + zeroifnull("private")
    can_match = (
        max_intersection * threshold.denominator >= min_union * threshold.numerator
    )
    candidates = (
        members.join(core_ids, "id", "left")
        .join(unique_counts, "id", "left")
        .where(can_match)
    )
    return candidates.select(*members.columns, isnull("in_core").alias("open"))


def _shingle_lists(width: int, texts: Ragged) -> pa.Array:
    sets = shingle_sets(texts, width)
    return sets.holding(sets.values.view(np.int64)).to_lists()


def _find_edges(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Compare each of a group's first ``probes`` blocks with itself and with all later ``blocks``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        ids = tile["id"].to_numpy()
        blocks = tile["block"].to_numpy()
        texts = Ragged.of_binary(tile["text"])
        sets = Ragged.concatenate(
            shingle_sets(chunk, width) for chunk in texts.parts(_TEXT_BYTES_PER_CHUNK)
        )
        n_probes = np.count_nonzero(blocks == blocks[0])
        return pa.table(
            {"left": ids, "right": ids[_label_similar_sets(sets, n_probes, threshold)]}
        )

    n_partners = when(col("block") < col("probes"), col("blocks")).otherwise(
        col("probes")
    )
    paired = members.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    # Each tile also compares its lower block with itself, so only the last block needs a self-comparison tile.
    paired = paired.where(
        (col("partner") != col("block")) | (col("block") == col("blocks") - 1)
    )
    tile_keys = least("block", "partner").alias("low"), greatest(
        "block", "partner"
    ).alias("high")
    tiles = paired.select("group", *tile_keys, "block", "id", "text").groupBy(
        "group", "low", "high"
    )
    return tiles.applyInArrow(find_tile_edges, "left long, right long")


def _label_similar_sets(sets: Ragged, n_probes: int, threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its component, using only edges from the first ``n_probes`` sets."""
    intersections = _intersection_sizes(sets, n_probes)
    sizes = sets.lengths
    labels = np.arange(len(sets))
    for start in range(0, n_probes, _ROWS_PER_CHUNK):
        overlaps = intersections[start : start + _ROWS_PER_CHUNK].astype(np.int64)
        unions = sizes[start : start + len(overlaps), None] + sizes - overlaps
        left, right = np.nonzero(
            overlaps * threshold.denominator >= unions * threshold.numerator
        )
        labels = label_components(len(sets), labels[start + left], labels[right])[
            labels
        ]
    return labels


def _intersection_sizes(sets: Ragged, n_probes: int) -> np.ndarray:
    """Return the intersection size of each of the first ``n_probes`` sets with every other set.

    Multiplies incidence matrices in chunks, restricted to elements that occur in more than one set.
    """
    order = np.argsort(sets.values)
    is_run_start = run_start_mask(sets.values[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_ids = sets.owners()[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1
    sizes = np.zeros((n_probes, len(sets)), np.int32)
    for start in range(0, shingle_ids.max(initial=-1) + 1, _SHINGLES_PER_CHUNK):
        low, high = np.searchsorted(shingle_ids, [start, start + _SHINGLES_PER_CHUNK])
        incidence = np.zeros((len(sets), shingle_ids[high - 1] - start + 1), np.float32)
        incidence[set_ids[low:high], shingle_ids[low:high] - start] = 1
        np.add(sizes, incidence[:n_probes] @ incidence.T, out=sizes, casting="unsafe")
    return sizes
