"""Cluster facilities whose map markers would overlap, directly or transitively.

Space is divided into cubic grid cells small enough that all points in a cell are neighbours, so
co-located points need no comparisons. Two nearby cells are linked if a point in one is a neighbour of
a point in the other. Bounding boxes resolve almost all cell pairs; unresolved boxes are subdivided
and checked again. The result is exact and never requires a cross join of two cells' points.
"""

import math
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    shiftleft,
    shiftright,
    struct,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.geo import EARTH_RADIUS_M, is_on_globe, unit_vector
from gridflow.operators.components import connected_components
from gridflow.operators.joins import join_aggregate

NEIGHBOUR_DISTANCE_M = 500.0

_AXES = ("x", "y", "z")
# Coordinates are fixed-point integers in sub-nanometre units; a cell's side is 2**_CELL_BITS units.
_CELL_BITS = 40
# Neighbour radius in those units: slightly more than a cell's diagonal and less than two cell widths.
_NEIGHBOUR_RADIUS = 1.75 * 2**_CELL_BITS
# Each refinement step splits a box into 2**_SPLIT_BITS parts per axis.
_SPLIT_BITS = 2
# Nearby cells are joined on blocks of 2**_BLOCK_BITS cells per axis.
_BLOCK_BITS = 2
# Bits per axis in a cell ID.
_ID_BITS = 21
_MIN_DISTANCE_M = 20.0


def cluster_facilities(
    facilities: DataFrame, distance_m: float = NEIGHBOUR_DISTANCE_M
) -> DataFrame:
    """Return each facility that has valid coordinates, with its cluster's minimum facility code, size and centre."""
    if distance_m < _MIN_DISTANCE_M:
        raise ValueError(f"distance_m must be at least {_MIN_DISTANCE_M}")
    chord = 2 * math.sin(distance_m / EARTH_RADIUS_M / 2)
    position = [
        floor(coord * (_NEIGHBOUR_RADIUS / chord)).alias(axis)
        for axis, coord in zip(_AXES, unit_vector("lat", "lon"))
    ]
    points = checkpoint_to_scratch(
        facilities.where(is_on_globe("lat", "lon"))
        .select("facility_code", "lat", "lon", *position)
        .withColumn("cell", _cell_id())
    )

    # Regions start 256 cells wide and become eight times wider at each step.
    masks = [_region_mask(bits) for bits in range(8, _ID_BITS, 3)] + [0]
    roots = connected_components(_find_linked_cells(points), masks).withColumnRenamed(
        "node", "cell"
    )
    members = join_aggregate(points, roots, ["cell"], "left").withColumn(
        "site", coalesce("root", "cell")
    )
    clusters = members.groupBy("site").agg(
        F.min("facility_code").alias("cluster_code"),
        count("*").alias("cluster_size"),
        avg("lat").alias("centre_lat"),
        avg("lon").alias("centre_lon"),
    )
    return join_aggregate(
        members.select("site", "facility_code"), clusters, ["site"]
    ).drop("site")


def _cell_id() -> Column:
    axis_indices = (
        shiftright(axis, _CELL_BITS) + 2 ** (_ID_BITS - 1) for axis in _AXES
    )
    return reduce(lambda acc, index: shiftleft(acc, _ID_BITS) + index, axis_indices)


def _region_mask(bits: int) -> int:
    return sum(
        (2**_ID_BITS - 2**bits) << (index * _ID_BITS) for index in range(len(_AXES))
    )


def _find_linked_cells(points: DataFrame) -> DataFrame:
    """Find pairs of cells ``a`` and ``b`` that contain neighbouring points."""
    bits = _CELL_BITS
    pairs = _prune_and_link_pairs(
        _find_candidate_cell_pairs(_compute_bounding_boxes(points, bits))
    )
    edges = pairs.where("linked").select("a", "b")
    # The loop terminates because boxes eventually shrink to single points, which always resolve.
    while not (
        unresolved := pairs.where(~col("linked")).join(edges, ["a", "b"], "left_anti")
    ).isEmpty():
        pairs = _prune_and_link_pairs(_subdivide_box_pairs(unresolved, points, bits))
        edges = edges.unionByName(pairs.where("linked").select("a", "b").distinct())
        bits -= _SPLIT_BITS
    return edges


def _cube_index(bits: int) -> Column:
    return struct(*(shiftright(axis, bits).alias(axis) for axis in _AXES))


def _compute_bounding_boxes(
    points: DataFrame, bits: int, *group_cols: str
) -> DataFrame:
    """Compute a ``box`` for each cube of side ``2**bits``, holding the bounds of its points and two sample points."""
    position = struct(*_AXES)
    box = struct(
        "cell",
        "cube",
        struct(*(F.min(axis).alias(axis) for axis in _AXES)).alias("low"),
        struct(*(F.max(axis).alias(axis) for axis in _AXES)).alias("high"),
        F.min(position).alias("first"),
        F.max(position).alias("last"),
        (count("*") <= 2).alias("fully_sampled"),
    )
    cubes = points.withColumn("cube", _cube_index(bits)).groupBy(
        *group_cols, "cell", "cube"
    )
    return cubes.agg(box.alias("box")).select(*group_cols, "box")


def _find_candidate_cell_pairs(cells: DataFrame) -> DataFrame:
    """Pair each cell's box (``box_a``) with those of nearby cells (``box_b``). The grid bounds the join fan-out."""

    def get_block_index(axis: str, offset: int = 0) -> Column:
        return shiftright(col("box.cube")[axis] + offset, _BLOCK_BITS)

    cells_by_block = cells.select(
        *(get_block_index(axis).alias(axis) for axis in _AXES),
        col("box").alias("box_a"),
    )
    replicated = cells
    for axis in _AXES:
        replicated = replicated.withColumn(
            axis, explode(sequence(get_block_index(axis, -2), get_block_index(axis, 2)))
        )
    pairs = cells_by_block.join(
        replicated.withColumnRenamed("box", "box_b"), list(_AXES)
    )
    return pairs.where(col("box_a.cell") < col("box_b.cell"))


def _subdivide_box_pairs(
    unresolved: DataFrame, points: DataFrame, bits: int
) -> DataFrame:
    """Subdivide unresolved cube pairs into pairs of child bounding boxes."""
    parent_cubes = unresolved.select(explode(array("cube_a", "cube_b")).alias("parent"))
    candidate_points = points.withColumn("parent", _cube_index(bits)).join(
        parent_cubes, "parent", "left_semi"
    )
    child_boxes = _compute_bounding_boxes(
        candidate_points, bits - _SPLIT_BITS, "parent"
    )
    return unresolved.join(child_boxes.toDF("cube_a", "box_a"), "cube_a").join(
        child_boxes.toDF("cube_b", "box_b"), "cube_b"
    )


def _prune_and_link_pairs(pairs: DataFrame) -> DataFrame:
    """Drop box pairs that cannot contain neighbours, and flag those with neighbouring samples as ``linked``."""
    a, b = col("box_a"), col("box_b")
    gaps = [
        greatest(
            a["low"][axis] - b["high"][axis], b["low"][axis] - a["high"][axis], lit(0)
        )
        for axis in _AXES
    ]
    samples = ("first", "last")
    is_linked = greatest(
        *(
            _is_within_radius([a[sample_a][axis] - b[sample_b][axis] for axis in _AXES])
            for sample_a in samples
            for sample_b in samples
        )
    )
    is_candidate = _is_within_radius(gaps) & ~(a["fully_sampled"] & b["fully_sampled"])
    return checkpoint_to_scratch(
        pairs.withColumn("linked", is_linked)
        .where(col("linked") | is_candidate)
        .select(a["cell"], b["cell"], a["cube"], b["cube"], "linked")
        .toDF("a", "b", "cube_a", "cube_b", "linked")
    )


def _is_within_radius(offsets: list[Column]) -> Column:
    return reduce(add, (F.pow(offset, 2) for offset in offsets)) <= _NEIGHBOUR_RADIUS**2
