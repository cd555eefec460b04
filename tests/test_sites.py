"""Check marker clustering against a brute-force pairwise reference implementation."""

import math
import random

import numpy as np
import pytest

from gridflow.operators.sites import cluster_facilities
from gridflow.queries.dashboard import marker_clusters
from gridflow.queries.retrieval import load_listed_facilities
from gridflow.schemas import DOUBLE, STRING, record
from tests.support import NAN, make_df, collect_tuples

LOCATION_SCHEMA = record(facility_code=STRING, lat=DOUBLE, lon=DOUBLE)
DEGREES_PER_METRE = math.degrees(1 / 6_371_000)


def cluster_brute_force(locations: list[tuple]) -> dict[str, tuple]:
    valid_locations = sorted(
        loc
        for loc in locations
        if None not in loc and abs(loc[1]) <= 90 and abs(loc[2]) <= 180
    )
    codes = [loc[0] for loc in valid_locations]
    coordinates = np.array([loc[1:] for loc in valid_locations])
    lat, lon = np.radians(coordinates).T
    haversine = np.sin((lat[:, None] - lat) / 2) ** 2
    haversine += (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    adjacency = 2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(0, 1))) <= 500

    clusters = {}
    for i, code in enumerate(codes):
        if code not in clusters:
            members = frontier = adjacency[i]
            while (frontier := adjacency[frontier].any(axis=0) & ~members).any():
                members = members | frontier
            summary = (code, members.sum(), *coordinates[members].mean(axis=0))
            clusters.update(
                {codes[member]: summary for member in np.flatnonzero(members)}
            )
    return clusters


def assert_clusters(rows: list[tuple], locations: list[tuple]) -> None:
    expected = cluster_brute_force(locations)
    assert sorted(row[0] for row in rows) == sorted(expected)
    for code, *cluster in rows:
        assert tuple(cluster) == pytest.approx(expected[code], abs=1e-9), code


def check(spark, coordinates: list[tuple]) -> None:
    shuffled = random.Random(0).sample(coordinates, len(coordinates))
    locations = [(f"F{i}", *point) for i, point in enumerate(shuffled)]
    facilities_df = make_df(
        spark,
        LOCATION_SCHEMA,
        (dict(zip(LOCATION_SCHEMA.names, loc)) for loc in locations),
    )
    assert_clusters(collect_tuples(cluster_facilities(facilities_df)), locations)


def test_sample_catalogue_clusters_match_brute_force(spark, sample_dir):
    locations = collect_tuples(
        load_listed_facilities(spark, sample_dir), *LOCATION_SCHEMA.names
    )
    assert_clusters(collect_tuples(marker_clusters(spark, sample_dir)), locations)


def test_clustering_handles_long_chains_poles_antimeridian_and_invalid_coordinates(
    spark,
):
    rng = random.Random(1)
    chain = [
        (499 * DEGREES_PER_METRE * step, 45.0)
        for step in range(-700, 700)
        if step != 450
    ]
    random_points = [
        (rng.uniform(-30.1, -30), rng.uniform(140, 140.1)) for _ in range(500)
    ]
    boundary_points = [
        (90.0, 0.0),
        (90.0, 120.0),
        (89.999, -60.0),
        (10.0, 180.0),
        (10.0, -179.999),
    ]
    over_threshold_pair = [(0.0, 0.0), (0.0, 501 * DEGREES_PER_METRE)]
    check(
        spark,
        [
            *chain,
            *random_points,
            *boundary_points,
            *over_threshold_pair,
            (None, 1.0),
            (1.0, NAN),
            (90.1, 0.0),
            (0.0, -181.0),
        ],
    )


def test_dense_clusters_merge_only_within_distance_threshold(spark):
    rng = random.Random(2)

    def make_circle(lat: float, lon: float) -> list[tuple]:
        angles = [0, math.pi, *(rng.uniform(0, 2 * math.pi) for _ in range(300))]
        return [
            (
                lat + 60 * DEGREES_PER_METRE * math.cos(angle),
                lon + 60 * DEGREES_PER_METRE * math.sin(angle),
            )
            for angle in angles
        ]

    check(
        spark,
        [(5.0, 5.0)] * 500
        + make_circle(20, 30)
        + make_circle(20 + 619.9 * DEGREES_PER_METRE, 30)
        + make_circle(20 - 620.1 * DEGREES_PER_METRE, 30),
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_facilities(make_df(spark, LOCATION_SCHEMA, [])).count() == 0
