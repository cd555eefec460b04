"""Geospatial column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from gridflow.functions.evaluation import ColumnOrName, as_column
from gridflow.functions.numbers import plain_decimal
from gridflow.functions.text import format_template

EARTH_RADIUS_M = 6_371_000.0


def point(longitude: ColumnOrName, latitude: ColumnOrName) -> Column:
    """Build a point struct with longitude as ``x`` and latitude as ``y``, or null if either is null."""
    x, y = as_column(longitude), as_column(latitude)
    return when(x.isNotNull() & y.isNotNull(), struct(x.alias("x"), y.alias("y")))


def point_fields(name: str) -> list[Column]:
    """Flatten a point struct into the columns ``<name>_x`` and ``<name>_y``."""
    return [col(name)[axis].alias(f"{name}_{axis}") for axis in ("x", "y")]


def point_wkt(geometry: ColumnOrName) -> Column:
    """A point as well-known text, such as ``POINT(151.0 -33.5)``."""
    geometry = as_column(geometry)
    return format_template(
        "POINT({x} {y})", x=plain_decimal(geometry["x"]), y=plain_decimal(geometry["y"])
    )


def is_on_globe(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def distance_m(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName,
    other_lon: ColumnOrName,
) -> Column:
    """Compute the great-circle distance between two points, in metres."""
    x, y, z = (
        a - b for a, b in zip(unit_vector(lat, lon), unit_vector(other_lat, other_lon))
    )
    return 2 * EARTH_RADIUS_M * asin(least(sqrt(x * x + y * y + z * z) / 2, lit(1.0)))


def unit_vector(
    latitude: ColumnOrName, longitude: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert coordinates to (x, y, z) on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
