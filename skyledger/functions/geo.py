"""Geospatial distance functions and the 3D grid used as a spatial join key.

Locations are indexed as Cartesian points ``(x, y, z)`` in kilometres from the Earth's centre.
Straight-line (chord) distance gives the same ordering as great-circle distance, and a cubic grid
has no discontinuity at the antimeridian and no singularity at the poles.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Side length of a cube enclosing the Earth; a grid with this cell size has a single cell.
WORLD_SIDE_KM = 16384.0

# Bounding-box distance bounds are padded by a millimetre so that floating-point error never
# prunes a true match. The final match is always decided by great-circle distance.
DISTANCE_TOLERANCE_KM = 1e-6


def is_valid_coordinate(latitude: str, longitude: str) -> Column:
    """Return true if both coordinates are non-null and in range, otherwise false or null."""
    return col(latitude).between(-90, 90) & col(longitude).between(-180, 180)


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two ``(latitude, longitude)`` structs; 0 if equal."""
    sin_half_dlat = sin(radians(destination["latitude"] - origin["latitude"]) / 2)
    sin_half_dlon = sin(radians(destination["longitude"] - origin["longitude"]) / 2)
    cos_product = cos(radians(origin["latitude"])) * cos(
        radians(destination["latitude"])
    )
    haversine = F.pow(sin_half_dlat, 2) + cos_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to a straight-line (chord) distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(surface_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def make_point(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Build a struct of ``latitude``, ``longitude`` and Cartesian ``x``, ``y`` and ``z``."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return struct(
        col(latitude).alias("latitude"),
        col(longitude).alias("longitude"),
        (EARTH_RADIUS_KM * cos(lat_rad) * cos(lon_rad)).alias("x"),
        (EARTH_RADIUS_KM * cos(lat_rad) * sin(lon_rad)).alias("y"),
        (EARTH_RADIUS_KM * sin(lat_rad)).alias("z"),
    )


def xyz(components: Iterable[Column]) -> Column:
    """Build an ``(x, y, z)`` struct from three components."""
    return struct(
        *(value.alias(axis) for axis, value in zip(AXES, components, strict=True))
    )


def get_grid_cell(point: Column, cell_size_km: Column | float) -> Column:
    """Return the integer coordinates of the grid cell containing ``point``."""
    return xyz(floor((point[axis] + WORLD_SIDE_KM / 2) / cell_size_km) for axis in AXES)


def bounding_box(point: Column) -> Column:
    """Aggregate a group of points into a bounding box with ``low`` and ``high`` corners."""
    return struct(
        xyz(F.min(point[axis]) for axis in AXES).alias("low"),
        xyz(F.max(point[axis]) for axis in AXES).alias("high"),
    )


def point_to_box(point: Column) -> Column:
    """Convert a point to a zero-size bounding box."""
    return struct(point.alias("low"), point.alias("high"))


def min_chord_km(left: Column, right: Column) -> Column:
    """Return a lower bound on the chord distance between points in two bounding boxes."""
    gaps = (
        greatest(
            left["low"][a] - right["high"][a],
            right["low"][a] - left["high"][a],
            lit(0.0),
        )
        for a in AXES
    )
    return _euclidean_norm(gaps) - DISTANCE_TOLERANCE_KM


def max_chord_km(left: Column, right: Column) -> Column:
    """Return an upper bound on the chord distance between points in two bounding boxes."""
    spans = (
        greatest(left["high"][a] - right["low"][a], right["high"][a] - left["low"][a])
        for a in AXES
    )
    return _euclidean_norm(spans) + DISTANCE_TOLERANCE_KM


def _euclidean_norm(components: Iterable[Column]) -> Column:
    x, y, z = (F.pow(value, 2) for value in components)
    return sqrt(x + y + z)
