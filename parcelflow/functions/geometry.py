"""Column expressions for coordinates, distances and GeoJSON geometries.

A parsed geometry is an array of polygons, a polygon is an array of rings with the exterior ring
first, and a ring is an array of `[x, y]` coordinates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    atan,
    concat,
    cos,
    degrees,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    hypot,
    least,
    lit,
    radians,
    sin,
    sinh,
    sqrt,
    transform,
    try_divide,
    when,
)

from parcelflow.functions.arithmetic import clamp
from parcelflow.functions.columns import as_column, null_to_false

EARTH_RADIUS_M = 6_371_000.0
WEB_MERCATOR_RADIUS_M = 6_378_137.0

# Coordinates are first read as a string because their nesting depth depends on the geometry type.
GEOMETRY_SCHEMA = "struct<type: string, coordinates: string>"
_POLYGON_SCHEMA = "array<array<array<double>>>"


class Point(NamedTuple):
    """A pair of coordinate columns. In degrees, x is the longitude and y the latitude."""

    x: Column
    y: Column


def make_point(x: Column | str = "longitude", y: Column | str = "latitude") -> Point:
    return Point(as_column(x), as_column(y))


def has_coordinates(point: Point) -> Column:
    return point.x.isNotNull() & point.y.isNotNull()


def is_plausible_location(point: Point) -> Column:
    """Check that a point is in the northern and western hemispheres, where the market is."""
    return null_to_false(
        (point.y > 0) & (point.y <= 90) & (point.x >= -180) & (point.x < 0)
    )


def parse_geometry(geometry: Column | str) -> Column:
    """Parse a `GEOMETRY_SCHEMA` Polygon or MultiPolygon into polygons. Other input returns null."""
    geometry = as_column(geometry)
    geometry_type = geometry["type"]
    coords_json = geometry["coordinates"]
    polygons_json = when(geometry_type == "MultiPolygon", coords_json).when(
        geometry_type == "Polygon", concat(lit("["), coords_json, lit("]"))
    )
    return from_json(
        polygons_json, f"array<{_POLYGON_SCHEMA}>", {"allowNonNumericNumbers": "false"}
    )


def flatten_coordinates(polygons: Column | str) -> Column:
    """Flatten a geometry into a single array of vertices."""
    return flatten(flatten(polygons))


def has_valid_coordinates(polygons: Column | str) -> Column:
    """Check that a geometry is non-null and every vertex has both coordinates."""
    return null_to_false(
        forall(
            flatten_coordinates(polygons),
            lambda vertex: (get(vertex, 0) + get(vertex, 1)).isNotNull(),
        )
    )


def web_mercator_to_degrees(polygons: Column | str) -> Column:
    def to_degrees(vertex: Column) -> Column:
        x = get(vertex, 0) / WEB_MERCATOR_RADIUS_M
        y = get(vertex, 1) / WEB_MERCATOR_RADIUS_M
        return array(degrees(x), degrees(atan(sinh(y))))

    return transform(
        polygons,
        lambda polygon: transform(polygon, lambda ring: transform(ring, to_degrees)),
    )


def haversine_m(a: Point, b: Point) -> Column:
    """Return the great-circle distance in metres between two points given in degrees."""
    lat_term = F.pow(sin(radians(b.y - a.y) / 2), 2)
    lon_term = F.pow(sin(radians(b.x - a.x) / 2), 2)
    half_chord = sqrt(lat_term + cos(radians(a.y)) * cos(radians(b.y)) * lon_term)
    return 2 * EARTH_RADIUS_M * asin(clamp(half_chord, 0.0, 1.0))


def to_geocentric_m(point: Point) -> dict[str, Column]:
    """Convert a point to geocentric x, y and z coordinates in metres.

    Euclidean distance in this space preserves the ordering of great-circle distances, even at
    the poles and the antimeridian.
    """
    longitude = radians(point.x)
    latitude = radians(point.y)
    return {
        "x": EARTH_RADIUS_M * cos(latitude) * cos(longitude),
        "y": EARTH_RADIUS_M * cos(latitude) * sin(longitude),
        "z": EARTH_RADIUS_M * sin(latitude),
    }


def distance_to_segment(point: Point, start: Point, end: Point) -> Column:
    """Return the minimum planar distance from a point to a line segment."""
    segment_dx = end.x - start.x
    segment_dy = end.y - start.y
    dx, dy = point.x - start.x, point.y - start.y
    fraction = try_divide(
        dx * segment_dx + dy * segment_dy,
        segment_dx * segment_dx + segment_dy * segment_dy,
    )
    fraction = least(greatest(fraction, lit(0.0)), lit(1.0))
    return hypot(dx - fraction * segment_dx, dy - fraction * segment_dy)
