"""Distances, polygons and hexagon cells on latitude and longitude in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    asin,
    cos,
    floor,
    get,
    hypot,
    lit,
    radians,
    sin,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from tallyhouse.functions.columns import Expression, as_column

EARTH_RADIUS_METRES = 6_378_137


def great_circle_metres(
    lat1: Expression, lng1: Expression, lat2: Expression, lng2: Expression
) -> Column:
    """Return the haversine distance; exactly 0 for equal points, null if any coordinate is null."""
    lat1, lng1, lat2, lng2 = (radians(as_column(c)) for c in (lat1, lng1, lat2, lng2))
    haversine = (
        sin((lat2 - lat1) / 2) ** 2
        + cos(lat1) * cos(lat2) * sin((lng2 - lng1) / 2) ** 2
    )
    # Rounding can push antipodal points just past 1. Avoid ``least``, which turns a null into 1.
    clamped = when(haversine > 1, 1.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(clamped))


def polygon_edges(points: Expression) -> Column:
    """Return a polygon's ``(lat1, lng1, lat2, lng2)`` edges, including the closing edge."""
    points = as_column(points)

    def build_edge(point: Column, index: Column) -> Column:
        next_point = get(points, (index + 1) % size(points))
        return struct(
            point["lat"].alias("lat1"),
            point["lng"].alias("lng1"),
            next_point["lat"].alias("lat2"),
            next_point["lng"].alias("lng2"),
        )

    return transform(points, build_edge)


def point_in_polygon(edges: Expression, lat: Expression, lng: Expression) -> Column:
    """Test whether a point is inside a polygon by eastward ray casting (even-odd rule).

    Edges are half-open, so a point on a boundary shared by two polygons lies in exactly one.
    """
    lat, lng = as_column(lat), as_column(lng)

    def toggle_on_crossing(inside: Column, edge: Column) -> Column:
        lat1, lng1, lat2, lng2 = (
            edge[name] for name in ("lat1", "lng1", "lat2", "lng2")
        )
        edge_lng = lng1 + (lat - lat1) * (lng2 - lng1) / (lat2 - lat1)
        return when((lat1 > lat) != (lat2 > lat), inside != (lng < edge_lng)).otherwise(
            inside
        )

    return aggregate(as_column(edges), lit(False), toggle_on_crossing)


def hexagon_cell(lat: Expression, lng: Expression, side_degrees: float) -> Column:
    """Return the axial coordinates ``(q, r)`` of the pointy-top hexagon containing a point.

    The centre of a cell has longitude ``side * sqrt(3) * (q + r / 2)`` and latitude
    ``1.5 * side * r``. The nearest centre lies in the row just below or just above the point.
    """
    lat, lng = as_column(lat).cast("double"), as_column(lng).cast("double")
    width = side_degrees * math.sqrt(3)
    height = side_degrees * 1.5

    def find_nearest_in_row(r: Column) -> tuple[Column, Column]:
        q = floor(lng / width - r / 2 + 0.5)
        distance = hypot(lng - width * (q + r / 2), lat - height * r)
        return struct(q.alias("q"), r.alias("r")), distance

    row_below = floor(lat / height)
    cell_below, distance_below = find_nearest_in_row(row_below)
    cell_above, distance_above = find_nearest_in_row(row_below + 1)
    return when(distance_below <= distance_above, cell_below).otherwise(cell_above)
