"""Geometry as column expressions: points, great-circle distance, polygons.

Points are ``STRUCT<lon DOUBLE, lat DOUBLE>`` in WGS 84 degrees; a polygon is
an array of closed rings, the first the outline and the rest holes. Polygon
edges are straight lines in longitude-latitude degrees, which suits
harbour-sized shapes (not the poles or the antimeridian).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.config import EARTH_RADIUS_M, METRES_PER_NAUTICAL_MILE
from wakeline.functions.timefn import MICROS_PER_HOUR


def make_point(lon: Column | str = "lon", lat: Column | str = "lat") -> Column:
    """A WGS 84 point struct from longitude and latitude."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    return F.struct(lon.alias("lon"), lat.alias("lat"))


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    rad = math.pi / 180.0
    dlat = (lat2 - lat1) * rad
    dlon = (lon2 - lon1) * rad
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(lat1 * rad) * F.cos(lat2 * rad) * F.pow(F.sin(dlon / 2), 2))
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def too_fast(lon1: Column, lat1: Column, t1: Column, lon2: Column, lat2: Column, t2: Column,
             max_knots: float) -> Column:
    """Whether the leg from fix 1 to fix 2 needs more than ``max_knots``.

    Compared as ``distance > speed x elapsed`` without dividing, so equal
    times are safe: then the leg is too fast exactly when the positions differ.
    """
    elapsed_us = F.unix_micros(t2) - F.unix_micros(t1)
    distance = haversine_m(lon1, lat1, lon2, lat2)
    limit_m_per_us = max_knots * METRES_PER_NAUTICAL_MILE / MICROS_PER_HOUR
    return F.when(elapsed_us == 0, (lon1 != lon2) | (lat1 != lat2)).otherwise(
        distance > F.lit(limit_m_per_us) * elapsed_us)


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as ``STRUCT<ax, ay, bx, by>``."""
    def edges_of(ring: Column) -> Column:
        n = F.size(ring) - 1
        return F.zip_with(
            F.slice(ring, 1, n), F.slice(ring, 2, n),
            lambda a, b: F.struct(a["lon"].alias("ax"), a["lat"].alias("ay"),
                                  b["lon"].alias("bx"), b["lat"].alias("by")))
    return F.flatten(F.transform(F.filter(rings, lambda r: F.size(r) >= 2), edges_of))


def _cross(e: Column, x: Column, y: Column) -> Column:
    # z of (b - a) x (p - a): positive when p lies left of the directed edge a->b
    return (e["bx"] - e["ax"]) * (y - e["ay"]) - (x - e["ax"]) * (e["by"] - e["ay"])


def point_on_edges(x: Column, y: Column, edges: Column) -> Column:
    """Whether the point lies on any edge (collinear and within its box)."""
    return F.exists(edges, lambda e: (
        (_cross(e, x, y) == 0)
        & (x >= F.least(e["ax"], e["bx"])) & (x <= F.greatest(e["ax"], e["bx"]))
        & (y >= F.least(e["ay"], e["by"])) & (y <= F.greatest(e["ay"], e["by"]))))


def ray_crossings(x: Column, y: Column, edges: Column) -> Column:
    """Edges crossed by a ray from the point towards increasing longitude."""
    def crossing(e: Column) -> Column:
        straddles = (e["ay"] > y) != (e["by"] > y)
        return F.when(straddles & ((_cross(e, x, y) > 0) == (e["by"] > e["ay"])), 1).otherwise(0)
    return F.aggregate(edges, F.lit(0), lambda acc, e: acc + crossing(e))


def point_in_polygon(x: Column, y: Column, edges: Column) -> Column:
    """Inside the outline and outside every hole, or on the edge of any ring."""
    return point_on_edges(x, y, edges) | (ray_crossings(x, y, edges) % 2 == 1)


def grid_cell(value: Column, cell_deg: float) -> Column:
    """Index of the grid cell of a coordinate."""
    return F.floor(value / F.lit(cell_deg))
