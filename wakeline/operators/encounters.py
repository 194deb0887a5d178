"""Encounters: transponders that come close to each other at sea.

Two fixes meet when they are near in place and in time. Comparing all pairs is out
of the question, so space and time are divided into cells some times larger than the
limits. The earlier fix of a pair is copied to every cell that the limits around and
after it touch, the later stays in its own, and equal cells are joined: each pair that
can meet is compared exactly once. Larger cells mean fewer copies to shuffle, but more
pairs to compare.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.geo import haversine_m
from wakeline.functions.timefn import utc_date


def _cells(first: Column, last: Column, size: float) -> Column:
    """All cells from that of ``first`` to that of ``last``."""
    return F.explode(F.sequence(F.floor(first / size), F.floor(last / size)))


def vessel_encounters(fixes: DataFrame, max_km: float = 1.0, max_minutes: float = 10.0) -> DataFrame:
    """One row per two transponders and UTC day with at least one meeting.

    ``fixes`` (``mid``, ``time``, ``lon``, ``lat``) are those to compare. Two fixes of different
    transponders meet when they are at most ``max_minutes`` and ``max_km`` apart. A meeting
    counts for the day of its earlier fix. Returns ``mid_a`` (the smaller), ``mid_b``, ``day``,
    the earliest and latest time of any fix in the day's meetings, and their least distance.
    Repeated fixes change nothing, but each is compared.
    """
    reach_us = round(max_minutes * 60_000_000)
    radius_km = config.EARTH_RADIUS_M / 1000
    reach_lat = math.degrees(max_km / radius_km) * 1.000001
    # A degree of longitude is shorter further north, so its reach is taken at the cell's far edge.
    nearest_pole = F.least(F.abs("lat") + reach_lat, F.lit(89.9))
    reach_lon = F.lit(reach_lat) / F.cos(F.radians(nearest_pole))
    size_lat, size_lon, size_us = 4 * reach_lat, 10 * reach_lat, 4 * max(1, reach_us)

    points = fixes.select("mid", "lon", "lat", F.unix_micros("time").alias("us"))
    cell = {"cell_us": F.floor(F.col("us") / size_us), "cell_lat": F.floor(F.col("lat") / size_lat), "cell_lon": F.floor(F.col("lon") / size_lon)}
    own = points.select(F.struct("mid", "lon", "lat", "us").alias("b"), *[c.alias(name) for name, c in cell.items()])
    copied = (points.withColumn("cell_us", _cells(F.col("us"), F.col("us") + reach_us, size_us))
              .withColumn("cell_lat", _cells(F.col("lat") - reach_lat, F.col("lat") + reach_lat, size_lat))
              .withColumn("cell_lon", _cells(F.col("lon") - reach_lon, F.col("lon") + reach_lon, size_lon))
              .select(F.struct("mid", "lon", "lat", "us").alias("a"), *cell))
    a, b = F.col("a"), F.col("b")
    # Of two fixes at the same time, that of the smaller mid counts as the earlier.
    in_order = (a["us"] < b["us"]) | ((a["us"] == b["us"]) & (a["mid"] < b["mid"]))
    pairs = copied.join(own, list(cell)).filter((a["mid"] != b["mid"]) & in_order & (b["us"] - a["us"] <= reach_us))
    km = haversine_m(a["lon"], a["lat"], b["lon"], b["lat"]) / 1000
    met = pairs.select(F.least(a["mid"], b["mid"]).alias("mid_a"), F.greatest(a["mid"], b["mid"]).alias("mid_b"),
                       F.timestamp_micros(a["us"]).alias("first"), F.timestamp_micros(b["us"]).alias("last"), km.alias("km")).filter(F.col("km") <= max_km)
    return met.groupBy("mid_a", "mid_b", utc_date(F.col("first")).alias("day")).agg(
        F.min("first").alias("first_time"), F.max("last").alias("last_time"), F.min("km").alias("min_distance_km"))
