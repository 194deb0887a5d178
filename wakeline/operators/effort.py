"""Fishing effort: time and distance that vessels spend at sea.

A leg joins consecutive fixes of a transponder and is at sea unless both ends
are in harbour. Effort is measured in the time of legs, not in fixes, so a
transponder that reports more often gains no weight. Times are added up in whole
microseconds, so sums are exact in any order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.geo import haversine_m
from wakeline.functions.timefn import utc_date
from wakeline.operators.sequence import DAY_US, one_per_fix, with_neighbours
from wakeline.schemas import TRACK_ORDER

HOUR_US = 3_600_000_000

#: Size of a heat map cell in degrees.
CELL_LON, CELL_LAT = 0.25, 0.125


def legs_at_sea(tagged: DataFrame, split: bool | DataFrame, *keep: str, order: Sequence[str] = TRACK_ORDER) -> DataFrame:
    """Legs at sea of harbour-tagged fixes with track chunks: ``mid``, the
    ``start`` and ``end`` fix (lon, lat, time), ``us`` and ``km``.

    Rows of one fix (a fix inside overlapping polygons) count as one fix. ``keep``
    names further columns, the same in all rows of a fix, that its end carries.
    """
    fixes = one_per_fix(tagged, order, inside=F.max(F.col("harbour").isNotNull()))
    fixes = with_neighbours(fixes, order, ["lon", "lat", "time", "inside", *keep], split=split)
    start, end = F.struct("lon", "lat", "time"), F.col("_next")
    metres = haversine_m(F.col("lon"), F.col("lat"), end["lon"], end["lat"], radius_m=config.EARTH_RADIUS_M)
    return fixes.filter(end.isNotNull() & ~(F.col("inside") & end["inside"])).select(
        "mid", start.alias("start"), end.alias("end"),
        (F.unix_micros(end["time"]) - F.unix_micros("time")).alias("us"), (metres / 1000).alias("km"), *[end[c].alias(c) for c in keep])


def vessel_legs(legs: DataFrame, assignments: DataFrame) -> DataFrame:
    """``legs`` with each vessel (``vid``) that one assignment of the transponder
    names over the whole leg; once for each vessel, however many rows say so."""
    rows = assignments.filter("vid IS NOT NULL AND d1 <= d2").select("mid", "vid", "d1", "d2").distinct()
    covered = (F.col("a.mid") == F.col("l.mid")) & (F.col("a.vid") == F.col("l.vid")) & (
        F.col("a.d1") <= F.col("l.start.time")) & (F.col("a.d2") >= F.col("l.end.time"))
    return legs.join(rows.select("mid", "vid").distinct(), "mid").alias("l").join(rows.alias("a"), covered, "left_semi")


def days_at_sea(legs: DataFrame) -> DataFrame:
    """Hours at sea and distance sailed per ``vid`` and UTC day.

    A leg over midnight is divided in proportion to time. Of several
    transponders on a vessel the greatest sum counts, so none counts twice.
    """
    first, last = F.unix_micros("start.time"), F.unix_micros("end.time")
    begin = F.col("_day") * DAY_US
    part = F.least(last, begin + DAY_US) - F.greatest(first, begin)
    share = F.when(F.col("us") > 0, part / F.col("us")).otherwise(1.0)
    per_mid = (legs.withColumn("_day", F.explode(F.sequence(F.floor(first / DAY_US), F.floor(last / DAY_US))))
               .groupBy("vid", "mid", "_day").agg(F.sum(part).alias("us"), F.sum(F.col("km") * share).alias("km")))
    return (per_mid.groupBy("vid", "_day").agg(F.max("us").alias("us"), F.max("km").alias("distance_km")).filter("us > 0")
            .select("vid", F.date_add(F.lit("1970-01-01").cast("date"), F.col("_day").cast("int")).alias("day"),
                    (F.col("us") / HOUR_US).alias("hours_at_sea"), "distance_km"))


def _corner(value: Column, size: float) -> Column:
    return F.floor(value / size) * F.lit(size)


def leg_ends(legs: DataFrame, *keep: str) -> DataFrame:
    """Both ends of each leg: ``mid``, ``us``, ``time`` and the south-west corner of their
    grid cell, with the columns in ``keep``. Half of the leg's time belongs to each."""
    ends = legs.select("mid", "us", *keep, F.explode(F.array(
        F.struct("start.lon", "start.lat", "start.time"), F.struct("end.lon", "end.lat", "end.time"))).alias("at"))
    return ends.select("mid", "us", *keep, "at.time", _corner(F.col("at.lon"), CELL_LON).alias("cell_lon"),
                       _corner(F.col("at.lat"), CELL_LAT).alias("cell_lat"))


def effort_grid(legs: DataFrame) -> DataFrame:
    """Hours at sea and transponders per grid cell and month. Half of a leg's
    time goes to the cell and month of each of its ends."""
    month = F.trunc(utc_date(F.col("time")), "month").alias("month")
    per_mid = leg_ends(legs).groupBy("cell_lon", "cell_lat", month, "mid").agg(F.sum("us").alias("us")).filter("us > 0")
    return per_mid.groupBy("cell_lon", "cell_lat", "month").agg(
        (F.sum("us") / (2 * HOUR_US)).alias("hours"), F.count(F.lit(1)).alias("n_transponders"))
