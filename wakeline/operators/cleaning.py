"""Cleaning and annotating position fixes.

Each function keeps every column it does not document and is a narrow
transformation except ``dedupe_pings`` (one shuffle on all columns, which has
no hot key since it hashes whole rows) and ``add_time_extent`` (a partial
aggregation per transponder joined back as a broadcast).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.timefn import age_days, lookback_cutoff
from wakeline.operators.sequence import CHUNK, one_per_fix
from wakeline.operators.sizing import bounded_broadcast
from wakeline.schemas import PING_COLUMNS


def dedupe_pings(pings: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column (null equals null,
    NaN equals NaN). Rows equal in ``mid`` and ``time`` but different
    elsewhere, such as a re-received fix with a later ``rectime``, all stay.

    Rows with track chunks are compared with the row before in track order. The steps on
    tracks need that order anyway, so no task holds a second copy of its rows."""
    if CHUNK not in pings.columns:
        return pings.distinct()
    # Adding zero turns -0.0, which counts as equal, into 0.0 as distinct() does.
    same_zero = {c: F.col(c) + 0.0 for c, kind in pings.dtypes if kind == "double"}
    return one_per_fix(pings.withColumns(same_zero), [c for c in pings.columns if c not in ("mid", CHUNK)])


def in_area(lon: Column, lat: Column, lon_range=config.AREA_LON, lat_range=config.AREA_LAT) -> Column:
    """Closed-box test; null or NaN coordinates are outside."""
    return (lon.between(lon_range[0], lon_range[1]) & lat.between(lat_range[0], lat_range[1])
            & ~F.isnan(lon) & ~F.isnan(lat))


def filter_area(pings: DataFrame, lon_range=config.AREA_LON, lat_range=config.AREA_LAT) -> DataFrame:
    """Keep fixes inside the working area, bounds included."""
    return pings.filter(F.coalesce(in_area(F.col("lon"), F.col("lat"), lon_range, lat_range), F.lit(False)))


def capped_speed(speed: Column, cap: float = config.SPEED_CAP_KNOTS) -> Column:
    """Speed clamped from above; null and NaN give null."""
    clean = F.nanvl(speed, F.lit(None).cast("double"))
    return F.when(clean > F.lit(cap), F.lit(cap)).otherwise(clean)


def cap_speed(pings: DataFrame, cap: float = config.SPEED_CAP_KNOTS) -> DataFrame:
    """Clamp reported speed to ``cap`` knots; other columns unchanged."""
    return pings.withColumn("speed", capped_speed(F.col("speed"), cap))


def reported_in_harbour() -> Column:
    """True when the feed sent a harbour code or an in/out marker.

    Any text counts as present, empty or blank included."""
    return F.col("hid").isNotNull() | F.col("io").isNotNull()


def flag_reported_harbour(pings: DataFrame, name: str = "reported_in_harbour") -> DataFrame:
    """Add a flag for fixes the feed itself reports as in harbour."""
    return pings.withColumn(name, reported_in_harbour())


def filter_lookback(pings: DataFrame, as_of=config.DEFAULT_AS_OF, months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """Keep fixes recorded (``rectime``) at or after midnight of the run date
    moved back ``months`` calendar months. ``time`` is not consulted."""
    return pings.filter(F.col("rectime") >= F.lit(lookback_cutoff(as_of, months)))


def add_age_days(pings: DataFrame, as_of=config.DEFAULT_AS_OF, name: str = "days") -> DataFrame:
    """Add whole calendar days from the fix's UTC date to the run date."""
    return pings.withColumn(name, age_days(F.col("time"), as_of))


def time_extent(pings: DataFrame) -> DataFrame:
    """First and last fix time and row count of every transponder."""
    return pings.groupBy("mid").agg(
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def add_time_extent(pings: DataFrame, extent: DataFrame | None = None) -> DataFrame:
    """Add each row's transponder's ``min_time`` and ``max_time``."""
    if extent is None:
        extent = time_extent(pings)
    extent = bounded_broadcast(extent.select("mid", "min_time", "max_time"), "time_extent")
    return pings.join(extent, "mid", "left")


def clean_pings(pings: DataFrame, lon_range=config.AREA_LON, lat_range=config.AREA_LAT) -> DataFrame:
    """The distinct fixes inside the working area: the input of the track
    operators (trip segmentation, outliers, harbour visits)."""
    return filter_area(dedupe_pings(pings.select(*PING_COLUMNS)), lon_range, lat_range)
