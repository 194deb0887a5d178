"""Declared schemas of the input tables and the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])
RING = T.ArrayType(POINT)
POLYGON = T.ArrayType(RING)

PINGS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("rectime", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("hid", T.LongType()),
    T.StructField("io", T.StringType()),
])
PING_COLUMNS = tuple(f.name for f in PINGS.fields)

# Order of the fixes of one transponder: oldest first, ties broken by every
# other column, nulls first.
TRACK_ORDER = ("time", "rectime", "lon", "lat", "speed", "heading", "hid", "io")

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("vid", T.LongType()),
    T.StructField("datel", T.DateType()),
    T.StructField("gid_ln", T.IntegerType()),
])

CATCHES = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("sid", T.IntegerType()),
])

ASSIGNMENTS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("vid", T.LongType()),
    T.StructField("d1", T.TimestampType()),
    T.StructField("d2", T.TimestampType()),
])

REGISTRY = T.StructType([
    T.StructField("vid", T.LongType()),
    T.StructField("vessel", T.StringType()),
])

HARBOURS = T.StructType([
    T.StructField("harbour", T.StringType()),
    T.StructField("rings", POLYGON),
])

ROUTES = T.StructType([
    T.StructField("route_id", T.LongType()),
    T.StructField("path", RING),
])

HARBOUR_CODES = T.StructType([
    T.StructField("hid", T.LongType()),
    T.StructField("harbour", T.StringType()),
])

TABLES = {
    "pings": PINGS,
    "stations": STATIONS,
    "catches": CATCHES,
    "assignments": ASSIGNMENTS,
    "registry": REGISTRY,
    "harbours": HARBOURS,
    "routes": ROUTES,
    "harbour_codes": HARBOUR_CODES,
}

FLEET = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("vid", T.LongType()),
    T.StructField("vessel", T.StringType()),
    T.StructField("is_foreign", T.BooleanType()),
    T.StructField("d1", T.TimestampType()),
    T.StructField("d2", T.TimestampType()),
])

TRAIL = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("rectime", T.TimestampType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("max_time", T.TimestampType()),
    T.StructField("min_time", T.TimestampType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("trip", T.LongType()),
    T.StructField("vid", T.LongType()),
    T.StructField("vessel", T.StringType()),
    T.StructField("is_foreign", T.BooleanType()),
    T.StructField("d1", T.TimestampType()),
    T.StructField("d2", T.TimestampType()),
    T.StructField("geometry", POINT),
])
TRAIL_COLUMNS = tuple(f.name for f in TRAIL.fields)

DIRECTORY = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("vessel", T.StringType()),
    T.StructField("is_foreign", T.BooleanType()),
])

MAP_LAYERS = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("vessel", T.StringType()),
    T.StructField("mid", T.LongType()),
    T.StructField("vid", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("speed_frac", T.DoubleType()),
    T.StructField("n_points", T.IntegerType()),
    T.StructField("path", RING),
])
