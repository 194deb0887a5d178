"""GeoJSON features of the map layers, built as JSON text on the executors.

Each feature is ``to_json`` of a struct, so nothing passes through the Spark
driver. Null properties are written as JSON null (``ignoreNullFields`` off),
times as ISO 8601 UTC text with microseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.timefn import iso_utc

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _coords(point: Column) -> Column:
    return F.array(point["lon"], point["lat"])


def point_geometry(lon: Column, lat: Column) -> Column:
    return F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates"))


def line_geometry(path: Column) -> Column:
    """A LineString of the path, or a Point when it has a single vertex."""
    return F.when(
        F.size(path) == 1,
        F.to_json(F.struct(F.lit("Point").alias("type"), _coords(F.element_at(path, 1)).alias("coordinates"))),
    ).otherwise(
        F.to_json(F.struct(F.lit("LineString").alias("type"),
                           F.transform(path, _coords).alias("coordinates"))))


def feature(geometry_json: Column, properties: Column) -> Column:
    """A GeoJSON Feature as JSON text from geometry JSON and a properties struct."""
    props = F.to_json(properties, _JSON_OPTIONS)
    return F.concat(F.lit('{"type":"Feature","geometry":'), geometry_json,
                    F.lit(',"properties":'), props, F.lit("}"))


def path_features(paths: DataFrame) -> DataFrame:
    """Features of the path layer (``vessel, n_points, path``)."""
    props = F.struct(F.col("vessel"), F.col("n_points"))
    return paths.select(feature(line_geometry(F.col("path")), props).alias("feature"))


def point_features(points: DataFrame) -> DataFrame:
    """Features of the point layer."""
    props = F.struct("mid", "vid", "vessel", iso_utc(F.col("time")).alias("time"), "speed", "speed_frac")
    geom = F.to_json(point_geometry(F.col("lon"), F.col("lat")))
    return points.select(feature(geom, props).alias("feature"))


def last_position_features(last: DataFrame, labels: dict[str, str] = config.LAST_POSITION_LABELS) -> DataFrame:
    """Features of the last-position layer: full-precision point, display
    labels for the fields, rounded coordinates."""
    props = F.struct(
        F.col("vessel").alias(labels["vessel"]),
        F.col("vid").alias(labels["vid"]),
        iso_utc(F.col("time")).alias(labels["time"]),
        F.col("speed").alias(labels["speed"]),
        F.col("heading").alias(labels["heading"]),
        F.col("lon"), F.col("lat"))
    geom = F.to_json(point_geometry(F.col("geometry.lon"), F.col("geometry.lat")))
    return last.select(feature(geom, props).alias("feature"))


def route_features(routes: DataFrame) -> DataFrame:
    """Features of the static overlay lines. Vertices without a full position
    are left out; a line without any keeps its feature, with a null geometry."""
    def placed(p: Column) -> Column:
        return F.coalesce(~F.isnan(p["lon"]) & ~F.isnan(p["lat"]) & p["lon"].isNotNull() & p["lat"].isNotNull(), F.lit(False))

    path = F.filter(F.coalesce("path", F.array().cast(routes.schema["path"].dataType)), placed)
    geometry = F.when(F.size(path) == 0, F.lit("null")).otherwise(line_geometry(path))
    return routes.select(feature(geometry, F.struct("route_id")).alias("feature"))
