"""Publishing and reading trail snapshots, and exporting map features.

A snapshot version holds the trail and the vessel directory of one run clock.
Both are written before the version's manifest, so readers never see a
version half written; older versions stay readable (see
:mod:`wakeline.sources.publish`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import config
from wakeline.operators import layers
from wakeline.operators.sizing import materialize, temporary_tables
from wakeline.plans.trail import TRAIL_INPUTS, default_selection, relink_changed, run_trail, trail_of
from wakeline.session import work_dir
from wakeline.sources import geojson
from wakeline.sources.publish import Version, latest_version, publication_key, publish, read_part, version_key
from wakeline.sources.tables import TableSet

LAYERS = ("path", "point", "last")


def publish_trail_snapshot(tables: TableSet, snapshots: str, as_of=config.DEFAULT_AS_OF,
                           pings: DataFrame | None = None, stop_before_manifest: bool = False) -> Version:
    """Compute the trail for ``as_of`` and publish it with its directory as
    one snapshot version. Inputs are checked before anything is written."""
    tables.check(TRAIL_INPUTS if pings is None else [t for t in TRAIL_INPUTS if t != "pings"])
    with temporary_tables(tables.spark):
        parts = {
            "trail": run_trail(tables, as_of, pings=pings).trail,
            "directory": lambda done: layers.vessel_directory(done["trail"]),
        }
        return publish(tables.spark, snapshots, version_key(as_of), parts, stop_before_manifest=stop_before_manifest)


def update_trail_snapshot(tables: TableSet, snapshots: str, as_of=config.DEFAULT_AS_OF, pings: DataFrame | None = None) -> Version:
    """Publish the same trail and directory as ``publish_trail_snapshot``, computing only the
    transponders that changed since the newest version.

    The version also holds what the next update starts from: the linked fixes (``linked``)
    and a digest of what each transponder's depend on (``inputs``).
    """
    tables.check(TRAIL_INPUTS if pings is None else [t for t in TRAIL_INPUTS if t != "pings"])
    newest = latest_version(tables.spark, snapshots)
    before = None
    if newest is not None and {"inputs", "linked"} <= newest.parts.keys():
        before = read_part(tables.spark, newest, "inputs"), read_part(tables.spark, newest, "linked")
    with temporary_tables(tables.spark):
        inputs, linked = relink_changed(tables, as_of, pings, before)
        return publish(tables.spark, snapshots, version_key(as_of), {
            "inputs": inputs,
            "linked": linked,
            "trail": lambda done: trail_of(done["linked"], as_of),
            "directory": lambda done: layers.vessel_directory(done["trail"]),
        })


def read_snapshot(spark: SparkSession, snapshots: str, part: str = "trail") -> DataFrame:
    """A part of the newest complete snapshot version."""
    version = latest_version(spark, snapshots)
    if version is None:
        raise FileNotFoundError(f"no complete snapshot under {snapshots}")
    return read_part(spark, version, part)


def refresh_snapshot(spark: SparkSession, root: str, snapshots: str | None = None,
                     as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Scheduled batch run: publish a new snapshot version for ``as_of`` and
    return the trail rows it published."""
    snapshots = snapshots or work_dir(spark, "snapshots")
    version = publish_trail_snapshot(TableSet(spark, root), snapshots, as_of)
    return read_part(spark, version, "trail")


def selection_layers(selection: DataFrame) -> dict[str, DataFrame]:
    """GeoJSON features of the three layers of one selection."""
    return {
        "path": geojson.path_features(layers.vessel_paths(selection)),
        "point": geojson.point_features(layers.trail_points(selection)),
        "last": geojson.last_position_features(layers.last_positions(selection)),
    }


def read_features(spark: SparkSession, version: Version) -> DataFrame:
    """Features of a published export, one row per line, with its layer."""
    out = None
    for layer in LAYERS:
        df = read_part(spark, version, layer).select(F.lit(layer).alias("layer"), F.col("value").alias("feature"))
        out = df if out is None else out.unionByName(df)
    return out


def export_map_features(spark: SparkSession, root: str, out: str | None = None, mids=None,
                        max_trip: int = 0, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Write the layers of a selection as GeoJSON feature lines, one text
    folder per layer; the new export replaces the previous one as a whole
    whatever its run clock (readers follow the newest manifest). Returns the written features."""
    out = out or work_dir(spark, "map_features")
    run = run_trail(TableSet(spark, root), as_of)
    selection = materialize(default_selection(run.trail, mids, max_trip), "selection")
    features = selection_layers(selection)
    version = publish(spark, out, publication_key(), features, formats={k: "text" for k in features})
    return read_features(spark, version)


def export_route_overlay(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the static overlay lines as GeoJSON feature lines, a map layer of
    its own; a new export replaces the previous one. Returns the written features."""
    out = out or work_dir(spark, "route_overlay")
    features = geojson.route_features(TableSet(spark, root).routes())
    version = publish(spark, out, publication_key(), {"route": features}, formats={"route": "text"})
    return read_part(spark, version, "route").select(
        F.get_json_object("value", "$.properties.route_id").cast("long").alias("route_id"), F.col("value").alias("feature"))
