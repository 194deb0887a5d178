"""Streaming refresh of the published trail, and live map layers.

A new departure renumbers every older trip, so the trail is not an
append-only result and cannot be a streaming aggregation. The refresh
therefore (1) ingests the feed into a replay-safe ping history
(:func:`wakeline.streaming.pings.ingest_pings`), and (2) once the stream has
drained, brings the trail up to date with the history and the run clock and
publishes trail and directory as one snapshot version, manifest last. Only
transponders with other fixes, links or harbours than in the newest version are
computed anew. Step 2 runs even when nothing new arrived, because the cutoffs
move with the clock.

``live_map_layers`` watches the snapshot manifests as a file stream; for each
micro-batch it takes the newest version among the new manifests and, if it
is newer than the last version it published layers for, recomputes the map
layers of the standing selection over that version. Manifests appear only
when a version is complete, so unfinished versions are never seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wakeline import config
from wakeline.operators import layers
from wakeline.operators.sizing import materialize
from wakeline.plans.snapshots import update_trail_snapshot
from wakeline.plans.trail import default_selection
from wakeline.session import work_dir
from wakeline.sources.publish import MANIFESTS, latest_version, parse_manifest, publish, read_part
from wakeline.sources.tables import TableSet
from wakeline.streaming.pings import ANY_AGE, _run, ingest_pings, ping_stream, read_history


def refresh_from_stream(tables: TableSet, stream: DataFrame, history: str, checkpoint: str,
                        snapshots: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Drain the stream into the history, then publish a snapshot of the
    trail over everything received. Returns the published trail."""
    _run(ingest_pings(stream, history, checkpoint))
    pings = read_history(tables.spark, history)
    version = update_trail_snapshot(tables, snapshots, as_of, pings=pings)
    return read_part(tables.spark, version, "trail")


def refresh_trail_stream(spark: SparkSession, root: str, base: str | None = None,
                         as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Take in the table folder's pings as a stream and publish the trail
    over everything received."""
    base = base or work_dir(spark, "trail_stream")
    tables = TableSet(spark, root)
    stream = ping_stream(spark, tables.path("pings"))
    return refresh_from_stream(tables, stream, f"{base}/history", f"{base}/checkpoint",
                               f"{base}/snapshots", as_of)


MANIFEST_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def _layers_publisher(spark: SparkSession, snapshots: str, out: str, mids, max_trip: int):
    def each(batch: DataFrame, batch_id: int) -> None:
        # The batch holds manifest texts only: one small row per new version.
        texts = [r["value"] for r in batch.select("value").collect()]
        if not texts:
            return
        newest = max((parse_manifest(t) for t in texts), key=lambda v: (v.key, v.committed_us))
        done = latest_version(spark, out)
        # Each manifest arrives once, so one with the key of the current layers
        # is that version published again.
        if done is not None and done.key > newest.key:
            return
        trail = read_part(spark, newest, "trail")
        directory = read_part(spark, newest, "directory")
        selection = materialize(default_selection(trail, mids, max_trip, directory=directory), "selection")
        publish(spark, out, newest.key, {"result": layers.map_layers(selection)})
    return each


def watch_snapshots(spark: SparkSession, snapshots: str, out: str, checkpoint: str, mids=None,
                    max_trip: int = 0, available_now: bool = True, processing_time: str | None = None):
    """Start the stream that keeps ``out`` equal to the map layers of the
    newest complete snapshot version."""
    manifests = (spark.readStream.schema(MANIFEST_SCHEMA).option("wholetext", "true").option("maxFileAge", ANY_AGE)
                 .text(f"{snapshots.rstrip('/')}/{MANIFESTS}"))
    writer = (manifests.writeStream.foreachBatch(_layers_publisher(spark, snapshots, out, mids, max_trip))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def live_map_layers_over(spark: SparkSession, snapshots: str, base: str | None = None, mids=None,
                         max_trip: int = 0) -> DataFrame:
    """Bring the live layers up to date with ``snapshots`` and return them."""
    base = base or work_dir(spark, "live_layers")
    _run(watch_snapshots(spark, snapshots, f"{base}/out", f"{base}/checkpoint", mids, max_trip))
    version = latest_version(spark, f"{base}/out")
    if version is None:
        raise FileNotFoundError(f"no snapshot published under {snapshots}")
    return read_part(spark, version, "result")

