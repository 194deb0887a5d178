"""The published trail and the dashboard queries over it.

``run_trail`` is the scheduled batch computation, in this order (the order
changes the answer):

1. pick the fleet and fetch its transponders' fixes recorded in the lookback;
2. clean them: drop repeats and out-of-area fixes, cap speed, add age in days;
   these rows are written once (the plan branches here);
3. per transponder: time extent and track chunks from one aggregation;
4. tag harbours (with the eastern override), flag speed spikes and number
   trips; a fix inside two polygons is two rows by then, so it is never a spike;
5. drop the spikes, keep trips 0 to 3, attach the vessel valid at each fix;
   written once more (the plan branches again);
6. renumber trips per vessel and drop stale foreign or unregistered vessels.

``min_time``, ``max_time`` and ``days`` keep their cleaning-time values, so
they predate outlier removal.

Materialization points cut the lineage at the two branches, so a lost
executor recomputes from written files and the heavy steps run once. The
per-vessel steps aggregate to one row per vessel (partial aggregation, safe
when all unmatched fixes share a null vessel id) and join back as broadcasts
of counted size.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.geo import make_point
from wakeline.functions.timefn import age_days, lookback_cutoff, parse_as_of
from wakeline.operators import harbours as harbour_ops
from wakeline.operators import identity, layers, replay, simplify, trips
from wakeline.operators.fleet import valid_transponders
from wakeline.operators.outliers import drop_outliers, flag_speed_outliers
from wakeline.operators.sequence import Chunked, chunk_rows, resolve_rows_per_chunk, track_stats, whole_tracks
from wakeline.operators.sizing import bounded_broadcast, bounded_broadcast_with, materialize
from wakeline.plans.fleet import clean_fixes, fetch_fleet_pings, fleet_of
from wakeline.schemas import PING_COLUMNS, TRAIL_COLUMNS
from wakeline.sources.tables import TableSet, nan_to_null

TRAIL_INPUTS = ("pings", "stations", "catches", "assignments", "registry", "harbours")


@dataclass
class TrailRun:
    """The stages of one trail computation."""

    fleet: DataFrame
    clean: DataFrame
    linked: DataFrame
    trail: DataFrame


def clean_with_extent(clean: DataFrame, rows_per_chunk: int | None = None) -> Chunked:
    """Add ``min_time``, ``max_time`` and the track ``_chunk`` from one
    aggregation, joined back as a counted broadcast."""
    rows_per_chunk = resolve_rows_per_chunk(clean.sparkSession, rows_per_chunk)
    stats = track_stats(clean)
    extents = stats.groupBy("mid").agg(
        F.min("_t0").alias("min_time"), F.max("_t1").alias("max_time"), F.sum("_n").alias("_n"))
    extents, seen = bounded_broadcast_with(extents, "track_extent", also={"longest": F.max("_n")})
    rows = clean.join(extents.drop("_n"), "mid", "left")
    if (seen["longest"] or 0) <= rows_per_chunk:
        return whole_tracks(rows)
    return chunk_rows(rows, rows_per_chunk=rows_per_chunk, stats=stats, write=False)


def lookback_fixes(tables: TableSet, fleet: DataFrame, as_of=config.DEFAULT_AS_OF, months: int = config.LOOKBACK_MONTHS,
                   pings: DataFrame | None = None) -> DataFrame:
    """Raw fixes of the fleet's transponders recorded in the lookback, from ``pings``
    if given (the streaming refresh passes its history), else from the ping table."""
    if pings is None:
        return fetch_fleet_pings(tables, fleet, as_of, months)
    cutoff = lookback_cutoff(as_of, months)
    if "rec_date" in pings.columns:
        # a history partitioned by the record date: the implied date
        # filter lets Spark skip every partition before the lookback
        pings = pings.filter(F.col("rec_date") >= F.lit(cutoff.date()))
    return nan_to_null(pings.select(*PING_COLUMNS)
                       .filter(F.col("rectime") >= F.lit(cutoff))
                       .join(bounded_broadcast(valid_transponders(fleet), "transponders"), "mid", "left_semi"))


def link_tracks(tables: TableSet, fleet: DataFrame, raw: DataFrame, as_of=config.DEFAULT_AS_OF,
                keep_trips: int = config.KEEP_TRIPS, max_knots: float = config.MAX_KNOTS,
                rows_per_chunk: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The clean fixes of ``raw``, and those of them in recent trips with their vessel.

    Every step works on one transponder at a time: its rows depend on no other's."""
    clean = materialize(clean_fixes(raw, as_of), "clean_fixes")
    chunked = clean_with_extent(clean, rows_per_chunk)
    clean = chunked.df

    zoned = harbour_ops.harbour_zone(harbour_ops.tag_harbour(clean, tables.harbours()))
    # In the order that trips are numbered in, so that tracks are sorted once.
    flagged = flag_speed_outliers(zoned, max_knots, split=chunked.split, order=trips.ROW_ORDER)
    segmented = trips.segment_trips(flagged, split=chunked.split)
    kept = trips.keep_recent_trips(drop_outliers(segmented), keep_trips)
    linked = identity.join_valid_at(kept, fleet, link_cols=("vid", "vessel", "is_foreign", "d1", "d2"))
    return clean, linked.select(
        *PING_COLUMNS, "max_time", "min_time", "days", "trip", "vid", "vessel", "is_foreign", "d1", "d2")


def trail_of(linked: DataFrame, as_of=config.DEFAULT_AS_OF, stale_days: int = config.STALE_DAYS) -> DataFrame:
    """The trail from linked fixes: trips renumbered per vessel, stale vessels dropped."""
    trail = identity.rebase_and_drop_stale(linked, as_of, stale_days)
    return trail.select(*[c for c in TRAIL_COLUMNS if c != "geometry"], make_point().alias("geometry"))


def run_trail(tables: TableSet, as_of=config.DEFAULT_AS_OF, months: int = config.LOOKBACK_MONTHS,
              keep_trips: int = config.KEEP_TRIPS, stale_days: int = config.STALE_DAYS,
              max_knots: float = config.MAX_KNOTS, rows_per_chunk: int | None = None,
              pings: DataFrame | None = None) -> TrailRun:
    """Compute the trail for one run clock. ``pings`` replaces the ping table."""
    fleet = bounded_broadcast(fleet_of(tables), "fleet")
    raw = lookback_fixes(tables, fleet, as_of, months, pings)
    clean, linked = link_tracks(tables, fleet, raw, as_of, keep_trips, max_knots, rows_per_chunk)
    linked = materialize(linked, "trail_linked")
    clean_out = clean.select(*PING_COLUMNS, "in_harbour_reported", "min_time", "max_time", "days")
    return TrailRun(fleet=fleet, clean=clean_out, linked=linked, trail=trail_of(linked, as_of, stale_days))


def _digest(df: DataFrame, name: str) -> list:
    """Aggregates that tell whether the rows of a group are the same, in any order: their
    number, and the sums of both halves of their hashes."""
    # A hash skips nulls, so where they stand is hashed too.
    value = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    return [F.count(F.lit(1)).alias(f"{name}_rows"), F.sum(F.shiftright(value, 32)).alias(f"{name}_high"),
            F.sum(value.bitwiseAND(F.lit(0xFFFFFFFF))).alias(f"{name}_low")]


def track_inputs(raw: DataFrame, fleet: DataFrame, harbours: DataFrame) -> DataFrame:
    """One row per transponder of ``raw`` that changes whenever anything does that its linked
    fixes depend on: its fixes, its fleet rows or any harbour."""
    places = harbours.agg(*_digest(harbours, "harbour")).first()
    links = bounded_broadcast(fleet.groupBy("mid").agg(*_digest(fleet, "link")), "link_digests")
    return raw.groupBy("mid").agg(*_digest(raw, "fix")).join(links, "mid").select(
        "*", *[F.coalesce(F.lit(v), F.lit(0)).cast("long").alias(k) for k, v in places.asDict().items()])


def relink_changed(tables: TableSet, as_of, pings: DataFrame | None, before: tuple[DataFrame, DataFrame] | None) -> tuple[DataFrame, DataFrame]:
    """``track_inputs`` and linked fixes for a run clock. ``before`` holds both from an earlier
    run, of any clock: only transponders whose inputs differ from then are computed anew."""
    fleet = bounded_broadcast(fleet_of(tables), "fleet")
    raw = lookback_fixes(tables, fleet, as_of, pings=pings)
    inputs = materialize(track_inputs(raw, fleet, tables.harbours()), "track_inputs")
    if before is None:
        return inputs, link_tracks(tables, fleet, raw, as_of)[1]
    old_inputs, old_linked = before
    changed = bounded_broadcast(inputs.join(old_inputs, inputs.columns, "left_anti").select("mid"), "changed_tracks")
    same = bounded_broadcast(inputs.join(old_inputs, inputs.columns, "left_semi").select("mid"), "unchanged_tracks")
    # Of the linked columns, only the age in days follows the clock.
    kept = old_linked.join(same, "mid", "left_semi").withColumn("days", age_days(F.col("time"), as_of))
    if changed.isEmpty():
        return inputs, kept
    return inputs, link_tracks(tables, fleet, raw.join(changed, "mid", "left_semi"), as_of)[1].unionByName(kept)


def build_trail(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The published trail for one run clock."""
    return run_trail(TableSet(spark, root), as_of).trail


def active_vessels(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Which vessels stay on the map, and when each was last seen."""
    run = run_trail(TableSet(spark, root), as_of)
    return identity.active_vessels(run.linked, as_of)


def vessel_directory(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The vessel picker list of the trail."""
    return layers.vessel_directory(build_trail(spark, root, as_of))


def default_selection(trail: DataFrame, mids: Iterable[int] | DataFrame | None = None,
                      max_trip: int = 0, directory: DataFrame | None = None) -> DataFrame:
    """The dashboard selection; without ``mids``, every transponder of the
    vessel directory."""
    if mids is None:
        mids = layers.directory_mids(trail) if directory is None else directory.select("mid")
    return layers.select_trail(trail, mids, max_trip)


def select_trail(spark: SparkSession, root: str, mids: Iterable[int] | None = None, max_trip: int = 0,
                 as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Trail rows of the chosen transponders up to a trip depth."""
    return default_selection(build_trail(spark, root, as_of), mids, max_trip)


def vessel_paths(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
                 as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One track line per vessel name over the selection."""
    return layers.vessel_paths(select_trail(spark, root, mids, max_trip, as_of))


def vessel_trip_paths(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """One track line per vessel and trip over the whole trail."""
    return layers.vessel_trip_paths(build_trail(spark, root, as_of))


def trail_points(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
                 as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The point layer with each speed placed on the selection's range."""
    return layers.trail_points(select_trail(spark, root, mids, max_trip, as_of))


def point_labels(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
                 as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """The point layer with popup label text."""
    return layers.point_labels(trail_points(spark, root, mids, max_trip, as_of))


def last_positions(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
                   as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Each selected transponder's last fix by its stored latest time."""
    return layers.last_positions(select_trail(spark, root, mids, max_trip, as_of))


def last_position_labels(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
                         as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Popup label text for each last position."""
    return layers.last_position_labels(last_positions(spark, root, mids, max_trip, as_of))


def last_positions_recomputed(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
                              as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Each selected transponder's latest surviving fix."""
    return layers.last_positions_recomputed(select_trail(spark, root, mids, max_trip, as_of))


def map_layers(spark: SparkSession, root: str, mids=None, max_trip: int = 0,
               as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Paths, points and last positions of one selection, as one table."""
    # The selection feeds three layers and the speed range; its inputs are
    # written files, so caching it is enough.
    selection = select_trail(spark, root, mids, max_trip, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    return layers.map_layers(selection)


def simplified_paths(spark: SparkSession, root: str, max_km: float = 1.0, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Track lines per vessel and trip for the zoomed-out map, true to ``max_km``."""
    return simplify.simplified_paths(vessel_trip_paths(spark, root, as_of), max_km)


def replay_frames(spark: SparkSession, root: str, step_minutes: int = 60, max_gap_hours: float = 6.0, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Where each vessel of the trail was at every full hour."""
    return replay.replay_frames(build_trail(spark, root, as_of), step_minutes, max_gap_hours)


def snapshot_changes(spark: SparkSession, root: str, before="2024-11-09 00:00:00", as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """What changed on the map since the run of ``before``, which knew only the fixes recorded by then."""
    tables = TableSet(spark, root)
    known = tables.pings().filter(F.col("rectime") < F.lit(parse_as_of(before)))
    return layers.trail_changes(run_trail(tables, before, pings=known).trail, run_trail(tables, as_of).trail)
