"""Jobs over transponder tracks: harbour tagging, trips, visits, outliers,
sequence numbers and vessel identity of fixes.

The track jobs start from the clean fixes: the distinct rows of the feed
inside the working area.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.timefn import parse_as_of
from wakeline.operators import harbours as harbour_ops
from wakeline.operators import effort, encounters, forecast, grounds, identity, outliers, trips
from wakeline.operators.cleaning import clean_pings, dedupe_pings, filter_area
from wakeline.operators.sequence import CHUNK, Chunked, by_chunk, chunk_rows, running_sum, track_stats
from wakeline.operators.sizing import materialize
from wakeline.schemas import PING_COLUMNS, TRACK_ORDER
from wakeline.sources.tables import TableSet, harbour_polygon_report, route_report


def read_harbour_polygons(spark: SparkSession, root: str) -> DataFrame:
    """Harbour polygons read with the declared nested schema, each described
    and checked (ring count, vertices, outline box, validity); none dropped."""
    return harbour_polygon_report(TableSet(spark, root).harbours())


def read_route_lines(spark: SparkSession, root: str) -> DataFrame:
    """The static overlay lines with their vertex counts."""
    return route_report(TableSet(spark, root).routes())


def tag_harbour(spark: SparkSession, root: str) -> DataFrame:
    """Every fix (repeats kept) with each harbour polygon containing it."""
    t = TableSet(spark, root)
    return harbour_ops.tag_harbour(t.pings(), t.harbours())


def harbour_zone(spark: SparkSession, root: str, east_of: float | None = config.EAST_OVERRIDE_LON,
                 label: str = config.EAST_OVERRIDE_LABEL) -> DataFrame:
    """Harbour tagging with the eastern override."""
    t = TableSet(spark, root)
    return harbour_ops.harbour_zone(harbour_ops.tag_harbour(t.pings(), t.harbours()), east_of, label)


def feed_track_stats(tables: TableSet) -> DataFrame:
    """Per transponder row count and time extent of the raw feed, the basis of
    track chunking (reads only ``mid`` and ``time``)."""
    return track_stats(tables.pings().select("mid", "time"))


def clean_tracks(tables: TableSet) -> Chunked:
    """Clean fixes with track chunks. Each chunk's rows are brought together before repeats
    are removed, so neither that nor the steps on tracks shuffle them again."""
    inside = filter_area(tables.pings().select(*PING_COLUMNS))
    c = by_chunk(chunk_rows(inside, stats=feed_track_stats(tables), write=False))
    return Chunked(dedupe_pings(c.df), c.split)


def zoned_tracks(tables: TableSet) -> Chunked:
    """Clean fixes with track chunks, tagged with harbours and the eastern override."""
    c = clean_tracks(tables)
    return Chunked(harbour_ops.harbour_zone(harbour_ops.tag_harbour(c.df, tables.harbours())), c.split)


def zoned_clean_fixes(tables: TableSet) -> DataFrame:
    """Clean fixes tagged with harbours and the eastern override."""
    return zoned_tracks(tables).df.drop(CHUNK)


def trip_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean fixes labelled with their harbour transition event."""
    t = TableSet(spark, root)
    c = zoned_tracks(t)
    return trips.trip_events(c.df, split=c.split)


def segmented(tables: TableSet, keep_chunk: bool = False) -> tuple[DataFrame, bool | DataFrame]:
    c = zoned_tracks(tables)
    return trips.segment_trips(c.df, split=c.split, keep_chunk=keep_chunk), c.split


def segment_trips(spark: SparkSession, root: str) -> DataFrame:
    """Clean fixes with their trip number, 0 being the newest trip."""
    return segmented(TableSet(spark, root))[0]


def keep_recent_trips(spark: SparkSession, root: str, n: int = config.KEEP_TRIPS) -> DataFrame:
    """Segmented fixes of each transponder's ``n`` most recent trips."""
    return trips.keep_recent_trips(segment_trips(spark, root), n)


def trip_summaries(spark: SparkSession, root: str) -> DataFrame:
    """One row per trip: times, fixes, distance, top speed and end harbour."""
    rows, split = segmented(TableSet(spark, root), keep_chunk=True)
    return trips.trip_summaries(rows, split=split)


def harbour_routes(spark: SparkSession, root: str) -> DataFrame:
    """Trips counted per departure and arrival harbour, with distance sailed."""
    rows, split = segmented(TableSet(spark, root), keep_chunk=True)
    return trips.harbour_routes(trips.trip_summaries(rows, split=split))


def harbour_visits(spark: SparkSession, root: str) -> DataFrame:
    """Each unbroken run of a transponder's fixes inside one named harbour."""
    t = TableSet(spark, root)
    c = zoned_tracks(t)
    return trips.harbour_visits(c.df, split=c.split)


def vessel_harbour_visits(spark: SparkSession, root: str) -> DataFrame:
    """Harbour visits with the vessel that carried the transponder on arrival."""
    t = TableSet(spark, root)
    visits = harbour_visits(spark, root)
    with_vid = identity.join_valid_at(visits, t.assignments(), time_col="arrival", link_cols=("vid",))
    return with_vid.join(t.registry().select("vid", "vessel"), "vid", "left").select(
        "mid", "harbour", "arrival", "departure", "n_fixes", "vid", "vessel")


def harbour_traffic_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per harbour name and UTC day: distinct transponders and fixes inside."""
    t = TableSet(spark, root)
    return trips.harbour_traffic_daily(harbour_ops.tag_harbour(clean_pings(t.pings()), t.harbours()))


def order_track(spark: SparkSession, root: str, descending: bool = False) -> DataFrame:
    """Clean fixes numbered per transponder in track order (``seq`` from 1),
    or from the newest with ``descending``."""
    t = TableSet(spark, root)
    c = clean_tracks(t)
    numbered = running_sum(c.df, F.lit(1).cast("long"), TRACK_ORDER, "seq", following=descending, split=c.split)
    return numbered.select(*PING_COLUMNS, F.col("seq").cast("long").alias("seq"))


def flag_speed_outliers(spark: SparkSession, root: str, max_knots: float = config.MAX_KNOTS) -> DataFrame:
    """Clean fixes flagged by the speed-spike rule."""
    t = TableSet(spark, root)
    c = clean_tracks(t)
    return outliers.flag_speed_outliers(c.df, max_knots, split=c.split).drop(CHUNK)


def flag_speed_outliers_sequential(spark: SparkSession, root: str, max_knots: float = config.MAX_KNOTS) -> DataFrame:
    """Clean fixes flagged by the sequential last-accepted-fix rule."""
    t = TableSet(spark, root)
    c = clean_tracks(t)
    return outliers.flag_speed_outliers_sequential(c.df, max_knots, split=c.split).drop(CHUNK)


def join_valid_at(spark: SparkSession, root: str) -> DataFrame:
    """Clean fixes with the vessel that carried their transponder at the time."""
    t = TableSet(spark, root)
    return identity.join_valid_at(clean_pings(t.pings()), t.assignments())


def vessel_trips(spark: SparkSession, root: str) -> DataFrame:
    """Segmented fixes with their vessel and trips renumbered per vessel."""
    t = TableSet(spark, root)
    linked = identity.join_valid_at(segmented(t)[0], t.assignments())
    rebased = identity.rebase_trips(materialize(linked, "vessel_trips"))
    return rebased.select(*PING_COLUMNS, "harbour", "vid", "d1", "d2", "trip")


def zoned_without_spikes(tables: TableSet) -> tuple[DataFrame, bool | DataFrame]:
    """Clean fixes without speed spikes, tagged with harbours and the eastern override, with track chunks."""
    c = clean_tracks(tables)
    kept = outliers.drop_outliers(outliers.flag_speed_outliers(c.df, split=c.split))
    return harbour_ops.harbour_zone(harbour_ops.tag_harbour(kept, tables.harbours())), c.split


def legs_at_sea(tables: TableSet) -> DataFrame:
    """Legs at sea of every transponder, without speed spikes."""
    return effort.legs_at_sea(*zoned_without_spikes(tables))


def vessel_days_at_sea(spark: SparkSession, root: str) -> DataFrame:
    """Effort statistics: hours at sea and distance sailed per vessel and day."""
    t = TableSet(spark, root)
    return effort.days_at_sea(effort.vessel_legs(legs_at_sea(t), t.assignments()))


def effort_grid(spark: SparkSession, root: str) -> DataFrame:
    """Heat map of the sea: hours at sea per grid cell and month."""
    return effort.effort_grid(legs_at_sea(TableSet(spark, root)))


def fishing_grounds(spark: SparkSession, root: str, share: float = 0.25) -> DataFrame:
    """The main grounds at sea: neighbouring grid cells where transponders spend the most time."""
    return grounds.fishing_grounds(legs_at_sea(TableSet(spark, root)), share)


def vessel_encounters(spark: SparkSession, root: str, max_km: float = 1.0, max_minutes: float = 10.0) -> DataFrame:
    """Transponders that came close to each other at sea, by day."""
    at_sea = zoned_without_spikes(TableSet(spark, root))[0].filter("harbour IS NULL")
    # Each chunk's rows are together, so with its number among the columns repeats are found without a shuffle.
    fixes = at_sea.select("mid", CHUNK, "time", "lon", "lat").distinct().drop(CHUNK)
    return encounters.vessel_encounters(materialize(fixes, "sea_fixes"), max_km, max_minutes)


def arrival_forecast(spark: SparkSession, root: str, since="2024-10-15 00:00:00") -> DataFrame:
    """When vessels at sea will reach harbour, learned from the voyages finished before ``since``."""
    t = TableSet(spark, root)
    c = zoned_tracks(t)
    return forecast.arrival_forecast(c.df, parse_as_of(since), c.split)


def reported_harbour_check(spark: SparkSession, root: str) -> DataFrame:
    """The feed's harbour codes held against the harbour polygons, to find
    wrong or missing entries in the code list."""
    t = TableSet(spark, root)
    located = harbour_ops.tag_harbour(clean_pings(t.pings().filter("hid IS NOT NULL")), t.harbours())
    return harbour_ops.check_reported_codes(located, t.harbour_codes())
