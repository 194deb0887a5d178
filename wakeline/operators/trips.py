"""Trips: harbour transitions, trip numbers, trip summaries and harbour visits.

Rows are taken in track order per transponder (``mid``): oldest first, ties
broken by ``rectime, lon, lat, speed, heading, hid, io`` and then the harbour
name, nulls first. A row is *in harbour* when its harbour is not null.

A row is a trip **boundary** when it is in harbour, the row before it is in
harbour and the row after it is at sea: the last fix of a harbour stay of at
least two rows before a departure. A row's ``trip`` is the number of
boundaries at or after it, so trip 0 is the newest, a trip is a voyage plus
the harbour stay that ends it, and ``trip`` never rises with time. A single
in-harbour row between sea rows is no boundary, and a fix inside two polygons
(two rows) counts as two in-harbour rows.

All per-transponder work goes through :mod:`wakeline.operators.sequence`, so a
transponder with a huge track is split over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.geo import haversine_m
from wakeline.operators.sequence import CHUNK, chunk_rows, one_per_fix, running_sum, with_neighbours
from wakeline.operators.sizing import materialize
from wakeline.schemas import PING_COLUMNS, TRACK_ORDER

ROW_ORDER = TRACK_ORDER + ("harbour",)


def chunked(df: DataFrame, rows_per_chunk: int | None = None, stats: DataFrame | None = None,
            split: bool | DataFrame | None = None) -> tuple[DataFrame, bool | DataFrame]:
    """``df`` with track chunks, and whether any transponder spans several.

    Rows that already carry ``_chunk`` keep it; without a ``split`` flag they
    are treated as split, which is always correct.
    """
    if CHUNK in df.columns:
        return df, True if split is None else split
    kwargs = {} if rows_per_chunk is None else {"rows_per_chunk": rows_per_chunk}
    c = chunk_rows(df, stats=stats, **kwargs)
    return c.df, c.split


def _event(before_in, after_in):
    return (F.when(before_in & ~after_in, "outto")
            .when(~before_in & ~after_in, "atsea")
            .when(~before_in & after_in, "into")
            .when(before_in & after_in, "in"))


def _with_in_neighbours(df: DataFrame, split: bool | DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    return with_neighbours(df.withColumn("_in", F.col("harbour").isNotNull()), order, ["_in"], split=split)


def trip_events(tagged: DataFrame, rows_per_chunk: int | None = None, keep_chunk: bool = False,
                stats: DataFrame | None = None, split: bool | DataFrame | None = None) -> DataFrame:
    """Add ``event``, the harbour transition from the row before to this row:
    ``outto`` (in, then out), ``atsea`` (out, out), ``into`` (out, in) or
    ``in`` (in, in). A transponder's first row takes its second row's event; a
    transponder with one row gets null."""
    df, split = chunked(tagged, rows_per_chunk, stats, split)
    df = _with_in_neighbours(df, split)
    here = F.col("_in")
    event = F.when(F.col("_prev").isNotNull(), _event(F.col("_prev._in"), here)).when(
        F.col("_next").isNotNull(), _event(here, F.col("_next._in")))
    out = df.withColumn("event", event).drop("_in", "_prev", "_next")
    return out if keep_chunk else out.drop(CHUNK)


def segment_trips(tagged: DataFrame, rows_per_chunk: int | None = None, keep_chunk: bool = False,
                  stats: DataFrame | None = None, split: bool | DataFrame | None = None,
                  order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Add ``trip`` (BIGINT) to harbour-tagged rows; one row per input row."""
    df, split = chunked(tagged, rows_per_chunk, stats, split)
    df = _with_in_neighbours(df, split, order)
    boundary = (F.col("_in") & F.coalesce(F.col("_prev._in"), F.lit(False))
                & F.col("_next").isNotNull() & ~F.coalesce(F.col("_next._in"), F.lit(True)))
    df = df.withColumn("_boundary", boundary.cast("long")).drop("_prev", "_next")
    # Completely equal rows (a fix inside two same-named polygons, or rows
    # made equal by speed capping) may sort either way round; counting
    # boundaries over peers too gives them the same trip.
    out = running_sum(df, F.col("_boundary"), order, "trip", following=True, peers=True, split=split)
    out = out.withColumn("trip", F.col("trip").cast("long")).drop("_in", "_boundary")
    return out if keep_chunk else out.drop(CHUNK)


def keep_recent_trips(trips: DataFrame, n: int = config.KEEP_TRIPS) -> DataFrame:
    """Keep trips 0 to ``n - 1`` of every transponder."""
    return trips.filter(F.col("trip").between(0, n - 1))


def trip_summaries(trips: DataFrame, rows_per_chunk: int | None = None, stats: DataFrame | None = None,
                   split: bool | DataFrame | None = None) -> DataFrame:
    """One row per (mid, trip): start and end time, number of fixes, distance
    sailed between consecutive fixes (km), top speed and the harbour where the
    trip ends (the least name of its last fix, null if that fix is at sea).

    Rows of one fix (a fix inside overlapping polygons) count as one fix.
    """
    df, split = chunked(trips, rows_per_chunk, stats, split)
    fixes = one_per_fix(df, TRACK_ORDER, harbour=F.min("harbour"))
    fixes = with_neighbours(fixes, TRACK_ORDER, ["lon", "lat", "trip"], split=split)
    same_trip = F.col("_prev").isNotNull() & (F.col("_prev.trip") == F.col("trip"))
    leg_km = F.when(same_trip, haversine_m(F.col("_prev.lon"), F.col("_prev.lat"), F.col("lon"), F.col("lat"),
                                           radius_m=config.EARTH_RADIUS_M) / 1000.0).otherwise(0.0)
    order_key = F.struct(*[F.col(c) for c in TRACK_ORDER])
    return (fixes.withColumn("_leg", leg_km)
            .groupBy("mid", "trip")
            .agg(F.min("time").alias("start_time"),
                 F.max("time").alias("end_time"),
                 F.count(F.lit(1)).alias("n_fixes"),
                 F.sum("_leg").alias("distance_km"),
                 F.max(F.nanvl("speed", F.lit(None).cast("double"))).alias("max_speed"),
                 F.max_by("harbour", order_key).alias("end_harbour")))


def harbour_visits(tagged: DataFrame, rows_per_chunk: int | None = None, stats: DataFrame | None = None,
                   split: bool | DataFrame | None = None) -> DataFrame:
    """Harbour visits: each maximal run of a transponder's consecutive fixes
    that are all inside the same named harbour.

    A fix is in harbour H when one of its rows names H; a fix in two harbours
    belongs to a visit of each. Visits are found from their first and last
    fix only: a fix starts a visit of H when the fix before it is not in H and
    ends one when the fix after it is not in H. Starts and ends of (mid, H)
    alternate, so a running count of starts numbers the visit of every start
    and every end alike; grouping by (mid, H, number) pairs them, and
    ``n_fixes`` is the distance in sequence numbers. The running count goes
    through the chunked sequences keyed by (mid, H), so no run and no
    transponder is ever gathered into one task.
    """
    df, split = chunked(tagged, rows_per_chunk, stats, split)
    fixes = one_per_fix(df, TRACK_ORDER, _hs=F.collect_set("harbour")).drop("harbour")
    fixes = running_sum(fixes, F.lit(1).cast("long"), TRACK_ORDER, "_seq", split=split)
    fixes = with_neighbours(fixes, TRACK_ORDER, ["_hs"], split=split)
    per_h = fixes.select(
        "mid", "time", "_seq",
        F.col("_prev._hs").alias("_prev_hs"), F.col("_next._hs").alias("_next_hs"),
        F.explode("_hs").alias("harbour"))
    prev_has = F.coalesce(F.array_contains(F.col("_prev_hs"), F.col("harbour")), F.lit(False))
    next_has = F.coalesce(F.array_contains(F.col("_next_hs"), F.col("harbour")), F.lit(False))
    marks = (per_h.select(F.struct("mid", "harbour").alias("_visit_key"), "time", "_seq",
                          (~prev_has).alias("_start"), (~next_has).alias("_end"))
             .filter(F.col("_start") | F.col("_end")))
    # Few rows, but found by reading all fixes: written, as they are counted before they are numbered.
    marks = materialize(marks, "visit_marks")
    m = chunk_rows(marks, key="_visit_key", rows_per_chunk=rows_per_chunk)
    numbered = running_sum(m.df, F.col("_start").cast("long"), ("_seq",), "_k", key="_visit_key", split=m.split)
    first, last = F.col("_start"), F.col("_end")
    return (numbered.groupBy("_visit_key", "_k")
            .agg(F.max(F.when(first, F.col("time"))).alias("arrival"), F.max(F.when(last, F.col("time"))).alias("departure"),
                 (F.max(F.when(last, F.col("_seq"))) - F.max(F.when(first, F.col("_seq"))) + 1).cast("long").alias("n_fixes"))
            .select(F.col("_visit_key.mid").alias("mid"), F.col("_visit_key.harbour").alias("harbour"),
                    "arrival", "departure", "n_fixes"))


def harbour_traffic_daily(tagged: DataFrame) -> DataFrame:
    """Per (harbour name, UTC day): distinct transponders and distinct fixes
    with a fix inside a polygon of that name."""
    from wakeline.functions.timefn import utc_date
    inside = (tagged.filter(F.col("harbour").isNotNull())
              .select("harbour", utc_date(F.col("time")).alias("day"), *[c for c in PING_COLUMNS])
              .distinct())
    return inside.groupBy("harbour", "day").agg(
        F.countDistinct("mid").alias("n_transponders"),
        F.count(F.lit(1)).alias("n_fixes"))


def harbour_routes(summaries: DataFrame) -> DataFrame:
    """Trips counted per (departure harbour, arrival harbour).

    A trip departs from the harbour where the transponder's previous (older)
    trip ended and arrives where it ends itself; trips with either end
    unknown (at sea, or the oldest trip seen) are left out. Both sides of the
    self-join are per-trip summaries, one row per (mid, trip), written first so
    that the fixes behind them are followed once.
    """
    summaries = materialize(summaries.select("mid", "trip", "end_harbour", "distance_km"), "route_trips")
    arrive = summaries.select("mid", "trip", F.col("end_harbour").alias("to_harbour"), "distance_km")
    depart = summaries.select("mid", (F.col("trip") - 1).alias("trip"), F.col("end_harbour").alias("from_harbour"))
    pairs = arrive.join(depart, ["mid", "trip"]).filter(
        F.col("from_harbour").isNotNull() & F.col("to_harbour").isNotNull())
    return pairs.groupBy("from_harbour", "to_harbour").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.countDistinct("mid").alias("n_transponders"),
        F.sum("distance_km").alias("total_distance_km"))

