"""Jobs that tie landings to tracks: the trip behind each landing, where each
species was caught, and vessels for transponders that no assignment names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import effort, trips
from wakeline.operators import harbours as harbour_ops
from wakeline.operators import landings as landing_ops
from wakeline.operators.outliers import drop_outliers, flag_speed_outliers
from wakeline.operators.sequence import CHUNK, with_place
from wakeline.plans.tracks import clean_tracks, segmented
from wakeline.schemas import TRACK_ORDER
from wakeline.sources.tables import TableSet


def landing_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each landing with the trips that brought it ashore, so that catches can be placed on tracks."""
    t = TableSet(spark, root)
    return landing_ops.landing_trips(t.stations(), landing_ops.trip_arrivals(*segmented(t, keep_chunk=True)), t.assignments())


def catch_grid(spark: SparkSession, root: str) -> DataFrame:
    """Catch map: hours at sea per species and grid cell, of the trips that landed it."""
    t = TableSet(spark, root)
    c = clean_tracks(t)
    # From here on a fix's place in its track stands for the columns that only break ties.
    flagged = with_place(flag_speed_outliers(c.df, split=c.split), TRACK_ORDER, "place").select(
        "mid", CHUNK, "time", "place", "lon", "lat", "is_outlier")
    fix_order, row_order = ("time", "place"), ("time", "place", "harbour")
    zoned = harbour_ops.harbour_zone(harbour_ops.tag_harbour(flagged, t.harbours()))
    # Trips are numbered over all fixes; only legs leave out the spikes.
    rows = trips.segment_trips(zoned, split=c.split, keep_chunk=True, order=row_order)
    landed = landing_ops.landing_trips(t.stations(), landing_ops.trip_arrivals(rows, c.split, row_order), t.assignments())
    return landing_ops.catch_grid(landed, t.catches(), effort.legs_at_sea(drop_outliers(rows), c.split, "trip", order=fix_order))


def suggest_transponder_links(spark: SparkSession, root: str) -> DataFrame:
    """A vessel for each transponder that no assignment names, from landing dates and days in harbour."""
    t = TableSet(spark, root)
    return landing_ops.suggest_links(harbour_ops.tag_harbour(t.pings(), t.harbours()), t.assignments(), t.stations())
