"""Landings and tracks: which trip brought a catch ashore, where it was caught, and
which vessel an unlinked transponder may belong to.

Landings are matched to tracks by day: a stay in harbour is spread over its days, so
that a landing finds it by an equal day instead of a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.timefn import utc_date
from wakeline.operators.effort import HOUR_US, leg_ends
from wakeline.operators.sequence import with_neighbours
from wakeline.operators.sizing import bounded_broadcast, materialize
from wakeline.operators.trips import ROW_ORDER


def trip_arrivals(trips: DataFrame, split: bool | DataFrame, order: Sequence[str] = ROW_ORDER) -> DataFrame:
    """Start, arrival and end of every trip that reached harbour: ``mid``, ``trip``, ``start_time``, ``arrival``, ``end_time``.

    ``trips`` are segmented rows with track chunks. A trip arrives with the first row after
    its last row at sea. Trips never at sea, or still there, are left out.
    """
    rows = with_neighbours(trips, order, ["time", "harbour", "trip"], split=split)
    place = F.struct(*order)
    at_sea = F.col("harbour").isNull()
    follows = F.col("_prev").isNotNull() & (F.col("_prev.trip") == F.col("trip"))
    goes_on = F.col("_next").isNotNull() & (F.col("_next.trip") == F.col("trip"))
    comes_in = ~at_sea & follows & F.col("_prev.harbour").isNull()
    # A trip's rows stand together, so its ends and its changes between sea and harbour say it all.
    first_time = ~follows | F.col("_prev.time").isNull()
    telling = rows.filter(first_time | ~goes_on | comes_in | (at_sea & F.col("_next.harbour").isNotNull()))
    found = telling.groupBy("mid", "trip").agg(
        F.min("time").alias("start_time"), F.max("time").alias("end_time"),
        F.max(F.when(at_sea, place)).alias("sea"), F.max(F.when(comes_in, place)).alias("in"))
    return found.filter(F.col("in") > F.col("sea")).select("mid", "trip", "start_time", F.col("in.time").alias("arrival"), "end_time")


def landing_trips(stations: DataFrame, arrivals: DataFrame, assignments: DataFrame) -> DataFrame:
    """Each landing with every trip that brought it ashore: landed between arrival and the trip's end
    by the vessel that carried the transponder on arrival. A landing without one keeps a row with nulls."""
    links = assignments.filter("vid IS NOT NULL").select("mid", "vid", "d1", "d2")
    linked = arrivals.join(links, "mid").filter("arrival BETWEEN d1 AND d2").drop("d1", "d2").distinct()
    stays = linked.withColumn("datel", F.explode(F.sequence(utc_date(F.col("arrival")), utc_date(F.col("end_time")))))
    return stations.select("station_id", "vid", "datel").join(stays, ["vid", "datel"], "left").select(
        "station_id", "vid", "datel", "mid", "trip", "start_time", "arrival", "end_time")


def catch_grid(landed: DataFrame, catches: DataFrame, legs: DataFrame) -> DataFrame:
    """Hours at sea per species and grid cell of the trips that landed it, and how many trips gave them.

    ``landed`` comes from ``landing_trips``; ``legs`` carry the ``trip`` of their later fix. A trip counts
    in full for each of its species, once however many landings or catches name it.
    """
    species = (landed.filter("mid IS NOT NULL").select("station_id", "mid", "trip")
               .join(catches.select("station_id", "sid").distinct(), "station_id").select("sid", "mid", "trip").distinct())
    spent = leg_ends(legs, "trip").groupBy("mid", "trip", "cell_lon", "cell_lat").agg(F.sum("us").alias("us")).filter("us > 0")
    return spent.join(species, ["mid", "trip"]).groupBy("sid", "cell_lon", "cell_lat").agg(
        (F.sum("us") / (2 * HOUR_US)).alias("hours"), F.count(F.lit(1)).alias("n_trips"))


def _day_bits(name: str, words: range, condition: Column | None = None) -> list[Column]:
    """Aggregates that hold the numbered days of a group as bits, 64 in each column."""
    bit = F.expr("shiftleft(1L, CAST(number % 64 AS INT))")
    held = F.lit(True) if condition is None else condition
    return [F.bit_or(F.when((F.floor(F.col("number") / 64) == w) & held, bit).otherwise(F.lit(0).cast("long"))).alias(f"{name}{w}")
            for w in words]


def _common_days(a: str, b: str, words: range) -> Column:
    return sum((F.bit_count(F.col(f"{a}{w}").bitwiseAND(F.col(f"{b}{w}"))) for w in words), F.lit(0)).cast("long")


def suggest_links(located: DataFrame, assignments: DataFrame, stations: DataFrame) -> DataFrame:
    """A vessel for each transponder without any assignment, by landing days spent in harbour.

    ``located`` are harbour-tagged fixes. Of a vessel's landing days within the transponder's track,
    ``n_matched`` are days that it spent in harbour and ``n_missed`` are not. The vessel with most
    matches is proposed; of several, one with the fewest misses. Transponders without a match are left out.

    Each transponder is held against each vessel, by days kept as bits. Only the best score of a
    transponder is remembered, so memory does not grow with the number of pairs.
    """
    days = (located.join(assignments.select("mid").distinct(), "mid", "left_anti")
            .groupBy("mid", utc_date(F.col("time")).alias("day")).agg(F.max(F.col("harbour").isNotNull()).alias("inside")))
    days = materialize(days, "unlinked_days")
    extent = days.groupBy("mid").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    seen = extent.agg(F.min("first"), F.max("last")).first()
    landed = (stations.filter("vid IS NOT NULL").select("vid", F.col("datel").alias("day"))
              .filter(F.col("day").between(*[F.lit(d).cast("date") for d in seen])).distinct())
    # One row for each day with a landing: few, however many landings there are.
    calendar = bounded_broadcast(landed.select("day").distinct().select(
        "day", (F.row_number().over(Window.orderBy("day")) - 1).alias("number")), "landing_days")
    words = range(calendar.count() // 64 + 1)

    vessels = bounded_broadcast(landed.join(calendar, "day").groupBy("vid").agg(*_day_bits("landed", words)), "landing_vessels")
    inside = days.filter("inside").select("mid", "day", "inside")
    tasks = int(located.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tracks = (extent.join(calendar, F.col("day").between(F.col("first"), F.col("last"))).join(inside, ["mid", "day"], "left")
              .groupBy("mid").agg(*_day_bits("within", words), *_day_bits("inside", words, F.col("inside").isNotNull())))

    def scored(of: DataFrame) -> DataFrame:
        n_matched = _common_days("inside", "landed", words)
        # The tables are small and the comparisons many: a fixed number of partitions keeps them spread.
        pairs = of.repartition(tasks).crossJoin(vessels).withColumns({"n_matched": n_matched, "n_missed": _common_days("within", "landed", words) - n_matched})
        return pairs.filter("n_matched > 0").withColumn("score", F.shiftleft("n_matched", 32) - F.col("n_missed"))

    best = scored(tracks).groupBy("mid").agg(F.max("score").alias("best"))
    return (scored(tracks.join(best, "mid")).filter("score = best").groupBy("mid")
            .agg(F.min("vid").alias("vid"), F.min("n_matched").alias("n_matched"), F.min("n_missed").alias("n_missed")))
