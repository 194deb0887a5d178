"""Forecasting when vessels at sea reach harbour, from finished voyages.

A voyage begins at a transponder's last fix in harbour. Two things tell how far it has
come: the hours since then, and the pace. The pace is the speed away from the harbour over
the last hours, as a multiple of the average speed away from it so far: 1 on the way out,
0 where the vessel works at an even distance, and below 0 on the way home. The
forecast is the median of the hours that were left at such moments of finished voyages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.geo import haversine_m
from wakeline.operators.effort import HOUR_US
from wakeline.operators.sequence import one_per_fix, running_sum
from wakeline.operators.sizing import materialize
from wakeline.schemas import TRACK_ORDER

#: The pace is measured from the last fix of an earlier slot of so many hours.
SLOT_HOURS = 3

#: Moments of voyages are alike within a step of hours since departure and of pace.
#: Later steps count as the last one, so there are never more than some 900 kinds.
OUT_STEP_HOURS, OUT_STEPS, PACE_STEPS = 12, 40, 10
UNKNOWN = -99


def voyage_progress(fixes: DataFrame, since=None) -> DataFrame:
    """Fixes at sea, from ``since`` on if given, with how far their voyage has come:
    ``hours_out``, the steps ``out`` and ``pace``, and ``arrival``, the time of the next fix in harbour.

    ``fixes`` have ``inside`` (in harbour) and ``voyage``, the number of the transponder's fixes in
    harbour so far. A fix's progress depends on no later fix; without an earlier harbour it is unknown.
    """
    departure = F.struct("voyage", F.unix_micros("time").alias("from_us"), F.col("lon").alias("from_lon"),
                         F.col("lat").alias("from_lat"), F.lit(None).cast("timestamp").alias("arrival"))
    nowhere = F.lit(None).cast("double")
    arrival = F.struct((F.col("voyage") - 1).alias("voyage"), F.lit(None).cast("long").alias("from_us"),
                       nowhere.alias("from_lon"), nowhere.alias("from_lat"), F.col("time").alias("arrival"))
    ends = (fixes.filter("inside").select("mid", F.inline(F.array(departure, arrival))).groupBy("mid", "voyage")
            .agg(*[F.max(c).alias(c) for c in ("from_us", "from_lon", "from_lat", "arrival")]))

    sea = fixes.filter("NOT inside").withColumn("slot", F.floor(F.unix_micros("time") / (SLOT_HOURS * HOUR_US)))
    earlier = F.lag("last").over(Window.partitionBy("mid", "voyage").orderBy("slot"))
    slots = (sea.groupBy("mid", "voyage", "slot").agg(F.max(F.struct("time", "rectime", "lon", "lat")).alias("last"))
             .withColumn("earlier", earlier).drop("last").join(ends, ["mid", "voyage"], "left"))
    rows = (sea if since is None else sea.filter(F.col("time") >= since)).join(slots, ["mid", "voyage", "slot"], "left")

    def km_from_harbour(lon, lat):
        return haversine_m(F.col("from_lon"), F.col("from_lat"), lon, lat) / 1000

    now = F.unix_micros("time")
    hours_out = (now - F.col("from_us")) / HOUR_US
    hours_since = (now - F.coalesce(F.unix_micros("earlier.time"), F.col("from_us"))) / HOUR_US
    away = km_from_harbour(F.col("lon"), F.col("lat"))
    gained = away - F.coalesce(km_from_harbour(F.col("earlier.lon"), F.col("earlier.lat")), F.lit(0.0))
    pace = gained / F.greatest(hours_since, F.lit(0.01)) * hours_out / F.greatest(away, F.lit(1.0))
    out_step = F.least(F.floor(hours_out / OUT_STEP_HOURS), F.lit(OUT_STEPS))
    return (rows.withColumn("hours_out", hours_out).withColumn("_pace", pace)
            .withColumn("out", F.coalesce(out_step, F.lit(UNKNOWN)))
            .withColumn("pace", F.coalesce(F.floor(F.col("_pace") / (1 + F.abs("_pace")) * PACE_STEPS), F.lit(UNKNOWN)))
            .select("mid", "time", "rectime", "lon", "lat", "hours_out", "out", "pace", "arrival"))


def learn_hours_left(progress: DataFrame) -> DataFrame:
    """The median hours left (to half an hour) by ``pace`` and ``out``, by ``pace`` alone (null
    ``out``) and overall (both null), over the fixes whose voyage has arrived."""
    left = (F.unix_micros("arrival") - F.unix_micros("time")) / HOUR_US
    counts = (progress.filter("arrival IS NOT NULL").groupBy("pace", "out", (F.floor(left * 2) / 2 + 0.25).alias("hours"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.rollup("pace", "out").agg(F.percentile("hours", F.lit(0.5), F.col("n")).alias("hours"))


def arrival_forecast(tagged: DataFrame, since, split: bool | DataFrame) -> DataFrame:
    """The hours until the next fix in harbour, forecast for each fix at sea from ``since`` on.

    ``tagged`` are harbour-tagged fixes with track chunks. Only fixes of before ``since`` that were
    also recorded by then are learned from. A kind of moment that no finished voyage had takes the
    median of its pace, or else that of all; without any finished voyage a vessel is taken to be halfway.
    """
    since = F.lit(since)
    fixes = one_per_fix(tagged, TRACK_ORDER, inside=F.max(F.col("harbour").isNotNull()))
    known = (F.col("time") < since) & (F.col("rectime") < since)
    fixes = running_sum(fixes, F.col("inside").cast("long"), TRACK_ORDER, "voyage", split=split)
    fixes = running_sum(fixes, (F.col("inside") & known).cast("long"), TRACK_ORDER, "known_voyage", split=split)
    fixes = materialize(fixes.select("mid", "time", "rectime", "lon", "lat", "inside", "voyage", "known_voyage"), "voyages")

    history = fixes.filter(known).withColumn("voyage", F.col("known_voyage"))
    learned = materialize(learn_hours_left(voyage_progress(history)), "hours_left")
    overall = learned.filter("pace IS NULL").first()
    by_moment = learned.filter("out IS NOT NULL").withColumnRenamed("hours", "by_moment")
    by_pace = learned.filter("pace IS NOT NULL AND out IS NULL").select("pace", F.col("hours").alias("by_pace"))
    rows = (voyage_progress(fixes, since).join(F.broadcast(by_moment), ["pace", "out"], "left")
            .join(F.broadcast(by_pace), "pace", "left"))
    otherwise = F.coalesce("hours_out", F.lit(0.0)) if overall is None else F.lit(overall["hours"])
    return rows.select("mid", "time", "rectime", "lon", "lat", F.coalesce("by_moment", "by_pace", otherwise).alias("hours_left"))
