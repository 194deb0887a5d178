"""Vessel identity over time: which vessel carried a transponder when.

The link table holds closed validity intervals ``[d1, d2]`` per transponder.
``join_valid_at`` is a left interval join: equal ``mid`` and ``d1 <= time <=
d2``. Spark plans it as a hash join on ``mid`` with the range as a residual
condition. The link table is small: a fleet table arrives already counted
and hinted, a link table read from files is broadcast by Spark from its size;
otherwise the join is a sort-merge join whose hot keys adaptive execution
splits.

Per-vessel steps (trip rebasing, stale-vessel removal) aggregate to one row
per vessel and join back, never windowing the fixes by vessel: all fixes
without a vessel share a null ``vid`` and would form one giant partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.timefn import days_before
from wakeline.operators.sizing import bounded_broadcast


def join_valid_at(pings: DataFrame, links: DataFrame, time_col: str = "time",
                  link_cols=("vid", "d1", "d2")) -> DataFrame:
    """Each row joined to every link row of its transponder valid at its time.

    Bounds are inclusive; a null ``mid``, ``d1`` or ``d2`` never matches (a
    null end is not open-ended). Repeated link rows repeat the row; a row
    without a match keeps null link columns.
    """
    cols = list(dict.fromkeys(["mid", "d1", "d2", *link_cols]))
    right = links.select(*[F.col(c).alias(f"_l_{c}") for c in cols])
    cond = ((F.col("mid") == F.col("_l_mid"))
            & (F.col(time_col) >= F.col("_l_d1")) & (F.col(time_col) <= F.col("_l_d2")))
    joined = pings.join(right, cond, "left")
    return joined.select(*[F.col(c) for c in pings.columns],
                         *[F.col(f"_l_{c}").alias(c) for c in link_cols])


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Rows whose ``on`` value is among ``keys`` (a one-column table), null
    matching null; repeated keys add no rows. A counted broadcast semi join."""
    k = bounded_broadcast(keys.select(F.col(keys.columns[0]).alias("_key")).distinct(), "keys")
    return df.join(k, F.col(on).eqNullSafe(F.col("_key")), "left_semi")


def remap_trips(trail: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace ``trip`` through a (trip, vid) -> new trip mapping; rows without
    a mapping (a null vid among them) get a null trip."""
    m = bounded_broadcast(mapping.select("trip", "vid", F.col("new_trip").alias("_new_trip")), "trip_mapping")
    return (trail.join(m, ["trip", "vid"], "left")
            .withColumn("trip", F.col("_new_trip")).drop("_new_trip").select(*trail.columns))


def trip_mapping(trail: DataFrame) -> DataFrame:
    """Per vessel and trip, the trip rebased on the vessel's lowest trip."""
    pairs = trail.filter(F.col("vid").isNotNull()).select("vid", "trip").distinct()
    lowest = pairs.groupBy("vid").agg(F.min("trip").alias("_min"))
    return pairs.join(lowest, "vid").select("trip", "vid", (F.col("trip") - F.col("_min")).alias("new_trip"))


def rebase_trips(trail: DataFrame) -> DataFrame:
    """Renumber trips per vessel: ``trip`` minus the vessel's smallest trip
    over all its rows (all its transponders). Gaps stay; a null ``vid`` gives
    a null ``trip``."""
    lowest = bounded_broadcast(
        trail.filter(F.col("vid").isNotNull()).groupBy("vid").agg(F.min("trip").alias("_min_trip")),
        "trip_base")
    return (trail.join(lowest, "vid", "left")
            .withColumn("trip", F.when(F.col("vid").isNotNull(), F.col("trip") - F.col("_min_trip")))
            .drop("_min_trip")
            .select(*trail.columns))


def active_vessels(trail: DataFrame, as_of=config.DEFAULT_AS_OF, days: int = config.STALE_DAYS) -> DataFrame:
    """Per (vid, is_foreign), null vids forming one group: ``last_seen`` and
    ``keep``. Domestic vessels are kept; foreign or unregistered ones only if
    seen at or after the clock minus ``days`` days."""
    cutoff = days_before(as_of, days)
    return (trail.groupBy("vid", "is_foreign").agg(F.max("time").alias("last_seen"))
            .withColumn("keep", F.coalesce(~F.col("is_foreign"), F.lit(False))
                        | F.coalesce(F.col("last_seen") >= F.lit(cutoff), F.lit(False))))


def rebase_and_drop_stale(trail: DataFrame, as_of=config.DEFAULT_AS_OF, days: int = config.STALE_DAYS) -> DataFrame:
    """``rebase_trips``, then only the vessels that ``active_vessels`` keeps, from one per-vessel
    aggregation (lowest trip, last seen) and one join.

    The foreign flag is a function of the vessel id, so the staleness groups
    by vessel id alone equal the groups by (vid, is_foreign).
    """
    cutoff = days_before(as_of, days)
    per_vid = trail.groupBy("vid").agg(
        F.min("trip").alias("_min_trip"), F.max("time").alias("_last_seen"),
        F.max(F.coalesce(~F.col("is_foreign"), F.lit(False)).cast("int")).alias("_domestic"))
    keep = (F.col("_domestic") == 1) | F.coalesce(F.col("_last_seen") >= F.lit(cutoff), F.lit(False))
    per_vid = bounded_broadcast(per_vid.filter(keep).select(F.col("vid").alias("_k_vid"), "_min_trip"),
                                "vessel_trip_base")
    return (trail.join(per_vid, F.col("vid").eqNullSafe(F.col("_k_vid")), "inner")
            .withColumn("trip", F.when(F.col("vid").isNotNull(), F.col("trip") - F.col("_min_trip")))
            .select(*trail.columns))


def unusable_links(assignments: DataFrame) -> DataFrame:
    """Assignments that can match no fix, with the ``reason``."""
    reason = (F.when(F.col("mid").isNull() | (F.col("mid") <= 0), "no transponder").when(F.col("d1").isNull(), "no start")
              .when(F.col("d2").isNull(), "no end").when(F.col("d1") > F.col("d2"), "ends before it starts"))
    return assignments.withColumn("reason", reason).filter("reason IS NOT NULL")


def repair_links(assignments: DataFrame) -> DataFrame:
    """One vessel per transponder at any time: ``mid, vid, d1, d2`` for each longest stretch with the same holder.

    Of the usable links that cover a moment, the one that began last holds; of several, that of the smallest vessel
    id. Time that none covers stays uncovered, and stretches never overlap.
    """
    links = (assignments.filter("mid > 0 AND d1 <= d2").select("mid", "vid", F.unix_micros("d1").alias("d1"), F.unix_micros("d2").alias("d2")).distinct())
    # The holder can only change where a link begins or has just ended.
    moments = links.select("mid", F.explode(F.array("d1", F.col("d2") + 1)).alias("at")).distinct()
    by_time = Window.partitionBy("mid").orderBy("at")
    covering = links.withColumnsRenamed({"d1": "from", "d2": "to"})
    held = (moments.join(covering, "mid").filter(F.col("at").between(F.col("from"), F.col("to")))
            .groupBy("mid", "at").agg(F.max_by("vid", F.struct("from", -F.col("vid"))).alias("vid")))
    held = moments.join(held, ["mid", "at"], "left").withColumn("until", F.lead("at").over(by_time) - 1)
    changed = ~F.col("vid").eqNullSafe(F.lag("vid").over(by_time))
    runs = held.withColumn("run", F.sum(changed.cast("int")).over(by_time)).filter("vid IS NOT NULL")
    return runs.groupBy("mid", "run", "vid").agg(F.min("at").alias("d1"), F.max("until").alias("d2")).select(
        "mid", "vid", F.timestamp_micros("d1").alias("d1"), F.timestamp_micros("d2").alias("d2"))
