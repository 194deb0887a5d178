"""Picking the tracked fleet and checking its identity links.

The fleet is the set of vessels that landed pelagic species with pelagic gear
since a date, with fixed exclusions and inclusions, joined to every
transponder each vessel carried (with its validity period) and to the vessel
register for its name and foreign flag.

Stations and catches grow with the data and meet in a semi join on the
landing id. The register is a fixed-size dimension, broadcast by Spark from
its size on disk.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.operators.sequence import CHUNK, chunk_rows, running_sum


def filter_landings(stations: DataFrame, since: str = config.LANDINGS_SINCE,
                    gears=config.PELAGIC_GEARS) -> DataFrame:
    """Landings on or after ``since`` with one of the listed gear codes."""
    return stations.filter((F.col("datel") >= F.lit(since).cast("date")) & F.col("gid_ln").isin(list(gears)))


def filter_species(catches: DataFrame, species=config.PELAGIC_SPECIES) -> DataFrame:
    """Catch lines of the listed species."""
    return catches.filter(F.col("sid").isin(list(species)))


def foreign_flag(vid: Column, lo: int = config.FOREIGN_VID_RANGE[0], hi: int = config.FOREIGN_VID_RANGE[1]) -> Column:
    """True for vessel ids in the foreign range, false otherwise (never null)."""
    return F.coalesce(vid.between(lo, hi), F.lit(False))


def flag_foreign(registry: DataFrame, lo: int = config.FOREIGN_VID_RANGE[0],
                 hi: int = config.FOREIGN_VID_RANGE[1]) -> DataFrame:
    """Every registered vessel with ``is_foreign`` by its id range; names as stored."""
    return registry.select("vid", "vessel", foreign_flag(F.col("vid"), lo, hi).alias("is_foreign"))


def join_landings(stations: DataFrame, catches: DataFrame, on=("station_id",)) -> DataFrame:
    """Landings that have a catch line, once each (a semi join on the landing
    key: repeated catch lines add no rows)."""
    return stations.join(catches.select(*on), list(on), "left_semi")


def exclude_ids(ids: DataFrame, exclude=config.EXCLUDED_VIDS, col: str = "vid") -> DataFrame:
    """Remove listed ids; null ids and repeats stay."""
    return ids.filter(F.col(col).isNull() | ~F.col(col).isin(list(exclude)))


def include_ids(ids: DataFrame, include=config.INCLUDED_VIDS, col: str = "vid") -> DataFrame:
    """Append listed ids (whether or not they are already there)."""
    extra = ids.sparkSession.createDataFrame([(int(v),) for v in include], f"{col} bigint")
    return ids.unionByName(extra)


def distinct_keys(df: DataFrame, cols) -> DataFrame:
    """Distinct combinations of the given columns."""
    return df.select(*cols).distinct()


def select_fleet_vessels(stations: DataFrame, catches: DataFrame, since: str = config.LANDINGS_SINCE,
                         gears=config.PELAGIC_GEARS, species=config.PELAGIC_SPECIES,
                         exclude=config.EXCLUDED_VIDS, include=config.INCLUDED_VIDS) -> DataFrame:
    """Distinct vessel ids to track.

    A vessel qualifies through a landing (date and gear) that shares its
    landing id with a catch line of a listed species. ``exclude`` is removed,
    then ``include`` is added whether or not it qualifies. A qualifying
    landing without a vessel id gives one null row.
    """
    landed = filter_landings(stations, since, gears).select("station_id", "vid")
    caught = filter_species(catches, species)
    ids = join_landings(landed, caught).select("vid")
    return distinct_keys(include_ids(exclude_ids(ids, exclude), include), ["vid"])


def attach_transponders(vessels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Every assignment of each vessel; a vessel without one keeps one row with
    null ``mid``, ``d1`` and ``d2``. A null vessel id matches nothing."""
    return vessels.join(assignments.select("vid", "mid", "d1", "d2"), "vid", "left")


def attach_registry(fleet: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the register name and foreign flag; both null for unregistered ids."""
    return fleet.join(flag_foreign(registry), "vid", "left")


def build_fleet(stations: DataFrame, catches: DataFrame, assignments: DataFrame, registry: DataFrame,
                **selection) -> DataFrame:
    """The tracked fleet: ``mid, vid, vessel, is_foreign, d1, d2``."""
    vessels = select_fleet_vessels(stations, catches, **selection)
    fleet = attach_registry(attach_transponders(vessels, assignments), registry)
    return fleet.select("mid", "vid", "vessel", "is_foreign", "d1", "d2")


def valid_transponders(fleet: DataFrame) -> DataFrame:
    """Distinct positive transponder ids of the fleet."""
    return fleet.select("mid").filter(F.col("mid") > 0).distinct()


def fleet_identity_gaps(vessels: DataFrame, assignments: DataFrame, registry: DataFrame) -> DataFrame:
    """Per selected vessel: its assignment rows, distinct positive transponders,
    and whether (and under which name) the register knows it."""
    per_vid = assignments.groupBy("vid").agg(
        F.count(F.lit(1)).alias("n_assignments"),
        F.countDistinct(F.when(F.col("mid") > 0, F.col("mid"))).alias("n_transponders"))
    reg = registry.select("vid", "vessel", F.lit(True).alias("in_registry"))
    return (vessels.filter(F.col("vid").isNotNull())
            .join(per_vid, "vid", "left")
            .join(reg, "vid", "left")
            .select("vid",
                    F.coalesce("n_assignments", F.lit(0)).cast("long").alias("n_assignments"),
                    F.coalesce("n_transponders", F.lit(0)).cast("long").alias("n_transponders"),
                    F.coalesce("in_registry", F.lit(False)).alias("in_registry"),
                    "vessel"))


def overlapping_assignments(assignments: DataFrame) -> DataFrame:
    """Pairs of a transponder's assignments whose closed validity intervals
    share an instant (one ping would go to both vessels).

    Distinct rows with a non-null ``mid``, ``d1`` and ``d2`` are ranked per
    transponder by ``(d1, d2, vid)``. Row ``a`` overlaps exactly the rows after
    it whose ``d1`` is at or before ``a.d2``; they are contiguous in rank, so
    a running count of starts up to ``a.d2`` gives the last partner's rank,
    each row lists its partners' ranks, and an equi-join on rank fetches
    them. Only overlapping pairs are ever formed, and both running counts go
    through the chunked sequences, so a transponder with a huge share of the
    table is split over many tasks.
    """
    rows = (assignments.filter(F.col("mid").isNotNull() & F.col("d1").isNotNull() & F.col("d2").isNotNull())
            .select("mid", "vid", "d1", "d2").distinct()
            .filter(F.col("d1") <= F.col("d2")))
    c = chunk_rows(rows, time_col="d1")
    ranked = running_sum(c.df, F.lit(1).cast("long"), ("d1", "d2", "vid"), "_r", split=c.split).drop(CHUNK)
    # For each row, how many rows of its transponder start at or before its
    # end: a running count over starts and ends merged in time order, starts
    # first at equal times.
    events = (ranked.select("mid", F.col("d1").alias("_t"), F.lit(0).alias("_kind"),
                            F.lit(None).cast("long").alias("_end_of"))
              .unionByName(ranked.select("mid", F.col("d2").alias("_t"), F.lit(1).alias("_kind"),
                                         F.col("_r").alias("_end_of"))))
    e = chunk_rows(events, time_col="_t")
    counted = running_sum(e.df, (F.col("_kind") == 0).cast("long"), ("_t", "_kind"), "_starts", split=e.split)
    reach = counted.filter(F.col("_kind") == 1).select("mid", F.col("_end_of").alias("_r"), "_starts")
    a = (ranked.join(reach, ["mid", "_r"])
         .filter(F.col("_starts") > F.col("_r"))
         .withColumn("_rb", F.explode(F.sequence(F.col("_r") + 1, F.col("_starts")))))
    b = ranked.select("mid", F.col("_r").alias("_rb"), F.col("vid").alias("vid_b"),
                      F.col("d1").alias("d1_b"), F.col("d2").alias("d2_b"))
    return (a.join(b, ["mid", "_rb"])
            .select("mid", F.col("vid").alias("vid_a"), F.col("d1").alias("d1_a"), F.col("d2").alias("d2_a"),
                    "vid_b", "d1_b", "d2_b",
                    F.greatest("d1", "d1_b").alias("overlap_start"),
                    F.least("d2", "d2_b").alias("overlap_end")))


def assignment_gaps(transponders: DataFrame, assignments: DataFrame, pings: DataFrame) -> DataFrame:
    """Per transponder, its fixes before the first assignment began and after
    the last one ended, to find links that the register must extend.

    Assignments with a missing bound, or that end before they begin, cover no
    fix. A transponder without any other has all its fixes in ``n_unbounded``.
    Repeated rows count once.
    """
    bounds = (assignments.filter("d1 <= d2").groupBy("mid")
              .agg(F.min("d1").alias("first_d1"), F.max("d2").alias("last_d2")))
    bounds = transponders.select("mid").distinct().join(bounds, "mid", "left")
    fixes = pings.join(transponders.select("mid"), "mid", "left_semi").distinct().select("mid", "time")
    # One row for each transponder and time first, so the join does not carry every fix of a busy one.
    times = fixes.groupBy("mid", "time").count()

    def fixes_where(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0)).cast("long")

    return (bounds.join(times, "mid", "left").groupBy("mid", "first_d1", "last_d2").agg(
        fixes_where(F.col("time") < F.col("first_d1")).alias("n_before"),
        fixes_where(F.col("time") > F.col("last_d2")).alias("n_after"),
        fixes_where(F.col("first_d1").isNull()).alias("n_unbounded"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time")))
