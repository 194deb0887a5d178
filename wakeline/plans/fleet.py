"""Jobs that pick the fleet and fetch, clean and check its position fixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.timefn import age_days, lookback_cutoff
from wakeline.operators import cleaning, fleet as fleet_ops
from wakeline.operators.identity import join_valid_at, repair_links, unusable_links
from wakeline.operators.sizing import bounded_broadcast
from wakeline.schemas import PING_COLUMNS
from wakeline.session import work_dir
from wakeline.sources.reads import plan_reads
from wakeline.sources.tables import TableSet, read_pings


def select_fleet_vessels(spark: SparkSession, root: str) -> DataFrame:
    """Vessel ids to track, from landings of pelagic catch with pelagic gear."""
    t = TableSet(spark, root)
    return fleet_ops.select_fleet_vessels(t.stations(), t.catches())


def fleet_of(tables: TableSet) -> DataFrame:
    """The fleet (``mid, vid, vessel, is_foreign, d1, d2``) of a table folder."""
    return fleet_ops.build_fleet(tables.stations(), tables.catches(), tables.assignments(), tables.registry())


def build_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Tracked vessels with every transponder they carried, its validity
    period, the register name and the foreign flag."""
    return fleet_of(TableSet(spark, root))


def fleet_transponders(spark: SparkSession, root: str) -> DataFrame:
    """Distinct positive transponder ids of the fleet."""
    return fleet_ops.valid_transponders(fleet_of(TableSet(spark, root)))


def flag_foreign_registry(spark: SparkSession, root: str) -> DataFrame:
    """Every registered vessel marked foreign or domestic by id range."""
    return fleet_ops.flag_foreign(TableSet(spark, root).registry())


def fleet_identity_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per selected vessel: assignments, transponders, register entry."""
    t = TableSet(spark, root)
    vessels = fleet_ops.select_fleet_vessels(t.stations(), t.catches())
    return fleet_ops.fleet_identity_gaps(vessels, t.assignments(), t.registry())


def overlapping_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of a transponder's assignments that overlap in time."""
    return fleet_ops.overlapping_assignments(TableSet(spark, root).assignments())


def repair_assignments(spark: SparkSession, root: str, unusable: str | None = None) -> DataFrame:
    """Transponder links with one vessel at any time. Links that can match no fix are written,
    with the reason, to the folder ``unusable``."""
    links = TableSet(spark, root).assignments()
    unusable_links(links).write.mode("error").parquet(unusable or work_dir(spark, "unusable_assignments"))
    return repair_links(links)


def fetch_fleet_pings(tables: TableSet, fleet: DataFrame, as_of=config.DEFAULT_AS_OF,
                      months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """Raw fixes of the fleet's transponders recorded in the lookback.

    The range of transponder ids and the record-time filter reach the scan; a
    semi join then keeps the fleet's own. NaN is read as null.
    """
    mids = bounded_broadcast(fleet_ops.valid_transponders(fleet), "fleet_transponders")
    return read_pings(tables.spark, tables.path("pings"), mids=mids, since=lookback_cutoff(as_of, months))


def load_fleet_pings(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF,
                     months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """Raw fixes of fleet transponders recorded within the lookback."""
    t = TableSet(spark, root)
    return fetch_fleet_pings(t, fleet_of(t), as_of, months)


def plan_ping_reads(spark: SparkSession, root: str, n_reads: int = 16, as_of=config.DEFAULT_AS_OF,
                    months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """Balanced parallel reads that together fetch the raw fixes of the fleet's
    transponders, each a range of transponders and record times. ``read_conditions``
    turns them into the conditions that ``read_pings`` gives to a database."""
    return plan_reads(load_fleet_pings(spark, root, as_of, months), n_reads)


def clean_fixes(raw: DataFrame, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Distinct fixes inside the area, speed capped, with the feed's harbour
    flag and the age in days (no time extent yet)."""
    return (cleaning.filter_area(cleaning.dedupe_pings(raw.select(*PING_COLUMNS)))
            .withColumn("speed", cleaning.capped_speed(F.col("speed")))
            .withColumn("in_harbour_reported", cleaning.reported_in_harbour())
            .withColumn("days", age_days(F.col("time"), as_of)))


def clean_fleet_pings(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF,
                      months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """The fleet's lookback fixes cleaned and annotated with their
    transponder's first and last time and their age in days."""
    t = TableSet(spark, root)
    clean = clean_fixes(fetch_fleet_pings(t, fleet_of(t), as_of, months), as_of)
    return cleaning.add_time_extent(clean).select(
        *PING_COLUMNS, "in_harbour_reported", "min_time", "max_time", "days")


def silent_fleet_transponders(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF,
                              months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """Fleet transponders with no fix recorded in the lookback, with when
    each was last heard (null if never)."""
    t = TableSet(spark, root)
    mids = bounded_broadcast(fleet_ops.valid_transponders(fleet_of(t)), "fleet_transponders")
    cutoff = F.lit(lookback_cutoff(as_of, months))
    heard = (t.pings().join(mids, "mid", "left_semi")
             .groupBy("mid").agg(F.max("time").alias("last_time"), F.max("rectime").alias("last_rectime"),
                                 F.max((F.col("rectime") >= cutoff).cast("int")).alias("_recent")))
    return (mids.join(heard, "mid", "left")
            .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("mid", "last_time", "last_rectime"))


def unmatched_fleet_pings(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Per fleet transponder: cleaned fixes no assignment covers, and fixes
    that two or more distinct assignment rows cover."""
    t = TableSet(spark, root)
    # Capping speed may make two clean rows equal, so rows are told apart by
    # their distinct pre-cap values; matching only reads mid and time.
    rows = cleaning.filter_area(cleaning.dedupe_pings(fetch_fleet_pings(t, fleet_of(t), as_of)))
    links = t.assignments().distinct()
    matched = join_valid_at(rows, links, link_cols=("vid", "d1", "d2"))
    per_fix = matched.groupBy(*PING_COLUMNS).agg(F.count("d1").alias("_matches"))
    return per_fix.groupBy("mid").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("_matches") == 0).cast("long")).alias("n_unmatched"),
        F.sum((F.col("_matches") >= 2).cast("long")).alias("n_multi"))


def assignment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Fleet transponders' fixes outside the span of their assignments."""
    t = TableSet(spark, root)
    mids = bounded_broadcast(fleet_ops.valid_transponders(fleet_of(t)), "fleet_transponders")
    return fleet_ops.assignment_gaps(mids, t.assignments(), t.pings())
