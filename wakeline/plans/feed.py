"""Jobs over the raw position feed: cleaning steps one at a time, and feed
monitoring (volume, delays, skew, what cleaning removes).

Every job takes the session and the folder holding the input tables, and
returns a lazy DataFrame (jobs that need a scalar or a size check run that
small action first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.timefn import lookback_cutoff, seconds_between, utc_date
from wakeline.operators import cleaning
from wakeline.operators.outliers import flag_speed_outliers
from wakeline.operators.sequence import track_stats
from wakeline.schemas import PING_COLUMNS
from wakeline.sources.tables import TableSet


def dedupe_pings(spark: SparkSession, root: str) -> DataFrame:
    """Fixes the feed delivered more than once, kept once."""
    return cleaning.dedupe_pings(TableSet(spark, root).pings())


def filter_area(spark: SparkSession, root: str, lon_range=config.AREA_LON, lat_range=config.AREA_LAT) -> DataFrame:
    """Fixes inside the fleet's working area (closed box)."""
    return cleaning.filter_area(TableSet(spark, root).pings(), lon_range, lat_range)


def cap_speed(spark: SparkSession, root: str, cap: float = config.SPEED_CAP_KNOTS) -> DataFrame:
    """Every fix with its reported speed clamped to ``cap`` knots."""
    return cleaning.cap_speed(TableSet(spark, root).pings(), cap)


def flag_reported_harbour(spark: SparkSession, root: str) -> DataFrame:
    """Every fix with ``reported_in_harbour`` from the feed's own markers."""
    return cleaning.flag_reported_harbour(TableSet(spark, root).pings())


def filter_lookback(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF,
                    months: int = config.LOOKBACK_MONTHS) -> DataFrame:
    """Fixes recorded within the calendar-month lookback before the run date."""
    return cleaning.filter_lookback(TableSet(spark, root).pings(), as_of, months)


def ping_age_days(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF) -> DataFrame:
    """Every fix with its age in whole UTC calendar days at the run date."""
    return cleaning.add_age_days(TableSet(spark, root).pings(), as_of)


def time_extent(spark: SparkSession, root: str) -> DataFrame:
    """First and last fix time and row count per transponder."""
    return cleaning.time_extent(TableSet(spark, root).pings())


def busiest_transponders(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` transponders with the most rows and their share of the feed.

    Counting is a partial aggregation; the top ``k`` is a distributed
    take-ordered, so only ``k`` rows per partition move.
    """
    pings = TableSet(spark, root).pings().select("mid")
    counts = pings.groupBy("mid").agg(F.count(F.lit(1)).alias("n_rows"))
    total = counts.agg(F.sum("n_rows")).first()[0] or 0
    top = counts.orderBy(F.desc("n_rows"), F.asc("mid")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc("mid"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "mid", "n_rows",
                      (F.col("n_rows") / F.lit(float(total))).alias("share"))


def daily_transponder_counts(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of ``time``: exact rows and approximate distinct transponders
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    pings = TableSet(spark, root).pings()
    return (pings.groupBy(utc_date(F.col("time")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.approx_count_distinct("mid", rsd).cast("long").alias("approx_transponders")))


def ping_delay_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per UTC day of ``rectime``: exact rows and approximate median and 99th
    percentile of the recording delay in seconds (rank error at most
    rows / ``accuracy``)."""
    pings = TableSet(spark, root).pings()
    delay = seconds_between(F.col("time"), F.col("rectime"))
    q = F.percentile_approx(delay, [0.5, 0.99], accuracy)
    return (pings.groupBy(utc_date(F.col("rectime")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
            .select("day", "n_rows", F.col("_q")[0].alias("p50_delay_s"), F.col("_q")[1].alias("p99_delay_s")))


def ping_cleaning_report(spark: SparkSession, root: str, as_of=config.DEFAULT_AS_OF,
                         months: int = config.LOOKBACK_MONTHS, cap: float = config.SPEED_CAP_KNOTS,
                         max_knots: float = config.MAX_KNOTS) -> DataFrame:
    """Per transponder: how many rows each cleaning rule removes or alters.

    ``n_before_lookback`` rows fall before the lookback; of the others,
    ``n_repeats`` are extra copies, ``n_outside`` distinct rows outside the
    area; of the remaining (distinct, inside) rows ``n_capped`` have their
    speed capped and ``n_outliers`` are speed spikes; ``n_kept`` is the rest.
    All counts come from one aggregation per transponder over indicator rows.
    """
    pings = TableSet(spark, root).pings()
    cutoff = F.lit(lookback_cutoff(as_of, months))
    zero = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    raw = pings.select("mid", one.alias("r"), (F.col("rectime") < cutoff).cast("long").alias("b"),
                       zero.alias("rep"), zero.alias("out"), zero.alias("rem"), zero.alias("cap"),
                       zero.alias("outl"))
    recent = pings.filter(F.col("rectime") >= cutoff)
    distinct_rows = recent.groupBy(*PING_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    inside = F.coalesce(cleaning.in_area(F.col("lon"), F.col("lat")), F.lit(False))
    repeats = (F.col("_copies") - 1).alias("rep")
    # The area filter moves below the grouping, so each row is shuffled for one side only.
    outside_rows = distinct_rows.filter(~inside).select(
        "mid", zero.alias("r"), zero.alias("b"), repeats, one.alias("out"), zero.alias("rem"), zero.alias("cap"), zero.alias("outl"))
    # chunk statistics from a scan of two columns, a superset of these rows
    stats = track_stats(pings.select("mid", "time"))
    remaining = flag_speed_outliers(distinct_rows.filter(inside), max_knots, stats=stats)
    capped = (F.col("speed") > F.lit(cap)) & ~F.isnan("speed")
    inside_rows = remaining.select(
        "mid", zero.alias("r"), zero.alias("b"), repeats, zero.alias("out"), one.alias("rem"),
        F.coalesce(capped, F.lit(False)).cast("long").alias("cap"), F.col("is_outlier").cast("long").alias("outl"))
    sums = raw.unionByName(outside_rows).unionByName(inside_rows).groupBy("mid").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("r", "b", "rep", "out", "rem", "cap", "outl")])
    return sums.select("mid", F.col("r").alias("n_rows"), F.col("b").alias("n_before_lookback"),
                       F.col("rep").alias("n_repeats"), F.col("out").alias("n_outside"),
                       F.col("cap").alias("n_capped"), F.col("outl").alias("n_outliers"),
                       (F.col("rem") - F.col("outl")).alias("n_kept"))
