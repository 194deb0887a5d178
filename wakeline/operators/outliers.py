"""Speed outliers: fixes that no vessel could have reached.

A leg joins consecutive fixes of a transponder in track order. It is *too
fast* when its great-circle distance (sphere of radius 6,371,008.8 m) exceeds
``max_knots`` x 1,852 m/h x its elapsed time; with equal times it is too fast
exactly when the positions differ.

``spike`` mode flags a fix whose incoming and outgoing legs are both too fast;
a transponder's first and last fixes are never flagged. It is a pure window
computation.

``sequential`` mode accepts a transponder's first fix, then flags each later
fix that is too fast from the most recently accepted fix, which catches runs
of bad fixes. The rule is a left-to-right scan, so it runs per chunk of a
track (see :mod:`wakeline.operators.sequence`) over Arrow tables, each chunk started
from the last fix accepted before it. That entry fix is first guessed as the
previous chunk's last fix; chunks whose guess proves wrong are rerun with the
right one until nothing changes, which takes one extra pass in the usual case
that a bad run does not span a whole chunk. No transponder is ever gathered
whole into one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline import config
from wakeline.functions.geo import too_fast
from wakeline.operators.sequence import CHUNK, chunk_rows, of_split_keys, with_neighbours
from wakeline.operators.sizing import bounded_broadcast, materialize
from wakeline.schemas import TRACK_ORDER


def flag_speed_outliers(pings: DataFrame, max_knots: float = config.MAX_KNOTS,
                        rows_per_chunk: int | None = None, name: str = "is_outlier",
                        stats: DataFrame | None = None, split: bool | DataFrame | None = None,
                        order: Sequence[str] = TRACK_ORDER) -> DataFrame:
    """Add ``is_outlier`` by the spike rule.

    Completely equal rows are neighbours at zero distance and time, so none
    of them is a spike, whichever way they sort. So ``order`` may have further
    columns at its end, to sort once for this step and the next.
    """
    if CHUNK in pings.columns:
        df, split = pings, True if split is None else split
    else:
        c = chunk_rows(pings, stats=stats, **({} if rows_per_chunk is None else {"rows_per_chunk": rows_per_chunk}))
        df, split = c.df, c.split
    df = with_neighbours(df, order, ["lon", "lat", "time"], split=split)
    p, n = F.col("_prev"), F.col("_next")
    here = (F.col("lon"), F.col("lat"), F.col("time"))
    incoming = too_fast(p["lon"], p["lat"], p["time"], *here, max_knots)
    outgoing = too_fast(*here, n["lon"], n["lat"], n["time"], max_knots)
    flag = F.when(p.isNull() | n.isNull(), F.lit(False)).otherwise(F.coalesce(incoming & outgoing, F.lit(False)))
    out = df.withColumn(name, flag).drop("_prev", "_next")
    return out if CHUNK in pings.columns else out.drop(CHUNK)


def drop_outliers(pings: DataFrame, flag: str = "is_outlier") -> DataFrame:
    """Remove the rows whose outlier flag is true or null."""
    return pings.filter(F.coalesce(~F.col(flag), F.lit(False))).drop(flag)


def _knots_limit_m_per_us(max_knots: float) -> float:
    return max_knots * config.METRES_PER_NAUTICAL_MILE / 3_600_000_000


_EXIT_SCHEMA = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField(CHUNK, T.LongType()),
    T.StructField("_x_lon", T.DoubleType()),
    T.StructField("_x_lat", T.DoubleType()),
    T.StructField("_x_us", T.LongType()),
])


def _chunk_runner(limit: float, radius_m: float, want: str, chunk_col: str = CHUNK, flag_col: str = "is_outlier"):
    """An Arrow function scanning one chunk from its entry fix.

    Everything it uses is defined inside it (or is numpy/pyarrow), so it is
    shipped to the executors by value and needs no package installed there.
    """
    rad = math.pi / 180.0

    def haversine(lon1, lat1, lon2, lat2):
        dlat = (lat2 - lat1) * rad
        dlon = (lon2 - lon1) * rad
        a = math.sin(dlat / 2) ** 2 + math.cos(lat1 * rad) * math.cos(lat2 * rad) * math.sin(dlon / 2) ** 2
        return 2.0 * radius_m * math.asin(math.sqrt(min(1.0, a)))

    def scan(lon, lat, us, entry):
        # entry: (lon, lat, micros) of the last fix accepted before the chunk,
        # or None when the chunk opens the track (its first fix is accepted).
        n = len(lon)
        flags = np.zeros(n, dtype=bool)
        if entry is None:
            alon, alat, aus = lon[0], lat[0], us[0]
            start = 1
        else:
            alon, alat, aus = entry
            start = 0
        for i in range(start, n):
            dt = us[i] - aus
            if dt == 0:
                fast = (lon[i] != alon) or (lat[i] != alat)
            else:
                fast = haversine(alon, alat, lon[i], lat[i]) > limit * dt
            if fast:
                flags[i] = True
            else:
                alon, alat, aus = lon[i], lat[i], us[i]
        return flags, (alon, alat, aus)

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("_pos")
        entry = tuple(rows[c][0].as_py() for c in ("_e_lon", "_e_lat", "_e_us"))
        flags, exit_state = scan(*(rows[c].to_pylist() for c in ("lon", "lat", "_us")), None if entry[2] is None else entry)
        if want == "rows":
            return rows.drop_columns(["_e_lon", "_e_lat", "_e_us", "_us", "_pos"]).append_column(flag_col, pa.array(flags))
        lon, lat, us = exit_state
        return pa.table({"mid": rows["mid"][:1], chunk_col: rows[chunk_col][:1], "_x_lon": pa.array([lon], pa.float64()),
                         "_x_lat": pa.array([lat], pa.float64()), "_x_us": pa.array([us], pa.int64())})
    return run


def flag_speed_outliers_sequential(pings: DataFrame, max_knots: float = config.MAX_KNOTS,
                                   rows_per_chunk: int | None = None,
                                   name: str = "is_outlier", stats: DataFrame | None = None,
                                   split: bool | DataFrame | None = None) -> DataFrame:
    """Add ``is_outlier`` by the sequential rule. Input rows must be distinct.

    When no track is split, every chunk starts a track and one pass is final.
    The Arrow function returns the chunk's rows with their flag, so no join
    back is needed.
    """
    limit = _knots_limit_m_per_us(max_knots)
    had_chunk = CHUNK in pings.columns
    if had_chunk:
        df, split = pings, True if split is None else split
    else:
        c = chunk_rows(pings, stats=stats, rows_per_chunk=rows_per_chunk)
        df, split = c.df, c.split
    w = Window.partitionBy("mid", CHUNK).orderBy(*[F.col(c).asc_nulls_first() for c in TRACK_ORDER])
    numbered = df.withColumn("_pos", F.row_number().over(w).cast("long"))
    entry_cols = [F.lit(None).cast("double").alias("_e_lon"), F.lit(None).cast("double").alias("_e_lat"),
                  F.lit(None).cast("long").alias("_e_us")]
    if split is not False:
        points = of_split_keys(numbered, "mid", split).select("mid", CHUNK, "_pos", "lon", "lat", F.unix_micros("time").alias("_us"))
        entries = _settle_entries(materialize(points, "sequential_points"), limit)
        source = numbered.join(bounded_broadcast(entries, "chunk_entries"), ["mid", CHUNK], "left")
    else:
        # every chunk opens its track, so no entry fix is needed
        source = numbered.select("*", *entry_cols)
    out_schema = T.StructType([*[f for f in numbered.schema.fields if f.name != "_pos"], T.StructField(name, T.BooleanType())])
    out = source.withColumn("_us", F.unix_micros("time")).groupBy("mid", CHUNK).applyInArrow(
        _chunk_runner(limit, config.EARTH_RADIUS_M, "rows", flag_col=name), out_schema)
    return out if had_chunk else out.drop(CHUNK)


def _settle_entries(pts: DataFrame, limit: float) -> DataFrame:
    """Per chunk, the last fix accepted before it, found by guessing the
    previous chunk's last fix and rerunning the chunks whose guess was wrong
    until all hold.

    Every round settles at least one more chunk of each track, so this ends."""
    chunks = pts.groupBy("mid", CHUNK).agg(F.max(F.struct("_pos", "lon", "lat", F.col("_us").alias("us"))).alias("_last"))
    cw = Window.partitionBy("mid").orderBy(CHUNK)
    entries = materialize(chunks.select(
        "mid", CHUNK,
        F.lag(F.col("_last.lon")).over(cw).alias("_e_lon"),
        F.lag(F.col("_last.lat")).over(cw).alias("_e_lat"),
        F.lag(F.col("_last.us")).over(cw).alias("_e_us"),
    ), "sequential_entries")
    exit_runner = _chunk_runner(limit, config.EARTH_RADIUS_M, "exit")

    def scanned(starts: DataFrame) -> DataFrame:
        exits = pts.join(starts, ["mid", CHUNK]).groupBy("mid", CHUNK).applyInArrow(exit_runner, _EXIT_SCHEMA)
        return starts.join(exits, ["mid", CHUNK])

    state = scanned(entries)
    while True:
        names = ("lon", "lat", "us")
        same = reduce(and_, [F.col(f"_e_{c}").eqNullSafe(F.col(f"_n_{c}")) for c in names])
        checked = materialize(state.select("*", *[F.lag(f"_x_{c}").over(cw).alias(f"_n_{c}") for c in names])
                              .withColumn("_same", same), "sequential_check")
        wrong = checked.filter(~F.col("_same")).select("mid", CHUNK, *[F.col(f"_n_{c}").alias(f"_e_{c}") for c in names])
        if wrong.isEmpty():
            return checked.select(*entries.columns)
        state = checked.filter("_same").select(*state.columns).unionByName(scanned(wrong))
