"""Replaying tracks: where each vessel was at regular moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sequence import chunk_rows, with_neighbours


def replay_frames(trail: DataFrame, step_minutes: int = 60, max_gap_hours: float = 6.0) -> DataFrame:
    """The position of each vessel and transponder at every full step, on the line between its fixes.

    A fix at exactly that moment gives its own position (the last of several, by ``rectime, lon, lat``).
    Between fixes further apart than ``max_gap_hours`` the position is unknown and there is no row. Rows
    without a vessel id are left out; repeated rows change nothing.
    """
    step, max_gap = step_minutes * 60_000_000, round(max_gap_hours * 3_600_000_000)
    fixes = trail.filter("vid IS NOT NULL").select(F.struct("vid", "mid").alias("track"), "vessel", "time", "rectime", "lon", "lat").distinct()
    c = chunk_rows(fixes, key="track")
    rows = with_neighbours(c.df, ("time", "rectime", "lon", "lat"), ["time", "lon", "lat"], key="track", split=c.split)
    begin, end = F.unix_micros("time"), F.coalesce(F.unix_micros("_next.time"), F.unix_micros("time") + 1)
    # Each fix answers for the moments from its own to just before the next; over a gap only for its own.
    first = F.ceil(begin / step)
    last = F.when(end - begin <= max_gap, F.ceil(end / step) - 1).otherwise(F.floor(begin / step))
    frames = rows.filter(last >= first).withColumn("frame", F.explode(F.sequence(first, last))).filter(end > begin)
    passed = (F.col("frame") * step - begin) / (end - begin)

    def between(name: str):
        return F.when(F.col("frame") * step == begin, F.col(name)).otherwise(F.col(name) + (F.col(f"_next.{name}") - F.col(name)) * passed).alias(name)

    return frames.select("track.vid", "track.mid", F.timestamp_micros(F.col("frame") * step).alias("frame_time"), "vessel", between("lon"), between("lat"))
