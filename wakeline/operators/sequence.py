"""Ordered per-transponder sequences that stay parallel when one transponder is hot.

Trip numbering, speed spikes, sequence numbers and harbour visits all look at a
transponder's fixes in time order: the fix before, the fix after, and running
counts. A window partitioned by transponder alone would put all fixes of a
high-rate reporter in one task. Instead every transponder's track is cut into
**chunks** of consecutive time ranges holding about ``rows_per_chunk`` fixes each:

* ``chunk_rows`` counts rows per transponder and day (a partial aggregation,
  safe under skew) and gives every row a ``_chunk`` number that grows with
  time, so ordering by (chunk, track order) is the track order. Counting by day
  keeps chunks even when a track has long gaps or a stray old fix.
* ``with_neighbours`` takes the previous and next row with a window over
  (transponder, chunk) and patches the first and last row of each chunk from
  a small table of chunk edges (the min and max row of each chunk).
* ``running_sum`` adds a running or suffix sum the same way: a window inside
  each chunk plus the totals of the earlier or later chunks.

Edges and totals are small tables, computed from the rows of the tracks that
span several chunks and broadcast. So one long track costs a second reading of
its own rows, not of all others'. When no track does (``split=False``) the chunk
window is the transponder window and nothing is patched.

``by_chunk`` brings the rows of each chunk together. All steps here, and grouping
by whole rows, keep to that division, so tracks prepared this way are shuffled once
however many steps follow. The key may be any column, a struct of columns included.

Rows of a transponder must be totally ordered by ``order`` up to rows that are
equal in every column that is compared.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline.operators.sizing import bounded_broadcast, bounded_broadcast_with, materialize

CHUNK = "_chunk"
DAY_US = 86_400_000_000

# Rows per chunk of a transponder's track: large enough that an ordinary
# transponder is one chunk, small enough that a chunk sorts in one task.
# A session can change it with the setting below.
DEFAULT_ROWS_PER_CHUNK = 1_000_000
ROWS_PER_CHUNK_SETTING = "wakeline.rowsPerChunk"


def resolve_rows_per_chunk(spark, rows_per_chunk: int | None = None) -> int:
    """The chunk size to use: the argument, else the session setting, else the default."""
    if rows_per_chunk is not None:
        return int(rows_per_chunk)
    return int(spark.conf.get(ROWS_PER_CHUNK_SETTING, str(DEFAULT_ROWS_PER_CHUNK)))


# Up to so many split tracks are named in a filter. It applies where the files are read,
# so the rows of other tracks are not shuffled; a join comes after the shuffle.
MAX_LISTED_KEYS = 1000


def _day(time_col: str) -> Column:
    return F.floor(F.unix_micros(time_col) / F.lit(DAY_US))


def track_stats(df: DataFrame, key: str = "mid", time_col: str = "time") -> DataFrame:
    """Per key and day: row count, first and last time."""
    return df.groupBy(key, _day(time_col).alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(time_col).alias("_t0"),
        F.max(time_col).alias("_t1"),
    )


def chunk_table(stats: DataFrame, key: str = "mid", rows_per_chunk: int = DEFAULT_ROWS_PER_CHUNK) -> DataFrame:
    """The days of the keys with more than ``rows_per_chunk`` rows: the chunk
    that a day begins in, and the origin and width (microseconds) of the slices
    of a day that alone holds more rows than that (null width: one slice).

    A day has at most as many slices as its rows fill chunks, so chunk numbers
    never fall from one day to the next.
    """
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    t0 = F.unix_micros("_t0")
    span = F.unix_micros("_t1") - t0 + F.lit(1)
    width = F.greatest(F.lit(1), F.ceil(span * F.lit(rows_per_chunk) / F.col("_n"))).cast("long")
    return (stats.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
            .withColumn("_all", F.sum("_n").over(Window.partitionBy(key)))
            .filter(F.col("_all") > rows_per_chunk)
            .select(key, "_day", F.floor(F.col("_before") / rows_per_chunk).alias("_chunk_from"),
                    t0.alias("_chunk_t0"), F.when(F.col("_n") > rows_per_chunk, width).alias("_chunk_width")))


@dataclass(frozen=True)
class Chunked:
    """Rows with a ``_chunk`` column, and which keys span several chunks: ``False`` for
    none, or a table of them. The steps below also take ``True``, for any key."""

    df: DataFrame
    split: bool | DataFrame


def whole_tracks(df: DataFrame) -> Chunked:
    """``df`` with every key as one chunk."""
    return Chunked(df.withColumn(CHUNK, F.lit(0).cast("long")), False)


def chunk_rows(df: DataFrame, key: str = "mid", time_col: str = "time",
               rows_per_chunk: int | None = None, stats: DataFrame | None = None, write: bool = True) -> Chunked:
    """Add ``_chunk``: the index of the time range of the row within its key.

    ``stats`` (see ``track_stats``) may come from a cheaper superset of the
    rows, such as the raw feed before cleaning: chunks only need to grow with
    time and hold about ``rows_per_chunk`` rows.

    If a key spans several chunks, later steps read its rows again. They are written
    for that, unless ``write=False`` says that computing them anew costs little.
    """
    if stats is None:
        stats = track_stats(df, key, time_col)
    rows_per_chunk = resolve_rows_per_chunk(df.sparkSession, rows_per_chunk)
    table, seen = bounded_broadcast_with(chunk_table(stats, key, rows_per_chunk), "chunks",
                                         also={"days": F.count(F.lit(1))})
    if not seen["days"]:
        return whole_tracks(df)
    piece = F.floor((F.unix_micros(time_col) - F.col("_chunk_t0")) / F.col("_chunk_width"))
    chunk = F.coalesce(F.col("_chunk_from") + F.coalesce(piece, F.lit(0)), F.lit(0)).cast("long")
    out = (df.withColumn("_day", _day(time_col)).join(table, [key, "_day"], "left")
           .withColumn(CHUNK, chunk)
           .drop("_day", "_chunk_from", "_chunk_t0", "_chunk_width"))
    return Chunked(materialize(out, "chunked") if write else out, bounded_broadcast(table.select(key).distinct(), "split_tracks"))


def by_chunk(chunked: Chunked, key: str = "mid") -> Chunked:
    """The same rows with each chunk's brought together."""
    # A constant chunk number is no part of a window's division, so it is left out here too.
    together = [key] if chunked.split is False else [key, CHUNK]
    return Chunked(chunked.df.repartition(*together), chunked.split)


def of_split_keys(df: DataFrame, key: str, split: bool | DataFrame) -> DataFrame:
    """The rows of the keys that span several chunks."""
    if isinstance(split, bool):
        return df
    if isinstance(split.schema[key].dataType, T.LongType):
        keys = [r[0] for r in split.take(MAX_LISTED_KEYS + 1)]
        if len(keys) <= MAX_LISTED_KEYS:
            return df.filter(F.col(key).isin(keys))
    return df.join(split, key, "left_semi")


def _sort(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _order_key(order: Sequence[str], payload: Column) -> Column:
    # Struct comparison is field by field with nulls first and NaN last, the
    # same as the window ordering in _sort.
    return F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], payload.alias("p"))


def with_neighbours(df: DataFrame, order: Sequence[str], payload: Sequence[str],
                    key: str = "mid", prev: str = "_prev", next_: str = "_next",
                    split: bool | DataFrame = True) -> DataFrame:
    """Add structs ``prev`` and ``next_`` of the ``payload`` columns of the row
    before and after each row of its key, in ``order``; null at the ends.

    ``split=False`` promises that every key is one chunk, so no chunk edge
    needs patching.
    """
    body = F.struct(*[F.col(c) for c in payload])
    w = Window.partitionBy(key, CHUNK).orderBy(*_sort(order))
    # Added together, so that one window step holds the chunk, not one for each.
    local = df.withColumns({prev: F.lag(body).over(w), next_: F.lead(body).over(w)})
    if split is False:
        return local

    okey = _order_key(order, body)
    edges = of_split_keys(df, key, split).groupBy(key, CHUNK).agg(F.min(okey).alias("_lo"), F.max(okey).alias("_hi"))
    ew = Window.partitionBy(key).orderBy(CHUNK)
    edges = edges.select(
        key, CHUNK,
        F.lag(F.col("_hi.p")).over(ew).alias("_edge_prev"),
        F.lead(F.col("_lo.p")).over(ew).alias("_edge_next"),
    )
    edges = bounded_broadcast(edges, "chunk_edges")
    return (local.join(edges, [key, CHUNK], "left")
            .withColumn(prev, F.coalesce(F.col(prev), F.col("_edge_prev")))
            .withColumn(next_, F.coalesce(F.col(next_), F.col("_edge_next")))
            .drop("_edge_prev", "_edge_next"))


def one_per_fix(df: DataFrame, order: Sequence[str], key: str = "mid", **values: Column) -> DataFrame:
    """One row for all rows of a key that are equal in every ``order`` column, with
    aggregates of them as ``values``. The rows need a ``_chunk``."""
    w = Window.partitionBy(key, CHUNK).orderBy(*_sort(order))
    alike = w.rangeBetween(Window.currentRow, Window.currentRow)
    # Equal rows share a rank, that of the first of them. No row has to carry a copy of another.
    first = F.row_number().over(w) == F.rank().over(w)
    return df.withColumns({"_first": first, **{k: v.over(alike) for k, v in values.items()}}).filter("_first").drop("_first")


def with_place(df: DataFrame, order: Sequence[str], out: str, key: str = "mid") -> DataFrame:
    """Add ``out``: the number of the row within its chunk, in ``order``.

    The time and this number order the rows of a key as ``order`` does, so later steps need not
    hold the columns that only break ties. No two rows may be equal in every ``order`` column.
    """
    return df.withColumn(out, F.row_number().over(Window.partitionBy(key, CHUNK).orderBy(*_sort(order))))


def running_sum(df: DataFrame, value: Column, order: Sequence[str], out: str,
                key: str = "mid", following: bool = False, peers: bool = False,
                split: bool | DataFrame = True) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the key up to and
    including this row (or, with ``following``, from this row to the end).

    With ``peers`` the sum also takes in every row equal to this one in all
    ``order`` columns, so rows that tie completely get the same result
    whichever way a sort happens to place them.

    Sums always run from the start of a frame, in the same order as the other steps so
    that rows are sorted once; a suffix sum is the chunk's total without the sum so far.
    Spark updates such frames row by row, whereas a frame ending at the last row would be
    re-aggregated for every row.
    """
    w = Window.partitionBy(key, CHUNK).orderBy(*_sort(order))
    start, here, end = Window.unboundedPreceding, Window.currentRow, Window.unboundedFollowing
    upto = F.sum("_v").over(w.rangeBetween(start, here) if peers else w.rowsBetween(start, here))
    if following:
        own = F.sum("_v").over(w.rangeBetween(here, here)) if peers else F.col("_v")
        upto = F.sum("_v").over(w.rowsBetween(start, end)) - upto + own
    local = df.withColumn("_v", value).withColumn(out, upto)
    if split is False:
        return local.drop("_v")

    totals = of_split_keys(df.withColumn("_v", value), key, split).groupBy(key, CHUNK).agg(F.sum("_v").alias("_tot"))
    tw = Window.partitionBy(key).orderBy(F.col(CHUNK).desc() if following else F.col(CHUNK).asc())
    tframe = tw.rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(key, CHUNK, F.coalesce(F.sum("_tot").over(tframe), F.lit(0)).alias("_carry"))
    return (local.join(bounded_broadcast(totals, "chunk_totals"), [key, CHUNK], "left")
            .withColumn(out, F.col(out) + F.coalesce("_carry", F.lit(0)))
            .drop("_v", "_carry"))
