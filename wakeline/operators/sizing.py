"""Materializing intermediate results and broadcasting only what is small.

``materialize`` writes a DataFrame as Parquet under the session's shared
checkpoint folder and reads it back. That cuts the lineage at a point where a
plan branches, so a lost executor only recomputes from the written files, and
the expensive upstream work runs once.

``temporary_tables`` is a block at whose end the tables written within it are
deleted. Use it around work whose results are completely written elsewhere.

``bounded_broadcast`` broadcasts a table only after counting it: at or under
``max_rows`` it is marked for a broadcast join, above that it stays a normal
relation and Spark plans a shuffled join.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.session import work_dir

# Tables up to this many rows are broadcast. A row of the small tables joined
# here (per transponder, vessel, trip chunk or harbour grid cell) takes well
# under 200 bytes, so the limit keeps a broadcast below ~400 MB.
BROADCAST_MAX_ROWS = 2_000_000


# The folders written in the innermost open block of this thread; null outside of any.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the folders that ``materialize`` makes within the block when it ends, also by an
    error. DataFrames that read them are of no use after that. Other threads' tables stay."""
    folders: list[str] = []
    outer = _written.set(folders)
    try:
        yield
    finally:
        _written.reset(outer)
        for folder in folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = work_dir(spark, name)
    if (folders := _written.get()) is not None:
        folders.append(path)
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


def bounded_broadcast(df: DataFrame, name: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` computed once, counted, and hinted for broadcast if small enough.

    Within the limit the table is cached (it is small, and its inputs are
    written files or a pruned scan, so a lost block is cheap to recompute);
    above it the table is written under the checkpoint folder and joined
    without a broadcast.
    """
    return bounded_broadcast_with(df, name, max_rows)[0]


def bounded_broadcast_with(df: DataFrame, name: str, max_rows: int = BROADCAST_MAX_ROWS,
                           also: dict | None = None) -> tuple[DataFrame, dict]:
    """``bounded_broadcast`` that also evaluates the aggregates in ``also``
    (name to aggregate column) in the same pass as the count."""
    small = df.persist(StorageLevel.MEMORY_AND_DISK)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [c.alias(k) for k, c in (also or {}).items()]
    row = small.agg(*aggs).first()
    values = {k: row[k] for k in (also or {})}
    if row["_rows"] <= max_rows:
        return F.broadcast(small), values
    small.unpersist()
    return materialize(df, name), values


def broadcast_if_at_most(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, size: Column | None = None) -> DataFrame:
    """Broadcast a table that is cheap to count (a dimension read from files).
    ``size`` says how many ordinary rows a row counts for, if it holds an array."""
    total = df.count() if size is None else df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= max_rows else df


# Dimension tables read straight from files (register, link table) carry no
# hint: Spark plans a broadcast from their size on disk when it is under
# spark.sql.autoBroadcastJoinThreshold, and adaptive execution re-plans from
# the measured size at run time, so no extra counting job is needed.
