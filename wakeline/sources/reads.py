"""Planning balanced parallel reads of a ping database.

A database source reads in parallel only if it is told how to divide the rows. A
range of transponder ids alone divides badly: one busy transponder may hold most
of them. Reads are therefore ranges of both transponder and record time.

All fixes are taken in the order of transponder and record time and cut wherever
another share of them is full. Such a stretch ends and begins within a
transponder, so it is the end of one track, whole tracks, and the beginning of
another: at most three ranges, each a single condition of the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.sequence import chunk_rows, running_sum
from wakeline.operators.sizing import materialize


def plan_reads(pings: DataFrame, n_reads: int = 16) -> DataFrame:
    """Divide the rows of ``pings`` (``mid``, ``rectime``, neither null) into about ``n_reads`` equal ranges.

    One row per read: ``read_no`` (from 1), the closed ranges ``mid_from`` to ``mid_to`` and
    ``rectime_from`` to ``rectime_to``, and ``n_rows``. Every row falls into exactly one read.
    None has more than twice its share, unless all its rows have one transponder and record time.
    """
    keys = materialize(pings.groupBy("mid", "rectime").agg(F.count(F.lit(1)).alias("n")), "read_keys")
    total = keys.agg(F.sum("n")).first()[0] or 0
    share = max(1, -(-total // n_reads))

    # One row per transponder: what all earlier ones hold.
    earlier = Window.orderBy("mid").rowsBetween(Window.unboundedPreceding, -1)
    before = keys.groupBy("mid").agg(F.sum("n").alias("_n")).select("mid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    chunks = chunk_rows(keys, time_col="rectime")
    upto = running_sum(chunks.df, F.col("n"), ("rectime",), "_upto", split=chunks.split)
    stretch = F.floor((F.col("_before") + F.col("_upto") - F.col("n")) / share)
    # Rows that no range can part get a read of their own. They fill their stretch, so none follow them in it.
    alone = F.when(F.col("n") > share, F.col("rectime"))
    parts = (upto.join(before, "mid").groupBy("mid", stretch.alias("stretch"), alone.alias("alone"))
             .agg(F.min("rectime").alias("rectime_from"), F.max("rectime").alias("rectime_to"), F.sum("n").alias("n")))
    whole = F.count(F.lit(1)).over(Window.partitionBy("mid")) == 1
    reads = (parts.withColumn("part", F.when(~whole | F.col("alone").isNotNull(), F.struct("mid", "rectime_from")))
             .groupBy("stretch", "part").agg(F.min("mid").alias("mid_from"), F.max("mid").alias("mid_to"), F.min("rectime_from").alias("rectime_from"),
                                             F.max("rectime_to").alias("rectime_to"), F.sum("n").alias("n_rows")))
    number = F.row_number().over(Window.orderBy("mid_from", "rectime_from"))
    return reads.select(number.alias("read_no"), "mid_from", "mid_to", "rectime_from", "rectime_to", F.col("n_rows").cast("long"))


def read_conditions(reads: DataFrame) -> list[str]:
    """One SQL condition for each planned read, for the ``predicates`` of a database source."""
    def moment(name: str) -> Column:
        return F.concat(F.lit("TIMESTAMP '"), F.date_format(name, "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("'"))

    condition = F.concat(F.lit("mid BETWEEN "), "mid_from", F.lit(" AND "), "mid_to",
                         F.lit(" AND rectime BETWEEN "), moment("rectime_from"), F.lit(" AND "), moment("rectime_to"))
    return [r[0] for r in reads.orderBy("read_no").select(condition).collect()]
