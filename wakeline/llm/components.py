"""Connected components of a link table, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sizing import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    Only nodes that occur in ``links`` are returned, each once. Every pass
    hangs a node's larger neighbours below its smallest one, then does the same
    for the smaller ones, until each component is a star around its smallest
    node. The passes grow with the logarithm of a component's size. Links with
    a null end are ignored.
    """
    edges = _stored(links.filter(F.col(left) != F.col(right)).select(
        F.greatest(left, right).alias("high"), F.least(left, right).alias("low")))
    while True:
        ends = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = ends.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        large = ends.join(least, "node").filter(F.col("near") > F.col("node")).select(
            F.col("near").alias("high"), F.col("root").alias("low"))
        down = large.filter("high != low").distinct()
        least = down.groupBy("high").agg(F.min("low").alias("root"))
        small = down.join(least, "high").select(
            F.explode(F.array(F.struct("high", F.col("root").alias("low")),
                              F.struct(F.col("low").alias("high"), F.col("root").alias("low")))).alias("e")).select("e.*")
        after = _stored(small.filter("high != low"))
        if _mark(after) == _mark(edges):
            break
        edges = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _stored(edges: DataFrame) -> DataFrame:
    return materialize(edges.distinct(), "components")


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal edge tables, whatever their order."""
    return tuple(edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(high, low))"),
                           F.expr("bit_xor(xxhash64(low, high, 1))")).first())
