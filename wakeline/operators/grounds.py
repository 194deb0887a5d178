"""Fishing grounds: the busiest grid cells at sea, joined to areas.

There is a row for each grid cell, however many fixes fell into it, so the steps here
work on small tables. Cells are joined by giving each the least label among its
neighbours and then the label of that label, so that the labels of a long, winding
area agree after a few rounds.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.effort import CELL_LAT, CELL_LON, HOUR_US, leg_ends
from wakeline.operators.sizing import materialize


def busy_cells(legs: DataFrame, share: float = 0.25) -> DataFrame:
    """Grid cells with the most time at sea: those for which all cells with more time together
    hold less than ``share`` of the total. Cells with equal time are all in or all out.

    Returns ``x`` and ``y``, the cell's place in the grid, and ``us``, twice its microseconds.
    """
    place = [F.round(F.col(c) / size).cast("long").alias(name) for c, size, name in (("cell_lon", CELL_LON, "x"), ("cell_lat", CELL_LAT, "y"))]
    cells = materialize(leg_ends(legs).groupBy(*place).agg(F.sum("us").alias("us")).filter("us > 0"), "grid_cells")
    more = Window.orderBy(F.desc("us")).rowsBetween(Window.unboundedPreceding, -1)
    levels = cells.groupBy("us").agg(F.sum("us").alias("held")).withColumn("more", F.coalesce(F.sum("held").over(more), F.lit(0)))
    total = cells.agg(F.coalesce(F.sum("us"), F.lit(0)).alias("total"))
    # Decimals keep the comparison exact.
    busy = levels.join(F.broadcast(total), F.col("more") < F.lit(Decimal(str(share))) * F.col("total")).select("us")
    return cells.join(busy, "us", "left_semi").select("x", "y", "us")


def joined_cells(cells: DataFrame) -> DataFrame:
    """``cells`` (``x``, ``y``) with ``first``, the least cell that a chain of touching cells leads to.
    Cells touch at an edge or a corner."""
    here = F.struct("x", "y")
    around = F.explode(F.array(*[F.struct((F.col("x") + dx).alias("x"), (F.col("y") + dy).alias("y")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]))
    labels = cells.select(here.alias("cell"), here.alias("first"))
    touching = materialize(labels.select("cell", "cell.*").select("cell", around.alias("other")).join(labels.select(F.col("cell").alias("other")), "other"),
                           "touching_cells")
    while True:
        # The least label next to any cell of an area replaces the area's label, then labels of labels follow.
        beside = touching.join(labels.withColumnRenamed("cell", "other").withColumnRenamed("first", "near"), "other").join(labels, "cell")
        better = beside.groupBy("first").agg(F.min("near").alias("better"))
        after = better.select(F.col("first").alias("better"), F.col("better").alias("best"))
        moved = labels.join(better.join(after, "better", "left"), "first", "left").select(
            "cell", F.least("first", "better", "best").alias("first"), (F.col("better") < F.col("first")).alias("changed"))
        moved = materialize(moved, "cell_labels")
        labels = moved.select("cell", "first")
        if moved.filter("changed").isEmpty():
            return labels.select("cell.*", "first")


def fishing_grounds(legs: DataFrame, share: float = 0.25) -> DataFrame:
    """The busiest cells with the ground that each belongs to, named by its first cell, and the
    ground's number of cells and hours."""
    cells = materialize(busy_cells(legs, share), "busy_cells")
    joined = cells.join(joined_cells(cells), ["x", "y"])
    ground = Window.partitionBy("first")
    hours, corner = F.lit(2 * HOUR_US), {"lon": F.lit(CELL_LON), "lat": F.lit(CELL_LAT)}
    return joined.select(
        (F.col("x") * corner["lon"]).alias("cell_lon"), (F.col("y") * corner["lat"]).alias("cell_lat"), (F.col("us") / hours).alias("hours"),
        (F.col("first.x") * corner["lon"]).alias("ground_lon"), (F.col("first.y") * corner["lat"]).alias("ground_lat"),
        F.count(F.lit(1)).over(ground).alias("n_cells"), (F.sum("us").over(ground) / hours).alias("ground_hours"))
