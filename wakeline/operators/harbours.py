"""Harbour tagging: a spatial left join of fixes to harbour polygons.

Spark has no spatial index, and a bare point-in-polygon condition would plan
as a nested-loop join. Each polygon is therefore exploded to the grid cells its
bounding box covers, and every (polygon, cell) is classified once, on the
small side:

* no edge comes near the cell: the whole cell is inside the polygon (kept,
  marked ``_h_all_in``, no test per fix) or outside it (dropped);
* otherwise the cell is a boundary cell and keeps only the edges whose
  latitude range meets the cell's band, the only edges a ray from a fix in
  the cell towards increasing longitude can cross or a fix can lie on.

A fix lies in exactly one cell, so an equi-join on the cell finds its
candidate polygons without duplicates; the exact test (ray crossings over the
band's edges, plus an on-edge test) sits in the join condition, so a fix at
sea keeps one row with a null harbour. Detailed polygons thus cost each fix a
handful of edges rather than the whole outline.

The cell table is small (polygons x covered cells) and is broadcast after a
row count, so the join is map-side: the fixes are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.geo import grid_cell, point_in_polygon, ring_edges
from wakeline.operators.sizing import broadcast_if_at_most, materialize
from wakeline.schemas import PING_COLUMNS

DEFAULT_CELL_DEG = 0.1
EDGES = "array<struct<ax:double,ay:double,bx:double,by:double>>"


def _meets(e: Column, x0: Column, x1: Column, y0: Column, y1: Column) -> Column:
    """Whether an edge's bounding box meets the closed box [x0, x1] x [y0, y1]."""
    return ((F.least(e["ax"], e["bx"]) <= x1) & (F.greatest(e["ax"], e["bx"]) >= x0)
            & (F.least(e["ay"], e["by"]) <= y1) & (F.greatest(e["ay"], e["by"]) >= y0))


def harbour_cells(harbours: DataFrame, cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """One row per (polygon, grid cell) that can hold a fix inside it: the
    polygon's name and box, ``_h_all_in`` for cells wholly inside, and the
    edges a fix in a boundary cell must be tested against."""
    pts = F.flatten(F.col("rings"))
    lons = F.transform(pts, lambda p: p["lon"])
    lats = F.transform(pts, lambda p: p["lat"])
    polys = harbours.select(
        F.col("harbour").alias("_h_name"),
        F.array_min(lons).alias("_h_x0"), F.array_max(lons).alias("_h_x1"),
        F.array_min(lats).alias("_h_y0"), F.array_max(lats).alias("_h_y1"),
        ring_edges(F.col("rings")).alias("_edges"),
    ).filter(F.col("_h_x0").isNotNull() & F.col("_h_y0").isNotNull())
    cells = (polys
             .withColumn("_h_cx", F.explode(F.sequence(grid_cell(F.col("_h_x0"), cell_deg),
                                                       grid_cell(F.col("_h_x1"), cell_deg))))
             .withColumn("_h_cy", F.explode(F.sequence(grid_cell(F.col("_h_y0"), cell_deg),
                                                       grid_cell(F.col("_h_y1"), cell_deg)))))
    # The cell's box, widened a little so that every fix the grid assigns to
    # the cell lies within it despite rounding in the division.
    margin = cell_deg * 1e-6
    x0 = F.col("_h_cx") * F.lit(cell_deg) - F.lit(margin)
    x1 = (F.col("_h_cx") + 1) * F.lit(cell_deg) + F.lit(margin)
    y0 = F.col("_h_cy") * F.lit(cell_deg) - F.lit(margin)
    y1 = (F.col("_h_cy") + 1) * F.lit(cell_deg) + F.lit(margin)
    boundary = F.exists(F.col("_edges"), lambda e: _meets(e, x0, x1, y0, y1))
    centre_in = point_in_polygon((F.col("_h_cx") + 0.5) * F.lit(cell_deg),
                                 (F.col("_h_cy") + 0.5) * F.lit(cell_deg), F.col("_edges"))
    band = F.filter(F.col("_edges"), lambda e: (F.least(e["ay"], e["by"]) <= y1)
                    & (F.greatest(e["ay"], e["by"]) >= y0))
    return (cells
            .withColumn("_boundary", boundary)
            .filter(F.col("_boundary") | centre_in)
            .select("_h_name", "_h_x0", "_h_x1", "_h_y0", "_h_y1", "_h_cx", "_h_cy",
                    (~F.col("_boundary")).alias("_h_all_in"),
                    F.when(F.col("_boundary"), band).otherwise(F.array().cast(EDGES)).alias("_h_edges")))


def tag_harbour(pings: DataFrame, harbours: DataFrame, cell_deg: float = DEFAULT_CELL_DEG,
                name: str = "harbour") -> DataFrame:
    """Add the name of every harbour polygon containing each fix.

    One row per (fix, containing polygon); a fix in no polygon, or without a
    position, gives one row with a null name. A fix on an edge is inside.
    """
    # A boundary cell carries its edges, so detailed polygons count for more than their rows.
    cells = broadcast_if_at_most(harbour_cells(harbours, cell_deg), size=F.lit(1) + F.size("_h_edges"))
    x, y = F.col("lon"), F.col("lat")
    exact = ((x >= F.col("_h_x0")) & (x <= F.col("_h_x1")) & (y >= F.col("_h_y0")) & (y <= F.col("_h_y1"))
             & point_in_polygon(x, y, F.col("_h_edges")))
    cond = ((grid_cell(x, cell_deg) == F.col("_h_cx")) & (grid_cell(y, cell_deg) == F.col("_h_cy"))
            & (F.col("_h_all_in") | exact))
    cols = [F.col(c) for c in pings.columns]
    return (pings.join(cells, cond, "left")
            .select(*cols, F.col("_h_name").alias(name)))


def harbour_zone(tagged: DataFrame, east_of: float | None = config.EAST_OVERRIDE_LON,
                 label: str = config.EAST_OVERRIDE_LABEL, name: str = "harbour") -> DataFrame:
    """Every fix strictly east of ``east_of`` counts as in harbour ``label``,
    whatever polygon (or none) it was tagged with. ``None`` turns this off."""
    if east_of is None:
        return tagged
    return tagged.withColumn(name, F.when(F.col("lon") > F.lit(east_of), F.lit(label)).otherwise(F.col(name)))


def check_reported_codes(located: DataFrame, codes: DataFrame) -> DataFrame:
    """Per reported harbour code (``hid``) of harbour-tagged fixes: its entry in
    the code list, how many fixes lie inside the harbour it names, inside
    another or in none, and the harbour that most of them lie in.

    A fix inside two polygons counts once, but for both names in
    ``seen_harbour``; ties go to the least name. A code listed twice takes its
    least name.
    """
    sets = materialize(
        located.groupBy(*PING_COLUMNS).agg(F.array_sort(F.collect_set("harbour")).alias("names"))
        .groupBy("hid", "names").agg(F.count(F.lit(1)).alias("n")), "reported_codes")
    seen = (sets.select("hid", "n", F.explode("names").alias("name")).groupBy("hid", "name").agg(F.sum("n").alias("n"))
            .groupBy("hid").agg(F.min(F.struct((-F.col("n")).alias("rank"), "name"))["name"].alias("seen_harbour")))
    listed = codes.groupBy("hid").agg(F.min("harbour").alias("harbour")).withColumn("listed", F.lit(True))
    agrees = F.coalesce(F.array_contains("names", F.col("harbour")), F.lit(False))
    outside = F.size("names") == 0

    def fixes_where(condition):
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return (sets.join(listed, "hid", "left").groupBy("hid", F.coalesce("listed", F.lit(False)).alias("listed"), "harbour")
            .agg(F.sum("n").alias("n_fixes"), fixes_where(agrees).alias("n_agree"),
                 fixes_where(~agrees & ~outside).alias("n_other"), fixes_where(outside).alias("n_outside"))
            .join(seen, "hid", "left"))
