"""Map layers of the dashboard: selection, paths, points, last positions,
popup labels and the vessel picker list.

A selection is the trail rows of chosen transponders up to a trip depth. Three
layers derive from one selection: one line per vessel (``path``), every fix
with its speed placed on the selection's speed range (``point``), and each
transponder's last known fix (``last``).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline import config
from wakeline.functions.geo import make_point
from wakeline.functions.timefn import iso_utc
from wakeline.operators.sizing import bounded_broadcast, materialize
from wakeline.schemas import MAP_LAYERS


def select_trail(trail: DataFrame, mids: Iterable[int] | DataFrame | None, max_trip: int = 0) -> DataFrame:
    """Rows of the chosen transponders with ``trip <= max_trip``.

    ``mids`` is a collection of ids or a one-column DataFrame of ids; an empty
    collection selects nothing. A null trip never qualifies.
    """
    kept = trail.filter(F.col("trip").isNotNull() & (F.col("trip") <= F.lit(int(max_trip))))
    if isinstance(mids, DataFrame):
        ids = mids.select(F.col(mids.columns[0]).alias("_sel_mid")).distinct()
        return kept.join(ids, F.col("mid") == F.col("_sel_mid"), "left_semi")
    ids = sorted({int(m) for m in (mids or [])})
    if not ids:
        return kept.limit(0)
    return kept.filter(F.col("mid").isin(ids))


def _path_of(points: Column) -> Column:
    return F.transform(F.array_sort(points), lambda p: F.struct(p["lon"].alias("lon"), p["lat"].alias("lat")))


def vessel_paths(selection: DataFrame) -> DataFrame:
    """One line per vessel name (null names form one group).

    Vertices are ordered by ``mid``, then ``time``, ties by ``rectime, lon,
    lat``; repeated rows repeat vertices, namesakes merge and trips join end
    to end. A path is one row, bounded by the selection (recent trips of the
    lookback).
    """
    key = F.struct("mid", "time", "rectime", "lon", "lat")
    return (selection.groupBy("vessel")
            .agg(_path_of(F.collect_list(key)).alias("path"))
            .select("vessel", F.size("path").cast("int").alias("n_points"), "path"))


def vessel_trip_paths(trail: DataFrame) -> DataFrame:
    """One line per (vid, trip) over rows with both known, ordered by time,
    then ``mid, rectime, lon, lat``."""
    key = F.struct("time", "mid", "rectime", "lon", "lat")
    return (trail.filter(F.col("vid").isNotNull() & F.col("trip").isNotNull())
            .groupBy("vid", "trip")
            .agg(F.count(F.lit(1)).cast("int").alias("n_points"),
                 F.min("time").alias("start_time"), F.max("time").alias("end_time"),
                 _path_of(F.collect_list(key)).alias("path"))
            .select("vid", "trip", "n_points", "start_time", "end_time", "path"))


def speed_range(selection: DataFrame) -> tuple[float | None, float | None]:
    """Least and greatest non-null speed of a selection (one scalar row)."""
    row = selection.agg(F.min("speed").alias("lo"), F.max("speed").alias("hi")).first()
    return row["lo"], row["hi"]


def trail_points(selection: DataFrame, speed_lo: float | None = None, speed_hi: float | None = None,
                 keep_bounds: bool = True) -> DataFrame:
    """Every selected fix with ``speed_frac``, its speed's place (0 to 1) on
    the selection's speed range; null for a null speed or a zero range."""
    if speed_lo is None and speed_hi is None:
        speed_lo, speed_hi = speed_range(selection)
    lo = F.lit(speed_lo).cast("double")
    hi = F.lit(speed_hi).cast("double")
    frac = F.when(F.col("speed").isNotNull() & (hi != lo), (F.col("speed") - lo) / (hi - lo))
    cols = ["mid", "vid", "vessel", "time", "speed", "lon", "lat"]
    out = selection.select(*cols, lo.alias("speed_lo"), hi.alias("speed_hi"), frac.alias("speed_frac"))
    return out if keep_bounds else out.drop("speed_lo", "speed_hi")


def round_position(value: Column, digits: int = 2) -> Column:
    """Display rounding of a coordinate, half to even."""
    return F.bround(value, digits)


def last_positions(selection: DataFrame) -> DataFrame:
    """Rows whose time equals the stored ``max_time`` of their transponder
    (its latest fix before outlier removal): a transponder whose newest fix
    was removed has none. Rounded display coordinates, full-precision geometry."""
    return (selection.filter(F.col("time") == F.col("max_time"))
            .select("vessel", "vid", "time", "speed", "heading",
                    round_position(F.col("lon")).alias("lon"), round_position(F.col("lat")).alias("lat"),
                    make_point().alias("geometry")))


def last_positions_recomputed(selection: DataFrame) -> DataFrame:
    """Rows whose time equals the latest time among the selected rows of their
    transponder, so every selected transponder shows."""
    latest = bounded_broadcast(selection.groupBy("mid").agg(F.max("time").alias("_latest")), "latest_fix")
    return (selection.join(latest, "mid")
            .filter(F.col("time") == F.col("_latest"))
            .select("mid", "vessel", "vid", "time", "speed", "heading",
                    round_position(F.col("lon")).alias("lon"), round_position(F.col("lat")).alias("lat"),
                    make_point().alias("geometry")))


def project_columns(df: DataFrame, keep=None, drop=(), rename: dict[str, str] | None = None) -> DataFrame:
    """Keep some columns (default all), drop helpers, apply display names."""
    out = df.select(*keep) if keep is not None else df
    out = out.drop(*drop) if drop else out
    return out.withColumnsRenamed(rename) if rename else out


def display_last_positions(last: DataFrame) -> DataFrame:
    """The last-position layer under its display names."""
    return project_columns(last, rename=dict(config.LAST_POSITION_LABELS))


def escape_html(text: Column) -> Column:
    """Text whose characters show as they are in HTML."""
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def row_label(fields: dict[str, Column | str], sep: str = "<br>") -> Column:
    """Popup text ``name: value`` for each chosen field, in the given order.

    Times print as ISO 8601 UTC; doubles as written; nulls as empty text.
    Values are escaped for HTML.
    """
    parts = []
    for name, value in fields.items():
        col = F.col(value) if isinstance(value, str) else value
        parts.append(F.concat(F.lit(f"{name}: "), F.coalesce(escape_html(col.cast("string")), F.lit(""))))
    return F.concat_ws(sep, *parts)


def point_labels(points: DataFrame, fields: dict[str, Column | str] | None = None) -> DataFrame:
    """The point layer with a ``label`` of chosen fields (default: vessel,
    vessel id, time, speed)."""
    if fields is None:
        labels = config.LAST_POSITION_LABELS
        fields = {labels["vessel"]: "vessel", labels["vid"]: "vid",
                  labels["time"]: iso_utc(F.col("time")), labels["speed"]: "speed"}
    return points.withColumn("label", row_label(fields))


def last_position_labels(last: DataFrame) -> DataFrame:
    """``vessel``, ``vid``, ``time`` and popup ``label`` of each last position."""
    fields = {caption: column for column, caption in config.LAST_POSITION_LABELS.items()} | {"lon": "lon", "lat": "lat"}
    fields[config.LAST_POSITION_LABELS["time"]] = iso_utc(F.col("time"))
    return last.select("vessel", "vid", "time", row_label(fields).alias("label"))


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, 3, ... in a total order without one-task windows.

    The rows are range-partitioned and sorted, written once, then numbered
    within each range partition and offset by the sizes of the partitions
    before it (one count per partition, a tiny table).
    """
    ranged = materialize(df.orderBy(*order).withColumn("_pid", F.spark_partition_id()), "positions")
    sizes = ranged.groupBy("_pid").count().collect()
    offsets, total = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], total))
        total += row["count"]
    spark = df.sparkSession
    offset_df = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    w = Window.partitionBy("_pid").orderBy(*order)
    return (ranged.join(F.broadcast(offset_df), "_pid")
            .withColumn(name, (F.col("_offset") + F.row_number().over(w)).cast("long"))
            .drop("_pid", "_offset"))


def directory_rows(trail: DataFrame) -> DataFrame:
    """The distinct (mid, vessel, is_foreign) of a trail without nulls."""
    return trail.select("mid", "vessel", "is_foreign").dropna().distinct()


def directory_mids(trail: DataFrame) -> DataFrame:
    """The transponders listed in a trail's vessel directory."""
    return directory_rows(trail).select("mid").distinct()


def vessel_directory(trail: DataFrame, locale: str = config.DIRECTORY_COLLATION) -> DataFrame:
    """The vessel picker: distinct (mid, vessel, is_foreign) without nulls,
    numbered domestic first, then by vessel name in the locale's collation,
    then mid, then name by code points."""
    rows = directory_rows(trail)
    order = [F.col("is_foreign").asc(), F.collate(F.col("vessel"), locale).asc(),
             F.col("mid").asc(), F.col("vessel").asc()]
    return global_positions(rows, order).select("position", "mid", "vessel", "is_foreign")


def map_layers(selection: DataFrame) -> DataFrame:
    """The three layers of one selection as one table with a ``layer`` column;
    columns a layer lacks are null."""
    def shape(df: DataFrame, layer: str) -> DataFrame:
        have = set(df.columns)
        return df.select(*[
            (F.lit(layer) if f.name == "layer" else F.col(f.name) if f.name in have
             else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in MAP_LAYERS.fields])

    paths = shape(vessel_paths(selection), "path")
    points = shape(trail_points(selection, keep_bounds=False), "point")
    last = shape(last_positions(selection).drop("geometry"), "last")
    return paths.unionByName(points).unionByName(last)


#: What the map shows of a trail row.
SHOWN = ("mid", "time", "lon", "lat", "speed", "heading", "vid", "vessel", "trip", "is_last")


def trail_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """What the map shows in one version of the trail and not, or not as often, in the other.

    One row per distinct combination of the shown columns: ``n_change`` is its number of rows in the
    newer version less that in the older, never 0. Repeated rows count, and null equals null.
    """
    def counted(trail: DataFrame, sign: int) -> DataFrame:
        return trail.withColumn("is_last", F.col("time") == F.col("max_time")).groupBy(*SHOWN).agg((sign * F.count(F.lit(1))).alias("n"))

    return counted(newer, 1).unionByName(counted(older, -1)).groupBy(*SHOWN).agg(F.sum("n").alias("n_change")).filter("n_change != 0")
