"""Reading the input tables with declared schemas.

Every reader checks the file's schema against the declared one before any row is
read: a missing required column stops the job, extra columns are ignored, and
the columns come out with the declared types. Filters and projections applied
afterwards still reach the Parquet scan, since the declared read is a plain
``spark.read.schema(...).parquet(...)``.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline import schemas


class MissingColumnsError(ValueError):
    """An input table lacks a column the job needs."""


def _check_columns(found: T.StructType, declared: T.StructType, path: str) -> list[str]:
    names = {f.name for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in names]
    if missing:
        raise MissingColumnsError(f"{path}: missing required column(s) {missing}")
    by_name = {f.name: f.dataType for f in found.fields}
    return [f.name for f in declared.fields if by_name[f.name] != f.dataType]


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema.

    Columns whose stored type differs from the declared one (for example an
    INT stored where BIGINT is declared) are read as stored and cast.
    """
    stored = spark.read.parquet(path).schema
    differing = _check_columns(stored, schema, path)
    if not differing:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn NaN into null in the given (default: every) double column."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)}
    wanted = doubles if columns is None else doubles & set(columns)
    return df.select([
        F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in wanted else F.col(c)
        for c in df.columns
    ])


def read_pings(spark: SparkSession, source: str | dict, mids: DataFrame | Iterable[int] | None = None,
               since=None, normalize_nan: bool = True, conditions: list[str] | None = None) -> DataFrame:
    """Read position fixes, restricted at the source to some transponders and
    to fixes recorded at or after ``since``.

    ``source`` is a Parquet path or a dict of JDBC options (``url``,
    ``dbtable``, ...). The range of the ids and the record-time filter reach the
    source, however many ids there are; a left semi join keeps the wanted ones.

    ``conditions`` (see :mod:`wakeline.sources.reads`) divide a database source into
    parallel reads, one for each; without them it is read as its options say.
    """
    if isinstance(source, dict):
        if conditions:
            rest = {k: v for k, v in source.items() if k not in ("url", "dbtable")}
            df = spark.read.jdbc(source["url"], source["dbtable"], predicates=conditions, properties=rest)
        else:
            df = spark.read.format("jdbc").options(**source).load()
        df = df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PINGS.fields])
    else:
        df = read_table(spark, source, schemas.PINGS)
    if since is not None:
        df = df.filter(F.col("rectime") >= F.lit(since))
    if mids is not None:
        if not isinstance(mids, DataFrame):
            mids = spark.createDataFrame([(i,) for i in sorted({int(m) for m in mids})], "mid bigint")
        mids = mids.select(F.col(mids.columns[0]).alias("mid"))
        low, high = mids.agg(F.min("mid"), F.max("mid")).first()
        in_range = F.lit(False) if low is None else F.col("mid").between(low, high)
        df = df.filter(in_range).join(mids, "mid", "left_semi")
    if normalize_nan:
        df = nan_to_null(df)
    return df


def _coordinate_ok(point: Column) -> Column:
    return (point.isNotNull() & point["lon"].isNotNull() & point["lat"].isNotNull()
            & ~F.isnan(point["lon"]) & ~F.isnan(point["lat"]))


_GEOJSON_FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        # kept as raw JSON text, parsed below by geometry type
        T.StructField("coordinates", T.StringType()),
    ])),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
])


def _geojson_features(spark: SparkSession, path: str) -> DataFrame:
    """The features of GeoJSON files, each once, with coordinates kept as JSON
    text. A file holds a FeatureCollection or a Feature, in any layout, or one
    Feature on each line."""
    text = spark.read.text(path, wholetext=True).select(F.trim("value").alias("doc"))
    collection = F.from_json("doc", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(_GEOJSON_FEATURE))]))
    lines = F.filter(F.transform(F.split("doc", "\r?\n"), F.trim), lambda line: line != "")
    parsed = F.transform(lines, lambda line: F.from_json(line, _GEOJSON_FEATURE))
    by_line = F.forall(parsed, lambda f: F.coalesce(f["type"] == "Feature", F.lit(False)))
    features = (F.when(F.col("c.type") == "FeatureCollection", F.col("c.features"))
                .when(by_line, parsed).otherwise(F.array(F.from_json("doc", _GEOJSON_FEATURE))))
    return text.select("doc", collection.alias("c")).select(F.explode(features).alias("f")).select("f.*")


def _is_geojson(path: str) -> bool:
    return path.rstrip("/").lower().endswith((".geojson", ".json", ".geojsonl", ".jsonl"))


def read_harbours(spark: SparkSession, path: str, name_property: str = "harbour") -> DataFrame:
    """Harbour polygons: ``harbour`` name and ``rings`` (outline, then holes).

    Parquet with the declared schema, or GeoJSON (a ``.geojson``/``.json``
    file or folder of them): every Polygon feature, and every part of a
    MultiPolygon feature, becomes one row named by the ``name_property``
    property.
    """
    if not _is_geojson(path):
        return read_table(spark, path, schemas.HARBOURS)
    feats = _geojson_features(spark, path)
    name = F.col("properties")[name_property].alias("harbour")
    polygon = (feats.filter(F.col("geometry.type") == "Polygon")
               .select(name, F.from_json("geometry.coordinates", "array<array<array<double>>>").alias("c")))
    multi = (feats.filter(F.col("geometry.type") == "MultiPolygon")
             .select(name, F.explode(F.from_json("geometry.coordinates", "array<array<array<array<double>>>>")).alias("c")))
    to_rings = F.transform(F.col("c"), lambda ring: F.transform(
        ring, lambda xy: F.struct(xy[0].alias("lon"), xy[1].alias("lat"))))
    return polygon.unionByName(multi).select("harbour", to_rings.cast(schemas.POLYGON).alias("rings"))


def read_routes(spark: SparkSession, path: str, id_property: str = "route_id") -> DataFrame:
    """Static overlay lines: ``route_id`` and ``path`` with vertices in order.

    Parquet with the declared schema, or GeoJSON LineString features whose
    ``id_property`` property holds the id.
    """
    if not _is_geojson(path):
        return read_table(spark, path, schemas.ROUTES)
    feats = _geojson_features(spark, path).filter(F.col("geometry.type") == "LineString")
    coords = F.from_json("geometry.coordinates", "array<array<double>>")
    line = F.transform(coords, lambda xy: F.struct(xy[0].alias("lon"), xy[1].alias("lat")))
    return feats.select(F.col("properties")[id_property].cast("long").alias("route_id"),
                        line.cast(schemas.RING).alias("path"))


def harbour_polygon_report(harbours: DataFrame) -> DataFrame:
    """Check every harbour ring and describe each polygon, dropping nothing.

    ``valid`` is true when each ring has at least four vertices, is closed and
    holds no null or NaN coordinate. The bounding box is that of the outline.
    """
    rings = F.col("rings")
    outline = F.coalesce(F.element_at(rings, 1), F.array().cast(schemas.RING))

    def ring_ok(r: Column) -> Column:
        return (r.isNotNull() & (F.size(r) >= 4)
                & F.forall(r, _coordinate_ok)
                & (F.element_at(r, 1) == F.element_at(r, -1)))

    return harbours.select(
        "harbour", "rings",
        F.size(rings).cast("int").alias("n_rings"),
        F.aggregate(rings, F.lit(0), lambda acc, r: acc + F.coalesce(F.size(r), F.lit(0))).cast("int").alias("n_vertices"),
        F.array_min(F.transform(outline, lambda p: p["lon"])).alias("min_lon"),
        F.array_max(F.transform(outline, lambda p: p["lon"])).alias("max_lon"),
        F.array_min(F.transform(outline, lambda p: p["lat"])).alias("min_lat"),
        F.array_max(F.transform(outline, lambda p: p["lat"])).alias("max_lat"),
        F.coalesce(rings.isNotNull() & (F.size(rings) >= 1) & F.forall(rings, ring_ok), F.lit(False)).alias("valid"),
    )


def route_report(routes: DataFrame) -> DataFrame:
    """Overlay lines with their vertex count."""
    return routes.select("route_id", "path", F.size("path").cast("int").alias("n_vertices"))


@dataclass(frozen=True)
class TableSet:
    """The input tables of one data folder, read with declared schemas."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def pings(self) -> DataFrame:
        return self.read("pings")

    def stations(self) -> DataFrame:
        return self.read("stations")

    def catches(self) -> DataFrame:
        return self.read("catches")

    def assignments(self) -> DataFrame:
        return self.read("assignments")

    def registry(self) -> DataFrame:
        return self.read("registry")

    def harbours(self) -> DataFrame:
        return read_harbours(self.spark, self.path("harbours"))

    def routes(self) -> DataFrame:
        return read_routes(self.spark, self.path("routes"))

    def harbour_codes(self) -> DataFrame:
        return self.read("harbour_codes")

    def check(self, names: Iterable[str]) -> None:
        """Stop early if any of the named tables lacks a required column."""
        for name in names:
            stored = self.spark.read.parquet(self.path(name)).schema
            _check_columns(stored, schemas.TABLES[name], self.path(name))
