"""Streaming jobs over the ping feed.

* ``ingest_pings`` appends the feed to a history table partitioned by the UTC
  date of ``rectime``, through Spark's file sink: its commit log makes a
  replayed micro-batch add nothing, and the checkpoint lets a stopped stream
  resume where it stopped.
* ``latest_fix_stream`` keeps each transponder's newest clean fix as
  streaming state (one ``max`` over a struct per transponder) and publishes
  the whole state as a new version after every micro-batch.
* ``feed_volume_state`` keeps per record hour and transponder the row count
  and the worst delay as streaming state; one row per hour is summed from it
  and published after every micro-batch.

No watermark is used anywhere: the feed's late rows must still count. The
state is one row per transponder (latest fix) or per hour and transponder
(volume); on a cluster use the RocksDB state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline import schemas
from wakeline.functions.timefn import seconds_between, utc_date, utc_hour
from wakeline.operators.cleaning import in_area
from wakeline.session import work_dir
from wakeline.sources.publish import is_file, latest_version, publish, read_part
from wakeline.sources.tables import nan_to_null


def stream_path(spark: SparkSession, path: str) -> str:
    """A file stream source needs a folder or a glob; a single file becomes a
    glob that matches only itself."""
    if not is_file(spark, path):
        return path
    head, _, name = path.rstrip("/").rpartition("/")
    return f"{head}/[{name[0]}]{name[1:]}"


#: Files are taken in whatever their modification time: backfills bring old ones.
ANY_AGE = "36500d"


def ping_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ping feed read as a stream with the declared schema."""
    reader = spark.readStream.schema(schemas.PINGS).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(spark, path))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_pings(stream: DataFrame, history: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, files_per_date: int = 4):
    """Append a ping stream to ``history`` (Parquet partitioned by
    ``rec_date``); NaN becomes null, text is kept as received.

    A batch adds at most ``files_per_date`` files to a date. Raise it if a batch holds more
    rows of one date than so many tasks should write."""
    rows = nan_to_null(stream).withColumn("rec_date", utc_date(F.col("rectime")))
    rows = rows.repartition("rec_date", F.pmod(F.xxhash64("mid", "time"), F.lit(files_per_date)))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .partitionBy("rec_date").option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start(history)


HISTORY_SCHEMA = T.StructType([*schemas.PINGS.fields, T.StructField("rec_date", T.DateType())])


def read_history(spark: SparkSession, history: str) -> DataFrame:
    """The committed rows of a ping history."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(history)


def append_ping_history(spark: SparkSession, root: str, history: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Ingest the table folder's ping feed into a history and return it."""
    base = work_dir(spark, "ping_history")
    history = history or f"{base}/history"
    checkpoint = checkpoint or f"{base}/checkpoint"
    _run(ingest_pings(ping_stream(spark, f"{root.rstrip('/')}/pings.parquet"), history, checkpoint))
    return read_history(spark, history)


def _publisher(out: str):
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        publish(batch.sparkSession, out, f"b{batch_id:020d}", {"result": batch})
    return publish_batch


def latest_fix_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregation: each transponder's newest fix inside the area,
    by time, then rectime, lon, lat, speed, heading, hid, io (nulls lowest)."""
    order = F.struct(*[F.col(c) for c in schemas.TRACK_ORDER])
    clean = stream.filter(F.coalesce(in_area(F.col("lon"), F.col("lat")), F.lit(False)))
    latest = clean.groupBy("mid").agg(F.max(F.struct(order.alias("k"), F.struct(*schemas.PING_COLUMNS).alias("row"))).alias("m"))
    return latest.select("m.row.*")


def run_published_stream(result: DataFrame, out: str, checkpoint: str, output_mode: str = "complete",
                         transform=None, available_now: bool = True, processing_time: str | None = None):
    """Start a stream that publishes ``result`` (optionally transformed per
    batch) as a new version of ``out`` after every micro-batch."""
    publish_batch = _publisher(out)

    def each(batch: DataFrame, batch_id: int) -> None:
        publish_batch(transform(batch) if transform else batch, batch_id)

    writer = (result.writeStream.outputMode(output_mode).foreachBatch(each)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_published(spark: SparkSession, out: str) -> DataFrame:
    version = latest_version(spark, out)
    if version is None:
        raise FileNotFoundError(f"nothing published under {out}")
    return read_part(spark, version, "result")


def stream_latest_fix(spark: SparkSession, root: str, out: str | None = None,
                      checkpoint: str | None = None) -> DataFrame:
    """Where every transponder is: its newest clean fix, kept current as
    pings stream in. Returns the final published state."""
    base = work_dir(spark, "latest_fix")
    out = out or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"
    state = latest_fix_state(ping_stream(spark, f"{root.rstrip('/')}/pings.parquet"))
    _run(run_published_stream(state, out, checkpoint))
    return read_published(spark, out)


def feed_volume_state(stream: DataFrame) -> DataFrame:
    """Streaming aggregation per record hour and transponder: rows and the
    worst delay. No state row grows with the feed."""
    return (stream.select(utc_hour(F.col("rectime")).alias("hour"), "mid",
                          seconds_between(F.col("time"), F.col("rectime")).alias("delay_s"))
            .groupBy("hour", "mid")
            .agg(F.count(F.lit(1)).alias("n_rows"), F.max("delay_s").alias("max_delay_s")))


def hourly_volume(state: DataFrame) -> DataFrame:
    """Rows, transponders and worst delay per hour from ``feed_volume_state``."""
    return state.groupBy("hour").agg(
        F.sum("n_rows").alias("n_rows"), F.count("mid").alias("n_transponders"), F.max("max_delay_s").alias("max_delay_s"))


def stream_feed_volume(spark: SparkSession, root: str, out: str | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Rows, transponders and worst recording delay per hour of record time,
    kept current as pings stream in. Returns the final published result."""
    base = work_dir(spark, "feed_volume")
    out = out or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"
    state = feed_volume_state(ping_stream(spark, f"{root.rstrip('/')}/pings.parquet"))
    _run(run_published_stream(state, out, checkpoint, transform=hourly_volume))
    return read_published(spark, out)
