"""Sources: GeoJSON layouts, pushed filters and feed files that arrive late."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.operators.outliers import flag_speed_outliers_sequential
from wakeline.sources.tables import read_harbours, read_pings
from wakeline.streaming.pings import _run, ingest_pings, ping_stream, read_history

SQUARE = [[[0, 0], [0, 1], [1, 1], [0, 0]]]


def feature(name):
    return {"type": "Feature", "properties": {"harbour": name}, "geometry": {"type": "Polygon", "coordinates": SQUARE}}


@pytest.mark.parametrize("text,names", [
    (json.dumps({"type": "FeatureCollection", "features": [feature("A"), feature("B")]}), ["A", "B"]),
    ('{"type": "FeatureCollection", "features": [\n' + json.dumps(feature("A")) + ",\n" + json.dumps(feature("B")) + "\n]}", ["A", "B"]),
    (json.dumps(feature("A"), indent=2), ["A"]),
    (json.dumps(feature("A")) + "\n" + json.dumps(feature("B")) + "\n", ["A", "B"]),
])
def test_each_geojson_feature_is_read_once(spark, scratch, text, names):
    path = f"{scratch}/harbours.geojson"
    with open(path, "w") as file:
        file.write(text)
    rows = read_harbours(spark, path).collect()
    assert sorted(r.harbour for r in rows) == names
    assert all(len(r.rings[0]) == 4 for r in rows)


def pings(spark, mids, day="2024-10-01"):
    rows = spark.createDataFrame([(m,) for m in mids], "mid long").withColumn("time", F.lit(f"{day} 00:00:00").cast("timestamp"))
    return rows.select(*[F.col(f.name) if f.name in ("mid", "time") else F.col("time").alias("rectime") if f.name == "rectime"
                         else F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.PINGS.fields])


@pytest.mark.parametrize("count", [5, 5000])
def test_both_filters_reach_the_scan(spark, scratch, count):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    pings(spark, range(0, 20000, 2)).write.parquet(f"{scratch}/pings")
    df = read_pings(spark, f"{scratch}/pings", mids=range(100, 100 + count), since="2024-09-10 00:00:00")
    plan = df._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):][:400]
    assert "GreaterThanOrEqual(mid,100)" in pushed and "GreaterThanOrEqual(rectime" in pushed
    assert df.count() == len([m for m in range(100, 100 + count) if m % 2 == 0])


def test_old_feed_files_are_taken_in_after_a_restart(spark, scratch):
    feed = f"{scratch}/feed"
    for turn, age_days in enumerate([0, 20]):
        before = set(os.listdir(feed)) if turn else set()
        pings(spark, range(10 * turn, 10 * turn + 10)).coalesce(1).write.mode("append").parquet(feed)
        for name in set(os.listdir(feed)) - before:
            os.utime(f"{feed}/{name}", (time.time() - age_days * 86400,) * 2)
        _run(ingest_pings(ping_stream(spark, feed), f"{scratch}/history", f"{scratch}/checkpoint"))
    assert read_history(spark, f"{scratch}/history").count() == 20


def test_a_bad_run_across_many_chunks_is_flagged_whole(spark):
    # One good fix, then six far away within minutes: each is unreachable from the good one.
    rows = [(1, k * 60, 0.0 if k == 0 else 5.0 + k * 1e-4, 60.0) for k in range(7)]
    track = spark.createDataFrame(rows, "mid long, s long, lon double, lat double").select(
        "mid", F.timestamp_seconds("s").alias("time"), F.timestamp_seconds("s").alias("rectime"), "lon", "lat",
        F.lit(1.0).alias("speed"), F.lit(1.0).alias("heading"), F.lit(None).cast("long").alias("hid"), F.lit(None).cast("string").alias("io"))
    flags = flag_speed_outliers_sequential(track, rows_per_chunk=1).orderBy("time").collect()
    assert [r.is_outlier for r in flags] == [False] + [True] * 6
