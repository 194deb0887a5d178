"""Round trips of the published outputs, streaming restarts and replays,
approximate answers within their bounds, and the shape of the plans."""

from __future__ import annotations

import json
import math
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from compare import duck_rows, spark_rows
from conftest import data_dir, duck_over
from pyspark.sql import functions as F

from wakeline import schemas
from wakeline.plans import feed, fleet, snapshots, tracks, trail
from wakeline.plans.reference_sql import (APPEND_PING_HISTORY, BUILD_TRAIL, MAP_LAYERS, STREAM_FEED_VOLUME,
                                          STREAM_LATEST_FIX)
from wakeline.plans.trail import run_trail
from wakeline.sources.publish import committed_versions, latest_version
from wakeline.sources.tables import MissingColumnsError, TableSet, read_harbours, read_routes, read_table
from wakeline.streaming import pings as ping_streams
from wakeline.streaming import refresh


def split_feed(src: str, dst: str, parts: int = 3) -> list[str]:
    """Cut the ping table into ``parts`` files by record time (a made-up
    arrival order for the stream tests)."""
    table = pq.read_table(src).sort_by("rectime")
    n = table.num_rows
    files = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        files.append(path)
    return files


def test_history_survives_restart_and_replay(spark, scratch):
    folder = data_dir("sf0.001")
    staged = os.path.join(scratch, "staged")
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed_dir)
    files = split_feed(f"{folder}/pings.parquet", staged)
    history, checkpoint = os.path.join(scratch, "history"), os.path.join(scratch, "checkpoint")

    shutil.copy(files[0], feed_dir)
    ping_streams._run(ping_streams.ingest_pings(ping_streams.ping_stream(spark, feed_dir), history, checkpoint))
    first = ping_streams.read_history(spark, history).count()
    for f in files[1:]:
        shutil.copy(f, feed_dir)
    # a restart from the checkpoint picks up only the new files
    ping_streams._run(ping_streams.ingest_pings(ping_streams.ping_stream(spark, feed_dir), history, checkpoint))
    # a run with nothing new adds nothing
    ping_streams._run(ping_streams.ingest_pings(ping_streams.ping_stream(spark, feed_dir), history, checkpoint))
    got = spark_rows(ping_streams.read_history(spark, history))
    want, _ = duck_rows(duck_over(folder), APPEND_PING_HISTORY)
    assert 0 < first < len(want)
    assert got == want


def test_latest_fix_and_volume_streams_resume(spark, scratch):
    folder = data_dir("sf0.001")
    staged = os.path.join(scratch, "staged")
    os.makedirs(staged)
    files = split_feed(f"{folder}/pings.parquet", staged)
    for job, sql, state, shape in [("latest", STREAM_LATEST_FIX, ping_streams.latest_fix_state, None),
                                   ("volume", STREAM_FEED_VOLUME, ping_streams.feed_volume_state, ping_streams.hourly_volume)]:
        feed_dir = os.path.join(scratch, job, "feed")
        out, checkpoint = os.path.join(scratch, job, "out"), os.path.join(scratch, job, "checkpoint")
        os.makedirs(feed_dir)
        # one restart from the checkpoint per newly arrived file
        for f in files:
            shutil.copy(f, feed_dir)
            stream = state(ping_streams.ping_stream(spark, feed_dir))
            ping_streams._run(ping_streams.run_published_stream(stream, out, checkpoint, transform=shape))
        got = spark_rows(ping_streams.read_published(spark, out))
        want, _ = duck_rows(duck_over(folder), sql)
        assert got == want, job


def test_streaming_refresh_equals_batch_trail(spark, scratch):
    folder = data_dir("sf0.001")
    staged, feed_dir = os.path.join(scratch, "staged"), os.path.join(scratch, "feed")
    os.makedirs(staged)
    os.makedirs(feed_dir)
    files = split_feed(f"{folder}/pings.parquet", staged, parts=2)
    tables = TableSet(spark, folder)
    base = os.path.join(scratch, "refresh")
    for f in files:
        shutil.copy(f, feed_dir)
        got = refresh.refresh_from_stream(tables, ping_streams.ping_stream(spark, feed_dir), f"{base}/history",
                                          f"{base}/checkpoint", f"{base}/snapshots")
    want, _ = duck_rows(duck_over(folder), BUILD_TRAIL)
    assert spark_rows(got) == want
    assert len(committed_versions(spark, f"{base}/snapshots")) == 2


def test_snapshot_versions_and_a_stopped_run(spark, scratch):
    folder = data_dir("sf0.001")
    tables = TableSet(spark, folder)
    root = os.path.join(scratch, "snapshots")
    snapshots.publish_trail_snapshot(tables, root, "2024-11-03 00:00:00")
    snapshots.publish_trail_snapshot(tables, root, "2024-11-10 00:00:00")
    with pytest.raises(RuntimeError):
        snapshots.publish_trail_snapshot(tables, root, "2024-11-17 00:00:00", stop_before_manifest=True)
    assert latest_version(spark, root).key == "20241110T000000Z"
    got = spark_rows(snapshots.read_snapshot(spark, root))
    want, _ = duck_rows(duck_over(folder), BUILD_TRAIL)
    assert got == want
    directory = snapshots.read_snapshot(spark, root, "directory")
    assert spark_rows(directory) == spark_rows(trail.vessel_directory(spark, folder))
    # the older version stays readable
    older = [v for v in committed_versions(spark, root) if v.key == "20241103T000000Z"]
    assert older and spark.read.parquet(older[0].path("trail")).count() >= 0


def test_missing_column_stops_before_writing(spark, scratch):
    folder = data_dir("sf0.001")
    broken = os.path.join(scratch, "tables")
    os.makedirs(broken)
    for name in ("stations", "catches", "assignments", "registry", "harbours", "routes"):
        shutil.copy(f"{folder}/{name}.parquet", broken)
    pq.write_table(pq.read_table(f"{folder}/pings.parquet").drop(["io"]), f"{broken}/pings.parquet")
    root = os.path.join(scratch, "snapshots")
    with pytest.raises(MissingColumnsError):
        snapshots.publish_trail_snapshot(TableSet(spark, broken), root)
    assert not os.path.exists(root)


def test_exported_features(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "features")
    features = snapshots.export_map_features(spark, folder, out)
    layers = trail.map_layers(spark, folder).groupBy("layer").count().collect()
    want = {r["layer"]: r["count"] for r in layers}
    rows = features.collect()
    got = {}
    for r in rows:
        f = json.loads(r.feature)
        assert f["type"] == "Feature"
        got[r.layer] = got.get(r.layer, 0) + 1
        props = f["properties"]
        if r.layer == "path":
            assert set(props) == {"vessel", "n_points"}
            kind = "Point" if props["n_points"] == 1 else "LineString"
            assert f["geometry"]["type"] == kind
        elif r.layer == "point":
            assert set(props) == {"mid", "vid", "vessel", "time", "speed", "speed_frac"}
            assert props["time"].endswith("Z") and len(props["time"]) == 27
        else:
            assert set(props) == {"Skip", "Nr", "Tími", "Hraði", "Stefna", "lon", "lat"}
            lon, lat = f["geometry"]["coordinates"]
            assert abs(lon - props["lon"]) <= 0.005 + 1e-9 and abs(lat - props["lat"]) <= 0.005 + 1e-9
    assert got == want
    # a later export replaces the first as a whole, also one of an earlier run clock
    earlier = snapshots.export_map_features(spark, folder, out, max_trip=3, as_of="2024-11-03 00:00:00")
    assert len(committed_versions(spark, out)) == 2
    current = snapshots.read_features(spark, latest_version(spark, out))
    assert spark_rows(current) == spark_rows(earlier) != spark_rows(features)


def test_daily_transponder_counts_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r.day: (r.n_rows, r.approx_transponders) for r in feed.daily_transponder_counts(spark, folder).collect()}
    exact = duck_over(folder).sql(
        "SELECT CAST(time AS DATE) d, count(*), count(DISTINCT mid) FROM pings GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for day, n, distinct in exact:
        rows, approx = got[day]
        assert rows == n
        assert abs(approx - distinct) <= 0.05 * distinct


def test_delay_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.01")
    got = feed.ping_delay_quantiles(spark, folder).collect()
    con = duck_over(folder)
    delays = {}
    for day, d in con.sql("SELECT CAST(rectime AS DATE), (epoch_us(rectime) - epoch_us(time)) / 1e6 FROM pings").fetchall():
        delays.setdefault(day, []).append(d)
    assert len(got) == len(delays)
    for r in got:
        values = sorted(delays[r.day])
        n = len(values)
        assert r.n_rows == n
        for q, v in ((0.5, r.p50_delay_s), (0.99, r.p99_delay_s)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_busiest_transponders_rank_the_high_rate_reporter_first(spark):
    folder = data_dir("sf0.01")
    got = feed.busiest_transponders(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    assert all(a.n_rows >= b.n_rows for a, b in zip(got, got[1:]))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_trail_plan_runs_in_the_jvm(spark):
    plan = _plan(trail.build_trail(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Cartesian" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_harbour_tagging_is_a_broadcast_hash_join(spark):
    plan = _plan(tracks.tag_harbour(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_fleet_filters_reach_the_ping_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # or the plan shortens its list of filters
    plan = _plan(fleet.load_fleet_pings(spark, data_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "pings.parquet" in line][0]
    assert "PushedFilters" in scan and "GreaterThanOrEqual(mid" in scan and "LessThanOrEqual(mid" in scan and "GreaterThanOrEqual(rectime" in scan


def test_every_ping_column_survives_the_scan(spark):
    df = TableSet(spark, data_dir("sf0.001")).pings().select("mid", "time")
    scan = [line for line in _plan(df.filter(F.col("mid") > 0)).splitlines() if "pings.parquet" in line][0]
    assert "ReadSchema: struct<mid:bigint,time:timestamp>" in scan


def test_geojson_harbours_and_routes_round_trip(spark, scratch):
    folder = data_dir("sf0.001")
    tables = TableSet(spark, folder)
    harbours = tables.harbours().collect()
    routes = tables.routes().collect()
    polygons = [[[[p.lon, p.lat] for p in ring] for ring in row.rings] for row in harbours]
    collection = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Polygon", "coordinates": coords},
         "properties": {"harbour": row.harbour}} for row, coords in zip(harbours, polygons)]}
    # one made-up two-part harbour, which must come back as two rows
    collection["features"].append({"type": "Feature", "geometry": {"type": "MultiPolygon",
                                   "coordinates": polygons[:2]}, "properties": {"harbour": "Two parts"}})
    with open(os.path.join(scratch, "harbours.geojson"), "w") as f:
        json.dump(collection, f)
    with open(os.path.join(scratch, "routes.geojsonl"), "w") as f:
        for row in routes:
            f.write(json.dumps({"type": "Feature", "properties": {"route_id": row.route_id},
                                "geometry": {"type": "LineString",
                                             "coordinates": [[p.lon, p.lat] for p in row.path]}}) + "\n")
    got = read_harbours(spark, os.path.join(scratch, "harbours.geojson")).collect()
    want = [(r.harbour, r.rings) for r in harbours] + [("Two parts", harbours[0].rings), ("Two parts", harbours[1].rings)]
    assert sorted((r.harbour, str(r.rings)) for r in got) == sorted((h, str(rings)) for h, rings in want)
    got = read_routes(spark, os.path.join(scratch, "routes.geojsonl")).collect()
    assert sorted((r.route_id, str(r.path)) for r in got) == sorted((r.route_id, str(r.path)) for r in routes)


def test_live_layers_resume_and_never_go_back(spark, scratch):
    folder = data_dir("sf0.001")
    tables = TableSet(spark, folder)
    snaps = os.path.join(scratch, "snapshots")
    base = os.path.join(scratch, "live")
    snapshots.publish_trail_snapshot(tables, snaps, "2024-11-03 00:00:00")
    snapshots.publish_trail_snapshot(tables, snaps, "2024-11-10 00:00:00")
    first = spark_rows(refresh.live_map_layers_over(spark, snaps, base))
    want, _ = duck_rows(duck_over(folder), MAP_LAYERS)
    assert first == want
    # an older version appearing later is not published over the newer one
    snapshots.publish_trail_snapshot(tables, snaps, "2024-11-01 00:00:00")
    assert spark_rows(refresh.live_map_layers_over(spark, snaps, base)) == want
    assert latest_version(spark, os.path.join(base, "out")).key == "20241110T000000Z"
    # a newer version is picked up after the restart
    snapshots.publish_trail_snapshot(tables, snaps, "2024-11-17 00:00:00")
    refresh.live_map_layers_over(spark, snaps, base)
    assert latest_version(spark, os.path.join(base, "out")).key == "20241117T000000Z"


def test_declared_schema_casts_stored_types_and_ignores_extra_columns(spark, scratch):
    path = os.path.join(scratch, "registry.parquet")
    # made-up register rows with a narrower id type and an extra column
    pq.write_table(pa.table({"vid": pa.array([1, 2], pa.int32()), "vessel": ["A", None], "extra": [1.0, 2.0]}), path)
    df = read_table(spark, path, schemas.REGISTRY)
    assert df.schema == schemas.REGISTRY
    assert sorted((r.vid, r.vessel) for r in df.collect()) == [(1, "A"), (2, None)]


def test_history_reads_prune_record_dates_before_the_lookback(spark, scratch):
    folder = data_dir("sf0.001")
    feed_dir = os.path.join(scratch, "feed")
    os.makedirs(feed_dir)
    shutil.copy(f"{folder}/pings.parquet", feed_dir)
    history, checkpoint = os.path.join(scratch, "history"), os.path.join(scratch, "checkpoint")
    ping_streams._run(ping_streams.ingest_pings(ping_streams.ping_stream(spark, feed_dir), history, checkpoint))
    run = run_trail(TableSet(spark, folder), pings=ping_streams.read_history(spark, history))
    want, _ = duck_rows(duck_over(folder), BUILD_TRAIL)
    assert spark_rows(run.trail) == want
    scan = ping_streams.read_history(spark, history).filter(F.col("rec_date") >= F.lit("2024-09-10").cast("date"))
    assert "PartitionFilters: [isnotnull(rec_date" in _plan(scan)


def test_route_overlay_keeps_lines_without_a_full_position(spark, scratch):
    nan = float("nan")
    rows = [(1, [(1.5, 60.0), (1.5, 60.0), (2.0, nan)]), (2, [(3.0, 61.0), None]), (3, [(None, 1.0)]), (4, None)]
    spark.createDataFrame(rows, schemas.ROUTES).write.parquet(f"{scratch}/routes.parquet")
    got = {r.route_id: json.loads(r.feature) for r in snapshots.export_route_overlay(spark, scratch, f"{scratch}/out").collect()}
    assert {k: f["geometry"] for k, f in got.items()} == {
        1: {"type": "LineString", "coordinates": [[1.5, 60.0], [1.5, 60.0]]},
        2: {"type": "Point", "coordinates": [3.0, 61.0]}, 3: None, 4: None}
    assert all(f["properties"] == {"route_id": k} for k, f in got.items())
