"""Hand-worked cases for single operators, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wakeline import schemas
from wakeline.operators import cleaning, effort, fleet, harbours, identity, layers, outliers, trips
from wakeline.operators.sequence import chunk_rows, whole_tracks

BASE = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
TAGGED = T.StructType([*schemas.PINGS.fields, T.StructField("harbour", T.StringType())])


def hours(h: float) -> dt.datetime:
    return BASE + dt.timedelta(hours=h)


def ping(mid, h, lon=-20.0, lat=64.0, speed=5.0, heading=90.0, hid=None, io=None, rec_delay_h=0.01):
    return (mid, hours(h), hours(h + rec_delay_h), lon, lat, speed, heading, hid, io)


def pings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PINGS)


TRIP_CASES = [
    ("O", [None], [0]),
    ("OOO", ["atsea", "atsea", "atsea"], [0, 0, 0]),
    ("III", ["in", "in", "in"], [0, 0, 0]),
    ("IO", ["outto", "outto"], [0, 0]),
    ("IIO", ["in", "in", "outto"], [1, 1, 0]),
    ("OIO", ["into", "into", "outto"], [0, 0, 0]),
    ("OIIO", ["into", "into", "in", "outto"], [1, 1, 1, 0]),
    ("IIOOII", ["in", "in", "outto", "atsea", "into", "in"], [1, 1, 0, 0, 0, 0]),
    ("IIOOIIOO", ["in", "in", "outto", "atsea", "into", "in", "outto", "atsea"], [2, 2, 1, 1, 1, 1, 0, 0]),
    ("IIOIOIIO", ["in", "in", "outto", "into", "outto", "into", "in", "outto"], [2, 2, 1, 1, 1, 1, 1, 0]),
]


def tagged_sequences(spark):
    rows = []
    for mid, (states, _, _) in enumerate(TRIP_CASES, start=1):
        for i, s in enumerate(states):
            rows.append((*ping(mid, i), "H" if s == "I" else None))
    return spark.createDataFrame(rows, TAGGED)


@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 2, 1])
def test_trip_events_and_numbers(spark, rows_per_chunk):
    tagged = tagged_sequences(spark)
    events = trips.trip_events(tagged, rows_per_chunk=rows_per_chunk).orderBy("mid", "time").collect()
    numbered = trips.segment_trips(tagged, rows_per_chunk=rows_per_chunk).orderBy("mid", "time").collect()
    for mid, (states, want_events, want_trips) in enumerate(TRIP_CASES, start=1):
        got_events = [r["event"] for r in events if r["mid"] == mid]
        got_trips = [r["trip"] for r in numbered if r["mid"] == mid]
        assert got_events == want_events, states
        assert got_trips == want_trips, states


def test_valid_transponders(spark):
    df = spark.createDataFrame([(None,), (-1,), (0,), (7,), (7,)], "mid bigint")
    assert [r.mid for r in fleet.valid_transponders(df).collect()] == [7]


def test_filter_area_bounds_and_nulls(spark):
    rows = [ping(1, 0, -35.0, 50.0), ping(1, 1, 30.0, 79.0), ping(1, 2, -35.01, 60.0), ping(1, 3, 0.0, 79.01),
            ping(1, 4, None, 60.0), ping(1, 5, float("nan"), 60.0)]
    got = cleaning.filter_area(pings_df(spark, rows)).orderBy("time").select("lon", "lat").collect()
    assert [(r.lon, r.lat) for r in got] == [(-35.0, 50.0), (30.0, 79.0)]


def test_cap_speed(spark):
    speeds = [11.9, 12.0, 40.0, -1.0, None, float("nan")]
    rows = [ping(1, i, speed=s) for i, s in enumerate(speeds)]
    got = [r.speed for r in cleaning.cap_speed(pings_df(spark, rows)).orderBy("time").collect()]
    assert got == [11.9, 12.0, 12.0, -1.0, None, None]


def test_flag_foreign(spark):
    reg = spark.createDataFrame([(3699, "a"), (3700, "b"), (4999, "c"), (5000, "d")], "vid bigint, vessel string")
    got = {r.vid: r.is_foreign for r in fleet.flag_foreign(reg).collect()}
    assert got == {3699: False, 3700: True, 4999: True, 5000: False}


def test_eastern_override(spark):
    schema = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("harbour", T.StringType())])
    df = spark.createDataFrame([(10.0, None), (10.01, None), (18.0, "X"), (None, "Y")], schema)
    got = [r.harbour for r in harbours.harbour_zone(df).collect()]
    assert got == [None, "NOR", "NOR", "Y"]


def test_fleet_selection_exclusions_and_inclusions(spark):
    stations = spark.createDataFrame(
        [(1, 5, dt.date(2021, 1, 1), 9), (2, 5, dt.date(2021, 1, 1), 10), (3, 1972, dt.date(2021, 1, 1), 9),
         (4, 1131, dt.date(2021, 1, 1), 9), (5, None, dt.date(2021, 1, 1), 9),
         (6, 6, dt.date(2020, 6, 30), 9), (7, 7, dt.date(2021, 1, 1), 8), (8, 8, dt.date(2021, 1, 1), None)],
        schemas.STATIONS)
    catches = spark.createDataFrame([(i, 30) for i in range(1, 9)] + [(1, 99)], schemas.CATCHES)
    got = sorted(fleet.select_fleet_vessels(stations, catches).collect(), key=lambda r: (r.vid is None, r.vid))
    assert [r.vid for r in got] == [5, 1131, 2350, None]


def test_unregistered_vessel_has_null_name_and_flag(spark):
    vessels = spark.createDataFrame([(4000,), (1131,)], "vid bigint")
    reg = spark.createDataFrame([(1131, "Örn")], schemas.REGISTRY)
    got = {r.vid: (r.vessel, r.is_foreign) for r in fleet.attach_registry(vessels, reg).collect()}
    assert got == {4000: (None, None), 1131: ("Örn", False)}


def test_interval_join_bounds_and_fan_out(spark):
    links = spark.createDataFrame(
        [(1, 100, hours(1), hours(5)), (1, 200, hours(5), hours(9)), (1, 300, hours(0), None)], schemas.ASSIGNMENTS)
    df = pings_df(spark, [ping(1, 1), ping(1, 5), ping(1, 10)])
    got = sorted((r.time, r.vid) for r in identity.join_valid_at(df, links).collect())
    assert got == [(hours(1).replace(tzinfo=None), 100), (hours(5).replace(tzinfo=None), 100),
                   (hours(5).replace(tzinfo=None), 200), (hours(10).replace(tzinfo=None), None)]


def square(x0, y0, x1, y1):
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def test_overlapping_polygons_duplicate_a_fix_and_count_as_a_stay(spark):
    polys = spark.createDataFrame(
        [("A", [square(-21.0, 63.9, -20.9, 64.1)]), ("B", [square(-20.95, 63.9, -20.85, 64.1)])], schemas.HARBOURS)
    rows = [ping(1, 0, -20.0, 64.0), ping(1, 1, -20.93, 64.0), ping(1, 2, -20.0, 64.0)]
    tagged = harbours.tag_harbour(pings_df(spark, rows), polys)
    assert tagged.count() == 4
    got = trips.segment_trips(tagged).orderBy("time", "harbour").collect()
    assert [r.trip for r in got] == [1, 1, 1, 0]
    assert [r.harbour for r in got] == [None, "A", "B", None]


def test_point_in_polygon_holes_edges_and_concave_shapes(spark):
    outline = square(0.0, 60.0, 4.0, 64.0)
    hole = square(1.0, 61.0, 2.0, 62.0)
    ell = [{"lon": 10.0, "lat": 60.0}, {"lon": 14.0, "lat": 60.0}, {"lon": 14.0, "lat": 61.0},
           {"lon": 11.0, "lat": 61.0}, {"lon": 11.0, "lat": 64.0}, {"lon": 10.0, "lat": 64.0},
           {"lon": 10.0, "lat": 60.0}]
    polys = spark.createDataFrame([("holed", [outline, hole]), ("ell", [ell])], schemas.HARBOURS)
    cases = {
        (0.5, 60.5): "holed", (1.5, 61.5): None, (1.0, 61.5): "holed", (4.0, 62.0): "holed",
        (0.0, 60.0): "holed", (4.5, 62.0): None, (12.0, 60.5): "ell", (12.0, 62.0): None,
        (10.5, 63.0): "ell", (11.0, 62.5): "ell", (13.0, 61.0): "ell",
    }
    rows = [ping(i, 0, lon, lat) for i, (lon, lat) in enumerate(cases)]
    got = {(r.lon, r.lat): r.harbour for r in harbours.tag_harbour(pings_df(spark, rows), polys).collect()}
    assert got == cases


def test_rebase_keeps_gaps_and_nulls(spark):
    df = spark.createDataFrame([(1, 10, 1), (1, 10, 3), (2, None, 2)], "mid bigint, vid bigint, trip bigint")
    got = sorted((r.vid, r.trip) for r in identity.rebase_trips(df).collect() if r.vid is not None)
    assert got == [(10, 0), (10, 2)]
    assert [r.trip for r in identity.rebase_trips(df).collect() if r.vid is None] == [None]


@pytest.mark.parametrize("days_ago,want", [(40, {False: True, True: False, None: False}),
                                           (31, {False: True, True: True, None: True})])
def test_active_vessels(spark, days_ago, want):
    as_of = "2024-11-10 00:00:00"
    seen = dt.datetime(2024, 11, 10) - dt.timedelta(days=days_ago)
    df = spark.createDataFrame([(1, False, seen), (2, True, seen), (3, None, seen)],
                               "vid bigint, is_foreign boolean, time timestamp")
    got = {r.is_foreign: r.keep for r in identity.active_vessels(df, as_of).collect()}
    assert got == want


def test_last_position_missing_when_newest_fix_was_removed(spark):
    rows = [(1, "A", 10, hours(1), hours(2), 1.0, 64.0), (2, "B", 20, hours(2), hours(2), 1.0, 64.0)]
    df = spark.createDataFrame(rows, "mid bigint, vessel string, vid bigint, time timestamp, max_time timestamp, "
                                     "lon double, lat double").withColumn("speed", F.lit(1.0)).withColumn("heading", F.lit(0.0))
    got = [r.vessel for r in layers.last_positions(df).collect()]
    assert got == ["B"]
    assert sorted(r.vessel for r in layers.last_positions_recomputed(df).collect()) == ["A", "B"]


def test_directory_in_icelandic_order(spark):
    names = ["Örn", "Þór", "Ægir", "Álsey", "Auður", "Aðalsteinn", "Beitir"]
    df = spark.createDataFrame([(i, n, False) for i, n in enumerate(names)], "mid bigint, vessel string, is_foreign boolean")
    got = [r.vessel for r in layers.vessel_directory(df).orderBy("position").collect()]
    assert got == ["Aðalsteinn", "Auður", "Álsey", "Beitir", "Þór", "Ægir", "Örn"]
    assert [r.position for r in layers.vessel_directory(df).orderBy("position").collect()] == list(range(1, 8))


def test_empty_selection_keeps_schema(spark):
    df = spark.createDataFrame([(1, 0)], "mid bigint, trip bigint")
    got = layers.select_trail(df, [], 3)
    assert got.count() == 0 and got.columns == ["mid", "trip"]


@pytest.mark.parametrize("lats,spike,sequential", [
    ([64.0, 64.1, 70.0, 64.3], [False, False, True, False], [False, False, True, False]),
    ([64.0, 70.0, 70.1, 64.3], [False, False, False, False], [False, True, True, False]),
])
@pytest.mark.parametrize("rows_per_chunk", [1_000_000, 1, 2])
def test_speed_outliers(spark, lats, spike, sequential, rows_per_chunk):
    df = pings_df(spark, [ping(1, i, -20.0, lat) for i, lat in enumerate(lats)])
    got = outliers.flag_speed_outliers(df, rows_per_chunk=rows_per_chunk).orderBy("time").collect()
    assert [r.is_outlier for r in got] == spike
    got = outliers.flag_speed_outliers_sequential(df, rows_per_chunk=rows_per_chunk).orderBy("time").collect()
    assert [r.is_outlier for r in got] == sequential


def test_equal_rows_share_a_trip(spark):
    # Two completely equal in-harbour rows (as speed capping can produce).
    rows = [(*ping(1, 0), None), (*ping(1, 1), "H"), (*ping(1, 1), "H"), (*ping(1, 2), None)]
    got = trips.segment_trips(spark.createDataFrame(rows, TAGGED)).orderBy("time").collect()
    assert [r.trip for r in got] == [1, 1, 1, 0]


def test_chunks_grow_with_time(spark):
    df = pings_df(spark, [ping(1, i) for i in range(50)] + [ping(2, 0)])
    c = chunk_rows(df, rows_per_chunk=7)
    assert c.split
    rows = c.df.orderBy("mid", "time").collect()
    chunks = [r["_chunk"] for r in rows if r.mid == 1]
    assert chunks == sorted(chunks) and len(set(chunks)) >= 7
    assert {r["_chunk"] for r in rows if r.mid == 2} == {0}


def test_a_stray_old_fix_leaves_chunks_even(spark):
    start = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc)
    times = [dt.datetime(1990, 1, 1, tzinfo=dt.timezone.utc)] + [start + dt.timedelta(seconds=8 * i) for i in range(10_000)]
    c = chunk_rows(spark.createDataFrame([(1, t) for t in times], "mid bigint, time timestamp"), rows_per_chunk=100)
    sizes = [r["count"] for r in c.df.groupBy("_chunk").count().collect()]
    assert sum(sizes) == 10_001 and max(sizes) <= 200


def test_bad_run_over_many_chunks_is_flagged_and_large_codes_stay(spark):
    code = 9_007_199_254_740_993
    lats = [64.0] + [70.0] * 6 + [64.1]
    df = pings_df(spark, [ping(1, i * 0.5, -20.0, lat, hid=code if i % 2 else None) for i, lat in enumerate(lats)])
    got = outliers.flag_speed_outliers_sequential(df, rows_per_chunk=1).orderBy("time").collect()
    assert [r.is_outlier for r in got] == [False] + [True] * 6 + [False]
    assert [r.hid for r in got] == [code if i % 2 else None for i in range(8)]


def test_exclusions_keep_nulls_and_repeats_then_inclusions_win(spark):
    ids = spark.createDataFrame([(5,), (5,), (1972,), (1131,), (None,)], "vid bigint")
    got = sorted((r.vid for r in fleet.include_ids(fleet.exclude_ids(ids)).collect()), key=lambda v: (v is None, v))
    assert got == [5, 5, 1131, 1131, 2350, None]
    got = sorted((r.vid for r in fleet.distinct_keys(fleet.include_ids(fleet.exclude_ids(ids)), ["vid"]).collect()),
                 key=lambda v: (v is None, v))
    assert got == [5, 1131, 2350, None]


def test_landings_join_adds_no_rows_for_repeated_catch_lines(spark):
    stations = spark.createDataFrame([(1, 5, dt.date(2021, 1, 1), 9), (2, 6, dt.date(2021, 1, 1), 9)], schemas.STATIONS)
    catches = spark.createDataFrame([(1, 30), (1, 31), (1, 30), (3, 30)], schemas.CATCHES)
    assert [r.station_id for r in fleet.join_landings(stations, catches).collect()] == [1]


def test_restrict_to_keys_matches_null_to_null(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (None,)], "vid bigint")
    keys = spark.createDataFrame([(1,), (1,), (None,)], "vid bigint")
    got = sorted((r.vid for r in identity.restrict_to_keys(df, keys, "vid").collect()), key=lambda v: (v is None, v))
    assert got == [1, None, None]


def test_trip_remapping_equals_rebasing(spark):
    df = spark.createDataFrame([(1, 10, 1), (1, 10, 3), (2, 10, 3), (3, 20, 2), (4, None, 2)],
                               "mid bigint, vid bigint, trip bigint")
    remapped = identity.remap_trips(df, identity.trip_mapping(df))
    assert sorted(map(tuple, remapped.collect()), key=repr) == sorted(map(tuple, identity.rebase_trips(df).collect()), key=repr)


def test_drop_outliers_removes_flagged_and_unknown(spark):
    df = spark.createDataFrame([(1, False), (2, True), (3, None)], "mid bigint, is_outlier boolean")
    assert [r.mid for r in outliers.drop_outliers(df).collect()] == [1]


def test_display_names_of_last_positions(spark):
    df = spark.createDataFrame([("Örn", 1, dt.datetime(2024, 1, 1), 5.0, 90.0, -20.0, 64.0)],
                               "vessel string, vid bigint, time timestamp, speed double, heading double, lon double, lat double")
    assert layers.display_last_positions(df).columns == ["Skip", "Nr", "Tími", "Hraði", "Stefna", "lon", "lat"]


def test_utc_text_and_dates_ignore_the_session_time_zone(spark):
    from wakeline.functions.timefn import age_days, iso_utc, utc_date, utc_hour
    instant = dt.datetime(2024, 11, 9, 23, 58, 12, 145206, tzinfo=dt.timezone.utc)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([(instant,)], "t timestamp")
        row = df.select(iso_utc(F.col("t")).alias("text"), utc_date(F.col("t")).alias("day"),
                        age_days(F.col("t"), "2024-11-10 00:00:00").alias("age"),
                        F.unix_micros(utc_hour(F.col("t"))).alias("hour_us")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.text == "2024-11-09T23:58:12.145206Z"
    assert row.day == dt.date(2024, 11, 9)
    assert row.age == 1
    assert row.hour_us == int(dt.datetime(2024, 11, 9, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_assignment_gaps(spark):
    fixes = [ping(1, h) for h in (0, 24, 25, 48, 49, 49)] + [ping(2, 5), ping(9, 5)]
    links = [(1, hours(24), hours(30)), (1, hours(40), hours(48)), (1, None, hours(900)), (1, hours(90), hours(80)), (2, hours(0), None)]
    got = fleet.assignment_gaps(spark.createDataFrame([(1,), (2,), (3,)], "mid long"),
                                spark.createDataFrame(links, "mid long, d1 timestamp, d2 timestamp"), pings_df(spark, fixes))
    rows = {r.mid: (r.n_before, r.n_after, r.n_unbounded, r.first_time is None) for r in got.collect()}
    assert rows == {1: (1, 1, 0, False), 2: (0, 0, 1, False), 3: (0, 0, 0, True)}


def test_last_position_labels_escape_names_and_keep_nulls(spark):
    rows = [("<b>Ægir & Co</b>", 7, hours(0), 5.5, None, -20.25, 64.0), (None, None, hours(0), None, 1.0, None, None)]
    last = spark.createDataFrame(rows, "vessel string, vid long, time timestamp, speed double, heading double, lon double, lat double")
    one, two = (r.label for r in layers.last_position_labels(last).collect())
    assert one == ("Skip: &lt;b&gt;Ægir &amp; Co&lt;/b&gt;<br>Nr: 7<br>Tími: 2024-10-01T00:00:00.000000Z<br>Hraði: 5.5<br>Stefna: "
                   "<br>lon: -20.25<br>lat: 64.0")
    assert [part.split(":")[0] for part in two.split("<br>")] == ["Skip", "Nr", "Tími", "Hraði", "Stefna", "lon", "lat"]


def test_fix_inside_two_polygons_is_no_spike(spark):
    rows = [(*ping(1, 0), None), (*ping(1, 1, lat=70.0), "A"), (*ping(1, 1, lat=70.0), "B"), (*ping(1, 2), None)]
    assert not outliers.flag_speed_outliers(spark.createDataFrame(rows, TAGGED)).filter("is_outlier").count()


def test_leg_over_midnight_is_divided_and_two_transponders_count_once(spark):
    rows = [(*ping(1, 22), "H"), (*ping(1, 28), None), (*ping(1, 30), "H"), (*ping(1, 31), "H"),
            (*ping(2, 26), None), (*ping(2, 29), None)]
    legs = effort.legs_at_sea(whole_tracks(spark.createDataFrame(rows, TAGGED)).df, split=False)
    links = [(1, 7, hours(0), hours(48)), (1, 7, hours(-24), hours(72)), (2, 7, hours(0), hours(48)), (2, 8, hours(27), hours(48))]
    owned = effort.vessel_legs(legs, spark.createDataFrame(links, "mid bigint, vid bigint, d1 timestamp, d2 timestamp"))
    got = effort.days_at_sea(owned).orderBy("vid", "day").collect()
    assert [(r.vid, r.day.isoformat(), r.hours_at_sea) for r in got] == [(7, "2024-10-01", 2.0), (7, "2024-10-02", 6.0)]
    grid = effort.effort_grid(legs).collect()
    assert [(r.cell_lon, r.cell_lat, r.hours, r.n_transponders) for r in grid] == [(-20.0, 64.0, 11.0, 2)]
