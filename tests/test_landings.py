"""Landings, encounters and planned reads on small, hand-worked tables."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import re

from conftest import data_dir
from pyspark.sql import types as T

from wakeline.operators.encounters import vessel_encounters
from wakeline.operators.landings import landing_trips, suggest_links, trip_arrivals
from wakeline.operators.trips import segment_trips
from wakeline.plans import fleet
from wakeline.plans.landings import suggest_transponder_links
from wakeline.schemas import PINGS
from wakeline.sources.reads import plan_reads, read_conditions

DAY = dt.datetime(2024, 10, 1)
HOUR = dt.timedelta(hours=1)


def at(hours):
    return DAY + hours * HOUR


def tagged(spark, tracks):
    """Fixes an hour apart; a letter is a harbour, a dot is the sea."""
    rows = [(mid, at(k), at(k), float(k) / 100, 60.0, 1.0, 0.0, None, None, None if c == "." else c)
            for mid, track in tracks.items() for k, c in enumerate(track)]
    return spark.createDataFrame(rows, T.StructType([*PINGS.fields, T.StructField("harbour", T.StringType())]))


def test_arrival_is_the_first_fix_after_the_last_one_at_sea(spark):
    tracks = {1: "AA...AA..BB", 2: "...", 3: "AAA", 4: "..A..AA", 5: "AA..."}
    trips = segment_trips(tagged(spark, tracks), keep_chunk=True)
    found = {(r.mid, r.trip): (r.start_time, r.arrival, r.end_time) for r in trip_arrivals(trips, True).collect()}
    assert found == {(1, 1): (at(2), at(5), at(6)), (1, 0): (at(7), at(9), at(10)), (4, 0): (at(0), at(5), at(6))}


def test_landings_match_stays_of_the_vessel_aboard(spark):
    arrivals = spark.createDataFrame([(1, 0, at(0), at(20), at(70)), (1, 1, at(-99), at(-50), at(-40)), (2, 0, at(0), at(30), at(31))],
                                     "mid long, trip long, start_time timestamp, arrival timestamp, end_time timestamp")
    links = spark.createDataFrame([(1, 7, at(-48), at(20)), (1, 7, at(0), at(99)), (2, 7, at(0), at(99)), (2, 8, at(31), at(99)), (2, 9, None, at(99))],
                                  "mid long, vid long, d1 timestamp, d2 timestamp")
    landed = [(10, 7, 0), (11, 7, 2), (12, 7, 3), (13, 8, 1), (14, None, 0), (15, 9, 1), (16, 7, 1), (17, 7, -2)]
    stations = spark.createDataFrame([(i, v, (DAY + dt.timedelta(days=d)).date()) for i, v, d in landed], "station_id long, vid long, datel date")
    found = sorted((r.station_id, r.mid, r.trip) for r in landing_trips(stations, arrivals, links).collect() if r.mid)
    # Day 1 matches both transponders; vessel 8 took over after the arrival; trip 1 arrived before any link began.
    assert found == [(10, 1, 0), (11, 1, 0), (16, 1, 0), (16, 2, 0)]
    assert landing_trips(stations, arrivals, links).count() == len(landed) + 1


def test_encounters_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    rows = []
    for mid in range(12):
        lat, lon = (60.0, 4.0) if mid < 8 else (78.9, -20.0)
        rows += [(mid, DAY + dt.timedelta(hours=23, minutes=rng.uniform(0, 120)), lon + rng.uniform(0, 0.08), lat + rng.uniform(0, 0.04)) for _ in range(25)]
    rows += [(20, DAY, 4.0, 60.0), (21, DAY + dt.timedelta(minutes=10), 4.0, 60.0), (22, DAY + dt.timedelta(minutes=20, microseconds=1), 4.0, 60.0)]

    def km(a, b):
        (lon1, lat1), (lon2, lat2) = ([math.radians(x) for x in p[2:]] for p in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371.0088 * math.asin(math.sqrt(h))

    expected = {}
    for a, b in itertools.combinations(rows, 2):
        if a[0] != b[0] and abs(a[1] - b[1]) <= dt.timedelta(minutes=10) and km(a, b) <= 1:
            first, last = sorted((a[1], b[1]))
            key = (*sorted((a[0], b[0])), first.date())
            old = expected.get(key, (first, last, 9.0))
            expected[key] = (min(first, old[0]), max(last, old[1]), min(km(a, b), old[2]))
    fixes = spark.createDataFrame(rows + rows[:40], "mid long, time timestamp, lon double, lat double")
    met = vessel_encounters(fixes)
    found = {(r.mid_a, r.mid_b, r.day): (r.first_time, r.last_time, r.min_distance_km) for r in met.collect()}
    assert len(expected) > 30 and found.keys() == expected.keys()
    for key, (first, last, least) in expected.items():
        assert found[key][:2] == (first, last) and abs(found[key][2] - least) < 1e-6
    plan = met._jdf.queryExecution().executedPlan().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def check_reads(pings, n_reads):
    """Every row falls into one read, and none is far above its share."""
    rows = [(r.mid, r.rectime) for r in pings.select("mid", "rectime").collect()]
    reads = plan_reads(pings, n_reads).orderBy("read_no").collect()
    share = -(-len(rows) // n_reads)
    assert [r.read_no for r in reads] == list(range(1, len(reads) + 1)) and len(reads) <= 3 * n_reads
    taken = [[x for x in rows if r.mid_from <= x[0] <= r.mid_to and r.rectime_from <= x[1] <= r.rectime_to] for r in reads]
    assert sum(map(len, taken)) == len(rows) and sorted(itertools.chain(*taken)) == sorted(rows)
    for r, mine in zip(reads, taken):
        assert r.n_rows == len(mine) > 0 and (len(mine) <= 2 * share or len(set(mine)) == 1)
    return reads


def test_reads_are_balanced_and_complete(spark):
    rng = random.Random(7)
    rows = [(5, at(rng.randrange(400))) for _ in range(500)] + [(rng.randrange(40), at(rng.randrange(90))) for _ in range(300)] + [(9, at(3))] * 200
    pings = spark.createDataFrame(rows, "mid long, rectime timestamp")
    reads = check_reads(pings, 16)
    assert sum(r.mid_from == r.mid_to == 5 for r in reads) > 5
    conditions = read_conditions(plan_reads(pings, 16))
    assert [pings.filter(c).count() for c in conditions] == [r.n_rows for r in reads]
    check_reads(pings.limit(3), 16)
    check_reads(pings.filter("mid = 9"), 4)
    assert plan_reads(pings.limit(0)).collect() == []


def test_reads_of_the_fleet(spark):
    for folder in ("sf0.001", "odd"):
        reads = check_reads(fleet.load_fleet_pings(spark, data_dir(folder)), 16)
        assert reads == fleet.plan_ping_reads(spark, data_dir(folder)).orderBy("read_no").collect()


def test_no_vessel_beats_the_suggested_one(spark):
    rng = random.Random(9)
    day = [(DAY + dt.timedelta(days=k)) for k in range(40)]
    located = [(mid, t, "A" if rng.random() < 0.3 else None) for mid in range(8) for t in day[mid:30 + mid] if rng.random() < 0.9]
    landed = [(rng.randrange(12), t.date()) for t in day for _ in range(3)] + [(None, day[0].date())]
    out = suggest_links(spark.createDataFrame(located + located[:50], "mid long, time timestamp, harbour string"),
                        spark.createDataFrame([(7, 1), (None, 2)], "mid long, vid long"), spark.createDataFrame(landed * 2, "vid long, datel date")).collect()
    for mid in range(8):
        mine = [(t.date(), h) for m, t, h in located if m == mid]
        inside, first, last = {d for d, h in mine if h}, min(mine)[0], max(d for d, _ in mine)
        scores = {}
        for vid in range(12):
            days = {d for v, d in landed if v == vid and first <= d <= last}
            scores[vid] = (len(days & inside), len(days - inside))
        rows = [r for r in out if r.mid == mid]
        assert len(rows) == (mid != 7 and any(s[0] for s in scores.values()))
        for r in rows:
            assert scores[r.vid] == (r.n_matched, r.n_missed) and r.n_matched
            assert not any(m >= r.n_matched and n <= r.n_missed and (m, n) != (r.n_matched, r.n_missed) for m, n in scores.values())


def test_suggestions_keep_no_row_for_each_pair(spark):
    plan = suggest_transponder_links(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    groups = re.findall(r"Aggregate\(keys=\[([^\]]*)\]", plan)
    assert groups and not [g for g in groups if "mid#" in g and "vid#" in g], groups


def test_suggestions_over_more_days_than_a_word_holds(spark):
    day = [DAY.date() + dt.timedelta(days=k) for k in range(200)]
    located = [(1, dt.datetime.combine(d, dt.time(12)), "A" if k % 3 == 0 else None) for k, d in enumerate(day[10:190])]
    landed = [(7, d) for d in day[::2]] + [(5, d) for d in day[10::3]] + [(4, d) for d in day]
    out = suggest_links(spark.createDataFrame(located, "mid long, time timestamp, harbour string"),
                        spark.createDataFrame([], "mid long, vid long"), spark.createDataFrame(landed, "vid long, datel date"))
    assert [tuple(r) for r in out.collect()] == [(1, 5, 60, 0)]


def test_suggestions_for_all_tables(spark):
    found = suggest_transponder_links(spark, data_dir("odd")).collect()
    assert found and len({r.mid for r in found}) == len(found)
