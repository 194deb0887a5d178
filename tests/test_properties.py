"""Property tests of trip numbering against a direct reading of the rule,
on random harbour in/out sequences (made up for the test) and random chunk
sizes."""

from __future__ import annotations

import datetime as dt
import math
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from wakeline import schemas
from wakeline.operators import trips
from wakeline.operators.harbours import tag_harbour

TAGGED = T.StructType([*schemas.PINGS.fields, T.StructField("harbour", T.StringType())])
BASE = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def expected_trips(states: list[bool]) -> list[int]:
    """Trip numbers read straight off the rule: a row is a boundary when it and
    the row before are in harbour and the row after is at sea; a row's trip is
    the number of boundaries at or after it."""
    n = len(states)
    boundary = [0 < i < n - 1 and states[i] and states[i - 1] and not states[i + 1] for i in range(n)]
    return [sum(boundary[i:]) for i in range(n)]


tracks = st.lists(st.lists(st.booleans(), min_size=1, max_size=30), min_size=1, max_size=6)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tracks=tracks, rows_per_chunk=st.sampled_from([1, 2, 3, 5, 1000]), shuffle_seed=st.integers(0, 1000))
def test_trip_numbers_match_the_rule(spark, tracks, rows_per_chunk, shuffle_seed):
    rows = []
    for mid, states in enumerate(tracks):
        for i, inside in enumerate(states):
            t = BASE + dt.timedelta(minutes=10 * i)
            rows.append((mid, t, t, -20.0, 64.0, 1.0, 0.0, None, None, "H" if inside else None))
    random.Random(shuffle_seed).shuffle(rows)
    df = spark.createDataFrame(rows, TAGGED).repartition(3)
    got = trips.segment_trips(df, rows_per_chunk=rows_per_chunk).orderBy("mid", "time").collect()
    for mid, states in enumerate(tracks):
        numbers = [r.trip for r in got if r.mid == mid]
        assert numbers == expected_trips(states)
        assert all(a >= b for a, b in zip(numbers, numbers[1:]))


def _inside(px, py, rings) -> bool:
    """Direct point-in-polygon: on an edge, or an odd number of crossings of a
    ray towards increasing longitude."""
    edges = [(r[i], r[i + 1]) for r in rings for i in range(len(r) - 1)]
    for (ax, ay), (bx, by) in edges:
        cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
            return True
    crossings = 0
    for (ax, ay), (bx, by) in edges:
        cross = (bx - ax) * (py - ay) - (px - ax) * (by - ay)
        if (ay > py) != (by > py) and ((cross > 0) == (by > ay)):
            crossings += 1
    return crossings % 2 == 1


def _star(cx, cy, radii):
    """A simple polygon: vertices at rising angles around a centre (made up)."""
    n = len(radii)
    ring = [(round(cx + r * math.cos(2 * math.pi * i / n), 3), round(cy + r * math.sin(2 * math.pi * i / n), 3))
            for i, r in enumerate(radii)]
    return ring + [ring[0]]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(radii=st.lists(st.floats(0.05, 0.6), min_size=3, max_size=12),
       cell_deg=st.sampled_from([0.01, 0.05, 0.2, 1.0]),
       points=st.lists(st.tuples(st.floats(-21.0, -19.0), st.floats(63.0, 65.0)), min_size=1, max_size=40))
def test_harbour_tagging_matches_direct_test(spark, radii, cell_deg, points):
    ring = _star(-20.0, 64.0, radii)
    hole = _star(-20.0, 64.0, [0.02] * 4)
    rings = [ring, hole]
    probes = [(round(x, 4), round(y, 4)) for x, y in points]
    probes += [ring[i] for i in range(len(ring) - 1)]
    probes += [((ring[i][0] + ring[i + 1][0]) / 2, (ring[i][1] + ring[i + 1][1]) / 2) for i in range(len(ring) - 1)]
    harbours = spark.createDataFrame(
        [("H", [[{"lon": x, "lat": y} for x, y in r] for r in rings])], schemas.HARBOURS)
    t = BASE
    fixes = spark.createDataFrame([(i, t, t, x, y, 1.0, 0.0, None, None) for i, (x, y) in enumerate(probes)],
                                  schemas.PINGS)
    got = {r.mid: r.harbour == "H" for r in tag_harbour(fixes, harbours, cell_deg=cell_deg).collect()}
    want = {i: _inside(x, y, rings) for i, (x, y) in enumerate(probes)}
    assert got == want
