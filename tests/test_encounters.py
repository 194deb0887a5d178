"""Encounters equal a comparison of all pairs, with few shuffles of the fixes."""

from __future__ import annotations

import math
import random
from datetime import UTC, datetime, timedelta

import pytest

from wakeline.operators.encounters import vessel_encounters

SCHEMA = "mid bigint, time timestamp, lon double, lat double"
START = datetime(2024, 9, 1, 23, tzinfo=UTC)


def km(a, b):
    (lon1, lat1), (lon2, lat2) = [map(math.radians, x[2:]) for x in (a, b)]
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(h))


def test_encounters_are_those_of_all_pairs(spark):
    """Made-up fixes around a few cells: many at the same time, some repeated, some without id or time."""
    draw = random.Random(1)
    fixes = [(draw.randint(1, 12), START + timedelta(minutes=draw.randint(0, 150)), draw.uniform(-0.1, 0.1), draw.uniform(64.0, 64.1)) for _ in range(600)]
    expected = {}
    for a in fixes:
        for b in fixes:
            if a[0] < b[0] and abs(a[1] - b[1]) <= timedelta(minutes=10) and (d := km(a, b)) <= 1:
                first, last = sorted((a[1], b[1]))
                was = expected.get(k := (a[0], b[0], first.date()), (first, last, d))
                expected[k] = min(was[0], first), max(was[1], last), min(was[2], d)
    odd = [(None, *fixes[0][1:]), (99, None, *fixes[0][2:])]
    found = vessel_encounters(spark.createDataFrame(fixes + fixes[:50] + odd, SCHEMA), 1.0, 10.0)
    rows = {(r.mid_a, r.mid_b, r.day): (r.first_time.astimezone(UTC), r.last_time.astimezone(UTC), pytest.approx(r.min_distance_km)) for r in found.collect()}
    assert len(expected) > 20 and rows == expected


def test_fixes_are_shuffled_only_to_their_cells(spark):
    df = vessel_encounters(spark.createDataFrame([(1, START, 0.0, 64.0)], SCHEMA))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # One for each side of the join and one for the result.
    assert plan.count("Exchange hashpartitioning") == 3, plan
