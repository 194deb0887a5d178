"""Forecast hours until vessels reach harbour."""

from __future__ import annotations

import datetime as dt
from statistics import mean, median

import pytest
from conftest import data_dir

from wakeline.operators.forecast import arrival_forecast
from wakeline.plans.tracks import zoned_clean_fixes
from wakeline.sources.tables import TableSet

SINCE = dt.datetime(2024, 10, 15, tzinfo=dt.timezone.utc)
SCHEMA = ("mid long, time timestamp, rectime timestamp, lon double, lat double, speed double, heading double, "
          "hid long, io string, harbour string, _chunk long")


def hours(delta: dt.timedelta) -> float:
    return delta.total_seconds() / 3600


def voyages(mid: int, first: dt.datetime, count: int, half: int, late: dt.timedelta = dt.timedelta(minutes=1)):
    """Made-up voyages: ``half`` hours out at a steady speed, as many back, and four hours in harbour."""
    rows, at = [], first
    for _ in range(count):
        for k in range(2 * half + 4):
            away = max(0, half - abs(half - k))
            inside = k == 0 or k >= 2 * half
            rows.append((mid, at, at + late, -20.0 + away / 10, 64.0, 9.0, 90.0, None, None, "Port" if inside else None, 0))
            at += dt.timedelta(hours=1)
    return rows


def forecast(spark, rows, split=False):
    found = arrival_forecast(spark.createDataFrame(rows, SCHEMA), SINCE, split).collect()
    return {(r.mid, r.time.astimezone(dt.timezone.utc)): r.hours_left for r in found}


def test_steady_voyages_are_forecast_closely(spark):
    rows = voyages(1, SINCE - dt.timedelta(days=40), 30, 20) + voyages(2, SINCE - dt.timedelta(days=40), 30, 20)
    # Same instants in any time zone of the machine; repeated polygon rows of a fix count once.
    found = forecast(spark, rows + [r[:9] + ("Quay", 0) for r in rows if r[9]])
    arrivals = {}
    for r in reversed(rows):
        if r[9]:
            arrivals[r[0]] = r[1]
        elif r[1] >= SINCE:
            assert abs(found.pop((r[0], r[1])) - hours(arrivals[r[0]] - r[1])) <= 8
    assert not found


def test_split_tracks_give_the_same(spark):
    rows = voyages(1, SINCE - dt.timedelta(days=40), 30, 20)
    cut = [r[:10] + (k // 37,) for k, r in enumerate(rows)]
    assert forecast(spark, cut, split=True) == forecast(spark, rows)


def test_later_fixes_change_nothing(spark):
    rows = voyages(1, SINCE - dt.timedelta(days=20), 25, 15) + voyages(2, SINCE - dt.timedelta(days=20), 25, 30)
    everything, end = forecast(spark, rows), SINCE + dt.timedelta(days=3)
    known = forecast(spark, [r for r in rows if r[1] <= end])
    assert known and known == {k: v for k, v in everything.items() if k[1] <= end}
    # Voyages recorded only after the date teach nothing, although they had ended before it.
    late = voyages(3, SINCE - dt.timedelta(days=20), 2, 100, late=dt.timedelta(days=60))
    assert {k: v for k, v in forecast(spark, rows + late).items() if k[0] != 3} == everything


def test_without_finished_voyages(spark):
    start = SINCE - dt.timedelta(hours=5)
    rows = voyages(1, start, 1, 20)[:30] + [(2, SINCE, SINCE, 0.0, 60.0, None, None, None, None, None, 0)]
    found = forecast(spark, rows)
    assert found.pop((2, SINCE)) == 0.0
    assert found == {(1, r[1]): hours(r[1] - start) for r in rows if r[0] == 1 and r[1] >= SINCE}
    assert forecast(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_better_than_a_constant(spark, folder):
    """The mean error is at most three quarters of that of always forecasting the median."""
    fixes = zoned_clean_fixes(TableSet(spark, data_dir(folder))).selectExpr("*", "0L AS _chunk")
    found = {}
    for r in arrival_forecast(fixes, SINCE, False).collect():
        assert r.hours_left >= 0
        found[r.mid, r.time, r.rectime] = r.hours_left
    before, errors, arrival, since = [], [], {}, SINCE.timestamp()
    for r in fixes.select("mid", "time", "rectime", "harbour").orderBy("mid", "time", "rectime", ascending=False).toLocalIterator():
        if r.harbour:
            arrival[r.mid] = r.time
        elif r.mid in arrival:
            left = hours(arrival[r.mid] - r.time)
            if r.time.timestamp() >= since:
                errors.append((left, found[r.mid, r.time, r.rectime]))
            elif arrival[r.mid].timestamp() < since:
                before.append(left)
    constant = median(before)
    assert mean(abs(a - b) for a, b in errors) <= 0.75 * mean(abs(a - constant) for a, _ in errors)
