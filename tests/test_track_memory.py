"""Steps on tracks hold few copies of a track's rows, and give the same results for odd rows."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from wakeline.operators.cleaning import dedupe_pings
from wakeline.operators.landings import trip_arrivals
from wakeline.operators.outliers import flag_speed_outliers
from wakeline.operators.sequence import CHUNK, with_neighbours, with_place
from wakeline.operators.trips import ROW_ORDER, segment_trips
from wakeline.schemas import PINGS, TRACK_ORDER

START = datetime(2024, 9, 1)


def fix(minute, lon=-20.0, speed=5.0, mid=1, heading=None, io=None):
    time = None if minute is None else START + timedelta(minutes=minute)
    return mid, time, START, lon, 64.0, speed, heading, None, io


def track(spark, rows):
    return spark.createDataFrame(rows, PINGS).withColumn(CHUNK, F.lit(0).cast("long"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_both_neighbours_come_from_one_window(spark):
    df = with_neighbours(track(spark, [fix(0)]), TRACK_ORDER, ["lon", "time"], split=False)
    assert plan(df).count("Window [") == 1


def test_spikes_and_trips_share_one_sort(spark):
    tagged = track(spark, [fix(0)]).withColumn("harbour", F.lit(None).cast("string"))
    df = segment_trips(flag_speed_outliers(tagged, split=False, order=ROW_ORDER), split=False)
    assert plan(df).count("Sort [") == 1


def test_repeats_in_a_track_are_those_of_distinct(spark):
    """Made-up fixes: null, NaN, both zeros, repeated ones and ones that differ in one column."""
    nan = float("nan")
    rows = [fix(0), fix(0), fix(0, io="i"), fix(None), fix(None), fix(1, speed=nan), fix(1, speed=nan), fix(1, speed=None),
            fix(2, lon=-0.0), fix(2, lon=0.0), fix(3, heading=-0.0), fix(0, mid=2), fix(0, mid=None), fix(0, mid=None)]
    df = track(spark, rows)
    found = dedupe_pings(df)
    assert "HashAggregate" not in plan(found)
    assert sorted(map(str, found.collect())) == sorted(map(str, df.distinct().collect()))


@pytest.mark.parametrize("order", [ROW_ORDER, ("time", "place", "harbour")])
def test_arrivals_are_found_from_few_rows(spark, order):
    """Made-up trips: fixes without a time, in and out of harbour twice, and a trip still at sea."""
    places = ["A", "A", None, None, "B", None, "B", "B", None, None, "A", "A", "A", None]
    rows = [fix(None, lon=-21.0), fix(None, lon=-20.0), *[fix(10 * i) for i in range(2, len(places))]]
    harbour = F.element_at(F.array(*map(F.lit, places)), F.col("place"))
    tagged = with_place(track(spark, rows), TRACK_ORDER, "place").withColumn("harbour", harbour)
    trips = segment_trips(tagged, split=False, keep_chunk=True, order=order)
    found = {r.trip: (r.start_time, r.arrival, r.end_time) for r in trip_arrivals(trips, False, order).collect()}
    at = lambda i: START + timedelta(minutes=10 * i)
    assert found == {1: (at(8), at(10), at(12)), 2: (at(2), at(6), at(7))}
