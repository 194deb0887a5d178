"""Every job with reference SQL returns exactly the SQL's rows."""

from __future__ import annotations

import pytest
from compare import diff, duck_rows, spark_rows
from conftest import data_dir, duck_over

from wakeline.plans import feed, fleet, landings, snapshots, tracks, trail
from wakeline.plans.reference_sql import REFERENCE_SQL
from wakeline.streaming import pings as ping_streams
from wakeline.streaming import refresh

JOBS = {}
for module in (feed, tracks, fleet, landings, trail, snapshots, ping_streams, refresh):
    for name in REFERENCE_SQL:
        if name in JOBS:
            continue
        job = getattr(module, name, None)
        if job is not None and getattr(job, "__module__", "") == module.__name__:
            JOBS[name] = job

# The jobs whose logic is most sensitive to nulls, repeats and repeated keys
# also run over the odd tables.
ODD = ["dedupe_pings", "filter_area", "cap_speed", "ping_cleaning_report", "tag_harbour", "trip_events",
       "segment_trips", "trip_summaries", "harbour_visits", "order_track", "flag_speed_outliers",
       "flag_speed_outliers_sequential", "vessel_trips", "build_fleet", "fleet_identity_gaps",
       "overlapping_assignments", "unmatched_fleet_pings", "build_trail", "vessel_directory", "map_layers",
       "vessel_days_at_sea", "effort_grid", "reported_harbour_check", "vessel_encounters", "landing_trips", "catch_grid",
       "fishing_grounds", "replay_frames"]


def test_every_reference_query_has_a_job():
    assert sorted(JOBS) == sorted(REFERENCE_SQL)


def _check(spark, folder, name):
    df = JOBS[name](spark, folder)
    got = spark_rows(df)
    want, columns = duck_rows(duck_over(folder), REFERENCE_SQL[name])
    assert list(df.columns) == list(columns)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_smallest_tables(spark, name):
    _check(spark, data_dir("sf0.001"), name)


@pytest.mark.parametrize("name", ODD)
def test_odd_tables(spark, name):
    _check(spark, data_dir("odd"), name)
