"""The sequence jobs give the same rows when every transponder's track is
cut into many small chunks, as a transponder holding a large share of the
feed would be."""

from __future__ import annotations

import pytest
from compare import diff, duck_rows, spark_rows
from conftest import data_dir, duck_over

from wakeline.operators.sequence import ROWS_PER_CHUNK_SETTING
from wakeline.plans import feed, fleet, tracks, trail
from wakeline.plans.reference_sql import REFERENCE_SQL

SEQUENCE_JOBS = {
    "trip_events": tracks.trip_events,
    "segment_trips": tracks.segment_trips,
    "trip_summaries": tracks.trip_summaries,
    "harbour_visits": tracks.harbour_visits,
    "order_track": tracks.order_track,
    "flag_speed_outliers": tracks.flag_speed_outliers,
    "flag_speed_outliers_sequential": tracks.flag_speed_outliers_sequential,
    "vessel_trips": tracks.vessel_trips,
    "ping_cleaning_report": feed.ping_cleaning_report,
    "build_trail": trail.build_trail,
    "map_layers": trail.map_layers,
}


@pytest.fixture()
def small_chunks(spark):
    spark.conf.set(ROWS_PER_CHUNK_SETTING, "40")
    yield
    spark.conf.unset(ROWS_PER_CHUNK_SETTING)


@pytest.mark.parametrize("name", sorted(SEQUENCE_JOBS))
def test_small_chunks_smallest_tables(spark, small_chunks, name):
    folder = data_dir("sf0.001")
    got = spark_rows(SEQUENCE_JOBS[name](spark, folder))
    want, _ = duck_rows(duck_over(folder), REFERENCE_SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", ["segment_trips", "harbour_visits", "flag_speed_outliers_sequential", "build_trail"])
def test_small_chunks_odd_tables(spark, small_chunks, name):
    folder = data_dir("odd")
    got = spark_rows(SEQUENCE_JOBS[name](spark, folder))
    want, _ = duck_rows(duck_over(folder), REFERENCE_SQL[name])
    assert got == want, diff(got, want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlapping_assignments_with_one_row_chunks(spark, folder):
    spark.conf.set(ROWS_PER_CHUNK_SETTING, "1")
    try:
        path = data_dir(folder)
        got = spark_rows(fleet.overlapping_assignments(spark, path))
        want, _ = duck_rows(duck_over(path), REFERENCE_SQL["overlapping_assignments"])
        assert got == want, diff(got, want)
    finally:
        spark.conf.unset(ROWS_PER_CHUNK_SETTING)


@pytest.mark.parametrize("partitions", ["1", "3", "17"])
def test_results_do_not_depend_on_partition_count(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        folder = data_dir("sf0.001")
        for name in ("build_trail", "harbour_visits"):
            got = spark_rows(SEQUENCE_JOBS[name](spark, folder))
            want, _ = duck_rows(duck_over(folder), REFERENCE_SQL[name])
            assert got == want, (name, diff(got, want))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
