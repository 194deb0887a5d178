"""Trail updates that compute only the transponders that changed."""

from __future__ import annotations

import os
import shutil

import pytest
from compare import spark_rows
from conftest import data_dir
from pyspark.sql import functions as F

from wakeline.plans import snapshots, trail
from wakeline.sources.publish import read_part
from wakeline.sources.tables import TableSet


@pytest.fixture()
def computed(monkeypatch):
    """The transponders given to each computation of tracks, in order."""
    seen, link = [], trail.link_tracks

    def watched(tables, fleet, raw, *args, **kwargs):
        seen.append({r.mid for r in raw.select("mid").distinct().collect()})
        return link(tables, fleet, raw, *args, **kwargs)

    monkeypatch.setattr(trail, "link_tracks", watched)
    return seen


def with_table(spark, folder: str, scratch: str, name: str, change) -> TableSet:
    """The tables of ``folder`` with one of them changed for the test."""
    copy = os.path.join(scratch, f"with-other-{name}")
    os.makedirs(copy)
    for file in os.listdir(folder):
        if file != f"{name}.parquet":
            shutil.copy(os.path.join(folder, file), copy)
    change(spark.read.parquet(f"{folder}/{name}.parquet")).write.parquet(f"{copy}/{name}.parquet")
    return TableSet(spark, copy)


def test_updates_equal_full_runs(spark, scratch, computed):
    folder, root = data_dir("sf0.001"), os.path.join(scratch, "snapshots")
    tables = TableSet(spark, folder)
    pings = tables.pings()
    early = pings.filter("rectime < '2024-11-05'")

    def check(tables, as_of, received) -> set:
        """Update, hold the result against a full run, and return the transponders that the update computed."""
        computed.clear()
        version = snapshots.update_trail_snapshot(tables, root, as_of, pings=received)
        assert len(computed) <= 1
        mids = set().union(*computed)
        full = trail.run_trail(tables, as_of, pings=received).trail
        assert spark_rows(read_part(spark, version, "trail")) == spark_rows(full)
        return mids

    everyone = check(tables, "2024-11-05 00:00:00", early)
    assert len(everyone) > 3
    # Nothing new on the same day: only ages in days can differ.
    assert check(tables, "2024-11-05 12:00:00", early) == set()
    # One transponder sends on, and a late fix of another arrives.
    some, other = sorted(everyone)[:2]
    more = early.unionByName(pings.filter((F.col("mid") == some) & (F.col("rectime") >= "2024-11-05"))).unionByName(
        early.filter((F.col("mid") == other) & (F.col("rectime") >= "2024-10-01")).limit(1).withColumn("lon", F.col("lon") + 0.001))
    assert check(tables, "2024-11-05 13:00:00", more) == {some, other}
    # Ten days later the cutoff has moved past old fixes, and all others have arrived.
    assert check(tables, "2024-11-15 00:00:00", pings) <= everyone
    # Another end of one transponder's links, then one harbour fewer.
    linked = with_table(spark, folder, scratch, "assignments", lambda df: df.withColumn(
        "d2", F.when(F.col("mid") == some, F.col("d2") - F.expr("INTERVAL 3 DAYS")).otherwise(F.col("d2"))))
    assert check(linked, "2024-11-15 01:00:00", pings) == {some}
    fewer = with_table(spark, folder, scratch, "harbours", lambda df: df.filter(F.col("harbour") != df.agg(F.min("harbour")).first()[0]))
    assert check(fewer, "2024-11-15 02:00:00", pings) >= {some, other}


def test_digests_tell_rows_apart(spark):
    def digest(rows):
        df = spark.createDataFrame(rows, "a double, b double")
        return tuple(df.agg(*trail._digest(df, "row")).first())

    assert digest([(1.0, None), (2.0, 3.0)]) == digest([(2.0, 3.0), (1.0, None)])
    assert digest([(1.0, None)]) != digest([(None, 1.0)])
    assert digest([(1.0, 1.0)] * 2) != digest([(2.0, 2.0)] * 2)
    assert digest([(1.0, 1.0)] * 2) != digest([(1.0, 1.0)] * 4)
