"""Simplified lines, changes between trail versions, mended links, joined grid cells and replayed positions."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter

from conftest import data_dir

from wakeline.operators.grounds import joined_cells
from wakeline.operators.identity import repair_links
from wakeline.operators.layers import SHOWN, trail_changes
from wakeline.operators.replay import replay_frames
from wakeline.operators.simplify import simplified_paths
from wakeline.plans import fleet, trail

DAY = dt.datetime(2024, 10, 1)


def km_from_segment(p, a, b):
    """Flat distance of ``p`` from the segment between ``a`` and ``b``."""
    width = math.cos(math.radians(p[1]))
    ax, ay, bx, by = ((a[0] - p[0]) * width, a[1] - p[1], (b[0] - p[0]) * width, b[1] - p[1])
    dx, dy = bx - ax, by - ay
    t = 0 if dx == dy == 0 else min(1, max(0, -(ax * dx + ay * dy) / (dx * dx + dy * dy)))
    return 111.195 * math.hypot(ax + t * dx, ay + t * dy)


def test_simplified_lines_stay_true_with_nothing_superfluous(spark):
    rng = random.Random(11)
    lines = [[(0.0, 60.0)], [(0.0, 60.0)] * 5, [(0.0, 60.0), (1.0, 61.0)], [(k / 50, 65.0) for k in range(40)]]
    for size in (30, 300, 900):
        lon, lat, line = -20.0, 64.0, []
        for _ in range(size):
            lon, lat = lon + rng.gauss(0.004, 0.01), lat + rng.gauss(0, 0.005)
            line.append((lon, lat))
        lines.append(line)
    paths = spark.createDataFrame([(1, k, len(line), line) for k, line in enumerate(lines)],
                                  "vid long, trip long, n_points int, path array<struct<lon: double, lat: double>>")
    found = {r.trip: r for r in simplified_paths(paths, 1.0).collect()}
    for k, line in enumerate(lines):
        path = [tuple(p) for p in found[k].path]
        assert found[k].n_kept == len(path) <= found[k].n_points == len(line) and path[0] == line[0] and path[-1] == line[-1]
        places, at = [0], 0
        for p in path[1:]:
            at = line.index(p, at + 1) if p in line[at + 1:] else at
            places.append(at)
        places[-1] = len(line) - 1
        for a, b in itertools.pairwise(places):
            assert all(km_from_segment(line[x], line[a], line[b]) <= 1.001 for x in range(a + 1, b))
        for a, _, b in zip(places, places[1:], places[2:]):
            assert any(km_from_segment(line[x], line[a], line[b]) > 0.999 for x in range(a + 1, b))
    assert [found[k].n_kept for k in range(4)] == [1, 2, 2, 2] and found[6].n_kept < 300


def test_changes_lead_from_one_version_to_the_other(spark):
    folder = data_dir("sf0.001")
    newer = trail.build_trail(spark, folder)
    older = newer.filter("mid % 3 != 0").unionByName(newer.filter("trip = 1")).withColumn("days", newer.days + 1)

    def counts(df):
        return Counter(tuple(r[c] for c in SHOWN) for r in df.withColumn("is_last", df.time == df.max_time).collect())

    changes = {tuple(r[c] for c in SHOWN): r.n_change for r in trail_changes(older, newer).collect()}
    before, after = counts(older), counts(newer)
    assert changes and all(changes.values())
    assert {k: n for k, n in ((k, before[k] + changes.get(k, 0)) for k in before | changes) if n} == after
    assert trail_changes(newer, newer).isEmpty()
    found = trail.snapshot_changes(spark, folder)
    assert found.columns == [*SHOWN, "n_change"] and found.filter("n_change < 0").count() and found.filter("n_change > 0").count()


def test_mended_links_hold_at_every_moment(spark):
    rng = random.Random(12)

    def at(k):
        return DAY + dt.timedelta(microseconds=k)

    rows = [(mid, rng.randrange(5), *sorted((rng.randrange(40), rng.randrange(40)))) for mid in range(1, 30) for _ in range(rng.randrange(1, 7))]
    links = [(m, v, at(a), at(b)) for m, v, a, b in rows]
    odd = [(None, 1, at(0), at(9)), (0, 1, at(0), at(9)), (-1, 1, at(0), at(9)), (99, 1, at(9), at(3)), (99, 1, at(3), None)]
    mended = repair_links(spark.createDataFrame(links + links[:9] + odd, "mid long, vid long, d1 timestamp, d2 timestamp")).collect()
    held = {}
    for r in mended:
        for k in range((r.d1 - DAY) // dt.timedelta(microseconds=1), (r.d2 - DAY) // dt.timedelta(microseconds=1) + 1):
            assert held.setdefault((r.mid, k), r.vid) == r.vid
    assert held == {(mid, k): min((-a, v) for m, v, a, b in rows if m == mid and a <= k <= b)[1]
                    for mid in range(1, 30) for k in range(40) if any(m == mid and a <= k <= b for m, _, a, b in rows)}
    ends = {(r.mid, r.d2): r.vid for r in mended}  # no stretch goes on in the next one
    assert not any(ends.get((r.mid, r.d1 - dt.timedelta(microseconds=1))) == r.vid for r in mended)


def test_unusable_links_are_set_aside(spark, scratch):
    links = spark.read.parquet(f"{data_dir('odd')}/assignments.parquet")
    fleet.repair_assignments(spark, data_dir("odd"), unusable=f"{scratch}/unusable")
    aside = spark.read.parquet(f"{scratch}/unusable")
    assert aside.filter("reason IS NULL").isEmpty() and aside.count() == links.count() - links.filter("mid > 0 AND d1 <= d2").count() > 0


def test_touching_cells_join_along_any_chain(spark):
    rng = random.Random(13)
    snake = [(x, 0 if y % 2 else 1) for y in range(1) for x in range(60)] + [(2 * k, 10 + abs(k % 8 - 4)) for k in range(10)]
    cells = {*snake, *((100 + rng.randrange(30), rng.randrange(30)) for _ in range(330))}
    first = {}
    for start in sorted(cells):  # a plain flood fill
        open_ = [start] if start not in first else []
        while open_:
            x, y = open_.pop()
            if first.setdefault((x, y), start) == start:
                open_ += [c for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (c := (x + dx, y + dy)) in cells and c not in first]
    found = {(r.x, r.y): tuple(r.first) for r in joined_cells(spark.createDataFrame(sorted(cells), "x long, y long")).collect()}
    assert found == first


def test_positions_between_fixes(spark):
    def at(hours):
        return DAY + dt.timedelta(hours=hours)

    rows = [(7, 1, at(0.5), 0.0, 60.0), (7, 1, at(2.5), 4.0, 62.0), (7, 1, at(3), 5.0, 62.0), (7, 1, at(3), 6.0, 62.0), (7, 1, at(10), 9.0, 62.0),
            (7, 2, at(1), 1.0, 60.0), (None, 3, at(1), 1.0, 60.0)]
    fixes = spark.createDataFrame([(v, m, None, t, t, lon, lat) for v, m, t, lon, lat in rows * 2],
                                  "vid long, mid long, vessel string, time timestamp, rectime timestamp, lon double, lat double")
    found = sorted((r.mid, r.frame_time, r.lon, r.lat) for r in replay_frames(fixes).collect())
    assert found == [(1, at(1), 1.0, 60.5), (1, at(2), 3.0, 61.5), (1, at(3), 6.0, 62.0), (1, at(10), 9.0, 62.0), (2, at(1), 1.0, 60.0)]
