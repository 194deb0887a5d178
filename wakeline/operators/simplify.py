"""Lighter track lines: vertices that make no visible difference are dropped."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Kilometres in a degree of latitude.
DEGREE_KM = 111.195


def farthest(lon: np.ndarray, lat: np.ndarray, a: int, b: int) -> tuple[float, int]:
    """The greatest distance (km) of a vertex between ``a`` and ``b`` from the segment joining them, and which it is.
    Distances are flat, with degrees of longitude shortened at the vertex's latitude."""
    if b - a < 2:
        return 0.0, a
    x, y = lon[a + 1:b], lat[a + 1:b]
    width = np.cos(np.radians(y))
    ax, ay = (lon[a] - x) * width, lat[a] - y
    dx, dy = (lon[b] - lon[a]) * width, np.full(len(y), lat[b] - lat[a])
    along = np.clip(-(ax * dx + ay * dy) / np.maximum(dx * dx + dy * dy, 1e-300), 0, 1)
    away = np.hypot(ax + along * dx, ay + along * dy)
    worst = int(away.argmax())
    return float(away[worst]) * DEGREE_KM, a + 1 + worst


def kept_vertices(lon: np.ndarray, lat: np.ndarray, max_km: float) -> list[int]:
    """Vertices of a line that suffice to stay within ``max_km`` of all others, none of them superfluous."""
    kept, open_ = {0, len(lon) - 1}, [(0, len(lon) - 1)]
    while open_:
        a, b = open_.pop()
        away, worst = farthest(lon, lat, a, b)
        if away > max_km:
            kept.add(worst)
            open_ += [(a, worst), (worst, b)]
    # Later choices may have made an earlier one superfluous. Without it, the one before it may be too.
    line, k = sorted(kept), 1
    while k < len(line) - 1:
        if farthest(lon, lat, line[k - 1], line[k + 1])[0] <= max_km:
            del line[k]
            k = max(1, k - 1)
        else:
            k += 1
    return line


def simplified_paths(paths: DataFrame, max_km: float = 1.0) -> DataFrame:
    """``paths`` (``vid``, ``trip``, ``n_points``, ``path``) with only the vertices needed to keep every dropped one
    within ``max_km`` of the line. The first and last vertex stay. ``n_kept`` is the number left."""

    def simplify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch.column("path")
            lon, lat = (lines.values.field(k).to_numpy() for k in ("lon", "lat"))
            bounds = lines.offsets.to_numpy()
            kept = [np.array(kept_vertices(lon[a:b], lat[a:b], max_km), np.int64) + a for a, b in zip(bounds, bounds[1:], strict=False)]
            sizes = np.array([len(k) for k in kept], np.int32)
            path = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], sizes.cumsum()]).astype(np.int32)), lines.values.take(pa.array(np.concatenate(kept))))
            yield pa.RecordBatch.from_arrays([batch.column("vid"), batch.column("trip"), batch.column("n_points"), pa.array(sizes), path],
                                             ["vid", "trip", "n_points", "n_kept", "path"])

    return paths.select("vid", "trip", "n_points", "path").mapInArrow(
        simplify, "vid long, trip long, n_points int, n_kept int, path array<struct<lon: double, lat: double>>")
