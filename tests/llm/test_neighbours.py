"""Nearest neighbours against a comparison with every vector."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from wakeline.llm.neighbours import LIST_VECTORS, nearest_neighbours

from conftest import data_dir


def exact(rows, queries, count=5):
    ids = np.array([i for i, _ in rows])
    unit = np.array([v for _, v in rows], np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    out = {}
    for q in queries:
        scores = np.round(unit @ unit[ids == q][0], 12)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != q][:count]
        out[q] = [(int(ids[k]), scores[k]) for k in order]
    return out


def test_recall(spark):
    table = spark.read.parquet(f"{data_dir('sf0.1')}/embeddings.parquet")
    rows = [(r.vec_id, r.embedding) for r in table.collect()]
    want = exact(rows, [i for i, _ in rows if i % 50 == 0])
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == want.keys() and all(len(x) == 5 for x in got.values())
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.93 * 5 * len(want), hits / 5 / len(want)
    assert all(any(abs(s - t) < 1e-9 for _, t in want[q]) for q in want for i, s in got[q][:1] if i == want[q][0][0])


def test_recall_over_many_lists(spark):
    vectors = np.random.default_rng(2).normal(size=(52_000, 64)).astype(np.float32)
    assert -(-len(vectors) // LIST_VECTORS) > 128  # halving then makes 256 lists
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 64).cast(pa.list_(pa.float32()))})
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    queries = np.arange(0, len(vectors), 100)
    scores = unit[queries] @ unit.T
    scores[np.arange(len(queries)), queries] = -1
    want = {(int(q), int(k)) for q, near in zip(queries, np.argpartition(-scores, 5, axis=1)[:, :5], strict=True) for k in near}
    got = {(r.query_id, r.vec_id) for r in nearest_neighbours(spark.createDataFrame(table), F.col("vec_id") % 100 == 0).collect()}
    assert len(got & want) >= 0.9 * len(want), len(got & want) / len(want)


def test_copies_ties_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    rows = [(k, [1.0, 2.0, 3.0]) for k in range(300)] + [(300 + k, [float(x) for x in rng.normal(size=3)]) for k in range(60)]
    odd = [(900, None), (901, []), (902, [0.0, 0.0, 0.0]), (903, [1.0, None, 1.0]), (904, [float("nan"), 1.0, 1.0]),
           (905, [float("inf"), 1.0, 1.0]), (906, [1.0, 2.0]), (None, [1.0, 2.0, 3.0]), (7, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("in the way"))
    got = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {q: [i for i, _ in near] for q, near in exact(rows, [i for i, _ in rows if i % 50 == 0]).items()}
    assert nearest_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert nearest_neighbours(table.filter("vec_id = 300"), F.lit(True)).count() == 0


def test_equal_cosines_go_to_the_smallest_ids(spark):
    orthogonal = [(k, [float(k == i) for i in range(60)]) for k in range(60)]
    multiples = [(k, [x * (1 + (7 * k) % 90) for x in (0.1, 0.7, 0.3)]) for k in range(90)]
    for rows in (orthogonal, multiples):
        table = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<double>")
        got = {}
        for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append(r.vec_id)
        assert got == {q: [i for i in range(6) if i != q][:5] for q in range(0, len(rows), 20)}
