"""Mixing: targets against a step-by-step sharing, taken words against targets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wakeline.llm.mixing import mix_sources, source_targets


def shared_out(sizes, weights=(3, 1, 2), share=1.5, most=2):
    """Share by weight; fix the sources that pass their limit; share again."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    left, fixed = share * sum(sizes.values()), {}
    while True:
        free = [s for s in order if s not in fixed]
        trial = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if trial[s] >= most * sizes[s]]
        if not over:
            return fixed | trial
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


def test_targets(spark):
    rng = random.Random(1)
    for _ in range(3):
        sizes = {s: rng.randrange(10 ** rng.randrange(1, 6)) for s in [None, "", "a", "Z", "é", "src10", "src9", "\U0001F600", "�"]}
        table = spark.createDataFrame(list(sizes.items()), "source string, size long")
        got = {r.source: r.target for r in source_targets(table).collect()}
        want = shared_out(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 * max(1, want[s]) for s in want)


def test_taken_words_come_near_their_target(spark, documents, prose):
    rng = random.Random(2)
    rows = [(k, prose(k, rng.choice([0, 1, 30, 200]))) for k in range(900)] + [(5000, None), (5001, "\x0b")]
    docs = documents(rows).withColumn("source", F.expr("element_at(array('a', 'b', 'a', 'c', null, 'a'), int(doc_id % 6) + 1)"))
    docs = docs.withColumn("size", F.lit("a column that is in the way"))
    got = mix_sources(docs).collect()
    words = {i: len((t or "").split()) for i, t in rows}
    assert {r.doc_id: r.size for r in got} == words
    for source in {r.target for r in got}:
        mine = [r for r in got if r.target == source]
        assert abs(sum(r.taken for r in mine) - source) <= 101
        assert all(r.taken in (0, r.size, 2 * r.size) for r in mine)
    again = mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_odd_tables(documents):
    assert mix_sources(documents([])).count() == 0
    assert [r.taken for r in mix_sources(documents([(1, None), (None, "")])).collect()] == [0, 0]
    assert [r.taken for r in mix_sources(documents([(1, "a b"), (1, "a b")], source=None)).collect()] == [4, 4]
