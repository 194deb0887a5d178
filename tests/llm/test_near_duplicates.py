"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from wakeline.llm.components import connected_components
from wakeline.llm.near_duplicates import near_duplicates, parity_sketch


def expected(rows, size):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = ({tuple(words[k:k + size]) for k in range(len(words) - size + 1)} if len(words) >= size
                   else {tuple(words)} if words else set())
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in ids}


def test_groups_equal_those_of_all_pairs(documents, prose):
    rng = random.Random(3)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "one two"), (4, "ONE\ttwo"), (5, "two one"), (6, "Één twee"), (7, "één twee")]
    rows += [(10 + k, prose(k, rng.choice([3, 5, 40, 300]))) for k in range(60)]
    for k in range(200):
        words = prose(k % 7, 120).split()
        for _ in range(rng.randrange(8)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
        rows.append((100 + k, " ".join(words)))
    rows.append((400, prose(99, 30000)))
    rows.append((401, prose(99, 30000).upper()))
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), shingle_words=4).collect()}
    assert got == expected(rows, 4)


def test_similar_pairs_among_many_looser_copies_are_linked(documents, prose):
    """Copies of one text that are too far apart to link share buckets with a few pairs that are just close enough."""
    rng = random.Random(8)
    base, rows = prose(1, 200).split(), []

    def copy(k, places, shared=None):
        words = list(base)
        for at in places:
            words[at] = f"own{k}x{at}"
        if shared:
            words[shared] = f"shared{shared}"
        rows.append((k, " ".join(words)))

    for k in range(200):
        copy(k, rng.sample(range(10, 195, 5), 4))
    for k in range(400, 412, 2):
        places = rng.sample(range(10, 195, 5), 6)
        copy(k, places[:3], places[5])
        copy(k + 1, places[3:5], places[5])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(documents(rows), shingle_words=4).collect()}
    want = expected(rows, 4)
    assert got == want
    assert len({group for _, group, _ in want.values()}) > 100


def test_parity_sketches_differ_in_no_more_bits_than_the_sets():
    rng = np.random.default_rng(4)
    for size in (1, 40, 3000):
        one = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[size // 3:], rng.integers(0, 1 << 63, size // 5, dtype=np.uint64)]))
        apart = len(np.setxor1d(one, other))
        bits = np.unpackbits((parity_sketch(one) ^ parity_sketch(other)).view(np.uint8)).sum()
        assert bits <= apart
        assert (bits > 0) == (apart > 0)


def test_odd_tables(documents, spark):
    assert near_duplicates(documents([])).count() == 0
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f")]
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_duplicates(documents(rows)).collect()), key=str)
    assert got == [(1, 1, True), (1, 1, True), (2, 1, False), (None, None, True)]


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(20, 60)] + [(5, 5), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, 7: 7, **{k: 7 for k in range(20, 60)}}
