"""Repeated passages against a plain search for every window."""

from __future__ import annotations

import random

import pytest

from wakeline.llm.repeated_passages import difference_cover, remove_repeated_passages


def expected(rows, size):
    first = {}
    for i, text in sorted(rows):
        words = (text or "").encode().split()
        for k in range(len(words) - size + 1):
            first.setdefault(tuple(words[k:k + size]), i)
    out = {}
    for i, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for k in range(len(words) - size + 1):
            if first[tuple(words[k:k + size])] < i:
                gone.update(range(k, k + size))
        out[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    return out


@pytest.mark.parametrize("size", [13, 4])
def test_equals_a_plain_search(documents, prose, size):
    rng = random.Random(size)
    shared = [prose(f"s{k}", n) for k, n in enumerate([12, 13, 14, 20, 60])]
    rows = [(0, None), (1, ""), (2, "same " * 40), (3, "same " * 30 + "\x0b é")]
    for k in range(150):
        parts = [prose(k, rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            parts += [rng.choice(shared), prose(rng.random(), rng.randrange(9))]
        rows.append((10 + k, "\n".join(parts)))
    rows.append((500, prose(500, 40000) + " " + shared[3]))
    rng.shuffle(rows)
    docs = documents(rows).repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeated_passages(docs, words=size).collect()}
    assert got == expected(rows, size)


def test_odd_tables(documents, prose):
    assert remove_repeated_passages(documents([])).count() == 0
    text = prose(1, 30)
    rows = [(None, text), (4, text), (4, text), (5, text)]
    got = sorted(((r.doc_id, r.n_removed) for r in remove_repeated_passages(documents(rows)).collect()), key=str)
    assert got == [(4, 0), (4, 0), (5, 30), (None, 0)]


def test_difference_cover():
    assert difference_cover(7) == (0, 1, 3)
    assert difference_cover(1) == (0,)
