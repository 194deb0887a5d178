"""Repeated strings against a plain search for every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from wakeline.llm.repeated_strings import remove_repeated_strings


def expected(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + length] for _, t in texts for k in range(len(t) - length + 1))
    out = []
    for i, t in texts:
        gone = bytearray(len(t) + 1)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.append((i, len(t), sum(gone), spans, bytes(c for k, c in enumerate(t) if not gone[k])))
    return sorted(out, key=str)


@pytest.mark.parametrize("length", [40, 7])
def test_equals_a_plain_search(documents, prose, length):
    rng = random.Random(length)
    shared = [prose(f"s{k}", n) for k, n in enumerate([2, 7, 9, 30, 60])]
    rows = [(0, None), (1, ""), (2, "é" * 90), (3, "ab" * 50), (4, "x" * length), (5, "x" * (length - 1)), (None, shared[3]), (7, shared[4]), (7, shared[4])]
    for k in range(120):
        parts = [prose(k, rng.randrange(30))]
        for _ in range(rng.randrange(4)):
            copy = list(rng.choice(shared))
            if rng.random() < 0.5:
                copy[rng.randrange(len(copy))] = "ñ"
            parts += ["".join(copy), prose(rng.random(), rng.randrange(5))]
        rows.append((10 + k, "\n".join(parts)))
    docs = documents(rows).repartition(5)
    got = sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.left)) for r in remove_repeated_strings(docs, length=length).collect()), key=str)
    assert got == expected(rows, length)


def test_empty_table(documents):
    assert remove_repeated_strings(documents([])).count() == 0
