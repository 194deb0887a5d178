"""Ranked documents compared with a plain version that scores every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from wakeline.llm.ranked_search import rank_documents

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_ranks(docs, queries, count):
    counts = [(i, Counter(terms_of(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, c in counts:
            m = 25 + 75 * c.total() * n_docs // max(1, length)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in terms_of(text) if c[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, k + 1, doc, -s) for k, (s, doc) in enumerate(sorted(scores)[:count])]
    return sorted(out)


def ranks(found):
    return sorted(tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect())


def test_equals_plain_version(spark, documents, monkeypatch):
    rng = random.Random(8)
    words = [f"{rng.choice(['ab', 'Çe', 'x9', 'Ön'])}{k}" for k in range(400)]

    def text(size):
        return " ".join(words[min(399, int(rng.expovariate(0.02)))] for _ in range(size))

    docs = [(i, text(rng.randrange(1, 120))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)]  # copies, so that scores tie
    docs += [(2000, None), (2001, ""), (2002, "?! ..."), (2003, text(30_000)), (2004, "ab1-AB1_ab1")]
    queries = [(k, text(rng.randrange(1, 40))) for k in range(30)] + [(30, docs[5][1]), (31, None), (32, "..."), (33, "unheard-of"), (34, "AB1 ab1")]
    items = spark.createDataFrame(queries, "item_id long, text string")
    expected = plain_ranks(docs, queries, 10)
    assert len(expected) > 250
    table = documents(docs).repartition(3)
    assert ranks(rank_documents(table, items)) == expected
    # Few documents at a time and several passes over them give the same.
    monkeypatch.setattr("wakeline.llm.ranked_search.PASS_TERMS", 200)
    monkeypatch.setattr("wakeline.llm.ranked_search.BLOCK_VALUES", 64)
    assert ranks(rank_documents(table, items)) == expected
    assert ranks(rank_documents(table.limit(0), items)) == [] == ranks(rank_documents(table, items.limit(0)))
