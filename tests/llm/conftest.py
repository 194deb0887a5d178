"""Texts and tables shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Build a documents table from (doc_id, text) pairs, with the usual columns."""

    def build(rows, source="web", lang="en"):
        return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in rows], DOCUMENTS)

    return build


@pytest.fixture()
def prose():
    """Made-up prose of a given number of words, from a seed."""

    def build(seed, words, vocabulary=4000):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))

    return build
