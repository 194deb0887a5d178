"""Toxicity: held-out precision and recall, odd rows, and a chain that needs its links."""

from __future__ import annotations

import numpy as np
from conftest import data_dir

from wakeline.llm.toxicity import ClassifierChain, fit_toxicity, score_toxicity

CATEGORIES = {"low_quality": "quality = 0", "toxic": "toxic = 1"}


def test_held_out_documents(spark, documents):
    docs = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    chain = fit_toxicity(docs, labels.filter("doc_id % 3 != 0"), CATEGORIES)
    held_out = score_toxicity(docs, chain).withColumnRenamed("toxic", "found").join(labels.filter("doc_id % 3 = 0"), "doc_id").collect()
    caught = [r.toxic for r in held_out if r.found >= 0.5]
    assert sum(caught) >= 0.85 * sum(r.toxic for r in held_out)  # from some 300 toxic examples in four languages
    assert sum(caught) >= 0.95 * len(caught)
    odd = score_toxicity(documents([(1, None), (2, ""), (3, " ."), (None, "moron idiot scum loser trash " * 40000)]), chain)
    assert [r.toxic for r in odd.collect()][:3] == [0.0] * 3
    assert score_toxicity(documents([]), chain).count() == 0


def test_without_labels(spark, documents):
    chain = fit_toxicity(documents([(1, "a")]), spark.createDataFrame([(1, None, 1)], "doc_id long, quality int, toxic int"), CATEGORIES)
    assert score_toxicity(documents([(1, "a b")]), chain).first().toxic < 0.01


def test_later_models_use_earlier_ones():
    rng = np.random.default_rng(4)
    label = rng.integers(0, 2, 600)
    # Thousands of words mark the first category; the second one is its copy with a few labels missing.
    features = [np.unique(np.append(rng.integers(0, 900, 6), 1000 + 1000 * y + rng.integers(0, 40, 3))).astype(np.int32) for y in label]
    chain = ClassifierChain(("a", "b")).fit(features, np.column_stack([label, label]).astype(float))
    assert chain.models[1].numbers[0] > 0
    assert ((chain.probabilities(features)[:, 1] > 0.5) == label).mean() > 0.97
