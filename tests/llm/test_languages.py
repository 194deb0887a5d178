"""Languages: held-out accuracy, mixed texts, and the path against all paths."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from wakeline.llm.languages import best_path, fit_languages, label_languages


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    return fit_languages(docs.filter("doc_id % 2 = 0"))


def test_held_out_accuracy(spark, model):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").filter("doc_id % 2 = 1").select("doc_id", "text", F.col("lang").alias("true"))
    right = label_languages(docs, model).join(docs, "doc_id").select(F.avg((F.col("lang") == F.col("true")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_and_odd_texts(spark, documents, model):
    texts = {r.lang: r.text for r in spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").filter("doc_id % 2 = 1 AND n_chars > 1500").collect()}
    en, de = (texts[x].split()[:100] for x in ("en", "de"))
    rows = [(0, " ".join(en + de + en)), (1, None), (2, ""), (3, "12 34 -- !"), (4, "µ"), (5, " ".join(de * 900))]
    got = {r.doc_id: r for r in label_languages(documents(rows), model).collect()}
    assert [s.lang for s in got[0].spans] == ["en", "de", "en"] and got[0].lang == "en" and 0.5 < got[0].score < 0.8
    assert all(abs(s.words - 100) < 4 for s in got[0].spans)
    assert [got[k].lang for k in (1, 2, 3)] == ["und"] * 3 and got[4].lang != "und" and got[5].lang == "de"
    empty = fit_languages(documents([]))
    assert [r.lang for r in label_languages(documents([(1, "a b")]), empty).collect()] == ["und"]
    assert label_languages(documents([]), model).count() == 0


def test_best_path_beats_all_others():
    rng = np.random.default_rng(1)
    firsts = np.array([0, 5, 5, 6, 12])
    scores = rng.normal(size=(12, 3)).astype(np.float32)
    got = best_path(scores, firsts, 1.0)

    def value(path, part):
        return sum(part[k, x] for k, x in enumerate(path)) - sum(a != b for a, b in itertools.pairwise(path))

    for a, b in itertools.pairwise(firsts):
        part = scores[a:b]
        best = max(value(p, part) for p in itertools.product(range(3), repeat=b - a)) if b > a else 0
        assert abs(value(got[a:b], part) - best) < 1e-4


def test_texts_without_letters(documents, model):
    signs = ["×", "÷ ×", "。 、", "١٢٣", "३४", "—…", "12 %", "👍", "€ 5", "\u0301", "", None]
    assert [(r.lang, r.score) for r in label_languages(documents(list(enumerate(signs))), model).collect()] == [("und", 0.0)] * len(signs)
    assert label_languages(documents([(1, "× a")]), model).first().lang != "und"


def test_long_texts_are_labelled_part_by_part(spark, documents, model, monkeypatch):
    text = " ".join(r.text for r in spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").filter("lang = 'de'").limit(20).collect())
    whole = label_languages(documents([(1, text), (2, "x" * 5000)]), model).orderBy("doc_id").collect()
    monkeypatch.setattr("wakeline.llm.languages.BLOCK", 300)
    parts = label_languages(documents([(1, text), (2, "x" * 5000)]), model).orderBy("doc_id").collect()
    assert [r.lang for r in parts] == [r.lang for r in whole] and whole[0].lang == "de"
    assert sum(s["words"] for s in parts[0].spans) == len(text.split())
