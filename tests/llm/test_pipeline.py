"""The pipeline end to end: what goes, what stays, and that its columns last."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir


def test_pipeline(spark):
    root = data_dir("sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    toxic = {r.doc_id for r in spark.read.parquet(f"{root}/labels.parquet").filter("toxic = 1").collect()}
    items = [r.text for r in spark.read.parquet(f"{root}/benchmark.parquet").collect()]
    ids = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, root)
        if name != "source mix":
            assert after.schema.names == docs.schema.names
        rows = after.collect()
        left = {r.doc_id for r in rows}
        assert len(rows) == len(left) and left <= ids
        if name == "toxicity":
            assert len(toxic & left) < 0.3 * len(toxic) and len(left) > 0.8 * len(ids)
        if name == "benchmark passages":
            assert not any(item in r.text for r in rows for item in items)
        if name == "private data":
            assert left == ids
        if name == "source mix":
            assert {r.copies for r in rows} <= {1, 2}
        docs, ids = spark.createDataFrame(rows, after.schema), left


def test_odd_rows(spark, documents):
    rows = [(None, "a b c d e f g"), (1, None), (2, ""), (3, "a b c d e f g"), (3, "a b c d e f g"), (4, "A b c d e f g"), (5, "mail me@example.com now")]
    root = data_dir("sf0.01")
    for table, ids in ((rows, [1, 2, 3, 5, None]), ([], [])):
        docs = documents(table)
        for _, stage in corpus_pipeline.STAGES[:4]:
            docs = stage(spark, docs, root)
        assert sorted((r.doc_id for r in docs.collect()), key=str) == ids
        assert "me@" not in str(docs.collect())
        assert corpus_pipeline.mix(spark, docs, root).count() <= len(ids)
