"""Ranked search: the documents that best match each of a set of query texts.

A document scores by the terms it shares with a query; rare terms count more, and
repeats count less in long documents. All arithmetic after the logarithm is in whole
numbers, so scores are the same on every run.

Every document is first reduced to the query terms it holds. The search then takes a
few thousand documents at a time. The documents that hold a term are clustered by
likeness into blocks, and each block keeps the greatest value of every term in it. A
query bounds the score of a whole block by these values, and reads the block only if
the bound reaches the lowest score it has kept so far, so nothing is lost. Each
task carries its best documents along and passes on only those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.llm.words import hashed_texts
from wakeline.operators.sizing import materialize

#: Characters that end a term: all of ASCII but letters and digits.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())

#: Query terms searched for in one pass over the documents. More queries take more passes.
PASS_TERMS = 16_000

#: Values held at once, for documents searched together and all terms of a pass.
BLOCK_VALUES = 1 << 24

#: Documents of a block, on average.
BLOCK_DOCUMENTS = 32

#: Numbers that stand for a document when its likeness to others is judged.
SKETCH = 16


def _distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.unique(terms.view(np.int64), return_counts=True) for (terms,) in hashed_texts(batch.column(1), lower=True, separators=SEPARATORS)]
        yield pa.RecordBatch.from_arrays([batch.column(0), *[_lists([f[k] for f in found], pa.int64()) for k in (0, 1)]], ["id", "terms", "counts"])


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts) if parts else [], kind))


def _term_counts(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document's number of terms and its terms among ``known`` (sorted), as places there, with their counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, places, counts = [], [], []
            for (terms,) in hashed_texts(batch.column(1), lower=True, separators=SEPARATORS):
                at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                place, times = np.unique(at[known[at] == terms], return_counts=True)
                sizes.append(len(terms))
                places.append(place)
                counts.append(times)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), _lists(places, pa.int32()), _lists(counts, pa.int64())],
                                             ["doc_id", "size", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, size long, terms array<int>, counts array<long>")


@dataclass
class Query:
    """A query's terms, as places in the terms of the pass, and their weights, repeats included."""

    terms: np.ndarray
    weights: np.ndarray


class SearchedDocuments:
    """Some documents with the value of every term in each, and blocks of those that hold a term."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.greatest = values.max(axis=0)
        self.sketches = values @ np.random.Generator(np.random.PCG64(13)).standard_normal((values.shape[1], SKETCH)).astype(np.float32)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks_of(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The documents that hold ``term``, block after block, where each block begins, and its greatest values."""
        if term not in self.blocks:
            holders = np.flatnonzero(self.values[:, term])
            centres = self.sketches[holders[::BLOCK_DOCUMENTS]]
            nearest = (self.sketches[holders] @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
            order = np.argsort(nearest, kind="stable")
            begins = np.flatnonzero(np.diff(nearest[order], prepend=-1))
            self.blocks[term] = holders[order], begins, np.maximum.reduceat(self.values[holders[order]], begins, axis=0)
        return self.blocks[term]

    def best(self, query: Query, count: int, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``count`` best of these documents and those found before (``ids``, ``scores``, best first)."""
        most = self.greatest[query.terms] * query.weights
        order = np.argsort(-most, kind="stable")
        terms, weights, most = query.terms[order], query.weights[order], most[order]
        left = most[::-1].cumsum()[::-1]
        seen = np.zeros(len(self.ids), bool)
        for k, term in enumerate(terms):
            least = scores[count - 1] if len(scores) == count else 1
            if left[k] < least:
                break
            holders, begins, greatest = self.blocks_of(int(term))
            # Documents with an earlier term are settled, so only the terms from here on count.
            read = greatest[:, terms[k:]] @ weights[k:] >= least
            found = holders[np.repeat(read, np.diff(begins, append=len(holders)))]
            found = found[~seen[found]]
            if not len(found):
                continue
            seen[found] = True
            ids = np.concatenate([ids, self.ids[found]])
            scores = np.concatenate([scores, self.values[found[:, None], terms] @ weights])
            keep = np.lexsort((ids, -scores))[:count]
            ids, scores = ids[keep], scores[keep]
        return ids, scores


def _search(counted: DataFrame, queries: list[Query], terms: int, documents: int, all_terms: int, count: int) -> DataFrame:
    """The best documents of each task for each query, by its number."""
    together = max(64, BLOCK_VALUES // terms)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(np.empty(0, np.int64), np.empty(0))] * len(queries)
        for batch in batches:
            for at in range(0, len(batch), together):
                part = batch.slice(at, together)
                length = np.array([25 + 75 * n * documents // all_terms for n in part.column("size").to_pylist()], np.int64)
                places, times = part.column("terms"), part.column("counts").flatten().to_numpy()
                row = np.repeat(np.arange(len(part)), np.diff(places.offsets.to_numpy()))
                # Both are whole numbers small enough to be exact: values here, scores in double precision.
                values = np.zeros((len(part), terms), np.float32)
                values[row, places.flatten().to_numpy()] = 1_000_000_000 * times // (1000 * times + 8 * length[row])
                some = SearchedDocuments(part.column("doc_id").to_numpy(), values)
                found = [some.best(query, count, *best) for query, best in zip(queries, found, strict=True)]
        number = np.repeat(np.arange(len(queries)), [len(ids) for ids, _ in found])
        yield pa.RecordBatch.from_arrays([pa.array(number), *[pa.array(np.concatenate([f[k] for f in found]).astype(np.int64)) for k in (0, 1)]],
                                         ["number", "doc_id", "score"])

    return counted.mapInArrow(search, "number long, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, count: int = 10, id_column: str = "doc_id", text_column: str = "text",
                   query_id_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The ``count`` highest-scoring documents of each query, out of all: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Equal scores go to the smaller id. Only documents with a score above 0 appear, so a
    query without text, or with no term that any document holds, has no rows. Repeated
    rows are each ranked, and rows without an id are left out. Other columns are not read.

    With N documents that hold a term and L terms in all, a term that df documents hold
    weighs floor(1000 * ln((2N + 2) / (2df + 1))). It adds that weight times
    10^9 * tf div (1000 * tf + 8 * m) for each time the query names it, tf being how
    often the document does, and m = 25 + 75 * n * N div L for a document of n terms.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).filter("doc_id IS NOT NULL")
    asked = queries.select(F.col(query_id_column).cast("long").alias("id"), F.col(query_text_column).alias("text")).filter("id IS NOT NULL")
    asked = materialize(asked.mapInArrow(_distinct_terms, "id long, terms array<long>, counts array<long>").filter("size(terms) > 0"), "query-terms")
    passes = 1 + (asked.agg(F.sum(F.size("terms"))).first()[0] or 0) // PASS_TERMS
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    parts = [_rank_pass(docs, asked.filter(F.pmod(F.xxhash64("id", "terms"), F.lit(passes)) == k), count) for k in range(passes)]
    return reduce(DataFrame.unionByName, [p for p in parts if p is not None], empty)


def _rank_pass(docs: DataFrame, asked: DataFrame, count: int) -> DataFrame | None:
    rows = asked.toArrow().combine_chunks()
    if not len(rows):
        return None
    spark, terms = docs.sparkSession, [t.values.to_numpy().view(np.uint64) for t in rows["terms"]]
    known = np.unique(np.concatenate(terms))
    counted = materialize(_term_counts(docs, known), "term-counts")
    documents, all_terms = counted.filter("size > 0").agg(F.count(F.lit(1)), F.sum("size")).first()
    holders = np.zeros(len(known), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holders[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in holders], np.float64)
    places = [np.searchsorted(known, t) for t in terms]
    wanted = [Query(p, weights[p] * c.values.to_numpy()) for p, c in zip(places, rows["counts"], strict=True)]
    found = _search(counted.filter("size(terms) > 0"), wanted, len(known), documents, all_terms, count)
    best = Window.partitionBy("number").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame(list(enumerate(rows["id"].to_pylist())), "number long, item_id long")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)
            .join(F.broadcast(names), "number").select("item_id", "rank", "doc_id", "score"))
