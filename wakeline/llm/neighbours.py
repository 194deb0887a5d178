"""Approximate nearest neighbours by cosine, over balanced posting lists.

A sample is halved again and again across its main direction, which gives lists
of equal size and their centres. A vector near a boundary is posted to every
list whose centre is almost as near as its nearest one. A search walks a graph
that links each centre to its neighbours, and reads the lists whose distance is
within a ratio of the nearest, up to a number that grows with the lists. All vectors are posted; only the centres come
from a sample.

Equal vectors are posted once, with their smallest ids, and searched for once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.sizing import materialize

#: Vectors in the sample, vectors for each list aimed at, and the most lists.
SAMPLE_VECTORS, LIST_VECTORS, MOST_LISTS = 20_000, 400, 2048

#: Squared distance to a centre, over that of the nearest centre, up to which a
#: vector is posted to a list and up to which a search reads it.
POST_RATIO, SEARCH_RATIO = 1.05, 1.5

#: Vectors that one task compares with others at once.
BLOCK_VECTORS = 1000

LINKS, BEAM = 12, 24


def lists_read(lists: int) -> int:
    """The most lists that a search reads.

    In many dimensions nearly all centres are about equally far, so the ratio
    alone would read most lists. On random vectors of 64 dimensions, nine of
    ten neighbours lie in the nearest 42 of 256 lists and 95 of 1024.
    """
    return max(BEAM, round(1.6 * lists ** (2 / 3)))


def balanced_centres(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of at least ``lists`` parts of equal size, or of all vectors if there are fewer."""
    parts = [np.unique(sample, axis=0)]
    while len(parts) < lists and max(map(len, parts)) > 1:
        halves = []
        for part in parts:
            if len(part) < 2:
                halves.append(part)
                continue
            centred = part - part.mean(axis=0)
            axis = centred[np.argmax((centred ** 2).sum(axis=1))]
            for _ in range(8):
                axis = centred.T @ (centred @ axis)
                axis /= max(np.linalg.norm(axis), 1e-30)
            order = np.argsort(centred @ axis, kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.array([part.mean(axis=0) for part in parts], np.float32)


class CentreGraph:
    """Each centre linked to its nearest ones, searched from a few entries."""

    def __init__(self, centres: np.ndarray):
        self.centres = centres
        squares = (centres ** 2).sum(axis=1)
        near = squares[None] - 2 * centres @ centres.T
        self.links = np.argsort(near, axis=1, kind="stable")[:, :LINKS + 1]
        self.entries = np.arange(0, len(centres), max(1, int(len(centres) ** 0.5)))

    def nearest(self, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector up to ``most`` near centres, nearest first, and their squared distances."""
        found = np.broadcast_to(self.entries, (len(vectors), len(self.entries)))
        found, distance = self._best(vectors, found, most)
        while True:
            wider = np.concatenate([found, self.links[found].reshape(len(vectors), -1)], axis=1)
            wider, near = self._best(vectors, wider, most)
            if wider.shape == found.shape and (wider == found).all():
                return found, distance
            found, distance = wider, near

    def _best(self, vectors: np.ndarray, candidates: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.sort(candidates, axis=1)
        distance = ((self.centres[candidates] - vectors[:, None]) ** 2).sum(axis=2)
        distance[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = np.inf
        order = np.argsort(distance, axis=1, kind="stable")[:, :most]
        return np.take_along_axis(candidates, order, 1), np.take_along_axis(distance, order, 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _in_lists(vectors: DataFrame, name: str, graph: CentreGraph, ratio: float, most: int) -> DataFrame:
    """``vectors`` (one, two, vector, ids) once for each of up to ``most`` lists within ``ratio``, with its number."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema) + ", lists array<int>"

    # The walk holds the links of all centres found so far for each vector.
    step = max(1, 500 * BEAM // most)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), step):
                batch = whole.slice(at, step)
                lists, distance = graph.nearest(_unit(_matrix(batch.column("vector"))).astype(np.float32), most)
                near = (distance <= ratio * distance[:, :1] + 1e-6) & np.isfinite(distance)
                ends = np.concatenate([[0], near.sum(axis=1).cumsum()]).astype(np.int32)
                near = pa.ListArray.from_arrays(pa.array(ends), pa.array(lists[near].astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, near], [*batch.schema.names, "lists"])

    # The lists are counted before they are read, and the walk is the costly part.
    return materialize(vectors.mapInArrow(post, schema), name).withColumn("list", F.explode("lists")).drop("lists")


def _blocks(posted: DataFrame, name: str) -> DataFrame:
    """The members of each list in rows of about ``BLOCK_VECTORS``."""
    # There are fewer than twice MOST_LISTS lists.
    sizes = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("parts")))
    return posted.join(sizes, "list").groupBy("list", F.pmod("one", "parts").alias("part")).agg(
        F.collect_list(F.struct("one", "two", "vector", "ids")).alias(name)).drop("part")


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                       post_ratio: float = POST_RATIO, search_ratio: float = SEARCH_RATIO) -> DataFrame:
    """The ``count`` nearest other vectors of every vector for which ``is_query`` holds.

    Nearness is the cosine, in double precision on the original vectors; ties
    go to the smaller id. Returns ``query_id``, ``rank`` (from 1), the
    neighbour's id as ``vec_id``, and ``score``. Vectors that are null or zero,
    hold a null or a number that is not finite, or differ in length from most
    others take no part, nor do rows with a null id. A repeated id counts once.
    Other columns are not read.
    """
    vector = F.col("vector")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                          is_query.alias("is_query")).filter(F.col("id").isNotNull() & vector.isNotNull() & usable)
    rows = materialize(rows.select("*", F.xxhash64("vector").alias("one"), F.xxhash64(F.lit(1), F.reverse("vector")).alias("two")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    if lengths is None:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows = rows.filter(F.size("vector") == lengths["length"])

    sample = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < (1 << 20) * SAMPLE_VECTORS / lengths["count"])
    sample = _unit(_matrix(sample.select("vector").toArrow().column(0).combine_chunks()))
    graph = CentreGraph(balanced_centres(sample, min(MOST_LISTS, -(-lengths["count"] // LIST_VECTORS))))

    # One more than asked for, as a query finds itself. Spark drops the rest before it shuffles.
    wanted = count + 1
    copy = F.row_number().over(Window.partitionBy("one", "two").orderBy("id"))
    different = rows.select("one", "two", "id", "vector").withColumn("copy", copy).filter(F.col("copy") <= wanted).groupBy("one", "two").agg(
        F.first("vector").alias("vector"), F.sort_array(F.collect_set("id")).alias("ids"))
    asked = rows.filter("is_query").select("one", "two", "vector").dropDuplicates(["one", "two"]).withColumn("ids", F.array().cast("array<bigint>"))
    members = _in_lists(different, "postings", graph, post_ratio, BEAM)
    searches = _in_lists(asked, "searches", graph, search_ratio, lists_read(len(graph.centres)))
    pairs = _blocks(members, "members").join(_blocks(searches, "queries"), "list")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, queries in zip(batch.column("members"), batch.column("queries"), strict=True):
                members, queries = members.values, queries.values
                # Ties go to the smaller id. Rounding keeps the last digits of a product from breaking them.
                members = members.take(pc.sort_indices(pc.list_element(members.field("ids"), 0)))
                near, asked = _unit(_matrix(members.field("vector"))), _unit(_matrix(queries.field("vector")))
                best = np.argsort(-np.round(asked @ near.T, 12), axis=1, kind="stable")[:, :wanted]
                scores = (asked[:, None] * near[best]).sum(axis=2)
                row = np.repeat(np.arange(len(queries)), best.shape[1])
                yield pa.RecordBatch.from_arrays([
                    queries.field("one").take(pa.array(row)), queries.field("two").take(pa.array(row)),
                    members.field("ids").take(pa.array(best.ravel())), pa.array(scores.ravel())], ["one", "two", "ids", "score"])

    found = (pairs.select("members", "queries").mapInArrow(compare, "one long, two long, ids array<long>, score double")
             .select("one", "two", "score", F.explode("ids").alias("vec_id")).groupBy("one", "two", "vec_id").agg(F.max("score").alias("score")))
    nearest = Window.partitionBy("one", "two").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= wanted).drop("place")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (rows.filter("is_query").select(F.col("id").alias("query_id"), "one", "two").distinct().join(found, ["one", "two"])
            .filter("query_id != vec_id").withColumn("rank", rank).filter(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
