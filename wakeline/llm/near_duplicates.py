"""Near-duplicate documents by one-permutation hashing.

A document is its set of word shingles. One hash function deals the shingles
to a fixed number of bins; the smallest hash of each bin is the signature, and
an empty bin borrows from a filled one that its own random order names first
(optimal densification). Runs of bins form bands, and documents that agree on a
band share a bucket.

A bucket yields a star, not all its pairs: each member is compared with one
centre. Documents with equal sets are one member from the start. The first
centre is the member that shares most buckets with others, which is the one
nearest to all of them. Later passes take other centres in buckets whose
members are not all connected yet, and end when a pass adds hardly any link.
By then nearly all members of a bucket are one group. The few outside it are
compared with every member of another group, so no link depends on which
members were centres. A parity sketch rules out most of these pairs inside the
join, and never a link. Every link is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.llm.components import connected_components
from wakeline.llm.words import hashed_texts, mixed
from wakeline.operators.sizing import bounded_broadcast, materialize

#: Words in a shingle, and the least similarity (Jaccard, in hundredths) of a link.
SHINGLE_WORDS = 5
SIMILARITY = 80

#: Two documents at the least similarity share one of 25 bands of 5 bins with a
#: probability over 0.9999.
BANDS, BAND_BINS = 25, 5

#: Bits of a parity sketch, and the pairs that one task's share of a bucket compares by it.
SKETCH_BITS, SHARE_PAIRS = 1024, 4_000_000


@lru_cache
def _lenders(bins: int) -> np.ndarray:
    """For each bin, the rank of every other bin as a lender."""
    return np.random.Generator(np.random.PCG64(5)).random((bins, bins)).argsort(axis=1).argsort(axis=1).astype(np.int16)


def signature(shingles: np.ndarray, bins: int) -> np.ndarray:
    """The smallest of the sorted, distinct hashes in each of ``bins`` equal
    ranges; an empty range takes that of another."""
    edges = np.arange(bins + 1, dtype=np.uint64) * np.uint64((1 << 64) // bins)
    first = np.searchsorted(shingles, edges)
    first[-1] = len(shingles)
    filled = np.flatnonzero(first[:-1] < first[1:])
    lender = np.arange(bins)
    if len(filled) < bins:
        lender = filled[_lenders(bins)[:, filled].argmin(axis=1)]
        lender[filled] = filled
    return shingles[first[lender]]


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text. A text of fewer words is one shingle."""
    for words, windows in hashed_texts(texts, (size,), lower=True):
        if 0 < len(words) < size:
            windows = mixed(np.array([np.bitwise_xor.reduce(mixed(words + np.arange(len(words), dtype=np.uint64)))]))
        yield np.unique(windows)


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """``SKETCH_BITS`` bits in 64-bit words, each telling whether an odd number of shingles falls on it.

    A shingle in only one of two sets flips one bit, so two sketches never
    differ in more bits than the sets differ in shingles.
    """
    hits = np.bincount((shingles & np.uint64(SKETCH_BITS - 1)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((hits & 1).astype(np.uint8)).view(np.int64)


def _lists(filled: np.ndarray, rows: list[np.ndarray]) -> pa.Array:
    """A list column of ``rows``, all of one length, at the ``filled`` places; empty lists elsewhere."""
    ends = np.cumsum(filled) * (len(rows[0]) if rows else 0)
    values = np.concatenate(rows).view(np.int64) if rows else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(values))


def signatures(docs: DataFrame, id_column: str, text_column: str, shingle_words: int,
               bands: int = BANDS, band_bins: int = BAND_BINS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_a`` and ``set_b`` (equal for equal sets), ``bands``, one hash for each, and ``sketch``."""

    def sign(batches):
        weights = np.random.Generator(np.random.PCG64(6)).integers(1, 1 << 63, (bands, band_bins), dtype=np.uint64) | np.uint64(1)
        for batch in batches:
            sizes, a, b, keys, sketches = [], [], [], [], []
            for shingles in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(shingles))
                a.append(shingles.sum(dtype=np.uint64))
                b.append(mixed(shingles ^ np.uint64(7)).sum(dtype=np.uint64))
                if len(shingles):
                    sketches.append(parity_sketch(shingles))
                    bins = signature(shingles, bands * band_bins).reshape(bands, band_bins)
                    keys.append(mixed((bins * weights).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)))
            filled = np.array(sizes) > 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(sizes, pa.int64()),
                pa.array(np.array(a, np.uint64).view(np.int64)), pa.array(np.array(b, np.uint64).view(np.int64)),
                _lists(filled, keys), _lists(filled, sketches)],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch array<long>")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: int) -> DataFrame:
    """The ``pairs`` (member, centre) whose full shingle sets are similar enough."""

    def confirm(batches):
        for batch in batches:
            keep = []
            for one, other in zip(shingle_sets(batch.column(2), shingle_words), shingle_sets(batch.column(3), shingle_words), strict=True):
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * both >= similarity * (len(one) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["member", "centre"]).filter(pa.array(keep, pa.bool_()))

    member = texts.select(F.col("doc_id").alias("member"), F.col("text").alias("one"))
    centre = texts.select(F.col("doc_id").alias("centre"), F.col("text").alias("other"))
    return (pairs.join(member, "member").join(centre, "centre").select("member", "centre", "one", "other")
            .mapInArrow(confirm, "member long, centre long"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least
    ``similarity`` hundredths, directly or through others.

    Words are runs of bytes other than ASCII white space, A to Z taken as a to
    z. Returns one row per input row: ``doc_id``, ``n_shingles`` (0 for null,
    empty or blank text), ``component_id`` (the smallest id of its group) and
    ``kept`` (whether that is its own). A document without words is a group of
    its own. A row with a null id is returned with a null ``component_id`` and
    kept. Rows that repeat an id are each grouped by their own text. Other
    columns are not read.
    """
    signed = materialize(signatures(docs, id_column, text_column, shingle_words), "signatures")
    named = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sets = materialize(named.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first_id")), "sets")
    firsts = named.join(sets.withColumnRenamed("first_id", "doc_id"), ["set_a", "set_b", "doc_id"]).select("doc_id", "n_shingles", "bands", "sketch")

    in_bands = firsts.select("doc_id", F.explode("bands").alias("bucket")).distinct()
    shared = in_bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    members = materialize(in_bands.join(shared, "bucket"), "buckets")
    reach = members.groupBy("doc_id").agg(F.sum("members").alias("reach"))
    members = materialize(members.select("bucket", "doc_id").join(reach, "doc_id"), "members")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    candidates = bounded_broadcast(members.select("doc_id").distinct(), "candidate-ids")
    texts = materialize(texts.join(candidates, "doc_id", "left_semi"), "candidates")

    links, groups, total = None, None, 0
    for turn in count():
        pairs = _stars(members, groups, turn)
        found = materialize(_confirmed(pairs, texts, shingle_words, similarity), "links")
        links = found if links is None else links.union(found)
        groups = connected_components(links, "member", "centre")
        added = found.count()
        total += added
        if 100 * added <= total:
            break

    pairs = _outside(members, groups, firsts.select("doc_id", "n_shingles", "sketch"), similarity)
    found = materialize(_confirmed(pairs, texts, shingle_words, similarity), "links")
    if not found.isEmpty():
        groups = connected_components(links.union(found), "member", "centre")

    groups = groups.withColumnRenamed("node", "first_id")
    of_set = sets.join(groups, "first_id", "left").select(
        "set_a", "set_b", F.coalesce("component", "first_id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (signed.drop("bands", "sketch").join(of_set, ["set_a", "set_b"], "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), own))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _stars(members: DataFrame, groups: DataFrame | None, turn: int) -> DataFrame:
    """Pairs of each bucket's centre with its members of other groups."""
    if groups is None:
        grouped, order = members.withColumn("component", F.col("doc_id")), F.col("reach").cast("double")
    else:
        grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
            "component", F.coalesce("component", "doc_id"))
        order = F.col("reach") * (1 + F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.lit(1024)) / 1024)
    best = F.max(F.struct(order.alias("order"), (-F.col("doc_id")).alias("id"), "component")).alias("best")
    centres = (grouped.groupBy("bucket").agg(best, F.min("component").alias("low"), F.max("component").alias("high"))
               .filter("low != high").select("bucket", (-F.col("best.id")).alias("centre"), F.col("best.component").alias("of_centre")))
    return (grouped.join(centres, "bucket").filter("component != of_centre")
            .select(F.col("doc_id").alias("member"), "centre").distinct())


def _outside(members: DataFrame, groups: DataFrame, sketches: DataFrame, similarity: int) -> DataFrame:
    """Pairs of different groups that share a bucket and may be similar enough.

    In each bucket the members outside its largest group are compared with all
    members, so the work grows with those left outside; many of them are dealt
    to several shares. Pairs are dropped here only when the sizes of the sets
    or the sketches prove them too different.
    """
    grouped = members.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    largest = (grouped.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("bucket").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"))
               .withColumn("outside", F.col("n") - F.col("top.n")).filter("outside > 0")
               .select("bucket", F.col("top.component").alias("largest"),
                       F.least("outside", F.ceil(F.col("outside") * F.col("n") / SHARE_PAIRS)).alias("shares")))
    unsettled = materialize(grouped.join(largest, "bucket").join(sketches, "doc_id"), "unsettled")

    tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    outside = unsettled.filter("component != largest").select(
        "bucket", F.pmod(F.xxhash64("doc_id"), "shares").alias("share"), F.col("doc_id").alias("member"),
        F.col("component").alias("of_member"), F.col("n_shingles").alias("size"), F.col("sketch").alias("of_one"))
    everyone = unsettled.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
    differing = sum((F.bit_count(F.col("of_one")[k].bitwiseXOR(F.col("sketch")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    alike = ((F.col("component") != F.col("of_member"))
             & ((F.col("component") == F.col("largest")) | (F.col("doc_id") < F.col("member")))
             & (100 * F.least("size", "n_shingles") >= similarity * F.greatest("size", "n_shingles"))
             & ((100 + similarity) * differing <= (100 - similarity) * (F.col("size") + F.col("n_shingles"))))
    # The tables are small and the comparisons many: a fixed number of partitions keeps them spread.
    return (outside.repartition(tasks, "bucket", "share").join(everyone.repartition(tasks, "bucket", "share"), ["bucket", "share"])
            .filter(alike).select("member", F.col("doc_id").alias("centre")).distinct())
