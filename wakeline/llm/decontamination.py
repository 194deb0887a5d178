"""Benchmark passages in training documents, found with spaced seeds.

A seed is a mask over consecutive words. Its hash takes only the marked places,
so a word changed at another place does not hide a copy. The masks are chosen so
that a passage with as many changed words as are allowed keeps a seed wherever
the changes are. Equal hashes in a benchmark item and a document align the two;
the aligned words around the hit then decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.operators.sizing import bounded_broadcast

#: Marked places of the seeds, and the fewest words of a text or item that is searched.
MASKS = ("11111", "111011", "11010011")
LEAST_WORDS = 8

#: Words compared around a hit, and the least share of them that agree, in hundredths.
OVERLAP_WORDS, AGREEMENT = 13, 80


def _words(text: Column) -> Column:
    bare = F.btrim(F.lower(text), F.lit(" \t\n\v\f\r"))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def _seeds(table: DataFrame, masks: tuple[str, ...], *keep: str) -> DataFrame:
    """``keep``, ``at`` (a place in ``words``, from 0) and ``seed`` for each place and mask."""
    hashed = table.select(*keep, F.transform("words", lambda w: F.xxhash64(w)).alias("hashed"))

    def seed(at: Column) -> Column:
        return F.array(*[F.when(at + len(mask) <= F.size("hashed"), F.xxhash64(
            F.lit(n), *[F.get("hashed", at + k) for k, mark in enumerate(mask) if mark == "1"])) for n, mask in enumerate(masks)])

    places = F.size("hashed") - min(map(len, masks))
    seeds = F.when(F.size("hashed") >= LEAST_WORDS, F.flatten(F.transform(F.sequence(F.lit(0), F.greatest(places, F.lit(0))), seed)))
    # Only short columns may pass through here: each is copied for every seed.
    return hashed.select(*keep, F.posexplode(seeds).alias("place", "seed")).select(
        *keep, F.floor(F.col("place") / len(masks)).cast("int").alias("at"), "seed")


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text", masks: tuple[str, ...] = MASKS,
                            overlap_words: int = OVERLAP_WORDS, agreement: int = AGREEMENT) -> DataFrame:
    """The benchmark items of which each document holds a passage.

    A passage is found where ``overlap_words`` aligned words (all words of a
    shorter item) agree in ``agreement`` hundredths of their places. Words are
    runs of characters other than ASCII white space, in lower case. Returns
    ``doc_id`` and ``item_id`` with ``hits``, once for each such pair. Texts
    and items that are null or have fewer than ``LEAST_WORDS`` words match
    nothing, and neither do rows with a null id. Other columns are not read.
    """
    items = benchmark.select(F.col(item_column).cast("long").alias("item_id"), _words(F.col(item_text_column)).alias("item_words"))
    items = items.filter("item_id IS NOT NULL")
    seeds = _seeds(items.withColumnRenamed("item_words", "words"), masks, "item_id").withColumnRenamed("at", "item_at").distinct()
    seeds = bounded_broadcast(seeds, "benchmark-seeds", max_rows=1_000_000)

    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), _words(F.col(text_column)).alias("words")).filter("doc_id IS NOT NULL")
    # One row for each way in which a document and an item line up.
    lined_up = (_seeds(texts, masks, "doc_id").join(seeds, "seed")
                .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
                .agg(F.collect_set("item_at").alias("places")))

    def start(at: Column) -> Column:
        return F.greatest(F.least(at, F.size("item_words") - overlap_words), -F.col("shift"), F.lit(0)) + 1

    def passage_agrees(first: Column) -> Column:
        pairs = F.zip_with(F.slice("item_words", first, overlap_words), F.slice("words", first + F.col("shift"), overlap_words), lambda a, b: a == b)
        return 100 * F.size(F.filter(pairs, lambda same: same)) >= agreement * F.least(F.size("item_words"), F.lit(overlap_words))

    def agrees(at: Column) -> Column:
        # All passages that hold the hit.
        return F.exists(F.sequence(start(at + min(map(len, masks)) - overlap_words), start(at)), passage_agrees)

    return (lined_up.join(items, "item_id").join(texts, "doc_id").filter(F.exists("places", agrees))
            .groupBy("doc_id", "item_id").agg(F.sum(F.size("places")).alias("hits")))
