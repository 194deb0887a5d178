"""Mixing sources to target weights, without sorting documents.

Each source gets a budget of words. Documents carry a hash, and a source takes
those below a threshold. The threshold comes from histograms: words are summed
by source and leading hash bits, the bucket in which the budget runs out is
found, and only that bucket is summed again by the next bits. After all 64 bits
the boundary is one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.sizing import bounded_broadcast, materialize

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3, 1, 2)

#: Words of the mix as a share of all words, and the most copies of a document.
MIX_SHARE = 1.5
MOST_COPIES = 2

#: Hash bits that one histogram resolves: at most 65,536 buckets for a source.
BUCKET_BITS = 16

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE,
                   most: int = MOST_COPIES) -> DataFrame:
    """``source``, ``number``, ``source_size`` and ``target`` from rows of (source, size).

    The targets share the mix by weight. No target passes ``most`` times its
    source's size; what that leaves over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row for each source, so the windows without a partition stay small.
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sources.withColumn("number", F.row_number().over(in_order)).withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int")))
    sources = sources.withColumn("most", most * F.col("source_size").cast("double"))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), "number")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rest = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    sources = sources.withColumn("level", (share * F.sum("source_size").over(every) - full) / rest)
    # The first source that its share does not fill sets the level for all others.
    open_level = F.when(F.col("most") > F.col("weight") * F.col("level"), F.struct("ratio", "number", "level"))
    sources = sources.withColumn("ratio", F.col("most") / F.col("weight")).withColumn(
        "final", F.min(open_level).over(every)["level"])
    return sources.select("source", "number", "source_size", F.coalesce(
        F.least("most", F.col("weight") * F.col("final")), "most").alias("target"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_COPIES) -> DataFrame:
    """How often a weighted mix takes each document.

    A document's size is its number of words (runs of characters other than
    ASCII white space; null text: 0). Returns one row per input row:
    ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` (its source's, see
    ``source_targets``), ``copies`` and ``taken`` (size times copies). A
    source's taken words differ from its target by at most half its largest
    document. Documents without a source form one of their own. The choice
    depends on the ids alone, so reruns agree; rows that repeat an id, or have
    none, are taken together.
    """
    sized = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_column).alias("key"))
    sized = materialize(sized, "document-sizes")
    sources = bounded_broadcast(source_targets(sized, weights, share, most), "source-targets")
    sized = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])

    open_to = sources.filter("source_size > 0").select(
        "number", (F.col("target") - F.floor(F.col("target") / F.col("source_size")) * F.col("source_size")).alias("left"))
    within = sized.select("number", "size", "key")
    reached = within.join(open_to, "number")
    for shift in range(64 - BUCKET_BITS, -1, -BUCKET_BITS):
        edge = _boundary(reached, shift)
        reached = within.join(edge, (within["number"] == edge["source_number"]) & (F.shiftright(within["key"], shift) == edge["bucket"])).select(
            within["number"], "size", "key", "left")
    last = edge.select(F.col("source_number").alias("number"), F.col("bucket").alias("edge_key"), (2 * F.col("left") >= F.col("words")).alias("edge_in"))
    whole = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    extra = (F.col("key") < F.col("edge_key")) | (F.col("key") == F.col("edge_key")) & F.col("edge_in")
    copies = F.when(F.col("source_size") > 0, whole + F.coalesce(extra, F.lit(False)).cast("int")).otherwise(0).cast("int")
    return (sized.join(last, "number", "left").withColumn("copies", F.least(copies, F.lit(most)))
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def _boundary(rows: DataFrame, shift: int) -> DataFrame:
    """For each source the bucket of key bits from ``shift`` up in which the
    words ``left`` run out, and what is left when it begins."""
    buckets = rows.groupBy("number", F.shiftright("key", shift).alias("bucket")).agg(
        F.sum("size").alias("words"), F.first("left").alias("left"))
    up_to = F.sum("words").over(Window.partitionBy("number").orderBy("bucket"))
    return buckets.withColumn("up_to", up_to).filter("up_to > left AND up_to - words <= left").select(
        F.col("number").alias("source_number"), "bucket", "words", (F.col("left") - F.col("up_to") + F.col("words")).alias("left"))
