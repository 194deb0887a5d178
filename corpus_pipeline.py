"""The corpus pipeline: from raw documents to a training mix, stage by stage.

Toxic documents go first, so that no clean document is dropped as the copy of a
toxic one. Then one document of each near-duplicate group stays, documents that
hold benchmark passages go, private data is replaced, and the sources are mixed
to their weights.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one adds ``copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.decontamination import find_benchmark_passages
from wakeline.llm.jobs import CATEGORIES
from wakeline.llm.mixing import mix_sources
from wakeline.llm.near_duplicates import near_duplicates
from wakeline.llm.pseudonyms import pseudonymize
from wakeline.llm.toxicity import fit_toxicity, without_toxic
from wakeline.operators.sizing import bounded_broadcast, materialize


def _less(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``ids``. Rows with a null id stay."""
    return docs.join(bounded_broadcast(ids.distinct(), name), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are likely toxic go."""
    chain = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet"), CATEGORIES)
    return without_toxic(docs, chain, "p_toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates stays, and one of rows that
    repeat an id and its text. Documents without words stay."""
    groups = materialize(near_duplicates(docs), "groups")
    kept = _less(docs, groups.filter("NOT kept").select("doc_id"), "near-duplicates")
    repeated = groups.filter("kept AND doc_id IS NOT NULL").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    repeated = bounded_broadcast(repeated, "repeated-ids")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item go."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return _less(docs, found.select("doc_id"), "contaminated")


def replace_private_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Private data is replaced by pseudonyms. The key is that of the session's
    ``wakeline.pseudonymKey``; set your own and keep it secret."""
    key = spark.conf.get("wakeline.pseudonymKey", "wakeline")
    return pseudonymize(docs, key).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the mix takes, with how many ``copies`` of each."""
    taken = mix_sources(docs).filter("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("taken_source"), "copies").distinct()
    same = docs["doc_id"].eqNullSafe(taken["taken_id"]) & docs["source"].eqNullSafe(taken["taken_source"])
    return docs.join(taken, same).drop("taken_id", "taken_source")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_contaminated),
    ("private data", replace_private_data),
    ("source mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``, each written before the next begins."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root.rstrip("/")), name.replace(" ", "-"))
    return docs
