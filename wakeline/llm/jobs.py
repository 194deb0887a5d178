"""Corpus jobs over a folder of tables: each reads what it needs, applies one
operator and returns its result as a table of ids and figures."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.llm.clustering import cluster_vectors, with_inertia
from wakeline.llm.decontamination import find_benchmark_passages
from wakeline.llm.languages import fit_languages, label_languages
from wakeline.llm.licences import find_licences
from wakeline.llm.mixing import mix_sources
from wakeline.llm.near_duplicates import near_duplicates
from wakeline.llm.neighbours import nearest_neighbours
from wakeline.llm.packing import pack_documents
from wakeline.llm.pseudonyms import pseudonymize
from wakeline.llm.ranked_search import rank_documents
from wakeline.llm.repeated_passages import remove_repeated_passages
from wakeline.llm.repeated_strings import remove_repeated_strings
from wakeline.llm.toxicity import fit_toxicity, score_toxicity


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the documents, on shingles of four words."""
    return near_duplicates(_read(spark, root, "documents"), shingle_words=4)


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document keeps once passages of 13 words or more
    that an earlier document holds are gone, with a digest of what is left."""
    left = remove_repeated_passages(_read(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mix_sources(_read(spark, root, "documents")).drop("copies")


def documents_with_pseudonyms(spark: SparkSession, root: str, key: str = "wakeline") -> DataFrame:
    """Every document with its private data replaced. A real corpus needs its own secret key."""
    out = pseudonymize(_read(spark, root, "documents").select("doc_id", "text"), key, count_column="n_replaced")
    return out.select("doc_id", "n_replaced", "text")


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document states."""
    return find_licences(_read(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of which benchmark items."""
    return find_benchmark_passages(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document. A third of the documents, picked by a
    checksum of their id, is held out from what the labels are learned from."""
    docs = _read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = fit_languages(docs.filter(~held_out))
    return label_languages(docs, model).select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"), "score")


#: Toxicity categories in the order of the chain, as conditions on the labels.
CATEGORIES = {"p_low_quality": "quality = 0", "p_toxic": "toxic = 1"}


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is of low quality and toxic, learned from the labelled ones."""
    docs = _read(spark, root, "documents")
    chain = fit_toxicity(docs, _read(spark, root, "labels"), CATEGORIES)
    return score_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest_neighbours(_read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def documents_without_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """How many bytes each document keeps once strings of 400 bytes or more
    that occur again anywhere are gone, with a digest of what is left."""
    left = remove_repeated_strings(_read(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("left", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of the vectors, how tight each is, and a digest of its centroid."""
    return with_inertia(*cluster_vectors(_read(spark, root, "embeddings")))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 4096 tokens. The tokenizer
    is a file that every executor can read, by default one in the folder ``TOKENIZER_DIR``."""
    packed = pack_documents(_read(spark, root, "documents"), tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def documents_for_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to see what the corpus teaches about it."""
    return rank_documents(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
