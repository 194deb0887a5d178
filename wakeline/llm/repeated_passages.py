"""Passages that documents repeat from earlier ones, removed word by word.

A passage is a run of at least so many words. Short fixed blocks find the
candidates: a document's blocks start at fixed positions, given by a difference
cover, and are both indexed and used as probes. Two documents that share a run
of ``words`` words then share at least one block, wherever the run stands in
either. That takes three of seven positions for 13 words, where an index of
blocks that do not overlap takes one and a probe for every position.

Around the blocks found, every full window is compared, which extends the hits
to all that the documents share and to nothing else.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.matches import shared_hashes, slice_count
from wakeline.llm.words import hashed_texts

#: Words of the shortest passage that is removed.
PASSAGE_WORDS = 13


@lru_cache
def difference_cover(period: int) -> tuple[int, ...]:
    """The fewest residues whose differences give every residue of ``period``."""
    for size in range(1, period + 1):
        for chosen in combinations(range(period), size):
            if chosen[0] == 0 and len({(a - b) % period for a in chosen for b in chosen}) == period:
                return chosen
    raise ValueError("period must be positive")


def _block_mask(count: int, period: int) -> np.ndarray:
    return np.isin(np.arange(count) % period, difference_cover(period))


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             words: int = PASSAGE_WORDS) -> DataFrame:
    """Remove every word covered by a window of ``words`` words whose words
    also stand in a row in a document with a smaller id.

    Words are runs of bytes other than ASCII white space and are compared as
    they stand. Windows are judged on the input, so the order of the removals
    plays no part. Returns one row per input row: ``doc_id``, ``n_words``,
    ``n_removed`` and ``text``, the words left joined by one space. A null
    text has no words. Rows with a null id keep all theirs and take none from
    others; rows that repeat an id leave each other whole.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    slices = slice_count(docs, "text")
    block = (words + 1) // 2
    period = words - block + 1

    def blocks(batch):
        for doc, (found, windows) in zip(batch.column(0).to_pylist(), hashed_texts(batch.column(1), (block,)), strict=True):
            if doc is not None and len(found) >= words:
                yield doc, np.unique(windows[_block_mask(len(windows), period)])

    def windows_at_hits(batch):
        for doc, hits, (found, starts, windows) in zip(
                batch.column(0).to_pylist(), batch.column(2), hashed_texts(batch.column(1), (block, words)), strict=True):
            if hits.is_valid and len(windows):
                hit = np.isin(starts, hits.values.to_numpy().view(np.uint64)) & _block_mask(len(starts), period)
                before = np.concatenate([[0], np.cumsum(hit)])
                yield doc, np.unique(windows[before[period:][:len(windows)] > before[:len(windows)]])

    def trim(batches):
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, gone, (found, windows) in zip(batch.column(1), batch.column(2), hashed_texts(batch.column(1), (words,)), strict=True):
                left = text.as_buffer().to_pybytes().split() if text.is_valid else []
                counts.append(len(left))
                if gone.is_valid:
                    hit = np.isin(windows, gone.values.to_numpy().view(np.uint64)).astype(np.int32)
                    change = np.zeros(len(left) + 1, np.int32)
                    change[:len(hit)] += hit
                    change[words:words + len(hit)] -= hit
                    covered = np.cumsum(change)[:-1] > 0
                    left = [w for w, x in zip(left, covered, strict=True) if not x]
                removed.append(counts[-1] - len(left))
                texts.append(b" ".join(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    # Both joins read one shuffle of the texts.
    near = shared_hashes(docs, blocks, slices, smaller=False)
    at_hits = docs.join(near.hint("shuffle_hash"), "doc_id", "left")
    gone = shared_hashes(at_hits, windows_at_hits, slices, smaller=True)
    return docs.join(gone.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        trim, "doc_id long, n_words long, n_removed long, text string")
