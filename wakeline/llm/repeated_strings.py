"""Long byte strings that occur more than once, removed from every place.

Every window of ``length`` bytes is judged, but few of them travel. The place
of the smallest hash of a shorter string inside a window is its anchor. Equal
windows have equal anchors, and neighbouring windows mostly share theirs, so a
text falls into runs of windows with one anchor each. Runs are matched whole.
Only where runs with equal anchors differ, which is at the ends of a copied
passage or at an edit in it, are their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.matches import shared_hashes, slice_count
from wakeline.llm.words import span_hashes, text_bytes

#: Bytes of the shortest string that is removed.
STRING_BYTES = 400

_PLACE_BITS = np.uint64(31)


def anchor_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of windows of ``length`` bytes that share an anchor: first
    window, end of the last one, hash of the anchor and hash of all bytes."""
    if len(data) < length:
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    short = max(1, length * 3 // 8)
    wide = length - short + 1
    starts = np.arange(len(data) - short + 1)
    hashes = span_hashes(data, starts, starts + short)
    keys = (hashes >> _PLACE_BITS << _PLACE_BITS) | starts.astype(np.uint64)
    # The least key of each stretch of ``wide``, from running minima within blocks of that size.
    blocks = np.full(-(-len(keys) // wide) * wide, np.iinfo(np.uint64).max)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, wide)
    up = np.minimum.accumulate(blocks, axis=1).ravel()
    down = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    place = (np.minimum(down[:windows], up[wide - 1:wide - 1 + windows]) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    end = np.append(first[1:], windows) - 1 + length
    return first, end, hashes[place[first]], span_hashes(data, first, end)


def _window_hashes(data: np.ndarray, runs: list[dict], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of all windows in the runs that must be compared."""
    parts = [np.arange(r["first"], r["last"] - length + 1) for r in sorted(runs, key=lambda r: r["first"]) if r["compare"]]
    starts = np.concatenate(parts) if parts else np.empty(0, np.int64)
    return starts, span_hashes(data, starts, starts + length)


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = STRING_BYTES) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also
    starts anywhere else, in the same text or another.

    Texts are taken as UTF-8 bytes; no string runs from one text into the next.
    Strings are judged on the input, so every copy goes, and copies may overlap.
    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (unbroken stretches removed) and ``left``, the remaining bytes,
    which may split a character. A null text is empty. A repeated row is a copy
    like any other.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
                       F.xxhash64(id_column, text_column).alias("key"))
    slices = slice_count(docs, "text")

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            found = [anchor_runs(data[a:b], length) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            keys = np.repeat(batch.column(0).to_numpy(), [len(x[0]) for x in found])
            first, last, anchor, whole = (np.concatenate(x) for x in zip(*found, strict=True)) if found else [np.empty(0)] * 4
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys, first.astype(np.int32), last.astype(np.int32),
                                              anchor.view(np.int64), whole.view(np.int64))], ["key", "first", "last", "anchor", "whole"])

    runs = docs.select("key", "text").mapInArrow(find_runs, "key long, first int, last int, anchor long, whole long")
    runs = runs.filter("anchor IS NOT NULL AND whole IS NOT NULL")  # always so; the joins below would add it to some uses only
    # Counting comes first, so a run that a third of all texts hold is one row for each task.
    kinds = runs.groupBy("anchor", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("key", "first")).alias("example"))
    # Counting the examples, never null, keeps both uses of the counts alike, so Spark computes and shuffles them once.
    mixed = kinds.groupBy("anchor").agg(F.count("example").alias("kinds"), F.sum("copies").alias("all")).filter("all > 1")
    kinds = kinds.join(mixed, "anchor").select("anchor", "whole", "copies", "example", "kinds")
    told = runs.join(kinds, ["anchor", "whole"]).select(
        "key", "first", "last", (F.col("copies") > 1).alias("repeated"),
        ((F.col("kinds") > 1) & (F.col("example") == F.struct("key", "first"))).alias("compare")).filter("repeated OR compare")
    told = told.groupBy("key").agg(F.collect_set(F.struct("first", "last", "repeated", "compare")).alias("runs"))

    def windows(batch: pa.RecordBatch):
        data, offsets = text_bytes(batch.column("text"))
        for k, (key, found) in enumerate(zip(batch.column("key").to_pylist(), batch.column("runs"), strict=True)):
            if found.is_valid:
                yield key, _window_hashes(data[offsets[k]:offsets[k + 1]], found.as_py(), length)[1]

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            rows = []
            for k, (found, hashes) in enumerate(zip(batch.column("runs"), batch.column("hashes"), strict=True)):
                text = data[offsets[k]:offsets[k + 1]]
                change = np.zeros(len(text) + 1, np.int64)
                if found.is_valid:
                    found = found.as_py()
                    for run in found:
                        if run["repeated"]:
                            change[run["first"]] += 1
                            change[run["last"]] -= 1
                    if hashes.is_valid:
                        starts, own = _window_hashes(text, found, length)
                        starts = starts[np.isin(own, hashes.values.to_numpy().view(np.uint64))]
                        change[starts] += 1
                        change[starts + length] -= 1
                gone = np.cumsum(change[:-1]) > 0
                rows.append((len(text), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), text[~gone].tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x, t) for x, t in zip(
                zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.int64(), pa.binary()), strict=True)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "left"])

    # Both uses of the texts with their runs read one shuffle.
    at_runs = docs.join(told.hint("shuffle_hash"), "key", "left")
    again = shared_hashes(at_runs, windows, slices, smaller=False).withColumnRenamed("doc_id", "key")
    return at_runs.join(again.hint("shuffle_hash"), "key", "left").mapInArrow(
        trim, "doc_id long, n_bytes long, n_removed long, n_spans long, left binary")
