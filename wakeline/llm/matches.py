"""Finding hashes that several documents hold, in bounded groups.

Each document contributes a set of 64-bit hashes. They travel in packed arrays,
dealt by hash to slices whose number follows the size of the input, and a slice
is sorted in memory. Within one batch of documents a hash travels only once, so
a passage that a third of all documents hold does not fill its slice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text whose hashes share a slice.
SLICE_BYTES = 32 << 20

_PACKED = "slice long, known boolean, hashes binary, ids binary"


def slice_count(docs: DataFrame, text: str) -> int:
    """Slices for the hashes of the given texts."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return 1 + size // SLICE_BYTES


def _repeats(hashes: np.ndarray, ids: np.ndarray, smaller: bool) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the entries whose hash occurs again (``smaller``: with a smaller
    id), and of one entry with the smallest id for each hash."""
    order = np.lexsort((ids, hashes))
    h, d = hashes[order], ids[order]
    new = np.ones(len(h), bool)
    new[1:] = h[1:] != h[:-1]
    group = np.cumsum(new) - 1
    firsts = np.flatnonzero(new)
    found = d > d[firsts][group] if smaller else np.bincount(group, minlength=1)[group] > 1
    repeated, first = np.empty(len(h), bool), np.empty(len(h), bool)
    repeated[order], first[order] = found, new
    return repeated, first


def shared_hashes(docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
                  slices: int, smaller: bool) -> DataFrame:
    """For each document the hashes that occur again.

    ``hashes_of`` yields (id, hashes) for the documents of a batch; a hash that
    it yields twice for one document occurs again. With ``smaller``, only
    documents with a smaller id count. Returns
    ``doc_id`` and ``hashes``; documents without any are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found = [(i, h) for i, h in hashes_of(batch) if len(h)]
            if not found:
                continue
            hashes = np.concatenate([h for _, h in found])
            ids = np.repeat(np.array([i for i, _ in found], np.int64), [len(h) for _, h in found])
            known, first = _repeats(hashes, ids, smaller)
            rows = []
            for mask, is_known in ((first, False), (known, True)):
                h, d = hashes[mask], ids[mask]
                to = (((h >> np.uint64(32)) * np.uint64(slices)) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(slices + 1))
                for k in np.flatnonzero(cuts[1:] > cuts[:-1]):
                    at = order[cuts[k]:cuts[k + 1]]
                    # What is known already needs no meeting place: any group will do.
                    to_slice = -1 - (int(ids[0]) * 31 + number * 7 + int(k)) % (1 << 40) if is_known else int(k)
                    rows.append((to_slice, is_known, h[at].tobytes(), d[at].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int64(), pa.bool_(), pa.binary(), pa.binary()), strict=True)],
                ["slice", "known", "hashes", "ids"])

    def meet(table: pa.Table) -> pa.Table:
        known = table.column("known").to_numpy()
        parts = [(np.frombuffer(h.as_buffer(), np.uint64), np.frombuffer(d.as_buffer(), np.int64))
                 for h, d in zip(table.column("hashes"), table.column("ids"), strict=True)]
        hashes, ids = (np.concatenate(x) for x in zip(*parts, strict=True))
        if not known.all():
            mask, _ = _repeats(hashes, ids, smaller)
            hashes, ids = hashes[mask], ids[mask]
        return pa.table({"doc_id": ids, "hash": hashes.view(np.int64)})

    met = docs.mapInArrow(pack, _PACKED).groupBy("slice").applyInArrow(meet, "doc_id long, hash long")
    return met.groupBy("doc_id").agg(F.collect_list("hash").alias("hashes"))
