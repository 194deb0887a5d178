"""Packing tokenized documents into sequences of a fixed length.

A document's tokens stay together; only one longer than a sequence is cut. How
the pieces are best combined depends on their lengths alone, and there are no
more lengths than tokens in a sequence. So the plan is made from the number of
pieces of each length, however many documents there are:

1. Two pieces that fill a sequence exactly are fixed together: whatever else a
   sequence with one of them could hold would fit in the other's place. So are a
   piece that nothing else fits beside, and one that only a single other piece
   fits beside, with the longest such piece. No packing is lost by these choices.
2. What is left goes, longest first, where it leaves the least room.

The plan is a list of patterns (lengths that share a sequence, and how many
sequences there are like it). Pieces of one length are numbered in blocks, so
that a length that a third of all documents share is spread over many tasks, and
the number leads to a place in a pattern.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wakeline.operators.sizing import materialize

#: Different words whose ids a task remembers.
KNOWN_WORDS = 1_000_000

#: New words encoded at once, and bytes of text split into words at once.
NEW_WORDS, PART_BYTES = 20_000, 1 << 22

#: Pieces of one length that are numbered together.
BLOCK_PIECES = 200_000

SPACE = re.compile(rb"[ \t\n\v\f\r]")

#: A word up to its last ASCII letter, if what follows cannot belong to it, or anything up to white space.
WORD = re.compile(rb"[A-Za-z\x80-\xff]*[A-Za-z](?![A-Za-z\x80-\xff])|\S+")

PIECES = "doc_id long, piece int, start long, ids binary"


class WordTokenizer:
    """Token ids of texts, for tokenizers that keep letters apart from other characters and drop white space.

    Each different word is encoded once and remembered, by later tasks of the same worker too.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def _learn(self, words: list[bytes]) -> None:
        for at in range(0, len(words), NEW_WORDS):
            some = words[at:at + NEW_WORDS]
            found = self.tokenizer.encode([w.decode("utf-8", "replace") for w in some], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(found.ids, "<u4").tobytes()
            bounds = (4 * np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(some) + 1))).tolist()
            self.known.update((word, ids[a:b]) for word, a, b in zip(some, bounds, bounds[1:], strict=False))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers, one after the other."""
        found, held, size = [[] for _ in texts], [], 0
        for k, text in enumerate(texts):
            at = 0
            while at < len(text):
                space = SPACE.search(text, at + PART_BYTES)
                end = space.end() if space else len(text)
                held.append((found[k], WORD.findall(text[at:end])))
                size, at = size + end - at, end
                if size >= PART_BYTES:
                    self._encode_words(held)
                    held, size = [], 0
        self._encode_words(held)
        return [b"".join(parts) for parts in found]

    def _encode_words(self, held: list[tuple[list[bytes], list[bytes]]]) -> None:
        words = dict.fromkeys(chain.from_iterable(words for _, words in held))
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = list(words)
        self._learn(new)
        for ids, words in held:
            ids.append(b"".join(map(self.known.__getitem__, words)))


@lru_cache(1)
def _word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The token ids of every whole text, with ``end_id`` after them, cut at every ``capacity`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file, found on every executor, that
    drops white space. Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the
    document before it) and ``ids``, little-endian 32-bit integers. A null text counts as empty.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, size, end = _word_tokenizer(tokenizer), 4 * capacity, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, sizes = batch.column(1).fill_null(b""), pc.binary_length(batch.column(1).fill_null(b"")).to_numpy().cumsum()
            row = 0
            while row < len(batch):
                last = max(row + 1, int(np.searchsorted(sizes, (sizes[row - 1] if row else 0) + PART_BYTES, "right")))
                encoded = words.encode(texts[row:last].to_pylist())
                yield _piece_batch([(doc, k, k * capacity, ids[k * size:(k + 1) * size])
                                    for doc, ids in zip(batch.column(0)[row:last].to_pylist(), (e + end for e in encoded), strict=True)
                                    for k in range(-(-len(ids) // size))])
                row = last

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("binary").alias("text")).mapInArrow(cut, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int32(), pa.int64(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "piece", "start", "ids"])


Pattern = tuple[tuple[int, int], ...]


def sure_companions(rest: Counter[int], room: int) -> list[int] | None:
    """The lengths among ``rest`` that can fill ``room`` beside a piece without doubt.

    No other choice may hold anything that could not take the place of a chosen
    piece. None if that cannot be told from the few pieces that fit at once.
    """
    fitting = sorted(x for x in rest if x <= room)
    if not fitting:
        return []
    longest = fitting[-1]
    small = [x for x in fitting[:3] for _ in range(min(3, rest[x]))][:3]
    if longest == room or sum(small[:2]) > room or len(small) == 1:
        return [longest]
    if len(small) == 3 and sum(small) <= room:
        return None
    # Two fit at most. The shorter one of any two is no longer than ``lesser``.
    lesser = max(x for x, longer in zip(fitting, [*fitting[1:], room], strict=True) if x + (x if rest[x] > 1 else longer) <= room)
    second = max((x for x in fitting if x <= room - longest and (x != longest or rest[x] > 1)), default=0)
    return [longest, second] if second >= lesser else None


def fixed_patterns(counts: Counter[int], capacity: int) -> list[tuple[Pattern, int]]:
    """Take out of ``counts`` (pieces by length) those whose best companions are beyond doubt."""
    patterns = []
    for length in sorted(counts, reverse=True):
        while counts[length]:
            counts[length] -= 1
            companions = sure_companions(+counts, capacity - length)
            counts[length] += 1
            if companions is None:
                break
            pattern = Counter([length, *companions])
            times = min(counts[x] // n for x, n in pattern.items())
            patterns.append((tuple(pattern.items()), times))
            counts.subtract({x: n * times for x, n in pattern.items()})
    return patterns


def best_fit_patterns(counts: Counter[int], capacity: int) -> list[tuple[Pattern, int]]:
    """Pack pieces, longest first, each where it leaves the least room. Equal sequences are filled together."""
    open_: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    for length in sorted(+counts, reverse=True):
        left = counts[length]
        for room in sorted(r for r in open_ if r >= length):
            if not left:
                break
            each = room // length
            for pattern, times in open_.pop(room):
                full = min(times, left // each)
                left -= full * each
                if full:
                    open_[room - each * length].append((pattern + ((length, each),), full))
                if full < times and left:
                    open_[room - left * length].append((pattern + ((length, left),), 1))
                    full, left = full + 1, 0
                if full < times:
                    open_[room].append((pattern, times - full))
        each = capacity // length
        if left >= each:
            open_[capacity - each * length].append((((length, each),), left // each))
        if left % each:
            open_[capacity - left % each * length].append((((length, left % each),), 1))
    return [p for patterns in open_.values() for p in patterns]


def sequence_plan(counts: dict[int, int], capacity: int) -> list[tuple[Pattern, int]]:
    """Patterns for all pieces, given how many there are of each length."""
    left = Counter(counts)
    return fixed_patterns(left, capacity) + best_fit_patterns(left, capacity)


def _places(plan: list[tuple[Pattern, int]]) -> list[tuple]:
    """For each length in each pattern: the length, the number of its first piece there, how many
    share a sequence, the first such sequence, and the tokens before them in it."""
    rows, used, first = [], Counter(), 0
    for pattern, times in plan:
        before = 0
        for length, each in pattern:
            rows.append((length, used[length], each, first, before))
            used[length] += each * times
            before += each * length
        first += times
    return rows


def pack_pieces(pieces: DataFrame, capacity: int = 4096, order: tuple[str, ...] = ("doc_id", "piece", "ids_crc32")) -> DataFrame:
    """``pieces`` (each with a ``length`` of at most ``capacity``) with the ``sequence_id`` that each goes to
    and its ``offset`` there.

    Sequences have no gaps. ``order`` names columns that tell different pieces apart; repeated
    rows are packed each. The pieces should come from a written table, as they are read three times.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    blocks = [F.lit(x) for length, n in counts.items() if n > BLOCK_PIECES for x in (length, -(-n // BLOCK_PIECES))]
    blocks = F.coalesce(F.create_map(*blocks)[F.col("length")], F.lit(1)) if blocks else F.lit(1)
    blocked = pieces.withColumn("_block", F.pmod(F.xxhash64(*order), blocks))
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = blocked.groupBy("length", "_block").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.select("length", "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier"))
    number = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*order))
    numbered = blocked.withColumn("_number", number).join(sizes, ["length", "_block"])

    # A few patterns for each length hold all pieces, so the plan is as small for any number of them.
    places = np.array(_places(sequence_plan(counts, capacity)), np.int64).reshape(-1, 5)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    keys = places[:, 0] << 48 | places[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        found = places[np.searchsorted(keys, (length.to_numpy() << 48) | number.to_numpy(), "right") - 1]
        at = number.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + at // found[:, 2], "offset": found[:, 4] + at % found[:, 2] * found[:, 0]})

    placed = numbered.withColumn("_place", place("length", F.col("_earlier") + F.col("_number") - 1))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack whole texts into sequences of at most ``capacity`` tokens, as few as it finds.

    Returns the rows of ``token_pieces`` with ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    Without documents there are no rows. Other columns are not read.
    """
    pieces = token_pieces(docs, tokenizer, capacity, end_id, id_column, text_column)
    pieces = pieces.withColumn("length", (F.octet_length("ids") / 4).cast("long")).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(materialize(pieces, "token-pieces"), capacity)
