"""Word hashes of whole texts, computed with numpy over Arrow string columns.

A word is a run of bytes outside a set of separator bytes. Its 64-bit hash is
a polynomial over the bytes, taken from running sums over the column's byte
buffer, so no Python object is made for a word. The hash of several words in a
row (a window) combines their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: The ASCII white space bytes: space and 0x09 to 0x0D.
WHITE_SPACE = b" \t\n\v\f\r"

#: Bytes hashed at once. A longer word is still hashed whole.
BLOCK = 1 << 19

_STEP = 0x9E3779B97F4A7C15
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)
_CODES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES[np.frombuffer(bytes(range(256)).lower(), np.uint8)]
_WEIGHTS = np.random.Generator(np.random.PCG64(21)).integers(1, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit hashes over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, BLOCK + 1)
        factors = np.full(size, _STEP, np.uint64)
        factors[0] = 1
        _powers = np.cumprod(factors)
        factors[1:] = _STEP_INVERSE
        _inverses = np.cumprod(factors)
    return _powers, _inverses


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end) of ``data``, given in order.

    Equal bytes give equal hashes wherever they stand. ``lower`` treats A to Z
    as a to z.
    """
    codes = _LOWER_CODES if lower else _CODES
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        top = int(ends[first:last].max())
        powers, inverses = _tables(top - base + 1)
        sums = np.zeros(top - base + 1, np.uint64)
        np.cumsum(codes[data[base:top]] * powers[:top - base], out=sums[1:])
        a, b = starts[first:last] - base, ends[first:last] - base
        out[first:last] = mixed((sums[b] - sums[a]) * inverses[a])
        first = last
    return out


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words, by its first word."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = words[:count] * _WEIGHTS[0]
    for k in range(1, size):
        total += words[k:k + count] * _WEIGHTS[k]
    return mixed(total)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows (null: empty)."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8), offsets


def word_spans(data: np.ndarray, bounds: np.ndarray, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``; none runs across one of ``bounds``."""
    in_word = np.ones(256, bool)
    in_word[np.frombuffer(separators, np.uint8)] = False
    inside = in_word[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begins, closes = cut[:-1].copy(), cut[1:].copy()
    begins[1:] |= ~inside[:-1]
    closes[:-1] |= ~inside[1:]
    return np.flatnonzero(inside & begins), np.flatnonzero(inside & closes) + 1


def hashed_texts(texts: pa.Array, sizes: tuple[int, ...] = (), lower: bool = False,
                 separators: bytes = WHITE_SPACE) -> Iterator[tuple]:
    """For each text its word hashes and, for each of ``sizes``, the hashes of
    its windows of so many words. Texts are hashed together, some at a time."""
    data, offsets = text_bytes(texts)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK, "right")) - 1)
        last = min(last, len(texts))
        part = data[offsets[row]:offsets[last]]
        bounds = offsets[row:last + 1] - offsets[row]
        starts, ends = word_spans(part, bounds, separators)
        words = span_hashes(part, starts, ends, lower)
        windows = [window_hashes(words, size) for size in sizes]
        firsts = np.searchsorted(starts, bounds)
        for k in range(last - row):
            a, b = firsts[k], firsts[k + 1]
            yield (words[a:b], *(w[a:max(a, b - size + 1)] for w, size in zip(windows, sizes, strict=True)))
        row = last
