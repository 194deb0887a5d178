"""The language of each part of a text.

The script of a word narrows the languages it can belong to. Each word then
gets a score for each of them from counts of three bytes in a row, learned from
labelled texts. A Viterbi search labels the words of a text with the languages
of the highest total score, less a penalty for every change of language, so
single odd words do not break up a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.samples import bounded_sample
from wakeline.llm.words import BLOCK, WHITE_SPACE, text_bytes, word_spans

#: Texts of each language to learn from.
SAMPLE_TEXTS = 1000

#: What a change of language costs, in units of log-likelihood.
SWITCH_PENALTY = 12.0

#: What a word costs in a language that is not written in its script.
WRONG_SCRIPT = 50.0

GRAMS = 1 << 15
UNKNOWN = "und"

#: First and last lead byte in UTF-8 of the letters of each script.
SCRIPTS = [
    (0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA),  # Latin, in one group below
    (0xCD, 0xCF),  # Greek
    (0xD0, 0xD4),  # Cyrillic
    (0xD5, 0xD7),  # Armenian, Hebrew
    (0xD8, 0xDF),  # Arabic, Syriac
    (0xE0, 0xE0),  # scripts of South and Southeast Asia
    (0xE3, 0xE3),  # Japanese kana
    (0xE4, 0xE9),  # Han
    (0xEA, 0xED),  # Hangul
]
_SCRIPT = np.zeros(256, np.uint8)
for _number, (_first, _last) in enumerate(SCRIPTS):
    _SCRIPT[_first:_last + 1] = max(1, _number - 1)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by gram and language, and the scripts of each language."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


def _grams(data: np.ndarray) -> np.ndarray:
    """For each byte a number for it and its two neighbours."""
    padded = np.full(len(data) + 2, 32, np.uint32)
    padded[1:-1] = np.where(data <= 32, 32, _LOWER[data])
    mixed = padded[:-2] * np.uint32(0x9E3779B1) + padded[1:-1] * np.uint32(0x85EBCA77) + padded[2:] * np.uint32(0xC2B2AE3D)
    return (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(17)


def fit_languages(texts: DataFrame, text_column: str = "text", language_column: str = "lang", key_column: str = "doc_id",
                  most: int = SAMPLE_TEXTS) -> LanguageModel:
    """Learn from about ``most`` texts of each language; rows without text or language are left out."""
    sample = bounded_sample(texts.select(F.col(key_column).alias("key"), F.col(text_column).alias("text"), F.col(language_column).alias("lang"))
                            .filter("text IS NOT NULL AND text != ''"), "lang", "key", most).select("lang", "text")

    def count(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            langs, total = batch.column(0).to_pylist(), {}
            for k, lang in enumerate(langs):
                counts = total.setdefault(lang, np.zeros(GRAMS + 16, np.int64))
                for at in range(offsets[k], offsets[k + 1], BLOCK):
                    part = data[at:min(at + BLOCK, offsets[k + 1])]
                    counts[:GRAMS] += np.bincount(_grams(part)[part > 32], minlength=GRAMS)
                    counts[GRAMS:] += np.bincount(_SCRIPT[part], minlength=16)
            for lang, counts in total.items():
                seen = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(counts[seen])],
                                                 ["lang", "gram", "seen"])

    table = sample.mapInArrow(count, "lang string, gram long, seen long").groupBy("lang", "gram").agg(F.sum("seen").alias("seen")).toArrow()
    languages = tuple(sorted(set(table.column("lang").to_pylist())))
    counts = np.zeros((GRAMS + 16, len(languages)))
    place = {lang: k for k, lang in enumerate(languages)}
    counts[table.column("gram").to_numpy(), [place[x] for x in table.column("lang").to_pylist()]] = table.column("seen").to_numpy()
    grams, letters = counts[:GRAMS] + 0.5, counts[GRAMS:]
    letters[0] = 0
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32),
                         letters >= 0.02 * np.maximum(letters.sum(axis=0), 1))


def word_scores(data: np.ndarray, bounds: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word its scores by language, its letters (lead bytes) and its first byte."""
    starts, _ = word_spans(data, bounds, WHITE_SPACE)
    if not len(starts):
        return np.zeros((0, len(model.languages)), np.float32), np.zeros(0, np.int64), starts
    script = _SCRIPT[data]
    of_word = np.maximum.reduceat(script, starts)
    scores = model.scores[_grams(data)]
    scores[data <= 32] = 0
    scores = np.add.reduceat(scores, starts, axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    scores -= WRONG_SCRIPT * ~model.scripts[of_word]
    scores[of_word == 0] = 0
    return scores, np.add.reduceat((script > 0).astype(np.int64), starts), starts


def best_path(scores: np.ndarray, firsts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word. The words of text k are ``firsts[k]`` to
    ``firsts[k + 1]``; all texts advance together, word by word."""
    lengths = np.diff(firsts)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = firsts[:-1][order], lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), "left")
    came_from = np.empty(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(order), scores.shape[1]), np.float32)
    for step in range(longest):
        n = active[step]
        best = total[:n].argmax(axis=1)
        switched = total[np.arange(n), best][:, None] - np.float32(penalty)
        at = begin[:n] + step
        came_from[at] = np.where(total[:n] >= switched, own, best[:, None])
        total[:n] = np.maximum(total[:n], switched) + scores[at]
    labels = np.empty(len(scores), np.int16)
    label = total.argmax(axis=1)
    for step in range(longest - 1, -1, -1):
        n = active[step]
        at = begin[:n] + step
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def text_parts(data: np.ndarray, offsets: np.ndarray, most: int) -> Iterator[tuple[list[int], np.ndarray]]:
    """Texts in groups of at most ``most`` bytes: the row of each part and the bounds of all.
    A longer text is cut at white space, or within a word that is itself longer."""
    rows, bounds = [], [offsets[0]]
    for row, (at, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
        while at < end:
            cut = min(at + most, end)
            if cut < end:
                spaces = np.flatnonzero(data[at:cut] <= 32)
                cut = at + int(spaces[-1]) + 1 if len(spaces) else cut
            if cut - bounds[0] > most and rows:
                yield rows, np.array(bounds)
                rows, bounds = [], [at]
            rows.append(row)
            bounds.append(cut)
            at = cut
    if rows:
        yield rows, np.array(bounds)


def _strings(texts: pa.Array) -> Iterator[str | None]:
    return (text.as_py() for text in texts)


def label_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text",
                    penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The languages of every whole text.

    Returns one row per input row: ``doc_id``, ``lang`` (that of most letters;
    ``und`` for a null text, one without a letter, or an empty model), ``score``
    (its share of the letters) and ``spans``, in text order, each with its
    language and number of words. Words end at ASCII white space. A text of several
    megabytes is labelled part by part. Other columns are not read.
    """
    most = max(BLOCK, 16 * BLOCK // max(1, len(model.languages)))

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            weights, spans = np.zeros((len(batch), max(1, len(model.languages)))), [[] for _ in range(len(batch))]
            if model.languages:
                for rows, bounds in text_parts(data, offsets, most):
                    _label_parts(rows, data[bounds[0]:bounds[-1]], bounds - bounds[0], weights, spans)
            has_letter = np.array([any(map(str.isalpha, text or "")) for text in _strings(batch.column(1))], bool) & bool(model.languages)
            lang = np.where(has_letter, np.array([*model.languages, UNKNOWN], object)[weights.argmax(axis=1)], UNKNOWN)
            score = np.where(has_letter, weights.max(axis=1) / np.maximum(weights.sum(axis=1), 1e-30), 0.0)
            spans = [s if known else [] for s, known in zip(spans, has_letter, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int64())])))], ["doc_id", "lang", "score", "spans"])

    def _label_parts(rows: list[int], data: np.ndarray, bounds: np.ndarray, weights: np.ndarray, spans: list[list[dict]]) -> None:
        scores, letters, starts = word_scores(data, bounds, model)
        firsts = np.searchsorted(starts, bounds)
        labels = best_path(scores, firsts, penalty)
        for row, a, b in zip(rows, firsts, firsts[1:], strict=False):
            if a == b:
                continue
            mine = labels[a:b]
            weights[row] += np.bincount(mine, np.maximum(letters[a:b], 1e-9), len(model.languages))
            cuts = np.flatnonzero(np.diff(mine)) + 1
            for first, last in zip([0, *cuts], [*cuts, len(mine)], strict=True):
                name = model.languages[mine[first]]
                if spans[row] and spans[row][-1]["lang"] == name:
                    spans[row][-1]["words"] += int(last - first)
                else:
                    spans[row].append({"lang": name, "words": int(last - first)})

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        label, "doc_id long, lang string, score double, spans array<struct<lang: string, words: bigint>>")
