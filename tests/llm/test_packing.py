"""Packed sequences taken apart again, and plans compared with an exhaustive search."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from wakeline.llm.packing import WordTokenizer, fixed_patterns, pack_documents, sequence_plan


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest(lengths, capacity):
    """The fewest sequences for a few pieces, by trying every placement."""

    @lru_cache(None)
    def search(left, rooms):
        if not left:
            return len(rooms)
        first, rest = left[0], left[1:]
        options = [search(rest, tuple(sorted([*rooms, capacity - first])))]
        for k, room in enumerate(rooms):
            if room >= first and room not in rooms[:k]:
                options.append(search(rest, tuple(sorted([*rooms[:k], room - first, *rooms[k + 1:]]))))
        return min(options)

    return search(tuple(sorted(lengths, reverse=True)), ())


def test_fixed_patterns_lose_no_packing():
    rng = random.Random(3)
    for _ in range(300):
        capacity = rng.randrange(6, 30)
        lengths = [rng.randrange(1 + capacity // rng.choice((3, 4, 9)), capacity + 1) for _ in range(rng.randrange(1, 9))]
        left = Counter(lengths)
        fixed = fixed_patterns(left, capacity)
        assert all(sum(x * n for x, n in p) <= capacity for p, _ in fixed)
        assert sum(times for _, times in fixed) + fewest(list((+left).elements()), capacity) == fewest(lengths, capacity)


def test_plan_holds_every_piece_once():
    rng = random.Random(4)
    counts = Counter(min(4096, int(rng.lognormvariate(5, 1.4)) + 1) for _ in range(40_000))
    plan = sequence_plan(counts, 4096)
    packed = Counter()
    for pattern, times in plan:
        assert sum(x * n for x, n in pattern) <= 4096 and times > 0
        packed.update({x: n * times for x, n in pattern})
    assert packed == counts
    assert sum(times for _, times in plan) <= 1.001 * sum(x * n for x, n in counts.items()) / 4096 + 1


def test_words_encode_like_whole_texts(tokenizer, monkeypatch):
    monkeypatch.setattr("wakeline.llm.packing.PART_BYTES", 10)
    monkeypatch.setattr("wakeline.llm.packing.KNOWN_WORDS", 12)
    plain, words = Tokenizer.from_file(tokenizer), WordTokenizer(tokenizer)
    texts = ["", "  ", "The cat's 12 hats\tdon't\n\nfit!!", "ΑΣ Σ x y é ́e İI", "a<|endoftext|>b <|endoftext|>", "l'eau été. c'est—. n12a. 3rd e\u0301. a\u0301b x.com (Re: 'll) don'", "日本語 текст 👍🏽 ...\x1c!a",
             "x" * 3000 + " end", "The cat's 12 hats"]
    for _ in range(2):
        for text, ids in zip(texts, words.encode([t.encode() for t in texts]), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_sequences_give_back_the_documents(spark, documents, prose, tokenizer, monkeypatch):
    monkeypatch.setattr("wakeline.llm.packing.BLOCK_PIECES", 16)
    rows = [(i, prose(i, 5 + i % 40)) for i in range(150)] + [(500 + i, None) for i in range(60)] + [(600, ""), (601, prose(9, 900)), (601, prose(8, 900))]
    found = pack_documents(documents(rows).withColumnRenamed("n_chars", "length"), tokenizer, capacity=256).collect()
    plain, texts = Tokenizer.from_file(tokenizer), {}
    for r in sorted(found, key=lambda r: (r.doc_id, r.start)):
        texts.setdefault(r.doc_id, []).append(np.frombuffer(r.ids, "<u4"))
        assert r.start == r.piece * 256 and r.length == len(r.ids) // 4 <= 256 and r.ids_crc32 == zlib.crc32(r.ids)
    for i, text in rows[:-2]:
        assert np.concatenate(texts[i]).tolist() == plain.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 256
    assert len(sequences) <= -(-sum(r.length for r in found) // 256) + 2
    assert pack_documents(documents(rows[:1]).limit(0), tokenizer).collect() == []
