"""Benchmark passages: whole, partial and altered copies against clean text."""

from __future__ import annotations

from itertools import combinations

from wakeline.llm.decontamination import find_benchmark_passages


def test_passages(spark, documents, prose):
    items = [prose(f"item{k}", n) for k, n in enumerate([40, 40, 12, 8, 7])]
    bench = spark.createDataFrame([(*x, 1) for x in [*enumerate(items), (7, None), (8, ""), (None, items[0])]],
                                  "item_id long, text string, doc_id long")

    def altered(text, step, first=3):
        words = text.split()
        words[first::step] = ["other"] * len(words[first::step])
        return " ".join(words)

    cases = [
        (None, set()), ("", set()), (prose(1, 3), set()), (prose(1, 50000), set()),
        (prose(2, 50) + " " + items[0] + " " + prose(3, 50), {0}), (items[0].upper().replace(" ", "\n"), {0}),
        (prose(4, 90) + " " + " ".join(items[1].split()[10:24]), {1}), (altered(items[1], 9), {1}), (altered(items[0], 2), set()),
        (items[2] + " " + items[0], {0, 2}), (items[3], {3}), (items[4], set()), (" ".join(items[1].split()[:8]) + prose(5, 30), set()),
    ]
    docs = documents([(k, t) for k, (t, _) in enumerate(cases)] + [(None, items[0])])
    got = {k: set() for k in range(len(cases))}
    for r in find_benchmark_passages(docs, bench).collect():
        got[r.doc_id].add(r.item_id)
    assert got == {k: found for k, (_, found) in enumerate(cases)}
    assert find_benchmark_passages(documents([]), bench).count() == 0
    assert find_benchmark_passages(docs, bench.limit(0)).count() == 0


def test_altered_words_at_any_places(spark, documents, prose):
    """Made-up passages with every choice of as many altered words as are allowed."""
    item = prose("item", 40).split()
    short = {n: prose(f"short{n}", n).split() for n in range(8, 13)}
    bench = spark.createDataFrame([(0, " ".join(item))] + [(n, " ".join(words)) for n, words in short.items()], "item_id long, text string")
    cases = []
    for number, passage, changes in [(0, item[10:23], 2), *[(n, words, 1 if n < 10 else 2) for n, words in short.items()]]:
        for places in combinations(range(len(passage)), changes):
            words = ["other" if k in places else word for k, word in enumerate(passage)]
            cases.append((number, " ".join([prose(len(cases), 20), *words, prose(-len(cases) - 1, 20)])))
    got = find_benchmark_passages(documents([(k, text) for k, (_, text) in enumerate(cases)]), bench).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, number) for k, (number, _) in enumerate(cases)}
