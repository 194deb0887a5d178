"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other, and each model sees the
probabilities that the models before it gave. In training those come from
models that did not see the document (out of fold), so a later model learns
how far to trust them.

A document is the set of its words and of their first letters, hashed. The
models are fitted on a bounded sample of labelled documents and applied to
every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.samples import bounded_sample
from wakeline.llm.words import BLOCK, span_hashes, text_bytes, word_spans

#: Labelled documents to learn from, for each combination of labels.
SAMPLE_DOCUMENTS = 1500

FEATURES = 1 << 18
FOLDS = 3
STEPS = 200
RATE = 0.3

#: How many standard deviations a feature's share of the documents of a
#: category must differ from its share of the others. Features below it would
#: add up to noise in long texts.
LEAST_DIFFERENCE = 4.0

#: First bytes of a word that count as its stem.
STEM_BYTES = 4

#: All ASCII characters but letters and digits end a word.
SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())


def text_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text: its words, lower case, and their stems."""
    data, offsets = text_bytes(texts)
    for k in range(len(texts)):
        found = []
        at = offsets[k]
        while at < offsets[k + 1]:
            end = min(at + BLOCK, offsets[k + 1])
            part = data[at:end]
            starts, ends = word_spans(part, np.array([0, len(part)]), SEPARATORS)
            if end < offsets[k + 1] and len(starts) > 1 and ends[-1] == len(part):
                end = at + starts[-1]  # the last word may go on
                starts, ends = starts[:-1], ends[:-1]
            words = span_hashes(part, starts, ends, lower=True)
            stems = span_hashes(part, starts, np.minimum(ends, starts + STEM_BYTES), lower=True) ^ np.uint64(1 << 63)
            found += [words % np.uint64(FEATURES), (stems >> np.uint64(20)) % np.uint64(FEATURES)]
            at = end
        yield np.unique(np.concatenate(found)).astype(np.int32) if found else np.empty(0, np.int32)


@dataclass
class LinearModel:
    """Logistic regression on sets of features and a few numbers."""

    weights: np.ndarray
    numbers: np.ndarray
    bias: float

    def probability(self, features: Sequence[np.ndarray], numbers: np.ndarray) -> np.ndarray:
        total = np.array([self.weights[f].sum(dtype=np.float64) for f in features]) + numbers @ self.numbers + self.bias
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_linear(features: Sequence[np.ndarray], numbers: np.ndarray, labels: np.ndarray) -> LinearModel:
    """Fit by gradient steps with a rate for each feature, on the features that
    tell the classes apart. Both classes weigh the same."""
    model = LinearModel(np.zeros(FEATURES, np.float32), np.zeros(numbers.shape[1]), 0.0)
    share = labels.mean() if len(labels) else 0.0
    if share in (0.0, 1.0):
        model.bias = -30.0 if share == 0 else 30.0
        return model
    weight = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / len(labels)
    sizes = np.array([len(f) for f in features])
    flat = np.concatenate(features)
    inside = np.bincount(flat, np.repeat(labels, sizes), FEATURES)
    both = np.bincount(flat, minlength=FEATURES)
    spread = np.sqrt(np.maximum(both * (1 - both / len(labels)) * share * (1 - share), 1))
    telling = np.abs(inside - both * share) >= LEAST_DIFFERENCE * spread
    seen = np.full(FEATURES, 1e-8)
    seen_rest = np.full(numbers.shape[1] + 1, 1e-8)
    for _ in range(STEPS):
        error = (model.probability(features, numbers) - labels) * weight
        slope = np.bincount(flat, np.repeat(error, sizes), FEATURES)
        seen += slope ** 2
        model.weights -= telling * (RATE * slope / np.sqrt(seen)).astype(np.float32)
        rest = np.append(error @ numbers, error.sum())
        seen_rest += rest ** 2
        rest = RATE * rest / np.sqrt(seen_rest)
        model.numbers -= rest[:-1]
        model.bias -= rest[-1]
    return model


@dataclass
class ClassifierChain:
    """One linear model for each category, in order."""

    categories: tuple[str, ...]
    models: list[LinearModel] = field(default_factory=list)

    def fit(self, features: Sequence[np.ndarray], labels: np.ndarray) -> ClassifierChain:
        """``labels`` has a column of 0 and 1 for each category."""
        fold = np.arange(len(features)) % FOLDS
        earlier = np.zeros((len(features), 0))
        for k in range(len(self.categories)):
            self.models.append(fit_linear(features, earlier, labels[:, k]))
            if k + 1 < len(self.categories):
                guess = np.zeros(len(features))
                for out in range(FOLDS):
                    rest, held = np.flatnonzero(fold != out), np.flatnonzero(fold == out)
                    model = fit_linear([features[i] for i in rest], earlier[rest], labels[rest, k])
                    guess[held] = model.probability([features[i] for i in held], earlier[held])
                earlier = np.column_stack([earlier, guess])
        return self

    def probabilities(self, features: Sequence[np.ndarray]) -> np.ndarray:
        found = np.zeros((len(features), 0))
        for model in self.models:
            found = np.column_stack([found, model.probability(features, found)])
        return found


def fit_toxicity(docs: DataFrame, labels: DataFrame, categories: dict[str, str], id_column: str = "doc_id", text_column: str = "text",
                 most: int = SAMPLE_DOCUMENTS) -> ClassifierChain:
    """Learn ``categories``, in their order, each given as an SQL condition on ``labels``.

    About ``most`` documents of each combination of labels are used. Documents
    without a text or with an unknown (null) label are left out. Without any
    labelled document, every probability is 0.
    """
    known = labels.select(F.col(id_column).alias("key"), F.array(*[F.expr(c).cast("int") for c in categories.values()]).alias("labels"))
    known = known.filter(F.forall("labels", lambda x: x.isNotNull())).withColumn("kind", F.array_join("labels", ""))
    sample = bounded_sample(known, "kind", "key", most).dropDuplicates(["key"])
    texts = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")).filter("text IS NOT NULL")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([f.tolist() for f in text_features(batch.column(2))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.string()), batch.column(1), found], ["key", "labels", "features"])

    # The sample has a proven bound, so it may go to every executor and its features to the driver.
    table = texts.join(F.broadcast(sample), "key").select(F.col("key").cast("string").alias("key"), "labels", "text").mapInArrow(
        extract, "key string, labels array<int>, features array<int>").toArrow().sort_by("key")
    features = [np.asarray(f.values) for f in table.column("features")]
    wanted = np.array(table.column("labels").to_pylist(), float).reshape(len(features), len(categories))
    return ClassifierChain(tuple(categories)).fit(features, wanted)


def score_toxicity(docs: DataFrame, chain: ClassifierChain, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the probability of each category, one row per input row.

    A null or empty text, or one without words, has probability 0 for all.
    Other columns are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = list(text_features(batch.column(1)))
            found = chain.probabilities(features) * (np.array([len(f) for f in features]) > 0)[:, None]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x) for x in found.T]], ["doc_id", *chain.categories])

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        score, ", ".join(["doc_id long", *[f"`{c}` double" for c in chain.categories]]))


def without_toxic(docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs``, all columns as they are, less the rows whose text has ``category``
    with a probability of at least ``threshold``."""
    which = chain.categories.index(category)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = list(text_features(batch.column(text_column)))
            found = chain.probabilities(features)[:, which] >= threshold
            yield batch.filter(pa.array([not x or not len(f) for x, f in zip(found, features, strict=True)], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
