"""Toxicity by a classifier chain of linear models.

Categories are predicted one after another. Each model sees the words of a
document and the probabilities of the categories before it. In training these
probabilities come from models that did not see the document (out-of-fold), so
later models learn how far earlier ones can be trusted. The models are fitted on
a bounded sample of labelled documents; all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
FOLDS = 3
WORD = regex.compile(r"\w+")


class Linear(NamedTuple):
    """A logistic model: a weight for each hashed word and each earlier category."""

    words: np.ndarray
    earlier: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        score = np.bincount(rows, self.words[columns], len(earlier)) + earlier @ self.earlier + self.bias
        return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def word_features(text: str | None) -> np.ndarray:
    """The distinct words of a text, lower-cased and hashed."""
    words = set(WORD.findall((text or "").lower()))
    return np.unique(np.array([xxhash.xxh32_intdigest(w) % FEATURES for w in words], dtype=np.int64))


def _sparse(features: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    return rows, np.concatenate([*features, np.zeros(0, np.int64)]).astype(np.int64)


def fit(rows: np.ndarray, columns: np.ndarray, earlier: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 120) -> Linear:
    """Fits a logistic model by scaled gradient steps with momentum."""
    found = np.bincount(columns, minlength=FEATURES)
    model = [np.zeros(FEATURES), np.zeros(earlier.shape[1]), float(np.log((labels.mean() + 1e-6) / (1 - labels.mean() + 1e-6)))]
    speed = [np.zeros(FEATURES), np.zeros(earlier.shape[1]), 0.0]
    per_row = max(1.0, len(columns) / max(1, len(labels)))
    scale = [1 / (np.sqrt(found * per_row) + penalty), 1 / (0.25 * len(labels) + penalty), 1 / (0.25 * len(labels) + penalty)]
    for _ in range(steps):
        error = Linear(*model).probability(rows, columns, earlier) - labels
        slopes = [np.bincount(columns, error[rows], FEATURES) + penalty * model[0], earlier.T @ error + penalty * model[1], error.sum()]
        for i in range(3):
            speed[i] = 0.8 * speed[i] - 0.3 * scale[i] * slopes[i]
            model[i] = model[i] + speed[i]
    return Linear(*model)


class Chain(NamedTuple):
    """Models of the categories in order, with the probability from which each is assigned."""

    models: list[Linear]
    thresholds: list[float]

    def probabilities(self, features: Sequence[np.ndarray]) -> np.ndarray:
        rows, columns = _sparse(features)
        earlier = np.zeros((len(features), 0))
        for model in self.models:
            earlier = np.column_stack([earlier, model.probability(rows, columns, earlier)])
        return earlier


def best_threshold(probability: np.ndarray, labels: np.ndarray) -> float:
    """The probability from which assigning the category has the best F1."""
    order = np.argsort(-probability, kind="stable")
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(1, labels.sum()))
    at = int(np.argmax(f1))
    following = probability[order[at + 1]] if at + 1 < len(order) else 0.0
    return float((probability[order[at]] + following) / 2)


def fit_chain(features: Sequence[np.ndarray], labels: np.ndarray, least_documents: int = 5) -> Chain:
    """The chain for labels (documents, categories) of 0 and 1."""
    rows, columns = _sparse(features)
    common = np.bincount(columns, minlength=FEATURES)[columns] >= least_documents
    rows, columns = rows[common], columns[common]
    fold = np.arange(len(features)) % FOLDS
    earlier = np.zeros((len(features), 0))
    models, thresholds = [], []
    for category in labels.T:
        held_out = np.zeros(len(features))
        for number in range(FOLDS):
            seen = fold != number
            used = seen[rows]
            place = np.cumsum(seen) - 1
            model = fit(place[rows[used]], columns[used], earlier[seen], category[seen])
            held_out[~seen] = model.probability(rows, columns, earlier)[~seen]
        models.append(fit(rows, columns, earlier, category))
        thresholds.append(best_threshold(held_out, category))
        earlier = np.column_stack([earlier, held_out])
    return Chain(models, thresholds)


def toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_labelled: int = 12_000) -> DataFrame:
    """The probability of each category and whether it is assigned, for every document.

    ``labels`` has ``doc_id`` and a 0/1 column per category; rows with a NULL are
    not used. At most ``max_labelled`` labelled documents are fitted on, chosen by
    a hash of their id. Returns ``doc_id`` and for each category ``<category>`` and
    ``<category>_probability``. NULL and empty texts are scored without words.
    Without labels nothing is assigned.
    """

    @F.pandas_udf("array<long>")
    def features_of(texts):
        return texts.map(word_features)

    ids = F.col("doc_id").cast("long").alias("doc_id")
    sample = (
        labels.select(ids, *[F.col(c).cast("double") for c in categories])
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    table = (
        docs.select(ids, F.col("text").cast("string"))
        .join(F.broadcast(sample), "doc_id")
        .select("doc_id", features_of("text").alias("features"), *categories)
        .toArrow()
        .sort_by("doc_id")
    )
    known = [f.values.to_numpy().astype(np.int64) for f in table.column("features")]
    wanted = np.column_stack([table.column(c).to_numpy() for c in categories])
    chain = fit_chain(known, wanted) if known else None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                rows = batch.slice(at, 1_000)
                found = [word_features(text) for text in rows.column(1).to_pylist()]
                p = chain.probabilities(found) if chain else np.zeros((len(found), len(categories)))
                limits = chain.thresholds if chain else [1.0] * len(categories)
                columns = [rows.column(0)]
                for i, limit in enumerate(limits):
                    columns += [pa.array(p[:, i] >= limit), pa.array(p[:, i])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", *[name for c in categories for name in (c, f"{c}_probability")]]
    schema = "doc_id long, " + ", ".join(f"`{c}` boolean, `{c}_probability` double" for c in categories)
    return docs.select(ids, F.col("text").cast("string")).mapInArrow(score, schema)
