"""Quality classifier: logistic regression on hashed word n-grams.

Words and pairs of words are hashed into ``2 ** BITS`` weights, which
follow-the-regularised-leader updates train one document at a time.  A score
is one sparse dot product.  Case is kept, as shouting is a sign of quality.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame

from ledgerflow.llm.documents import labelled_sample, map_texts
from ledgerflow.llm.word_hashing import shingle_hashes, word_hashes

BITS = 18
#: At most so many labelled documents of each class train the model.
PER_CLASS = 5_000
PASSES = 4
#: Scores from here on mean good quality.
THRESHOLD = 0.3
_SHIFT = np.uint64(64 - BITS)


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features: square roots of counts, scaled
    to length 1, and a constant at place 0."""
    words = word_hashes(text, fold=False)
    grams = np.concatenate((words, shingle_hashes(words, 2))) if len(words) > 1 else words
    places, counts = np.unique(grams >> _SHIFT, return_counts=True)
    values = np.sqrt(counts)
    values /= np.sqrt((values ** 2).sum()) if len(values) else 1
    return np.append(places.astype(np.int64) + 1, 0), np.append(values, 1.0)


def sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(x, -40, 40))))


def train(examples: list[tuple[tuple[np.ndarray, np.ndarray], int]], passes: int = PASSES, alpha: float = 3.0,
          beta: float = 1.0, l1: float = 0.02, l2: float = 0.1, threshold: float = THRESHOLD, seed: int = 5) -> np.ndarray:
    """Weights after ``passes`` over the examples in seeded orders.  The
    classes are weighed so that a text equally typical of both scores
    ``threshold``, whatever their numbers."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    positive = sum(label for _, label in examples)
    weight = [len(examples) * (1 - threshold) / max(len(examples) - positive, 1), len(examples) * threshold / max(positive, 1)]

    def weights(at) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for k in order.permutation(len(examples)):
            (places, values), label = examples[k]
            w = weights(places)
            gradient = (sigmoid(w @ values) - label) * weight[label] * values
            step = (np.sqrt(n[places] + gradient ** 2) - np.sqrt(n[places])) / alpha
            z[places] += gradient - step * w
            n[places] += gradient ** 2
    return weights(slice(None)).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, training: Column, label: str = "quality",
                per_class: int = PER_CLASS) -> np.ndarray:
    """Trains on the bounded sample of labelled documents that ``training``, a
    condition on ``doc_id``, allows.  Without labels all weights are 0."""
    def learn(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = sorted(((doc_id, text.encode("utf-8", "replace"), y) for batch in batches
                           for doc_id, text, y in batch.itertuples(index=False)), key=lambda e: e[:2])
        yield pd.DataFrame({"weights": [train([(features(text), y) for _, text, y in examples]).tobytes()]})

    # The sample is bounded, so one task can learn from it in order.
    sample = labelled_sample(docs, labels, label, training, per_class).repartition(1)
    model = sample.mapInPandas(learn, "weights binary").collect()
    return np.frombuffer(bytes(model[0][0]), np.float32) if model else np.zeros((1 << BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id`` and ``score``, near 1 for good texts, of every whole text.
    Null and empty texts get the score of the constant alone."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def make():
        w = shared.value

        def score(text: bytes) -> tuple[float]:
            places, values = features(text)
            return (sigmoid(w[places] @ values),)
        return score

    return map_texts(docs, make, "score double")
