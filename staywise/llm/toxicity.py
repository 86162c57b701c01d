"""Toxic documents by category, with a chain of linear classifiers.

Categories overlap, and one makes another likelier. So each category's model also sees
the probabilities that the models before it gave. For training these come from models
that were fitted without the document, or later models would trust them too much.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .words import NO_LETTER, Words, text_bytes

_FOLDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the telling ``words``, and for each category the weights of them, of earlier categories and of 1."""

    categories: list[str]
    words: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, present: np.ndarray) -> np.ndarray:
        """One column for each category, from whether each word is present."""
        found = np.empty((len(present), 0))
        for weights in self.weights:
            found = np.column_stack((found, _sigmoid(_inputs(present, found) @ weights)))
        return found


def train_toxicity_model(docs: DataFrame, labels: DataFrame, categories: Sequence[str], rows: int = 10_000) -> ToxicityModel:
    """Learn the ``categories``, columns of ``labels`` with 0 or 1 for each ``doc_id``, in this order.

    At most ``rows`` labels are used, drawn by hash. Rows with a NULL label, or whose document
    is missing, teach nothing. A category without examples, as in an empty table, gets probability 0.
    Copies of a text are in the same fold.
    """
    known = labels.select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories)).dropna()
    table = labelled_texts(docs, known, rows).select("text", *categories).toArrow()
    truth = np.column_stack([table[c].to_numpy() for c in categories]) > 0
    owners, hashes, first = [np.empty(0, int)], [np.empty(0, np.uint64)], 0
    for chunk in table["text"].chunks:
        for start, rows_, words in _distinct_words(chunk):
            owners.append(first + start + rows_)
            hashes.append(words)
        first += len(chunk)
    words, owners = np.concatenate(hashes), np.concatenate(owners)
    telling = _telling_words(words, owners, truth)
    present = _presence(words, owners, telling, len(truth))

    weights, honest = [], np.empty((len(truth), 0))
    folds = np.array([crc32(text.as_buffer()) % _FOLDS for text in table["text"]], int)
    for column in truth.T:
        inputs, unseen = _inputs(present, honest), np.zeros(len(truth))
        for fold in range(_FOLDS):
            out = folds == fold
            unseen[out] = _sigmoid(inputs[out] @ _logistic(inputs[~out], column[~out]))
        weights.append(_logistic(inputs, column))
        honest = np.column_stack((honest, unseen))
    return ToxicityModel(list(categories), telling, weights)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct with the probability of each category. A text that is NULL or has no words is judged as one without telling words."""
    fields = ",".join(f"`{c}`:double" for c in model.categories)
    return F.arrow_udf(lambda texts: _judge(texts, model), f"struct<{fields}>")(text.cast("string"))


def _judge(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    present = np.zeros((len(texts), len(model.words)), bool)
    for start, rows, words in _distinct_words(texts, model.words):
        present[start + rows, np.searchsorted(model.words, words)] = True
    return pa.StructArray.from_arrays([pa.array(p) for p in model.probabilities(present).T], model.categories)


def _distinct_words(texts: pa.Array, wanted: np.ndarray | None = None):
    """For runs of documents: number of the first, then row and hash of each distinct word (of the ``wanted`` ones)."""
    for start, data, offsets in text_bytes(texts):
        words = Words(data, offsets, NO_LETTER)
        rows, hashes = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds)), words.hashes
        if wanted is not None:
            kept = np.isin(hashes, wanted)
            rows, hashes = rows[kept], hashes[kept]
        order = np.lexsort((hashes, rows))
        rows, hashes = rows[order], hashes[order]
        new = np.ones(len(rows), bool)
        new[1:] = (np.diff(rows) != 0) | (hashes[1:] != hashes[:-1])
        yield start, rows[new], hashes[new]


def _telling_words(words: np.ndarray, owners: np.ndarray, truth: np.ndarray, most: int = 200) -> np.ndarray:
    """Words whose share of documents differs between labels by over 5 standard errors: the ``most`` telling of each category."""
    names, index, totals = np.unique(words, return_inverse=True, return_counts=True)
    telling = [np.empty(0, np.uint64)]
    for column in truth.T:
        hits, share = np.bincount(index, column[owners], len(names)), column.sum() / max(len(column), 1)
        spread = np.sqrt(totals * share * (1 - share) * (1 - totals / max(len(truth), 1))) + 0.5
        surprise = np.abs(hits - totals * share) / spread
        best = np.argsort(-surprise)[:most]
        telling.append(names[best[surprise[best] > 5]])
    return np.unique(np.concatenate(telling))


def _presence(words: np.ndarray, owners: np.ndarray, telling: np.ndarray, rows: int) -> np.ndarray:
    kept = np.isin(words, telling)
    present = np.zeros((rows, len(telling)), bool)
    present[owners[kept], np.searchsorted(telling, words[kept])] = True
    return present


def _inputs(present: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    return np.column_stack((present, earlier, np.ones(len(present)))).astype(float)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.where(x == -np.inf, 0.0, 1 / (1 + np.exp(-np.clip(x, -30, 30))))


def _logistic(inputs: np.ndarray, truth: np.ndarray, steps: int = 12) -> np.ndarray:
    """Weights of a regularised logistic regression, by Newton's method."""
    weights, penalty = np.zeros(inputs.shape[1]), np.full(inputs.shape[1], 0.5)
    if not truth.any():
        weights[-1] = -np.inf  # nothing to learn from: the probability is 0
        return weights
    for _ in range(steps):
        guess = _sigmoid(inputs @ weights)
        slope = inputs.T @ (guess - truth) + penalty * weights
        curve = (inputs * (guess * (1 - guess))[:, None]).T @ inputs + np.diag(penalty)
        weights -= np.linalg.solve(curve, slope)
    return weights
