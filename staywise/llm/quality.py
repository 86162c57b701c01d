"""How good a document is, by vote of the most similar labelled documents.

Texts become latent-semantic vectors: counts of byte trigrams and of words that repeat the
one before, weighted by how rare each is, projected on the main directions of a sample. Every document is compared exactly with
all labelled vectors, in blocks, and its nearest neighbours vote by their similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_texts
from .words import Words, buckets, text_bytes, trigrams

_BITS = 11
#: How much repeated words weigh against a trigram.
_REPEATS = 4


@dataclass(frozen=True)
class QualityModel:
    """Labelled ``vectors`` with the ``votes`` of each, and how a text becomes a vector."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    votes: np.ndarray
    neighbours: int

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Weighted share of label 1 among the nearest neighbours of each row of trigram counts."""
        if not len(self.votes):
            return np.full(len(counts), 0.5)
        near = _unit(_unit(_damped(counts) * self.rarity) @ self.directions) @ self.vectors.T
        best = np.argpartition(-near, min(self.neighbours, len(self.votes)) - 1, axis=1)[:, : self.neighbours]
        weights = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6).astype(float) ** 8
        return np.minimum((weights * self.votes[best]).sum(1) / weights.sum(1), 1)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, rows: int = 4_000, dimensions: int = 64, neighbours: int = 25
) -> QualityModel:
    """Learn from at most ``rows`` rows of ``labels`` (``doc_id``, ``label`` 0 or 1), drawn by hash, and their texts.

    The model then holds at most ``2 * rows * dimensions`` numbers. Labels that are NULL, or whose
    document is missing, teach nothing. Without any that does, every text gets the score 0.5.
    """
    known = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    table = labelled_texts(docs, known, rows).select("text", "label").toArrow()
    if not len(table):
        return QualityModel(np.empty(0), np.empty((0, 0)), np.empty((0, 0)), np.empty(0), neighbours)
    counts = np.concatenate([c for x in table["text"].chunks for c in _trigram_counts(x)])
    damped = _damped(counts)
    rarity = np.log((1 + len(damped)) / (1 + (damped > 0).sum(0))).astype(np.float32) + 1
    weighted = _unit(damped * rarity)
    _, directions = np.linalg.eigh(weighted.T @ weighted)
    directions = directions[:, : -dimensions - 1 : -1]
    return QualityModel(rarity, directions, _unit(weighted @ directions), table["label"].to_numpy(), neighbours)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Likelihood (0 to 1) that the text has label 1. A text that is NULL is scored like an empty one."""
    score = lambda texts: pa.array(np.concatenate([np.empty(0), *(model.scores(c) for c in _trigram_counts(texts))]), pa.float64())
    return F.arrow_udf(lambda texts: score(texts), "double")(text.cast("string"))


def _trigram_counts(texts: pa.Array):
    """Counts for runs of documents, one row each.

    The last columns count the words that repeat the one before, and tell empty texts apart.
    """
    size = 1 << _BITS
    for _, data, offsets in text_bytes(texts):
        lengths = np.diff(offsets)
        rows = np.repeat(np.arange(len(lengths)) * size, lengths)
        counts = np.bincount(rows + buckets(trigrams(data), _BITS), minlength=len(lengths) * size).reshape(-1, size)
        words = Words(data, offsets)
        same = np.append(0, np.cumsum(words.hashes[1:] == words.hashes[:-1]))
        first, last = words.bounds[:-1], np.maximum(words.bounds[1:] - 1, words.bounds[:-1])
        repeats = np.where(last > first, same[np.minimum(last, len(same) - 1)] - same[np.minimum(first, len(same) - 1)], 0)
        yield np.column_stack((counts, repeats, lengths == 0)).astype(np.float32)


def _damped(counts: np.ndarray) -> np.ndarray:
    damped = np.log1p(counts)
    damped[:, -2] *= _REPEATS
    return damped


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)
