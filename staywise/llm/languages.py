"""The language of each word and document, also where a text changes language.

A linear-chain conditional random field: each word scores for each language by its
spelling (the word itself as in a lexicon, its first and last letters, and all runs of
three bytes), and learned transitions say how likely the next word is to change the
language. Forward-backward then gives each word's probabilities within its whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import bounded_sample
from .words import NO_LETTER, Words, buckets, text_bytes, trigrams

_BITS = 16
_PIECE = 12


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` of feature buckets and ``changes`` from one word's language to the next, as logarithms."""

    languages: list[str]
    scores: np.ndarray
    changes: np.ndarray

    def word_probabilities(self, words: Words) -> np.ndarray:
        """One row for each word, one column for each language."""
        own, grams = _features(words)
        first = np.zeros(len(own), bool)
        first[words.bounds[words.bounds < len(own)]] = True
        fits = _fits(self.scores, own, grams, words.begins)
        before, after = _messages(fits, np.exp(self.changes), first)
        joint = before * fits * after
        return joint / sum(joint.T)[:, None]


def train_language_model(labelled: DataFrame, rows: int = 2_000, pieces: int = 10_000, passes: int = 30) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``rows`` documents, drawn by hash of ``doc_id``.

    Their texts are cut into pieces of a few words. At most ``pieces``, in equal parts for
    each language as far as there are so many, form one shuffled sequence that changes
    language often, from which the transitions are learned. Rows without text or language
    teach nothing; without any rows the model knows no language.
    """
    known = labelled.select("doc_id", F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    table = bounded_sample(known, rows).select("text", "lang").toArrow()
    languages = sorted(set(table["lang"].to_pylist()))
    texts = table["text"].combine_chunks()
    whole = texts.cast(pa.large_string()) if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    _, data, offsets = next(text_bytes(whole, max_bytes=1 << 62), (0, np.empty(0, np.uint8), np.zeros(1, np.int64)))
    words = Words(data, offsets, NO_LETTER)
    truth = np.repeat([languages.index(x) for x in table["lang"].to_pylist()], np.diff(words.bounds)).astype(int)

    random = np.random.default_rng(0)
    starts = np.arange(0, len(truth), _PIECE)
    chosen = [random.permutation(starts[truth[starts] == k])[: pieces // max(1, len(languages))] for k in range(len(languages))]
    order = random.permutation(np.concatenate([np.empty(0, int), *chosen]))
    at = (order[:, None] + np.arange(_PIECE)).ravel()
    return _fit(words, truth, at[at < len(truth)], languages, passes)


def document_language(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, which most words of the text are in, and ``score``, their expected share (0 to 1).

    Texts that are NULL or have no letters get ``und`` and 0, as all texts do from a model without languages.
    """
    found = F.arrow_udf(lambda texts: _document_languages(texts, model), "struct<lang:string,score:double>")
    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    text = text.cast("string")
    return F.when(text.rlike(r"\p{L}"), found(text)).otherwise(unknown) if model.languages else unknown


def language_spans(text: Column, model: LanguageModel) -> Column:
    """Stretches of words in one language: an array of ``start``, ``stop`` (character offsets) and ``lang``; empty without words."""
    return F.arrow_udf(lambda texts: _spans(texts, model), "array<struct<start:int,stop:int,lang:string>>")(text.cast("string"))


def _features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word itself and its affixes, and of the byte trigrams that start in it."""
    codes = trigrams(words.letters)
    ends = np.append(words.begins[1:], len(codes))
    last = np.maximum(ends - 3, words.begins)
    grams = buckets(codes, _BITS)
    own = [(words.hashes >> np.uint64(64 - _BITS)).astype(np.uint32), buckets(codes[words.begins], _BITS, 1), buckets(codes[last], _BITS, 2)]
    return np.stack(own, axis=1), grams


def _fits(scores: np.ndarray, own: np.ndarray, grams: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """How well each word fits each language, as factors of at most 1."""
    total = sum(scores[column] for column in own.T) + np.add.reduceat(scores[grams], begins)
    return np.exp(np.maximum(total - np.maximum.reduce([*total.T])[:, None], -50.0)).astype(float)


def _messages(fits: np.ndarray, changes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What all earlier and all later words of its text say about each word."""
    return _passed_on(fits, changes, first), _passed_on(fits[::-1], changes.T, np.append(True, first[:0:-1]))[::-1]


def _passed_on(fits: np.ndarray, changes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The message that reaches each word of a chain; a ``first`` word gets none from the text before it.

    The chain is cut into stretches that run side by side. Each then starts again from what
    the one before it has passed on, until that no longer changes. Words say so much about
    their language that this takes a few turns.
    """
    count, size = fits.shape
    length = 2 * int(count**0.5) + 1
    gap = -count % length
    fits = np.ascontiguousarray(np.concatenate((fits, np.ones((gap, size)))).reshape(-1, length, size).swapaxes(0, 1))
    first = np.append(first, np.ones(gap, bool)).reshape(-1, length).T[:, :, None]
    messages, entering = np.empty_like(fits), np.ones(fits.shape[1:])
    while True:
        message = entering
        for k in range(length):
            messages[k] = np.where(first[k], 1.0, message)
            message = (messages[k] * fits[k]) @ changes
            message /= message @ np.ones((size, 1))
        passed = np.concatenate((np.ones((1, size)), message[:-1]))
        if np.allclose(passed, entering, rtol=0, atol=1e-9):
            return messages.swapaxes(0, 1).reshape(-1, size)[:count]
        entering = passed


def _fit(words: Words, truth: np.ndarray, at: np.ndarray, languages: list[str], passes: int) -> LanguageModel:
    """Maximise the sequence's likelihood by gradient steps that adapt to each weight (Adam)."""
    size = len(languages)
    weights = [np.zeros((1 << _BITS, size)), np.zeros((size, size))]
    if size == 0 or len(at) < 2:
        return LanguageModel(languages, *weights)
    own, grams = _features(words)
    lengths = np.diff(np.append(words.begins, len(grams)))[at]
    begins = np.cumsum(lengths) - lengths
    grams = grams[np.repeat(words.begins[at] - begins, lengths) + np.arange(lengths.sum())]
    own, truth = own[at], truth[at]
    used = np.concatenate((own.ravel(), grams))
    observed = np.zeros((size, size))
    np.add.at(observed, (truth[:-1], truth[1:]), 1)
    first = np.arange(len(at)) == 0
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, passes + 1):
        fits, changes = _fits(weights[0], own, grams, begins), np.exp(weights[1])
        before, after = _messages(fits, changes, first)
        error = -before * fits * after
        error /= -error.sum(1, keepdims=True)
        error[np.arange(len(at)), truth] += 1
        left, right = (before * fits)[:-1], (fits * after)[1:]
        expected = changes * (left.T @ (right / (left @ changes * right).sum(1, keepdims=True)))
        slopes = [
            np.stack([np.bincount(used, np.concatenate((np.repeat(e, own.shape[1]), np.repeat(e, lengths))), 1 << _BITS) for e in error.T], axis=1),
            observed - expected,
        ]
        for w, slope, mean, square in zip(weights, slopes, means, squares):
            slope = slope / len(at) - 1e-6 * w
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LanguageModel(languages, weights[0].astype(np.float32), weights[1])


def _document_languages(texts: pa.Array, model: LanguageModel) -> pa.Array:
    best, scores = [], []
    for _, data, offsets in text_bytes(texts):
        words = Words(data, offsets, NO_LETTER)
        sums = np.zeros((len(offsets) - 1, len(model.languages)))
        if len(words.hashes):
            np.add.at(sums, np.repeat(np.arange(len(sums)), np.diff(words.bounds)), model.word_probabilities(words))
        best.append(sums.argmax(1))
        scores.append(sums.max(1) / np.maximum(np.diff(words.bounds), 1))
    names = np.array(model.languages, object)[np.concatenate([np.empty(0, int), *best])]
    scores = np.minimum(np.concatenate([np.empty(0), *scores]), 1)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])


def _spans(texts: pa.Array, model: LanguageModel) -> pa.Array:
    spans = []
    for _, data, offsets in text_bytes(texts):
        words = Words(data, offsets, NO_LETTER)
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        best = model.word_probabilities(words).argmax(1) if len(words.hashes) and model.languages else np.empty(0, int)
        for first, stop, begin in zip(words.bounds, words.bounds[1:], offsets):
            stop = min(stop, len(best))
            cuts = first + np.flatnonzero(np.diff(best[first:stop], prepend=-1))
            spans.append([
                {"start": int(chars[words.starts[a]] - chars[begin]), "stop": int(chars[words.ends[b - 1]] - chars[begin]), "lang": model.languages[best[a]]}
                for a, b in zip(cuts, [*cuts[1:], stop])
            ])
    return pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("lang", pa.string())])))
