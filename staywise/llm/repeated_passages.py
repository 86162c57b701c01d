"""Passages that repeat across documents, wherever they stand in a text.

Texts are cut into paragraphs of whole sentences, or of runs of words where there are no full stops. Where a paragraph begins depends only on
the words around, so a passage is cut alike in every document that has it. MinHash keys in
bands bring similar paragraphs together, their exact Jaccard similarity decides, and of
each connected group the first occurrence is kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.sifting import sift
from .near_duplicates import Similarity, are_few, linked_in_buckets
from .words import Words, mix, text_bytes

#: A paragraph has this many words or a few more, to the end of its last sentence.
MIN_WORDS = 16
#: Of the sentences that begin within so many words, at least one begins a paragraph.
_REACH = 16
#: Sentences with more words than this are cut before one in so many words.
_LONG_SENTENCE, _CUT_ONE_IN = 80, 12
_ROWS = 2

_PARAGRAPH = "doc_id long, start int, stop int, print long"


def bands_for(similarity: Similarity, recall: float = 0.99) -> int:
    """The fewest bands of ``_ROWS`` MinHash values that bring ``recall`` of pairs at the threshold together."""
    return math.ceil(math.log(1 - recall) / math.log(1 - (similarity.percent / 100) ** _ROWS))


def repeated_passages(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Paragraphs of at least ``MIN_WORDS`` words that are similar to an earlier one.

    Returns a row for each that can go: ``doc_id``, ``start`` and ``stop`` (character offsets;
    those of neighbours may overlap) and ``kept_doc_id``, the document with the smallest id
    that has a paragraph of the group. Texts that are NULL or shorter have no paragraphs. Rows
    that repeat a ``doc_id`` count as one document. An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    known, cut = texts.filter("doc_id is not null"), partial(_paragraphs, words=similarity.words)
    paragraphs = known.mapInArrow(cut, _PARAGRAPH)
    first = F.min(F.struct("doc_id", "start", "stop")).alias("first")
    classes = paragraphs.groupBy("print").agg(first, F.count("*").alias("copies")).checkpoint()

    def texts_of(prints: DataFrame) -> DataFrame:
        places = sift(classes, prints, "print").join(prints, "print", "left_semi").select("print", "first.*").checkpoint()
        if are_few(places):
            said = F.expr("substring(text, start + 1, stop - start)").alias("text")
            return texts.join(F.broadcast(places), "doc_id").select("print", said)
        every = known.mapInArrow(partial(cut, said=True), f"{_PARAGRAPH}, text string")
        return sift(every, places, "print", "doc_id", "start").select("print", "text")

    keys = known.mapInArrow(partial(cut, bands=bands_for(similarity)), f"{_PARAGRAPH}, keys array<long>")
    keys = keys.select(F.explode("keys").alias("key"), "print")
    groups = connected_components(linked_in_buckets(keys, texts_of, similarity)).withColumnRenamed("node", "print")
    linked = sift(classes, groups, "print").join(groups, "print").select("print", "first", "component")
    kept = linked.groupBy("component").agg(F.min("first").alias("kept"))
    kept = linked.join(kept, "component").select("print", "kept")
    copied = classes.filter("copies > 1").join(groups, "print", "left_anti").select("print", F.col("first").alias("kept"))
    kept = kept.union(copied).checkpoint()
    found = sift(paragraphs, kept, "print").join(kept, "print")
    return found.filter(F.struct("doc_id", "start", "stop") != F.col("kept")).select(
        "doc_id", "start", "stop", F.col("kept.doc_id").alias("kept_doc_id")
    ).distinct()


def _paragraphs(batches: Iterator[pa.RecordBatch], words: int, bands: int = 0, said: bool = False) -> Iterator[pa.RecordBatch]:
    """The paragraphs of each text with a fingerprint of their shingles; on demand with one MinHash key for each band, or their text."""
    factors = mix(np.arange(1, bands * _ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for row, data, offsets in text_bytes(batch["text"]):
            found = Words(data, offsets)
            owner, begins, stops = _cuts(found, data)
            if not len(begins):
                continue
            size = stops - begins - words + 1
            edges = np.cumsum(size) - size
            at = np.repeat(begins - edges, size) + np.arange(size.sum())
            shingles = mix(sum(found.hashes[at + k] * np.uint64(2 * k + 3) for k in range(words)))
            prints = mix(np.add.reduceat(mix(shingles), edges) + size.astype(np.uint64))
            chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            base = chars[offsets[owner]]
            first, end = found.starts[begins], found.ends[stops - 1]
            columns = {
                "doc_id": batch["doc_id"].take(pa.array(row + owner)),
                "start": pa.array(chars[first] - base, pa.int32()),
                "stop": pa.array(chars[end] - base, pa.int32()),
                "print": pa.array(prints.view(np.int64)),
            }
            if bands:
                least = np.stack([np.minimum.reduceat(shingles * f, edges) for f in factors], axis=1)
                keys = mix(least[:, ::2] + mix(least[:, 1::2] + np.arange(bands, dtype=np.uint64)))
                columns["keys"] = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * bands, pa.int32()), pa.array(keys.view(np.int64).ravel()))
            if said:
                columns["text"] = _slices(data, first, end)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.StringArray:
    """The UTF-8 text between each start and end; they may overlap."""
    bounds = np.append(0, np.cumsum(ends - starts))
    letters = data[np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1])]
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters))


def _cuts(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first word and end of each paragraph.

    A sentence of one word belongs to the one before. Where a sentence is longer than ``_LONG_SENTENCE`` words, as in
    text without full stops, it is also cut before some words, chosen by their hash. Of paragraphs with the same end only
    the shortest counts, so that those of one text aren't similar just because they overlap.
    """
    count = len(words.hashes)
    if not count:
        return (np.empty(0, int),) * 3
    breaks = np.append(0, np.cumsum(data == ord("\n")))
    opens = np.ones(count + 1, bool)
    opens[1:-1] = np.isin(data[words.ends[:-1] - 1], list(b".!?")) | (breaks[words.starts[1:]] > breaks[words.ends[:-1]])
    opens[:-1] &= ~opens[1:]
    opens[words.bounds] = True

    following = np.append(words.hashes, np.zeros(2, np.uint64))
    order = mix(following[:-2] + following[1:-1] * np.uint64(3) + following[2:] * np.uint64(5))
    lengths = np.diff(np.flatnonzero(opens))
    opens[:-1] |= np.repeat(lengths > _LONG_SENTENCE, lengths) & (order % np.uint64(_CUT_ONE_IN) == 0)
    starts = np.flatnonzero(opens)
    order[~opens[:-1]] = np.iinfo(np.uint64).max
    lowest = _sliding(np.minimum, np.append(order, np.full(_REACH, np.iinfo(np.uint64).max)), _REACH)[:count]
    highest = _sliding(np.maximum, np.append(np.zeros(_REACH - 1, np.uint64), lowest), _REACH)[:count]
    begins = np.flatnonzero(opens[:-1] & (order == highest))

    after = np.searchsorted(starts, begins + MIN_WORDS)
    stops = np.append(starts, count + 1)[after]
    owner = np.searchsorted(words.bounds, begins, "right") - 1
    whole = (stops <= words.bounds[owner + 1]) & (stops != np.append(stops[1:], 0))
    return owner[whole], begins[whole], stops[whole]


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``pick`` of each value and those after it, ``width`` in all; as long as there are so many."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:])
        reach += step
    return values
