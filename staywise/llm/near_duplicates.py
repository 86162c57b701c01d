"""Documents whose sets of word shingles are nearly equal.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. Equal sets are found by a fingerprint. For the others, each set becomes a
sketch: its shingles are dealt to parts by their hash, and each part holds the XOR of
its shingles' hashes. One differing shingle changes one part at most, so the number of
differing parts never exceeds the size of the symmetric difference. The threshold bounds
that difference for documents of a size band; with more parts than the bound, two linked
documents agree in whole parts, and equal parts are joined, so no link is missed. Parity
sketches of single bits then rule out pairs that differ too much, and exact similarity
decides on the others. Only for these are texts brought together.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..operators.sifting import sift
from .words import Words, mix, text_bytes


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100 between sets of ``words``-word shingles."""

    words: int = 5
    percent: int = 80

    def largest(self, size: int) -> int:
        """Size of the largest set that can reach the threshold with one of ``size`` shingles."""
        return size * 100 // self.percent

    def differing(self, size: int, other: int) -> int:
        """Most shingles that can be in one of two such sets only, when they reach the threshold."""
        return (100 - self.percent) * (size + other) // (100 + self.percent)


def near_duplicate_groups(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Group documents that are linked directly or through others.

    Words are the runs of characters between ASCII white space, with A-Z in lower case.
    A text with fewer words than a shingle has its whole sequence as its one shingle.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id`` (smallest ``doc_id`` of the group). A text that is NULL or has no
    words has an empty set and is linked with nothing. Repeated rows stay repeated; an
    empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = texts.mapInArrow(partial(_fingerprints, words=similarity.words), "doc_id long, n_shingles long, print long").checkpoint()
    classes = sets.filter("print is not null").groupBy("print").agg(F.min("doc_id").alias("first_id"))

    keys = texts.select("text").mapInArrow(partial(_part_keys, similarity=similarity), "print long, keys array<long>")

    def of_first(prints: DataFrame) -> DataFrame:
        firsts = classes.join(prints, "print", "left_semi").withColumnRenamed("first_id", "doc_id")
        firsts = firsts.checkpoint()
        if are_few(firsts):
            return texts.join(F.broadcast(firsts), "doc_id").select("print", "text")
        return sift(texts, firsts, "doc_id").join(firsts, "doc_id").select("print", "text")

    links = linked_in_buckets(keys.select(F.explode("keys").alias("key"), "print"), of_first, similarity)
    groups = classes.join(connected_components(links).withColumnRenamed("node", "print"), "print", "left")
    groups = groups.select("print", "first_id", F.coalesce("component", "print").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labelled = groups.join(smallest, "component").select("print", "component_id")
    return sets.join(labelled, "print", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near-duplicates, with all its columns.

    Documents without words stay. Of rows that repeat the kept ``doc_id``, all stay.
    """
    groups = near_duplicate_groups(docs, similarity)
    dropped = groups.filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def are_few(places: DataFrame) -> bool:
    """Whether ``places`` to find texts by can be sent to every task, so that no text moves for the join."""
    return places.count() <= _FEW


def linked_in_buckets(keys: DataFrame, texts_of: Callable[[DataFrame], DataFrame], similarity: Similarity) -> DataFrame:
    """Pairs of texts that have a key in common and reach the threshold; enough of them to connect every group.

    ``keys`` has a row ``key, print`` for each key of a text, which ``print`` stands for.
    ``texts_of`` gets a table of such prints and returns the ``print`` and ``text`` of each, once or more;
    it may return those of others too.
    """
    met = keys.selectExpr("key", "print", "min(print) over (partition by key) != max(print) over (partition by key) as met")
    met = met.filter("met").select("key", "print").distinct().checkpoint()

    # A text that meets many others is likely to be what they are copies of.
    sizes = met.groupBy("key").agg((F.count("*") - 1).alias("others"))
    meetings = met.join(sizes, "key").groupBy("print").agg(F.sum("others").alias("meetings"))
    hubs = met.join(meetings, "print").groupBy("key").agg(F.max(F.struct("meetings", "print"))["print"].alias("hub"))
    shared = met.join(hubs, "key").checkpoint()
    sketches = texts_of(met.select("print").distinct()).select("print", "text")
    sketches = sketches.mapInArrow(partial(_sketches, words=similarity.words), "print long, size long, bits array<long>")
    sketches = sketches.dropDuplicates(["print"]).checkpoint()

    pairs = shared.filter("print != hub").select("print", "hub").distinct()
    a, b = sketches.alias("a"), sketches.alias("b")
    sketched = pairs.join(a, F.col("a.print") == pairs["print"]).join(b, F.col("b.print") == pairs["hub"])
    sketched = sketched.select(pairs["print"], pairs["hub"], _may_be_linked(similarity).alias("near")).checkpoint()
    linked = _linked(sketched.filter("near").select("print", "hub"), texts_of, similarity).checkpoint()

    # Others in a bucket may still be linked with each other. Their sketches rule out nearly all of them.
    groups = connected_components(linked).withColumnRenamed("node", "print")
    placed = (
        shared.join(sketched.select("print", "hub").join(linked, ["print", "hub"], "left_anti").withColumn("apart", F.lit(True)), ["print", "hub"], "left")
        .join(sketches, "print")
        .join(groups, "print", "left")
        .select("key", "print", "size", "bits", "apart", F.coalesce("component", "print").alias("component"))
    )
    apart, others = placed.filter("apart").alias("a"), placed.alias("b")
    rest = apart.join(
        others,
        (F.col("a.key") == F.col("b.key"))
        & (F.col("a.component") != F.col("b.component"))
        & (F.col("b.apart").isNull() | (F.col("a.print") < F.col("b.print")))
        & _may_be_linked(similarity),
    )
    rest = rest.select(F.col("a.print").alias("print"), F.col("b.print").alias("hub")).distinct().checkpoint()
    return linked.union(_linked(rest, texts_of, similarity))


def _may_be_linked(similarity: Similarity) -> Column:
    """Whether the sketches of ``a`` and ``b`` differ in no more bits than linked sets can differ in shingles."""
    differing = sum(F.bit_count(F.get("a.bits", F.lit(k)).bitwiseXOR(F.get("b.bits", F.lit(k)))) for k in range(_SKETCH_BITS // 64))
    return differing * (100 + similarity.percent) <= (F.col("a.size") + F.col("b.size")) * (100 - similarity.percent)


def _linked(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame], similarity: Similarity) -> DataFrame:
    """Those of ``pairs`` whose exact Jaccard similarity reaches the threshold."""
    ends = pairs.select("print").union(pairs.select("hub")).distinct()
    texts = texts_of(ends).select("print", "text").dropDuplicates(["print"])  # the same for both sides, so that it is shuffled once
    both = (
        pairs.alias("pair")
        .join(texts.alias("one"), F.col("pair.print") == F.col("one.print"))
        .join(texts.alias("other"), F.col("pair.hub") == F.col("other.print"))
        .select("pair.print", "pair.hub", "one.text", F.col("other.text").alias("hub_text"))
    )
    compared = both.mapInArrow(partial(_comparisons, similarity=similarity), "print long, hub long, linked boolean")
    return compared.filter("linked").select("print", "hub")


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Number, sorted distinct shingle hashes and fingerprint of each text that has words."""
    for first, data, offsets in text_bytes(texts):
        hashes, bounds = Words(data, offsets).shingles(words)
        for k in np.flatnonzero(np.diff(bounds)):
            shingles = np.unique(hashes[bounds[k] : bounds[k + 1]])
            print_ = mix(np.add.reduce(mix(shingles), keepdims=True) + np.uint64(len(shingles)))
            yield first + int(k), shingles, int(print_.view(np.int64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints = [0] * batch.num_rows, [None] * batch.num_rows
        for k, shingles, print_ in _sets(batch["text"], words):
            sizes[k], prints[k] = len(shingles), print_
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints, pa.int64())], ["doc_id", "n_shingles", "print"]
        )


def _sketches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The size of each set and its parity sketch: each shingle turns over the one bit that its hash names.

    So two sketches never differ in more bits than their sets do in shingles.
    """
    for batch in batches:
        sizes, bits = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, _SKETCH_BITS), np.uint8)
        for k, shingles, _ in _sets(batch["text"], words):
            sizes[k] = len(shingles)
            bits[k] = np.bincount(shingles % np.uint64(_SKETCH_BITS), minlength=_SKETCH_BITS) & 1
        packed = np.packbits(bits, axis=1).view(np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(packed) + 1) * packed.shape[1], pa.int32()), pa.array(packed.ravel()))
        yield pa.RecordBatch.from_arrays([batch["print"], pa.array(sizes), lists], ["print", "size", "bits"])


def _part_keys(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    """Keys of the parts of each distinct set of a partition; a set that comes again there adds none."""
    seen: set[int] = set()
    for batch in batches:
        prints, keys = [], []
        for _, shingles, print_ in _sets(batch["text"], similarity.words):
            if print_ not in seen:
                seen.add(print_)
                prints.append(print_)
                keys.append(_sketch(shingles, similarity))
        sizes = np.cumsum([0, *map(len, keys)])
        values = pa.array(np.concatenate([np.empty(0, np.uint64), *keys]).view(np.int64))
        lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)
        yield pa.RecordBatch.from_arrays([pa.array(prints, pa.int64()), lists], ["print", "keys"])


_SKETCH_BITS = 1024
#: So many places of texts, of up to 40 bytes each, are sent to every task.
_FEW = 1_000_000
#: Each size band ends at this multiple of its start.
_BAND = 1.5


def _bands(size: int, similarity: Similarity) -> Iterator[tuple[int, int]]:
    """Smallest and largest size of the bands in which a set of ``size`` can have a partner that is no larger."""
    smallest = -(-size * similarity.percent // 100)
    band = int(math.log(max(smallest, 1), _BAND)) - 1
    while (low := math.ceil(_BAND**band)) <= size:
        high = math.ceil(_BAND ** (band + 1)) - 1
        if high >= max(low, smallest):
            yield low, high
        band += 1


def _sketch(shingles: np.ndarray, similarity: Similarity) -> np.ndarray:
    """One key for each part of the set, in each size band that it can have partners in.

    Linked sets agree in more parts than ``spare``. A part that is empty in many sets
    would join them all, so empty parts give keys only where a set has more than
    ``spare`` of them; any other linked pair agrees in a part that isn't empty.
    """
    keys = []
    for low, high in _bands(len(shingles), similarity):
        differing = similarity.differing(high, similarity.largest(high))
        if not differing:
            continue  # only equal sets reach the threshold
        spare = 1 + differing // 8
        parts = differing + 1 + spare
        part = (shingles >> np.uint64(11)) % np.uint64(parts)
        order = np.argsort(part)
        names, begins = np.unique(part[order], return_index=True)
        values = np.bitwise_xor.reduceat(mix(shingles[order]), begins)
        if parts - len(names) > spare:
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), names)
            names, values = np.concatenate((names, empty)), np.concatenate((values, np.zeros(len(empty), np.uint64)))
        keys.append(mix(values + mix(names + np.uint64(low << 32))))
    return np.concatenate([np.empty(0, np.uint64), *keys])


def _comparisons(batches: Iterator[pa.RecordBatch], similarity: Similarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sides = [{k: s for k, s, _ in _sets(batch[c], similarity.words)} for c in ("text", "hub_text")]
        common = np.array([len(np.intersect1d(sides[0][k], sides[1][k], assume_unique=True)) for k in range(batch.num_rows)])
        union = np.array([len(sides[0][k]) + len(sides[1][k]) for k in range(batch.num_rows)]) - common
        yield pa.RecordBatch.from_arrays(
            [batch["print"], batch["hub"], pa.array(100 * common >= similarity.percent * union)],
            ["print", "hub", "linked"],
        )
