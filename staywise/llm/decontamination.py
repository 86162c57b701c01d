"""Passages of benchmark items inside documents.

Questions and answers of test sets must not be in training text. Every run of
``window`` consecutive words of an item is a pattern; one Aho-Corasick automaton
holds them all, so a text is scanned once however many items there are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: Characters of item text that one automaton holds; it takes some 40 times ``window`` bytes for each.
PART_CHARS = 1_000_000

_HITS = "array<struct<word:int,start:int,stop:int>>"
_FOUND = f"struct<n_words:bigint,hits:{_HITS},items:array<string>>"


def benchmark_hits(text: Column, items: DataFrame, window: int = 10) -> Column:
    """What ``text`` shares with the benchmark ``items`` (``item_id``, ``text``).

    Words are runs of ASCII letters, ASCII digits and all characters beyond ASCII, with
    A-Z in lower case. An item with fewer words than ``window`` is one pattern as a whole.

    Gives a struct of ``n_words``; ``hits``, the words inside any occurrence, each with its
    number and its character offsets in the original text; and ``items``, the sorted ids
    of the items that occur. NULL and empty texts have no words. Items without words match
    nothing, repeated items count once, and an item without id hits words but isn't named.

    A benchmark larger than ``PART_CHARS`` is dealt to several automata that scan in turn.
    """
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    parts = math.ceil(size / PART_CHARS) or 1
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).filter("text is not null").distinct()
    found = []
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        scan = partial(_scan, items=tuple(map(tuple, rows)), window=window)
        found.append(F.arrow_udf(lambda texts, scan=scan: scan(texts), _FOUND)(text.cast("string")))
    if parts == 1:
        return found[0]
    return F.struct(
        found[0]["n_words"].alias("n_words"),
        F.array_sort(F.array_distinct(F.concat(*(x["hits"] for x in found)))).alias("hits"),
        F.array_sort(F.array_distinct(F.concat(*(x["items"] for x in found)))).alias("items"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Documents that share no ``window`` words with any item, with all their columns.

    Documents without text stay; repeated rows are judged alike.
    """
    return docs.filter(F.size(benchmark_hits(docs["text"], items, window)["hits"]) == 0)


@lru_cache(maxsize=2)
def _automaton(items: tuple[tuple[str | None, str], ...], window: int) -> ahocorasick.Automaton | None:
    """Patterns with a space at either end; each gives its number of words and its items."""
    owners: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
    for item, text in items:
        words = text.encode().translate(_FOLD).split()
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners[tuple(words[k : k + window])].add(item)
    automaton = ahocorasick.Automaton()
    for words, ids in owners.items():
        automaton.add_word(_spaced(words), (len(words), ids - {None}))
    automaton.make_automaton()
    return automaton if owners else None


def _spaced(words) -> str:
    """One character for each byte, so that offsets are those of bytes."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _scan(texts: pa.Array, items: tuple, window: int) -> pa.Array:
    automaton = _automaton(items, window)
    counts, hits, ids = [], [], []
    for value in texts.cast(pa.binary()):
        folded = (value.as_py() or b"").translate(_FOLD)
        words = folded.split()
        spaced = _spaced(words)
        ends = list(automaton.iter(spaced)) if automaton and words else []
        counts.append(len(words))
        hits.append(_hit_words(value.as_py(), folded, spaced, ends) if ends else [])
        ids.append(sorted(set().union(*(owners for _, (_, owners) in ends))))
    word = pa.struct([("word", pa.int32()), ("start", pa.int32()), ("stop", pa.int32())])
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(hits, pa.list_(word)), pa.array(ids, pa.list_(pa.string()))],
        ["n_words", "hits", "items"],
    )


def _hit_words(original: bytes, folded: bytes, spaced: str, ends: list) -> list[dict]:
    """Each word inside an occurrence, with its place in the original text."""
    gaps = np.flatnonzero(np.frombuffer(spaced.encode("latin-1"), np.uint8) == 32)
    last = np.searchsorted(gaps, [end for end, _ in ends])
    covered = np.zeros(len(gaps), np.int64)
    np.add.at(covered, last - [length for _, (length, _) in ends], 1)
    np.add.at(covered, last, -1)
    inside = np.concatenate(([0], np.frombuffer(folded, np.uint8) != 32, [0])).astype(np.int8)
    starts, stops = np.flatnonzero(np.diff(inside) == 1), np.flatnonzero(np.diff(inside) == -1)
    chars = np.concatenate(([0], np.cumsum((np.frombuffer(original, np.uint8) & 0xC0) != 0x80)))
    return [
        {"word": int(k), "start": int(chars[starts[k]]), "stop": int(chars[stops[k]])}
        for k in np.flatnonzero(np.cumsum(covered) > 0)
    ]
