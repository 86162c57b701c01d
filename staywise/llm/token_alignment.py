"""Which tokens of two tokenizers stand for the same text.

Where tokens of both end at the same byte, a text is cut into groups, and the two tokens that end
there are linked. Of two linked tokens, one ends with the other. So the vocabularies alone tell
which pairs can be linked, and a minimal perfect hash numbers these without gaps. A first
pass over all texts counts the links of each pair into an array by that number; the arrays are
added up as a tree. A second pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sums import summed
from .words import mix

_GROUP = "struct<a:array<int>,b:array<int>,count:bigint,best:boolean>"
_SPACE = "▁"
#: A text is cut before each single space between two other characters; no token of either kind reaches across.
_CHUNK = re.compile(r"\s*\S+(?:(?! \S)\s+\S*)*|\s+")
#: How byte-level tokenizers cut a text into words.
_BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters whose chunks are aligned together, and chunks that a task remembers before it starts afresh.
_RUN, _KNOWN_CHUNKS = 1_000_000, 400_000


@dataclass(frozen=True)
class TokenizerPair:
    """Files of a byte-level byte-pair tokenizer in JSON (``a``) and of a SentencePiece model that falls back to bytes (``b``)."""

    a: bytes
    b: bytes

    @classmethod
    def load(cls, byte_level: str | Path, pieces: str | Path) -> TokenizerPair:
        return cls(Path(byte_level).read_bytes(), Path(pieces).read_bytes())


@dataclass(frozen=True)
class LinkCounts:
    """How often each pair of tokens is linked in a corpus, by the number that ``aligner`` gives it."""

    pair: TokenizerPair
    counts: np.ndarray
    #: Whether no other token is linked with the pair's ``b`` more often.
    best: np.ndarray


def count_links(docs: DataFrame, pair: TokenizerPair) -> LinkCounts:
    """Count the links of all texts (``text``) of a table."""

    def counted(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        aligner = _aligner(pair)
        total = np.zeros(len(aligner.pairs), np.int64)
        for batch in batches:
            for run in _runs(batch["text"]):
                known, chunks, _ = aligner.align(run)
                times = np.repeat(np.bincount(chunks, minlength=len(known.bounds) - 1), np.diff(known.bounds))
                total += np.bincount(known.links, times, len(total)).astype(np.int64)
        return total

    keys = _aligner(pair).pairs.keys
    counts = np.zeros(len(keys), np.int64) + summed(docs.select(docs["text"].cast("string").alias("text")), counted)
    b = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(b.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b, counts)
    return LinkCounts(pair, counts, counts == highest[b])


def aligned_tokens(text: Column, found: LinkCounts) -> Column:
    """Cut the tokens of ``text``, with a space put before it, into the smallest groups that cover the same bytes.

    Each group has the ids of its tokens, ``a`` and ``b``, the ``count`` of its link, which joins the last of
    each, and whether that link is the ``best`` of its ``b`` (no other is more frequent; ties are all best).
    Names of special tokens are plain text. Texts are aligned whole. A text that is NULL or empty, or that either
    tokenizer changes (as the sign that stands for a space), has no groups.
    """
    return F.arrow_udf(lambda texts: pa.concat_arrays(list(align_texts(texts, found))), f"array<{_GROUP}>")(text.cast("string"))


def align_texts(texts: pa.Array, found: LinkCounts) -> Iterator[pa.ListArray]:
    """The groups of each text, as :func:`aligned_tokens` gives them, for one run of texts after another."""
    for run in _runs(texts):
        known, chunks, firsts = _aligner(found.pair).align(run)
        columns = [known.a, known.b, pa.array(found.counts[known.links]), pa.array(found.best[known.links])]
        groups = pa.StructArray.from_arrays(columns, ["a", "b", "count", "best"])
        by_chunk = pa.ListArray.from_arrays(pa.array(known.bounds, pa.int32()), groups).take(pa.array(chunks))
        ends = np.append(0, np.cumsum(np.diff(known.bounds)[chunks]))
        yield pa.ListArray.from_arrays(pa.array(ends[firsts], pa.int32()), by_chunk.flatten())


def _runs(texts: pa.Array) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= _RUN:
            yield run
            run, size = [], 0
    yield run


class PerfectHash:
    """Numbers a fixed set of 64-bit keys from 0, without gaps.

    Keys that are alone at their place in the first table are numbered there; the rest go on to the next table.
    """

    def __init__(self, keys: np.ndarray):
        self._tables, left, given = [], keys, 0
        while len(left):
            table = np.full(2 * len(left), -1, np.int32)
            places = self._places(left, len(self._tables), len(table))
            alone = np.bincount(places, minlength=len(table))[places] == 1
            table[places[alone]] = np.arange(given, given + alone.sum())
            self._tables.append(table)
            left, given = left[~alone], given + alone.sum()
        self.keys = keys
        self.keys = keys[np.argsort(self._numbers(keys))]

    def __len__(self) -> int:
        return len(self.keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. A key that is not in the set raises ``KeyError``."""
        numbers = self._numbers(keys)
        if (numbers < 0).any() or (self.keys[numbers] != keys).any():
            raise KeyError("a key is not in the set")
        return numbers

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        for level, table in enumerate(self._tables):
            left = np.flatnonzero(numbers < 0)
            numbers[left] = table[self._places(keys[left], level, len(table))]
        return numbers


@dataclass(frozen=True)
class Groups:
    """The groups of many chunks of text, end to end."""

    #: First group of each chunk, and the end of the last.
    bounds: np.ndarray
    #: Number of each group's link.
    links: np.ndarray
    #: Ids of the tokens of each group.
    a: pa.ListArray
    b: pa.ListArray

    def followed_by(self, more: Groups) -> Groups:
        bounds = np.append(self.bounds, self.bounds[-1] + more.bounds[1:])
        return Groups(bounds, np.append(self.links, more.links), pa.concat_arrays([self.a, more.a]), pa.concat_arrays([self.b, more.b]))


@lru_cache(maxsize=1)
def _aligner(pair: TokenizerPair) -> Aligner:
    return Aligner(pair)


class Aligner:
    """Aligns texts; ``pairs`` numbers all pairs of tokens that can be linked."""

    def __init__(self, pair: TokenizerPair):
        ranks = _byte_ranks(json.loads(pair.a)["model"])
        self._a = tiktoken.Encoding("a", pat_str=_BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_proto=pair.b)
        self._a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            self._a_bytes[k] = token
        self._b_bytes = [self._piece_bytes(k) for k in range(len(self._b))]
        if any(re.search(f"[^{_SPACE}]{_SPACE}", self._b.id_to_piece(k)) for k in range(len(self._b))):
            raise ValueError("pieces must not hold a space after another character")
        self.pairs = PerfectHash(_linkable(self._a_bytes, self._b_bytes))
        self._forget()

    def _forget(self) -> None:
        self._numbers = _Numbers()
        self._changed: set[int] = set()
        self._groups = self._grouped([])

    def _piece_bytes(self, k: int) -> bytes:
        piece = self._b.id_to_piece(k)
        return bytes([int(piece[1:-1], 16)]) if self._b.is_byte(k) else piece.replace(_SPACE, " ").encode()

    def align(self, texts: list[str]) -> tuple[Groups, np.ndarray, np.ndarray]:
        """Groups of all chunks met so far, the numbers of the texts' chunks in them, and the first chunk of each text."""
        if len(self._numbers) > _KNOWN_CHUNKS:
            self._forget()
        numbers, before = self._numbers, len(self._numbers)
        chunks = [list(map(numbers.__getitem__, _CHUNK.findall(" " + text))) if text else [] for text in texts]
        if len(numbers) > before:
            self._groups = self._groups.followed_by(self._grouped(list(islice(numbers, before, None)), before))
        if self._changed:
            chunks = [[] if self._changed.intersection(text) else text for text in chunks]
        firsts = np.cumsum([0, *map(len, chunks)])
        return self._groups, np.fromiter(chain.from_iterable(chunks), np.int64, firsts[-1]), firsts

    def _grouped(self, chunks: list[str], first: int = 0) -> Groups:
        a = list(map(self._a.encode_ordinary, chunks))
        b = self._b.encode([chunk[1:] for chunk in chunks], num_threads=1)
        whole = "".join(chunks).encode()
        if not whole == _text(chain.from_iterable(a), self._a_bytes) == _text(chain.from_iterable(b), self._b_bytes):
            for k, chunk in enumerate(chunks):
                if not chunk.encode() == _text(a[k], self._a_bytes) == _text(b[k], self._b_bytes):
                    a[k] = b[k] = []
                    self._changed.add(first + k)
        a_ids, a_ends, a_bounds = _joined(a, self._a_bytes)
        b_ids, b_ends, _ = _joined(b, self._b_bytes)
        _, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        return Groups(
            np.searchsorted(a_last, a_bounds),
            self.pairs[_key(a_ids[a_last], b_ids[b_last])],
            pa.ListArray.from_arrays(pa.array(np.append(0, a_last + 1), pa.int32()), pa.array(a_ids, pa.int32())),
            pa.ListArray.from_arrays(pa.array(np.append(0, b_last + 1), pa.int32()), pa.array(b_ids, pa.int32())),
        )


class _Numbers(dict):
    """Numbers keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _text(ids: Iterable[int], token_bytes: list[bytes]) -> bytes:
    return b"".join(map(token_bytes.__getitem__, ids))


def _joined(chunks: list[list[int]], token_bytes: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tokens of all chunks, the byte at which each ends, and the first token of each chunk."""
    ids = np.fromiter(chain.from_iterable(chunks), np.int64)
    lengths = np.fromiter(map(len, token_bytes), np.int64)
    return ids, np.cumsum(lengths[ids]), np.cumsum([0, *map(len, chunks)])


def _key(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)


def _linkable(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """Keys of all pairs of which one ends with the other: no more than the two vocabularies have bytes, times the ids of equal bytes."""
    by_bytes = [defaultdict(list), defaultdict(list)]
    for known, vocabulary in zip(by_bytes, (a, b)):
        for k, token in enumerate(vocabulary):
            known[token].append(k)
    shorter_b = (i << 32 | j for i, token in enumerate(a) for cut in range(len(token)) for j in by_bytes[1].get(token[cut:], ()))
    shorter_a = (i << 32 | j for j, token in enumerate(b) for cut in range(len(token)) for i in by_bytes[0].get(token[cut:], ()))
    return np.unique(np.fromiter(chain(shorter_b, shorter_a), np.uint64))


def _byte_ranks(model: dict) -> dict[bytes, int]:
    """Ids by the bytes of each token of a byte-level vocabulary, whose ids must follow the order of its merges."""
    # Such vocabularies write a printable byte as itself and any other as the next free letter from 256.
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    free = iter(range(256, 512))
    byte_of = {chr(byte if byte in printable else next(free)): byte for byte in range(256)}
    merged = ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    if any(model["vocab"][a] > model["vocab"][b] for a, b in pairwise(merged)):
        raise ValueError("the ids of a byte-level tokenizer must follow the order of its merges")
    return {bytes(map(byte_of.__getitem__, token)): model["vocab"][token] for token in [*byte_of, *merged]}
