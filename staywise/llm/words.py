"""Word and shingle hashes of Arrow text columns, computed for many documents at once.

A word hash depends only on the word's bytes, so it is equal on every machine.
Separators are single ASCII bytes, which lets UTF-8 text be cut without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BYTES = np.arange(256, dtype=np.uint8)

#: Space, tab and line breaks.
WHITESPACE = np.isin(_BYTES, [0x20, *range(0x09, 0x0E)])
#: All of ASCII but letters.
NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
#: Maps A-Z to a-z and keeps every other byte.
LOWER = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint8)

_RANDOM = np.random.default_rng(20)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PLACE_VALUES = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every bit of the result depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array, max_bytes: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of documents of about ``max_bytes`` (one document at least).

    Yields the number of the run's first document, the run's UTF-8 bytes, and the
    offsets of its documents in them. A NULL counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


class Words:
    """The words of a run of documents.

    ``starts`` and ``ends`` are byte offsets, ``hashes`` the 64-bit hash of each word,
    and the words of document ``d`` are those from ``bounds[d]`` up to ``bounds[d + 1]``.
    ``letters`` holds the folded bytes of all words without gaps; those of a word begin
    at its entry in ``begins``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITESPACE, fold: np.ndarray = LOWER):
        inside = np.concatenate(([False], ~separators[data], [False]))
        opens = inside[1:-1] & ~inside[:-2]
        closes = inside[1:-1] & ~inside[2:]
        cuts = offsets[(offsets > 0) & (offsets < len(data))]
        opens[cuts] |= inside[1:-1][cuts]
        closes[cuts - 1] |= inside[1:-1][cuts - 1]
        self.starts = np.flatnonzero(opens)
        self.ends = np.flatnonzero(closes) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        lengths = self.ends - self.starts
        self.letters = fold[data[inside[1:-1]]]
        self.begins = np.cumsum(lengths) - lengths
        if not len(lengths):
            self.hashes = np.empty(0, np.uint64)
            return
        places = np.arange(len(self.letters)) - np.repeat(self.begins, lengths)
        powers = np.cumprod(np.full(lengths.max(), _STEP))
        self.hashes = mix(np.add.reduceat(_BYTE_VALUES[self.letters] * powers[places], self.begins))

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each document's runs of ``size`` words, and the bounds of each document in them.

        A document with fewer words, but not none, has its whole sequence as its one shingle.
        """
        counts = np.diff(self.bounds)
        ends = np.repeat(self.bounds[1:], counts)
        at = np.arange(len(self.hashes))
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            left = len(at) - k
            if left > 0:
                total[:left] += np.where(at[:left] + k < ends[:left], self.hashes[k:] * _PLACE_VALUES[k], np.uint64(0))
        whole = (at + size <= ends) | (at == np.repeat(self.bounds[:-1], counts))
        made = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
        return mix(total[whole]), np.concatenate(([0], np.cumsum(made)))


def trigrams(data: np.ndarray) -> np.ndarray:
    """Each byte with the two that follow it as one number; zeros follow the last."""
    wide = np.concatenate((data, np.zeros(2, np.uint8))).astype(np.uint32)
    return wide[:-2] | wide[1:-1] << 8 | wide[2:] << 16


def buckets(codes: np.ndarray, bits: int, kind: int = 0) -> np.ndarray:
    """Hash 32-bit numbers to ``2 ** bits`` buckets, differently for each ``kind``."""
    return (codes + np.uint32(kind * 0x1000193)) * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)
