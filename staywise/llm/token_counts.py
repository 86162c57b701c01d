"""How many tokens a text has under a byte-pair vocabulary, without making the tokens.

A text begins as one symbol for each character, or for each byte of a character that the
vocabulary lacks. Again and again, the adjacent pair of lowest rank becomes one symbol; a heap
finds it, and a linked list closes the gap. The count is the number of symbols at first less
the number of merges.
"""

from __future__ import annotations

import re
from functools import lru_cache, partial
from heapq import heapify, heappop, heappush
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: What the vocabulary writes for a space.
_SPACE = "▁"
#: Words whose counts a task remembers, and the longest of them in characters.
_KNOWN_WORDS, _KNOWN_LENGTH = 1_000_000, 40


def token_count(text: Column, model: str | Path) -> Column:
    """Number of tokens of ``text`` under the SentencePiece byte-pair ``model`` (a path that the driver can read).

    Counts are those of the library without begin and end tokens; names of special tokens
    inside a text are plain text. NULL and empty texts have none. Texts are counted whole,
    however long. Only byte-pair models that fall back to bytes can be used.
    """
    count = partial(_counts, model=Path(model).read_bytes())
    return F.arrow_udf(lambda texts: count(texts), "bigint")(text.cast("string"))


def _counts(texts: pa.Array, model: bytes) -> pa.Array:
    words = _counter(model)
    return pa.array([words.in_text(text) if text else 0 for text in texts.to_pylist()], pa.int64())


@lru_cache(maxsize=2)
def _counter(model: bytes) -> WordTokens:
    return WordTokens(model)


class WordTokens(dict):
    """Number of tokens by word. Words are counted when first asked for."""

    def __init__(self, model: bytes):
        super().__init__()
        self._library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (library.is_control, library.is_unknown, library.is_byte)
        pieces = {library.id_to_piece(k): -library.get_score(k) for k in range(len(library)) if not any(kind(k) for kind in special)}
        self._ranks = {piece: rank for piece, rank in pieces.items() if len(piece) > 1}
        self._characters = {piece for piece in pieces if len(piece) == 1}
        if not library.is_byte(library.piece_to_id("<0x00>")) or not self._characters.issuperset("".join(self._ranks)):
            raise ValueError("the model must be a byte-pair model that falls back to bytes")
        # No merge joins a character with a space after it, unless a piece holds the two.
        joined = any(re.search(f"[^{_SPACE}]{_SPACE}", piece) for piece in pieces)
        self._words = re.compile("(?s:.+)" if joined else f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")

    def in_text(self, text: str) -> int:
        return sum(map(self.__getitem__, self._words.findall(self._library.normalize(text))))

    def __missing__(self, word: str) -> int:
        unknown = set(word) - self._characters
        count = len(word) - self._merges(word) + sum(word.count(c) * (len(c.encode()) - 1) for c in unknown)
        if len(word) <= _KNOWN_LENGTH:
            if len(self) >= _KNOWN_WORDS:
                self.clear()
            self[word] = count
        return count

    def _merges(self, word: str) -> int:
        """How many merges the word allows. A symbol is known by its start; ``after`` and ``before`` link it to its neighbours."""
        rank, size, merges = self._ranks.get, len(word), 0
        after, before = list(range(1, size + 1)), list(range(-1, size))
        pairs = [(found, k, k + 2) for k in range(size - 1) if (found := rank(word[k : k + 2])) is not None]
        heapify(pairs)
        while pairs:
            _, start, stop = heappop(pairs)
            middle = after[start]
            if not start < middle < stop or after[middle] != stop:
                continue  # one of the two has been merged with another since
            merges += 1
            after[start], after[middle], before[stop] = stop, 0, start
            if start and (found := rank(word[before[start] : stop])) is not None:
                heappush(pairs, (found, before[start], stop))
            if stop < size and (found := rank(word[start : after[stop]])) is not None:
                heappush(pairs, (found, start, after[stop]))
        return merges
