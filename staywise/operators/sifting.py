"""Leaving out rows that a join would drop, before they are moved for it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of bits is sent to every task: so many for each wanted key, and no more than 32 MB in all.
_BITS_PER_KEY, _MOST_BITS = 32, 1 << 28
#: Bits of one word, and words of one row of that table.
_WORD, _WORDS = 64, 1024


def sift(rows: DataFrame, wanted: DataFrame, *keys: str) -> DataFrame:
    """``rows`` without nearly all of those whose ``keys`` aren't in ``wanted``; no row that is wanted goes.

    The key columns have the same names and types in both tables. Each key names one bit by
    its hash, so a few other rows stay as well, and a join has to follow where they matter.
    With very many keys more of the others stay, while the bits take no more memory.
    """
    hashes = wanted.select(F.xxhash64(*keys).alias("hash")).distinct().checkpoint()
    size = min(_MOST_BITS, max(_WORD * _WORDS, 1 << (_BITS_PER_KEY * hashes.count()).bit_length()))
    bit = lambda hash_: F.pmod(hash_, F.lit(size))
    word = lambda hash_: F.floor(bit(hash_) / _WORD)

    ones = hashes.select(word(F.col("hash")).alias("word"), F.expr(f"shiftleft(1L, cast(pmod(hash, {_WORD}) as int))").alias("bits"))
    zeros = rows.sparkSession.range(size // _WORD).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
    words = ones.union(zeros).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda entry: entry["bits"])
    table = words.groupBy(F.floor(F.col("word") / _WORDS).alias("_block")).agg(in_order.alias("_bits"))

    key: Column = F.xxhash64(*(rows[k] for k in keys))
    at = F.get("_bits", F.pmod(word(key), F.lit(_WORDS)).cast("int"))
    named = F.getbit(at, F.pmod(key, F.lit(_WORD))) == 1
    return rows.join(F.broadcast(table), (F.floor(word(key) / _WORDS) == F.col("_block")) & named, "left_semi")
