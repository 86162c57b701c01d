"""An order of documents in which every source keeps to its target weight.

Proportional-fair (Pfair) scheduling: a source of weight w owes its block number i
(from 0) between slot floor(i / w), the release, and slot ceil((i + 1) / w), the
deadline. Giving each slot to the released block with the earliest deadline keeps
every source within less than one block of its due share at every slot.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that one task numbers together, on average.
_RUN = 2_000
#: Sources that are due fewer slots of a round than this share theirs.
_ALONE = 10


def square_root_weights(docs: DataFrame, source: str = "source") -> DataFrame:
    """``source`` and ``weight``, the square root of its number of documents: large sources lead without drowning small ones."""
    return docs.groupBy(docs[source].cast("string").alias("source")).agg(F.sqrt(F.count("*")).alias("weight"))


def whole_shares(weights: Sequence[float], slots: int) -> list[int]:
    """Weights as numbers of slots that add up to ``slots``; the largest remainders are rounded up."""
    if any(not 0 < w < math.inf for w in weights):
        raise ValueError("all weights must be positive")
    exact = [slots * w / sum(weights) for w in weights]
    shares = [int(x) for x in exact]
    by_rest = sorted(range(len(exact)), key=lambda k: int(exact[k]) - exact[k])
    for k in by_rest[: slots - sum(shares)]:
        shares[k] += 1
    return shares


def block_slots(shares: Sequence[int]) -> list[list[int]]:
    """The slots of each source's blocks in one round, which has as many slots as the shares add up to.

    After a round every source has exactly its share, so the next round is the same.
    """
    total, slots = sum(shares), [[] for _ in shares]
    for slot in range(total):
        owed = [(k, len(slots[k]), share) for k, share in enumerate(shares) if len(slots[k]) < share]
        released = [(-(-(i + 1) * total // share), k) for k, i, share in owed if i * total // share <= slot]
        slots[min(released)[1]].append(slot)
    return slots


def mix_sources(
    docs: DataFrame, weights: Mapping[str | None, float] | DataFrame, source: str = "source", block_chars: int = 1_000_000, slots: int = 1_000
) -> DataFrame:
    """Sort documents into a mix of their sources by ``weights``, a mapping or a table of sources and weights.

    A source's documents are shuffled by hash and cut into blocks of ``block_chars``
    characters. Weights are rounded to shares of ``slots``. The result is sorted by two
    new columns, which replace columns of the same names: ``mix_slot``, the slot of the
    document's block, and ``mix_place``, the characters of its source before it.

    Sources that are due less than a hundredth of a round (``_ALONE`` of 1,000 slots) share the slots that are due to
    all of them, however many they are. There, ``mix_place`` is the characters of all small sources that are due
    before the document: it stands at a random point between its own release and deadline.

    All rows stay. When a source ends, its further slots are empty and the others go on.
    Documents of a source without weight come last, without a slot. NULL is a source like
    any other, and a missing text counts as an empty one. An empty table stays empty.
    """
    if isinstance(weights, Mapping):
        weights = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, weight double")
    weights = weights.toDF("source", "weight").select(_key(F.col("source")).alias("key"), "weight")
    alone, small, total = _split(weights, slots)
    shares = whole_shares(list(alone.values()), slots) if alone else []
    placed = _placed(docs, source, small, total)
    block = F.floor(placed["mix_place"] / block_chars)
    own = F.from_json(F.lit(json.dumps(dict(zip(alone, block_slots(shares))))), "map<string,array<bigint>>")
    own = F.try_element_at(own, placed["key"])
    slot = F.floor(block / F.size(own)) * slots + F.get(own, block % F.size(own))
    names = [c for c in docs.columns if c not in ("mix_slot", "mix_place")]
    mixed = placed.select(*(placed["doc"][c].alias(c) for c in names), slot.alias("mix_slot"), "mix_place")
    return mixed.orderBy(F.col("mix_slot").asc_nulls_last(), "mix_place")


def _key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def _split(weights: DataFrame, slots: int) -> tuple[dict[str, float], DataFrame, float]:
    """Weights of the sources with slots of their own and of all small ones together (``small``), the small ones, and their sum."""
    least, total = weights.agg(F.min("weight"), F.sum("weight")).first()
    if total is None:
        return {}, weights, 0.0
    if not 0 < least <= total < math.inf:
        raise ValueError("all weights must be positive")
    is_small = F.col("weight") * slots < _ALONE * total
    alone = {r["key"]: r["weight"] for r in weights.filter(~is_small).collect()}  # at most slots / _ALONE
    small = weights.filter(is_small)
    rest = small.agg(F.sum("weight")).first()[0]
    return (alone | {"small": rest} if rest else alone), small, rest or 0.0


def _placed(docs: DataFrame, source: str, small: DataFrame, total: float) -> DataFrame:
    """Each row as ``doc``, its source's ``key`` and the characters of the source before it.

    Sources in ``small`` have one key together, and are stretched to the ``total`` of their weights.

    Rows are dealt to runs by hash. The characters of all earlier runs enter each run as
    a first row of that length, so that one sum over the run, in one shuffle, is enough.
    """
    runs = math.ceil(docs.count() / _RUN) or 1
    order = F.xxhash64(docs["doc_id"])
    rows = docs.select(
        _key(docs[source]).alias("key"),
        F.pmod(order, F.lit(runs)).alias("run"),
        order.alias("order"),
        (F.coalesce(F.length(docs["text"]), F.lit(0)) + 1).cast("long").alias("chars"),
        F.struct(*(docs[c] for c in docs.columns)).alias("doc"),
        F.lit(None).cast("double").alias("weight"),
    )
    sizes = rows.groupBy("key", "run").agg(F.sum("chars").alias("chars"))
    before = "sum(chars) over (partition by key order by run) - chars as chars"
    firsts = sizes.join(small, "key", "left").selectExpr("key", "run", "null as order", before, "null as doc", "weight")
    earlier = "over (partition by key, run order by order nulls first rows unbounded preceding)"
    placed = rows.union(firsts).selectExpr("key", "doc", "chars", f"sum(chars) {earlier} - chars as place", f"max(weight) {earlier} as weight")
    chance = F.pmod(F.xxhash64("key", "doc.doc_id"), F.lit(1 << 20)) / (1 << 20)
    due = F.floor((F.col("place") + chance * F.col("chars")) * total / F.col("weight"))
    return placed.filter("doc is not null").select(
        F.when(F.col("weight").isNull(), F.col("key")).otherwise("small").alias("key"), "doc", F.coalesce(due, "place").alias("mix_place")
    )
