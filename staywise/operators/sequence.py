"""Ordered per-key sequences that survive heavily skewed keys.

Readmission detection walks each patient's stays in time order. The plain
form is one window partitioned by patient, which sends every stay of a
patient to one task: fine for ordinary patients, fatal for a placeholder
patient id that holds a large share of all rows.

Here keys that hold more than a fixed share of a sample are split into parts by a
monotone bucket of the ordering (for stays: the entry hour). No more keys can hold
that share than fit into the whole, so their number has a bound without a cap.
Windows then run per (key, part). Rows at a part boundary are completed from a table
with one row per part of a split key. Ordinary keys keep a NULL part and are
processed exactly as by the plain window.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


@dataclass(frozen=True)
class KeySplit:
    """Which keys are heavy enough to be split.

    ``share``: a key is split when it holds more than this share of the sampled
    rows, so at most ``1 / share`` keys are.
    ``min_rows``: keys estimated to hold fewer rows are one task's work in any case.
    ``sample_fraction``: share of rows sampled (1.0 counts exactly).
    """

    share: float = 0.001
    min_rows: int = 100_000
    sample_fraction: float = 0.01
    seed: int = 7


DEFAULT_SPLIT = KeySplit()


def hot_keys(df: DataFrame, key: str, split: KeySplit = DEFAULT_SPLIT) -> list:
    """The keys of ``df`` to split: fewer than ``1 / split.share``, whatever the data volume.

    Counts are pre-aggregated on a sample. An empty list (the usual case) lets callers
    run the plain per-key window with nothing added.
    """
    keys = df.select(key)
    if split.sample_fraction < 1.0:
        keys = keys.sample(fraction=split.sample_fraction, seed=split.seed)
    sampled = keys.agg(F.count("*")).scalar()
    counts = keys.filter(F.col(key).isNotNull()).groupBy(key).count()
    heavy = counts.filter((F.col("count") >= split.min_rows * split.sample_fraction) & (F.col("count") > sampled * split.share))
    return [row[key] for row in heavy.collect()]


def tag_parts(df: DataFrame, key: str, bucket: Column, hot: list) -> DataFrame:
    """Add ``_part``: ``bucket`` for rows of the ``hot`` keys, NULL otherwise.

    ``bucket`` must be non-decreasing in the sequence order (e.g. the hour of
    the ordering timestamp), so that parts follow each other in that order.
    """
    return df.withColumn(PART, F.when(F.col(key).isin(hot), bucket))


def lead_within_key(
    df: DataFrame,
    key: str,
    order: list[str],
    carry: list[str],
    bucket: Column,
    split: KeySplit = DEFAULT_SPLIT,
    prefix: str = "next_",
    hot: list | None = None,
) -> DataFrame:
    """For each row, ``prefix + c`` for ``c`` in ``carry``: the values of the following row of its key.

    ``carry[0]`` must be non-null on every row (a unique id), since a NULL
    there marks the last row of a part. ``bucket`` splits heavy keys into
    parts. ``hot`` is the list of heavy keys when the caller
    has found it already (see :func:`hot_keys`).
    """
    hot = hot_keys(df, key, split) if hot is None else hot
    if not hot:
        # Every column other than the key goes through the window as one
        # struct, and that struct is what is led. The shuffled rows are then
        # the same whichever columns a consumer keeps, so a report that uses
        # the sequence twice (pairs, and the ids of the pairs' stays) reuses
        # one shuffle of the input instead of pruning each use differently.
        # The sort keys travel twice (in the struct and as sort columns); leading
        # a struct built from separate columns instead would be projected
        # before the shuffle and differ between uses again.
        row = [c for c in df.columns if c != key]
        w = Window.partitionBy(key).orderBy(*[F.col("_row")[c] for c in order])
        packed = df.select(key, F.struct(*row).alias("_row"))
        led = packed.select("*", F.lead("_row").over(w).alias("_next"))
        current = [F.col(key) if c == key else F.col("_row")[c].alias(c) for c in df.columns]
        return led.select(*current, *[F.col("_next")[c].alias(prefix + c) for c in carry])

    tagged = tag_parts(df, key, bucket, hot)
    w = Window.partitionBy(key, PART).orderBy(*order)
    led = tagged.select("*", *[F.lead(c).over(w).alias(prefix + c) for c in carry])

    firsts = (
        tagged.filter(F.col(key).isin(hot))
        .groupBy(key, PART)
        .agg(F.min(F.struct(*order, *[F.col(c).alias("v_" + c) for c in carry])).alias("_first"))
    )
    w_parts = Window.partitionBy(key).orderBy(PART)
    following = firsts.select(key, PART, F.lead("_first").over(w_parts).alias("_following"))

    joined = led.join(following, [key, PART], "left")
    at_end = F.col(prefix + carry[0]).isNull()
    fixed = [
        F.when(at_end, F.col("_following")["v_" + c]).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in carry
    ]
    return joined.select(*df.columns, *fixed)


def last_before_within_key(
    df: DataFrame,
    key: str,
    order: list[str],
    value: str,
    out: str,
    bucket: Column,
    split: KeySplit = DEFAULT_SPLIT,
    hot: list | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among strictly earlier rows of the same key, else NULL."""
    hot = hot_keys(df, key, split) if hot is None else hot
    if not hot:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(w))

    tagged = tag_parts(df, key, bucket, hot)
    w = Window.partitionBy(key, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.withColumn(out, F.last(value, ignorenulls=True).over(w))

    last_in_part = (
        tagged.filter(F.col(key).isin(hot))
        .groupBy(key, PART)
        .agg(F.max(F.when(F.col(value).isNotNull(), F.struct(*order, F.col(value).alias("_v"))))["_v"].alias("_last"))
    )
    w_parts = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_in_part.select(key, PART, F.last("_last", ignorenulls=True).over(w_parts).alias("_carry"))

    joined = within.join(carried, [key, PART], "left")
    return joined.select(*df.columns, F.coalesce(F.col(out), F.col("_carry")).alias(out))


@dataclass(frozen=True)
class Fold:
    """A running summary of the earlier rows of a key: how rows are summed up, and how two summaries become one."""

    over: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


HIGHEST = Fold(F.max, F.greatest)
TOTAL = Fold(F.sum, lambda a, b: F.coalesce(a + b, a, b))


def fold_before_within_key(
    df: DataFrame,
    key: str,
    order: list[str],
    folds: dict[str, tuple[Fold, Column]],
    bucket: Column,
    split: KeySplit = DEFAULT_SPLIT,
    hot: list | None = None,
) -> DataFrame:
    """Add each name in ``folds``: its fold of its values over all strictly earlier rows of the same key, NULL without any."""
    hot = hot_keys(df, key, split) if hot is None else hot
    if not hot:
        w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return df.select("*", *[fold.over(value).over(w).alias(out) for out, (fold, value) in folds.items()])

    tagged = tag_parts(df, key, bucket, hot)
    w = Window.partitionBy(key, PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    within = tagged.select("*", *[fold.over(value).over(w).alias(out) for out, (fold, value) in folds.items()])

    whole_parts = tagged.filter(F.col(key).isin(hot)).groupBy(key, PART).agg(*[fold.over(value).alias(out) for out, (fold, value) in folds.items()])
    w_parts = Window.partitionBy(key).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = whole_parts.select(key, PART, *[fold.over(F.col(out)).over(w_parts).alias(f"_before_{out}") for out, (fold, _) in folds.items()])

    joined = within.join(carried, [key, PART], "left")
    return joined.select(*df.columns, *[fold.merge(F.col(out), F.col(f"_before_{out}")).alias(out) for out, (fold, _) in folds.items()])
