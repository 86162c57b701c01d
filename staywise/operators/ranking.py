"""Counting, top-k and ranks with a repeatable order.

Ties are broken by the group keys ascending in binary order with NULLs last,
so a cut at k always falls in the same place. A global top-k becomes
Spark's ``TakeOrderedAndProject`` (each task keeps its own k best, the driver
merges k rows per task). Top-k per group ranks the *aggregated* counts, so
the window sees one row per (group, value), never the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def tie_break(keys: list[str]) -> list[Column]:
    return [F.asc_nulls_last(k) for k in keys]


def count_by(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rows per group (NULL is a group value), pre-aggregated map-side."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def largest_first(df: DataFrame, count: str, keys: list[str]) -> DataFrame:
    """Order by ``count`` descending, then ``keys`` ascending with NULLs last."""
    return df.orderBy(F.desc(count), *tie_break(keys))


def top_k(df: DataFrame, keys: list[str], k: int, count: str = "occurrences") -> DataFrame:
    """The ``k`` largest groups of ``df`` by row count, largest first, ties by ``keys``."""
    return largest_first(count_by(df, keys, count), count, keys).limit(k)


def top_k_per_group(
    counts: DataFrame, group: list[str], value: str, count: str, k: int, rank: str = "rank"
) -> DataFrame:
    """Ranks 1..k of ``value`` within each ``group`` of an already aggregated ``counts`` table."""
    w = Window.partitionBy(*group).orderBy(F.desc(count), F.asc_nulls_last(value))
    ranked = counts.withColumn(rank, F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col(rank) <= k).select(*group, rank, value, count)


def rate(numerator: str, denominator: str) -> Column:
    return (F.col(numerator).cast("double") / F.col(denominator).cast("double")).alias("rate")
