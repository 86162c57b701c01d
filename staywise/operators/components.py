"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Label every end of a link with the smallest id reachable from it.

    ``links`` has two integer columns, the ends of each link; NULL ends, repeated
    links and links of a node with itself are ignored. Returns ``node, component``
    with one row per linked node; no links give no rows.

    A link is kept as (high, low). Each pass first moves every link to the low end's
    own smallest neighbour, then ties all low ends of a node to the smallest of them,
    until each high end has one low end, which is no high end itself: only stars around
    the smallest ids are left.
    Links never grow in number, and passes grow with the logarithm of a component's
    size. Each pass ends in ``checkpoint()``, so a lost executor costs one pass at most.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.filter(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    while not _all_stars(edges):
        edges = _tie_low_ends(_move_to_smallest(edges)).checkpoint()
    centres = edges.select(F.col("low").alias("node")).distinct()
    return edges.toDF("node", "component").union(centres.select("node", "node"))


def _all_stars(edges: DataFrame) -> bool:
    low_too = edges.join(edges.select(F.col("low").alias("high")), "high", "left_semi").select("high")
    torn = edges.groupBy("high").agg(F.min("low").alias("a"), F.max("low").alias("b")).filter("a != b").select("high")
    return low_too.union(torn).isEmpty()


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("smallest"))


def _move_to_smallest(edges: DataFrame) -> DataFrame:
    moved = edges.join(_smallest(edges), F.col("low") == F.col("node"), "left")
    return moved.select("high", F.coalesce("smallest", "low").alias("low"))


def _tie_low_ends(edges: DataFrame) -> DataFrame:
    smallest = _smallest(edges)
    tied = edges.join(smallest, F.col("high") == F.col("node")).filter("low != smallest").select("low", "smallest")
    return smallest.union(tied).distinct().toDF("high", "low")
