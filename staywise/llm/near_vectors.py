"""Embeddings that are nearly equal by cosine.

Spherical k-means deals vectors to cells, and neighbouring cells are packed into blocks of
about equal size. A vector is compared with all blocks that hold a cell where a near vector
can be. Two exact bounds rule cells out: the largest angle between a cell's vectors and its
centre, and the border between two cells, which a near vector lies beyond by a small angle
at most. So no link is missed. Cosines are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components

#: Vectors of a block, on average.
_BLOCK = 8_000
#: Rows of a block whose cosines are held at once.
_STRIPE = 500
#: Allowance in radians for rounding in the bounds.
_ROUNDING = 1e-6

_HOMED = "first long, copies long, print long, vector array<double>, home int, cosine double"
_PLACED = "first long, copies long, vector array<double>, own int, blocks array<int>"
_FOUND = "first long, links long, lowest long"


def near_vector_groups(vectors: DataFrame, least: float = 0.95, cell_size: int = 500, sample: int = 20_000) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``) whose cosine is at least ``least``.

    Cells hold ``cell_size`` vectors on average, but there are at most a tenth as many cells
    as rows in the ``sample`` that k-means is fitted on. Cells only save comparisons: the
    links are the same for any of them. Where vectors are spread evenly in many dimensions,
    the bounds rule out little, and comparisons grow with the square of the table.

    Returns one row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest ``vec_id`` that links lead to, its own included) and
    ``kept`` (whether that is its own). Vectors that are NULL or zero, hold NULL or
    non-finite numbers are linked with nothing. Vectors of each length are compared among
    themselves. Equal vectors are compared once for all.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.filter(_usable(F.col("embedding"))).withColumn("print", F.xxhash64("embedding"))
    distinct = usable.groupBy("print").agg(
        F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.any_value("embedding").alias("embedding")
    ).checkpoint()

    sizes = sorted(r["size"] for r in distinct.select(F.size("embedding").alias("size")).distinct().collect())
    alike = [distinct.filter(F.size("embedding") == size) for size in sizes] or [distinct]
    links = reduce(DataFrame.union, [_links(vectors, least, cell_size, sample) for vectors in alike]).checkpoint()
    groups = connected_components(links.select("first", "lowest")).toDF("first", "component")
    counts = links.groupBy("first").agg(F.sum("links").alias("links"))
    classes = distinct.select("print", "first", "copies").join(counts, "first", "left").join(groups, "first", "left").select(
        "print",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first").alias("component"),
    )
    linked = usable.select("vec_id", "print").join(classes, "print").select("vec_id", "links", "component")
    alone = rows.filter(~_usable(F.col("embedding")))
    every = linked.union(alone.select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return every.select("vec_id", F.col("links").alias("n_links"), F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _links(distinct: DataFrame, least: float, cell_size: int, sample: int) -> DataFrame:
    """Rows ``first, links, lowest``: links of a vector found in one comparison, and the smallest id they lead to there."""
    table = distinct.orderBy("print").limit(sample).select("embedding").toArrow()
    if not len(table):
        return distinct.selectExpr("first", "copies as links", "first as lowest")
    points = _unit(_matrix(table["embedding"].combine_chunks()))
    centres = _chained(_spherical_means(points, min(len(points) // 10, distinct.count() // cell_size) or 1))

    homed = distinct.select("first", "copies", "print", "embedding").mapInArrow(partial(_home, centres=centres), _HOMED).checkpoint()
    cells = homed.groupBy("home").agg(F.count("*").alias("count"), F.min("cosine").alias("cosine")).collect()  # one row for each centre at most
    layout = _Layout.of(centres, {c["home"]: (c["count"], c["cosine"]) for c in cells}, math.acos(max(-1.0, min(1.0, least))))

    placed = homed.mapInArrow(partial(_place, layout=layout), _PLACED)
    sent = placed.withColumn("other", F.explode("blocks")).drop("blocks")
    pairs = sent.groupBy(F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
    return pairs.applyInArrow(lambda table: _compare(table, least), _FOUND)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _spherical_means(points: np.ndarray, count: int, turns: int = 10) -> np.ndarray:
    """Unit vectors that each point in the mean direction of the points nearest to them."""
    centres = points[np.random.default_rng(0).choice(len(points), count, replace=False)]
    for _ in range(turns):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)
    return centres


def _chained(centres: np.ndarray) -> np.ndarray:
    """The centres in an order where each is followed by the nearest of the rest."""
    order, left = [0], np.ones(len(centres), bool)
    left[0] = False
    while left.any():
        order.append(int(np.where(left, centres @ centres[order[-1]], -np.inf).argmax()))
        left[order[-1]] = False
    return centres[order]


@dataclass(frozen=True)
class _Layout:
    """Cells laid end to end and cut into blocks, and how far from each cell its near vectors can be."""

    centres: np.ndarray
    counts: np.ndarray
    ends: np.ndarray
    size: int
    #: Largest angle to a cell's centre at which a vector can have a near one in the cell.
    reach: np.ndarray
    #: Largest lead in cosine that a vector's own centre can have over another whose cell holds a near vector.
    lead: np.ndarray

    @classmethod
    def of(cls, centres: np.ndarray, cells: dict[int, tuple[int, float]], angle: float) -> _Layout:
        counts, reach = np.zeros(len(centres), np.int64), np.full(len(centres), -np.inf)
        for k, (count, cosine) in cells.items():
            counts[k], reach[k] = count, math.acos(max(-1.0, min(1.0, cosine))) + angle + _ROUNDING
        total = int(counts.sum())
        apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        lead = math.sin(min(angle, math.pi / 2)) * apart + _ROUNDING
        return cls(centres, counts, counts.cumsum(), -(-total // -(-total // _BLOCK)), reach, lead)

    def own(self, home: np.ndarray, print_: np.ndarray) -> np.ndarray:
        """Block of each vector; a cell's vectors are dealt evenly over its stretch."""
        return (self.ends[home] - 1 - print_ % self.counts[home]) // self.size

    def blocks(self, cosines: np.ndarray, home: np.ndarray) -> np.ndarray:
        """Whether each vector (row) can have a near one in each block (column)."""
        ahead = np.take_along_axis(cosines, home[:, None], 1) - cosines
        near = (np.arccos(np.clip(cosines, -1, 1)) <= self.reach) & (ahead <= self.lead[home])
        before = np.pad(near.cumsum(1), ((0, 0), (1, 0)))
        starts = np.arange(0, self.ends[-1], self.size)
        lasts = np.minimum(starts + self.size, self.ends[-1]) - 1
        a, b = (np.searchsorted(self.ends, place, "right") for place in (starts, lasts))
        return before[:, b + 1] > before[:, a]


def _home(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        units = _unit(_matrix(batch["embedding"]))
        cosines = units @ centres.T
        ends = pa.array(np.arange(len(units) + 1) * units.shape[1], pa.int32())
        columns = [pa.ListArray.from_arrays(ends, pa.array(units.ravel())), pa.array(cosines.argmax(1), pa.int32()), pa.array(cosines.max(1))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], *columns], ["first", "copies", "print", "vector", "home", "cosine"])


def _place(batches: Iterator[pa.RecordBatch], layout: _Layout) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        home = batch["home"].to_numpy()
        visited = layout.blocks(_matrix(batch["vector"]) @ layout.centres.T, home)
        ends = pa.array(np.append(0, visited.sum(1).cumsum()), pa.int32())
        blocks = pa.ListArray.from_arrays(ends, pa.array(np.nonzero(visited)[1], pa.int32()))
        columns = [batch["first"], batch["copies"], batch["vector"], pa.array(layout.own(home, batch["print"].to_numpy()), pa.int32()), blocks]
        yield pa.RecordBatch.from_arrays(columns, ["first", "copies", "vector", "own", "blocks"])


def _compare(table: pa.Table, least: float) -> pa.Table:
    """Links between the vectors of two blocks, or within one block."""
    table = table.combine_chunks()
    first, copies, own, other = (table[c].to_numpy() for c in ("first", "copies", "own", "other"))
    vectors = _matrix(table["vector"].combine_chunks())
    within = own[0] == other[0]
    a = np.flatnonzero(own <= other)
    b = a if within else np.flatnonzero(own > other)

    near, links = np.zeros((len(a), len(b)), bool), np.zeros(len(first))
    for k in range(0, len(a), _STRIPE):
        rows = slice(k, k + _STRIPE)
        near[rows] = vectors[a[rows]] @ vectors[b].T >= least
        if within:
            near[rows][np.arange(len(a[rows])), np.arange(k, k + len(a[rows]))] = False
        linked = k + np.flatnonzero(near[rows].any(1))
        weights = near[linked].astype(float)
        links[a[linked]] += weights @ copies[b]
        if not within:
            links[b] += copies[a[linked]] @ weights
    lowest = _lowest(near, first, a, b)
    found = np.flatnonzero(links)
    return pa.table({"first": first[found], "links": links[found].astype(np.int64), "lowest": lowest[found]})


def _lowest(near: np.ndarray, first: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``first``, or the smallest one that links lead to. ``near`` links ``a`` (rows) to ``b`` (columns)."""
    lowest, across = first.copy(), np.ascontiguousarray(near.T)
    left = near.any(1)
    for start in np.flatnonzero(left):
        if not left[start]:
            continue
        rows, columns, front = np.zeros(len(a), bool), np.zeros(len(b), bool), np.array([start])
        while len(front):
            rows[front] = True
            met = np.flatnonzero(near[front].any(0) & ~columns)
            columns[met] = True
            front = np.flatnonzero(across[met].any(0) & ~rows)
        group = np.concatenate((a[rows], b[columns]))
        lowest[group] = np.minimum(lowest[group], first[group].min())
        left &= ~rows
    return lowest
