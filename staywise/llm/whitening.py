"""Whitening of vectors: coordinates that are uncorrelated and have variance one.

Equal vectors are grouped first. The covariance comes from a weighted product of the centred
distinct vectors, and each of them is whitened once, however many rows hold it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sums import summed

#: Shares of the largest variance up to which a direction counts as having none.
_NO_VARIANCE = 1e-12


def whiten(rows: DataFrame, vector: str, components: int, by_copies: bool = False) -> DataFrame:
    """Whiten the column ``vector`` of whole numbers and return all rows with a new column ``white``.

    The fit takes every distinct vector once, or as often as it occurs if ``by_copies``.
    ``white`` is a struct of

    * ``coordinates``: whitened, up to ``components``, by falling variance;
    * ``explained``: the share of all variance that lies in the direction of each;
    * ``fitted``: the weight ``n`` of all vectors in the fit;
    * ``deviation``: the squared distance from the mean, times the square of ``n``, which makes it a
      whole number. One that exceeds 64 bits raises an error;
    * ``identity_error``: the largest entry of the coordinates' covariance less the identity, for the whole fit.

    Directions without variance are left out, so equal or single vectors have no coordinates.
    Vectors of each length are fitted on their own. Rows whose vector is NULL are left out; it must not
    hold NULL. An existing column ``white`` is replaced.
    """
    held = rows.filter(F.col(vector).isNotNull()).select(F.struct(*rows.columns).alias("row"), *_prints(F.col(vector)))
    distinct = rows.select(F.col(vector).cast("array<bigint>").alias("vector")).dropna().groupBy("vector").agg(F.count("*").alias("copies"))
    distinct = distinct.select("vector", (F.col("copies") if by_copies else F.lit(1).cast("long")).alias("weight")).checkpoint()
    lengths = [found["length"] for found in distinct.select(F.size("vector").alias("length")).distinct().collect()]
    parts = [_whitened(distinct.filter(F.size("vector") == length), length, components) for length in sorted(lengths) or [0]]
    joined = held.join(reduce(DataFrame.union, parts), ["print", "second_print"])
    return joined.select(*(F.col("row")[c].alias(c) for c in rows.columns if c != "white"), "white")


@dataclass(frozen=True)
class Whitening:
    """Total ``weight`` and ``sums`` of the fitted vectors, and directions of variance, one row each, largest first."""

    weight: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, weighted: DataFrame, length: int) -> Whitening:
        """Fit rows of ``vector`` and ``weight``. The driver meets arrays of ``length`` squared, however many rows there are."""
        weight, *sums = np.broadcast_to(summed(weighted, lambda batches: _totals(batches, length)), length + 1).tolist()
        covariance = _covariance(weighted, np.array(sums) / max(weight, 1), weight)
        variances, directions = np.linalg.eigh(covariance)
        kept = np.flatnonzero(variances > _NO_VARIANCE * variances.max(initial=0))[::-1]
        return cls(weight, np.array(sums, np.int64), directions.T[kept], variances[kept], float(np.trace(covariance)))

    def coordinates(self, vector: Column, components: int) -> Column:
        scaled = self.directions[:components] / np.sqrt(self.variances[:components, None])
        mean = self.sums / max(self.weight, 1)

        def project(vectors: pa.Array) -> pa.Array:
            ends = pa.array(np.arange(len(vectors) + 1) * len(scaled), pa.int32())
            return pa.ListArray.from_arrays(ends, pa.array(((_matrix(vectors, len(mean)) - mean) @ scaled.T).ravel()))

        return F.arrow_udf(lambda vectors: project(vectors), "array<double>")(vector)


def _prints(vector: Column) -> list[Column]:
    """128 bits that stand for a vector, so that only these are shuffled to find its row again."""
    numbers = vector.cast("array<bigint>")
    return [F.xxhash64(numbers).alias("print"), F.xxhash64(F.lit(1), numbers).alias("second_print")]


def _whitened(weighted: DataFrame, length: int, components: int) -> DataFrame:
    model = Whitening.fit(weighted, length)
    found = weighted.withColumn("coordinates", model.coordinates(F.col("vector"), components)).checkpoint()
    shown = min(components, len(model.variances))
    spread = _covariance(found.select(F.col("coordinates").alias("vector"), "weight"), np.zeros(shown), model.weight)
    sums = F.lit(model.sums.tolist()).cast("array<bigint>")
    gaps = F.zip_with("vector", sums, lambda x, total: x * model.weight - total)
    return found.select(
        *_prints(F.col("vector")),
        F.struct(
            "coordinates",
            F.lit((model.variances[:shown] / model.total_variance).tolist()).cast("array<double>").alias("explained"),
            F.lit(model.weight).cast("long").alias("fitted"),
            F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap * gap).alias("deviation"),
            F.lit(float(np.abs(spread - np.eye(shown)).max(initial=0))).alias("identity_error"),
        ).alias("white"),
    )


def _totals(batches: Iterator[pa.RecordBatch], length: int) -> np.ndarray:
    """The weight and the weighted sums of all vectors, in whole numbers."""
    total = np.zeros(length + 1, np.int64)
    for batch in batches:
        weights = batch["weight"].to_numpy()
        total += np.append(weights.sum(), weights @ _matrix(batch["vector"], length))
    return total


def _covariance(weighted: DataFrame, mean: np.ndarray, weight: int) -> np.ndarray:
    """Weighted covariance of ``vector`` around ``mean``, centred before it is multiplied."""

    def product(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((len(mean), len(mean)))
        for batch in batches:
            centred = _matrix(batch["vector"], len(mean)) - mean
            total += centred.T @ (centred * batch["weight"].to_numpy()[:, None])
        return total

    return np.broadcast_to(summed(weighted, product) / max(weight, 1), (len(mean), len(mean)))


def _matrix(vectors: pa.Array, length: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), length)
