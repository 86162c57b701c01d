"""Sums of arrays over all partitions of a table."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def summed(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray]) -> np.ndarray | int:
    """Add up the array that ``partial`` makes of each partition, as a tree, so that the driver meets few of them.

    The arrays must have one shape, of a size that doesn't grow with the table. A table
    without partitions gives 0.
    """

    def made(batches):
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(partial(batches))])], ["total"])

    return rows.mapInArrow(made, "total binary").rdd.map(lambda row: pickle.loads(row["total"])).treeAggregate(0, add, add)
