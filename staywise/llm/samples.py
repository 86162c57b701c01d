"""Bounded samples of labelled rows, for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, size: int) -> DataFrame:
    """At most ``size`` rows, drawn by hash of ``doc_id``: the same rows give the same sample."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``text`` and the columns of ``labels`` for a bounded sample of labels by ``doc_id``.

    Only labels of the sample are sent to the documents, so no text is shuffled.
    """
    few = F.broadcast(bounded_sample(labels, size))
    texts = docs.select("doc_id", docs["text"].cast("string").alias("text")).filter("text is not null")
    return texts.join(few, "doc_id").limit(2 * size)
