"""Dealing rows to tasks so that the share of one task has a bound."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows of one task; sorting or grouping so many takes some hundred megabytes.
ROWS_PER_TASK = 1_000_000


def dealt(table: DataFrame, column: str, rows: int, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``table``, which has about ``rows`` rows, partitioned by ``column``.

    The session's number of shuffle partitions is used unless it leaves a task more than ``per_task`` rows on average.
    Joins and groups by ``column`` that follow keep the partitions.
    """
    needed = -(-rows // per_task)
    if needed <= int(table.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return table.repartition(column)
    return table.repartition(needed, column)
