"""Reading the extract from a catalog that has its own names for tables and columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from .tables import SCHEMAS, SchemaMismatch, Tables


@dataclass(frozen=True)
class SourceTable:
    """The ``name`` of a table in the catalog, and the source's name for each of our ``columns`` that it calls otherwise."""

    name: str
    columns: Mapping[str, str]


def tables_from_catalog(spark: SparkSession, sources: Mapping[str, SourceTable]) -> Tables:
    """The extract's tables, read through ``sources`` by our table names.

    Fails with :class:`SchemaMismatch` when a named table or column doesn't exist or has another type, before any
    report runs.
    """
    frames = {}
    for name, source in sources.items():
        if not spark.catalog.tableExists(source.name):
            raise SchemaMismatch(f"{name}: the catalog has no table {source.name}")
        stored = spark.table(source.name)
        theirs = {ours: source.columns.get(ours, ours) for ours in SCHEMAS[name].names}
        missing = sorted(set(theirs.values()) - set(stored.columns))
        if missing:
            raise SchemaMismatch(f"{name}: {source.name} has no column {', '.join(missing)}")
        frames[name] = stored.select(*[stored[f"`{column}`"].alias(ours) for ours, column in theirs.items()])
    return Tables.of(spark, **frames)
