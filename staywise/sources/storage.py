"""Stored tables that readers can trust while they are being replaced.

A Parquet overwrite is not atomic: readers may see a half-written folder, and
a job stopped midway leaves a mix. A :class:`VersionedTable` therefore never
writes over data. Every write goes to a new folder named by version and a
random attempt id; only after the write has finished is a one-line commit
record appended under ``_commits``. Readers follow the newest commit record,
so they see either the previous version or the new one, never a partial one.
A write stopped midway leaves an uncommitted folder that nobody reads, and
running it again writes a fresh attempt. Nothing is ever deleted, so earlier
versions stay readable (by version number) until an operator removes them.

One writer per location is assumed; concurrent writers need an external lock
or a table format with optimistic concurrency.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "_commits"
_COMMIT_SCHEMA = (
    "version bigint, folder string, committed_at string, rows bigint, "
    "parts array<struct<part: string, folder: string, print: string>>"
)


class TableExists(FileExistsError):
    """The location already holds a committed table and replacing was not requested."""


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables: ``spark.checkpoint.dir`` of the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    return folder.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder for ``name`` under the shared folder of the session."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


class VersionedTable:
    """A table at ``location`` whose versions are committed atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def commits(self) -> DataFrame:
        """Commit records: ``version, folder, committed_at, rows, parts`` (empty when nothing is committed)."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.location}/{_COMMITS}")
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def _current_record(self):
        rows = self.commits().orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def current_version(self) -> int | None:
        rec = self._current_record()
        return None if rec is None else rec["version"]

    def exists(self) -> bool:
        return self._current_record() is not None

    def read(self, version: int | None = None, schema=None) -> DataFrame:
        """Rows of ``version`` (default: the newest committed one)."""
        if version is None:
            rec = self._current_record()
        else:
            found = self.commits().filter(F.col("version") == version).limit(1).collect()
            rec = found[0] if found else None
        if rec is None:
            raise FileNotFoundError(f"no committed version at {self.location}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[part["folder"] for part in rec["parts"]] if rec["parts"] else [rec["folder"]])

    def write(self, df: DataFrame, replace: bool = False, partition_by: list[str] | None = None) -> int:
        """Write ``df`` as the next version and commit it; returns the new version number.

        Fails with :class:`TableExists` when a version is already committed and
        ``replace`` is false.
        """
        current = self.current_version()
        if current is not None and not replace:
            raise TableExists(f"{self.location} already holds version {current}; pass replace=True to replace it")
        version = (current or 0) + 1
        folder = f"{self.location}/v{version:010d}-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        self._commit(version, folder)
        return version

    def changed_parts(self, prints: Mapping[str, str]) -> list[str]:
        """The parts in ``prints`` that the newest version lacks or holds with another print."""
        held = self._parts()
        return [part for part, print_ in prints.items() if part not in held or held[part]["print"] != print_]

    def has_other_parts(self, prints: Mapping[str, str]) -> bool:
        """Whether the newest version has parts that ``prints`` doesn't name."""
        return not self._parts().keys() <= prints.keys()

    def write_parts(self, changed: DataFrame, part: str, prints: Mapping[str, str], all_new: bool = False) -> int:
        """Commit a version with the parts in ``prints``, each kept under a print of what it was made from.

        ``changed`` has the rows of the parts that :meth:`changed_parts` names, or of all parts if ``all_new``, told apart by its
        column ``part``. Other parts stay in the folders where they are, and parts that ``prints`` doesn't name are left out.
        """
        held, anew = self._parts(), set(prints if all_new else self.changed_parts(prints))
        version = (self.current_version() or 0) + 1
        folder = f"{self.location}/v{version:010d}-{uuid.uuid4().hex[:12]}"
        if anew:
            changed.write.partitionBy(part).parquet(folder)
        elif not prints:
            changed.write.parquet(folder)  # an empty table, whose columns readers still find
        folders = {p: f"{folder}/{part}={p}" if p in anew else held[p]["folder"] for p in prints}
        self._commit(version, folder, [(p, folders[p], print_) for p, print_ in prints.items()])
        return version

    def _parts(self) -> dict:
        rec = self._current_record()
        return {part["part"]: part for part in (rec["parts"] or [])} if rec else {}

    def _commit(self, version: int, folder: str, parts: list[tuple[str, str, str]] | None = None) -> None:
        rows = self.spark.read.parquet(*[place for _, place, _ in parts] if parts else [folder]).count()
        stamp = datetime.now(timezone.utc).isoformat()
        record = self.spark.createDataFrame([(version, folder, stamp, rows, parts)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(f"{self.location}/{_COMMITS}")
