"""Keep the stored per-stay summary fresh as admission rows arrive late or corrected.

Extracts deliver stays late (``recorded_at`` weeks after entry) and re-send
corrected rows. New rows land as Parquet files in a landing folder; a
Structured Streaming query watches that folder and, after each micro-batch of
arrivals, merges the stored summary with the extract as it now stands: the
base admissions with every landed row applied (for each stay, the row
recorded last wins).

The merge is idempotent and commits a whole new version, so the query can be
stopped, lose executors or replay a micro-batch after a failure without
leaving a partial or duplicated summary; the checkpoint records which files
were already seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..functions.periods import DEFAULT_PERIOD, Period
from ..plans import stored
from ..sources.storage import VersionedTable
from ..sources.tables import ADMISSIONS, Tables, conform


def apply_arrivals(admissions: DataFrame, landed: DataFrame) -> DataFrame:
    """Admissions with landed rows applied: per stay, the row with the latest ``recorded_at`` wins.

    Ties on ``recorded_at`` prefer the landed row. The per-stay choice is a
    ``max_by`` aggregate, which combines map-side, so a stay re-sent many
    times costs no more than one sent once.
    """
    cols = [f.name for f in ADMISSIONS.fields]
    both = admissions.select(*cols, F.lit(0).alias("_landed")).unionByName(
        conform(landed, "admissions").select(*cols, F.lit(1).alias("_landed"))
    )
    latest = both.groupBy("admission_id").agg(
        F.max_by(F.struct(*cols), F.struct(F.col("recorded_at"), F.col("_landed"))).alias("_row")
    )
    return latest.select(*[F.col("_row")[c].alias(c) for c in cols])


def summary_feed(
    t: Tables,
    landing: str,
    location: str,
    checkpoint: str,
    period: Period = DEFAULT_PERIOD,
) -> DataStreamWriter:
    """A stream writer that merges the summary at ``location`` after each batch of files in ``landing``.

    Start it with a trigger of the caller's choice, e.g.
    ``summary_feed(...).trigger(availableNow=True).start()`` for a scheduled
    catch-up run, or ``.trigger(processingTime="15 minutes").start()``.
    """
    spark = t.spark
    arrivals = spark.readStream.schema(ADMISSIONS).option("recursiveFileLookup", "true").parquet(landing)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        landed = spark.read.schema(ADMISSIONS).option("recursiveFileLookup", "true").parquet(landing)
        current = t.replace(admissions=apply_arrivals(t.admissions, landed))
        if VersionedTable(spark, location).exists():
            stored.merge_admission_summary(current, location, period)
        else:
            stored.materialize_admission_summary(current, location, period)

    return arrivals.writeStream.foreachBatch(merge_batch).option("checkpointLocation", checkpoint)
