"""Stored outputs: the per-stay summary table, the month layout of admissions and the detail export.

The summary is what dashboards read instead of recomputing diagnoses per
stay. It is kept in a :class:`~staywise.sources.storage.VersionedTable`, so a
refresh or merge replaces it as one whole and a stopped run leaves the
previous version readable.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period, ts_literal
from ..functions.time import month_text
from ..operators.dealing import dealt
from ..operators.diagnoses import admission_summary, known_links
from ..operators.episodes import STAY_COLUMNS, stays_in_period
from ..operators.sequence import DEFAULT_SPLIT, KeySplit
from ..sources.storage import TableExists, VersionedTable
from ..sources.tables import ADMISSION_DIAGNOSES, ADMISSIONS, Tables
from .readmissions import DETAIL_COLUMNS, readmission_detail

SUMMARY_COLUMNS = [
    "admission_id",
    "patient_id",
    "admitted_at",
    "discharged_at",
    "specialty_id",
    "principal_code",
    "secondary_codes",
]
SUMMARY_SCHEMA = (
    "admission_id bigint, patient_id bigint, admitted_at timestamp_ntz, discharged_at timestamp_ntz, "
    "specialty_id bigint, principal_code string, secondary_codes string"
)


def read_summary(t: Tables, location: str) -> DataFrame:
    """The current stored summary at ``location``."""
    return VersionedTable(t.spark, location).read(schema=SUMMARY_SCHEMA).select(*SUMMARY_COLUMNS)


def materialize_admission_summary(
    t: Tables, location: str, period: Period = DEFAULT_PERIOD, replace: bool = False
) -> DataFrame:
    """Compute the per-stay summary and store it at ``location``; returns the stored rows read back.

    Fails if ``location`` already holds a summary, unless ``replace`` is true.
    """
    if not replace and VersionedTable(t.spark, location).exists():
        raise TableExists(f"{location} already holds a summary; pass replace=True to replace it")
    return refresh_admission_summary(t, location, period)


def refresh_admission_summary(t: Tables, location: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Recompute the summary from the current inputs and make it the stored version in one step."""
    VersionedTable(t.spark, location).write_parts(_by_month(t, period), "admit_month", _month_prints(t, period), all_new=True)
    return read_summary(t, location)


def merge_admission_summary(t: Tables, location: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Bring the stored summary up to date with the current inputs by recomputing only the months that changed.

    The stored version keeps a print of the inputs of each month. Months with another print now, because stays or
    their diagnoses were added, changed or removed, are computed and written anew; the new version reuses the folders of the others. When
    nothing changed no version is written. A stopped run leaves the previous version, and a rerun completes the merge
    without duplicating any stay.
    """
    store = VersionedTable(t.spark, location)
    prints = _month_prints(t, period)
    changed = store.changed_parts(prints)
    if changed or store.has_other_parts(prints):
        store.write_parts(_by_month(t.replace(admissions=_of_months(t.admissions, changed)), period), "admit_month", prints)
    return read_summary(t, location)


def _by_month(t: Tables, period: Period) -> DataFrame:
    """The summary, dealt to tasks by time of entry, so that a month has few files."""
    return admission_summary(t, period).withColumn("admit_month", month_text("admitted_at")).repartitionByRange("admitted_at")


def _of_months(admissions: DataFrame, months: list[str]) -> DataFrame:
    """Stays that began in one of ``months`` (``YYYY-MM``), by ranges that reach the scan."""
    starts = [ts_literal(f"{month}-01 00:00:00") for month in months]
    inside = [(F.col("admitted_at") >= start) & (F.col("admitted_at") < start + F.expr("INTERVAL 1 MONTH")) for start in starts]
    return admissions.filter(reduce(or_, inside, F.lit(False)))


def _month_prints(t: Tables, period: Period) -> dict[str, str]:
    """For each month of the period with stays: a print of all that its part of the summary is made from."""
    links = known_links(t.admission_diagnoses, t.diagnoses)
    coded = links.groupBy("admission_id").agg(_sum_of_hashes("priority", "code").alias("coded"))
    stays = stays_in_period(t.admissions, period).select(*STAY_COLUMNS).join(coded, "admission_id", "left")
    months = stays.groupBy(month_text("admitted_at").alias("month")).agg(_sum_of_hashes(*STAY_COLUMNS, "coded").alias("print"), F.count("*").alias("stays"))
    return {row["month"]: f"{row['stays']}:{row['print']}" for row in months.collect()}  # one row for each month


def _sum_of_hashes(*columns: str) -> Column:
    """The same for the same rows in any order; repeated rows count."""
    return F.sum(F.xxhash64(*columns).cast("decimal(20,0)"))


def store_admissions_by_month(t: Tables, location: str) -> int:
    """Store all admissions divided by entry month at ``location`` as a new committed version."""
    store = VersionedTable(t.spark, location)
    laid_out = t.admissions.withColumn("admit_month", month_text("admitted_at")).repartitionByRange("admitted_at")
    return store.write(laid_out, replace=True, partition_by=["admit_month"])


def admissions_month_layout(t: Tables, location: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Store all admissions divided by entry month at ``location``, then read one period back.

    The read names the months of the period, so Spark lists and scans only
    those month folders (partition pruning); stays with no entry time are in
    a folder of their own and never read for a period.
    """
    store_admissions_by_month(t, location)
    return read_period(t, location, period)


def read_period(t: Tables, location: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Stays of a month-divided admissions table whose entry lies in ``period``."""
    schema = T.StructType([*ADMISSIONS.fields, T.StructField("admit_month", T.StringType())])
    stored = VersionedTable(t.spark, location).read(schema=schema)
    months = stored.filter(F.col("admit_month").isin(period.months()))
    return stays_in_period(months, period).select(*[f.name for f in ADMISSIONS.fields])


def store_diagnosis_links_by_month(t: Tables, location: str) -> int:
    """Store all diagnosis rows at ``location``, divided by the month their stay began, as a new committed version.

    Each row keeps its stay's entry time, so that a period can be read without the stays. Rows of unknown stays, or of stays without an entry
    time, are in a folder of their own. Rows are dealt to tasks by time, so a month has few files.
    """
    entered = t.admissions.select("admission_id", "admitted_at")
    dated = t.admission_diagnoses.join(entered, "admission_id", "left")
    laid_out = dated.withColumn("admit_month", month_text("admitted_at")).repartitionByRange("admitted_at", "admission_id")
    return VersionedTable(t.spark, location).write(laid_out, replace=True, partition_by=["admit_month"])


def read_diagnosis_links(spark: SparkSession, location: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Diagnosis rows of the stays that began in ``period``, from the months it touches only."""
    dated = T.StructField("admitted_at", T.TimestampNTZType()), T.StructField("admit_month", T.StringType())
    stored = VersionedTable(spark, location).read(schema=T.StructType([*ADMISSION_DIAGNOSES.fields, *dated]))
    months = stored.filter(F.col("admit_month").isin(period.months()))
    return months.filter(period.contains("admitted_at")).select(*ADMISSION_DIAGNOSES.names)


def diagnosis_links_month_layout(t: Tables, location: str, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Store all diagnosis rows divided by month at ``location``, then read one period back."""
    store_diagnosis_links_by_month(t, location)
    return read_diagnosis_links(t.spark, location, period)


def consolidated_admissions(t: Tables, location: str) -> DataFrame:
    """Merge stays registered more than once, store the result at ``location`` and tell what became of each registration.

    Registrations of one patient with one entry time are one stay, kept under the smallest id. ``{location}/admissions``
    gets the kept stays, and ``{location}/admission_diagnoses`` (``admission_id, diagnosis_id``) all their diagnoses, once each.

    One row per registration: ``admission_id, kept_admission_id, registrations`` of its stay, and different ``diagnoses`` of all of them.
    Stays without entry time or patient stand alone.
    """
    alone = F.when(F.col("patient_id").isNull() | F.col("admitted_at").isNull(), F.col("admission_id"))
    stay = Window.partitionBy("patient_id", "admitted_at", alone)
    ids = t.admissions.select(
        "admission_id", F.min("admission_id").over(stay).alias("kept_admission_id"), F.count("*").over(stay).alias("registrations")
    )

    links = t.admission_diagnoses.count()
    by_stay = dealt(t.admission_diagnoses.select("admission_id", "diagnosis_id"), "admission_id", links)
    moved = by_stay.join(ids.select("admission_id", "kept_admission_id"), "admission_id")
    diagnoses = dealt(moved.select(F.col("kept_admission_id").alias("admission_id"), "diagnosis_id"), "admission_id", links).distinct()
    admissions = t.admissions.join(ids.filter("admission_id = kept_admission_id"), "admission_id", "left_semi")
    tables = {name: VersionedTable(t.spark, f"{location}/{name}") for name in ("admissions", "admission_diagnoses")}
    tables["admission_diagnoses"].write(diagnoses, replace=True)
    tables["admissions"].write(admissions, replace=True)

    counts = dealt(tables["admission_diagnoses"].read(), "admission_id", links).groupBy(F.col("admission_id").alias("kept_admission_id")).agg(F.count("*").alias("diagnoses"))
    found = ids.join(counts, "kept_admission_id", "left")
    return found.select("admission_id", "kept_admission_id", "registrations", F.coalesce("diagnoses", F.lit(0)).cast("long").alias("diagnoses"))


def readmission_detail_by_period(
    t: Tables,
    location: str,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of=None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """The masked detail for ``period``, reading admissions from the month layout at ``location``.

    Only the month folders of the period are listed and scanned, so a yearly
    report over a table of many years reads one year of stays. The rows are
    those of :func:`~staywise.plans.readmissions.readmission_detail` over the
    stored admissions.
    """
    stays = read_period(t, location, period)
    return readmission_detail(t.replace(admissions=stays), period, gap, as_of, split)


def readmission_detail_export(
    t: Tables,
    folder: str,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of=None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Write the masked detail to ``folder`` divided by index month; returns the written rows read back.

    Each run commits a new version of the folder's content, so a rerun with
    the same inputs replaces what readers see with the same rows rather than
    adding copies.
    """
    detail = readmission_detail(t, period, gap, as_of, split)
    rows = detail.withColumn("index_month", month_text("admitted_at"))
    store = VersionedTable(t.spark, folder)
    store.write(rows, replace=True, partition_by=["index_month"])
    return store.read().select(*DETAIL_COLUMNS)
