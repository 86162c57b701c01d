"""Stay sequences and early readmissions.

A patient's stays in the period, ordered by entry time and then by stay id
(stays registered twice share an entry time), form a sequence. Each stay is
paired with the one that follows it; the pair is an *early readmission* when
the return came a whole number of days after discharge within the gap
(default 1 to 15 days). Only the immediately following stay counts, an open
stay (no discharge) can be a return but not an index stay, and in a chain
A, B, C the middle stay is in two pairs.

The period filter is applied before the window, so stays outside the period
never take part; it is a plain predicate on ``admitted_at`` and reaches the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period
from ..functions.time import elapsed_hours, whole_days
from .sequence import (
    DEFAULT_SPLIT,
    HIGHEST,
    KeySplit,
    fold_before_within_key,
    hot_keys,
    last_before_within_key,
    lead_within_key,
)

STAY_COLUMNS = ["admission_id", "patient_id", "admitted_at", "discharged_at", "specialty_id"]
NEXT_COLUMNS = ["next_admission_id", "next_admitted_at", "next_discharged_at"]
ORDER = ["admitted_at", "admission_id"]
PAIR_COLUMNS = [
    "patient_id",
    "admission_id",
    "next_admission_id",
    "admitted_at",
    "discharged_at",
    "next_admitted_at",
    "next_discharged_at",
    "gap_days",
]

# Upper bound on the days of an unbounded period, used only to size boundary tables.
_UNBOUNDED_DAYS = 40_000


def stays_in_period(admissions: DataFrame, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Stays whose entry time lies in ``period`` (all stays with an entry time when ``None``)."""
    cond = F.col("admitted_at").isNotNull() if period is None else period.contains("admitted_at")
    return admissions.filter(cond)


def _sequenced_stays(admissions: DataFrame, period: Period | None) -> DataFrame:
    # A stay is sequenced within its patient, so it needs a patient id. Stating
    # it here (rather than leaving Spark to infer it from a later patient join
    # in some reports only) gives every report the same scan and shuffle of
    # admissions, which Spark then computes once when a report uses it twice.
    return stays_in_period(admissions, period).filter(F.col("patient_id").isNotNull()).select(*STAY_COLUMNS)


def entry_hour() -> Column:
    """Hours from 1970 to the stay's entry, in local time."""
    return F.unix_date(F.to_date("admitted_at")) * 24 + F.hour("admitted_at")


def stay_sequence(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    split: KeySplit = DEFAULT_SPLIT,
    hot: list | None = None,
) -> DataFrame:
    """Every stay in the period with the id, entry, discharge and specialty of the patient's next stay.

    Columns: the five stay columns, ``next_admission_id``, ``next_admitted_at``,
    ``next_discharged_at``, ``next_specialty_id``; the ``next_`` values are NULL
    for a patient's last stay. The specialty of the next stay is carried along
    so that reports on both stays need no second read of admissions.
    Patients with very many stays are split by entry hour (see
    :mod:`staywise.operators.sequence`); ``hot`` lists them when already known.
    """
    stays = _sequenced_stays(admissions, period)
    carry = ["admission_id", "admitted_at", "discharged_at", "specialty_id"]
    return lead_within_key(
        stays, "patient_id", ORDER, carry, entry_hour(), split, hot=hot
    )


def heavy_patients(admissions: DataFrame, period: Period | None = DEFAULT_PERIOD, split: KeySplit = DEFAULT_SPLIT):
    """Patients with so many stays in the period that their sequence is split by entry hour."""
    return hot_keys(stays_in_period(admissions, period), "patient_id", split)


def next_admission(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """One row per stay in the period with the patient's following stay in the period (NULLs if none)."""
    return stay_sequence(admissions, period, split).select(*STAY_COLUMNS, *NEXT_COLUMNS)


def _gap_days():
    return whole_days("next_admitted_at", "discharged_at")


def is_early(gap: Gap):
    return (
        F.col("discharged_at").isNotNull()
        & F.col("next_admission_id").isNotNull()
        & gap.contains(_gap_days())
    )


def readmission_pairs(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Early readmission pairs with both stays' specialty ids (for reports on both stays)."""
    seq = stay_sequence(admissions, period, split)
    return seq.filter(is_early(gap)).select(
        *PAIR_COLUMNS[:7], _gap_days().alias("gap_days"), "specialty_id", "next_specialty_id"
    )


def early_readmissions(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """One row per early readmission pair: the index stay, its next stay and the whole-day gap."""
    return readmission_pairs(admissions, period, gap, split).select(*PAIR_COLUMNS)


def readmission_funnel(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Stays examined, stays dropped and pairs kept by the detection, in one pass over the sequence."""
    seq = stay_sequence(admissions, period, split)
    counts = seq.agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(is_early(gap)).alias("readmissions"),
    )
    return counts.select(
        "admissions", (F.col("admissions") - F.col("readmissions")).alias("removed"), "readmissions"
    )


def consecutive_stay_gaps(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Consecutive stays with a recorded discharge and a next stay, with the whole-day gap (may be <= 0)."""
    seq = stay_sequence(admissions, period, split)
    return seq.filter(F.col("discharged_at").isNotNull() & F.col("next_admission_id").isNotNull()).withColumn(
        "gap_days", _gap_days()
    )


def readmission_gap_histogram(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Number of consecutive stay pairs per whole-day gap, over all pairs (not only early ones)."""
    return consecutive_stay_gaps(admissions, period, split).groupBy("gap_days").agg(F.count(F.lit(1)).alias("pairs"))


def overlapping_admissions(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Consecutive stays where the next one began before the previous discharge, with the overlap in hours."""
    seq = stay_sequence(admissions, period, split)
    overlap = seq.filter(
        F.col("discharged_at").isNotNull()
        & F.col("next_admission_id").isNotNull()
        & (F.col("next_admitted_at") < F.col("discharged_at"))
    )
    return overlap.select(
        "admission_id",
        "next_admission_id",
        "patient_id",
        elapsed_hours("discharged_at", "next_admitted_at").alias("overlap_hours"),
    )


def readmission_chains(
    admissions: DataFrame,
    period: Period | None = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Maximal runs of consecutive early readmissions of a patient, one row per run.

    Every stay that does not start a pair closes any run before it, so pairs
    that share the last such stay before them (per patient) form one run. The
    runs are then pre-aggregated like any group, so a very long run is no
    harder than a short one.
    """
    hot = heavy_patients(admissions, period, split)
    seq = stay_sequence(admissions, period, split, hot=hot)
    flagged = seq.withColumn("_early", F.coalesce(is_early(gap), F.lit(False))).withColumn(
        "_break", F.when(~F.col("_early"), F.col("admission_id"))
    )
    marked = last_before_within_key(
        flagged, "patient_id", ORDER, "_break", "_run", entry_hour(), split, hot=hot
    )
    runs = (
        marked.filter(F.col("_early"))
        .groupBy("patient_id", "_run")
        .agg(
            F.count(F.lit(1)).alias("links"),
            F.min(F.struct(*ORDER)).alias("_first"),
            F.max(F.struct(*ORDER, "next_admission_id", "next_discharged_at")).alias("_last"),
        )
    )
    return runs.select(
        "patient_id",
        F.col("_first.admission_id").alias("first_admission_id"),
        F.col("_last.next_admission_id").alias("last_admission_id"),
        (F.col("links") + 1).alias("stays"),
        F.col("_first.admitted_at").alias("started_at"),
        F.col("_last.next_discharged_at").alias("ended_at"),
    )


def care_episodes(admissions: DataFrame, within_hours: int = 24, split: KeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Stays that continue one another, such as transfers and returns within a day, as one episode of care each.

    A stay ends at its discharge, or at its entry when it is open or its discharge precedes its entry. It
    continues an episode when it begins less than ``within_hours`` after the latest end among the patient's
    stays before it, so a short stay inside a long one doesn't end the episode. All stays with an entry time take part, whatever their
    period; those without a patient id are episodes of one nameless patient.

    One row per episode: ``patient_id, first_admission_id, started_at, ended_at, stays, has_open_stay``.
    """
    stays = stays_in_period(admissions, None).select(*STAY_COLUMNS)
    hot = hot_keys(stays, "patient_id", split)
    ended = stays.withColumn("_end", F.greatest("admitted_at", "discharged_at"))
    after = fold_before_within_key(
        ended, "patient_id", ORDER, {"_latest_end": (HIGHEST, F.col("_end"))}, entry_hour(), split, hot
    )
    continues = F.col("admitted_at") < F.col("_latest_end") + F.expr(f"INTERVAL '{within_hours}' HOUR")
    marked = after.withColumn("_opens", F.when(~F.coalesce(continues, F.lit(False)), F.col("admission_id")))
    dealt = last_before_within_key(marked, "patient_id", ORDER, "_opens", "_open_before", entry_hour(), split, hot)
    return (
        dealt.groupBy("patient_id", F.coalesce("_opens", "_open_before").alias("first_admission_id"))
        .agg(
            F.min("admitted_at").alias("started_at"),
            F.max("_end").alias("ended_at"),
            F.count(F.lit(1)).alias("stays"),
            F.bool_or(F.col("discharged_at").isNull()).alias("has_open_stay"),
        )
    )
