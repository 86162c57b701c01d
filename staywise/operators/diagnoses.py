"""Diagnoses and specialties attached to stays.

A *link* is a row of ``admission_diagnoses``. Links are matched to the
diagnosis dictionary by id; priorities are compared exactly (``'P'`` principal,
``'S'`` secondary), so ``'p'``, ``' S'``, ``'X'`` and NULL count as neither.
Codes are used as stored, with case and spaces.

The dictionaries (diagnoses, specialties) are small and of fixed size; joins
to them are left to Spark's planner, which broadcasts them after checking
their size and falls back to a shuffle join otherwise. Links and stays grow
with the data and are joined by shuffle (or broadcast by adaptive execution
when a side turns out small at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DEFAULT_PERIOD, Period
from ..sources.tables import Tables
from .episodes import stays_in_period

PRINCIPAL = "P"
SECONDARY = "S"


def known_links(links: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Links whose diagnosis is in the dictionary with a non-null code: ``admission_id, priority, code``."""
    coded = diagnoses.filter(F.col("code").isNotNull()).select("diagnosis_id", "code")
    return links.join(coded, "diagnosis_id").select("admission_id", "priority", "code")


def principal_code_agg(priority: Column | str = "priority", code: Column | str = "code") -> Column:
    """Greatest code, in binary order, among principal links; NULL if none."""
    p = F.col(priority) if isinstance(priority, str) else priority
    c = F.col(code) if isinstance(code, str) else code
    return F.max(F.when(p == PRINCIPAL, c))


def secondary_codes_agg(priority: str = "priority", code: str = "code") -> Column:
    """Secondary codes sorted ascending and joined by ``', '``; repeats kept, NULL (not empty) if none."""
    return F.expr(
        f"listagg({code}, ', ') WITHIN GROUP (ORDER BY {code}) FILTER (WHERE {priority} = '{SECONDARY}')"
    )


def summarize_links(
    stays: DataFrame,
    known: DataFrame,
    keep: list[str] | None = None,
) -> DataFrame:
    """One row per stay of ``stays`` with ``principal_code`` and ``secondary_codes`` of its known links.

    Stays are joined to their links first and aggregated after: the join lets
    Spark prune links of other stays (runtime filters) before the shuffle, and
    the aggregate reuses the join's partitioning on ``admission_id``.
    """
    keep = keep or ["admission_id"]
    joined = stays.select(*keep).join(known, "admission_id", "left")
    return joined.groupBy(*keep).agg(
        principal_code_agg().alias("principal_code"),
        secondary_codes_agg().alias("secondary_codes"),
    )


def diagnosis_summary(t: Tables, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """One row per stay in the period: ``admission_id, principal_code, secondary_codes``."""
    stays = stays_in_period(t.admissions, period)
    return summarize_links(stays, known_links(t.admission_diagnoses, t.diagnoses))


def admission_summary(t: Tables, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Wide per-stay table: the five stay columns plus ``principal_code`` and ``secondary_codes``."""
    cols = ["admission_id", "patient_id", "admitted_at", "discharged_at", "specialty_id"]
    stays = stays_in_period(t.admissions, period)
    summary = summarize_links(stays, known_links(t.admission_diagnoses, t.diagnoses), keep=cols)
    return summary.select(*cols, "principal_code", "secondary_codes")


def admission_specialty(t: Tables) -> DataFrame:
    """Specialty name of every stay whose specialty is known (all stays, no period)."""
    return t.admissions.select("admission_id", "specialty_id").join(t.specialties, "specialty_id").select(
        "admission_id", "specialty_name"
    )


def principal_links(t: Tables, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Principal links of stays in the period with the stay's entry time: ``admission_id, admitted_at, diagnosis_id``."""
    stays = stays_in_period(t.admissions, period).select("admission_id", "admitted_at")
    links = t.admission_diagnoses.filter(F.col("priority") == PRINCIPAL).select("admission_id", "diagnosis_id")
    return links.join(stays, "admission_id").select("admission_id", "admitted_at", "diagnosis_id")


def principal_diagnoses(t: Tables, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Every principal link of a stay in the period with code and description (NULL for unknown diagnoses)."""
    dictionary = t.diagnoses.select("diagnosis_id", "code", "description")
    return principal_links(t, period).join(dictionary, "diagnosis_id", "left").select(
        "admission_id", "admitted_at", "diagnosis_id", "code", "description"
    )


def admission_code_arrays(t: Tables, period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """One row per stay in the period with the sorted array of all its known codes (any priority)."""
    stays = stays_in_period(t.admissions, period).select("admission_id")
    joined = stays.join(known_links(t.admission_diagnoses, t.diagnoses), "admission_id", "left")
    return joined.groupBy("admission_id").agg(F.sort_array(F.collect_list("code")).alias("codes"))


def codes_in_list(t: Tables, codes: list[str], period: Period | None = DEFAULT_PERIOD) -> DataFrame:
    """Principal links of stays in the period whose code equals one of ``codes`` exactly."""
    wanted = sorted(set(codes))
    return principal_diagnoses(t, period).filter(F.col("code").isin(wanted))
