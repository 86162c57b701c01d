"""Data checks on the extract.

Each check returns the offending rows (or groups) so that they can be fixed
at the source; :func:`input_validation_report` counts violations of every rule
the reports rely on in one table. Group-based checks count first with
map-side partial aggregation and gather member ids only for the groups that
break the rule.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.periods import DEFAULT_PERIOD, Period
from ..functions.time import timestamp_or_now, whole_days
from ..operators.diagnoses import PRINCIPAL, SECONDARY
from ..operators.episodes import stays_in_period
from ..sources.tables import Tables


def diagnosis_code_conflicts(t: Tables) -> DataFrame:
    """Codes held by two or more dictionary entries, with the number of distinct descriptions."""
    d = t.diagnoses.filter(F.col("code").isNotNull())
    return (
        d.groupBy("code")
        .agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("description").alias("descriptions"))
        .filter(F.col("entries") >= 2)
    )


def admissions_without_principal(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Stays in the period with no link of priority exactly 'P', with their number of links of any priority."""
    stays = stays_in_period(t.admissions, period).select("admission_id", "patient_id", "admitted_at")
    links = t.admission_diagnoses.select("admission_id", "priority", F.lit(1).alias("_link"))
    per_stay = (
        stays.join(links, "admission_id", "left")
        .groupBy("admission_id", "patient_id", "admitted_at")
        .agg(F.count("_link").alias("_links"), F.count_if(F.col("priority") == PRINCIPAL).alias("_principal"))
    )
    return per_stay.filter(F.col("_principal") == 0).select(
        "admission_id", "patient_id", "admitted_at", F.col("_links").alias("links")
    )


def open_admissions(t: Tables, as_of: str | datetime | None = None) -> DataFrame:
    """Stays with no discharge, with whole days open on ``as_of`` (default now; negative if admitted later)."""
    a = t.admissions.filter(F.col("discharged_at").isNull() & F.col("admitted_at").isNotNull())
    return a.select(
        "admission_id",
        "patient_id",
        "admitted_at",
        "specialty_id",
        whole_days(timestamp_or_now(as_of), F.col("admitted_at")).alias("open_days"),
    )


def shared_tax_ids(t: Tables) -> DataFrame:
    """Taxpayer numbers registered for two or more patients, with the sorted patient ids."""
    p = t.patients.filter(F.col("tax_id").isNotNull()).select("tax_id", "patient_id")
    shared = p.groupBy("tax_id").agg(F.count(F.lit(1)).alias("patients")).filter(F.col("patients") >= 2)
    members = p.join(shared.select("tax_id"), "tax_id", "left_semi")
    ids = members.groupBy("tax_id").agg(F.sort_array(F.collect_list("patient_id")).alias("patient_ids"))
    return shared.join(ids, "tax_id").select("tax_id", "patients", "patient_ids")


def _members_of_repeated(rows: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Rows whose ``keys`` two or more rows share, with their number as ``size``; NULL keys share nothing.

    Only counts are gathered, so a group may hold any share of the rows.
    """
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(size)).filter(F.col(size) >= 2)
    return rows.join(sizes, keys)


def patients_sharing_tax_ids(t: Tables) -> DataFrame:
    """One row per patient whose taxpayer number is registered for two or more, with how many they are."""
    return _members_of_repeated(t.patients.select("tax_id", "patient_id"), ["tax_id"], "patients")


def repeated_stay_registrations(t: Tables) -> DataFrame:
    """One row per stay that shares its patient and entry time with others, with how many they are."""
    stays = t.admissions.select("patient_id", "admitted_at", "admission_id")
    return _members_of_repeated(stays, ["patient_id", "admitted_at"], "registrations")


def orphan_diagnosis_links(t: Tables) -> DataFrame:
    """Links whose stay or diagnosis does not exist, flagged by which side is missing."""
    stays = t.admissions.select("admission_id", F.lit(True).alias("_stay"))
    dx = t.diagnoses.select("diagnosis_id", F.lit(True).alias("_dx"))
    joined = t.admission_diagnoses.join(stays, "admission_id", "left").join(dx, "diagnosis_id", "left")
    flagged = joined.select(
        "admission_id",
        "diagnosis_id",
        "priority",
        F.col("_stay").isNull().alias("unknown_admission"),
        F.col("_dx").isNull().alias("unknown_diagnosis"),
    )
    return flagged.filter(F.col("unknown_admission") | F.col("unknown_diagnosis"))


def duplicate_stay_registrations(t: Tables) -> DataFrame:
    """Groups of two or more stays of one patient with the same entry time, with their sorted ids."""
    a = t.admissions.filter(F.col("admitted_at").isNotNull()).select("patient_id", "admitted_at", "admission_id")
    keys = ["patient_id", "admitted_at"]
    repeated = a.groupBy(*keys).agg(F.count(F.lit(1)).alias("registrations")).filter(F.col("registrations") >= 2)
    members = a.join(repeated.select(*keys), keys, "left_semi")
    ids = members.groupBy(*keys).agg(F.sort_array(F.collect_list("admission_id")).alias("admission_ids"))
    return repeated.join(ids, keys).select(*keys, "registrations", "admission_ids")


def discharge_before_admission(t: Tables) -> DataFrame:
    """Stays whose recorded discharge is strictly earlier than their entry."""
    a = t.admissions.filter(F.col("discharged_at") < F.col("admitted_at"))
    return a.select("admission_id", "patient_id", "admitted_at", "discharged_at")


def unknown_specialty_admissions(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Stays in the period per specialty id that is NULL or missing from the specialty table."""
    per_id = stays_in_period(t.admissions, period).groupBy("specialty_id").agg(F.count(F.lit(1)).alias("stays"))
    return per_id.join(t.specialties.select("specialty_id"), "specialty_id", "left_anti")


CHECKS = [
    "duplicate_admission_id",
    "null_patient_id",
    "discharge_before_entry",
    "unknown_patient",
    "unknown_specialty",
    "link_unknown_admission",
    "link_unknown_diagnosis",
    "bad_priority",
    "repeated_link",
    "duplicate_patient_id",
]


def _repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("v"))


def input_validation_report(t: Tables) -> DataFrame:
    """One row per input rule with the number of rows breaking it; all rules are always listed.

    Reading the tables through :class:`~staywise.sources.tables.Tables` checks
    the declared columns and types first and fails on a missing or mistyped
    column.
    """
    a, links, p = t.admissions, t.admission_diagnoses, t.patients
    d, s = t.diagnoses, t.specialties
    patient_ids = p.select("patient_id").distinct()
    stay_ids = a.select("admission_id").distinct()
    checks = {
        "duplicate_admission_id": _repeated_key_rows(a, "admission_id"),
        "null_patient_id": a.agg(F.count_if(F.col("patient_id").isNull()).alias("v")),
        "discharge_before_entry": a.agg(F.count_if(F.col("discharged_at") < F.col("admitted_at")).alias("v")),
        "unknown_patient": a.join(patient_ids, "patient_id", "left_anti").agg(F.count(F.lit(1)).alias("v")),
        "unknown_specialty": a.filter(F.col("specialty_id").isNotNull())
        .join(s.select("specialty_id").distinct(), "specialty_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("v")),
        "link_unknown_admission": links.join(stay_ids, "admission_id", "left_anti").agg(F.count(F.lit(1)).alias("v")),
        "link_unknown_diagnosis": links.join(d.select("diagnosis_id").distinct(), "diagnosis_id", "left_anti").agg(
            F.count(F.lit(1)).alias("v")
        ),
        "bad_priority": links.agg(
            F.count_if(~F.coalesce(F.col("priority").isin(PRINCIPAL, SECONDARY), F.lit(False))).alias("v")
        ),
        "repeated_link": links.groupBy("admission_id", "diagnosis_id", "priority")
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v")),
        "duplicate_patient_id": _repeated_key_rows(p, "patient_id"),
    }
    rows = [checks[name].select(F.lit(name).alias("check"), F.col("v").cast("bigint").alias("violations"))
            for name in CHECKS]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
