"""Reports on early readmissions.

All reports start from the same detection (:mod:`staywise.operators.episodes`)
and describe either the index stay (the earlier one) or both stays of a pair.
Only about 3% of stays start a pair, so enrichment is done for the pairs'
stays alone: diagnosis links are semi-joined to the ids of either role before
they are aggregated, and the specialty of the next stay travels through the
window, so admissions are read once. Per-patient facts (masks, age band) are
computed on the patient side before the join, and counts per patient are
pre-aggregated before they meet the patient table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.masking import age_band, mask_name, mask_tax_id, pseudonym
from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period
from ..functions.time import month_start, month_text
from ..operators.diagnoses import PRINCIPAL, known_links, principal_code_agg, secondary_codes_agg
from ..operators.episodes import PAIR_COLUMNS, is_early, readmission_pairs, stay_sequence
from ..operators.privacy import NotAuthorized, audience_view
from ..operators.ranking import largest_first, rate
from ..operators.sequence import DEFAULT_SPLIT, KeySplit
from ..sources.tables import Tables

DETAIL_COLUMNS = [
    "masked_name",
    "masked_tax_id",
    "age_band",
    "sex",
    "admission_id",
    "next_admission_id",
    "admitted_at",
    "discharged_at",
    "next_admitted_at",
    "next_discharged_at",
    "gap_days",
    "principal_code",
    "secondary_codes",
    "next_principal_code",
    "next_secondary_codes",
    "specialty_name",
    "next_specialty_name",
]


def patient_profile(
    t: Tables, as_of: str | date | None = None, secret: str | None = None, with_mother: bool = False
) -> DataFrame:
    """Per patient: masked name and tax id, age band on ``as_of``, sex, and optionally pseudonym and mother's name."""
    cols = [
        "patient_id",
        mask_name("name").alias("masked_name"),
        mask_tax_id("tax_id").alias("masked_tax_id"),
        age_band("birth_date", as_of).alias("age_band"),
        "sex",
    ]
    if secret is not None:
        cols.append(pseudonym("patient_id", secret).alias("pseudonym"))
    if with_mother:
        cols.append("mother_name")
    return t.patients.select(*cols)


def _role_ids(pairs: DataFrame) -> DataFrame:
    """Ids of both stays of every pair, from one pass over the pairs."""
    return pairs.select(F.explode(F.array("admission_id", "next_admission_id")).alias("admission_id"))


def with_diagnoses(t: Tables, pairs: DataFrame) -> DataFrame:
    """Add principal and secondary codes of both stays of each pair (NULL when a stay has none)."""
    known = known_links(t.admission_diagnoses, t.diagnoses)
    role_ids = _role_ids(pairs)
    per_stay = (
        known.join(role_ids, "admission_id", "left_semi")
        .groupBy("admission_id")
        .agg(principal_code_agg().alias("principal_code"), secondary_codes_agg().alias("secondary_codes"))
    )
    per_next = per_stay.select(
        F.col("admission_id").alias("next_admission_id"),
        F.col("principal_code").alias("next_principal_code"),
        F.col("secondary_codes").alias("next_secondary_codes"),
    )
    return pairs.join(per_stay, "admission_id", "left").join(per_next, "next_admission_id", "left")


def principal_codes_of_pairs(t: Tables, pairs: DataFrame) -> DataFrame:
    """Add ``principal_code`` and ``next_principal_code`` of both stays of each pair."""
    known = known_links(t.admission_diagnoses, t.diagnoses).filter(F.col("priority") == PRINCIPAL)
    role_ids = _role_ids(pairs)
    per_stay = (
        known.join(role_ids, "admission_id", "left_semi")
        .groupBy("admission_id")
        .agg(F.max("code").alias("principal_code"))
    )
    per_next = per_stay.select(
        F.col("admission_id").alias("next_admission_id"), F.col("principal_code").alias("next_principal_code")
    )
    return pairs.join(per_stay, "admission_id", "left").join(per_next, "next_admission_id", "left")


def with_specialty_names(t: Tables, df: DataFrame) -> DataFrame:
    """Add ``specialty_name`` and ``next_specialty_name`` from both stays' specialty ids (NULL when unknown)."""
    names = t.specialties.select("specialty_id", "specialty_name")
    next_names = names.select(
        F.col("specialty_id").alias("next_specialty_id"), F.col("specialty_name").alias("next_specialty_name")
    )
    return df.join(names, "specialty_id", "left").join(next_names, "next_specialty_id", "left")


def _detail_rows(
    t: Tables,
    period: Period,
    gap: Gap,
    as_of,
    split: KeySplit,
    secret: str | None = None,
    with_mother: bool = False,
) -> DataFrame:
    pairs = readmission_pairs(t.admissions, period, gap, split)
    enriched = with_specialty_names(t, with_diagnoses(t, pairs))
    profile = patient_profile(t, as_of, secret=secret, with_mother=with_mother)
    return enriched.join(profile, "patient_id")


def readmission_detail(
    t: Tables,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of: str | date | None = None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Masked detail: one row per early readmission of a registered patient, ordered by index stay id.

    Patient masks, both stays' ids, times and diagnoses, the gap and both
    specialties; no patient id, raw name, tax id, birth date or mother's name.
    """
    return _detail_rows(t, period, gap, as_of, split).select(*DETAIL_COLUMNS).orderBy("admission_id")


def public_readmission_view(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, as_of=None, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Fields of the detail that public panels may show."""
    return audience_view(_detail_rows(t, period, gap, as_of, split), "public")


def internal_readmission_view(
    t: Tables,
    secret: str,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of=None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Public fields plus a keyed patient pseudonym, for in-house panels."""
    return audience_view(_detail_rows(t, period, gap, as_of, split, secret=secret), "internal")


def authorized_readmission_view(
    t: Tables,
    secret: str,
    authorized: bool = False,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of=None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """In-house view plus the mother's name; refused unless ``authorized`` is stated."""
    if not authorized:
        raise NotAuthorized("the authorised view shows the mother's name; pass authorized=True to confirm")
    rows = _detail_rows(t, period, gap, as_of, split, secret=secret, with_mother=True)
    return audience_view(rows, "authorized", authorized=True)


def readmissions_by_specialty(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Pairs per specialty name of the index stay (unknown specialties dropped), largest first."""
    pairs = readmission_pairs(t.admissions, period, gap, split)
    per_id = pairs.groupBy("specialty_id").agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(t.specialties, "specialty_id")
    counts = named.groupBy("specialty_name").agg(F.sum("n").cast("bigint").alias("readmissions"))
    return largest_first(counts, "readmissions", ["specialty_name"])


def _index_principal_links(t: Tables, period: Period, gap: Gap, split: KeySplit) -> DataFrame:
    pairs = readmission_pairs(t.admissions, period, gap, split).select("admission_id")
    links = t.admission_diagnoses.filter(F.col("priority") == PRINCIPAL)
    return links.join(pairs, "admission_id", "left_semi")


def readmission_diagnoses(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Principal diagnoses of index stays by code and description, largest first (unknown ids dropped)."""
    links = _index_principal_links(t, period, gap, split)
    per_id = links.groupBy("diagnosis_id").agg(F.count(F.lit(1)).alias("n"))
    coded = per_id.join(t.diagnoses, "diagnosis_id")
    counts = coded.groupBy("code", "description").agg(F.sum("n").cast("bigint").alias("occurrences"))
    return largest_first(counts, "occurrences", ["code", "description"])


def multiple_principal_diagnoses(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Index stays with more than one principal link (repeats and unknown diagnoses count)."""
    links = _index_principal_links(t, period, gap, split)
    counts = links.groupBy("admission_id").agg(F.count("diagnosis_id").alias("principal_count"))
    return counts.filter(F.col("principal_count") > 1)


def readmissions_monthly(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Per entry month: stays in the period, index stays of early readmissions, and their share."""
    seq = stay_sequence(t.admissions, period, split)
    monthly = seq.groupBy(month_start("admitted_at").alias("m")).agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(is_early(gap)).alias("readmissions")
    )
    return monthly.select(month_text("m").alias("month"), "stays", "readmissions", rate("readmissions", "stays"))


def readmissions_by_age_band_sex(
    t: Tables,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of=None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Pairs of registered patients by the patient's age band and sex."""
    pairs = readmission_pairs(t.admissions, period, gap, split)
    per_patient = pairs.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"))
    profile = t.patients.select("patient_id", age_band("birth_date", as_of).alias("age_band"), "sex")
    joined = per_patient.join(profile, "patient_id")
    return joined.groupBy("age_band", "sex").agg(F.sum("n").cast("bigint").alias("readmissions"))


def readmission_rate_by_age_band_sex(
    t: Tables,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of=None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Per age band and sex of registered patients: stays in the period, index stays of early readmissions, share.

    Stays and readmissions are counted per patient first, so the join with
    the patient table carries one row per patient whatever their number of
    stays.
    """
    seq = stay_sequence(t.admissions, period, split)
    per_patient = seq.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_early(gap)).alias("r")
    )
    profile = t.patients.select("patient_id", age_band("birth_date", as_of).alias("age_band"), "sex")
    joined = per_patient.join(profile, "patient_id")
    counts = joined.groupBy("age_band", "sex").agg(
        F.sum("n").cast("bigint").alias("stays"), F.sum("r").cast("bigint").alias("readmissions")
    )
    return counts.select("age_band", "sex", "stays", "readmissions", rate("readmissions", "stays"))


def specialty_transitions(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Pairs by specialty name of the index stay and of the return (NULL for unknown specialties)."""
    pairs = readmission_pairs(t.admissions, period, gap, split)
    per_ids = pairs.groupBy("specialty_id", "next_specialty_id").agg(F.count(F.lit(1)).alias("n"))
    named = with_specialty_names(t, per_ids)
    return named.groupBy("specialty_name", "next_specialty_name").agg(F.sum("n").cast("bigint").alias("readmissions"))


def repeat_readmitters(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Patients with two or more early readmissions, with the first index entry and the last return."""
    pairs = readmission_pairs(t.admissions, period, gap, split)
    per_patient = pairs.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readmissions"),
        F.min("admitted_at").alias("first_index_at"),
        F.max("next_admitted_at").alias("last_return_at"),
    )
    return per_patient.filter(F.col("readmissions") >= 2)


def same_principal_readmissions(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Pairs whose return has the same principal code as the index stay, by code."""
    pairs = readmission_pairs(t.admissions, period, gap, split).select("admission_id", "next_admission_id")
    coded = principal_codes_of_pairs(t, pairs)
    same = coded.filter(F.col("principal_code") == F.col("next_principal_code"))
    return same.groupBy(F.col("principal_code").alias("code")).agg(F.count(F.lit(1)).alias("readmissions"))


def principal_code_transitions(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Pairs by principal code of the index stay and of the return (NULL a value)."""
    pairs = readmission_pairs(t.admissions, period, gap, split).select("admission_id", "next_admission_id")
    coded = principal_codes_of_pairs(t, pairs)
    return coded.groupBy("principal_code", "next_principal_code").agg(F.count(F.lit(1)).alias("readmissions"))


def readmission_rate_by_diagnosis(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Per principal code: stays in the period carrying it, how many started an early readmission, and the share."""
    seq = stay_sequence(t.admissions, period, split).select(
        "admission_id", F.coalesce(is_early(gap), F.lit(False)).alias("early")
    )
    principal = known_links(t.admission_diagnoses, t.diagnoses).filter(F.col("priority") == PRINCIPAL)
    per_stay = principal.join(seq, "admission_id").groupBy("admission_id", "early").agg(F.max("code").alias("code"))
    counts = per_stay.groupBy("code").agg(
        F.count(F.lit(1)).alias("stays"), F.count_if(F.col("early")).alias("readmissions")
    )
    return counts.select("code", "stays", "readmissions", rate("readmissions", "stays"))


def readmission_rate_by_specialty(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Per specialty name: stays in the period, index stays of early readmissions, and the share."""
    seq = stay_sequence(t.admissions, period, split)
    per_id = seq.groupBy("specialty_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_early(gap)).alias("r")
    )
    named = per_id.join(t.specialties, "specialty_id")
    counts = named.groupBy("specialty_name").agg(
        F.sum("n").cast("bigint").alias("stays"), F.sum("r").cast("bigint").alias("readmissions")
    )
    return counts.select("specialty_name", "stays", "readmissions", rate("readmissions", "stays"))


def patient_stay_counts(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Per patient with a stay in the period: stays, early readmissions, first and last entry."""
    seq = stay_sequence(t.admissions, period, split)
    return seq.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(is_early(gap)).alias("readmissions"),
        F.min("admitted_at").alias("first_admitted_at"),
        F.max("admitted_at").alias("last_admitted_at"),
    )


def unknown_patient_readmissions(
    t: Tables, period: Period = DEFAULT_PERIOD, gap: Gap = DEFAULT_GAP, split: KeySplit = DEFAULT_SPLIT
) -> DataFrame:
    """Pairs left out of the detail report because the patient has no patient record."""
    pairs = readmission_pairs(t.admissions, period, gap, split).select(*PAIR_COLUMNS)
    return pairs.join(t.patients.select("patient_id"), "patient_id", "left_anti")
