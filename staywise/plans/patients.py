"""Patient-level privacy outputs: masks, age bands, pseudonyms and a shareable patient table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.masking import age_band, mask_name, mask_tax_id, pseudonym
from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period
from ..operators.episodes import readmission_pairs
from ..operators.sequence import DEFAULT_SPLIT, KeySplit
from ..sources.tables import Tables


def masked_names(t: Tables) -> DataFrame:
    """Per patient: capitalised first name followed by the initials of the other words."""
    return t.patients.select("patient_id", mask_name("name").alias("masked_name"))


def masked_tax_ids(t: Tables) -> DataFrame:
    """Per patient: taxpayer number with only digits 7 to 11 shown, as ``***.***.890-45``."""
    return t.patients.select("patient_id", mask_tax_id("tax_id").alias("masked_tax_id"))


def patient_age_bands(t: Tables, as_of: str | date | None = None) -> DataFrame:
    """Per patient: age band on ``as_of`` in place of the birth date."""
    return t.patients.select("patient_id", age_band("birth_date", as_of).alias("age_band"))


def patient_pseudonyms(t: Tables, secret: str) -> DataFrame:
    """Per patient: a keyed pseudonym that stands in for the internal id on in-house panels."""
    return t.patients.select("patient_id", pseudonym("patient_id", secret).alias("pseudonym"))


def deidentified_patients(t: Tables, secret: str, as_of: str | date | None = None) -> DataFrame:
    """Patient table for sharing: pseudonym and masks only; no id, name, tax id, birth date or mother's name."""
    return t.patients.select(
        pseudonym("patient_id", secret).alias("pseudonym"),
        mask_name("name").alias("masked_name"),
        mask_tax_id("tax_id").alias("masked_tax_id"),
        "sex",
        age_band("birth_date", as_of).alias("age_band"),
    )


def reidentification_risk(
    t: Tables,
    as_of: str | date | None = None,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """How many registered patients fit the rows of the public readmission view.

    A patient fits a row when masked name, masked taxpayer number, sex and age band all equal those shown; a missing value
    equals a missing one. Patients are counted by these values once, and the view's rows with them, so no row is
    compared with others.

    One row per number of fitting patients: ``candidates, readmissions`` (rows of the view) and ``patients`` (whom they
    are about). Rows with one candidate can be traced to a person.
    """
    returns = readmission_pairs(t.admissions, period, gap, split).groupBy("patient_id").agg(F.count("*").alias("returns"))
    shown = t.patients.select(
        "patient_id",
        mask_name("name").alias("masked_name"),
        mask_tax_id("tax_id").alias("masked_tax_id"),
        "sex",
        age_band("birth_date", as_of).alias("age_band"),
    )
    alike = shown.join(returns, "patient_id", "left").groupBy("masked_name", "masked_tax_id", "sex", "age_band")
    counts = alike.agg(F.count("*").alias("candidates"), F.sum("returns").alias("readmissions"), F.count("returns").alias("patients"))
    by_candidates = counts.filter("patients > 0").groupBy("candidates")
    return by_candidates.agg(F.sum("readmissions").alias("readmissions"), F.sum("patients").alias("patients"))
