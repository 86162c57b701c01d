"""Fair comparisons between specialties."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.masking import age_band
from ..functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period
from ..operators.diagnoses import PRINCIPAL, known_links
from ..operators.episodes import is_early, stay_sequence
from ..operators.sequence import DEFAULT_SPLIT, KeySplit
from ..sources.tables import Tables


def standardized_readmission_ratio(
    t: Tables,
    period: Period = DEFAULT_PERIOD,
    gap: Gap = DEFAULT_GAP,
    as_of: str | date | None = None,
    split: KeySplit = DEFAULT_SPLIT,
) -> DataFrame:
    """Early readmissions of each specialty against those expected from its mix of patients and diagnoses.

    A stay's profile is the patient's age band and sex and the first letter of its principal code (NULL is a value
    of each). Every stay is expected to be followed by an early readmission as often as all stays of its profile are.
    Stays of unknown patients or specialties aren't counted.

    One row per specialty name: ``specialty_name, stays, readmissions, expected`` and ``ratio``, NULL where none is expected.
    """
    stays = stay_sequence(t.admissions, period, split).select("admission_id", "patient_id", "specialty_id", F.coalesce(is_early(gap), F.lit(False)).cast("long").alias("early"))
    links = known_links(t.admission_diagnoses, t.diagnoses).filter(F.col("priority") == PRINCIPAL)
    chapters = links.groupBy("admission_id").agg(F.upper(F.substring(F.max("code"), 1, 1)).alias("chapter"))
    patients = t.patients.select("patient_id", age_band("birth_date", as_of).alias("age_band"), "sex")
    profile = ["age_band", "sex", "chapter"]
    counts = (
        stays.join(chapters, "admission_id", "left")
        .join(patients, "patient_id")
        .groupBy("specialty_id", *profile)
        .agg(F.count("*").alias("stays"), F.sum("early").alias("readmissions"))
    )
    alike = Window.partitionBy(*profile)
    named = counts.join(t.specialties.select("specialty_id", "specialty_name"), "specialty_id")
    expected = F.col("stays") * F.sum("readmissions").over(alike) / F.sum("stays").over(alike)
    found = named.withColumn("expected", expected).groupBy("specialty_name").agg(*[F.sum(c).alias(c) for c in ("stays", "readmissions", "expected")])
    return found.withColumn("ratio", F.try_divide("readmissions", "expected"))
