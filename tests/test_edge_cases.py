"""Hand-made stays with known answers: gap boundaries, ties, open stays, unknown ids, masks.

Names, taxpayer numbers and dates below are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from staywise import Tables
from staywise.operators import diagnoses as dx
from staywise.operators import episodes
from staywise.plans import patients, readmissions

AS_OF = "2025-01-01"

STAYS = [
    (1, 1, "2024-01-01 00:00:00", "2024-01-05 10:00:00", 1),  # on the lower bound; gap of exactly 24 h
    (2, 1, "2024-01-06 10:00:00", "2024-01-10 08:00:00", 2),  # gap of 15 d 23:59 follows
    (3, 1, "2024-01-26 07:59:00", "2024-02-01 12:00:00", 1),  # gap of exactly 16 d follows
    (4, 1, "2024-02-17 12:00:00", "2024-02-20 23:00:00", 1),  # gap of 2 h across midnight follows
    (5, 1, "2024-02-21 01:00:00", "2024-02-22 09:00:00", 1),  # no next stay
    (6, 2, "2024-03-01 08:00:00", "2024-03-03 08:00:00", None),  # no specialty, no diagnosis
    (7, 2, "2024-03-05 08:00:00", None, 2),  # not discharged
    (8, 2, "2024-03-10 08:00:00", "2024-03-20 08:00:00", 2),  # overlaps 9
    (9, 2, "2024-03-15 08:00:00", "2024-03-25 00:00:00", 2),  # gap of 8 h follows
    (10, 2, "2024-03-25 08:00:00", "2024-03-26 08:00:00", 2),
    (11, 3, "2023-12-28 09:00:00", "2024-01-02 09:00:00", 1),  # before the period
    (12, 3, "2024-01-05 09:00:00", "2024-01-06 09:00:00", 1),
    (13, 3, "2024-12-20 09:00:00", "2024-12-28 00:00:00", 1),  # unknown principal diagnosis
    (14, 3, "2024-12-31 00:00:00", "2025-01-02 09:00:00", 99),  # on the upper bound; unknown specialty
    (15, 4, "2024-06-01 10:00:00", "2024-06-02 10:00:00", 1),  # ties with 16
    (16, 4, "2024-06-01 10:00:00", "2024-06-04 10:00:00", 2),
    (17, 4, "2024-06-08 10:00:00", "2024-12-25 10:00:00", 2),
    (18, 4, "2024-12-31 08:00:00", "2025-01-03 08:00:00", 2),  # after the upper bound
    (19, 9, "2024-07-01 10:00:00", "2024-07-02 10:00:00", 1),  # unknown patient
    (20, 9, "2024-07-07 10:00:00", "2024-07-08 10:00:00", 1),
]

LINKS = [(1, 4, "P"), (1, 5, "P"), (1, 3, "S"), (1, 2, "S"), (2, 4, "P"), (3, 3, "S"), (4, 99, "P"),
         (5, 99, "P"), (7, 4, "P"), (8, 4, "P"), (13, 99, "P"), (16, 5, "P"), (18, 1, "P"), (19, 1, "P")]

DICTIONARY = [(1, "A09", "Gastroenteritis"), (2, "E11", "Diabetes"), (3, "I10", "Hypertension"),
              (4, "I50", "Heart failure"), (5, "J18", "Pneumonia")]

# (name, expected mask) with '·' for a space in the original table; made-up names.
NAMES = [
    ("JOSE CARLOS DINE", "Jose  C. D."),
    ("maria da silva", "Maria  d. s."),
    ("ANA-MARIA D'ÁVILA", "Ana-Maria  D.'Á."),
    ("Iracema", None),
    ("ÉRICA CONCEIÇÃO", "Érica  C."),
    ("Rui Lima-Souza", "Rui  L.-S."),
    (" Ana Lima", "  A. L."),
    ("Ivan Петров", "Ivan  Петров"),
    (None, None),
]
TAX_IDS = [(12345689045, "***.***.890-45"), (191, "***.***.001-91"), (None, None), (123456789012, "***.***.789-01")]
BIRTHS = [
    ("1980-06-15", "30-44 anos"),
    ("2007-01-01", "18-29 anos"),
    ("2007-01-02", "18-29 anos"),
    (None, "60+ anos"),
    ("2007-01-03", "0-17 anos"),
    ("1995-01-01", "30-44 anos"),
    ("1980-01-01", "45-59 anos"),
    ("1965-01-01", "60+ anos"),
    ("2030-01-01", "0-17 anos"),
]


@pytest.fixture(scope="module")
def t(spark):
    adm = spark.createDataFrame(
        [(a, p, s, e, sp, s) for a, p, s, e, sp in STAYS],
        "admission_id bigint, patient_id bigint, admitted_at string, discharged_at string, "
        "specialty_id bigint, recorded_at string",
    ).select(
        "admission_id",
        "patient_id",
        F.col("admitted_at").cast("timestamp_ntz").alias("admitted_at"),
        F.col("discharged_at").cast("timestamp_ntz").alias("discharged_at"),
        "specialty_id",
        F.col("recorded_at").cast("timestamp_ntz").alias("recorded_at"),
    )
    people = spark.createDataFrame(
        [
            (i + 1, NAMES[i][0], TAX_IDS[i][0], BIRTHS[i][0], sex, "Mother")
            for i, sex in enumerate(["M", "F", "F", "F"])
        ],
        "patient_id bigint, name string, tax_id bigint, birth_date string, sex string, mother_name string",
    ).withColumn("birth_date", F.col("birth_date").cast("date"))
    return Tables.of(
        spark,
        admissions=adm,
        admission_diagnoses=spark.createDataFrame(LINKS, "admission_id bigint, diagnosis_id bigint, priority string"),
        diagnoses=spark.createDataFrame(DICTIONARY, "diagnosis_id bigint, code string, description string"),
        specialties=spark.createDataFrame([(1, "Cardiology"), (2, "Pulmonology")], "specialty_id bigint, specialty_name string"),
        patients=people,
    )


def test_early_readmissions(t):
    got = {(r.admission_id, r.next_admission_id, r.gap_days) for r in episodes.early_readmissions(t.admissions).collect()}
    assert got == {(1, 2, 1), (2, 3, 15), (6, 7, 2), (13, 14, 3), (16, 17, 4), (19, 20, 5)}


def test_next_admission_keeps_period_and_ties(t):
    rows = {r.admission_id: r.next_admission_id for r in episodes.next_admission(t.admissions).collect()}
    assert 11 not in rows and 18 not in rows and len(rows) == 18
    assert rows[15] == 16 and rows[16] == 17 and rows[17] is None and rows[7] == 8


def test_diagnosis_summary(t):
    rows = {r.admission_id: (r.principal_code, r.secondary_codes) for r in dx.diagnosis_summary(t).collect()}
    assert rows[1] == ("J18", "E11, I10")
    assert rows[3] == (None, "I10")
    assert rows[6] == (None, None)
    assert rows[13] == (None, None)


def test_funnel(t):
    assert episodes.readmission_funnel(t.admissions).first().asDict() == {"admissions": 18, "removed": 12, "readmissions": 6}


def test_readmission_detail(t):
    rows = readmissions.readmission_detail(t, as_of=AS_OF).collect()
    assert [r.admission_id for r in rows] == [1, 2, 6, 13, 16]
    first = rows[0].asDict()
    assert first["masked_name"] == "Jose  C. D." and first["masked_tax_id"] == "***.***.890-45"
    assert first["age_band"] == "30-44 anos" and first["sex"] == "M"
    assert (first["principal_code"], first["secondary_codes"]) == ("J18", "E11, I10")
    assert (first["next_principal_code"], first["specialty_name"], first["next_specialty_name"]) == (
        "I50",
        "Cardiology",
        "Pulmonology",
    )
    by_id = {r.admission_id: r for r in rows}
    assert by_id[6].specialty_name is None and by_id[13].next_specialty_name is None
    assert len(rows[0]) == 17 and "patient_id" not in rows[0].asDict()


def test_readmissions_by_specialty(t):
    rows = [tuple(r) for r in readmissions.readmissions_by_specialty(t).collect()]
    assert rows == [("Cardiology", 3), ("Pulmonology", 2)]


def test_readmission_diagnoses(t):
    rows = [(r.code, r.occurrences) for r in readmissions.readmission_diagnoses(t).collect()]
    assert rows == [("I50", 2), ("J18", 2), ("A09", 1)]


def test_multiple_principal_diagnoses(t):
    assert [tuple(r) for r in readmissions.multiple_principal_diagnoses(t).collect()] == [(1, 2)]


def test_chains(t):
    rows = {(r.first_admission_id, r.last_admission_id, r.stays) for r in episodes.readmission_chains(t.admissions).collect()}
    assert rows == {(1, 3, 3), (6, 7, 2), (13, 14, 2), (16, 17, 2), (19, 20, 2)}


def test_name_masks(spark):
    df = spark.createDataFrame([(i, n) for i, (n, _) in enumerate(NAMES)], "patient_id bigint, name string")
    tt = Tables.of(spark, patients=df.select("patient_id", "name", F.lit(None).cast("bigint").alias("tax_id"),
                                             F.lit(None).cast("date").alias("birth_date"),
                                             F.lit("F").alias("sex"), F.lit(None).cast("string").alias("mother_name")))
    got = {r.patient_id: r.masked_name for r in patients.masked_names(tt).collect()}
    assert got == {i: want for i, (_, want) in enumerate(NAMES)}


def test_tax_id_and_age_masks(spark):
    rows = [(i, TAX_IDS[i % 4][0], BIRTHS[i][0]) for i in range(len(BIRTHS))]
    df = spark.createDataFrame(rows, "patient_id bigint, tax_id bigint, birth_date string").select(
        "patient_id",
        F.lit("A B").alias("name"),
        "tax_id",
        F.col("birth_date").cast("date").alias("birth_date"),
        F.lit("F").alias("sex"),
        F.lit(None).cast("string").alias("mother_name"),
    )
    tt = Tables.of(spark, patients=df)
    taxes = {r.patient_id: r.masked_tax_id for r in patients.masked_tax_ids(tt).collect()}
    assert taxes == {i: TAX_IDS[i % 4][1] for i in range(len(BIRTHS))}
    bands = {r.patient_id: r.age_band for r in patients.patient_age_bands(tt, as_of=AS_OF).collect()}
    assert bands == {i: BIRTHS[i][1] for i in range(len(BIRTHS))}


def test_authorized_view_refuses_without_authorisation(t):
    from staywise.operators.privacy import NotAuthorized

    with pytest.raises(NotAuthorized):
        readmissions.authorized_readmission_view(t, "made-up-secret")
    cols = readmissions.authorized_readmission_view(t, "made-up-secret", authorized=True, as_of=AS_OF).columns
    assert cols[-2:] == ["pseudonym", "mother_name"] and "patient_id" not in cols


def test_public_view_ignores_added_columns(t, spark):
    wider = t.replace(patients=t.patients.withColumn("phone", F.lit("555-0100")))
    cols = readmissions.public_readmission_view(wider, as_of=AS_OF).columns
    assert cols == ["masked_name", "masked_tax_id", "sex", "age_band", "principal_code",
                    "next_principal_code", "specialty_name", "next_specialty_name"]


def test_pseudonyms_are_keyed_and_distinct(t):
    a = {r.patient_id: r.pseudonym for r in patients.patient_pseudonyms(t, "made-up-secret").collect()}
    b = {r.patient_id: r.pseudonym for r in patients.patient_pseudonyms(t, "made-up-secret").collect()}
    c = {r.patient_id: r.pseudonym for r in patients.patient_pseudonyms(t, "another-made-up-secret").collect()}
    assert a == b and len(set(a.values())) == len(a)
    assert all(a[k] != c[k] for k in a)
    with pytest.raises(ValueError):
        patients.patient_pseudonyms(t, "")
