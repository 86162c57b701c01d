"""Every member of a shared taxpayer number or a repeated stay; the rows are made up for the test."""

from datetime import datetime

from staywise import Tables
from staywise.plans import quality

PATIENTS = "patient_id bigint, name string, tax_id bigint, birth_date date, sex string, mother_name string"
STAYS = (
    "admission_id bigint, patient_id bigint, admitted_at timestamp_ntz, discharged_at timestamp_ntz, "
    "specialty_id bigint, recorded_at timestamp_ntz"
)


def test_every_patient_of_a_shared_number_is_listed(spark):
    numbers = {1: 11, 2: 22, 3: 11, 4: None, 5: None, **{i: 99 for i in range(100, 400)}}
    rows = [(patient, None, number, None, None, None) for patient, number in numbers.items()]
    found = quality.patients_sharing_tax_ids(Tables.of(spark, patients=spark.createDataFrame(rows, PATIENTS)))
    assert found.columns == ["tax_id", "patient_id", "patients"]
    assert {tuple(r) for r in found.collect()} == {(11, 1, 2), (11, 3, 2), *((99, i, 300) for i in range(100, 400))}


def test_every_stay_of_a_repeated_registration_is_listed(spark):
    noon, later = datetime(2024, 5, 1, 12), datetime(2024, 5, 1, 12, 1)
    stays = [(1, 7, noon), (2, 7, noon), (3, 7, later), (4, 8, noon), (5, None, noon), (6, None, noon), (7, 9, None), (8, 9, None)]
    rows = [(*stay, None, None, None) for stay in stays]
    found = quality.repeated_stay_registrations(Tables.of(spark, admissions=spark.createDataFrame(rows, STAYS)))
    assert found.columns == ["patient_id", "admitted_at", "admission_id", "registrations"]
    assert sorted(tuple(r) for r in found.collect()) == [(7, noon, 1, 2), (7, noon, 2, 2)]
