"""Reports on diagnoses and age against a plain Python reading of the same tables."""

from calendar import monthrange
from collections import Counter, defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from staywise import Tables, jobs
from staywise.plans.patients import patient_age_bands

START, END = datetime(2024, 1, 1), datetime(2024, 12, 31)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(folder):
    return lambda table: pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@pytest.fixture(scope="module")
def codes(rows):
    """Codes of each stay by priority."""
    dictionary = {d["diagnosis_id"]: d for d in rows("diagnoses")}
    found = defaultdict(lambda: defaultdict(list))
    for link in rows("admission_diagnoses"):
        found[link["admission_id"]][link["priority"]].append(dictionary.get(link["diagnosis_id"], {"code": None, "description": None}))
    return found


@pytest.fixture(scope="module")
def early(spark, folder):
    return [r.admission_id for r in jobs.early_readmissions(spark, folder).collect()]


def band(born: date | None, today: date) -> str:
    """Ages count months of 30 days, so a birthday can come a day early."""
    if born is None:
        return "60+ anos"
    borrow = today.day < born.day
    months = 12 * (today.year - born.year) + today.month - born.month - borrow
    days = today.day - born.day + borrow * monthrange(born.year, born.month)[1]
    edges = [(18, "0-17 anos"), (30, "18-29 anos"), (45, "30-44 anos"), (60, "45-59 anos")]
    return next((name for edge, name in edges if months * 30 + days < 360 * edge), "60+ anos")


def test_codes_of_each_stay(spark, folder, rows, codes):
    expected = Counter()
    for stay in rows("admissions"):
        if stay["admitted_at"] and START <= stay["admitted_at"] <= END:
            known = {p: sorted(d["code"] for d in found if d["code"] is not None) for p, found in codes[stay["admission_id"]].items()}
            principal, secondary = known.get("P"), known.get("S")
            expected[stay["admission_id"], principal[-1] if principal else None, ", ".join(secondary) if secondary else None] += 1
    pick = lambda df: Counter(map(tuple, df.select("admission_id", "principal_code", "secondary_codes").collect()))
    assert pick(jobs.diagnosis_summary(spark, folder)) == expected
    assert pick(jobs.admission_summary(spark, folder)) == expected
    assert pick(jobs.materialize_admission_summary(spark, folder)) == expected


def test_principal_diagnoses_of_readmitted_stays(spark, folder, codes, early):
    found = jobs.multiple_principal_diagnoses(spark, folder).collect()
    counts = Counter({i: len(codes[i]["P"]) for i in early})
    assert {r.admission_id: r.principal_count for r in found} == {i: n for i, n in counts.items() if n > 1}
    expected = Counter((d["code"], d["description"]) for i in early for d in codes[i]["P"])
    found = Counter({(r[0], r[1]): r[2] for r in jobs.readmission_diagnoses(spark, folder).collect()})
    assert {k: n for k, n in found.items() if k != (None, None)} == {k: n for k, n in expected.items() if k != (None, None)}


@pytest.mark.parametrize("today", [date(2025, 1, 1), date(2024, 2, 29), date(2024, 3, 30)])
def test_age_bands(spark, folder, rows, today):
    expected = Counter((p["patient_id"], band(p["birth_date"], today)) for p in rows("patients"))
    assert Counter(map(tuple, patient_age_bands(Tables.load(spark, folder), today).collect())) == expected


def test_detail_export_and_period_layout_agree(spark, folder):
    detail = Counter(map(str, jobs.readmission_detail(spark, folder).collect()))
    assert Counter(map(str, jobs.readmission_detail_export(spark, folder).collect())) == detail
    assert Counter(map(str, jobs.readmission_detail_by_period(spark, folder).collect())) == detail


def test_pseudonyms_need_a_secret_and_mothers_names_authorisation(spark, folder):
    spark.conf.unset(jobs.SECRET_SETTING)
    with pytest.raises(ValueError):
        jobs.patient_pseudonyms(spark, folder)
    spark.conf.set(jobs.SECRET_SETTING, "made up for this test")
    try:
        assert jobs.patient_pseudonyms(spark, folder).columns == ["patient_id", "pseudonym"]
        with pytest.raises(PermissionError):
            jobs.authorized_readmission_view(spark, folder)
    finally:
        spark.conf.unset(jobs.SECRET_SETTING)
