"""Merged registrations, re-identification, expected readmissions, flat facts and published tables against plain Python models."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from staywise import Tables
from staywise.functions.periods import Period
from staywise.operators.diagnoses import admission_summary, diagnosis_summary
from staywise.operators.episodes import early_readmissions, stays_in_period
from staywise.plans import comparison, patients, publication, readmissions, stored
from staywise.sources.storage import VersionedTable, fresh_location

AS_OF = "2025-01-01"


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Tables.load(spark, f"{data_root}/odd")


def _counted(df):
    return Counter(map(tuple, df.collect()))


def test_registrations_of_one_stay_share_their_diagnoses(spark, odd):
    groups, found = defaultdict(list), defaultdict(set)
    for s in odd.admissions.collect():
        alone = s.patient_id is None or s.admitted_at is None
        groups[("alone", s.admission_id) if alone else (s.patient_id, s.admitted_at)].append(s.admission_id)
    for link in odd.admission_diagnoses.collect():
        found[link.admission_id].add(link.diagnosis_id)
    expected = Counter((i, min(ids), len(ids), len(set().union(*(found[k] for k in ids)))) for ids in groups.values() for i in ids)
    location = fresh_location(spark, "consolidated")
    for _ in range(2):  # a second run leaves no copies
        assert _counted(stored.consolidated_admissions(odd, location)) == expected
    kept = VersionedTable(spark, f"{location}/admissions").read()
    assert sorted(r.admission_id for r in kept.collect()) == sorted(map(min, groups.values()))
    links = VersionedTable(spark, f"{location}/admission_diagnoses").read()
    assert links.count() == links.distinct().count() == sum(n for i, k, _, n in expected if i == k)


def test_reidentification_counts_patients_that_fit(odd):
    shown = {r.patient_id: tuple(r)[1:] for r in readmissions.patient_profile(odd, AS_OF).select("patient_id", "masked_name", "masked_tax_id", "sex", "age_band").collect()}
    fitting = Counter(shown.values())
    rows, people = Counter(), defaultdict(set)
    for pair in early_readmissions(odd.admissions).collect():
        if pair.patient_id in shown:
            candidates = fitting[shown[pair.patient_id]]
            rows[candidates] += 1
            people[candidates].add(pair.patient_id)
    assert _counted(patients.reidentification_risk(odd, AS_OF)) == Counter((k, n, len(people[k])) for k, n in rows.items())


def test_expected_readmissions_follow_from_profiles(odd):
    bands = {r.patient_id: (r.age_band, r.sex) for r in readmissions.patient_profile(odd, AS_OF).collect()}
    names = {s.specialty_id: s.specialty_name for s in odd.specialties.collect()}
    codes = {r.admission_id: r.principal_code for r in diagnosis_summary(odd).collect()}
    early = {r.admission_id for r in early_readmissions(odd.admissions).collect()}
    stays, totals = [], defaultdict(lambda: [0, 0])
    for s in stays_in_period(odd.admissions).collect():
        if s.patient_id in bands and s.specialty_id in names:
            code = codes[s.admission_id]
            profile = (*bands[s.patient_id], code and code[0].upper())
            stays.append((names[s.specialty_id], profile, s.admission_id in early))
            totals[profile][0] += 1
            totals[profile][1] += s.admission_id in early
    expected = defaultdict(lambda: [0, 0, 0.0])
    for name, profile, returned in stays:
        row = expected[name]
        row[:] = row[0] + 1, row[1] + returned, row[2] + totals[profile][1] / totals[profile][0]
    found = {r.specialty_name: r for r in comparison.standardized_readmission_ratio(odd, as_of=AS_OF).collect()}
    assert found.keys() == expected.keys()
    for name, (count, returned, due) in expected.items():
        row = found[name]
        assert (row.stays, row.readmissions, row.expected) == (count, returned, pytest.approx(due))
        assert row.ratio == (pytest.approx(returned / due) if due else None)


def test_diagnosis_links_by_month_keep_every_row(spark, odd):
    location = fresh_location(spark, "links")
    entered = {s.admission_id: s.admitted_at for s in odd.admissions.collect()}
    spring = Period("2024-03-01", "2024-05-15")
    for _ in range(2):
        found = stored.diagnosis_links_month_layout(odd, location, spring)
        everything = _counted(odd.admission_diagnoses)
        assert _counted(VersionedTable(spark, location).read().select(*odd.admission_diagnoses.columns)) == everything
        inside = Counter({row: n for row, n in everything.items() if entered.get(row[0]) and "2024-03-01" <= str(entered[row[0]]) <= "2024-05-15 00:00:00"})
        assert _counted(found) == inside
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-03" in plan and "2024-06" not in plan


def test_published_tables_change_together(spark, odd):
    location = fresh_location(spark, "dashboards")
    few = odd.replace(admissions=odd.admissions.filter("patient_id % 3 = 0"))
    none = odd.replace(admissions=odd.admissions.limit(0))
    for t in (few, odd, odd, none):
        counts = {r.table_name: r.row_count for r in publication.dashboard_publication(t, location, AS_OF).collect()}
        assert len(counts) == 7
        assert counts["admission_summary"] == stays_in_period(t.admissions).count()
        assert _counted(spark.table("readmission_detail")) == _counted(readmissions.readmission_detail(t, as_of=AS_OF))
    publication.dashboard_publication(few, location, AS_OF)
    before = _counted(spark.sql("SELECT * FROM admission_summary"))
    broken = odd.replace(diagnoses=odd.diagnoses.withColumn("code", F.raise_error(F.lit("made to fail")).cast("string")))
    with pytest.raises(Exception, match="made to fail"):
        publication.dashboard_publication(broken, location, AS_OF)
    assert before == _counted(spark.sql("SELECT * FROM admission_summary")) == _counted(admission_summary(few))
