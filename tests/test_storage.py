"""Stored summary, month layout and export: round trips, refresh, merge and stopped writes."""

import pytest
from pyspark.sql import functions as F

from staywise import Period, Tables
from staywise.operators.diagnoses import admission_summary
from staywise.plans import readmissions, stored
from staywise.sources.storage import TableExists, VersionedTable, fresh_location


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(v is None, str(v)) for v in r])


@pytest.fixture(scope="module")
def current(spark, data_root):
    return Tables.load(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def earlier(current):
    """The same extract before some changes: a tenth of the stays missing, some links coded otherwise."""
    adm = current.admissions.filter(F.col("admission_id") % 10 != 3)
    links = current.admission_diagnoses.withColumn(
        "priority",
        F.when(F.col("admission_id") % 7 == 0, F.lit("S")).otherwise(F.col("priority")),
    )
    return current.replace(admissions=adm, admission_diagnoses=links)


def test_materialize_round_trip_and_no_silent_replace(spark, current):
    location = fresh_location(spark, "summary-test")
    back = stored.materialize_admission_summary(current, location)
    assert _rows(back) == _rows(admission_summary(current))
    with pytest.raises(TableExists):
        stored.materialize_admission_summary(current, location)


def test_stored_rows_stay_until_refresh(spark, current, earlier):
    location = fresh_location(spark, "summary-test")
    before = _rows(stored.materialize_admission_summary(earlier, location))
    assert before != _rows(admission_summary(current))
    assert _rows(stored.read_summary(current, location)) == before
    refreshed = stored.refresh_admission_summary(current, location)
    assert _rows(refreshed) == _rows(admission_summary(current))
    again = stored.refresh_admission_summary(current, location)
    assert _rows(again) == _rows(refreshed)


def test_stopped_write_leaves_previous_version(spark, current, earlier):
    location = fresh_location(spark, "summary-test")
    before = _rows(stored.materialize_admission_summary(earlier, location))
    # A write that stopped before its commit record: data folder present, never committed.
    admission_summary(current).limit(5).write.parquet(f"{location}/v0000000002-stopped")
    assert _rows(stored.read_summary(current, location)) == before
    assert VersionedTable(spark, location).current_version() == 1
    assert _rows(stored.refresh_admission_summary(current, location)) == _rows(admission_summary(current))


def test_merge_applies_changes_once(spark, current, earlier):
    location = fresh_location(spark, "summary-test")
    stored.materialize_admission_summary(earlier, location)
    merged = stored.merge_admission_summary(current, location)
    assert _rows(merged) == _rows(admission_summary(current))
    store = VersionedTable(spark, location)
    version = store.current_version()
    assert _rows(stored.merge_admission_summary(current, location)) == _rows(merged)
    assert store.current_version() == version
    assert merged.groupBy("admission_id").count().filter("count > 1").count() == 0


def test_merge_rewrites_only_changed_months(spark, current):
    location = fresh_location(spark, "summary-test")
    stored.materialize_admission_summary(current, location)
    store = VersionedTable(spark, location)

    def folders():
        newest = store.commits().orderBy(F.desc("version")).first()
        return {part.part: part.folder for part in newest.parts}

    before = folders()
    march = F.month("admitted_at") == 3
    links = current.admissions.filter(march).limit(1).select("admission_id")
    steps = [
        (current.replace(admissions=current.admissions.filter(~march | (F.col("admission_id") % 5 != 0))), {"2024-03"}),
        (current.replace(admission_diagnoses=current.admission_diagnoses.join(links, "admission_id", "left_anti")), {"2024-03"}),
        (current.replace(admissions=current.admissions.filter(~march)), set()),
        (current.replace(admissions=current.admissions.limit(0)), set()),
        (current, before.keys()),
    ]
    for changed, rewritten in steps:
        assert _rows(stored.merge_admission_summary(changed, location)) == _rows(admission_summary(changed))
        after = folders()
        assert {month for month, folder in after.items() if before.get(month) != folder} == rewritten
        before = after


def test_month_layout_reads_only_period_months(spark, current):
    location = fresh_location(spark, "admissions-by-month")
    got = stored.admissions_month_layout(current, location)
    want = current.admissions.filter(F.col("admitted_at").between(
        F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"), F.lit("2024-12-31 00:00:00").cast("timestamp_ntz")))
    assert _rows(got) == _rows(want)
    plan = stored.read_period(current, location)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [admit_month" in plan and "INSET 2024-01" in plan


def test_detail_by_period_matches_detail_and_prunes_months(spark, current):
    location = fresh_location(spark, "admissions-by-month")
    stored.store_admissions_by_month(current, location)
    spring = Period("2024-03-01", "2024-05-31 23:59:59.999999")
    got = stored.readmission_detail_by_period(current, location, period=spring, as_of="2025-01-01")
    want = readmissions.readmission_detail(current, period=spring, as_of="2025-01-01")
    assert want.count() > 0
    assert [tuple(r) for r in got.collect()] == [tuple(r) for r in want.collect()]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2024-03" in plan and "2024-06" not in plan


def test_export_rerun_replaces(spark, current):
    folder = fresh_location(spark, "readmission-detail")
    first = _rows(stored.readmission_detail_export(current, folder, as_of="2025-01-01"))
    second = _rows(stored.readmission_detail_export(current, folder, as_of="2025-01-01"))
    assert first == second == _rows(readmissions.readmission_detail(current, as_of="2025-01-01"))
    written = VersionedTable(spark, folder).read()
    assert "index_month" in written.columns
    assert not {"patient_id", "name", "tax_id", "birth_date", "mother_name"} & set(written.columns)
