"""How much of the work of large tables lands in one task, read from Spark's plans."""

import re
from functools import partial
from pathlib import Path

from staywise import Tables
from staywise.operators.dealing import dealt
from staywise.plans import stored
from staywise.sources.tables import SCHEMAS


def _plan(report, capsys) -> str:
    capsys.readouterr()
    report.explain()
    return capsys.readouterr().out


def _empty_tables(spark) -> Tables:
    return Tables.of(spark, **{name: spark.createDataFrame(spark.sparkContext.emptyRDD(), schema) for name, schema in SCHEMAS.items()})


def test_tables_are_dealt_to_as_many_tasks_as_their_rows_need(spark):
    rows = spark.range(1000)
    assert dealt(rows, "id", 1000, per_task=10).rdd.getNumPartitions() == 100
    few = dealt(rows, "id", 1000)
    assert few.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions")) and few.count() == 1000


def test_merged_stays_are_dealt_by_the_number_of_their_diagnoses(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(stored, "dealt", partial(dealt, per_task=10))
    stays = spark.range(500).selectExpr("id admission_id", "id div 2 patient_id", "timestamp_ntz'2024-03-01' admitted_at", "timestamp_ntz'2024-03-02' discharged_at", "1L specialty_id", "timestamp_ntz'2024-03-02' recorded_at")
    links = spark.range(500).selectExpr("id admission_id", "id diagnosis_id", "'P' priority")
    found = stored.consolidated_admissions(Tables.of(spark, admissions=stays, admission_diagnoses=links), str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(k, k // 2 * 2, 2, 2) for k in range(500)}
    assert len(list(Path(tmp_path, "admission_diagnoses").rglob("*.parquet"))) > 20
