"""Physical plans: filters reach the scan, no Python or Cartesian steps, one window for the sequence."""

import pytest

from staywise import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize(
    "name",
    ["readmission_detail", "top_diagnoses", "top_diagnoses_monthly", "readmission_chains",
     "length_of_stay_by_specialty", "admission_summary", "input_validation_report", "specialty_code_match"],
)
def test_no_python_or_cartesian_steps(spark, folder, name):
    plan = _plan(getattr(jobs, name)(spark, folder))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned


def test_period_filter_reaches_the_scan(spark, folder):
    plan = _plan(jobs.early_readmissions(spark, folder))
    assert "PushedFilters: [IsNotNull(admitted_at), GreaterThanOrEqual(admitted_at,2024-01-01T00:00)" in plan


def test_sequence_uses_one_window_and_prunes_columns(spark, folder):
    plan = _plan(jobs.next_admission(spark, folder))
    assert plan.count("Window [") == 1
    assert "recorded_at" not in plan


def test_top_k_is_a_bounded_sort(spark, folder):
    assert "TakeOrderedAndProject" in _plan(jobs.top_diagnoses(spark, folder))


def test_detail_shuffles_stays_by_patient_once(spark, folder):
    # The detail uses the stay sequence for the pairs and for the ids of the
    # pairs' stays; after running, the second use reads the first one's shuffle.
    df = jobs.readmission_detail(spark, folder)
    df.collect()
    final = _plan(df).split("Initial Plan")[0]
    patient_shuffles = [line for line in final.splitlines() if "hashpartitioning(patient_id" in line]
    assert len(patient_shuffles) == 2, patient_shuffles
    assert sum("ReusedExchange" in line for line in patient_shuffles) == 1, patient_shuffles
