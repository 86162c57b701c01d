"""Each job against its reference SQL run by DuckDB over the same tables.

Runs on the sf0.01 sample and on the odd sample (NULL entry times, repeated
link rows, unknown ids, heavy patients).
"""

import pytest

from oracle import assert_same_rows, duck, rows_of, sql_rows
from staywise import jobs
from staywise.operators import diagnoses_sql as ods
from staywise.operators import episodes_sql as es
from staywise.plans import diagnoses_sql as pds
from staywise.plans import quality_sql as qs
from staywise.plans import readmissions_sql as rs
from staywise.plans import stored_sql as ss

# name: (job, reference SQL, whether row order is part of the result)
CASES = {
    "next_admission": (jobs.next_admission, es.NEXT_ADMISSION_SQL, False),
    "early_readmissions": (jobs.early_readmissions, es.EARLY_READMISSIONS_SQL, False),
    "readmission_funnel": (jobs.readmission_funnel, es.READMISSION_FUNNEL_SQL, False),
    "readmission_gap_histogram": (jobs.readmission_gap_histogram, es.READMISSION_GAP_HISTOGRAM_SQL, False),
    "overlapping_admissions": (jobs.overlapping_admissions, es.OVERLAPPING_ADMISSIONS_SQL, False),
    "readmission_chains": (jobs.readmission_chains, es.READMISSION_CHAINS_SQL, False),
    "admission_specialty": (jobs.admission_specialty, ods.ADMISSION_SPECIALTY_SQL, False),
    "principal_diagnoses": (jobs.principal_diagnoses, ods.PRINCIPAL_DIAGNOSES_SQL, False),
    "admission_code_arrays": (jobs.admission_code_arrays, ods.ADMISSION_CODE_ARRAYS_SQL, False),
    "codes_in_list": (jobs.codes_in_list, ods.CODES_IN_LIST_SQL, False),
    "readmissions_by_specialty": (jobs.readmissions_by_specialty, rs.READMISSIONS_BY_SPECIALTY_SQL, True),
    "readmissions_monthly": (jobs.readmissions_monthly, rs.READMISSIONS_MONTHLY_SQL, False),
    "specialty_transitions": (jobs.specialty_transitions, rs.SPECIALTY_TRANSITIONS_SQL, False),
    "repeat_readmitters": (jobs.repeat_readmitters, rs.REPEAT_READMITTERS_SQL, False),
    "same_principal_readmissions": (jobs.same_principal_readmissions, rs.SAME_PRINCIPAL_READMISSIONS_SQL, False),
    "principal_code_transitions": (jobs.principal_code_transitions, rs.PRINCIPAL_CODE_TRANSITIONS_SQL, False),
    "readmission_rate_by_diagnosis": (jobs.readmission_rate_by_diagnosis, rs.READMISSION_RATE_BY_DIAGNOSIS_SQL, False),
    "readmission_rate_by_specialty": (jobs.readmission_rate_by_specialty, rs.READMISSION_RATE_BY_SPECIALTY_SQL, False),
    "patient_stay_counts": (jobs.patient_stay_counts, rs.PATIENT_STAY_COUNTS_SQL, False),
    "unknown_patient_readmissions": (jobs.unknown_patient_readmissions, rs.UNKNOWN_PATIENT_READMISSIONS_SQL, False),
    "top_diagnoses": (jobs.top_diagnoses, pds.TOP_DIAGNOSES_SQL, True),
    "top_secondary_diagnoses": (jobs.top_secondary_diagnoses, pds.TOP_SECONDARY_DIAGNOSES_SQL, True),
    "diagnosis_monthly_counts": (jobs.diagnosis_monthly_counts, pds.DIAGNOSIS_MONTHLY_COUNTS_SQL, False),
    "top_diagnoses_monthly": (jobs.top_diagnoses_monthly, pds.TOP_DIAGNOSES_MONTHLY_SQL, True),
    "top_diagnoses_by_specialty": (jobs.top_diagnoses_by_specialty, pds.TOP_DIAGNOSES_BY_SPECIALTY_SQL, False),
    "comorbidities_of_leading_diagnoses": (
        jobs.comorbidities_of_leading_diagnoses,
        pds.COMORBIDITIES_OF_LEADING_DIAGNOSES_SQL,
        False,
    ),
    "specialty_code_match": (jobs.specialty_code_match, pds.SPECIALTY_CODE_MATCH_SQL, False),
    "secondary_count_distribution": (jobs.secondary_count_distribution, pds.SECONDARY_COUNT_DISTRIBUTION_SQL, False),
    "monthly_admissions_by_specialty": (
        jobs.monthly_admissions_by_specialty,
        pds.MONTHLY_ADMISSIONS_BY_SPECIALTY_SQL,
        False,
    ),
    "length_of_stay_by_specialty": (jobs.length_of_stay_by_specialty, pds.LENGTH_OF_STAY_BY_SPECIALTY_SQL, False),
    "diagnosis_code_conflicts": (jobs.diagnosis_code_conflicts, qs.DIAGNOSIS_CODE_CONFLICTS_SQL, False),
    "admissions_without_principal": (jobs.admissions_without_principal, qs.ADMISSIONS_WITHOUT_PRINCIPAL_SQL, False),
    "shared_tax_ids": (jobs.shared_tax_ids, qs.SHARED_TAX_IDS_SQL, False),
    "orphan_diagnosis_links": (jobs.orphan_diagnosis_links, qs.ORPHAN_DIAGNOSIS_LINKS_SQL, False),
    "duplicate_stay_registrations": (jobs.duplicate_stay_registrations, qs.DUPLICATE_STAY_REGISTRATIONS_SQL, False),
    "discharge_before_admission": (jobs.discharge_before_admission, qs.DISCHARGE_BEFORE_ADMISSION_SQL, False),
    "unknown_specialty_admissions": (jobs.unknown_specialty_admissions, qs.UNKNOWN_SPECIALTY_ADMISSIONS_SQL, False),
    "input_validation_report": (jobs.input_validation_report, qs.INPUT_VALIDATION_REPORT_SQL, False),
    "admissions_month_layout": (jobs.admissions_month_layout, ss.ADMISSIONS_MONTH_LAYOUT_SQL, False),
}

SAMPLES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_root):
    folder = f"{data_root}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, sample, name):
    folder, con = sample
    job, sql, ordered = CASES[name]
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(con, sql), ordered=ordered)
