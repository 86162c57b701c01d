"""Reference SQL (DuckDB dialect) for the data checks, with default parameters.

Each ``*_SQL`` constant states what the function of the same name in
:mod:`staywise.plans.quality` returns. Open stays depend on the run time and
are tested with a fixed date instead.
"""

from ..operators.episodes_sql import IN_PERIOD

DIAGNOSIS_CODE_CONFLICTS_SQL = """SELECT code, count(*) AS entries, count(DISTINCT description) AS descriptions
FROM diagnoses
WHERE code IS NOT NULL
GROUP BY code
HAVING count(*) >= 2"""

ADMISSIONS_WITHOUT_PRINCIPAL_SQL = f"""SELECT a.admission_id, a.patient_id, a.admitted_at, count(l.admission_id) AS links
FROM (SELECT * FROM admissions WHERE {IN_PERIOD}) a
LEFT JOIN admission_diagnoses l ON l.admission_id = a.admission_id
GROUP BY a.admission_id, a.patient_id, a.admitted_at
HAVING count(*) FILTER (WHERE l.priority = 'P') = 0"""

SHARED_TAX_IDS_SQL = """SELECT tax_id, count(*) AS patients, list(patient_id ORDER BY patient_id) AS patient_ids
FROM patients
WHERE tax_id IS NOT NULL
GROUP BY tax_id
HAVING count(*) >= 2"""

ORPHAN_DIAGNOSIS_LINKS_SQL = """SELECT l.admission_id, l.diagnosis_id, l.priority,
       l.admission_id NOT IN (SELECT admission_id FROM admissions) AS unknown_admission,
       l.diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses) AS unknown_diagnosis
FROM admission_diagnoses l
WHERE l.admission_id NOT IN (SELECT admission_id FROM admissions)
   OR l.diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses)"""

DUPLICATE_STAY_REGISTRATIONS_SQL = """SELECT patient_id, admitted_at, count(*) AS registrations,
       list(admission_id ORDER BY admission_id) AS admission_ids
FROM admissions
WHERE admitted_at IS NOT NULL
GROUP BY patient_id, admitted_at
HAVING count(*) >= 2"""

DISCHARGE_BEFORE_ADMISSION_SQL = """SELECT admission_id, patient_id, admitted_at, discharged_at
FROM admissions
WHERE discharged_at < admitted_at"""

UNKNOWN_SPECIALTY_ADMISSIONS_SQL = f"""SELECT specialty_id, count(*) AS stays
FROM admissions
WHERE {IN_PERIOD}
  AND (specialty_id IS NULL OR specialty_id NOT IN (SELECT specialty_id FROM specialties))
GROUP BY specialty_id"""

INPUT_VALIDATION_REPORT_SQL = """SELECT 'duplicate_admission_id' AS "check",
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM admissions GROUP BY admission_id HAVING count(*) > 1))::BIGINT AS violations
UNION ALL SELECT 'null_patient_id', (SELECT count(*) FROM admissions WHERE patient_id IS NULL)
UNION ALL SELECT 'discharge_before_entry', (SELECT count(*) FROM admissions WHERE discharged_at < admitted_at)
UNION ALL SELECT 'unknown_patient',
       (SELECT count(*) FROM admissions a WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = a.patient_id))
UNION ALL SELECT 'unknown_specialty',
       (SELECT count(*) FROM admissions a WHERE a.specialty_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM specialties s WHERE s.specialty_id = a.specialty_id))
UNION ALL SELECT 'link_unknown_admission',
       (SELECT count(*) FROM admission_diagnoses l WHERE NOT EXISTS (SELECT 1 FROM admissions a WHERE a.admission_id = l.admission_id))
UNION ALL SELECT 'link_unknown_diagnosis',
       (SELECT count(*) FROM admission_diagnoses l WHERE NOT EXISTS (SELECT 1 FROM diagnoses d WHERE d.diagnosis_id = l.diagnosis_id))
UNION ALL SELECT 'bad_priority',
       (SELECT count(*) FROM admission_diagnoses WHERE priority IS NULL OR priority NOT IN ('P', 'S'))
UNION ALL SELECT 'repeated_link',
       (SELECT count(*) FROM admission_diagnoses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM admission_diagnoses))
UNION ALL SELECT 'duplicate_patient_id',
       (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM patients GROUP BY patient_id HAVING count(*) > 1))::BIGINT"""
