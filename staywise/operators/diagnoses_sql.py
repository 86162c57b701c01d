"""Reference SQL (DuckDB dialect) for the per-stay diagnosis functions, with default parameters.

Each ``*_SQL`` constant states what the function of the same name in
:mod:`staywise.operators.diagnoses` returns; see
:mod:`staywise.operators.episodes_sql` for the conventions.
"""

from .episodes_sql import IN_PERIOD

ADMISSION_SPECIALTY_SQL = """SELECT a.admission_id, s.specialty_name
FROM admissions a
JOIN specialties s ON s.specialty_id = a.specialty_id"""

PRINCIPAL_DIAGNOSES_SQL = f"""SELECT l.admission_id, a.admitted_at, l.diagnosis_id, d.code, d.description
FROM admission_diagnoses l
JOIN (SELECT admission_id, admitted_at FROM admissions WHERE {IN_PERIOD}) a ON a.admission_id = l.admission_id
LEFT JOIN diagnoses d ON d.diagnosis_id = l.diagnosis_id
WHERE l.priority = 'P'"""

ADMISSION_CODE_ARRAYS_SQL = f"""SELECT a.admission_id,
       coalesce(list(d.code ORDER BY d.code) FILTER (WHERE d.code IS NOT NULL), []::VARCHAR[]) AS codes
FROM (SELECT admission_id FROM admissions WHERE {IN_PERIOD}) a
LEFT JOIN admission_diagnoses l ON l.admission_id = a.admission_id
LEFT JOIN diagnoses d ON d.diagnosis_id = l.diagnosis_id
GROUP BY a.admission_id"""

# The job's example list of codes: I10 and E11.
CODES_IN_LIST_SQL = f"""{PRINCIPAL_DIAGNOSES_SQL}
  AND d.code IN ('I10', 'E11')"""
