"""Reference SQL (DuckDB dialect) for the readmission reports, with default parameters.

Each ``*_SQL`` constant states what the function of the same name in
:mod:`staywise.plans.readmissions` returns.
"""

from ..operators.episodes_sql import EARLY_PAIRS_CTE, IS_EARLY, STAY_SEQUENCE_CTE

_PRINCIPAL_CTE = """principal AS (
    SELECT l.admission_id, max(d.code) AS code
    FROM admission_diagnoses l JOIN diagnoses d ON d.diagnosis_id = l.diagnosis_id
    WHERE l.priority = 'P'
    GROUP BY l.admission_id
)"""

READMISSIONS_BY_SPECIALTY_SQL = f"""WITH {EARLY_PAIRS_CTE}
SELECT s.specialty_name, count(*) AS readmissions
FROM early_pairs r JOIN specialties s ON s.specialty_id = r.specialty_id
GROUP BY s.specialty_name
ORDER BY readmissions DESC, s.specialty_name ASC NULLS LAST"""

READMISSIONS_MONTHLY_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT strftime(admitted_at, '%Y-%m') AS month, count(*) AS stays,
       count(*) FILTER (WHERE {IS_EARLY}) AS readmissions,
       (count(*) FILTER (WHERE {IS_EARLY}))::DOUBLE / count(*) AS rate
FROM stay_sequence
GROUP BY 1"""

SPECIALTY_TRANSITIONS_SQL = f"""WITH {EARLY_PAIRS_CTE}
SELECT sp1.specialty_name, sp2.specialty_name AS next_specialty_name, count(*) AS readmissions
FROM early_pairs r
LEFT JOIN specialties sp1 ON sp1.specialty_id = r.specialty_id
LEFT JOIN specialties sp2 ON sp2.specialty_id = r.next_specialty_id
GROUP BY 1, 2"""

REPEAT_READMITTERS_SQL = f"""WITH {EARLY_PAIRS_CTE}
SELECT patient_id, count(*) AS readmissions, min(admitted_at) AS first_index_at,
       max(next_admitted_at) AS last_return_at
FROM early_pairs
GROUP BY patient_id
HAVING count(*) >= 2"""

SAME_PRINCIPAL_READMISSIONS_SQL = f"""WITH {EARLY_PAIRS_CTE}, {_PRINCIPAL_CTE}
SELECT c1.code, count(*) AS readmissions
FROM early_pairs r
JOIN principal c1 ON c1.admission_id = r.admission_id
JOIN principal c2 ON c2.admission_id = r.next_admission_id
WHERE c1.code = c2.code
GROUP BY c1.code"""

PRINCIPAL_CODE_TRANSITIONS_SQL = f"""WITH {EARLY_PAIRS_CTE}, {_PRINCIPAL_CTE}
SELECT c1.code AS principal_code, c2.code AS next_principal_code, count(*) AS readmissions
FROM early_pairs r
LEFT JOIN principal c1 ON c1.admission_id = r.admission_id
LEFT JOIN principal c2 ON c2.admission_id = r.next_admission_id
GROUP BY 1, 2"""

READMISSION_RATE_BY_DIAGNOSIS_SQL = f"""WITH {STAY_SEQUENCE_CTE}, {_PRINCIPAL_CTE}
SELECT c.code, count(*) AS stays, count(*) FILTER (WHERE {IS_EARLY}) AS readmissions,
       (count(*) FILTER (WHERE {IS_EARLY}))::DOUBLE / count(*) AS rate
FROM stay_sequence JOIN principal c ON c.admission_id = stay_sequence.admission_id
WHERE c.code IS NOT NULL
GROUP BY c.code"""

READMISSION_RATE_BY_SPECIALTY_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT s.specialty_name, count(*) AS stays, count(*) FILTER (WHERE {IS_EARLY}) AS readmissions,
       (count(*) FILTER (WHERE {IS_EARLY}))::DOUBLE / count(*) AS rate
FROM stay_sequence JOIN specialties s ON s.specialty_id = stay_sequence.specialty_id
GROUP BY s.specialty_name"""

PATIENT_STAY_COUNTS_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT patient_id, count(*) AS stays, count(*) FILTER (WHERE {IS_EARLY}) AS readmissions,
       min(admitted_at) AS first_admitted_at, max(admitted_at) AS last_admitted_at
FROM stay_sequence
GROUP BY patient_id"""

UNKNOWN_PATIENT_READMISSIONS_SQL = f"""WITH {EARLY_PAIRS_CTE}
SELECT patient_id, admission_id, next_admission_id, admitted_at, discharged_at,
       next_admitted_at, next_discharged_at, gap_days
FROM early_pairs
WHERE patient_id NOT IN (SELECT patient_id FROM patients)"""
