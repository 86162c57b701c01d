"""Reference SQL (DuckDB dialect) for the stay-sequence reports, with default parameters.

Each ``*_SQL`` constant states in plain SQL what the function of the same
name in :mod:`staywise.operators.episodes` returns, over tables registered as
views under their own names. They are written independently of the Spark
code (a plain window per patient, islands by row numbers) and serve as its
test. The shared pieces are constants as well.
"""

# Default period: entry time from 2024-01-01 00:00 to 2024-12-31 00:00, both inclusive.
IN_PERIOD = "admitted_at BETWEEN TIMESTAMP '2024-01-01 00:00:00' AND TIMESTAMP '2024-12-31 00:00:00'"

# Whole days from discharge to the next entry, cut toward zero.
GAP_DAYS = "CAST(trunc(epoch(next_admitted_at - discharged_at) / 86400) AS BIGINT)"

# Default gap: 1 to 15 whole days.
IS_EARLY = f"(discharged_at IS NOT NULL AND next_admission_id IS NOT NULL AND {GAP_DAYS} BETWEEN 1 AND 15)"

STAY_SEQUENCE_CTE = f"""stay_sequence AS (
    SELECT admission_id, patient_id, admitted_at, discharged_at, specialty_id,
           lead(admission_id) OVER w AS next_admission_id,
           lead(admitted_at) OVER w AS next_admitted_at,
           lead(discharged_at) OVER w AS next_discharged_at,
           lead(specialty_id) OVER w AS next_specialty_id
    FROM admissions
    WHERE {IN_PERIOD}
    WINDOW w AS (PARTITION BY patient_id ORDER BY admitted_at, admission_id)
)"""

EARLY_PAIRS_CTE = f"""{STAY_SEQUENCE_CTE},
early_pairs AS (
    SELECT patient_id, admission_id, next_admission_id, admitted_at, discharged_at,
           next_admitted_at, next_discharged_at, {GAP_DAYS} AS gap_days,
           specialty_id, next_specialty_id
    FROM stay_sequence
    WHERE {IS_EARLY}
)"""

NEXT_ADMISSION_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT admission_id, patient_id, admitted_at, discharged_at, specialty_id,
       next_admission_id, next_admitted_at, next_discharged_at
FROM stay_sequence"""

EARLY_READMISSIONS_SQL = f"""WITH {EARLY_PAIRS_CTE}
SELECT patient_id, admission_id, next_admission_id, admitted_at, discharged_at,
       next_admitted_at, next_discharged_at, gap_days
FROM early_pairs"""

READMISSION_FUNNEL_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT count(*) AS admissions,
       count(*) - count(*) FILTER (WHERE {IS_EARLY}) AS removed,
       count(*) FILTER (WHERE {IS_EARLY}) AS readmissions
FROM stay_sequence"""

READMISSION_GAP_HISTOGRAM_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT {GAP_DAYS} AS gap_days, count(*) AS pairs
FROM stay_sequence
WHERE discharged_at IS NOT NULL AND next_admission_id IS NOT NULL
GROUP BY 1"""

OVERLAPPING_ADMISSIONS_SQL = f"""WITH {STAY_SEQUENCE_CTE}
SELECT admission_id, next_admission_id, patient_id,
       epoch(discharged_at - next_admitted_at) / 3600.0 AS overlap_hours
FROM stay_sequence
WHERE discharged_at IS NOT NULL AND next_admission_id IS NOT NULL AND next_admitted_at < discharged_at"""

READMISSION_CHAINS_SQL = f"""WITH {STAY_SEQUENCE_CTE},
numbered AS (
    SELECT *, {IS_EARLY} AS early,
           row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at, admission_id) AS pos
    FROM stay_sequence
),
runs AS (
    SELECT *, pos - row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at, admission_id) AS run
    FROM numbered
    WHERE early
)
SELECT patient_id,
       (list(admission_id ORDER BY pos))[1] AS first_admission_id,
       (list(next_admission_id ORDER BY pos DESC))[1] AS last_admission_id,
       count(*) + 1 AS stays,
       (list(admitted_at ORDER BY pos))[1] AS started_at,
       (list(next_discharged_at ORDER BY pos DESC))[1] AS ended_at
FROM runs
GROUP BY patient_id, run"""
