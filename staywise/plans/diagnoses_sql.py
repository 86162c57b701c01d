"""Reference SQL (DuckDB dialect) for the diagnosis rankings and activity dashboards, with default parameters.

Each ``*_SQL`` constant states what the function of the same name in
:mod:`staywise.plans.diagnoses` returns. Age bands use the current date.
"""

from ..operators.diagnoses_sql import PRINCIPAL_DIAGNOSES_SQL
from ..operators.episodes_sql import IN_PERIOD

_LINKS_IN_PERIOD = f"""FROM admission_diagnoses l
JOIN (SELECT * FROM admissions WHERE {IN_PERIOD}) a ON a.admission_id = l.admission_id
LEFT JOIN diagnoses d ON d.diagnosis_id = l.diagnosis_id"""

TOP_DIAGNOSES_SQL = f"""SELECT d.code, d.description, count(*) AS occurrences
{_LINKS_IN_PERIOD}
WHERE l.priority = 'P'
GROUP BY d.code, d.description
ORDER BY occurrences DESC, d.code ASC NULLS LAST, d.description ASC NULLS LAST
LIMIT 10"""

TOP_SECONDARY_DIAGNOSES_SQL = f"""SELECT d.code, d.description, count(*) AS occurrences
{_LINKS_IN_PERIOD}
WHERE l.priority = 'S'
GROUP BY d.code, d.description
ORDER BY occurrences DESC, d.code ASC NULLS LAST, d.description ASC NULLS LAST
LIMIT 10"""

DIAGNOSIS_MONTHLY_COUNTS_SQL = f"""SELECT code, strftime(admitted_at, '%Y-%m') AS month, count(*) AS occurrences
FROM ({PRINCIPAL_DIAGNOSES_SQL}) pd
GROUP BY 1, 2"""

TOP_DIAGNOSES_MONTHLY_SQL = f"""WITH pd AS ({PRINCIPAL_DIAGNOSES_SQL}),
top AS (
    SELECT code FROM pd GROUP BY code ORDER BY count(*) DESC, code ASC NULLS LAST LIMIT 3
)
SELECT code, strftime(admitted_at, '%Y-%m') AS month, count(*) AS occurrences
FROM pd
WHERE code IN (SELECT code FROM top WHERE code IS NOT NULL)
GROUP BY 1, 2
ORDER BY code, month"""

TOP_DIAGNOSES_BY_SPECIALTY_SQL = f"""WITH counts AS (
    SELECT s.specialty_name, d.code, count(*) AS occurrences
    {_LINKS_IN_PERIOD}
    JOIN specialties s ON s.specialty_id = a.specialty_id
    WHERE l.priority = 'P' AND d.code IS NOT NULL
    GROUP BY 1, 2
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY specialty_name ORDER BY occurrences DESC, code) AS rank
    FROM counts
)
SELECT specialty_name, rank, code, occurrences FROM ranked WHERE rank <= 3"""

SPECIALTY_CODE_MATCH_SQL = f"""WITH pd AS (
    SELECT a.specialty_id, d.code
    {_LINKS_IN_PERIOD}
    WHERE l.priority = 'P'
)
SELECT c.specialty_id,
       count(pd.specialty_id) AS principal_links,
       count(pd.specialty_id) FILTER (WHERE coalesce(list_contains(c.codes, pd.code), false)) AS expected_links
FROM specialty_code_lists c
LEFT JOIN pd ON pd.specialty_id = c.specialty_id
GROUP BY c.specialty_id"""

SECONDARY_COUNT_DISTRIBUTION_SQL = f"""WITH per_stay AS (
    SELECT a.admission_id, count(l.admission_id) FILTER (WHERE l.priority = 'S') AS secondaries
    FROM (SELECT admission_id FROM admissions WHERE {IN_PERIOD}) a
    LEFT JOIN admission_diagnoses l ON l.admission_id = a.admission_id
    GROUP BY a.admission_id
)
SELECT secondaries, count(*) AS stays FROM per_stay GROUP BY secondaries"""

MONTHLY_ADMISSIONS_BY_SPECIALTY_SQL = f"""SELECT strftime(a.admitted_at, '%Y-%m') AS month, s.specialty_name, count(*) AS stays
FROM (SELECT * FROM admissions WHERE {IN_PERIOD}) a
LEFT JOIN specialties s ON s.specialty_id = a.specialty_id
GROUP BY 1, 2"""

LENGTH_OF_STAY_BY_SPECIALTY_SQL = f"""WITH lengths AS (
    SELECT s.specialty_name, epoch(a.discharged_at - a.admitted_at) / 3600.0 AS hours
    FROM (SELECT * FROM admissions WHERE {IN_PERIOD}) a
    JOIN specialties s ON s.specialty_id = a.specialty_id
    WHERE a.discharged_at IS NOT NULL AND a.discharged_at >= a.admitted_at
)
SELECT specialty_name, count(*) AS stays, avg(hours) AS mean_hours, median(hours) AS median_hours
FROM lengths
GROUP BY specialty_name"""

COMORBIDITIES_OF_LEADING_DIAGNOSES_SQL = f"""WITH stay_codes AS (
    SELECT DISTINCT l.admission_id, d.code
    FROM admission_diagnoses l
    JOIN (SELECT admission_id FROM admissions WHERE {IN_PERIOD}) a ON a.admission_id = l.admission_id
    JOIN diagnoses d ON d.diagnosis_id = l.diagnosis_id
    WHERE d.code IS NOT NULL
),
anchors AS (
    SELECT d.code
    {_LINKS_IN_PERIOD}
    WHERE l.priority = 'P' AND d.code IS NOT NULL
    GROUP BY d.code
    ORDER BY count(*) DESC, d.code ASC
    LIMIT 5
),
anchor_stays AS (
    SELECT s.code AS anchor_code, count(*) AS anchor_stays
    FROM stay_codes s JOIN anchors n ON n.code = s.code
    GROUP BY 1
)
SELECT h.code AS anchor_code, p.code AS partner_code, count(*) AS stays,
       any_value(c.anchor_stays) AS anchor_stays, count(*) / any_value(c.anchor_stays) AS share
FROM stay_codes h
JOIN anchors n ON n.code = h.code
JOIN stay_codes p ON p.admission_id = h.admission_id AND p.code <> h.code
JOIN anchor_stays c ON c.anchor_code = h.code
GROUP BY 1, 2"""
