"""Reference SQL (DuckDB dialect) for the stored outputs: what reading them back returns.

The stored summary reads back as the admission summary of the inputs it was
built from, the month layout reads back the stays of the period, and the
export reads back the detail rows.
"""

from ..operators.episodes_sql import IN_PERIOD

ADMISSIONS_MONTH_LAYOUT_SQL = f"""SELECT admission_id, patient_id, admitted_at, discharged_at, specialty_id, recorded_at
FROM admissions
WHERE {IN_PERIOD}"""
