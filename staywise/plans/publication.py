"""Dashboard tables published together under SQL names."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.diagnoses import admission_summary
from ..sources.tables import Tables
from . import diagnoses, readmissions


def dashboard_publication(t: Tables, location: str, as_of: str | date | None = None) -> DataFrame:
    """Compute the seven dashboard tables, store them under ``location`` and make each readable in SQL by its name.

    Each run writes new folders, and then one record that names the run. The SQL views read the newest recorded run, so
    all seven change at once when the record appears. A run that fails before leaves the earlier tables as they were; what it
    wrote is never read.

    One row per table: ``table_name`` and ``row_count``, as a SQL query of that name finds it.
    """
    tables = {
        "readmission_detail": readmissions.readmission_detail(t, as_of=as_of),
        "readmissions_by_specialty": readmissions.readmissions_by_specialty(t),
        "top_diagnoses": diagnoses.top_diagnoses(t),
        "top_diagnoses_monthly": diagnoses.top_diagnoses_monthly(t),
        "readmission_diagnoses": readmissions.readmission_diagnoses(t),
        "multiple_principal_diagnoses": readmissions.multiple_principal_diagnoses(t),
        "admission_summary": admission_summary(t),
    }
    runs = f"{location}/runs"
    run = f"{_last_run(t, runs) + 1:08d}-{uuid.uuid4().hex}"
    for name, table in tables.items():
        table.write.parquet(f"{location}/{name}/run={run}")
    t.spark.createDataFrame([(run,)], "run string").coalesce(1).write.mode("append").json(runs)
    for name, table in tables.items():
        columns = ", ".join(f"`{column}`" for column in table.columns)
        newest = f"SELECT max(run) FROM json.`{runs}`"
        t.spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM parquet.`{location}/{name}` WHERE run = ({newest})")
    counts = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in tables)
    return t.spark.sql(counts)


def _last_run(t: Tables, runs: str) -> int:
    try:
        last = t.spark.read.schema("run string").json(runs).agg(F.max("run")).first()[0]
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise
    return int(last.split("-")[0])
