"""Hospital admission analytics on Spark.

Finds patients who return soon after discharge (early readmissions), adds
the diagnoses and specialty of both stays, ranks and trends diagnoses, flags
inconsistent coding, masks personal data for dashboards and keeps a
refreshable per-stay summary table. Everything is a composable function from
DataFrames to DataFrames built from Spark's own operators:

* :mod:`staywise.sources` - declared schemas, loading, versioned stored tables
* :mod:`staywise.functions` - column functions: periods, elapsed time, masks
* :mod:`staywise.operators` - stay sequences, diagnosis enrichment, ranking, medians, privacy views
* :mod:`staywise.plans` - the reports and data checks
* :mod:`staywise.jobs` - one ready-to-run job per report over a folder of tables
"""

from .functions.periods import DEFAULT_GAP, DEFAULT_PERIOD, Gap, Period
from .sources.tables import Tables

__all__ = ["DEFAULT_GAP", "DEFAULT_PERIOD", "Gap", "Period", "Tables"]
