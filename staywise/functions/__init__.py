"""Column functions: report periods, elapsed time and calendar age, personal-data masks."""
