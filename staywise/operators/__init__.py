"""DataFrame operators: per-patient stay sequences, diagnosis enrichment, ranking, exact medians, privacy views."""
