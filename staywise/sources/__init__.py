"""Inputs and stored outputs: declared table schemas, loading, and versioned Parquet tables."""
