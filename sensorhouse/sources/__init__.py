"""Readers and writers for feed files, Parquet tables and databases."""
