"""Readers and writers for source tables, CSV files and stored Parquet tables."""
