"""Readers and writers for delimited files, Parquet tables, job outputs and saved models."""
