"""Readers and writers for CSV, Parquet and committed job output directories."""
