"""Readers and writers for source tables, CSV files, Parquet layers and scratch storage."""
