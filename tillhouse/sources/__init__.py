"""Readers and writers for raw input files, Parquet tables and shared scratch storage."""
