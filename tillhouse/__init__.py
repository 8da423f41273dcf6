"""Tillhouse: a retail lakehouse on Spark, from CSV ingestion to data marts and BI queries."""

__version__ = "0.1.0"
