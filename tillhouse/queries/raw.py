"""Queries on raw uploaded files, before any type casting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.raw import land_uploads, read_uploads
from tillhouse.plans.offers import build_file_manifest, validate_headers
from tillhouse.plans.readiness import delivery_readiness
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import scratch_folder


def load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all uploaded files in an empty raw area and report each upload as new, changed or unchanged."""
    return land_uploads(
        Dataset(spark, data_dir).table("source_files"), scratch_folder(spark, "storage")
    )


def raw_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three required files for each feed and load date, showing which are missing."""
    return build_file_manifest(Dataset(spark, data_dir).table("source_files"))


def raw_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all uploaded files into string fields, mapped to columns by position."""
    return read_uploads(Dataset(spark, data_dir).table("source_files"))


def raw_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header, since a mismatch would silently load values into the wrong columns."""
    return validate_headers(Dataset(spark, data_dir).table("source_files"))


def raw_delivery_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivery is ready to load or has a missing file, an invalid header or invalid values."""
    return delivery_readiness(Dataset(spark, data_dir).table("source_files"))
