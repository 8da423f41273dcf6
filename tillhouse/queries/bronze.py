"""Queries that cast pending raw deliveries to their target schema and load them into bronze."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.bronze import build_deliveries, import_bronze, load_deliveries
from tillhouse.model import ARTICLES, CUSTOMERS, SOURCES, TRANSACTIONS
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.bronze import (
    get_accepted_rows,
    batch_ids_of,
    count_invalid_values,
    replay_diff,
)
from tillhouse.queries.inputs import deliveries_as_files
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse

# Default ingestion timestamp, fixed so that query results are reproducible.
DEFAULT_INGEST_TS = datetime(2021, 3, 1, 6)


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pending deliveries from CSV files into the bronze tables, and report status and row counts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    raw_files, _ = run_concurrently(
        spark,
        partial(deliveries_as_files, dataset),
        partial(import_bronze, warehouse, dataset),
    )
    return load_deliveries(
        warehouse, raw_files, build_deliveries(raw_files.load_dates())
    ).report(spark)


def bronze_type_transactions(
    spark: SparkSession, data_dir: str, ingest_ts: datetime = DEFAULT_INGEST_TS
) -> DataFrame:
    """Cast raw transactions in strict mode: a file with any invalid value is rejected entirely."""
    return get_accepted_rows(
        Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS, ingest_ts
    )


def bronze_type_customers(
    spark: SparkSession, data_dir: str, ingest_ts: datetime = DEFAULT_INGEST_TS
) -> DataFrame:
    """Cast raw customers in lenient mode: unparseable numbers become null."""
    return get_accepted_rows(
        Dataset(spark, data_dir).raw(CUSTOMERS), CUSTOMERS, ingest_ts
    )


def bronze_type_articles(
    spark: SparkSession, data_dir: str, ingest_ts: datetime = DEFAULT_INGEST_TS
) -> DataFrame:
    """Cast raw articles in strict mode: a file with any invalid number is rejected entirely."""
    return get_accepted_rows(
        Dataset(spark, data_dir).raw(ARTICLES), ARTICLES, ingest_ts
    )


def raw_invalid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every invalid value that causes a delivery to be rejected, so that it can be fixed upstream."""
    dataset = Dataset(spark, data_dir)
    return union_by_name(
        count_invalid_values(dataset.raw(source), source)
        for source in SOURCES
        if source.strict
    )


def bronze_replace_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the batch of each valid transactions file and return the resulting bronze table."""
    warehouse = Warehouse.temporary(spark)
    incoming, _ = run_concurrently(
        spark,
        partial(bronze_type_transactions, spark, data_dir),
        partial(import_bronze, warehouse, Dataset(spark, data_dir), [TRANSACTIONS]),
    )
    table = warehouse.table(TRANSACTIONS.bronze)
    table.replace(incoming, units=batch_ids_of(incoming))
    return table.read()


def batch_replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction lines that a corrected delivery adds to or removes from the batch it replaces."""
    return replay_diff(
        Dataset(spark, data_dir).bronze(TRANSACTIONS),
        bronze_type_transactions(spark, data_dir),
    )
