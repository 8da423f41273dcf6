"""Queries that replay a dataset through the streaming jobs in chunks, restarting the stream after each chunk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import month_start
from tillhouse.model import CUSTOMERS, PAIR_TOTALS, TRANSACTIONS
from tillhouse.queries.inputs import derive_star_schema
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.bronze import TransactionIngest
from tillhouse.streaming.marts import CategoryRevenueStream, DailyChannelStream
from tillhouse.streaming.runs import (
    StreamJob,
    run_available_now,
    land_csv_in_chunks,
    backfill_via_stream,
)
from tillhouse.streaming.silver import CustomerStream, SalesFileStream, SalesStream


def _replay_transactions(
    spark: SparkSession, data_dir: str, job: StreamJob, *drop_columns: str
) -> None:
    """Replay bronze transactions through ``job``, grouped by batch and month.

    Groups arrive out of order, so later chunks update dates that earlier chunks already wrote.
    """
    transactions_df = Dataset(spark, data_dir).bronze(TRANSACTIONS).drop(*drop_columns)
    backfill_via_stream(
        transactions_df, job, together=["batch_id", month_start("t_dat")]
    )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest transaction CSV files as they land, quarantine invalid rows, and report metrics per batch."""
    ingest = TransactionIngest(Warehouse.temporary(spark))
    for raw_source in land_csv_in_chunks(
        Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS
    ):
        run_available_now(ingest.writer(raw_source.read_stream(TRANSACTIONS)))
    return ingest.report()


def stream_files_to_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the valid rows of the pending CSV files into customer-article totals in a single stream."""
    warehouse = Warehouse.temporary(spark)
    for raw_source in land_csv_in_chunks(
        Dataset(spark, data_dir).raw(TRANSACTIONS), TRANSACTIONS
    ):
        SalesFileStream(warehouse, raw_source).catch_up()
    return warehouse.table(PAIR_TOTALS).read()


def stream_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer-article totals from a stream of transactions."""
    stream = SalesStream(Warehouse.temporary(spark))
    _replay_transactions(spark, data_dir, stream.writer)
    return stream.current_totals()


def stream_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension, including audit columns, from a stream of out-of-order customer records."""
    stream = CustomerStream(Warehouse.temporary(spark))
    backfill_via_stream(
        Dataset(spark, data_dir).bronze(CUSTOMERS),
        stream.writer,
        together=["batch_id", "customer_id"],
    )
    return stream.current_dimension()


def stream_daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily channel mart from a stream of transactions, including late-arriving sales."""
    stream = DailyChannelStream(Warehouse.temporary(spark))
    _replay_transactions(
        spark, data_dir, stream.writer, "article_id", "ingest_ts", "source_file_name"
    )
    return stream.mart.read()


def stream_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by category from a stream of transactions joined to the article dimension."""
    stream = CategoryRevenueStream(
        Warehouse.temporary(spark),
        materialize(derive_star_schema(spark, data_dir).categories),
    )
    _replay_transactions(
        spark, data_dir, stream.writer, "customer_id", "ingest_ts", "source_file_name"
    )
    return stream.table.read()
