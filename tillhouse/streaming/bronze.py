"""Streaming ingestion of raw CSV records. Invalid records are quarantined individually and never block the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import ingest_ts_literal, utc_now
from tillhouse.functions.money import sum_money
from tillhouse.model import TRANSACTIONS, TableSpec
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.bronze import default_batch_id, has_invalid_value, to_bronze_rows
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import (
    CHUNK_ID_COLUMN,
    to_chunk_partitioned_spec,
    chunk_writer,
)

REJECTED_TRANSACTIONS = TableSpec(
    "bronze.rejected_transactions", {**TRANSACTIONS.text_columns, "batch_id": "string"}
)


class TransactionIngest:
    """Writes valid, typed transactions to ``loaded`` and the raw values of invalid ones to ``rejected``."""

    def __init__(
        self,
        warehouse: Warehouse,
        loaded_spec: TableSpec = to_chunk_partitioned_spec(TRANSACTIONS.bronze),
        rejected_spec: TableSpec = to_chunk_partitioned_spec(REJECTED_TRANSACTIONS),
    ) -> None:
        self.loaded = warehouse.table(loaded_spec)
        self.rejected = warehouse.table(rejected_spec)

    def writer(self, raw_df: DataFrame) -> DataStreamWriter:
        """Build the writer for a stream of raw records, such as the output of ``RawArea.read_stream``."""
        return chunk_writer(raw_df, self.loaded, self.apply_chunk)

    def apply_chunk(self, raw_df: DataFrame, chunk_id: int) -> None:
        """Overwrite this micro-batch's rows in both tables."""
        self.store(raw_df, [str(chunk_id)], chunk_id)

    def store(
        self, raw_df: DataFrame, units: Sequence[str], chunk_id: int | None = None
    ) -> None:
        """Parse the records once and overwrite the ``units`` partitions of both the loaded and rejected tables."""
        rejected_col = when(
            has_invalid_value(TRANSACTIONS), struct(*TRANSACTIONS.columns)
        ).alias("rejected")
        typed_df = to_bronze_rows(
            raw_df,
            TRANSACTIONS,
            default_batch_id(),
            ingest_ts_literal(utc_now()),
            rejected_col,
        )
        cached_df = typed_df.withColumn(
            CHUNK_ID_COLUMN, lit(chunk_id).cast("string")
        ).persist()
        valid_df = cached_df.filter(col("rejected").isNull())
        invalid_df = cached_df.filter(col("rejected").isNotNull()).select(
            "rejected.*", "batch_id", CHUNK_ID_COLUMN
        )
        try:
            self.loaded.replace(valid_df, units)
            self.rejected.replace(invalid_df, units)
        finally:
            cached_df.unpersist()

    def report(self) -> DataFrame:
        """Summarize each batch: loaded, rejected and undated row counts, date range, and revenue."""
        is_loaded = col("ingest_ts").isNotNull()
        return (
            union_by_name([self.loaded.read(), self.rejected.read().select("batch_id")])
            .groupBy("batch_id")
            .agg(
                count_if(is_loaded).alias("loaded_rows"),
                count_if(~is_loaded).alias("rejected_rows"),
                count_if(is_loaded & col("t_dat").isNull()).alias("undated_rows"),
                F.min("t_dat").alias("first_date"),
                F.max("t_dat").alias("last_date"),
                sum_money("price").alias("revenue"),
            )
        )
