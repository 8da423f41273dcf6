"""Silver tables maintained from streams. State is stored in the tables themselves, so late data is never dropped.

Merging into a keyed table rewrites it, so each micro-batch (chunk) only writes its rows to its own partition. These
pending rows are compacted into the table once they reach a set fraction of its size, which keeps the amortized cost
of a micro-batch proportional to its size.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.jobs.dimensions import upsert_customers
from tillhouse.jobs.ledger import Ledger
from tillhouse.jobs.silver import extend_calendar
from tillhouse.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    PAIR_TOTALS,
    SALES_FACT,
    TRANSACTIONS,
    VERSION_ORDER,
    TableSpec,
)
from tillhouse.operators.keyed import keep_latest
from tillhouse.plans.bronze import default_batch_id
from tillhouse.plans.silver import (
    get_latest_records,
    customer_dimension,
    to_sales_lines,
)
from tillhouse.plans.totals import merge_totals, pair_totals, summed_totals
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.bronze import REJECTED_TRANSACTIONS, TransactionIngest
from tillhouse.streaming.runs import (
    CHUNK_ID_COLUMN,
    to_chunk_partitioned_spec,
    chunk_writer,
    run_available_now,
    to_streaming_spec,
)

# Pending rows are compacted into a table when their size on disk reaches this fraction of the table's size.
FOLD_SHARE = 0.25

TRANSACTION_ARRIVALS = TableSpec(
    "landing.transaction_arrivals",
    {
        "load_date": "date",
        "path": "string",
        "size_bytes": "bigint",
        "landed_at": "timestamp",
        "batch_id": "string",
    },
    unit="batch_id",
    description="Every version of a transactions file that has been seen in the raw area.",
)

# The totals table stores the last merged micro-batch ID, so a crash cannot cause a micro-batch to be counted twice.
_LAST_CHUNK_COLUMN = "last_chunk"
_STREAMED_TOTALS = replace(
    to_streaming_spec(PAIR_TOTALS),
    columns={**PAIR_TOTALS.columns, _LAST_CHUNK_COLUMN: "bigint"},
    upkeep=(*PAIR_TOTALS.upkeep, _LAST_CHUNK_COLUMN),
)
_PARTIAL_TOTALS = to_chunk_partitioned_spec(
    TableSpec("silver.partial_totals", PAIR_TOTALS.columns)
)


class SalesStream:
    """Writes each micro-batch of sales lines to a dedicated ``fact`` table and maintains customer-article totals."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.fact = warehouse.table(to_chunk_partitioned_spec(SALES_FACT))
        self.totals = warehouse.table(_STREAMED_TOTALS)
        self._waiting = warehouse.table(_PARTIAL_TOTALS)

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Return the stream writer for a stream of bronze transactions."""
        return chunk_writer(transactions, self.fact, self.apply_chunk)

    def apply_chunk(self, transactions: DataFrame, micro_batch_id: int) -> None:
        """Write the micro-batch's sales lines and partial totals.

        A replayed micro-batch overwrites both, and recovers from an interrupted compaction.
        """
        chunk_id = str(micro_batch_id)
        sales_df = to_sales_lines(transactions)
        run_concurrently(
            self.fact.spark,
            partial(
                self.fact.replace,
                sales_df.withColumn(CHUNK_ID_COLUMN, lit(chunk_id)),
                [chunk_id],
            ),
            partial(
                self._waiting.replace,
                pair_totals(sales_df).withColumn(CHUNK_ID_COLUMN, lit(chunk_id)),
                [chunk_id],
            ),
        )
        high_water_mark = lit(micro_batch_id)
        if not self.totals.is_intact():
            self.totals.replace(
                pair_totals(self.fact.read()).withColumn(
                    _LAST_CHUNK_COLUMN, high_water_mark
                )
            )
        elif _should_compact(self._waiting, self.totals):
            self.totals.merge(
                self._uncounted(),
                lambda old, new: merge_totals(old, new).withColumn(
                    _LAST_CHUNK_COLUMN, high_water_mark
                ),
                reduce=summed_totals,
            )
            self._waiting.clear()

    def current_totals(self) -> DataFrame:
        """Return the totals of all micro-batches so far, including those not yet compacted."""
        pending_df = self.totals.aligned(self._uncounted(), summed_totals)
        return PAIR_TOTALS.for_readers(
            merge_totals(self.totals.scan_buckets(), pending_df)
        )

    def _uncounted(self) -> DataFrame:
        (last_merged_id,) = self.totals.scan().select(_LAST_CHUNK_COLUMN).first() or (
            -1,
        )
        return self._waiting.scan().filter(
            col(CHUNK_ID_COLUMN).cast("bigint") > last_merged_id
        )


class SalesFileStream:
    """Loads a raw area's transaction files into the warehouse's main bronze, calendar, sales fact and totals tables.

    Spark's file source never reads a path twice, but a corrected file arrives under the same name as the original.
    The stream therefore reads a log of file versions, and each micro-batch overwrites the batches of its load dates.
    """

    def __init__(self, warehouse: Warehouse, raw_area: RawArea) -> None:
        self.ingest = TransactionIngest(
            warehouse,
            TRANSACTIONS.bronze,
            replace(REJECTED_TRANSACTIONS, unit="batch_id"),
        )
        self.ledger = Ledger(warehouse)
        self._warehouse = warehouse
        self._raw = raw_area
        self._arrivals = warehouse.table(TRANSACTION_ARRIVALS)

    def catch_up(self, files_per_chunk: int | None = None) -> None:
        """Load every file added or modified since the last call, and bring the totals up to date."""
        self.note_arrivals()
        run_available_now(self.writer(files_per_chunk))
        self.ledger.catch_up()

    def note_arrivals(self) -> None:
        """Log new or modified files, writing one log file per load date. A running stream picks them up."""
        if self._raw.folder(TRANSACTIONS).exists():
            files_df = (
                self._raw.files(TRANSACTIONS)
                .withColumn("batch_id", default_batch_id())
                .dropna()
            )
            self._arrivals.append(
                files_df.join(
                    self._arrivals.read(),
                    list(TRANSACTION_ARRIVALS.columns),
                    "left_anti",
                )
            )

    def writer(self, files_per_chunk: int | None = None) -> DataStreamWriter:
        """Return the stream writer for the file arrival log."""
        self._arrivals.create()
        reader = self._warehouse.spark.readStream.schema("load_date date").option(
            "recursiveFileLookup", True
        )
        if files_per_chunk:
            reader = reader.option("maxFilesPerTrigger", files_per_chunk)
        arrivals_df = reader.option("pathGlobFilter", "*.parquet").parquet(
            self._arrivals.location.path
        )
        return chunk_writer(arrivals_df, self._arrivals, self.apply_chunk)

    def apply_chunk(self, arrivals_df: DataFrame, micro_batch_id: int) -> None:
        """Reload the micro-batch's load dates from the current version of their files. This is idempotent."""
        batch_id_by_date = dict(
            arrivals_df.select("load_date", default_batch_id()).distinct().collect()
        )
        batch_ids = sorted(batch_id_by_date.values())
        self.ingest.store(self._raw.read(TRANSACTIONS, batch_id_by_date), batch_ids)
        transactions = self.ingest.loaded.read(batch_ids)
        run_concurrently(
            self._warehouse.spark,
            partial(
                self.ledger.write_fact,
                to_sales_lines(transactions),
                batch_ids,
                defer=True,
            ),
            partial(extend_calendar, self._warehouse, transactions),
        )
        if _should_compact(self.ledger.pending, self.ledger.totals):
            self.ledger.catch_up()


class CustomerStream:
    """Upserts customer records into the warehouse's customer ``dimension``, regardless of arrival order."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.dimension = warehouse.table(DIM_CUSTOMER)
        self._waiting = warehouse.table(to_chunk_partitioned_spec(CUSTOMERS.bronze))
        self._warehouse = warehouse

    def writer(self, customers: DataFrame) -> DataStreamWriter:
        """Return the stream writer for a stream of bronze customers."""
        return chunk_writer(customers, self.dimension, self.apply_chunk)

    def apply_chunk(self, customers: DataFrame, micro_batch_id: int) -> None:
        """Stage the latest record for each customer in the micro-batch."""
        chunk_id = str(micro_batch_id)
        self._waiting.replace(
            get_latest_records(customers, CUSTOMERS).withColumn(
                CHUNK_ID_COLUMN, lit(chunk_id)
            ),
            [chunk_id],
        )
        if _should_compact(self._waiting, self.dimension):
            self.fold()

    def fold(self) -> None:
        """Upsert the pending records into the stored dimension. Call this before building marts from it."""
        upsert_customers(self._warehouse, self._waiting.read())
        self._waiting.clear()

    def current_dimension(self) -> DataFrame:
        """Return the current dimension with its audit columns, including records not yet compacted."""
        stored_df = DIM_CUSTOMER.conform(self.dimension.scan())
        pending_df = customer_dimension(self._waiting.read())
        return keep_latest(stored_df, pending_df, DIM_CUSTOMER.key, VERSION_ORDER)


def _should_compact(pending_table: Table, table: Table) -> bool:
    return pending_table.stored_bytes() >= FOLD_SHARE * table.stored_bytes()
