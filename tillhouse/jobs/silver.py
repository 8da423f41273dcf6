"""Bronze to silver: apply batches to the dimensions, the calendar, the sales fact and the totals."""

from __future__ import annotations

import logging
import math
from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tillhouse.errors import LoadRejectedError
from tillhouse.jobs.dimensions import (
    upsert_articles,
    upsert_customers,
    withdraw_versions,
)
from tillhouse.jobs.ledger import Ledger, FactWriteResult
from tillhouse.model import (
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    PAIR_TOTALS,
    SALES_FACT,
    SILVER_TABLES,
    SOURCES,
    TRANSACTIONS,
    TableSpec,
)
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.growth import KEYED_TABLES, with_silver_table_sizes
from tillhouse.plans.quality import batch_completeness
from tillhouse.plans.silver import (
    article_dimension,
    batch_months,
    calendar,
    customer_dimension,
    to_sales_lines,
)
from tillhouse.plans.star import BronzeStore, DerivedStarSchema, FilteredBronzeStore
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.tables import MonthFilter, Table, build_file_stats_aggregates
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_batch(
    warehouse: Warehouse,
    batch_id: str,
    months: Collection[date] = (),
    skip_totals: bool = False,
    bronze_store: BronzeStore | None = None,
) -> FactWriteResult:
    """Load one batch from ``bronze_store``, which defaults to the warehouse's bronze tables.

    ``months`` limits the fact write to those months of the batch. ``skip_totals`` defers the totals update until the
    batch is reloaded or ``Ledger.catch_up`` runs. Raises ``LoadRejectedError`` before any write if the batch is
    missing a source, has no dated lines, or is missing a requested month.
    """
    bronze_store = bronze_store or warehouse
    unknown_batch_error = _get_missing_source_error(
        batch_id, [source.name for source in SOURCES]
    )
    if error := validate_batches(bronze_store, [batch_id], months).get(
        batch_id, unknown_batch_error
    ):
        raise error
    return apply_batches(
        warehouse, bronze_store, [batch_id], months or None, skip_totals
    )


def load_backlog(
    warehouse: Warehouse, bronze_store: BronzeStore | None = None, passes: int = 1
) -> DataFrame:
    """Load all valid bronze batches, oldest first, and report the silver table sizes after each batch.

    The result does not depend on how batches are grouped, so each pass loads many batches and writes each table
    once. More ``passes`` mean more writes but less work lost on failure. Rejected batches are logged.
    """
    bronze_store = bronze_store or warehouse
    errors_by_batch = validate_batches(bronze_store)
    for error in filter(None, errors_by_batch.values()):
        log.warning("%s", error)
    valid_ids = [batch_id for batch_id, error in errors_by_batch.items() if not error]
    chunk_size = max(1, math.ceil(len(valid_ids) / passes))
    chunks_by_first_id = {
        valid_ids[i]: valid_ids[i : i + chunk_size]
        for i in range(0, len(valid_ids), chunk_size)
    }
    report_rows, pass_no, row_counts = [], 0, {}
    for load_no, (batch_id, error) in enumerate(errors_by_batch.items(), start=1):
        if batch_id in chunks_by_first_id:
            apply_batches(warehouse, bronze_store, chunks_by_first_id[batch_id])
            pass_no = pass_no + 1
            row_counts = _count_keyed_table_rows(warehouse)
        report_rows.append(
            (
                batch_id,
                load_no,
                error.status if error else "loaded",
                pass_no,
                row_counts,
            )
        )
    for table_stats in (
        storage_report(warehouse, [SALES_FACT, PAIR_TOTALS]).collect()
        if valid_ids
        else ()
    ):
        log.info("%s holds %d rows in %d files of %d bytes", *table_stats)
    schema = "batch_id string, load_no int, status string, pass_no int, written map<string, bigint>"
    return with_silver_table_sizes(
        create_local_dataframe(warehouse.spark, report_rows, schema),
        bronze_store,
        warehouse.table(SALES_FACT).read(),
    )


def validate_batches(
    bronze_store: BronzeStore,
    batch_ids: Collection[str] | None = None,
    months: Collection[date] = (),
) -> dict[str, LoadRejectedError | None]:
    """Map the given bronze batches (all by default), oldest first, to their validation error, or ``None`` if valid."""
    transactions = bronze_store.bronze(TRANSACTIONS, batch_ids)
    batches, months_by_batch = run_concurrently(
        transactions.sparkSession,
        batch_completeness(bronze_store, batch_ids).collect,
        partial(batch_months, transactions),
    )
    return {
        batch.batch_id: _get_missing_source_error(batch.batch_id, batch.missing_sources)
        or _get_missing_month_error(
            batch.batch_id, months_by_batch.get(batch.batch_id, ()), months
        )
        for batch in sorted(
            batches, key=lambda batch: (batch.ingest_ts, batch.batch_id)
        )
    }


def apply_batches(
    warehouse: Warehouse,
    bronze_store: BronzeStore,
    batch_ids: Sequence[str],
    months: MonthFilter = None,
    skip_totals: bool = False,
) -> FactWriteResult:
    """Apply validated batches to silver, writing each table once regardless of the number of batches.

    Raises ``CorruptTableError`` before any write if a dimension has lost rows in an interrupted write.
    """
    for spec in (DIM_ARTICLE, DIM_CUSTOMER):
        warehouse.table(spec).verify()
    ledger = Ledger(warehouse)
    ledger.totals.create()
    load_sales = partial(ledger.write_fact, defer=True) if skip_totals else ledger.load
    transactions = bronze_store.bronze(TRANSACTIONS, batch_ids)
    write_result, *_ = run_concurrently(
        warehouse.spark,
        partial(load_sales, to_sales_lines(transactions), batch_ids, months),
        partial(upsert_articles, warehouse, bronze_store.bronze(ARTICLES, batch_ids)),
        partial(upsert_customers, warehouse, bronze_store.bronze(CUSTOMERS, batch_ids)),
        partial(extend_calendar, warehouse, transactions),
    )
    log.info(
        "silver took new batches %s and replayed %s",
        write_result.new,
        write_result.replayed,
    )
    return write_result


def backfill(warehouse: Warehouse, bronze_store: BronzeStore | None = None) -> None:
    """Rebuild all silver tables in one pass from every bronze batch, including incomplete ones."""
    bronze_store = bronze_store or warehouse
    star = DerivedStarSchema(bronze_store)
    run_concurrently(
        warehouse.spark,
        lambda: Ledger(warehouse).backfill(star.sales),
        lambda: warehouse.table(DIM_ARTICLE).rebuild(
            bronze_store.bronze(ARTICLES), article_dimension
        ),
        lambda: warehouse.table(DIM_CUSTOMER).rebuild(
            bronze_store.bronze(CUSTOMERS), customer_dimension
        ),
        lambda: warehouse.table(DIM_DATE).replace(star.calendar),
    )


def rollback_silver_batches(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Roll back the given batches, leaving silver as if only the other bronze batches had been loaded."""
    ledger = Ledger(warehouse)
    remaining_star = DerivedStarSchema(FilteredBronzeStore(warehouse, batch_ids))
    run_concurrently(
        warehouse.spark,
        partial(
            ledger.load,
            remaining_star.sales.limit(0),
            sorted(ledger.fact.units().intersection(batch_ids)),
        ),
        partial(withdraw_versions, warehouse, batch_ids),
        partial(warehouse.table(DIM_DATE).replace, remaining_star.calendar),
    )


def extend_calendar(warehouse: Warehouse, transactions: DataFrame) -> Table:
    """Append the dates spanned by these batches that are missing from the date dimension."""
    table = warehouse.table(DIM_DATE)
    table.append(calendar(transactions).join(table.read(), "date_day", "left_anti"))
    return table


def load_fact(
    warehouse: Warehouse, transactions: DataFrame, months: Collection[date] = ()
) -> list[str]:
    """Overwrite each batch of ``transactions`` in the fact only, in one write, optionally limited to ``months``.

    Batches that have no dated lines or are missing a requested month are logged and skipped. Returns the loaded IDs.
    """
    valid_ids = []
    for batch_id, available_months in sorted(batch_months(transactions).items()):
        if error := _get_missing_month_error(batch_id, available_months, months):
            log.warning("%s", error)
        else:
            valid_ids.append(batch_id)
    if valid_ids:
        Ledger(warehouse).write_fact(
            to_sales_lines(transactions), valid_ids, months or None
        )
    return valid_ids


def storage_report(
    warehouse: Warehouse, specs: Sequence[TableSpec] = SILVER_TABLES
) -> DataFrame:
    """Return each table's row, file and byte counts from its data files. Empty or missing tables report zeros."""
    file_rows = union_by_name(
        warehouse.table(spec)
        .scan_files()
        .select(lit(spec.name).alias("table_name"), "file_bytes")
        for spec in specs
    )
    table_stats = file_rows.groupBy("table_name").agg(
        count("*").alias("rows_from_files"), *build_file_stats_aggregates()
    )
    table_names = create_local_dataframe(
        warehouse.spark, [[spec.name] for spec in specs], "table_name string"
    )
    return table_names.join(table_stats, "table_name", "left").fillna(0)


def _count_keyed_table_rows(warehouse: Warehouse) -> dict[str, int]:
    counts = run_concurrently(
        warehouse.spark,
        *(warehouse.table(spec).read().count for spec in KEYED_TABLES.values()),
    )
    return dict(zip(KEYED_TABLES, counts, strict=True))


def _get_missing_source_error(
    batch_id: str, missing_sources: Sequence[str]
) -> LoadRejectedError | None:
    if missing_sources:
        return LoadRejectedError(
            "incomplete",
            f"refused batch {batch_id!r}: bronze lacks its {', '.join(missing_sources)}",
        )
    return None


def _get_missing_month_error(
    batch_id: str,
    available_months: Collection[date],
    requested_months: Collection[date],
) -> LoadRejectedError | None:
    if not available_months:
        return LoadRejectedError(
            "no_months", f"refused batch {batch_id!r}: it has no dated purchase line"
        )
    if missing_months := sorted(
        {str(month) for month in requested_months if month not in available_months}
    ):
        return LoadRejectedError(
            "absent_month",
            f"refused batch {batch_id!r}: none of its months starts {', '.join(missing_months)}",
        )
    return None
