"""End-to-end pipeline: load deliveries from the raw area into bronze, silver and the marts."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.jobs.bronze import BronzeLoadResult, Delivery, load_deliveries
from tillhouse.jobs.marts import rebuild_marts, refresh_marts
from tillhouse.jobs.silver import apply_batches, storage_report, rollback_silver_batches
from tillhouse.model import ALL_TABLES, SALES_FACT, SOURCES, TableSpec
from tillhouse.session import run_concurrently
from tillhouse.sources.catalog import get_catalog_entries, publish
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.warehouse import Warehouse


def load_all_layers(
    warehouse: Warehouse,
    raw: RawArea,
    deliveries: Sequence[Delivery],
    incremental: bool = False,
) -> BronzeLoadResult:
    """Load each layer in order. Rejected deliveries change nothing, and rerunning produces the same marts.

    All accepted batches are applied to silver together. Ingest timestamps preserve their order, so the result matches
    a sequential load while rewriting the dimensions and totals only once. The marts are fully rebuilt unless
    ``incremental`` is set, which refreshes only the affected data and assumes the marts were already up to date.
    """
    result = load_deliveries(warehouse, raw, deliveries)
    if result.loaded_batches:
        apply_batches(warehouse, warehouse, result.loaded_batches)
    if incremental:
        refresh_marts(warehouse, result.loaded_batches)
    else:
        rebuild_marts(warehouse)
    return result


def rollback_batches(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Roll back batches from every layer, as if they had never been loaded. Unknown ids are ignored.

    Other batches' files in bronze and the sales fact are not modified. Only the affected customer-article pairs,
    dimension keys and mart months are recomputed. Rerun an interrupted rollback to complete it.
    """
    bronze_tables = [warehouse.table(source.bronze) for source in SOURCES]
    stored_ids = (
        warehouse.table(SALES_FACT)
        .units()
        .union(*(table.units() for table in bronze_tables))
    )
    if matched_ids := stored_ids.intersection(batch_ids):
        run_concurrently(
            warehouse.spark,
            *(partial(table.clear, matched_ids) for table in bronze_tables),
        )
        rollback_silver_batches(warehouse, matched_ids)
        refresh_marts(warehouse, matched_ids)


def register_tables(
    warehouse: Warehouse, specs: Sequence[TableSpec] = ALL_TABLES, prefix: str = ""
) -> list[str]:
    """Register the tables in the Spark catalog, skipping any that do not exist, and return their catalog names."""
    tables = [table for table in map(warehouse.table, specs) if table.exists()]
    return run_concurrently(
        warehouse.spark, *(partial(publish, table, prefix) for table in tables)
    )


def build_table_inventory(
    warehouse: Warehouse, specs: Sequence[TableSpec] = ALL_TABLES, prefix: str = ""
) -> DataFrame:
    """Return one row per expected table with its Spark catalog entry, if any, and its row, file and byte counts."""
    catalog_df = get_catalog_entries(
        warehouse.spark, [spec.name for spec in specs], prefix
    )
    return catalog_df.join(storage_report(warehouse, specs), "table_name")
