"""End-to-end queries that run across all warehouse layers."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.functions.dates import utc_now
from tillhouse.jobs.bronze import Delivery, build_deliveries, import_bronze
from tillhouse.jobs.checks import audit
from tillhouse.jobs.lakehouse import (
    build_table_inventory,
    load_all_layers,
    rollback_batches,
)
from tillhouse.jobs.marts import control_totals, rebuild_marts
from tillhouse.jobs.silver import backfill
from tillhouse.model import ALL_TABLES
from tillhouse.plans.contents import (
    count_catalog_rows,
    count_row_changes,
    with_file_path,
)
from tillhouse.plans.quality import batch_completeness
from tillhouse.queries.inputs import deliveries_as_files
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse

BAD_BATCH_IDS = ("20201123", "resend 2020/07")


def lakehouse_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pending deliveries from CSV files, rebuild the marts and return their control totals."""
    dataset = Dataset(spark, data_dir)
    warehouse, (raw_area, deliveries) = run_concurrently(
        spark, partial(_restore_warehouse, dataset), partial(_waiting, dataset)
    )
    load_all_layers(warehouse, raw_area, deliveries)
    return control_totals(warehouse)


def lakehouse_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same control totals as ``lakehouse_end_to_end``, refreshing the stored marts incrementally."""
    dataset = Dataset(spark, data_dir)
    warehouse, (raw_area, deliveries) = run_concurrently(
        spark, partial(_restore_warehouse, dataset), partial(_waiting, dataset)
    )
    rebuild_marts(warehouse)
    load_all_layers(warehouse, raw_area, deliveries, incremental=True)
    return control_totals(warehouse)


def lakehouse_withdraw_batch(
    spark: SparkSession, data_dir: str, batch_ids: Sequence[str] = BAD_BATCH_IDS
) -> DataFrame:
    """Build all thirteen tables, roll back the given batches and count the rows removed and added per table."""
    warehouse = _restore_warehouse(Dataset(spark, data_dir))
    rebuild_marts(warehouse)

    def read_tables() -> dict[str, DataFrame]:
        return {
            spec.name: with_file_path(warehouse.table(spec).read())
            for spec in ALL_TABLES
        }

    tables_before = read_tables()
    snapshots = run_concurrently(
        spark, *(partial(materialize, df) for df in tables_before.values())
    )
    rollback_batches(warehouse, batch_ids)
    return count_row_changes(
        dict(zip(tables_before, snapshots, strict=True)), read_tables()
    )


def catalog_after_load(
    spark: SparkSession, data_dir: str, month: date = date(2020, 12, 1)
) -> DataFrame:
    """Count each catalog table's rows, in total and for ``month``, before and after loading pending deliveries."""
    dataset = Dataset(spark, data_dir)
    with _temporary_catalog_prefix(spark) as prefix:

        def snapshot_row_counts(stage: str) -> DataFrame:
            counts_df = count_catalog_rows(spark, ALL_TABLES, prefix, month)
            return materialize(counts_df.select(lit(stage).alias("stage"), "*"))

        warehouse, pending_inputs = run_concurrently(
            spark,
            partial(_restore_warehouse, dataset, prefix),
            partial(_waiting, dataset),
        )
        rebuild_marts(warehouse)
        before_df = snapshot_row_counts("before")
        load_all_layers(warehouse, *pending_inputs)
        return before_df.unionByName(snapshot_row_counts("after"))


def lakehouse_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and register all thirteen tables, then report each one's layout, row count, file count and size."""
    with _temporary_catalog_prefix(spark) as prefix:
        warehouse = _restore_warehouse(Dataset(spark, data_dir), prefix)
        rebuild_marts(warehouse)
        return build_table_inventory(warehouse, prefix=prefix)


def lakehouse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all layers, run every data-quality check on the stored tables and count the violations per check."""
    warehouse = _restore_warehouse(Dataset(spark, data_dir))
    rebuild_marts(warehouse)
    return audit(warehouse)


@contextmanager
def _temporary_catalog_prefix(spark: SparkSession) -> Iterator[str]:
    """Yield a unique database name prefix, and drop its databases from the catalog on exit."""
    prefix = f"tillhouse_{uuid.uuid4().hex}_"
    try:
        yield prefix
    finally:
        for layer in ("bronze", "silver", "mart"):
            spark.sql(f"DROP DATABASE IF EXISTS {prefix}{layer} CASCADE")


def _restore_warehouse(
    dataset: Dataset, catalog_prefix: str | None = None
) -> Warehouse:
    """Create a temporary warehouse and load all of the dataset's batches into its bronze and silver layers."""
    warehouse = Warehouse.temporary(dataset.spark, catalog_prefix)
    run_concurrently(
        dataset.spark,
        partial(import_bronze, warehouse, dataset),
        partial(backfill, warehouse, dataset),
    )
    return warehouse


def _waiting(dataset: Dataset) -> tuple[RawArea, list[Delivery]]:
    """Stage the pending deliveries as files, with an ingest timestamp later than that of any stored row."""
    raw_area = deliveries_as_files(dataset)
    (max_ingest_ts,) = batch_completeness(dataset).agg(F.max("ingest_ts")).first()
    ingest_ts = (
        max(utc_now(), max_ingest_ts + timedelta(seconds=1))
        if max_ingest_ts
        else utc_now()
    )
    return raw_area, build_deliveries(raw_area.load_dates(), ingest_ts)
