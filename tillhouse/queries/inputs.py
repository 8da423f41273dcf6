"""Helpers that build query inputs from a dataset."""

from __future__ import annotations

from functools import partial

from pyspark.sql import SparkSession

from tillhouse.jobs.marts import rebuild_marts
from tillhouse.model import SOURCES, TRANSACTIONS, Source
from tillhouse.plans.silver import get_latest_batch_id
from tillhouse.plans.star import DerivedStarSchema, FilteredBronzeStore
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import RawArea
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse


def derive_star_schema(spark: SparkSession, data_dir: str) -> DerivedStarSchema:
    """Derive the star schema from all of the dataset's bronze batches."""
    return DerivedStarSchema(Dataset(spark, data_dir))


def publish_marts(spark: SparkSession, data_dir: str) -> list[Table]:
    """Build the dataset's five marts in a temporary warehouse and return their tables."""
    return rebuild_marts(
        Warehouse.temporary(spark), star=derive_star_schema(spark, data_dir)
    )


def deliveries_as_files(dataset: Dataset) -> RawArea:
    """Export the dataset's pending deliveries as CSV files to a new raw area and return it."""
    raw_area = RawArea(
        dataset.spark, scratch_folder(dataset.spark, "raw"), multiline=True
    )
    run_concurrently(
        dataset.spark,
        *(partial(raw_area.export, source, dataset.raw(source)) for source in SOURCES),
    )
    return raw_area


def split_latest_batch(
    dataset: Dataset, source: Source = TRANSACTIONS
) -> tuple[FilteredBronzeStore, list[str]]:
    """Return the dataset without the latest batch of ``source``, and a list containing that batch's ID.

    The list is empty if ``source`` has no rows.
    """
    batch_id = get_latest_batch_id(dataset.bronze(source))
    latest_batch_ids = [] if batch_id is None else [batch_id]
    return FilteredBronzeStore(dataset, latest_batch_ids), latest_batch_ids
