"""Access the tables under a lakehouse root folder, on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.model import ALL_TABLES, Source, TableSpec
from tillhouse.session import apply_default_plan_settings
from tillhouse.sources.bucketed import BucketedTable
from tillhouse.sources.catalog import publish
from tillhouse.sources.folders import Location
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import Table, UnitFilter


@dataclass(frozen=True)
class Warehouse:
    """A root folder that stores each table ``layer.name`` under ``layer/name``.

    If ``catalog_prefix`` is set, even to an empty string, every write to a table in ``ALL_TABLES`` also updates its
    Spark catalog entry, ``<prefix><layer>.<name>``.
    """

    spark: SparkSession
    root: str
    catalog_prefix: str | None = None

    def __post_init__(self) -> None:
        apply_default_plan_settings(self.spark)

    @classmethod
    def temporary(
        cls, spark: SparkSession, catalog_prefix: str | None = None
    ) -> Warehouse:
        """Create an empty warehouse in shared scratch storage."""
        return cls(spark, scratch_folder(spark, "warehouse"), catalog_prefix)

    def table(self, spec: TableSpec) -> Table | BucketedTable:
        """Return the table for a spec, whether or not it exists yet."""
        location = Location(self.spark, self.root) / spec.name.replace(".", "/")
        table_cls = BucketedTable if spec.bucketed else Table
        if self.catalog_prefix is None or spec not in ALL_TABLES:
            return table_cls(spec, location)
        return table_cls(spec, location, partial(publish, prefix=self.catalog_prefix))

    def bronze(self, source: Source, batch_ids: UnitFilter = None) -> DataFrame:
        """Read a source's typed bronze rows, optionally filtered to the given batches."""
        return self.table(source.bronze).read(batch_ids)
