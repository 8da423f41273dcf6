"""Data-quality checks over bronze, the star schema and the stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs.checks import marts_published
from tillhouse.jobs.marts import rebuild_marts
from tillhouse.plans import duplicates, quality
from tillhouse.plans.marts import CATEGORY_MART, CHANNEL_MART, SEGMENT_MART
from tillhouse.queries.inputs import derive_star_schema
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def check_batch_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows in the three bronze tables and list its missing sources."""
    return quality.batch_completeness(Dataset(spark, data_dir)).drop("ingest_ts")


def check_sales_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find combinations of date, customer, article and channel that have more than one purchase line."""
    return duplicates.find_duplicate_sales(derive_star_schema(spark, data_dir).sales)


def check_dimension_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find article and customer keys duplicated within a batch, and flag those with conflicting values."""
    return duplicates.repeated_dimension_keys(Dataset(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per data column and bronze batch, and flag nulls in key columns as violations."""
    return quality.bronze_null_counts(Dataset(spark, data_dir))


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales in each batch whose customer, article or date has no matching dimension row."""
    return quality.count_foreign_key_violations(derive_star_schema(spark, data_dir))


def check_double_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of batches that share purchase lines, and report the double-counted revenue."""
    return duplicates.double_loaded(derive_star_schema(spark, data_dir).sales)


def check_marts_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each semantic model's mart exists, has the declared columns and is unique at its grain."""
    warehouse = Warehouse.temporary(spark)
    rebuild_marts(warehouse, star=derive_star_schema(spark, data_dir))
    return marts_published(warehouse, Dataset(spark, data_dir).table("semantic_models"))


def reconcile_mart_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly fact table revenue with three stored marts, accounting for unmatched dimension keys."""
    star = derive_star_schema(spark, data_dir)
    marts = rebuild_marts(
        Warehouse.temporary(spark), [CHANNEL_MART, CATEGORY_MART, SEGMENT_MART], star
    )
    return quality.reconcile_revenue(star, *(mart.read() for mart in marts))
