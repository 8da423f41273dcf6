"""Queries that build marts as stored tables: one at a time, all together, and incrementally."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.jobs.marts import (
    load_report,
    rebuild_mart,
    rebuild_marts,
    apply_revision_and_diff,
)
from tillhouse.jobs.silver import backfill
from tillhouse.model import TRANSACTIONS
from tillhouse.operators.keyed import diff_by_key
from tillhouse.plans.custom_marts import LOAD_DELAY_MART, WEEKDAY_AUDIENCE_MART
from tillhouse.plans.marts import (
    CATEGORY_MART,
    CHANNEL_MART,
    REPEAT_MART,
    RFM_MART,
    SEGMENT_MART,
    Mart,
)
from tillhouse.plans.revisions import plan_category_refresh, plan_rfm_refresh
from tillhouse.plans.silver import sale_months, to_sales_lines
from tillhouse.plans.star import DerivedStarSchema
from tillhouse.queries.inputs import split_latest_batch, derive_star_schema
from tillhouse.session import run_concurrently
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse


def _build_and_read_mart(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    return rebuild_mart(
        Warehouse.temporary(spark), mart, derive_star_schema(spark, data_dir)
    ).read()


def mart_sales_daily_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, items sold, buyers and average price per day and channel."""
    return _build_and_read_mart(spark, data_dir, CHANNEL_MART)


def mart_sales_monthly_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, items sold, buyers and distinct articles per month and category."""
    return _build_and_read_mart(spark, data_dir, CATEGORY_MART)


def mart_customer_segment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of revenue, buyers, purchase lines and averages per month and club status."""
    return _build_and_read_mart(spark, data_dir, SEGMENT_MART)


def mart_repeat_purchase_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of repeat purchases per category."""
    return _build_and_read_mart(spark, data_dir, REPEAT_MART)


def mart_customer_rfm_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of each customer's recency, frequency, monetary value and segment at each month end."""
    return _build_and_read_mart(spark, data_dir, RFM_MART)


def mart_registered_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a custom mart defined by a function: sales by year, weekday, age band and kids' product flag."""
    return _build_and_read_mart(spark, data_dir, WEEKDAY_AUDIENCE_MART)


def mart_from_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a custom mart defined in Spark SQL: the delay between sale and ingestion per month and batch."""
    return _build_and_read_mart(spark, data_dir, LOAD_DELAY_MART)


def mart_category_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest batch to the category mart and return the inserted, updated and deleted rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    previous_bronze, latest_batch_ids = split_latest_batch(dataset)
    previous_star = DerivedStarSchema(previous_bronze)
    current_star = DerivedStarSchema(dataset)
    recategorised_df = diff_by_key(
        previous_star.categories, current_star.categories, ["article_id"]
    ).select("article_id")
    revision, _ = run_concurrently(
        spark,
        lambda: plan_category_refresh(
            current_star,
            _get_batch_months(dataset, latest_batch_ids),
            materialize(recategorised_df),
        ),
        partial(rebuild_mart, warehouse, CATEGORY_MART, previous_star),
    )
    changes_df = apply_revision_and_diff(warehouse, revision)
    return changes_df.select(
        "sale_month",
        "category",
        "new.*",
        col("old.revenue").alias("old_revenue"),
        "change_type",
    )


def mart_rfm_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest batch to the RFM mart and return the inserted and updated rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    previous_bronze, latest_batch_ids = split_latest_batch(dataset)
    revision, _ = run_concurrently(
        spark,
        lambda: plan_rfm_refresh(
            DerivedStarSchema(dataset), _get_batch_months(dataset, latest_batch_ids)
        ),
        partial(rebuild_mart, warehouse, RFM_MART, DerivedStarSchema(previous_bronze)),
    )
    changes_df = apply_revision_and_diff(warehouse, revision)
    return changes_df.select(
        "customer_id",
        "snapshot_month",
        "new.*",
        col("old.rfm_segment").alias("old_segment"),
    )


def load_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all five marts from stored silver tables, and report what was written."""
    warehouse = Warehouse.temporary(spark)
    backfill(warehouse, Dataset(spark, data_dir))
    rebuild_marts(warehouse)
    return load_report(warehouse)


def _get_batch_months(dataset: Dataset, batch_ids: list[str]) -> list[date]:
    return sale_months(to_sales_lines(dataset.bronze(TRANSACTIONS, batch_ids)))
