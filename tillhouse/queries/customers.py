"""Customer analytics queries: history and retention, approximate aggregates, and machine learning models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.learning.clusters import customer_clusters
from tillhouse.learning.lapse import backtest_churn
from tillhouse.learning.recommendations import holdout_recommendations
from tillhouse.model import CUSTOMERS
from tillhouse.plans.customers import (
    cohort_retention,
    repeat_intervals,
    point_in_time_revenue,
    status_history,
)
from tillhouse.plans.estimates import (
    BUYER_SKETCHES,
    build_buyer_sketches,
    roll_up_buyer_sketches,
    rfm_quantiles,
)
from tillhouse.plans.marts import rfm_monthly, rfm_snapshot_dates
from tillhouse.plans.segment_moves import projection, transitions
from tillhouse.queries.inputs import derive_star_schema
from tillhouse.sources.dataset import Dataset
from tillhouse.sources.warehouse import Warehouse


def customer_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of club status by ingestion time, which the Type 1 dimension does not retain."""
    return status_history(Dataset(spark, data_dir).bronze(CUSTOMERS))


def segment_revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue attribution by the customer's segment as of each sale's ingestion and by the current segment."""
    star = derive_star_schema(spark, data_dir)
    return point_in_time_revenue(
        star.sales, Dataset(spark, data_dir).bronze(CUSTOMERS), star.segments
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first purchase month."""
    return cohort_retention(derive_star_schema(spark, data_dir).sales)


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days between a customer's repeat purchases of the same article, per category."""
    star = derive_star_schema(spark, data_dir)
    return repeat_intervals(star.sales, star.categories)


def rfm_segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customer transitions between RFM segments across consecutive month-end snapshots."""
    sales = derive_star_schema(spark, data_dir).sales
    snapshots = rfm_snapshot_dates(sales)
    return transitions(rfm_monthly(sales, snapshots), snapshots)


def rfm_segment_projection(
    spark: SparkSession, data_dir: str, months: int = 12
) -> DataFrame:
    """Project the monthly segment distribution of current customers, assuming the observed transition rates hold."""
    sales = derive_star_schema(spark, data_dir).sales
    snapshots = rfm_snapshot_dates(sales)
    return projection(rfm_monthly(sales, snapshots), snapshots, months)


def approx_buyers_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per channel by week, month and year from stored daily sketches."""
    sketch_table = Warehouse.temporary(spark).table(BUYER_SKETCHES)
    sketch_table.replace(
        build_buyer_sketches(derive_star_schema(spark, data_dir).sales)
    )
    return roll_up_buyer_sketches(sketch_table.read())


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quintiles of recency, frequency and spend at each month end, to calibrate the RFM thresholds."""
    return rfm_quantiles(rfm_monthly(derive_star_schema(spark, data_dir).sales))


def rfm_customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with k-means (k=4) at the latest month end, for comparison with the rule-based segments."""
    return customer_clusters(derive_star_schema(spark, data_dir).sales)


def customer_lapse_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's predicted churn probability and actual outcome (no purchase in the last 90 days)."""
    return backtest_churn(derive_star_schema(spark, data_dir).sales)


def article_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 12 articles per customer, holding out the last four weeks of sales from training."""
    return holdout_recommendations(derive_star_schema(spark, data_dir).sales)
