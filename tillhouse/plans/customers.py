"""Customer analytics over time: status history (not kept in the dimension), cohorts and repeat purchase intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    get,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from tillhouse.functions.attributes import customer_segment
from tillhouse.functions.dates import month_index
from tillhouse.functions.money import sum_money
from tillhouse.model import CUSTOMERS, PAIR_KEY, VERSION_ORDER
from tillhouse.operators.keyed import latest_per_key, union_by_name
from tillhouse.operators.ordered import with_previous_value
from tillhouse.plans.marts import aggregate_line_totals
from tillhouse.plans.silver import get_versions

STATUS_COLUMN = "club_member_status"


def status_history(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of club status, with one row per customer and status change, in load order.

    Customers are first deduplicated per batch, which bounds the window size however many duplicates a batch contains.
    """
    latest_per_batch = latest_per_key(
        get_versions(history, CUSTOMERS, STATUS_COLUMN),
        ["customer_id", "batch_id"],
        VERSION_ORDER,
    )
    load_window = Window.partitionBy("customer_id").orderBy("ingest_ts", "batch_id")
    is_new_status = (row_number().over(load_window) == 1) | ~col(
        STATUS_COLUMN
    ).eqNullSafe(lag(STATUS_COLUMN).over(load_window))
    return (
        latest_per_batch.withColumn("starts_run", is_new_status)
        .filter("starts_run")
        .select(
            "customer_id",
            row_number().over(load_window).alias("version_no"),
            STATUS_COLUMN,
            col("batch_id").alias("first_batch_id"),
            col("ingest_ts").alias("valid_from"),
            lead("ingest_ts").over(load_window).alias("valid_to"),
        )
    )


def point_in_time_revenue(
    sales: DataFrame, history: DataFrame, segments: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by the customer's segment at ingestion time and current segment from ``segments``.

    The as-of join unions customer versions and aggregated sales into one timeline, then forward-fills the segment.
    """
    sales = sales.dropna(subset="customer_id")
    versions = latest_per_key(
        get_versions(history, CUSTOMERS, STATUS_COLUMN),
        ["customer_id", "ingest_ts"],
        VERSION_ORDER,
    )
    timeline = union_by_name(
        [
            versions.select(
                "customer_id", "ingest_ts", customer_segment().alias("segment")
            ),
            aggregate_line_totals(sales, "customer_id", "ingest_ts", "sale_month"),
        ]
    )
    # Versions have a null sale_month, so they sort before sales with the same ingest_ts and apply to those sales.
    order_cols = ["ingest_ts", "sale_month"]
    max_group_size = (
        union_by_name([history.select("ingest_ts"), sales.select(*order_cols)])
        .distinct()
        .count()
    )
    return (
        with_previous_value(
            timeline,
            ["customer_id"],
            order_cols,
            "segment",
            "segment_then",
            group_size=max_group_size,
        )
        .dropna(subset="sale_month")
        .join(
            segments.withColumnRenamed("customer_segment", "segment_now"), "customer_id"
        )
        .groupBy("sale_month", "segment_then", "segment_now")
        .agg(F.sum("line_cnt").alias("line_cnt"), sum_money("revenue").alias("revenue"))
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute buyers, retention and revenue by first-purchase cohort and month offset."""
    buyer_months = aggregate_line_totals(
        sales.dropna(subset="customer_id"), "customer_id", "sale_month"
    )
    # Every member buys in the cohort's first month, so the maximum buyer count is the cohort size.
    cohort_size = F.max("buyers_cnt").over(Window.partitionBy("cohort_month"))
    return (
        buyer_months.withColumn(
            "cohort_month", F.min("sale_month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("sale_month") - month_index("cohort_month")).alias(
                "month_offset"
            ),
        )
        .agg(count("*").alias("buyers_cnt"), sum_money("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "month_offset",
            cohort_size.alias("cohort_size"),
            "buyers_cnt",
            (col("buyers_cnt") / cohort_size).alias("retention"),
            "revenue",
        )
    )


def repeat_intervals(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Summarize, per category, the days between a customer's consecutive purchases of the same article.

    The set of dates collected per customer-article pair is bounded by the number of calendar days. The exact median
    is computed from a histogram of whole-day gaps.
    """
    grouped_sales = sales.dropna(subset=PAIR_KEY).groupBy("article_id", "customer_id")
    gaps = (
        grouped_sales.agg(sort_array(collect_set("sale_date")).alias("days"))
        .filter(size("days") > 1)
        .withColumn("gap_no", explode(sequence(lit(1), size("days") - 1)))
        .withColumn(
            "gap", datediff(get("days", "gap_no"), get("days", col("gap_no") - 1))
        )
    )
    histogram = (
        gaps.groupBy("article_id", "gap")
        .agg(count("*").alias("gaps"), count_if(col("gap_no") == 1).alias("pairs"))
        .join(categories, "article_id")
        .groupBy("category", "gap")
        .agg(F.sum("gaps").alias("gaps"), F.sum("pairs").alias("pairs"))
    )
    category_window = Window.partitionBy("category")
    is_at_or_above_median = 2 * F.sum("gaps").over(
        category_window.orderBy("gap")
    ) >= F.sum("gaps").over(category_window)
    return (
        histogram.withColumn("reaches_half", is_at_or_above_median)
        .groupBy("category")
        .agg(
            F.sum("pairs").alias("pair_cnt"),
            F.sum("gaps").alias("gap_cnt"),
            (F.sum(col("gap") * col("gaps")) / F.sum("gaps")).alias("mean_gap_days"),
            F.min(when(col("reaches_half"), col("gap"))).alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
        )
    )
