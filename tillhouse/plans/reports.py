"""Standard business reports. Relative periods such as "last month" are based on the latest data, not the current date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_sub,
    expr,
    last_day,
    lit,
    month,
)

from tillhouse.functions.attributes import RFM_SEGMENTS
from tillhouse.functions.dates import date_value, month_start, explode_periods
from tillhouse.functions.money import safe_ratio, sum_money
from tillhouse.model import AMOUNT
from tillhouse.operators.trends import (
    previous_period_value,
    previous_month_value,
    rank_by,
    share_of_total,
    top_k_per_group,
)
from tillhouse.plans.silver import (
    newest_sale_date,
    sale_months,
    sales_between,
    sales_in_months,
)


def recent_channel_revenue(daily: DataFrame, days: int = 60) -> DataFrame:
    """Sum revenue and items sold per channel over the last ``days`` days. Literal bounds allow predicate pushdown."""
    end = date_value(newest_sale_date(daily))
    start = date_sub(end, days - 1)
    return (
        daily.filter(col("sale_date").between(start, end))
        .groupBy(
            "sales_channel_id", start.alias("period_start"), end.alias("period_end")
        )
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("items_sold").alias("items_sold"),
        )
    )


def last_month_channel_buyers(sales: DataFrame) -> DataFrame:
    """Rank channels by last month's distinct buyers. Reads the fact table because daily counts are not additive."""
    last_month = add_months(month_start(date_value(newest_sale_date(sales))), -1)
    return (
        sales_between(sales, last_month, last_day(last_month))
        .groupBy("sales_channel_id", "sale_month")
        .agg(count_distinct("customer_id").alias("buyers_cnt"))
        .withColumn("buyers_rank", rank_by("buyers_cnt"))
    )


def channel_price_trend(daily: DataFrame) -> DataFrame:
    """Compare each day's average price with that of the channel's previous day with sales."""
    partition_cols = ["sales_channel_id"]
    return daily.select(
        "sale_date",
        *partition_cols,
        "avg_item_price",
        previous_period_value("sale_date", "sale_date", partition_cols).alias(
            "previous_date"
        ),
        previous_period_value("avg_item_price", "sale_date", partition_cols).alias(
            "previous_price"
        ),
    ).withColumn(
        "price_change", (col("avg_item_price") - col("previous_price")).cast(AMOUNT)
    )


def top_categories(monthly: DataFrame, month_of_year: int, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by revenue for the given month of each year."""
    top_k = top_k_per_group(
        monthly.filter(month("sale_month") == month_of_year),
        "revenue",
        k,
        per=["sale_month"],
        ties="category",
    )
    return top_k.select("sale_month", "place", "category", "revenue")


def category_growth(monthly: DataFrame) -> DataFrame:
    """Compare each category's revenue with the previous calendar month."""
    previous_revenue = col("previous_revenue")
    revenue_change = (col("revenue") - previous_revenue).cast(AMOUNT)
    return (
        monthly.select("sale_month", "category", "revenue")
        .withColumn(
            "previous_revenue",
            previous_month_value("revenue", "sale_month", ["category"]),
        )
        .withColumns(
            {
                "revenue_change": revenue_change,
                "change_ratio": safe_ratio(revenue_change, previous_revenue),
            }
        )
    )


def category_assortment(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Count the distinct articles sold in each category per month, per year and over all time."""
    article_months = sales.select("article_id", "sale_month").distinct()
    return (
        article_months.join(categories, "article_id")
        .select(
            "category",
            "article_id",
            explode_periods("sale_month", "month", "year", "all"),
        )
        .groupBy("category", "period_kind", "period_start")
        .agg(count_distinct("article_id").alias("active_sku_cnt"))
    )


def repeat_ranks(repeat_mart: DataFrame) -> DataFrame:
    """Rank categories by repeat pairs, repeat revenue and repeat frequency."""
    rank_measures = {
        "pairs_rank": "repeat_pairs_cnt",
        "revenue_rank": "repeat_revenue",
        "frequency_rank": "avg_purchase_cnt",
    }
    rank_cols = [
        rank_by(measure).alias(name) for name, measure in rank_measures.items()
    ]
    return repeat_mart.select("category", *rank_measures.values(), *rank_cols)


def segment_ranks(monthly: DataFrame) -> DataFrame:
    """Compute each customer segment's revenue rank and revenue share within each month."""
    return monthly.select(
        "sale_month",
        "customer_segment",
        "revenue",
        rank_by("revenue", per=["sale_month"]).alias("revenue_rank"),
        share_of_total("revenue", per=["sale_month"]).alias("revenue_share"),
    )


def get_latest_matched_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all sales for the latest month with a match in ``customers`` and for the preceding month with sales."""
    months = sale_months(sales)
    customer_ids = customers.select("customer_id")
    while (
        months
        and sales_in_months(sales, months[-1:])
        .join(customer_ids, "customer_id", "left_semi")
        .isEmpty()
    ):
        months.pop()
    return sales_in_months(sales, months[-2:])


def last_month_segment_buyers(monthly: DataFrame) -> DataFrame:
    """Return each customer segment's buyer count for the month before the mart's latest month."""
    return (
        monthly.select(
            "customer_segment",
            "sale_month",
            "buyers_cnt",
            expr("max(sale_month) OVER () AS newest"),
        )
        .filter(col("sale_month") == add_months("newest", -1))
        .drop("newest")
    )


def segment_spend_trend(monthly: DataFrame) -> DataFrame:
    """Compare each customer segment's revenue per buyer with the previous calendar month."""
    return (
        monthly.select("sale_month", "customer_segment", "revenue_per_buyer")
        .withColumn(
            "previous_value",
            previous_month_value(
                "revenue_per_buyer", "sale_month", ["customer_segment"]
            ),
        )
        .withColumn(
            "value_change",
            (col("revenue_per_buyer") - col("previous_value")).cast(AMOUNT),
        )
    )


def rfm_segment_trend(rfm: DataFrame) -> DataFrame:
    """Count customers in all four RFM segments per snapshot and flag growth since the previous snapshot."""
    segment_counts = [
        count_if(col("rfm_segment") == segment).alias(segment)
        for segment in RFM_SEGMENTS
    ]
    return (
        rfm.groupBy("snapshot_month")
        .agg(*segment_counts)
        .unpivot("snapshot_month", None, "rfm_segment", "customer_cnt")
        .withColumn(
            "previous_cnt",
            previous_period_value("customer_cnt", "snapshot_month", ["rfm_segment"]),
        )
        .withColumn(
            "has_grown", coalesce(col("customer_cnt") > col("previous_cnt"), lit(False))
        )
    )


def rfm_revenue_share(rfm: DataFrame) -> DataFrame:
    """Compute each RFM segment's share of trailing revenue per snapshot. Snapshots overlap, so they are not additive."""
    return (
        rfm.groupBy("snapshot_month", "rfm_segment")
        .agg(sum_money("monetary_365d").alias("monetary_total"))
        .withColumn(
            "revenue_share", share_of_total("monetary_total", per=["snapshot_month"])
        )
    )
