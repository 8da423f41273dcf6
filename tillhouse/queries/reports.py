"""Standard BI reports on channels, categories and customer segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import reports
from tillhouse.plans.marts import (
    REPEAT_MART,
    RFM_MART,
    SEGMENT_MART,
    daily_channel_revenue,
    monthly_category_revenue,
)
from tillhouse.plans.silver import sale_months, sales_in_months
from tillhouse.queries.inputs import derive_star_schema


def bi_channel_revenue_last_60_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by channel over the last 60 days of data."""
    return reports.recent_channel_revenue(
        daily_channel_revenue(derive_star_schema(spark, data_dir).sales), days=60
    )


def bi_channel_buyers_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which channel had the most distinct buyers in the last complete month."""
    return reports.last_month_channel_buyers(derive_star_schema(spark, data_dir).sales)


def bi_channel_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each channel's average item price between consecutive sales days."""
    return reports.channel_price_trend(
        daily_channel_revenue(derive_star_schema(spark, data_dir).sales)
    )


def bi_top_categories_september(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue for September of each year."""
    star = derive_star_schema(spark, data_dir)
    september_sales_df = sales_in_months(
        star.sales, [month for month in sale_months(star.sales) if month.month == 9]
    )
    return reports.top_categories(
        monthly_category_revenue(september_sales_df, star.categories),
        month_of_year=9,
        k=5,
    )


def bi_category_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue change between consecutive calendar months."""
    star = derive_star_schema(spark, data_dir)
    return reports.category_growth(
        monthly_category_revenue(star.sales, star.categories)
    )


def bi_category_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct articles sold in each category per month, per year and overall."""
    star = derive_star_schema(spark, data_dir)
    return reports.category_assortment(star.sales, star.categories)


def bi_repeat_category_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by repeat purchases, repeat revenue and repeat frequency."""
    return reports.repeat_ranks(REPEAT_MART.query(derive_star_schema(spark, data_dir)))


def bi_segment_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customer segments by revenue within each month."""
    return reports.segment_ranks(
        SEGMENT_MART.query(derive_star_schema(spark, data_dir))
    )


def bi_segment_buyers_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the buyers in each customer segment for the last complete month."""
    star = derive_star_schema(spark, data_dir)
    star.sales = reports.get_latest_matched_sales(star.sales, star.segments)
    return reports.last_month_segment_buyers(SEGMENT_MART.query(star))


def bi_segment_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month change in revenue per buyer for each customer segment."""
    return reports.segment_spend_trend(
        SEGMENT_MART.query(derive_star_schema(spark, data_dir))
    )


def bi_rfm_segment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each RFM segment at each month end, and show when the segment grew."""
    return reports.rfm_segment_trend(
        RFM_MART.query(derive_star_schema(spark, data_dir))
    )


def bi_rfm_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each RFM segment's share of trailing-year revenue at each month end."""
    return reports.rfm_revenue_share(
        RFM_MART.query(derive_star_schema(spark, data_dir))
    )
