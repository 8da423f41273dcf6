"""Queries for the five marts. Each pre-aggregates sales before joins and shuffles where its measures allow.

Functions whose measures do not depend on the article accept ``sales`` at either line or basket grain.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_sub, datediff, inline

from tillhouse.functions.attributes import DEFAULT_RFM_RULES, RfmRules
from tillhouse.functions.dates import date_value, last_day_of_month
from tillhouse.functions.money import divide_money, sum_money
from tillhouse.model import (
    AMOUNT,
    DAILY_CHANNEL,
    MONTHLY_CATEGORY,
    REPEAT_CATEGORY,
    RFM_MONTHLY,
    SEGMENT_MONTHLY,
    TableSpec,
)
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.keyed import union_by_name
from tillhouse.operators.trailing import trailing_totals
from tillhouse.plans.baskets import is_basket_grain, baskets_or_sales
from tillhouse.plans.silver import sale_months, sales_between
from tillhouse.plans.star import StarSchema


def aggregate_line_totals(sales: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``revenue``, ``line_cnt`` and ``priced_cnt`` by ``keys``. These are additive and can be rolled up."""
    if is_basket_grain(sales):
        counts = (F.sum(name).alias(name) for name in ("line_cnt", "priced_cnt"))
        return sales.groupBy(*keys).agg(sum_money("revenue").alias("revenue"), *counts)
    return sales.groupBy(*keys).agg(
        sum_money("price").alias("revenue"),
        F.count("*").alias("line_cnt"),
        F.count("price").alias("priced_cnt"),
    )


def buyer_days(sales: DataFrame) -> DataFrame:
    """Aggregate sales by day, channel and customer."""
    return aggregate_line_totals(sales, "sale_date", "sales_channel_id", "customer_id")


def daily_channel_from_buyers(buyer_totals: DataFrame) -> DataFrame:
    """Build the daily channel mart from ``buyer_days`` output, which has one row per day, channel and customer."""
    return buyer_totals.groupBy(*DAILY_CHANNEL.key).agg(
        sum_money("revenue").alias("revenue"),
        F.sum("line_cnt").alias("items_sold"),
        F.count("customer_id").alias("buyers_cnt"),
        divide_money(F.sum("revenue"), F.sum("priced_cnt")).alias("avg_item_price"),
    )


def daily_channel(sales: DataFrame) -> DataFrame:
    """Compute revenue, items sold, buyer count and average price per day and sales channel."""
    return daily_channel_from_buyers(buyer_days(sales))


def daily_channel_revenue(sales: DataFrame) -> DataFrame:
    """Compute ``daily_channel`` without the buyer count, which avoids reading or shuffling ``customer_id``."""
    return aggregate_line_totals(sales, *DAILY_CHANNEL.key).select(
        *DAILY_CHANNEL.key,
        "revenue",
        col("line_cnt").alias("items_sold"),
        divide_money(col("revenue"), col("priced_cnt")).alias("avg_item_price"),
    )


def monthly_category(
    sales: DataFrame, categories: DataFrame, baskets: DataFrame | None = None
) -> DataFrame:
    """Compute revenue, items sold, buyers and active SKUs per month and category, excluding unmatched articles.

    Only the buyer count needs a line-level join to the articles. Computing it separately avoids the threefold row
    expansion caused by two distinct counts and a sum in one aggregation. If ``baskets`` holds the same sales at basket
    grain, buyers are counted from it instead.
    """
    key = MONTHLY_CATEGORY.key
    measures = MONTHLY_CATEGORY.measures
    if baskets is not None and is_basket_grain(baskets):
        categorized_sales = baskets.select(
            "sale_month", "customer_id", inline("categories")
        )
    else:
        categorized_sales = join_dimension(sales, categories, "article_id")
    buyer_counts = categorized_sales.groupBy(*key).agg(
        count_distinct("customer_id").alias("buyers_cnt")
    )
    partial_aggregates = union_by_name(
        [monthly_category_revenue(sales, categories), buyer_counts]
    )
    return partial_aggregates.groupBy(*key).agg(
        *(F.max(name).alias(name) for name in measures)
    )


def monthly_category_revenue(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute ``monthly_category`` without the buyer count, pre-aggregating by month and article before the join."""
    return (
        aggregate_line_totals(sales, "sale_month", "article_id")
        .join(categories, "article_id")
        .groupBy(*MONTHLY_CATEGORY.key)
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("line_cnt").alias("items_sold"),
            F.count("*").alias("active_sku_cnt"),
        )
    )


def segment_monthly(sales: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute revenue, buyers, lines and averages per month and current club status, excluding unmatched customers."""
    monthly_buyer_totals = aggregate_line_totals(sales, "sale_month", "customer_id")
    return (
        monthly_buyer_totals.join(segments, "customer_id")
        .groupBy(*SEGMENT_MONTHLY.key)
        .agg(
            sum_money("revenue").alias("revenue"),
            F.count("*").alias("buyers_cnt"),
            F.sum("line_cnt").alias("purchase_lines_cnt"),
            divide_money(F.sum("revenue"), F.count("*"), AMOUNT).alias(
                "revenue_per_buyer"
            ),
            divide_money(F.sum("revenue"), F.sum("priced_cnt")).alias("avg_item_price"),
        )
    )


def repeat_category(pair_totals: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate the customer-article pairs with more than one sales line by category, including their total revenue."""
    return (
        join_dimension(
            pair_totals.filter(col("purchase_cnt") > 1), categories, "article_id"
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("repeat_pairs_cnt"),
            count_distinct("customer_id").alias("repeat_customers_cnt"),
            divide_money(
                F.sum("purchase_cnt").cast("decimal(19,0)"), F.count("*")
            ).alias("avg_purchase_cnt"),
            sum_money("total_revenue").alias("repeat_revenue"),
        )
    )


def rfm_snapshot_dates(sales: DataFrame) -> list[date]:
    """Return the RFM snapshot dates: the last day of every month with sales."""
    return [last_day_of_month(month) for month in sale_months(sales)]


def rfm_monthly(
    sales: DataFrame,
    snapshots: Collection[date] | None = None,
    rules: RfmRules = DEFAULT_RFM_RULES,
) -> DataFrame:
    """Compute each customer's recency, frequency, monetary value and segment at ``snapshots`` (default: all)."""
    if snapshots is None:
        snapshots = rfm_snapshot_dates(sales)
    elif snapshots:
        window_start = date_sub(date_value(min(snapshots)), rules.window_days - 1)
        sales = sales_between(sales, window_start, date_value(max(snapshots)))
    segment = rules.segment(
        col("recency_days"), col("frequency_365d"), col("monetary_365d")
    )
    amount_col, options = (
        ("revenue", {"weight": "line_cnt", "is_bucketed": True})
        if is_basket_grain(sales)
        else ("price", {})
    )
    return (
        trailing_totals(
            sales,
            "customer_id",
            "sale_date",
            amount_col,
            snapshots,
            rules.window_days,
            **options,
        )
        .select(
            "customer_id",
            col("snapshot").alias("snapshot_month"),
            datediff("snapshot", "last_day").alias("recency_days"),
            col("event_cnt").alias("frequency_365d"),
            col("amount").alias("monetary_365d"),
        )
        .withColumn("rfm_segment", segment)
    )


@dataclass(frozen=True)
class Mart:
    """A mart's table spec and the star schema query that populates it.

    Load reports sum the ``money`` and ``count`` columns as control totals, and break them down by ``label``.
    """

    spec: TableSpec
    query: Callable[[StarSchema], DataFrame]
    money: str | None = None
    count: str | None = None
    label: str | None = None


def sql_query(sql: str) -> Callable[[StarSchema], DataFrame]:
    """Build a mart query from Spark SQL. Reference ``StarSchema`` tables in braces, as in ``SELECT ... FROM {sales}``."""

    def run_query(star: StarSchema) -> DataFrame:
        tables = {
            name: getattr(star, name)
            for _, name, _, _ in Formatter().parse(sql)
            if name
        }
        return star.sales.sparkSession.sql(sql, **tables)

    return run_query


CHANNEL_MART = Mart(
    DAILY_CHANNEL,
    lambda star: daily_channel(baskets_or_sales(star)),
    money="revenue",
    count="items_sold",
    label="sales_channel_id",
)
CATEGORY_MART = Mart(
    MONTHLY_CATEGORY,
    lambda star: monthly_category(star.sales, star.categories, baskets_or_sales(star)),
    money="revenue",
    count="items_sold",
    label="category",
)
SEGMENT_MART = Mart(
    SEGMENT_MONTHLY,
    lambda star: segment_monthly(baskets_or_sales(star), star.segments),
    money="revenue",
    count="purchase_lines_cnt",
    label="customer_segment",
)
REPEAT_MART = Mart(
    REPEAT_CATEGORY,
    lambda star: repeat_category(star.totals, star.categories),
    money="repeat_revenue",
    count="repeat_pairs_cnt",
    label="category",
)
RFM_MART = Mart(
    RFM_MONTHLY,
    lambda star: rfm_monthly(baskets_or_sales(star)),
    money="monetary_365d",
    count="frequency_365d",
    label="rfm_segment",
)
BASKET_MARTS = (CHANNEL_MART, CATEGORY_MART, SEGMENT_MART, RFM_MART)
STANDARD_MARTS = (CHANNEL_MART, CATEGORY_MART, SEGMENT_MART, REPEAT_MART, RFM_MART)
