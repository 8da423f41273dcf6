"""Baskets: sales aggregated by customer, day and channel.

Four marts need distinct buyers, and each would otherwise shuffle the long customer IDs. Materializing the baskets
once, bucketed by customer, lets all four aggregate without that shuffle.
"""

from __future__ import annotations

from copy import copy

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, struct

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_money
from tillhouse.model import AMOUNT, TableSpec
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.star import StarSchema
from tillhouse.sources.warehouse import Warehouse

# Categories are wrapped in a struct because they are nullable and collect_set drops nulls.
BASKETS = TableSpec(
    "silver.baskets",
    {
        "customer_id": "string",
        "sale_date": "date",
        "sales_channel_id": "int",
        "revenue": AMOUNT,
        "line_cnt": "bigint",
        "priced_cnt": "bigint",
        "categories": "array<struct<category: string>>",
    },
    key=("customer_id", "sale_date", "sales_channel_id"),
    bucketed=True,
    bucket_by=("customer_id",),
)


def with_baskets(star: StarSchema, sales: DataFrame) -> StarSchema:
    """Return a copy of ``star`` with ``baskets`` built from ``sales`` and materialized in a temporary table."""
    table = Warehouse.temporary(sales.sparkSession).table(BASKETS)
    category_lookup = star.categories.select(
        "article_id", struct("category").alias("known")
    )
    table.rebuild(
        join_dimension(sales, category_lookup, "article_id", "left"),
        _aggregate_baskets,
        keyed_like=sales,
    )
    star_copy = copy(star)
    star_copy.baskets = table.scan_buckets().withColumn(
        "sale_month", month_start("sale_date")
    )
    return star_copy


def baskets_or_sales(star: StarSchema) -> DataFrame:
    """Return the star schema's baskets if present, otherwise its sales."""
    return getattr(star, "baskets", star.sales)


def is_basket_grain(df: DataFrame) -> bool:
    """Return whether a result of ``baskets_or_sales`` is at basket grain rather than line grain."""
    return set(BASKETS.columns) <= set(df.columns)


def _aggregate_baskets(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*BASKETS.key).agg(
        sum_money("price").alias("revenue"),
        count("*").alias("line_cnt"),
        count("price").alias("priced_cnt"),
        collect_set("known").alias("categories"),
    )
