"""Two example custom marts in addition to the five standard ones: one uses the DataFrame API, the other Spark SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillhouse.functions.money import sum_money
from tillhouse.model import AMOUNT, TableSpec
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.marts import Mart, aggregate_line_totals, sql_query
from tillhouse.plans.star import StarSchema

WEEKDAY_AUDIENCE = TableSpec(
    "mart.sales_weekday_audience",
    {
        "date_year": "int",
        "date_day_of_week": "int",
        "age_band": "string",
        "is_kids": "boolean",
        "revenue": AMOUNT,
        "items_sold": "bigint",
        "buyers_cnt": "bigint",
    },
    key=("date_year", "date_day_of_week", "age_band", "is_kids"),
    description="Sales per year, weekday, age band and children's range.",
)
LOAD_DELAY = TableSpec(
    "mart.load_delay_monthly",
    {
        "sale_month": "date",
        "batch_id": "string",
        "revenue": AMOUNT,
        "items_sold": "bigint",
        "min_delay_days": "int",
        "max_delay_days": "int",
    },
    key=("sale_month", "batch_id"),
    month_of="sale_month",
    description="What each batch added to a month, and how long after the sale: when a month's figures are final.",
)


def weekday_audience(star: StarSchema) -> DataFrame:
    """Aggregate sales with a matching article and customer by year, weekday, age band and ``is_kids``.

    Sales are pre-aggregated to a few rows per customer before the join to the customer dimension.
    """
    dates = star.calendar.select(
        col("date_day").alias("sale_date"), "date_year", "date_day_of_week"
    )
    sales = join_dimension(
        join_dimension(star.sales, dates, "sale_date"),
        star.articles.select("article_id", "is_kids"),
        "article_id",
    )
    return (
        aggregate_line_totals(
            sales, "date_year", "date_day_of_week", "is_kids", "customer_id"
        )
        .join(star.customers.select("customer_id", "age_band"), "customer_id")
        .groupBy(*WEEKDAY_AUDIENCE.key)
        .agg(
            sum_money("revenue").alias("revenue"),
            F.sum("line_cnt").alias("items_sold"),
            count("*").alias("buyers_cnt"),
        )
    )


LOAD_DELAY_SQL = """
SELECT sale_month, batch_id, sum(price) AS revenue, count(*) AS items_sold,
    min(datediff(date(ingest_ts), sale_date)) AS min_delay_days,
    max(datediff(date(ingest_ts), sale_date)) AS max_delay_days
FROM {sales} GROUP BY sale_month, batch_id
"""

WEEKDAY_AUDIENCE_MART = Mart(
    WEEKDAY_AUDIENCE, weekday_audience, money="revenue", count="items_sold"
)
LOAD_DELAY_MART = Mart(
    LOAD_DELAY, sql_query(LOAD_DELAY_SQL), money="revenue", count="items_sold"
)
