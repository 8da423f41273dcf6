"""Marts maintained from a stream of sales lines. There is no watermark: a late sale updates its original date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import in_dates
from tillhouse.functions.money import sum_money
from tillhouse.model import AMOUNT, DAILY_CHANNEL, TableSpec
from tillhouse.operators.joins import join_dimension
from tillhouse.plans.marts import buyer_days, daily_channel_from_buyers
from tillhouse.plans.silver import to_sales_lines
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runs import (
    CHUNK_ID_COLUMN,
    to_chunk_partitioned_spec,
    chunk_writer,
    to_streaming_spec,
)

BUYER_DAYS = TableSpec(
    "silver.buyer_days",
    {
        "sale_date": "date",
        "sales_channel_id": "int",
        "customer_id": "string",
        "revenue": AMOUNT,
        "line_cnt": "bigint",
        "priced_cnt": "bigint",
    },
    key=("sale_date", "sales_channel_id", "customer_id"),
    month_of="sale_date",
)
CATEGORY_REVENUE = TableSpec(
    "mart.category_revenue",
    {
        "sale_month": "date",
        "is_known_article": "boolean",
        "category": "string",
        "items_sold": "bigint",
        "revenue": AMOUNT,
    },
    key=("sale_month", "is_known_article", "category"),
)


class DailyChannelStream:
    """Incrementally maintains the daily channel ``mart`` with exact distinct buyer counts.

    Exact counts require retaining each day's buyers indefinitely, which is too much for a state store. They are
    stored in a table partitioned by month instead, and each micro-batch reads back only the dates it affects.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.mart = warehouse.table(to_streaming_spec(DAILY_CHANNEL))
        self._buyers = warehouse.table(to_chunk_partitioned_spec(BUYER_DAYS))

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Return the stream writer for a stream of bronze transactions."""
        return chunk_writer(transactions, self._buyers, self.apply_chunk)

    def apply_chunk(self, transactions: DataFrame, micro_batch_id: int) -> None:
        """Write the micro-batch's buyers, then recompute the affected dates from the buyers of all micro-batches."""
        chunk_id = str(micro_batch_id)
        sales_df = to_sales_lines(transactions)
        affected_dates, _ = run_concurrently(
            self.mart.spark,
            lambda: [
                row.sale_date
                for row in sales_df.select("sale_date").distinct().collect()
            ],
            lambda: self._buyers.replace(
                buyer_days(sales_df).withColumn(CHUNK_ID_COLUMN, lit(chunk_id)),
                [chunk_id],
            ),
        )
        months = {day.replace(day=1) for day in affected_dates}
        is_affected = in_dates("sale_date", affected_dates)
        sum_exprs = [F.sum(measure).alias(measure) for measure in BUYER_DAYS.measures]
        buyers_df = (
            self._buyers.read(months=months)
            .filter(is_affected)
            .groupBy(*BUYER_DAYS.key)
            .agg(*sum_exprs)
        )
        unaffected_df = self.mart.read(months=months).filter(~is_affected)
        self.mart.replace(
            unaffected_df.unionByName(daily_channel_from_buyers(buyers_df)),
            months=months,
        )


class CategoryRevenueStream:
    """Maintains monthly revenue per category in ``table``, using a streaming aggregation with only sums as state."""

    def __init__(self, warehouse: Warehouse, categories: DataFrame) -> None:
        self.table = warehouse.table(to_streaming_spec(CATEGORY_REVENUE))
        self._categories = categories

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        """Return the stream writer for bronze transactions. Unknown articles are aggregated separately, not dropped."""
        articles_df = self._categories.withColumn("is_known_article", lit(True))
        revenue_df = (
            join_dimension(
                to_sales_lines(transactions), articles_df, "article_id", "left"
            )
            .fillna({"is_known_article": False})
            .groupBy(*CATEGORY_REVENUE.key)
            .agg(count("*").alias("items_sold"), sum_money("price").alias("revenue"))
        )
        return chunk_writer(
            revenue_df, self.table, lambda df, _: self.table.replace(df)
        ).outputMode("complete")
