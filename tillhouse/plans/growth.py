"""Track the size of the star schema's tables after each batch load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, lit, zeroifnull

from tillhouse.functions.money import sum_money
from tillhouse.model import (
    AMOUNT,
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    DIM_DATE,
    PAIR_KEY,
    PAIR_TOTALS,
    TRANSACTIONS,
)
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.silver import batch_date_spine
from tillhouse.plans.star import BronzeStore

KEYED_TABLES = {
    "article_rows": DIM_ARTICLE,
    "customer_rows": DIM_CUSTOMER,
    "date_rows": DIM_DATE,
    "pair_rows": PAIR_TOTALS,
}
_SIZE_COLUMNS = {
    "article_rows": "bigint",
    "customer_rows": "bigint",
    "date_rows": "bigint",
    "fact_rows": "bigint",
    "fact_revenue": AMOUNT,
    "pair_rows": "bigint",
}


def with_silver_table_sizes(
    loads: DataFrame, store: BronzeStore, sales: DataFrame
) -> DataFrame:
    """Add the size of each silver table after each load. ``loads`` has a ``load_no`` and ``status`` per ``batch_id``.

    Batches are written in passes, so each load also has a ``pass_no`` and, in ``written``, the row counts of the keyed
    tables after that pass. A keyed table's size after a load is that count minus the keys first inserted by later
    loads in the same pass. The broadcast and the window sums process only one row per batch.
    """
    loaded_batches = broadcast(
        loads.filter(col("status") == "loaded").select("batch_id", "load_no")
    )

    def find_new_keys(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
        loads_by_key = (
            df.dropna(subset=keys).join(loaded_batches, "batch_id").groupBy(*keys)
        )
        return loads_by_key.agg(F.min("load_no").alias("load_no")).select(
            "load_no", lit(1).alias(name)
        )

    fact_totals = sales.groupBy("batch_id").agg(
        count("*").alias("fact_rows"), sum_money("price").alias("fact_revenue")
    )
    increments = union_by_name(
        [
            find_new_keys(store.bronze(ARTICLES), [ARTICLES.key], "article_rows"),
            find_new_keys(store.bronze(CUSTOMERS), [CUSTOMERS.key], "customer_rows"),
            find_new_keys(
                batch_date_spine(store.bronze(TRANSACTIONS)), ["date_day"], "date_rows"
            ),
            find_new_keys(sales, PAIR_KEY, "pair_rows"),
            fact_totals.join(loaded_batches, "batch_id").drop("batch_id"),
        ]
    )
    increments_per_load = increments.groupBy("load_no").agg(
        *(F.sum(name).alias(name) for name in _SIZE_COLUMNS)
    )
    cumulative_window = Window.orderBy("load_no")
    later_loads_window = (
        Window.partitionBy("pass_no")
        .orderBy(desc("load_no"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def compute_size(name: str) -> Column:
        if name in KEYED_TABLES:
            return col("written")[name] - zeroifnull(
                F.sum(name).over(later_loads_window)
            )
        return F.sum(name).over(cumulative_window)

    size_cols = [
        zeroifnull(compute_size(name)).cast(dtype).alias(name)
        for name, dtype in _SIZE_COLUMNS.items()
    ]
    return loads.join(increments_per_load, "load_no", "left").select(
        "batch_id", "load_no", "status", *size_cols
    )
