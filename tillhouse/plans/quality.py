"""Read-only data quality checks: batch completeness, nulls, referential integrity and revenue reconciliation."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    size,
    when,
    zeroifnull,
)

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_money_or_zero
from tillhouse.model import SOURCES
from tillhouse.operators.joins import join_dimension
from tillhouse.operators.keyed import union_by_name
from tillhouse.plans.marts import aggregate_line_totals
from tillhouse.plans.star import BronzeStore, StarSchema

BRONZE_KEY_COLUMNS = ("t_dat", "customer_id", "article_id", "sales_channel_id")
ROW_COUNT_COLUMNS = {
    "articles": "article_rows",
    "customers": "customer_rows",
    "transactions": "transaction_rows",
}


def batch_completeness(
    store: BronzeStore, batch_ids: Collection[str] | None = None
) -> DataFrame:
    """Report each batch's row count per source, missing sources and latest ingestion timestamp."""
    bronze_rows = union_by_name(
        store.bronze(source, batch_ids).select(
            "batch_id", "ingest_ts", lit(source.name).alias("source")
        )
        for source in SOURCES
    )
    counts = [
        count_if(col("source") == name).alias(column)
        for name, column in ROW_COUNT_COLUMNS.items()
    ]
    missing = array_compact(
        array(
            [when(col(column) == 0, name) for name, column in ROW_COUNT_COLUMNS.items()]
        )
    )
    return (
        bronze_rows.groupBy("batch_id")
        .agg(*counts, F.max("ingest_ts").alias("ingest_ts"))
        .withColumns({"missing_sources": missing, "is_complete": size(missing) == 0})
    )


def count_nulls(
    df: DataFrame,
    columns: Collection[str],
    required: Collection[str],
    per: Sequence[str] = (),
) -> DataFrame:
    """Count the nulls in each column in a single pass. A null in a ``required`` column is a violation."""
    null_count_exprs = [
        expr(f"count(*) - count(`{name}`) AS `{name}`") for name in columns
    ]
    return (
        df.groupBy(*per)
        .agg(count("*").alias("row_cnt"), *null_count_exprs)
        .unpivot([*per, "row_cnt"], None, "column_name", "null_cnt")
        .select(*per, "column_name", "row_cnt", "null_cnt")
        .withColumn(
            "is_violation",
            (col("null_cnt") > 0) & col("column_name").isin(list(required)),
        )
    )


def bronze_null_counts(store: BronzeStore) -> DataFrame:
    """Run ``count_nulls`` on every data column, per bronze table and batch."""
    return union_by_name(
        count_nulls(
            store.bronze(source).withColumn("table_name", lit(f"bronze_{source.name}")),
            source.columns,
            required=BRONZE_KEY_COLUMNS,
            per=["table_name", "batch_id"],
        )
        for source in SOURCES
    )


def _totals_by_key_match(
    sales: DataFrame, per: str, foreign_key: str, dimension: DataFrame
) -> DataFrame:
    """Aggregate line totals by ``per``, ``has_key`` and ``orphan`` (the foreign key value if unmatched, else null).

    Orphan keys are found first, so the many matched keys are shuffled only once, and without their measures.
    """
    orphan_keys = (
        sales.select(foreign_key)
        .distinct()
        .join(dimension.select(foreign_key), foreign_key, "left_anti")
    )
    flagged_sales = join_dimension(
        sales, orphan_keys.withColumn("is_orphan", lit(True)), foreign_key, "left"
    )
    match_cols = {
        "has_key": col(foreign_key).isNotNull(),
        "orphan": when(col("is_orphan"), col(foreign_key)),
    }
    return aggregate_line_totals(
        flagged_sales.withColumns(match_cols), per, *match_cols
    )


def _when_orphan(column: str) -> Column:
    return when(col("orphan").isNotNull(), col(column))


def _when_unmatched(column: str) -> Column:
    return when(~col("has_key"), col(column)).otherwise(_when_orphan(column))


def count_orphans(
    sales: DataFrame, foreign_key: str, dimension: DataFrame
) -> DataFrame:
    """Count, per batch, the sales whose ``foreign_key`` is null or has no match in ``dimension``."""
    return (
        _totals_by_key_match(sales, "batch_id", foreign_key, dimension)
        .groupBy("batch_id", lit(foreign_key).alias("foreign_key"))
        .agg(
            F.sum("line_cnt").alias("line_cnt"),
            zeroifnull(F.sum(when(~col("has_key"), col("line_cnt")))).alias(
                "null_lines"
            ),
            zeroifnull(F.sum(_when_orphan("line_cnt"))).alias("orphan_lines"),
            count("orphan").alias("orphan_keys"),
            sum_money_or_zero(_when_orphan("revenue")).alias("orphan_revenue"),
        )
    )


def count_foreign_key_violations(star: StarSchema) -> DataFrame:
    """Run ``count_orphans`` on the fact table's three foreign keys. The marts silently drop unmatched sales."""
    dimensions = {
        "customer_id": star.segments,
        "article_id": star.categories,
        "sale_date": star.calendar.withColumnRenamed("date_day", "sale_date"),
    }
    return union_by_name(
        count_orphans(star.sales, key, dimension)
        for key, dimension in dimensions.items()
    )


def reconcile_revenue(
    star: StarSchema,
    channel_mart: DataFrame,
    category_mart: DataFrame,
    segment_mart: DataFrame,
) -> DataFrame:
    """Reconcile the fact table's monthly revenue with three marts, accounting for sales with unmatched keys."""
    by_article = _totals_by_key_match(
        star.sales, "sale_month", "article_id", star.categories
    )
    by_customer = _totals_by_key_match(
        star.sales, "sale_month", "customer_id", star.segments
    )
    revenue = col("revenue")
    amounts = union_by_name(
        [
            by_article.select(
                "sale_month",
                revenue.alias("fact"),
                _when_unmatched("revenue").alias("no_article"),
            ),
            by_customer.select(
                "sale_month", _when_unmatched("revenue").alias("no_customer")
            ),
            channel_mart.select(
                month_start("sale_date").alias("sale_month"), revenue.alias("channel")
            ),
            category_mart.select("sale_month", revenue.alias("category")),
            segment_mart.select("sale_month", revenue.alias("segment")),
        ]
    )
    amount_cols = (
        "fact",
        "channel",
        "category",
        "segment",
        "no_article",
        "no_customer",
    )
    is_balanced = expr("""fact_revenue = channel_revenue
        AND fact_revenue = category_revenue + no_article_revenue
        AND fact_revenue = segment_revenue + no_customer_revenue""")
    return (
        amounts.groupBy("sale_month")
        .agg(
            *(sum_money_or_zero(name).alias(f"{name}_revenue") for name in amount_cols)
        )
        .withColumn("is_balanced", is_balanced)
    )
