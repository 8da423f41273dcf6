"""Transformations that build the star schema's dimensions and sales fact from bronze rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.attributes import article_attributes, customer_attributes
from tillhouse.functions.dates import (
    calendar_attributes,
    date_value,
    in_months,
    month_start,
    in_dates,
)
from tillhouse.model import ARTICLES, AUDIT_COLUMNS, CUSTOMERS, VERSION_ORDER, Source
from tillhouse.operators.keyed import latest_per_key


def get_versions(
    history: DataFrame, source: Source, up_to: str | None = None
) -> DataFrame:
    """Return bronze rows with a non-null key, selecting the audit columns and the data columns through ``up_to``.

    Columns break ties in schema order, so later ones cannot affect the value of ``up_to`` and can be pruned.
    """
    column_names = list(source.columns)
    selected_columns = (
        column_names[: column_names.index(up_to) + 1] if up_to else column_names
    )
    return history.filter(col(source.key).isNotNull()).selectExpr(
        *selected_columns, *AUDIT_COLUMNS
    )


def get_latest_records(
    history: DataFrame, source: Source, up_to: str | None = None
) -> DataFrame:
    """Return the most recently ingested record for each key, including its audit columns."""
    return latest_per_key(
        get_versions(history, source, up_to), [source.key], VERSION_ORDER
    )


def article_dimension(history: DataFrame) -> DataFrame:
    """Build the article dimension: the latest record per article, with audience flags."""
    return get_latest_records(history, ARTICLES).withColumns(article_attributes())


def customer_dimension(history: DataFrame) -> DataFrame:
    """Build the customer dimension: the latest record per customer, with age band and flags."""
    return get_latest_records(history, CUSTOMERS).withColumns(customer_attributes())


def batch_date_spine(transactions: DataFrame) -> DataFrame:
    """Return one row per ``batch_id`` and ``date_day``, from the batch's first sale date through its last."""
    return (
        transactions.groupBy("batch_id")
        .agg(
            F.min("t_dat").alias("first_day"),
            datediff(F.max("t_dat"), F.min("t_dat")).alias("span"),
        )
        .withColumn("offset", explode(sequence(lit(0), "span")))
        .select("batch_id", date_add("first_day", "offset").alias("date_day"))
    )


def calendar(transactions: DataFrame) -> DataFrame:
    """Build the date dimension from the date range of each batch. Gaps between batches are not filled."""
    return (
        batch_date_spine(transactions)
        .select("date_day")
        .distinct()
        .withColumns(calendar_attributes("date_day"))
    )


def to_sales_lines(transactions: DataFrame) -> DataFrame:
    """Return transactions with a non-null date, adding ``sale_month``.

    Identical rows represent separate units sold, so they are not deduplicated.
    """
    dated_lines = transactions.filter(col("t_dat").isNotNull()).withColumnRenamed(
        "t_dat", "sale_date"
    )
    return dated_lines.withColumn("sale_month", month_start("sale_date"))


def sales_between(sales: DataFrame, start_date: Column, end_date: Column) -> DataFrame:
    """Filter sales to an inclusive date range.

    The month predicate enables partition pruning, and the date predicate enables row group skipping.
    """
    return sales.filter(
        col("sale_date").between(start_date, end_date)
        & col("sale_month").between(month_start(start_date), end_date)
    )


def sales_in_months(sales: DataFrame, months: Collection[date]) -> DataFrame:
    """Filter sales to the given months, each identified by its first day.

    The month predicate enables partition pruning, and the date predicate enables row group skipping.
    """
    return sales.filter(in_dates("sale_month", months) & in_months("sale_date", months))


def sale_months(sales: DataFrame) -> list[date]:
    """Return the first day of each month with sales, ascending. One row per month is small enough to collect."""
    return sorted(
        row.sale_month for row in sales.select("sale_month").distinct().collect()
    )


def newest_sale_date(sales: DataFrame) -> date | None:
    """Return the latest sale date, which reports use as their reference date instead of the system date."""
    return sales.agg(F.max("sale_date")).first()[0]


def get_latest_batch_id(df: DataFrame) -> str | None:
    """Return the batch ID of the most recently ingested row, or ``None`` if the input is empty."""
    batches = df.groupBy("batch_id").agg(F.max("ingest_ts").alias("ingest_ts"))
    latest_batch = batches.orderBy(desc("ingest_ts"), desc("batch_id")).first()
    return latest_batch.batch_id if latest_batch else None


def batch_months(transactions: DataFrame) -> dict[str, list[date]]:
    """Map each batch ID to the sorted month start dates of its transactions, in a single scan."""
    months = sort_array(collect_set(month_start("t_dat")))
    return dict(transactions.groupBy("batch_id").agg(months).collect())


def plan_month_loads(
    transactions: DataFrame, requested_months: Collection[date]
) -> DataFrame:
    """Return the load decision for each batch and month. An empty ``requested_months`` requests all months.

    The decision is ``absent`` (requested but not in the batch), ``skip`` (not requested), ``refused`` (the batch
    is missing another requested month) or ``process``.
    """
    month_count = struct("month_start", col("count").alias("line_cnt"))
    zero_count = lit(0).cast("long").alias("line_cnt")
    requested_placeholders = [
        struct(date_value(month).alias("month_start"), zero_count)
        for month in requested_months
    ]
    months = (
        transactions.groupBy("batch_id", month_start("t_dat").alias("month_start"))
        .count()
        .repartition("batch_id")
        .select("batch_id", inline(array(month_count, *requested_placeholders)))
        .filter(col("month_start").isNotNull())
        .groupBy("batch_id", "month_start")
        .agg(F.sum("line_cnt").alias("line_cnt"))
    )
    batch_window = Window.partitionBy("batch_id")
    is_absent = col("line_cnt") == 0
    is_requested = (
        in_dates("month_start", requested_months) if requested_months else lit(True)
    )
    decision = (
        when(is_absent, "absent")
        .when(~is_requested, "skip")
        .when(bool_or(is_absent).over(batch_window), "refused")
        .otherwise("process")
    )
    is_processed = col("decision") == "process"
    process_no = when(
        is_processed, count_if(is_processed).over(batch_window.orderBy("month_start"))
    )
    return months.withColumn("decision", decision).withColumn(
        "process_no", process_no.cast("int")
    )
