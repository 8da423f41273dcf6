"""Silver to marts: run a full rebuild, or incrementally refresh only the months affected by given batches."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillhouse.errors import CorruptTableError
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import sum_money_or_zero
from tillhouse.jobs.dimensions import get_regrouped_keys_table
from tillhouse.model import (
    AMOUNT,
    MART_TABLES,
    MONTHLY_CATEGORY,
    SALES_FACT,
    SEGMENT_MONTHLY,
)
from tillhouse.operators.keyed import diff_by_key, union_by_name
from tillhouse.plans.baskets import with_baskets
from tillhouse.plans.marts import BASKET_MARTS, REPEAT_MART, STANDARD_MARTS, Mart
from tillhouse.plans.revisions import (
    MartRefresh,
    plan_category_refresh,
    plan_channel_refresh,
    reached_months,
    plan_rfm_refresh,
    rfm_source_months,
    plan_segment_refresh,
)
from tillhouse.plans.silver import sales_in_months
from tillhouse.plans.star import StarSchema, StoredStarSchema
from tillhouse.session import run_concurrently, create_local_dataframe
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table, build_file_stats_aggregates
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def rebuild_mart(
    warehouse: Warehouse, mart: Mart, star: StarSchema | None = None
) -> Table:
    """Fully rebuild a mart from ``star``, which defaults to the warehouse's silver tables.

    If the query fails, the existing rows are preserved.
    """
    table = warehouse.table(mart.spec)
    table.replace(mart.query(star or StoredStarSchema(warehouse)))
    if mart.spec in (MONTHLY_CATEGORY, SEGMENT_MONTHLY):
        get_regrouped_keys_table(warehouse, mart.spec).clear()
    return table


def rebuild_marts(
    warehouse: Warehouse,
    marts: Sequence[Mart] = STANDARD_MARTS,
    star: StarSchema | None = None,
) -> list[Table]:
    """Rebuild the given marts concurrently. A failure in one does not stop the others."""
    star = star or StoredStarSchema(warehouse)
    if sum(mart in BASKET_MARTS for mart in marts) > 1:
        star = _with_shared_baskets(star, star.sales)
    return run_concurrently(
        warehouse.spark,
        *(partial(rebuild_mart, warehouse, mart, star) for mart in marts),
    )


def refresh_marts(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Incrementally refresh the standard marts, given every batch loaded or replayed since the last refresh.

    This covers the batches' sales months, plus the sales months of articles and customers whose category or status
    changed. Those months are derived from persisted state, so an interrupted refresh can be completed by rerunning it.
    Falls back to a full rebuild if the marts have not been built yet.
    """
    if not all(
        warehouse.table(spec).has_partitions() for spec in MART_TABLES if spec.month_of
    ):
        rebuild_marts(warehouse)
        return
    star, months = StoredStarSchema(warehouse), warehouse.table(SALES_FACT).months(
        batch_ids
    )
    changed_articles = get_regrouped_keys_table(warehouse, MONTHLY_CATEGORY)
    changed_customers = get_regrouped_keys_table(warehouse, SEGMENT_MONTHLY)
    category_months, segment_months, rfm_months = run_concurrently(
        warehouse.spark,
        partial(reached_months, star, months, changed_articles.read(), "article_id"),
        partial(reached_months, star, months, changed_customers.read(), "customer_id"),
        partial(rfm_source_months, star, months),
    )
    if required_months := category_months | segment_months | rfm_months:
        star = _with_shared_baskets(star, sales_in_months(star.sales, required_months))
    run_concurrently(
        warehouse.spark,
        lambda: apply_revision(warehouse, plan_channel_refresh(star, months)),
        lambda: apply_revision(warehouse, plan_category_refresh(star, category_months)),
        lambda: apply_revision(warehouse, plan_segment_refresh(star, segment_months)),
        lambda: apply_revision(warehouse, plan_rfm_refresh(star, months)),
        lambda: rebuild_mart(warehouse, REPEAT_MART, star),
    )
    run_concurrently(warehouse.spark, changed_articles.clear, changed_customers.clear)


def apply_revision(warehouse: Warehouse, refresh: MartRefresh) -> None:
    """Overwrite the month partitions in ``refresh``, leaving the mart's other files untouched."""
    warehouse.table(refresh.spec).replace(refresh.rows, months=refresh.months)


def apply_revision_and_diff(warehouse: Warehouse, refresh: MartRefresh) -> DataFrame:
    """Run ``apply_revision`` and return the ``diff_by_key`` result, which is valid until the mart's next write."""
    table = warehouse.table(refresh.spec)
    before = materialize(table.read(months=refresh.months))
    apply_revision(warehouse, refresh)
    return diff_by_key(before, table.read(months=refresh.months), table.spec.key)


def load_report(
    warehouse: Warehouse, marts: Sequence[Mart] = STANDARD_MARTS
) -> DataFrame:
    """Return the row count, control totals, file count and size in bytes of each mart, including empty ones."""
    mart_stats = (
        _read_control_rows(warehouse, marts)
        .groupBy("mart_name")
        .agg(*_control_total_aggregates(), *build_file_stats_aggregates())
    )
    mart_names = create_local_dataframe(
        warehouse.spark, [[mart.spec.name] for mart in marts], "mart_name string"
    )
    return mart_names.join(mart_stats, "mart_name", "left").fillna(0)


def control_totals(
    warehouse: Warehouse, marts: Sequence[Mart] = STANDARD_MARTS
) -> DataFrame:
    """Return each stored mart's control totals by month and label."""
    return (
        _read_control_rows(warehouse, marts)
        .groupBy("mart_name", "period", "label")
        .agg(*_control_total_aggregates())
    )


def _with_shared_baskets(star: StarSchema, sales: DataFrame) -> StarSchema:
    """Materialize baskets for reuse across marts, returning ``star`` unchanged on failure.

    Baskets depend on the article dimension, and a failure there must not block marts that do not need it.
    """
    try:
        return with_baskets(star, sales)
    except (CorruptTableError, PySparkException, Py4JJavaError) as error:
        log.warning(
            "the baskets could not be stored, so each mart reads the sales on its own: %s",
            error,
        )
        return star


def _read_control_rows(warehouse: Warehouse, marts: Sequence[Mart]) -> DataFrame:
    def column_or_null(name: str | None, data_type: str) -> Column:
        return (col(name) if name else lit(None)).cast(data_type)

    return union_by_name(
        warehouse.table(mart.spec)
        .scan_files()
        .select(
            lit(mart.spec.name).alias("mart_name"),
            month_start(column_or_null(mart.spec.month_of, "date")).alias("period"),
            column_or_null(mart.label, "string").alias("label"),
            column_or_null(mart.money, AMOUNT).alias("money"),
            column_or_null(mart.count, "bigint").alias("count"),
            "file_bytes",
        )
        for mart in marts
    )


def _control_total_aggregates() -> list[Column]:
    return [
        count("*").alias("row_count"),
        sum_money_or_zero("money").alias("money_total"),
        zeroifnull(F.sum("count")).alias("count_total"),
    ]
