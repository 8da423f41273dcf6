"""Upsert the article and customer dimensions, and track the changes that affect historical mart data.

Marts group all of a key's sales by its current category or status. The few keys for which a load changes that value
are recorded before the old value is overwritten, so that only the affected months need refreshing.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.model import (
    ARTICLES,
    CUSTOMERS,
    DIM_ARTICLE,
    DIM_CUSTOMER,
    MONTHLY_CATEGORY,
    SEGMENT_MONTHLY,
    VERSION_ORDER,
    TableSpec,
)
from tillhouse.operators.bloom import maybe_among
from tillhouse.operators.keyed import diff_by_key, keep_latest
from tillhouse.plans.silver import article_dimension, customer_dimension
from tillhouse.plans.star import FilteredBronzeStore
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import Table
from tillhouse.sources.warehouse import Warehouse

# Maps each dimension to its dependent monthly mart and the dimension column that the mart groups by.
_MART_GROUPINGS = {
    DIM_ARTICLE.name: (MONTHLY_CATEGORY, "product_group_name"),
    DIM_CUSTOMER.name: (SEGMENT_MONTHLY, "club_member_status"),
}


def upsert_articles(warehouse: Warehouse, bronze_df: DataFrame) -> Table:
    """Upsert bronze article rows into the dimension. Idempotent and independent of arrival order."""
    return _upsert(warehouse, DIM_ARTICLE, article_dimension(bronze_df))


def upsert_customers(warehouse: Warehouse, bronze_df: DataFrame) -> Table:
    """Upsert bronze customer rows into the dimension. Idempotent and independent of arrival order."""
    return _upsert(warehouse, DIM_CUSTOMER, customer_dimension(bronze_df))


def withdraw_versions(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Revert each dimension row from these batches to its latest version in other batches, or delete it if none exists."""
    remaining_bronze = FilteredBronzeStore(warehouse, batch_ids)
    is_rolled_back = col("batch_id").isin(list(batch_ids))

    def rollback_dimension(
        spec: TableSpec,
        history_df: DataFrame,
        build_dimension: Callable[[DataFrame], DataFrame],
    ) -> None:
        table = warehouse.table(spec)
        rolled_back_df = materialize(spec.conform(table.scan()).filter(is_rolled_back))
        candidates_df = build_dimension(
            maybe_among(history_df, rolled_back_df, spec.key)
        )
        restored_df = materialize(
            candidates_df.join(rolled_back_df, list(spec.key), "left_semi")
        )
        _record_regrouped_keys(warehouse, spec, rolled_back_df, restored_df)
        table.merge(
            restored_df,
            lambda stored, updates_df: _merge_latest(
                spec, stored.filter(~is_rolled_back), updates_df
            ),
        )

    run_concurrently(
        warehouse.spark,
        partial(
            rollback_dimension,
            DIM_ARTICLE,
            remaining_bronze.bronze(ARTICLES),
            article_dimension,
        ),
        partial(
            rollback_dimension,
            DIM_CUSTOMER,
            remaining_bronze.bronze(CUSTOMERS),
            customer_dimension,
        ),
    )


def get_regrouped_keys_table(warehouse: Warehouse, mart_spec: TableSpec) -> Table:
    """Return the table of keys added, removed or regrouped since the category or segment mart was last refreshed."""
    dim_spec = DIM_ARTICLE if mart_spec == MONTHLY_CATEGORY else DIM_CUSTOMER
    return warehouse.table(
        TableSpec(
            f"{mart_spec.name}_regrouped",
            {key: dim_spec.columns[key] for key in dim_spec.key},
        )
    )


def _upsert(warehouse: Warehouse, spec: TableSpec, updates_df: DataFrame) -> Table:
    table = warehouse.table(spec)
    if warehouse.table(_MART_GROUPINGS[spec.name][0]).exists():
        updates_df = materialize(updates_df)
        before_df = maybe_among(spec.conform(table.scan()), updates_df, spec.key)
        _record_regrouped_keys(
            warehouse, spec, before_df, _merge_latest(spec, before_df, updates_df)
        )
    table.merge(updates_df, partial(_merge_latest, spec))
    return table


def _merge_latest(
    spec: TableSpec, stored: DataFrame, updates_df: DataFrame
) -> DataFrame:
    return keep_latest(stored, updates_df, spec.key, VERSION_ORDER)


def _record_regrouped_keys(
    warehouse: Warehouse, spec: TableSpec, before_df: DataFrame, after_df: DataFrame
) -> None:
    mart_spec, group_col = _MART_GROUPINGS[spec.name]
    changes_df = diff_by_key(
        before_df.select(*spec.key, group_col),
        after_df.select(*spec.key, group_col),
        spec.key,
    )
    get_regrouped_keys_table(warehouse, mart_spec).append(changes_df)
